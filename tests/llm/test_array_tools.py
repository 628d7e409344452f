"""Word arrays, wavelet matrix, FM-index and token files against plain Python."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitemill.llm.fm_index import FMIndex
from sitemill.llm.token_files import TokenFile
from sitemill.llm.wavelet import WaveletMatrix
from sitemill.llm.word_arrays import ALPHANUMERIC, LOWER, PLAIN, Words

TEXTS = st.lists(st.one_of(st.none(), st.text("aB1- \n\x0bé ", max_size=30).map(str.encode)), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_are_those_of_bytes_split(texts):
    for fold, split in (
        (PLAIN, lambda t: t.split()),
        (LOWER, lambda t: t.lower().split()),
        (ALPHANUMERIC, lambda t: t.lower().replace(b"-", b" ").split()),
    ):
        words = Words.of(texts, fold)
        found = [words.text[a:b] for a, b in zip(words.starts, words.ends)]
        assert [found[a:b] for a, b in zip(words.first, words.first[1:])] == [split(t or b"") for t in texts]
        assert len(set(words.hashes.tolist())) == len(set(found))


def test_very_long_words_and_texts():
    long = b"x" * 700_000
    words = Words.of([long + b" " + b"ab " * 200_000, long, long + b"y"], PLAIN)
    assert np.diff(words.first).tolist() == [200_001, 1, 1]
    assert words.hashes[0] == words.hashes[200_001] != words.hashes[200_002]


@settings(deadline=None)
@given(st.lists(st.integers(0, 300), max_size=200))
def test_wavelet_matrix_and_token_file(values):
    array = np.array(values, np.uint32)
    matrix = WaveletMatrix.of(array)
    assert matrix.values().tolist() == values
    places = np.arange(len(values))
    assert matrix.access(places).tolist() == values
    assert matrix.rank(array.astype(np.int64), places).tolist() == [values[:i].count(v) for i, v in enumerate(values)]
    file = TokenFile.from_bytes(TokenFile.of([7], [len(values)], array).to_bytes())
    assert file.tokens().tolist() == values
    for token in {*values, 5, 100_000}:
        assert file.occurrences(token).tolist() == [i for i, v in enumerate(values) if v == token]


def test_other_bytes_are_no_token_file():
    with pytest.raises(ValueError):
        TokenFile.from_bytes(b"something else")


WORDS = st.lists(st.sampled_from(["a", "b", "c"]), max_size=20)


@settings(deadline=None)
@given(st.lists(WORDS, min_size=1, max_size=6), st.lists(st.lists(st.sampled_from("abcd"), min_size=1, max_size=4), min_size=1, max_size=8))
def test_fm_index_finds_every_occurrence(documents, phrases):
    def arrays(lists):
        words = Words.of([" ".join(x).encode() for x in lists], PLAIN)
        return words.hashes, np.diff(words.first)

    index = FMIndex.from_bytes(FMIndex.of(*arrays(documents)).to_bytes())
    flat = [w for words in documents for w in (*words, None)]
    for phrase, low, high in zip(phrases, *index.search(*arrays(phrases))):
        want = [i for i in range(len(flat)) if flat[i : i + len(phrase)] == phrase]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == want

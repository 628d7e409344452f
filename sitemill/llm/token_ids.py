"""Token ids of many texts, exactly as the tokenizers library gives them.

Some vocabularies drop white space and never let a token cross it. For these,
each distinct word is encoded once and remembered; a text's ids are then put
together from its words, which costs a fraction of encoding it whole.
"""

from __future__ import annotations

import functools
import os

import numpy as np

from .word_arrays import PLAIN, Words, ranges

_REMEMBERED = 2_000_000


class WordIds:
    """Known words by hash, and the ids of each. It starts anew when it holds
    too many words, so its memory is bounded."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self.known, self.number = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        """Encode words joined by spaces; a token's place tells its word."""
        ids, counts = [self.ids], [np.diff(self.starts)]
        for i in range(0, len(words), 2000):
            part = [w.decode("utf-8", "replace") for w in words[i : i + 2000]]
            begins = np.cumsum([0, *(len(w) + 1 for w in part)])
            encoded = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            places = np.array([start for start, _ in encoded.offsets], np.int64)
            counts.append(np.diff(np.searchsorted(places, begins)))
            ids.append(np.array(encoded.ids, np.uint32))
        self.ids = np.concatenate(ids)
        self.starts = np.concatenate(([0], np.cumsum(np.concatenate(counts))))

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > _REMEMBERED:
            self._forget()
        words = Words.of(texts, PLAIN)
        distinct, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, distinct)
        new = np.append(self.known, 0)[place] != distinct
        new[place == len(self.known)] = True
        if new.any():
            first = len(self.known)
            spans = zip(words.starts[example[new]].tolist(), words.ends[example[new]].tolist())
            self._learn([words.text[a:b] for a, b in spans])
            self.known = np.insert(self.known, place[new], distinct[new])
            self.number = np.insert(self.number, place[new], np.arange(first, len(self.known)))
            place = np.searchsorted(self.known, distinct)
        number = self.number[place][which]
        lengths = self.starts[number + 1] - self.starts[number]
        before = np.concatenate(([0], np.cumsum(lengths)))
        return self.ids[ranges(self.starts[number], lengths)], np.diff(before[words.first])


class TextIds:
    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        decoded = [(t or b"").decode("utf-8", "replace") for t in texts]
        found = [e.ids for e in self.tokenizer.encode_batch(decoded, add_special_tokens=False)]
        counts = np.array([len(f) for f in found], np.int64)
        return np.fromiter((i for f in found for i in f), np.uint32, int(counts.sum())), counts


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str, by_word: bool):
    """Encodes lists of UTF-8 texts (None: empty) to all their ids in one
    array and the number of each. ``vocabulary`` is the tokenizer's JSON;
    the encoder stays in the worker for later tasks. Set ``by_word`` only for
    vocabularies that drop white space before they split words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    return WordIds(tokenizer) if by_word else TextIds(tokenizer)

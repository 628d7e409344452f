"""Words of texts as NumPy arrays, shared by the operators that run in tasks.

Texts arrive as UTF-8 bytes (``F.col("text").cast("binary")``): ASCII rules
such as lower-casing A-Z or splitting at white space then never touch the
bytes of other characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_A = np.uint64(0x9E3779B97F4A7C15)
_B = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


# Foldings: what separates words becomes a space; LOWER also folds A-Z, and
# ALPHANUMERIC keeps only ASCII letters and digits and bytes beyond ASCII.
_LOWERED = bytes(range(256)).lower()
PLAIN = bytes(32 if 9 <= b <= 13 else b for b in range(256))
LOWER = _LOWERED.translate(PLAIN)
ALPHANUMERIC = bytes(b if b >= 128 or bytes([b]).isalnum() else 32 for b in range(256)).translate(_LOWERED)

# Random factors of the first 4,096 bytes of a word (fixed seed).
_FACTORS = np.random.Generator(np.random.PCG64(20240201)).integers(0, 2**64, 1 << 12, np.uint64) | np.uint64(1)
_SEGMENT = 1 << 18


class Words(NamedTuple):
    """The words of several texts, one after the other."""

    text: bytes  # all texts, folded and joined by spaces
    starts: np.ndarray  # where each word starts and ends in it
    ends: np.ndarray
    hashes: np.ndarray  # 64-bit hashes of the words
    first: np.ndarray  # number of each text's first word, then of all words

    @classmethod
    def of(cls, texts: list[bytes | None], fold: bytes) -> Words:
        """Hashes come from sums of bytes times random factors: two words
        collide with a chance of 2 ** -57 at most."""
        joined = b" ".join([t or b"" for t in texts]).translate(fold)
        found = [np.empty((2, 0), np.int64)]
        hashes = [np.empty(0, np.uint64)]
        at = 0
        while at < len(joined):
            # Cut at a space, so that memory follows the segment, not the text.
            cut = joined.rfind(b" ", at, at + _SEGMENT) if len(joined) - at > _SEGMENT else len(joined)
            cut = cut if cut > at else joined.find(b" ", at + _SEGMENT) % (len(joined) + 1)
            # Spaces become 0 and so add nothing to a word's sum.
            data = np.frombuffer(joined, np.uint8, cut - at, at) ^ np.uint8(32)
            inside = np.zeros(len(data) + 2, bool)
            np.not_equal(data, 0, out=inside[1:-1])
            edges = np.flatnonzero(inside[1:] != inside[:-1])
            if len(edges):
                starts, ends = edges[::2], edges[1::2]
                data = data[starts[0] :]
                spaced = np.diff(starts, append=cut - at)
                place = np.arange(len(data), dtype=np.int32) - np.repeat((starts - starts[0]).astype(np.int32), spaced)
                factor = np.take(_FACTORS, place, mode="wrap")
                if len(_FACTORS) < spaced.max():
                    factor *= (place // len(_FACTORS) * 2 + 1).astype(np.uint64)
                sums = np.add.reduceat(data * factor, starts - starts[0])
                hashes.append(mix(sums, (ends - starts).astype(np.uint64)))
                found.append(np.stack((starts, ends)) + at)
            at = cut + 1
        starts, ends = np.concatenate(found, 1)
        begins = np.cumsum([0, *(len(t or b"") + 1 for t in texts)])
        return cls(joined, starts, ends, np.concatenate(hashes), np.searchsorted(starts, begins))


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One well-spread 64-bit hash for each ordered pair of hashes."""
    h = (a ^ (a >> _HALF)) * _A + b
    h = (h ^ (h >> _HALF)) * _B
    return h ^ (h >> _HALF)


def _spans(values: np.ndarray, length: int, join: Callable) -> np.ndarray:
    """``join`` folded over every ``length`` consecutive values, by doubling.
    The two halves may overlap, as they do for a minimum."""
    done, width = values, 1
    while width * 2 <= length:
        done = join(done[: len(done) - width], done[width:])
        width *= 2
    if width < length:
        done = join(done[: len(done) - (length - width)], done[length - width :])
    return done


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every ``length`` consecutive word hashes."""
    return _spans(hashes, length, mix)


def window_minima(values: np.ndarray, length: int) -> np.ndarray:
    return _spans(values, length, np.minimum)


def groups_of(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """One table for each run of rows with equal keys, in a partition that is
    sorted by them; runs may cross batches."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [table.column(k).to_numpy() for k in keys]
        new = np.zeros(table.num_rows, bool)
        new[0] = last is not None and any(c[0] != v for c, v in zip(columns, last))
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        last = [c[-1] for c in columns]
        start = 0
        for cut in np.flatnonzero(new):
            if cut > start:
                held.append(table.slice(start, cut - start))
            if held:
                yield pa.concat_tables(held)
            held, start = [], int(cut)
        held.append(table.slice(start))
    if held:
        yield pa.concat_tables(held)


def gathered(batches: Iterable[pa.RecordBatch], column: str, size: int) -> Iterator[pa.Table]:
    """The same rows in tables whose texts add up to about ``size`` bytes."""
    held: list[pa.RecordBatch] = []
    total = 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)).cast(pa.int64()), 0).to_numpy()
        full = (total + np.cumsum(lengths)) // size
        start = 0
        for cut in (np.flatnonzero(np.diff(full, prepend=0)) + 1).tolist():
            yield pa.Table.from_batches([*held, batch.slice(start, cut - start)])
            held, start = [], cut
        if start < batch.num_rows:
            held.append(batch.slice(start))
        total = int(total + lengths.sum()) % size
    if held:
        yield pa.Table.from_batches(held)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, one range after the other."""
    total = int(lengths.sum())
    first = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - first, lengths)

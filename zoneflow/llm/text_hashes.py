"""Hashes of words, word sequences and byte sequences for whole batches of texts.

Texts are handled as one flat array of UTF-8 bytes.  A running sum of bytes
times powers of an odd number gives the hash of any slice by one subtraction
and one multiplication, so the cost per byte doesn't depend on the slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once; the arrays of a slice take about 60 times as much memory.
SLICE = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(n, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"][:n], _powers["down"][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flat bytes of a string column and the n + 1 offsets of its texts; null counts as empty."""
    column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets.astype(np.int64)


def slices(offsets: np.ndarray, size: int = SLICE) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes together; a longer text stands alone."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


class Sums:
    """Running sums over a byte array, from which any slice's hash follows."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[data] * up[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.down[starts]

    def all_of(self, width: int) -> np.ndarray:
        """Hashes of every slice of ``width`` bytes."""
        n = len(self.sums) - width
        return (self.sums[width:] - self.sums[: max(n, 0)]) * self.down[: max(n, 0)]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words (A-Z only) of texts, and the n + 1 offsets of each text's words.

    ``offsets`` start at 0.  Words are separated by ASCII white space.
    """
    text = _LOWER[data]
    inside = np.concatenate([[False], ~_SPACE[text], [False]])
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    hashes = mixed(Sums(text).of(starts, ends) + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words, and the index of the text of each.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    counts = np.diff(offsets)
    text_of_word = np.repeat(np.arange(len(counts)), counts)
    full = np.flatnonzero(np.arange(len(hashes)) + size <= offsets[1:][text_of_word])
    found = np.zeros(len(full), dtype=np.uint64)
    factor = np.uint64(0xD6E8FEB86659FD93)
    for k in range(size):
        found = (found + hashes[full + k]) * factor
        found ^= found >> np.uint64(32)
    short = np.flatnonzero((counts > 0) & (counts < size))
    joined = np.array(
        [hash_short(hashes[offsets[t] : offsets[t + 1]], factor) for t in short], dtype=np.uint64
    )
    return mixed(np.concatenate([found, joined])), np.concatenate([text_of_word[full], short])


def hash_short(hashes: np.ndarray, factor: np.uint64) -> np.uint64:
    found = np.array([len(hashes)], dtype=np.uint64)
    for k in range(len(hashes)):
        found = (found + hashes[k]) * factor
        found ^= found >> np.uint64(32)
    return found[0]

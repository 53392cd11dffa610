"""Words and word shingles of whole Arrow text columns as 64-bit hashes.

Every step runs over the UTF-8 bytes of many texts at once in numpy.  All
separators are ASCII, so splitting bytes equals splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20

_RNG = np.random.default_rng(7)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_FACTORS = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Words are runs of bytes other than ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

# Words are runs of ASCII letters and digits and of all other scripts' characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x80:] = True
for _first, _last in ("09", "AZ", "az"):
    ALPHANUMERIC[ord(_first):ord(_last) + 1] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the n + 1 offsets of its texts; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.empty(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` text bytes; a longer text is a range of its own."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    first, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > limit:
            yield first, row
            first, held = row, 0
        held += int(size)
    if first < len(column):
        yield first, len(column)


@dataclass
class Words:
    """Words of several texts: hashes and byte spans, and each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    ranges: np.ndarray

    def spelled(self, first: int, last: int) -> list[str]:
        return [self.data[a:b].tobytes().decode("utf-8", "replace")
                for a, b in zip(self.starts[first:last], self.ends[first:last])]


def spans_of(column: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes (A-Z) of several texts, the spans of their words, and each text's range of words."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = inside[1:].copy()
    after[offsets[(offsets > 0) & (offsets <= len(data))] - 1] = False
    ends = np.flatnonzero(inside[:-1] & ~after) + 1
    return data, starts, ends, np.searchsorted(starts, offsets)


def words_of(column: pa.Array, word_bytes: np.ndarray) -> Words:
    """Lower-case A-Z and split each text into its words."""
    data, starts, ends, ranges = spans_of(column, word_bytes)
    if len(starts):
        lengths = ends - starts
        first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        place = np.arange(lengths.sum()) - np.repeat(first, lengths)
        powers = np.multiply.accumulate(np.full(lengths.max(), _PLACE, dtype=np.uint64))
        hashes = mix(np.add.reduceat(_BYTE_CODES[data[word_bytes[data]]] * powers[place], first))
    else:
        hashes = np.empty(0, dtype=np.uint64)
    return Words(data, starts, ends, hashes, ranges)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; the last size - 1 positions have none."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        total += words[i:i + count] * _SHINGLE_FACTORS[i % 64]
    return mix(total)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles of one text; a shorter text is one shingle, an empty one has none."""
    return np.unique(shingle_hashes(words, min(size, len(words)))) if len(words) else words

"""Words of whole texts as numpy arrays of positions and 64-bit hashes, read from Arrow buffers.

Texts are handled in slices of about a megabyte, so memory stays level however many rows a
batch holds; a single longer text is one slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000
WHITE_SPACE = b" \t\n\v\f\r"

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
#: One random 64-bit value per byte, and the same with A-Z read as a-z.
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
FOLDED_VALUES = BYTE_VALUES[_FOLD]
#: ASCII letters and digits and every byte of a longer character.
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
NOT_SPACE = np.array([b not in WHITE_SPACE for b in range(256)])

_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash's factor, kept for the next call."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 1024), _FACTOR)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, offsets of the rows in them) for slices of a string array; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every run of ``in_word`` bytes, and the first word of each row (rows + 1 values)."""
    inside = in_word[data]
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after[:-1] = inside
    before[offsets] = after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges (start, start + length), one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = FOLDED_VALUES) -> np.ndarray:
    """64-bit hash of every word's bytes."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    weights = powers(int(lengths.max()))[spread(np.zeros_like(lengths), lengths)]
    return mixed(np.add.reduceat(values[data[spread(starts, lengths)]] * weights, first))

"""Words, shingles and their hashes as numpy arrays over whole Arrow batches.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  All of these are single bytes in UTF-8, so
texts are handled as bytes and never decoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SPACES = b" \t\n\v\f\r"
IS_SPACE = np.isin(np.arange(256), list(SPACES))
#: Every ASCII byte but digits and letters.
IS_MARK = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
BLOCK = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    h = np.asarray(values, U64)
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


_CODES = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
_CODES[IS_SPACE] = 0
_LOWER = _CODES.copy()
_LOWER[65:91] = _CODES[97:123]
_PLACES = np.cumprod(np.full(1 << 16, 0xD1342543DE82EF95, U64), dtype=U64)
_STEP = U64(0x2545F4914F6CDD1D)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def parts(batch: pa.RecordBatch, column: str, size: int = 4 * BLOCK) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``size`` bytes, or one longer text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, n in enumerate(lengths):
        if total and total + n > size:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield batch.slice(start)


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of each text's first word.

    ``breaks`` tells for each of the 256 bytes whether it ends a word.
    """
    inside = ~breaks[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    full = offsets[1:] > offsets[:-1]
    before[offsets[:-1][full]] = False
    after[offsets[1:][full] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` folds A-Z to a-z."""
    codes, out = _LOWER if lower else _CODES, np.zeros(len(starts), U64)
    for lo in range(int(starts[0]) if len(starts) else len(data), len(data), BLOCK):
        hi = min(lo + BLOCK, len(data))
        first, last = np.searchsorted(starts, lo, "right") - 1, np.searchsorted(starts, hi)
        edges = np.maximum(starts[first:last], lo)
        places = np.arange(lo, hi) - np.repeat(starts[first:last], np.diff(np.append(edges, hi)))
        weights, far = _PLACES[places & 0xFFFF], np.flatnonzero(places > 0xFFFF)
        if len(far):  # go on with the powers that the table begins
            turns = places[far] >> 16
            weights[far] *= np.cumprod(np.full(turns.max(), _PLACES[-1], U64), dtype=U64)[turns - 1]
        out[first:last] += np.add.reduceat(codes[data[lo:hi]] * weights, edges - lo)
    return mix(out)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words, across text borders as well."""
    n = len(words) - width + 1
    out = np.zeros(max(n, 0), U64)
    for j in range(width if n > 0 else 0):
        out = out * _STEP + words[j:j + n]
    return mix(out)


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted within it, and where each text's start.

    A text with fewer than ``width`` words has its whole word sequence as its
    only shingle, and a text without words has none.
    """
    lengths = np.diff(first)
    counts = np.where(lengths >= width, lengths - width + 1, lengths > 0)
    begins = np.concatenate([[0], np.cumsum(counts)])
    values, long = np.zeros(begins[-1], U64), lengths >= width
    inside = np.repeat(first[:-1] - begins[:-1], counts) + np.arange(begins[-1])
    of_long = np.repeat(long, counts)
    values[of_long] = window_hashes(words, width)[inside[of_long]]
    for i in np.flatnonzero((lengths > 0) & ~long):
        n = lengths[i]
        values[begins[i]] = mix(window_hashes(words[first[i]:first[i + 1]], n) + U64(n))[0]
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[begins[:-1][counts > 0]] = True
    return values[keep], np.concatenate([[0], np.cumsum(keep)])[begins]

"""Compact document fingerprints: one-permutation MinHash with low-order bits."""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylytics.llm.text_arrays import U64, mix, parts, shingles, text_bytes, word_hashes, word_spans

BINS, BITS, WIDTH = 512, 4, 5
#: Most texts that are fingerprinted at once; each takes some 20 KB meanwhile.
ROWS = 1000


def _donors(bins: int) -> np.ndarray:
    """For each bin, all bins in an order of its own, from which it borrows if it is empty."""
    return np.argsort(mix(np.arange(bins * bins, dtype=U64)).reshape(bins, bins), axis=1)


def sketch(values: np.ndarray, begins: np.ndarray, bins: int = BINS, bits: int = BITS) -> np.ndarray:
    """Packed fingerprints of sets of sorted hashes, one row each; an empty set gives zeros.

    The high bits of a hash choose its bin, and each bin keeps its least hash.
    An empty bin takes the value of another, full one; which one depends on the
    bin alone, so similar sets borrow alike.  The bin is mixed into what it
    borrows, or the few bits kept would agree by chance in many bins at once.
    """
    of = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    cell = of * bins + (((values >> U64(32)) * U64(bins)) >> U64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    least, full = np.zeros((len(begins) - 1, bins), U64), np.zeros((len(begins) - 1, bins), bool)
    least.ravel()[cell[first]], full.ravel()[cell[first]] = mix(values[first]), True
    filled, order = least.copy(), _donors(bins)
    rows, columns = np.nonzero(~full & full.any(1, keepdims=True))
    for turn in range(bins):
        if not len(rows):
            break
        donor = order[columns, turn]
        found = full[rows, donor]
        filled[rows[found], columns[found]] = mix(least[rows[found], donor[found]] + columns[found].astype(U64))
        rows, columns = rows[~found], columns[~found]
    low = (filled & U64((1 << bits) - 1)).astype(np.uint8)
    planes = np.unpackbits(low[:, :, None], axis=2, bitorder="little")[:, :, :bits]
    return np.packbits(planes.reshape(len(low), -1), axis=1, bitorder="little")


def fingerprints(texts: pa.Array) -> pa.Array:
    """Fingerprints of texts in base64; see ``fingerprint``."""
    batch, out = pa.RecordBatch.from_arrays([texts], ["text"]), []
    for rows in (batch.slice(i, ROWS) for i in range(0, len(batch), ROWS)):
        for part in parts(rows, "text", 1 << 21):
            data, offsets = text_bytes(part.column("text"))
            starts, _, first = word_spans(data, offsets)
            values, begins = shingles(word_hashes(data, starts, lower=True), first, WIDTH)
            out += [base64.b64encode(row).decode() if n else "" for row, n in zip(sketch(values, begins), np.diff(begins))]
    return pa.array(out, pa.string())


_fingerprint = F.arrow_udf(fingerprints, T.StringType())


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text's distinct five-word shingles, in base64.

    Words are lower-cased (A-Z only); a shorter text is one shingle.  Equal
    texts have equal fingerprints.  Null and blank texts have an empty one.
    """
    return _fingerprint(text.cast("string"))


def likenesses(a: pa.Array, b: pa.Array) -> pa.Array:
    """Likeness of the fingerprints in each row; see ``likeness``."""
    by_chance, out = 2.0 ** -BITS, np.zeros(len(a))
    for i, (x, y) in enumerate(zip(a.to_pylist(), b.to_pylist())):
        if x and y:
            differ = np.frombuffer(base64.b64decode(x), np.uint8) ^ np.frombuffer(base64.b64decode(y), np.uint8)
            bits = np.unpackbits(differ, bitorder="little").reshape(BINS, BITS)
            same = 1 - bits.any(1).mean()
            out[i] = max(0.0, (same - by_chance) / (1 - by_chance))
        else:
            out[i] = (x or "") == (y or "")
    return pa.array(out)


_likeness = F.arrow_udf(likenesses, T.DoubleType())


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the shingle sets behind two fingerprints.

    Bins whose few stored bits agree by chance are discounted.  Two empty
    fingerprints are alike, and an empty one is unlike any other.
    """
    return _likeness(a, b)

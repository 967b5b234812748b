"""Byte-level BPE encoding and decoding with numpy."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.llm.text_arrays import U64, mix

#: How texts are split before merging, as the rank files expect.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space in the sense of the split pattern.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with all that touches it, or white space; no match of SPLIT crosses the ends of one.
CHUNK = rf" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
NONE = np.uint32(0xFFFFFFFF)
#: Bytes of a piece from which a matrix row, rebuilt in each round, costs more than a heap.
LONG = 256
#: Chunks and pieces remembered by one encoder, about, and characters of the longest one that is.
REMEMBERED, LONGEST = 1 << 19, 64


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Ranks by token from a file with a base64 token and its rank on each line."""
    lines = spark.read.text(path).toArrow().column(0).to_pylist()
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class ByteBpe:
    """Encodes texts to token ids and back; ids are the ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.pattern, self.chunk = ranks, regex.compile(SPLIT), re.compile(CHUNK)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.uint32)
        pairs = [(ranks[t[:k]], ranks[t[k:]], i) for t, i in ranks.items() for k in range(1, len(t))
                 if t[:k] in ranks and t[k:] in ranks]
        left, right, merged = (np.array(x, U64) for x in zip(*pairs)) if pairs else (np.empty(0, U64),) * 3
        # An open-addressed hash table of the pairs that merge.
        self.mask = U64((1 << max(4, (4 * len(pairs)).bit_length())) - 1)
        self.keys = np.full(int(self.mask) + 1, ~U64(0))
        self.merged = np.full(int(self.mask) + 1, NONE)
        keys, at = left << U64(32) | right, np.arange(len(pairs))
        slot = mix(keys) & self.mask
        while len(at):
            free = self.keys[slot[at]] == ~U64(0)
            _, one = np.unique(slot[at], return_index=True)
            put = at[one[free[one]]]
            self.keys[slot[put]], self.merged[slot[put]] = keys[put], merged[put]
            at = at[self.keys[slot[at]] != keys[at]]
            slot[at] = (slot[at] + U64(1)) & self.mask
        #: Rank of the token that two bytes merge to, by both bytes.
        self.byte_pairs = self._lookup(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256)).reshape(256, 256)
        self.known: dict[str, bytes] = {}

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges to, or NONE."""
        keys = left.astype(U64) << U64(32) | right
        slot = mix(keys) & self.mask
        held = self.keys[slot]
        out = np.where(held == keys, self.merged[slot], NONE)
        going = np.flatnonzero((held != keys) & (held != ~U64(0)))
        keys, slot = keys[going], slot[going]
        while len(going):
            slot = (slot + U64(1)) & self.mask
            held = self.keys[slot]
            out[going[held == keys]] = self.merged[slot[held == keys]]
            on = (held != keys) & (held != ~U64(0))
            going, keys, slot = going[on], keys[on], slot[on]
        return out

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces of similar length: one padded row each.

        In each round every row merges its leftmost pair of least rank and
        closes the gap; rows without a pair to merge leave the matrix.
        """
        lengths = np.array([len(p) for p in pieces])
        width, done = int(lengths.max()), [None] * len(pieces)
        ids = np.full((len(pieces), width + 1), NONE)
        ranks, rows = np.full(ids.shape, NONE), np.arange(len(pieces))
        data, held = np.frombuffer(b"".join(pieces), np.uint8), np.arange(width + 1) < lengths[:, None]
        pairs = np.append(self.byte_pairs[data[:-1], data[1:]], NONE)
        pairs[np.cumsum(lengths) - 1] = NONE
        ids[held], ranks[held] = self.byte_ids[data], pairs
        while len(rows):
            best = ranks.argmin(1)
            each = np.arange(len(rows))
            least = ranks[each, best]
            for r in np.flatnonzero(least == NONE):
                done[rows[r]] = ids[r, :lengths[r]].tobytes()
            on = least != NONE
            if not on.all():
                rows, ids, ranks, lengths, best, least = (x[on] for x in (rows, ids, ranks, lengths, best, least))
            if not len(rows):
                break
            each = np.arange(len(rows))
            ids[each, best] = least
            stay = np.arange(ids.shape[1]) != best[:, None] + 1
            ids, ranks, lengths = ids[stay].reshape(len(rows), -1), ranks[stay].reshape(len(rows), -1), lengths - 1
            ranks[each, best] = self._lookup(ids[each, best], ids[each, best + 1])
            prior = np.maximum(best - 1, 0)
            ranks[each, prior] = np.where(best > 0, self._lookup(ids[each, prior], ids[each, best]), ranks[each, prior])
        return done

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece, in an order kept by a heap."""
        parts, end = [piece[i:i + 1] for i in range(len(piece))], len(piece)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        rank = lambda i: self.ranks.get(parts[i] + parts[after[i]]) if after[i] < end else None
        heap = [(r, i, len(parts[i]) + len(parts[after[i]])) for i in range(end) if (r := rank(i)) is not None]
        heapify(heap)
        while heap:
            r, i, size = heappop(heap)
            if parts[i] is None or after[i] == end or len(parts[i]) + len(parts[after[i]]) != size:
                continue
            j = after[i]
            parts[i], parts[j], after[i] = parts[i] + parts[j], None, after[j]
            if after[i] < end:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and (r := rank(k)) is not None:
                    heappush(heap, (r, k, len(parts[k]) + len(parts[after[k]])))
        return np.array([self.ranks[p] for p in parts if p is not None], "<u4").tobytes()

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of each piece of split text."""
        raw, out = [p.encode() for p in pieces], [None] * len(pieces)
        for i, p in enumerate(raw):
            if (whole := self.ranks.get(p)) is not None:
                out[i] = whole.to_bytes(4, "little")
        rest = sorted((i for i, x in enumerate(out) if x is None), key=lambda i: len(raw[i]))
        while rest:
            if len(raw[rest[0]]) > LONG:
                for i in rest:
                    out[i] = self._merge_long(raw[i])
                break
            width = max(len(raw[rest[0]]), 4) * 9 // 8
            n = next((k for k, i in enumerate(rest) if len(raw[i]) > width), len(rest))
            n = min(n, max(1, (1 << 20) // width))
            for i, ids in zip(rest[:n], self._merge([raw[i] for i in rest[:n]])):
                out[i] = ids
            rest = rest[n:]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; chunks and pieces met before are looked up."""
        chunks = [self.chunk.findall(t) for t in texts]
        if len(self.known) > REMEMBERED:  # forget the older half
            self.known = dict(islice(self.known.items(), len(self.known) // 2, None))
        known = self.known
        new = [c for c in set().union(*chunks) if c not in known]
        # A word of ASCII letters is one piece, with or without a space before it.
        split = {c: self.pattern.findall(c) for c in new if not (c.isascii() and c.lstrip(" ").isalpha())}
        pieces = list({p for c in new for p in split.get(c, (c,)) if p not in known})
        known.update(zip(pieces, self.encode_pieces(pieces)))
        for c, own in split.items():
            known[c] = b"".join([known[p] for p in own])
        out = [b"".join([known[c] for c in own]) for own in chunks]
        for c in (*split, *pieces):
            if len(c) > LONGEST:
                known.pop(c, None)
        return out

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids, packed as by ``encode``, stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _slices(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about a million characters, or one longer text."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > 1 << 20:
            yield texts[start:i]
            start, total = i, 0
        total += len(text)
    yield texts[start:]


def with_token_ids(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``token_ids``: the ids of ``text`` as little-endian 32-bit integers.

    ``ranks_path`` is a rank file that Spark can read.  Each match of the split
    pattern is encoded by itself, without special tokens.  A null or empty text
    has no ids.  An existing column of that name is replaced.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(ByteBpe(read_ranks(docs.sparkSession, ranks_path)))

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([ids for some in _slices([t or "" for t in texts.to_pylist()])
                         for ids in encoder.value.encode(some)], pa.binary())

    return docs.withColumn("token_ids", encode(F.col("text").cast("string")))


def with_decoded_text(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``: the bytes that the ids in ``token_ids`` stand for; null stays null."""
    encoder = docs.sparkSession.sparkContext.broadcast(ByteBpe(read_ranks(docs.sparkSession, ranks_path)))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([encoder.value.decode(x.as_buffer()) if x.is_valid else None for x in ids],
                        pa.binary())

    return docs.withColumn("decoded", decode("token_ids"))

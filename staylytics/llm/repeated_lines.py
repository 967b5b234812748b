"""Drop lines that many documents share."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.llm.seen_filters import seen_filters
from staylytics.llm.text_arrays import SPACES


def line_digest(line: bytes, min_chars: int) -> bytes | None:
    """128-bit digest of a line's key, or None if the key is too short.

    The key is the line without white space at its ends and with A-Z folded.
    """
    key = line.strip(SPACES)
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return blake2b(key.lower(), digest_size=16).digest()


def _as_hash(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "little")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Keep a line that occurs in ``min_docs`` documents in the last of them only.

    ``docs`` needs ``doc_id`` and ``text``.  Lines end at newlines.  Lines
    whose key (see ``line_digest``) has at least ``min_chars`` code points and
    is found in at least ``min_docs`` doc_ids are dropped everywhere but in the
    largest doc_id that holds them.  Returns the columns of ``docs`` with the
    lines left joined by newlines as ``text``, and n_lines (before dropping)
    and n_dropped, which replace columns of these names.

    A null or empty text is one empty line.  Rows that share a doc_id count as
    one document.  A null doc_id counts as the smallest one.

    The first pass counts line hashes in two fixed-size Bloom filters.  The
    second sends the digests of only those lines that the twice-seen filter
    holds to be counted exactly.
    """
    docs = docs.withColumn("__id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)))
    binary = docs.select("__id", F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                own = {line_digest(x, min_chars) for x in text.as_py().split(b"\n")} - {None}
                found += [int.from_bytes(d[:8], "little", signed=True) for d in own]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["hash"])

    twice = docs.sparkSession.sparkContext.broadcast(seen_filters(binary.mapInArrow(hashes, "hash long"))[1])

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc, text in zip(batch.column("__id").to_pylist(), batch.column("text")):
                own = {line_digest(x, min_chars) for x in text.as_py().split(b"\n")} - {None}
                own = [d for d in own if _as_hash(d) in twice.value]
                ids += [doc] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["__id", "line"])

    repeats = binary.mapInArrow(suspects, "__id long, line binary")
    common = (repeats.groupBy("line").agg(F.count_distinct("__id").alias("n"), F.max("__id").alias("last"))
              .where(F.col("n") >= min_docs))
    dropped = (repeats.join(common, "line").where("__id != last")
               .groupBy("__id").agg(F.collect_set("line").alias("__dropped")))

    @F.arrow_udf("struct<text: string, n_lines: long, n_dropped: long>")
    def keep(texts: pa.Array, drops: pa.Array) -> pa.Array:
        out = []
        for text, drop in zip(texts, drops):
            lines, drop = text.as_py().split(b"\n"), set(drop.as_py() or ())
            kept = [x for x in lines if line_digest(x, min_chars) not in drop] if drop else lines
            out.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
        text, n, gone = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(text, pa.string()), pa.array(n, pa.int64()), pa.array(gone, pa.int64())],
                                          ["text", "n_lines", "n_dropped"])

    kept = (docs.join(dropped, "__id", "left")
            .withColumn("__kept", keep(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"), "__dropped")))
    return (kept.withColumns({c: F.col(f"__kept.{c}") for c in ("text", "n_lines", "n_dropped")})
            .drop("__id", "__dropped", "__kept"))

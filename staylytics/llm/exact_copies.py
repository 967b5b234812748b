"""Find exact copies of texts across immutable snapshots and a new batch."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.llm.text_arrays import SPACES, U64, mix
from staylytics.session import new_run_folder

#: What copies have in common: the digest of the text, a second hash and its bytes.
GROUP = ["digest", "tag", "copy_text"]
#: Place of a document's length above its id when both are packed in one decimal.
LENGTH = "18446744073709551616"


class FuseFilter:
    """A static binary fuse filter of 64-bit keys with 8-bit fingerprints.

    Each key maps to three slots in neighbouring segments whose fingerprints
    combine to the key's own.  No key is ever missed; other values pass with a
    chance of 1 in 256.
    """

    def __init__(self, seed: int, segment: int, count: int, slots: np.ndarray):
        self.seed, self.segment, self.count, self.slots = seed, segment, count, slots

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = mix(keys + mix(np.array([self.seed + 1], U64)))
        at = (((h >> U64(32)) * U64(self.count * self.segment)) >> U64(32)).astype(np.int64)
        low = self.segment - 1
        second = (at + self.segment) ^ ((h >> U64(18)) & U64(low)).astype(np.int64)
        third = (at + 2 * self.segment) ^ (h & U64(low)).astype(np.int64)
        return np.stack([at, second, third], 1), (mix(h) & U64(255)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        n = max(len(keys), 2)
        segment = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
        size = n * max(1.125, 0.875 + 0.25 * math.log(1_000_000) / math.log(n))
        count, seed = max(1, math.ceil(size / segment) - 2), 0
        while True:
            made = cls(seed, segment, count, np.zeros((count + 2) * segment, np.uint8))
            if made._fill(keys):
                return made
            seed += 1

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys that are alone in a slot, layer by layer, then set slots in reverse."""
        places, prints = self._places(keys)
        held = np.bincount(places.ravel(), minlength=len(self.slots))
        owner = np.zeros(len(self.slots), np.int64)
        np.bitwise_xor.at(owner, places.ravel(), np.repeat(np.arange(len(keys)), 3))
        layers, left, slots = [], len(keys), np.arange(len(self.slots))
        while left:
            alone = slots[held[slots] == 1]
            own, first = np.unique(owner[alone], return_index=True)
            if not len(own):
                return False
            layers.append((own, alone[first]))
            slots = places[own].ravel()
            np.subtract.at(held, slots, 1)
            np.bitwise_xor.at(owner, slots, np.repeat(own, 3))
            slots, left = np.unique(slots), left - len(own)
        for own, slot in reversed(layers):
            self.slots[slot] = 0
            self.slots[slot] = prints[own] ^ np.bitwise_xor.reduce(self.slots[places[own]], axis=1)
        return True

    def has(self, keys: np.ndarray) -> np.ndarray:
        places, prints = self._places(keys)
        return np.bitwise_xor.reduce(self.slots[places], axis=1) == prints


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(d[8:16] for d in digests), U64)


def text_groups(docs: DataFrame) -> DataFrame:
    """One row for each distinct text of a batch, with copies and best.

    Texts are grouped by their bytes without white space, so equal digests are
    checked byte by byte.  ``best`` packs the length and id of the longest
    original, or the smallest doc_id among the longest.
    """
    rank = (F.length("text").cast("decimal(38,0)") * F.expr(f"cast({LENGTH} as decimal(20,0))")
            - F.coalesce("doc_id", F.lit(2**63 - 1)))
    return (docs.withColumn("best", rank.cast("decimal(38,0)")).groupBy(*GROUP)
            .agg(F.count("*").alias("copies"), F.max("best").alias("best")))


def write_snapshot(groups: DataFrame, folder: str, buckets: int) -> DataFrame:
    """Write a batch's distinct texts once, with one fuse filter for each digest bucket.

    Returns the filters.  Neither is changed later: a new batch makes a new
    snapshot.
    """
    groups.write.option("compression", "zstd").parquet(f"{folder}/texts")
    digests = groups.sparkSession.read.parquet(f"{folder}/texts").select(_bucket(buckets), "digest")

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        made = FuseFilter.build(_keys(rows["digest"]))
        return pd.DataFrame({"bucket": [key[0]], "seed": [made.seed], "segment": [made.segment],
                             "count": [made.count], "slots": [made.slots.tobytes()]})

    digests.groupBy("bucket").applyInPandas(build, "bucket long, seed long, segment long, count long, slots binary"
                                            ).write.parquet(f"{folder}/filters")
    return groups.sparkSession.read.parquet(f"{folder}/filters")


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")


def screened(digests: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The digests that a snapshot may hold: all that it does, and 1 in 256 others."""
    def screen(rows: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(held) or not len(rows):
            return rows[["digest"]][:0]
        f = held.iloc[0]
        made = FuseFilter(int(f["seed"]), int(f["segment"]), int(f["count"]), np.frombuffer(f["slots"], np.uint8))
        return rows[["digest"]][made.has(_keys(rows["digest"]))]

    return (digests.select(_bucket(buckets), "digest").groupBy("bucket")
            .cogroup(filters.groupBy("bucket")).applyInPandas(screen, "digest binary"))


def _seen_before(texts: DataFrame, old: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """Digest and tag of the texts that an earlier snapshot holds, byte for byte."""
    maybe = screened(texts, filters, buckets)
    return texts.select(*GROUP).join(maybe, "digest", "left_semi").join(old.select(*GROUP), GROUP).select("digest", "tag")


def exact_copies(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Say for each document which of its exact copies stays.

    ``docs`` needs ``doc_id`` and ``text``.  Texts are copies when they are
    equal without spaces, tabs, newlines, vertical tabs, form feeds and carriage
    returns.  The copy with the most code points stays, and among those the one
    with the smallest doc_id.  Returns one row for each row of ``docs``: doc_id,
    keep_id, group_size, kept and text_sha256, of the text without white space.

    Documents arrive in ``batches`` dealt by doc_id.  A batch is grouped by
    itself.  Its digests are screened by the filters of each earlier snapshot,
    and those that pass are joined with the snapshot's exact texts.

    A null text counts as empty.  Rows that repeat the doc_id and text of the
    row that stays are kept too.  A null doc_id comes after all others; if only
    such rows hold a text, all of them stay and keep_id is null.
    """
    spark: SparkSession = docs.sparkSession
    folder = new_run_folder(spark, "exact-copies")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text"),
                       F.translate(text, SPACES.decode(), "").alias("copy_text"))
    docs = docs.withColumns({
        "digest": F.unhex(F.sha2("copy_text", 256)), "tag": F.xxhash64("copy_text"),
        "batch": F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")})

    snapshots: list[tuple[DataFrame, DataFrame]] = []
    groups = []
    for batch in range(batches):
        filters = write_snapshot(text_groups(docs.where(F.col("batch") == batch)), f"{folder}/{batch}", buckets)
        texts = spark.read.parquet(f"{folder}/{batch}/texts")
        seen = [_seen_before(texts, old, screen, buckets).withColumn("origin", F.lit(i))
                for i, (old, screen) in enumerate(snapshots)]
        own = texts.select("digest", "tag", "copies", "best").withColumn("batch", F.lit(batch))
        if seen:
            first = reduce(DataFrame.union, seen).groupBy("digest", "tag").agg(F.min("origin").alias("origin"))
            own = own.join(first, ["digest", "tag"], "left")
        else:
            own = own.withColumn("origin", F.lit(None).cast("int"))
        groups.append(own.withColumn("origin", F.coalesce("origin", "batch")))
        snapshots.append((texts, filters))

    groups = reduce(DataFrame.unionByName, groups)
    total = groups.groupBy("digest", "tag", "origin").agg(
        F.sum("copies").alias("group_size"), F.max("best").alias("best"))
    # best = length * 2**64 - id, so the id is what is left of -best modulo 2**64.
    keep = total.withColumn("keep_id", (F.expr(f"pmod(9223372036854775808 - best, {LENGTH})") - F.expr("9223372036854775808")).cast("long"))
    named = groups.select("digest", "tag", "origin", "batch").join(keep, ["digest", "tag", "origin"])
    return (docs.select("doc_id", "digest", "tag", "batch").join(named, ["digest", "tag", "batch"])
            .select("doc_id", F.nullif("keep_id", F.lit(2**63 - 1)).alias("keep_id"), "group_size",
                    F.equal_null("doc_id", F.nullif("keep_id", F.lit(2**63 - 1))).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))

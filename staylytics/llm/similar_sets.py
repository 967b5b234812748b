"""Link documents whose word-shingle sets are similar, by partition signatures.

Sets of similar size that are similar enough differ in a bounded number of
shingles.  The domain of shingles is dealt into groups of parts.  With one group
more than half that number, two such sets differ in one shingle at most in some
group, so they agree on all of its parts but one.  Every set therefore emits, for
each group, one signature for each choice of all parts but one, and similar
sets share a signature.

Passages that many unrelated documents quote would make those share signatures
too.  So the domain leaves out shingles that are too common, as long as enough of
a set remains; leaving shingles out of both sets never makes them differ more.

Near copies share many signatures, and each would report the same link again.  So
signatures link kins, not sets: a kin is named by one rare shingle that most near
copies have in common, and two signatures of one kin make no link.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.llm.text_arrays import U64, mix, parts, shingles, text_bytes, word_hashes, word_spans
from staylytics.operators.graph import connected_components
from staylytics.session import new_run_folder

#: Shingles that the texts of one block of a family hold together, about.
BLOCK_SHINGLES = 1 << 20
#: Shingles are counted in regions of 2**16 slots, by their hashes' first bits.
REGIONS, SLOT_SHIFT = 512, U64(64 - 9 - 16)
#: Levels of commonness for each doubling of a slot's count.
STEPS = 8
#: Share of a set that a domain has to hold for the set to need no wider one.
ENOUGH = 0.4


def size_bands(largest: int, percent: int) -> list[tuple[int, int, int]]:
    """Overlapping bands (low, high, differ) of set sizes.

    Two sets whose similarity reaches ``percent`` lie together in at least one
    band, and in the last such band they differ in at most ``differ`` elements.
    Bands in which only equal sets can be that similar are left out.
    """
    bands, low = [], 1
    while low <= largest:
        high = max(low, low * 100**2 // percent**2)
        differ = (high + 1) * (100 - percent) // 100
        if differ:
            bands.append((low, high, differ))
        low = -(-percent * (high + 1) // 100)  # the smallest whose partners may exceed high
    return bands


class Commonness:
    """How common the shingles of each slot are, and the domains this makes.

    ``levels`` has 0 for slots counted once at most, and ``STEPS`` more for each
    doubling.  The first domain holds shingles hardly more common than the mean
    slot; each later one goes eight times further, and the last holds all.

    The levels may come as compressed regions, which are unpacked where they are
    first used, so that the driver never holds the whole table.
    """

    def __init__(self, levels: np.ndarray | list[bytes], mean: float):
        self._given = levels
        self.limits = STEPS * np.log2((mean + 4 * mean**0.5 + 8) * 8.0 ** np.arange(3))

    @cached_property
    def levels(self) -> np.ndarray:
        if isinstance(self._given, np.ndarray):
            return self._given
        return np.frombuffer(b"".join(map(zlib.decompress, self._given)), np.uint8)

    def of(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first domain that each shingle is in, and whether no other set has it."""
        level = self.levels[(values >> SLOT_SHIFT).astype(np.int64)]
        return np.searchsorted(self.limits, level), level == 0


def _group_signatures(values: np.ndarray, lone: np.ndarray, of: np.ndarray, sets: int, groups: int, width: int,
                      seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signature of each set, group and left-out part; whether it covers anything, and whether another set can share it.

    ``of`` is the set of each shingle.
    """
    dealt = mix(values + U64(seed))
    group, part = (dealt >> U64(32)) * U64(groups) >> U64(32), (dealt & U64(0xFFFFFFFF)) * U64(width) >> U64(32)
    cell = (of * groups + group.astype(np.int64)) * width + part.astype(np.int64)
    sums = np.zeros(sets * groups * width, U64)
    np.add.at(sums, cell, mix(dealt))
    held, alone = (np.bincount(c, minlength=len(sums)) for c in (cell, cell[lone]))
    rest = lambda x: (x := x.reshape(sets, groups, width)).sum(2, keepdims=True, dtype=x.dtype) - x
    place = np.arange(groups * width, dtype=U64).reshape(1, groups, width) + (U64(seed) << U64(32))
    return mix(rest(sums) + mix(place)), rest(held) > 0, rest(alone) == 0


def signatures(values: np.ndarray, begins: np.ndarray, percent: int, common: Commonness) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set and the index of the set each belongs to.

    A set goes through the domains from the narrowest on and stops at the first
    that holds ``ENOUGH`` of it.  A set similar to it holds nearly as much of that
    domain, so sets also emit signatures in earlier domains that hold a little less.

    A signature over parts that hold nothing would be shared by unrelated sets.  It
    is left out: there are some spare groups, so if no more groups than these
    have such signatures, similar sets still share another one.  A set with more
    of them goes on to the next domain, and in the last one it emits them all.

    A set of which other sets hold too little, all shingles taken together, is similar
    to none and has no signatures.
    """
    sizes, (domain, lone) = np.diff(begins), common.of(values)
    total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[begins])
    within = np.stack([total(domain <= d) for d in range(len(common.limits) + 1)])
    possible = 100 * total(~lone) >= percent * sizes
    least = max(0.0, ENOUGH * percent / 100 - (1 - percent / 100))
    out = [(np.empty(0, U64), np.empty(0, np.int64))]
    for number, (low, high, differ) in enumerate(size_bands(int(sizes.max(initial=0)), percent)):
        spare, width = 2 + differ // 8, 4 if high < 64 else 2
        groups, active = differ // 2 + 1 + spare, possible & (sizes >= low) & (sizes <= high)
        for d, held in enumerate(within):
            last = d == len(within) - 1
            sets = np.flatnonzero(active & (held >= least * sizes - 1e-6))
            step = max(1, (1 << 20) // high)
            for some in (sets[i:i + step] for i in range(0, len(sets), step)):
                n = sizes[some]
                at = np.repeat(begins[some] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                of, mine = np.repeat(np.arange(len(some)), n), domain[at] <= d
                found, covers, shared = _group_signatures(values[at[mine]], lone[at[mine]], of[mine], len(some), groups, width,
                                                          number * len(within) + d + 1)
                sparse = (~covers).any(2).sum(1) > spare
                active[some[~sparse & (held[some] >= ENOUGH * n)]] = False
                emit = shared & (covers | (sparse & last)[:, None, None])
                out.append((found[emit], some[np.nonzero(emit)[0]]))
    return tuple(np.concatenate(x) for x in zip(*out))


def kins(values: np.ndarray, begins: np.ndarray, keys: np.ndarray, common: Commonness) -> np.ndarray:
    """The least shingle of each set in the first domain that holds ``ENOUGH`` of it.

    Most near copies have the same one, and few other sets do.  In the wider
    domains many unrelated sets could, so a set that needs these has its own key.
    """
    found, (domain, _) = keys.copy(), common.of(values)
    for d in (1, 0):
        at = np.flatnonzero(domain <= d)
        first, end = np.searchsorted(at, begins[:-1]), np.searchsorted(at, begins[1:])
        enough = (end > first) & (end - first >= ENOUGH * np.diff(begins))
        found[enough] = values[at[first[enough]]].view(np.int64)  # shingles are sorted within a set
    return found


def _sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of a batch's texts, where each text's begin, and a key of each whole set."""
    data, offsets = text_bytes(batch.column("text"))
    starts, _, first = word_spans(data, offsets)
    values, begins = shingles(word_hashes(data, starts, lower=True), first, width)
    sums = np.concatenate([np.zeros(1, U64), np.cumsum(mix(values + U64(7)), dtype=U64)])
    return values, begins, mix(np.diff(sums[begins]) + np.diff(begins).astype(U64)).view(np.int64)


def shingle_sets(docs: DataFrame, width: int, common: Broadcast) -> DataFrame:
    """doc_id, n_shingles, set_key and kin; equal sets, and only they, share a key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in parts(b, "text")):
            values, begins, keys = _sets(part, width)
            kin = kins(values, begins, keys, common.value)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(begins)), pa.array(keys), pa.array(kin)],
                                             ["doc_id", "n_shingles", "set_key", "kin"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_key long, kin long")


def count_shingles(docs: DataFrame, width: int) -> Commonness:
    """Count how many sets hold the shingles of each slot.

    The table has a fixed size, 32 MB, and travels compressed.  Shingles that share
    a slot are counted together, which makes them look more common but never less.
    Spark adds up the slots region by region.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in parts(b, "text")):
            values, begins, keys = _sets(part, width)
            once = np.zeros(len(keys), bool)
            once[np.unique(keys, return_index=True)[1]] = True
            slots = np.sort(values[np.repeat(once, np.diff(begins))] >> SLOT_SHIFT)
            cuts = np.searchsorted(slots, np.arange(REGIONS + 1, dtype=U64) << U64(16))
            slots = slots.astype(np.uint16)
            rows = [(r, slots[i:j].tobytes()) for r, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.binary()))],
                                                 ["region", "slots"])

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.bincount(np.frombuffer(x, np.uint16), minlength=1 << 16) for x in rows["slots"])
        levels = np.minimum(STEPS * np.log2(np.maximum(counts, 1)), 255).astype(np.uint8)
        return pd.DataFrame({"region": [key[0]], "levels": [zlib.compress(levels, 1)], "total": [counts.sum()]})

    table, total = [zlib.compress(bytes(1 << 16), 1)] * REGIONS, 0
    counted = docs.select("text").mapInArrow(count, "region long, slots binary").groupBy("region")
    for region, levels, n in counted.applyInPandas(add, "region long, levels binary, total long").toLocalIterator():
        table[region] = bytes(levels)
        total += n
    return Commonness(table, total / (REGIONS << 16))


def _linked(found: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct signature with the least key that has it, and links of the other keys to that one."""
    order = np.lexsort((keys, found))
    found, keys = found[order], keys[order]
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    least = keys[np.flatnonzero(new)][np.cumsum(new) - 1] if len(found) else keys
    return found[new], keys[new], np.unique(np.stack([keys, least], 1)[keys != least], axis=0)


def _candidate_links(docs: DataFrame, width: int, percent: int, buckets: int, common: Broadcast) -> DataFrame:
    """Links from each kin to the smallest one it shares a signature with.

    Signatures travel packed, one binary per bucket and slice of a batch.  A
    bucket takes a range of signatures, of which 32 more bits are sent; a chance
    match only makes a family larger.  Of the kins in a slice that share a
    signature only one goes to the bucket; the others are linked to it on the spot,
    so a very common signature sends one entry a slice instead of one a document.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in parts(b, "text")):
            values, begins, keys = _sets(part, width)
            found, of = signatures(values, begins, percent, common.value)
            found, keys, local = _linked(found, kins(values, begins, keys, common.value)[of])
            bucket = ((found >> U64(40)) * U64(buckets) >> U64(24)).astype(np.int64)
            cuts, low = np.searchsorted(bucket, np.arange(buckets + 1)), found.astype(np.uint32)
            rows = [(b, low[i:j].tobytes(), keys[i:j].tobytes()) for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i]
            if len(local):
                rows.append((int(local[0, 0]) % buckets - buckets, local[:, 0].tobytes(), local[:, 1].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))],
                                                 ["bucket", "left", "right"])

    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        left, keys = b"".join(rows["left"]), np.frombuffer(b"".join(rows["right"]), np.int64)
        if key[0] < 0:  # links made on the spot
            links = np.unique(np.stack([np.frombuffer(left, np.int64), keys], 1), axis=0)
        else:
            links = _linked(np.frombuffer(left, np.uint32), keys)[2]
        return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})

    packed = docs.select("text").mapInArrow(pack, "bucket long, left binary, right binary")
    return packed.groupBy("bucket").applyInPandas(meet, "a long, b long").distinct()


def groups_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A group number for each set; sets that chains of similar ones connect share it.

    Every pair is judged by exact counts, unless the two are connected already.
    Sets of the largest group are left for last: once all others have been compared
    with every set, those need no turn of their own.
    """
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    by_value = np.argsort(column, kind="stable")
    owner = np.repeat(np.arange(len(sets)), sizes)[by_value]
    at = np.searchsorted(column[by_value], np.arange(len(values) + 1))
    repeats = np.diff(at)
    root, waiting, largest = np.arange(len(sets)), np.ones(len(sets), bool), -1
    while len(left := np.flatnonzero(waiting & (root != largest))):
        i = left[0]
        waiting[i] = False
        mine = column[begins[i]:begins[i + 1]]
        mine = mine[repeats[mine] > 1]
        n = repeats[mine]
        where = np.repeat(at[mine] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        common = np.bincount(owner[where], minlength=len(sets))
        near = np.flatnonzero((100 * common >= percent * (sizes[i] + sizes - common)) & (root != root[i]))
        if len(near):
            root[np.isin(root, root[near])] = root[i]
            largest = np.bincount(root).argmax()
    return root


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents that chains of similar shingle sets connect.

    ``docs`` needs ``doc_id`` and ``text``.  A document's set holds its distinct
    runs of ``width`` lower-cased words (A-Z only), or its whole word sequence
    if it is shorter.  Two documents are linked when ``100 * common >= percent *
    union``.  Returns one row for each input row: doc_id, n_shingles and
    component_id, the smallest doc_id that links lead to, its own included.

    Null and blank texts have no shingles and stay alone.  Rows that repeat a
    doc_id are judged each by its own text.  Rows with a null doc_id get the
    component of an equal set, if one has an id, and else null.  Other columns
    of ``docs`` are not read.  An empty table gives an empty result.

    Equal sets count as one from the start.  Sets of one kin, and kins that share
    signatures, form families, whose texts are compared in blocks of a bounded size.  The task that
    compares a family also finds its groups; only a family larger than a block is
    compared block against block, and its groups are then put together.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "similar-groups")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    common = spark.sparkContext.broadcast(count_shingles(docs, width))
    shingle_sets(docs, width, common).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    distinct = (sets.where("n_shingles > 0").groupBy("set_key")
                .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("kin").alias("kin")))

    families = connected_components(_candidate_links(docs, width, percent, buckets, common), "a", "b")
    common.destroy()  # the families are checkpointed and never need it again
    members = distinct.join(families, distinct.kin == families.node, "left").select(
        "set_key", "first_id", F.coalesce("component", "kin").alias("component"), "n")
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"), F.count("*").alias("sets")).where("sets > 1").drop("sets")
    # Block x meets every block, itself included, once: as (x, y) with x <= y.
    dealt = (members.join(blocks, "component")
             .withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks"))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select(F.col("first_id").alias("doc_id"), "set_key", "component",
                     F.least("block", "with").alias("x"), F.greatest("block", "with").alias("y"),
                     (F.col("blocks") == 1).alias("whole")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own = {}  # a repeated doc_id also brings texts with other sets
        for part in parts(pa.RecordBatch.from_pandas(rows[["set_key", "text"]], preserve_index=False), "text"):
            values, begins, keys = _sets(part, width)
            own |= {key: values[i:j] for key, wanted, i, j in zip(keys.tolist(), part.column("set_key").to_pylist(), begins[:-1], begins[1:])
                    if key == wanted}
        found = pd.DataFrame({"node": list(own), "whole": rows["whole"].iloc[0]})
        found["component"] = found.groupby(groups_within(list(own.values()), percent))["node"].transform("min")
        return found[found["node"] != found["component"]]

    (docs.join(dealt, "doc_id").groupBy("component", "x", "y")
     .applyInPandas(compare, "node long, whole boolean, component long").write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")
    found = links.where("whole").select("node", "component").union(
        connected_components(links.where("not whole"), "node", "component"))
    grouped = distinct.join(found, distinct.set_key == found.node, "left").select(
        "set_key", "first_id", F.coalesce("component", "set_key").alias("group"))
    named = grouped.join(grouped.groupBy("group").agg(F.min("first_id").alias("component_id")), "group").select("set_key", "component_id")
    return sets.join(named, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))

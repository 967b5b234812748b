"""A pair of Bloom filters: hashes seen at least once, and at least twice.

Both have a fixed size whatever the input, so they can be broadcast.  A filter
that fills up lets more hashes through; it never loses one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.llm.text_arrays import U64


class SeenFilter:
    """Bits of one filter; every hash has one bit in each of its equal shares."""

    def __init__(self, bits: int, shares: int, places: np.ndarray, words: np.ndarray):
        self.bits, self.shares = bits, shares
        self.words = np.zeros(shares * bits // 64, U64)
        self.words[places] = words.view(U64)

    def __contains__(self, item: int) -> bool:
        return all(int(self.words[(share * self.bits + at) >> 6]) >> (at & 63) & 1
                   for share in range(self.shares) for at in [(item >> 32 * share) & (self.bits - 1)])

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for share in range(self.shares):
            at = (hashes >> U64(32 * share)) & U64(self.bits - 1)
            word = self.words[(at >> U64(6)).astype(np.int64) + share * self.bits // 64]
            found &= (word >> (at & U64(63))) & U64(1) == 1
        return found


def seen_filters(hashes: DataFrame, bits: int = 1 << 26, shares: int = 2) -> tuple[SeenFilter, SeenFilter]:
    """Filters of the values of column ``hash`` seen once or more, and twice or more.

    ``bits``, a power of two up to 2**32, is the size of each of the ``shares``
    (1 or 2).  Spark counts each bit's hits, pre-aggregated before the shuffle,
    and packs 64 bits to a word; the words, ``shares * bits / 64`` at most,
    come to the driver.
    """
    bit = [F.shiftrightunsigned("hash", 32 * s).bitwiseAND(F.lit(bits - 1)) + F.lit(s * bits) for s in range(shares)]
    hits = (hashes.where("hash is not null").select(F.explode(F.array(*bit)).alias("bit"))
            .groupBy("bit").agg(F.count("*").alias("n")))
    flag = F.expr("shiftleft(1L, cast(bit & 63 as int))")
    table = (hits.groupBy(F.shiftright("bit", 6).alias("place"))
             .agg(F.bit_or(flag).alias("once"), F.bit_or(F.when(F.col("n") > 1, flag).otherwise(F.lit(0).cast("long"))).alias("twice"))
             .toArrow())
    place, once, twice = (c.to_numpy() for c in table.columns)
    return SeenFilter(bits, shares, place, once), SeenFilter(bits, shares, place, twice)

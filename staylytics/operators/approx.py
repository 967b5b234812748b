"""Approximate answers in one pass with bounded memory.

* distinct guests per country: HyperLogLog++ (``approx_count_distinct``);
* stay-length quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy-hitter guests: mergeable Misra-Gries summaries, one per partition,
  merged by a partially aggregated sum.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_guests_by_country(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    return fact.groupBy("country").agg(
        F.approx_count_distinct("guest_id", rsd).cast("double").alias("guests_estimate"))


def stay_length_quantiles(fact: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Values from the data with rank error at most n / accuracy."""
    days = F.col("stay_duration_days").cast("double")
    q = list(quantiles)
    est = fact.filter(F.col("stay_duration_days") > 0).agg(
        F.percentile_approx(days, q, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "stay_days")).select(
        F.element_at(F.array(*[F.lit(float(x)) for x in q]), F.col("i") + 1).alias("quantile"), "stay_days")


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest count from all."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Keys holding at least ``share`` of the rows, with counts within ``error`` x n.

    Each partition keeps k = 2/error counters (Misra-Gries), so every
    estimate undercounts by at most n / (k + 1) < (error/2) x n, summed over
    partitions.  Reporting keys whose estimate reaches (share - error/2) x n
    therefore returns every key at ``share`` or above, none below
    share - error/2, and estimates within ``error`` x n.
    """
    k = int(round(2.0 / error))

    def summarise(batches):
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            vc = pdf[key].dropna().astype("int64").value_counts()
            summary = _misra_gries(summary.add(vc, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({"k": summary.index.astype("int64"), "c": summary.values.astype("int64")})

    parts = df.select(key).mapInPandas(summarise, "k long, c long")
    # The row total comes from a plain count, so the summaries run only once.
    n = df.select(F.count("*")).scalar()
    merged = parts.groupBy("k").agg(F.sum("c").alias("c"))
    threshold = (F.lit(share) - F.lit(error / 2)) * n
    return (merged.filter(F.col("c") >= threshold)
            .select(F.col("k").alias(key), (F.col("c") + F.lit(0)).cast("long").alias("stays_estimate")))

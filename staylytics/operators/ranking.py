"""Distributed competition rank: rank = 1 + number of rows with a greater value.

A global ``rank()`` window puts every row in one task.  Here ranks are
computed on the distinct values instead (many rows may share one value, such
as a zero revenue), which are split into ranges by approximate quantiles.
Each range is ranked in its own task and shifted by the row count of the
ranges above it, a table with one row per range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylytics.operators.joins import DEFAULT_HOT_ROWS, HOT_ROWS_CONF, lookup_known_hot


def rank_desc(df: DataFrame, value: str, rank_col: str, ranges: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1 + count of rows with a strictly greater ``value``.

    Ties share a rank; a NULL value gets a NULL rank.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = (df.filter(F.col(value).isNotNull()).groupBy(value)
              .agg(F.count("*").alias("_n")))
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        bounds = values.select(F.percentile_approx(value, probs, 10_000)).scalar()
        values = (values.withColumn("_bounds", bounds)
                  .withColumn("_r", F.size(F.filter("_bounds", lambda b: b > F.col(value))))
                  .drop("_bounds"))
    else:
        values = values.withColumn("_r", F.lit(0))
    within = Window.partitionBy("_r").orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    values = values.withColumn("_above", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    offsets = values.groupBy("_r").agg(F.sum("_n").alias("_rn"))
    before = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.withColumn("_off", F.coalesce(F.sum("_rn").over(before), F.lit(0)))
    # One row per range: bounded by ``ranges``, so it is broadcast.
    ranked = (values.join(F.broadcast(offsets.select("_r", "_off")), "_r")
              .select(value, (F.lit(1) + F.col("_off") + F.col("_above")).cast("long").alias(rank_col)))
    # Values shared by many rows (a common zero revenue, say) are spread over
    # several tasks when ranks are joined back; the per-value counts above
    # already say which values those are.
    hot_rows = int(df.sparkSession.conf.get(HOT_ROWS_CONF, str(DEFAULT_HOT_ROWS)))
    hot = values.filter(F.col("_n") >= hot_rows).select(value)
    return lookup_known_hot(df, ranked, value, hot, "left")


def number_rows(df: DataFrame, order: list[Column], column: str, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``column``: the row's place in ``order``, from 1.

    The rows are dealt into ranges of the order, each sorted in a task of its
    own, and written by ``write``, which returns them as written.  A range's rows
    then move on by the sizes of the ranges before it.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = write(df.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                   .withColumn("_place", F.monotonically_increasing_id()))
    # The upper bits of such an id are the partition, the lower 33 the place in it.
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row per range: bounded by ``ranges``, so it is broadcast.
    return placed.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_before") + F.col("_place").bitwiseAND(F.lit(2**33 - 1)) + 1).alias(column))

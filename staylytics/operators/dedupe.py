"""One row per key, chosen by landing order.

``row_number() == 1`` over (key ORDER BY order) is planned with a partial
``WindowGroupLimit`` before the shuffle, so each input partition keeps at
most one row per key before anything moves: a key with millions of versions
is reduced map-side, as a partial aggregation would.  Columns a query never
reads are pruned below the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: str, order: str, descending: bool, keep_null_key: bool) -> DataFrame:
    if not keep_null_key:
        df = df.filter(F.col(key).isNotNull())
    o = F.col(order).desc() if descending else F.col(order).asc()
    w = Window.partitionBy(key).orderBy(o)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_landed(df: DataFrame, key: str, order: str = "ingest_seq",
                 keep_null_key: bool = False) -> DataFrame:
    """The row with the lowest ``order`` per non-NULL ``key``.

    Rows equal in ``order`` are exact copies, so any of them may be taken.
    """
    return _pick(df, key, order, False, keep_null_key)


def last_landed(df: DataFrame, key: str, order: str = "ingest_seq",
                keep_null_key: bool = False) -> DataFrame:
    """The row with the highest ``order`` per non-NULL ``key``."""
    return _pick(df, key, order, True, keep_null_key)


def distinct_versions(df: DataFrame, order: str = "ingest_seq") -> DataFrame:
    """Drop exact copies: rows equal in ``order`` are the same landed row."""
    return df.dropDuplicates([order])

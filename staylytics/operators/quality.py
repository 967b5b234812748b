"""Data-quality checks over landed stay rows.

The six checks are counted in a single aggregation pass.  Membership in the
guest and room masters is a salted lookup against their distinct keys, so a
hot guest or room does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from staylytics.operators.joins import hot_key_values, lookup

CHECK_NAMES = ["missing_guest", "missing_room", "null_checkin", "reversed_dates",
               "negative_total", "open_stays"]


def flag_known(df: DataFrame, dim: DataFrame, key: str, flag: str,
               hot: list | None = None) -> DataFrame:
    """Add boolean ``flag``: true when ``key`` is in ``dim`` (NULL keys are unknown)."""
    keys = dim.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return (lookup(df, keys, key, "left", hot=hot)
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def with_membership(stays: DataFrame, guests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Flag each stay row's guest and room as known or not.

    Hot keys are found on the stay rows themselves, before any join.
    """
    hot = hot_key_values(stays, ["guest_id", "room_id"])
    out = flag_known(stays, guests, "guest_id", "_guest_known", hot["guest_id"])
    return flag_known(out, rooms, "room_id", "_room_known", hot["room_id"])


def check_columns(variant: str = "worksheet") -> list:
    """Aggregate expressions for the six checks over rows with membership flags."""
    if variant == "worksheet":
        missing_guest = F.count_if(~F.col("_guest_known"))
        missing_room = F.count_if(~F.col("_room_known"))
    elif variant == "script":
        # Distinct unknown ids, with NULL counted as one value when present.
        missing_guest = (F.count_distinct(F.when(~F.col("_guest_known"), F.col("guest_id")))
                         + F.max(F.when(F.col("guest_id").isNull(), 1).otherwise(0)))
        missing_room = (F.count_distinct(F.when(~F.col("_room_known"), F.col("room_id")))
                        + F.max(F.when(F.col("room_id").isNull(), 1).otherwise(0)))
    else:
        raise ValueError(f"unknown variant {variant!r}")
    return [
        F.coalesce(missing_guest, F.lit(0)).cast("long").alias("missing_guest"),
        F.coalesce(missing_room, F.lit(0)).cast("long").alias("missing_room"),
        F.count_if(F.col("checkin_ts").isNull()).alias("null_checkin"),
        F.count_if(F.col("checkout_ts") < F.col("checkin_ts")).alias("reversed_dates"),
        F.count_if(F.col("total_amount") < 0).alias("negative_total"),
        F.count_if(F.col("checkout_ts").isNull()).alias("open_stays"),
    ]


def quality_counts(stays: DataFrame, guests: DataFrame, rooms: DataFrame,
                   variant: str = "worksheet") -> DataFrame:
    """One row with a column per check."""
    flagged = with_membership(
        stays.select("guest_id", "room_id", "checkin_ts", "checkout_ts", "total_amount"),
        guests, rooms)
    return flagged.agg(*check_columns(variant))


def quality_report(stays: DataFrame, guests: DataFrame, rooms: DataFrame,
                   variant: str = "worksheet") -> DataFrame:
    """Six rows of (check_name, issue_count); a zero count still has its row."""
    wide = quality_counts(stays, guests, rooms, variant)
    return wide.unpivot([], CHECK_NAMES, "check_name", "issue_count")


def valid_condition():
    return (F.col("_guest_known") & F.col("_room_known") & F.col("checkin_ts").isNotNull()
            & (F.col("total_amount") >= 0)).eqNullSafe(True)


def drop_invalid(stays: DataFrame, guests: DataFrame, rooms: DataFrame,
                 counted: Observation | None = None) -> DataFrame:
    """Keep rows with a known guest and room, a check-in and a total >= 0.

    A NULL total is dropped, reversed dates are kept, and repeated master rows
    never multiply stay rows.  ``counted`` learns how many rows were ``extracted``
    and ``dropped`` while the result is computed.
    """
    flagged = with_membership(stays, guests, rooms)
    if counted is not None:
        flagged = flagged.observe(counted, F.count("*").alias("extracted"),
                                  F.count_if(~valid_condition()).alias("dropped"))
    return flagged.filter(valid_condition()).drop("_guest_known", "_room_known")


def invalid_rows(stays: DataFrame, guests: DataFrame, rooms: DataFrame) -> DataFrame:
    return (with_membership(stays, guests, rooms).filter(~valid_condition())
            .drop("_guest_known", "_room_known"))


def unknown_guest_stays(stays: DataFrame, guests: DataFrame) -> DataFrame:
    return (flag_known(stays.select("ingest_seq", "stay_id", "guest_id"), guests, "guest_id", "_k")
            .filter(~F.col("_k")).drop("_k"))


def unknown_room_stays(stays: DataFrame, rooms: DataFrame) -> DataFrame:
    return (flag_known(stays.select("ingest_seq", "stay_id", "room_id"), rooms, "room_id", "_k")
            .filter(~F.col("_k")).drop("_k"))


def missing_ids(stays: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Distinct ``key`` values of stays absent from ``dim``, with their row counts."""
    flagged = flag_known(stays.select(key), dim, key, "_k").filter(~F.col("_k"))
    return flagged.groupBy(key).agg(F.count("*").alias("stays"))


def null_checkin_stays(stays: DataFrame) -> DataFrame:
    return stays.filter(F.col("checkin_ts").isNull()).select("ingest_seq", "stay_id", "status")


def reversed_date_stays(stays: DataFrame) -> DataFrame:
    return (stays.filter(F.col("checkout_ts") < F.col("checkin_ts"))
            .select("ingest_seq", "stay_id", "checkin_ts", "checkout_ts"))


def negative_total_stays(stays: DataFrame) -> DataFrame:
    return stays.filter(F.col("total_amount") < 0).select("ingest_seq", "stay_id", "total_amount")


def open_stays(stays: DataFrame) -> DataFrame:
    return stays.filter(F.col("checkout_ts").isNull()).select("ingest_seq", "stay_id", "status", "checkin_ts")

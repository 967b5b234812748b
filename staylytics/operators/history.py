"""How stay versions landed over time: versions, staleness and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions.expressions import date_literal
from staylytics.operators.dedupe import distinct_versions
from staylytics.schemas import STAY_DATA_COLUMNS


def stale_overwrites(stays: DataFrame) -> DataFrame:
    """Stays whose last landed version carries an older last_updated than an
    earlier version, so the stored state is stale.  One aggregation pass."""
    agg = (stays.filter(F.col("stay_id").isNotNull()).groupBy("stay_id").agg(
        F.max("ingest_seq").alias("final_ingest_seq"),
        F.max_by("last_updated", "ingest_seq").alias("final_last_updated"),
        F.max("last_updated").alias("max_last_updated")))
    stale = (F.col("max_last_updated").isNotNull()
             & (F.col("final_last_updated").isNull()
                | (F.col("final_last_updated") < F.col("max_last_updated"))))
    return agg.filter(stale)


def stay_version_history(stays: DataFrame) -> DataFrame:
    """Per stay: versions, first and last load, first and last status, status changes."""
    v = distinct_versions(stays.filter(F.col("stay_id").isNotNull())
                          .select("stay_id", "ingest_seq", "load_timestamp", "status"))
    w = Window.partitionBy("stay_id").orderBy("ingest_seq")
    v = v.withColumn("_prev", F.lag("status").over(w)).withColumn("_pos", F.row_number().over(w))
    step = (F.col("_pos") > 1) & ~F.col("status").eqNullSafe(F.col("_prev"))
    return v.groupBy("stay_id").agg(
        F.count("*").alias("versions"),
        F.min("load_timestamp").alias("first_load"),
        F.max("load_timestamp").alias("last_load"),
        F.min_by("status", "ingest_seq").alias("first_status"),
        F.max_by("status", "ingest_seq").alias("last_status"),
        F.count_if(step).alias("status_changes"))


def late_versions(stays: DataFrame) -> DataFrame:
    """Versions that landed after a newer version of the same stay.

    A row is late when its last_updated is earlier than the greatest
    last_updated among the stay's rows with a lower ingest_seq.
    """
    v = distinct_versions(stays.filter(F.col("stay_id").isNotNull())
                          .select("ingest_seq", "stay_id", "last_updated", "load_timestamp"))
    w = Window.partitionBy("stay_id").orderBy("ingest_seq").rowsBetween(Window.unboundedPreceding, -1)
    v = v.withColumn("max_seen_last_updated", F.max("last_updated").over(w))
    return (v.filter(F.col("last_updated") < F.col("max_seen_last_updated"))
            .select("ingest_seq", "stay_id", "last_updated", "max_seen_last_updated", "load_timestamp"))


def fact_history(stays: DataFrame) -> DataFrame:
    """Every state that nightly batches gave each stay, with the days it held.

    A batch is the rows landed on one date, of which the stay's first counts.
    ``valid_to`` is the date of the batch that changed the state, NULL for the
    current one; a batch that repeats the state begins no new period.  All steps
    share one shuffle and one sort by stay.
    """
    rows = (stays.filter(F.col("stay_id").isNotNull())
            .select("ingest_seq", F.to_date("load_timestamp").alias("valid_from"), *STAY_DATA_COLUMNS))
    landed = Window.partitionBy("stay_id").orderBy("valid_from", "ingest_seq")
    by_batch = Window.partitionBy("stay_id").orderBy("valid_from")
    state = F.struct(*[c for c in STAY_DATA_COLUMNS if c != "stay_id"])
    # The state before a stay's first batch is a NULL struct, which equals no other.
    batches = rows.withColumn("_before", F.lag("valid_from").over(landed)).filter(
        ~F.col("valid_from").eqNullSafe(F.col("_before")))
    periods = batches.withColumn("_old", F.lag(state).over(by_batch)).filter(~state.eqNullSafe(F.col("_old")))
    return periods.withColumn("valid_to", F.lead("valid_from").over(by_batch)).select(
        "stay_id", "valid_from", "valid_to", *[c for c in STAY_DATA_COLUMNS if c != "stay_id"])


def fact_as_of(history: DataFrame, day) -> DataFrame:
    """The stays as they stood after all batches up to ``day``, from the periods of ``fact_history``."""
    held = (F.col("valid_from") <= date_literal(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > date_literal(day)))
    return history.filter(held).select(*STAY_DATA_COLUMNS)

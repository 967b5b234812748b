"""Streaming jobs.  Each keeps its progress in a checkpoint, so a restart
neither loses nor repeats input, and each micro-batch writes its output
under its batch id, so a retried batch overwrites its own partial output.

Per-stay state (the last version seen) is a snapshot table numbered by batch
id.  A micro-batch reads the snapshot committed before it, compares its rows
with it in one JVM-side join and window, and commits the next snapshot, so
a retried batch sees exactly the state its first attempt saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylytics.operators import changes, quality
from staylytics.operators.dedupe import last_landed
from staylytics.sources import csv_feed, staging
from staylytics.streaming.sources import run_to_end

FACT_STREAM_COLUMNS = ["stay_id", "guest_id", "room_id", "checkin_ts", "checkout_ts",
                       "total_amount", "status", "last_updated", "ingest_seq"]


def _known_keys(dim: DataFrame, key: str, flag: str) -> DataFrame:
    return dim.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def validate_stream(stream: DataFrame, guests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Add ``_valid``: known guest and room, a check-in, a total >= 0 and a stay id.

    The masters are static; each micro-batch joins against their keys.
    """
    s = (stream.join(_known_keys(guests, "guest_id", "_guest_known"), "guest_id", "left")
         .join(_known_keys(rooms, "room_id", "_room_known"), "room_id", "left")
         .withColumn("_guest_known", F.coalesce("_guest_known", F.lit(False)))
         .withColumn("_room_known", F.coalesce("_room_known", F.lit(False))))
    return s.withColumn("_valid", quality.valid_condition() & F.col("stay_id").isNotNull())


def first_deliveries(batch: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """Rows whose ``ingest_seq`` no earlier micro-batch delivered, one for each number.

    The numbers are noted under the batch's id, so files may arrive in any
    order and a retried batch keeps the same rows.  The result is persisted.
    """
    rows = batch.dropDuplicates(["ingest_seq"])
    if batch_id > 0:
        seen = batch.sparkSession.read.parquet(f"{out_dir}/seen").filter(F.col("batch_id") < batch_id)
        rows = rows.join(seen.select("ingest_seq"), "ingest_seq", "left_anti")
    rows = rows.persist()
    rows.select("ingest_seq").write.mode("overwrite").parquet(f"{out_dir}/seen/batch_id={batch_id}")
    return rows


# -- fact upsert -----------------------------------------------------------------

def fact_upsert(stream: DataFrame, guests: DataFrame, rooms: DataFrame, out_dir: str) -> DataFrame:
    """Keep the fact current: invalid rows go to quarantine, and each stay keeps
    its valid row with the highest ingest_seq (so a re-delivered row changes
    nothing and a late stale row that landed last still wins)."""
    spark = stream.sparkSession
    table = f"{out_dir}/fact"

    def apply(batch: DataFrame, batch_id: int) -> None:
        checked = validate_stream(batch, guests, rooms)
        (checked.filter(~F.col("_valid")).select(*FACT_STREAM_COLUMNS)
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}"))
        newest = last_landed(checked.filter("_valid").select(*FACT_STREAM_COLUMNS), "stay_id")
        current = staging.read_before(spark, table, batch_id)
        if current is not None:
            both = current.unionByName(newest)
            newest = last_landed(both, "stay_id")
        staging.publish_snapshot(newest, table, version=batch_id)

    run_to_end(stream.writeStream.foreachBatch(apply), f"{out_dir}/_checkpoint")
    return staging.read_current(spark, table)


# -- audit rows with per-stay state -------------------------------------------------

def audit_changes_stream(stream: DataFrame, guests: DataFrame, rooms: DataFrame, out_dir: str) -> DataFrame:
    """Audit rows emitted as versions arrive; over the whole stream they equal
    the batch audit if they arrive in order.  A version delivered before gives
    no row; the first new version of a known stay is compared with its state."""
    spark = stream.sparkSession
    state_dir = f"{out_dir}/state"

    def apply(batch: DataFrame, batch_id: int) -> None:
        valid = first_deliveries(validate_stream(batch, guests, rooms).filter("_valid")
                                 .select("ingest_seq", "stay_id", "status", "total_amount"), out_dir, batch_id)
        prev = staging.read_before(spark, state_dir, batch_id)
        (changes.audit_changes(valid, prev)
         .write.mode("overwrite").parquet(f"{out_dir}/audit/batch_id={batch_id}"))
        newest = last_landed(valid, "stay_id").select("stay_id", "status", "total_amount")
        state = newest if prev is None else changes.upsert(prev, newest)
        staging.publish_snapshot(state, state_dir, version=batch_id)
        valid.unpersist()

    run_to_end(stream.writeStream.foreachBatch(apply), f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/audit").select(*AUDIT_COLUMNS)


AUDIT_COLUMNS = ["ingest_seq", "stay_id", "operation_type", "old_status", "new_status",
                 "old_total_amount", "new_total_amount"]


# -- late version alerts ---------------------------------------------------------------

def late_version_alerts(stream: DataFrame, out_dir: str) -> DataFrame:
    """Alert on versions older than one already seen for the same stay.

    The state keeps, per stay, the greatest last_updated seen so far; within a
    micro-batch a running maximum over earlier rows extends it.
    """
    spark = stream.sparkSession
    state_dir = f"{out_dir}/state"

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = first_deliveries(batch.filter(F.col("stay_id").isNotNull())
                               .select("ingest_seq", "stay_id", "last_updated", "load_timestamp"), out_dir, batch_id)
        prev = staging.read_before(spark, state_dir, batch_id)
        rows = new.withColumn("max_seen", F.lit(None).cast("date")) if prev is None else new.join(prev, "stay_id", "left")
        earlier = Window.partitionBy("stay_id").orderBy("ingest_seq").rowsBetween(Window.unboundedPreceding, -1)
        seen = F.greatest(F.col("max_seen"), F.max("last_updated").over(earlier))
        (rows.withColumn("max_seen_last_updated", seen)
         .filter(F.col("last_updated") < F.col("max_seen_last_updated"))
         .select("ingest_seq", "stay_id", "last_updated", "max_seen_last_updated", "load_timestamp")
         .write.mode("overwrite").parquet(f"{out_dir}/alerts/batch_id={batch_id}"))
        newest = rows.groupBy("stay_id").agg(F.greatest(F.max("max_seen"), F.max("last_updated")).alias("max_seen"))
        state = newest if prev is None else changes.upsert(prev, newest)
        staging.publish_snapshot(state, state_dir, version=batch_id)
        new.unpersist()

    run_to_end(stream.writeStream.foreachBatch(apply), f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/alerts").select(
        "ingest_seq", "stay_id", "last_updated", "max_seen_last_updated", "load_timestamp")


# -- arrivals per check-in date, corrected by later versions -------------------------------

def daily_arrivals(stream: DataFrame, out_dir: str) -> DataFrame:
    """Arrivals, revenue and cancellations per check-in date over the latest
    version of each stay.  Each micro-batch updates the per-stay state and
    recomputes only the dates it touched (old and new check-in dates)."""
    spark = stream.sparkSession
    state_dir, daily_dir = f"{out_dir}/stays", f"{out_dir}/daily"
    cols = ["stay_id", "checkin_date", "total_amount", "status", "ingest_seq"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.filter(F.col("stay_id").isNotNull())
                .select("stay_id", F.to_date("checkin_ts").alias("checkin_date"),
                        "total_amount", "status", "ingest_seq"))
        newest = last_landed(rows, "stay_id")
        prev = staging.read_before(spark, state_dir, batch_id)
        if prev is None:
            prev = spark.createDataFrame([], newest.schema)
        merged = last_landed(prev.unionByName(newest), "stay_id")
        state = staging.publish_snapshot(merged, state_dir, version=batch_id)
        touched = (prev.join(newest.select("stay_id"), "stay_id", "left_semi").select("checkin_date")
                   .unionByName(newest.select("checkin_date")).filter(F.col("checkin_date").isNotNull())
                   .distinct())
        fresh = (state.join(touched, "checkin_date", "left_semi").groupBy("checkin_date").agg(
            F.count("*").alias("arrivals"), F.sum("total_amount").alias("revenue"),
            F.count_if(F.col("status") == "Cancelled").alias("cancelled")))
        old = staging.read_before(spark, daily_dir, batch_id)
        daily = fresh if old is None else old.join(touched, "checkin_date", "left_anti").unionByName(fresh)
        staging.publish_snapshot(daily, daily_dir, version=batch_id)

    run_to_end(stream.writeStream.foreachBatch(apply), f"{out_dir}/_checkpoint")
    return staging.read_current(spark, daily_dir)


# -- quality counts per landing batch -------------------------------------------------------

def quality_counts_stream(stream: DataFrame, guests: DataFrame, rooms: DataFrame, out_dir: str) -> DataFrame:
    """Six data-quality counts per load date, kept as streaming aggregation state."""
    s = (stream.join(_known_keys(guests, "guest_id", "_guest_known"), "guest_id", "left")
         .join(_known_keys(rooms, "room_id", "_room_known"), "room_id", "left")
         .withColumn("_guest_known", F.coalesce("_guest_known", F.lit(False)))
         .withColumn("_room_known", F.coalesce("_room_known", F.lit(False))))
    counts = s.groupBy(F.to_date("load_timestamp").alias("load_date")).agg(
        F.count("*").alias("row_count"), *quality.check_columns("worksheet"))
    path = f"{out_dir}/counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        staging.publish_snapshot(batch, path, version=batch_id)

    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(write), f"{out_dir}/_checkpoint")
    return staging.read_current(stream.sparkSession, path)


# -- feed files ------------------------------------------------------------------------------

def csv_feed_ingest(stream: DataFrame, out_dir: str) -> DataFrame:
    """Ingest whole feed files as they arrive; bad lines go to quarantine with
    reasons, and a file seen in an earlier batch is skipped."""
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        lines = batch
        try:
            seen = (spark.read.parquet(f"{out_dir}/files")
                    .filter(F.col("batch_id") < batch_id).select("file_name"))
            lines = lines.join(seen, "file_name", "left_anti")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
        lines = lines.persist()
        parsed = csv_feed.parse_by_name(lines)
        tagged = parsed.withColumn("reasons", csv_feed.quarantine_reasons(parsed))
        (tagged.filter(F.size("reasons") > 0).select("file_name", "line_no", "reasons", "line")
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}"))
        (tagged.filter(F.size("reasons") == 0).select(*csv_feed.STAY_OUTPUT_COLUMNS)
         .write.mode("overwrite").parquet(f"{out_dir}/rows/batch_id={batch_id}"))
        (lines.select("file_name").distinct()
         .write.mode("overwrite").parquet(f"{out_dir}/files/batch_id={batch_id}"))
        lines.unpersist()

    run_to_end(stream.writeStream.foreachBatch(apply), f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/rows").select(*csv_feed.STAY_OUTPUT_COLUMNS)

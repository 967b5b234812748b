"""Row-validating load: invalid rows are dropped, the last landed version
wins, and every insert and change of status or total is audited.

Full and incremental runs share this code; an incremental run loads only
rows updated after a cutoff, appends them to stay staging and upserts them
into the existing fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.functions import expressions as X
from staylytics.operators import changes, dedupe, enrich, quality, reports
from staylytics.plans.worksheet import LoadResult, write_outputs
from staylytics.sources import staging
from staylytics.sources.load_tables import Load, LoadTables


def changed_since(stays: DataFrame, since) -> DataFrame:
    """Rows with last_updated strictly after ``since``; NULL dates are left out.

    With ``since`` None every row is kept.  The filter reaches the scan.
    """
    if since is None:
        return stays
    return stays.filter(F.col("last_updated") > X.date_literal(since))


def script_reports(fact: DataFrame, rooms: DataFrame, day) -> dict[str, DataFrame]:
    return {
        "daily_kpis": reports.daily_kpis_script(fact, rooms, day),
        "occupancy_summary": reports.occupancy_summary(fact, rooms, day, "script"),
        "room_type_performance": reports.room_type_performance_script(fact),
        "stay_duration": reports.stay_duration_profile(fact, with_buckets=False),
        "top_guests": reports.top_guests_script(fact),
    }


def bill_discrepancy_rows(valid: DataFrame, as_of) -> DataFrame:
    """Validated versions whose total differs from the recomputed bill by more than 1."""
    hours = X.hours_script("checkin_ts", "checkout_ts", as_of)
    nights = X.billable_nights(X.days_script(hours))
    expected = X.expected_total("room_rate", nights, "extra_charges", "discount_amount")
    return (valid.select("ingest_seq", "stay_id", "total_amount", expected.alias("expected_total"))
            .withColumn("difference", (F.col("total_amount") - F.col("expected_total")).cast("decimal(21,2)"))
            .filter(F.abs(F.col("difference")) > 1))


def run_load(stays: DataFrame, guests: DataFrame, rooms: DataFrame, tables: LoadTables, as_of, day,
             since=None, load: Load | None = None, load_ts=None, with_reports: bool = True) -> LoadResult:
    """Run the row-validating load into ``tables`` and return the merged fact.

    ``since`` makes it incremental: only rows updated after it are loaded.  They
    are appended to stay staging, which a full load replaces, and upserted into
    the fact there is.  Pass a ``load`` that has already begun to commit its
    other tables together with this one's, or to append to stay staging.
    """
    append = since is not None or load is not None
    load, load_ts = load or tables.begin(), load_ts or staging.run_timestamp()
    prior, log = tables.read("guest_stay"), tables.read("guest_stay_audit")
    batch = changed_since(stays, since)
    written = write_outputs(load, {
        "quality_report": quality.quality_report(batch, guests, rooms, "script"),
        "validated": quality.drop_invalid(batch, guests, rooms)})
    kept = written["validated"]
    # Rows of parquet files are counted from their footers, and observed metrics could count a repeated task twice.
    extracted = batch.count()
    written["dropped"] = load.replace("drop_counts", kept.sparkSession.createDataFrame(
        [(extracted, extracted - kept.count())], "extracted long, dropped long"))

    stay_rows = staging.stage_stays(kept, load_ts)
    source = enrich.fact_from_valid_script(kept, guests, rooms, as_of, load_ts, key_source=kept)
    written.update(staging.in_parallel({
        "bill_discrepancies": lambda: load.replace("bill_discrepancies", bill_discrepancy_rows(kept, as_of)),
        "stg_guest_master": lambda: load.replace("stg_guest_master", staging.stage_guests(guests, load_ts)),
        "stg_room_master": lambda: load.replace("stg_room_master", staging.stage_rooms(rooms, load_ts)),
        "stg_checkin_checkout": lambda: (load.append if append else load.replace)("stg_checkin_checkout", stay_rows)}))
    written["bill_discrepancy_count"] = load.replace(
        "bill_discrepancy_count", written["bill_discrepancies"].agg(F.count("*").alias("warnings")))
    fact = load.replace("guest_stay", changes.upsert_stored(
        prior, source, kept, lambda keys: load.replace("merged_keys", keys)))
    versions = dedupe.distinct_versions(kept.filter(F.col("stay_id").isNotNull()))
    written["audit_new"] = load.append("guest_stay_audit", changes.log_entries(changes.audit_changes(versions, prior), log))
    if with_reports:
        written.update(write_outputs(load, script_reports(fact, written["stg_room_master"], day)))
    load.commit()
    return LoadResult(fact=fact, tables=written)

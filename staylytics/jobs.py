"""Named jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the landing tables (``guest_master``,
``room_master``, ``stay_records``, ``stay_audit_log``, ``stay_csv_lines``).
The run parameters below are those of the standard nightly run; the
operators underneath take them as arguments.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staylytics.functions import expressions as X
from staylytics.operators import dedupe, enrich, quality, reports
from staylytics.sources import landing

# Load time of the nightly run: open stays are measured up to it.
AS_OF = "2026-01-01 06:00:00"
# Day of the daily KPI record and the one-day reports.
REPORT_DAY = "2025-06-15"
# Cutoff of the incremental run: rows updated strictly after it are loaded.
SINCE = "2025-10-01"


def _inputs(spark: SparkSession, root: str):
    return landing.stays(spark, root), landing.guests(spark, root), landing.rooms(spark, root)


def worksheet_fact(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The stay fact under the set-based rules, built lazily from the landing tables.

    Reports pass the fact columns they read, so unused dimensions are skipped.
    """
    stays, guests, rooms = _inputs(spark, root)
    return enrich.fact_worksheet(stays, guests, rooms, AS_OF, columns=columns)


def script_fact(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The stay fact under the row-by-row rules, built lazily from the landing tables."""
    stays, guests, rooms = _inputs(spark, root)
    return enrich.fact_script(stays, guests, rooms, AS_OF, columns=columns)


# Fact columns that reports read, by the dimension they come from.
STAY_ONLY = ["stay_id", "guest_id", "room_id", "checkin_ts", "checkout_ts", "stay_duration_days",
             "booking_source", "number_of_guests", "room_rate", "total_amount", "payment_mode",
             "status"]
WITH_ROOMS = STAY_ONLY + ["room_type"]
WITH_GUESTS = STAY_ONLY + ["guest_full_name", "country"]


# -- enrichment and deduplication ------------------------------------------------

def enrich_stays_worksheet(spark, root):
    """Every distinct landed stay version with guest name, room attributes and durations under the set-based rules."""
    stays, guests, rooms = _inputs(spark, root)
    return enrich.enrich_versions_worksheet(stays, guests, rooms, AS_OF).select(
        "ingest_seq", "stay_id", "guest_full_name", "room_type", "bed_type", "amenities",
        "stay_duration_hours", "stay_duration_days")


def enrich_stays_script(spark, root):
    """Every distinct landed stay version with guest name, room attributes and durations under the row-by-row rules."""
    stays, guests, rooms = _inputs(spark, root)
    return enrich.enrich_versions_script(stays, guests, rooms, AS_OF).select(
        "ingest_seq", "stay_id", "guest_full_name", "room_type", "bed_type", "amenities",
        "stay_duration_hours", "stay_duration_days")


def dedupe_guest_master(spark, root):
    """One row per guest id: its first landed row, unchanged."""
    return dedupe.first_landed(landing.guests(spark, root), "guest_id")


def dedupe_room_master(spark, root):
    """One row per room id: its first landed row, unchanged."""
    return dedupe.first_landed(landing.rooms(spark, root), "room_id")


def dedupe_stay_records(spark, root):
    """Current version of each stay: its last landed row, even when an older version landed last."""
    return dedupe.last_landed(landing.stays(spark, root), "stay_id")


def guest_full_names(spark, root):
    """Guest display names under both rules, per distinct guest row."""
    g = dedupe.distinct_versions(landing.guests(spark, root))
    return g.select("ingest_seq", "guest_id",
                    X.full_name_worksheet("first_name", "last_name").alias("full_name_worksheet"),
                    X.full_name_script("first_name", "last_name").alias("full_name_script"))


def stay_durations(spark, root):
    """Hours and days of every distinct stay version under both rounding rules; open stays run to the load time."""
    s = dedupe.distinct_versions(landing.stays(spark, root))
    hours = X.hours_script("checkin_ts", "checkout_ts", AS_OF)
    return (s.select("ingest_seq", "stay_id",
                     X.hours_worksheet("checkin_ts", "checkout_ts", AS_OF).alias("hours_worksheet"),
                     X.days_worksheet("checkin_ts", "checkout_ts", AS_OF).alias("days_worksheet"),
                     hours.alias("hours_script"))
            .withColumn("days_script", X.days_script(F.col("hours_script"))))


def _bills(stays: DataFrame) -> DataFrame:
    hours = X.hours_script("checkin_ts", "checkout_ts", AS_OF)
    nights = X.billable_nights(X.days_script(hours))
    return stays.select(
        "ingest_seq", "stay_id", "total_amount",
        nights.alias("billable_nights"),
        X.expected_total("room_rate", nights, "extra_charges", "discount_amount").alias("expected_total"))


def expected_bills(spark, root):
    """Recomputed bill of every distinct stay version: rate x billable nights + extras - discount."""
    s = dedupe.distinct_versions(landing.stays(spark, root))
    return _bills(s).select("ingest_seq", "stay_id", "billable_nights", "expected_total")


def bill_discrepancies(spark, root):
    """Validated versions whose total is off the recomputed bill by more than 1; the
    warning count is written, and the recorded totals are what gets loaded."""
    from staylytics.sources import staging
    stays, guests, rooms = _inputs(spark, root)
    valid = dedupe.distinct_versions(quality.drop_invalid(stays, guests, rooms))
    b = _bills(valid)
    diff = (F.col("total_amount") - F.col("expected_total")).cast("decimal(21,2)")
    out = _run_dir(spark, "bill_discrepancies")
    rows = staging.replace_table(
        b.withColumn("difference", diff).filter(F.abs(F.col("difference")) > 1)
        .select("ingest_seq", "stay_id", "total_amount", "expected_total", "difference"),
        f"{out}/discrepancies")
    staging.replace_table(rows.agg(F.count("*").alias("discrepant_rows")), f"{out}/warning_count")
    return rows


# -- the fact tables --------------------------------------------------------------

def in_house_stays_on_day(spark, root):
    """Fact stays in house on the report day."""
    return reports.in_house_on(worksheet_fact(spark, root, STAY_ONLY), REPORT_DAY).select(
        "stay_id", "room_id", "guest_id", "checkin_ts", "checkout_ts", "status", "total_amount")


def arrivals_on_day(spark, root):
    """Fact stays checking in on the report day, whatever their status."""
    return reports.arrivals_on(worksheet_fact(spark, root, STAY_ONLY), REPORT_DAY).select(
        "stay_id", "room_id", "guest_id", "checkin_ts", "status", "total_amount")


# -- KPIs and reports ---------------------------------------------------------------

def daily_kpis_worksheet(spark, root):
    """KPI record of the report day over stays in house."""
    return reports.daily_kpis_worksheet(worksheet_fact(spark, root, STAY_ONLY), landing.rooms(spark, root), REPORT_DAY)


def daily_kpis_script(spark, root):
    """KPI record of the report day where revenue counts that day's arrivals."""
    return reports.daily_kpis_script(script_fact(spark, root, STAY_ONLY), landing.rooms(spark, root), REPORT_DAY)


def kpi_record_json(spark, root):
    """The worksheet KPI record packed into one JSON object for the report day."""
    return reports.kpi_record_json(daily_kpis_worksheet(spark, root), REPORT_DAY)


def occupancy_summary_worksheet(spark, root):
    """One-day occupancy and revenue summary over stays in house; undefined ratios are NULL."""
    return reports.occupancy_summary(worksheet_fact(spark, root, STAY_ONLY), landing.rooms(spark, root),
                                     REPORT_DAY, "worksheet")


def occupancy_summary_script(spark, root):
    """One-day occupancy and revenue summary over that day's arrivals."""
    return reports.occupancy_summary(script_fact(spark, root, STAY_ONLY), landing.rooms(spark, root),
                                     REPORT_DAY, "script")


def room_type_performance_worksheet(spark, root):
    """Bookings, rooms used, revenue, average rate and stay length per room type."""
    return reports.room_type_performance_worksheet(worksheet_fact(spark, root, WITH_ROOMS))


def room_type_performance_script(spark, root):
    """Bookings, rooms used, revenue and average rate per room type, missing sums as zero."""
    return reports.room_type_performance_script(script_fact(spark, root, WITH_ROOMS))


def stay_duration_worksheet(spark, root):
    """Length-of-stay profile with short, mid and long stay counts."""
    return reports.stay_duration_profile(worksheet_fact(spark, root, STAY_ONLY), with_buckets=True)


def stay_duration_script(spark, root):
    """Length-of-stay profile: average, shortest, longest and guest nights."""
    return reports.stay_duration_profile(script_fact(spark, root, STAY_ONLY), with_buckets=False)


def top_guests_worksheet(spark, root):
    """Ten highest-revenue guests with country, visits, average spend and stay length."""
    return reports.top_guests_worksheet(worksheet_fact(spark, root, WITH_GUESTS))


def top_guests_script(spark, root):
    """Ten highest-revenue guests with visits and average spend."""
    return reports.top_guests_script(script_fact(spark, root, WITH_GUESTS))


def booking_source_distribution(spark, root):
    """Bookings, revenue and share of bookings per booking source."""
    return reports.booking_source_distribution(worksheet_fact(spark, root, STAY_ONLY))


def payment_mode_analysis(spark, root):
    """Transactions, amount collected and average value per payment mode."""
    return reports.payment_mode_analysis(worksheet_fact(spark, root, STAY_ONLY))


def revenue_by_room_type(spark, root):
    """Total revenue per room type."""
    return reports.revenue_by_room_type(worksheet_fact(spark, root, WITH_ROOMS))


def revenue_by_guest_name(spark, root):
    """Total revenue per guest display name, namesakes merged, highest first."""
    return reports.revenue_by_guest_name(worksheet_fact(spark, root, WITH_GUESTS))


def guest_value_ranking(spark, root):
    """Every guest's stays, revenue, check-in range and revenue rank (ties share a rank)."""
    return reports.guest_value_ranking(worksheet_fact(spark, root, STAY_ONLY))


def country_revenue_summary(spark, root):
    """Stays, distinct guests, revenue and average stay length per guest country."""
    return reports.country_revenue_summary(worksheet_fact(spark, root, WITH_GUESTS))


def room_capacity_violations(spark, root):
    """Stays whose party is larger than the room's maximum occupancy."""
    return reports.room_capacity_violations(worksheet_fact(spark, root, STAY_ONLY), landing.rooms(spark, root))


def monthly_revenue_by_booking_source(spark, root):
    """Bookings, revenue and cancellations per check-in month and booking source."""
    return reports.monthly_revenue_by_booking_source(worksheet_fact(spark, root, STAY_ONLY))


def monthly_payment_mode_trend(spark, root):
    """Transactions, amount and average value per check-in month and payment mode."""
    return reports.monthly_payment_mode_trend(worksheet_fact(spark, root, STAY_ONLY))


# -- quality checks -------------------------------------------------------------------

def quality_report_worksheet(spark, root):
    """The six data-quality counts over all landed stay rows."""
    stays, guests, rooms = _inputs(spark, root)
    return quality.quality_report(stays, guests, rooms, "worksheet")


def quality_report_script(spark, root):
    """The six data-quality counts with unknown guests and rooms counted as distinct ids.

    The rows that pass are written for loading.
    """
    from staylytics.sources import staging
    stays, guests, rooms = _inputs(spark, root)
    staging.replace_table(quality.drop_invalid(stays, guests, rooms), f"{_run_dir(spark, 'quality_report_script')}/validated")
    return quality.quality_report(stays, guests, rooms, "script")


def unknown_guest_stays(spark, root):
    """Landed stay rows whose guest is NULL or missing from the guest master."""
    return quality.unknown_guest_stays(landing.stays(spark, root), landing.guests(spark, root))


def unknown_room_stays(spark, root):
    """Landed stay rows whose room is NULL or missing from the room master."""
    return quality.unknown_room_stays(landing.stays(spark, root), landing.rooms(spark, root))


def missing_guest_ids(spark, root):
    """Guest ids referenced by stays but absent from the guest master, with their row counts."""
    return quality.missing_ids(landing.stays(spark, root), landing.guests(spark, root), "guest_id")


def missing_room_ids(spark, root):
    """Room ids referenced by stays but absent from the room master, with their row counts."""
    return quality.missing_ids(landing.stays(spark, root), landing.rooms(spark, root), "room_id")


def null_checkin_stays(spark, root):
    """Landed stay rows without a check-in time."""
    return quality.null_checkin_stays(landing.stays(spark, root))


def reversed_date_stays(spark, root):
    """Landed stay rows checking out before they check in."""
    return quality.reversed_date_stays(landing.stays(spark, root))


def negative_total_stays(spark, root):
    """Landed stay rows with a negative total."""
    return quality.negative_total_stays(landing.stays(spark, root))


def open_stays(spark, root):
    """Landed stay rows without a check-out, whatever their status."""
    return quality.open_stays(landing.stays(spark, root))


def drop_invalid_stays(spark, root):
    """Valid stay rows; the number of dropped rows is written alongside."""
    from staylytics.sources import staging
    stays, guests, rooms = _inputs(spark, root)
    out = _run_dir(spark, "drop_invalid_stays")
    counted = Observation()
    kept = staging.replace_table(quality.drop_invalid(stays, guests, rooms, counted), f"{out}/kept")
    counts = (counted.get.get("extracted", 0), counted.get.get("dropped", 0))
    staging.replace_table(spark.createDataFrame([counts], "extracted long, dropped long"), f"{out}/drop_counts")
    return kept


def changed_since_stays(spark, root):
    """Landed stay rows updated strictly after the incremental cutoff."""
    s = landing.stays(spark, root)
    return s.filter(F.col("last_updated") > X.date_literal(SINCE))


# -- stay feed files ------------------------------------------------------------------

def csv_feed_by_name(spark, root):
    """Typed stay rows of the feed files; per-file counts of unparseable values are written."""
    from staylytics.sources import csv_feed, staging
    from staylytics.schemas import STAY_DATA_COLUMNS
    out = _run_dir(spark, "csv_feed_by_name")
    parsed = csv_feed.parse_by_name(landing.csv_lines(spark, root)).select(
        *csv_feed.STAY_OUTPUT_COLUMNS, *[f"bad_{c}" for c in STAY_DATA_COLUMNS])
    parsed = staging.replace_table(parsed, f"{out}/parsed")
    staging.replace_table(csv_feed.unparsed_counts(parsed), f"{out}/unparsed_counts")
    return parsed.select(*csv_feed.STAY_OUTPUT_COLUMNS)


def guest_csv_by_name(spark, root):
    """Typed guest rows of the guest extracts, written as the new guest staging table."""
    from staylytics.schemas import GUEST_EXTRACT
    from staylytics.sources import csv_feed, staging
    rows = csv_feed.master_rows(landing.read_table(spark, root, landing.GUEST_CSV_LINES), GUEST_EXTRACT)
    return staging.replace_table(rows, f"{_run_dir(spark, 'guest_csv_by_name')}/stg_guest_master")


def room_csv_by_name(spark, root):
    """Typed room rows of the room extracts, written as the new room staging table."""
    from staylytics.schemas import ROOM_EXTRACT
    from staylytics.sources import csv_feed, staging
    rows = csv_feed.master_rows(landing.read_table(spark, root, landing.ROOM_CSV_LINES), ROOM_EXTRACT)
    return staging.replace_table(rows, f"{_run_dir(spark, 'room_csv_by_name')}/stg_room_master")


def csv_feed_by_position(spark, root):
    """Positional bulk copy; rejected files (with their first failing line) and the
    accepted rows, as the new stay staging, are written."""
    from staylytics.sources import csv_feed, staging
    out = _run_dir(spark, "csv_feed_by_position")
    accepted, rejected = csv_feed.load_by_position(landing.csv_lines(spark, root))
    staging.replace_table(rejected, f"{out}/rejected_files")
    return staging.replace_table(accepted, f"{out}/stg_checkin_checkout")


def parse_feed_timestamps(spark, root):
    """Check-in, check-out and last-updated text of every feed line, each parsed on its own."""
    from staylytics.sources import csv_feed
    return csv_feed.timestamp_texts(landing.csv_lines(spark, root))


def feed_quarantine(spark, root):
    """Quarantined feed lines with reasons, written apart from the clean rows."""
    from staylytics.sources import csv_feed, staging
    out = _run_dir(spark, "feed_quarantine")
    parsed = csv_feed.parse_by_name(landing.csv_lines(spark, root))
    tagged = staging.replace_table(
        parsed.withColumn("reasons", csv_feed.quarantine_reasons(parsed))
        .select(*csv_feed.STAY_OUTPUT_COLUMNS, "reasons", "line"), f"{out}/parsed")
    staging.replace_table(tagged.filter(F.size("reasons") == 0).select(*csv_feed.STAY_OUTPUT_COLUMNS),
                          f"{out}/loaded")
    return staging.replace_table(
        tagged.filter(F.size("reasons") > 0).select("file_name", "line_no", "reasons", "line"),
        f"{out}/quarantine")


# -- day-range metrics -------------------------------------------------------------------

# Span of the daily series: every calendar day of the stays' check-in years.
SERIES_FIRST_DAY = "2023-01-01"
SERIES_LAST_DAY = "2025-12-31"


def daily_kpi_series(spark, root):
    """The daily KPI record for every day of the series span."""
    from staylytics.operators import intervals
    return intervals.daily_kpi_series(worksheet_fact(spark, root, STAY_ONLY), landing.rooms(spark, root),
                                      SERIES_FIRST_DAY, SERIES_LAST_DAY)


def approx_rooms_occupied_series(spark, root):
    """Estimated distinct occupied rooms for every day of the series span."""
    from staylytics.operators import intervals
    return intervals.approx_rooms_occupied_series(worksheet_fact(spark, root, STAY_ONLY),
                                                  SERIES_FIRST_DAY, SERIES_LAST_DAY)


def nightly_occupancy_by_room_type(spark, root):
    """Rooms, stays and guests occupying each night, per room type."""
    from staylytics.operators import intervals
    return intervals.nightly_occupancy_by_room_type(landing.stays(spark, root),
                                                    landing.rooms(spark, root), AS_OF)


def revpar_by_room_type_monthly(spark, root):
    """Room-nights sold, revenue, occupancy, ADR and RevPAR per month and room type."""
    from staylytics.operators import intervals
    return intervals.revpar_by_room_type_monthly(landing.stays(spark, root), landing.rooms(spark, root), AS_OF)


def overlapping_room_stays(spark, root):
    """Pairs of completed stays double-booked into one room, with the overlap in seconds."""
    from staylytics.operators import intervals
    return intervals.overlapping_room_stays(landing.stays(spark, root))


# -- loads, upserts and the audit trail ------------------------------------------------

def _run_dir(spark, job):
    from staylytics.session import new_run_folder
    return new_run_folder(spark, job)


def _load_tables(spark, root, job):
    """New load tables whose audit log starts as the landed one."""
    from staylytics.sources.load_tables import LoadTables
    tables = LoadTables(spark, _run_dir(spark, job))
    start = tables.begin()
    start.append("guest_stay_audit", landing.audit_log(spark, root))
    start.commit()
    return tables


def full_load_worksheet(spark, root):
    """Full set-based reload; returns the published fact."""
    from staylytics.plans import worksheet
    return worksheet.run_full_load(*_inputs(spark, root), _load_tables(spark, root, "full_load_worksheet"), AS_OF, REPORT_DAY).fact


def full_load_script(spark, root):
    """Row-validating full load; returns the published fact."""
    from staylytics.plans import script
    return script.run_load(*_inputs(spark, root), _load_tables(spark, root, "full_load_script"), AS_OF, REPORT_DAY).fact


def incremental_load_script(spark, root):
    """Incremental run after a full load of the rows not updated since the cutoff.

    Returns the fact rows of the stays in the incremental batch, as upserted.
    """
    from staylytics.plans import script
    stays, guests, rooms = _inputs(spark, root)
    tables = _load_tables(spark, root, "incremental_load_script")
    earlier = stays.filter(~(F.col("last_updated") > X.date_literal(SINCE))
                           | F.col("last_updated").isNull())
    script.run_load(earlier, guests, rooms, tables, AS_OF, REPORT_DAY)
    second = script.run_load(stays, guests, rooms, tables, AS_OF, REPORT_DAY, since=SINCE)
    return second.fact.join(second.tables["validated"].select("stay_id"), "stay_id", "left_semi")


# Run time of each load and, after the first, the day after which its rows were updated.
LOADS = [("2025-10-01 06:00:00", None), ("2025-11-01 06:00:00", "2025-09-30"),
         ("2025-12-01 06:00:00", "2025-10-31"), ("2026-02-01 06:00:00", "2025-11-30")]


def _repeated_loads(spark, root, tables, set_based=False):
    """Run all of ``LOADS`` into ``tables``; returns the audit rows they add, with the date of each one's load."""
    from staylytics.plans import script, worksheet
    stays, guests, rooms = _inputs(spark, root)
    added = []
    for at, since in LOADS:
        landed = stays.filter(F.col("load_timestamp") <= X.ts_literal(at))
        if set_based:
            done = worksheet.run_full_load(landed, guests, rooms, tables, AS_OF, REPORT_DAY, with_reports=False)
        else:
            done = script.run_load(landed, guests, rooms, tables, AS_OF, REPORT_DAY, since=since, with_reports=False)
        added.append(done.tables["audit_new"].withColumn("load_date", F.lit(at[:10]).cast("date")))
    return reduce(DataFrame.unionByName, added)


def audit_log_over_loads(spark, root):
    """Rows that a full load and three incremental ones add to the one audit log they share."""
    return _repeated_loads(spark, root, _load_tables(spark, root, "audit_log_over_loads")).select(
        "load_date", "ingest_seq", "audit_id", "stay_id", "operation_type", "old_status", "new_status",
        "old_total_amount", "new_total_amount", "changed_at", "changed_by")


def audit_backfill_over_loads(spark, root):
    """INSERT rows that four set-based full loads add to their one audit log, one for each stay not in it."""
    return _repeated_loads(spark, root, _load_tables(spark, root, "audit_backfill_over_loads"), set_based=True).select(
        "load_date", "audit_id", "stay_id", "operation_type", "old_status", "new_status",
        "old_total_amount", "new_total_amount", "changed_at", "changed_by")


def sql_tables_after_loads(spark, root):
    """Rows that SQL users see in each of the five tables after a full load and three incremental ones."""
    from staylytics.sources import catalog
    tables = _load_tables(spark, root, "sql_tables_after_loads")
    # Each run has a database of its own, named like its folder.
    database = f"stays_{tables.root.rsplit('/', 1)[-1]}"
    catalog.create_tables(spark, database, tables.root)
    _repeated_loads(spark, root, tables)
    names = catalog.create_tables(spark, database, tables.root)
    counts = " UNION ALL ".join(f"SELECT '{n.split('.')[1]}' AS table_name, count(*) AS row_count FROM {n}" for n in names)
    return spark.sql(counts)


def load_csv_extracts(spark, root):
    """Load the guest, room and stay extracts end to end; returns the fact."""
    from staylytics.plans import extracts
    from staylytics.sources.load_tables import LoadTables
    lines = (landing.read_table(spark, root, name) for name in (landing.GUEST_CSV_LINES, landing.ROOM_CSV_LINES, landing.CSV_LINES))
    return extracts.load_extracts(*lines, LoadTables(spark, _run_dir(spark, "load_csv_extracts")), AS_OF, REPORT_DAY).fact


def append_stay_staging(spark, root):
    """Stay staging after a full load (rows landed before the cutoff) and one appended batch."""
    from staylytics.sources import staging
    s = landing.stays(spark, root)
    path = f"{_run_dir(spark, 'append_stay_staging')}/stg_checkin_checkout"
    cols = ["stay_id", "guest_id", "room_id", "checkin_ts", "checkout_ts", "status",
            "total_amount", "last_updated", "ingest_seq", "load_timestamp"]
    full = s.filter(F.col("load_timestamp") < X.ts_literal("2025-10-01 00:00:00"))
    staging.replace_table(staging.stage_stays(full, staging.run_timestamp()).select(*cols), path)
    batch = s.filter(F.col("last_updated") > X.date_literal("2025-09-20"))
    staging.append_table(staging.stage_stays(batch, staging.run_timestamp()).select(*cols), path)
    return spark.read.parquet(path)


def stage_guest_master(spark, root):
    """Guest staging table: phone numbers as trimmed text, missing text blank-filled, load time stamped."""
    from staylytics.sources import staging
    path = f"{_run_dir(spark, 'stage_guest_master')}/stg_guest_master"
    return staging.replace_table(staging.stage_guests(landing.guests(spark, root), staging.run_timestamp()), path)


def stage_room_master(spark, root):
    """Room staging table: missing text blank-filled, load time stamped, repeats kept."""
    from staylytics.sources import staging
    path = f"{_run_dir(spark, 'stage_room_master')}/stg_room_master"
    return staging.replace_table(staging.stage_rooms(landing.rooms(spark, root), staging.run_timestamp()), path)


def staging_row_counts(spark, root):
    """Row count of each staging table after a full reload."""
    from staylytics.plans import worksheet
    from staylytics.sources import staging
    out = _run_dir(spark, "staging_row_counts")
    ts = staging.run_timestamp()
    stays, guests, rooms = _inputs(spark, root)
    tables = {
        "stg_guest_master": staging.replace_table(staging.stage_guests(guests, ts, blank_fill=False),
                                                  f"{out}/stg_guest_master"),
        "stg_room_master": staging.replace_table(staging.stage_rooms(rooms, ts, blank_fill=False),
                                                 f"{out}/stg_room_master"),
        "stg_checkin_checkout": staging.replace_table(staging.stage_stays(stays, ts),
                                                      f"{out}/stg_checkin_checkout"),
    }
    return worksheet.staging_row_counts(tables)


def upsert_stay_batch(spark, root):
    """Merge the stays landed from the cutoff on into the fact built from earlier rows."""
    from staylytics.operators import changes
    from staylytics.sources import staging
    stays, guests, rooms = _inputs(spark, root)
    cut = X.ts_literal("2025-10-01 00:00:00")
    target = enrich.fact_worksheet(stays.filter(F.col("load_timestamp") < cut), guests, rooms, AS_OF)
    source = enrich.fact_worksheet(stays.filter(F.col("load_timestamp") >= cut), guests, rooms, AS_OF)
    table = f"{_run_dir(spark, 'upsert_stay_batch')}/guest_stay"
    before = staging.publish_snapshot(target, table)
    merged = staging.publish_snapshot(changes.upsert(before, source), table)
    return merged.select("stay_id", "guest_id", "room_id", "checkin_ts", "checkout_ts",
                         "stay_duration_days", "total_amount", "status", "last_updated")


def _valid_versions(spark, root):
    stays, guests, rooms = _inputs(spark, root)
    return dedupe.distinct_versions(
        quality.drop_invalid(stays, guests, rooms).filter(F.col("stay_id").isNotNull()))


def audit_stay_changes(spark, root):
    """Audit rows of a row-validating load: INSERT per new stay, UPDATE per change of status or total.

    The rows are appended to the run's audit log and returned without their ids.
    """
    from staylytics.operators import changes
    return _appended_audit(_load_tables(spark, root, "audit_stay_changes"), changes.audit_changes(_valid_versions(spark, root))).select(
        "ingest_seq", "stay_id", "operation_type", "old_status", "new_status", "old_total_amount", "new_total_amount")


def _appended_audit(tables, rows):
    """Append rows to the audit log in a load of its own; returns them as written."""
    from staylytics.operators import changes
    load = tables.begin()
    written = load.append("guest_stay_audit", changes.log_entries(rows, tables.read("guest_stay_audit")))
    load.commit()
    return written


def assign_audit_ids(spark, root):
    """Ids for the audit rows of a load, above every id in the audit log."""
    from staylytics.operators import changes
    from staylytics.sources import staging
    path = f"{_run_dir(spark, 'assign_audit_ids')}/audit_pending"
    pending = staging.replace_table(changes.audit_changes(_valid_versions(spark, root)), path)
    return changes.assign_audit_ids(pending, landing.audit_log(spark, root)).select("ingest_seq", "audit_id")


def audit_backfill(spark, root):
    """INSERT rows for fact stays never audited, appended to the audit log with generated ids."""
    from staylytics.operators import changes
    tables = _load_tables(spark, root, "audit_backfill")
    missing = changes.audit_backfill(worksheet_fact(spark, root, STAY_ONLY), tables.read("guest_stay_audit"))
    return _appended_audit(tables, missing).select(
        "stay_id", "operation_type", "old_status", "new_status", "old_total_amount", "new_total_amount", "changed_at", "changed_by")


def unaudited_stays(spark, root):
    """Fact stays with no audit row at all."""
    from staylytics.operators import changes
    return changes.unaudited(worksheet_fact(spark, root, STAY_ONLY).select("stay_id"), landing.audit_log(spark, root))


def audit_reconciliation(spark, root):
    """Fact stays whose latest audit row disagrees with their current status or total."""
    from staylytics.operators import changes
    return changes.audit_reconciliation(worksheet_fact(spark, root, STAY_ONLY), landing.audit_log(spark, root))


def audit_activity_by_day(spark, root):
    """Audit rows, stays and rows without a stay per day and normalised operation."""
    a = landing.audit_log(spark, root)
    return (a.groupBy(F.to_date("changed_at").alias("change_date"),
                      X.normalise_code("operation_type").alias("operation"))
            .agg(F.count("*").alias("audit_rows"),
                 F.count_distinct("stay_id").alias("stays"),
                 F.count_if(F.col("stay_id").isNull()).alias("null_stay_rows")))


def load_counts(spark, root):
    """Row counts of one load under each rule set."""
    from staylytics.operators import changes
    stays, guests, rooms = _inputs(spark, root)
    ws_fact = worksheet_fact(spark, root, STAY_ONLY)
    rows, valid = F.count("*"), quality.valid_condition()

    def counts(df, **measures):
        """One pass over ``df`` for measures named variant_measure."""
        long = df.agg(*(m.alias(name) for name, m in measures.items())).unpivot([], list(measures), "name", "row_count")
        return long.select(F.split_part("name", F.lit("_"), F.lit(1)).alias("variant"),
                           F.split_part("name", F.lit("_"), F.lit(2)).alias("measure"), "row_count")

    return reduce(DataFrame.union, [
        counts(quality.with_membership(stays, guests, rooms),
               worksheet_extracted=rows, worksheet_dropped=F.lit(0).cast("long"), script_extracted=rows,
               script_dropped=F.count_if(~valid), script_enriched=F.count_if(valid),
               script_upserted=F.count_if(valid & F.col("stay_id").isNotNull())),
        counts(ws_fact, worksheet_enriched=rows, worksheet_upserted=rows, worksheet_fact=rows),
        counts(changes.audit_backfill(ws_fact, landing.audit_log(spark, root)), worksheet_audited=rows),
        counts(changes.audit_changes(_valid_versions(spark, root)), script_audited=rows),
        counts(script_fact(spark, root, STAY_ONLY), script_fact=rows)])


def batch_replay_worksheet(spark, root):
    """Fact after applying every nightly batch in order as a set-based merge."""
    from staylytics.plans import replay
    stays, guests, rooms = _inputs(spark, root)
    log = replay.write_batches(stays, _run_dir(spark, "batch_replay_worksheet"))
    state = replay.state_from_log(log, stays.columns)
    return enrich.enrich_rows_worksheet(state, guests, rooms, AS_OF, key_source=stays).select(
        "stay_id", "guest_id", "guest_full_name", "room_id", "room_type", "checkin_ts",
        "checkout_ts", "stay_duration_days", "booking_source", "total_amount", "payment_mode",
        "status", "last_updated")


def resume_after_stop(spark, root):
    """Audit rows of a restartable batch replay, one INSERT per stay."""
    from staylytics.plans import replay
    runner = replay.BatchReplay(landing.stays(spark, root), _run_dir(spark, "resume_after_stop"))
    runner.run(at_once=31)
    return runner.audit_rows().select("audit_id", "stay_id", "operation_type", "new_status",
                                      "new_total_amount", "changed_at")


def feed_merge_into_fact(spark, root):
    """Landed stay state with the clean feed rows applied on top, as a new snapshot."""
    from staylytics.plans import feed
    from staylytics.sources import staging
    merged = feed.merge_feed(landing.stays(spark, root), landing.csv_lines(spark, root))
    return staging.publish_snapshot(merged, f"{_run_dir(spark, 'feed_merge_into_fact')}/stay_state")


# -- version history ----------------------------------------------------------------------

def stale_overwrites(spark, root):
    """Stays whose last landed version is older than an earlier landed one."""
    from staylytics.operators import history
    return history.stale_overwrites(landing.stays(spark, root))


def stay_version_history(spark, root):
    """Per stay: versions, first and last load, first and last status, and status changes."""
    from staylytics.operators import history
    return history.stay_version_history(landing.stays(spark, root))


def stay_fact_history(spark, root):
    """Every state the stay fact has held and for how long, to read it as of any nightly batch."""
    from staylytics.operators import history
    return history.fact_history(landing.stays(spark, root))


# -- streaming ------------------------------------------------------------------------------

def _stream(spark, root, name):
    from staylytics.streaming.sources import landing_stream
    return landing_stream(spark, root, name)


def streaming_fact_upsert(spark, root):
    """Stay fact kept current from the landing stream, invalid rows quarantined."""
    from staylytics.streaming import jobs as sj
    return sj.fact_upsert(_stream(spark, root, landing.STAYS), landing.guests(spark, root),
                          landing.rooms(spark, root), _run_dir(spark, "streaming_fact_upsert"))


def streaming_audit_changes(spark, root):
    """Audit rows emitted as stay versions stream in."""
    from staylytics.streaming import jobs as sj
    return sj.audit_changes_stream(_stream(spark, root, landing.STAYS), landing.guests(spark, root),
                                   landing.rooms(spark, root), _run_dir(spark, "streaming_audit_changes"))


def streaming_daily_arrivals(spark, root):
    """Arrivals, revenue and cancellations per check-in date, maintained from the stream."""
    from staylytics.streaming import jobs as sj
    return sj.daily_arrivals(_stream(spark, root, landing.STAYS), _run_dir(spark, "streaming_daily_arrivals"))


def streaming_quality_counts(spark, root):
    """Data-quality counts per landing date, maintained from the stream."""
    from staylytics.streaming import jobs as sj
    return sj.quality_counts_stream(_stream(spark, root, landing.STAYS), landing.guests(spark, root),
                                    landing.rooms(spark, root), _run_dir(spark, "streaming_quality_counts"))


def streaming_csv_feed_ingest(spark, root):
    """Feed files ingested as they arrive; bad lines quarantined, repeated files skipped."""
    from staylytics.streaming import jobs as sj
    return sj.csv_feed_ingest(_stream(spark, root, landing.CSV_LINES), _run_dir(spark, "streaming_csv_feed_ingest"))


def streaming_late_version_alerts(spark, root):
    """Alerts for versions that land after a newer version of the same stay."""
    from staylytics.streaming import jobs as sj
    return sj.late_version_alerts(_stream(spark, root, landing.STAYS), _run_dir(spark, "streaming_late_version_alerts"))


# -- approximate, identity and learned queries ------------------------------------------------

def approx_stay_length_quantiles(spark, root):
    """Approximate median, 90th and 99th percentile of positive stay lengths."""
    from staylytics.operators import approx
    return approx.stay_length_quantiles(worksheet_fact(spark, root, STAY_ONLY))


def approx_distinct_guests_by_country(spark, root):
    """Approximate distinct guests per guest country."""
    from staylytics.operators import approx
    return approx.distinct_guests_by_country(worksheet_fact(spark, root, WITH_GUESTS))


def approx_top_guests(spark, root):
    """Guests holding at least 1% of fact stays, found in one pass with bounded memory."""
    from staylytics.operators import approx
    return approx.heavy_hitters(worksheet_fact(spark, root, STAY_ONLY).select("guest_id"), "guest_id")


def no_show_rate_by_source(spark, root):
    """No-show and cancellation rates per check-in month and booking source."""
    from staylytics.operators import bookings
    return bookings.no_show_rates(dedupe_stay_records(spark, root))


def booking_pace_by_month(spark, root):
    """How each arrival month fills up, by days before arrival."""
    from staylytics.operators import bookings
    return bookings.booking_pace(dedupe_stay_records(spark, root), landing.read_table(spark, root, landing.BOOKINGS))


def guest_return_rate(spark, root):
    """Share of persons who come back within 12 months of a finished stay."""
    from staylytics.operators import bookings
    return bookings.return_rate(dedupe_stay_records(spark, root), guest_identity_resolution(spark, root))


def guest_identity_resolution(spark, root):
    """Guest ids grouped into persons by shared email or identity number, transitively."""
    from staylytics.operators import identity
    from staylytics.session import shared_root
    shared_root(spark)
    return identity.resolve_identities(landing.guests(spark, root))


def guest_golden_records(spark, root):
    """One record per person with the latest known details and all stays, written as a table."""
    from staylytics.operators import identity
    from staylytics.sources import staging
    guests = landing.guests(spark, root)
    records = identity.golden_records(guests, guest_identity_resolution(spark, root), dedupe_stay_records(spark, root))
    return staging.replace_table(records, f"{_run_dir(spark, 'guest_golden_records')}/guest_golden_records")


def cancellation_propensity(spark, root):
    """Cancellation probability of each open booking from a model trained on finished stays."""
    from staylytics.operators import models
    from staylytics.sources import staging
    path = f"{_run_dir(spark, 'cancellation_propensity')}/booking_features"
    return models.cancellation_propensity(landing.stays(spark, root), lambda rows: staging.replace_table(rows, path))


def occupancy_forecast(spark, root):
    """Rooms occupied per room type and night for four weeks after the data ends."""
    from staylytics.operators import models
    return models.occupancy_forecast(nightly_occupancy_by_room_type(spark, root))

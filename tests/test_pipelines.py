"""End-to-end loads and the plans Spark builds for them."""

import tempfile

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from staylytics import jobs
from staylytics.operators import quality
from staylytics.plans import script, worksheet
from staylytics.sources import landing
from staylytics.sources.load_tables import LoadTables
from tests.conftest import data_dir

ROOT = "sf0.001"


def _rows(df, drop=("etl_load_timestamp",)):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def with_audit(spark, root):
    """Load tables whose audit log starts as the landed one."""
    tables = LoadTables(spark, tempfile.mkdtemp(prefix="loads-"))
    load = tables.begin()
    load.append("guest_stay_audit", landing.audit_log(spark, root))
    load.commit()
    return tables


def test_worksheet_load_publishes_fact_audit_and_reports(spark):
    root = data_dir(ROOT)
    stays, guests, rooms = landing.stays(spark, root), landing.guests(spark, root), landing.rooms(spark, root)
    audit = landing.audit_log(spark, root)
    res = worksheet.run_full_load(stays, guests, rooms, with_audit(spark, root), jobs.AS_OF, jobs.REPORT_DAY)
    assert _rows(res.fact) == _rows(jobs.worksheet_fact(spark, root))
    assert res.fact.filter(F.col("etl_load_timestamp").isNull()).count() == 0
    counts = {r.table_name: r.row_count for r in res.tables["staging_row_counts"].collect()}
    assert counts == {"stg_guest_master": guests.count(), "stg_room_master": rooms.count(),
                      "stg_checkin_checkout": stays.count()}
    new = res.tables["audit_new"]
    assert new.count() == jobs.unaudited_stays(spark, root).count()
    top = audit.agg(F.max("audit_id")).first()[0]
    assert new.filter(F.col("audit_id") <= top).count() == 0
    assert new.select("audit_id").distinct().count() == new.count()
    assert res.tables["room_type_performance"].count() > 0


def test_script_load_matches_lazy_fact_and_audit(spark):
    root = data_dir(ROOT)
    stays, guests, rooms = landing.stays(spark, root), landing.guests(spark, root), landing.rooms(spark, root)
    res = script.run_load(stays, guests, rooms, with_audit(spark, root), jobs.AS_OF, jobs.REPORT_DAY)
    assert _rows(res.fact) == _rows(jobs.script_fact(spark, root))
    got = sorted(r.ingest_seq for r in res.tables["audit_new"].collect())
    want = sorted(r.ingest_seq for r in jobs.audit_stay_changes(spark, root).collect())
    assert got == want


def test_incremental_run_returns_the_batch_as_upserted(spark):
    root = data_dir(ROOT)
    got = jobs.incremental_load_script(spark, root)
    stays, guests, rooms = landing.stays(spark, root), landing.guests(spark, root), landing.rooms(spark, root)
    from staylytics.operators import enrich
    want = enrich.fact_script(script.changed_since(stays, jobs.SINCE), guests, rooms, jobs.AS_OF)
    assert _rows(got) == _rows(want)


def test_staging_jobs(spark):
    root = data_dir(ROOT)
    stays = landing.stays(spark, root)
    appended = jobs.append_stay_staging(spark, root)
    before = stays.filter(F.col("load_timestamp") < F.lit("2025-10-01 00:00:00").cast("timestamp_ntz")).count()
    batch = stays.filter(F.col("last_updated") > F.lit("2025-09-20").cast("date")).count()
    assert appended.count() == before + batch
    g = jobs.stage_guest_master(spark, root)
    assert g.count() == landing.guests(spark, root).count()
    assert g.filter(F.col("first_name").isNull() | F.col("phone_number").isNull()).count() == 0
    assert g.filter(F.col("phone_number") != F.trim("phone_number")).count() == 0


def test_load_counts_add_up(spark):
    root = data_dir(ROOT)
    c = {(r.variant, r.measure): r.row_count for r in jobs.load_counts(spark, root).collect()}
    n = landing.stays(spark, root).count()
    assert c[("worksheet", "extracted")] == c[("script", "extracted")] == n
    assert c[("script", "dropped")] + c[("script", "enriched")] == n
    assert c[("worksheet", "fact")] == jobs.worksheet_fact(spark, root).count()
    assert c[("script", "fact")] == jobs.script_fact(spark, root).count()
    assert c[("worksheet", "dropped")] == 0


@pytest.mark.parametrize("condition", ["true", "false"])
def test_dropped_rows_are_counted_while_valid_rows_are_computed(spark, condition):
    root, counted = data_dir(ROOT), Observation()
    stays = landing.stays(spark, root).where(condition)
    kept = quality.drop_invalid(stays, landing.guests(spark, root), landing.rooms(spark, root), counted).collect()
    n = stays.count()
    assert counted.get.get("extracted", 0) == n
    assert counted.get.get("dropped", 0) == n - len(kept)


def test_plans_stay_on_the_jvm_and_push_filters(spark):
    root = data_dir(ROOT)
    plan = jobs.worksheet_fact(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    scan = jobs.changed_since_stays(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in scan and "last_updated" in scan


def test_fact_is_the_same_when_hot_guests_are_salted(spark):
    root = data_dir(ROOT)
    plain = _rows(jobs.worksheet_fact(spark, root))
    plain_script = _rows(jobs.script_fact(spark, root))
    from staylytics.operators import joins
    stays = landing.stays(spark, root)
    spark.conf.set("staylytics.skew.hotKeyRows", "50")
    spark.conf.set("staylytics.skew.sampleFraction", "1.0")
    try:
        hot = joins.hot_key_values(stays, ["guest_id", "room_id"])
        assert 10000000042 in hot["guest_id"]
        assert _rows(jobs.worksheet_fact(spark, root)) == plain
        assert _rows(jobs.script_fact(spark, root)) == plain_script
        report = jobs.quality_report_worksheet(spark, root).collect()
    finally:
        spark.conf.unset("staylytics.skew.hotKeyRows")
        spark.conf.unset("staylytics.skew.sampleFraction")
    assert sorted(report) == sorted(jobs.quality_report_worksheet(spark, root).collect())


def test_reports_do_not_depend_on_partitioning(spark):
    root = data_dir(ROOT)
    names = ["room_type_performance_worksheet", "guest_value_ranking", "daily_kpi_series",
             "nightly_occupancy_by_room_type", "overlapping_room_stays"]
    before = {n: sorted((tuple(r) for r in getattr(jobs, n)(spark, root).collect()), key=repr) for n in names}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        after = {n: sorted((tuple(r) for r in getattr(jobs, n)(spark, root).collect()), key=repr) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert before == after


def test_kpi_json_carries_the_kpi_values(spark):
    import json
    root = data_dir(ROOT)
    kpis = jobs.daily_kpis_worksheet(spark, root).first()
    rec = jobs.kpi_record_json(spark, root).first()
    assert str(rec.run_date) == jobs.REPORT_DAY
    got = json.loads(rec.kpi)
    assert set(got) == {"TotalRoomsAvailable", "RoomsOccupied", "OccupancyRatePct", "TotalRevenue",
                        "ActiveStays", "CheckInsToday", "AvgRevenuePerRoom"}
    assert got["TotalRoomsAvailable"] == kpis.total_rooms_available
    assert got["RoomsOccupied"] == kpis.rooms_occupied
    assert abs(got["OccupancyRatePct"] - kpis.occupancy_rate_pct) < 1e-9
    assert abs(got["TotalRevenue"] - float(kpis.total_revenue)) < 1e-6
    assert got["ActiveStays"] == kpis.active_stays and got["CheckInsToday"] == kpis.check_ins_today
    assert abs(got["AvgRevenuePerRoom"] - kpis.avg_revenue_per_room) < 1e-9

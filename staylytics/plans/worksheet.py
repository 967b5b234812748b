"""Set-based full reload: staging, checks, merge into the fact, audit backfill,
KPI record and six reports.

Repeated loads share one set of tables.  A load's staging, fact and audit rows
appear together when it is committed, so a stopped run leaves neither a fact
without its audit rows nor audit rows without their fact.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.operators import changes, enrich, quality, reports
from staylytics.sources import staging
from staylytics.sources.load_tables import Load, LoadTables


@dataclass
class LoadResult:
    fact: DataFrame
    tables: dict = field(default_factory=dict)


def staging_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) per staging table, all rows counted."""
    parts = [df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def worksheet_reports(fact: DataFrame, rooms: DataFrame, day) -> dict[str, DataFrame]:
    return {
        "daily_kpis": reports.daily_kpis_worksheet(fact, rooms, day),
        "occupancy_summary": reports.occupancy_summary(fact, rooms, day, "worksheet"),
        "room_type_performance": reports.room_type_performance_worksheet(fact),
        "stay_duration": reports.stay_duration_profile(fact, with_buckets=True),
        "top_guests": reports.top_guests_worksheet(fact),
        "booking_source_distribution": reports.booking_source_distribution(fact),
        "payment_mode_analysis": reports.payment_mode_analysis(fact),
    }


def write_outputs(load: Load, outputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write several results of one load side by side, each to a table of its own."""
    return staging.in_parallel({name: lambda name=name, df=df: load.replace(name, df) for name, df in outputs.items()})


def run_full_load(stays: DataFrame, guests: DataFrame, rooms: DataFrame, tables: LoadTables,
                  as_of, day, load_ts=None, with_reports: bool = True) -> LoadResult:
    """Run the set-based load into ``tables`` and return the merged fact.

    Staging is replaced and the stays are merged into the fact there is.  Every
    fact stay that the audit log does not know yet gets an INSERT row in it.
    """
    load_ts = load_ts or staging.run_timestamp()
    load, log = tables.begin(), tables.read("guest_stay_audit")
    stg = write_outputs(load, {
        "stg_guest_master": staging.stage_guests(guests, load_ts, blank_fill=False),
        "stg_room_master": staging.stage_rooms(rooms, load_ts, blank_fill=False),
        "stg_checkin_checkout": staging.stage_stays(stays, load_ts)})
    s, g, r = stg["stg_checkin_checkout"], stg["stg_guest_master"], stg["stg_room_master"]
    # Informational only: the checks gate nothing under these rules.
    written = write_outputs(load, {"staging_row_counts": staging_row_counts(stg),
                                   "quality_report": quality.quality_report(s, g, r, "worksheet")})
    source = enrich.fact_worksheet(s, g, r, as_of, load_ts)
    fact = load.replace("guest_stay", changes.upsert_stored(
        tables.read("guest_stay"), source, s, lambda keys: load.replace("merged_keys", keys)))
    written["audit_new"] = load.append("guest_stay_audit", changes.log_entries(changes.audit_backfill(fact, log), log))
    if with_reports:
        written.update(write_outputs(load, worksheet_reports(fact, r, day)))
        written["kpi_record"] = load.replace("kpi_record", reports.kpi_record_json(written["daily_kpis"], day))
    load.commit()
    return LoadResult(fact=fact, tables={**stg, **written})

"""Read the landing tables from a folder of parquet tables.

Each table lives at ``<root>/<name>.parquet``.  Readers return lazy
DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GUESTS = "guest_master"
ROOMS = "room_master"
STAYS = "stay_records"
AUDIT_LOG = "stay_audit_log"
CSV_LINES = "stay_csv_lines"
GUEST_CSV_LINES = "guest_csv_lines"
ROOM_CSV_LINES = "room_csv_lines"
BOOKINGS = "stay_bookings"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def guests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, GUESTS)


def rooms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ROOMS)


def stays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STAYS)


def audit_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, AUDIT_LOG)


def csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CSV_LINES)

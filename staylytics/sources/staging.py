"""Staging tables and published snapshots.

Staging tables are replaced (or appended to) with bulk writes.  A published
table is a folder of numbered snapshots plus a commit log: a snapshot counts
only once its number is in the log, so readers never see a half-written one
and a retried write simply overwrites its own folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from staylytics.functions import expressions as X
from staylytics.schemas import GUEST_TEXT_COLUMNS, ROOM_TEXT_COLUMNS


def run_timestamp() -> str:
    """The run time used for every load stamp of one run."""
    return dt.datetime.now().replace(microsecond=0).isoformat(sep=" ")


def stage_guests(guests: DataFrame, load_ts, blank_fill: bool = True) -> DataFrame:
    """Guest staging rows stamped with the load time; repeats and copies are kept.

    With ``blank_fill`` (row-by-row rules) phone numbers stay text trimmed of
    edge white space and missing text becomes ''.  Without it (set-based
    rules) rows are copied as landed.
    """
    out = guests
    if blank_fill:
        out = (out.withColumn("phone_number", X.strip_whitespace("phone_number"))
               .fillna("", subset=GUEST_TEXT_COLUMNS))
    return out.withColumn("load_timestamp", X.ts_literal(load_ts))


def stage_rooms(rooms: DataFrame, load_ts, blank_fill: bool = True) -> DataFrame:
    """Room staging rows: missing text becomes '' and the load time is stamped."""
    out = rooms.fillna("", subset=ROOM_TEXT_COLUMNS) if blank_fill else rooms
    return out.withColumn("load_timestamp", X.ts_literal(load_ts))


def stage_stays(stays: DataFrame, load_ts) -> DataFrame:
    """Stay staging rows as landed, stamped with the load time."""
    return stays.withColumn("load_timestamp", X.ts_literal(load_ts))


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` and return a reader over the written rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def in_parallel(actions: dict[str, Callable[[], DataFrame]], parallel: int = 4) -> dict[str, DataFrame]:
    """Run independent writes at once; Spark runs their jobs side by side."""
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
        return {name: f.result() for name, f in futures.items()}


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Snapshot numbers recorded in the table's commit log (a handful of rows)."""
    try:
        log = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{table_dir}/_commits")
        return sorted(r["version"] for r in log.select("version").distinct().collect())
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise


def write_snapshot(df: DataFrame, table_dir: str, version: int | None = None) -> tuple[int, DataFrame]:
    """Write ``df`` as the next snapshot of ``table_dir`` without committing it.

    Readers of the table do not see it until ``commit_snapshot``; a retry
    overwrites the same folder.  Returns the version and a reader over it.
    """
    spark = df.sparkSession
    if version is None:
        versions = committed_versions(spark, table_dir)
        version = (versions[-1] + 1) if versions else 0
    path = f"{table_dir}/v={version}"
    df.write.mode("overwrite").parquet(path)
    return version, spark.read.parquet(path)


def commit_snapshot(spark: SparkSession, table_dir: str, version: int) -> None:
    """Make a written snapshot the table's current one."""
    commit = spark.createDataFrame([(version, dt.datetime.now())], _COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(f"{table_dir}/_commits")


def publish_snapshot(df: DataFrame, table_dir: str, version: int | None = None) -> DataFrame:
    """Write ``df`` as a new snapshot of ``table_dir`` and commit it.

    Returns a reader over the committed snapshot.
    """
    version, reader = write_snapshot(df, table_dir, version)
    commit_snapshot(df.sparkSession, table_dir, version)
    return reader


def read_before(spark: SparkSession, table_dir: str, version: int) -> DataFrame | None:
    """The latest committed snapshot numbered below ``version``.

    A retried step reads the same input as its first attempt, even when that
    attempt already committed its own snapshot.
    """
    versions = [v for v in committed_versions(spark, table_dir) if v < version]
    if not versions:
        return None
    return spark.read.parquet(f"{table_dir}/v={versions[-1]}")


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest committed snapshot, or None for a table never published."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.parquet(f"{table_dir}/v={versions[-1]}")

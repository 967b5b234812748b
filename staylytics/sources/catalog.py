"""Register the staging, fact and audit tables in Spark's catalog.

The tables are external parquet tables over the folders that loads write, so
SQL users can query them by name.  Safe to repeat: existing tables are kept and
move on to what the last committed load left.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from staylytics.schemas import TABLE_SCHEMAS
from staylytics.sources.load_tables import LoadTables

#: Tables that keep the rows of many loads; SQL users see the number of each row's load as column ``load``.
GROWING = {"stg_checkin_checkout", "guest_stay_audit"}


def create_tables(spark: SparkSession, database: str, root: str) -> list[str]:
    """Create ``database`` and its five typed tables over the load tables under ``root``.

    Call this again after a load, and SQL users see its rows.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    tables, names = LoadTables(spark, root), []
    committed = tables.current()[1]
    for name, schema in TABLE_SCHEMAS.items():
        table, loads = f"{database}.{name}", committed.get(name, [])
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        if name in GROWING:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, load INT) USING parquet "
                      f"PARTITIONED BY (load) LOCATION '{tables.root}/{name}'")
            shown = {int(r[0].removeprefix("load=")) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
            for load in sorted(shown - set(loads)):
                spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (load = {load})")
            for load in sorted(set(loads) - shown):
                spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (load = {load}) LOCATION '{tables.folder(name, load)}'")
        else:
            location = tables.folder(name, loads[-1] if loads else -1)  # -1: a folder that no load writes
            spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{location}'")
            if loads:
                spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
        names.append(table)
    return names

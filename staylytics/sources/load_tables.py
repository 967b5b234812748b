"""Tables that repeated loads share, under one folder with one manifest.

Each load writes its rows into folders of its own, ``<root>/<table>/load=<n>``,
and is then committed by one small write that says which loads' rows each table
now consists of.  So all tables of a load appear at once, a load that stopped
half-way leaves nothing visible, and its retry has the same number and replaces
what it had written.  One load runs at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylytics.schemas import TABLE_SCHEMAS


class LoadTables:
    """Reader of the committed rows of all tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def current(self) -> tuple[int, dict[str, list[int]]]:
        """Number of the last committed load (-1 if none), and the loads whose rows each table has."""
        try:
            log = self.spark.read.schema("table_name string, loads array<int>, load int").parquet(f"{self.root}/_loads")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1, {}
        last = log.agg(F.max("load")).first()[0]
        if last is None:
            return -1, {}
        return last, {r["table_name"]: r["loads"] for r in log.where(F.col("load") == last).collect()}

    def folder(self, name: str, load: int) -> str:
        return f"{self.root}/{name}/load={load}"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The committed rows of a table, none if no load has written it.

        The five SQL tables have their known columns; others need a ``schema``.
        """
        schema = schema or TABLE_SCHEMAS[name]
        loads = self.current()[1].get(name)
        if not loads:
            return self.spark.range(1).where("false").select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        return self.spark.read.schema(schema).parquet(*(self.folder(name, n) for n in loads))

    def begin(self) -> Load:
        """Start the next load.  An uncommitted one before it is replaced."""
        last, loads = self.current()
        return Load(self, last + 1, loads)


class Load:
    """One load into the tables: write all of them, then commit."""

    def __init__(self, tables: LoadTables, number: int, loads: dict[str, list[int]]):
        self.tables, self.number, self._loads = tables, number, dict(loads)

    def _write(self, name: str, rows: DataFrame, kept: list[int]) -> DataFrame:
        path = self.tables.folder(name, self.number)
        rows.write.mode("overwrite").option("compression", "zstd").parquet(path)
        self._loads[name] = [*kept, self.number]
        return self.tables.spark.read.schema(rows.schema).parquet(path)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the whole table from this load on; returns them as written."""
        return self._write(name, rows, [])

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` to the table; returns them alone, as written."""
        return self._write(name, rows, [n for n in self._loads.get(name, []) if n != self.number])

    def commit(self) -> None:
        """Make everything that this load wrote visible."""
        rows = self.tables.spark.createDataFrame(list(self._loads.items()), "table_name string, loads array<int>")
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.tables.root}/_loads/load={self.number}")

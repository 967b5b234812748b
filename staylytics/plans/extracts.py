"""Load guest, room and stay CSV extracts end to end.

The lines of all files are parsed by header name and go through the
row-validating load.  Files have a landing order but no running number, so rows
are numbered by it: first by file name, then by line.  The stay files that have
been loaded are kept in a manifest, and a file that comes again unchanged is
left out; a corrected file of the same name is loaded anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylytics.operators.joins import lookup
from staylytics.operators.ranking import number_rows
from staylytics.plans import script
from staylytics.plans.worksheet import LoadResult
from staylytics.schemas import GUEST_COLUMNS, GUEST_EXTRACT, ROOM_COLUMNS, ROOM_EXTRACT, STAY_COLUMNS
from staylytics.sources import csv_feed
from staylytics.sources.load_tables import LoadTables

#: Lines that one file may have: numbers are file number * 2**LINE_BITS + line number.
LINE_BITS = 32
FILES = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("lines", T.LongType()),
                      T.StructField("digest", T.DecimalType(38, 0)), T.StructField("file_no", T.LongType())])


def file_list(lines: DataFrame) -> DataFrame:
    """One row for each file with its number of lines and a digest that no order of lines changes."""
    return lines.dropDuplicates(["file_name", "line_no"]).groupBy("file_name").agg(
        F.count("*").alias("lines"), F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).cast("decimal(38,0)").alias("digest"))


def landed(rows: DataFrame, files: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of extracts as landed rows, numbered in landing order."""
    numbered = lookup(rows, files.select("file_name", "file_no"), "file_name", "inner")
    return numbered.withColumns({
        "ingest_seq": F.shiftleft("file_no", LINE_BITS) + F.col("line_no"),
        "load_timestamp": F.localtimestamp()}).select(*columns)


def load_extracts(guest_lines: DataFrame, room_lines: DataFrame, stay_lines: DataFrame, tables: LoadTables,
                  as_of, day, load_ts=None) -> LoadResult:
    """Run the row-validating load over lines of extracts as (file_name, line_no, line).

    Guest and room extracts are complete and replace the masters of the load
    before.  Stay files hold new versions of stays: those that no committed load
    has taken are appended to staging and upserted into the fact.  Values that do
    not parse count as missing, which can make a row invalid but never stops the load.
    """
    load = tables.begin()

    def numbered(files: DataFrame, name: str) -> DataFrame:
        return number_rows(files, [F.asc("file_name")], "file_no", lambda df: load.replace(f"{name}_order", df))

    def master(lines: DataFrame, extract: dict, name: str, columns: list[str]) -> DataFrame:
        files = numbered(lines.select("file_name").distinct(), name)
        return load.replace(name, landed(csv_feed.master_rows(lines, extract), files, columns))

    known = tables.read("loaded_files", FILES)
    last = known.agg(F.coalesce(F.max("file_no"), F.lit(0))).first()[0]
    new = load.replace("extract_files", file_list(stay_lines)).join(known, ["file_name", "lines", "digest"], "left_anti")
    files = load.append("loaded_files", numbered(new, "stay_extract").withColumn("file_no", F.col("file_no") + last))
    new_lines = stay_lines.join(files.select("file_name"), "file_name", "left_semi")

    guests = master(guest_lines, GUEST_EXTRACT, "guest_extract", GUEST_COLUMNS)
    rooms = master(room_lines, ROOM_EXTRACT, "room_extract", ROOM_COLUMNS)
    stays = load.replace("stay_extract", landed(csv_feed.stays_by_name(new_lines), files, STAY_COLUMNS))
    return script.run_load(stays, guests, rooms, tables, as_of, day, load=load, load_ts=load_ts)

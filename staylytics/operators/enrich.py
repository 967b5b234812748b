"""Enrich stays with guest and room attributes and durations.

Two rule sets exist and give different answers on dirty data:

* worksheet (set-based): the first landed guest, room and stay row wins,
  names are space-trimmed with NULL propagating to 'Unknown', durations are
  whole seconds in decimals rounded half away from zero, and no row is
  dropped;
* script (row-by-row): invalid stays are dropped first, the last landed row
  wins, missing text is blank-filled, and durations are exact seconds in
  doubles rounded half to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.functions import expressions as X
from staylytics.operators.dedupe import distinct_versions, first_landed, last_landed
from staylytics.operators.joins import hot_key_values, lookup
from staylytics.operators.quality import drop_invalid
from staylytics.schemas import FACT_COLUMNS, MONEY

GUEST_FACT_COLUMNS = ["guest_full_name", "gender", "email", "city", "country"]
ROOM_FACT_COLUMNS = ["room_type", "bed_type", "floor_number", "amenities"]


# -- worksheet rules ---------------------------------------------------------

def guest_attributes_worksheet(guests: DataFrame) -> DataFrame:
    g = first_landed(guests.select("guest_id", "first_name", "last_name", "gender",
                                   "email", "city", "country", "ingest_seq"), "guest_id")
    return g.select("guest_id",
                    X.full_name_worksheet("first_name", "last_name").alias("guest_full_name"),
                    "gender", "email", "city", "country")


def room_attributes_worksheet(rooms: DataFrame) -> DataFrame:
    r = first_landed(rooms.select("room_id", "room_type", "bed_type", "floor_number",
                                  "amenities", "ingest_seq"), "room_id")
    return r.select("room_id", *ROOM_FACT_COLUMNS)


def _attach(stays: DataFrame, guest_attrs: DataFrame | None, room_attrs: DataFrame | None,
            key_source: DataFrame) -> DataFrame:
    """Attach guest and room attributes; hot keys come from the raw stay scan.

    A dimension passed as None is not joined: the lookups are left joins on
    unique keys, so leaving one out never changes which stay rows come out.
    """
    keys = [k for k, d in (("guest_id", guest_attrs), ("room_id", room_attrs)) if d is not None]
    if not keys:
        return stays
    hot = hot_key_values(key_source, keys)
    f = stays
    if guest_attrs is not None:
        f = lookup(f, guest_attrs, "guest_id", hot=hot["guest_id"])
    if room_attrs is not None:
        f = lookup(f, room_attrs, "room_id", hot=hot["room_id"])
    return f


def _needs(columns: list[str] | None) -> tuple[bool, bool]:
    if columns is None:
        return True, True
    return (any(c in GUEST_FACT_COLUMNS for c in columns),
            any(c in ROOM_FACT_COLUMNS for c in columns))


def _enrich_worksheet(stays: DataFrame, guests: DataFrame, rooms: DataFrame, as_of,
                      key_source: DataFrame, columns: list[str] | None = None) -> DataFrame:
    need_g, need_r = _needs(columns)
    f = _attach(stays, guest_attributes_worksheet(guests) if need_g else None,
                room_attributes_worksheet(rooms) if need_r else None, key_source)
    fills = {}
    if need_g:
        fills["guest_full_name"] = F.coalesce(F.col("guest_full_name"), F.lit("Unknown"))
    if need_r:
        fills.update({
            "room_type": F.coalesce(F.col("room_type"), F.lit("Unknown")),
            "bed_type": F.coalesce(F.col("bed_type"), F.lit("Unknown")),
            "amenities": F.coalesce(F.col("amenities"), F.lit("")),
        })
    fills["stay_duration_hours"] = X.hours_worksheet("checkin_ts", "checkout_ts", as_of)
    fills["stay_duration_days"] = X.days_worksheet("checkin_ts", "checkout_ts", as_of)
    return f.withColumns(fills)


def enrich_versions_worksheet(stays: DataFrame, guests: DataFrame, rooms: DataFrame,
                              as_of) -> DataFrame:
    """Every distinct landed stay version, enriched under the worksheet rules."""
    return _enrich_worksheet(distinct_versions(stays), guests, rooms, as_of, stays)


def enrich_rows_worksheet(rows: DataFrame, guests: DataFrame, rooms: DataFrame, as_of,
                          key_source: DataFrame | None = None) -> DataFrame:
    """Worksheet attributes and durations for stay rows already chosen (one per stay)."""
    key_source = rows if key_source is None else key_source
    return _enrich_worksheet(rows, guests, rooms, as_of, key_source)


def fact_worksheet(stays: DataFrame, guests: DataFrame, rooms: DataFrame, as_of,
                   load_ts=None, columns: list[str] | None = None) -> DataFrame:
    """The stay fact under the worksheet rules: one row per stay, first landed version.

    ``columns`` limits the output to those fact columns; a dimension none of
    them comes from is then not read at all.
    """
    cols = FACT_COLUMNS if columns is None else columns
    f = _enrich_worksheet(first_landed(stays, "stay_id"), guests, rooms, as_of, stays, cols)
    stamp = X.ts_literal(load_ts) if load_ts is not None else F.localtimestamp()
    return f.withColumn("etl_load_timestamp", stamp).select(*cols)


# -- script rules ------------------------------------------------------------

def guest_attributes_script(guests: DataFrame) -> DataFrame:
    g = last_landed(guests.select("guest_id", "first_name", "last_name", "gender",
                                  "email", "city", "country", "ingest_seq"), "guest_id")
    blank = {c: F.coalesce(F.col(c), F.lit("")) for c in ["gender", "email", "city", "country"]}
    return g.select("guest_id",
                    X.full_name_script("first_name", "last_name").alias("guest_full_name"),
                    *[blank[c].alias(c) for c in ["gender", "email", "city", "country"]],
                    F.lit(True).alias("_guest_known"))


def room_attributes_script(rooms: DataFrame) -> DataFrame:
    r = last_landed(rooms.select("room_id", "room_type", "bed_type", "floor_number",
                                 "amenities", "ingest_seq"), "room_id")
    return r.select("room_id",
                    F.coalesce("room_type", F.lit("")).alias("room_type"),
                    F.coalesce("bed_type", F.lit("")).alias("bed_type"),
                    "floor_number",
                    F.coalesce("amenities", F.lit("")).alias("amenities"),
                    F.lit(True).alias("_room_known"))


def _enrich_script(stays: DataFrame, guests: DataFrame, rooms: DataFrame, as_of,
                   key_source: DataFrame, columns: list[str] | None = None) -> DataFrame:
    need_g, need_r = _needs(columns)
    f = _attach(stays, guest_attributes_script(guests) if need_g else None,
                room_attributes_script(rooms) if need_r else None, key_source)
    hours = X.hours_script("checkin_ts", "checkout_ts", as_of)
    return (f.withColumn("stay_duration_hours", hours)
             .withColumn("stay_duration_days", X.days_script(F.col("stay_duration_hours"))))


def enrich_versions_script(stays: DataFrame, guests: DataFrame, rooms: DataFrame,
                           as_of) -> DataFrame:
    """Every distinct landed stay version, enriched under the script rules.

    Nothing is validated here, so unknown guests and rooms show 'Unknown'.
    """
    f = _enrich_script(distinct_versions(stays), guests, rooms, as_of, stays)
    unknown_guest = F.col("_guest_known").isNull()
    unknown_room = F.col("_room_known").isNull()
    return f.withColumns({
        "guest_full_name": F.when(unknown_guest, F.lit("Unknown")).otherwise(F.col("guest_full_name")),
        "room_type": F.when(unknown_room, F.lit("Unknown")).otherwise(F.col("room_type")),
        "bed_type": F.when(unknown_room, F.lit("Unknown")).otherwise(F.col("bed_type")),
        "amenities": F.when(unknown_room, F.lit("")).otherwise(F.col("amenities")),
    }).drop("_guest_known", "_room_known")


def fact_from_valid_script(valid: DataFrame, guests: DataFrame, rooms: DataFrame, as_of,
                           load_ts=None, key_source: DataFrame | None = None,
                           columns: list[str] | None = None) -> DataFrame:
    """Fact rows under the script rules from already validated stay rows.

    The last landed version of each stay wins.  ``key_source`` is a cheap
    plan with the same guest and room ids (the raw stay scan) used to find
    hot keys.
    """
    key_source = valid if key_source is None else key_source
    cols = FACT_COLUMNS if columns is None else columns
    f = _enrich_script(last_landed(valid, "stay_id"), guests, rooms, as_of, key_source, cols)
    stamp = X.ts_literal(load_ts) if load_ts is not None else F.localtimestamp()
    return (f.withColumns({
        "stay_duration_hours": F.col("stay_duration_hours").cast(MONEY),
        "stay_duration_days": F.col("stay_duration_days").cast(MONEY),
        "etl_load_timestamp": stamp,
    }).select(*cols))


def fact_script(stays: DataFrame, guests: DataFrame, rooms: DataFrame, as_of,
                load_ts=None, columns: list[str] | None = None) -> DataFrame:
    """The stay fact under the script rules: invalid rows dropped, last version wins.

    ``columns`` limits the output as in ``fact_worksheet``.
    """
    return fact_from_valid_script(drop_invalid(stays, guests, rooms), guests, rooms, as_of, load_ts,
                                  key_source=stays, columns=columns)

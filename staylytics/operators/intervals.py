"""Metrics over day ranges without expanding every stay into every day.

Counts and sums per day are running sums of per-day changes (+v on the first
day of a stay, -v on the day after its last).  Distinct rooms per day use the
same sweep over each room's merged islands, so a room with overlapping stays
counts once.  Every window here is ordered by day and holds at most one row
per day of the range per key, however many stays there are.

Distinct estimates from mergeable sketches cannot be swept, so they use
aligned blocks instead: a stay in house from day a to day b is covered by at
most two blocks per level (blocks of 1, 2, 4, ... days starting at multiples
of their size), the canonical segment-tree cover.  A day's estimate is the
union of the sketches of the blocks containing it, one per level.  An open
stay spanning three years becomes about twenty rows instead of a thousand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions import expressions as X
from staylytics.operators.dedupe import first_landed
from staylytics.schemas import IN_HOUSE_STATUSES, SUM_MONEY

# Levels 0..16: blocks up to 65,536 days, longer than any stay.
MAX_LEVEL = 16


def epoch_day(c) -> Column:
    """Days since 1970-01-01 of a date or timestamp."""
    return F.datediff(F.to_date(X.col_(c)), F.lit("1970-01-01").cast("date"))


def day_of(epoch: Column) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), epoch.cast("int"))


def _fdiv(a: Column, b: Column) -> Column:
    return F.floor(a / b).cast("long")


def dyadic_cover(start: Column, end: Column, max_level: int = MAX_LEVEL) -> Column:
    """array<struct<lvl, idx>>: maximal aligned blocks exactly covering [start, end].

    Block (lvl, idx) spans days idx * 2^lvl .. (idx + 1) * 2^lvl - 1.
    """
    def level(lvl: Column) -> Column:
        size = F.pow(F.lit(2), lvl).cast("long")
        first, last = _fdiv(start + size - 1, size), _fdiv(end + 1, size) - 1
        pfirst, plast = _fdiv(start + 2 * size - 1, 2 * size), _fdiv(end + 1, 2 * size) - 1

        def keep(i: Column) -> Column:
            parent = _fdiv(i, F.lit(2))
            return (i >= first) & (i <= last) & ~((parent >= pfirst) & (parent <= plast))
        cands = F.filter(F.array_distinct(F.array(first, last)), keep)
        return F.transform(cands, lambda i: F.struct(lvl.alias("lvl"), i.alias("idx")))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(max_level)), level))


def blocks(df: DataFrame, start: str, end: str) -> DataFrame:
    """One row per (input row, covering block); rows with start > end vanish."""
    return (df.filter(F.col(start) <= F.col(end))
            .withColumn("_b", F.explode(dyadic_cover(F.col(start), F.col(end))))
            .withColumn("lvl", F.col("_b.lvl")).withColumn("idx", F.col("_b.idx")).drop("_b"))


def days_to_blocks(days: DataFrame, day_col: str = "d") -> DataFrame:
    """Each day with every block containing it, one per level."""
    return (days.withColumn("lvl", F.explode(F.sequence(F.lit(0), F.lit(MAX_LEVEL))))
            .withColumn("idx", _fdiv(F.col(day_col), F.pow(F.lit(2), F.col("lvl")).cast("long"))))


def day_range(spark, first_day, last_day) -> DataFrame:
    """Every day of a parameter range as epoch days ``d``; its size is the range's."""
    a = F.lit(str(first_day)).cast("date")
    b = F.lit(str(last_day)).cast("date")
    return spark.range(1).select(F.explode(F.sequence(epoch_day(a), epoch_day(b))).alias("d"))


def in_house_blocks(fact: DataFrame, first_day, last_day) -> DataFrame:
    """Blocks of each stay's in-house days, clipped to [first_day, last_day].

    A stay is in house on day d when its check-in date <= d, its check-out is
    NULL or its check-out date >= d, and its status is CheckedIn/CheckedOut.
    """
    lo = epoch_day(F.lit(str(first_day)).cast("date"))
    hi = epoch_day(F.lit(str(last_day)).cast("date"))
    stays = (fact.filter(F.col("status").isin(IN_HOUSE_STATUSES) & F.col("checkin_ts").isNotNull())
             .select("room_id", "total_amount",
                     F.greatest(epoch_day("checkin_ts"), lo).alias("a"),
                     F.least(F.coalesce(epoch_day("checkout_ts"), hi), hi).alias("b")))
    return blocks(stays, "a", "b")


def merge_islands(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Union of each key's day intervals [a, b] as disjoint islands.

    Spans are first reduced to the longest per (keys, start day), so a key
    has at most one row per day of the range however many stays it has;
    the per-key window that follows is bounded by the range, not the data.
    """
    starts = spans.groupBy(*keys, "a").agg(F.max("b").alias("b"))
    w = Window.partitionBy(*keys).orderBy("a")
    prev_end = F.max("b").over(w.rowsBetween(Window.unboundedPreceding, -1))
    tagged = starts.withColumn("_new", F.when(prev_end.isNull() | (F.col("a") > prev_end + 1), 1).otherwise(0))
    tagged = tagged.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return tagged.groupBy(*keys, "_island").agg(F.min("a").alias("a"), F.max("b").alias("b")).drop("_island")


def sweep_events(spans: DataFrame, keys: list[str], values: dict) -> DataFrame:
    """Per (keys, day): the change of each running total, +v on day a and -v on day b + 1."""
    opening = spans.select(*keys, F.col("a").alias("day"), *[F.col(c).alias(n) for n, c in values.items()])
    closing = spans.select(*keys, (F.col("b") + 1).alias("day"), *[(-F.col(c)).alias(n) for n, c in values.items()])
    return opening.unionByName(closing).groupBy(*keys, "day").agg(*[F.sum(n).alias(n) for n in values])


def running_totals(calendar: DataFrame, events: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Running sums of the day changes over every calendar day (one window per key, ordered by day)."""
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    j = calendar.join(events, [*keys, "day"], "left")
    return j.select(*keys, "day", *[F.coalesce(F.sum(n).over(w), F.lit(0)).alias(n) for n in names])


def daily_kpi_series(fact: DataFrame, rooms: DataFrame, first_day, last_day) -> DataFrame:
    """The daily KPI record for every day of a range.

    Stay counts and revenue are running sums of per-day changes; distinct
    rooms are running sums over each room's merged in-house islands.  The
    calendar and every window are bounded by the number of days in the range.
    """
    spark = fact.sparkSession
    lo = epoch_day(F.lit(str(first_day)).cast("date"))
    hi = epoch_day(F.lit(str(last_day)).cast("date"))
    spans = (fact.filter(F.col("status").isin(IN_HOUSE_STATUSES) & F.col("checkin_ts").isNotNull())
             .select("room_id", F.coalesce(F.col("total_amount"), F.lit(0)).cast(SUM_MONEY).alias("total"),
                     F.lit(1).alias("one"),
                     F.greatest(epoch_day("checkin_ts"), lo).alias("a"),
                     F.least(F.coalesce(epoch_day("checkout_ts"), hi), hi).alias("b"))
             .filter(F.col("a") <= F.col("b")))
    stay_events = sweep_events(spans, [], {"active_stays": "one", "total_revenue": "total"})
    islands = merge_islands(spans.filter(F.col("room_id").isNotNull()), ["room_id"]).withColumn("one", F.lit(1))
    room_events = sweep_events(islands, [], {"rooms_occupied": "one"})
    calendar = day_range(spark, first_day, last_day).withColumnRenamed("d", "day")
    totals = running_totals(calendar, stay_events.join(room_events, "day", "full"), [],
                            ["active_stays", "total_revenue", "rooms_occupied"])
    arrivals = (fact.filter(F.col("checkin_ts").isNotNull())
                .groupBy(epoch_day("checkin_ts").alias("day")).agg(F.count("*").alias("check_ins_today")))
    out = (totals.join(arrivals, "day", "left")
           .withColumn("check_ins_today", F.coalesce("check_ins_today", F.lit(0)).cast("long"))
           .withColumn("total_rooms_available", rooms.select(F.count("*")).scalar())
           .withColumn("rooms_occupied", F.col("rooms_occupied").cast("long"))
           .withColumn("active_stays", F.col("active_stays").cast("long"))
           .withColumn("total_revenue", F.col("total_revenue").cast(SUM_MONEY)))
    return out.select(
        day_of(F.col("day")).alias("run_date"), "total_rooms_available", "rooms_occupied",
        X.safe_ratio(F.col("rooms_occupied"), F.col("total_rooms_available"), 100, 0).alias("occupancy_rate_pct"),
        "total_revenue", "active_stays", "check_ins_today",
        X.safe_ratio(F.col("total_revenue"), F.col("rooms_occupied"), 1, 0).alias("avg_revenue_per_room"))


def approx_rooms_occupied_series(fact: DataFrame, first_day, last_day, lg_k: int = 14) -> DataFrame:
    """Estimated distinct occupied rooms per day from mergeable HLL sketches.

    One sketch per block; a day's estimate is the union of the sketches of
    the blocks containing it.  Sketch unions ignore repeats, so no nesting
    cleanup is needed.
    """
    spark = fact.sparkSession
    pieces = in_house_blocks(fact, first_day, last_day).filter(F.col("room_id").isNotNull())
    sketches = pieces.groupBy("lvl", "idx").agg(F.hll_sketch_agg("room_id", lg_k).alias("sk"))
    days = days_to_blocks(day_range(spark, first_day, last_day))
    est = (days.join(sketches, ["lvl", "idx"], "left").groupBy("d")
           .agg(F.hll_union_agg("sk").alias("u")))
    return est.select(day_of(F.col("d")).alias("run_date"),
                      F.coalesce(F.hll_sketch_estimate("u"), F.lit(0)).cast("double").alias("rooms_occupied_estimate"))


def latest_updated_versions(stays: DataFrame, columns: list[str]) -> DataFrame:
    """Per stay, the row with the greatest last_updated (NULL lowest), ties to the highest ingest_seq."""
    order = F.struct(F.coalesce(F.col("last_updated"), F.lit("0001-01-01").cast("date")).alias("u"),
                     F.col("ingest_seq").alias("s"))
    return (stays.filter(F.col("stay_id").isNotNull()).groupBy("stay_id")
            .agg(*[F.max_by(c, order).alias(c) for c in columns if c != "stay_id"]))


def nightly_occupancy_by_room_type(stays: DataFrame, rooms: DataFrame, as_of) -> DataFrame:
    """Rooms, stays and guests occupying each night, per room type.

    A stay occupies nights from its check-in date up to the night before its
    end date; the end is the check-out, or ``as_of`` for an open stay.  Totals
    are running sums of per-night changes per room type; distinct rooms come
    from each room's merged islands.
    """
    cur = latest_updated_versions(stays, ["stay_id", "room_id", "checkin_ts", "checkout_ts",
                                          "status", "number_of_guests"])
    types = first_landed(rooms.select("room_id", "room_type", "ingest_seq"), "room_id").drop("ingest_seq")
    spans = (cur.filter(F.col("status").isin(IN_HOUSE_STATUSES) & F.col("checkin_ts").isNotNull())
             .join(types, "room_id", "left")
             .withColumn("room_type", F.coalesce("room_type", F.lit("Unknown")))
             .select("room_id", "room_type", F.lit(1).alias("one"),
                     F.coalesce(F.col("number_of_guests"), F.lit(0)).alias("party"),
                     epoch_day("checkin_ts").alias("a"),
                     (epoch_day(F.coalesce(F.col("checkout_ts"), X.ts_literal(as_of))) - 1).alias("b"))
             .filter(F.col("a") <= F.col("b")))
    stay_events = sweep_events(spans, ["room_type"], {"stays": "one", "guests": "party"})
    islands = (merge_islands(spans.filter(F.col("room_id").isNotNull()), ["room_type", "room_id"])
               .withColumn("one", F.lit(1)))
    room_events = sweep_events(islands, ["room_type"], {"rooms_occupied": "one"})
    # Calendar per room type from its first to its last occupied night.
    calendar = (spans.groupBy("room_type").agg(F.min("a").alias("a"), F.max("b").alias("b"))
                .select("room_type", F.explode(F.sequence("a", "b")).alias("day")))
    totals = running_totals(calendar, stay_events.join(room_events, ["room_type", "day"], "full"),
                            ["room_type"], ["stays", "guests", "rooms_occupied"])
    return (totals.filter(F.col("stays") > 0)
            .select(day_of(F.col("day")).alias("night"), "room_type",
                    F.col("rooms_occupied").cast("long").alias("rooms_occupied"),
                    F.col("stays").cast("long").alias("stays"),
                    F.col("guests").cast("long").alias("guests")))


def revpar_by_room_type_monthly(stays: DataFrame, rooms: DataFrame, as_of) -> DataFrame:
    """Room-nights sold, revenue, occupancy, ADR and RevPAR per month and room type.

    Stays and nights are those of ``nightly_occupancy_by_room_type``.  A stay's
    total is spread evenly over its nights, so revenue lands in the months the
    nights fall in.  Available room-nights are the room master's distinct
    rooms of the type (first landed type) times the days of the month;
    ratios with no available or sold nights are NULL.
    """
    cur = latest_updated_versions(stays, ["stay_id", "room_id", "checkin_ts", "checkout_ts",
                                          "status", "total_amount"])
    types = first_landed(rooms.select("room_id", "room_type", "ingest_seq"), "room_id").drop("ingest_seq")
    types = types.withColumn("room_type", F.coalesce("room_type", F.lit("Unknown")))
    spans = (cur.filter(F.col("status").isin(IN_HOUSE_STATUSES) & F.col("checkin_ts").isNotNull())
             .join(types, "room_id", "left")
             .withColumn("room_type", F.coalesce("room_type", F.lit("Unknown")))
             .select("room_id", "room_type", F.lit(1).alias("one"),
                     epoch_day("checkin_ts").alias("a"),
                     (epoch_day(F.coalesce(F.col("checkout_ts"), X.ts_literal(as_of))) - 1).alias("b"),
                     F.col("total_amount"))
             .filter(F.col("a") <= F.col("b"))
             .withColumn("share", F.coalesce(F.col("total_amount"), F.lit(0)).cast("decimal(20,2)")
                         / (F.col("b") - F.col("a") + 1).cast("decimal(20,0)")))
    revenue_events = sweep_events(spans, ["room_type"], {"revenue": "share"})
    islands = (merge_islands(spans.filter(F.col("room_id").isNotNull()), ["room_type", "room_id"])
               .withColumn("one", F.lit(1)))
    room_events = sweep_events(islands, ["room_type"], {"rooms": "one"})
    calendar = (spans.groupBy("room_type").agg(F.min("a").alias("a"), F.max("b").alias("b"))
                .select("room_type", F.explode(F.sequence("a", "b")).alias("day")))
    nightly = running_totals(calendar, revenue_events.join(room_events, ["room_type", "day"], "full"),
                             ["room_type"], ["revenue", "rooms"])
    month = F.trunc(day_of(F.col("day")), "month")
    sold = nightly.groupBy(month.alias("month"), "room_type").agg(
        F.sum("rooms").cast("long").alias("room_nights_sold"),
        F.round(F.sum("revenue"), 2).cast(SUM_MONEY).alias("revenue"))
    inventory = types.groupBy("room_type").agg(F.count_distinct("room_id").alias("rooms_in_type"))
    days_in_month = F.dayofmonth(F.last_day("month"))
    out = (sold.join(inventory, "room_type", "left")
           .withColumn("available_room_nights",
                       (F.coalesce(F.col("rooms_in_type"), F.lit(0)) * days_in_month).cast("long")))
    return out.select(
        "month", "room_type", "available_room_nights", "room_nights_sold", "revenue",
        X.safe_ratio(F.col("room_nights_sold"), F.col("available_room_nights"), 100).alias("occupancy_pct"),
        X.safe_ratio(F.col("revenue"), F.col("room_nights_sold")).alias("adr"),
        X.safe_ratio(F.col("revenue"), F.col("available_room_nights")).alias("revpar"))


def overlapping_room_stays(stays: DataFrame) -> DataFrame:
    """Pairs of completed stays in one room whose [check-in, check-out) overlap.

    Each pair is found once, at the check-in day of the later-starting stay,
    among the stays of that room covering that day.  Only stays that share a
    room-day are ever compared, never all stays of a room.
    """
    cur = latest_updated_versions(stays, ["stay_id", "room_id", "checkin_ts", "checkout_ts", "status"])
    cand = (cur.filter(F.col("status").isin(IN_HOUSE_STATUSES) & F.col("room_id").isNotNull()
                       & (F.col("checkout_ts") > F.col("checkin_ts")))
            .select("room_id", "stay_id", F.col("checkin_ts").alias("s"), F.col("checkout_ts").alias("e")))
    cover = cand.withColumn("day", F.explode(F.sequence(epoch_day("s"), epoch_day("e"))))
    starts = cand.withColumn("day", epoch_day("s"))
    a, b = cover.alias("a"), starts.alias("b")
    pairs = a.join(b, (F.col("a.room_id") == F.col("b.room_id")) & (F.col("a.day") == F.col("b.day")))
    later = ((F.col("a.s") < F.col("b.s"))
             | ((F.col("a.s") == F.col("b.s")) & (F.col("a.stay_id") < F.col("b.stay_id"))))
    overlap = (F.col("b.s") < F.col("a.e")) & (F.col("a.s") < F.col("b.e"))
    return pairs.filter(later & overlap).select(
        F.col("a.room_id").alias("room_id"),
        F.least("a.stay_id", "b.stay_id").alias("stay_id_a"),
        F.greatest("a.stay_id", "b.stay_id").alias("stay_id_b"),
        F.timestamp_diff("SECOND", F.greatest("a.s", "b.s"), F.least("a.e", "b.e")).alias("overlap_seconds"))

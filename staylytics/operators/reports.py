"""Reports over the stay fact table.

Each report is one grouped aggregation with map-side partial aggregation.
Ratios and means are computed in decimals and rounded half away from zero.
Grand totals (room count, fact row count) are uncorrelated scalar subqueries,
not joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions import expressions as X
from staylytics.operators.joins import lookup
from staylytics.operators.dedupe import first_landed
from staylytics.operators.ranking import rank_desc
from staylytics.schemas import IN_HOUSE_STATUSES, SUM_MONEY


# -- day filters -------------------------------------------------------------

def in_house_condition(day):
    d = X.date_literal(day)
    return ((F.to_date("checkin_ts") <= d)
            & (F.col("checkout_ts").isNull() | (F.to_date("checkout_ts") >= d))
            & F.col("status").isin(IN_HOUSE_STATUSES))


def arrival_condition(day):
    return F.to_date("checkin_ts") == X.date_literal(day)


def in_house_on(fact: DataFrame, day) -> DataFrame:
    """Stays in house on ``day``: checked in by then, not out before it, active status."""
    return fact.filter(in_house_condition(day))


def arrivals_on(fact: DataFrame, day) -> DataFrame:
    """Stays whose check-in date is ``day``, whatever their status."""
    return fact.filter(arrival_condition(day))


def room_count(rooms: DataFrame):
    """All room master rows, repeats included, as a scalar subquery."""
    return rooms.select(F.count("*")).scalar()


def _money0(c):
    return F.coalesce(c, F.lit(0)).cast(SUM_MONEY)


# -- daily KPI record and occupancy summaries ----------------------------------

def daily_kpis_worksheet(fact: DataFrame, rooms: DataFrame, day) -> DataFrame:
    """KPI record over stays in house on ``day``; zero denominators give 0."""
    inh = in_house_condition(day)
    agg = fact.agg(
        F.count_distinct(F.when(inh, F.col("room_id"))).alias("rooms_occupied"),
        _money0(F.sum(F.when(inh, F.col("total_amount")))).alias("total_revenue"),
        F.count_if(inh).alias("active_stays"),
        F.count_if(arrival_condition(day)).alias("check_ins_today"),
    ).withColumn("total_rooms_available", room_count(rooms))
    return agg.select(
        "total_rooms_available", "rooms_occupied",
        X.safe_ratio(F.col("rooms_occupied"), F.col("total_rooms_available"), 100, 0).alias("occupancy_rate_pct"),
        "total_revenue", "active_stays", "check_ins_today",
        X.safe_ratio(F.col("total_revenue"), F.col("rooms_occupied"), 1, 0).alias("avg_revenue_per_room"))


def daily_kpis_script(fact: DataFrame, rooms: DataFrame, day) -> DataFrame:
    """KPI record where revenue counts the day's arrivals, occupancy stays in house."""
    inh = in_house_condition(day)
    arr = arrival_condition(day)
    agg = fact.agg(
        F.count_distinct(F.when(inh, F.col("room_id"))).alias("rooms_occupied"),
        _money0(F.sum(F.when(arr, F.col("total_amount")))).alias("total_revenue"),
        F.count_if(arr).alias("check_ins_today"),
    ).withColumn("total_rooms_available", room_count(rooms))
    return agg.select(
        "total_rooms_available", "rooms_occupied",
        X.safe_ratio(F.col("rooms_occupied"), F.col("total_rooms_available"), 100, 0).alias("occupancy_rate_pct"),
        "total_revenue", "check_ins_today",
        X.safe_ratio(F.col("total_revenue"), F.col("rooms_occupied"), 1, 0).alias("avg_revenue_per_room"))


def kpi_record_json(kpis: DataFrame, day) -> DataFrame:
    """Pack a worksheet KPI row into one JSON object keyed by KPI name."""
    return kpis.select(
        X.date_literal(day).alias("run_date"),
        F.to_json(F.struct(
            F.col("total_rooms_available").alias("TotalRoomsAvailable"),
            F.col("rooms_occupied").alias("RoomsOccupied"),
            F.col("occupancy_rate_pct").alias("OccupancyRatePct"),
            F.col("total_revenue").alias("TotalRevenue"),
            F.col("active_stays").alias("ActiveStays"),
            F.col("check_ins_today").alias("CheckInsToday"),
            F.col("avg_revenue_per_room").alias("AvgRevenuePerRoom"))).alias("kpi"))


def occupancy_summary(fact: DataFrame, rooms: DataFrame, day, variant: str = "worksheet") -> DataFrame:
    """One-day summary; worksheet counts stays in house, script the day's arrivals.

    Zero denominators give NULL.
    """
    cond = in_house_condition(day) if variant == "worksheet" else arrival_condition(day)
    agg = fact.filter(cond).agg(
        F.count_distinct("room_id").alias("rooms_occupied_today"),
        _money0(F.sum("total_amount")).alias("total_revenue_generated"),
    ).withColumn("total_rooms_available", room_count(rooms))
    return agg.select(
        "total_rooms_available", "rooms_occupied_today",
        X.safe_ratio(F.col("rooms_occupied_today"), F.col("total_rooms_available"), 100).alias("occupancy_rate_pct"),
        "total_revenue_generated",
        X.safe_ratio(F.col("total_revenue_generated"), F.col("rooms_occupied_today")).alias("avg_revenue_per_occupied_room"))


# -- grouped reports -----------------------------------------------------------

def _mean(c: str):
    return X.mean2(F.sum(c), F.count(c))


def room_type_performance_worksheet(fact: DataFrame) -> DataFrame:
    """Per room type; bookings are distinct stays (the fact is keyed by stay_id)."""
    return (fact.groupBy("room_type").agg(
        F.count("stay_id").alias("total_bookings"),
        F.count_distinct("room_id").alias("rooms_used"),
        F.sum("total_amount").alias("total_revenue"),
        _mean("room_rate").alias("adr_avg_daily_rate"),
        _mean("stay_duration_days").alias("avg_stay_days"))
        .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("room_type").asc_nulls_first()))


def room_type_performance_script(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("room_type").agg(
        F.count("*").alias("total_bookings"),
        F.count_distinct("room_id").alias("rooms_used"),
        _money0(F.sum("total_amount")).alias("revenue"),
        F.coalesce(_mean("room_rate"), F.lit(0.0)).alias("adr_avg_daily_rate"))
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("room_type").asc_nulls_first()))


def stay_duration_profile(fact: DataFrame, with_buckets: bool = True) -> DataFrame:
    """Length-of-stay profile over positive durations.

    Stays strictly between 1 and 2 days fall in no bucket.
    """
    days = F.col("stay_duration_days")
    cols = [
        _mean("stay_duration_days").alias("avg_length_of_stay_days"),
        F.min(days).cast("double").alias("min_stay_duration_days"),
        F.max(days).cast("double").alias("max_stay_duration_days"),
        F.sum(F.ceil(days)).cast("long").alias("total_guest_nights"),
    ]
    if with_buckets:
        cols += [
            F.count_if(days <= 1).alias("short_stays_1day"),
            F.count_if((days >= 2) & (days <= 7)).alias("mid_stays_2_7days"),
            F.count_if(days > 7).alias("long_stays_over_7days"),
        ]
    return fact.filter(days > 0).agg(*cols)


def top_guests_worksheet(fact: DataFrame, n: int = 10) -> DataFrame:
    keys = ["guest_id", "guest_full_name", "country"]
    return (fact.groupBy(*keys).agg(
        F.sum("total_amount").alias("total_revenue_per_guest"),
        F.count("*").alias("number_of_visits"),
        _mean("total_amount").alias("avg_spend_per_stay"),
        _mean("stay_duration_days").alias("avg_stay_days"))
        .orderBy(F.col("total_revenue_per_guest").desc_nulls_first(),
                 *[F.col(k).asc_nulls_first() for k in keys])
        .limit(n))


def top_guests_script(fact: DataFrame, n: int = 10) -> DataFrame:
    keys = ["guest_id", "guest_full_name"]
    return (fact.groupBy(*keys).agg(
        F.sum("total_amount").alias("total_revenue_per_guest"),
        F.count("*").alias("number_of_visits"),
        _mean("total_amount").alias("avg_spend_per_stay"))
        .orderBy(F.col("total_revenue_per_guest").desc_nulls_first(),
                 *[F.col(k).asc_nulls_first() for k in keys])
        .limit(n))


def booking_source_distribution(fact: DataFrame) -> DataFrame:
    # One row per source is left when the shares are computed, so one task holds them.
    total_rows = F.sum("total_bookings").over(Window.partitionBy())
    return (fact.groupBy("booking_source").agg(
        F.count("*").alias("total_bookings"),
        F.round(F.sum("total_amount"), 2).cast(SUM_MONEY).alias("total_revenue"))
        .withColumn("booking_pct", X.safe_ratio(F.col("total_bookings"), total_rows, 100))
        .orderBy(F.col("total_bookings").desc(), F.col("booking_source").asc_nulls_first()))


def payment_mode_analysis(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("payment_mode").agg(
        F.count("*").alias("total_transactions"),
        F.sum("total_amount").alias("total_amount_collected"),
        _mean("total_amount").alias("avg_transaction_value"))
        .orderBy(F.col("total_amount_collected").desc_nulls_first(),
                 F.col("payment_mode").asc_nulls_first()))


def revenue_by_room_type(fact: DataFrame) -> DataFrame:
    return fact.groupBy("room_type").agg(F.sum("total_amount").alias("revenue"))


def revenue_by_guest_name(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("guest_full_name").agg(F.sum("total_amount").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_first(), F.col("guest_full_name").asc_nulls_first()))


def guest_value_ranking(fact: DataFrame) -> DataFrame:
    """Every guest's stays, revenue, check-in range and revenue rank (ties share)."""
    g = fact.groupBy("guest_id").agg(
        F.count("*").alias("stays"),
        F.sum("total_amount").alias("revenue"),
        F.min("checkin_ts").alias("first_checkin"),
        F.max("checkin_ts").alias("last_checkin"))
    return rank_desc(g, "revenue", "revenue_rank")


def country_revenue_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("country").agg(
        F.count("*").alias("stays"),
        F.count_distinct("guest_id").alias("guests"),
        F.sum("total_amount").alias("revenue"),
        _mean("stay_duration_days").alias("avg_stay_days"))


def room_capacity_violations(fact: DataFrame, rooms: DataFrame) -> DataFrame:
    """Stays whose party is larger than the room's first landed max occupancy."""
    cap = first_landed(rooms.select("room_id", "max_occupancy", "ingest_seq"), "room_id").drop("ingest_seq")
    f = lookup(fact.select("stay_id", "room_id", "number_of_guests"), cap, "room_id", "inner")
    return f.filter(F.col("number_of_guests") > F.col("max_occupancy"))


def _month(c: str):
    return F.trunc(F.to_date(c), "month")


def monthly_revenue_by_booking_source(fact: DataFrame) -> DataFrame:
    return (fact.withColumn("month", _month("checkin_ts"))
            .groupBy("month", "booking_source").agg(
                F.count("*").alias("bookings"),
                F.sum("total_amount").alias("revenue"),
                F.count_if(F.col("status") == "Cancelled").alias("cancelled")))


def monthly_payment_mode_trend(fact: DataFrame) -> DataFrame:
    return (fact.withColumn("month", _month("checkin_ts"))
            .groupBy("month", "payment_mode").agg(
                F.count("*").alias("transactions"),
                F.sum("total_amount").alias("amount"),
                _mean("total_amount").alias("avg_value")))

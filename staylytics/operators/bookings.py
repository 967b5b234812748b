"""How far ahead stays are booked, how many fall through, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions import expressions as X
from staylytics.operators.joins import lookup


def _month(time: str):
    return F.trunc(F.to_date(time), "month").alias("month")


def no_show_rates(stays: DataFrame) -> DataFrame:
    """No-show and cancellation rates per check-in month and booking source.

    ``stays`` has one row per stay.  Sources that differ only in case or edge
    white space count as one; missing and blank ones are NULL.
    """
    source = F.nullif(F.lower(X.strip_whitespace("booking_source")), F.lit("")).alias("booking_source")
    counts = stays.groupBy(_month("checkin_ts"), source).agg(
        F.count("*").alias("bookings"), F.count_if(F.col("status") == "NoShow").alias("no_shows"),
        F.count_if(F.col("status") == "Cancelled").alias("cancellations"))
    return counts.select("*", X.safe_ratio(F.col("no_shows"), F.col("bookings"), 100).alias("no_show_pct"),
                         X.safe_ratio(F.col("cancellations"), F.col("bookings"), 100).alias("cancellation_pct"))


def booking_pace(stays: DataFrame, bookings: DataFrame) -> DataFrame:
    """Stays of each arrival month by the days between booking and check-in.

    A stay is booked at the earliest time in ``bookings``; stays without one
    are left out.  ``booked_by_then`` adds up the month's stays booked as early
    or earlier, over rows that are already counted by day.
    """
    booked = bookings.where("stay_id is not null").groupBy("stay_id").agg(F.min("booked_at").alias("booked_at"))
    lead = F.datediff(F.to_date("checkin_ts"), F.to_date("booked_at")).cast("long").alias("lead_days")
    counts = (stays.where("checkin_ts is not null").join(booked.where("booked_at is not null"), "stay_id")
              .groupBy(_month("checkin_ts"), lead)
              .agg(F.count("*").alias("bookings"), F.count_if(F.col("status") == "Cancelled").alias("cancelled")))
    earlier = Window.partitionBy("month").orderBy(F.desc("lead_days"))
    return counts.withColumn("booked_by_then", F.sum("bookings").over(earlier))


def _ends_of_months(stays: DataFrame, time: str) -> DataFrame:
    """The two earliest and the two latest stays of each person and month, by ``time``."""
    rows = stays.where(F.col(time).isNotNull()).select("person_id", "stay_id", F.col(time).alias("at"), _month(time))
    month = Window.partitionBy("person_id", "month")
    pick = lambda *order: (rows.withColumn("_rn", F.row_number().over(month.orderBy(*order)))
                           .where("_rn <= 2").select("person_id", "stay_id", "at"))
    return pick("at", "stay_id").union(pick(F.desc("at"), "stay_id")).distinct()


def return_rate(stays: DataFrame, persons: DataFrame) -> DataFrame:
    """Share of persons with a finished stay who check in again within 12 months of one.

    ``stays`` has one row per stay, ``persons`` guest_id and person_id.  If any
    check-in of a person follows a check-out in time, so does one among the two
    earliest or latest of their months, a second one being there in case the
    first is of the same stay.  Only those are paired, so a person's work grows
    with the months covered, not with their stays.
    """
    own = lookup(stays.select("stay_id", "guest_id", "status", "checkin_ts", "checkout_ts"),
                 persons.select("guest_id", "person_id"), "guest_id", "inner")
    left = _ends_of_months(own.where("status = 'CheckedOut'"), "checkout_ts")
    came = _ends_of_months(own.where("status in ('CheckedIn', 'CheckedOut')"), "checkin_ts")
    again = (left.alias("a").join(came.alias("b"), "person_id")
             .where("b.stay_id != a.stay_id and b.at >= a.at and b.at <= a.at + interval '12' month")
             .select("person_id").distinct().withColumn("returned", F.lit(1)))
    totals = (left.select("person_id").distinct().join(again, "person_id", "left")
              .agg(F.count("*").alias("guests"), F.count("returned").alias("returning_guests")))
    return totals.withColumn("return_pct", X.safe_ratio(F.col("returning_guests"), F.col("guests"), 100))

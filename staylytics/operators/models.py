"""Learned scores over the stay history, trained and applied with Spark ML.

* cancellation propensity: logistic regression on booking source, lead
  time, rate and the guest's earlier stays, trained on finished stays and
  applied to open bookings;
* occupancy forecast: per room type and weekday, the mean occupied rooms of
  the same weekday over the last weeks of history, scaled by the recent
  trend, projected over the weeks after the data ends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylytics.operators.dedupe import last_landed

FINISHED = ["CANCELLED", "CHECKEDOUT", "NOSHOW"]


def booking_features(stays: DataFrame) -> DataFrame:
    """One row per stay (latest landed version) with model features and a label.

    Guest history holds only what was known before the day on which the stay
    first landed: the guest's stays, and cancellations among them, whose final
    version had landed by then.
    """
    first_seen = (stays.filter(F.col("stay_id").isNotNull()).groupBy("stay_id")
                  .agg(F.min("load_timestamp").alias("first_load")))
    cur = last_landed(stays, "stay_id").join(first_seen, "stay_id").withColumn("seen_on", F.to_date("first_load"))
    status = F.upper(F.trim(F.col("status")))
    cur = cur.withColumns({
        "_status": status,
        "finished": status.isin(FINISHED),
        "label": F.when(status == "CANCELLED", 1.0).when(status.isin(FINISHED), 0.0),
        "source": F.coalesce(F.lower(F.trim("booking_source")), F.lit("unknown")),
        "lead_time_days": F.greatest(F.lit(0), F.datediff(F.to_date("checkin_ts"), F.to_date("first_load")))
                           .cast("double"),
        "rate": F.coalesce(F.col("room_rate").cast("double"), F.lit(0.0)),
    })
    prior = F.coalesce(F.col("g_finished"), F.lit(0))
    return cur.join(guest_history(cur), ["guest_id", "seen_on"], "left").withColumns({
        "guest_prior_stays": prior.cast("double"),
        "guest_prior_cancel_rate": F.when(prior > 0, F.col("g_cancelled") / prior).otherwise(F.lit(0.0)),
    })


def guest_history(cur: DataFrame) -> DataFrame:
    """Finished and cancelled stays of each guest before each day on which a stay of theirs first landed.

    Counts are summed per guest and day first, so that the running sum of a
    guest with very many stays has one row a day at most.
    """
    known = cur.filter(F.col("guest_id").isNotNull())
    ended = known.filter("finished").select("guest_id", F.to_date("load_timestamp").alias("seen_on"), F.lit(1).alias("f"),
                                            F.col("label").cast("int").alias("c"))
    seen = known.select("guest_id", "seen_on", F.lit(0).alias("f"), F.lit(0).alias("c"))
    earlier = Window.partitionBy("guest_id").orderBy("seen_on").rowsBetween(Window.unboundedPreceding, -1)
    return (ended.unionByName(seen).groupBy("guest_id", "seen_on").agg(F.sum("f").alias("f"), F.sum("c").alias("c"))
            .select("guest_id", "seen_on", F.sum("f").over(earlier).alias("g_finished"), F.sum("c").over(earlier).alias("g_cancelled")))


def propensity_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="source", outputCol="source_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["source_idx"], outputCols=["source_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["source_vec", "lead_time_days", "rate", "guest_prior_stays",
                                   "guest_prior_cancel_rate"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def cancellation_propensity(stays: DataFrame, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Cancellation probability of each open booking (latest status CheckedIn, no check-out).

    Training and scoring read the features several times, so ``write`` stores
    them first and returns them as written.
    """
    is_open = F.coalesce((F.col("_status") == "CHECKEDIN") & F.col("checkout_ts").isNull(), F.lit(False))
    feats = write(booking_features(stays).select(
        "stay_id", "guest_id", "source", "lead_time_days", "rate", "guest_prior_stays", "guest_prior_cancel_rate",
        "label", is_open.alias("open")).filter(F.col("open") | F.col("label").isNotNull()))
    model = propensity_pipeline().fit(feats.filter(F.col("label").isNotNull()))
    scored = model.transform(feats.filter("open"))
    return scored.select(
        "stay_id", "guest_id", F.col("source").alias("booking_source"), "lead_time_days",
        F.col("rate").alias("room_rate"), "guest_prior_stays", "guest_prior_cancel_rate",
        F.round(vector_to_array("probability")[1], 4).alias("cancel_probability"))


def occupancy_forecast(nightly: DataFrame, horizon_days: int = 28, basis_weeks: int = 8) -> DataFrame:
    """Forecast rooms occupied per room type for ``horizon_days`` after the last night.

    ``nightly`` has (night, room_type, rooms_occupied).  The forecast for a
    future night is the mean of the same weekday over the last
    ``basis_weeks`` weeks, times the ratio of the last four weeks' mean to
    the four weeks before them, held between 0.5 and 2 so that a room type
    that has just opened or closed does not run away.  Weekdays on which a room
    type had no stays in those weeks get 0.
    """
    last = nightly.agg(F.max("night")).scalar()
    hist = nightly.filter(F.col("night") > F.date_sub(last, 7 * basis_weeks))
    dow = F.dayofweek("night")
    base = hist.groupBy("room_type", dow.alias("dow")).agg(
        (F.sum("rooms_occupied") / F.lit(basis_weeks)).alias("base"))
    recent = F.col("night") > F.date_sub(last, 28)
    before = (F.col("night") <= F.date_sub(last, 28)) & (F.col("night") > F.date_sub(last, 56))
    trend = hist.groupBy("room_type").agg(
        F.coalesce(F.try_divide(F.sum(F.when(recent, F.col("rooms_occupied"))),
                                F.sum(F.when(before, F.col("rooms_occupied")))), F.lit(1.0)).alias("trend"))
    future = (nightly.select("room_type").distinct()
              .withColumn("night", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))))
              .withColumn("dow", F.dayofweek("night")))
    return (future.join(base, ["room_type", "dow"], "left").fillna(0.0, subset=["base"])
            .join(trend, "room_type", "left").fillna(1.0, subset=["trend"])
            .select("room_type", "night",
                    F.round(F.col("base") * F.least(F.greatest(F.col("trend"), F.lit(0.5)), F.lit(2.0)), 2)
                    .alias("forecast_rooms_occupied")))

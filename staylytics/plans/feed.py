"""Apply clean stay feed rows on top of the landed stay versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.operators.dedupe import last_landed
from staylytics.schemas import STAY_DATA_COLUMNS
from staylytics.sources import csv_feed


def merge_feed(stays: DataFrame, lines: DataFrame) -> DataFrame:
    """Current state per stay: the last landed version, overwritten by the
    stay's last clean feed row in (file_name, line_no) order.

    ``source`` tells which one a row came from.
    """
    base = last_landed(stays, "stay_id").select(*STAY_DATA_COLUMNS).withColumn("source", F.lit("landed"))
    feed = csv_feed.clean_stays_by_name(lines).filter(F.col("stay_id").isNotNull())
    order = F.struct("file_name", "line_no")
    cols = [c for c in STAY_DATA_COLUMNS if c != "stay_id"]
    last_feed = (feed.groupBy("stay_id").agg(*[F.max_by(c, order).alias(c) for c in cols])
                 .select(*STAY_DATA_COLUMNS).withColumn("source", F.lit("feed")))
    return base.join(last_feed.select("stay_id"), "stay_id", "left_anti").unionByName(last_feed)

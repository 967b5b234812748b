"""Streaming readers of landing tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def landing_stream(spark: SparkSession, root: str, name: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of landing table ``name`` as they arrive.

    A table stored as one file is matched with a one-name glob, since the
    file source watches folders or patterns.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    if not (os.path.isdir(path) or "://" in path):
        path = f"{root.rstrip('/')}/{{{name}.parquet}}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; a rerun resumes from the checkpoint."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()

"""Replay landed nightly batches into the stay fact, restartably.

A batch is the stay rows whose load time falls on one calendar date.  Each
batch is a set-based merge: within the batch the first landed row of each
stay wins, and it overwrites whatever the fact held.  So the fact after the
last batch holds, per stay, its first row within the latest batch that
carried it, which one aggregation computes directly (``replayed_state``).

For an operational run the input is staged once: each batch's merge, one row per
stay, in files sorted by batch within a folder for each month.  Applying a batch
then reads only its part of these.  It writes the audit rows of stays that no earlier batch held, then a commit record,
which makes the batch's changes part of the fact.  A restart goes on with the
first batch without a record, and a retried batch overwrites its own audit rows.
The fact as of any batch is the latest change per stay up to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from staylytics.schemas import MONEY


def with_batch(stays: DataFrame) -> DataFrame:
    """Tag each row with its batch: the calendar date of its load time."""
    return stays.withColumn("batch_date", F.to_date("load_timestamp"))


def _latest_batch_first_row(df: DataFrame, columns: list[str]) -> DataFrame:
    # Greatest batch date first, then the lowest ingest_seq within it.
    order = F.struct(F.col("batch_date"), (-F.col("ingest_seq")).alias("neg_seq"))
    aggs = [F.max_by(c, order).alias(c) for c in columns if c != "stay_id"]
    return df.groupBy("stay_id").agg(*aggs)


def replayed_state(stays: DataFrame) -> DataFrame:
    """Per stay, its first landed row within the latest batch that carried it."""
    tagged = with_batch(stays.filter(F.col("stay_id").isNotNull()))
    cols = [c for c in stays.columns]
    return _latest_batch_first_row(tagged, cols).select(*cols)


_STAGED = "stage int, last_batch date"
_COMMITS = "batch_date date, committed_at timestamp_ntz, last_audit_id long"


class BatchReplay:
    """Restartable replay of nightly batches with audit backfill.

    ``stays`` is read when it is staged, which the first run does.  Call ``stage``
    again to take in the batches that landed since.  Rows without a stay id or a
    load time belong to no batch's merge.
    """

    def __init__(self, stays: DataFrame, out_dir: str):
        self.spark: SparkSession = stays.sparkSession
        self.stays = stays
        self.out_dir = out_dir

    # -- state ------------------------------------------------------------
    def _log(self, name: str, schema: str) -> list[Row]:
        """Records of a log with one small row per stage or batch; none before its first."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.out_dir}/{name}").collect()
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return []
            raise

    def _record(self, name: str, schema: str, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{self.out_dir}/{name}")

    def committed(self) -> set[dt.date]:
        return {r.batch_date for r in self._log("_commits", _COMMITS)}

    def changes(self) -> DataFrame:
        """The merges of all staged batches; ``is_new`` marks each stay's first."""
        complete = len(self._log("_staged", _STAGED))
        return self.spark.read.parquet(f"{self.out_dir}/staged").where(F.col("stage") < complete).drop("stage")

    def batches(self) -> list[dt.date]:
        """Dates of the staged batches: one small row per batch."""
        return [r.batch_date for r in self.changes().select("batch_date").distinct().orderBy("batch_date").collect()]

    def _of_committed(self, table: DataFrame) -> DataFrame:
        commits = self.spark.read.schema(_COMMITS).parquet(f"{self.out_dir}/_commits")
        return table.join(commits.select("batch_date"), "batch_date", "left_semi")

    def audit_rows(self) -> DataFrame:
        return self._of_committed(self.spark.read.parquet(f"{self.out_dir}/audit"))

    def current_fact(self) -> DataFrame:
        """Latest change per stay over the committed batches."""
        return state_from_log(self._of_committed(self.changes()), self.stays.columns)

    # -- steps ------------------------------------------------------------
    def stage(self) -> None:
        """Merge each batch that landed after the last staged one, in one pass over the input."""
        done = self._log("_staged", _STAGED)
        rows = self.stays.where("stay_id is not null and load_timestamp is not null")
        if done:
            rows = rows.where(F.col("load_timestamp") >= F.lit(max(r.last_batch for r in done) + dt.timedelta(days=1)))
        merged = batch_merges(with_batch(rows), self.stays.columns)
        # At most one row per batch is left of a stay, however often it was sent.
        earlier = F.lag("batch_date").over(Window.partitionBy("stay_id").orderBy("batch_date"))
        merged = merged.withColumn("is_new", earlier.isNull())
        if done:
            known = self.changes().where("is_new").select("stay_id", F.lit(True).alias("known"))
            merged = (merged.join(known, "stay_id", "left")
                      .withColumn("is_new", F.col("is_new") & F.col("known").isNull()).drop("known"))
        path = f"{self.out_dir}/staged/stage={len(done)}"
        write_by_batch(merged.withColumn("month", F.date_format("batch_date", "yyyy-MM")), path, "month")
        last = self.spark.read.parquet(path).agg(F.max("batch_date")).first()[0]
        if last is not None:
            self._record("_staged", _STAGED, [(len(done), last)])

    def apply(self, batches: list[dt.date], stop_before_commit: bool = False, changes: DataFrame | None = None) -> None:
        """Write the audit rows of the given batches, then commit each of them.

        A run passes ``changes`` along, so that their folders are listed only once.
        """
        last_id = max((r.last_audit_id for r in self._log("_commits", _COMMITS)), default=0)
        written = Observation()
        months = sorted({f"{batch:%Y-%m}" for batch in batches})
        mine = (self.changes() if changes is None else changes).where(F.col("month").isin(months) & F.col("batch_date").isin(batches))
        audit = (mine.where("is_new").select(
            (F.lit(last_id + 1) + F.monotonically_increasing_id()).alias("audit_id"),
            "stay_id", F.lit("INSERT").alias("operation_type"), F.col("status").alias("new_status"),
            F.col("total_amount").cast(MONEY).alias("new_total_amount"),
            F.localtimestamp().alias("changed_at"), "batch_date")
            .observe(written, F.max("audit_id").alias("last_id")))
        # A retry begins with the same batch, so it replaces what was left behind.
        audit.write.mode("overwrite").parquet(f"{self.out_dir}/audit/first={batches[0]}")
        if not stop_before_commit:
            last_id, now = written.get["last_id"] or last_id, dt.datetime.now()
            self._record("_commits", _COMMITS, [(batch, now, last_id) for batch in batches])

    def run(self, at_once: int = 1, stop_after: int | None = None) -> None:
        """Apply every uncommitted batch in order, ``at_once`` in one job to catch up.

        ``stop_after`` ends the run early, after that number of jobs.
        """
        if not self._log("_staged", _STAGED):
            self.stage()
        done, changes = self.committed(), self.changes()
        waiting = [batch for batch in self.batches() if batch not in done]
        for start in range(0, len(waiting), at_once)[:stop_after]:
            self.apply(waiting[start:start + at_once], changes=changes)


def batch_merges(tagged: DataFrame, columns: list[str]) -> DataFrame:
    """The first landed row of each stay in each batch."""
    cols = [c for c in columns if c != "stay_id"]
    return (tagged.filter(F.col("stay_id").isNotNull()).groupBy("stay_id", "batch_date")
            .agg(*[F.min_by(c, "ingest_seq").alias(c) for c in cols]))


def write_by_batch(merges: DataFrame, path: str, folder: str = "batch_date") -> None:
    """Write merges sorted by batch, into a folder for each value of column ``folder``.

    Range partitioning gives each task a run of consecutive batches, so each
    folder gets few files, while a very large batch is still split over several tasks.
    """
    parts = int(merges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (merges.repartitionByRange(parts, "batch_date", "stay_id").sortWithinPartitions(folder, "batch_date")
     .write.mode("overwrite").partitionBy(folder).parquet(path))


def write_batches(stays: DataFrame, out_dir: str) -> DataFrame:
    """Append every batch to staging and write each batch's merge into the
    fact change log, both partitioned by batch date, in one pass each.

    The fact as of batch d is the latest change per stay over batches <= d.
    Returns a reader over the change log.
    """
    tagged = with_batch(stays)
    parts = int(stays.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (tagged.repartitionByRange(parts, "batch_date", "ingest_seq").sortWithinPartitions("batch_date")
     .write.mode("overwrite").partitionBy("batch_date").parquet(f"{out_dir}/stg_checkin_checkout"))
    write_by_batch(batch_merges(tagged, stays.columns), f"{out_dir}/fact_log")
    return stays.sparkSession.read.parquet(f"{out_dir}/fact_log")


def state_from_log(log: DataFrame, columns: list[str]) -> DataFrame:
    """Latest batch's row per stay from a change log written by ``write_batches``."""
    cols = [c for c in columns if c != "stay_id"]
    return (log.groupBy("stay_id").agg(*[F.max_by(c, "batch_date").alias(c) for c in cols])
            .select(*columns))

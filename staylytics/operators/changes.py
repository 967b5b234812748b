"""Upsert of the stay fact and its audit trail.

Spark's built-in parquet tables have no MERGE, so an upsert is an anti join
plus a union, published as a new snapshot.  Audit rows compare each stay
version with the one before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylytics.schemas import MONEY

#: Keys that are sent to every task at most, some 40 bytes each; longer lists are shuffled.
SENT_KEYS = 4_000_000


def upsert(target: DataFrame, source: DataFrame, key: str = "stay_id") -> DataFrame:
    """Merge ``source`` into ``target`` by ``key``: matches are overwritten in
    full, new keys inserted, nothing deleted.  ``source`` has one row per key.

    There is no recency check: an older source row still overwrites.
    """
    kept = target.join(source.select(key), key, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def upsert_stored(target: DataFrame, source: DataFrame, keys: DataFrame, write: Callable[[DataFrame], DataFrame],
                  key: str = "stay_id") -> DataFrame:
    """``upsert`` into a large stored ``target`` whose keys are never NULL.

    Which target rows are overwritten is settled on keys alone, so that its wide
    rows stay where they are: ``keys`` has the keys of ``source``, repeats
    allowed, and ``write`` stores the marked keys and returns them as written.
    The shorter list, of overwritten or of kept keys, then picks the rows.
    """
    new = keys.select(key).distinct().withColumn("overwritten", F.lit(True))
    marked = write(target.select(key).join(new, key, "left").fillna(False, subset=["overwritten"]))
    counts = {r["overwritten"]: r["count"] for r in marked.groupBy("overwritten").count().collect()}
    overwritten, kept = counts.get(True, 0), counts.get(False, 0)
    few = marked.filter(F.col("overwritten") == F.lit(overwritten <= kept)).select(key)
    if min(overwritten, kept) <= SENT_KEYS:
        few = F.broadcast(few)
    rows = target.join(few, key, "left_anti" if overwritten <= kept else "left_semi")
    return rows.unionByName(source.select(*target.columns))


def _changed(old, new):
    return ~old.eqNullSafe(new)


def audit_changes(versions: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Audit rows for stay versions loaded in ``ingest_seq`` order.

    The first version of a stay gives an INSERT (or an UPDATE against the
    ``existing`` fact row when there is one); each later version is compared
    with the one just before it and gives an UPDATE when status (exact text)
    or total (decimal) changed, NULL-safely.  ``versions`` must hold distinct
    ``ingest_seq`` rows with non-NULL ``stay_id``.
    """
    v = versions.select("ingest_seq", "stay_id", "status", "total_amount")
    if existing is not None:
        base = (existing.select("stay_id", "status", "total_amount")
                .join(v.select("stay_id").distinct(), "stay_id", "left_semi")
                .withColumn("ingest_seq", F.lit(None).cast("long"))
                .withColumn("_base", F.lit(True)))
        v = v.withColumn("_base", F.lit(False)).unionByName(base)
    else:
        v = v.withColumn("_base", F.lit(False))
    w = Window.partitionBy("stay_id").orderBy(F.col("ingest_seq").asc_nulls_first())
    v = (v.withColumn("old_status", F.lag("status").over(w))
          .withColumn("old_total_amount", F.lag("total_amount").over(w))
          .withColumn("_pos", F.row_number().over(w)))
    first = F.col("_pos") == 1
    changed = _changed(F.col("old_status"), F.col("status")) | _changed(F.col("old_total_amount"), F.col("total_amount"))
    out = (v.filter(~F.col("_base") & (first | changed))
            .withColumn("operation_type", F.when(first, F.lit("INSERT")).otherwise(F.lit("UPDATE"))))
    return out.select(
        "ingest_seq", "stay_id", "operation_type",
        F.when(first, F.lit(None)).otherwise(F.col("old_status")).cast("string").alias("old_status"),
        F.col("status").alias("new_status"),
        F.when(first, F.lit(None)).otherwise(F.col("old_total_amount")).cast(MONEY).alias("old_total_amount"),
        F.col("total_amount").cast(MONEY).alias("new_total_amount"))


def assign_audit_ids(new_rows: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Add ``audit_id``: unique and above every id already in ``audit_log``.

    Ids are the previous maximum + 1 + ``monotonically_increasing_id()``,
    which depends only on partition and position, so they are settled once the
    rows are written.
    """
    base = audit_log.select(F.coalesce(F.max("audit_id"), F.lit(0))).scalar()
    return new_rows.withColumn("audit_id", base + 1 + F.monotonically_increasing_id())


def log_entries(new_rows: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Audit rows ready to be appended to ``audit_log``: with an id, the write time and the user."""
    return assign_audit_ids(new_rows, audit_log).withColumns(
        {"changed_at": F.localtimestamp(), "changed_by": F.current_user()})


def audited_stay_ids(audit_log: DataFrame) -> DataFrame:
    """Stay ids with any audit row; NULL ids are ignored so they never block."""
    return audit_log.select("stay_id").filter(F.col("stay_id").isNotNull())


def unaudited(fact: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Fact rows whose stay has no audit row at all."""
    return fact.join(audited_stay_ids(audit_log), "stay_id", "left_anti")


def audit_backfill(fact: DataFrame, audit_log: DataFrame, changed_at=None,
                   changed_by=None) -> DataFrame:
    """INSERT audit rows for fact stays with no audit row yet; updates are never logged."""
    at = F.lit(changed_at).cast("timestamp_ntz") if changed_at is not None else F.localtimestamp()
    by = F.lit(changed_by) if changed_by is not None else F.current_user()
    return unaudited(fact.select("stay_id", "status", "total_amount"), audit_log).select(
        "stay_id",
        F.lit("INSERT").alias("operation_type"),
        F.lit(None).cast("string").alias("old_status"),
        F.col("status").alias("new_status"),
        F.lit(None).cast(MONEY).alias("old_total_amount"),
        F.col("total_amount").cast(MONEY).alias("new_total_amount"),
        at.alias("changed_at"),
        by.alias("changed_by"))


def latest_audit(audit_log: DataFrame) -> DataFrame:
    """Per stay, the audit row with the greatest changed_at, ties to the greatest audit_id."""
    order = F.struct("changed_at", "audit_id")
    return (audit_log.filter(F.col("stay_id").isNotNull()).groupBy("stay_id").agg(
        F.max_by("new_status", order).alias("audit_status"),
        F.max_by("new_total_amount", order).alias("audit_total")))


def audit_reconciliation(fact: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Stays whose latest audit entry disagrees with the fact's status or total."""
    f = fact.select("stay_id", F.col("status").alias("fact_status"),
                    F.col("total_amount").alias("fact_total"))
    j = f.join(latest_audit(audit_log), "stay_id", "inner")
    return (j.filter(_changed(F.col("fact_status"), F.col("audit_status"))
                     | _changed(F.col("fact_total"), F.col("audit_total")))
            .select("stay_id", "fact_status", "audit_status", "fact_total", "audit_total"))

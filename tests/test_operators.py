"""Operators checked on small rows built here, including odd ones."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylytics.functions import expressions as X
from staylytics.operators import changes, dedupe, intervals, joins, ranking


def test_salted_lookup_equals_plain_join(spark):
    rows = [(i, 7 if i % 3 else (i % 5 or None)) for i in range(300)] + [(1000, 99)]
    fact = spark.createDataFrame(rows, "id long, k long")
    dim = spark.createDataFrame([(7, "hot"), (1, "a"), (2, "b"), (3, "c")], "k long, v string")
    hot = joins.hot_key_values(fact, ["k"], hot_rows=50, fraction=1.0)["k"]
    assert hot == [7]
    salted = joins.lookup(fact, dim, "k", hot=hot, salt_buckets=4)
    plain = fact.join(dim, "k", "left").select("id", "k", "v")
    assert sorted(salted.collect()) == sorted(plain.collect())
    assert salted.count() == fact.count()


def test_first_and_last_landed_keep_one_row_per_key(spark):
    df = spark.createDataFrame(
        [(1, "a", 10), (1, "b", 5), (1, "b", 5), (2, "c", 1), (None, "x", 0), (3, None, 2)],
        "k long, v string, ingest_seq long")
    first = {r.k: r.v for r in dedupe.first_landed(df, "k").collect()}
    last = {r.k: r.v for r in dedupe.last_landed(df, "k").collect()}
    assert first == {1: "b", 2: "c", 3: None}
    assert last == {1: "a", 2: "c", 3: None}


def test_name_rules(spark):
    df = spark.createDataFrame([(" Ada ", "Moss"), ("Ben", None), (None, "Roe"), ("\tCy", "Rowe ")],
                               "f string, l string")
    out = df.select(X.full_name_worksheet("f", "l").alias("w"), X.full_name_script("f", "l").alias("s")).collect()
    assert [r.w for r in out] == ["Ada Moss", None, None, "\tCy Rowe"]
    assert [r.s for r in out] == ["Ada Moss", "Ben ", " Roe", "Cy Rowe"]


def test_duration_rules(spark):
    as_of = "2026-05-28 12:00:00"
    rows = [(dt.datetime(2026, 5, 28, 9), None),                       # open: 3 hours to as_of
            (dt.datetime(2026, 5, 18, 12), dt.datetime(2026, 5, 17, 12)),  # reversed
            (None, dt.datetime(2026, 5, 15, 12)),
            (dt.datetime(2026, 5, 20, 12, 0, 0, 900000), dt.datetime(2026, 5, 20, 12, 0, 1, 100000))]
    df = spark.createDataFrame(rows, "cin timestamp_ntz, cout timestamp_ntz")
    hours = X.hours_script("cin", "cout", as_of)
    out = df.select(X.days_worksheet("cin", "cout", as_of).alias("dw"),
                    X.hours_worksheet("cin", "cout", as_of).alias("hw"),
                    hours.alias("hs"), X.days_script(hours).alias("ds")).collect()
    assert [r.dw for r in out] == [Decimal("0.13"), Decimal("-1.00"), None, Decimal("0.00")]
    assert out[3].hw == Decimal("0.00")
    assert [r.ds for r in out] == [0.12, -1.0, 0.0, 0.0]
    assert out[0].hs == 3.0


def test_bills(spark):
    df = spark.createDataFrame([(Decimal("100.00"), 2.4, Decimal("20.00"), Decimal("10.00")),
                                (Decimal("80.00"), -1.0, Decimal("0.00"), Decimal("0.00")),
                                (Decimal("80.00"), None, Decimal("0.00"), None)],
                               "rate decimal(10,2), days double, extra decimal(10,2), disc decimal(10,2)")
    n = X.billable_nights("days")
    out = df.select(n.alias("n"), X.expected_total("rate", n, "extra", "disc").alias("t")).collect()
    assert [(r.n, r.t) for r in out] == [(3, Decimal("310.00")), (1, Decimal("80.00")), (1, None)]


def test_rank_desc_matches_brute_force(spark):
    vals = [5, 3, 3, None, 9, 1, 3, 9, 0, 0, 7]
    df = spark.createDataFrame([(i, None if v is None else Decimal(v)) for i, v in enumerate(vals)],
                               "id long, rev decimal(20,2)")
    want = {i: None if v is None else 1 + sum(1 for w in vals if w is not None and w > v)
            for i, v in enumerate(vals)}
    got = {r.id: r.rank for r in ranking.rank_desc(df, "rev", "rank", ranges=3).collect()}
    assert got == want
    spark.conf.set("staylytics.skew.hotKeyRows", "3")
    try:
        salted = ranking.rank_desc(df, "rev", "rank", ranges=3)
        assert {r.id: r.rank for r in salted.collect()} == want
        assert salted.count() == len(vals)
    finally:
        spark.conf.unset("staylytics.skew.hotKeyRows")


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-400, 3000), st.integers(0, 1500)), min_size=1, max_size=60))
def test_dyadic_cover_is_exact_partition(spark, spans):
    rows = [(i, a, a + n) for i, (a, n) in enumerate(spans)]
    df = spark.createDataFrame(rows, "id long, a long, b long")
    pieces = intervals.blocks(df, "a", "b").select("id", "lvl", "idx").collect()
    covered = {}
    for p in pieces:
        size = 2 ** p.lvl
        days = range(p.idx * size, (p.idx + 1) * size)
        covered.setdefault(p.id, []).extend(days)
    for i, a, b in rows:
        assert sorted(covered[i]) == list(range(a, b + 1))
        assert len([p for p in pieces if p.id == i]) <= 2 * (intervals.MAX_LEVEL + 1)


def test_merged_islands_count_each_room_once(spark):
    # Two overlapping stays and one adjacent stay in room 1, one in room 2.
    df = spark.createDataFrame([(1, 10, 40), (1, 20, 30), (1, 41, 45), (1, 60, 61), (2, 35, 50)],
                               "room_id long, a long, b long")
    islands = sorted(tuple(r) for r in intervals.merge_islands(df, ["room_id"]).select("room_id", "a", "b").collect())
    assert islands == [(1, 10, 45), (1, 60, 61), (2, 35, 50)]


def test_upsert_is_idempotent_and_keeps_keys_unique(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "stay_id long, v string")
    b = spark.createDataFrame([(2, "B"), (3, "C")], "stay_id long, v string")
    once = changes.upsert(t, b)
    twice = changes.upsert(once, b)
    assert sorted(once.collect()) == sorted(twice.collect()) == [(1, "a"), (2, "B"), (3, "C")]


def test_upsert_into_a_stored_table_leaves_its_rows_in_place(spark, tmp_path):
    def write(keys):
        keys.write.mode("overwrite").parquet(f"{tmp_path}/keys")
        return spark.read.parquet(f"{tmp_path}/keys")

    spark.range(100).selectExpr("id AS stay_id", "'old' AS v").write.parquet(f"{tmp_path}/stays")
    target = spark.read.parquet(f"{tmp_path}/stays")
    for first in (3, 95):  # nearly all rows are overwritten, or hardly any
        batch = spark.range(first, 110).selectExpr("id AS stay_id", "'new' AS v")
        merged = changes.upsert_stored(target, batch, batch.unionByName(batch), write)
        assert "hashpartitioning" not in merged._jdf.queryExecution().executedPlan().toString()
        assert sorted(merged.collect()) == [(i, "old" if i < first else "new") for i in range(110)]


def test_audit_changes_compare_with_previous_version(spark):
    v = spark.createDataFrame([
        (1, 10, "CheckedIn", Decimal("100.10")), (2, 10, "CheckedIn", Decimal("100.10")),
        (3, 10, "CheckedOut", Decimal("100.10")), (4, 11, "CheckedIn", None), (5, 11, "CheckedIn", None),
        (6, 11, "CheckedIn", Decimal("5.00"))],
        "ingest_seq long, stay_id long, status string, total_amount decimal(10,2)")
    rows = {r.ingest_seq: r.operation_type for r in changes.audit_changes(v).collect()}
    assert rows == {1: "INSERT", 3: "UPDATE", 4: "INSERT", 6: "UPDATE"}
    existing = spark.createDataFrame([(10, "CheckedIn", Decimal("100.10"))],
                                     "stay_id long, status string, total_amount decimal(10,2)")
    rows = {r.ingest_seq: r.operation_type for r in changes.audit_changes(v, existing).collect()}
    assert rows == {3: "UPDATE", 4: "INSERT", 6: "UPDATE"}

"""Jobs without a SQL statement of their result: brute force, round trips,
approximation bounds and held-out accuracy."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from staylytics import jobs
from staylytics.operators import identity, models, quality
from staylytics.plans import replay
from staylytics.sources import landing
from staylytics.streaming import jobs as sj
from staylytics.streaming.sources import landing_stream
from tests.conftest import data_dir


def test_identity_resolution_matches_union_find(spark):
    root = data_dir("odd")
    rows = landing.guests(spark, root).select("guest_id", "email", "id_proof_number").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for r in rows:
        if r.guest_id is None:
            continue
        find(("g", r.guest_id))
        for tag, v in (("e", (r.email or "").strip(" ").lower()), ("d", (r.id_proof_number or "").strip(" ").upper())):
            if v:
                if (tag, v) in owner:
                    union(("g", r.guest_id), owner[(tag, v)])
                else:
                    owner[(tag, v)] = ("g", r.guest_id)
    comp = {g: find(("g", g)) for (_, g) in [k for k in parent if k[0] == "g"]}
    members = Counter(comp.values())
    got = {r.guest_id: (r.person_id, r.component_size) for r in identity.resolve_identities(landing.guests(spark, root)).collect()}
    assert set(got) == set(comp)
    for g, root_ in comp.items():
        assert got[g] == (root_[1], members[root_])
    assert any(size > 1 for _, size in got.values())


def test_heavy_hitters_guarantee(spark):
    root = data_dir("sf0.01")
    fact = jobs.worksheet_fact(spark, root).select("guest_id").persist()
    n = fact.count()
    exact = {r.guest_id: r["count"] for r in fact.filter("guest_id is not null").groupBy("guest_id").count().collect()}
    got = {r.guest_id: r.stays_estimate for r in jobs.approx_top_guests(spark, root).collect()}
    assert 10000000042 in got
    for g, c in exact.items():
        if c >= 0.01 * n:
            assert g in got
    for g, est in got.items():
        assert exact[g] >= 0.005 * n
        assert abs(est - exact[g]) <= 0.001 * n


def test_quantiles_within_rank_error(spark):
    root = data_dir("sf0.01")
    vals = sorted(float(r[0]) for r in jobs.worksheet_fact(spark, root)
                  .filter("stay_duration_days > 0").select("stay_duration_days").collect())
    n = len(vals)
    for r in jobs.approx_stay_length_quantiles(spark, root).collect():
        le = sum(1 for v in vals if v <= r.stay_days)
        lt = sum(1 for v in vals if v < r.stay_days)
        assert le >= (r.quantile - 0.01) * n and lt <= (r.quantile + 0.01) * n


def test_distinct_guests_within_five_percent(spark):
    root = data_dir("sf0.01")
    exact = {r.country: r.n for r in jobs.worksheet_fact(spark, root).groupBy("country")
             .agg(F.count_distinct("guest_id").alias("n")).collect()}
    for r in jobs.approx_distinct_guests_by_country(spark, root).collect():
        assert abs(r.guests_estimate - exact[r.country]) <= 0.05 * exact[r.country]


def test_rooms_series_estimate_within_five_percent(spark):
    root = data_dir("sf0.01")
    exact = {r.run_date: r.rooms_occupied for r in jobs.daily_kpi_series(spark, root).collect()}
    est = {r.run_date: r.rooms_occupied_estimate for r in jobs.approx_rooms_occupied_series(spark, root).collect()}
    assert est.keys() == exact.keys()
    for d, e in exact.items():
        assert (est[d] == 0) if e == 0 else abs(est[d] - e) <= 0.05 * e


def _replay(spark, out, **kw):
    runner = replay.BatchReplay(landing.stays(spark, data_dir("sf0.001")), out)
    runner.run(**kw)
    return runner


def _audit_set(runner):
    return sorted((r.stay_id, r.operation_type, r.new_status, r.new_total_amount)
                  for r in runner.audit_rows().collect())


def test_replay_resumes_without_loss_or_repeat(spark):
    whole = _replay(spark, tempfile.mkdtemp(prefix="replay-"), at_once=100)
    out = tempfile.mkdtemp(prefix="replay-")
    first = _replay(spark, out, stop_after=3)
    assert sorted(first.committed()) == first.batches()[:3]
    first.apply(first.batches()[3:5], stop_before_commit=True)
    assert len(first.committed()) == 3
    resumed = _replay(spark, out, at_once=100)
    assert sorted(resumed.committed()) == resumed.batches()
    assert _audit_set(resumed) == _audit_set(whole)
    assert resumed.audit_rows().select("stay_id").distinct().count() == resumed.audit_rows().count()
    a = sorted(tuple(r) for r in resumed.current_fact().collect())
    b = sorted(tuple(r) for r in whole.current_fact().collect())
    assert a == b
    set_based = sorted(tuple(r) for r in replay.replayed_state(landing.stays(spark, data_dir("sf0.001"))).collect())
    assert a == set_based


def test_replay_reads_its_input_once_and_takes_in_later_batches(spark):
    stays = landing.stays(spark, data_dir("sf0.001"))
    folder, out = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="replay-")
    stays.where("load_timestamp < '2024-01-01'").write.parquet(f"{folder}/a")
    runner = replay.BatchReplay(spark.read.parquet(f"{folder}/a"), out)
    runner.stage()
    # Once staged, batches are applied without the landed rows.
    gone = replay.BatchReplay(spark.read.parquet(f"{folder}/a").where("raise_error('read again') is null"), out)
    gone.run(at_once=100)
    before = gone.audit_rows().count()
    later = replay.BatchReplay(stays, out)
    later.stage()
    later.run(at_once=200)
    whole = replay.replayed_state(stays)
    assert 0 < before < later.audit_rows().count() == whole.count()
    assert later.audit_rows().select("audit_id").distinct().count() == whole.count()
    assert sorted(map(tuple, later.current_fact().collect())) == sorted(map(tuple, whole.collect()))


def test_streaming_upsert_restart_and_duplicate_delivery(spark):
    root = data_dir("sf0.001")
    stays = landing.stays(spark, root)
    land = tempfile.mkdtemp(prefix="landing-")
    table = os.path.join(land, "stay_records.parquet")
    stays.filter("ingest_seq % 2 = 0").write.parquet(table + "/part=a")
    guests, rooms = landing.guests(spark, root), landing.rooms(spark, root)
    out = tempfile.mkdtemp(prefix="stream-")
    sj.fact_upsert(landing_stream(spark, land, "stay_records"), guests, rooms, out)
    # More files land, one of them a second delivery of rows already seen.
    stays.filter("ingest_seq % 2 = 1").write.parquet(table + "/part=b")
    stays.filter("ingest_seq % 4 = 0").write.parquet(table + "/part=c")
    result = sj.fact_upsert(landing_stream(spark, land, "stay_records"), guests, rooms, out)
    batch = jobs.streaming_fact_upsert(spark, root)
    assert sorted(tuple(r) for r in result.collect()) == sorted(tuple(r) for r in batch.collect())


def test_cancellation_model_beats_chance_on_held_out_stays(spark):
    feats = models.booking_features(landing.stays(spark, data_dir("sf0.01"))).filter("label is not null")
    train = feats.filter(F.pmod(F.xxhash64("stay_id"), F.lit(5)) != 0)
    test = feats.filter(F.pmod(F.xxhash64("stay_id"), F.lit(5)) == 0)
    model = models.propensity_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.55


def test_cancellation_scores_read_stored_features_only(spark):
    scored = jobs.cancellation_propensity(spark, data_dir("sf0.001"))
    files = scored.inputFiles()
    assert files and all("/booking_features/" in f for f in files)
    last = {r.stay_id: r for r in sorted(landing.stays(spark, data_dir("sf0.001")).collect(), key=lambda r: r.ingest_seq)}
    want = {k for k, r in last.items() if k is not None and (r.status or "").strip(" ").upper() == "CHECKEDIN" and r.checkout_ts is None}
    assert {r.stay_id for r in scored.collect()} == want


def test_forecast_beats_flat_mean_on_last_weeks(spark):
    nightly = jobs.nightly_occupancy_by_room_type(spark, data_dir("sf0.01")).persist()
    last = nightly.agg(F.max("night")).first()[0]
    cut = nightly.filter(F.col("night") <= F.date_sub(F.lit(last), 28))
    held = nightly.filter(F.col("night") > F.date_sub(F.lit(last), 28))
    fc = models.occupancy_forecast(cut)
    joined = held.join(fc, ["room_type", "night"]).collect()
    mean = {r.room_type: r.m for r in cut.groupBy("room_type").agg(F.avg("rooms_occupied").alias("m")).collect()}
    err = sum(abs(r.rooms_occupied - r.forecast_rooms_occupied) for r in joined)
    flat = sum(abs(r.rooms_occupied - mean[r.room_type]) for r in joined)
    assert joined and err < flat


def test_streaming_audit_and_alerts_survive_restart_and_redelivery(spark):
    root = data_dir("sf0.001")
    stays = landing.stays(spark, root)
    land = tempfile.mkdtemp(prefix="landing-")
    table = os.path.join(land, "stay_records.parquet")
    guests, rooms = landing.guests(spark, root), landing.rooms(spark, root)
    audit_out, alert_out = tempfile.mkdtemp(prefix="audit-"), tempfile.mkdtemp(prefix="alerts-")
    # Versions arrive in landing order: the first half, then a restart with the
    # second half and a file re-delivering part of the first half.
    mid = stays.approxQuantile("ingest_seq", [0.5], 0.0)[0]
    stays.filter(F.col("ingest_seq") < mid).write.parquet(table + "/part=a")
    sj.audit_changes_stream(landing_stream(spark, land, "stay_records"), guests, rooms, audit_out)
    sj.late_version_alerts(landing_stream(spark, land, "stay_records"), alert_out)
    stays.filter(F.col("ingest_seq") >= mid).write.parquet(table + "/part=b")
    stays.filter((F.col("ingest_seq") < mid) & (F.col("ingest_seq") % 2 == 0)).write.parquet(table + "/part=c")
    audit = sj.audit_changes_stream(landing_stream(spark, land, "stay_records"), guests, rooms, audit_out)
    alerts = sj.late_version_alerts(landing_stream(spark, land, "stay_records"), alert_out)
    from staylytics.operators import history
    assert sorted(tuple(r) for r in audit.collect()) == sorted(tuple(r) for r in jobs.audit_stay_changes(spark, root).collect())
    got = sorted(tuple(r) for r in alerts.collect())
    assert got == sorted(tuple(r) for r in history.late_versions(stays).collect())


def test_streams_lose_no_version_when_files_interleave(spark):
    root = data_dir("sf0.001")
    stays = landing.stays(spark, root)
    land = tempfile.mkdtemp(prefix="landing-")
    guests, rooms = landing.guests(spark, root), landing.rooms(spark, root)
    audit_out, alert_out = tempfile.mkdtemp(prefix="audit-"), tempfile.mkdtemp(prefix="alerts-")
    for part in (1, 0):  # the second file holds numbers below and above those of the first
        stays.filter(F.col("ingest_seq") % 2 == part).coalesce(1).write.parquet(f"{land}/stay_records.parquet/part={part}")
        audit = sj.audit_changes_stream(landing_stream(spark, land, "stay_records"), guests, rooms, audit_out)
        alerts = sj.late_version_alerts(landing_stream(spark, land, "stay_records"), alert_out)
    newest, want = {}, set()
    rows = {r.ingest_seq: r for r in stays.collect() if r.stay_id is not None}
    for r in sorted(rows.values(), key=lambda r: (r.ingest_seq % 2 == 0, r.ingest_seq)):
        if r.last_updated:
            if r.last_updated < newest.get(r.stay_id, r.last_updated):
                want.add(r.ingest_seq)
            newest[r.stay_id] = max(newest.get(r.stay_id, r.last_updated), r.last_updated)
    assert {r.ingest_seq for r in alerts.collect()} == want
    # The audit rows, replayed as they arrived, lead from each state to the next.
    state = {}
    for r in sorted(audit.collect(), key=lambda r: (r.ingest_seq % 2 == 0, r.ingest_seq)):
        assert (r.operation_type == "INSERT") == (r.stay_id not in state)
        assert r.stay_id not in state or state[r.stay_id] == (r.old_status, r.old_total_amount)
        state[r.stay_id] = (r.new_status, r.new_total_amount)
    valid = quality.drop_invalid(stays, guests, rooms).filter("stay_id is not null").collect()
    last = {r.stay_id: (r.status, r.total_amount) for r in sorted(valid, key=lambda r: (r.ingest_seq % 2 == 0, r.ingest_seq))}
    assert state == last


def test_cancellation_history_holds_only_what_was_known(spark):
    root = data_dir("sf0.001")
    rows = [r for r in landing.stays(spark, root).collect() if r.stay_id is not None]
    first, last = {}, {}
    for r in sorted(rows, key=lambda r: r.ingest_seq):
        first[r.stay_id] = min(first.get(r.stay_id, r.load_timestamp), r.load_timestamp)
        last[r.stay_id] = r
    ended = [(r.guest_id, r.load_timestamp.date()) for r in last.values()
             if (r.status or "").strip(" ").upper() in models.FINISHED]
    got = {r.stay_id: r.guest_prior_stays for r in models.booking_features(landing.stays(spark, root)).collect()}
    assert len(got) == len(last)
    for stay, r in last.items():
        assert got[stay] == (r.guest_id is not None and sum(g == r.guest_id and day < first[stay].date() for g, day in ended))


def test_revpar_matches_night_by_night_expansion(spark):
    import datetime as dt
    from decimal import Decimal
    root = data_dir("sf0.001")
    as_of = dt.datetime(2026, 1, 1, 6, 0, 0)
    rooms = landing.rooms(spark, root).collect()
    first = {}
    for r in sorted(rooms, key=lambda r: r.ingest_seq):
        if r.room_id is not None and r.room_id not in first:
            first[r.room_id] = r.room_type or "Unknown"
    latest = {}
    for r in landing.stays(spark, root).collect():
        if r.stay_id is None:
            continue
        key = (r.last_updated or dt.date(1, 1, 1), r.ingest_seq)
        if r.stay_id not in latest or key > latest[r.stay_id][0]:
            latest[r.stay_id] = (key, r)
    sold, revenue = Counter(), {}
    occupied, span = {}, {}
    for _, r in latest.values():
        if r.status not in ("CheckedIn", "CheckedOut") or r.checkin_ts is None:
            continue
        rtype = first.get(r.room_id, "Unknown")
        a = r.checkin_ts.date()
        b = (r.checkout_ts or as_of).date() - dt.timedelta(days=1)
        if a > b:
            continue
        nights = (b - a).days + 1
        lo, hi = span.get(rtype, (a, b))
        span[rtype] = (min(lo, a), max(hi, b))
        share = (r.total_amount or Decimal(0)) / nights
        for i in range(nights):
            night = a + dt.timedelta(days=i)
            month = night.replace(day=1)
            revenue[(month, rtype)] = revenue.get((month, rtype), Decimal(0)) + share
            if r.room_id is not None:
                occupied.setdefault((night, rtype), set()).add(r.room_id)
    for (night, rtype), ids in occupied.items():
        sold[(night.replace(day=1), rtype)] += len(ids)
    # Every month of a room type's span has a row, zero-sale months included.
    months = set()
    for rtype, (lo, hi) in span.items():
        m = lo.replace(day=1)
        while m <= hi:
            months.add((m, rtype))
            m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    got = {(r.month, r.room_type): r for r in jobs.revpar_by_room_type_monthly(spark, root).collect()}
    assert set(got) == months
    inventory = Counter(first.values())
    for key, row in got.items():
        assert row.room_nights_sold == sold.get(key, 0)
        assert abs(row.revenue - revenue.get(key, Decimal(0))) <= Decimal("0.011")
        days = ((key[0].replace(day=28) + dt.timedelta(days=4)).replace(day=1) - key[0]).days
        assert row.available_room_nights == inventory.get(key[1], 0) * days

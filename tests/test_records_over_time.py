"""The fact as of past days, and one record per person, against plain searches."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from staylytics import jobs
from staylytics.operators import history, models
from staylytics.operators.identity import GOLDEN_COLUMNS
from staylytics.schemas import STAY_DATA_COLUMNS
from staylytics.sources import landing
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_gives_the_fact_of_any_day(spark, folder):
    rows = [r for r in landing.stays(spark, data_dir(folder)).collect() if r.stay_id is not None]
    periods = jobs.stay_fact_history(spark, data_dir(folder)).persist()
    by_stay = defaultdict(list)
    for p in periods.collect():
        by_stay[p.stay_id].append((p.valid_from, p.valid_to))
    for own in by_stay.values():
        own.sort()
        assert [to for _, to in own] == [start for start, _ in own[1:]] + [None]  # no gaps, no overlaps
    for day in (dt.date(2023, 6, 1), dt.date(2024, 12, 24), dt.date(2027, 1, 1)):
        fact = {}
        for r in sorted(rows, key=lambda r: (r.load_timestamp.date(), -r.ingest_seq)):
            if r.load_timestamp.date() <= day:
                fact[r.stay_id] = tuple(r[c] for c in STAY_DATA_COLUMNS)
        assert {r.stay_id: tuple(r) for r in history.fact_as_of(periods, day).collect()} == fact


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_golden_records_match_a_search(spark, folder):
    root = data_dir(folder)
    person = {r.guest_id: r.person_id for r in jobs.guest_identity_resolution(spark, root).collect()}
    guests, stays = defaultdict(list), defaultdict(list)
    for g in landing.guests(spark, root).collect():
        if g.guest_id is not None:
            guests[person[g.guest_id]].append(g)
    for s in jobs.dedupe_stay_records(spark, root).collect():
        if s.guest_id in person:
            stays[person[s.guest_id]].append(s)
    want = {}
    for p, rows in guests.items():
        rows.sort(key=lambda g: g.ingest_seq)
        latest = [next((g[c].strip() for g in reversed(rows) if (g[c] or "").strip()), None) for c in GOLDEN_COLUMNS]
        totals = [s.total_amount for s in stays[p] if s.total_amount is not None]
        want[p] = (sorted({g.guest_id for g in rows}), *latest, len(stays[p]), sum(totals, Decimal(0)) if totals else None,
                   max((s.checkin_ts for s in stays[p] if s.checkin_ts), default=None))
    got = jobs.guest_golden_records(spark, root).collect()
    assert {r.person_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    ids = [i for r in got for i in r.guest_ids]
    assert len(ids) == len(set(ids)) == len(person)


def test_forecast_has_every_night_of_a_weekend_room_type(spark):
    start = dt.date(2025, 1, 6)  # a Monday
    nights = [(start + dt.timedelta(days=i), kind, 4) for i in range(70) for kind in ("Daily", "Weekend") if kind == "Daily" or i % 7 > 4]
    got = models.occupancy_forecast(spark.createDataFrame(nights, "night date, room_type string, rooms_occupied long")).collect()
    assert len(got) == 2 * 28
    assert all(r.forecast_rooms_occupied == (4 if r.room_type == "Daily" or r.night.weekday() > 4 else 0) for r in got)

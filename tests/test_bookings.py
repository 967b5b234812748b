"""Guest and room extracts against Python's csv module, and the return rate against a plain search."""

import csv
from collections import defaultdict

import pandas as pd
import pytest

from staylytics import jobs
from staylytics.schemas import GUEST_EXTRACT, ROOM_EXTRACT
from staylytics.sources import landing
from tests.conftest import data_dir
from tests.test_feed import _date, _long, _money

PARSE = {"bigint": _long, "date": _date, "decimal(10,2)": _money}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("table, job, columns", [(landing.GUEST_CSV_LINES, jobs.guest_csv_by_name, GUEST_EXTRACT),
                                                 (landing.ROOM_CSV_LINES, jobs.room_csv_by_name, ROOM_EXTRACT)])
def test_extracts_match_csv_module(spark, folder, table, job, columns):
    files = defaultdict(dict)
    for r in landing.read_table(spark, data_dir(folder), table).collect():
        files[r.file_name][r.line_no] = r.line
    want = {}
    for name, lines in files.items():
        header = [h.strip() for h in next(csv.reader([lines[1]]))]
        for n, line in lines.items():
            if n > 1:
                fields = dict(zip(header, next(csv.reader([line]), [])))
                texts = {c: None if (t := fields.get(h)) in (None, "", "NULL", "null") else t for c, (h, _) in columns.items()}
                want[name, n] = tuple((texts[c] or "").strip() if c == "phone_number" else (texts[c] or "") if kind == "string"
                                      else texts[c] and PARSE[kind](texts[c]) for c, (_, kind) in columns.items())
    got = job(spark, data_dir(folder)).collect()
    assert len(got) == len(want) and {(r.file_name, r.line_no): tuple(r)[2:] for r in got} == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_return_rate_matches_search(spark, folder):
    person = {r.guest_id: r.person_id for r in jobs.guest_identity_resolution(spark, data_dir(folder)).collect()}
    stays = defaultdict(list)
    for r in jobs.dedupe_stay_records(spark, data_dir(folder)).collect():
        if r.guest_id in person:
            stays[person[r.guest_id]].append(r)
    guests = back = 0
    for own in stays.values():
        left = [(r.stay_id, r.checkout_ts) for r in own if r.status == "CheckedOut" and r.checkout_ts]
        came = [(r.stay_id, r.checkin_ts) for r in own if r.status in ("CheckedIn", "CheckedOut") and r.checkin_ts]
        guests += bool(left)
        back += any(a != b and out <= at <= out + pd.DateOffset(months=12) for a, out in left for b, at in came)
    row = jobs.guest_return_rate(spark, data_dir(folder)).first()
    assert (row.guests, row.returning_guests) == (guests, back)
    assert row.return_pct == pytest.approx(100 * back / guests, abs=0.0051)

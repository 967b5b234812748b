"""Feed parsing checked against Python's csv module, line by line."""

import csv
import datetime as dt
from decimal import Decimal, InvalidOperation

from staylytics.schemas import STAY_DATA_COLUMNS, STAY_HEADER_NAMES
from staylytics.sources import csv_feed, landing
from tests.conftest import data_dir


def _ts(text):
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%m/%d/%Y %H:%M"):
        try:
            if fmt == "%m/%d/%Y %H:%M" and len(text) != 16:
                continue
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    return None


def _date(text):
    for fmt in ("%Y-%m-%d", "%m/%d/%Y"):
        try:
            if len(text) != 10:
                continue
            return dt.datetime.strptime(text, fmt).date()
        except ValueError:
            pass
    return None


def _long(text):
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return None
    return int(d) if d == d.to_integral_value() else None


def _money(text):
    try:
        return Decimal(text.strip()).quantize(Decimal("0.01"))
    except InvalidOperation:
        return None


PARSE = {"checkin_ts": _ts, "checkout_ts": _ts, "last_updated": _date, "stay_id": _long,
         "guest_id": _long, "room_id": _long, "number_of_guests": _long, "room_rate": _money,
         "extra_charges": _money, "discount_amount": _money, "total_amount": _money}


def brute_force(lines):
    files = {}
    for r in lines:
        files.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    out = {}
    for name, body in files.items():
        header = [h.strip() for h in next(csv.reader([body[1]]))]
        for no, line in body.items():
            if no == 1:
                continue
            fields = next(csv.reader([line]))
            row = {}
            for col, h in zip(STAY_DATA_COLUMNS, STAY_HEADER_NAMES):
                text = fields[header.index(h)] if h in header and header.index(h) < len(fields) else None
                if text in ("NULL", "null", ""):
                    text = None
                row[col] = None if text is None else PARSE.get(col, lambda x: x)(text)
            out[(name, no)] = row
    return out


def test_by_name_matches_python_csv(spark):
    lines = landing.csv_lines(spark, data_dir("sf0.001"))
    want = brute_force([r.asDict() for r in lines.collect()])
    got = {(r.file_name, r.line_no): {c: r[c] for c in STAY_DATA_COLUMNS}
           for r in csv_feed.stays_by_name(lines).collect()}
    assert got.keys() == want.keys()
    diffs = [(k, c, got[k][c], want[k][c]) for k in want for c in STAY_DATA_COLUMNS if got[k][c] != want[k][c]]
    assert not diffs, diffs[:5]


def _made_up_feed(spark):
    # Feed lines made up for the test: padded header, quoted commas and quotes,
    # NULL tokens, a short row, an unparseable time and a swapped header.
    rows = [
        ("a.csv", 1, " StayID ,GuestID,RoomID,CheckinDateTime,CheckoutDateTime,BookingSource,NumberOfGuests,"
                     "RoomRate,ExtraCharges,DiscountAmount,TotalAmount,PaymentMode,Status,LastUpdated,Notes"),
        ("a.csv", 2, '1,2,3,2025-01-05 10:00:00,NULL,"Online, ""web""",2.0,10.00,0,0,10.00,Card,CheckedIn,'
                     '01/06/2025,"a, b"'),
        ("a.csv", 3, "4,5,6,TBD,,Agent,1,10,0,0,10,Cash,CheckedOut,2025-01-07,x"),
        ("a.csv", 4, "7,8,9,2025-01-05T10:00:00"),
        ("b.csv", 1, "StayID,GuestID,RoomID,CheckinDateTime,CheckoutDateTime,PaymentMode,NumberOfGuests,"
                     "RoomRate,ExtraCharges,DiscountAmount,TotalAmount,BookingSource,Status,LastUpdated"),
        ("b.csv", 2, "11,2,3,01/05/2025 10:30,01/07/2025 09:00,Card,1,10,0,0,20,Online,CheckedOut,01/07/2025"),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_made_up_feed_by_name_and_quarantine(spark):
    lines = _made_up_feed(spark)
    rows = {(r.file_name, r.line_no): r for r in csv_feed.stays_by_name(lines).collect()}
    r = rows[("a.csv", 2)]
    assert (r.stay_id, r.booking_source, r.number_of_guests, r.checkout_ts) == (1, 'Online, "web"', 2, None)
    assert r.last_updated == dt.date(2025, 1, 6)
    assert rows[("a.csv", 3)].checkin_ts is None and rows[("a.csv", 3)].stay_id == 4
    assert rows[("b.csv", 2)].payment_mode == "Card" and rows[("b.csv", 2)].booking_source == "Online"
    q = {(r.file_name, r.line_no): r.reasons for r in csv_feed.quarantine(lines).collect()}
    assert q == {("a.csv", 3): ["bad_checkin_ts"], ("a.csv", 4): ["short_row"]}


def test_made_up_feed_by_position_rejects_bad_files(spark):
    accepted, rejected = csv_feed.load_by_position(_made_up_feed(spark))
    assert {r.file_name: r.first_bad_line for r in rejected.collect()} == {"a.csv": 2}
    got = accepted.collect()
    assert len(got) == 1 and got[0].booking_source == "Card" and got[0].payment_mode == "Online"


def test_by_position_accepts_the_same_files_as_python_csv(spark):
    lines = landing.csv_lines(spark, data_dir("sf0.1"))
    files = {}
    for r in lines.collect():
        files.setdefault(r.file_name, []).append((r.line_no, r.line))
    want = set()
    for name, body in files.items():
        ok = True
        for no, line in body:
            if no == 1:
                continue
            fields = next(csv.reader([line]))
            if len(fields) != len(STAY_DATA_COLUMNS):
                ok = False
                break
            for col, text in zip(STAY_DATA_COLUMNS, fields):
                if text not in ("NULL", "null", "") and col in PARSE and PARSE[col](text) is None:
                    ok = False
            if not ok:
                break
        if ok:
            want.add(name)
    accepted, rejected = csv_feed.load_by_position(lines)
    assert {r.file_name for r in accepted.select("file_name").distinct().collect()} == want
    assert {r.file_name for r in rejected.collect()} == set(files) - want


def test_feed_files_read_from_storage_round_trip(spark, tmp_path):
    lines = landing.csv_lines(spark, data_dir("sf0.001")).collect()
    for name in {r.file_name for r in lines}:
        body = sorted((r.line_no, r.line) for r in lines if r.file_name == name)
        target = tmp_path / name.replace("/", "_")
        target.write_text("\n".join(text for _, text in body) + "\n")
    read = csv_feed.read_feed_files(spark, str(tmp_path))
    got = sorted((r.file_name.rsplit("/", 1)[-1], r.line_no, r.line) for r in read.collect())
    want = sorted((r.file_name.replace("/", "_"), r.line_no, r.line) for r in lines)
    assert got == want


def test_catalog_tables_are_created_once(spark, tmp_path):
    from staylytics.sources import catalog
    names = catalog.create_tables(spark, "staylytics_test", str(tmp_path))
    assert catalog.create_tables(spark, "staylytics_test", str(tmp_path)) == names
    cols = [c.name for c in spark.catalog.listColumns("staylytics_test.guest_stay")]
    assert cols[0] == "stay_id" and cols[-1] == "etl_load_timestamp"


def test_catalog_shows_what_the_last_load_committed(spark, tmp_path):
    from staylytics import jobs
    from staylytics.sources import catalog
    from staylytics.sources.load_tables import LoadTables
    fact, audit = jobs.script_fact(spark, data_dir("sf0.001")), landing.audit_log(spark, data_dir("sf0.001"))
    tables = LoadTables(spark, str(tmp_path))

    def seen():
        catalog.create_tables(spark, "staylytics_loads", str(tmp_path))
        return tuple(spark.table(f"staylytics_loads.{n}").count() for n in ("guest_stay", "guest_stay_audit"))

    assert seen() == (0, 0)
    for number, rows in enumerate((50, 70), 1):
        load = tables.begin()
        load.replace("guest_stay", fact.limit(rows))
        load.append("guest_stay_audit", audit.limit(10))
        before = seen()
        assert before == (50 if number == 2 else 0, 10 * (number - 1))  # nothing shows before the commit
        load.commit()
        assert seen() == seen() == (rows, 10 * number)

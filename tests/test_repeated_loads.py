"""Loads that run more than once, and values that do not parse."""

from pyspark.sql import functions as F

from staylytics import jobs
from staylytics.functions.parsing import parse_long
from staylytics.operators import identity, quality
from staylytics.operators.graph import connected_components
from staylytics.operators.ranking import number_rows
from staylytics.plans import extracts, script, worksheet
from staylytics.sources import landing
from staylytics.sources.load_tables import LoadTables
from tests.conftest import data_dir


def test_numbers_that_do_not_fit_are_null(spark):
    text = ["7", "2.0", "-3.000", "2.5", "2.0000001", "99999999999999999999", "TBD", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in text], "t string").select(parse_long("t")).collect()]
    assert got == [7, 2, -3, None, None, None, None, None, None]


def test_one_audit_log_grows_over_loads(spark):
    root = data_dir("sf0.001")
    rows = jobs.audit_log_over_loads(spark, root).collect()
    ids = [r.audit_id for r in rows]
    assert len(set(ids)) == len(ids) > 0
    assert min(ids) > landing.audit_log(spark, root).agg(F.max("audit_id")).first()[0]
    last = 0
    for date in sorted({r.load_date for r in rows}):
        own = [r.audit_id for r in rows if r.load_date == date]
        assert min(own) > last
        last = max(own)
    assert all(r.changed_at and r.changed_by for r in rows)
    # The log replayed in order ends in the state of each stay's last valid version.
    state = {}
    for r in sorted(rows, key=lambda r: (r.load_date, r.ingest_seq)):
        old = state.get(r.stay_id)
        assert (r.operation_type == "INSERT") == (old is None)
        assert old is None or old == (r.old_status, r.old_total_amount)
        state[r.stay_id] = (r.new_status, r.new_total_amount)


def test_incremental_load_returns_only_validated_stays(spark):
    root = data_dir("sf0.01")
    stays, guests, rooms = landing.stays(spark, root), landing.guests(spark, root), landing.rooms(spark, root)
    valid = quality.drop_invalid(script.changed_since(stays, jobs.SINCE), guests, rooms)
    want = {r[0] for r in valid.where("stay_id is not null").select("stay_id").distinct().collect()}
    assert {r.stay_id for r in jobs.incremental_load_script(spark, root).select("stay_id").collect()} == want


def test_long_chains_are_one_component(spark):
    edges = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = connected_components(edges.union(spark.createDataFrame([(900, 901), (905, 905), (None, 3)], "a long, b long")), "a", "b")
    assert {r.node: r.component for r in got.collect()} == {**{i: 0 for i in range(501)}, 900: 900, 901: 900}


def test_guests_link_through_padded_values(spark):
    guests = spark.createDataFrame([(1, "a@x.org\t", None), (2, " A@x.org", "D1"), (3, None, "d1\n"), (4, " ", "")],
                                   "guest_id long, email string, id_proof_number string")
    got = {r.guest_id: (r.person_id, r.component_size) for r in identity.resolve_identities(guests).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_each_stay_is_backfilled_once_over_set_based_loads(spark):
    root = data_dir("sf0.001")
    tables = jobs._load_tables(spark, root, "test")
    rows = jobs._repeated_loads(spark, root, tables, set_based=True).collect()
    log = tables.read("guest_stay_audit").collect()
    assert len({r.audit_id for r in log}) == len(log) == landing.audit_log(spark, root).count() + len(rows)
    first = {}  # the first load that brings a stay, and its first landed row by then
    known = {r.stay_id for r in landing.audit_log(spark, root).collect()}
    for r in sorted(landing.stays(spark, root).where("stay_id is not null").collect(), key=lambda r: r.ingest_seq):
        at = next(at for at, _ in jobs.LOADS if str(r.load_timestamp) <= at)
        if r.stay_id not in known and at < first.get(r.stay_id, ("9",))[0]:
            first[r.stay_id] = (at, r.status, r.total_amount)
    assert {r.stay_id: (str(r.load_date), r.new_status, r.new_total_amount) for r in rows} == {
        k: (at[:10], *rest) for k, (at, *rest) in first.items()}
    assert all(r.operation_type == "INSERT" and r.changed_at and r.changed_by for r in rows)
    again = worksheet.run_full_load(landing.stays(spark, root), landing.guests(spark, root), landing.rooms(spark, root), tables,
                                    jobs.AS_OF, jobs.REPORT_DAY, with_reports=False)
    assert again.tables["audit_new"].count() == 0


def test_a_stopped_load_leaves_nothing_and_its_retry_replaces_it(spark, tmp_path):
    tables = LoadTables(spark, str(tmp_path))
    rows = landing.audit_log(spark, data_dir("sf0.001")).limit(20).persist()
    for number in range(2):
        tables.begin().append("guest_stay_audit", rows.union(rows))  # stops before the commit
        load = tables.begin()
        assert load.number == number
        load.append("guest_stay_audit", rows)
        load.commit()
        assert tables.read("guest_stay_audit").count() == 20 * (number + 1)


def test_load_tables_are_stored_compactly(spark, tmp_path):
    load = LoadTables(spark, str(tmp_path)).begin()
    rows = load.replace("guest_stay_audit", landing.audit_log(spark, data_dir("sf0.001")))
    assert rows.inputFiles() and all(f.endswith(".zstd.parquet") for f in rows.inputFiles())


def test_sql_tables_follow_repeated_loads(spark):
    root = data_dir("sf0.001")
    stays, guests, rooms = landing.stays(spark, root), landing.guests(spark, root), landing.rooms(spark, root)
    got = {r.table_name: r.row_count for r in jobs.sql_tables_after_loads(spark, root).collect()}
    staged, ids = 0, set()
    for at, since in jobs.LOADS:
        landed = stays.where(F.col("load_timestamp") <= F.lit(at).cast("timestamp_ntz"))
        valid = quality.drop_invalid(script.changed_since(landed, since), guests, rooms).select("stay_id").collect()
        staged += len(valid)
        ids |= {r[0] for r in valid} - {None}
    added = jobs.audit_log_over_loads(spark, root).count()
    assert got == {"stg_guest_master": guests.count(), "stg_room_master": rooms.count(), "stg_checkin_checkout": staged,
                   "guest_stay": len(ids), "guest_stay_audit": landing.audit_log(spark, root).count() + added}


def test_extracts_load_end_to_end_and_only_once(spark, tmp_path):
    root = data_dir("sf0.001")
    lines = [landing.read_table(spark, root, n) for n in (landing.GUEST_CSV_LINES, landing.ROOM_CSV_LINES, landing.CSV_LINES)]
    tables = LoadTables(spark, str(tmp_path))
    load = lambda stays: extracts.load_extracts(*lines[:2], stays, tables, jobs.AS_OF, jobs.REPORT_DAY)
    rows = lambda df: sorted((tuple(r) for r in df.drop("etl_load_timestamp").collect()), key=str)
    first = load(lines[2])
    fact = rows(first.fact)

    # The last valid line of each stay, by file name and line, says what the fact holds.
    guests = {r.guest_id for r in jobs.guest_csv_by_name(spark, root).collect()} - {None}
    rooms = {r.room_id for r in jobs.room_csv_by_name(spark, root).collect()} - {None}
    last = {}
    for r in sorted(jobs.csv_feed_by_name(spark, root).collect(), key=lambda r: (r.file_name.encode(), r.line_no)):
        if r.stay_id and r.guest_id in guests and r.room_id in rooms and r.checkin_ts and r.total_amount is not None and r.total_amount >= 0:
            last[r.stay_id] = (r.guest_id, r.room_id, r.checkin_ts, r.total_amount, r.status, r.last_updated)
    assert {r.stay_id: (r.guest_id, r.room_id, r.checkin_ts, r.total_amount, r.status, r.last_updated) for r in first.fact.collect()} == last
    assert len(last) > 0

    again = load(lines[2])
    assert rows(again.fact) == fact and again.tables["audit_new"].count() == 0 and again.tables["validated"].count() == 0
    name = lines[2].agg(F.min("file_name")).first()[0]
    changed = load(lines[2].where(~((F.col("file_name") == name) & (F.col("line_no") == 3))))  # a corrected file comes again
    assert changed.tables["validated"].count() > 0


def test_rows_are_numbered_in_order(spark, tmp_path):
    names = spark.range(500).select(F.concat(F.lit("f"), F.pmod(F.col("id") * 37, F.lit(500)).cast("string")).alias("name"))

    def write(df):
        df.write.parquet(f"{tmp_path}/rows")
        return spark.read.parquet(f"{tmp_path}/rows")

    got = {r.name: r.n for r in number_rows(names, [F.asc("name")], "n", write).collect()}
    assert got == {name: i for i, name in enumerate(sorted(got), 1)} and len(got) == 500

"""DuckDB SQL stating what the jobs return, over views named after the
landing tables (guest_master, room_master, stay_records, stay_audit_log).

The tests run each statement in DuckDB and compare it with the job.  Means
and ratios are computed in integer cents with explicit half-away-from-zero
rounding, because DuckDB divides decimals in binary floating point.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2026-01-01 06:00:00'"
DAY = "DATE '2025-06-15'"


def _first(table: str, key: str, desc: bool = False) -> str:
    order = "ingest_seq DESC" if desc else "ingest_seq"
    return (f"(SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY {order}) AS rn_ FROM {table} WHERE {key} IS NOT NULL) WHERE rn_ = 1)")


def _cents_div(num: str, den: str) -> str:
    """num / den rounded half away from zero to whole units, then / 100, as DOUBLE.

    ``num`` is in hundredths already scaled as the caller needs.
    """
    return (f"(CASE WHEN ({den}) = 0 OR ({den}) IS NULL OR ({num}) IS NULL THEN NULL ELSE "
            f"sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))) / 100.0 END)")


def _mean(col: str) -> str:
    """Mean of a 2-place decimal column, half away from zero to 2 places."""
    s = f"CAST(sum({col}) * 100 AS HUGEINT)"
    return _cents_div(s, f"count({col})")


def _ws_secs(start: str, end: str) -> str:
    return f"datediff('second', {start}, COALESCE({end}, {AS_OF}))"


def _to_money_cents(secs: str, per: int) -> str:
    cents = f"(sign({secs}) * ((abs({secs}) * 200 + {per}) // {2 * per}))"
    return f"CAST({cents} / 100.0 AS DECIMAL(10,2))"


def _hours_script(start: str, end: str) -> str:
    f = f"((epoch_us(COALESCE({end}, {AS_OF})) - epoch_us({start}))::DOUBLE / 3600000000.0)"
    return f"COALESCE(round_even({f} * 100, 0) / 100, 0.0)"


def _days_script(hours: str) -> str:
    return f"(round_even(({hours}) / 24.0 * 100, 0) / 100)"


WORKSHEET_ROWS = f"""
g AS {_first('guest_master', 'guest_id')},
r AS {_first('room_master', 'room_id')}
"""


def _enrich_ws(stays: str) -> str:
    return f"""
SELECT s.*, COALESCE(trim(g.first_name, ' ') || ' ' || trim(g.last_name, ' '), 'Unknown') AS guest_full_name,
       g.gender, g.email, g.city, g.country,
       COALESCE(r.room_type, 'Unknown') AS room_type, COALESCE(r.bed_type, 'Unknown') AS bed_type,
       r.floor_number, COALESCE(r.amenities, '') AS amenities,
       {_to_money_cents(_ws_secs('s.checkin_ts', 's.checkout_ts'), 3600)} AS stay_duration_hours,
       {_to_money_cents(_ws_secs('s.checkin_ts', 's.checkout_ts'), 86400)} AS stay_duration_days
FROM {stays} s LEFT JOIN g ON s.guest_id = g.guest_id LEFT JOIN r ON s.room_id = r.room_id"""


# The stay fact under the set-based rules, as a WITH prefix ending in "fact".
WORKSHEET_FACT = f"""WITH {WORKSHEET_ROWS},
fact AS ({_enrich_ws(_first('stay_records', 'stay_id'))})
"""

_VALID = """
stays_valid AS (SELECT * FROM stay_records
  WHERE guest_id IN (SELECT guest_id FROM guest_master) AND room_id IN (SELECT room_id FROM room_master)
    AND checkin_ts IS NOT NULL AND total_amount >= 0)"""

# The stay fact under the row-by-row rules, as a WITH prefix ending in "fact".
SCRIPT_FACT = f"""WITH {_VALID},
g AS {_first('guest_master', 'guest_id', desc=True)},
r AS {_first('room_master', 'room_id', desc=True)},
s AS {_first('stays_valid', 'stay_id', desc=True)},
fact AS (
SELECT s.*,
  regexp_replace(COALESCE(g.first_name, ''), '^\\s+|\\s+$', '', 'g') || ' ' ||
  regexp_replace(COALESCE(g.last_name, ''), '^\\s+|\\s+$', '', 'g') AS guest_full_name,
  COALESCE(r.room_type, '') AS room_type,
  CAST({_hours_script('s.checkin_ts', 's.checkout_ts')} AS DECIMAL(10,2)) AS stay_duration_hours,
  CAST({_days_script(_hours_script('s.checkin_ts', 's.checkout_ts'))} AS DECIMAL(10,2)) AS stay_duration_days
FROM s JOIN g ON s.guest_id = g.guest_id JOIN r ON s.room_id = r.room_id)
"""

IN_HOUSE = (f"CAST(checkin_ts AS DATE) <= {DAY} AND (checkout_ts IS NULL OR CAST(checkout_ts AS DATE) >= {DAY})"
            " AND status IN ('CheckedIn', 'CheckedOut')")
ARRIVAL = f"CAST(checkin_ts AS DATE) = {DAY}"


def _kpis(fact_prefix: str, revenue_cond: str, with_active: bool) -> str:
    active = ", count(*) FILTER (WHERE in_house) AS active_stays" if with_active else ""
    active_out = "active_stays, " if with_active else ""
    return f"""{fact_prefix},
flags AS (SELECT *, COALESCE({IN_HOUSE}, false) AS in_house, COALESCE({ARRIVAL}, false) AS arrival FROM fact),
a AS (SELECT count(DISTINCT room_id) FILTER (WHERE in_house) AS rooms_occupied,
             COALESCE(sum(total_amount) FILTER (WHERE {revenue_cond}), 0) AS total_revenue,
             count(*) FILTER (WHERE arrival) AS check_ins_today {active}
      FROM flags),
n AS (SELECT count(*) AS total_rooms_available FROM room_master)
SELECT total_rooms_available, rooms_occupied,
  COALESCE({_cents_div('rooms_occupied * 10000', 'total_rooms_available')}, 0.0) AS occupancy_rate_pct,
  CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue, {active_out}check_ins_today,
  COALESCE({_cents_div('CAST(total_revenue * 100 AS HUGEINT)', 'rooms_occupied')}, 0.0) AS avg_revenue_per_room
FROM a, n"""


def _occupancy(fact_prefix: str, cond: str) -> str:
    return f"""{fact_prefix},
a AS (SELECT count(DISTINCT room_id) AS rooms_occupied_today, COALESCE(sum(total_amount), 0) AS rev
      FROM fact WHERE {cond}),
n AS (SELECT count(*) AS total_rooms_available FROM room_master)
SELECT total_rooms_available, rooms_occupied_today,
  {_cents_div('rooms_occupied_today * 10000', 'total_rooms_available')} AS occupancy_rate_pct,
  CAST(rev AS DECIMAL(20,2)) AS total_revenue_generated,
  {_cents_div('CAST(rev * 100 AS HUGEINT)', 'rooms_occupied_today')} AS avg_revenue_per_occupied_room
FROM a, n"""


def _duration(fact_prefix: str, buckets: bool) -> str:
    extra = """,
  count(*) FILTER (WHERE stay_duration_days <= 1) AS short_stays_1day,
  count(*) FILTER (WHERE stay_duration_days >= 2 AND stay_duration_days <= 7) AS mid_stays_2_7days,
  count(*) FILTER (WHERE stay_duration_days > 7) AS long_stays_over_7days""" if buckets else ""
    return f"""{fact_prefix}
SELECT {_mean('stay_duration_days')} AS avg_length_of_stay_days,
  CAST(min(stay_duration_days) AS DOUBLE) AS min_stay_duration_days,
  CAST(max(stay_duration_days) AS DOUBLE) AS max_stay_duration_days,
  CAST(sum(ceil(stay_duration_days)) AS BIGINT) AS total_guest_nights{extra}
FROM fact WHERE stay_duration_days > 0"""


def _first_version_rows(select: str) -> str:
    return f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ingest_seq) AS c_ FROM stay_records) WHERE c_ = 1)"


DISTINCT_STAYS = _first_version_rows("*")

_STAY_COLS = ("stay_id, guest_id, room_id, checkin_ts, checkout_ts, booking_source, number_of_guests, "
              "room_rate, extra_charges, discount_amount, total_amount, payment_mode, status, last_updated, "
              "load_timestamp, ingest_seq")

_AUDIT_CHANGES = f"""WITH {_VALID},
v AS (SELECT DISTINCT ingest_seq, stay_id, status, total_amount FROM stays_valid WHERE stay_id IS NOT NULL),
l AS (SELECT *, lag(status) OVER w AS old_status, lag(total_amount) OVER w AS old_total_amount,
             row_number() OVER w AS pos FROM v WINDOW w AS (PARTITION BY stay_id ORDER BY ingest_seq))
SELECT ingest_seq, stay_id, CASE WHEN pos = 1 THEN 'INSERT' ELSE 'UPDATE' END AS operation_type,
  CASE WHEN pos = 1 THEN NULL ELSE old_status END AS old_status, status AS new_status,
  CASE WHEN pos = 1 THEN NULL ELSE old_total_amount END AS old_total_amount, total_amount AS new_total_amount
FROM l WHERE pos = 1 OR old_status IS DISTINCT FROM status OR old_total_amount IS DISTINCT FROM total_amount"""

_LATE_VERSIONS = f"""WITH v AS (SELECT DISTINCT ingest_seq, stay_id, last_updated, load_timestamp FROM stay_records
  WHERE stay_id IS NOT NULL),
m AS (SELECT *, max(last_updated) OVER (PARTITION BY stay_id ORDER BY ingest_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_last_updated FROM v)
SELECT ingest_seq, stay_id, last_updated, max_seen_last_updated, load_timestamp FROM m
WHERE last_updated < max_seen_last_updated"""

_QUALITY_STREAM = """SELECT CAST(load_timestamp AS DATE) AS load_date, count(*) AS row_count,
  count(*) FILTER (WHERE guest_id IS NULL OR guest_id NOT IN (SELECT guest_id FROM guest_master WHERE guest_id IS NOT NULL)) AS missing_guest,
  count(*) FILTER (WHERE room_id IS NULL OR room_id NOT IN (SELECT room_id FROM room_master WHERE room_id IS NOT NULL)) AS missing_room,
  count(*) FILTER (WHERE checkin_ts IS NULL) AS null_checkin,
  count(*) FILTER (WHERE checkout_ts < checkin_ts) AS reversed_dates,
  count(*) FILTER (WHERE total_amount < 0) AS negative_total,
  count(*) FILTER (WHERE checkout_ts IS NULL) AS open_stays
FROM stay_records GROUP BY 1"""


def _quality(distinct_ids: bool) -> str:
    if distinct_ids:
        mg = ("(SELECT count(DISTINCT guest_id) + max(CASE WHEN guest_id IS NULL THEN 1 ELSE 0 END) FROM stay_records "
              "WHERE guest_id IS NULL OR guest_id NOT IN (SELECT guest_id FROM guest_master WHERE guest_id IS NOT NULL))")
        mr = ("(SELECT count(DISTINCT room_id) + max(CASE WHEN room_id IS NULL THEN 1 ELSE 0 END) FROM stay_records "
              "WHERE room_id IS NULL OR room_id NOT IN (SELECT room_id FROM room_master WHERE room_id IS NOT NULL))")
        mg, mr = f"COALESCE({mg}, 0)", f"COALESCE({mr}, 0)"
    else:
        mg = ("(SELECT count(*) FROM stay_records WHERE guest_id IS NULL OR guest_id NOT IN "
              "(SELECT guest_id FROM guest_master WHERE guest_id IS NOT NULL))")
        mr = ("(SELECT count(*) FROM stay_records WHERE room_id IS NULL OR room_id NOT IN "
              "(SELECT room_id FROM room_master WHERE room_id IS NOT NULL))")
    return f"""SELECT 'missing_guest' AS check_name, CAST({mg} AS BIGINT) AS issue_count
UNION ALL SELECT 'missing_room', CAST({mr} AS BIGINT)
UNION ALL SELECT 'null_checkin', (SELECT count(*) FROM stay_records WHERE checkin_ts IS NULL)
UNION ALL SELECT 'reversed_dates', (SELECT count(*) FROM stay_records WHERE checkout_ts < checkin_ts)
UNION ALL SELECT 'negative_total', (SELECT count(*) FROM stay_records WHERE total_amount < 0)
UNION ALL SELECT 'open_stays', (SELECT count(*) FROM stay_records WHERE checkout_ts IS NULL)"""


def _missing(dim: str, key: str) -> str:
    return (f"SELECT {key}, count(*) AS stays FROM stay_records WHERE {key} IS NULL OR {key} NOT IN "
            f"(SELECT {key} FROM {dim} WHERE {key} IS NOT NULL) GROUP BY {key}")


def _latest_updated(cols: str) -> str:
    return f"""(SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY stay_id
   ORDER BY last_updated DESC NULLS LAST, ingest_seq DESC) AS rn_ FROM stay_records WHERE stay_id IS NOT NULL)
 WHERE rn_ = 1)"""


_DAILY_SERIES = f"""{WORKSHEET_FACT},
days AS (SELECT CAST(d AS DATE) AS run_date FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)),
inh AS (SELECT d.run_date, count(DISTINCT f.room_id) AS rooms_occupied, sum(f.total_amount) AS rev, count(*) AS active
        FROM days d JOIN fact f ON CAST(f.checkin_ts AS DATE) <= d.run_date
         AND (f.checkout_ts IS NULL OR CAST(f.checkout_ts AS DATE) >= d.run_date)
         AND f.status IN ('CheckedIn', 'CheckedOut') GROUP BY 1),
arr AS (SELECT CAST(checkin_ts AS DATE) AS run_date, count(*) AS check_ins_today FROM fact GROUP BY 1),
n AS (SELECT count(*) AS total_rooms_available FROM room_master),
j AS (SELECT days.run_date, total_rooms_available, COALESCE(rooms_occupied, 0) AS rooms_occupied,
         COALESCE(rev, 0) AS rev, COALESCE(active, 0) AS active_stays, COALESCE(check_ins_today, 0) AS check_ins_today
      FROM days LEFT JOIN inh USING (run_date) LEFT JOIN arr USING (run_date), n)
SELECT run_date, total_rooms_available, rooms_occupied,
  COALESCE({_cents_div('rooms_occupied * 10000', 'total_rooms_available')}, 0.0) AS occupancy_rate_pct,
  CAST(rev AS DECIMAL(20,2)) AS total_revenue, active_stays, check_ins_today,
  COALESCE({_cents_div('CAST(rev * 100 AS HUGEINT)', 'rooms_occupied')}, 0.0) AS avg_revenue_per_room
FROM j"""

_NIGHTLY = f"""WITH cur AS {_latest_updated('stay_id, room_id, checkin_ts, checkout_ts, status, number_of_guests')},
rt AS {_first('room_master', 'room_id')},
s AS (SELECT cur.*, COALESCE(rt.room_type, 'Unknown') AS room_type,
        CAST(checkin_ts AS DATE) AS a, CAST(COALESCE(checkout_ts, {AS_OF}) AS DATE) AS b
      FROM cur LEFT JOIN rt ON cur.room_id = rt.room_id
      WHERE status IN ('CheckedIn', 'CheckedOut') AND checkin_ts IS NOT NULL),
nights AS (SELECT s.*, CAST(n AS DATE) AS night FROM s,
           generate_series(s.a, s.b - INTERVAL 1 DAY, INTERVAL 1 DAY) t(n) WHERE s.a < s.b)
SELECT night, room_type, count(DISTINCT room_id) AS rooms_occupied, count(*) AS stays,
  CAST(COALESCE(sum(number_of_guests), 0) AS BIGINT) AS guests
FROM nights GROUP BY 1, 2"""

_OVERLAPS = f"""WITH cur AS {_latest_updated('stay_id, room_id, checkin_ts, checkout_ts, status')},
c AS (SELECT * FROM cur WHERE status IN ('CheckedIn', 'CheckedOut') AND room_id IS NOT NULL
      AND checkout_ts > checkin_ts)
SELECT a.room_id, a.stay_id AS stay_id_a, b.stay_id AS stay_id_b,
  datediff('second', greatest(a.checkin_ts, b.checkin_ts), least(a.checkout_ts, b.checkout_ts)) AS overlap_seconds
FROM c a JOIN c b ON a.room_id = b.room_id AND a.stay_id < b.stay_id
 AND a.checkin_ts < b.checkout_ts AND b.checkin_ts < a.checkout_ts"""

_BATCH_STATE = """(SELECT * EXCLUDE (rn_, batch_date) FROM (SELECT *, CAST(load_timestamp AS DATE) AS batch_date,
   row_number() OVER (PARTITION BY stay_id ORDER BY CAST(load_timestamp AS DATE) DESC, ingest_seq) AS rn_
   FROM stay_records WHERE stay_id IS NOT NULL) WHERE rn_ = 1)"""

_UPSERT = f"""WITH {WORKSHEET_ROWS},
t AS ({_enrich_ws(_first("(SELECT * FROM stay_records WHERE load_timestamp < TIMESTAMP '2025-10-01 00:00:00')", 'stay_id'))}),
b AS ({_enrich_ws(_first("(SELECT * FROM stay_records WHERE load_timestamp >= TIMESTAMP '2025-10-01 00:00:00')", 'stay_id'))}),
m AS (SELECT * FROM t WHERE stay_id NOT IN (SELECT stay_id FROM b) UNION ALL SELECT * FROM b)
SELECT stay_id, guest_id, room_id, checkin_ts, checkout_ts, stay_duration_days, total_amount, status, last_updated FROM m"""

_LOAD_COUNTS = f"""WITH {WORKSHEET_ROWS},
wfact AS ({_enrich_ws(_first('stay_records', 'stay_id'))}), {_VALID},
v AS (SELECT DISTINCT ingest_seq, stay_id, status, total_amount FROM stays_valid WHERE stay_id IS NOT NULL),
l AS (SELECT *, lag(status) OVER w AS old_status, lag(total_amount) OVER w AS old_total,
             row_number() OVER w AS pos FROM v WINDOW w AS (PARTITION BY stay_id ORDER BY ingest_seq)),
audit AS (SELECT * FROM l WHERE pos = 1 OR old_status IS DISTINCT FROM status
          OR old_total IS DISTINCT FROM total_amount)
SELECT 'worksheet' AS variant, 'extracted' AS measure, (SELECT count(*) FROM stay_records) AS row_count
UNION ALL SELECT 'worksheet', 'dropped', 0
UNION ALL SELECT 'worksheet', 'enriched', (SELECT count(*) FROM wfact)
UNION ALL SELECT 'worksheet', 'upserted', (SELECT count(*) FROM wfact)
UNION ALL SELECT 'worksheet', 'audited', (SELECT count(*) FROM wfact
  WHERE stay_id NOT IN (SELECT stay_id FROM stay_audit_log WHERE stay_id IS NOT NULL))
UNION ALL SELECT 'worksheet', 'fact', (SELECT count(*) FROM wfact)
UNION ALL SELECT 'script', 'extracted', (SELECT count(*) FROM stay_records)
UNION ALL SELECT 'script', 'dropped', (SELECT count(*) FROM stay_records) - (SELECT count(*) FROM stays_valid)
UNION ALL SELECT 'script', 'enriched', (SELECT count(*) FROM stays_valid)
UNION ALL SELECT 'script', 'upserted', (SELECT count(*) FROM stays_valid WHERE stay_id IS NOT NULL)
UNION ALL SELECT 'script', 'audited', (SELECT count(*) FROM audit)
UNION ALL SELECT 'script', 'fact', (SELECT count(DISTINCT stay_id) FROM stays_valid)"""

ORACLE_SQL: dict[str, str] = {
    "load_counts": _LOAD_COUNTS,
    # -- fact-based reports, set-based rules
    "room_type_performance_worksheet": f"""{WORKSHEET_FACT}
SELECT room_type, count(DISTINCT stay_id) AS total_bookings, count(DISTINCT room_id) AS rooms_used,
  CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue, {_mean('room_rate')} AS adr_avg_daily_rate,
  {_mean('stay_duration_days')} AS avg_stay_days
FROM fact GROUP BY room_type ORDER BY total_revenue DESC NULLS FIRST, room_type""",
    "daily_kpis_worksheet": _kpis(WORKSHEET_FACT, "in_house", True),
    "daily_kpis_script": _kpis(SCRIPT_FACT, "arrival", False),
    "occupancy_summary_worksheet": _occupancy(WORKSHEET_FACT, IN_HOUSE),
    "occupancy_summary_script": _occupancy(SCRIPT_FACT, ARRIVAL),
    "stay_duration_worksheet": _duration(WORKSHEET_FACT, True),
    "stay_duration_script": _duration(SCRIPT_FACT, False),
    "room_type_performance_script": f"""{SCRIPT_FACT}
SELECT room_type, count(*) AS total_bookings, count(DISTINCT room_id) AS rooms_used,
  CAST(COALESCE(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue,
  COALESCE({_mean('room_rate')}, 0.0) AS adr_avg_daily_rate
FROM fact GROUP BY room_type ORDER BY revenue DESC NULLS FIRST, room_type""",
    "top_guests_worksheet": f"""{WORKSHEET_FACT}
SELECT guest_id, guest_full_name, country, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue_per_guest,
  count(*) AS number_of_visits, {_mean('total_amount')} AS avg_spend_per_stay,
  {_mean('stay_duration_days')} AS avg_stay_days
FROM fact GROUP BY guest_id, guest_full_name, country
ORDER BY total_revenue_per_guest DESC NULLS FIRST, guest_id NULLS FIRST, guest_full_name NULLS FIRST,
  country NULLS FIRST LIMIT 10""",
    "top_guests_script": f"""{SCRIPT_FACT}
SELECT guest_id, guest_full_name, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue_per_guest,
  count(*) AS number_of_visits, {_mean('total_amount')} AS avg_spend_per_stay
FROM fact GROUP BY guest_id, guest_full_name
ORDER BY total_revenue_per_guest DESC NULLS FIRST, guest_id, guest_full_name LIMIT 10""",
    "booking_source_distribution": f"""{WORKSHEET_FACT}
SELECT booking_source, count(*) AS total_bookings, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
  {_cents_div('count(*) * 10000', '(SELECT count(*) FROM fact)')} AS booking_pct
FROM fact GROUP BY booking_source ORDER BY total_bookings DESC, booking_source NULLS FIRST""",
    "payment_mode_analysis": f"""{WORKSHEET_FACT}
SELECT payment_mode, count(*) AS total_transactions, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_amount_collected,
  {_mean('total_amount')} AS avg_transaction_value
FROM fact GROUP BY payment_mode ORDER BY total_amount_collected DESC NULLS FIRST, payment_mode NULLS FIRST""",
    "revenue_by_room_type": f"""{WORKSHEET_FACT}
SELECT room_type, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue FROM fact GROUP BY room_type""",
    "revenue_by_guest_name": f"""{WORKSHEET_FACT}
SELECT guest_full_name, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue FROM fact GROUP BY guest_full_name
ORDER BY revenue DESC NULLS FIRST, guest_full_name""",
    "guest_value_ranking": f"""{WORKSHEET_FACT},
gr AS (SELECT guest_id, count(*) AS stays, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
         min(checkin_ts) AS first_checkin, max(checkin_ts) AS last_checkin FROM fact GROUP BY guest_id)
SELECT *, CASE WHEN revenue IS NULL THEN NULL ELSE
  rank() OVER (ORDER BY revenue DESC NULLS LAST) END AS revenue_rank FROM gr""",
    "country_revenue_summary": f"""{WORKSHEET_FACT}
SELECT country, count(*) AS stays, count(DISTINCT guest_id) AS guests,
  CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, {_mean('stay_duration_days')} AS avg_stay_days
FROM fact GROUP BY country""",
    "room_capacity_violations": f"""{WORKSHEET_FACT}
SELECT f.stay_id, f.room_id, f.number_of_guests, r.max_occupancy FROM fact f JOIN r ON f.room_id = r.room_id
WHERE f.number_of_guests > r.max_occupancy""",
    "monthly_revenue_by_booking_source": f"""{WORKSHEET_FACT}
SELECT CAST(date_trunc('month', checkin_ts) AS DATE) AS month, booking_source, count(*) AS bookings,
  CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, count(*) FILTER (WHERE status = 'Cancelled') AS cancelled
FROM fact GROUP BY 1, 2""",
    "monthly_payment_mode_trend": f"""{WORKSHEET_FACT}
SELECT CAST(date_trunc('month', checkin_ts) AS DATE) AS month, payment_mode, count(*) AS transactions,
  CAST(sum(total_amount) AS DECIMAL(20,2)) AS amount, {_mean('total_amount')} AS avg_value
FROM fact GROUP BY 1, 2""",
    "in_house_stays_on_day": f"""{WORKSHEET_FACT}
SELECT stay_id, room_id, guest_id, checkin_ts, checkout_ts, status, total_amount FROM fact WHERE {IN_HOUSE}""",
    "arrivals_on_day": f"""{WORKSHEET_FACT}
SELECT stay_id, room_id, guest_id, checkin_ts, status, total_amount FROM fact WHERE {ARRIVAL}""",
    "unaudited_stays": f"""{WORKSHEET_FACT}
SELECT stay_id FROM fact WHERE stay_id NOT IN (SELECT stay_id FROM stay_audit_log WHERE stay_id IS NOT NULL)""",
    "audit_reconciliation": f"""{WORKSHEET_FACT},
la AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stay_id ORDER BY changed_at DESC, audit_id DESC) AS rn_
       FROM stay_audit_log WHERE stay_id IS NOT NULL) WHERE rn_ = 1)
SELECT f.stay_id, f.status AS fact_status, la.new_status AS audit_status, f.total_amount AS fact_total,
  la.new_total_amount AS audit_total FROM fact f JOIN la ON f.stay_id = la.stay_id
WHERE f.status IS DISTINCT FROM la.new_status OR f.total_amount IS DISTINCT FROM la.new_total_amount""",
    "daily_kpi_series": _DAILY_SERIES,
    "nightly_occupancy_by_room_type": _NIGHTLY,
    "overlapping_room_stays": _OVERLAPS,
    "upsert_stay_batch": _UPSERT,
    "batch_replay_worksheet": f"""WITH {WORKSHEET_ROWS}, fact AS ({_enrich_ws(_BATCH_STATE)})
SELECT stay_id, guest_id, guest_full_name, room_id, room_type, checkin_ts, checkout_ts, stay_duration_days,
  booking_source, total_amount, payment_mode, status, last_updated FROM fact""",
    # -- landed rows, versions and checks
    "quality_report_worksheet": _quality(False),
    "quality_report_script": _quality(True),
    "unknown_guest_stays": """SELECT ingest_seq, stay_id, guest_id FROM stay_records WHERE guest_id IS NULL
  OR guest_id NOT IN (SELECT guest_id FROM guest_master WHERE guest_id IS NOT NULL)""",
    "unknown_room_stays": """SELECT ingest_seq, stay_id, room_id FROM stay_records WHERE room_id IS NULL
  OR room_id NOT IN (SELECT room_id FROM room_master WHERE room_id IS NOT NULL)""",
    "missing_guest_ids": _missing("guest_master", "guest_id"),
    "missing_room_ids": _missing("room_master", "room_id"),
    "null_checkin_stays": "SELECT ingest_seq, stay_id, status FROM stay_records WHERE checkin_ts IS NULL",
    "reversed_date_stays": """SELECT ingest_seq, stay_id, checkin_ts, checkout_ts FROM stay_records
  WHERE checkout_ts < checkin_ts""",
    "negative_total_stays": "SELECT ingest_seq, stay_id, total_amount FROM stay_records WHERE total_amount < 0",
    "open_stays": "SELECT ingest_seq, stay_id, status, checkin_ts FROM stay_records WHERE checkout_ts IS NULL",
    "stay_fact_history": """WITH landed AS (SELECT *, CAST(load_timestamp AS DATE) AS day,
    row_number() OVER (PARTITION BY stay_id, CAST(load_timestamp AS DATE) ORDER BY ingest_seq) AS n
    FROM stay_records WHERE stay_id IS NOT NULL),
  states AS (SELECT *, row(guest_id, room_id, checkin_ts, checkout_ts, booking_source, number_of_guests, room_rate,
    extra_charges, discount_amount, total_amount, payment_mode, status, last_updated) AS state FROM landed WHERE n = 1),
  steps AS (SELECT *, row_number() OVER w AS step, lag(state) OVER w AS old FROM states WINDOW w AS (PARTITION BY stay_id ORDER BY day))
SELECT stay_id, day AS valid_from, lead(day) OVER (PARTITION BY stay_id ORDER BY day) AS valid_to, guest_id, room_id,
  checkin_ts, checkout_ts, booking_source, number_of_guests, room_rate, extra_charges, discount_amount, total_amount,
  payment_mode, status, last_updated FROM steps WHERE step = 1 OR state IS DISTINCT FROM old""",
    "drop_invalid_stays": f"WITH {_VALID} SELECT {_STAY_COLS} FROM stays_valid",
    "changed_since_stays": f"SELECT {_STAY_COLS} FROM stay_records WHERE last_updated > DATE '2025-10-01'",
    "staging_row_counts": """SELECT 'stg_guest_master' AS table_name, count(*) AS row_count FROM guest_master
UNION ALL SELECT 'stg_room_master', count(*) FROM room_master
UNION ALL SELECT 'stg_checkin_checkout', count(*) FROM stay_records""",
    "dedupe_guest_master": f"SELECT * FROM {_first('guest_master', 'guest_id')}",
    "dedupe_room_master": f"SELECT * FROM {_first('room_master', 'room_id')}",
    "dedupe_stay_records": f"SELECT * FROM {_first('stay_records', 'stay_id', desc=True)}",
    "guest_full_names": """SELECT DISTINCT ingest_seq, guest_id,
  trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS full_name_worksheet,
  regexp_replace(COALESCE(first_name, ''), '^\\s+|\\s+$', '', 'g') || ' ' ||
  regexp_replace(COALESCE(last_name, ''), '^\\s+|\\s+$', '', 'g') AS full_name_script
FROM guest_master""",
    "stay_durations": f"""SELECT DISTINCT ingest_seq, stay_id,
  {_to_money_cents(_ws_secs('checkin_ts', 'checkout_ts'), 3600)} AS hours_worksheet,
  {_to_money_cents(_ws_secs('checkin_ts', 'checkout_ts'), 86400)} AS days_worksheet,
  {_hours_script('checkin_ts', 'checkout_ts')} AS hours_script,
  {_days_script(_hours_script('checkin_ts', 'checkout_ts'))} AS days_script
FROM stay_records""",
    "expected_bills": f"""WITH d AS (SELECT DISTINCT ingest_seq, stay_id, room_rate, extra_charges, discount_amount,
  {_days_script(_hours_script('checkin_ts', 'checkout_ts'))} AS days FROM stay_records),
n AS (SELECT *, CAST(CASE WHEN days IS NULL OR ceil(days) < 1 THEN 1 ELSE ceil(days) END AS BIGINT) AS billable_nights FROM d)
SELECT ingest_seq, stay_id, billable_nights,
  CAST(room_rate * billable_nights + extra_charges - discount_amount AS DECIMAL(20,2)) AS expected_total FROM n""",
    "bill_discrepancies": f"""WITH {_VALID},
d AS (SELECT DISTINCT ingest_seq, stay_id, total_amount, room_rate, extra_charges, discount_amount,
  {_days_script(_hours_script('checkin_ts', 'checkout_ts'))} AS days FROM stays_valid),
n AS (SELECT *, CAST(CASE WHEN days IS NULL OR ceil(days) < 1 THEN 1 ELSE ceil(days) END AS BIGINT) AS nights FROM d),
e AS (SELECT ingest_seq, stay_id, total_amount,
  CAST(room_rate * nights + extra_charges - discount_amount AS DECIMAL(20,2)) AS expected_total FROM n)
SELECT ingest_seq, stay_id, total_amount, expected_total,
  CAST(total_amount - expected_total AS DECIMAL(21,2)) AS difference FROM e
WHERE abs(total_amount - expected_total) > 1""",
    "enrich_stays_worksheet": f"""WITH {WORKSHEET_ROWS}, e AS ({_enrich_ws(DISTINCT_STAYS)})
SELECT ingest_seq, stay_id, guest_full_name, room_type, bed_type, amenities, stay_duration_hours,
  stay_duration_days FROM e""",
    "enrich_stays_script": f"""WITH g AS {_first('guest_master', 'guest_id', desc=True)},
r AS {_first('room_master', 'room_id', desc=True)}
SELECT s.ingest_seq, s.stay_id,
  CASE WHEN g.guest_id IS NULL THEN 'Unknown' ELSE
    regexp_replace(COALESCE(g.first_name, ''), '^\\s+|\\s+$', '', 'g') || ' ' ||
    regexp_replace(COALESCE(g.last_name, ''), '^\\s+|\\s+$', '', 'g') END AS guest_full_name,
  CASE WHEN r.room_id IS NULL THEN 'Unknown' ELSE COALESCE(r.room_type, '') END AS room_type,
  CASE WHEN r.room_id IS NULL THEN 'Unknown' ELSE COALESCE(r.bed_type, '') END AS bed_type,
  CASE WHEN r.room_id IS NULL THEN '' ELSE COALESCE(r.amenities, '') END AS amenities,
  {_hours_script('s.checkin_ts', 's.checkout_ts')} AS stay_duration_hours,
  {_days_script(_hours_script('s.checkin_ts', 's.checkout_ts'))} AS stay_duration_days
FROM {DISTINCT_STAYS} s LEFT JOIN g ON s.guest_id = g.guest_id LEFT JOIN r ON s.room_id = r.room_id""",
    "stale_overwrites": """WITH a AS (SELECT stay_id, max(ingest_seq) AS final_ingest_seq,
  arg_max_null(last_updated, ingest_seq) AS final_last_updated, max(last_updated) AS max_last_updated
  FROM stay_records WHERE stay_id IS NOT NULL GROUP BY stay_id)
SELECT * FROM a WHERE max_last_updated IS NOT NULL
  AND (final_last_updated IS NULL OR final_last_updated < max_last_updated)""",
    "stay_version_history": """WITH v AS (SELECT DISTINCT stay_id, ingest_seq, load_timestamp, status FROM stay_records
  WHERE stay_id IS NOT NULL),
l AS (SELECT *, lag(status) OVER (PARTITION BY stay_id ORDER BY ingest_seq) AS prev,
        row_number() OVER (PARTITION BY stay_id ORDER BY ingest_seq) AS pos FROM v)
SELECT stay_id, count(*) AS versions, min(load_timestamp) AS first_load, max(load_timestamp) AS last_load,
  arg_min_null(status, ingest_seq) AS first_status, arg_max_null(status, ingest_seq) AS last_status,
  count(*) FILTER (WHERE pos > 1 AND prev IS DISTINCT FROM status) AS status_changes
FROM l GROUP BY stay_id""",
    "audit_activity_by_day": """SELECT CAST(changed_at AS DATE) AS change_date, upper(trim(operation_type)) AS operation,
  count(*) AS audit_rows, count(DISTINCT stay_id) AS stays, count(*) FILTER (WHERE stay_id IS NULL) AS null_stay_rows
FROM stay_audit_log GROUP BY 1, 2""",
    "audit_stay_changes": _AUDIT_CHANGES,
    "streaming_audit_changes": _AUDIT_CHANGES,
    "streaming_late_version_alerts": _LATE_VERSIONS,
    "streaming_quality_counts": _QUALITY_STREAM,
    "streaming_daily_arrivals": f"""WITH cur AS {_first('stay_records', 'stay_id', desc=True)}
SELECT CAST(checkin_ts AS DATE) AS checkin_date, count(*) AS arrivals,
  CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, count(*) FILTER (WHERE status = 'Cancelled') AS cancelled
FROM cur WHERE checkin_ts IS NOT NULL GROUP BY 1""",
    "streaming_fact_upsert": f"""WITH {_VALID}
SELECT stay_id, guest_id, room_id, checkin_ts, checkout_ts, total_amount, status, last_updated, ingest_seq
FROM {_first('stays_valid', 'stay_id', desc=True)}""",
    "no_show_rate_by_source": f"""WITH cur AS {_first('stay_records', 'stay_id', desc=True)},
c AS (SELECT CAST(date_trunc('month', checkin_ts) AS DATE) AS month,
  NULLIF(lower(regexp_replace(booking_source, '^\\s+|\\s+$', '', 'g')), '') AS booking_source,
  count(*) AS bookings, count(*) FILTER (WHERE status = 'NoShow') AS no_shows,
  count(*) FILTER (WHERE status = 'Cancelled') AS cancellations FROM cur GROUP BY 1, 2)
SELECT *, {_cents_div('no_shows * 10000', 'bookings')} AS no_show_pct,
  {_cents_div('cancellations * 10000', 'bookings')} AS cancellation_pct FROM c""",
    "booking_pace_by_month": f"""WITH cur AS {_first('stay_records', 'stay_id', desc=True)},
b AS (SELECT stay_id, min(booked_at) AS booked_at FROM stay_bookings GROUP BY 1),
c AS (SELECT CAST(date_trunc('month', checkin_ts) AS DATE) AS month,
  datediff('day', CAST(booked_at AS DATE), CAST(checkin_ts AS DATE)) AS lead_days, status
  FROM cur JOIN b USING (stay_id) WHERE checkin_ts IS NOT NULL AND booked_at IS NOT NULL)
SELECT month, lead_days, count(*) AS bookings, count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
  sum(count(*)) OVER (PARTITION BY month ORDER BY lead_days DESC) AS booked_by_then FROM c GROUP BY 1, 2""",
}

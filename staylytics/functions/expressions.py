"""Scalar Column expressions shared by the operators.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylytics.schemas import MONEY

# Whitespace that Python's str.strip() removes: Unicode white space plus the
# ASCII file, group, record and unit separators.
_EDGE_WS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value) -> Column:
    """A zone-less timestamp literal from a datetime or ISO text."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def date_literal(value) -> Column:
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(str(value)).cast("date")


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only."""
    return F.trim(col_(c))


def strip_whitespace(c) -> Column:
    """Remove all leading and trailing white space, as Python's str.strip()."""
    return F.regexp_replace(col_(c), _EDGE_WS, "")


def full_name_worksheet(first, last) -> Column:
    """Space-trimmed first and last name joined by one space; NULL if either is."""
    return F.concat(trim_spaces(first), F.lit(" "), trim_spaces(last))


def full_name_script(first, last) -> Column:
    """NULL parts read as '', each stripped of edge white space, joined by a space."""
    return F.concat(strip_whitespace(F.coalesce(col_(first), F.lit(""))), F.lit(" "),
                    strip_whitespace(F.coalesce(col_(last), F.lit(""))))


_EPOCH = "1970-01-01 00:00:00"


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), col_(c))


def floor_div(num: Column, den: int) -> Column:
    """Integer division rounding toward minus infinity, in long arithmetic."""
    return ((num - F.pmod(num, F.lit(den))) / F.lit(den)).cast("long")


def div_round_half_away(num: Column, den: int) -> Column:
    """Integer num / den rounded half away from zero, in exact long arithmetic."""
    return (F.signum(num).cast("long") * floor_div(F.abs(num) * 2 + F.lit(den), 2 * den)).cast("long")


def cents_to_money(cents: Column) -> Column:
    """Whole cents as DECIMAL(10,2)."""
    return (cents.cast("decimal(20,0)") * F.lit(0.01).cast("decimal(2,2)")).cast(MONEY)


def whole_seconds_between(start, end) -> Column:
    """Seconds from start to end after truncating both to the second."""
    return floor_div(epoch_micros(end), 1_000_000) - floor_div(epoch_micros(start), 1_000_000)


def stay_end(checkout, as_of) -> Column:
    """An open stay runs to the load time; the stored check-out stays NULL."""
    return F.coalesce(col_(checkout), ts_literal(as_of))


def hours_worksheet(checkin, checkout, as_of) -> Column:
    """Whole seconds / 3600 as DECIMAL(10,2), half away from zero; NULL without check-in."""
    secs = whole_seconds_between(checkin, stay_end(checkout, as_of))
    return cents_to_money(div_round_half_away(secs * 100, 3600))


def days_worksheet(checkin, checkout, as_of) -> Column:
    """Whole seconds / 86400 as DECIMAL(10,2), half away from zero; NULL without check-in."""
    secs = whole_seconds_between(checkin, stay_end(checkout, as_of))
    return cents_to_money(div_round_half_away(secs * 100, 86400))


def rint2(x: Column) -> Column:
    """Round a double to 2 places half to even, as numpy does: rint(x * 100) / 100."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def hours_script(checkin, checkout, as_of) -> Column:
    """Exact elapsed hours as a double rounded half to even; 0 without check-in."""
    micros = epoch_micros(stay_end(checkout, as_of)) - epoch_micros(checkin)
    return F.coalesce(rint2(micros.cast("double") / F.lit(3_600_000_000.0)), F.lit(0.0))


def days_script(hours: Column) -> Column:
    """Rounded hours / 24, rounded again half to even."""
    return rint2(hours / F.lit(24.0))


def billable_nights(days) -> Column:
    """Days rounded up, at least 1; a missing or non-positive value gives 1."""
    return F.coalesce(F.greatest(F.lit(1), F.ceil(col_(days)).cast("long")), F.lit(1)).cast("long")


def expected_total(rate, nights, extra, discount) -> Column:
    """Rate x nights + extras - discount, to 2 places; NULL if any amount is NULL."""
    total = col_(rate) * col_(nights).cast("decimal(20,0)") + col_(extra) - col_(discount)
    return F.round(total, 2).cast("decimal(20,2)")


def mean2(total: Column, count: Column) -> Column:
    """Exact decimal mean rounded half away from zero to 2 places, as a double.

    ``sum / count`` in decimals avoids the 6-place rounding of decimal ``avg``.
    NULL when the count is 0.
    """
    return F.round(F.try_divide(total.cast("decimal(20,2)"), F.nullif(count, F.lit(0)).cast("decimal(20,0)")), 2).cast("double")


def safe_ratio(num: Column, den: Column, scale: int = 1, on_zero=None) -> Column:
    """num x scale / den rounded half away from zero to 2 places, as a double.

    A zero denominator gives ``on_zero`` (NULL by default).
    """
    n = num.cast("decimal(20,2)") * F.lit(scale).cast("decimal(5,0)")
    d = F.nullif(den.cast("decimal(20,2)"), F.lit(0).cast("decimal(20,2)"))
    value = F.round(F.try_divide(n, d), 2).cast("double")
    if on_zero is None:
        return value
    return F.coalesce(value, F.lit(float(on_zero)))


def normalise_code(c) -> Column:
    """Trimmed and upper-cased text, for matching codes written in mixed case."""
    return F.upper(F.trim(col_(c)))

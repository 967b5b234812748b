"""Parse feed text value by value; text that does not parse becomes NULL.

Each value is parsed on its own, never with the format of the first row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylytics.functions.expressions import col_

# Time stamp and date formats the stay feed files use.
TIMESTAMP_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "MM/dd/yyyy HH:mm"]
DATE_FORMATS = ["yyyy-MM-dd", "MM/dd/yyyy"]
# Field text that means a missing value.
NULL_TOKENS = ["NULL", "null", ""]


def null_token(c) -> Column:
    """NULL for the missing-value tokens, else the text unchanged."""
    c = col_(c)
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def parse_timestamp(c) -> Column:
    """A zone-less timestamp from any accepted format; impossible values give NULL."""
    c = col_(c)
    parts = [F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))
             for fmt in TIMESTAMP_FORMATS]
    return F.coalesce(*parts)


def parse_date(c) -> Column:
    c = col_(c)
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in DATE_FORMATS])


def parse_long(c) -> Column:
    """An integer; a zero fraction such as '2.0' is accepted, '2.5' is not.

    Text outside the range of a long does not parse and gives NULL.
    """
    whole = F.regexp_extract(F.trim(col_(c)), r"^([+-]?[0-9]+)([.]0*)?$", 1)
    return F.when(whole != "", whole).try_cast("bigint")


def parse_money(c) -> Column:
    return col_(c).try_cast("decimal(10,2)")


def parse_as(c, type_name: str) -> Column:
    """Parse text to one of the stay column types."""
    if type_name == "timestamp_ntz":
        return parse_timestamp(c)
    if type_name == "date":
        return parse_date(c)
    if type_name == "bigint":
        return parse_long(c)
    if type_name.startswith("decimal"):
        return parse_money(c)
    return col_(c)

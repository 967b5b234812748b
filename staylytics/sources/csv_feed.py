"""Raw stay CSV feed files, held as lines: (file_name, line_no, line).

Lines are split on commas outside double quotes, fields are unquoted (""
inside quotes is one quote) and the tokens NULL, null and the empty field
mean missing.  Line 1 of each file is its header.  Everything is a built-in
column expression, so each line is parsed inside whole-stage codegen and
files are processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.functions import parsing as P
from staylytics.functions.expressions import strip_whitespace
from staylytics.operators.joins import lookup
from staylytics.schemas import STAY_DATA_COLUMNS, STAY_HEADER_NAMES, STAY_TYPES

# A comma followed by an even number of double quotes up to the line end,
# that is, a comma outside quotes.
_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
STAY_OUTPUT_COLUMNS = ["file_name", "line_no"] + STAY_DATA_COLUMNS


def read_feed_files(spark, path: str) -> DataFrame:
    """Lines of the CSV files under ``path`` as (file_name, line_no, line).

    Each file is read whole, so line numbers are exact; feed files are small
    (hundreds of lines), and files are spread over tasks.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body"))
    lines = files.select("file_name", F.posexplode(F.split(F.regexp_replace("body", r"\r?\n$", ""),
                                                           r"\r?\n", -1)).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def _unquote(x: Column) -> Column:
    quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
    inner = F.regexp_replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(x)


def split_fields(line) -> Column:
    """Array of unquoted field texts (tokens not yet turned into NULL)."""
    raw = F.split(F.col(line) if isinstance(line, str) else line, _SPLIT, -1)
    return F.transform(raw, _unquote)


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (unquoted texts) to every line."""
    return lines.withColumn("fields", split_fields("line"))


def headers(split: DataFrame) -> DataFrame:
    """One row per file: its header names, trimmed of spaces."""
    return (split.filter(F.col("line_no") == 1)
            .select("file_name", F.transform("fields", lambda x: F.trim(x)).alias("header"))
            .dropDuplicates(["file_name"]))


def with_header(lines: DataFrame) -> DataFrame:
    """Data lines (line_no > 1) with their file's header and split fields."""
    split = split_lines(lines.dropDuplicates(["file_name", "line_no"]))
    data = split.filter(F.col("line_no") > 1)
    return lookup(data, headers(split), "file_name", "left")


def field_by_name(name: str) -> Column:
    """The field under header ``name``, NULL if the header lacks it or the row is short."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when((pos > 0) & (pos <= F.size("fields")), F.element_at("fields", pos.cast("int")))


def field_by_position(i: int) -> Column:
    return F.when(F.size("fields") >= i, F.element_at("fields", i))


def _bind(text_of) -> tuple[list[Column], list[Column]]:
    """Parsed values and 'failed to parse' flags for the fourteen stay columns."""
    values, bad = [], []
    for i, (col, header) in enumerate(zip(STAY_DATA_COLUMNS, STAY_HEADER_NAMES), start=1):
        text = P.null_token(text_of(i, header))
        parsed = P.parse_as(text, STAY_TYPES[col].simpleString())
        values.append(parsed.cast(STAY_TYPES[col]).alias(col))
        bad.append((text.isNotNull() & parsed.isNull()).alias(f"bad_{col}"))
    return values, bad


def parse_by_name(lines: DataFrame) -> DataFrame:
    """Typed stay rows bound by trimmed header name, plus ``bad_*`` flags."""
    values, bad = _bind(lambda i, h: field_by_name(h))
    return with_header(lines).select("file_name", "line_no", "line", "fields", "header",
                                     *values, *bad)


def stays_by_name(lines: DataFrame) -> DataFrame:
    """One typed stay row per data line; unparseable values are NULL, rows kept."""
    return parse_by_name(lines).select(*STAY_OUTPUT_COLUMNS)


def master_rows(lines: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Typed rows of guest or room extracts, bound by trimmed header name.

    ``columns`` maps each output column to its header name and type.  Values
    that are missing or do not parse are NULL, missing text is empty, and phone
    numbers lose their edge white space; every data line gives a row.
    """
    values = []
    for name, (header, kind) in columns.items():
        value = P.parse_as(P.null_token(field_by_name(header)), kind)
        if kind == "string":
            value = F.coalesce(value, F.lit(""))
        values.append((strip_whitespace(value) if name == "phone_number" else value).alias(name))
    return with_header(lines).select("file_name", "line_no", *values)


def unparsed_counts(parsed: DataFrame) -> DataFrame:
    """Per file, the number of values set to NULL because they did not parse."""
    flags = [F.col(f"bad_{c}").cast("int") for c in STAY_DATA_COLUMNS]
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    return parsed.groupBy("file_name").agg(F.sum(total).alias("unparsed_values"))


def quarantine_reasons(parsed: DataFrame) -> Column:
    """Sorted distinct problem codes of a line parsed by name."""
    n_fields, n_header = F.size("fields"), F.size("header")
    codes = [F.when(n_fields < n_header, F.lit("short_row")),
             F.when(n_fields > n_header, F.lit("long_row")),
             F.when(F.col("stay_id").isNull(), F.lit("missing_stay_id"))]
    codes += [F.when(F.col(f"bad_{c}"), F.lit(f"bad_{c}")) for c in STAY_DATA_COLUMNS]
    return F.array_sort(F.array_distinct(F.filter(F.array(*codes), lambda x: x.isNotNull())))


def quarantine(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be loaded cleanly, with their reasons and the original line."""
    parsed = parse_by_name(lines)
    return (parsed.withColumn("reasons", quarantine_reasons(parsed))
            .filter(F.size("reasons") > 0)
            .select("file_name", "line_no", "reasons", "line"))


def clean_stays_by_name(lines: DataFrame) -> DataFrame:
    """Stay rows of the lines with no quarantine reason."""
    parsed = parse_by_name(lines)
    return (parsed.withColumn("reasons", quarantine_reasons(parsed))
            .filter(F.size("reasons") == 0).select(*STAY_OUTPUT_COLUMNS))


def timestamp_texts(lines: DataFrame) -> DataFrame:
    """Check-in, check-out and last-updated text per data line, and their parsed values."""
    h = with_header(lines)
    cin = P.null_token(field_by_name("CheckinDateTime"))
    cout = P.null_token(field_by_name("CheckoutDateTime"))
    upd = P.null_token(field_by_name("LastUpdated"))
    return h.select("file_name", "line_no",
                    cin.alias("checkin_text"), P.parse_timestamp(cin).alias("checkin_ts"),
                    cout.alias("checkout_text"), P.parse_timestamp(cout).alias("checkout_ts"),
                    upd.alias("last_updated_text"), P.parse_date(upd).alias("last_updated"))


def load_by_position(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bulk copy by column position, rejecting whole files with a bad row.

    Returns (accepted rows, rejected files with their first failing line).
    A file is rejected when any data line has other than 14 fields or any
    non-NULL value fails to parse.
    """
    split = split_lines(lines.dropDuplicates(["file_name", "line_no"])).filter(F.col("line_no") > 1)
    values, bad = _bind(lambda i, h: field_by_position(i))
    parsed = split.select("file_name", "line_no", "fields", *values, *bad)
    any_bad = F.size("fields") != len(STAY_DATA_COLUMNS)
    for c in STAY_DATA_COLUMNS:
        any_bad = any_bad | F.col(f"bad_{c}")
    flagged = parsed.withColumn("_bad", any_bad)
    rejected = (flagged.filter("_bad").groupBy("file_name")
                .agg(F.min("line_no").alias("first_bad_line")))
    accepted = (flagged.join(rejected.select("file_name"), "file_name", "left_anti")
                .select(*STAY_OUTPUT_COLUMNS))
    return accepted, rejected

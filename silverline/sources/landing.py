"""Parsing landed CSV export lines into typed raw customer rows.

Each landed line is one row of the input table. A good line has exactly
nine comma-separated fields in header order. An unquoted field holds no
'"' and is kept verbatim (spaces included), empty meaning NULL; a quoted
field is wholly wrapped in '"' with '""' standing for one quote ('""' alone
is ''). Parsing is two Java regular expressions per line: one that checks
the nine-field layout and one that extracts the fields. Both use possessive
quantifiers, so a long line costs linear time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from silverline.schemas import EXPORT_HEADER

HEADER_LINE = ",".join(EXPORT_HEADER)
BOM = "\ufeff"

_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
LINE_PATTERN = "^(?:" + _FIELD + ")(?:,(?:" + _FIELD + ")){8}\\z"
# Applied to "," + line, so every match starts with a comma and none is empty.
FIELDS_PATTERN = ",(" + _FIELD + ")"

CUSTOMER_ID_PATTERN = r"^[0-9]{1,19}\z"
CREATED_AT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?\z"

MALFORMED = "malformed"
BAD_CUSTOMER_ID = "bad_customer_id"
BAD_CREATED_AT = "bad_created_at"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); a re-landed file repeats its lines.

    Should two deliveries disagree, the line of the earliest delivery wins
    (then the smaller text), as when files are taken at their first landing.
    The ``row_number() == 1`` form keeps a partial limit before the shuffle.
    """
    first = Window.partitionBy("file_name", "line_no").orderBy(F.col("landed_at").asc(), F.col("line").asc())
    return lines.withColumn("_delivery", F.row_number().over(first)).where(F.col("_delivery") == 1).drop("_delivery")


def _strip(line: Column, line_no: Column) -> Column:
    no_cr = F.when(line.endswith("\r"), F.substring(line, 1, F.length(line) - 1)).otherwise(line)
    return F.when((line_no == 1) & no_cr.startswith(BOM), F.substr(no_cr, F.lit(2))).otherwise(no_cr)


def is_skipped(line: Column, line_no: Column) -> Column:
    """The header line, and lines empty or holding only spaces."""
    text = _strip(line, line_no)
    return (F.trim(text) == F.lit("")) | ((line_no == 1) & (text == F.lit(HEADER_LINE)))


def parse_lines(lines: DataFrame, dedup: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Every non-skipped line with its parsed fields and its first failure.

    Columns: file_name, line_no, line (as stored), reason (NULL when good),
    customer_id (also where only the time is bad), the seven text fields,
    created_at, then any ``keep``
    columns of the input. With ``dedup`` a (file_name, line_no) counts once.
    """
    keep = list(keep or [])
    text = _strip(F.col("line"), F.col("line_no"))
    source = distinct_lines(lines) if dedup else lines
    prepared = source.select("file_name", "line_no", "line", *keep, text.alias("_text"))
    kept = prepared.where(~is_skipped(F.col("line"), F.col("line_no")))
    well_formed = F.col("_text").rlike(LINE_PATTERN)
    fields = F.when(well_formed, F.regexp_extract_all(F.concat(F.lit(","), F.col("_text")), F.lit(FIELDS_PATTERN), 1))
    with_fields = kept.select("file_name", "line_no", "line", *keep, well_formed.alias("_ok"), fields.alias("_fields"))
    typed = with_fields.select(
        "file_name",
        "line_no",
        "line",
        *keep,
        "_ok",
        *[_field_value_expr(i).alias(f"_v_{name}") for i, name in enumerate(EXPORT_HEADER)],
    )
    key_text = F.trim(F.col("_v_customer_id"))
    ts_text = F.col("_v_created_at")
    typed = typed.select(
        "*",
        F.when(key_text != F.lit(""), key_text).alias("_key_text"),
        F.when(ts_text != F.lit(""), ts_text).alias("_ts_text"),
    )
    checked = typed.select(
        "*",
        F.col("_key_text").try_cast("long").alias("_key"),
        F.regexp_replace(F.col("_ts_text"), "T", " ").try_cast("timestamp_ntz").alias("_ts"),
    )
    key_ok = F.col("_key_text").isNull() | (F.col("_key_text").rlike(CUSTOMER_ID_PATTERN) & F.col("_key").isNotNull())
    ts_ok = F.col("_ts_text").isNull() | (F.col("_ts_text").rlike(CREATED_AT_PATTERN) & F.col("_ts").isNotNull())
    reason = (
        F.when(~F.col("_ok"), F.lit(MALFORMED))
        .when(~key_ok, F.lit(BAD_CUSTOMER_ID))
        .when(~ts_ok, F.lit(BAD_CREATED_AT))
    )
    with_reason = checked.select("*", reason.alias("reason"))
    good = F.col("reason").isNull()
    parsed = with_reason.select(
        "file_name",
        "line_no",
        "line",
        "reason",
        F.when(good | (F.col("reason") == F.lit(BAD_CREATED_AT)), F.col("_key")).alias("customer_id"),
        *[F.col(f"_v_{c}").alias(c) for c in EXPORT_HEADER[1:-1]],
        F.when(good, F.col("_ts")).alias("created_at"),
        *keep,
    )
    # Counting parsed and good lines also keeps later filters on ``reason``
    # above the parse: pushed below it, each filter would repeat the whole
    # chain of field expressions.
    return parsed.observe(
        Observation(), F.count(F.lit(1)).alias("parsed_lines"), F.count_if(F.col("reason").isNull()).alias("good_lines")
    )


def _field_value_expr(i: int) -> Column:
    raw_field = F.col("_fields")[i]
    inner = F.substring(raw_field, 2, F.length(raw_field) - 2)
    return (
        F.when(raw_field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
        .when(raw_field == F.lit(""), F.lit(None).cast("string"))
        .otherwise(raw_field)
    )


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *EXPORT_HEADER)


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def ingest_lines(lines: DataFrame) -> DataFrame:
    return good_rows(parse_lines(lines))

"""Landing jobs: parse landed export lines, quarantine bad ones, and clean
raw and landed versions together into one silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions import cleaning as fc
from silverline.operators.cleaning import drop_missing, fill_defaults, standardize, to_silver_columns
from silverline.operators.dedup import keep_latest
from silverline.plans.silver import SILVER_SELECT_SQL, clean_versions_sql
from silverline.schemas import LANDED_CUSTOMER_SCHEMA, RAW_VERSION_COLUMNS
from silverline.sources import catalog, landing
from silverline.sources.tables import read_landing_lines, read_raw_customer


def ingest_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw rows parsed from landed CSV export lines (each line counted once),
    appended to a table; bad lines go to a quarantine table beside it."""
    namespace = catalog.scratch_namespace(spark, "landing")
    ingest_landing(spark, read_landing_lines(spark, tables_dir), f"{namespace}.landed_customer", f"{namespace}.landing_quarantine")
    return spark.table(f"{namespace}.landed_customer")


def landing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines rejected by parsing, each with its first reason."""
    return landing.quarantine(landing.parse_lines(read_landing_lines(spark, tables_dir)))


def ingest_landing(spark: SparkSession, lines: DataFrame, rows_table: str, quarantine_table: str) -> dict:
    """Parse landed lines, append good rows to ``rows_table`` and rejected
    lines with their reason to ``quarantine_table`` (both created when
    missing). Returns the number of rows appended to each."""
    parsed = landing.parse_lines(lines).cache()
    try:
        good, bad = landing.good_rows(parsed), landing.quarantine(parsed)
        for table, df in ((rows_table, good), (quarantine_table, bad)):
            if not spark.catalog.tableExists(table):
                schema = LANDED_CUSTOMER_SCHEMA if table == rows_table else bad.schema
                spark.catalog.createTable(table, source="parquet", schema=schema)
            catalog.append_rows(df, table)
        return {"rows": good.count(), "quarantined": bad.count()}
    finally:
        parsed.unpersist()


def split_oversized_keys(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid versions whose key fits 32 bits, and those set aside."""
    fits = F.col("customer_id") <= F.lit(fc.INT32_MAX)
    return valid.where(fits), valid.where(~fits)


def raw_and_landed_versions(raw: DataFrame, landed: DataFrame) -> DataFrame:
    return raw.select(*RAW_VERSION_COLUMNS).unionByName(landed.select(*RAW_VERSION_COLUMNS))


def landing_silver(raw: DataFrame, landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Silver over raw and landed versions together, and the quarantined
    valid rows whose key is above the 32-bit range."""
    valid = drop_missing(raw_and_landed_versions(raw, landed))
    fitting, oversized = split_oversized_keys(valid)
    silver = to_silver_columns(keep_latest(fill_defaults(standardize(fitting))))
    return silver, oversized


def run_landing_to_silver(spark: SparkSession, raw: DataFrame, lines: DataFrame, silver_table: str, quarantine_table: str) -> None:
    """Replace ``silver_table`` with silver over raw and landed versions and
    ``quarantine_table`` with the valid versions whose key is too large."""
    silver, oversized = landing_silver(raw, landing.ingest_lines(lines))
    catalog.replace_table(oversized, quarantine_table)
    catalog.replace_table(silver, silver_table)


def landing_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver over raw and landed versions together; versions whose key is too
    large for 32 bits go to a quarantine table beside it."""
    namespace = catalog.scratch_namespace(spark, "landing")
    raw, lines = read_raw_customer(spark, tables_dir), read_landing_lines(spark, tables_dir)
    run_landing_to_silver(spark, raw, lines, f"{namespace}.silver_customer", f"{namespace}.oversized_keys")
    return spark.table(f"{namespace}.silver_customer")


_FIELD_RE2 = '"(?:[^"]|"")*"|[^,"]*'
_LINE_RE2 = f"(?:{_FIELD_RE2})(?:,(?:{_FIELD_RE2})){{8}}"
_FIELDS_RE2 = f",({_FIELD_RE2})"


def _unquote_sql(v: str) -> str:
    return f"""CASE WHEN starts_with({v}, '"') THEN replace(substring({v}, 2, length({v}) - 2), '""', '"')
                    WHEN {v} = '' THEN NULL ELSE {v} END"""


_DEDUP_LINES = """SELECT file_name, line_no, line, landed_at FROM landing_lines
      QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at, line) = 1"""


def parsed_cte(lines: str = _DEDUP_LINES) -> str:
    return f"""
d AS ({lines}),
s AS (SELECT *, CASE WHEN ends_with(line, chr(13)) THEN substring(line, 1, length(line) - 1) ELSE line END AS x FROM d),
t AS (SELECT file_name, line_no, line, landed_at,
             CASE WHEN line_no = 1 AND starts_with(x, chr(65279)) THEN substring(x, 2) ELSE x END AS txt FROM s),
kept AS (SELECT * FROM t WHERE trim(txt, ' ') <> '' AND NOT (line_no = 1 AND txt = '{landing.HEADER_LINE}')),
f AS (SELECT *, regexp_full_match(txt, '{_LINE_RE2}') AS ok FROM kept),
g AS (SELECT *, CASE WHEN ok THEN regexp_extract_all(',' || txt, '{_FIELDS_RE2}', 1) END AS fs FROM f),
v AS (SELECT file_name, line_no, line, landed_at, ok,
             {", ".join(f"{_unquote_sql(f'fs[{i + 1}]')} AS {c}" for i, c in enumerate(RAW_VERSION_COLUMNS))}
      FROM g),
r AS (SELECT *,
        CASE WHEN NOT ok THEN 'malformed'
             WHEN NOT (customer_id IS NULL OR trim(customer_id, ' ') = ''
                       OR (regexp_full_match(trim(customer_id, ' '), '[0-9]{{1,19}}')
                           AND TRY_CAST(trim(customer_id, ' ') AS BIGINT) IS NOT NULL)) THEN 'bad_customer_id'
             WHEN NOT (created_at IS NULL OR created_at = ''
                       OR (regexp_full_match(created_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?)?')
                           AND TRY_CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) IS NOT NULL)) THEN 'bad_created_at'
        END AS reason
      FROM v),
good AS (
  SELECT file_name, line_no,
         CASE WHEN trim(customer_id, ' ') <> '' THEN CAST(trim(customer_id, ' ') AS BIGINT) END AS customer_id,
         first_name, last_name, email, phone, address, city, country,
         CASE WHEN created_at <> '' THEN CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) END AS created_at
  FROM r WHERE reason IS NULL)
"""


_PARSED_CTE = parsed_cte()

INGEST_LANDING_FILES_SQL = f"WITH {_PARSED_CTE} SELECT * FROM good"

LANDING_QUARANTINE_SQL = f"WITH {_PARSED_CTE} SELECT file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL"

LANDING_TO_SILVER_SQL = f"""
WITH {_PARSED_CTE},
all_versions AS (
  SELECT customer_id, first_name, last_name, email, phone, address, city, country, created_at FROM raw_customer
  UNION ALL
  SELECT customer_id, first_name, last_name, email, phone, address, city, country, created_at FROM good),
valid AS ({clean_versions_sql(table="all_versions", extra_where="customer_id <= 2147483647")})
{SILVER_SELECT_SQL}
"""


def landing_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed delivery of a file: its lines, how many were
    skipped, parsed or quarantined (by reason), how many times the file
    landed, and whether this delivery is the one taken (the earliest)."""
    lines = read_landing_lines(spark, tables_dir)
    delivery = ["file_name", "landed_at"]
    totals = lines.groupBy(*delivery).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(landing.is_skipped(F.col("line"), F.col("line_no"))).alias("skipped_lines"),
    )
    reason = F.col("reason")
    parsed = landing.parse_lines(lines, dedup=False, keep=["landed_at"]).groupBy(*delivery).agg(
        F.count_if(reason.isNull()).alias("good_lines"),
        F.count_if(reason == F.lit(landing.MALFORMED)).alias("malformed_lines"),
        F.count_if(reason == F.lit(landing.BAD_CUSTOMER_ID)).alias("bad_customer_id_lines"),
        F.count_if(reason == F.lit(landing.BAD_CREATED_AT)).alias("bad_created_at_lines"),
    )
    per_file = totals.groupBy("file_name").agg(
        F.min("landed_at").alias("_first_landed_at"), F.count(F.lit(1)).alias("deliveries")
    )
    counts = ["good_lines", "malformed_lines", "bad_customer_id_lines", "bad_created_at_lines"]
    return (
        totals.join(parsed, delivery, "left")
        .join(per_file, "file_name")
        .select(
            *delivery,
            "lines",
            "skipped_lines",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
            "deliveries",
            (F.col("landed_at") == F.col("_first_landed_at")).alias("taken"),
        )
    )


LANDING_FILE_SUMMARY_SQL = f"""
WITH {parsed_cte("SELECT file_name, line_no, line, landed_at FROM landing_lines")},
totals AS (
  SELECT file_name, landed_at, count(*) AS lines,
         count(*) FILTER (WHERE trim(txt, ' ') = '' OR (line_no = 1 AND txt = '{landing.HEADER_LINE}')) AS skipped_lines
  FROM t GROUP BY 1, 2),
parsed AS (
  SELECT file_name, landed_at,
         count(*) FILTER (WHERE reason IS NULL) AS good_lines,
         count(*) FILTER (WHERE reason = 'malformed') AS malformed_lines,
         count(*) FILTER (WHERE reason = 'bad_customer_id') AS bad_customer_id_lines,
         count(*) FILTER (WHERE reason = 'bad_created_at') AS bad_created_at_lines
  FROM r GROUP BY 1, 2),
per_file AS (SELECT file_name, min(landed_at) AS first_landed_at, count(*) AS deliveries FROM totals GROUP BY 1)
SELECT t.file_name, t.landed_at, t.lines, t.skipped_lines,
       coalesce(p.good_lines, 0) AS good_lines, coalesce(p.malformed_lines, 0) AS malformed_lines,
       coalesce(p.bad_customer_id_lines, 0) AS bad_customer_id_lines,
       coalesce(p.bad_created_at_lines, 0) AS bad_created_at_lines,
       f.deliveries, t.landed_at = f.first_landed_at AS taken
FROM totals t LEFT JOIN parsed p ON t.file_name = p.file_name AND t.landed_at = p.landed_at
JOIN per_file f ON t.file_name = f.file_name
"""

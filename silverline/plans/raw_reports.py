"""Reports on the raw customer table and the change feed, run before cleaning.

Each job reads the tables it needs from a tables folder and returns a
DataFrame; the DuckDB statement beside it states the same result over views
of the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.operators import audit, profiles
from silverline.plans.silver import CLEAN_VERSIONS_WIDE_SQL, CLEANED_TUPLE_SQL
from silverline.schemas import RAW_CUSTOMER_SCHEMA
from silverline.sources import catalog
from silverline.sources.tables import read_customer_delta, read_raw_customer

AS_OF = "2026-12-01 00:00:00"

RAW_COLUMNS = [f.name for f in RAW_CUSTOMER_SCHEMA.fields]
RAW_TEXT_COLUMNS = [f.name for f in RAW_CUSTOMER_SCHEMA.fields if f.dataType.simpleString() == "string"]


def raw_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and blank (empty or spaces-only) counts for each raw column, to see what the fills will do."""
    return profiles.null_profile(read_raw_customer(spark, tables_dir))


RAW_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows,
           count(*) FILTER (WHERE {c} IS NULL) AS null_rows,
           {"count(*) FILTER (WHERE trim(" + c + ", ' ') = '')" if c in RAW_TEXT_COLUMNS else "0"} AS blank_rows,
           (count(*) FILTER (WHERE {c} IS NULL))::DOUBLE / count(*) AS null_fraction
        FROM raw_customer"""
    for c in RAW_COLUMNS
)


def column_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code-point and byte lengths of the raw text columns, for sizing typed database targets."""
    return profiles.column_length_profile(read_raw_customer(spark, tables_dir), RAW_TEXT_COLUMNS)


COLUMN_LENGTH_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS non_null, min(length({c})) AS min_chars,
           max(length({c})) AS max_chars, avg(length({c})) AS mean_chars,
           count(*) FILTER (WHERE length({c}) > 255) AS over_255, max(strlen({c})) AS max_bytes
        FROM raw_customer"""
    for c in RAW_TEXT_COLUMNS
)


def phone_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw phone formats as shapes (digits as 9, letters as a), to see what the digit-only rule makes of them."""
    return profiles.phone_shape_profile(read_raw_customer(spark, tables_dir))


PHONE_SHAPE_PROFILE_SQL = """
WITH s AS (
  SELECT regexp_replace(regexp_replace(phone, '[0-9]', '9', 'g'), '\\p{L}', 'a', 'g') AS shape
  FROM raw_customer WHERE phone IS NOT NULL)
SELECT shape, CAST(length(shape) - length(replace(shape, '9', '')) AS INTEGER) AS ascii_digits, count(*) AS rows
FROM s GROUP BY shape
"""


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows stored two or more times, identical in every column, with their number of copies."""
    return profiles.exact_duplicate_rows(read_raw_customer(spark, tables_dir))


EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {", ".join(RAW_COLUMNS)}, count(*) AS copies
FROM raw_customer GROUP BY ALL HAVING count(*) >= 2
"""


def hot_customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys (NULL as one group) holding at least 1% of the raw rows, for skew planning."""
    return profiles.hot_keys(read_raw_customer(spark, tables_dir), 0.01)


HOT_CUSTOMER_KEYS_SQL = """
SELECT customer_id, count(*) AS rows, count(*)::DOUBLE / (SELECT count(*) FROM raw_customer) AS share
FROM raw_customer GROUP BY customer_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM raw_customer)
"""


def version_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers have one, two or many stored versions."""
    return profiles.version_count_distribution(read_raw_customer(spark, tables_dir))


VERSION_COUNT_DISTRIBUTION_SQL = """
WITH v AS (SELECT customer_id, count(*) AS n FROM raw_customer WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT n AS versions, count(*) AS customers, n * count(*) AS rows FROM v GROUP BY n
"""


def key_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, non-positive and over-32-bit keys of the raw table and the change feed, before narrowing."""
    raw = profiles.key_range_check(read_raw_customer(spark, tables_dir), "raw_customer")
    delta = profiles.key_range_check(read_customer_delta(spark, tables_dir), "customer_delta")
    return raw.unionByName(delta)


KEY_RANGE_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows,
           count(*) FILTER (WHERE customer_id IS NULL) AS null_keys,
           count(*) FILTER (WHERE customer_id <= 0) AS nonpositive_keys,
           count(*) FILTER (WHERE customer_id > 2147483647) AS over_int32_keys,
           min(customer_id) AS min_key, max(customer_id) AS max_key
        FROM {t}"""
    for t in ("raw_customer", "customer_delta")
)


def timestamp_range_check(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Missing, future-dated and out-of-span times of the raw table and the change feed."""
    raw = read_raw_customer(spark, tables_dir)
    delta = read_customer_delta(spark, tables_dir)
    parts = [
        profiles.timestamp_range_check(raw, "raw_customer.created_at", "created_at", as_of),
        profiles.timestamp_range_check(delta, "customer_delta.created_at", "created_at", as_of),
        profiles.timestamp_range_check(delta, "customer_delta.ingested_at", "ingested_at", as_of),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TIMESTAMP_RANGE_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{t}.{c}' AS column_name, count(*) AS rows,
           count(*) FILTER (WHERE {c} IS NULL) AS null_values,
           count(*) FILTER (WHERE {c} > TIMESTAMP '{AS_OF}') AS future_values,
           count(*) FILTER (WHERE {c} < TIMESTAMP '{AS_OF}' - INTERVAL 3650 DAY) AS before_span,
           min({c}) AS oldest, max({c}) AS newest
        FROM {t}"""
    for t, c in (("raw_customer", "created_at"), ("customer_delta", "created_at"), ("customer_delta", "ingested_at"))
)


def tied_latest_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose silver row is decided only by the tie rule: different versions share the newest time."""
    return profiles.tied_latest_keys(read_raw_customer(spark, tables_dir))


_NEWEST_TIES_CTE = f"""
valid AS ({CLEAN_VERSIONS_WIDE_SQL}),
newest AS (SELECT customer_id, max(created_at) AS t FROM valid GROUP BY 1),
ties AS (
  SELECT v.customer_id, n.t, count(DISTINCT {CLEANED_TUPLE_SQL}) AS n
  FROM valid v JOIN newest n ON v.customer_id = n.customer_id AND v.created_at = n.t
  GROUP BY v.customer_id, n.t)
"""

TIED_LATEST_KEYS_SQL = f"""
WITH {_NEWEST_TIES_CTE}
SELECT customer_id, n AS tied_versions, t AS newest_created_at FROM ties WHERE n >= 2
"""


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers stored more than once: versions, distinct versions, valid versions and whether the newest is tied."""
    return profiles.duplicate_key_report(read_raw_customer(spark, tables_dir))


DUPLICATE_KEY_REPORT_SQL = f"""
WITH {_NEWEST_TIES_CTE},
k AS (
  SELECT customer_id, count(*) AS rows,
         count(DISTINCT row({", ".join(RAW_COLUMNS)})) AS distinct_rows,
         count(*) FILTER (WHERE created_at IS NOT NULL AND phone IS NOT NULL) AS valid_rows
  FROM raw_customer WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)
SELECT k.customer_id, k.rows, k.distinct_rows, k.valid_rows, ties.t AS newest_created_at,
       coalesce(ties.n >= 2, false) AS tied_at_newest
FROM k LEFT JOIN ties ON k.customer_id = ties.customer_id
"""


def older_version_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose silver row is older than their newest stored version, because the newer ones were invalid."""
    return profiles.older_version_winners(read_raw_customer(spark, tables_dir))


OLDER_VERSION_WINNERS_SQL = """
WITH s AS (
  SELECT customer_id, max(created_at) FILTER (WHERE phone IS NOT NULL) AS sc, max(created_at) AS nr
  FROM raw_customer WHERE customer_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1)
SELECT CAST(s.customer_id AS INTEGER) AS customer_id, s.sc AS silver_created_at, s.nr AS newest_raw_created_at,
       count(*) AS invalid_newer_rows
FROM s JOIN raw_customer r ON r.customer_id = s.customer_id AND r.created_at > s.sc
WHERE s.sc IS NOT NULL AND s.nr > s.sc
GROUP BY s.customer_id, s.sc, s.nr
"""


def first_seen_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by the month of their earliest valid version."""
    return profiles.first_seen_cohorts(read_raw_customer(spark, tables_dir))


FIRST_SEEN_COHORTS_SQL = """
WITH f AS (
  SELECT customer_id, min(created_at) AS first_seen FROM raw_customer
  WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND phone IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', first_seen) AS DATE) AS cohort_month, count(*) AS customers FROM f GROUP BY 1
"""


def reconcile_silver_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts before and after cleaning, with the reasons rows were removed.
    They are recorded in a table with the time of the run, and read from it."""
    table = f"{catalog.scratch_namespace(spark, 'reconcile')}.silver_runs"
    audit.record_counts(audit.reconcile_counts(read_raw_customer(spark, tables_dir)), table)
    return spark.table(table).drop("recorded_at")


RECONCILE_SILVER_COUNTS_SQL = """
WITH c AS (
  SELECT count(*) AS raw_rows,
         count(*) FILTER (WHERE customer_id IS NULL OR created_at IS NULL OR phone IS NULL) AS invalid_rows,
         count(*) FILTER (WHERE customer_id IS NULL) AS null_key_rows,
         count(*) FILTER (WHERE created_at IS NULL) AS null_created_at_rows,
         count(*) FILTER (WHERE phone IS NULL) AS null_phone_rows,
         count(DISTINCT customer_id) FILTER (WHERE created_at IS NOT NULL AND phone IS NOT NULL) AS silver_rows
  FROM raw_customer)
SELECT raw_rows, invalid_rows, null_key_rows, null_created_at_rows, null_phone_rows,
       raw_rows - invalid_rows AS valid_rows, silver_rows, raw_rows - invalid_rows - silver_rows AS superseded_rows,
       silver_rows::DOUBLE / raw_rows AS kept_fraction
FROM c
"""


def raw_table_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and logical size of the raw table (independent of file format and compression)."""
    return audit.table_stats(read_raw_customer(spark, tables_dir))


def _bytes_sql(columns_types: list[tuple[str, str]]) -> str:
    terms = []
    for c, t in columns_types:
        if t == "string":
            terms.append(f"coalesce(strlen({c}), 0)")
        else:
            terms.append(f"(CASE WHEN {c} IS NULL THEN 0 ELSE 8 END)")
    return " + ".join(terms)


RAW_TABLE_STATS_SQL = f"""
SELECT count(*) AS row_count, CAST(coalesce(sum({_bytes_sql([(f.name, f.dataType.simpleString()) for f in RAW_CUSTOMER_SCHEMA.fields])}), 0) AS BIGINT) AS logical_bytes,
       coalesce(sum({_bytes_sql([(f.name, f.dataType.simpleString()) for f in RAW_CUSTOMER_SCHEMA.fields])}), 0) / 1048576.0 AS size_mib
FROM raw_customer
"""


def check_raw_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against actual raw schema; reads metadata only. The run stops
    when they differ, so that no cleaning follows."""
    raw = require_raw_schema(read_raw_customer(spark, tables_dir))
    return spark.createDataFrame(profiles.check_schema(raw.schema), profiles.SCHEMA_CHECK_SCHEMA)


def require_raw_schema(raw: DataFrame) -> DataFrame:
    """Stop before cleaning when the raw schema is not the declared one."""
    bad = [r for r in profiles.check_schema(raw.schema) if r[4] != "ok"]
    if bad:
        raise ValueError(f"raw table does not have the declared schema: {bad}")
    return raw


CHECK_RAW_SCHEMA_SQL = """
WITH declared(column_name, expected_type) AS (VALUES
  ('customer_id', 'bigint'), ('first_name', 'string'), ('last_name', 'string'), ('email', 'string'),
  ('phone', 'string'), ('address', 'string'), ('city', 'string'), ('country', 'string'),
  ('created_at', 'timestamp_ntz'), ('padding', 'string')),
actual AS (
  SELECT column_name,
         CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
              WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
              ELSE lower(column_type) END AS actual_type,
         "null" = 'YES' AS nullable
  FROM (DESCRIBE raw_customer))
SELECT coalesce(d.column_name, a.column_name) AS column_name, d.expected_type, a.actual_type, a.nullable,
       CASE WHEN a.column_name IS NULL THEN 'missing' WHEN d.column_name IS NULL THEN 'extra'
            WHEN d.expected_type <> a.actual_type THEN 'type_mismatch' ELSE 'ok' END AS status
FROM declared d FULL OUTER JOIN actual a ON lower(d.column_name) = lower(a.column_name)
"""


# HLL sketch size: 2**14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers, overall and with a valid row.

    HLL sketches (about 0.8% standard error) are built per partition and
    merged, so no key is shuffled; a sketch could also be stored and merged
    with later ones.
    """
    raw = read_raw_customer(spark, tables_dir)
    valid = F.col("created_at").isNotNull() & F.col("phone").isNotNull()

    def estimate(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K)).cast("double")

    return raw.agg(
        estimate(F.col("customer_id")).alias("approx_customers"),
        estimate(F.when(valid, F.col("customer_id"))).alias("approx_valid_customers"),
    )


def approx_version_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact key count and maximum, approximate percentiles of versions per key."""
    per_key = profiles.versions_per_key(read_raw_customer(spark, tables_dir))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], 10000)
    return per_key.agg(
        F.count(F.lit(1)).alias("keys"), F.max("v").alias("max_versions"), q.alias("q")
    ).select(
        "keys",
        "max_versions",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )

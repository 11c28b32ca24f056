"""Reports and derived views over the silver customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions import cleaning as fc
from silverline.operators import audit, profiles, spelling
from silverline.operators.cleaning import FILLED_COLUMNS, fill_defaults, standardize, valid_versions
from silverline.operators.dedup import keep_latest
from silverline.plans.silver import VERSION_ORDER_SQL, raw_to_silver, with_silver
from silverline.schemas import TIE_BREAK_COLUMNS
from silverline.sources.tables import read_country_alias, read_raw_customer


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_to_silver(read_raw_customer(spark, tables_dir))


def invalid_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver customers whose e-mail or phone fails a minimal shape check that cleaning does not make."""
    return profiles.invalid_contacts(_silver(spark, tables_dir))


INVALID_CONTACTS_SQL = with_silver("""
, checked AS (
  SELECT customer_id, email, phone,
         email = 'Unknown' OR (
           length(email) - length(replace(email, '@', '')) = 1
           AND length(split_part(email, '@', 1)) >= 1
           AND position(' ' IN email) = 0
           AND position('.' IN substring(split_part(email, '@', 2), 2, greatest(length(split_part(email, '@', 2)) - 2, 0))) > 0
         ) AS email_ok,
         length(regexp_replace(phone, '[^0-9]', '', 'g')) BETWEEN 7 AND 15
           AND position('+' IN substring(phone, 2)) = 0 AS phone_ok
  FROM silver)
SELECT * FROM checked WHERE NOT email_ok OR NOT phone_ok
""")


def residual_whitespace_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver values still holding tabs, line breaks, no-break or zero-width spaces, or outer spaces."""
    return profiles.residual_whitespace_report(_silver(spark, tables_dir))


RESIDUAL_WHITESPACE_REPORT_SQL = with_silver(" UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
           count(*) FILTER (WHERE regexp_matches({c}, '[\\t\\n\\r\\x{{00a0}}\\x{{200b}}\\x{{feff}}]|^ | $')) AS rows_affected
        FROM silver"""
    for c in ("email", "phone", "address", "city", "country", "full_name")
))


def silver_fill_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each filled column of the winners was NULL in the raw row,
    against how often its cleaned value reads 'Unknown' for any reason. Of
    versions that clean to the same values, one without NULLs wins."""
    valid = valid_versions(read_raw_customer(spark, tables_dir))
    flags = {f"_raw_null_{c}": F.col(c).isNull() for c in FILLED_COLUMNS}
    winners = keep_latest(fill_defaults(standardize(valid.withColumns(flags))), tie_breakers=[*TIE_BREAK_COLUMNS, *flags])
    aggs = []
    for c in FILLED_COLUMNS:
        aggs.append(F.count_if(F.col(f"_raw_null_{c}")).alias(f"filled_rows__{c}"))
        aggs.append(F.count_if(F.col(c) == F.lit(fc.UNKNOWN)).alias(f"unknown_rows__{c}"))
    return profiles._unpivot(winners.agg(*aggs), FILLED_COLUMNS, ["filled_rows", "unknown_rows"])


SILVER_FILL_COUNTS_SQL = f"""
WITH valid AS (
  SELECT CAST(customer_id AS INTEGER) AS customer_id,
         coalesce(trim(first_name, ' '), 'Unknown') AS first_name,
         coalesce(trim(last_name, ' '), 'Unknown') AS last_name,
         coalesce(lower(trim(email, ' ')), 'Unknown') AS email,
         regexp_replace(phone, '[^0-9+]', '', 'g') AS phone,
         coalesce(trim(address, ' '), 'Unknown') AS address,
         coalesce(trim(city, ' '), 'Unknown') AS city,
         coalesce(trim(country, ' '), 'Unknown') AS country,
         created_at,
         {", ".join(f"{c} IS NULL AS raw_null_{c}" for c in FILLED_COLUMNS)}
  FROM raw_customer
  WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND phone IS NOT NULL),
winners AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {VERSION_ORDER_SQL}, {", ".join(f"raw_null_{c}" for c in FILLED_COLUMNS)}) = 1)
""" + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE raw_null_{c}) AS filled_rows,
           count(*) FILTER (WHERE {c} = 'Unknown') AS unknown_rows FROM winners"""
    for c in FILLED_COLUMNS
)


def city_country_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and country pairs of silver, flagging cities seen with several countries."""
    return profiles.city_country_pairs(_silver(spark, tables_dir))


CITY_COUNTRY_PAIRS_SQL = with_silver("""
, pairs AS (SELECT city, country, count(*) AS customers FROM silver GROUP BY 1, 2)
SELECT city, country, customers, count(*) OVER (PARTITION BY city) AS city_countries FROM pairs
""")


def standardize_country_of(silver: DataFrame, alias: DataFrame) -> DataFrame:
    """Canonical country per silver customer through the alias table.

    Both sides are Unicode lower-cased and compared exactly; no alias match
    gives NULL.
    """
    lookup = alias.select(F.lower("alias").alias("_alias_key"), F.col("country").alias("country_std"))
    keyed = silver.select("customer_id", "country", F.lower("country").alias("_alias_key"))
    return keyed.join(lookup, "_alias_key", "left").select("customer_id", "country", "country_std")


def standardize_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each silver customer's country mapped to a canonical name through the alias table (NULL when unknown)."""
    return standardize_country_of(_silver(spark, tables_dir), read_country_alias(spark, tables_dir))


STANDARDIZE_COUNTRY_SQL = with_silver("""
SELECT s.customer_id, s.country, a.country AS country_std
FROM silver s LEFT JOIN country_alias a ON lower(s.country) = lower(a.alias)
""")


def silver_customers_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver customers per canonical country (unmatched spellings as one NULL group)."""
    std = standardize_country(spark, tables_dir)
    return std.groupBy("country_std").agg(F.count(F.lit(1)).alias("customers"))


SILVER_CUSTOMERS_PER_COUNTRY_SQL = with_silver("""
SELECT a.country AS country_std, count(*) AS customers
FROM silver s LEFT JOIN country_alias a ON lower(s.country) = lower(a.alias)
GROUP BY 1
""")


def email_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver customers per e-mail domain, for spotting typo and placeholder domains."""
    return profiles.email_domain_counts(_silver(spark, tables_dir))


EMAIL_DOMAIN_COUNTS_SQL = with_silver("""
SELECT CASE WHEN position('@' IN email) > 0 THEN reverse(split_part(reverse(email), '@', 1)) END AS domain,
       count(*) AS customers
FROM silver WHERE email <> 'Unknown' GROUP BY 1
""")


def validate_silver_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven promises of the silver table; the run fails on a violation."""
    raw = read_raw_customer(spark, tables_dir)
    return audit.gate(audit.silver_checks(raw_to_silver(raw), raw))


VALIDATE_SILVER_TABLE_SQL = with_silver("""
, raw_keys AS (
  SELECT DISTINCT CAST(customer_id AS INTEGER) AS k FROM raw_customer
  WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND phone IS NOT NULL),
c AS (
  SELECT
    (SELECT count(*) FROM silver WHERE customer_id IS NULL OR email IS NULL OR phone IS NULL OR address IS NULL
       OR city IS NULL OR country IS NULL OR created_at IS NULL OR full_name IS NULL) AS null_values,
    (SELECT count(*) - count(DISTINCT customer_id) FROM silver) AS duplicate_keys,
    (SELECT count(*) FROM silver WHERE address LIKE ' %' OR address LIKE '% ' OR city LIKE ' %' OR city LIKE '% '
       OR country LIKE ' %' OR country LIKE '% ') AS untrimmed_text,
    (SELECT count(*) FROM silver WHERE email <> lower(email) AND email <> 'Unknown') AS email_not_lower,
    (SELECT count(*) FROM silver WHERE regexp_matches(phone, '[^0-9+]')) AS phone_bad_chars,
    (SELECT count(*) FROM raw_keys WHERE k NOT IN (SELECT customer_id FROM silver)) AS missing_keys,
    (SELECT count(*) FROM silver WHERE customer_id NOT IN (SELECT k FROM raw_keys)) AS extra_keys)
SELECT name AS check_name, CAST(value AS BIGINT) AS violations
FROM c UNPIVOT (value FOR name IN (null_values, duplicate_keys, untrimmed_text, email_not_lower,
                                  phone_bad_chars, missing_keys, extra_keys))
""")


FRESHNESS_AS_OF = "2026-12-01 00:00:00"
STALE_AFTER_DAYS = 365


def silver_freshness(spark: SparkSession, tables_dir: str, as_of: str = FRESHNESS_AS_OF, stale_after_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Per canonical country (unmatched spellings as one NULL group): silver
    customers, the oldest and newest record time, and the share of records
    last updated more than ``stale_after_days`` before ``as_of``."""
    silver = _silver(spark, tables_dir)
    std = standardize_country_of(silver, read_country_alias(spark, tables_dir)).select("customer_id", "country_std")
    cutoff = F.timestamp_add("DAY", F.lit(-stale_after_days), F.to_timestamp_ntz(F.lit(as_of)))
    joined = silver.select("customer_id", "created_at").join(std, "customer_id")
    return joined.groupBy("country_std").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("created_at").alias("oldest_created_at"),
        F.max("created_at").alias("newest_created_at"),
        (F.count_if(F.col("created_at") < cutoff) / F.count(F.lit(1))).cast("double").alias("stale_share"),
    )


SILVER_FRESHNESS_SQL = with_silver(f"""
SELECT a.country AS country_std, count(*) AS customers, min(s.created_at) AS oldest_created_at,
       max(s.created_at) AS newest_created_at,
       (count(*) FILTER (WHERE s.created_at < TIMESTAMP '{FRESHNESS_AS_OF}' - INTERVAL {STALE_AFTER_DAYS} DAY))::DOUBLE / count(*) AS stale_share
FROM silver s LEFT JOIN country_alias a ON lower(s.country) = lower(a.alias)
GROUP BY 1
""")


def correct_place_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likely spelling for each misspelt city and country of the silver table."""
    counts = spelling.spelling_counts(_silver(spark, tables_dir), ["city", "country"], ["", fc.UNKNOWN])
    return spelling.suggest_spellings(counts)

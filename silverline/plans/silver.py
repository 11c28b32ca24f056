"""The raw-to-silver cleaning job: each customer's newest valid version.

Order of operations matters and is fixed here: rows lacking a key, a time or
a phone are dropped *before* the newest version is chosen (so an invalid newer
row never hides an older valid one); missing text is filled *after*
lower-casing and *before* the names are combined; the winner's values are
never back-filled from other versions.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from silverline.operators import audit, profiles
from silverline.operators.cleaning import clean_versions, to_silver_columns
from silverline.operators.dedup import keep_latest
from silverline.session import ensure_checkpoint_dir
from silverline.sources import catalog
from silverline.sources.tables import read_raw_customer

log = logging.getLogger(__name__)


def raw_to_silver(raw: DataFrame) -> DataFrame:
    """Clean a raw customer table and keep one newest valid row per key.

    Winner per ``customer_id``: greatest ``created_at``, then the smallest
    cleaned (first_name, last_name, email, phone, address, city, country).
    Physical plan: pruned scan with pushed ``IsNotNull`` filters, one
    projection, partial ``WindowGroupLimit``, one exchange on the key, final
    ``WindowGroupLimit``.
    """
    return to_silver_columns(keep_latest(clean_versions(raw)))


def raw_to_silver_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver table built from the folder's ``raw_customer`` table by the whole
    job: schema report, cleaning, checks and staged replacement."""
    table = f"{catalog.scratch_namespace(spark, 'silver')}.silver_customer"
    run_customer_silver(spark, read_raw_customer(spark, tables_dir), table)
    return spark.table(table)


def clean_versions_sql(key: str = "CAST(customer_id AS INTEGER)", table: str = "raw_customer", extra_where: str = "TRUE", extra_columns: str = "") -> str:
    """DuckDB statement of the cleaned, filled valid versions of ``table``."""
    return f"""
SELECT {extra_columns} {key} AS customer_id,
       coalesce(trim(first_name, ' '), 'Unknown') AS first_name,
       coalesce(trim(last_name, ' '), 'Unknown') AS last_name,
       coalesce(lower(trim(email, ' ')), 'Unknown') AS email,
       regexp_replace(phone, '[^0-9+]', '', 'g') AS phone,
       coalesce(trim(address, ' '), 'Unknown') AS address,
       coalesce(trim(city, ' '), 'Unknown') AS city,
       coalesce(trim(country, ' '), 'Unknown') AS country,
       created_at
FROM {table}
WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND phone IS NOT NULL AND {extra_where}
"""


# DuckDB statement of the valid, cleaned and filled versions (names separate).
CLEAN_VERSIONS_SQL = clean_versions_sql()

# The same with the 64-bit raw key, for reports on the raw table.
CLEAN_VERSIONS_WIDE_SQL = clean_versions_sql("customer_id")

# Ordering of one customer's versions: newest first, then the tie rule.
VERSION_ORDER_SQL = "created_at DESC, first_name, last_name, email, phone, address, city, country"

# The cleaned tuple compared by the tie rule.
CLEANED_TUPLE_SQL = "row(first_name, last_name, email, phone, address, city, country)"

SILVER_SELECT_SQL = f"""
SELECT customer_id, email, phone, address, city, country, created_at,
       first_name || ' ' || last_name AS full_name
FROM valid
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {VERSION_ORDER_SQL}) = 1
"""

# DuckDB statement of the silver table.
SILVER_CUSTOMER_SQL = f"WITH valid AS ({CLEAN_VERSIONS_SQL}) {SILVER_SELECT_SQL}"


def with_silver(body: str) -> str:
    """A DuckDB statement over ``silver`` (and ``valid``) views of raw_customer."""
    return f"WITH valid AS ({CLEAN_VERSIONS_SQL}), silver AS ({SILVER_SELECT_SQL}) {body}"


def run_customer_silver(spark: SparkSession, raw: DataFrame, target_table: str, write=None) -> dict:
    """The cleaning job end to end: create the target namespace if missing,
    report and check the source schema, clean, replace the target table
    only once the new rows are complete and pass the silver checks, and
    return the counts of raw and written rows.

    ``raw`` is any reader of the raw table, for example
    :func:`silverline.sources.jdbc.read_jdbc` split on ``customer_id`` or
    ``spark.table``. ``write(silver)`` replaces the target; the default is a
    staged catalog replacement of ``target_table``. For a database target
    pass, for example, ``lambda df: write_jdbc(df, url, target_table, ...)``
    after :func:`silverline.sources.jdbc.ensure_jdbc_schema`.
    """
    namespace, _, _ = target_table.rpartition(".")
    if namespace and write is None:
        catalog.ensure_schema(spark, namespace)
    for column in profiles.inspect_schema(raw).collect():
        log.info("source column %s %s nullable=%s", *column)
    bad = [r for r in profiles.check_schema(raw.schema) if r[4] != "ok"]
    if bad:
        raise ValueError(f"raw table does not have the declared schema: {bad}")
    silver = raw_to_silver(raw)

    def check(rows: DataFrame) -> None:
        audit.gate(audit.silver_checks(rows, raw))

    if write is None:
        catalog.replace_table(silver, target_table, check=check)
        written = spark.table(target_table)
    else:
        ensure_checkpoint_dir(spark)
        written = silver.checkpoint()  # the rows checked are the rows written
        check(written)
        write(written)
    counts = audit.reconcile_counts(raw, written.count()).first().asDict()
    log.info("raw rows %s, silver rows %s", counts["raw_rows"], counts["silver_rows"])
    return counts

"""History jobs: ranked versions, validity periods, change logs and
point-in-time silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverline.operators import changes, history
from silverline.plans.change_reports import unique_changes
from silverline.plans.changes import MERGED_CTE
from silverline.plans.silver import CLEAN_VERSIONS_SQL, SILVER_SELECT_SQL, VERSION_ORDER_SQL, clean_versions_sql
from silverline.sources import catalog
from silverline.sources.tables import read_customer_delta, read_raw_customer

DEFAULT_AS_OF = "2024-01-01 00:00:00"


def silver_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid version cleaned as for silver and ranked within its customer, newest first."""
    return history.version_history(read_raw_customer(spark, tables_dir))


SILVER_CUSTOMER_HISTORY_SQL = f"""
WITH valid AS ({CLEAN_VERSIONS_SQL})
SELECT customer_id, email, phone, address, city, country, created_at,
       first_name || ' ' || last_name AS full_name,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY {VERSION_ORDER_SQL}) AS INTEGER) AS version_rank
FROM valid
"""


def customer_scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity periods (SCD type 2): each distinct version time of a customer, valid until the next."""
    return history.validity_periods(read_raw_customer(spark, tables_dir))


_PERIODS_CTE = f"""
valid AS ({CLEAN_VERSIONS_SQL}),
best AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY customer_id, created_at
                             ORDER BY first_name, last_name, email, phone, address, city, country) = 1),
periods AS (
  SELECT customer_id, email, phone, address, city, country, first_name || ' ' || last_name AS full_name,
         created_at AS valid_from,
         lead(created_at) OVER (PARTITION BY customer_id ORDER BY created_at) AS valid_to
  FROM best)
"""

CUSTOMER_SCD2_HISTORY_SQL = f"WITH {_PERIODS_CTE} SELECT *, valid_to IS NULL AS is_current FROM periods"


def customer_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column-level change log between consecutive validity periods of each customer."""
    return history.field_changes(history.versions_by_time(read_raw_customer(spark, tables_dir)))


CUSTOMER_FIELD_CHANGES_SQL = f"""
WITH {_PERIODS_CTE},
pairs AS (
  SELECT *, {", ".join(f"lag({c}) OVER w AS prev_{c}" for c in history.CHANGE_COLUMNS)},
         lag(valid_from) OVER w AS prev_from
  FROM periods WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
""" + " UNION ALL ".join(
    f"""SELECT customer_id, valid_from AS changed_at, '{c}' AS column_name, prev_{c} AS old_value, {c} AS new_value
        FROM pairs WHERE prev_from IS NOT NULL AND prev_{c} IS DISTINCT FROM {c}"""
    for c in history.CHANGE_COLUMNS
)


def run_history_from_feed(raw: DataFrame, delta: DataFrame, history_table: str, set_aside_table: str) -> None:
    """Replace ``history_table`` with the periods over raw rows and changes, and
    ``set_aside_table`` with the changes that have no known op or no key."""
    catalog.replace_table(unique_changes(changes.set_aside_changes(delta)), set_aside_table)
    catalog.replace_table(history.periods_with_changes(raw, delta), history_table)


def customer_history_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity periods kept up by the change feed: late changes split periods and deletes end them."""
    namespace = catalog.scratch_namespace(spark, "history")
    table = f"{namespace}.customer_history"
    run_history_from_feed(read_raw_customer(spark, tables_dir), read_customer_delta(spark, tables_dir), table, f"{namespace}.set_aside_changes")
    return spark.table(table)


CUSTOMER_HISTORY_FROM_FEED_SQL = f"""
WITH {MERGED_CTE},
points AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY customer_id, created_at ORDER BY is_delete DESC,
                             first_name, last_name, email, phone, address, city, country) = 1),
periods AS (SELECT *, lead(created_at) OVER (PARTITION BY customer_id ORDER BY created_at) AS valid_to FROM points)
SELECT customer_id, email, phone, address, city, country, first_name || ' ' || last_name AS full_name,
       created_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods WHERE NOT is_delete
"""


def change_before_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each change of the feed, the customer's values just before it, for audits and for undoing changes."""
    return history.values_before_changes(read_raw_customer(spark, tables_dir), read_customer_delta(spark, tables_dir))


CHANGE_BEFORE_IMAGE_SQL = f"""
WITH history AS ({CUSTOMER_HISTORY_FROM_FEED_SQL}),
asked AS (SELECT DISTINCT change_id, customer_id, op, created_at AS changed_at
          FROM customer_delta WHERE customer_id IS NOT NULL AND op IS NOT NULL)
SELECT a.change_id, a.customer_id, a.op, a.changed_at, h.valid_from AS before_since,
       h.email, h.phone, h.address, h.city, h.country, h.full_name
FROM asked a LEFT JOIN history h
  ON h.customer_id = a.customer_id AND h.valid_from < a.changed_at AND (h.valid_to IS NULL OR h.valid_to >= a.changed_at)
"""


def recover_missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with missing names, e-mails and phones recovered from older versions, to reach more customers."""
    return history.recover_missing(read_raw_customer(spark, tables_dir))


_NEWEST = ", ".join(
    f"first({c} ORDER BY {VERSION_ORDER_SQL}) FILTER (WHERE {c} NOT IN ('Unknown', '')) AS newest_{c}" for c in history.RECOVERED_COLUMNS
)
_PICKED = {c: f"CASE WHEN {c} IN ('Unknown', '') THEN coalesce(newest_{c}, {c}) ELSE {c} END" for c in history.RECOVERED_COLUMNS}

RECOVER_MISSING_VALUES_SQL = f"""
WITH valid AS ({CLEAN_VERSIONS_SQL}),
newest AS (SELECT customer_id, {_NEWEST} FROM valid GROUP BY customer_id),
winners AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {VERSION_ORDER_SQL}) = 1)
SELECT customer_id, {_PICKED["email"]} AS email, {_PICKED["phone"]} AS phone, address, city, country, created_at,
       {_PICKED["first_name"]} || ' ' || {_PICKED["last_name"]} AS full_name,
       list_filter([{", ".join(f"CASE WHEN {v} <> {c} THEN '{c}' END" for c, v in _PICKED.items())}], lambda x: x IS NOT NULL) AS recovered
FROM winners JOIN newest USING (customer_id)
"""


def silver_as_of_time(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Silver as it stood at an instant: the silver rule over rows created by then."""
    return history.silver_as_of(read_raw_customer(spark, tables_dir), as_of)


SILVER_AS_OF_TIME_SQL = f"""
WITH valid AS ({clean_versions_sql(extra_where=f"created_at <= TIMESTAMP '{DEFAULT_AS_OF}'")})
{SILVER_SELECT_SQL}
"""

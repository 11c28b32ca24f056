"""Change-feed jobs: merge into silver, diffs, lateness and hourly volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.operators import changes
from silverline.plans.change_reports import unique_changes
from silverline.plans.silver import clean_versions_sql, raw_to_silver, with_silver
from silverline.session import ensure_checkpoint_dir, scratch_path
from silverline.sources.tables import read_customer_delta, read_raw_customer
from silverline.streaming.merge_log import MergeLog


def apply_changes(spark: SparkSession, silver_folder: str, delta: DataFrame, initial_raw: DataFrame | None = None, batch_id: int | None = None) -> DataFrame:
    """Upsert and delete the feed's changes into the stored silver state.

    Changes with a NULL op or key are set aside, each once, under
    ``<silver_folder>/set_aside``. Copies of the others need no removal, as
    keeping the newest version ignores repeats. The state starts from
    ``initial_raw`` when the folder holds none. Applying the same changes
    again leaves the table unchanged: newest-version selection is
    idempotent. Returns the silver rows after the merge.
    """
    log = MergeLog(spark, silver_folder)
    if initial_raw is not None:
        log.initialize(changes.latest_state(changes.state_from_raw(initial_raw)))
    if batch_id is None:
        batch_id = log.next_batch_id()
    unique_changes(changes.set_aside_changes(delta)).write.mode("overwrite").parquet(f"{silver_folder}/set_aside/id={batch_id}")
    log.write_batch(changes.change_versions(delta), batch_id)
    return changes.silver_from_state(log.state())


def merge_delta_into_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after the change feed, upserted into a stored silver table."""
    folder = scratch_path(spark, "merge_delta_into_silver")
    return apply_changes(spark, folder, read_customer_delta(spark, tables_dir), initial_raw=read_raw_customer(spark, tables_dir))


_TEXT = "first_name, last_name, email, phone, address, city, country"


def merged_cte(table: str = "raw_customer", usable_key: str = "TRUE") -> str:
    """DuckDB views of the versions of ``table`` and the change feed, the winner of each key, and silver after the merge."""
    return f"""
versions AS (
  SELECT customer_id, created_at, false AS is_delete, {_TEXT} FROM ({clean_versions_sql(table=table, extra_where=usable_key)})
  UNION ALL
  SELECT customer_id, created_at, false AS is_delete, {_TEXT}
  FROM ({clean_versions_sql(table="customer_delta", extra_where=f"op IN ('c', 'u') AND {usable_key}")})
  UNION ALL
  SELECT CAST(customer_id AS INTEGER), created_at, true, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM customer_delta WHERE op = 'd' AND customer_id IS NOT NULL AND created_at IS NOT NULL AND {usable_key}),
merged AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, is_delete DESC,
                             first_name, last_name, email, phone, address, city, country) = 1),
after AS (
  SELECT customer_id, email, phone, address, city, country, created_at, first_name || ' ' || last_name AS full_name
  FROM merged WHERE NOT is_delete)
"""


MERGED_CTE = merged_cte()

MERGE_DELTA_INTO_SILVER_SQL = f"WITH {MERGED_CTE} SELECT * FROM after"


def silver_changes_after_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers the change feed inserted, deleted or updated in silver, with the columns that changed."""
    raw = read_raw_customer(spark, tables_dir)
    delta = read_customer_delta(spark, tables_dir)
    return changes.silver_diff(raw_to_silver(raw), changes.merge_delta(raw, delta))


SILVER_CHANGES_AFTER_DELTA_SQL = with_silver(f""", {MERGED_CTE}
SELECT coalesce(b.customer_id, a.customer_id) AS customer_id,
       CASE WHEN b.customer_id IS NULL THEN 'inserted' WHEN a.customer_id IS NULL THEN 'deleted' ELSE 'updated' END AS change_kind,
       CASE WHEN b.customer_id IS NULL OR a.customer_id IS NULL THEN []::VARCHAR[] ELSE list_filter([
         {", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in changes.COMPARED_COLUMNS)}
       ], lambda x: x IS NOT NULL) END AS changed_columns
FROM silver b FULL OUTER JOIN after a ON b.customer_id = a.customer_id
WHERE b.customer_id IS NULL OR a.customer_id IS NULL
   OR {" OR ".join(f"b.{c} IS DISTINCT FROM a.{c}" for c in changes.COMPARED_COLUMNS)}
""")


def late_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes later than a 24-hour event-time watermark, with the watermark and how late they are."""
    ensure_checkpoint_dir(spark)
    # Read several times for the watermark, so de-duplicated only once.
    return changes.late_changes(unique_changes(read_customer_delta(spark, tables_dir)).checkpoint())


_WATERMARKED_CTE = """
u AS (SELECT DISTINCT * FROM customer_delta),
w AS (
  SELECT u.*, (SELECT max(e.created_at) FROM u e WHERE e.ingested_at < u.ingested_at) - INTERVAL 24 HOUR AS watermark
  FROM u)
"""

LATE_CHANGES_SQL = f"""
WITH {_WATERMARKED_CTE}
SELECT change_id, customer_id, op, created_at, ingested_at, watermark,
       (epoch_us(watermark) - epoch_us(created_at)) / 1e6 AS lateness_seconds
FROM w WHERE created_at < watermark
"""

CHANGE_VOLUME_WINDOWS_SQL = f"""
WITH {_WATERMARKED_CTE}
SELECT date_trunc('hour', created_at) AS window_start, date_trunc('hour', created_at) + INTERVAL 1 HOUR AS window_end,
       op, count(DISTINCT change_id) AS changes
FROM w WHERE watermark IS NULL OR created_at >= watermark
GROUP BY 1, 2, 3
"""


def change_volume_windows_batch(unique: DataFrame) -> DataFrame:
    """Hourly change counts over a bounded feed, late changes dropped."""
    marked = changes.with_watermark(unique)
    on_time = marked.where(F.col("watermark").isNull() | (F.col("created_at") >= F.col("watermark")))
    return changes.hourly_change_counts(on_time)


OUTCOMES = ["applied", "superseded", "invalid", "set_aside"]


def change_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per op (NULL op as its own group): distinct changes and how many were
    applied, superseded, invalid or set aside by the merge into silver."""
    raw = read_raw_customer(spark, tables_dir)
    outcomes = changes.change_outcomes(raw, unique_changes(read_customer_delta(spark, tables_dir)))
    return outcomes.groupBy("op").agg(
        F.count(F.lit(1)).alias("changes"), *[F.count_if(F.col("outcome") == F.lit(o)).alias(o) for o in OUTCOMES]
    )


CHANGE_OUTCOME_SUMMARY_SQL = f"""
WITH {MERGED_CTE},
u AS (SELECT DISTINCT * FROM customer_delta),
upserts AS ({clean_versions_sql(table="u", extra_where="op IN ('c', 'u')", extra_columns="change_id,")}),
judged AS (
  SELECT p.change_id,
         p.created_at IS NOT DISTINCT FROM m.created_at AND NOT m.is_delete
         AND p.first_name IS NOT DISTINCT FROM m.first_name AND p.last_name IS NOT DISTINCT FROM m.last_name
         AND p.email IS NOT DISTINCT FROM m.email AND p.phone IS NOT DISTINCT FROM m.phone
         AND p.address IS NOT DISTINCT FROM m.address AND p.city IS NOT DISTINCT FROM m.city
         AND p.country IS NOT DISTINCT FROM m.country AS applied
  FROM upserts p LEFT JOIN merged m ON p.customer_id = m.customer_id
  UNION ALL
  SELECT d.change_id, d.created_at IS NOT DISTINCT FROM m.created_at AND m.is_delete AS applied
  FROM u d LEFT JOIN merged m ON CAST(d.customer_id AS INTEGER) = m.customer_id
  WHERE d.op = 'd' AND d.customer_id IS NOT NULL),
outcomes AS (
  SELECT u.op,
         CASE WHEN u.op IS NULL OR u.customer_id IS NULL OR u.op NOT IN ('c', 'u', 'd') THEN 'set_aside'
              WHEN j.applied IS NULL THEN 'invalid'
              WHEN j.applied THEN 'applied' ELSE 'superseded' END AS outcome
  FROM u LEFT JOIN judged j ON u.change_id = j.change_id)
SELECT op, count(*) AS changes,
       count(*) FILTER (WHERE outcome = 'applied') AS applied,
       count(*) FILTER (WHERE outcome = 'superseded') AS superseded,
       count(*) FILTER (WHERE outcome = 'invalid') AS invalid,
       count(*) FILTER (WHERE outcome = 'set_aside') AS set_aside
FROM outcomes GROUP BY op
"""

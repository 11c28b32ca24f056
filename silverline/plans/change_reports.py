"""Reports on the change feed and on samples of the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.functions.draws import draw, draw_sql
from silverline.sources.tables import read_customer_delta, read_raw_customer


def unique_changes(delta: DataFrame) -> DataFrame:
    """One row per change_id. Copies of a change are identical in every
    column, so which copy survives does not matter."""
    return delta.dropDuplicates(["change_id"])


def delta_redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes the feed delivered more than once, with their number of deliveries."""
    delta = read_customer_delta(spark, tables_dir)
    return (
        delta.groupBy("change_id")
        .agg(F.max("customer_id").alias("customer_id"), F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") >= 2)
    )


DELTA_REDELIVERY_REPORT_SQL = """
SELECT change_id, max(customer_id) AS customer_id, count(*) AS deliveries
FROM customer_delta GROUP BY change_id HAVING count(*) >= 2
"""


def top_changed(delta: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most distinct changes, ties to the smaller key.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so no
    partition sorts more than its own rows.
    """
    per_customer = (
        delta.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("change_id").alias("changes"), F.max("created_at").alias("last_change_at"))
    )
    top = per_customer.orderBy(F.col("changes").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("changes").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "customer_id", "changes", "last_change_at"
    )


def top_changed_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty customers changed most often in the feed."""
    return top_changed(read_customer_delta(spark, tables_dir), 20)


TOP_CHANGED_CUSTOMERS_SQL = """
WITH c AS (
  SELECT customer_id, count(DISTINCT change_id) AS changes, max(created_at) AS last_change_at
  FROM customer_delta WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, customer_id) AS INTEGER) AS rank,
       customer_id, changes, last_change_at
FROM c ORDER BY changes DESC, customer_id LIMIT 20
"""


def lag_seconds(later: str = "ingested_at", earlier: str = "created_at"):
    """Seconds from ``earlier`` to ``later``, microseconds included, zone-free."""
    return (F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later)) / F.lit(1e6)).cast("double")


def approx_ingest_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay percentiles per operation, each an observed lag within
    1/10000 of the group's size of the exact rank."""
    changes = unique_changes(read_customer_delta(spark, tables_dir))
    q = F.percentile_approx(lag_seconds(), [0.5, 0.9, 0.99], 10000)
    return changes.groupBy("op").agg(F.count(F.lit(1)).alias("changes"), q.alias("q")).select(
        "op",
        "changes",
        F.col("q")[0].alias("p50_lag"),
        F.col("q")[1].alias("p90_lag"),
        F.col("q")[2].alias("p99_lag"),
    )


SAMPLE_SEED = 42
SAMPLE_FRACTION = 0.01


def sample_by_key(df: DataFrame, fraction: float, seed: int, key: str = "customer_id") -> DataFrame:
    """All rows of a seeded random subset of keys: a filter on a hash of the
    key, so it needs no shuffle and is the same for any partitioning."""
    return df.where(F.col(key).isNotNull() & (draw(seed, "sample", F.col(key)) < F.lit(fraction)))


def sample_customers_by_key(spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable 1% sample of customers with all their versions, for development runs."""
    return sample_by_key(read_raw_customer(spark, tables_dir), fraction, seed)


SAMPLE_CUSTOMERS_BY_KEY_SQL = f"""
SELECT * FROM raw_customer
WHERE customer_id IS NOT NULL AND {draw_sql(SAMPLE_SEED, "sample", "customer_id")} < {SAMPLE_FRACTION}
"""

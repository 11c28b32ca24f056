"""The customer master: one record per real customer from all sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions import cleaning as fc
from silverline.operators import changes
from silverline.operators.cleaning import drop_missing
from silverline.operators.linking import link_by_contact
from silverline.plans.change_reports import unique_changes
from silverline.plans.changes import merged_cte
from silverline.plans.landing import parsed_cte, raw_and_landed_versions
from silverline.plans.linking import CLUSTERS_CTE
from silverline.session import ensure_checkpoint_dir
from silverline.sources import catalog, landing
from silverline.sources.tables import read_country_alias, read_customer_delta, read_landing_lines, read_raw_customer

KEY = "customer_id"


def master_records(silver: DataFrame, links: DataFrame, alias: DataFrame) -> DataFrame:
    """One record per cluster of ``links`` (unlinked customers are their own).

    The newest member gives the record; e-mail and phone come from the newest
    member that has one. These are maxima over (time, key), which Spark reduces
    before the shuffle, so a very large cluster is no burden for one task.
    """
    members = silver.join(links.select(KEY, "cluster_id"), KEY, "left").withColumn("master_id", F.coalesce("cluster_id", KEY))
    order = [F.col("created_at"), -F.col(KEY).cast("long")]

    def newest(*columns: str, where: Column | None = None) -> Column:
        row = F.struct(*[c.alias(f"_{k}") for k, c in enumerate(order)], *columns)
        return F.max(row if where is None else F.when(where, row))

    records = members.groupBy("master_id").agg(
        F.count(F.lit(1)).alias("members"),
        newest("full_name", "email", "phone", "address", "city", "country", "created_at").alias("first"),
        *[newest(c, where=~F.col(c).isin(fc.UNKNOWN, "")).alias(f"with_{c}") for c in ("email", "phone")],
    )
    lookup = alias.select(F.lower("alias").alias("_alias"), F.col("country").alias("_country"))
    return records.join(lookup, F.lower("first.country") == F.col("_alias"), "left").select(
        "master_id",
        "members",
        "first.full_name",
        *[F.coalesce(f"with_{c}.{c}", f"first.{c}").alias(c) for c in ("email", "phone")],
        "first.address",
        "first.city",
        F.coalesce("_country", F.lit(fc.UNKNOWN)).alias("country"),
        F.col("first.created_at").alias("updated_at"),
    )


def run_customer_master(spark: SparkSession, raw: DataFrame, lines: DataFrame, delta: DataFrame, alias: DataFrame, namespace: str) -> None:
    """Replace ``customer_master`` in ``namespace`` once the new records are complete.

    What can't take part is kept beside it: rejected lines with their reason in
    ``landing_quarantine``, changes without a key or a known op in
    ``set_aside_changes``, and valid versions whose key needs more than 32 bits
    in ``oversized_keys``.
    """
    ensure_checkpoint_dir(spark)
    parsed = landing.parse_lines(lines).checkpoint()
    fits = F.col(KEY).between(fc.INT32_MIN, fc.INT32_MAX)
    versions = drop_missing(raw_and_landed_versions(raw, landing.good_rows(parsed)))
    usable = delta.where(fits)
    unfit = delta.where(~fits & F.col("created_at").isNotNull() & ((F.col("op") == changes.DELETE_OP) | (F.col("op").isin(*changes.UPSERT_OPS) & F.col("phone").isNotNull())))
    oversized = versions.where(~fits).withColumn("op", F.lit(None).cast("string"))
    state = changes.merge_state(changes.state_from_raw(versions.where(fits)), changes.change_versions(usable))
    silver = changes.silver_from_state(state).checkpoint()  # linked and then joined with its links
    catalog.replace_table(landing.quarantine(parsed), f"{namespace}.landing_quarantine")
    catalog.replace_table(unique_changes(changes.set_aside_changes(delta)), f"{namespace}.set_aside_changes")
    catalog.replace_table(oversized.unionByName(unique_changes(unfit).select(oversized.columns)), f"{namespace}.oversized_keys")
    catalog.replace_table(master_records(silver, link_by_contact(silver), alias), f"{namespace}.customer_master")


def build_customer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per real customer: raw, landed and changed versions merged, countries standardised, duplicate registrations joined."""
    namespace = catalog.scratch_namespace(spark, "master")
    readers = (read_raw_customer, read_landing_lines, read_customer_delta, read_country_alias)
    run_customer_master(spark, *[read(spark, tables_dir) for read in readers], namespace)
    return spark.table(f"{namespace}.customer_master")


_NEWEST_FIRST = "ORDER BY created_at DESC, customer_id"

BUILD_CUSTOMER_MASTER_SQL = f"""
WITH {parsed_cte()},
all_versions AS (
  SELECT customer_id, first_name, last_name, email, phone, address, city, country, created_at FROM raw_customer
  UNION ALL
  SELECT customer_id, first_name, last_name, email, phone, address, city, country, created_at FROM good),
{merged_cte("all_versions", "abs(customer_id) <= 2147483647")},
silver AS (SELECT * FROM after)
{CLUSTERS_CTE},
members AS (
  SELECT s.*, coalesce(c.cluster_id, s.customer_id) AS master_id FROM silver s LEFT JOIN clusters c ON s.customer_id = c.customer_id),
records AS (
  SELECT master_id, count(*) AS members, first(full_name {_NEWEST_FIRST}) AS full_name,
         coalesce(first(email {_NEWEST_FIRST}) FILTER (WHERE email NOT IN ('Unknown', '')), first(email {_NEWEST_FIRST})) AS email,
         coalesce(first(phone {_NEWEST_FIRST}) FILTER (WHERE phone NOT IN ('Unknown', '')), first(phone {_NEWEST_FIRST})) AS phone,
         first(address {_NEWEST_FIRST}) AS address, first(city {_NEWEST_FIRST}) AS city,
         first(country {_NEWEST_FIRST}) AS country, max(created_at) AS updated_at
  FROM members GROUP BY 1)
SELECT r.master_id, members, full_name, email, phone, address, city, coalesce(a.country, 'Unknown') AS country, updated_at
FROM records r LEFT JOIN country_alias a ON lower(r.country) = lower(a.alias)
"""

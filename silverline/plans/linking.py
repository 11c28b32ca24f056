"""Linking jobs: clusters of silver customers sharing a contact, and one
golden record per cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverline.operators import linking
from silverline.plans.silver import raw_to_silver, with_silver
from silverline.sources.tables import read_raw_customer


def link_customers_by_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver customers linked through a shared e-mail or phone, with their cluster and its size."""
    return linking.link_by_contact(raw_to_silver(read_raw_customer(spark, tables_dir)))


def golden_customer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per linked cluster, taken whole from its most recently updated member."""
    silver = raw_to_silver(read_raw_customer(spark, tables_dir))
    return linking.golden_records(silver, linking.link_by_contact(silver))


# Brute force: transitive closure of the shared-contact relation.
CLUSTERS_CTE = """
, contacts AS (
  SELECT customer_id, 'e:' || email AS contact FROM silver WHERE email NOT IN ('Unknown', '')
  UNION ALL
  SELECT customer_id, 'p:' || phone FROM silver WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7),
edges AS (
  SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst
  FROM contacts a JOIN contacts b ON a.contact = b.contact AND a.customer_id <> b.customer_id),
reach AS (
  WITH RECURSIVE r(src, dst) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT r.src, e.dst FROM r JOIN edges e ON r.dst = e.src)
  SELECT * FROM r),
clusters AS (
  SELECT src AS customer_id, least(src, min(dst)) AS cluster_id, count(DISTINCT dst) + (count(*) FILTER (WHERE dst = src) = 0)::INT AS cluster_size
  FROM reach GROUP BY src)
"""

LINK_CUSTOMERS_BY_CONTACT_SQL = with_silver(CLUSTERS_CTE + """
SELECT customer_id, CAST(cluster_id AS INTEGER) AS cluster_id, CAST(cluster_size AS BIGINT) AS cluster_size FROM clusters
""")

GOLDEN_CUSTOMER_RECORDS_SQL = with_silver(CLUSTERS_CTE + """
, members AS (
  SELECT s.*, coalesce(c.cluster_id, s.customer_id) AS cid, coalesce(c.cluster_size, 1) AS members
  FROM silver s LEFT JOIN clusters c ON s.customer_id = c.customer_id)
SELECT CAST(cid AS INTEGER) AS cluster_id, CAST(members AS BIGINT) AS members, customer_id AS survivor_id,
       email, phone, address, city, country, created_at, full_name
FROM members
QUALIFY row_number() OVER (PARTITION BY cid ORDER BY created_at DESC, customer_id) = 1
""")

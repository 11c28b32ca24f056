"""Privacy jobs: a copy of silver without direct identifiers, and the erasure of deleted customers."""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions import cleaning as fc
from silverline.functions.pseudonyms import hmac_pads, token
from silverline.operators.changes import DELETE_OP
from silverline.plans.landing import parsed_cte
from silverline.plans.silver import raw_to_silver
from silverline.session import ensure_checkpoint_dir
from silverline.sources import catalog, landing
from silverline.sources.tables import read_customer_delta, read_landing_lines, read_raw_customer

KEY = "customer_id"
#: The session setting that holds the secret; Spark hides settings with such names in its logs.
SECRET_SETTING = "spark.silverline.pseudonym.secret"


def pseudonymize(silver: DataFrame, secret: bytes) -> DataFrame:
    """Silver with tokens in place of key, e-mail and phone, without name and address.

    Equal values have equal tokens under one secret, so the copy can still be
    joined. An e-mail of 'Unknown' or '' and a phone of '' stand for nobody and
    become NULL.
    """
    pads = hmac_pads(silver.sparkSession, secret)
    email, phone = F.col("email"), F.col("phone")
    return silver.select(
        token(F.col(KEY), "customer", pads).alias("customer_token"),
        F.when(~email.isin(fc.UNKNOWN, ""), token(email, "email", pads)).alias("email_token"),
        F.when(phone != "", token(phone, "phone", pads)).alias("phone_token"),
        "city",
        "country",
        "created_at",
    )


def pseudonymize_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A copy of silver for analysts: tokens in place of identifiers, joinable with copies made under the same secret.

    The secret is the session's ``spark.silverline.pseudonym.secret``. Without
    one, a random secret serves this copy alone and is then forgotten.
    """
    given = spark.conf.get(SECRET_SETTING, None)
    secret = given.encode() if given else secrets.token_bytes(32)
    return pseudonymize(raw_to_silver(read_raw_customer(spark, tables_dir)), secret)


def deletion_times(delta: DataFrame) -> DataFrame:
    """(customer_id, erased_up_to): the newest deletion of every deleted customer."""
    deletes = delta.where((F.col("op") == DELETE_OP) & F.col(KEY).isNotNull())
    return deletes.groupBy(KEY).agg(F.max("created_at").alias("erased_up_to"))


def mark_erased(rows: DataFrame, deletions: DataFrame, spared: Column | None = None) -> DataFrame:
    """``rows`` with ``_erased``: whether the row is about a deleted customer and
    no newer than the deletion, or without a time. ``spared`` rows always stay."""
    found = deletions.select(F.col(KEY).alias("_key"), "erased_up_to")
    erased = F.col("erased_up_to").isNotNull() & (F.col("created_at").isNull() | (F.col("created_at") <= F.col("erased_up_to")))
    if spared is not None:
        erased &= ~spared
    return rows.join(found, F.col(KEY) == F.col("_key"), "left").withColumn("_erased", erased).drop("_key", "erased_up_to")


def erase_deleted(spark: SparkSession, raw: DataFrame, delta: DataFrame, lines: DataFrame, namespace: str) -> DataFrame:
    """Write the three tables anew to ``namespace``, without the data of deleted customers.

    Deletions themselves stay, so that the customers stay deleted in silver and a
    second run finds nothing more. Landed lines count if a customer can be read
    from them. The numbers of removed rows are appended to ``erasure_log``
    before a table is replaced; this run's are returned, one row per customer.
    """
    ensure_checkpoint_dir(spark)
    deletions = deletion_times(delta).checkpoint()
    parsed = landing.parse_lines(lines, dedup=False, keep=["landed_at"])
    marked = {
        "raw": mark_erased(raw, deletions),
        "feed": mark_erased(delta, deletions, F.col("op").eqNullSafe(F.lit(DELETE_OP))),
        "landing": mark_erased(parsed, deletions),
    }
    log = deletions
    for name, rows in marked.items():
        removed = rows.where("_erased").groupBy(KEY).agg(F.count(F.lit(1)).alias(f"{name}_rows"))
        log = log.join(removed, KEY, "left")
    run = uuid.uuid4().hex
    log = log.fillna(0, [f"{name}_rows" for name in marked]).withColumn("run", F.lit(run))
    log_table = f"{namespace}.erasure_log"
    if not spark.catalog.tableExists(log_table):
        spark.catalog.createTable(log_table, source="parquet", schema=log.schema)
    catalog.append_rows(log, log_table)

    def left(name: str, columns: list[str]) -> DataFrame:
        return marked[name].where(~F.col("_erased")).select(*columns)

    unread = lines.where(landing.is_skipped(F.col("line"), F.col("line_no")))
    catalog.replace_table(left("raw", raw.columns), f"{namespace}.raw_customer")
    catalog.replace_table(left("landing", lines.columns).unionByName(unread), f"{namespace}.landing_lines")
    catalog.replace_table(left("feed", delta.columns), f"{namespace}.customer_delta")
    return spark.table(log_table).where(F.col("run") == run).drop("run")


def erase_deleted_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of deleted customers removed from copies of the raw table, the change feed and the landed lines, with the rows removed per customer."""
    tables = [read(spark, tables_dir) for read in (read_raw_customer, read_customer_delta, read_landing_lines)]
    return erase_deleted(spark, *tables, catalog.scratch_namespace(spark, "erasure"))


ERASE_DELETED_CUSTOMERS_SQL = f"""
WITH {parsed_cte("SELECT file_name, line_no, line, landed_at FROM landing_lines")},
deletions AS (
  SELECT customer_id, max(created_at) AS erased_up_to FROM customer_delta
  WHERE op = 'd' AND customer_id IS NOT NULL GROUP BY 1),
stored AS (
  SELECT 'raw' AS source, customer_id, created_at FROM raw_customer
  UNION ALL
  SELECT 'feed', customer_id, created_at FROM customer_delta WHERE op IS DISTINCT FROM 'd'
  UNION ALL
  SELECT 'landing', TRY_CAST(trim(customer_id, ' ') AS BIGINT),
         CASE WHEN reason IS NULL THEN TRY_CAST(replace(created_at, 'T', ' ') AS TIMESTAMP) END
  FROM r WHERE reason IS NULL OR reason = 'bad_created_at')
SELECT d.customer_id, d.erased_up_to,
       count(*) FILTER (WHERE s.source = 'raw') AS raw_rows,
       count(*) FILTER (WHERE s.source = 'feed') AS feed_rows,
       count(*) FILTER (WHERE s.source = 'landing') AS landing_rows
FROM deletions d
LEFT JOIN stored s ON s.customer_id = d.customer_id AND (s.created_at IS NULL OR s.created_at <= d.erased_up_to)
GROUP BY 1, 2
"""

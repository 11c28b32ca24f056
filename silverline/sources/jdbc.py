"""Parallel JDBC reads and staged JDBC replacement.

Reads split the key range into ``partitions`` strides. The bounds only
split the scan: Spark's first stride also takes NULL and smaller keys and
its last stride takes larger ones, so no row is lost. When no bounds are
given they are taken from ``MIN`` and ``MAX`` of the split column, which
keeps strides balanced when keys run past a guessed upper bound.

Writes go to a staging table that is swapped in with two DDL statements in
one transaction, so a failed write never leaves an empty target.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FETCH_SIZE = 20_000
DEFAULT_BATCH_SIZE = 5_000
DEFAULT_READ_PARTITIONS = 8
DEFAULT_WRITE_CONNECTIONS = 4


def jdbc_read_options(
    url: str,
    table: str,
    split_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = DEFAULT_READ_PARTITIONS,
    fetch_size: int = DEFAULT_FETCH_SIZE,
    properties: Mapping[str, str] | None = None,
) -> dict[str, str]:
    opts = {
        "url": url,
        "dbtable": table,
        "fetchsize": str(fetch_size),
        "preferTimestampNTZ": "true",
    }
    if split_column is not None:
        if lower is None or upper is None:
            raise ValueError("a split column needs lower and upper bounds")
        opts.update(
            {
                "partitionColumn": split_column,
                "lowerBound": str(lower),
                "upperBound": str(upper),
                "numPartitions": str(partitions),
            }
        )
    opts.update(dict(properties or {}))
    return opts


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str] | None = None) -> tuple[int, int]:
    """``MIN`` and ``MAX`` of a column, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.format("jdbc").options(**jdbc_read_options(url, query, properties=properties)).load().first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return 0, 1
    return int(lo), max(int(hi), int(lo) + 1)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = DEFAULT_READ_PARTITIONS,
    fetch_size: int = DEFAULT_FETCH_SIZE,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table in parallel key ranges; timestamps are read without zone."""
    if split_column is not None and (lower is None or upper is None):
        lower, upper = key_bounds(spark, url, table, split_column, properties)
    opts = jdbc_read_options(url, table, split_column, lower, upper, partitions, fetch_size, properties)
    return spark.read.format("jdbc").options(**opts).load()


def jdbc_write_options(url: str, table: str, batch_size: int = DEFAULT_BATCH_SIZE, max_connections: int = DEFAULT_WRITE_CONNECTIONS, properties: Mapping[str, str] | None = None) -> dict[str, str]:
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size), "numPartitions": str(max_connections)}
    opts.update(dict(properties or {}))
    return opts


def execute_statements(spark: SparkSession, url: str, statements: list[str], properties: Mapping[str, str] | None = None) -> None:
    """Run DDL statements in one transaction on the driver's JDBC connection."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in dict(properties or {}).items():
        if k not in ("driver",):
            props.setProperty(k, v)
    if properties and "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for s in statements:
                stmt.execute(s)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def ensure_jdbc_schema(spark: SparkSession, url: str, schema: str, properties: Mapping[str, str] | None = None) -> None:
    """``CREATE SCHEMA IF NOT EXISTS`` in the target database; idempotent."""
    execute_statements(spark, url, [f"CREATE SCHEMA IF NOT EXISTS {schema}"], properties)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_connections: int = DEFAULT_WRITE_CONNECTIONS,
    properties: Mapping[str, str] | None = None,
    swap_statements=None,
) -> None:
    """Replace ``table``: write a staging table in batches over at most
    ``max_connections`` connections, then swap it in.

    ``swap_statements(staging, table)`` returns the dialect's DDL for the
    swap; the default is PostgreSQL's ``DROP TABLE IF EXISTS`` and
    ``ALTER TABLE ... RENAME TO``.
    """
    schema, _, name = table.rpartition(".")
    staging_name = f"{name}__staging_{uuid.uuid4().hex[:8]}"
    staging = f"{schema}.{staging_name}" if schema else staging_name
    opts = jdbc_write_options(url, staging, batch_size, max_connections, properties)
    df.repartition(max_connections).write.format("jdbc").options(**opts).mode("overwrite").save()
    swap = swap_statements or postgres_swap
    execute_statements(df.sparkSession, url, swap(staging, table), properties)


def postgres_swap(staging: str, table: str) -> list[str]:
    return [f"DROP TABLE IF EXISTS {table}", f"ALTER TABLE {staging} RENAME TO {table.rpartition('.')[2]}"]

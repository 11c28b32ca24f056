"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    The rows are computed once and survive lost executors, and Spark plans
    later joins with the table's real size.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list, purpose: str) -> DataFrame:
    """``df`` with ``position``: each row's place (from 0) in the given order.

    Rows are range-partitioned, sorted and stored with their place in their
    partition. The partitions' first positions are prefix sums of their
    counts, so no task sees all rows. Rows equal in ``order`` may change
    places between runs. The broadcast table has one row per partition.
    """
    placed = stored(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()), purpose
    )
    part = F.shiftright("_place", 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base"))
    in_part = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(bases), "_part")
        .withColumn("position", F.col("_base") + in_part)
        .drop("_part", "_base", "_place")
    )

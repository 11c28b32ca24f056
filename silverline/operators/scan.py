"""Ordered scans per key that stay balanced when one key is very large.

``Window.partitionBy(key).orderBy(...)`` puts all rows of a key in one task.
:func:`ordered_scan` computes the same previous-row values, next-row values
and exclusive running sums over rows range-partitioned by (key, order), so
that a large key spans many partitions:

1. range-partition by (keys, order) and checkpoint, which fixes each row's
   partition id (the lineage is cut, so a recomputation cannot move rows);
2. per (partition, key) segment, the scan runs as an ordinary window;
3. a key continues across partitions only at a partition's first or last
   key, so at most two segments per partition need values from their
   neighbours. Those segments are summarised (at most 2 rows per partition),
   their carries computed, and the small carry table broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.session import ensure_checkpoint_dir


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    lag_cols: Sequence[str] = (),
    lead_cols: Sequence[str] = (),
    sum_cols: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` (value of the previous row of the key in ``order``)
    for ``lag_cols``, ``next_<c>`` for ``lead_cols``, ``sum_before_<c>``
    (sum over all earlier rows of the key) for ``sum_cols`` and ``is_first``.

    ``order`` must make rows of a key unique, as a window's frame would need.
    """
    keys = list(keys)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(k) for k in keys], *order).withColumn("_pid", F.spark_partition_id())
    ranged = ranged.checkpoint()

    segment = Window.partitionBy("_pid", *keys).orderBy(*order)
    earlier = segment.rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "*",
        *[F.lag(c).over(segment).alias(f"_lag_{c}") for c in lag_cols],
        *[F.lead(c).over(segment).alias(f"_lead_{c}") for c in lead_cols],
        *[F.sum(c).over(earlier).alias(f"_sum_{c}") for c in sum_cols],
        F.row_number().over(segment).alias("_pos"),
        F.count(F.lit(1)).over(Window.partitionBy("_pid", *keys)).alias("_seg_rows"),
    )

    key_struct = F.struct(*[F.col(k) for k in keys])
    edges = ranged.groupBy("_pid").agg(F.min(key_struct).alias("_lo"), F.max(key_struct).alias("_hi"))
    bounds = edges.select("_pid", F.explode(F.array("_lo", "_hi")).alias("_k")).select(
        "_pid", *[F.col(f"_k.{k}").alias(k) for k in keys]
    ).distinct()
    summary = (
        local.join(F.broadcast(bounds), ["_pid", *keys])
        .groupBy("_pid", *keys)
        .agg(
            *[F.min_by(c, "_pos").alias(f"_first_{c}") for c in lead_cols],
            *[F.max_by(c, "_pos").alias(f"_last_{c}") for c in lag_cols],
            *[F.sum(c).alias(f"_total_{c}") for c in sum_cols],
        )
    )
    by_key = Window.partitionBy(*keys).orderBy("_pid")
    carry = summary.select(
        "_pid",
        *keys,
        F.lag("_pid").over(by_key).isNotNull().alias("_has_prev"),
        F.lead("_pid").over(by_key).isNotNull().alias("_has_next"),
        *[F.lag(f"_last_{c}").over(by_key).alias(f"_carry_lag_{c}") for c in lag_cols],
        *[F.lead(f"_first_{c}").over(by_key).alias(f"_carry_lead_{c}") for c in lead_cols],
        *[F.sum(f"_total_{c}").over(by_key.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_carry_sum_{c}") for c in sum_cols],
    )
    joined = local.join(F.broadcast(carry), ["_pid", *keys], "left")
    first_row = (F.col("_pos") == 1) & F.coalesce(F.col("_has_prev"), F.lit(False))
    last_row = (F.col("_pos") == F.col("_seg_rows")) & F.coalesce(F.col("_has_next"), F.lit(False))
    out = joined.select(
        *df.columns,
        *[F.when(first_row, F.col(f"_carry_lag_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in lag_cols],
        *[F.when(last_row, F.col(f"_carry_lead_{c}")).otherwise(F.col(f"_lead_{c}")).alias(f"next_{c}") for c in lead_cols],
        *[
            (F.coalesce(F.col(f"_sum_{c}"), F.lit(0)) + F.coalesce(F.col(f"_carry_sum_{c}"), F.lit(0))).alias(f"sum_before_{c}")
            for c in sum_cols
        ],
        first_row.alias("_continued"),
        F.col("_pos"),
    )
    return out.withColumn("is_first", (F.col("_pos") == 1) & ~F.col("_continued")).drop("_continued", "_pos")

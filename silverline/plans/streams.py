"""Streaming jobs run to the end of their input.

Each run takes a fresh output and checkpoint folder under the shared
checkpoint folder, processes everything available (``availableNow``) and
returns what the job produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverline.session import scratch_path
from silverline.sources.tables import read_raw_customer, table_path
from silverline.streaming import jobs


# Files a batch takes, so that state and memory follow the batch and not the table.
FILES_PER_BATCH = 1000


def _run(query) -> None:
    query.awaitTermination()


def stream_raw_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver kept current from raw rows read as a stream, run to the end of the input."""
    root = scratch_path(spark, "stream_raw_to_silver")
    _run(jobs.run_raw_to_silver(spark, table_path(tables_dir, "raw_customer"), f"{root}/silver", f"{root}/checkpoint", max_files_per_trigger=FILES_PER_BATCH))
    return jobs.silver_result(spark, f"{root}/silver")


def stream_delta_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver kept current from the change feed read as a stream, run to the end of the input."""
    root = scratch_path(spark, "stream_delta_to_silver")
    _run(
        jobs.run_delta_to_silver(
            spark,
            read_raw_customer(spark, tables_dir),
            table_path(tables_dir, "customer_delta"),
            f"{root}/silver",
            f"{root}/checkpoint",
            max_files_per_trigger=FILES_PER_BATCH,
        )
    )
    return jobs.silver_result(spark, f"{root}/silver")


def stream_dedup_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed with redelivered copies dropped as it streams (bounded state)."""
    root = scratch_path(spark, "stream_dedup_changes")
    query = jobs.run_dedup_changes(
        spark, table_path(tables_dir, "customer_delta"), f"{root}/changes", f"{root}/checkpoint", max_files_per_trigger=FILES_PER_BATCH
    )
    jobs.await_dedup_changes(query)
    return jobs.dedup_result(spark, f"{root}/changes")


STREAM_DEDUP_CHANGES_SQL = "SELECT DISTINCT * FROM customer_delta"


def change_volume_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly change counts per op from the streamed feed, late changes dropped by the watermark."""
    root = scratch_path(spark, "change_volume_windows")
    _run(jobs.run_change_volume_windows(spark, table_path(tables_dir, "customer_delta"), f"{root}/windows", f"{root}/checkpoint", max_files_per_trigger=FILES_PER_BATCH))
    return jobs.change_volume_result(spark, f"{root}/windows")


def stream_landing_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed export files ingested as a stream, once per file name."""
    root = scratch_path(spark, "stream_landing_to_raw")
    _run(jobs.run_landing_to_raw(spark, table_path(tables_dir, "landing_lines"), f"{root}/raw", f"{root}/checkpoint", max_files_per_trigger=FILES_PER_BATCH))
    return jobs.landed_rows_result(spark, f"{root}/raw")

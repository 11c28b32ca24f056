"""Streaming jobs give the batch answer for any batch sizes, stops and restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import spark_rows
from silverline.operators import changes
from silverline.plans import change_reports, landing
from silverline.plans.changes import change_volume_windows_batch
from silverline.plans.silver import raw_to_silver
from silverline.streaming import jobs


def split_into_files(df, folder, parts, order):
    """Write ``df`` as ``parts`` files whose modification order follows ``order``."""
    import time

    ordered = df.withColumn("_bucket", F.ntile(parts).over(Window.orderBy(*order)))
    for b in range(1, parts + 1):
        ordered.where(F.col("_bucket") == b).drop("_bucket").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{b:03d}")
        time.sleep(0.02)
    src = f"{folder}/all"
    os.makedirs(src)
    for b in range(1, parts + 1):
        d = f"{folder}/part{b:03d}"
        for name in sorted(os.listdir(d)):
            if name.endswith(".parquet"):
                os.link(os.path.join(d, name), os.path.join(src, f"{b:03d}-{name}"))
    return src


def test_raw_to_silver_stream(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/raw_customer.parquet")
    src = split_into_files(raw.withColumn("_i", F.monotonically_increasing_id()), str(tmp_path / "in"), 6, ["_i"])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.run_raw_to_silver(spark, src, out, ck, max_files_per_trigger=2).awaitTermination()
    # A restart with nothing new changes nothing; a replayed batch changes nothing.
    jobs.run_raw_to_silver(spark, src, out, ck).awaitTermination()
    first = spark.read.parquet(f"{out}/batch/epoch=0/id=0")
    jobs.MergeLog(spark, out).write_batch(first, 0)
    assert spark_rows(jobs.silver_result(spark, out)) == spark_rows(raw_to_silver(raw))


def test_delta_stream_with_stop_and_restart(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/raw_customer.parquet")
    delta = spark.read.parquet(f"{sf001}/customer_delta.parquet")
    src = split_into_files(delta, str(tmp_path / "in"), 8, ["ingested_at", "change_id"])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    q = jobs.run_delta_to_silver(spark, raw, src, out, ck, max_files_per_trigger=3)
    q.awaitTermination()
    q = jobs.run_delta_to_silver(spark, raw, src, out, ck, max_files_per_trigger=1)
    q.awaitTermination()
    assert spark_rows(jobs.silver_result(spark, out)) == spark_rows(changes.merge_delta(raw, delta))


def test_dedup_stream(spark, sf001, tmp_path):
    delta = spark.read.parquet(f"{sf001}/customer_delta.parquet")
    src = split_into_files(delta, str(tmp_path / "in"), 5, ["ingested_at", "change_id"])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.run_dedup_changes(spark, src, out, ck, max_files_per_trigger=2).awaitTermination()
    jobs.run_dedup_changes(spark, src, out, ck).awaitTermination()
    got = jobs.dedup_result(spark, out)
    assert got.count() == delta.select("change_id").distinct().count()
    assert spark_rows(got) == spark_rows(delta.distinct())


def test_change_windows_stream(spark, sf001, tmp_path):
    delta = spark.read.parquet(f"{sf001}/customer_delta.parquet")
    src = split_into_files(delta, str(tmp_path / "in"), 6, ["ingested_at", "change_id"])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.run_change_volume_windows(spark, src, out, ck, max_files_per_trigger=2).awaitTermination()
    expected = change_volume_windows_batch(change_reports.unique_changes(delta))
    assert spark_rows(jobs.change_volume_result(spark, out)) == spark_rows(expected)


def test_landing_stream_once_per_file(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    src = split_into_files(lines, str(tmp_path / "in"), 4, ["landed_at", "file_name", "line_no"])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.run_landing_to_raw(spark, src, out, ck, max_files_per_trigger=1).awaitTermination()
    got = jobs.landed_rows_result(spark, out)
    assert spark_rows(got) == spark_rows(landing.ingest_landing_files(spark, sf001))
    assert got.groupBy("file_name", "line_no").count().where("count > 1").count() == 0


def test_merge_is_idempotent_and_order_free(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_customer.parquet")
    delta = spark.read.parquet(f"{sf001}/customer_delta.parquet")
    state = changes.merge_state(changes.state_from_raw(raw), changes.change_versions(delta))
    again = changes.merge_state(state, changes.change_versions(delta))
    assert spark_rows(changes.silver_from_state(again)) == spark_rows(changes.silver_from_state(state))


def test_older_delete_removes_nothing_and_older_upsert_replaces_nothing(spark):
    from silverline.schemas import CUSTOMER_DELTA_SCHEMA, RAW_CUSTOMER_SCHEMA

    t = dt.datetime
    # Customers and changes made up for the test.
    raw = spark.createDataFrame(
        [(1, "A", "B", "e", "1", "a", "c", "k", t(2024, 1, 1), "p"), (2, "A", "B", "e", "2", "a", "c", "k", t(2024, 1, 1), "p")],
        RAW_CUSTOMER_SCHEMA,
    )
    delta = spark.createDataFrame(
        [
            (1, 1, "d", None, None, None, None, None, None, None, t(2023, 1, 1), t(2025, 1, 1)),
            (2, 2, "d", None, None, None, None, None, None, None, t(2024, 6, 1), t(2025, 1, 1)),
            (3, 2, "u", "X", "Y", "e", "2", "a", "c", "k", t(2024, 3, 1), t(2025, 2, 1)),
            (4, 3, "c", "N", "M", "e", "3", "a", "c", "k", t(2024, 1, 1), t(2025, 1, 1)),
            (5, 3, "d", None, None, None, None, None, None, None, t(2024, 1, 1), t(2025, 1, 1)),
            (6, None, "u", "N", "M", "e", "3", "a", "c", "k", t(2024, 1, 1), t(2025, 1, 1)),
            (7, 4, None, "N", "M", "e", "3", "a", "c", "k", t(2024, 1, 1), t(2025, 1, 1)),
        ],
        CUSTOMER_DELTA_SCHEMA,
    )
    out = {r["customer_id"]: r for r in changes.merge_delta(raw, delta).collect()}
    assert set(out) == {1}
    assert changes.set_aside_changes(delta).count() == 2


def test_batch_merge_into_stored_table_is_idempotent(spark, sf001, tmp_path):
    from silverline.plans.changes import apply_changes

    raw = spark.read.parquet(f"{sf001}/raw_customer.parquet")
    delta = spark.read.parquet(f"{sf001}/customer_delta.parquet")
    folder = str(tmp_path / "silver")
    first = spark_rows(apply_changes(spark, folder, delta, initial_raw=raw))
    second = spark_rows(apply_changes(spark, folder, delta, initial_raw=raw))
    assert first == second == spark_rows(changes.merge_delta(raw, delta))


def test_merge_log_compacts_across_epochs(spark, sf001, tmp_path):
    from silverline.streaming.merge_log import MergeLog

    raw = spark.read.parquet(f"{sf001}/raw_customer.parquet").withColumn("_part", F.abs(F.hash("customer_id", "created_at")) % 7)
    log = MergeLog(spark, str(tmp_path / "state"), compact_every=3)
    for b in range(7):
        log.write_batch(changes.state_from_raw(raw.where(F.col("_part") == b).drop("_part")), b)
    assert os.path.isdir(str(tmp_path / "state" / "snapshot" / "upto=5"))
    assert log.next_batch_id() == 7
    assert spark_rows(changes.silver_from_state(log.state())) == spark_rows(raw_to_silver(raw.drop("_part")))


def change_files(spark, folder, *files):
    """One file per list of (change_id, created_at, ingested_at), taken in this order."""
    from silverline.schemas import CUSTOMER_DELTA_SCHEMA

    os.makedirs(f"{folder}/all")
    for n, file in enumerate(files):
        rows = [(i, 1, "u", None, None, None, "1", None, None, None, created, arrived) for i, created, arrived in file]
        spark.createDataFrame(rows, CUSTOMER_DELTA_SCHEMA).coalesce(1).write.parquet(f"{folder}/{n}")
        (name,) = [x for x in os.listdir(f"{folder}/{n}") if x.endswith(".parquet")]
        os.link(f"{folder}/{n}/{name}", f"{folder}/all/{n}.parquet")
        os.utime(f"{folder}/all/{n}.parquet", (1_700_000_000 + n, 1_700_000_000 + n))
    return f"{folder}/all"


def day(n, hour=0):
    return dt.datetime(2026, 1, n, hour)


def test_change_windows_do_not_depend_on_batches(spark, tmp_path):
    # Changes made up for the test: 1 is delivered twice, and 2 and 3 arrive at
    # the same time, so 2 must not make the older 3 late. 4 is late, 5 is not.
    src = change_files(
        spark, str(tmp_path / "in"),
        [(1, day(1), day(1, 1))],
        [(1, day(1), day(1, 1)), (2, day(9), day(9, 1))],
        [(3, day(2), day(9, 1))],
        [(4, day(3), day(10)), (5, day(8, 5), day(10))],
    )
    for files in (1, 2, 4):
        out, ck = str(tmp_path / f"out{files}"), str(tmp_path / f"ck{files}")
        jobs.run_change_volume_windows(spark, src, out, ck, max_files_per_trigger=files).awaitTermination()
        got = {r["window_start"]: r["changes"] for r in jobs.change_volume_result(spark, out).collect()}
        assert got == {day(1): 1, day(9): 1, day(2): 1, day(8, 5): 1}


def test_streams_fail_on_changes_out_of_order(spark, tmp_path):
    # Changes made up for the test; the third file is days older than the second.
    src = change_files(spark, str(tmp_path / "in"), *[[(i, day(n), day(n, 1)), (i + 10, day(n), day(n, 2))] for i, n in enumerate((5, 20, 6, 7))])
    query = jobs.run_dedup_changes(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"), max_files_per_trigger=1)
    with pytest.raises(ValueError, match="ingested_at order"):
        jobs.await_dedup_changes(query)
    query = jobs.run_change_volume_windows(spark, src, str(tmp_path / "out2"), str(tmp_path / "ck2"), max_files_per_trigger=1)
    with pytest.raises(Exception, match="ingested_at order"):
        query.awaitTermination()

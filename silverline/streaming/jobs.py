"""Structured Streaming jobs.

Each job reads a table as a file stream, handles every micro-batch in
``foreachBatch`` and keeps its progress in a checkpoint, so a stopped job
resumes where it left off. Batch outputs are written under their batch id
and replays overwrite them: together with the checkpoint this gives
exactly-once results for any batch sizes, stops and restarts.

``run_*`` functions start a query and return it; ``*_result`` functions
read what the job has produced so far.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from silverline.operators import changes
from silverline.schemas import CUSTOMER_DELTA_SCHEMA, LANDED_CUSTOMER_SCHEMA, LANDING_LINES_SCHEMA, RAW_CUSTOMER_SCHEMA
from silverline.sources import fs, landing
from silverline.streaming.merge_log import MergeLog


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table: a folder of files, or one file
    (streamed from its folder, filtered to its name)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---- raw rows -> silver --------------------------------------------------------

def run_raw_to_silver(spark: SparkSession, raw_path: str, target: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the silver state current while raw rows arrive append-only.

    Each batch contributes its per-key winner; an older winner never
    replaces a newer stored one, a newer valid row replaces it whole.
    """
    log = MergeLog(spark, target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(changes.state_from_raw(batch), batch_id)

    stream = read_stream(spark, raw_path, RAW_CUSTOMER_SCHEMA, max_files_per_trigger)
    return _start(stream, handle, checkpoint, available_now, "raw_to_silver")


def silver_result(spark: SparkSession, target: str) -> DataFrame:
    return changes.silver_from_state(MergeLog(spark, target).state())


# ---- change feed -> silver -----------------------------------------------------

def run_delta_to_silver(spark: SparkSession, initial_raw: DataFrame, delta_path: str, target: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start from the silver state of ``initial_raw`` and apply the change
    feed: upserts and deletes per key, newest created_at wins whatever the
    arrival order. Changes with a NULL op or key are set aside."""
    log = MergeLog(spark, target)
    log.initialize(changes.latest_state(changes.state_from_raw(initial_raw)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes.set_aside_changes(batch).write.mode("overwrite").parquet(f"{target}/set_aside/id={batch_id}")
        log.write_batch(changes.change_versions(batch), batch_id)

    stream = read_stream(spark, delta_path, CUSTOMER_DELTA_SCHEMA, max_files_per_trigger)
    return _start(stream, handle, checkpoint, available_now, "delta_to_silver")


# ---- de-duplicating the change feed -------------------------------------------

def run_dedup_changes(spark: SparkSession, delta_path: str, target: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Emit each change_id once, at its first delivery.

    Copies share ``ingested_at``, so a 24-hour watermark on it bounds the
    de-duplication state without letting any copy through. The file sink
    commits each batch exactly once. Changes must come in ingested_at order;
    wait with :func:`await_dedup_changes`, which fails when some came too late.
    """
    stream = read_stream(spark, delta_path, CUSTOMER_DELTA_SCHEMA, max_files_per_trigger)
    # Watermarks need a zone-aware timestamp; the cast keeps the order.
    timed = stream.withColumn("_arrival", F.col("ingested_at").cast("timestamp"))
    unique = timed.withWatermark("_arrival", "24 hours").dropDuplicatesWithinWatermark(["change_id"]).drop("_arrival")
    writer = (
        unique.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/dedup_changes")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def await_dedup_changes(query: StreamingQuery) -> None:
    """Wait for the de-duplication to end. Spark drops changes older than the
    watermark without a word, so the run fails as soon as it reports any."""
    ended = False
    while not ended:
        ended = query.awaitTermination(2)
        dropped = sum(op.numRowsDroppedByWatermark for progress in query.recentProgress for op in progress.stateOperators)
        if dropped:
            query.stop()
            raise ValueError(f"changes must come in ingested_at order: {dropped} came over 24 hours late and are missing from the output")


def dedup_result(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(CUSTOMER_DELTA_SCHEMA).parquet(target)


# ---- hourly change volumes ------------------------------------------------------

VOLUME_COLUMNS = ["change_id", "op", "created_at", "ingested_at"]
VOLUME_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, op string, changes long"


def _instant(value: datetime | None) -> Column:
    return F.lit(None if value is None else value.isoformat(" ")).cast("timestamp_ntz")


def _on_time_counts(unique: DataFrame, newest_before: datetime | None) -> DataFrame:
    marked = changes.with_watermark(unique, carried_max=_instant(newest_before))
    return changes.hourly_change_counts(marked.where(F.col("watermark").isNull() | (F.col("created_at") >= F.col("watermark"))))


def _sum_windows(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "window_end", "op").agg(F.sum("changes").cast("long").alias("changes"))


def run_change_volume_windows(spark: SparkSession, delta_path: str, target: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count distinct changes per hour of event time and op, dropping changes
    later than a 24-hour watermark, and emit each window once it is final.

    A change is late when its created_at is older than the greatest
    created_at of all changes that arrived strictly before it, minus 24
    hours. Changes of the newest arrival time are held back until the next
    batch, which may bring copies of them or more changes of that time; so
    the counts do not depend on where batches end. The held changes, the
    greatest created_at and the windows not yet final are stored under the
    batch id, so a replayed batch recomputes the same result.

    Changes must come in ingested_at order: one that arrives after its time
    was counted fails the run.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        state, previous = (f"{target}/state/id={i}" for i in (batch_id, batch_id - 1))
        rows = batch.select(*VOLUME_COLUMNS)
        counted_until = newest_before = open_windows = None
        if batch_id > 0:
            counted_until, newest_before = spark_.read.parquet(f"{previous}/seen").first()
            rows = rows.unionByName(spark_.read.parquet(f"{previous}/held"))
            open_windows = spark_.read.parquet(f"{previous}/open")
        unique = rows.dropDuplicates(["change_id"]).persist()
        oldest, newest = unique.agg(F.min("ingested_at"), F.max("ingested_at")).first()
        if counted_until and oldest and oldest <= counted_until:
            raise ValueError(f"changes must come in ingested_at order: {oldest} came after {counted_until} was counted")
        is_settled = F.coalesce(F.col("ingested_at") < _instant(newest), F.lit(False))
        settled = unique.where(is_settled)
        counts = _on_time_counts(settled, newest_before)
        if open_windows is not None:
            counts = _sum_windows(counts.unionByName(open_windows))
        last_arrival, last_event = settled.agg(F.max("ingested_at"), F.max("created_at")).first()
        counted_until = last_arrival or counted_until
        newest_before = max(filter(None, (last_event, newest_before)), default=None)
        watermark = F.timestamp_add("HOUR", F.lit(-24), _instant(newest_before))
        counts = counts.withColumn("_final", F.coalesce(F.col("window_end") <= watermark, F.lit(False))).persist()
        counts.where("_final").drop("_final").write.mode("overwrite").parquet(f"{target}/final/id={batch_id}")
        counts.where("NOT _final").drop("_final").write.mode("overwrite").parquet(f"{state}/open")
        unique.where(~is_settled).write.mode("overwrite").parquet(f"{state}/held")
        seen = spark_.range(1).select(_instant(counted_until).alias("counted_until"), _instant(newest_before).alias("newest_before"))
        seen.write.mode("overwrite").parquet(f"{state}/seen")
        counts.unpersist()
        unique.unpersist()

    stream = read_stream(spark, delta_path, CUSTOMER_DELTA_SCHEMA, max_files_per_trigger)
    return _start(stream, handle, checkpoint, available_now, "change_volume_windows")


def change_volume_result(spark: SparkSession, target: str, flush: bool = True) -> DataFrame:
    """Emitted windows; with ``flush`` also the changes held back and the windows
    still open after the last batch (at the end of a feed every window is final)."""
    done = [d for d in fs.child_dirs(spark, f"{target}/state") if fs.is_complete(spark, f"{target}/state/{d}/seen")]
    if not done:
        return spark.createDataFrame([], VOLUME_SCHEMA)
    out = spark.read.schema(VOLUME_SCHEMA).parquet(*[f"{target}/final/{d}" for d in done])
    if flush:
        state = f"{target}/state/id={max(int(d[3:]) for d in done)}"
        _, newest_before = spark.read.parquet(f"{state}/seen").first()
        out = out.unionByName(spark.read.schema(VOLUME_SCHEMA).parquet(f"{state}/open"))
        out = out.unionByName(_on_time_counts(spark.read.parquet(f"{state}/held"), newest_before))
    return _sum_windows(out)


# ---- landed files -> raw rows ---------------------------------------------------

def run_landing_to_raw(spark: SparkSession, lines_path: str, target: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Ingest landed export files once per file name.

    A file is taken at its earliest delivery (name and landing time); a
    name already taken is ignored when it lands again. Good rows,
    quarantined lines and the names taken are written under the batch id.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        # Each batch stores every delivery taken so far, so the next batch
        # reads one folder, however many batches ran before.
        previous = f"{target}/taken/id={batch_id - 1}"
        first = batch.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
        if batch_id > 0 and fs.is_complete(spark_, previous):
            # A name keeps the delivery that took it, even when that
            # delivery's lines span several batches.
            taken = spark_.read.parquet(previous).select("file_name", "landed_at")
            new = first.join(taken.select("file_name"), "file_name", "left_anti")
            accepted = new.unionByName(taken)
        else:
            accepted = first
        lines = batch.join(accepted, ["file_name", "landed_at"])
        parsed = landing.parse_lines(lines).cache()
        landing.good_rows(parsed).write.mode("overwrite").parquet(f"{target}/rows/id={batch_id}")
        landing.quarantine(parsed).write.mode("overwrite").parquet(f"{target}/quarantine/id={batch_id}")
        accepted.write.mode("overwrite").parquet(f"{target}/taken/id={batch_id}")
        parsed.unpersist()

    stream = read_stream(spark, lines_path, LANDING_LINES_SCHEMA, max_files_per_trigger)
    return _start(stream, handle, checkpoint, available_now, "landing_to_raw")


def landed_rows_result(spark: SparkSession, target: str, part: str = "rows") -> DataFrame:
    dirs = [f"{target}/{part}/{d}" for d in fs.child_dirs(spark, f"{target}/{part}") if fs.is_complete(spark, f"{target}/{part}/{d}")]
    if not dirs:
        return spark.createDataFrame([], LANDED_CUSTOMER_SCHEMA)
    return spark.read.parquet(*dirs)


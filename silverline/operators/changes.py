"""Change-feed operators: versions from a CDC feed, merging them into the
customer state, diffs, and event-time lateness.

The customer *state* holds one winning version per key, deletes included as
tombstones, with both name parts kept so the tie rule can still be applied
when later changes arrive. Merging is ``keep_latest`` over the union of state
and new versions: the result does not depend on arrival order, on batch
boundaries or on applying the same changes twice.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions import cleaning as fc
from silverline.operators.cleaning import clean_versions, fill_defaults, standardize, to_silver_columns
from silverline.operators.dedup import keep_latest
from silverline.schemas import RAW_VERSION_COLUMNS, SILVER_COLUMNS, TEXT_COLUMNS

KEY = "customer_id"
DELETE_FLAG = "is_delete"
STATE_COLUMNS = [KEY, "created_at", DELETE_FLAG] + TEXT_COLUMNS


def state_tie_breakers() -> list[str | Column]:
    """Among versions at a key's newest time a delete wins, then the tie rule."""
    return [F.col(DELETE_FLAG).desc()] + list(TEXT_COLUMNS)


UPSERT_OPS = ("c", "u")
DELETE_OP = "d"


def state_from_raw(raw: DataFrame) -> DataFrame:
    """Cleaned valid raw versions as state rows (no tombstones)."""
    return clean_versions(raw).withColumn(DELETE_FLAG, F.lit(False)).select(*STATE_COLUMNS)


def change_versions(delta: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Usable changes as cleaned state rows.

    Upserts need a key, a time and a phone; deletes need a key. Changes with
    a NULL op or key are set aside (see :func:`set_aside_changes`). Copies of
    a change are identical, so they need no de-duplication here: keeping the
    newest version per key is unaffected by repeats.
    """
    keep = list(keep or [])
    op = F.col("op")
    upserts = delta.where(op.isin(*UPSERT_OPS)).select(*RAW_VERSION_COLUMNS, *keep)
    upserts = fill_defaults(standardize(upserts.where(F.col(KEY).isNotNull() & F.col("created_at").isNotNull() & F.col("phone").isNotNull())))
    upserts = upserts.withColumn(DELETE_FLAG, F.lit(False))
    deletes = delta.where((op == DELETE_OP) & F.col(KEY).isNotNull() & F.col("created_at").isNotNull()).select(
        fc.cast_key(KEY).alias(KEY),
        F.col("created_at"),
        F.lit(True).alias(DELETE_FLAG),
        *[F.lit(None).cast("string").alias(c) for c in TEXT_COLUMNS],
        *keep,
    )
    return upserts.select(*STATE_COLUMNS, *keep).unionByName(deletes.select(*STATE_COLUMNS, *keep))


def set_aside_changes(delta: DataFrame) -> DataFrame:
    """Changes that cannot be applied: NULL op, NULL key, or an op other than c, u, d."""
    op = F.col("op")
    return delta.where(op.isNull() | F.col(KEY).isNull() | ~op.isin(*UPSERT_OPS, DELETE_OP))


def latest_state(versions: DataFrame) -> DataFrame:
    """Newest version per key; a delete wins a tie; tombstones are kept."""
    return keep_latest(versions.select(*STATE_COLUMNS), tie_breakers=state_tie_breakers())


def merge_state(state: DataFrame, versions: DataFrame) -> DataFrame:
    """Newest version per key over both inputs."""
    return latest_state(state.select(*STATE_COLUMNS).unionByName(versions.select(*STATE_COLUMNS)))


def silver_from_state(state: DataFrame) -> DataFrame:
    return to_silver_columns(state.where(~F.col(DELETE_FLAG)))


def merge_delta(raw: DataFrame, delta: DataFrame) -> DataFrame:
    """Silver after applying the change feed to the raw versions."""
    return silver_from_state(merge_state(state_from_raw(raw), change_versions(delta)))


def change_outcomes(raw: DataFrame, unique: DataFrame) -> DataFrame:
    """What became of each change: ``applied`` (its version is the key's
    winner after the merge), ``superseded`` (a newer version or the tie rule
    won), ``invalid`` (an upsert without a time or phone) or ``set_aside``
    (NULL op or key, or an unknown op). One row per change_id.

    Versions meet the winner by key and time, so a customer with very many
    changes is spread over tasks; a version of another time has lost."""
    versions = change_versions(unique, keep=["change_id"])
    winners = merge_state(state_from_raw(raw), versions.drop("change_id"))
    compared = [c for c in STATE_COLUMNS if c not in (KEY, "created_at")]
    w = winners.select(KEY, "created_at", *[F.col(c).alias(f"_w_{c}") for c in compared])
    same = None
    for c in compared:
        term = F.col(c).eqNullSafe(F.col(f"_w_{c}"))
        same = term if same is None else same & term
    won = F.col(f"_w_{DELETE_FLAG}").isNotNull() & same
    applied = versions.join(w, [KEY, "created_at"], "left").select("change_id", won.alias("_applied"))
    op = F.col("op")
    outcome = (
        F.when(op.isNull() | F.col(KEY).isNull() | ~op.isin(*UPSERT_OPS, DELETE_OP), F.lit("set_aside"))
        .when(F.col("_applied").isNull(), F.lit("invalid"))
        .when(F.col("_applied"), F.lit("applied"))
        .otherwise(F.lit("superseded"))
    )
    return unique.join(applied, "change_id", "left").select("change_id", KEY, "op", outcome.alias("outcome"))


COMPARED_COLUMNS = sorted(c for c in SILVER_COLUMNS if c != KEY)


def silver_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Inserted, deleted and updated keys between two silver tables, with the
    names of changed columns in ascending order."""
    b = before.select(KEY, *[F.col(c).alias(f"_b_{c}") for c in COMPARED_COLUMNS], F.lit(True).alias("_in_b"))
    a = after.select(KEY, *[F.col(c).alias(f"_a_{c}") for c in COMPARED_COLUMNS], F.lit(True).alias("_in_a"))
    both = b.join(a, KEY, "full_outer")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}")), F.lit(c)) for c in COMPARED_COLUMNS])
    )
    kind = (
        F.when(F.col("_in_b").isNull(), F.lit("inserted"))
        .when(F.col("_in_a").isNull(), F.lit("deleted"))
        .otherwise(F.lit("updated"))
    )
    out = both.select(
        KEY,
        kind.alias("change_kind"),
        F.when(kind == F.lit("updated"), changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
    return out.where((F.col("change_kind") != F.lit("updated")) | (F.size("changed_columns") > 0))


# ---- event-time lateness -----------------------------------------------------

HOUR_MICROS = 3_600_000_000
MAX_BUCKETS = 1_000
EPOCH = "1970-01-01 00:00:00"


def micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-free timestamp."""
    return F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit(EPOCH)), c)


def _quantile_buckets(instants: DataFrame, column: str, buckets: int) -> DataFrame:
    """Add ``_b``: the index of the approximate-quantile bucket of ``column``.

    At most ``buckets - 1`` split points reach the driver; the binary search
    runs in the JVM (``Bucketizer``).
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted({float(v) for v in instants.approxQuantile(column, probs, 1.0 / (4 * buckets))}) or [0.0]
    splits = [float("-inf")] + cuts + [float("inf")]
    as_double = instants.withColumn("_t_double", F.col(column).cast("double"))
    bucketizer = Bucketizer(splits=splits, inputCol="_t_double", outputCol="_b_double", handleInvalid="keep")
    return bucketizer.transform(as_double).withColumn("_b", F.col("_b_double").cast("int")).drop("_t_double", "_b_double")


def with_watermark(df: DataFrame, arrival: str = "ingested_at", event: str = "created_at", delay_hours: int = 24, carried_max: Column | None = None, buckets: int = MAX_BUCKETS) -> DataFrame:
    """Add ``watermark``: the greatest event time among rows that arrived
    strictly earlier, minus the delay (NULL when nothing arrived earlier).

    The running maximum over arrival order is computed without sending all
    rows to one task:

    1. reduce to one row per distinct arrival instant (its greatest event
       time), so copies and bursts at one instant collapse;
    2. cut the instants into approximate-quantile buckets of equal size;
    3. per bucket, an exclusive running maximum over its instants; a
       prefix over the per-bucket maxima (at most ``buckets`` rows,
       broadcast) adds everything before the bucket;
    4. join the rows back on their instant.

    ``carried_max`` adds the greatest event time of rows seen before ``df``
    (for micro-batches).
    """
    keyed = df.withColumn("_t", micros(F.col(arrival)))
    instants = keyed.groupBy("_t").agg(F.max(event).alias("_m"))
    instants = _quantile_buckets(instants, "_t", buckets)
    within = Window.partitionBy("_b").orderBy("_t").rowsBetween(Window.unboundedPreceding, -1)
    instants = instants.withColumn("_in_bucket", F.max("_m").over(within))
    per_bucket = instants.groupBy("_b").agg(F.max("_m").alias("_bucket_max"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("_b", F.max("_bucket_max").over(earlier).alias("_before_bucket"))
    instants = instants.join(F.broadcast(prefix), "_b", "left")
    best = F.greatest(F.col("_in_bucket"), F.col("_before_bucket"))
    if carried_max is not None:
        best = F.greatest(best, carried_max)
    marks = instants.select("_t", F.timestamp_add("HOUR", F.lit(-delay_hours), best).alias("watermark"))
    return keyed.join(marks, "_t", "left").drop("_t")


def late_changes(unique: DataFrame, delay_hours: int = 24) -> DataFrame:
    marked = with_watermark(unique, delay_hours=delay_hours)
    late = marked.where(F.col("created_at") < F.col("watermark"))
    return late.select(
        "change_id",
        KEY,
        "op",
        "created_at",
        "ingested_at",
        "watermark",
        (F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("watermark")) / F.lit(1e6)).cast("double").alias("lateness_seconds"),
    )


def hourly_change_counts(on_time: DataFrame) -> DataFrame:
    """Distinct changes per tumbling hour of event time and op."""
    epoch = F.to_timestamp_ntz(F.lit(EPOCH))
    start = F.timestamp_add("HOUR", F.floor(micros(F.col("created_at")) / F.lit(HOUR_MICROS)), epoch)
    return on_time.groupBy(start.alias("window_start"), F.col("op")).agg(
        F.count_distinct("change_id").alias("changes")
    ).select(
        "window_start",
        F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"),
        "op",
        "changes",
    )

"""Version history of customers: ranked versions, validity periods (SCD2),
point-in-time views and column-level change logs.

Scale: a key may hold a large share of all rows (a shared walk-in account),
and one version may be stored very many times. No operator here windows
over all rows of one key: rows are first reduced to distinct versions or to
one row per (key, created_at), and only those reduced tables are windowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.functions import cleaning as fc
from silverline.functions.cleaning import UNKNOWN
from silverline.operators import changes
from silverline.operators.cleaning import clean_versions, combine_columns, to_silver_columns
from silverline.operators.dedup import keep_latest
from silverline.operators.scan import ordered_scan
from silverline.schemas import CONTACT_COLUMNS, SILVER_COLUMNS, TIE_BREAK_COLUMNS

KEY = "customer_id"
TIME = "created_at"


# Identical versions are expanded back into rows in chunks of this size, so
# a version repeated very many times is written by many tasks.
EXPAND_CHUNK = 100_000


def rank_all_versions(cleaned: DataFrame, output: str = "version_rank") -> DataFrame:
    """Number every version of a key from 1, newest first, ties by the
    cleaned tuple ascending; identical rows take consecutive ranks.

    Rows are first reduced to distinct versions with a count (partial
    aggregation collapses repeats before the shuffle). A version's first
    rank is one more than the rows before it in this order, a running sum of
    :func:`ordered_scan`, which splits a very large key over many tasks.
    Each version is then expanded into its rows in chunks spread over tasks.
    """
    version_cols = [KEY, TIME, *TIE_BREAK_COLUMNS]
    versions = cleaned.groupBy(*version_cols).agg(F.count(F.lit(1)).alias("_n"))
    newest_first = [F.col(TIME).desc(), *[F.col(c).asc() for c in TIE_BREAK_COLUMNS]]
    first = ordered_scan(versions, [KEY], newest_first, sum_cols=["_n"]).withColumn("_first", F.col("sum_before__n") + 1)
    chunks = first.select(
        *version_cols, "_first", "_n", F.explode(F.sequence(F.lit(0), F.col("_n") - 1, F.lit(EXPAND_CHUNK))).alias("_chunk")
    )
    chunks = chunks.repartition(*version_cols, "_chunk")
    last = F.least(F.col("_chunk") + EXPAND_CHUNK, F.col("_n")) - 1
    ranks = F.sequence(F.col("_first") + F.col("_chunk"), F.col("_first") + last).cast("array<int>")
    return chunks.select(*version_cols, F.explode(ranks).alias(output))


def version_history(raw: DataFrame) -> DataFrame:
    """Every valid raw version cleaned as for silver, with its rank."""
    ranked = rank_all_versions(clean_versions(raw))
    return combine_columns(ranked).select(*SILVER_COLUMNS, "version_rank")


def versions_by_time(raw: DataFrame) -> DataFrame:
    """The best-ranked row of each customer and valid time: a top-1 with a
    partial limit before the shuffle."""
    best = keep_latest(clean_versions(raw), keys=(KEY, TIME))
    return best.select(KEY, *CONTACT_COLUMNS, F.concat_ws(" ", "first_name", "last_name").alias("full_name"), F.col(TIME).alias("valid_from"))


def validity_periods(raw: DataFrame) -> DataFrame:
    """One period per (customer, distinct valid time): the best-ranked row at
    that time, valid until the customer's next newer time."""
    versions = versions_by_time(raw)
    periods = ordered_scan(versions, [KEY], [F.col("valid_from").asc()], lead_cols=["valid_from"])
    valid_to = F.col("next_valid_from")
    return periods.select(*versions.columns, valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


def version_points(raw: DataFrame, delta: DataFrame) -> DataFrame:
    """The one version or delete that counts at each customer and time, over raw
    versions and the change feed together."""
    versions = changes.state_from_raw(raw).unionByName(changes.change_versions(delta))
    return keep_latest(versions, keys=(KEY, TIME), tie_breakers=changes.state_tie_breakers()).withColumnRenamed(TIME, "valid_from")


def periods_with_changes(raw: DataFrame, delta: DataFrame) -> DataFrame:
    """Validity periods over raw versions and the change feed together. A
    delete ends the period before it and starts none; a late change splits
    the period it falls into."""
    points = version_points(raw, delta)
    periods = ordered_scan(points, [KEY], [F.col("valid_from").asc()], lead_cols=["valid_from"]).where(~F.col(changes.DELETE_FLAG))
    valid_to = F.col("next_valid_from")
    return combine_columns(periods).select(
        KEY, *CONTACT_COLUMNS, "full_name", "valid_from", valid_to.alias("valid_to"), valid_to.isNull().alias("is_current")
    )


def values_before_changes(raw: DataFrame, delta: DataFrame) -> DataFrame:
    """Each usable change (known customer and op, once per change_id) with the
    customer's values just before it, NULL where there was no such customer.

    Versions and the instants of changes are put in one order per customer, and
    every row gets the number of versions before it. An instant then meets its
    version by customer and number, an equality that spreads a customer with very
    many changes over all tasks, where a join on time ranges would not.
    """
    usable = delta.where(F.col(KEY).isNotNull() & F.col("op").isNotNull())
    asked = usable.groupBy("change_id").agg(*[F.first(c).alias(c) for c in (KEY, "op", TIME)]).withColumn("_key", fc.cast_key(KEY))
    points = version_points(raw, delta)
    times = points.select(F.col(KEY).alias("_key"), F.col("valid_from").alias(TIME), F.lit(1).alias("_version")).unionByName(
        asked.select("_key", TIME, F.lit(0).alias("_version"))
    )
    times = times.groupBy("_key", TIME).agg(F.max("_version").alias("_version"))
    numbered = ordered_scan(times, ["_key"], [F.col(TIME).asc()], sum_cols=["_version"]).withColumnRenamed("sum_before__version", "_before")
    numbered = numbered.checkpoint()
    nth = numbered.where("_version = 1").select("_key", F.col(TIME).alias("valid_from"), (F.col("_before") + 1).alias("_before"))
    values = combine_columns(points).where(~F.col(changes.DELETE_FLAG)).withColumnRenamed(KEY, "_key")
    values = nth.join(values, ["_key", "valid_from"]).select("_key", "_before", F.col("valid_from").alias("before_since"), *CONTACT_COLUMNS, "full_name")
    found = asked.join(numbered.select("_key", TIME, "_before"), ["_key", TIME], "left").join(values, ["_key", "_before"], "left")
    return found.select("change_id", KEY, "op", F.col(TIME).alias("changed_at"), "before_since", *CONTACT_COLUMNS, "full_name")


RECOVERED_COLUMNS = ["email", "first_name", "last_name", "phone"]


def recover_missing(raw: DataFrame) -> DataFrame:
    """Silver with missing ('Unknown' or empty) names, e-mails and phones taken
    from the customer's newest version that has them; ``recovered`` names them.

    One aggregate per customer, combined before the shuffle, finds the winner
    and each column's newest value."""
    rank = F.struct((-changes.micros(F.col(TIME))).alias("_age"), *TIE_BREAK_COLUMNS)
    versions = clean_versions(raw).withColumn("_rank", rank)

    def missing(value: Column) -> Column:
        return value.isin(UNKNOWN, "")

    newest = [F.min_by(c, F.when(~missing(F.col(c)), F.col("_rank"))).alias(f"_newest_{c}") for c in RECOVERED_COLUMNS]
    found = versions.groupBy(KEY).agg(F.min(F.struct("_rank", TIME)).alias("_winner"), *newest)
    rows = found.select(KEY, f"_winner.{TIME}", "_winner._rank.*", *[f"_newest_{c}" for c in RECOVERED_COLUMNS])
    replaced = {c: missing(F.col(c)) & F.col(f"_newest_{c}").isNotNull() for c in RECOVERED_COLUMNS}
    rows = rows.withColumn("recovered", F.array_compact(F.array(*[F.when(hit, F.lit(c)) for c, hit in replaced.items()])))
    rows = rows.withColumns({c: F.when(hit, F.col(f"_newest_{c}")).otherwise(F.col(c)) for c, hit in replaced.items()})
    return combine_columns(rows).select(*SILVER_COLUMNS, "recovered")


CHANGE_COLUMNS = ["email", "phone", "address", "city", "country", "full_name"]


def field_changes(versions: DataFrame, columns: list[str] = CHANGE_COLUMNS) -> DataFrame:
    """One row per column whose value differs between a customer's consecutive times."""
    scanned = ordered_scan(versions.select(KEY, "valid_from", *columns), [KEY], [F.col("valid_from").asc()], lag_cols=list(columns))
    with_prev = scanned.where(~F.col("is_first"))
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"prev_{c}").alias("old_value"), F.col(c).alias("new_value"))
            for c in columns
        ]
    )
    changed = F.filter(entries, lambda e: ~e["old_value"].eqNullSafe(e["new_value"]))
    return with_prev.select(KEY, F.col("valid_from").alias("changed_at"), F.explode(changed).alias("e")).select(
        KEY, "changed_at", "e.column_name", "e.old_value", "e.new_value"
    )


def silver_as_of(raw: DataFrame, as_of: str) -> DataFrame:
    """Silver as it stood at ``as_of``: the silver rule over rows created at
    or before that instant (the filter reaches the scan)."""
    visible = raw.where(F.col(TIME) <= F.to_timestamp_ntz(F.lit(as_of)))
    return to_silver_columns(keep_latest(clean_versions(visible)))

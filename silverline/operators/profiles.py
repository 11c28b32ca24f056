"""Profiles and reports over raw and silver customer tables.

All of them are aggregations that Spark plans with partial (map-side)
aggregation, so a key that holds a large share of the rows collapses to one
row per task before any shuffle. Reports that need per-key times first reduce
to one row per (key, created_at) before looking across a key's versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.functions import cleaning as fc
from silverline.operators.cleaning import clean_all_versions, drop_missing, REQUIRED_COLUMNS
from silverline.operators.components import aggregate_per_key
from silverline.schemas import RAW_CUSTOMER_SCHEMA, TEXT_COLUMNS


def _unpivot(one_row: DataFrame, names: list[str], fields: list[str], key: str = "column_name") -> DataFrame:
    """Turn a one-row aggregate with ``<field>__<name>`` columns into one row per name."""
    exprs = []
    for n in names:
        exprs.append(F.struct(F.lit(n).alias(key), *[F.col(f"{f}__{n}").alias(f) for f in fields]))
    return one_row.select(F.explode(F.array(*exprs)).alias("r")).select("r.*")


def null_profile(raw: DataFrame) -> DataFrame:
    """NULL and blank counts for every column of the table (one pass)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in raw.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"null_rows__{f.name}"))
        blank = F.count_if(fc.is_blank(c)) if isinstance(f.dataType, T.StringType) else F.lit(0).cast("long")
        aggs.append(blank.alias(f"blank_rows__{f.name}"))
    names = raw.columns
    one = raw.agg(*aggs)
    one = one.select("*", *[F.col("rows").alias(f"rows__{n}") for n in names])
    out = _unpivot(one, names, ["rows", "null_rows", "blank_rows"])
    return out.withColumn(
        "null_fraction", F.when(F.col("rows") > 0, F.col("null_rows") / F.col("rows")).cast("double")
    )


def column_length_profile(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Code-point and byte lengths of text columns, for sizing typed targets."""
    columns = columns or [f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = []
    for n in columns:
        c = F.col(n)
        ln = F.length(c)
        aggs += [
            F.count(c).alias(f"non_null__{n}"),
            F.min(ln).alias(f"min_chars__{n}"),
            F.max(ln).alias(f"max_chars__{n}"),
            F.avg(ln).alias(f"mean_chars__{n}"),
            F.count_if(ln > 255).alias(f"over_255__{n}"),
            F.max(F.octet_length(c)).alias(f"max_bytes__{n}"),
        ]
    return _unpivot(raw.agg(*aggs), columns, ["non_null", "min_chars", "max_chars", "mean_chars", "over_255", "max_bytes"])


def phone_shape_profile(raw: DataFrame) -> DataFrame:
    shaped = raw.where(F.col("phone").isNotNull()).select(fc.phone_shape("phone").alias("shape"))
    return shaped.groupBy("shape").agg(F.count(F.lit(1)).alias("rows")).select(
        "shape",
        (F.length("shape") - F.length(F.replace(F.col("shape"), F.lit("9"), F.lit("")))).cast("int").alias("ascii_digits"),
        "rows",
    )


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Rows stored two or more times, identical in every column (NULL equals NULL)."""
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def hot_keys(raw: DataFrame, min_share: float = 0.01, key: str = "customer_id") -> DataFrame:
    """Keys (NULL as one group) holding at least ``min_share`` of all rows."""
    total = raw.agg(F.count(F.lit(1))).scalar()
    per_key = raw.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return per_key.where(F.col("rows") >= F.lit(min_share) * total).select(
        key, "rows", (F.col("rows") / total).cast("double").alias("share")
    )


def versions_per_key(raw: DataFrame, key: str = "customer_id") -> DataFrame:
    return raw.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("v"))


def version_count_distribution(raw: DataFrame) -> DataFrame:
    per_key = versions_per_key(raw)
    return per_key.groupBy(F.col("v").alias("versions")).agg(F.count(F.lit(1)).alias("customers")).select(
        "versions", "customers", (F.col("versions") * F.col("customers")).alias("rows")
    )


def key_range_check(df: DataFrame, table_name: str, key: str = "customer_id") -> DataFrame:
    k = F.col(key)
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(k.isNull()).alias("null_keys"),
        F.count_if(k <= 0).alias("nonpositive_keys"),
        F.count_if(k > fc.INT32_MAX).alias("over_int32_keys"),
        F.min(k).alias("min_key"),
        F.max(k).alias("max_key"),
    )


def timestamp_range_check(df: DataFrame, column_label: str, column: str, as_of: str, span_days: int = 3650) -> DataFrame:
    c = F.col(column)
    as_of_ts = F.to_timestamp_ntz(F.lit(as_of))
    span_start = F.timestamp_add("DAY", F.lit(-span_days), as_of_ts)
    return df.agg(
        F.lit(column_label).alias("column_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c.isNull()).alias("null_values"),
        F.count_if(c > as_of_ts).alias("future_values"),
        F.count_if(c < span_start).alias("before_span"),
        F.min(c).alias("oldest"),
        F.max(c).alias("newest"),
    )


def _cleaned_tuple() -> Column:
    return F.struct(*[F.col(c) for c in TEXT_COLUMNS])


def newest_time_ties(raw: DataFrame) -> DataFrame:
    """Per key with a valid row: its newest valid time and how many distinct
    cleaned, filled versions share it.

    Reduces to (key, created_at) groups first, so a key with very many rows
    is spread over its distinct times before the per-key step.
    """
    valid = clean_all_versions(drop_missing(raw, REQUIRED_COLUMNS))
    per_time = valid.groupBy("customer_id", "created_at").agg(
        F.count_distinct(_cleaned_tuple()).alias("n")
    )
    return per_time.groupBy("customer_id").agg(
        F.max("created_at").alias("newest_created_at"),
        F.max_by("n", "created_at").alias("tied_versions"),
    )


def tied_latest_keys(raw: DataFrame) -> DataFrame:
    return newest_time_ties(raw).where(F.col("tied_versions") >= 2).select(
        "customer_id", "tied_versions", "newest_created_at"
    )


def duplicate_key_report(raw: DataFrame) -> DataFrame:
    everything = F.struct(*[F.col(c) for c in raw.columns])
    valid = F.col("created_at").isNotNull() & F.col("phone").isNotNull()
    per_key = (
        raw.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(everything).alias("distinct_rows"),
            F.count_if(valid).alias("valid_rows"),
        )
        .where(F.col("rows") >= 2)
    )
    ties = newest_time_ties(raw)
    return per_key.join(ties, "customer_id", "left").select(
        "customer_id",
        "rows",
        "distinct_rows",
        "valid_rows",
        "newest_created_at",
        F.coalesce(F.col("tied_versions") >= 2, F.lit(False)).alias("tied_at_newest"),
    )


def older_version_winners(raw: DataFrame) -> DataFrame:
    """Silver rows older than their key's newest stored version.

    The silver time of a key is its newest valid time, so this needs no join
    with silver: rows are reduced to (key, created_at), aggregated per key,
    and the newer invalid rows are counted through a join on the key (which
    adaptive execution can split for a key with very many times).
    """
    timed = raw.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    per_time = timed.groupBy("customer_id", "created_at").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("phone").isNotNull()).alias("any_valid")
    )
    newest = aggregate_per_key(
        per_time,
        "customer_id",
        F.max(F.when(F.col("any_valid"), F.col("created_at"))).alias("silver_created_at"),
        F.max("created_at").alias("newest_raw_created_at"),
    )
    older = newest.where(F.col("newest_raw_created_at") > F.col("silver_created_at"))
    newer_rows = (
        per_time.join(older.select("customer_id", "silver_created_at"), "customer_id")
        .where(F.col("created_at") > F.col("silver_created_at"))
        .groupBy("customer_id")
        .agg(F.sum("n").alias("invalid_newer_rows"))
    )
    return older.join(newer_rows, "customer_id").select(
        fc.cast_key("customer_id").alias("customer_id"),
        "silver_created_at",
        "newest_raw_created_at",
        F.col("invalid_newer_rows").cast("long").alias("invalid_newer_rows"),
    )


def first_seen_cohorts(raw: DataFrame) -> DataFrame:
    valid = drop_missing(raw.select("customer_id", "created_at", "phone"), REQUIRED_COLUMNS)
    first_seen = valid.groupBy("customer_id").agg(F.min("created_at").alias("first_seen"))
    return first_seen.groupBy(F.trunc(F.to_date("first_seen"), "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers")
    )


# ---- over the silver table -------------------------------------------------

def invalid_contacts(silver: DataFrame) -> DataFrame:
    checked = silver.select(
        "customer_id",
        "email",
        "phone",
        fc.email_shape_ok("email").alias("email_ok"),
        fc.phone_shape_ok("phone").alias("phone_ok"),
    )
    return checked.where(~F.col("email_ok") | ~F.col("phone_ok"))


# Characters the U+0020-only trim leaves behind: TAB, LF, CR, no-break space,
# zero-width space and byte-order mark.
RESIDUAL_WHITESPACE = "\t\n\r\u00a0\u200b\ufeff"


def residual_whitespace_report(silver: DataFrame, columns: list[str] | None = None) -> DataFrame:
    columns = columns or ["email", "phone", "address", "city", "country", "full_name"]
    pattern = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in RESIDUAL_WHITESPACE) + r"]|^ | \z"
    aggs = [F.count_if(F.col(c).rlike(pattern)).alias(f"rows_affected__{c}") for c in columns]
    return _unpivot(silver.agg(*aggs), columns, ["rows_affected"])


def city_country_pairs(silver: DataFrame) -> DataFrame:
    pairs = silver.groupBy("city", "country").agg(F.count(F.lit(1)).alias("customers"))
    w = Window.partitionBy("city")
    return pairs.withColumn("city_countries", F.count(F.lit(1)).over(w))


def email_domain_counts(silver: DataFrame) -> DataFrame:
    e = F.col("email")
    domain = F.when(F.instr(e, "@") > 0, F.substring_index(e, "@", -1))
    return silver.where(e != F.lit(fc.UNKNOWN)).groupBy(domain.alias("domain")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def schema_rows(schema: T.StructType) -> list[tuple[str, str, bool]]:
    return [(f.name, f.dataType.simpleString(), f.nullable) for f in schema.fields]


INSPECTED_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
    ]
)


def inspect_schema(df: DataFrame) -> DataFrame:
    """The name, type and nullability of each column, one row per column.

    Built from the plan's schema, so no rows of ``df`` are read."""
    return df.sparkSession.createDataFrame(schema_rows(df.schema), INSPECTED_SCHEMA)


def check_schema(actual: T.StructType, declared: T.StructType = RAW_CUSTOMER_SCHEMA) -> list[tuple]:
    """Compare an actual schema with the declared one, names case-insensitive."""
    expected = {f.name.lower(): f for f in declared.fields}
    found = {f.name.lower(): f for f in actual.fields}
    out = []
    for lname in list(expected) + [n for n in found if n not in expected]:
        e, a = expected.get(lname), found.get(lname)
        name = e.name if e is not None else a.name
        et = e.dataType.simpleString() if e is not None else None
        at = a.dataType.simpleString() if a is not None else None
        if a is None:
            status = "missing"
        elif e is None:
            status = "extra"
        elif et != at:
            status = "type_mismatch"
        else:
            status = "ok"
        out.append((name, et, at, a.nullable if a is not None else None, status))
    return out


SCHEMA_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
        T.StructField("status", T.StringType()),
    ]
)


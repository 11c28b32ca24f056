"""DataFrame operators of the cleaning job: select, standardise, drop, fill,
combine and drop columns.

Each is a small ``DataFrame -> DataFrame`` function so that chains of them
collapse into one projection and Catalyst can push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.functions import cleaning as fc
from silverline.schemas import RAW_VERSION_COLUMNS, SILVER_COLUMNS

REQUIRED_COLUMNS = ["customer_id", "created_at", "phone"]
FILLED_COLUMNS = ["first_name", "last_name", "email", "address", "city", "country"]


def select_columns(df: DataFrame, columns: Iterable[str] = RAW_VERSION_COLUMNS) -> DataFrame:
    """Keep only the named columns; unread columns never leave the scan."""
    return df.select(*columns)


def customer_rules() -> dict[str, Column]:
    """One standardising expression per customer column."""
    rules = {c: fc.trim_text(c) for c in ("first_name", "last_name", "address", "city", "country")}
    rules["email"] = fc.normalize_email("email")
    rules["phone"] = fc.normalize_phone("phone")
    rules["customer_id"] = fc.cast_key("customer_id")
    rules["created_at"] = fc.coerce_timestamp("created_at")
    return rules


def standardize(df: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Apply one expression per column in a single projection, keeping names."""
    rules = customer_rules() if rules is None else dict(rules)
    return df.withColumns({k: v for k, v in rules.items() if k in df.columns})


def drop_missing(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop a row when any required column is NULL.

    Written as ANDed ``isNotNull`` (not ``dropna``) so the predicate is pushed
    into the Parquet or JDBC scan.
    """
    cond = None
    for c in required:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def fill_defaults(df: DataFrame, columns: Iterable[str] = FILLED_COLUMNS, value: str = fc.UNKNOWN) -> DataFrame:
    """Replace NULL by a default in the given text columns; '' stays ''."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in columns})


def combine_columns(df: DataFrame, output: str = "full_name", inputs: Iterable[str] = ("first_name", "last_name"), sep: str = " ") -> DataFrame:
    return df.withColumn(output, F.concat_ws(sep, *[F.col(c) for c in inputs]))


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.drop(*columns)


def valid_versions(raw: DataFrame) -> DataFrame:
    """The raw rows that may become silver: non-NULL key, time and phone.

    Standardising never changes whether a value is NULL, so the drop runs on
    the raw columns; it reaches the scan as pushed ``IsNotNull`` filters and
    the 32-bit narrowing only ever sees valid rows.
    """
    return drop_missing(select_columns(raw))


def clean_versions(raw: DataFrame) -> DataFrame:
    """Valid raw versions, standardised and filled, names still separate."""
    return fill_defaults(standardize(valid_versions(raw)))


def clean_all_versions(raw: DataFrame, narrow_key: bool = False) -> DataFrame:
    """Every raw row standardised and filled, the 64-bit key kept unless asked.

    Used by reports that look at invalid rows too.
    """
    rules = customer_rules()
    if not narrow_key:
        rules.pop("customer_id")
    return fill_defaults(standardize(select_columns(raw), rules))


def to_silver_columns(cleaned: DataFrame) -> DataFrame:
    """Put ``full_name`` in place of the two names, and the columns in silver order."""
    return drop_columns(combine_columns(cleaned), ["first_name", "last_name"]).select(*SILVER_COLUMNS)


__all__ = [
    "REQUIRED_COLUMNS",
    "FILLED_COLUMNS",
    "select_columns",
    "customer_rules",
    "standardize",
    "drop_missing",
    "fill_defaults",
    "combine_columns",
    "drop_columns",
    "valid_versions",
    "clean_versions",
    "clean_all_versions",
    "to_silver_columns",
]

"""Newest-version selection per key.

``keep_latest`` is written as ``row_number() == 1`` so that Catalyst plans a
partial ``WindowGroupLimit`` before the shuffle: every map task forwards at
most one row per key, so a key holding a large share of the rows (a shared
walk-in account) costs one row per task in the exchange, not all its rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.schemas import TIE_BREAK_COLUMNS

RANK_COLUMN = "_version_rank"


def version_order(order_by: str = "created_at", tie_breakers: Sequence[str | Column] = TIE_BREAK_COLUMNS) -> list[Column]:
    """Newest first, then the tie-break columns ascending in code-point order."""
    ties = [F.col(c).asc() if isinstance(c, str) else c for c in tie_breakers]
    return [F.col(order_by).desc()] + ties


def rank_versions(
    df: DataFrame,
    keys: Iterable[str] = ("customer_id",),
    order_by: str = "created_at",
    tie_breakers: Sequence[str | Column] = TIE_BREAK_COLUMNS,
    output: str = RANK_COLUMN,
) -> DataFrame:
    """Number each key's rows from newest to oldest, starting at 1.

    A plain window: all rows of a key are ranked in one task. Use it for a
    top-k (``keep_latest``, where Catalyst limits rows before the shuffle);
    for full ranks over keys that may be very large use
    :func:`silverline.operators.history.rank_all_versions`.
    """
    w = Window.partitionBy(*keys).orderBy(*version_order(order_by, tie_breakers))
    return df.withColumn(output, F.row_number().over(w))


def keep_latest(
    df: DataFrame,
    keys: Iterable[str] = ("customer_id",),
    order_by: str = "created_at",
    tie_breakers: Sequence[str | Column] = TIE_BREAK_COLUMNS,
) -> DataFrame:
    """Top-1 per key: the whole newest row, ties broken by ``tie_breakers``."""
    ranked = rank_versions(df, keys, order_by, tie_breakers, RANK_COLUMN)
    return ranked.where(F.col(RANK_COLUMN) == 1).drop(RANK_COLUMN)

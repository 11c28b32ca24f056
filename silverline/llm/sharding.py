"""Shuffling a corpus into shards by arithmetic.

Rows are numbered over the whole corpus, and a Feistel network permutes the
numbers. Cycle walking keeps the permutation within any number of rows: a
result past the end is permuted again until it falls inside. A row's shard and
slot follow from its permuted number, and the inverse finds the row of any
slot, so nothing needs to be stored or shuffled to know the order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.storage import numbered
from silverline.llm.words import mix
from silverline.sources.tables import read_table

ROUNDS = 4
SHARDS = 16


class Permutation:
    """A seeded one-to-one mapping of the numbers from 0 to ``size - 1``."""

    def __init__(self, size: int, seed: int = 0):
        self.size = size
        self.half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self.mask = np.uint64((1 << int(self.half)) - 1)
        self.keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(ROUNDS))

    def _network(self, x: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Permutes all numbers of twice ``half`` bits; reversed keys undo it."""
        left, right = x >> self.half, x & self.mask
        for key in keys:
            left, right = right, left ^ (mix(right ^ key) & self.mask)
        return (right << self.half) | left

    def _walk(self, x: np.ndarray, keys: np.ndarray) -> np.ndarray:
        x = self._network(np.asarray(x, np.uint64), keys)
        while (outside := x >= self.size).any():
            x[outside] = self._network(x[outside], keys)
        return x.astype(np.int64)

    def forward(self, rows: np.ndarray) -> np.ndarray:
        """The new places of rows."""
        return self._walk(rows, self.keys)

    def backward(self, places: np.ndarray) -> np.ndarray:
        """The rows that come to stand at places."""
        return self._walk(places, self.keys[::-1])

    def row_at(self, shard: np.ndarray, slot: np.ndarray, shards: int) -> np.ndarray:
        """The row that a shard holds at a slot."""
        return self.backward(np.asarray(slot) * shards + np.asarray(shard))


def assign_shards(df: DataFrame, order: list, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """``df`` with ``position``, ``shard`` (from 0) and ``slot`` (from 0, gapless in its shard).

    Shard sizes differ by one row at most. The result is the same in every run if
    ``order`` tells rows apart; rows equal in it may change places with each
    other. Columns of ``df`` with the new names are replaced. An empty table stays empty.
    """
    rows = numbered(df, order, "shard-rows")
    permutation = Permutation(rows.count(), seed)

    def place(positions: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return (pd.Series(permutation.forward(p.to_numpy())) for p in positions)

    placed = rows.withColumn("_new", F.pandas_udf(place, "long")("position"))
    return placed.withColumns({"shard": (F.col("_new") % shards).cast("int"), "slot": F.floor(F.col("_new") / shards)}).drop("_new")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document in a seeded shuffle, with its size and checksum."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, tables_dir, "documents").select(
        F.col("doc_id"), (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(docs, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

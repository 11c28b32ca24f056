"""Very long texts cut into ranges, so that many tasks share one text.

Each range gives a part of the answer, and neighbouring parts are joined in a
tree until one is left for each text. Joining has to be associative.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.storage import stored

#: Longer texts are cut into ranges of this many characters.
RANGE_CHARS = 1 << 16
#: Neighbouring parts that one task joins.
FAN = 16


def short_texts(docs: DataFrame, size: int = RANGE_CHARS) -> DataFrame:
    """The rows of ``docs`` that need no cutting, those with a null text included."""
    return docs.where(F.coalesce(F.char_length("text"), F.lit(0)) <= size)


def text_ranges(docs: DataFrame, size: int = RANGE_CHARS) -> DataFrame:
    """The other rows of ``docs`` (doc_id, text) as ranges: ``text_id`` tells the rows of
    ``docs`` apart, also repeated ones, and ``part`` counts a text's ranges from 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                text = text.as_py()
                parts = [text[at : at + size] for at in range(0, len(text), size)]
                columns = [pa.array([text_id] * len(parts)), pa.array(range(len(parts))), pa.array([doc_id.as_py()] * len(parts), pa.int64()), pa.array(parts)]
                yield pa.RecordBatch.from_arrays(columns, ["text_id", "part", "doc_id", "text"])
                text_id += 1

    long = docs.where(F.char_length("text") > size).select(docs["doc_id"].cast("long"), "text")
    return stored(long.mapInArrow(run, "text_id long, part long, doc_id long, text string"), "text-ranges")


def join_parts(parts: DataFrame, join: Callable[[tuple, tuple], tuple], purpose: str) -> DataFrame:
    """One row for each value of the first column of ``parts``. The second, ``part``, gives
    the order, and ``join`` makes one of two neighbours' other columns."""
    schema, key = parts.schema, parts.columns[0]

    def run(near: pd.DataFrame) -> pd.DataFrame:
        near = near.sort_values("part")
        found = reduce(join, near.iloc[:, 2:].itertuples(index=False, name=None))
        return pd.DataFrame([(near[key].iloc[0], near["part"].iloc[0] // FAN, *found)], columns=near.columns)

    parts = stored(parts, purpose)
    while parts.agg(F.max("part")).first()[0]:
        parts = stored(parts.groupBy(key, F.floor(F.col("part") / FAN)).applyInPandas(lambda _, near: run(near), schema), purpose)
    return parts

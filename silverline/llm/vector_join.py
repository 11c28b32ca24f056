"""Near-copies of embedding vectors, found with spherical-cap filters.

Filters are random directions, and a vector belongs to all whose cap it lies in.
Close vectors share some caps, others hardly any. The directions form a product
code: each joins one short codeword per stretch of the vector, so a few hundred
codewords make millions of directions, and list decoding finds the ones that
exceed the threshold without trying them all.

Vectors that share a filter are put in one group. As the filters are random, a few
close vectors share none, so a check over all vectors of a label follows and joins
the groups that such pairs connect. Then the cosines within each group are computed
exactly, a large group in blocks on many tasks. Equal vectors are one node with a
number of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.storage import stored
from silverline.operators.components import aggregate_per_key, component_labels
from silverline.sources.tables import read_table

COSINE = 0.98
#: Codes, stretches of a direction, and filters that half of all vectors get from a
#: code at least. How many one gets depends on how its length is spread over the
#: stretches, so each code turns the vectors another way first.
CODES, STRETCHES, FILTERS = 12, 3, 3
#: Shorter vectors are turned into a space of this many dimensions, where every
#: stretch holds a like share of them.
DIMENSIONS = 64
#: Vectors of a group compared with one another or another block in a task.
BLOCK_VECTORS = 512
#: Products that the check over all vectors holds at a time.
CHECKED_PRODUCTS = 1 << 22
SEED = 11


class Caps:
    """One code: directions for vectors of ``size`` components, enough of them for ``vectors`` rows.

    The number of directions grows with the rows, so that unlike vectors rarely meet.
    """

    def __init__(self, size: int, vectors: int, code: int = 0):
        rng = np.random.default_rng((SEED, code))
        wide = max(size, DIMENSIONS)
        self.turn = np.linalg.qr(rng.normal(size=(wide, wide)))[0][:size]
        self.count = int(np.ceil((2500 * FILTERS**2 * max(vectors, 1000)) ** (1 / STRETCHES)))
        self.cuts = np.linspace(0, wide, STRETCHES + 1).astype(int)
        self.words = []
        for a, b in zip(self.cuts, self.cuts[1:], strict=False):
            words = rng.normal(size=(b - a, self.count))
            self.words.append(words / np.linalg.norm(words, axis=0) / np.sqrt(STRETCHES))
        sample = rng.normal(size=(100, size))
        sample /= np.linalg.norm(sample, axis=1, keepdims=True)
        low, high = 0.0, 1.0
        self.least = 1.0
        while high - low > 1e-3:  # the threshold that gives half of the random vectors FILTERS filters
            middle = (low + high) / 2
            served = sum(len(self.decode(x, middle, FILTERS)) >= FILTERS for x in sample)
            low, high = (middle, high) if 2 * served >= len(sample) else (low, middle)
        self.least = low

    def decode(self, vector: np.ndarray, least: float | None = None, enough: int | None = None) -> np.ndarray:
        """The numbers of all directions whose product with the unit vector is at
        least ``least``. Partial sums that can't reach it any more are dropped.
        With ``enough``, it may stop at that many directions, to tell only whether there are so many."""
        least = self.least if least is None else least
        vector = vector @ self.turn
        scores = [vector[a:b] @ words for a, b, words in zip(self.cuts, self.cuts[1:], self.words, strict=False)]
        best = np.cumsum([0.0, *(s.max() for s in reversed(scores))])[::-1]
        sums, codes = np.zeros(1), np.zeros(1, np.int64)
        for k, score in enumerate(scores):
            order = np.argsort(-score)
            fits = np.searchsorted(-score[order], sums + best[k + 1] - least, "right")
            if enough and k == len(scores) - 1 and fits.sum() > enough:
                return np.zeros(enough)
            row = np.repeat(np.arange(len(sums)), fits)
            column = order[np.arange(len(row)) - np.repeat(np.cumsum(fits) - fits, fits)]
            sums, codes = sums[row] + score[column], codes[row] * self.count + column
        return codes


def _usable(vector: list | None) -> np.ndarray | None:
    """The vector at length 1, or None if it is null, zero or not finite throughout."""
    values = np.array([] if vector is None else vector, float)
    largest = np.abs(values).max(initial=0)
    if not np.isfinite(largest) or not largest:
        return None
    values = values / largest
    return values / np.linalg.norm(values)


def _node(label: int, unit: np.ndarray) -> int:
    digest = hashlib.blake2b(unit.tobytes(), digest_size=8, salt=label.to_bytes(8, "little", signed=True))
    return int.from_bytes(digest.digest(), "little", signed=True)


def to_nodes(vectors: DataFrame) -> DataFrame:
    """vec_id, label, ``size``, ``node`` (a hash of label and direction; null if the row can't link) and ``unit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [None if label is None else _usable(x) for x, label in zip(batch.column("embedding").to_pylist(), batch.column("label").to_pylist(), strict=True)]
            nodes = [None if u is None else _node(key, u) for u, key in zip(units, batch.column("key").to_pylist(), strict=True)]
            columns = [
                batch.column("vec_id"),
                batch.column("key"),
                pa.array([None if u is None else len(u) for u in units], pa.int64()),
                pa.array(nodes, pa.int64()),
                pa.array([None if u is None else u.tobytes() for u in units], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "key", "size", "node", "unit"])

    rows = vectors.select(vectors["vec_id"].cast("long"), "embedding", "label", F.xxhash64("label").alias("key"))
    return rows.mapInArrow(run, "vec_id long, key long, size long, node long, unit binary")


def shared_filters(nodes: DataFrame, size: int, vectors: int) -> DataFrame:
    """Stars (src, dst) over the nodes of one label that share a filter."""
    caps = nodes.sparkSession.sparkContext.broadcast([Caps(size, vectors, code) for code in range(CODES)])

    def filters(unit: bytes) -> np.ndarray:
        return np.concatenate([one.decode(np.frombuffer(unit, float)) * CODES + code for code, one in enumerate(caps.value)])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [filters(x.as_py()) for x in batch.column("unit")]
            counts = [len(x) for x in found]
            columns = [np.repeat(batch.column(c).to_numpy(), counts) for c in ("node", "key")]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.concatenate([np.zeros(0, np.int64), *found]))], ["node", "key", "filter"])

    held = stored(nodes.where(F.col("size") == size).mapInArrow(decode, "node long, key long, filter long"), "vector-filters")
    hubs = held.groupBy("key", "filter").agg(F.min("node").alias("dst"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    hubs = stored(hubs, "vector-hubs")
    return held.join(hubs, ["key", "filter"]).where("node != dst").select(F.col("node").alias("src"), "dst").distinct()


def in_blocks(rows: DataFrame, keys: list[str], side: Column) -> DataFrame:
    """``rows`` (with ``node``) once for each pair of blocks (``low``, ``high``) of their
    group that their own block ``own`` is in. A group of n rows has n / ``side`` blocks;
    ``side`` may use n. Groups of one row are left out."""
    sizes = aggregate_per_key(rows.withColumn("_key", F.struct(*keys)), "_key", F.count(F.lit(1)).alias("n")).where("n > 1")
    sizes = sizes.select("_key.*", F.ceil(F.col("n") / side).alias("_blocks"))
    placed = rows.join(sizes, keys).withColumn("own", F.pmod(F.xxhash64("node"), "_blocks"))
    pairs = placed.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    return pairs.withColumns({"low": F.least("own", "_other"), "high": F.greatest("own", "_other")}).drop("_other", "_blocks")


def missed_links(nodes: DataFrame, cosine: float) -> DataFrame:
    """Pairs (src, dst) of different groups (``label``) that hold close vectors with the same ``key``.

    Every two vectors of a key are compared, in single precision with room for its
    rounding, so a pair just below ``cosine`` may be among them but none above is left out.
    Blocks grow with the root of a key's vectors, and so does the number of times each is sent.
    """

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [np.frombuffer(x.as_py(), float).astype(np.float32).tobytes() for x in batch.column("unit")]
            yield batch.set_column(batch.schema.get_field_index("unit"), "unit", pa.array(units, pa.binary()))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        units = np.frombuffer(b"".join(group["unit"]), np.float32).reshape(len(group), -1)
        own, label = group["own"].to_numpy(), group["label"].to_numpy()
        first, second = (np.flatnonzero(own == group[side].iat[0]) for side in ("low", "high"))
        others, least = units[second].T, cosine - (units.shape[1] + 4) * np.finfo(np.float32).eps
        step = max(1, CHECKED_PRODUCTS // max(1, len(second)))
        found = [np.zeros((0, 2), np.int64)]
        for at in range(0, len(first), step):
            rows, columns = np.nonzero(units[first[at : at + step]] @ others >= least)
            pairs = np.stack([label[first[at + rows]], label[second[columns]]], axis=1)
            found.append(np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0))
        return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["src", "dst"])

    rows = nodes.select("node", "key", "size", "label", "unit")
    rows = rows.mapInArrow(single, rows.schema)
    pairs = in_blocks(rows, ["key", "size"], F.greatest(F.lit(BLOCK_VECTORS), 16 * F.sqrt("n")))
    return pairs.groupBy("key", "size", "low", "high").applyInPandas(compare, "src long, dst long")


def _reached(close: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, one row of its component, the same for all of them."""
    reached = np.full(len(close), -1)
    for start in range(len(close)):
        front = np.array([start] if reached[start] < 0 else [], int)
        while len(front):
            reached[front] = start
            front = np.flatnonzero(close[front].any(axis=0) & (reached < 0))
    return reached


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): ``n_links``, the other
    rows of its label at a cosine of at least ``cosine``; ``component_id``, the smallest
    vec_id that links lead to; and ``kept``, whether that is the row itself.

    Null labels, and vectors that are null, empty, zero or hold a null or non-finite
    component, link with nothing. Vectors of different lengths don't link. Equal rows
    link with each other. All pairs at or above the threshold are linked, and none below.
    """
    rows = stored(to_nodes(vectors), "vector-rows")
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.first("key").alias("key"), F.first("size").alias("size"), F.first("unit").alias("unit"), F.count(F.lit(1)).alias("copies")
    )
    nodes = stored(nodes, "vector-nodes")
    links = vectors.sparkSession.createDataFrame([], "src long, dst long")
    for found in nodes.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect():
        links = links.unionByName(shared_filters(nodes, found["size"], found["n"]))
    grouped = nodes.join(component_labels(links), "node", "left").withColumn("label", F.coalesce("label", "node"))
    grouped = stored(grouped, "vector-groups")
    missed = stored(missed_links(grouped, cosine), "vector-missed")
    joined = component_labels(missed, "label").toDF("label", "_joined")
    members = grouped.join(joined, "label", "left").withColumn("label", F.coalesce("_joined", "label")).drop("_joined")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        units = np.frombuffer(b"".join(group["unit"]), float).reshape(len(group), -1)
        close = (units @ units.T >= cosine) & (group["key"].to_numpy()[:, None] == group["key"].to_numpy())
        own, node = group["own"].to_numpy(), group["node"].to_numpy()
        if group["low"].iat[0] != group["high"].iat[0]:
            close &= own[:, None] != own  # pairs within a block are another task's
        np.fill_diagonal(close, False)
        return pd.DataFrame({"src": node, "dst": node[_reached(close)], "links": close @ group["copies"].to_numpy()})[close.any(axis=1)]

    schema = "src long, dst long, links long"
    pairs = in_blocks(members, ["label"], F.lit(BLOCK_VECTORS))
    linked = stored(pairs.groupBy("label", "low", "high").applyInPandas(compare, schema), "vector-links")
    labels = component_labels(linked.where("src != dst").select("src", "dst"))
    counts = linked.groupBy("src").agg(F.sum("links").alias("links"))
    about = nodes.select("node", "copies").join(labels, "node", "left").join(counts, F.col("node") == F.col("src"), "left")
    about = stored(about.select(F.col("node").alias("_node"), F.coalesce("label", "node").alias("_group"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector-about")
    placed = rows.select("vec_id", "node").join(about, F.col("node") == F.col("_node"), "left").drop("_node", "node")
    placed = stored(placed, "vector-placed")
    first = stored(placed.where("_group is not null").groupBy("_group").agg(F.min("vec_id").alias("_first")), "vector-first")
    component = F.when(F.col("_group").isNull(), F.col("vec_id")).otherwise(F.col("_first"))
    return placed.join(first, "_group", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )


def embedding_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copies of each embedding among those with its label."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))

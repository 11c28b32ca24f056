"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)


def aggregate_per_key(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """``rows`` aggregated by ``key``, ready to be joined with a table in which few keys hold many rows.

    The extra grouping column depends on the key alone, so it changes no group.
    But it makes Spark shuffle this side anew for a join on the key, and only a
    join of two shuffled sides can have its skewed partitions split.
    """
    return rows.groupBy(key, F.hash(key).alias("_again")).agg(*aggregates).drop("_again")


def smallest_per_key(pairs: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """(key, out): the smallest value of each key (see ``aggregate_per_key``)."""
    return aggregate_per_key(pairs, key, F.min(value).alias(out))


def both_ways(edges: DataFrame) -> DataFrame:
    """An undirected edge set stored as (src, dst) in both directions, once each."""
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _large_star(adj: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's neighbourhood minimum."""
    low = smallest_per_key(adj, "src", "dst", "_m").withColumn("_m", F.least(F.col("src"), F.col("_m")))
    return both_ways(adj.join(low, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("_m").alias("dst")))


def _small_star(adj: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    smaller = adj.where(F.col("dst") < F.col("src"))
    joined = smaller.join(smallest_per_key(smaller, "src", "dst", "_m"), "src")
    neighbours = joined.where(F.col("dst") != F.col("_m")).select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    centre = joined.select(F.col("src"), F.col("_m").alias("dst")).distinct()
    return both_ways(neighbours.unionByName(centre))


def component_labels(edges: DataFrame, node: str = "node") -> DataFrame:
    """(node, label) for every node of ``edges`` (src, dst; no loops): the smallest
    node of its component.

    Large-star and small-star steps alternate until the edge set no longer
    changes (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014); each component then is a star around its smallest node,
    reached in a number of rounds logarithmic in the component size rather
    than proportional to its diameter. Every step cuts lineage with
    ``checkpoint()``. Rounds are compared by the number of edges and a sum of
    their hashes.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    adj = both_ways(edges).checkpoint()
    before, rounds = None, 0
    while True:
        now = adj.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        log.info("linking round %d: %d edges", rounds, now[0])
        if now == before or not now[0]:
            break
        before, rounds = now, rounds + 1
        adj = _small_star(_large_star(adj).checkpoint()).checkpoint()
    return smallest_per_key(adj, "src", "dst", "label").select(F.col("src").alias(node), F.least("src", "label").alias("label"))

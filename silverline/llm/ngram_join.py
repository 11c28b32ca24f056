"""Near-copies by the Jaccard similarity of their word n-grams.

All n-grams have one global order, that of their hashes, and the join cuts it
into fragments (vertical partitioning):

* Candidates. Two sets that are similar enough differ in k n-grams at most. Of
  more than k fragments, some then hold the same n-grams in both, so only documents
  with an equal fragment are compared. Documents that merely share a passage have
  none, as a fragment draws on the whole text.
* Overlaps. Candidates are compared in groups. Each fragment's partial overlaps
  are counted by themselves and summed per pair.

Texts with equal sets are one node, equal fragments link documents in stars, and
only links that join groups are returned, so the number of rows grows with the
documents, not with the pairs. A large group is compared in blocks on many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm import words as w
from silverline.llm.storage import stored
from silverline.operators.components import component_labels
from silverline.sources.tables import read_table

NGRAM, PERCENT = 4, 85
#: Documents of a group compared with one another or another block in a task.
BLOCK_DOCUMENTS = 512
#: N-grams whose partial overlaps are counted at once.
FRAGMENT_NGRAMS = 4096


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams as ascending hashes, and how many stand before
    each text. A text with fewer words has all of them as its only one."""
    words, bounds = w.word_hashes(texts, w.FOLDED_VALUES)
    grams, _, after = w.ngram_hashes(words, bounds, n)
    hashes, rows = [grams], [w.rows_of(after)]
    for k in range(1, n):
        short = np.flatnonzero(np.diff(bounds) == k)
        whole = np.zeros(len(short), np.uint64)
        for i in range(k):
            whole = w.mix(whole * np.uint64(w.MULTIPLIER) + words[bounds[short] + i])
        hashes.append(whole)
        rows.append(short)
    found, row = np.concatenate(hashes), np.concatenate(rows)
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


@lru_cache(maxsize=8)
def size_classes(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each class of set sizes: the largest size, the number of fragments, the
    n-grams that a fragment needs to count, and how often the order is cut anew.

    A class reaches up to the largest set that can be similar to its smallest. So
    similar sets are in one class or neighbouring ones, and meet if every set also
    counts to the next class. There they differ in
    2 * (100 - percent) / (100 + percent) of the largest size at most.

    Smaller fragments may come from a common passage alone, so they don't count.
    Differences are spread by a hash and leave a third of the fragments untouched;
    few fragments are drawn again from other hashes, so that the chance of none
    that counts stays near one in a million for the least similar pairs.
    """
    tops, low = [], 1
    while low <= largest or len(tops) < 2:
        tops.append(low * 100 // percent)
        low = tops[-1] + 1
    tops.append(low * 100 // percent)
    differ = np.array(tops) * 2 * (100 - percent) // (100 + percent)
    fragments = np.where(differ > 0, differ + 1, 0)
    needed = np.select([fragments >= 70, fragments >= 40], [4, 3], 2)
    return np.array(tops), fragments, needed, -(-40 // np.maximum(fragments, 1))


def fragment_keys(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for every fragment of every set, and the set it belongs to.

    Equal keys mean equal fragments of sets in one size class. Sets of a class
    without differences are similar only if equal, and have no keys.
    """
    sizes = np.diff(bounds)
    tops, fragments, needed, cuts = size_classes(percent, 1 << int(sizes.max(initial=1)).bit_length())
    rows, spread = w.rows_of(bounds), w.mix(hashes)
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for step in (0, 1):
        kind = np.searchsorted(tops, sizes) + step
        for cut in range(int(cuts[fragments > 0].max(initial=0))):
            count = np.where((sizes > 0) & (cuts[kind] > cut), fragments[kind], 0)
            used = np.flatnonzero(count[rows])
            if not len(used):
                continue
            first = np.concatenate(([0], np.cumsum(count)))
            place = w.mix(hashes[used] + np.uint64(cut)) if cut else hashes[used]
            number = ((place >> np.uint64(32)) * count[rows[used]].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            at = first[rows[used]] + number
            order = np.argsort(at, kind="stable") if cut else np.arange(len(at))
            starts = np.flatnonzero(np.diff(at[order], prepend=-1))
            held = np.diff(np.append(starts, len(at)))
            one = order[starts]
            total = np.add.reduceat(spread[used][order], starts)
            owner = rows[used[one]]
            tag = (kind[owner].astype(np.uint64) << np.uint64(40)) + (number[one].astype(np.uint64) << np.uint64(8)) + np.uint64(cut)
            counts = held >= needed[kind[owner]]
            keys.append(w.mix(total + w.mix(tag + np.uint64(1)))[counts])
            owners.append(owner[counts])
    return np.concatenate(keys), np.concatenate(owners)


def _stars(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each distinct key first stands, in key order, and the pairs of a node
    with the smallest node of the same key."""
    order = np.lexsort((nodes, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    hubs = nodes[order[new]][np.cumsum(new) - 1]
    members = nodes[order]
    pairs = np.unique(np.stack([members, hubs])[:, members != hubs], axis=1)
    return order[new], pairs[0], pairs[1]


def describe_sets(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, text_hash, the size of the n-gram set and ``node``, a hash of the set (null if empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            hashes, bounds = ngram_sets(batch.column("text"), n)
            nodes, sizes = _nodes(hashes, bounds), np.diff(bounds)
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes), pa.array(nodes, mask=sizes == 0)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "size", "node"])

    return _keyed(docs).mapInArrow(run, "doc_id long, text_hash long, size long, node long")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(docs["doc_id"].cast("long"), "text", F.xxhash64("text").alias("text_hash"))


def _nodes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(w.mix(hashes), dtype=np.uint64)))
    return w.mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def candidate_links(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Stars (src, dst) over the nodes that have an equal fragment.

    Each slice of texts sends a key range its distinct keys once, packed, and links
    the slice's own documents itself, so a common key is no hot spot.
    """
    wanted = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, (wanted - 1).bit_length())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in w.slices(batches):
            hashes, bounds = ngram_sets(batch.column("text"), n)
            keys, owners = fragment_keys(hashes, bounds, percent)
            nodes = _nodes(hashes, bounds)[owners]
            first, src, dst = _stars(keys, nodes)
            keys, nodes = keys[first], nodes[first]
            cuts = np.searchsorted(keys >> np.uint64(63 - bits), np.arange(0, (2 << bits) + 1, 2, dtype=np.uint64))
            parts = [(k, keys[a:b].tobytes(), nodes[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
            if len(src):
                parts.append((int(keys[0] >> np.uint64(64 - bits)), src.tobytes(), dst.tobytes()))
            kinds = [False] * (len(parts) - bool(len(src))) + [True] * bool(len(src))
            columns = [*zip(*parts, strict=True)] or [(), (), ()]
            types = (pa.int64(), pa.binary(), pa.binary())
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(kinds, pa.bool_())], ["range", "keys", "nodes", "linked"])

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        linked = rows["linked"].to_numpy(bool)
        keys, nodes = np.frombuffer(b"".join(rows["keys"][~linked]), "<u8"), np.frombuffer(b"".join(rows["nodes"][~linked]), "<i8")
        _, src, dst = _stars(keys, nodes)
        own = [np.frombuffer(b"".join(rows[c][linked]), "<i8") for c in ("keys", "nodes")]
        return pd.DataFrame({"src": np.concatenate([src, own[0]]), "dst": np.concatenate([dst, own[1]])})

    sent = docs.select("text").mapInArrow(send, "range long, keys binary, nodes binary, linked boolean")
    return sent.groupBy("range").applyInPandas(link, "src long, dst long").distinct()


def compare_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest number of a set that links lead to."""
    owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    hashes = np.concatenate(sets)
    order = np.argsort(hashes, kind="stable")
    number = np.cumsum(np.diff(hashes[order], prepend=hashes[order[:1]]) != 0)
    shared = np.bincount(number)[number] > 1
    owners = owners[order][shared]
    number = np.unique(number[shared], return_inverse=True)[1]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(number.max(initial=-1)) + 1, FRAGMENT_NGRAMS):
        a, b = np.searchsorted(number, (low, low + FRAGMENT_NGRAMS))
        fragment = np.zeros((len(sets), int(number[b - 1]) - low + 1), np.float32)
        fragment[owners[a:b], number[a:b] - low] = 1
        overlap += fragment @ fragment.T
    sizes = np.array([len(x) for x in sets], float)
    linked = (100 + percent) * overlap.astype(float) >= percent * (sizes[:, None] + sizes)
    np.fill_diagonal(linked, True)
    labels = np.arange(len(sets))
    while True:
        lower = np.where(linked, labels, len(sets)).min(axis=1)
        if (lower == labels).all():
            return labels
        labels = lower


def verified_links(docs: DataFrame, described: DataFrame, groups: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (src, dst) that join the similar nodes of each candidate group.

    ``groups`` has node and label. One text stands for all with the same set.
    """
    chosen = described.where("node is not null").groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("one"))
    blocks = groups.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).alias("blocks"))
    members = stored(groups.join(blocks, "label").join(chosen, "node").select("node", "label", "blocks", "one.*"), "join-groups")
    same = members.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    texts = _keyed(docs).join(same.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            hashes, bounds = ngram_sets(batch.column("text"), n)
            sets = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("node", "label", "blocks")), sets], ["node", "label", "blocks", "grams"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        nodes = rows["node"].to_numpy()
        hubs = nodes[compare_sets([np.frombuffer(x, "<u8") for x in rows["grams"]], percent)]
        return pd.DataFrame({"src": nodes, "dst": hubs})[nodes != hubs]

    sets = texts.select("text", "node", "label", "blocks").mapInArrow(to_sets, "node long, label long, blocks long, grams binary")
    own = F.pmod(F.xxhash64("node"), "blocks")
    pairs = sets.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = pairs.select("node", "label", "grams", F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high"))
    return pairs.groupBy("label", "low", "high").applyInPandas(compare, "src long, dst long")


def group_documents(docs: DataFrame, n: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``n_shingles`` (the size of its set of
    n-grams, with A-Z as a-z), ``text_hash``, and ``component_id``, the smallest doc_id
    that links lead to.

    Two texts are linked when their intersection is ``percent`` % of their union or
    more. A null or empty text has no n-grams and is linked with nothing; repeated
    rows and equal texts are linked.
    """
    described = stored(describe_sets(docs, n), "join-sets")
    groups = stored(component_labels(candidate_links(docs, n, percent)), "join-candidates")
    labels = component_labels(stored(verified_links(docs, described, groups, n, percent), "join-links"))
    labels = stored(labels, "join-labels").withColumnRenamed("node", "_node")
    grouped = described.join(labels, described["node"] == labels["_node"], "left").withColumn("_group", F.coalesce("label", "node"))
    grouped = stored(grouped.select("doc_id", "text_hash", "size", "_group"), "join-grouped")
    smallest = stored(grouped.where("_group is not null").groupBy("_group").agg(F.min("doc_id").alias("_first")), "join-smallest")
    return grouped.join(smallest, "_group", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("_group").isNull(), F.col("doc_id")).otherwise(F.col("_first")).alias("component_id"),
        "text_hash",
    )


def keep_one_of_each(docs: DataFrame, n: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """``docs`` without near-copies: of each group, the document with the smallest
    doc_id stays, with all its columns. Of several rows with that doc_id one stays."""
    found = group_documents(docs, n, percent).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    one = found.groupBy("component_id", F.when(F.col("n_shingles") == 0, F.col("text_hash")).alias("_empty"))
    kept = stored(one.agg(F.min("text_hash").alias("_hash"), F.count(F.lit(1)).alias("_rows")), "join-kept")
    # Whole rows travel as one column, so that no column of docs clashes with those of the join.
    hashed = docs.select(F.struct("*").alias("_row"), docs["doc_id"].cast("long").alias("_id"), F.xxhash64("text").alias("_text_hash"))
    rows = hashed.join(kept, F.col("_id").eqNullSafe(F.col("component_id")) & (F.col("_text_hash") == F.col("_hash")))
    several = rows.where("_rows > 1").dropDuplicates(["_id", "_text_hash"])
    return rows.where("_rows = 1").select("_row.*").unionByName(several.select("_row.*"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return group_documents(read_table(spark, tables_dir, "documents")).drop("text_hash")

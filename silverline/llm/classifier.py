"""A text quality classifier: logistic regression over hashed word n-grams.

Features are the words, their shapes (``Word,`` has the shape ``Aa,``) and the
pairs and triples of shapes, hashed into a fixed number of weights. Training
follows the regularised leader (FTRL-proximal) over a bounded sample of
labelled documents; scoring is one sparse dot product per document, without a
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm import words as w
from silverline.sources.tables import read_table

BITS = 18
#: Labelled documents used for training, at most. They are chosen by a hash of
#: their id, so the sample is random and the same in every run.
MAX_TRAINING_DOCUMENTS = 6000
EPOCHS = 3
#: FTRL-proximal: learning rate, its offset, and L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
#: A document is taken as good from this score on.
THRESHOLD = 0.3

#: Bytes that count alike in a word's shape: upper case, lower case and non-ASCII letters, digits.
CLASSES = np.array([65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256)], np.uint8)


def _shape_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's shape: its byte classes, runs of one class as one."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    classes = CLASSES[data]
    keep = w.WORD_BYTES[data]
    keep[1:] &= classes[1:] != classes[:-1]
    keep[starts] = True
    short = np.concatenate(([0], np.cumsum(keep)))
    return w.hash_runs(classes[keep], short[starts], short[ends])


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts in a row, and the features before each text (n + 1 values)."""
    data, offsets = w.text_bytes(texts)
    starts, ends, bounds = w.find_runs(data, offsets)
    hashes = w.hash_runs(data, starts, ends)
    shapes = _shape_hashes(data, starts, ends)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    shapes[again] = 1  # a word that repeats the one before it has a shape of its own
    parts = [(hashes, bounds)]
    for n in (1, 2, 3):
        grams, _, after = w.ngram_hashes(shapes, bounds, n)
        parts.append((grams + np.uint64(n), after))
    total = sum(after for _, after in parts)
    out = np.empty(total[-1], np.int32)
    at = total[:-1].copy()
    for values, after in parts:
        counts = np.diff(after)
        out[np.arange(len(values)) + np.repeat(at - after[:-1], counts)] = w.mix(values) >> np.uint64(64 - BITS)
        at += counts
    return out, total


def train(rows: pd.DataFrame, epochs: int = EPOCHS) -> np.ndarray:
    """Weights (the last one is the bias) from rows of ``features``, ``counts`` and ``label``.

    Each step moves the accumulated gradients of a document's features and takes
    the weights that minimise their regularised sum so far.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    examples = []
    for index, counts, label in zip(rows["features"], rows["counts"], rows["label"], strict=True):
        value = np.asarray(counts, float) / max(1, np.sum(counts))
        examples.append((np.append(np.asarray(index, np.int64), 1 << BITS), np.append(np.sqrt(value), 1.0), label))
    order = np.random.default_rng(7)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            index, value, label = examples[k]
            old = n[index]
            current = weights(z[index], old)
            error = 1 / (1 + np.exp(-np.clip(current @ value, -35, 35))) - label
            gradient = error * value
            n[index] = old + gradient**2
            z[index] += gradient - (np.sqrt(n[index]) - np.sqrt(old)) / ALPHA * current
    return weights(z, n)


def _distinct(index: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct features in order, their counts, and how many stand before each text."""
    keys = (w.rows_of(total) << BITS) + index
    keys, counts = np.unique(keys, return_counts=True)
    return keys & ((1 << BITS) - 1), counts, np.searchsorted(keys >> BITS, np.arange(len(total)))


def score_texts(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text; a text without words gets the bias alone."""
    index, counts, bounds = _distinct(*features(texts))
    lengths = np.maximum(w.sum_rows(counts, bounds), 1)
    values = np.sqrt(counts / np.repeat(lengths, np.diff(bounds)))
    margin = w.sum_rows(weights[index] * values, bounds) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def held_out(doc_id: F.Column, remainder: int) -> F.Column:
    """Whether an id belongs to the fifth of all ids with this remainder."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == remainder, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights learned from ``docs`` (doc_id, text) and ``labels`` (doc_id, label).

    Takes at most ``max_documents`` labels, so the ids sent to the executors and
    the one training task have a fixed size. Null ids and labels are left out; a
    repeated id trains once a row. Without any label every score is 0.5.
    """
    usable = labels.select(F.col("doc_id").alias("_id"), F.col("label").cast("double").alias("label")).dropna().distinct()
    sample = usable.orderBy(F.xxhash64("_id"), "_id", "label").limit(max_documents)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            index, counts, bounds = _distinct(*features(batch.column("text")))
            offsets = pa.array(bounds, pa.int32())
            columns = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (index, counts)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("label")], ["features", "counts", "label"])

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"weights": [train(rows).astype("<f4").tobytes()]})

    found = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("text", "label")
    examples = found.mapInArrow(extract, "features array<int>, counts array<int>, label double").limit(2 * max_documents)
    model = examples.withColumn("model", F.lit(0)).groupBy("model").applyInPandas(learn, "weights binary").collect()
    return np.frombuffer(model[0]["weights"], "<f4").astype(float) if model else np.zeros((1 << BITS) + 1)


def score_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs``; only the text is read."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score_texts(batch.column("text"), shared.value))], ["doc_id", "score"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_good_documents(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, all columns kept."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            yield batch.filter(pc.greater_equal(pa.array(score_texts(batch.column("text"), shared.value)), threshold))

    return docs.mapInArrow(run, docs.schema)


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality labels open to training; a fifth of the ids is held out."""
    labels = read_table(spark, tables_dir, "labels")
    return labels.where(~held_out(F.col("doc_id"), 0)).select("doc_id", F.col("quality").alias("label"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good text, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    scores = score_documents(docs, fit(docs, quality_labels(spark, tables_dir)))
    return scores.select(
        "doc_id", held_out(F.col("doc_id"), 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )

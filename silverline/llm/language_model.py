"""Scoring texts with an n-gram language model learned from the whole corpus.

The model is a weighted backoff automaton. Its states are the n-grams seen in
training; an arc reads a word and has the smoothed probability of the longer
n-gram, and a failure arc drops the oldest word at the price of the backoff
weight. A text is read once from left to right, carrying the state.

No machine needs the whole model. Documents are grouped into blocks, and a block
only needs the counts of its own n-grams. These travel as packed, sorted arrays
of hashes: every block sends each hash range its distinct n-grams once, the range
adds up all blocks' counts, and sends the sums back in the same order. A frequent
word is one entry per block, so it makes no task larger than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm import words as w
from silverline.llm.classifier import held_out
from silverline.llm.storage import stored
from silverline.sources.tables import read_table

ORDER = 3
#: A block ends with the slice of text that brings it to this many words.
BLOCK_WORDS = 500_000
#: N-grams that one task adds up, about.
RANGE_NGRAMS = 2_000_000
#: Words are told apart by 63 bits of their hash. Longer n-grams take as many as
#: number the corpus's n-grams and these on top, so that at any size of the corpus
#: about one in 65,000 shares its count with another.
SPARE_BITS = 16
#: Weight of the shorter n-gram's probability, in words seen after the context.
PRIOR = 300.0
#: Taken off each word's count to leave room for unseen words.
DISCOUNT = 0.5
#: Count of an unseen word, less than a word seen once keeps. The room is then
#: enough for twice as many unseen words as are known.
UNSEEN = 0.25
#: Texts are read side by side in stretches of this many words; a stretch starts
#: in the state that the words before it lead to.
STRETCH = 512

END = np.uint64(0x5E9D5E9D5E9D5E9D)


def squeeze(values: np.ndarray) -> bytes:
    """An integer array as compressed bytes, like bytes of all numbers side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes).tobytes())


def unsqueeze(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def to_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, learn) as blocks of word numbers, one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made = TaskContext.get().partitionId(), 0
        held: list[tuple] = []

        def block() -> pa.RecordBatch:
            nonlocal made
            ids, learn, counts, hashes = (np.concatenate(x) if k else sum(x, []) for k, x in enumerate(zip(*held, strict=True)))
            vocabulary, tokens = np.unique(hashes, return_inverse=True)
            held.clear()
            made += 1
            columns = {
                "block": [(part << 32) + made],
                "doc_ids": [ids],
                "learn": [learn],
                "counts": [counts],
                "train_tokens": [int((counts + 1)[learn].sum())],
                "words": [len(tokens)],
                "vocabulary": [squeeze(np.diff(vocabulary, prepend=np.uint64(0)))],
                "tokens": [squeeze(tokens.astype("<u4"))],
            }
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(columns.values(), BLOCK_FIELDS, strict=True)], schema=BLOCK_FIELDS)

        for batch in w.slices(batches):
            hashes, bounds = w.word_hashes(batch.column("text"), w.FOLDED_VALUES)
            held.append((batch.column("doc_id").to_pylist(), batch.column("learn").to_numpy(zero_copy_only=False), np.diff(bounds), hashes))
            if sum(len(x[3]) for x in held) >= BLOCK_WORDS:
                yield block()
        if held:
            yield block()

    schema = "block long, doc_ids array<long>, learn array<boolean>, counts array<long>, train_tokens long, words long, vocabulary binary, tokens binary"
    return docs.select(docs["doc_id"].cast("long"), "text", "learn").mapInArrow(run, schema)


BLOCK_FIELDS = pa.schema(
    {
        "block": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "learn": pa.list_(pa.bool_()),
        "counts": pa.list_(pa.int64()),
        "train_tokens": pa.int64(),
        "words": pa.int64(),
        "vocabulary": pa.binary(),
        "tokens": pa.binary(),
    }
)


class Ngrams:
    """The distinct n-grams of a block, in hash order, and where they stand.

    Each text is read with an end mark before and behind it. ``index[k]`` has, for
    every position, the number of the (k + 1)-gram that ends there, or -1. Words
    have the first bit set and follow all longer n-grams, of whose hashes the first
    ``bits`` bits are used.
    """

    def __init__(self, counts: np.ndarray, vocabulary: bytes, tokens: bytes, order: int, bits: int):
        words = np.cumsum(unsqueeze(vocabulary, "<u8"), dtype=np.uint64)[unsqueeze(tokens, "<u4")]
        self.bounds = np.concatenate(([0], np.cumsum(counts + 2)))
        line = np.full(self.bounds[-1], END)
        line[np.arange(len(words)) + 2 * w.rows_of(np.concatenate(([0], np.cumsum(counts)))) + 1] = words
        keys, numbers, ends = [], [], []
        for n in range(1, order + 1):  # one length after the other, so that only one is sorted at a time
            grams, at, _ = w.ngram_hashes(line, self.bounds, n)
            unused = np.uint64(1 if n == 1 else 64 - bits)
            grams = (grams >> unused << (unused - np.uint64(1))) | np.uint64((n == 1) << 63)
            distinct, number = np.unique(grams, return_inverse=True)
            keys.append(distinct)
            numbers.append(number.astype(np.int32))
            ends.append(at + n - 1)
        self.keys, places = np.unique(np.concatenate(keys), return_inverse=True)
        self.index = np.full((order, len(line)), -1, np.int32)
        for n, place in enumerate(np.split(places, np.cumsum([*map(len, keys)])[:-1])):
            self.index[n, ends[n]] = place[numbers[n]]

    def occurrences(self, learn: np.ndarray) -> np.ndarray:
        """How often each n-gram stands in the texts to learn from; the mark before a text isn't counted by itself."""
        counted = np.repeat(learn, np.diff(self.bounds))
        first = counted.copy()
        first[self.bounds[:-1]] = False
        out = np.bincount(self.index[0][first], minlength=len(self.keys))
        for index in self.index[1:]:
            out += np.bincount(index[counted & (index >= 0)], minlength=len(self.keys))
        return out


def _counts(blocks: DataFrame, ranges: int, order: int, hash_bits: int) -> DataFrame:
    """For each block and hash range: how often the range's n-grams stand in all
    training texts, in the block's order; ``known`` sums to the words known."""
    bits = ranges.bit_length() - 1

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for frame in frames for row in frame.itertuples()):
            grams = Ngrams(np.asarray(row.counts), row.vocabulary, row.tokens, order, hash_bits)
            seen = grams.occurrences(np.asarray(row.learn, bool)).astype("<u4")
            cuts = np.searchsorted(grams.keys >> np.uint64(64 - bits), np.arange(ranges + 1, dtype=np.uint64))
            parts = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
            yield pd.DataFrame(
                {
                    "range": [k for k, _, _ in parts],
                    "block": row.block,
                    "keys": [squeeze(np.diff(grams.keys[a:b], prepend=np.uint64(0))) for _, a, b in parts],
                    "seen": [squeeze(seen[a:b]) for _, a, b in parts],
                }
            )

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(unsqueeze(x, "<u8"), dtype=np.uint64) for x in rows["keys"]]
        found, number = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(number, np.concatenate([unsqueeze(x, "<u4") for x in rows["seen"]]), len(found)).astype("<u8")
        cuts = np.cumsum([0, *map(len, keys)])
        known = [int(((found >> np.uint64(63)) & (total > 0)).sum())] + [0] * (len(rows) - 1)
        sums = [squeeze(total[number[a:b]]) for a, b in zip(cuts, cuts[1:], strict=False)]
        return pd.DataFrame({"range": rows["range"], "block": rows["block"], "sums": sums, "known": known})

    sent = blocks.select("block", "learn", "counts", "vocabulary", "tokens").mapInPandas(send, "range long, block long, keys binary, seen binary")
    return sent.groupBy("range").applyInPandas(add_up, "range long, block long, sums binary, known long")


class Automaton:
    """The model's part that a block needs, as arrays over the block's n-grams."""

    def __init__(self, grams: Ngrams, seen: np.ndarray, tokens: int):
        self.index, self.order = grams.index, len(grams.index)
        self.seen = seen > 0
        #: Probability of each n-gram's last word after its others.
        chance = np.where(self.seen, seen - DISCOUNT, UNSEEN) / (tokens + 1)
        #: Backoff weight of each n-gram as a state.
        self.failure = np.log10(PRIOR / (seen + PRIOR))
        for n in range(1, self.order):
            at = np.flatnonzero(self.index[n] >= 0)
            one, places = np.unique(self.index[n][at], return_index=True)
            at = at[places]
            context, shorter = self.index[n - 1][at - 1], self.index[n - 1][at]
            chance[one] = (seen[one] + PRIOR * chance[shorter]) / (seen[context] + PRIOR)
        self.arc = np.log10(chance)

    def read(self, bounds: np.ndarray) -> np.ndarray:
        """The log10 probability of every text, each read from left to right."""
        first, last = bounds[:-1] + 1, bounds[1:]
        stretches = -(-(last - first) // STRETCH)
        text = np.repeat(np.arange(len(first)), stretches)
        number = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        begin = first[text] + number * STRETCH
        size = np.minimum(begin + STRETCH, last[text]) - begin
        by_size = np.argsort(-size, kind="stable")
        begin, size, text = begin[by_size], size[by_size], text[by_size]
        depth = np.zeros(len(begin), np.int64)  # words in the state: as many before the stretch as form a seen n-gram
        for n in range(1, self.order):
            index = self.index[n - 1][begin - 1]
            depth[(index >= 0) & self.seen[index]] = n
        score = np.zeros(len(begin))
        for step in range(int(size.max(initial=0))):
            active = int(np.searchsorted(-size, -step, "left"))
            at = begin[:active] + step
            state, waiting = depth[:active].copy(), np.ones(active, bool)
            for n in range(self.order, 0, -1):
                here = waiting & (state >= n - 1)
                index = self.index[n - 1][at]
                taken = here & (self.seen[index] | (n == 1))
                score[:active][taken] += self.arc[index[taken]]
                depth[:active][taken] = np.where(self.seen[index[taken]], min(n, self.order - 1), 0)
                failed = here & ~taken
                if n > 1:
                    score[:active][failed] += self.failure[self.index[n - 2][at[failed] - 1]]
                waiting &= ~taken
        return np.bincount(text, score, len(first))


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, learn): ``n_tokens`` (words and an end
    mark), ``n_known`` of them seen in training, ``train_tokens``, ``base_score`` (of
    single words with 0.5 added to each count) and ``score`` of the model, both log10.

    The model learns from all rows whose ``learn`` is true. A null or empty text is
    its end mark alone; repeated rows count and score each. Without training rows
    every word is unknown.
    """
    blocks = stored(to_blocks(docs), "lm-blocks")
    sizes = blocks.agg(F.sum("train_tokens").alias("tokens"), F.sum("words").alias("words")).first()
    tokens = sizes["tokens"] or 0
    ngrams = (sizes["words"] or 0) * order
    ranges = 1 << max(3, (ngrams // RANGE_NGRAMS).bit_length())
    hash_bits = min(63, ngrams.bit_length() + SPARE_BITS)
    counts = stored(_counts(blocks, ranges, order, hash_bits), "lm-counts")
    known = counts.agg(F.sum("known")).first()[0] or 0

    def score(found: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        row = next(block.itertuples())
        grams = Ngrams(np.asarray(row.counts), row.vocabulary, row.tokens, order, hash_bits)
        seen = np.concatenate([unsqueeze(x, "<u8") for x in found.sort_values("range")["sums"]]).astype(float)
        first = grams.bounds[:-1] + 1
        single = np.zeros(grams.bounds[-1])
        single[:] = np.log10((seen[grams.index[0]] + 0.5) / (tokens + 0.5 * (known + 1)))
        is_known = seen[grams.index[0]] > 0
        single[first - 1], is_known[first - 1] = 0, False
        return pd.DataFrame(
            {
                "doc_id": pd.array(row.doc_ids, "Int64"),
                "n_tokens": np.asarray(row.counts) + 1,
                "n_known": w.sum_rows(is_known, grams.bounds),
                "train_tokens": tokens,
                "base_score": np.add.reduceat(single, grams.bounds[:-1]),
                "score": Automaton(grams, seen, tokens).read(grams.bounds),
            }
        )

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return counts.select("block", "range", "sums").groupBy("block").cogroup(blocks.groupBy("block")).applyInPandas(score, schema)


def trains_model(doc_id: Column) -> Column:
    """Whether a document is outside the fifth that the model is tested on."""
    return ~held_out(doc_id, 1)


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of the corpus; a fifth is held out of training."""
    docs = read_table(spark, tables_dir, "documents").withColumn("learn", trains_model(F.col("doc_id")))
    return score_documents(docs).withColumn("held_out", ~trains_model(F.col("doc_id")))

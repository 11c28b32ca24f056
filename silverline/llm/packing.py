"""Packing documents into token sequences of one length.

Documents are cut into pieces no longer than a sequence, and the pieces are
packed into as few sequences as possible by a grouping genetic algorithm:

* A solution is a set of bins. Pieces of equal length are interchangeable, so a
  bin is a pattern of lengths with a number of uses, and a solution has a few
  thousand patterns at most, however large the corpus is.
* Crossover puts a parent's well-filled bins whole into the other parent,
  removes the bins that would use pieces twice, and fits the displaced pieces
  where they leave the least room.
* Islands evolve apart on the executors and pass their best solutions on in a ring.

Pieces then find their sequence by arithmetic: the n-th piece of a length takes
the n-th place that the best solution has for it.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.llm import words as w
from silverline.llm.storage import stored
from silverline.llm.tokens import END_ID, encoder, tokenizer_file
from silverline.sources.tables import read_table

SEQUENCE_TOKENS = 1024
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 4, 3, 6, 6

#: Bins by their content: a descending tuple of lengths, and how many bins hold just that.
Solution = Counter

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part long, nth long"


def best_fit(waiting: np.ndarray, solution: Solution, capacity: int) -> Solution:
    """Add the waiting pieces (a count for each length) to a solution, the longest
    first, each where it leaves the least room, else in a new bin."""
    bins: dict[int, Counter] = {}
    for content, uses in solution.items():
        bins.setdefault(capacity - sum(content), Counter())[content] += uses
    rooms = sorted(bins)
    for length in np.flatnonzero(waiting)[::-1].tolist():
        left = int(waiting[length])
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                fit = min(left, capacity // length)
                content, uses, room = (length,) * fit, left // fit, capacity - length * fit
                left -= uses * fit
            else:
                held = bins[rooms[at]]
                old, there = held.popitem()
                uses = min(there, left)
                if there > uses:
                    held[old] = there - uses
                content, room = tuple(sorted((*old, length), reverse=True)), rooms[at] - length
                left -= uses
                if not held:
                    del bins[rooms.pop(at)]
            if room not in bins:
                bins[room] = Counter()
                rooms.insert(bisect_left(rooms, room), room)
            bins[room][content] += uses
    return Counter({content: uses for held in bins.values() for content, uses in held.items()})


def quality(solution: Solution, capacity: int) -> tuple[int, float]:
    """Fewer bins are better; of equal numbers, the one with fuller and emptier bins."""
    return -solution.total(), sum(uses * (sum(content) / capacity) ** 2 for content, uses in solution.items())


def _inject(solution: Solution, bins: Iterator[tuple[tuple, int]], left: np.ndarray) -> None:
    """Put bins in whole, as often as pieces are left for them."""
    for content, uses in bins:
        need = Counter(content)
        uses = min(uses, *(int(left[length]) // n for length, n in need.items()))
        if uses:
            solution[content] += uses
            for length, n in need.items():
                left[length] -= n * uses


def crossover(one: Solution, other: Solution, counts: np.ndarray, capacity: int, rng: np.random.Generator) -> Solution:
    """A child with well-filled bins of one parent, those bins of the other that
    use no piece twice, and the displaced pieces by best fit."""
    child, left = Counter(), counts.copy()
    least = rng.uniform(0.97, 1.0) * capacity
    _inject(child, ((c, u) for c, u in one.items() if sum(c) >= least and rng.random() < 0.8), left)
    kept = rng.uniform(0.9, 1.0) * capacity
    _inject(child, ((c, u) for c, u in other.items() if sum(c) >= kept and rng.random() < 0.95), left)
    return best_fit(left, child, capacity)


def evolve(population: list[Solution], counts: np.ndarray, capacity: int, seed: int) -> list[Solution]:
    """Some generations on one island; the best solution always stays."""
    rng = np.random.default_rng(seed)
    bound = -(-int(counts @ np.arange(len(counts))) // capacity)
    population = population or [best_fit(counts, Counter(), capacity)]
    for _ in range(GENERATIONS):
        population.sort(key=lambda s: quality(s, capacity), reverse=True)
        if population[0].total() == bound:
            break
        children = []
        for _ in range(POPULATION):
            one, other = (population[int(len(population) * rng.random() ** 2)] for _ in range(2))
            children.append(crossover(one, other, counts, capacity, rng))
        population = sorted(population + children, key=lambda s: quality(s, capacity), reverse=True)[:POPULATION]
    return population


def pack_lengths(spark: SparkSession, counts: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> Solution:
    """The best solution found for so many pieces of each length.

    An island sends its population as bytes, which the number of lengths bounds.
    """
    islands: list[list[Solution]] = [[] for _ in range(ISLANDS)]
    rows = spark.range(ISLANDS, numPartitions=ISLANDS)
    bound = -(-int(counts @ np.arange(len(counts))) // capacity)
    best: Solution = Counter()
    for epoch in range(EPOCHS if counts.any() else 0):

        def run(frames: Iterator[pd.DataFrame], islands=islands, epoch=epoch) -> Iterator[pd.DataFrame]:
            for island in (i for frame in frames for i in frame["id"]):
                for rank, solution in enumerate(evolve(islands[island], counts, capacity, ISLANDS * epoch + island)):
                    yield pd.DataFrame({"island": island, "rank": rank, "content": [list(c) for c in solution], "uses": list(solution.values())})

        evolved: list[dict[int, Solution]] = [{} for _ in range(ISLANDS)]
        for row in rows.mapInPandas(run, "island long, rank long, content array<long>, uses long").collect():
            evolved[row["island"]].setdefault(row["rank"], Counter())[tuple(row["content"])] = row["uses"]
        islands = [[found[k] for k in sorted(found)] for found in evolved]
        best = max((found[0] for found in islands), key=lambda s: quality(s, capacity))
        if best.total() == bound:
            break
        islands = [[islands[k - 1][0], *islands[k]] for k in range(ISLANDS)]  # the elite moves on to the next island
    return best


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents, with ``part`` and ``nth``: the task that cut
    them and their number among its pieces of that length. Longer documents have
    whole pieces at their end and the rest in front."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer), TaskContext.get().partitionId()
        end, seen = end_id.to_bytes(4, "little"), [0] * (capacity + 1)
        names = [field.split()[0] for field in PIECES.split(", ")]
        for batch in w.slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encode.encode(text.as_py()) + end
                total = len(ids) // 4
                start, to = 0, (total - 1) % capacity + 1
                for piece in range(-(-total // capacity)):
                    length = to - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * to]), part, seen[length]))
                    seen[length] += 1
                    start, to = to, to + capacity
            types = [pa.int64(), pa.int32()] + [pa.int64()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, PIECES)


def _places(solution: Solution) -> pd.DataFrame:
    """For each length and pattern: the first of its pieces that goes there, how many
    each bin takes, the first of them's offset in the bin, and the first bin."""
    rows, bins = [], 0
    for content, uses in sorted(solution.items()):
        at = 0
        for length, n in sorted(Counter(content).items(), reverse=True):
            rows.append((length, n * uses, n, at, bins))
            at += n * length
        bins += uses
    places = pd.DataFrame(rows, columns=["length", "pieces", "per_bin", "offset", "bin"], dtype="int64").sort_values(["length", "bin"])
    places["first"] = places.groupby("length")["pieces"].cumsum() - places["pieces"]
    return places.reset_index(drop=True)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (see ``cut_documents``) with ``sequence_id`` and ``offset`` in place of part and nth."""
    pieces = stored(pieces, "pack-pieces")
    found = stored(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "pack-lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for row in found.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    places = _places(pack_lengths(pieces.sparkSession, counts, capacity))
    keys = places["length"].to_numpy() * (int(counts.max()) + 1) + places["first"].to_numpy()
    columns = places[["first", "per_bin", "offset", "bin"]].to_numpy().T

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rank = (frame.pop("nth") + frame.pop("before")).to_numpy()
            length = frame["length"].to_numpy()
            first, per_bin, offset, start = columns[:, np.searchsorted(keys, length * (int(counts.max()) + 1) + rank, "right") - 1]
            yield frame.assign(sequence_id=start + (rank - first) // per_bin, offset=offset + (rank - first) % per_bin * length)

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = found.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(bases, ["part", "length"]).select("doc_id", "piece", "start", "length", "ids_crc32", "nth", "before")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInPandas(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text): which ids of the document it holds
    (``start``, ``length``, ``ids_crc32``), and where it stands (``sequence_id``, ``offset``).

    Every document ends with an end id, so a null or empty text is a piece of one
    id. Repeated rows are packed each. No row is left out, and pieces never overlap.
    """
    return pack_pieces(cut_documents(docs, tokenizer, capacity), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))

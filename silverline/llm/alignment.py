"""How two tokenizers cut the same texts, and which of their tokens stand for each other.

Tokens of both are laid over the text's bytes. Where a token of each ends at the same
byte, a group of tokens closes, and its last two are linked. How often a pair is linked
in the whole corpus tells good translations of a token from chance ones.

A stretch of text is a fragment: what stands before its first safe cut and after
its last one is open, as neighbouring text may change those tokens, and the groups
between are closed. Putting fragments together is associative, so very long documents
are cut into ranges anywhere, and a tree of tasks composes them.
"""

from __future__ import annotations

import gc
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from silverline.llm import words as w
from silverline.llm.language_model import squeeze, unsqueeze
from silverline.llm.ranges import RANGE_CHARS, join_parts, short_texts, text_ranges
from silverline.llm.storage import stored
from silverline.llm.tokens import tokenizer_file
from silverline.sources.tables import read_table

#: Neither tokenizer joins characters across the start of a space that follows another
#: character. The space belongs to the unit behind it.
CUT = re.compile(r"(?<=\S) ")
#: Distinct units that a worker keeps, about 400 bytes each; it then starts anew.
MAX_UNITS = 300_000
#: Stands in place of the groups of a unit whose tokens don't give back its text.
CHANGED = "!"
MARKS = "\n;|,"

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"]
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
OUTPUT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


class Closed(NamedTuple):
    """Groups as text (``a1,a2|b1;a3|b2``, joined by ``;``), the tokens in them, and the linked pairs as packed numbers."""

    groups: str
    n_a: int
    n_b: int
    links: bytes


class Fragment(NamedTuple):
    """A stretch of text. Without a cut in it all is in ``head``, and ``tail`` is None."""

    head: str
    closed: Closed
    tail: str | None


def put_together(parts: list[Closed]) -> Closed:
    if not parts:
        return Closed("", 0, 0, b"")
    groups, n_a, n_b, links = zip(*parts, strict=True)
    return Closed(";".join(filter(None, groups)), sum(n_a), sum(n_b), b"".join(links))


def visible_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1 characters
    stand for themselves, and the other bytes, in order, have those from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + k): byte for k, byte in enumerate(others)}


class Aligner:
    """Lays the tokens of a byte-level tokenizer (A) and a sentencepiece model (B) over each other."""

    def __init__(self, path_a: str, path_b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has a core of its own
        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        byte = visible_bytes()
        self.bytes_a = {i: bytes(byte[c] for c in token) if byte.keys() >= set(token) else token.encode() for token, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes.fromhex(p[3:5]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a = np.array([len(self.bytes_a[i]) for i in range(len(self.bytes_a))])
        self.sizes_b = np.array(list(map(len, self.bytes_b)))
        self.marked = [f"{mark}{i}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in MARKS]
        self.space = [self.b.piece_to_id("▁")]
        self.known: dict[str, Closed] = {}

    def _unchanged(self, text: str, a: Iterable[int], b: Iterable[int]) -> bool:
        return b"".join(self.bytes_a[i] for i in a) == b"".join(self.bytes_b[i] for i in b) == text.encode()

    def _align(self, units: list[str], a: np.ndarray, b: np.ndarray, counts_a: np.ndarray, counts_b: np.ndarray) -> None:
        """Align units given by their tokens, one unit's after the other's."""
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        closes_a, closes_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        in_groups_a, in_groups_b = np.cumsum(np.bincount(group_a)), np.bincount(group_b)

        # Each token is written with the mark before it: a line for each unit, groups parted by ";".
        marks_a, marks_b = np.full(len(a), MARKS.index(",")), np.full(len(b), MARKS.index(","))
        marks_a[np.append(0, np.flatnonzero(closes_a)[:-1] + 1)] = MARKS.index(";")
        marks_a[np.cumsum(counts_a) - counts_a] = MARKS.index("\n")
        marks_b[np.append(0, np.flatnonzero(closes_b)[:-1] + 1)] = MARKS.index("|")
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + (np.cumsum(in_groups_b) - in_groups_b)[group_a]] = a * len(MARKS) + marks_a
        written[np.arange(len(b)) + in_groups_a[group_b]] = b * len(MARKS) + marks_b
        groups = "".join(map(self.marked.__getitem__, written.tolist())).split("\n")[1:]

        links = (a[closes_a] * len(self.bytes_b) + b[closes_b]).astype("<u4").tobytes()
        to = (4 * (group_a[np.cumsum(counts_a) - 1] + 1)).tolist()
        found = zip(groups, counts_a.tolist(), counts_b.tolist(), [links[i:j] for i, j in zip([0, *to], to, strict=False)], strict=True)
        self.known.update(zip(units, map(Closed._make, found), strict=True))

    def learn(self, units: set[str]) -> None:
        """Align the units not met before."""
        if len(self.known) > MAX_UNITS:
            self.known = {}
        new = [unit for unit in units if unit not in self.known]
        gc.disable()  # a million short lists would be searched for cycles again and again
        try:
            self._learn(new)
        finally:
            gc.enable()

    def _learn(self, new: list[str]) -> None:
        spaced = [" " + unit for unit in new]
        ids_a = [found.ids for found in self.a.encode_batch(spaced, add_special_tokens=False)]
        ids_b = [ids or self.space for ids in self.b.encode(new, num_threads=1)]
        if not self._unchanged("".join(spaced), chain(*ids_a), chain(*ids_b)):
            same = [self._unchanged(*one) for one in zip(spaced, ids_a, ids_b, strict=True)]
            self.known.update((unit, Closed(CHANGED, 0, 0, b"")) for unit, is_same in zip(new, same, strict=True) if not is_same)
            new, ids_a, ids_b = (list(compress(x, same)) for x in (new, ids_a, ids_b))
        if new:
            self._align(new, *(np.fromiter(chain(*ids), np.int64) for ids in (ids_a, ids_b)), *(np.array(list(map(len, ids))) for ids in (ids_a, ids_b)))

    def close(self, units: list[str]) -> Closed:
        """Units with a cut on either side."""
        self.learn(set(units))
        return put_together([self.known[unit] for unit in units])

    def close_all(self, texts: list[str | None]) -> Iterator[Closed]:
        """Whole texts; a null or empty one has no tokens."""
        units = [CUT.split(text) if text else [] for text in texts]
        self.learn({unit for found in units for unit in found})
        return (put_together([self.known[unit] for unit in found]) for found in units)

    def fragment(self, text: str) -> Fragment:
        head, *units = CUT.split(text)
        return Fragment(head, self.close(units[:-1]), units[-1] if units else None)

    def compose(self, one: Fragment, other: Fragment) -> Fragment:
        """The fragment of two neighbouring stretches."""
        between = (one.head if one.tail is None else one.tail) + other.head
        units = CUT.split(between)
        if other.tail is not None:
            units.append(other.tail)
        head = units.pop(0) if one.tail is None else one.head
        tail = units.pop() if units else None
        return Fragment(head, put_together([one.closed, self.close(units), other.closed]), tail)

    def finish(self, whole: Fragment) -> Closed:
        """The groups of a text whose fragments are composed."""
        ends = [[whole.head], [] if whole.tail is None else [whole.tail]]
        return put_together([self.close(ends[0]), whole.closed, self.close(ends[1])])


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """The worker's aligner; the units it knows outlive a task."""
    return Aligner(path_a, path_b)


def _rows(doc_ids: pa.Array, found: Iterator[Closed]) -> pa.RecordBatch:
    """Rows of ALIGNED; texts that either tokenizer changed have no tokens."""
    rows = []
    for groups, n_a, n_b, links in found:
        if not groups or CHANGED in groups:
            rows.append((0, 0, 0, "", b""))
        else:
            rows.append((n_a, n_b, len(links) // 4, hashlib.sha256(groups.encode()).hexdigest(), squeeze(np.frombuffer(links, "<u4"))))
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([doc_ids, *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True))], COLUMNS)


def _unpack(links: pa.Array) -> list[np.ndarray]:
    return [unsqueeze(x, "<u4") if x else np.zeros(0, "<u4") for x in links.to_pylist()]


def align_texts(docs: DataFrame, path_a: str, path_b: str, range_chars: int = RANGE_CHARS) -> DataFrame:
    """``doc_id``, the tokens of both kinds, the groups, their digest, and the packed links of every text."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            yield _rows(batch.column("doc_id"), aligner(path_a, path_b).close_all(batch.column("text").to_pylist()))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = [aligner(path_a, path_b).fragment(text) for text in frame["text"]]
            columns = pd.DataFrame([(p.head, *p.closed, p.tail) for p in parts], columns=["head", *Closed._fields, "tail"])
            yield pd.concat([frame[["text_id", "part", "doc_id"]], columns], axis=1)

    def join(one: tuple, other: tuple) -> tuple:
        head, closed, tail = aligner(path_a, path_b).compose(*(Fragment(x[1], Closed(*x[2:6]), x[6]) for x in (one, other)))
        return one[0], head, *closed, tail

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = zip(*(batch.column(c).to_pylist() for c in ("head", *Closed._fields, "tail")), strict=True)
                whole = (Fragment(head, Closed(*closed), tail) for head, *closed, tail in parts)
                yield _rows(batch.column("doc_id"), map(aligner(path_a, path_b).finish, whole))

    short = short_texts(docs, range_chars).select(docs["doc_id"].cast("long"), "text").mapInArrow(align, ALIGNED)
    fields = "text_id long, part long, doc_id long, head string, groups string, n_a long, n_b long, links binary, tail string"
    long = join_parts(text_ranges(docs, range_chars).mapInPandas(cut, fields), join, "alignment-fragments")
    return short.unionByName(long.mapInArrow(finish, ALIGNED))


def count_links(aligned: DataFrame) -> DataFrame:
    """``pair`` and ``n``, its links in all texts. One of two linked tokens ends with the
    other's bytes, so the vocabularies bound the pairs, however large the corpus is: two with
    50,257 and 32,000 entries allow 324,302."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in w.slices(batches, "links"):
            found, n = np.unique(np.concatenate(_unpack(batch.column("links"))), return_counts=True)
            pairs, numbers = np.unique(np.concatenate([pairs, found]), return_inverse=True)
            counts = np.bincount(numbers, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], ["pair", "n"])

    return aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str, range_chars: int = RANGE_CHARS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``n_a`` and ``n_b``, its tokens of each
    tokenizer; ``n_groups`` and ``n_links``; ``n_best``, the links that no other token A has
    more often with the same token B; ``count_sum``, the corpus-wide counts of its links
    added up; and ``groups_sha256``, a digest of the groups as text.

    ``path_a`` is a byte-level tokenizer file, ``path_b`` a sentencepiece model that puts a
    space in front, both on every executor. A text that is null or empty, or that a
    tokenizer doesn't give back as it was, has no tokens: zeros and an empty digest.
    Repeated rows count each. Texts of more than ``range_chars`` characters are spread
    over several tasks.
    """
    aligned = stored(align_texts(docs, path_a, path_b, range_chars), "alignment")
    counted = count_links(aligned).orderBy("pair").toPandas()
    pairs, counts = counted["pair"].to_numpy(np.int64), counted["n"].to_numpy(np.int64)
    token_b = pairs % SentencePieceProcessor(model_file=path_b).get_piece_size()
    highest = np.zeros(token_b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, token_b, counts)
    table = docs.sparkSession.sparkContext.broadcast((pairs, counts, counts == highest[token_b]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = table.value
        for batch in w.slices(batches, "links"):
            links = _unpack(batch.column("links"))
            at = np.searchsorted(pairs, np.concatenate(links))
            bounds = np.cumsum([0, *map(len, links)])
            sums = [pa.array(w.sum_rows(values[at].astype(np.int64), bounds)) for values in (best, counts)]
            columns = [batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_groups")]
            yield pa.RecordBatch.from_arrays([*columns, *sums, batch.column("groups_sha256")], OUTPUT)

    return aligned.mapInArrow(score, ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in OUTPUT))


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers agree on every document, to carry what one model learned about tokens over to another."""
    return align_tokenizers(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))

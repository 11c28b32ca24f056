"""Counting the tokens of texts with a finite-state transducer.

A tokenizer that merges pieces by score is compiled into a deterministic
transducer. It reads characters, and each transition is marked with the number
of tokens that it adds to the count, which may be negative: the text so far has
a tokenization of its own, and a further character can merge its last tokens.
States are made when a text first needs them.

The last token of every beginning of a text decides all that follows. Token ``t``
can follow ``s`` if the two together are tokenized as ``s`` and ``t``, and a text's
tokenization is the only one in which each token can follow the one before. So a
state holds, for each place from which a token may still grow, the characters
since then, the last token before it and its count relative to now.

Where no piece holds two neighbouring characters side by side, the state before
makes no difference. Texts fall into short runs there, and each distinct run is
read once. What a range of a very long text does to any state is likewise its
characters up to the first such place, then a number of tokens and a final state;
these maps are composed in a tree.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from silverline.llm import words as w
from silverline.llm.ranges import RANGE_CHARS, join_parts, short_texts, text_ranges
from silverline.llm.tokens import tokenizer_file
from silverline.sources.tables import read_table

#: Tokens of a document that fit a model's context.
LIMIT = 4096
#: States, and distinct runs of text, that a worker keeps, about 1 kB and 0.1 kB each; it then starts anew.
MAX_STATES, MAX_RUNS = 200_000, 500_000
SPACE = "▁"
START = (("", "", 0),)


class Runs(NamedTuple):
    """Texts put together and cut into runs: where each starts, its tokens, and the runs before each text (n + 1 values)."""

    whole: str
    starts: np.ndarray
    tokens: np.ndarray
    by_text: np.ndarray


class Transducer:
    """The transducer of a sentencepiece BPE model with byte fallback that changes
    nothing in a text but its spaces, and has no pieces defined by users."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not any(is_one(i) for is_one in special)}
        self.beginnings = {piece[:k] for piece in self.scores for k in range(1, len(piece))}
        self.same = {text: text for text in (*self.beginnings, *self.scores)}  # one object for equal texts, to save memory
        self.edges = lru_cache(None)(self._edges)
        self._forget()
        self.known: dict[int, int] = {}  # tokens of distinct runs by their hash

        joined = sorted({c for piece in self.scores if len(piece) > 1 for c in piece})
        self.classes = np.zeros(0x110000, np.uint16)
        self.classes[[ord(c) for c in joined]] = np.arange(1, len(joined) + 1)
        self.side_by_side = np.zeros((len(joined) + 1,) * 2, bool)
        for piece in self.scores:
            numbers = self.classes[[ord(c) for c in piece]]
            self.side_by_side[numbers[:-1], numbers[1:]] = True
        self.class_values = w.mix(np.arange(1, len(joined) + 2, dtype=np.uint64) * np.uint64(w.MULTIPLIER))
        points = np.arange(0x110000)
        self.alone = (1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)).astype(np.int64)
        self.alone[[ord(piece) for piece in self.scores if len(piece) == 1]] = 1
        for text in ("", " a  b\n", "It's 10 naïve <s>中文\U0001f600"):
            if self.count(pa.array([text])).tolist() != [len(model.encode(text))]:
                raise ValueError(f"{path} is not a plain BPE model with byte fallback")

    def _forget(self) -> None:
        self.states, self.numbers, self.arcs = [START], {START: 0}, [{}]

    def _edges(self, token: str) -> tuple[list, list] | None:
        """How a token is merged, seen from its right and its left end: the pieces that
        stand there one after the other, each with the lowest score that was the
        highest at hand meanwhile. None if these characters never become one token."""
        pieces, lows = list(token), [np.inf, np.inf]
        edges: tuple[list, list] = ([], [])
        while len(pieces) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(pieces, pieces[1:], strict=False)]
            best = max(scores)
            at = scores.index(best)
            if best == -np.inf:
                return None
            lows = [min(low, best) for low in lows]
            for side, changes in enumerate((at == len(scores) - 1, at == 0)):
                if changes:
                    edges[side].append((pieces[side - 1], lows[side]))
                    lows[side] = np.inf
            pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
        for edge in edges:
            edge.append((token, -np.inf))
        return edges

    def _follows(self, last: str, token: str) -> bool:
        """Whether the two stay apart: no piece at the end of ``last`` and one at the
        beginning of ``token`` are merged while they stand side by side. Of equal
        scores the leftmost pair is merged first."""
        edges = self.edges(token)
        if not edges or not last:
            return edges is not None
        left, right, i, j = self.edges(last)[0], edges[1], 0, 0
        while True:
            (one, leaves), (other, other_leaves) = left[i], right[j]
            score = self.scores.get(one + other)
            if score is not None and score > leaves and score >= other_leaves:
                return False
            if i == len(left) - 1 and j == len(right) - 1:
                return True
            if leaves >= other_leaves:
                i += 1
            else:
                j += 1

    def _arc(self, state: int, char: str) -> tuple[int, int]:
        """The next state and the tokens added."""
        places = self.states[state]
        for since, last, ahead in places:
            token = since + char
            if (token in self.scores or not since) and self._follows(last, token):
                added = ahead + (1 if token in self.scores else len(char.encode()))
                break
        new = [(self.same[since + char], last, ahead - added) for since, last, ahead in places if since + char in self.beginnings]
        found = self.arcs[state][char] = self.number((*new, ("", self.same.get(token, token), 0))), added
        return found

    def number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.arcs.append({})
        return self.numbers[state]

    def read(self, text: str, state: tuple = START) -> tuple[tuple, int]:
        """The state after ``text`` and the tokens that it added."""
        if len(self.states) > MAX_STATES:
            self._forget()
        at, total = self.number(state), 0
        for char in text:
            at, added = self.arcs[at].get(char) or self._arc(at, char)
            total += added
        return self.states[at], total

    def runs(self, texts: list[str]) -> Runs:
        """The runs of characters that pieces may join."""
        whole = "".join(texts)
        codes = np.frombuffer(whole.encode("utf-32-le"), "<u4")
        bounds = np.cumsum([0, *map(len, texts)])
        classes = self.classes[codes]
        begins = np.ones(len(codes), bool)
        begins[1:] = ~self.side_by_side[classes[:-1], classes[1:]]
        begins[bounds[:-1][bounds[:-1] < len(codes)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(codes))[: len(starts)]
        tokens = self.alone[codes[starts]]
        longer = np.flatnonzero(ends - starts > 1)
        hashes = w.hash_runs(classes, starts[longer], ends[longer], self.class_values)
        distinct, first, numbers = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > MAX_RUNS:
            self.known = {}
        counts = list(map(self.known.get, distinct.tolist()))
        for k in [k for k, count in enumerate(counts) if count is None]:
            run = longer[first[k]]
            counts[k] = self.known[int(distinct[k])] = self.read(whole[starts[run] : ends[run]])[1]
        tokens[longer] = np.array(counts, np.int64)[numbers]
        return Runs(whole, starts, tokens, np.searchsorted(starts, bounds))

    def count(self, texts: pa.Array) -> np.ndarray:
        """The tokens of each text; none for a null or empty one."""
        runs = self.runs([spaced(text) for text in texts.to_pylist()])
        return w.sum_rows(runs.tokens, runs.by_text)

    def state_map(self, text: str, first: bool) -> tuple[str, int, str | None]:
        """What a range of a text does to a state: the characters that depend on it, the
        tokens of the rest, and the state at the end, null where all characters depend.
        The first range of a text begins in a known state."""
        text, starts, tokens, _ = self.runs([spaced(text) if first else text.replace(" ", SPACE)])
        if len(starts) == 1 and not first:
            return text, 0, None
        state, _ = self.read(text[starts[-1] :])
        return ("" if first else text[: starts[1]]), int(tokens[not first :].sum()), json.dumps(state)

    def compose(self, one: tuple, other: tuple) -> tuple[str, int, str | None]:
        """The state map of two neighbouring ranges."""
        (head, tokens, state), (next_head, next_tokens, next_state) = one, other
        if state is None:
            return head + next_head, next_tokens, next_state
        after, added = self.read(next_head, tuple(map(tuple, json.loads(state))))
        return head, tokens + added + next_tokens, next_state or json.dumps(after)


def spaced(text: str | None) -> str:
    """A text as the model sees it: with a space in front, and a visible character for spaces."""
    return SPACE + text.replace(" ", SPACE) if text else ""


@lru_cache(maxsize=1)
def transducer(path: str) -> Transducer:
    """The worker's transducer for a model file; its states outlive a task."""
    return Transducer(path)


def count_tokens(docs: DataFrame, model: str, limit: int = LIMIT, range_chars: int = RANGE_CHARS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``n_bytes`` (UTF-8), ``n_tokens`` without
    marks for begin and end, and ``over_limit``, whether these are more than ``limit``.

    ``model`` is the path of a sentencepiece BPE model on every executor. A null or
    empty text has no bytes and no tokens. Repeated rows count each. Texts of more
    than ``range_chars`` characters are spread over several tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            text = batch.column("text")
            columns = [batch.column("doc_id"), pc.fill_null(pc.binary_length(text), 0).cast(pa.int64()), pa.array(transducer(model).count(text))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            maps = [transducer(model).state_map(text, part == 0) for text, part in zip(frame["text"], frame["part"], strict=True)]
            found = pd.DataFrame(maps, columns=["head", "n_tokens", "state"], dtype=object)
            yield pd.concat([frame[["text_id", "part", "doc_id"]], frame["text"].str.encode("utf-8").str.len().rename("n_bytes"), found], axis=1)

    def join(one: tuple, other: tuple) -> tuple:
        return one[0], one[1] + other[1], *transducer(model).compose(one[2:], other[2:])

    short = short_texts(docs, range_chars).select(docs["doc_id"].cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    maps = text_ranges(docs, range_chars).mapInPandas(read, "text_id long, part long, doc_id long, n_bytes long, head string, n_tokens long, state string")
    long = join_parts(maps, join, "token-counts").select("doc_id", "n_bytes", "n_tokens")
    return short.unionByName(long).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of every document in tokens, to plan training runs and find texts longer than the context."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))

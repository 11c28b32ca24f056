"""Licence notices and identifier tags in documents.

One Aho-Corasick automaton finds all notice phrases and the
``SPDX-License-Identifier`` tag in a single pass over each text. The
expression behind a tag (``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)``)
is read with a shunting-yard parser and evaluated to the freedom that the
terms leave a reader. Nothing is shuffled: a document is scanned by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from silverline.llm import words as w
from silverline.sources.tables import read_table

#: Phrases that the basic report counts, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further phrases, each with the label it adds: names of licences, and the sentences
#: by which those open that don't name themselves. Of phrases that begin at one word,
#: the longest counts.
PHRASES = {
    "apache license": "apache-2.0",
    "apache 2 0": "apache-2.0",
    "mit license": "mit",
    "bsd license": "bsd",
    "2 clause bsd": "bsd",
    "3 clause bsd": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl-2.0",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "gnu gpl": "gpl",
    "eclipse public license": "epl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software": "isc",
    "permission to use copy modify and distribute this software": "isc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution no derivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "proprietary and confidential": "proprietary",
}
TAG = "spdx license identifier"
#: How freely a text may be used, from 0 (not at all) to 1, by the start of its label; the longest start counts.
FREEDOM = {
    "": 0.1,
    "0bsd": 1.0,
    "agpl": 0.4,
    "apache": 0.9,
    "bsd": 0.9,
    "cc-by": 0.8,
    "cc-by-nc": 0.2,
    "cc-by-nd": 0.3,
    "cc-by-sa": 0.6,
    "cc0": 1.0,
    "epl": 0.6,
    "gpl": 0.5,
    "isc": 0.9,
    "lgpl": 0.6,
    "mit": 0.9,
    "mpl": 0.6,
    "proprietary": 0.0,
    "public-domain": 1.0,
    "reserved": 0.0,
    "unlicense": 1.0,
}
#: What an exception (``with``) adds to the freedom of its licence.
EXCEPTION_BONUS = 0.1
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

#: Letters, digits and all non-ASCII bytes stay, A-Z becomes a-z, all else becomes a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
TERM = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")

SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
    "labels string, score double, expressions array<string>"
)


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *PHRASES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def freedom(label: str) -> float:
    return FREEDOM[max((start for start in FREEDOM if label.startswith(start)), key=len)]


def to_postfix(expression: str) -> list[str]:
    """The terms of a licence expression in postfix order (shunting-yard).

    ``with`` binds tighter than ``and``, that tighter than ``or``. Reading stops
    at the first term that can't follow, so prose or a comment's end behind the
    expression is left out; parentheses left open close at the end.
    """
    output: list[str] = []
    operators: list[str] = []
    wants_name = True
    for term in TERM.findall(expression.lower()):
        if wants_name:
            if term in PRECEDENCE or term == ")":
                break
            if term == "(":
                operators.append(term)
            else:
                output.append(term)
                wants_name = False
        elif term == ")":
            while operators and operators[-1] != "(":
                output.append(operators.pop())
            if not operators:
                break
            operators.pop()
        elif term in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[term]:
                output.append(operators.pop())
            operators.append(term)
            wants_name = True
        else:
            break
    if wants_name and operators and operators[-1] in PRECEDENCE:
        operators.pop()
    return output + [x for x in reversed(operators) if x != "("]


def evaluate(postfix: Iterable[str]) -> tuple[float, set[str]]:
    """Freedom and licence names of a postfix expression: ``and`` binds a reader
    to both terms (the lesser freedom), ``or`` leaves the choice (the greater),
    and ``with`` loosens the licence before it. Without terms: 0 and no names."""
    stack: list[tuple[float, set[str]]] = []
    for term in postfix:
        if term not in PRECEDENCE:
            stack.append((freedom(term), {term}))
            continue
        if len(stack) < 2:
            break
        (right, more), (left, names) = stack.pop(), stack.pop()
        if term == "with":
            stack.append((min(1.0, left + EXCEPTION_BONUS), names))
        else:
            stack.append(((min if term == "and" else max)(left, right), names | more))
    return stack[0] if stack else (0.0, set())


def scan_text(text: bytes) -> tuple:
    """The columns after ``doc_id`` for one text (UTF-8)."""
    found = text.translate(FOLD).split()
    line = f" {b' '.join(found).decode('latin-1')} "
    places, named, tagged, before, at = [], {}, False, 0, 0
    hits = sorted((end - len(phrase) - 1, phrase) for end, phrase in _automaton().iter(line))
    for start, phrase in hits:
        before += line.count(" ", at, start)
        at = start
        tagged |= phrase == TAG
        if phrase in BASE_PHRASES:
            places.append((before, BASE_PHRASES[phrase]))
        elif phrase in PHRASES:
            named[start] = PHRASES[phrase]  # a longer phrase comes after its own beginning
    base = {label for _, label in places}
    labels = base | set(named.values())
    terms = [freedom(label) for label in labels - ({"cc-by"} if any(x.startswith("cc-by-") for x in labels) else set())]
    expressions = []
    for match in EXPRESSION.finditer(text.decode("utf-8", "replace")) if tagged else ():
        postfix = to_postfix(match[1])
        if postfix:
            value, names = evaluate(postfix)
            terms.append(value)
            labels |= names
            expressions.append(" ".join(postfix))
    return (
        len(found),
        len(places),
        places[0][0] if places else None,
        places[-1][0] if places else None,
        ",".join(sorted(base)),
        ",".join(sorted(labels)),
        min(terms, default=0.0),
        expressions,
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text).

    ``n_base`` counts the places of the basic phrases, ``first_word`` and
    ``last_word`` are the first and last of their word positions (null without
    any). ``labels`` adds the other phrases' labels and the names in identifier
    tags, whose expressions come back in postfix order. ``score`` is the freedom
    that all notices together leave, 0 without any notice. A null text is empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        for batch in w.slices(batches):
            texts = batch.column("text").cast(pa.large_binary())
            rows = [scan_text(text.as_py() or b"") for text in texts]
            columns = [batch.column("doc_id"), *(list(column) for column in zip(*rows, strict=True))]
            types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, SCHEMA)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels and freedom of use for every document, to keep restricted texts out of a corpus."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))

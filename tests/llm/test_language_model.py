"""The language model against the same probabilities worked out word by word, on made-up texts."""

import random
import re
from collections import Counter
from math import log10

import pytest

from silverline.llm import language_model as lm

END = "\n"


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_plain_python(spark, monkeypatch, order):
    rng = random.Random(order)
    monkeypatch.setattr(lm, "BLOCK_WORDS", 500)
    words = [f"Word{k}" for k in range(40)]
    texts = [" ".join(rng.choices(words[: rng.randint(2, 40)], k=rng.randint(1, 60))) for _ in range(90)] + [None, "", " \t", "new words only", "word1 WORD1", " ".join(words * 40)]
    rows = [(k, text, k % 3 > 0) for k, text in enumerate(texts)] + [(4, texts[4], True), (None, texts[5], False)]

    def tokens(text):
        return [END, *re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), END]

    counts, contexts = Counter(), Counter()
    for _, text, learn in rows:
        line = tokens(text)
        if learn:
            counts.update(tuple(line[i : i + n]) for n in range(1, order + 1) for i in range(len(line) - n + 1) if n > 1 or i)
    contexts.update(counts)  # the mark before a text is a context as often as the one behind it is a word
    total = sum(n for gram, n in counts.items() if len(gram) == 1)
    known = sum(len(gram) == 1 for gram in counts)

    def chance(context, word):
        if context is None:
            return (counts[word,] - lm.DISCOUNT if counts[word,] else lm.UNSEEN) / (total + 1)
        shorter = chance(context[1:] if context else None, word) if context else chance(None, word)
        return (counts[*context, word] + lm.PRIOR * shorter) / (contexts[context] + lm.PRIOR) if context else shorter

    expected = []
    for doc_id, text, _ in rows:
        line = tokens(text)
        score = sum(log10(chance(tuple(line[max(0, i - order + 1) : i]), line[i])) for i in range(1, len(line)))
        base = sum(log10((counts[word,] + 0.5) / (total + 0.5 * (known + 1))) for word in line[1:])
        expected.append((-1 if doc_id is None else doc_id, len(line) - 1, sum(counts[word,] > 0 for word in line[1:]), total, base, score))
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(3)
    found = sorted((-1 if r[0] is None else r[0], *r[1:]) for r in lm.score_documents(docs, order).collect())
    for one, other in zip(sorted(expected), found, strict=True):
        assert one == pytest.approx(other, rel=1e-9)

"""Token counts and alignment of tokenizers against the libraries, on made-up texts, odd ones among them."""

import hashlib
import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from silverline.llm import alignment, token_counts
from silverline.llm.tokens import tokenizer_file

PIECES, BYTES = tokenizer_file("piece_bpe_32k.model"), tokenizer_file("byte_bpe_50k.json")
LIBRARY = SentencePieceProcessor(model_file=PIECES)
SCHEMA = "doc_id long, text string, n_tokens string, part string, links string"
PARTS = ["a", "the", "ing", " ", "  ", "\n", "\t", "▁", "é", "中文", "ا", "ل", "\x00", "<s>", "<|endoftext|>", "<0x0A>", "😀", "{", "}", ";", "\r", "0", "10", "==", " ", "​", "x "]
odd_texts = st.lists(st.sampled_from(PARTS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 60))) for _ in range(80)]
    texts += [None, "", " ", "one", "a" * 3000, "=" * 1000, "Plain words. " * 400, "same text", "same text", "ends with a space "]
    return [(k, text, "own", "own", "own") for k, text in enumerate(texts)] + [(None, "no id", None, None, None), (7, texts[7], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@settings(max_examples=300, deadline=None)
@given(odd_texts, st.integers(1, 9))
def test_transducer_counts_like_the_library_whole_and_in_ranges(text, size):
    transducer = token_counts.transducer(PIECES)
    expected = len(LIBRARY.encode(text))
    assert transducer.count(pa.array([text, None])).tolist() == [expected, 0]
    maps = [transducer.state_map(text[at : at + size], at == 0) for at in range(0, len(text), size)]
    while len(maps) > 1:
        maps = [transducer.compose(*maps[k : k + 2]) if k + 1 < len(maps) else maps[k] for k in range(0, len(maps), 2)]
    assert not text or maps[0][1] == expected


def test_token_counts_of_documents(spark, docs, rows):
    expected = Counter((k, len((t or "").encode()), len(LIBRARY.encode(t or "")), len(LIBRARY.encode(t or "")) > 100) for k, t, *_ in rows)
    for range_chars in (1 << 16, 50):
        found = token_counts.count_tokens(docs, PIECES, limit=100, range_chars=range_chars)
        assert Counter(map(tuple, found.collect())) == expected
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), PIECES).count() == 0


def aligned_by_hand(text, a, b):
    """The groups of a text: ids of both tokenizers between bytes where a token of each ends."""
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    known = alignment.aligner(BYTES, PIECES)
    bytes_a, bytes_b = [known.bytes_a[i] for i in ids_a], [known.bytes_b[i] for i in ids_b]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
        return []
    ends_a, ends_b = (list(accumulate(map(len, x))) for x in (bytes_a, bytes_b))
    groups, last = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append(tuple([i for i, e in zip(ids, ends, strict=True) if last < e <= end] for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))))
        last = end
    return groups


def test_alignment_of_documents(spark, docs, rows):
    whole = Tokenizer.from_file(BYTES)
    whole.encode_special_tokens = True
    groups = [aligned_by_hand(text or "", whole, LIBRARY) for _, text, *_ in rows]
    counts = Counter((a[-1], b[-1]) for found in groups for a, b in found)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = Counter()
    for (doc_id, *_), found in zip(rows, groups, strict=True):
        links = [(a[-1], b[-1]) for a, b in found]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        best = sum(counts[link] == highest[link[1]] for link in links)
        sizes = sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links)
        expected[(doc_id, *sizes, best, sum(counts[link] for link in links), hashlib.sha256(text.encode()).hexdigest() if text else "")] += 1
    for range_chars in (1 << 16, 40):
        assert Counter(map(tuple, alignment.align_tokenizers(docs, BYTES, PIECES, range_chars).collect())) == expected
    assert alignment.align_tokenizers(spark.createDataFrame([], SCHEMA), BYTES, PIECES).count() == 0


@settings(max_examples=200, deadline=None)
@given(odd_texts, odd_texts, odd_texts)
def test_fragments_compose_in_any_order(one, two, three):
    known = alignment.aligner(BYTES, PIECES)
    parts = [known.fragment(text) for text in (one, two, three)]
    whole = known.fragment(one + two + three)
    assert known.compose(known.compose(*parts[:2]), parts[2]) == whole
    assert known.compose(parts[0], known.compose(*parts[1:])) == whole

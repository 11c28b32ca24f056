"""Corpus operators on small made-up rows, odd ones among them, against plain Python."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from silverline.llm import classifier, language_model, licenses, mixing, ngram_join, packing, quality_rules, sharding, token_files, vector_join
from silverline.llm.tokens import Encoder, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, position string, size string"


def words_of(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: null, empty, blank, one very long, repeated rows, near-copies and null ids."""
    rng = random.Random(3)
    vocabulary = [f"w{k}é" if k % 7 == 0 else f"Word{k}" for k in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(3, 200))) + "." for _ in range(60)]
    for k in range(20):
        copy = texts[k].split()
        copy[len(copy) // 2] = f"new{k}"
        texts.append(" ".join(copy))
    texts += [None, "", " \n\t", "one", "one two", "One TWO", "a b c d", " ".join(rng.choices(vocabulary, k=9000)), texts[5], texts[5]]
    found = [(k, text, ["x", "y", None][k % 3], "own", "own") for k, text in enumerate(texts)]
    return [*found, found[3], (None, "no id here", "y", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoder_gives_the_ids_of_whole_texts(rows):
    odd = ["  a  b\n\n c ", "it's 42's", "étude,", "a b  c", "...,x", "İx ΑΣ <|endoftext|>"]
    odd += ["a<|endoftext|>b", "one.  <|endoftext|> \n Two <|startoftext|><|endoftext|>", "<|endoftext|>", "<|endof text|> <|ENDOFTEXT|>"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder, whole = Encoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
        for text in [*odd, *(r[1] or "" for r in rows)]:
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode("<|endoftext|>"), "<u4").tolist() == [whole.token_to_id("<|endoftext|>")]


def test_packing_places_every_token_once(docs, rows, nothing):
    path = tokenizer_file("byte_bpe_50k.json")
    found = packing.pack_documents(docs, path, 256).toPandas()
    encoder = Encoder(path)
    assert found["length"].sum() == sum(len(encoder.encode(r[1])) // 4 + 1 for r in rows)
    ordered = found.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    assert ordered.groupby("sequence_id")["length"].sum().max() <= 256
    assert found["sequence_id"].nunique() <= -(-found["length"].sum() // 256) + 2
    assert (found[found["piece"] > 0]["length"] == 256).all()
    assert packing.pack_documents(nothing, path).count() == 0


def test_packing_search_keeps_all_pieces():
    counts = np.bincount(np.random.default_rng(1).integers(1, 101, 3000), minlength=101)
    best = packing.evolve([], counts, 100, 5)[0]
    held = Counter()
    for content, uses in best.items():
        assert sum(content) <= 100
        for length in content:
            held[length] += uses
    assert held == {k: n for k, n in enumerate(counts.tolist()) if n}


def test_quality_rules_count_like_plain_python(docs, rows, nothing):
    found = {r["doc_id"]: r for r in quality_rules.judge_documents(docs).collect()}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + i for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for i in range(3)}
        row = found[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
    assert quality_rules.keep_clean_documents(docs).columns == docs.columns
    assert quality_rules.judge_documents(nothing).count() == 0


def test_quality_rules_remove_lines_and_reject_what_loses_too_much(spark):
    good = " ".join(f"word{k}" for k in range(60)) + "."
    menu = " | ".join(f"page{k}" for k in range(90))
    table = spark.createDataFrame([(1, f"{good}\nClick here!"), (2, f"{good}\n{menu}")], "doc_id long, text string")
    assert [tuple(r) for r in quality_rules.keep_clean_documents(table).collect()] == [(1, good)]
    one = quality_rules._judge(pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": [f"{good}\nClick here!", f"{good}\n{menu}"]}))
    assert one.column("cleaned").to_pylist() == [good, good]
    assert one.column("kept").to_pylist() == [True, False]


def test_quality_rules_find_phrases_as_whole_words_only():
    good = " ".join(f"word{k}" for k in range(60)) + "."
    clean = ["The catalog in 1998 was short.", "They spread more seeds than before.", "All subscribers were told."]
    notices = ["Please log in.", "(Read more.)", "SUBSCRIBE!"]
    judged = quality_rules._judge(pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["\n".join([good, *clean, *notices])]}))
    assert judged.column("cleaned").to_pylist() == ["\n".join([good, *clean])]


def test_quality_rules_remove_menus_and_lines_without_an_end():
    good = " ".join(f"word{k}" for k in range(60)) + "."
    entries = [f"Page{k} about" for k in range(60)]
    menus = ["\n".join(entries), "\n\n".join(entries), " / ".join(entries), " · ".join(entries) + ".", "\n".join([*entries[:9], "Any questions?"])]
    wrapped = "The first line of a longer sentence goes\non in the next one, which ends in a\nthird line."
    cut = " ".join(["A sentence of six words ends."] * 2 + [f"Then{k} comes another." for k in range(9)]) + " And this one"
    clean = [wrapped, cut, "“Yes.”\n“No!”\n“Why?”\n“So.”", "他来了。"]
    texts = [*menus, *(f"{good}\n{x}" for x in [*menus, "A heading of some words"]), *(f"{good}\n\n{x}" for x in clean)]
    judged = quality_rules._judge(pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts}))
    cleaned = [x.strip() for x in judged.column("cleaned").to_pylist()]
    assert judged.column("kept").to_pylist()[:5] == [False] * 5
    assert cleaned == [""] * 5 + [good] * 6 + texts[11:]


def test_quality_rules_keep_cited_and_foreign_sentences():
    ends = [".[1]", ".[12][a]", ".²", '."[3]', ".**", "։", "؟", "।", "።", "! [4, 5]"]
    text = "\n".join(" ".join(f"w{k}x{n}" for k in range(16)) + end for n, end in enumerate(ends))
    menu = "\n".join(f"Page{k} [{k}]" for k in range(60))
    judged = quality_rules._judge(pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": [text, menu]}))
    assert judged.column("cleaned").to_pylist() == [text, ""]
    assert judged.column("kept").to_pylist() == [True, False]


def test_classifier_separates_held_out_texts(spark, nothing):
    rng = random.Random(5)
    texts = [(k, " ".join(rng.choices(["alpha", "beta", "gamma"], k=60)) if k % 2 else " ".join(f"x{rng.randint(0, 99)}##" for _ in range(60))) for k in range(200)]
    docs = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, float(k % 2)) for k in range(100)] + [(None, 1.0), (3, None)], "doc_id long, label double")
    scores = {r["doc_id"]: r["score"] for r in classifier.score_documents(docs, classifier.fit(docs, labels)).collect()}
    assert all((scores[k] > 0.5) == bool(k % 2) for k in range(100, 200))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 202
    assert set(classifier.score_texts(pa.array(["a b", None]), classifier.fit(docs, labels.limit(0)))) == {0.5}
    assert classifier.score_documents(nothing, np.zeros((1 << classifier.BITS) + 1)).count() == 0


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_ngram_join_finds_the_groups_of_brute_force(docs, rows, nothing, n, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        words = [w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
        sets[doc_id] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
    ids = [k for k in sets if k is not None]
    label = {k: k for k in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[k]] == label[k] for k in ids):
            break
    found = ngram_join.group_documents(docs, n, percent).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found if r["doc_id"] is not None} == {k: (len(sets[k]), label[k]) for k in ids}
    kept = ngram_join.keep_one_of_each(docs, n, percent).collect()
    assert sorted(r["doc_id"] for r in kept if r["doc_id"] is not None) == sorted(set(label.values()))
    assert ngram_join.group_documents(nothing).count() == 0


def test_vector_join_finds_close_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(150, 16))
    near = base[:60] + rng.normal(size=(60, 16)) * 0.02
    vectors = np.concatenate([base, near, base[:3], base[:1] * 2])
    found = [(k, v.tolist(), k % 2 if k < 150 else (k - 150) % 2 if k < 210 else (k - 210) % 2 if k < 213 else 0) for k, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0].tolist(), None), (904, [], 0), (905, [1.0, None], 0)]
    table = spark.createDataFrame(found + odd, "vec_id long, embedding array<double>, label int")
    result = {r["vec_id"]: r for r in vector_join.link_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in found])
    close = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    wanted, got = close.sum(1) - 1, np.array([result[k]["n_links"] for k in range(len(found))])
    assert (got <= wanted).all() and got.sum() >= 0.9 * wanted.sum()
    assert all(result[k]["n_links"] == 0 and result[k]["kept"] for k, *_ in odd)
    assert vector_join.link_vectors(table.limit(0)).count() == 0


def test_vector_join_leaves_out_no_pair(spark):
    rng = np.random.default_rng(3)
    one, other = rng.normal(size=(2, 400, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.801 * one + np.sqrt(1 - 0.801**2) * other  # too far apart to share a filter for certain
    rows = [(2 * k + j, v.tolist(), k % 2) for k, pair in enumerate(zip(one, near, strict=True)) for j, v in enumerate(pair)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vector_join.link_vectors(table, cosine=0.8).collect()
    assert [r for r in found if (r["n_links"], r["component_id"]) != (1, r["vec_id"] // 2 * 2)] == []


def test_vector_join_follows_chains_of_links(spark):
    turns = np.radians(10 * np.arange(30))  # each is close to the one before and the one after
    rows = [(k, [float(np.cos(t)), float(np.sin(t))], 0) for k, t in enumerate(turns)]
    found = vector_join.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {k: (1 if k in (0, 29) else 2, 0) for k in range(30)}


@pytest.mark.parametrize("size", [3, 4, 8, 16, 64])
def test_close_vectors_of_any_length_share_a_filter(size):
    rng = np.random.default_rng(size)
    one, other = rng.normal(size=(2, 300, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.981 * one + np.sqrt(1 - 0.981**2) * other
    codes = [vector_join.Caps(size, 10_000, code) for code in range(vector_join.CODES)]
    shared = [any(len(np.intersect1d(code.decode(a), code.decode(b))) for code in codes) for a, b in zip(one, near, strict=True)]
    assert np.mean(shared) >= 0.98
    assert np.mean([sum(len(code.decode(a)) for code in codes) for a in one]) < 250


def test_licence_expressions():
    def read(expression):
        return licenses.evaluate(licenses.to_postfix(expression))[0]

    assert licenses.to_postfix("MIT OR (GPL-2.0 WITH Classpath AND Apache-2.0) */") == ["mit", "gpl-2.0", "classpath", "with", "apache-2.0", "and", "or"]
    assert read("MIT or GPL-2.0") == licenses.freedom("mit") and read("MIT and GPL-2.0") == licenses.freedom("gpl")
    assert read("") == 0 and read("((MIT") == licenses.freedom("mit") and read("MIT and") == licenses.freedom("mit")


def test_licence_scan_places(spark, nothing):
    text = "Copyright. ALL rights   reserved, CC BY-NC 4.0; CC-BY cc by"
    row = licenses.scan_licenses(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row[0]["n_base"], row[0]["first_word"], row[0]["last_word"], row[0]["base_labels"]) == (4, 1, 11, "cc-by,reserved")
    assert (row[1]["n_words"], row[1]["first_word"], row[1]["labels"]) == (0, None, "")
    assert licenses.scan_licenses(nothing).count() == 0


@pytest.mark.parametrize(
    ("notice", "label"),
    [
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose", "isc"),
        ("Creative Commons Attribution-NonCommercial 4.0", "cc-by-nc"),
        ("Creative Commons Attribution-ShareAlike 3.0", "cc-by-sa"),
        ("Creative Commons Attribution 4.0", "cc-by"),
    ],
)
def test_licence_notices_without_a_short_name(notice, label):
    found = licenses.scan_text(f"Some text.\n{notice} and so on".encode())
    assert found[5:7] == (label, licenses.freedom(label))


def test_licence_places_match_plain_python():
    rng = random.Random(6)
    parts = ["cc", "BY", "by", "General", "public", "license", "all", "rights", "Reserved", "sa", "é", "x1", *licenses.BASE_PHRASES]
    for _ in range(300):
        text = "".join(rng.choice(parts) + rng.choice([" ", " ", "-", "\n", ", ", "", "_"]) for _ in range(rng.randint(0, 40)))
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(k, label) for k in range(len(found)) for phrase, label in licenses.BASE_PHRASES.items() if found[k : k + phrase.count(" ") + 1] == phrase.split()]
        starts = [k for k, _ in places]
        wanted = (len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
        assert licenses.scan_text(text.encode())[:5] == wanted


def test_token_files_round_trip(docs, rows, nothing, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    files = token_files.write_token_files(docs, str(tmp_path / "all"), path)
    found = token_files.read_token_files(files, str(tmp_path / "all")).orderBy("start").collect()
    encoder = Encoder(path)
    wanted = sorted((r[0] is not None, r[0] or 0, [*np.frombuffer(encoder.encode(r[1]), "<u4").tolist(), 2]) for r in rows)
    assert sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["ids"]) for r in found) == wanted
    assert [r["start"] for r in found] == np.cumsum([0, *(len(r["ids"]) for r in found)])[:-1].tolist()
    sums = {r["start"]: r["ids_crc32"] for r in token_files.summarize_token_files(files, str(tmp_path / "all")).collect()}
    assert all(sums[r["start"]] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in found)
    empty = token_files.write_token_files(nothing, str(tmp_path / "none"), path)
    assert token_files.read_token_files(empty, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 1000, 4097])
def test_permutation_is_one_to_one(size):
    permutation = sharding.Permutation(size, seed=4)
    places = permutation.forward(np.arange(size))
    assert sorted(places.tolist()) == list(range(size))
    assert permutation.backward(places).tolist() == list(range(size))


def test_shards_are_even_and_repeatable(docs, rows, nothing):
    narrow = docs.select("doc_id", "text")
    first = sharding.assign_shards(narrow, ["doc_id", "text"]).toPandas()
    sizes = first.groupby("shard")["slot"].agg(["count", "max"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["count"] == sizes["max"] + 1).all()
    again = sharding.assign_shards(narrow.repartition(5), ["doc_id", "text"]).toPandas()
    assert sorted(map(str, first.values.tolist())) == sorted(map(str, again.values.tolist()))
    assert sharding.assign_shards(nothing.select("doc_id"), ["doc_id"]).count() == 0


def test_water_filling_respects_caps(spark):
    sources = spark.createDataFrame([("a", 10, 8.0), ("b", 100, 1.0), ("c", 90, 1.0)], "source string, source_size long, weight double")
    targets = {r["source"]: r["target"] for r in mixing.water_fill(sources, 3).collect()}
    assert targets == pytest.approx({"a": 30, "b": 85, "c": 85})


def test_mixture_takes_its_targets(docs, rows, nothing):
    sizes = mixing.measured(docs)
    plan = {r["source"]: r for r in mixing.plan_mixture(sizes, mixing.cyclic_weights(sizes)).collect()}
    assert sum(r["target"] for r in plan.values()) == pytest.approx(sum(len(words_of(r[1])) for r in rows))
    taken = Counter()
    for row in mixing.mix_documents(docs).collect():
        taken[row["source"]] += len(words_of(row["text"]))
    assert all(abs(taken[source] - row["target"]) <= 2 for source, row in plan.items())
    assert mixing.mix_documents(nothing).count() == 0


def test_language_model_prefers_seen_text(spark, nothing):
    texts = [(k, "the cat sat on the mat", True) for k in range(30)] + [(90, "the cat sat", False), (91, "sat cat the", False), (92, None, False), (93, "unseen", False)]
    found = {r["doc_id"]: r for r in language_model.score_documents(spark.createDataFrame(texts, "doc_id long, text string, learn boolean")).collect()}
    assert found[90]["score"] > found[91]["score"] and found[90]["base_score"] == pytest.approx(found[91]["base_score"])
    assert (found[92]["n_tokens"], found[93]["n_known"], found[0]["train_tokens"]) == (1, 1, 210)
    assert language_model.score_documents(nothing.selectExpr("doc_id", "text", "true as learn")).count() == 0


def test_unknown_words_are_no_likelier_than_rare_ones(spark):
    prose = "the cat sat on the mat"
    texts = [*[(k, prose, True) for k in range(30)], (40, " ".join(f"rare{k}" for k in range(50)), True)]
    texts += [(90, prose, False), (91, "za zb zc zd ze zf", False), (92, "the rare7", False), (93, "the zg", False)]
    found = {r["doc_id"]: r["score"] for r in language_model.score_documents(spark.createDataFrame(texts, "doc_id long, text string, learn boolean")).collect()}
    assert found[90] > found[91] and found[92] >= found[93]


def test_language_model_learns_from_two_words_before(spark):
    texts = [(1, "old red car", True), (2, "new red bus", True), (3, "old red car", False), (4, "old red bus", False)]
    found = {r["doc_id"]: r["score"] for r in language_model.score_documents(spark.createDataFrame(texts, "doc_id long, text string, learn boolean")).collect()}
    assert found[3] > found[4] + 1e-6


@pytest.fixture(scope="module", params=["short", "mixed"])
def clashing(spark, request):
    """Made-up rows in one partition, with columns named like those that the operators
    use: only null, blank and tiny texts, or a long text and its copy besides."""
    texts = [None, "", " ", "one", "one", "two words"]
    if request.param == "mixed":
        texts += [" ".join(f"w{k}" for k in range(300)), " ".join(f"w{k}" for k in range(299))]
    extra = "size rank target epochs edge label score node component_id kept n_words position shard length start block _id _hash _rows _source"
    names = extra.split()
    schema = "doc_id long, text string, source string, n_chars long, " + ", ".join(f"{name} string" for name in names)
    return spark.createDataFrame([(k, text, "s", len(text or ""), *names) for k, text in enumerate(texts)], schema).coalesce(1)


def test_operators_take_tiny_texts_and_clashing_columns(spark, clashing, tmp_path):
    rows, path = clashing.count(), tokenizer_file("byte_bpe_50k.json")
    weights = classifier.fit(clashing, spark.createDataFrame([(3, 1.0), (5, 0.0)], "doc_id long, label double"))
    files = token_files.write_token_files(clashing, str(tmp_path), path)
    whole = [
        packing.pack_documents(clashing, path),
        quality_rules.judge_documents(clashing),
        classifier.score_documents(clashing, weights),
        ngram_join.group_documents(clashing),
        licenses.scan_licenses(clashing),
        token_files.summarize_token_files(files, str(tmp_path)),
        sharding.assign_shards(clashing, ["doc_id"]),
        mixing.measured(clashing),
        language_model.score_documents(clashing.selectExpr("*", "true as learn")),
    ]
    assert [found.count() for found in whole] == [rows] * len(whole)
    kept = [
        quality_rules.keep_clean_documents(clashing),
        classifier.keep_good_documents(clashing, weights),
        ngram_join.keep_one_of_each(clashing),
        mixing.mix_documents(clashing),
    ]
    for found in kept:
        assert found.columns == clashing.columns
        assert all(row["size"] == "size" and row["_rows"] == "_rows" for row in found.collect())
    assert sorted(row["doc_id"] for row in kept[2].collect()) == [0, 1, 2, 3, 5, 6][: 5 + (rows > 6)]

"""Suggested spellings against a comparison of all pairs, on place names made up for the test."""

import random
from collections import Counter

import pytest

from silverline.operators import spelling
from silverline.plans.silver import raw_to_silver_customer
from silverline.plans.silver_reports import correct_place_names
from test_matching import edits


def by_hand(counts):
    found = set()
    for (column, text), n in counts.items():
        near = [
            (edits(text.lower(), other.lower()), -m, other)
            for (other_column, other), m in counts.items()
            if other_column == column and m >= 5 * n and edits(text.lower(), other.lower()) <= len(text) // 4
        ]
        if near:
            distance, _, other = min(near)
            found.add((column, text, n, other, distance))
    return found


def test_suggestions_match_all_pairs(spark):
    rng = random.Random(4)
    letters = "abcdeéłß İ"
    names = ["".join(rng.choices(letters, k=rng.choice([1, 2, 3, 4, 5, 7, 8, 11, 12, 17, 30]))) for _ in range(60)]
    counts = Counter({("city", name): rng.choice([5, 20, 60]) for name in names})
    for name in names:
        for _ in range(4):  # misspelt copies with up to a third of their letters changed
            text = list(name)
            for _ in range(rng.randint(0, 1 + len(name) // 3)):
                at = rng.randrange(len(text) + 1)
                text[at : at + rng.randint(0, 1)] = rng.choice(["", rng.choice(letters)])
            counts["city", rng.choice([str, str.upper])("".join(text)) or "a"] += rng.randint(1, 4)
    counts.update({("country", names[0]): 1, ("country", names[0].upper() + "x"): 4, ("country", "Chile"): 5, ("country", "chile"): 1, ("country", "Chil"): 1})
    rows = [(*key, n) for key, n in counts.items()]
    found = spelling.suggest_spellings(spark.createDataFrame(rows, "column_name string, spelling string, customers long").repartition(3))
    wanted = by_hand(counts)
    assert len(wanted) > 50
    assert sorted(tuple(r) for r in found.collect()) == sorted(wanted)
    assert spelling.suggest_spellings(found.select("column_name", "spelling", "customers").limit(0)).count() == 0


def test_unknown_and_missing_values_are_no_spellings(spark):
    df = spark.createDataFrame([("Oslo", "Norway"), ("Oslo", None), ("", "Unknown")], "city string, country string")
    assert {tuple(r) for r in spelling.spelling_counts(df, ["city", "country"], ["", "Unknown"]).collect()} == {("city", "Oslo", 2), ("country", "Norway", 1)}


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_place_names_of_the_silver_table(spark, data_root, tables):
    silver = raw_to_silver_customer(spark, f"{data_root}/{tables}").select("city", "country").collect()
    counts = Counter((column, row[column]) for row in silver for column in ("city", "country") if row[column] not in ("", "Unknown"))
    assert {tuple(r) for r in correct_place_names(spark, f"{data_root}/{tables}").collect()} == by_hand(counts)

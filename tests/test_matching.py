"""Record linkage on customers made up for the test."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from silverline.operators import matching
from silverline.schemas import SILVER_SCHEMA

T = dt.datetime(2024, 1, 1)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def made_up_customers():
    rng = random.Random(2)
    parts = ["al", "bor", "cim", "dun", "el", "fra", "gil", "hov", "ist", "jol"]

    def word(n):
        return "".join(rng.choices(parts, k=n)).capitalize()

    rows = [(k, f"m{k}@x.io", f"5550000{k}", f"{rng.randint(1, 999)} {word(3)} Street", f"City{k % 4}", "Norway", T, f"{word(2)} {word(3)}") for k in range(150)]
    again = []
    for k, _, _, address, city, country, _, name in rows[:60]:  # the same person with a mistake in each text
        again.append((1000 + k, "Unknown", "", address[:-1].upper(), city, ["Norway", "Unknown", "Chile"][k % 3], T, name[0] + name[2:]))
    again.append((2000, rows[3][1], "", *rows[3][3:]))  # shares an e-mail
    again += [(2001, "Unknown", "", "Unknown", "City1", "Norway", T, rows[1][7]), (2002, "", "", rows[1][3], "City1", "Norway", T, "Unknown Unknown")]
    again += [(2003, "", "", rows[8][3], "City0", "Norway", T, "Someone Else"), (2004, "", "", "", "", "", T, "")]
    return rows + again


def test_pairs_and_agreements_match_plain_python(spark):
    rows = made_up_customers()
    usable = [[r[0], *(r[i].strip().lower() for i in (7, 3, 4, 5)), r[1], r[2]] for r in rows if r[3] not in ("", "Unknown") and r[7] not in ("", "Unknown Unknown")]
    expected = Counter()
    for a, b in combinations(usable, 2):
        name = a[1][:2] == b[1][:2] or a[1][-2:] == b[1][-2:]
        address = a[2][:8] == b[2][:8] or a[2][-8:] == b[2][-8:]
        contact = (a[5] == b[5] and a[5] not in ("", "Unknown")) or (a[6] == b[6] and a[6] != "")
        if name and address and a[3] == b[3] and not contact:
            country = -1 if "unknown" in (a[4], b[4]) else int(a[4] != b[4])
            expected[(a[0], b[0], min(edits(a[1], b[1]), 3), min(edits(a[2], b[2]), 3), 0, country)] += 1
    silver = spark.createDataFrame(rows, SILVER_SCHEMA)
    assert Counter(map(tuple, matching.candidate_pairs(matching.comparable(silver)).collect())) == expected


def test_second_registrations_are_found(spark):
    rows = made_up_customers()
    found = {(r[0], r[1]): r[2] for r in matching.similar_customers(spark.createDataFrame(rows, SILVER_SCHEMA)).collect()}
    assert found.keys() == {(k, 1000 + k) for k in range(60)} | {(1003, 2000)}
    assert all(0.5 <= chance <= 1 for chance in found.values())
    assert matching.similar_customers(spark.createDataFrame([], SILVER_SCHEMA)).count() == 0


def test_learning_recovers_the_mixture_it_was_given():
    rng = random.Random(7)
    same, other = [[0.7, 0.2, 0.08, 0.02], [0.6, 0.3, 0.05, 0.05], [0.95, 0.05], [0.8, 0.2]], [[0.01, 0.01, 0.02, 0.96]] * 2 + [[0.1, 0.9], [0.3, 0.7]]

    def draw(chances):
        return tuple(rng.choices(range(len(c)), c)[0] for c in chances)

    truth, seen = Counter(), Counter()
    for _ in range(40_000):
        is_one = rng.random() < 0.2
        combination = draw(same if is_one else other)
        seen[combination] += 1
        truth[combination] += is_one
    found = matching.learn_probabilities(seen, Counter(draw(other) for _ in range(40_000)), sum(seen.values()))
    assert sum(abs(found[c] * n - truth[c]) for c, n in seen.items()) < 0.02 * sum(seen.values())
    assert matching.learn_probabilities({}, {}, 1) == {}

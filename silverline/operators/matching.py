"""Finding customers who are probably one person from nearly equal names and addresses.

Record linkage after Fellegi and Sunter: how closely two customers agree in a column
counts by how much likelier that agreement is for one person than for two. The chance
for two persons comes from customers paired at random, and the one for one person, with
the share of such pairs, is learned without labels by expectation-maximisation. Only
how often each combination of agreements occurs is needed, a table of bounded size.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.functions import cleaning as fc
from silverline.session import ensure_checkpoint_dir

KEY = "customer_id"
#: Characters at either end of a name and an address. Candidates share one end of each
#: and the city, so a single mistake in each hides no pair that is long enough.
NAME_END, ADDRESS_END = 2, 8
#: More edits between two texts count alike.
MAX_EDITS = 2
#: Agreement of a value that one of the two lacks; it counts neither way.
MISSING = -1
COMPARED = {"full_name": MAX_EDITS + 2, "address": MAX_EDITS + 2, "city": 2, "country": 2}
ROUNDS = 50


def _known(value: Column) -> Column:
    return ~value.isin(fc.UNKNOWN, "")


def comparable(silver: DataFrame) -> DataFrame:
    """The customers with a name and an address, as ``one`` with lower-cased text and linking contacts."""
    text = {c: F.lower(F.trim(c)) for c in COMPARED}
    usable = silver.where(_known(F.trim("address")) & _known(F.trim("full_name")) & (F.trim("full_name") != F.lit(f"{fc.UNKNOWN} {fc.UNKNOWN}")))
    email = F.when(_known(F.col("email")), F.col("email")).alias("email")
    phone = F.when(fc.ascii_digit_count(F.col("phone")) >= 7, F.col("phone")).alias("phone")
    return usable.select(F.struct(F.col(KEY).cast("long").alias(KEY), *[v.alias(c) for c, v in text.items()], email, phone).alias("one"))


def _ends(one: Column) -> list[Column]:
    """What a candidate has to share: an end of the name with an end of the address, in one city."""
    name, address = one["full_name"], one["address"]
    return [
        F.concat_ws("\n", F.lit(str(k)), a, b, one["city"])
        for k, (a, b) in enumerate(
            (a, b)
            for a in (F.left(name, F.lit(NAME_END)), F.right(name, F.lit(NAME_END)))
            for b in (F.left(address, F.lit(ADDRESS_END)), F.right(address, F.lit(ADDRESS_END)))
        )
    ]


def _agreements(one: Column, other: Column) -> list[Column]:
    """For each compared column the edits, cut off above MAX_EDITS, or whether two names of places differ."""
    out = []
    for c, levels in COMPARED.items():
        a, b = one[c], other[c]
        if levels > 2:
            edits = F.levenshtein(a, b, MAX_EDITS)
            level = F.when(edits < 0, F.lit(MAX_EDITS + 1)).otherwise(edits)
        else:
            level = F.when(~_known(F.initcap(a)) | ~_known(F.initcap(b)), F.lit(MISSING)).otherwise((a != b).cast("int"))
        out.append(level.alias(f"_{c}"))
    return out


def candidate_pairs(customers: DataFrame) -> DataFrame:
    """Pairs of ``comparable`` customers that share a city, an end of the name and an end
    of the address but no contact, each once, with their agreements."""
    keyed = customers.select("one", F.posexplode(F.array(*_ends(F.col("one")))).alias("which", "end"))
    other = keyed.select(F.col("one").alias("other"), "end")
    pairs = keyed.join(other, "end").where(F.col("one")[KEY] < F.col("other")[KEY])
    one, two = F.col("one"), F.col("other")
    # A pair may share several ends; the first counts.
    first = F.array_position(F.zip_with(F.array(*_ends(one)), F.array(*_ends(two)), lambda a, b: a == b), True) - 1
    contact = F.coalesce(one["email"] == two["email"], F.lit(False)) | F.coalesce(one["phone"] == two["phone"], F.lit(False))
    pairs = pairs.where((first == F.col("which")) & ~contact)
    return pairs.select(one[KEY].alias("customer_a"), two[KEY].alias("customer_b"), *_agreements(one, two))


def random_pairs(customers: DataFrame, total: int) -> DataFrame:
    """The agreements of about half as many pairs as there are customers, put together by hashes of their keys."""
    drawn = customers.withColumn("_draw", F.pmod(F.xxhash64(F.col("one")[KEY]), F.lit(total)))
    other = drawn.select(F.col("one").alias("other"), "_draw")
    pairs = drawn.join(other, "_draw").where(F.col("one")[KEY] < F.col("other")[KEY])
    return pairs.select(*_agreements(F.col("one"), F.col("other")))


def _combinations(pairs: DataFrame) -> dict[tuple, int]:
    """How often each combination of agreements occurs; there are at most 144."""
    columns = [f"_{c}" for c in COMPARED]
    return {tuple(row[:-1]): row[-1] for row in pairs.groupBy(*columns).count().collect()}


def learn_probabilities(candidates: Mapping[tuple, int], by_chance: Mapping[tuple, int], all_pairs: float) -> dict[tuple, float]:
    """For each combination among the candidates, the probability that such a pair is one person.

    Starts from agreement being likely for one person. Pairs that are no candidates
    count as two persons, so the share of matches is one of all pairs.
    """
    levels = list(COMPARED.values())
    other = [[0.5] * n for n in levels]  # half a pair more for each level, so that nothing is impossible
    for combination, n in by_chance.items():
        for column, level in enumerate(combination):
            if level != MISSING:
                other[column][level] += n
    other = [[x / sum(column) for x in column] for column in other]
    same = [[(0.9 if level == 0 else 0.1 / (n - 1)) if n == 2 else [0.5, 0.3, 0.15, 0.05][level] for level in range(n)] for n in levels]
    share, found = min(0.5, sum(candidates.values()) / 2 / all_pairs) if candidates else 0.0, {}
    for _ in range(ROUNDS):
        for combination in candidates:
            known = [(column, level) for column, level in enumerate(combination) if level != MISSING]
            one = share * prod(same[column][level] for column, level in known)
            two = (1 - share) * prod(other[column][level] for column, level in known)
            found[combination] = one / (one + two)
        weight = {combination: n * found[combination] for combination, n in candidates.items()}
        share = min(0.5, sum(weight.values()) / all_pairs)
        for column, n in enumerate(levels):
            counts = [0.5 + sum(x for combination, x in weight.items() if combination[column] == level) for level in range(n)]
            same[column] = [x / sum(counts) for x in counts]
    return found


def similar_customers(silver: DataFrame, least: float = 0.5) -> DataFrame:
    """(customer_a, customer_b, match_probability): pairs that are one person with a
    probability of at least ``least``, without those that share an e-mail or phone.

    Customers without a name or an address are in no pair, nor are two in different
    cities. Case and outer spaces don't matter.
    """
    ensure_checkpoint_dir(silver.sparkSession)
    customers = comparable(silver).checkpoint()
    total = customers.count()
    pairs = candidate_pairs(customers).checkpoint()
    chances = learn_probabilities(_combinations(pairs), _combinations(random_pairs(customers, max(total, 1))), max(total * (total - 1) / 2, 1))
    columns = [f"_{c}" for c in COMPARED]
    likely = [(*combination, chance) for combination, chance in chances.items() if chance >= least]
    table = silver.sparkSession.createDataFrame(likely, ", ".join(f"{c} int" for c in columns) + ", match_probability double")
    return pairs.join(F.broadcast(table), columns).select("customer_a", "customer_b", "match_probability")

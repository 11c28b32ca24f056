"""Mixing sources to target weights.

Each source gets a share of the mixture by its weight, but no more than a set
number of epochs of what it has. Capped water-filling clamps the sources above
that limit and shares their excess among the others, by weight, until none is
above. A source then contributes whole repetitions of its documents and a
seeded sample for the fraction left. Everything is DataFrame expressions: sums
per source, and a threshold per source that each document is compared with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.llm.storage import numbered, stored
from silverline.sources.tables import read_table

MAX_EPOCHS = 3
SEED = 17
#: A document's seeded rank has this many digits of this many bits; the sample's
#: edge is found digit by digit, so no step sorts the documents of a source.
DIGITS, DIGIT_BITS = 4, 12

#: Between words, and at the end of each word.
NO_WORDS = r"[\x20\x09-\x0D]+"
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def count_words(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), NO_WORDS), lambda word: word != ""))


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``, summing to all sizes.

    Every round clamps the sources whose share is above ``max_epochs`` times their
    size and shares the rest anew; only sums come to the driver. A source without
    weight gets nothing. Weights that leave no source open end it early: the
    targets then sum to what the caps allow.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(level) >= limit
        state = sources.agg(
            F.sum(F.when(above, limit).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(above, 0.0).otherwise(F.col("weight"))).alias("open"),
            F.count(F.when(above, 1)).alias("clamped"),
        ).first()
        if state["clamped"] == clamped or not state["open"]:
            break
        level, clamped = (total - state["fixed"]) / state["open"], state["clamped"]
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))


def _sample_edges(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rank at which each source's sample ends.

    ``docs`` has source, rank and size; ``wanted`` source and ``missing`` (words to
    sample). Returns source, ``edge`` and ``edge_share``: documents of a lower rank
    are in the sample, those at the edge with this share of their words.
    """
    edges = wanted.withColumn("edge", F.lit(0).cast("long"))
    for digit in range(DIGITS):
        shift = (DIGITS - 1 - digit) * DIGIT_BITS
        prefix = F.shiftright("rank", shift)
        inside = docs.join(edges, docs["source"].eqNullSafe(edges["source"]) & (F.shiftright("rank", shift + DIGIT_BITS) == edges["edge"]))
        buckets = inside.groupBy(edges["source"], "missing", prefix.alias("edge")).agg(F.sum("size").alias("n"))
        before = F.sum("n").over(Window.partitionBy("source").orderBy("edge").rowsBetween(Window.unboundedPreceding, -1))
        left = buckets.withColumn("missing", F.col("missing") - F.coalesce(before, F.lit(0)))
        edges = stored(left.where((F.col("missing") > 0) & (F.col("missing") <= F.col("n"))), "mix-edges").select("source", "missing", "edge", "n")
        share = edges.select("source", "edge", (F.col("missing") / F.col("n")).alias("edge_share"))
        edges = edges.drop("n")
    return share


def plan_mixture(docs: DataFrame, weights: DataFrame, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, ``epochs`` (whole
    repetitions) and the sample's ``edge`` and ``edge_share`` (null without one).

    ``docs`` has source, rank (see ``seeded_rank``) and size, ``weights`` source and
    weight. Null is a source like others. Sources without words get a target of 0.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    shares = weights.select(F.col("source").alias("_source"), "weight")
    sources = stored(sizes.join(shares, sizes["source"].eqNullSafe(shares["_source"])).drop("_source"), "mix-sources")
    missing = F.round("target").cast("long") - F.col("epochs") * F.col("source_size")
    sources = stored(
        water_fill(sources, max_epochs)
        .withColumn("epochs", F.coalesce(F.floor(F.try_divide(F.round("target"), "source_size")), F.lit(0)))
        .withColumn("missing", missing),
        "mix-targets",
    )
    edges = _sample_edges(docs, sources.where("missing > 0").select("source", "missing"))
    edges = edges.withColumnRenamed("source", "_source")
    return stored(sources.join(edges, sources["source"].eqNullSafe(edges["_source"]), "left").drop("_source", "missing", "weight"), "mix-plan")


def seeded_rank(*columns: Column, seed: int = SEED) -> Column:
    """A document's place in the random order that samples are taken in."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - DIGITS * DIGIT_BITS)


def taken_words() -> Column:
    """Words that the mixture takes of a document, from its size, rank and its source's plan."""
    sampled = F.when(F.col("rank") < F.col("edge"), F.col("size")).when(
        F.col("rank") == F.col("edge"), F.round(F.col("size") * F.col("edge_share"))
    )
    return (F.col("epochs") * F.col("size") + F.coalesce(sampled, F.lit(0))).cast("long")


def cyclic_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, 3, repeating, for the sources in code-point order; null comes last."""
    sources = docs.select("source").distinct()
    placed = numbered(sources, [F.col("source").asc_nulls_last()], "mix-order")
    return placed.select("source", (F.col("position") % cycle + 1).cast("double").alias("weight"))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, source, size and rank of every document, stored once for all steps."""
    return stored(docs.select("doc_id", "source", count_words(F.col("text")).cast("long").alias("size"), seeded_rank(F.col("doc_id"), F.col("text")).alias("rank")), "mix-sizes")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixture itself: rows of ``docs``, repeated as often as the mixture takes them.

    At the edge of a source's sample a text is cut to the words still wanted.
    ``n_chars``, where there, follows the text. Documents without words are left
    out, as no target counts them.
    """
    sizes = measured(docs)
    plan = plan_mixture(sizes, cyclic_weights(sizes)).withColumnRenamed("source", "_source")
    # Whole rows travel as one column, so that no column of docs clashes with those of the plan.
    ranked = docs.select(F.struct("*").alias("_row"), count_words(F.col("text")).alias("size"), seeded_rank(F.col("doc_id"), F.col("text")).alias("rank"))
    taken = ranked.join(plan, F.col("_row.source").eqNullSafe(F.col("_source"))).withColumn("_taken", taken_words()).where("_taken > 0")
    whole = F.floor(F.col("_taken") / F.col("size")).cast("int")
    part = (F.col("_taken") % F.col("size")).cast("int")
    copies = F.concat(F.array_repeat(F.col("size"), whole), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<int>")))
    whole_text = F.col("_row.text")
    cut = F.array_join(F.slice(F.split(whole_text, WORD_END), F.lit(1), F.col("_words")), "")
    mixed = taken.withColumn("_words", F.explode(copies)).withColumn("_text", F.when(F.col("_words") < F.col("size"), cut).otherwise(whole_text))
    changed = F.col("_row").withField("text", F.col("_text"))
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length("_text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(changed.alias("_row")).select("_row.*")


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mixture of the sources takes."""
    docs = measured(read_table(spark, tables_dir, "documents"))
    plan = plan_mixture(docs, cyclic_weights(docs)).withColumnRenamed("source", "_source")
    return docs.join(plan, docs["source"].eqNullSafe(plan["_source"])).select("doc_id", "size", "source_size", "target", taken_words().alias("taken"))

"""Likely spellings for misspelt values, by how often each spelling is used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A misspelt value may have one edit for so many of its characters.
CHARACTERS_PER_EDIT = 4
#: The suggested spelling is used at least so many times as often.
TIMES_AS_COMMON = 5
#: Longest piece of a spelling that is looked up.
PIECE = 4


def spelling_counts(df: DataFrame, columns: list[str], ignored: list[str]) -> DataFrame:
    """``column_name``, ``spelling`` and ``customers`` (rows) for each distinct value of
    the columns; NULL and the ``ignored`` values are left out."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns])
    spellings = df.select(F.explode(values).alias("value")).select("value.*").where(~F.col("spelling").isin(ignored))
    return spellings.groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("customers"))


def suggest_spellings(counts: DataFrame) -> DataFrame:
    """One row for each misspelt spelling of ``counts``, with the ``suggestion`` and its ``edits``.

    Edits are counted between lower-cased texts. Of several common spellings near
    enough, the one with the fewest edits is suggested, then the most common.

    Spellings aren't compared with one another. A text with at most k edits, cut into
    more than k pieces, has a piece without an edit, which stands in the other
    spelling at most k characters away. So the pieces, at each such place, are joined
    with the short parts of the common spellings, and only what meets is compared.
    """
    folded = counts.withColumns(
        {"folded": F.lower("spelling"), "allowed": F.floor(F.char_length("spelling") / CHARACTERS_PER_EDIT).cast("int")}
    ).withColumn("size", F.char_length("folded"))

    pieces = F.greatest(F.col("allowed") + 1, F.ceil(F.col("size") / PIECE).cast("int"))
    start, end = (F.floor((F.col("piece") + k) * F.col("size") / F.col("pieces")).cast("int") for k in (0, 1))
    rare = (
        folded.withColumn("pieces", pieces)
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .withColumns({"start": start, "part": F.substring("folded", start + 1, end - start)})
        .withColumn("place", F.explode(F.sequence(F.greatest(F.lit(0), F.col("start") - F.col("allowed")), F.col("start") + F.col("allowed"))))
        .select("column_name", "spelling", "customers", "folded", "size", "allowed", "part", "place")
    )
    common = (
        folded.where(F.col("customers") >= TIMES_AS_COMMON)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("size") - 1)))
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.least(F.lit(PIECE), F.col("size") - F.col("place")))))
        .select(
            "column_name",
            F.substring("folded", F.col("place") + 1, F.col("length")).alias("part"),
            "place",
            F.col("spelling").alias("suggestion"),
            F.col("folded").alias("other"),
            F.col("size").alias("other_size"),
            F.col("customers").alias("other_customers"),
        )
    )
    near = (F.col("other_customers") >= TIMES_AS_COMMON * F.col("customers")) & (F.abs(F.col("size") - F.col("other_size")) <= F.col("allowed"))
    pairs = rare.join(common, ["column_name", "part", "place"]).where(near).withColumn("edits", F.levenshtein("folded", "other"))
    best = F.min(F.struct("edits", -F.col("other_customers"), "suggestion"))
    return (
        pairs.where("edits <= allowed")
        .groupBy("column_name", "spelling", "customers")
        .agg(best.alias("best"))
        .select("column_name", "spelling", "customers", "best.suggestion", "best.edits")
    )

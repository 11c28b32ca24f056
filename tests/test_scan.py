"""ordered_scan equals plain per-key windows, also when keys span partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from silverline.operators.scan import ordered_scan


@pytest.mark.parametrize("partitions", [1, 7, 31])
def test_matches_windows(spark, partitions):
    rnd = random.Random(partitions)
    # Random rows made up for the test, with one very large key.
    rows = [(1, t, rnd.choice([None, "a", "b"]), rnd.randrange(5)) for t in range(4000)]
    rows += [(k, t, rnd.choice([None, "x"]), rnd.randrange(5)) for k in range(2, 300) for t in range(rnd.randrange(1, 6))]
    df = spark.createDataFrame(rows, "k long, t long, v string, n long")
    got = ordered_scan(df, ["k"], [F.col("t").desc()], lag_cols=["v"], lead_cols=["t"], sum_cols=["n"], partitions=partitions)
    w = Window.partitionBy("k").orderBy(F.col("t").desc())
    expected = df.select(
        "k", "t", "v", "n",
        F.lag("v").over(w).alias("prev_v"),
        F.lead("t").over(w).alias("next_t"),
        F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("sum_before_n"),
        (F.row_number().over(w) == 1).alias("is_first"),
    )
    cols = ["k", "t", "v", "n", "prev_v", "next_t", "sum_before_n", "is_first"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, expected.select(*cols).collect()))


def test_composite_keys(spark):
    rows = [(1, d, s, 1) for d in range(3) for s in range(500)] + [(2, 0, 0, 5)]
    df = spark.createDataFrame(rows, "k long, d long, s long, n long")
    got = ordered_scan(df, ["k", "d"], [F.col("s").asc()], sum_cols=["n"], partitions=9)
    w = Window.partitionBy("k", "d").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select("k", "d", "s", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("sum_before_n"))
    assert sorted(map(tuple, got.select("k", "d", "s", "sum_before_n").collect())) == sorted(map(tuple, expected.collect()))

"""Golden rows for each rule of the silver job."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from silverline.plans.silver import raw_to_silver
from silverline.schemas import RAW_CUSTOMER_SCHEMA

D24 = dt.datetime(2024, 1, 1)
D23 = dt.datetime(2023, 1, 1)

# Input rows (customer_id, first, last, email, phone, address, city, country, created_at),
# made up for the test.
CASES = [
    ("standardize", [1, " Ada ", " Byron ", " ADA@Example.COM ", " +1-555-0001 ", " 1 Elm ", " Paris ", " Japan ", D24],
     [1, "ada@example.com", "+15550001", "1 Elm", "Paris", "Japan", D24, "Ada Byron"]),
    ("fill all six", [2, None, None, None, "2", None, None, None, D24],
     [2, "Unknown", "2", "Unknown", "Unknown", "Unknown", D24, "Unknown Unknown"]),
    ("null key", [None, "A", "B", "e", "3", "a", "c", "k", D24], None),
    ("null phone", [4, "A", "B", "e", None, "a", "c", "k", D24], None),
    ("null time", [5, "A", "B", "e", "5", "a", "c", "k", None], None),
    ("older version", [6, "Old", "B", "e", "6", "a", "c", "k", D23], None),
    ("newer, no back-fill", [6, "New", "B", None, "6", "a", "c", "k", D24],
     [6, "Unknown", "6", "a", "c", "k", D24, "New B"]),
    ("older but valid", [7, "Old", "B", "e", "7", "a", "c", "k", D23],
     [7, "e", "7", "a", "c", "k", D23, "Old B"]),
    ("newer but invalid", [7, "New", "B", "e", None, "a", "c", "k", D24], None),
    ("empty is not null", [8, "  ", "B", " ", "n/a", "a", "c", "k", D24],
     [8, "", "", "a", "c", "k", D24, " B"]),
    ("only spaces trimmed", [9, "\tA", "B\u00a0", "e", "9", "a", "c", "k", D24],
     [9, "e", "9", "a", "c", "k", D24, "\tA B\u00a0"]),
    ("phone not validated", [10, "A", "B", "e", "1+2 x9", "a", "c", "k", D24],
     [10, "e", "1+29", "a", "c", "k", D24, "A B"]),
    ("tie loser", [11, "Z", "B", "e", "11", "a", "c", "k", D24], None),
    ("tie winner", [11, "A", "B", "e", "11", "a", "c", "k", D24],
     [11, "e", "11", "a", "c", "k", D24, "A B"]),
]


def raw_frame(spark, rows):
    return spark.createDataFrame([tuple(r) + ("f" * 96,) for r in rows], RAW_CUSTOMER_SCHEMA)


def test_golden_rows(spark):
    silver = raw_to_silver(raw_frame(spark, [c[1] for c in CASES]))
    got = sorted(tuple(r) for r in silver.collect())
    expected = sorted(tuple(c[2]) for c in CASES if c[2] is not None)
    assert got == expected


def test_input_order_and_partitioning_do_not_matter(spark):
    rows = [c[1] for c in CASES] * 3
    a = raw_to_silver(raw_frame(spark, rows)).collect()
    b = raw_to_silver(raw_frame(spark, list(reversed(rows))).repartition(7)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_valid_key_beyond_32_bits_fails(spark):
    df = raw_frame(spark, [[3_000_000_000, "A", "B", "e", "1", "a", "c", "k", D24]])
    with pytest.raises(PySparkException, match="CAST_OVERFLOW"):
        raw_to_silver(df).collect()


def test_invalid_row_with_large_key_is_dropped_not_failed(spark):
    df = raw_frame(spark, [[3_000_000_000, "A", "B", "e", None, "a", "c", "k", D24]])
    assert raw_to_silver(df).count() == 0


def test_empty_input_gives_empty_silver(spark):
    out = raw_to_silver(raw_frame(spark, []))
    assert out.count() == 0
    assert out.columns == ["customer_id", "email", "phone", "address", "city", "country", "created_at", "full_name"]
    assert out.schema["customer_id"].dataType.simpleString() == "int"
    assert out.schema["created_at"].dataType.simpleString() == "timestamp_ntz"


def test_padding_is_not_read(spark, sf001):
    df = raw_to_silver(spark.read.parquet(f"{sf001}/raw_customer.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "padding" not in plan


def test_plan_shape(spark, sf001):
    """Pushed IsNotNull filters, a partial top-1 before one exchange, no Python."""
    df = raw_to_silver(spark.read.parquet(f"{sf001}/raw_customer.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(created_at), IsNotNull(phone)]" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    optimized = df._jdf.queryExecution().sparkPlan().toString()
    assert optimized.count("Exchange") <= 1

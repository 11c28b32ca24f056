"""JDBC reader and writer options (no database is started)."""

import pytest

from silverline.sources import jdbc


def test_read_options_split_by_key():
    opts = jdbc.jdbc_read_options("jdbc:x", "raw.customer", "customer_id", 1, 10_000_000, 8, 20_000, {"user": "u"})
    assert opts["partitionColumn"] == "customer_id"
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"], opts["fetchsize"]) == ("1", "10000000", "8", "20000")
    assert opts["preferTimestampNTZ"] == "true" and opts["user"] == "u"


def test_split_needs_bounds():
    with pytest.raises(ValueError):
        jdbc.jdbc_read_options("jdbc:x", "t", "k", None, 5)


def test_write_options_and_swap():
    opts = jdbc.jdbc_write_options("jdbc:x", "silver.c", 5_000, 4)
    assert (opts["batchsize"], opts["numPartitions"]) == ("5000", "4")
    assert jdbc.postgres_swap("silver.c__staging", "silver.c") == [
        "DROP TABLE IF EXISTS silver.c",
        "ALTER TABLE silver.c__staging RENAME TO c",
    ]

"""Hand-written cases for reports, dropped columns and replaced exports."""

import datetime as dt

from silverline.operators.cleaning import drop_columns
from silverline.operators.history import periods_with_changes, recover_missing
from silverline.operators.profiles import inspect_schema, residual_whitespace_report
from silverline.plans.silver_reports import silver_fill_counts
from silverline.schemas import CUSTOMER_DELTA_SCHEMA, RAW_CUSTOMER_SCHEMA


def test_outer_space_means_the_very_end(spark):
    table = spark.createDataFrame([("a \u2028",), ("a ",), ("a",)], "city string")
    assert residual_whitespace_report(table, ["city"]).first()["rows_affected"] == 1


def test_fill_counts_prefer_versions_without_nulls(spark, tmp_path):
    t = dt.datetime(2024, 1, 1)
    # Customers made up for the test: both versions clean to the same values.
    rows = [(1, "A", "B", "e", "1", "a", city, "k", t, "p") for city in (None, "Unknown")]
    for n, order in enumerate((rows, rows[::-1])):
        spark.createDataFrame(order, RAW_CUSTOMER_SCHEMA).coalesce(1).write.parquet(str(tmp_path / str(n) / "raw_customer.parquet"))
        got = {r["column_name"]: (r["filled_rows"], r["unknown_rows"]) for r in silver_fill_counts(spark, str(tmp_path / str(n))).collect()}
        assert got["city"] == (0, 1)


def test_schema_report_and_dropped_columns(spark):
    df = spark.createDataFrame([(1, "x")], "a long, b string")
    assert [tuple(r) for r in inspect_schema(df).collect()] == [("a", "bigint", True), ("b", "string", True)]
    assert drop_columns(df, ["b"]).columns == ["a"]


def test_older_versions_fill_what_the_newest_lacks(spark):
    # Versions of a customer made up for the test; the newest has no name or e-mail.
    rows = [
        (1, None, "New", "", "3", "a", "c", "k", dt.datetime(2024, 3, 1), "p"),
        (1, None, "Old", "mid@x.io", "2", "a", "c", "k", dt.datetime(2024, 2, 1), "p"),
        (1, "Ann", "Old", "old@x.io", "1", "b", "d", "l", dt.datetime(2024, 1, 1), "p"),
    ]
    got = recover_missing(spark.createDataFrame(rows, RAW_CUSTOMER_SCHEMA)).first()
    assert (got["full_name"], got["email"], got["phone"], got["address"]) == ("Ann New", "mid@x.io", "3", "a")
    assert got["recovered"] == ["email", "first_name"]


def test_a_delete_ends_a_period_and_a_late_change_splits_one(spark):
    days = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    # A customer and changes made up for the test, the late one delivered last.
    raw = spark.createDataFrame([(1, "A", "B", "e", "1", "a", "c", "k", days[0], "p")], RAW_CUSTOMER_SCHEMA)
    feed = [("d", days[2]), ("u", days[3]), ("u", days[1])]
    changes = [(i, 1, op, "A", "B", "e", "1", "a", "c", "k", at, days[4]) for i, (op, at) in enumerate(feed)]
    periods = periods_with_changes(raw, spark.createDataFrame(changes, CUSTOMER_DELTA_SCHEMA))
    assert sorted((r["valid_from"], r["valid_to"] or days[4]) for r in periods.collect()) == [(days[0], days[1]), (days[1], days[2]), (days[3], days[4])]

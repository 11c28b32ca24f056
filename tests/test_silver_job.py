"""The end-to-end cleaning job against catalog tables."""

import datetime as dt
import uuid

import pytest

from silverline.plans.silver import raw_to_silver, run_customer_silver

T = dt.datetime(2024, 1, 1)


def test_custom_writer_receives_silver(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/raw_customer.parquet")
    folder = str(tmp_path / "silver")
    run_customer_silver(spark, raw, "unused.silver_customer", write=lambda df: df.write.parquet(folder))
    assert spark.read.parquet(folder).count() == raw_to_silver(raw).count()
    assert not spark.catalog.databaseExists("unused")

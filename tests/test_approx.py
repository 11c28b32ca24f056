"""Approximate answers against exact brute force on the same tables."""


import os

import pytest

from silverline.plans import change_reports, raw_reports


@pytest.fixture(params=["sf0.01", "odd"])
def sf001(request, data_root):
    return os.path.join(data_root, request.param)


def _rank_ok(values, q, answer, tol):
    values = sorted(values)
    n = len(values)
    target = q * n
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    assert ranks, "answer is not an observed value"
    assert min(abs(r - target) for r in ranks) <= max(tol * n, 1)


def test_distinct_customers(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_customer.parquet")
    exact_all = raw.select("customer_id").where("customer_id IS NOT NULL").distinct().count()
    exact_valid = raw.where("customer_id IS NOT NULL AND created_at IS NOT NULL AND phone IS NOT NULL").select("customer_id").distinct().count()
    got = raw_reports.approx_distinct_customers(spark, sf001).first()
    assert abs(got["approx_customers"] - exact_all) <= 0.05 * exact_all
    assert abs(got["approx_valid_customers"] - exact_valid) <= 0.05 * exact_valid


def test_version_quantiles(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_customer.parquet")
    v = [r[0] for r in raw.where("customer_id IS NOT NULL").groupBy("customer_id").count().select("count").collect()]
    got = raw_reports.approx_version_quantiles(spark, sf001).first()
    assert got["keys"] == len(v) and got["max_versions"] == max(v)
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        _rank_ok(v, q, got[col], 0.01)


def test_ingest_lag_quantiles(spark, sf001):
    delta = spark.read.parquet(f"{sf001}/customer_delta.parquet").dropDuplicates(["change_id"])
    lags = delta.select("op", change_reports.lag_seconds().alias("lag")).collect()
    got = {r["op"]: r for r in change_reports.approx_ingest_lag_quantiles(spark, sf001).collect()}
    by_op = {}
    for r in lags:
        by_op.setdefault(r["op"], []).append(r["lag"])
    assert set(got) == set(by_op)
    for op, values in by_op.items():
        assert got[op]["changes"] == len(values)
        for q, col in ((0.5, "p50_lag"), (0.9, "p90_lag"), (0.99, "p99_lag")):
            _rank_ok(values, q, got[op][col], 0.01)


def test_sample_keeps_whole_customers(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_customer.parquet")
    sample = change_reports.sample_by_key(raw, 0.2, 9)
    keys = sample.select("customer_id").distinct()
    full = raw.join(keys, "customer_id")
    assert sample.exceptAll(full).count() == 0 and full.exceptAll(sample).count() == 0
    again = change_reports.sample_by_key(raw.repartition(5), 0.2, 9)
    assert again.exceptAll(sample).count() == 0
    n = raw.select("customer_id").where("customer_id IS NOT NULL").distinct().count()
    k = keys.count()
    assert abs(k - 0.2 * n) <= 4 * (n * 0.2 * 0.8) ** 0.5

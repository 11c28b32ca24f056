"""The per-row watermark against brute force, with few buckets, repeated
arrival instants and a maximum carried in from earlier batches.
The changes below are random and made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from silverline.operators.changes import with_watermark

T0 = dt.datetime(2026, 1, 1)


def brute_force(rows, carried, delay=dt.timedelta(hours=24)):
    out = {}
    for cid, created, arrived in rows:
        earlier = [c for _, c, a in rows if a < arrived]
        if carried is not None:
            earlier.append(carried)
        out[cid] = (max(earlier) - delay) if earlier else None
    return out


@pytest.mark.parametrize("buckets,carried", [(7, None), (3, T0 + dt.timedelta(days=30)), (1000, None)])
def test_watermark_matches_brute_force(spark, buckets, carried):
    rnd = random.Random(buckets)
    rows = []
    for i in range(600):
        arrived = T0 + dt.timedelta(minutes=rnd.randrange(400))  # repeated instants
        created = arrived - dt.timedelta(hours=rnd.choice([0, 1, 30, 200]))
        rows.append((i, created, arrived))
    df = spark.createDataFrame(rows, "change_id long, created_at timestamp_ntz, ingested_at timestamp_ntz")
    carried_col = F.lit(carried).cast("timestamp_ntz") if carried is not None else None
    got = {r["change_id"]: r["watermark"] for r in with_watermark(df, carried_max=carried_col, buckets=buckets).collect()}
    assert got == brute_force(rows, carried)

"""Linking and version ranks on shapes the shared tables rarely contain:
long chains, a contact shared by many, one key with very many versions.
The customers below are made up for the test."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from silverline.operators import history, linking
from silverline.operators.cleaning import clean_versions
from silverline.schemas import RAW_CUSTOMER_SCHEMA, SILVER_SCHEMA

T = dt.datetime(2024, 1, 1)


def brute_force_clusters(rows):
    contacts = {}
    for cid, email, phone in rows:
        keys = []
        if email not in ("Unknown", ""):
            keys.append("e:" + email)
        if sum(ch.isdigit() and ch.isascii() for ch in phone) >= 7:
            keys.append("p:" + phone)
        for k in keys:
            contacts.setdefault(k, []).append(cid)
    parent = {cid: cid for cid, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in contacts.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for cid, _, _ in rows:
        groups.setdefault(find(cid), []).append(cid)
    out = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_chain_and_shared_contact(spark):
    rows = []
    # A chain of 40 customers alternately sharing e-mails and phones.
    for i in range(40):
        email = f"c{i // 2}@x.io" if i % 2 == 0 else f"c{(i - 1) // 2}@x.io"
        phone = f"555000{(i + 1) // 2:04d}"
        rows.append((1000 - i, email, phone))
    # One phone shared by 300 customers, plus unlinked ones.
    rows += [(5000 + i, f"solo{i}@x.io", "+1 555 999 9999") for i in range(300)]
    rows += [(9000 + i, "Unknown", "123") for i in range(20)]
    rows += [(9500, "", "")]
    silver = spark.createDataFrame([(c, e, p, "a", "c", "k", T, "A B") for c, e, p in rows], SILVER_SCHEMA)
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in linking.link_by_contact(silver).collect()}
    assert got == brute_force_clusters(rows)
    golden = linking.golden_records(silver, linking.link_by_contact(silver))
    assert golden.count() == len({v[0] for v in got.values()}) + len([c for c, _, _ in rows if c not in got])


def test_ranks_with_a_hot_key(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        minute = rnd.randrange(200)
        rows.append((100, f"N{rnd.randrange(5)}", "B", "e", str(rnd.randrange(3)), "a", "c", "k", T + dt.timedelta(minutes=minute), "p"))
    for k in range(1, 50):
        for j in range(rnd.randrange(1, 4)):
            rows.append((k, "A", "B", "e", "1", "a", "c", "k", T + dt.timedelta(days=j), "p"))
    raw = spark.createDataFrame(rows, RAW_CUSTOMER_SCHEMA)
    got = history.version_history(raw)
    cleaned = clean_versions(raw)
    w = Window.partitionBy("customer_id").orderBy(F.col("created_at").desc(), *["first_name", "last_name", "email", "phone", "address", "city", "country"])
    expected = cleaned.withColumn("version_rank", F.row_number().over(w))
    expected = expected.select("customer_id", "created_at", "first_name", "phone", "version_rank")
    assert got.count() == expected.count() == len(rows)
    a = sorted((r["customer_id"], r["version_rank"], r["created_at"]) for r in got.collect())
    b = sorted((r["customer_id"], r["version_rank"], r["created_at"]) for r in expected.collect())
    assert a == b


def test_many_identical_copies_get_consecutive_ranks(spark, monkeypatch):
    monkeypatch.setattr(history, "EXPAND_CHUNK", 1000)
    copies = spark.range(5500).select(
        F.lit(7).cast("long").alias("customer_id"), F.lit("A").alias("first_name"), F.lit("B").alias("last_name"),
        F.lit("e").alias("email"), F.lit("1").alias("phone"), F.lit("a").alias("address"), F.lit("c").alias("city"),
        F.lit("k").alias("country"), F.lit(T).cast("timestamp_ntz").alias("created_at"), F.lit("p").alias("padding"),
    )
    newer = spark.createDataFrame([(7, "Z", "B", "e", "1", "a", "c", "k", T + dt.timedelta(days=1), "p")], RAW_CUSTOMER_SCHEMA)
    tie = spark.createDataFrame([(7, "B", "B", "e", "1", "a", "c", "k", T, "p")], RAW_CUSTOMER_SCHEMA)
    ranked = history.version_history(copies.unionByName(newer).unionByName(tie))
    rows = ranked.select("version_rank", "full_name").collect()
    assert sorted(r[0] for r in rows) == list(range(1, 5503))
    by_rank = {r[0]: r[1] for r in rows}
    assert by_rank[1] == "Z B" and by_rank[5502] == "B B"
    assert {by_rank[i] for i in range(2, 5502)} == {"A B"}


def test_long_chain_links_in_few_rounds(spark, caplog):
    import logging

    # A chain made up for the test: neighbours share an e-mail or a phone, ids shuffled.
    n = 256
    ids = list(range(1, n + 1))
    random.Random(5).shuffle(ids)
    rows = [(cid, f"c{pos // 2}@x.io", f"5550{(pos + 1) // 2:06d}") for pos, cid in enumerate(ids)]
    silver = spark.createDataFrame([(c, e, p, "a", "c", "k", T, "A B") for c, e, p in rows], SILVER_SCHEMA)
    with caplog.at_level(logging.INFO, logger="silverline.operators.linking"):
        got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in linking.link_by_contact(silver).collect()}
    assert got == {c: (1, n) for c in ids}
    rounds = [r for r in caplog.records if "linking round" in r.getMessage()]
    assert len(rounds) <= 16


def test_a_large_cluster_meets_its_size_in_many_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        ids = spark.range(0, 400_000, numPartitions=8)
        labels = ids.select(F.xxhash64("id").alias("customer_id"), F.when(F.col("id") % 20 > 0, F.lit(1)).otherwise(F.col("id")).alias("label"))
        found = linking.with_cluster_sizes(labels).withColumn("task", F.spark_partition_id())
        tasks = found.groupBy("task").agg(F.count_if(F.col("cluster_size") == 380_000).alias("n"), F.max("customer_id")).where("n > 0").collect()
        assert sum(r["n"] for r in tasks) == 380_000
        assert len(tasks) >= 4 and max(r["n"] for r in tasks) < 200_000
    finally:
        for name in settings:
            spark.conf.unset(name)

"""Tables kept from a change feed: equal to one pass over the whole feed, however it arrives."""

import os
import random

import pytest
from pyspark.sql import functions as F

from lakesmith.plans import change_feed
from lakesmith.sources.tables import FEED_SCHEMA, stream_table
from lakesmith.streaming.totals import RunningTotals
from tests.sql_check import assert_same

CASES = [
    (change_feed.device_replica, change_feed.DEVICE_REPLICA_SQL),
    (change_feed.fleet_size_by_country, change_feed.FLEET_SIZE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, odd_dir, job, sql):
    for tables in (sf_dir, odd_dir):
        assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("job", [c[0] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_arrival_of_the_feed_does_not_matter(spark, sf_dir, scratch, job):
    feed = spark.read.parquet(f"{sf_dir}/device_feed.parquet")
    want = sorted(map(tuple, job(spark, sf_dir).collect()), key=repr)
    versions = [r[0] for r in feed.select("_commit_version").distinct().collect()]
    random.Random(1).shuffle(versions)  # later commits may arrive first
    for i in range(3):
        feed.where(F.col("_commit_version").isin(versions[i::3])).write.mode("append").parquet(f"{scratch}/device_feed.parquet")
        got = job(spark, scratch, f"{scratch}/state")
        assert sorted(map(tuple, job(spark, scratch, f"{scratch}/state").collect()), key=repr) == sorted(map(tuple, got.collect()), key=repr)
    assert sorted(map(tuple, got.collect()), key=repr) == want
    assert os.listdir(f"{scratch}/state/added") == []  # all folded


def test_deleted_and_repeated_devices(spark, scratch):
    rows = [
        (1, "a", "insert", 1), (1, "a", "insert", 2), (2, "b", "insert", 2), (2, "b", "delete", 3), (3, "late", "delete", 3),
        (1, "a", "update_preimage", 4), (1, None, "update_postimage", 4), (3, "late", "insert", 5), (3, "late", "insert", 6),
    ]
    feed = spark.createDataFrame([(i, name, "X", None, kind, v, None) for i, name, kind, v in rows], FEED_SCHEMA)
    feed.coalesce(1).write.parquet(f"{scratch}/device_feed.parquet")
    got = change_feed.device_replica(spark, scratch).select("device_id", "device_name").collect()
    assert sorted(map(tuple, got), key=repr) == [(1, "a"), (1, None), (3, "late")]


def test_a_replayed_batch_counts_once(spark, scratch):
    feed = spark.createDataFrame([(1, "a", "X", None, "insert", 1, None)], FEED_SCHEMA)
    feed.write.parquet(f"{scratch}/device_feed.parquet")
    totals = RunningTotals(spark, f"{scratch}/state", "cca3 string", {"n": "1"})
    # A run that stopped after storing the batch, before its commit.
    spark.createDataFrame([("X", 1)], "cca3 string, n bigint").write.parquet(f"{scratch}/state/added/batch=0")
    totals.run(stream_table(spark, scratch, "device_feed", FEED_SCHEMA))
    assert [tuple(r) for r in totals.read().collect()] == [("X", 1)]

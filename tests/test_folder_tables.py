"""Streams over tables stored as folders of files, and change feeds that arrive in parts."""

import os
import shutil
from pathlib import Path

import pytest

from lakesmith.plans import streams
from lakesmith.sources.tables import FEED_SCHEMA, read_table
from lakesmith.streaming.changes import forward_inserts, read_forwarded
from lakesmith.streaming.runs import committed_batches


@pytest.fixture
def both_forms(spark, sf_dir, scratch):
    """The readings and transactions as single files, and as folders of four files each."""
    for name in ("device_readings", "game_transactions"):
        rows = read_table(spark, sf_dir, name).limit(2000)
        rows.repartition(4).write.parquet(f"{scratch}/folder/{name}.parquet")
        spark.read.parquet(f"{scratch}/folder/{name}.parquet").coalesce(1).write.parquet(f"{scratch}/parts/{name}")
        part = next(Path(f"{scratch}/parts/{name}").glob("part-*.parquet"))
        os.makedirs(f"{scratch}/single", exist_ok=True)
        shutil.copy(part, f"{scratch}/single/{name}.parquet")
    return f"{scratch}/single", f"{scratch}/folder"


@pytest.mark.parametrize("job", [
    "partitioned_by_date", "running_count", "watermark_passthrough", "union_sources", "route_via_bronze", "route_via_view",
    "route_single_pass", "split_and_count", "publish_named_tables", "row_sink", "transactions_dedup_within_watermark",
])
def test_same_rows_from_one_file_and_from_several(spark, both_forms, job):
    single, folder = (getattr(streams, job)(spark, d) for d in both_forms)
    rows = sorted(map(str, folder.collect()))
    assert rows and (len(rows) == single.count() if job == "publish_named_tables" else rows == sorted(map(str, single.collect())))


def test_a_late_delete_takes_back_the_inserts_of_its_commit(spark, scratch):
    def land(*rows):
        feed = spark.createDataFrame([(i, "n", "DEU", "1", kind, version, None) for i, kind, version in rows], FEED_SCHEMA)
        feed.coalesce(1).write.mode("append").partitionBy("_commit_version").parquet(f"{scratch}/feed")
        forward_inserts(spark, f"{scratch}/feed", FEED_SCHEMA, f"{scratch}/target", f"{scratch}/checkpoint", ["device_id"])

    land((1, "insert", 1), (2, "insert", 2))
    assert {r.device_id for r in read_forwarded(spark, f"{scratch}/target", ["device_id"]).collect()} == {1, 2}
    land((3, "delete", 2), (4, "insert", 3))
    assert {r.device_id for r in read_forwarded(spark, f"{scratch}/target", ["device_id"]).collect()} == {1, 4}
    assert committed_batches(spark, f"{scratch}/checkpoint") == 2

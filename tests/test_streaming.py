"""Stream laws on tiny landed files written here: exactly-once ingestion across restarts, first
arrival, late rows under a watermark, closed windows, replay-safe writers and routing."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakesmith.plans import pipelines, streams
from lakesmith.streaming import ingest, routing, runs
from lakesmith.streaming.rowsink import PartitionFileWriter

SCHEMA = StructType([StructField("k", LongType()), StructField("ts", LongType()), StructField("tag", StringType())])
MINUTE = 60_000
# Event times start well after the epoch: Spark's watermark starts at the epoch itself.
BASE = 1_000_000 * MINUTE


def land(folder, name, rows, mtime):
    """Write one landed file of (k, ts, tag) rows with a chosen modification time."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    cols = list(zip(*rows)) if rows else [[], [], []]
    table = pa.table({"k": pa.array(cols[0], pa.int64()), "ts": pa.array(cols[1], pa.int64()),
                      "tag": pa.array(cols[2], pa.string())})
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))
    return path


def collect(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_ingest_each_file_once_across_restarts(spark, scratch):
    landing = f"{scratch}/landing"
    land(landing, "a.parquet", [(1, 1, "x"), (1, 1, "x")], 1_000_000)
    land(landing, "b.parquet", [(2, 2, "y")], 1_000_100)
    raw, ck = f"{scratch}/raw", f"{scratch}/ck"
    pipelines.ingest_raw(spark, landing, raw, ck, SCHEMA)
    land(landing, "c.parquet", [(None, 3, "z")], 1_000_200)
    pipelines.ingest_raw(spark, landing, raw, ck, SCHEMA)
    pipelines.ingest_raw(spark, landing, raw, ck, SCHEMA)  # nothing new
    got = collect(spark.read.parquet(raw), "k", "ts")
    assert got == sorted([(1, 1), (1, 1), (2, 2), (None, 3)], key=repr)


def test_rows_carry_the_path_of_their_file(spark, scratch):
    landing = f"{scratch}/landing"
    names = ["only.parquet", "day=1/a b+c%20é.parquet"]
    for name in names:
        land(os.path.dirname(f"{landing}/{name}"), os.path.basename(name), [(1, 1, "x")], 1_000_000)
    pipelines.ingest_raw(spark, landing, f"{scratch}/t", f"{scratch}/ck", SCHEMA, path_col="landed_from")
    assert collect(spark.read.parquet(f"{scratch}/t"), "landed_from") == sorted((f"/{name}",) for name in names)


def test_json_lands_without_a_declared_schema(spark, scratch):
    def write(name, *lines):
        os.makedirs(os.path.dirname(f"{scratch}/landing/{name}"), exist_ok=True)
        with open(f"{scratch}/landing/{name}", "w") as f:
            f.writelines(line + "\n" for line in lines)

    write("day=1/a.json", '{"k": 1, "text": "12", "x": 2.0, "timestamp": 86400999}', '{"text": "2025-01-01"}')
    rows = pipelines.json_landing(spark, f"{scratch}/landing", f"{scratch}/work")
    assert dict(rows.dtypes) == {"k": "bigint", "text": "string", "timestamp": "bigint", "x": "double", "landed_path": "string",
                                 "event_timestamp": "timestamp", "event_date": "date"}
    write("day=2/b.json", '{"k": 3, "text": 7, "new": 1}')  # the saved schema still holds: no new column, and text stays text
    for _ in range(2):  # the second run finds nothing new
        rows = pipelines.json_landing(spark, f"{scratch}/landing", f"{scratch}/work")
    assert "new" not in rows.columns
    got = collect(rows.withColumn("day", F.col("event_date").cast("string")).withColumn("s", F.unix_millis("event_timestamp")),
                  "k", "text", "x", "landed_path", "s", "day")
    assert got == sorted([(1, "12", 2.0, "/day=1/a.json", 86_400_000, "1970-01-02"), (None, "2025-01-01", None, "/day=1/a.json", None, None),
                          (3, "7", None, "/day=2/b.json", None, None)], key=repr)


def test_a_copy_takes_no_compacted_row_again(spark, scratch):
    from lakesmith.operators.layout import LoadedTable

    table = LoadedTable(spark, scratch)
    for run in (1, 2):
        table.append(spark.createDataFrame([(run, i, "x") for i in range(5)], SCHEMA).repartition(3))
        pipelines.copy_new_rows(spark, table.loads, f"{scratch}/copy", f"{scratch}/ck", SCHEMA, run, ["k", "ts"])
        table.compact()
        everything = pipelines.ingest_raw  # follows all files of the table, compacted ones too
        everything(spark, table.path, f"{scratch}/naive", f"{scratch}/naive-ck", SCHEMA, path_col="path")
    assert len(os.listdir(table.path)) == 1
    assert table.read().count() == spark.read.parquet(f"{scratch}/copy").count() == 10
    assert spark.read.parquet(f"{scratch}/naive").count() > 10


def _watermark_batches(scratch):
    # Four micro-batches of (key, minute): the last holds a late row (minute 1) and a repeat of key 1.
    landing = f"{scratch}/landing"
    batches = [[(1, 0)], [(2, 60)], [(3, 61)], [(4, 1), (1, 62)]]
    for i, b in enumerate(batches):
        land(landing, f"{i}.parquet", [(k, BASE + m * MINUTE, "t") for k, m in b], 1_000_000 + 100 * i)
    return landing


def test_batch_writer_replay_replaces_its_rows(spark, scratch):
    df = spark.createDataFrame([(1, 1, "x"), (2, 2, "y")], SCHEMA)
    write = ingest.write_batch_by_id(f"{scratch}/t", report=f"{scratch}/report")
    write(df, 0)
    write(df, 0)  # replayed batch
    write(df.limit(0), 1)  # empty batch writes nothing
    assert len(ingest.read_batches(spark, f"{scratch}/t").collect()) == 2
    assert collect(spark.read.parquet(f"{scratch}/report"), "batch_id", "rows") == [(0, 2), (1, 0)]


def test_routing_strategies_agree(spark, scratch):
    landing = f"{scratch}/landing"
    land(landing, "a.parquet", [(1, 1, "a"), (2, 2, "b"), (None, 3, "c"), (4, 4, "d")], 1_000_000)
    tag = F.when(F.col("k") % 2 == 0, "even").when(F.col("k") % 2 != 0, "odd")
    routes = {"even": "even", "odd": "odd"}
    results = []
    for strategy in ("table", "view", "single"):
        root = f"{scratch}/{strategy}"
        targets = {n: f"{root}/{n}" for n in routes}
        tagged = ingest.file_stream(spark, landing, SCHEMA).withColumn("route_tag", tag)
        if strategy == "table":
            routing.route_via_table(spark, tagged, "route_tag", routes, f"{root}/bronze", targets, f"{root}/ck")
        elif strategy == "view":
            routing.route_via_view(tagged, "route_tag", routes, targets, f"{root}/ck")
        else:
            routing.route_single_pass(tagged, "route_tag", routes, targets, f"{root}/ck")
        results.append(collect(routing.read_routes(spark, targets), "route", "k"))
    assert results[0] == results[1] == results[2] == [("even", 2), ("even", 4), ("odd", 1)]


def test_row_sink_writes_one_file_per_partition_and_epoch(spark, scratch):
    landing = f"{scratch}/landing"
    land(landing, "a.parquet", [(i, i, "t") for i in range(50)], 1_000_000)
    s = ingest.file_stream(spark, landing, SCHEMA).repartition(3)
    w = s.writeStream.foreach(PartitionFileWriter(f"{scratch}/files", s.schema)).option("checkpointLocation", f"{scratch}/ck")
    w.trigger(availableNow=True).start().awaitTermination()
    files = [f for f in os.listdir(f"{scratch}/files/epoch=0") if f.endswith(".parquet")]
    assert len(files) <= 3
    assert len(spark.read.parquet(f"{scratch}/files").collect()) == 50


def test_progress_tracker_stores_each_batch(spark, scratch):
    landing = f"{scratch}/landing"
    for i in range(3):
        land(landing, f"{i}.parquet", [(i, i, "t")] * (i + 1), 1_000_000 + i)
    log = pipelines.tracked_ingest(spark, landing, scratch, SCHEMA, name="tiny")
    got = collect(log.where(F.col("numInputRows") > 0), "batchId", "numInputRows")
    assert got == [(0, 1), (1, 2), (2, 3)]
    assert log.select("stream_id").distinct().count() == 1


def test_rollup_state_equals_full_recompute_across_runs(spark, scratch):
    from lakesmith.plans.readings import country_stats
    from lakesmith.sources.tables import READINGS_SCHEMA

    def readings(rows):
        full = [(d, None, None, c2, c3, "n", 0.0, 0.0, "Celsius", 1, h, 1, 1, "red", 1, "f", None) for d, c2, c3, h in rows]
        return spark.createDataFrame(full, READINGS_SCHEMA)

    landing, root = f"{scratch}/landing", f"{scratch}/rollup"
    first = [(1, "AV", "ARV", 10), (None, "AV", "ARV", 20), (2, "av", None, None)]
    second = [(3, None, "ARV ", 5), (1, "AV", "ARV", None)]
    readings(first).coalesce(1).write.parquet(f"{landing}/a")
    pipelines.country_rollup(spark, f"{landing}/*", root, READINGS_SCHEMA)
    readings(second).coalesce(1).write.parquet(f"{landing}/b")
    got = pipelines.country_rollup(spark, f"{landing}/*", root, READINGS_SCHEMA)
    everything = readings(first + second)
    want = [("cca2",) + tuple(r) for r in country_stats(everything, "cca2").collect()]
    want += [("cca3",) + tuple(r) for r in country_stats(everything, "cca3").collect()]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(want, key=repr)


def test_rate_limited_hops_take_one_file_per_batch(spark, scratch):
    landing = f"{scratch}/landing"
    for i in range(4):
        land(landing, f"{i}.parquet", [(i, i, "t")] * (i + 1), 1_000_000 + i)
    silver, hop1, hop2 = pipelines.rate_limited_hops(spark, landing, scratch, SCHEMA, ["k", "ts"])
    assert collect(silver, "k") == [(0,), (1,), (1,), (2,), (2,), (2,), (3,), (3,), (3,), (3,)]
    assert hop1 >= 4 and hop2 >= 4


def test_streams_on_a_local_disk_write_light_logs(spark, scratch):
    seen = []

    def look(batch, batch_id):
        seen.append(batch.sparkSession.conf.get(runs.CHECKPOINT_WRITER, None))

    land(f"{scratch}/landing", "a.parquet", [(1, 1, "x")], 1_000_000)
    for run in range(2):
        ingest.foreach_batch_stream(ingest.file_stream(spark, f"{scratch}/landing", SCHEMA), look, f"{scratch}/checkpoint-{run}")
    assert seen == [runs.LOCAL_DISK[runs.CHECKPOINT_WRITER]] * 2
    assert spark.conf.get(runs.CHECKPOINT_WRITER, None) is None


def test_latest_per_key_table_replay_is_harmless(spark, scratch):
    from lakesmith.streaming.changes import LatestPerKeyTable

    t = LatestPerKeyTable(spark, f"{scratch}/t", ["k"], ["ts"])
    b0 = spark.createDataFrame([(1, 5, "a"), (2, 1, "b")], SCHEMA)
    b1 = spark.createDataFrame([(1, 3, "late"), (2, 9, "new"), (None, 99, "nokey")], SCHEMA)
    t.merge_batch(b0, 0)
    t.merge_batch(b1, 1)
    t.merge_batch(b1, 1)  # replayed batch
    for i in (2, 3):
        t.merge_batch(b0, i)
    assert sorted(x for x in os.listdir(f"{scratch}/t") if "=" in x) == ["snapshot=2", "snapshot=3"]
    assert collect(t.read(), "k", "ts", "tag") == [(1, 5, "a"), (2, 9, "new")]


def test_the_number_of_batches_does_not_grow_with_the_files(spark, scratch):
    for i in range(9):
        land(f"{scratch}/landing", f"{i}.parquet", [(i % 2, i, "t")], 1_000_000 + i)
    assert ingest.files_per_batch(spark, f"{scratch}/landing", least=2, batches=3) == 3
    assert ingest.files_per_batch(spark, f"{scratch}/landing", least=2, batches=9) == 2


def test_stream_by_date_writes_dates_without_sorting(spark, sf_dir, monkeypatch):
    name, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before, append = spark.conf.get(name), ingest.append_stream
    monkeypatch.setattr(ingest, "append_stream", lambda *a, **b: (seen.append(int(spark.conf.get(name))), append(*a, **b))[1])
    assert streams.partitioned_by_date(spark, sf_dir).count() == spark.read.parquet(f"{sf_dir}/device_readings.parquet").count()
    assert seen[0] > 31 and spark.conf.get(name) == before

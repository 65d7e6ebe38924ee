"""Layout jobs (file counts, disjoint ranges, compaction thresholds), audited writes, XML and JSON
extraction on odd inputs, and resumable batch application."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from lakesmith.operators import layout
from lakesmith.operators.audit import AuditedTable
from lakesmith.plans import catalog_xml, registry, tables
from lakesmith.sources import xml_docs
from lakesmith.sources.tables import read_table


def per_file_ranges(spark, path, col):
    df = spark.read.parquet(path) if not path.endswith(".orc") else spark.read.orc(path)
    stats = df.groupBy(F.col("_metadata.file_path").alias("f")).agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    found = [(r["lo"], r["hi"], r["f"]) for r in stats.collect()]
    return sorted(found, key=lambda x: (x[0] is not None, x[0] or 0))


def test_range_files_are_disjoint_and_counted(spark, sf_dir, scratch):
    df = read_table(spark, sf_dir, "device_readings").select("device_id", "timestamp")
    layout.write_range_files(df, f"{scratch}/t", "timestamp", 8)
    files = glob.glob(f"{scratch}/t/*.parquet")
    assert len(files) == 8
    ranges = [r for r in per_file_ranges(spark, f"{scratch}/t", "timestamp") if r[0] is not None]
    for a, b in zip(ranges, ranges[1:]):
        assert a[1] < b[0]
    assert spark.read.parquet(f"{scratch}/t").count() == df.count()


def test_convert_sorted_files_job(spark, sf_dir):
    out = tables.convert_sorted_files(spark, sf_dir)
    assert out.count() == read_table(spark, sf_dir, "device_readings").count()
    assert out.select(F.col("_metadata.file_path")).distinct().count() == 8


def test_cluster_by_device_narrows_files(spark, sf_dir):
    out = tables.cluster_by_device(spark, sf_dir)
    per_file = out.groupBy(F.col("_metadata.file_path").alias("f")).agg(
        F.min("device_id").alias("lo"), F.max("device_id").alias("hi"), F.count_if(F.col("device_id").isNull()).alias("nulls")
    ).collect()
    assert sum(1 for r in per_file if r["nulls"] > 0) <= 1
    some_device = out.where(F.col("device_id").isNotNull()).first()["device_id"]
    touched = [r for r in per_file if r["lo"] is not None and r["lo"] <= some_device <= r["hi"]]
    assert len(touched) <= 3


def test_compact_auto_keeps_partitions_under_threshold(spark, sf_dir):
    out = tables.compact_auto(spark, sf_dir, writes=6, min_files=5, files_per_write=2)
    assert out.count() == read_table(spark, sf_dir, "device_readings").count()
    per_part = out.groupBy("lcd").agg(F.count_distinct("_metadata.file_path").alias("files")).collect()
    assert all(r["files"] < 5 for r in per_part)


def test_auto_compaction_splits_large_partitions_and_leaves_their_files(spark, scratch):
    rows = spark.range(0, 40_000, 1, 4).select("id", F.rand(1).alias("v"), F.lit(1).alias("p"))
    table = layout.AutoCompactingTable(spark, scratch, "p", min_files=4, target_file_bytes=150_000)
    table.append(rows, files_per_partition=16)
    large = {f.path for f in table.files_per_partition()["p=1"]}
    assert 1 < len(large) < 16 and table.compactions == [(1, "p=1")]
    table.append(rows.limit(50))
    assert large < {f.path for f in table.files_per_partition()["p=1"]} and len(table.compactions) == 1
    assert table.read().count() == 40_050


def test_compaction_to_new_location(spark, scratch):
    df = spark.range(0, 5000).withColumn("v", F.col("id") % 7)
    df.repartition(50).write.parquet(f"{scratch}/frag")
    layout.compact(spark, f"{scratch}/frag", f"{scratch}/compact", target_file_bytes=1 << 20)
    assert len(glob.glob(f"{scratch}/compact/*.parquet")) < 50
    assert len(glob.glob(f"{scratch}/frag/*.parquet")) == 50
    assert spark.read.parquet(f"{scratch}/compact").count() == 5000


def test_audited_writes_record_zero_rows(spark, scratch):
    t = AuditedTable(spark, f"{scratch}/t", f"{scratch}/audit")
    df = spark.range(10)
    t.write(df, "errorifexists")
    t.write(df.where(F.lit(False)), "append")
    t.write(spark.read.parquet(t.path).distinct(), "overwrite")
    got = sorted((r.version, r.operation, r.num_output_rows) for r in t.history().collect())
    assert got == [(0, "CREATE", 10), (1, "APPEND", 0), (2, "OVERWRITE", 10)]


def test_write_audit_history_job(spark, sf_dir):
    got = sorted(tuple(r) for r in tables.write_audit_history(spark, sf_dir).collect())
    total = read_table(spark, sf_dir, "device_readings")
    assert [g[1] for g in got] == ["CREATE", "APPEND", "APPEND", "OVERWRITE"]
    assert got[0][2] + got[1][2] == total.count() and got[2][2] == 0
    assert got[3][2] == total.distinct().count()


def test_table_detail_counts_rows_per_partition(spark, sf_dir):
    d = tables.table_detail(spark, sf_dir)
    assert d.agg(F.sum("num_rows")).first()[0] == read_table(spark, sf_dir, "device_readings").count()
    assert d.where(F.col("num_files") < 1).count() == 0


def test_books_cut_off_and_entities(spark):
    # Made-up catalog text: two books on one line, an escaped entity, a missing price and a cut-off book.
    doc = (
        '<catalog><book id="b1"><author>A &amp; B</author><title>T &lt;1&gt;</title><genre>G</genre>'
        "<price>1.5</price><publish_date>2020-01-02</publish_date><description>\n   one\n   two  </description></book>"
        '<book id="b2"><author>C</author><title>X</title><genre>G</genre><publish_date>2020-01-03</publish_date>'
        '<description>d</description></book>\n<book id="b3"><author>cut'
    )
    books = xml_docs.books(spark.createDataFrame([(1, doc)], "doc_id long, xml string"))
    got = {r["_id"]: r for r in books.collect()}
    assert set(got) == {"b1", "b2"}
    assert got["b1"]["author"] == "A & B" and got["b1"]["title"] == "T <1>"
    assert got["b1"]["description"] == "one\n   two"
    assert got["b2"]["price"] is None


def test_baskets_validated_against_schema(spark, scratch):
    xsd = xml_docs.write_xsd(spark, f"{scratch}/basket.xsd")
    # Made-up baskets: valid, empty, extra child, wrong order, wrong root, cut off.
    docs = spark.createDataFrame(
        [
            (1, "<basket><entry><key>a</key><value>1</value></entry><entry><value>2</value></entry></basket>"),
            (2, "<basket></basket>"),
            (3, "<basket><entry><key>a</key><value>1</value><colour>r</colour></entry></basket>"),
            (4, "<basket><entry><value>1</value><key>a</key></entry></basket>"),
            (5, "<cart><entry><key>a</key></entry></cart>"),
            (6, "<basket><entry><key>a</key>"),
        ],
        "doc_id long, xml string",
    )
    got = {r.doc_id: (r.valid, r.entries) for r in xml_docs.validate_baskets(docs, xsd).collect()}
    assert got[1][0] and [tuple(e) for e in got[1][1]] == [("a", "1"), (None, "2")]
    assert got[2] == (True, [])
    assert all(got[i] == (False, None) for i in (3, 4, 5, 6))


def test_apply_batches_resumes_after_a_stop(spark, sf_dir, scratch):
    root = f"{scratch}/upserts"
    registry.upsert_all_batches(spark, sf_dir, root=root, stop_after=5)
    resumed = registry.upsert_all_batches(spark, sf_dir, root=root)
    fresh = registry.upsert_all_batches(spark, sf_dir)
    cols = ["device_id", "device_name", "firmware", "cca3"]
    assert sorted(map(repr, resumed.select(*cols).collect())) == sorted(map(repr, fresh.select(*cols).collect()))
    assert os.path.exists(f"{root}/snapshot-12") or any("snapshot-" in p for p in os.listdir(root))


@pytest.mark.parametrize("batch", [1, 2])
def test_upsert_is_idempotent(spark, sf_dir, batch):
    from lakesmith.operators import merge

    devices = read_table(spark, sf_dir, "devices")
    src = read_table(spark, sf_dir, "device_updates").where(F.col("batch_no") == batch).where(F.col("device_id").isNotNull())
    src = src.select(*registry.UPDATE_COLUMNS)
    once = merge.upsert(devices, src, "device_id")
    twice = merge.upsert(once, src, "device_id")
    key = lambda r: repr((r.device_id, r.device_name, sorted((r.settings or {}).items())))
    assert sorted(map(key, once.collect())) == sorted(map(key, twice.collect()))


def test_partitioned_compaction_keeps_rows_and_partitions(spark, scratch):
    df = spark.range(0, 6000).withColumn("p", (F.col("id") % 3).cast("string"))
    df.repartition(40).write.partitionBy("p").parquet(f"{scratch}/frag")
    layout.compact(spark, f"{scratch}/frag", f"{scratch}/compact", ["p"], target_file_bytes=1 << 20)
    before = len(glob.glob(f"{scratch}/frag/p=*/*.parquet"))
    after = len(glob.glob(f"{scratch}/compact/p=*/*.parquet"))
    assert after < before
    back = spark.read.parquet(f"{scratch}/compact")
    assert sorted(r.id for r in back.collect()) == list(range(6000))
    assert back.where((F.col("id") % 3).cast("string") != F.col("p")).count() == 0


def test_a_busy_device_spans_files_and_missing_ids_share_one(spark, scratch):
    rows = spark.range(20_000).selectExpr("if(id % 50 = 0, null, if(id % 3 = 0, id, 7)) AS device", "id AS at")
    layout.write_range_files(rows, f"{scratch}/t", "device", 8, split_by="at")
    per_file = spark.read.parquet(f"{scratch}/t").groupBy("_metadata.file_path").agg(
        F.count("*").alias("n"), F.count_if(F.col("device") == 7).alias("busy"), F.count_if(F.col("device").isNull()).alias("missing")).collect()
    assert len(per_file) == 8 and max(r.n for r in per_file) < 20_000 / 4
    assert sum(r.busy > 0 for r in per_file) > 3 and sum(r.missing > 0 for r in per_file) == 1


def test_optimized_writes_give_few_files_per_country(spark, sf_dir):
    written = tables.write_optimized(spark, sf_dir)
    source = spark.read.parquet(f"{sf_dir}/device_readings.parquet").select(*written.columns)
    assert written.exceptAll(source).isEmpty() and source.exceptAll(written).isEmpty()
    files = written.groupBy("cca3").agg(F.count_distinct("_metadata.file_path").alias("n"))
    assert files.agg(F.max("n")).first()[0] == 1


def test_inventory_registers_tables_where_they_lie(spark, sf_dir):
    import os
    import time

    got = {r.table_name: r for r in tables.table_inventory(spark, sf_dir).collect()}
    assert {(n, r.table_type, r.format) for n, r in got.items()} == {(n, kind, "parquet") for n, kind in tables.INVENTORY_TABLES}
    for name, r in got.items():
        path = f"{sf_dir}/{name}.parquet"
        assert r.num_rows == spark.read.parquet(path).count()
        age = int((time.time() - os.path.getmtime(path)) // 86_400) if r.table_type == "EXTERNAL" else 0
        assert r.days_since_change == age


def test_books_per_genre_counts_every_book(spark, odd_dir):
    counts = {r.genre: r.n for r in catalog_xml.books_per_genre(spark, odd_dir).collect()}
    want: dict = {}
    for r in catalog_xml.books_from_xml(spark, odd_dir).collect():
        want[r.genre] = want.get(r.genre, 0) + 1
    assert counts == want and sum(counts.values()) > 0


def test_no_compacted_file_holds_more_than_the_target_size():
    assert [layout.files_for(n, 100) for n in (0, 1, 100, 101, 199, 201)] == [1, 1, 1, 2, 2, 3]


def test_compaction_shuffles_no_rows_and_fills_files(spark, scratch):
    spark.range(0, 200_000, numPartitions=40).withColumn("v", F.rand(1)).write.parquet(f"{scratch}/frag")
    size = sum(os.path.getsize(f) for f in glob.glob(f"{scratch}/frag/*.parquet"))
    context = spark.sparkContext
    context.setJobGroup(scratch, "compaction")
    try:
        layout.compact(spark, f"{scratch}/frag", f"{scratch}/compact", target_file_bytes=size // 3)
    finally:
        context._jsc.clearJobGroup()
    jobs = [context.statusTracker().getJobInfo(j) for j in context.statusTracker().getJobIdsForGroup(scratch)]
    assert jobs and all(len(j.stageIds) == 1 for j in jobs)
    sizes = [os.path.getsize(f) for f in glob.glob(f"{scratch}/compact/*.parquet")]
    assert len(sizes) == 4 and sorted(sizes)[1] > size // 4 and max(sizes) < size // 2
    assert spark.read.parquet(f"{scratch}/compact").exceptAll(spark.read.parquet(f"{scratch}/frag")).isEmpty()
    assert spark.read.parquet(f"{scratch}/compact").count() == 200_000


def test_loaded_tables_compact_without_a_shuffle(spark, scratch):
    table, context = layout.LoadedTable(spark, scratch), spark.sparkContext
    table.append(spark.range(1000))
    table.append(spark.range(500))
    context.setJobGroup(table.path, "compaction")
    try:
        table.compact()
    finally:
        context._jsc.clearJobGroup()
    jobs = [context.statusTracker().getJobInfo(j) for j in context.statusTracker().getJobIdsForGroup(table.path)]
    assert jobs and all(len(j.stageIds) == 1 for j in jobs)
    assert table.read().count() == 1500

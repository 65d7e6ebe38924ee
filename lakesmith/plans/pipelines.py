"""Multi-step pipelines over a folder of landed reading files.

Each function takes the landing folder and a work root (both paths), runs its streams to completion
and returns the resulting table read back.  Files are taken in modification-time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesmith.functions import times
from lakesmith.functions.json_paths import left_over
from lakesmith.session import use_utc
from lakesmith.sources import files
from lakesmith.streaming import ingest, stateful, tracking
from lakesmith.streaming.tracking import wait_for as tracking_wait
from lakesmith.streaming.changes import LatestPerKeyTable
from lakesmith.streaming.runs import committed_batches, drain_and_stop, light_checkpoints
from lakesmith.streaming.totals import RunningTotals

JSON_TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _reader_options(fmt: str) -> dict[str, str]:
    return JSON_TIMESTAMPS if fmt == "json" else {}


def ingest_raw(
    spark: SparkSession, landing: str, raw: str, checkpoint: str, schema: StructType, fmt: str = "parquet",
    max_files: int | None = None, trigger: str = "availableNow", path_col: str | None = None,
) -> None:
    """Append every newly landed file to the raw table exactly once (checkpointed file stream).

    ``path_col`` adds the path of each row's file below the landing folder, whose subfolders are read too.  A file
    compressed by gzip goes by its name without ``.gz``."""
    use_utc(spark)
    options = _reader_options(fmt) | (ingest.NESTED if path_col else {})
    s = ingest.file_stream(spark, landing, schema, fmt, max_files=max_files, options=options)
    if path_col:
        s = s.withColumn(path_col, F.regexp_replace(ingest.path_below(spark, landing), r"\.gz$", ""))
    ingest.append_stream(s, raw, checkpoint, trigger=trigger, name=None)


ROLLUP_CODES = ("cca2", "cca3")


def country_rollup(spark: SparkSession, landing: str, root: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Ingest landed readings into the raw table and keep per-cca2 / per-cca3 reading counts and mean
    humidity; the two statistics tables are overwritten at the end of every run.

    Each landed file is parsed once, for the raw table; the columns that count are read back from there.
    Counts and sums are kept as running totals, so a run costs the new data, not the whole history.
    """
    use_utc(spark)
    raw, aggs = f"{root}/raw", f"{root}/aggregates"
    write_raw = ingest.write_batch_by_id(raw)
    totals = RunningTotals(spark, f"{root}/totals", "code_kind string, code string", {
        "device_count": "int(device_id is not null)", "humidity_sum": "coalesce(humidity, 0)", "humidity_n": "int(humidity is not null)",
    })

    def run(batch: DataFrame, batch_id: int) -> None:
        write_raw(batch, batch_id)
        path = f"{raw}/batch_id={batch_id}"
        if files.exists(spark, path):
            codes = F.inline(F.array(*(F.struct(F.lit(k).alias("code_kind"), F.col(k).alias("code")) for k in ROLLUP_CODES)))
            totals.add(spark.read.schema(schema).parquet(path).select("device_id", "humidity", codes), batch_id)

    s = ingest.file_stream(spark, landing, schema, fmt, options=_reader_options(fmt))
    ingest.foreach_batch_stream(s, run, f"{root}/checkpoints/raw")
    totals.fold()
    stats = totals.read().select("code_kind", "code", "device_count", F.try_divide("humidity_sum", "humidity_n").alias("avg_humidity"))
    for kind in ROLLUP_CODES:
        stats.where(F.col("code_kind") == kind).select(
            F.col("code").alias(kind), "device_count", "avg_humidity"
        ).write.mode("overwrite").parquet(f"{aggs}/{kind}")
    parts = [
        spark.read.parquet(f"{aggs}/{kind}").select(
            F.lit(kind).alias("code_kind"), F.col(kind).alias("code"), "device_count", "avg_humidity"
        )
        for kind in ROLLUP_CODES
    ]
    return parts[0].unionByName(parts[1])


def json_landing(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Ingest landed JSON files into a raw table partitioned by event date, without a declared schema.

    The schema is inferred from the files landed at the first run and saved; later runs and restarts use the
    saved one.  Each row carries the path of its file below ``landing``.
    """
    use_utc(spark)
    schema = ingest.saved_schema(spark, landing, f"{root}/schema.json", "json", ingest.NESTED)
    rows = ingest.file_stream(spark, landing, schema, "json", options=ingest.NESTED).withColumns({
        "landed_path": ingest.path_below(spark, landing),
        "event_timestamp": times.whole_seconds_instant("timestamp"), "event_date": times.utc_date("timestamp"),
    })
    ingest.foreach_batch_stream(rows, ingest.write_batch_by_id(f"{root}/raw", ["event_date"]), f"{root}/checkpoint")
    return spark.read.schema(rows.schema).parquet(f"{root}/raw").drop("batch_id")


def drifting_landing(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Ingest landed JSON files whose fields and types change over time, without losing a row or a value.

    Fields that appear are added to the saved schema at the start of a run; rows ingested before have null there.
    ``rescued`` holds, as landed, the values that do not fit: of another type, or of a field that appeared while
    the run was reading.  As in every file stream, a file that lands over a week older than the newest is passed over.
    """
    use_utc(spark)
    schema = ingest.grown_schema(spark, landing, f"{root}/schema.json")
    lines = ingest.file_stream(spark, landing, StructType().add("value", "string"), "text", options=ingest.NESTED)
    records = lines.where("trim(value) <> ''").withColumn("record", F.from_json("value", schema))
    rows = records.select("record.*", left_over("value", "record", schema).alias("rescued"))
    ingest.append_stream(rows, f"{root}/raw", f"{root}/checkpoint")
    return spark.read.schema(rows.schema).parquet(f"{root}/raw")


def rate_limited_hops(spark: SparkSession, landing: str, root: str, schema: StructType, columns: list[str]) -> tuple[DataFrame, int, int]:
    """Landing -> bronze -> silver, each hop admitting at most one file per micro-batch.

    The hops are two queries with their own checkpoints running side by side: silver picks up each
    bronze file as soon as bronze commits it.  Returns the silver table and the number of data
    batches of each hop.
    """
    use_utc(spark)
    with light_checkpoints(spark, root):
        s1 = ingest.file_stream(spark, landing, schema, max_files=1)
        q1 = ingest.append_stream(s1, f"{root}/bronze", f"{root}/checkpoints/bronze", trigger="processingTime",
                                  interval="0 seconds", wait=False)
        try:
            # The second hop's source needs the bronze sink's log, which the first batch creates.
            tracking_wait(lambda: q1.lastProgress is not None or not q1.isActive)
            s2 = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/bronze").select(*columns)
            q2 = ingest.append_stream(s2, f"{root}/silver", f"{root}/checkpoints/silver", trigger="processingTime",
                                      interval="0 seconds", wait=False)
            hop1 = hop2 = 0
            try:
                q1.processAllAvailable()
                hop1 = committed_batches(spark, f"{root}/checkpoints/bronze")
                q2.processAllAvailable()
                hop2 = committed_batches(spark, f"{root}/checkpoints/silver")
            finally:
                q2.stop()
        finally:
            q1.stop()
    return spark.read.parquet(f"{root}/silver"), hop1, hop2


def idempotent_reruns(spark: SparkSession, landing: str, root: str, schema: StructType, columns: list[str]) -> DataFrame:
    """Run 1 ingests all files through a per-batch writer that writes each batch under its batch id;
    runs 2 and 3 restart with no new files, with and without no-data batches.  The target must not
    change.  Rows per batch are reported to ``root/report``."""
    target, ck, report = f"{root}/table", f"{root}/checkpoint", f"{root}/report"
    fn = ingest.write_batch_by_id(target, report=report)
    conf = "spark.sql.streaming.noDataMicroBatches.enabled"
    prev = spark.conf.get(conf, None)
    try:
        for no_data in ("true", "true", "false"):
            spark.conf.set(conf, no_data)
            s = ingest.file_stream(spark, landing, schema).select(*columns)
            ingest.foreach_batch_stream(s, fn, ck)
    finally:
        if prev is None:
            spark.conf.unset(conf)
        else:
            spark.conf.set(conf, prev)
    return ingest.read_batches(spark, target).select(*columns)


def saved_schema_stream(spark: SparkSession, landing: str, root: str) -> tuple[StructType, DataFrame]:
    """Infer the landing schema once and save it; every stream start (two here) reuses the saved copy."""
    schema_path = f"{root}/schema/readings.json"
    schema = ingest.saved_schema(spark, landing, schema_path)
    for _ in range(2):
        schema = ingest.saved_schema(spark, landing, schema_path)
        s = ingest.file_stream(spark, landing, schema)
        ingest.append_stream(s, f"{root}/table", f"{root}/checkpoint")
    return schema, spark.read.parquet(f"{root}/table")


def schema_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """A schema as rows: position, column name, Spark type name, nullability."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def tolerant_ingest(spark: SparkSession, landing: str, root: str, schema: StructType, columns: list[str], on_batch=None) -> DataFrame:
    """Ingest past corrupt files and files that vanish after listing; readable files are kept whole.

    A micro-batch takes four files, or more where over 80 batches would be needed.

    ``on_batch(batch_id)`` runs before each batch is written (for example to observe the landing)."""
    target = f"{root}/table"
    write = ingest.write_batch_by_id(target)

    def run(batch: DataFrame, batch_id: int) -> None:
        if on_batch is not None:
            on_batch(batch_id)
        write(batch, batch_id)

    max_files = ingest.files_per_batch(spark, landing, least=4, batches=80)
    s = ingest.file_stream(spark, landing, schema, max_files=max_files, ignore_corrupt=True, ignore_missing=True).select(*columns)
    ingest.foreach_batch_stream(s, run, f"{root}/checkpoint")
    return ingest.read_batches(spark, target).select(*columns)


def byte_capped_drain(spark: SparkSession, landing: str, root: str, schema: StructType, columns: list[str], max_bytes: int = 1) -> tuple[DataFrame, DataFrame, int]:
    """Run A drains the landing under a per-batch byte cap (always at least one file per batch);
    run B reads everything in one run-once batch.  Returns both targets and run A's batch count."""
    a = ingest.file_stream(spark, landing, schema, max_bytes=max_bytes).select(*columns)
    ingest.append_stream(a, f"{root}/a", f"{root}/checkpoints/a")
    b = ingest.file_stream(spark, landing, schema, max_bytes=max_bytes).select(*columns)
    ingest.append_stream(b, f"{root}/b", f"{root}/checkpoints/b", trigger="once")
    batches = committed_batches(spark, f"{root}/checkpoints/a")
    return spark.read.parquet(f"{root}/a"), spark.read.parquet(f"{root}/b"), batches


def chained_streams(spark: SparkSession, landing: str, root: str, schema: StructType) -> DataFrame:
    """Landing -> bronze (unchanged) and bronze -> silver (with a parsed event time), two queries on
    their own processing-time triggers and checkpoints, drained in order."""
    use_utc(spark)
    bronze, silver = f"{root}/bronze", f"{root}/silver"
    s1 = ingest.file_stream(spark, landing, schema)
    q1 = ingest.append_stream(s1, bronze, f"{root}/checkpoints/bronze", trigger="processingTime", wait=False)
    # The second stream needs the bronze sink's log to exist before it starts.
    q1.processAllAvailable()
    s2 = spark.readStream.schema(schema).parquet(bronze).select(
        "device_id", "cca3", "humidity", "source_file", F.timestamp_millis("timestamp").alias("event_time")
    )
    q2 = ingest.append_stream(s2, silver, f"{root}/checkpoints/silver", trigger="processingTime", wait=False)
    drain_and_stop(q1, q2)
    return spark.read.parquet(silver)


def copy_new_rows(spark: SparkSession, source: str, target: str, checkpoint: str, schema: StructType, run_id: int, columns: list[str]) -> None:
    """Copy rows appended to ``source`` since the last run, stamping them with ``run_id``."""
    s = spark.readStream.schema(schema).parquet(source).select(*columns, F.lit(run_id).cast("int").alias("run_id"))
    ingest.append_stream(s, target, checkpoint)


ARRIVAL_IDENTITY = ["device_id", "timestamp"]


def _landed_partitions(spark: SparkSession, landing: str) -> int:
    return stateful.partitions_for(sum(f.size for f in files.data_files(spark, landing)))


def first_arrival_stream(spark: SparkSession, landing: str, root: str, schema: StructType, columns: list[str],
                         max_files: int | None = None) -> DataFrame:
    """Emit each (device_id, timestamp) identity once, from the earliest landed file that holds it.

    A micro-batch takes all files that have landed, or ``max_files``; the result is the same."""
    s = ingest.file_stream(spark, landing, schema, max_files=max_files).select(*columns)
    first = stateful.first_arrival(s, ARRIVAL_IDENTITY, ["file_modified", "source_file"])

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/table/batch_id={batch_id}")

    with stateful.state_on_disk(spark, _landed_partitions(spark, landing)):
        ingest.foreach_batch_stream(first, append, f"{root}/checkpoint", mode="update")
    return spark.read.parquet(f"{root}/table").select(*columns)


def on_time_arrival_stream(spark: SparkSession, landing: str, root: str, schema: StructType, columns: list[str], delay: str) -> DataFrame:
    """The first arrivals that are not late under an event-time watermark, judged file by file: one landed
    file per micro-batch."""
    s = ingest.file_stream(spark, landing, schema, max_files=1).select(*columns)
    out = stateful.first_arrival_on_time(s, ARRIVAL_IDENTITY, "timestamp", delay)
    with stateful.state_on_disk(spark, _landed_partitions(spark, landing)), stateful.batch_watermark(spark, no_data_batches=False):
        ingest.append_stream(out, f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table").select(*columns)


def tumbling_window_counts(spark: SparkSession, landing: str, root: str, schema: StructType, size: str = "5 minutes",
                           delay: str = "5 minutes") -> DataFrame:
    """One landed file per micro-batch; rows per (lcd, tumbling window), emitted when closed."""
    use_utc(spark)
    s = ingest.file_stream(spark, landing, schema, max_files=1)
    counts = stateful.tumbling_counts(s, "lcd", "timestamp", size, delay)
    with stateful.state_on_disk(spark, _landed_partitions(spark, landing)), stateful.batch_watermark(spark):
        ingest.append_stream(counts, f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def latest_per_device(spark: SparkSession, landing: str, root: str, schema: StructType, columns: list[str], files_per_batch: int = 1) -> DataFrame:
    """Bronze append of every landed reading, and a target merged batch by batch that keeps the
    newest reading per device (by timestamp, then the later landing file).

    A micro-batch takes ``files_per_batch`` files, or more where over 40 merges would be needed: each merge writes
    the whole target, so their number must not grow with the files."""
    table = LatestPerKeyTable(spark, f"{root}/target", ["device_id"], ["timestamp", "file_modified", "source_file"])
    bronze = ingest.write_batch_by_id(f"{root}/bronze")

    def run(batch: DataFrame, batch_id: int) -> None:
        bronze(batch, batch_id)
        table.merge_batch(batch.select(*columns), batch_id)

    s = ingest.file_stream(spark, landing, schema, max_files=ingest.files_per_batch(spark, landing, files_per_batch, batches=40))
    ingest.foreach_batch_stream(s, run, f"{root}/checkpoint")
    return table.read().select(*columns)


def enrich_from_registry(spark: SparkSession, landing: str, root: str, schema: StructType, registry: DataFrame) -> None:
    """One run of a stream enriched from the registry as it stands when the run starts."""
    s = ingest.file_stream(spark, landing, schema).select("device_id", "timestamp", "source_file")
    joined = s.join(registry.select("device_id", "model", "firmware"), "device_id", "left")
    ingest.append_stream(joined.select("device_id", "timestamp", "source_file", "model", "firmware"),
                         f"{root}/table", f"{root}/checkpoint")


def tracked_ingest(spark: SparkSession, landing: str, root: str, schema: StructType, name: str = "readings_ingest") -> DataFrame:
    """Ingest one file per micro-batch while a listener stores every progress record by stream id
    and UTC date; returns the stored log of this stream read back."""
    log = f"{root}/progress"
    tracker = tracking.ProgressTracker(spark, log)
    spark.streams.addListener(tracker)
    try:
        s = ingest.file_stream(spark, landing, schema, max_files=1)
        q = ingest.append_stream(s, f"{root}/table", f"{root}/checkpoint", name=name)
        last = q.lastProgress["batchId"] if q.lastProgress else -1
        expected = len(q.recentProgress) if last < 0 else None
        tracking.wait_for(lambda: tracker.stored[str(q.id)] >= (expected if expected is not None else last + 1), 120)
    finally:
        spark.streams.removeListener(tracker)
    return tracking.read_progress_log(spark, log).where(F.col("stream_id") == str(q.id))

"""Streaming jobs that read the readings, registry and transaction tables as file streams.

Each job runs its streams to completion (``availableNow``) with one checkpoint per target and reads
the targets back as the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesmith.functions import times
from lakesmith.session import qualified, settings, use_utc, work_dir
from lakesmith.sources.tables import READINGS_SCHEMA, read_table, stream_table
from lakesmith.streaming import ingest, rate, routing, stateful
from lakesmith.streaming.rowsink import PartitionFileWriter
from lakesmith.streaming.runs import run_to_end, with_trigger

# Dates that a task writes at the same time; only rows of further dates are sorted first, in memory.
OPEN_DATES = 64
ROUTE_COLUMNS = ["device_id", "timestamp", "humidity", "source_file"]
PARITY_ROUTES = {"even": "even", "odd": "odd"}


def _readings_stream(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, tables_dir, "device_readings", READINGS_SCHEMA, **options)


def parity_tag(col: str):
    """'even' / 'odd' by the parity of a key; a null key gets no tag."""
    return F.when(F.col(col) % 2 == 0, F.lit("even")).when(F.col(col) % 2 != 0, F.lit("odd"))


def partitioned_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream readings into a sink partitioned by UTC event date, with whole-second event time."""
    root = work_dir(spark, "by-date")
    df = _readings_stream(spark, tables_dir).select(
        "*",
        times.whole_seconds_instant("timestamp").alias("event_timestamp"),
        times.utc_date("timestamp").alias("event_date"),
    )
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_DATES)}):
        ingest.append_stream(df, f"{root}/table", f"{root}/checkpoint", partition_by=["event_date"], name="readings_by_event_date")
    schema = StructType(READINGS_SCHEMA.fields + [df.schema["event_timestamp"], df.schema["event_date"]])
    return spark.read.schema(schema).parquet(f"{root}/table")


def running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count per display colour; each batch overwrites the complete result table."""
    root = work_dir(spark, "running-count")
    counts = stateful.running_counts(_readings_stream(spark, tables_dir), "lcd")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/counts")

    w = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", f"{root}/checkpoint")
    run_to_end(with_trigger(w, "availableNow").start())
    return spark.read.parquet(f"{root}/counts")


def watermark_passthrough(spark: SparkSession, tables_dir: str, delay: str = "10 seconds") -> DataFrame:
    """Declare event time with a watermark on a stateless stream and rename it; nothing is dropped."""
    root = work_dir(spark, "passthrough")
    df = stateful.with_event_time(_readings_stream(spark, tables_dir), "timestamp", "_et", delay)
    out = df.select("device_id", F.col("_et").alias("event_time"), "humidity", "source_file")
    ingest.append_stream(out, f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four streams split by week of the event's UTC day of month, bag-unioned into one table."""
    root = work_dir(spark, "union")
    day = times.utc_day_of_month("timestamp")
    base = _readings_stream(spark, tables_dir).select("device_id", "timestamp", "source_file")
    weeks = [
        base.where(day.between(1, 7)),
        base.where(day.between(8, 14)),
        base.where(day.between(15, 21)),
        base.where((day >= 22) | day.isNull()),
    ]
    unioned = weeks[0].union(weeks[1]).union(weeks[2]).union(weeks[3])
    ingest.append_stream(unioned, f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def _targets(root: str) -> dict[str, str]:
    return {name: f"{root}/{name}" for name in PARITY_ROUTES}


def route_via_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land tagged readings in a bronze table partitioned by parity tag, then stream each tag to its
    own table; rows with a null device id get no tag and reach no table."""
    root = work_dir(spark, "route-bronze")
    tagged = _readings_stream(spark, tables_dir).select(*ROUTE_COLUMNS, parity_tag("device_id").alias("tag"))
    routing.route_via_table(spark, tagged, "tag", PARITY_ROUTES, f"{root}/bronze", _targets(root), f"{root}/checkpoints")
    return routing.read_routes(spark, _targets(root)).select("route", *ROUTE_COLUMNS)


def route_via_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route readings by parity with no bronze copy: one query and checkpoint per target table."""
    root = work_dir(spark, "route-view")
    tagged = _readings_stream(spark, tables_dir).select(*ROUTE_COLUMNS, parity_tag("device_id").alias("tag"))
    routing.route_via_view(tagged, "tag", PARITY_ROUTES, _targets(root), f"{root}/checkpoints")
    return routing.read_routes(spark, _targets(root)).select("route", *ROUTE_COLUMNS)


def route_single_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route readings by parity reading each micro-batch once for both targets (replay-safe)."""
    root = work_dir(spark, "route-single")
    tagged = _readings_stream(spark, tables_dir).select(*ROUTE_COLUMNS, parity_tag("device_id").alias("tag"))
    routing.route_single_pass(tagged, "tag", PARITY_ROUTES, _targets(root), f"{root}/checkpoint")
    return routing.read_routes(spark, _targets(root)).select("route", *ROUTE_COLUMNS)


def split_and_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three colour streams unioned into bronze; bronze routed to even/odd tables; rows per cca3 of
    bronze counted by a batch job."""
    root = work_dir(spark, "split")
    base = _readings_stream(spark, tables_dir).select(*ROUTE_COLUMNS, "cca3", "lcd")
    colours = [base.where(F.col("lcd") == c) for c in ("green", "yellow", "red")]
    bronze_stream = colours[0].union(colours[1]).union(colours[2])
    ingest.append_stream(bronze_stream, f"{root}/bronze", f"{root}/checkpoints/bronze")
    from_bronze = spark.readStream.schema(bronze_stream.schema).parquet(f"{root}/bronze")
    tagged = from_bronze.select(*ROUTE_COLUMNS, parity_tag("device_id").alias("tag"))
    routing.route_via_view(tagged, "tag", PARITY_ROUTES, _targets(root), f"{root}/checkpoints")
    return spark.read.parquet(f"{root}/bronze").groupBy("cca3").agg(F.count(F.lit(1)).alias("n"))


PUBLISHED = [
    ("readings_celsius", "Celsius", "Readings reported in degrees Celsius"),
    ("readings_fahrenheit", "Fahrenheit", "Readings reported in degrees Fahrenheit"),
]


def publish_named_tables(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Publish two independent streams (by temperature scale) as named tables, each with its own
    location, comment, properties and checkpoint; read them back by name.

    The tables are made in ``database``, by default a new one; a table that exists there is an error."""
    root = work_dir(spark, "publish")
    database = database or f"iot_{root.rsplit('-', 1)[-1]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/warehouse'")
    parts = []
    for name, scale, comment in PUBLISHED:
        path = f"{root}/{name}"
        spark.sql(
            f"CREATE TABLE {database}.{name} (device_id BIGINT, scale STRING, temp BIGINT, timestamp BIGINT) "
            f"USING parquet LOCATION '{path}' COMMENT '{comment}' "
            f"TBLPROPERTIES ('quality' = 'silver', 'scale' = '{scale}')"
        )
        s = _readings_stream(spark, tables_dir).where(F.col("scale") == scale).select("device_id", "scale", "temp", "timestamp")
        ingest.append_stream(s, path, f"{root}/checkpoints/{name}")
        parts.append(spark.table(f"{database}.{name}").select(F.lit(name).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1])


def row_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver streamed readings through an executor-side per-row writer; read its files back."""
    root = work_dir(spark, "row-sink")
    df = _readings_stream(spark, tables_dir).select("device_id", "timestamp", "lcd")
    w = df.writeStream.foreach(PartitionFileWriter(qualified(spark, f"{root}/files"), df.schema)).option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    run_to_end(with_trigger(w, "availableNow").start())
    return spark.read.parquet(f"{root}/files").select("device_id", "timestamp", "lcd")


def rate_batches_with_run_id(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Three runs of a generated stream, each one batch of n rows (n = registry size), tagged with the
    run number and load date; values continue across runs from the checkpoint."""
    use_utc(spark)
    root = work_dir(spark, "rate-runs")
    n = read_table(spark, tables_dir, "devices").count()
    for run in range(1, runs + 1):
        rate.append_generated_batch(spark, n, run, f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def rate_parity_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate N numbered rows (N = readings count), tag by parity, land in a bronze table
    partitioned by tag, and stream each tag to its own table."""
    use_utc(spark)
    root = work_dir(spark, "rate-route")
    n = read_table(spark, tables_dir, "device_readings").count()
    gen = rate.numbered_rows(spark, n).select(
        "value", "timestamp", F.when(F.col("value") % 2 == 0, "even").otherwise("odd").alias("tag")
    )
    ingest.append_stream(gen, f"{root}/bronze", f"{root}/checkpoints/bronze", partition_by=["tag"], trigger="once")
    for name in PARITY_ROUTES:
        src = spark.readStream.schema(gen.schema).parquet(f"{root}/bronze").where(F.col("tag") == name)
        ingest.append_stream(src.drop("tag"), f"{root}/{name}", f"{root}/checkpoints/{name}")
    return routing.read_routes(spark, _targets(root)).select("route", "value", "timestamp")


def transactions_dedup_within_watermark(spark: SparkSession, tables_dir: str, delay: str = "1 hour") -> DataFrame:
    """Drop re-delivered transactions by txn_id within an event-time watermark on received_at;
    state is bounded because a key's state is evicted once the watermark passes it."""
    use_utc(spark)
    root = work_dir(spark, "txn-dedup")
    schema = read_table(spark, tables_dir, "game_transactions").schema
    s = stream_table(spark, tables_dir, "game_transactions", schema)
    out = stateful.dedup_within_watermark(s, ["txn_id"], "received_at", delay)
    ingest.append_stream(out, f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


# Reference SQL (DuckDB dialect) for the stream jobs whose output is fixed by the tables.
_ROUTES = (
    "SELECT CASE WHEN device_id % 2 = 0 THEN 'even' ELSE 'odd' END AS route, device_id, timestamp, humidity, source_file "
    "FROM device_readings WHERE device_id IS NOT NULL"
)
ROUTED_READINGS_SQL = _ROUTES
PARTITIONED_BY_DATE_SQL = (
    "SELECT *, make_timestamp(CAST(floor(timestamp / 1000) AS BIGINT) * 1000000) AS event_timestamp, "
    "CAST(epoch_ms(timestamp) AS DATE) AS event_date FROM device_readings"
)
RUNNING_COUNT_SQL = "SELECT lcd, count(*) AS n FROM device_readings GROUP BY lcd"
PASSTHROUGH_SQL = "SELECT device_id, epoch_ms(timestamp) AS event_time, humidity, source_file FROM device_readings"
UNION_SOURCES_SQL = "SELECT device_id, timestamp, source_file FROM device_readings"
SPLIT_AND_COUNT_SQL = "SELECT cca3, count(*) AS n FROM device_readings GROUP BY cca3"
PUBLISHED_SQL = (
    "SELECT CASE WHEN scale = 'Celsius' THEN 'readings_celsius' ELSE 'readings_fahrenheit' END AS table_name, "
    "device_id, scale, temp, timestamp FROM device_readings WHERE scale IN ('Celsius', 'Fahrenheit')"
)
ROW_SINK_SQL = "SELECT device_id, timestamp, lcd FROM device_readings"

"""Incremental ingestion of landed files.

A file stream tracks every file it has read in its checkpoint, so each landed file is ingested
exactly once and a restart resumes after the last committed batch.  Files are taken in modification
time order; ``max_files`` / ``max_bytes`` cap each micro-batch (admission control).
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesmith.functions.json_paths import CORRUPT_RECORD
from lakesmith.sources import files
from lakesmith.streaming.runs import light_checkpoints, run_to_end, with_trigger


# Folder names such as ``day=1`` in a landing area are part of the path, not columns.
NESTED = {"recursiveFileLookup": "true"}


def path_below(spark: SparkSession, root: str) -> Column:
    """Path of the file that a row was read from, below ``root`` and unescaped; it starts with a slash."""
    folder = files.plain_path(spark, root)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring(path, F.locate(f"{folder}/", path) + len(folder), F.length(path))


def file_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files: int | None = None,
    max_bytes: int | None = None,
    ignore_corrupt: bool = False,
    ignore_missing: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """A stream over files landing in ``landing_dir``, read with a declared schema."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if ignore_corrupt:
        reader = reader.option("ignoreCorruptFiles", "true")
    if ignore_missing:
        reader = reader.option("ignoreMissingFiles", "true")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(landing_dir)


def files_per_batch(spark: SparkSession, landing_dir: str, least: int, batches: int) -> int:
    """Files to admit per micro-batch: ``least``, or more if the landed files would take over ``batches`` batches.

    What every batch costs besides its own rows, such as a snapshot of the target, then doesn't multiply with the files.
    """
    return max(least, -(-len(files.data_files(spark, landing_dir)) // batches))


def append_stream(
    df: DataFrame,
    target: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    trigger: str = "availableNow",
    name: str | None = None,
    fmt: str = "parquet",
    wait: bool = True,
    interval: str = "1 second",
):
    """Checkpointed append of a stream into a file table; waits for a bounded run to finish."""
    w = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    with light_checkpoints(df.sparkSession, checkpoint):
        q = with_trigger(w, trigger, interval).start(target)
        return run_to_end(q) if wait and trigger != "processingTime" else q


def write_batch_by_id(target: str, partition_by: list[str] | None = None, report: str | None = None) -> Callable:
    """A ``foreachBatch`` function that writes each micro-batch into its own ``batch_id=N`` folder
    with overwrite, so a batch replayed after a failure replaces its own rows instead of adding them.
    Empty batches write nothing.  With ``report``, the batch's row count is recorded as one row
    (observed during the write, no second scan).  A partitioned target gets few files per value and batch."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        obs = Observation(f"rows_{batch_id}")
        observed = batch.observe(obs, F.count(F.lit(1)).alias("rows"))
        if batch.isEmpty():
            rows = 0
        else:
            w = observed.write.mode("overwrite")
            if partition_by:
                w = observed.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
            w.parquet(f"{target}/batch_id={batch_id}")
            rows = int(obs.get.get("rows", 0) or 0)
        if report:
            spark.createDataFrame([(batch_id, rows)], "batch_id long, rows long").write.mode("overwrite").parquet(
                f"{report}/batch={batch_id}"
            )

    return run


def foreach_batch_stream(df: DataFrame, fn: Callable, checkpoint: str, trigger: str = "availableNow", wait: bool = True,
                         mode: str = "append"):
    with light_checkpoints(df.sparkSession, checkpoint):
        q = with_trigger(df.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint), trigger).start()
        return run_to_end(q) if wait and trigger != "processingTime" else q


def read_batches(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame:
    """Rows written by ``write_batch_by_id`` (the ``batch_id`` folder column is dropped)."""
    reader = spark.read
    df = reader.parquet(target)
    return df.drop("batch_id") if schema is None else df.select(*schema.fieldNames())


def batch_ingest(
    spark: SparkSession,
    landing_dir: str,
    target: str,
    schema: StructType,
    predicate=None,
    fmt: str = "parquet",
) -> None:
    """Batch-read every landed file, keep rows where ``predicate`` is true (null counts as false), and
    append to ``target``.  A predicate that is always
    false appends nothing (Spark still writes an empty file with the schema), and never fails."""
    df = spark.read.format(fmt).schema(schema).load(landing_dir)
    if predicate is not None:
        df = df.where(F.coalesce(predicate, F.lit(False)))
    df.write.mode("append").parquet(target)


def saved_schema(spark: SparkSession, landing_dir: str, schema_path: str, fmt: str = "parquet",
                 options: Mapping[str, str] | None = None) -> StructType:
    """The landing files' schema, inferred once by a batch read and saved as JSON at ``schema_path``;
    later calls (stream restarts) load the saved schema instead of inferring again."""
    text = files.read_text(spark, schema_path)
    if text is not None:
        return StructType.fromJson(json.loads(text))
    schema = spark.read.format(fmt).options(**(options or {})).load(landing_dir).schema
    files.write_text(spark, schema_path, schema.json())
    return schema


def grown_schema(spark: SparkSession, landing_dir: str, schema_path: str) -> StructType:
    """The schema of landed JSON files, saved at ``schema_path``, with the fields that newer files add to it.

    Only files modified since the last call are read for it.  Fields that are known keep their type.
    """
    text = files.read_text(spark, schema_path)
    saved = json.loads(text) if text else {"modified_ms": -1, "schema": StructType().jsonValue()}
    schema = StructType.fromJson(saved["schema"])
    newest = max((f.modified_ms for f in files.data_files(spark, landing_dir)), default=-1)
    if newest > saved["modified_ms"]:
        reader = spark.read.options(**NESTED)
        if text:
            since = dt.datetime.fromtimestamp(saved["modified_ms"] // 1000, dt.timezone.utc)
            reader = reader.option("modifiedAfter", since.strftime("%Y-%m-%dT%H:%M:%S")).option("timeZone", "UTC")
        for field in reader.json(landing_dir).schema:
            if field.name not in schema.names and field.name != CORRUPT_RECORD:
                schema.add(field)
        files.write_text(spark, schema_path, json.dumps({"modified_ms": newest, "schema": schema.jsonValue()}))
    return schema

"""Starting and draining streaming queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakesmith.session import settings
from lakesmith.sources import files

CHECKPOINT_WRITER = "spark.sql.streaming.checkpointFileManagerClass"
LOCAL_DISK = {
    CHECKPOINT_WRITER: "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
    "spark.sql.streaming.fileSink.log.cleanupDelay": "1min",
    "spark.sql.streaming.fileSource.log.cleanupDelay": "1min",
}


@contextmanager
def light_checkpoints(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Run streams with logs that cost less per micro-batch, if ``checkpoint`` lies on a local disk.

    There Spark's default starts several processes to write one log file.  It also keeps merged log files for ten
    minutes, for file systems that list new files late, and each micro-batch lists them all.  Other file systems keep
    the defaults, and so does a session that names its own way of writing checkpoints.
    """
    own = spark.conf.get(CHECKPOINT_WRITER, None)
    with settings(spark, LOCAL_DISK if own is None and files.is_local(spark, checkpoint) else {}):
        yield


def with_trigger(writer: DataStreamWriter, trigger: str = "availableNow", interval: str = "1 second") -> DataStreamWriter:
    """Apply a named trigger: 'availableNow' (drain in capped batches), 'once' (one batch that ignores
    admission caps) or 'processingTime' (run on an interval until stopped)."""
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    if trigger == "processingTime":
        return writer.trigger(processingTime=interval)
    raise ValueError(f"unknown trigger {trigger!r}")


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a bounded (availableNow / once) query to finish; re-raise its failure."""
    query.awaitTermination()
    return query


def drain_and_stop(*queries: StreamingQuery) -> None:
    """Process everything available on each unbounded query in order, then stop them all."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()


def committed_batches(spark: SparkSession, checkpoint: str) -> int:
    """Micro-batches that a stream has committed, from the number of the latest one in its checkpoint.

    Batches are numbered from 0.  Progress records and commit files are kept for recent batches only."""
    commits = spark.read.format("binaryFile").load(f"{checkpoint}/commits").select("path").where(F.col("path").rlike("/[0-9]+$"))
    latest = commits.agg(F.max(F.regexp_extract("path", "([0-9]+)$", 1).cast("long"))).first()[0]
    return 0 if latest is None else latest + 1

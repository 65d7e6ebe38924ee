"""Generated streams: numbered rows at a fixed count per micro-batch, stamped with a run id.

The ``rate-micro-batch`` source emits ``rows_per_batch`` consecutive values per batch; its offset is
kept in the checkpoint, so values continue after a restart instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.streaming.ingest import append_stream


def numbered_rows(spark: SparkSession, rows_per_batch: int, partitions: int | None = None) -> DataFrame:
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch)
    if partitions:
        reader = reader.option("numPartitions", partitions)
    return reader.load()


def append_generated_batch(spark: SparkSession, rows_per_batch: int, run_id: int, target: str, checkpoint: str) -> None:
    """One run: one micro-batch of generated rows tagged with the run id and the load date."""
    df = numbered_rows(spark, rows_per_batch).select(
        "value",
        F.lit(run_id).cast("int").alias("batch_id"),
        F.current_date().alias("etl_date"),
        "timestamp",
    )
    append_stream(df, target, checkpoint, trigger="once")

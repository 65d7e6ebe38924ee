"""Stream fan-out: route tagged rows of one stream to several target tables.

Three strategies with the same result:
* via a bronze table partitioned by the tag, with one filtered stream per target (partition pruning
  limits each target stream to its own folder);
* via a shared streaming view, one query and checkpoint per target (each re-reads the source);
* single pass, ``foreachBatch`` reading each micro-batch once, caching it for both writes and
  releasing it afterwards; writes go to ``batch_id=N`` folders so a replay does not duplicate rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesmith.streaming.ingest import append_stream, foreach_batch_stream


def route_via_table(
    spark: SparkSession,
    tagged: DataFrame,
    tag_col: str,
    routes: Mapping[str, str],
    bronze: str,
    targets: Mapping[str, str],
    checkpoints: str,
    trigger: str = "availableNow",
) -> None:
    """Land ``tagged`` in ``bronze`` partitioned by ``tag_col``; then stream each tag value in
    ``routes`` (target name -> tag value) from bronze to ``targets[name]``."""
    append_stream(tagged, bronze, f"{checkpoints}/bronze", partition_by=[tag_col], trigger=trigger)
    schema: StructType = tagged.schema
    for name, value in routes.items():
        src = spark.readStream.schema(schema).parquet(bronze).where(F.col(tag_col) == value)
        append_stream(src.drop(tag_col), targets[name], f"{checkpoints}/{name}", trigger=trigger)


def route_via_view(
    tagged: DataFrame,
    tag_col: str,
    routes: Mapping[str, str],
    targets: Mapping[str, str],
    checkpoints: str,
    trigger: str = "availableNow",
) -> None:
    """One query per target over the same streaming view, each with its own checkpoint."""
    for name, value in routes.items():
        out = tagged.where(F.col(tag_col) == value).drop(tag_col)
        append_stream(out, targets[name], f"{checkpoints}/{name}", trigger=trigger)


def route_single_pass(
    tagged: DataFrame,
    tag_col: str,
    routes: Mapping[str, str],
    targets: Mapping[str, str],
    checkpoint: str,
    trigger: str = "availableNow",
) -> None:
    """Read each micro-batch once and write every target from it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, value in routes.items():
                part = batch.where(F.col(tag_col) == value).drop(tag_col)
                part.write.mode("overwrite").parquet(f"{targets[name]}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    foreach_batch_stream(tagged, write, checkpoint, trigger)


def read_routes(spark: SparkSession, targets: Mapping[str, str], route_col: str = "route") -> DataFrame:
    """Union of the target tables with a column naming the table each row came from."""
    parts = [spark.read.parquet(path).withColumn(route_col, F.lit(name)) for name, path in targets.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.drop("batch_id") if "batch_id" in out.columns else out

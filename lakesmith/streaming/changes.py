"""Change-feed streams and keyed merges driven by micro-batches.

The change table is append-only Parquet.  It may be partitioned by ``_commit_version``, but a folder per version
makes a file or more of every commit, and a stream's time grows with its files: small commits better share files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesmith.operators.dedup import latest_per_key
from lakesmith.sources import files
from lakesmith.streaming.ingest import append_stream, foreach_batch_stream


def change_stream(spark: SparkSession, feed_dir: str, schema: StructType, starting_version: int | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Change rows as a stream, from ``starting_version`` on (of a table partitioned by version, folders below it are pruned)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.parquet(feed_dir)
    if starting_version is not None:
        df = df.where(F.col("_commit_version") >= starting_version)
    return df


def copy_changes(spark: SparkSession, feed_dir: str, schema: StructType, target: str, checkpoint: str,
                 starting_version: int | None = None, max_files: int | None = None) -> None:
    """Append change rows to an append-only target, stored as change rows and never applied."""
    append_stream(change_stream(spark, feed_dir, schema, starting_version, max_files), target, checkpoint)


def forward_inserts(spark: SparkSession, feed_dir: str, schema: StructType, target: str, checkpoint: str,
                    columns: Sequence[str], max_files: int | None = None) -> None:
    """Forward the insert rows of commits that only inserted; read them with ``read_forwarded``.

    A commit's rows may arrive in several micro-batches, and a late delete or update spoils inserts that
    came before it.  So each batch stores its inserts, and apart from them the versions of all other
    changes; reading leaves out every insert of such a version."""

    def run(batch: DataFrame, batch_id: int) -> None:
        inserted = F.col("_change_type") == "insert"
        rows = batch.where(inserted).select(*dict.fromkeys([*columns, "_commit_version"]))
        rows.write.mode("overwrite").parquet(f"{target}/inserts/batch_id={batch_id}")
        batch.where(~inserted).select("_commit_version").distinct().write.mode("overwrite").parquet(
            f"{target}/changed/batch_id={batch_id}")

    foreach_batch_stream(change_stream(spark, feed_dir, schema, None, max_files), run, checkpoint)


def read_forwarded(spark: SparkSession, target: str, columns: Sequence[str]) -> DataFrame:
    """The rows that ``forward_inserts`` has let through so far."""
    changed = spark.read.parquet(f"{target}/changed").select("_commit_version").distinct()
    return spark.read.parquet(f"{target}/inserts").join(changed, "_commit_version", "left_anti").select(*columns)


class LatestPerKeyTable:
    """A keyed table kept at the newest row per key, merged from micro-batches.

    Each batch is merged with the previous snapshot by ``max_by`` over ``order`` and written as
    snapshot N under ``root``; the stream checkpoint records which batches are done.  A run keeps the last two
    of its snapshots: the current one, and the one from which its batch can be merged again.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], order: Sequence[str]):
        self.spark, self.root, self.keys, self.order = spark, root.rstrip("/"), list(keys), list(order)
        self._written: list[str] = []

    def _latest_snapshot(self, before: int | None = None) -> str | None:
        ids = sorted(int(name.partition("=")[2]) for name in files.folders(self.spark, self.root))
        ids = [i for i in ids if before is None or i < before]
        return f"{self.root}/snapshot={ids[-1]}" if ids else None

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into snapshot ``batch_id``, always built from the newest snapshot
        before it, so a replayed batch (even after a half-written snapshot) redoes the same merge."""
        rows = batch.where(F.col(self.keys[0]).isNotNull() & F.col(self.order[0]).isNotNull())
        prev = self._latest_snapshot(before=batch_id)
        both = rows if prev is None else self.spark.read.parquet(prev).select(*rows.columns).unionByName(rows)
        path = f"{self.root}/snapshot={batch_id}"
        latest_per_key(both, self.keys, self.order).write.mode("overwrite").parquet(path)
        self._written = [*(p for p in self._written if p != path), path]
        while len(self._written) > 2:
            files.delete(self.spark, self._written.pop(0))

    def read(self) -> DataFrame:
        prev = self._latest_snapshot()
        return self.spark.read.parquet(prev)

"""Table layout jobs: sorted conversion, range clustering, optimized writes, compaction and table
reports.  Each is a plain Spark write; sizes come from file listings, rows from scans.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.session import settings
from lakesmith.sources import files

DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024


def write_range_files(df: DataFrame, path: str, by: str, n_files: int, fmt: str = "parquet", split_by: str | None = None) -> None:
    """Write ``n_files`` files, each sorted by ``by``, with disjoint ``by`` ranges across files.

    With ``split_by``, a value of ``by`` that holds many rows spans several files, by ranges of that column.

    Range partitioning (not ``repartition`` + global sort, whose sort would discard the count) gives
    one task per range; nulls sort first, so they all sit in the first file.
    """
    keys = [F.col(by).asc_nulls_first()]
    if split_by:
        keys.append(F.when(F.col(by).isNotNull(), F.col(split_by)).asc_nulls_first())
    (df.repartitionByRange(n_files, *keys).sortWithinPartitions(*keys)
       .write.mode("errorifexists").format(fmt).save(path))


def zorder_key(df: DataFrame, cols: Sequence[str], bits: int = 10, relative_error: float = 0.001):
    """A Z-order (Morton) key over several columns: each column is mapped to a range bucket of
    ``2**bits`` buckets by approximate quantiles (one pass over the data, a small sketch per task),
    and the bucket bits are interleaved so rows close in every column get close keys.
    Nulls take bucket 0."""
    probs = [i / (1 << bits) for i in range(1, 1 << bits)]
    bounds = df.approxQuantile(list(cols), probs, relative_error)
    buckets = []
    for c, b in zip(cols, bounds):
        cuts = sorted(set(b))
        bucket = F.lit(0)
        for cut in cuts:
            bucket = bucket + F.when(F.col(c) > F.lit(cut), 1).otherwise(0)
        buckets.append(F.coalesce(bucket, F.lit(0)).cast("long"))
    key = F.lit(0).cast("long")
    for bit in range(bits):
        for i, b in enumerate(buckets):
            shifted = F.shiftleft(F.shiftright(b, bit).bitwiseAND(F.lit(1)), bit * len(buckets) + i)
            key = key.bitwiseOR(shifted)
    return key


def write_zordered(df: DataFrame, path: str, cols: Sequence[str], n_files: int, bits: int = 6) -> None:
    """Cluster rows by a Z-order key over ``cols`` into ``n_files`` files (one column: a range sort)."""
    if len(cols) == 1:
        write_range_files(df, path, cols[0], n_files)
        return
    keyed = df.withColumn("_z", zorder_key(df, cols, bits))
    (keyed.repartitionByRange(n_files, "_z").sortWithinPartitions("_z").drop("_z")
          .write.mode("errorifexists").parquet(path))


def write_rebalanced(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = (),
    target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES,
    mode: str = "errorifexists",
    max_records_per_file: int | None = None,
) -> None:
    """Optimized write: shuffle by the partition columns before writing so each partition value gets
    few, evenly sized files.

    The ``rebalance`` hint lets adaptive execution split a large partition value into target-sized
    tasks and merge small ones, so a value that holds a third of the rows is still written in parallel.
    """
    spark = df.sparkSession
    prev = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_file_bytes))
    try:
        hinted = df.hint("rebalance", *partition_cols) if partition_cols else df.hint("rebalance")
        w = hinted.write.mode(mode)
        if max_records_per_file:
            w = w.option("maxRecordsPerFile", max_records_per_file)
        if partition_cols:
            w = w.partitionBy(*partition_cols)
        w.parquet(path)
    finally:
        if prev is None:
            spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        else:
            spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", prev)


def files_for(total_bytes: int, target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> int:
    """Files that hold so many bytes with none above the target size, at least one."""
    return max(1, -(-total_bytes // target_file_bytes))


def _write_packed(spark: SparkSession, sources: Sequence[str], target: str, target_file_bytes: int) -> None:
    """Write the rows of Parquet files or folders again, in files of up to about the target size.

    Each task reads as many old files as fill a new one.  No row is shuffled, as rows in transit take several times
    the space that they take in a Parquet file.
    """
    packing = {"maxPartitionBytes": target_file_bytes, "openCostInBytes": 0, "minPartitionNum": 1}
    with settings(spark, {f"spark.sql.files.{k}": str(v) for k, v in packing.items()}):
        spark.read.parquet(*sources).write.mode("errorifexists").parquet(target)


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    partition_cols: Sequence[str] = (),
    target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES,
) -> None:
    """Rewrite a table fragmented into small files as fewer large ones at a new location.

    Readers of ``source`` are undisturbed.  Each new file takes the rows of some old ones.  For a partitioned table the rewrite goes through the rebalancing shuffle,
    so a partition value holding a large share of the rows is written by several tasks.
    """
    if partition_cols:
        write_rebalanced(spark.read.parquet(source), target, partition_cols, target_file_bytes)
        return
    _write_packed(spark, [source], target, target_file_bytes)


class AutoCompactingTable:
    """A partitioned Parquet table, created and owned by this object, that compacts itself after
    each append: once a partition holds at least ``min_files`` small files (under half the target size),
    these are rewritten as files of the target size, or as one if they hold less.

    The table folder is made under ``parent`` by this object, so it only ever removes files it wrote.
    """

    def __init__(self, spark: SparkSession, parent: str, partition_col: str, min_files: int = 50, target_file_bytes: int = 128 << 20):
        self.spark = spark
        self.path = f"{parent.rstrip('/')}/table-{uuid.uuid4().hex[:8]}"
        self.partition_col = partition_col
        self.min_files = min_files
        self.target_file_bytes = target_file_bytes
        self.compactions: list[tuple[int, str]] = []
        self._writes = 0

    def files_per_partition(self) -> dict[str, list[files.FileInfo]]:
        by_part: dict[str, list[files.FileInfo]] = {}
        for f in files.data_files(self.spark, self.path):
            part = f.path.rsplit("/", 2)[-2]
            by_part.setdefault(part, []).append(f)
        return by_part

    def append(self, df: DataFrame, files_per_partition: int = 1) -> None:
        """Append ``df`` (``files_per_partition`` files per partition value), then auto-compact."""
        out = df.repartition(files_per_partition, F.col(self.partition_col), F.rand())
        out.write.mode("append").partitionBy(self.partition_col).parquet(self.path)
        self._writes += 1
        for part, fs in self.files_per_partition().items():
            small = [f for f in fs if 2 * f.size < self.target_file_bytes]
            if len(small) >= self.min_files:
                self._compact_partition(part, small)

    def _compact_partition(self, part: str, old: list[files.FileInfo]) -> None:
        part_dir = f"{self.path}/{part}"
        staging = f"{self.path}/_staging-{uuid.uuid4().hex[:8]}"
        _write_packed(self.spark, [f.path for f in old], staging, self.target_file_bytes)
        new = files.data_files(self.spark, staging)
        # Move the compacted file in before removing the files it replaces: a crash in between can
        # leave rows twice (visible, repairable) but never loses them.  There is no transaction log.
        for f in new:
            files.rename(self.spark, f.path, f"{part_dir}/compacted-{uuid.uuid4().hex[:8]}.parquet")
        for f in old:
            files.delete(self.spark, f.path)
        files.delete(self.spark, staging)
        self.compactions.append((self._writes, part))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)


class LoadedTable:
    """A table of appended loads that can be compacted while streams copy from it.

    The folder holds one subfolder per load and those that compaction has made of them.  Batch readers take all
    of it (``read``).  Streams follow ``loads``, a pattern that leaves the compacted folders out, so that rows
    which they have taken already don't come again.  The folder is made by this object, and ``compact`` removes
    only loads that this object wrote.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.spark, self.path = spark, f"{parent.rstrip('/')}/table-{uuid.uuid4().hex[:8]}"
        self.loads = f"{self.path}/load=*"
        self._parts: list[str] = []
        self._written = 0

    def _next(self, kind: str) -> str:
        self._written += 1
        return f"{self.path}/{kind}={self._written}"

    def append(self, rows: DataFrame) -> None:
        path = self._next("load")
        rows.write.parquet(path)
        self._parts.append(path)

    def compact(self) -> None:
        """Rewrite what has been loaded so far in files of the target size.  Streams must have taken it."""
        old, new = self._parts, self._next("compacted")
        _write_packed(self.spark, old, new, DEFAULT_TARGET_FILE_BYTES)
        self._parts = [new]
        for path in old:
            files.delete(self.spark, path)

    def read(self) -> DataFrame:
        return self.spark.read.option("recursiveFileLookup", "true").parquet(self.path)


def table_detail(spark: SparkSession, path: str, partition_cols: Sequence[str]) -> DataFrame:
    """Files, bytes and rows per partition of a Parquet table, computed by one scan of file metadata.

    Rows are counted per data file from the scan; bytes come from each file's size.
    """
    df = spark.read.parquet(path)
    per_file = df.groupBy(*partition_cols, F.col("_metadata.file_path").alias("_file")).agg(
        F.count(F.lit(1)).alias("_rows"), F.first("_metadata.file_size").alias("_bytes")
    )
    return per_file.groupBy(*partition_cols).agg(
        F.count(F.lit(1)).alias("num_files"),
        F.sum("_bytes").cast("bigint").alias("size_bytes"),
        F.sum("_rows").cast("bigint").alias("num_rows"),
    )

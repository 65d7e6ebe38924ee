"""Table layout and table-report jobs over device readings and the registry: sorted conversion,
clustering, optimized writes, auto-compaction, audited writes, per-partition detail and a catalog
inventory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.operators import layout
from lakesmith.operators.audit import AuditedTable
from lakesmith.operators.dedup import distinct_rows
from lakesmith.plans.readings import load_id
from lakesmith.session import use_utc, work_dir
from lakesmith.sources import files
from lakesmith.sources.tables import read_table, table_path

LAYOUT_COLUMNS = ["device_id", "timestamp", "humidity", "source_file"]


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "device_readings")


def convert_sorted_files(spark: SparkSession, tables_dir: str, n_files: int = 8, fmt: str = "orc") -> DataFrame:
    """Convert readings into ``n_files`` time-ordered files of another format; returns them read back."""
    path = f"{work_dir(spark, 'sorted')}/readings.{fmt}"
    layout.write_range_files(_readings(spark, tables_dir).select(*LAYOUT_COLUMNS), path, "timestamp", n_files, fmt)
    return spark.read.format(fmt).load(path)


def cluster_by_device(spark: SparkSession, tables_dir: str, n_files: int = 16) -> DataFrame:
    """Rewrite readings range-clustered by device id, so a device filter skips most files.

    A device with many readings spans several files, by time; readings without a device id share one."""
    path = f"{work_dir(spark, 'clustered')}/readings"
    layout.write_range_files(_readings(spark, tables_dir).select(*LAYOUT_COLUMNS), path, "device_id", n_files, split_by="timestamp")
    return spark.read.parquet(path)


def write_optimized(spark: SparkSession, tables_dir: str, target_file_bytes: int = layout.DEFAULT_TARGET_FILE_BYTES) -> DataFrame:
    """Write readings partitioned by cca3 after a rebalancing shuffle: few, even files per partition."""
    path = f"{work_dir(spark, 'optimized')}/readings"
    df = _readings(spark, tables_dir).select("cca3", "device_id", "timestamp", "humidity")
    layout.write_rebalanced(df, path, ["cca3"], target_file_bytes)
    return spark.read.parquet(path).select("cca3", "device_id", "timestamp", "humidity")


def file_order(df: DataFrame) -> DataFrame:
    """Position (0-based) of each landing file in file_modified order.

    The landing-file list is metadata-sized (one row per file), so it is ranked on its own and joined
    back by file name.
    """
    files_ = df.groupBy("source_file").agg(F.max("file_modified").alias("_fm"))
    ranked = files_.select(
        "source_file",
        (F.row_number().over(Window.orderBy("_fm", "source_file")) - 1).alias("file_no"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n_files"),
    )
    return df.join(ranked, "source_file")


def compact_auto(spark: SparkSession, tables_dir: str, writes: int = 6, min_files: int = 5, files_per_write: int | None = None) -> DataFrame:
    """Append readings in ``writes`` loads (by landing-file order) to a table partitioned by lcd,
    compacting after each load every partition that has reached ``min_files`` files.

    A load is written by as many tasks as its size needs, two at least."""
    root = work_dir(spark, "auto-compact")
    df = file_order(_readings(spark, tables_dir)).withColumn(
        "_load", (F.col("file_no") * writes / F.col("n_files")).cast("int")
    )
    # Split the input into its loads once (one scan); each load then reads only its own folder.
    df.select("lcd", "device_id", "timestamp", "source_file", "_load").write.partitionBy("_load").parquet(f"{root}/loads")
    loads = spark.read.parquet(f"{root}/loads")
    if files_per_write is None:
        size = sum(f.size for f in files.data_files(spark, f"{root}/loads"))
        files_per_write = max(2, layout.files_for(size, writes * layout.DEFAULT_TARGET_FILE_BYTES))
    table = layout.AutoCompactingTable(spark, root, "lcd", min_files)
    for load in range(writes):
        part = loads.where(F.col("_load") == load).select("lcd", "device_id", "timestamp", "source_file")
        table.append(part, files_per_partition=files_per_write)
    return table.read().select("lcd", "device_id", "timestamp", "source_file")


def write_audit_history(spark: SparkSession, tables_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Four audited writes to a new table: create, append, empty append, overwrite with distinct rows.

    The first write takes files modified before ``cutoff``, by default the 15th of the month of the first."""
    root = work_dir(spark, "audited")
    table = AuditedTable(spark, f"{root}/table", f"{root}/audit")
    r = _readings(spark, tables_dir)
    if cutoff is None:
        month = r.agg(F.date_format(F.min("file_modified"), "yyyy-MM")).first()[0] or "1970-01"
        cutoff = dt.datetime.strptime(f"{month}-15", "%Y-%m-%d")
    cut = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    early = F.coalesce(F.col("file_modified") < cut, F.lit(False))
    table.write(r.where(early), "errorifexists")
    table.write(r.where(~early), "append")
    table.write(r.where(F.lit(False)), "append")
    table.write(distinct_rows(spark.read.parquet(table.path)), "overwrite")
    return table.history().select("version", "operation", "num_output_rows")


def table_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write readings partitioned by load id, then report files, bytes and rows per partition."""
    path = f"{work_dir(spark, 'detail')}/readings"
    df = _readings(spark, tables_dir).withColumn("load_id", load_id())
    layout.write_rebalanced(df, path, ["load_id"])
    detail = layout.table_detail(spark, path, ["load_id"])
    return detail.select(F.col("load_id").cast("string"), "num_files", "size_bytes", "num_rows")


INVENTORY_TABLES = [
    ("device_readings", "EXTERNAL"),
    ("devices", "EXTERNAL"),
    ("device_updates", "MANAGED"),
    ("write_history", "MANAGED"),
]


def table_inventory(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Register the tables in one database, then list each with its type, format, exact row count and whole
    days since its last file change.  External tables are registered where they lie; managed ones are loaded."""
    root = work_dir(spark, "inventory")
    database = database or f"inventory_{root.rsplit('-', 1)[-1]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/warehouse'")
    for name, kind in INVENTORY_TABLES:
        if kind == "EXTERNAL":
            spark.catalog.createTable(f"{database}.{name}", path=table_path(tables_dir, name), source="parquet")
        else:
            read_table(spark, tables_dir, name).write.format("parquet").saveAsTable(f"{database}.{name}")
    parts = []
    for t in [t for t in spark.catalog.listTables(database) if not t.isTemporary]:
        provider = (
            spark.sql(f"DESCRIBE TABLE EXTENDED {database}.{t.name}")
            .where(F.col("col_name") == "Provider").select("data_type").first()
        )
        stats = spark.table(f"{database}.{t.name}").agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.max("_metadata.file_modification_time").alias("_changed"),
        )
        parts.append(
            stats.select(
                F.lit(t.name).alias("table_name"),
                F.lit(t.tableType).alias("table_type"),
                F.lit(provider[0].lower() if provider else None).alias("format"),
                "num_rows",
                F.floor(
                    (F.unix_micros(F.current_timestamp()) - F.unix_micros("_changed")) / F.lit(86_400_000_000)
                ).cast("bigint").alias("days_since_change"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

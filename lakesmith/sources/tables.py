"""Table locations and declared schemas of the telemetry, registry and log tables.

A table named ``t`` lives at ``<tables_dir>/t.parquet`` (a file or a folder of files).  Readers always
declare the schema where one is known, so no job pays for schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_B, _S, _D, _T = LongType(), StringType(), DoubleType(), TimestampType()

# Reading columns as landed by devices, in table order.
READINGS_SCHEMA = StructType(
    [
        StructField("device_id", _B), StructField("device_name", _S), StructField("ip", _S),
        StructField("cca2", _S), StructField("cca3", _S), StructField("cn", _S),
        StructField("latitude", _D), StructField("longitude", _D), StructField("scale", _S),
        StructField("temp", _B), StructField("humidity", _B), StructField("battery_level", _B),
        StructField("c02_level", _B), StructField("lcd", _S), StructField("timestamp", _B),
        StructField("source_file", _S), StructField("file_modified", _T),
    ]
)
READING_COLUMNS = READINGS_SCHEMA.fieldNames()
# The fifteen columns a device writes; the last two describe the landing file.
READING_VALUE_COLUMNS = READING_COLUMNS[:15]

DEVICES_SCHEMA = StructType(
    [
        StructField("device_id", _B), StructField("device_name", _S), StructField("ip", _S),
        StructField("cca2", _S), StructField("cca3", _S), StructField("cn", _S), StructField("model", _S),
        StructField("firmware", _S), StructField("settings", MapType(_S, _S)),
        StructField("registered_at", _T), StructField("updated_at", _T),
    ]
)
DEVICE_COLUMNS = DEVICES_SCHEMA.fieldNames()

# Change-feed rows: one row image per change, tagged with its type and commit.
FEED_SCHEMA = StructType(
    [
        StructField("device_id", _B), StructField("device_name", _S), StructField("cca3", _S),
        StructField("firmware", _S), StructField("_change_type", _S), StructField("_commit_version", _B),
        StructField("_commit_timestamp", _T),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema, **options) -> DataFrame:
    """Read one named table of a tables folder as a file stream with a declared schema.

    The table may be a single file or a folder of files.  File sources list folders, so the path is given
    as a pattern that matches the table alone.  A micro-batch admits 16 GB of files unless the option
    ``maxBytesPerTrigger`` says otherwise.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", str(16 << 30))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")

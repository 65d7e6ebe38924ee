"""Writes that leave an audit trail: one row per write with version, operation and rows written.

Rows are counted by an observed metric on the write itself (no second scan), so a zero-row write is
recorded with 0.  An overwrite whose input reads the table first materialises its input as a
checkpoint in the shared checkpoint folder, so the table is never overwritten while being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakesmith.session import shared_root
from lakesmith.sources import files

AUDIT_SCHEMA = StructType(
    [
        StructField("version", LongType(), False),
        StructField("operation", StringType(), False),
        StructField("num_output_rows", LongType(), False),
        StructField("written_at", StringType(), True),
    ]
)


class AuditedTable:
    def __init__(self, spark: SparkSession, path: str, audit_path: str):
        shared_root(spark)  # overwrites checkpoint their input there
        self.spark = spark
        self.path = path
        self.audit_path = audit_path

    def _next_version(self) -> int:
        if not files.exists(self.spark, self.audit_path):
            return 0
        v = self.spark.read.parquet(self.audit_path).agg(F.max("version")).first()[0]
        return 0 if v is None else v + 1

    def write(self, df: DataFrame, mode: str) -> int:
        """Write ``df`` with ``mode`` ('errorifexists' = create, 'append', 'overwrite'); returns the version."""
        operation = {"errorifexists": "CREATE", "append": "APPEND", "overwrite": "OVERWRITE"}[mode]
        if mode == "overwrite":
            df = df.checkpoint(eager=True)
        obs = Observation(f"audit_{operation.lower()}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(self.path)
        rows = int(obs.get.get("rows", 0) or 0)
        version = self._next_version()
        row = self.spark.createDataFrame(
            [(version, operation, rows, None)], AUDIT_SCHEMA
        ).withColumn("written_at", F.current_timestamp().cast("string"))
        row.coalesce(1).write.mode("append").parquet(self.audit_path)
        return version

    def history(self) -> DataFrame:
        return self.spark.read.parquet(self.audit_path)

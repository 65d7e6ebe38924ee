"""Text-format readers: CSV exports read as text, JSON lines and plain lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header line and no type inference: every column arrives as text, named from the
    header; an empty field reads as null."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line of the files under ``path``."""
    return spark.read.text(path)


def read_partitioned_lines(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """Lines of text files under ``key=value`` folders, read through a glob below ``root``.

    A glob alone loses the folder values; ``basePath`` keeps them as (typed) columns.
    """
    return spark.read.option("basePath", root).text(f"{root.rstrip('/')}/{glob}")

"""Jobs over landed XML files: book records from catalogs and validated shopping baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.session import use_utc, work_dir
from lakesmith.sources import xml_docs
from lakesmith.sources.tables import read_table


def _docs(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "xml_docs").where(F.col("kind") == kind)


def books_from_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed book rows from every complete <book> element of the catalog files."""
    return xml_docs.books(_docs(spark, tables_dir, "catalog"))


def books_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books per genre text (exact, case-sensitive) across all catalogs."""
    return books_from_xml(spark, tables_dir).groupBy("genre").agg(F.count(F.lit(1)).alias("n"))


def baskets_validate(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Validate basket files against the basket XSD; invalid files go with their raw text to a
    quarantine folder, and every file gets a row with its validity and entries."""
    root = work_dir(spark, "baskets")
    xsd = xml_docs.write_xsd(spark, f"{root}/basket.xsd")
    checked = xml_docs.validate_baskets(_docs(spark, tables_dir, "basket"), xsd)
    # Parse once into a written table (raw text kept only for invalid files), then split it.
    checked.select("doc_id", "valid", "entries", F.when(~F.col("valid"), F.col("raw")).alias("raw")).write.parquet(
        f"{root}/checked"
    )
    stored = spark.read.parquet(f"{root}/checked")
    stored.where(~F.col("valid")).select("doc_id", "raw").write.parquet(quarantine or f"{root}/quarantine")
    return stored.select("doc_id", "valid", "entries")

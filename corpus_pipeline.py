"""From raw documents to token ids: the stages that prepare a training corpus.

Every stage reads what its predecessor kept and returns the columns of ``documents``; the last returns
``doc_id, ids, text``.  ``run`` writes each result to the shared folder, so a lost executor or a failed
stage never repeats finished work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm import queries
from lakesmith.llm.classifier import keep_good_documents
from lakesmith.llm.line_dedup import remove_repeated_lines
from lakesmith.llm.near_documents import near_documents
from lakesmith.llm.pieces import encode
from lakesmith.llm.tables import written
from lakesmith.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good_documents(docs, queries.quality_model(docs, tables_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents of which nothing is left."""
    left = remove_repeated_lines(docs).where("n_lines = 0 or n_removed_lines < n_lines")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return docs.join(near_documents(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    A document occurs once for every epoch of the mix; one without an id occurs once.
    """
    mix = queries.mixed(docs, tables_dir)
    epochs = mix.where("doc_id is not null").groupBy("doc_id").agg(F.max("epochs").alias("_epochs"))
    rows = docs.join(epochs, "doc_id", "left").withColumn("_epochs", F.coalesce("_epochs", F.lit(1)).cast("int"))
    return rows.where("_epochs > 0").withColumn("_epochs", F.explode(F.sequence(F.lit(1), F.col("_epochs")))).select(docs.columns)


def to_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every text as SentencePiece ids, beside the text decoded from them."""
    return encode(docs, queries.piece_model(), with_text=True)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mixture", mix_by_source),
    ("sentence pieces", to_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

"""The operators applied to whole tables of a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.classifier import Model, score_documents, train
from lakesmith.llm.line_dedup import remove_repeated_lines
from lakesmith.llm.line_rules import apply_quality_rules
from lakesmith.llm.mixture import count_words, mix_sources
from lakesmith.llm.near_documents import near_documents
from lakesmith.llm.near_vectors import near_vectors
from lakesmith.llm.packing import cut_pieces, place_pieces
from lakesmith.llm.pieces import PieceModel, encode
from lakesmith.llm.shards import assign_shards, write_shards
from lakesmith.llm.tables import written
from lakesmith.llm.token_files import read_token_files, write_token_files
from lakesmith.llm.warc import read_warc, write_warc
from lakesmith.session import work_dir
from lakesmith.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share at least 80 % of their four-word shingles."""
    return near_documents(read_table(spark, tables_dir, "documents"), width=4, percent=80)


def quality_weight() -> Column:
    """Sampling weight of a labelled document: good ones are drawn four times as readily as bad ones."""
    return F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0)


def mixed(docs: DataFrame, tables_dir: str) -> DataFrame:
    """A mix of all sources in which good documents are drawn first.

    Words are counted before the labels come in, so the texts are never shuffled."""
    labels = read_table(docs.sparkSession, tables_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sized = docs.select("doc_id", "source", count_words().alias("size"))
    return mix_sources(sized.join(labels, "doc_id", "left"), quality_weight(), F.col("size"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document."""
    return mixed(read_table(spark, tables_dir, "documents"), tables_dir)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the boilerplate of its source, with its quality counts and verdict."""
    return apply_quality_rules(read_table(spark, tables_dir, "documents"))


def token_id_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from binary files."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    listing = write_token_files(read_table(spark, tables_dir, "documents"), path, end_id=2)
    return read_token_files(listing).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload size, digest and kind of every page's record, read back from web archives."""
    pieces = read_warc(write_warc(read_table(spark, tables_dir, "pages")), with_data=False)
    records = written(pieces.where("last").drop("data"), "warc-records")
    stored = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("digest_so_far").alias("header_digest"), F.col("bytes_so_far").alias("stored_bytes")
    ).distinct()
    return records.join(stored, ["refers_to", "header_digest"], "left").select(
        "page_id", F.coalesce("stored_bytes", "bytes_so_far").alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("header_digest")).otherwise(F.col("digest_so_far")).alias("payload_digest"),
        "record_type", "refers_to",
    )


def quality_model(docs: DataFrame, tables_dir: str) -> Model:
    """Classifier for documents fit for training: of good quality and not toxic."""
    labels = read_table(docs.sparkSession, tables_dir, "labels")
    return train(docs, labels.select("doc_id", F.expr("int(quality = 1 and coalesce(toxic, 0) = 0)").alias("good")))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and verdict of the quality classifier for every document."""
    docs = read_table(spark, tables_dir, "documents")
    return score_documents(docs, quality_model(docs, tables_dir))


def size_bounded_shards(spark: SparkSession, tables_dir: str, limit_bytes: int = 64 << 20) -> DataFrame:
    """Documents written to shards of at most 64 MB of text, read back with the shard of each."""
    path = work_dir(spark, "shards")
    write_shards(assign_shards(read_table(spark, tables_dir, "documents"), limit_bytes), path)
    schema = "doc_id long, n_bytes long, shard_bytes long, shard string"
    return spark.read.schema(schema).parquet(path).select("doc_id", F.expr("substring(shard, 2)").alias("shard"), "n_bytes", "shard_bytes")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.95 or more."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")


def piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    return PieceModel.read(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def sentence_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text decoded from them."""
    return encode(read_table(spark, tables_dir, "documents"), piece_model(), with_text=True)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines that no earlier document has."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "n_lines", "n_removed_lines")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document's token ids in training sequences of 4096 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_pieces(read_table(spark, tables_dir, "documents"), path, end_id=1)
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))

"""Quality rules for documents, on built-in functions only.

Rules on the document itself count words, symbols, repeated lines and repeated passages.  The rule
across documents finds boilerplate: a line that many documents of one host carry is removed, and a
document that has lost most of its text is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmith.llm.tables import written
from lakesmith.llm.words import SPACE_PATTERN

WINDOW = 8
SYMBOLS = "[^#*$%&|<>]+"  # everything but the symbols that are counted


def text_counts(docs: DataFrame) -> DataFrame:
    """Adds to ``doc_id, host, text``: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    ``n_repeat_words`` counts the words in passages of eight words that occur twice or more in the
    text.  Windows are compared as hashes: sorted with their positions, equal ones stand side by side.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    own = ["doc_id", "host", "text"]
    step = docs.select(
        *own, F.array_remove(F.split(text, SPACE_PATTERN), "").alias("words"), lines.alias("lines"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
    )
    step = step.select(
        *own, "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda x: F.xxhash64(x)).alias("hashes"),
    )
    window = lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(WINDOW)))
    starts = F.when(F.size("hashes") > WINDOW, F.sequence(F.lit(0), F.size("hashes") - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    counts = [*own, "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    step = step.select(*counts, F.transform(starts, window).alias("windows"))
    placed = F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    step = step.select(*counts, F.when(repeats, placed).alias("placed"))
    twin = lambda x, i: F.coalesce(F.get("placed", i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
        F.get("placed", i + 1)["h"] == x["h"], F.lit(False))
    step = step.select(*counts, F.sort_array(F.transform(F.filter("placed", twin), lambda x: x["i"])).alias("at"))
    # A passage covers its eight words, or those up to the start of the next one.
    covered = F.transform("at", lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get("at", i + 1) - x, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda s, x: s + x)
    return step.select(*counts, F.coalesce(total, F.lit(0)).alias("n_repeat_words"))


def line_key(line: Column) -> Column:
    """Hash of a line without its case, digits and punctuation."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(line), "[\\s\\d\\p{Punct}]+", " ")))


def common_lines(docs: DataFrame, most_documents: int) -> DataFrame:
    """Per ``doc_id`` and ``host``, the keys of its lines that more than ``most_documents`` of the host carry."""
    keys = F.array_distinct(F.transform(F.split("text", "\n"), line_key))
    lines = written(
        docs.where("doc_id is not null").select("doc_id", "host", F.explode(keys).alias("line"))
        .where(F.col("line") != line_key(F.lit(""))).distinct(),
        "lines",
    )
    common = lines.groupBy("host", "line").count().where(F.col("count") > most_documents).select("host", "line")
    return lines.join(common, ["host", "line"]).groupBy("doc_id", "host").agg(F.collect_list("line").alias("common"))


def apply_quality_rules(
    docs: DataFrame, host: str = "source", most_documents: int = 3, most_lost: float = 0.7
) -> DataFrame:
    """Text without boilerplate, counts and verdict for every document.

    Returns ``doc_id, text, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, lost_chars,
    base_failed, kept``, a row per input row.  ``text`` has lost the lines that over ``most_documents``
    documents of its host carry, ``lost_chars`` characters in all; the other lines keep their order.
    Lines are compared without case, digits and punctuation, and stay if they hold nothing else.  A
    document fails on its own with fewer than 20 words or more than 30 % of them in repeated passages,
    both counted before lines are removed.  It is also rejected if it has lost more than ``most_lost``
    of its characters.

    * A null or empty text has no words and fails.  A null host counts as the empty one.
    * Rows that repeat a ``doc_id`` are judged by their own text and count as one document of the host.
    * A row without ``doc_id`` has no lines to compare, keeps its text and is judged on its own.
    * Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", F.coalesce(host, F.lit("")).alias("host"), "text")
    left = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("common", line_key(x)))
    chars = lambda text: F.coalesce(F.length(F.replace(text, F.lit("\n"), F.lit(""))), F.lit(0)).cast("long")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        text_counts(docs).join(common_lines(docs, most_documents), ["doc_id", "host"], "left")
        .withColumn("left", F.when(F.col("common").isNotNull(), F.array_join(left, "\n")).otherwise(F.col("text")))
        .withColumns({"chars": chars("text"), "left_chars": chars("left"), "base_failed": failed})
        .withColumn("lost_chars", F.col("chars") - F.col("left_chars"))
        .select(
            "doc_id", F.col("left").alias("text"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "lost_chars", "base_failed", (~F.col("base_failed") & (F.col("lost_chars") <= most_lost * F.col("chars"))).alias("kept"),
        )
    )

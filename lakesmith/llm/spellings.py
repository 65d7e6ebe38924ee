"""Spelling variants of a corpus: words one edit apart, each led to the form that most texts use.

Near words are found with asymmetric chunks.  The shorter word of a pair is cut into two disjoint chunks, its
halves, and a single edit leaves one of them whole.  The other word contributes its grams of the same size at
the places where a chunk can lie: a chunk keeps its place if the edit comes after it, and is shifted by one
if a letter was inserted before it.  Common halves such as word endings would join too many words, so the half
that holds the edit is cut again in the same way, and words are joined on both chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmith.llm.tables import written

# A run of Latin letters: ASCII ones and those of the Latin-1 supplement.
RUN_PATTERN = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word, n``: words of all texts with their number of occurrences; A-Z count as a-z.

    Words are counted in every task before the shuffle, so a frequent word costs no more than a rare one.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(RUN_PATTERN), F.lit(0))).alias("run"))
    counts = runs.where(F.length("run") >= least_length).groupBy("run").agg(F.count("*").alias("n"))
    words = counts.groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= least_count)


def _chunk_keys(longer_by: int) -> Column:
    """Keys of a word as the partner of words that are ``longer_by`` letters shorter (0 or 1).

    Each key stands for one quarter of the shorter word: it holds the half without the edit and the
    quarter beside the edit.  ``a`` and ``b`` are the ends of the quarter left out.
    """
    size = f"(length(word) - {longer_by})"
    half = f"({size} div 2)"
    cuts = ["0", f"({half} div 2)", half, f"(({half} + {size}) div 2)", size]
    return F.array(*(
        F.expr(f"xxhash64({size}, {i}, left(word, int({a})), substring(word, int({b}) + {1 + longer_by}))")
        for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
    ))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of distinct words that differ by exactly one inserted, deleted or
    replaced letter, in both directions.  Words need at least four letters."""
    chunks = words.select("word", "n", F.explode(_chunk_keys(0)).alias("key"))
    grams = words.select(
        F.col("word").alias("near"), F.col("n").alias("near_n"),
        F.explode(F.concat(
            F.transform(_chunk_keys(0), lambda k: F.struct(k.alias("key"), F.lit(False).alias("longer"))),
            F.transform(_chunk_keys(1), lambda k: F.struct(k.alias("key"), F.lit(True).alias("longer"))),
        )).alias("gram"),
    ).select("near", "near_n", "gram.*")
    pairs = (
        chunks.join(grams, "key")
        .where("(longer or word < near) and levenshtein(word, near, 1) = 1")
        .select("word", "n", "near", "near_n").distinct()
    )
    both = F.explode(F.array(
        F.struct("word", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    ))
    return pairs.select(both.alias("pair")).select("pair.*")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word reached from each word of ``word, form``.

    Every round doubles the length of the path covered.  Counts rise along a path at least by the
    ratio of ``spelling_variants``, so paths, and with them the rounds, are few.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = written(
            roots.select("word", "root").join(onward, "root", "left")
            .select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")),
            "spelling-roots",
        )
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Words of all texts in ``docs`` with the form that they are a variant of.

    Returns ``word, form, root, n, n_near, form_n``, one row for each word of ``least_length`` letters and
    ``least_count`` occurrences.  ``form`` is the most frequent of its ``n_near`` near words (ties: the first in
    code-point order) if that one occurs at least ``ratio`` times as often, else null; ``root`` is where the
    forms lead in the end.

    Null and empty texts hold no words; an empty table gives an empty result; repeated rows count again;
    columns other than ``text`` are not read.
    """
    words = written(word_counts(docs, least_length, least_count), "spelling-words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    form_n = -F.col("best.less")
    is_form = form_n >= ratio * F.col("n")
    judged = written(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, form_n).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = follow_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

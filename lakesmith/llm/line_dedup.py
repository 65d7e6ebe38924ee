"""Removal of repeated lines across documents, near copies of a line included.

Lines count as near copies if one changed, added or missing word turns one into the other.  Such lines
share a deletion variant: what is left of a line without one of its words.  Variants meet as hashed keys,
and each key only remembers its earliest line, so large groups of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.llm.tables import written
from lakesmith.llm.words import chunks, mix, word_hashes

NEAR_WORDS = 10  # shorter lines must be equal: one word would change too much of them
BASE = np.uint64(0x5851F42D4C957F2D)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
# Line numbers of the second, third and further texts of one doc_id start at multiples of this.
TEXT_LINES = 1 << 40


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base)), dtype=np.uint64)


class LineHashes:
    """Polynomial hashes of any run of words in a batch of lines, from running sums."""

    def __init__(self, lines: pa.Array) -> None:
        self.counts, words = word_hashes(lines)
        self.start = np.cumsum(self.counts) - self.counts
        longest = int(self.counts.max(initial=0))
        self.up, self.down = _powers(BASE, longest), _powers(INVERSE, longest)
        place = np.arange(len(words)) - np.repeat(self.start, self.counts)
        self.sums = np.append(np.uint64(0), np.cumsum(mix(words + np.uint64(1)) * self.up[place], dtype=np.uint64))

    def run(self, line: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the words ``first`` to ``last`` (excluded), as if they began their line."""
        at = self.start[line]
        return (self.sums[at + last] - self.sums[at + first]) * self.down[first]


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per line with words: its hash, and keys of its first and last half if it is long enough."""
    for batch in chunks(batches, "text"):
        lists = pc.split_pattern(pc.fill_null(batch["text"], ""), "\n")
        lines, parent = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
        number = np.arange(len(lines)) - np.searchsorted(parent, parent) + batch["nth_text"].to_numpy()[parent] * TEXT_LINES
        h = LineHashes(lines)
        use = np.flatnonzero(h.counts)
        n = h.counts[use]
        own = mix(h.run(use, np.zeros_like(n), n) ^ n.astype(np.uint64))
        # One edit leaves either the first or the last half of the shorter of two lines as it is.
        halves = []
        for half in (n // 2, (n - 1) // 2):
            tag = half.astype(np.uint64) << np.uint64(1)
            halves += [mix(h.run(use, np.zeros_like(n), half) + mix(tag)), mix(h.run(use, n - half, n) + mix(tag | np.uint64(1)))]
        halves = np.stack(halves, axis=1).view(np.int64)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"].take(pa.array(parent[use])), "line": pa.array(number[use], pa.int64()), "own": own.view(np.int64),
            "halves": pa.array([x if k >= NEAR_WORDS else None for x, k in zip(halves, n)], pa.list_(pa.int64()))})


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys under which a line meets its near copies.

    Lines that differ in one word agree without it, at the same place.  A line with a word more agrees,
    without it, with the whole of the other: ``whole`` marks the key of the complete line.
    """
    for batch in chunks(batches, "text"):
        h = LineHashes(batch["text"])
        row = np.repeat(np.arange(len(batch)), h.counts)
        place = np.arange(len(row)) - h.start[row]
        n = h.counts[row]
        left = h.run(row, np.zeros_like(n), place) + h.run(row, place + 1, n) * h.up[place]
        complete = h.run(np.arange(len(batch)), np.zeros_like(h.counts), h.counts)
        keys = np.concatenate([mix(left + mix(place.astype(np.uint64) + np.uint64(9))), mix(left), mix(complete)])
        whole = np.repeat([False, False, True], [len(left), len(left), len(complete)])
        alike = np.repeat([True, False, False], [len(left), len(left), len(complete)])
        rows = np.concatenate([row, row, np.arange(len(batch))])
        for i in range(0, len(rows), 200_000):
            part = slice(i, i + 200_000)
            take = lambda c: batch[c].take(pa.array(rows[part]))
            yield pa.RecordBatch.from_pydict({
                "key": keys[part].view(np.int64), "alike": alike[part], "whole": whole[part], "own": take("own"), "first": take("first")})


def within_one_word(a: str, b: str) -> bool:
    """Whether at most one word is changed, added or missing, without regard to ASCII case."""
    x, y = a.encode().lower().split(), b.encode().lower().split()
    if abs(len(x) - len(y)) > 1:
        return False
    same = next((i for i, (u, v) in enumerate(zip(x, y)) if u != v), min(len(x), len(y)))
    x, y = x[same:], y[same:]
    return x[1:] == y[1:] or x[1:] == y or x == y[1:]


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [within_one_word(a, b) for a, b in zip(batch["text"].to_pylist(), batch["text_b"].to_pylist())]
        yield batch.select(["own"]).filter(pa.array(near, pa.bool_()))


def _number_texts(docs: DataFrame) -> DataFrame:
    """Add ``nth_text``: 0 for the first of the different texts of a ``doc_id``, and so on.

    Only ids with several texts are looked up; they are a small table, so the join doesn't move the texts."""
    texts = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("_hash")).distinct()
    nth = F.row_number().over(Window.partitionBy("doc_id").orderBy("_hash")) - 1
    further = written(texts.withColumn("nth_text", nth.cast("long")).where("nth_text > 0"), "further-texts")
    return docs.withColumn("_hash", F.xxhash64("text")).join(further, ["doc_id", "_hash"], "left").select(
        *(docs[c] for c in docs.columns if c != "nth_text"), F.coalesce(further["nth_text"], F.lit(0)).alias("nth_text"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Keep the earliest of all lines that are equal or differ in one word.

    Returns ``docs`` with the remaining ``text`` and the counts ``n_lines`` (lines with a word) and
    ``n_removed_lines``.  Lines come in the order of ``doc_id`` and place; case of A-Z and white space
    do not count.  A line goes if any earlier line is equal, or, from ten words on, within one word of it.

    * Lines without words stay.  A null text stays null and an empty one empty.
    * A row without ``doc_id`` keeps all its lines and removes none.  Rows that repeat a ``doc_id`` and its text
      count as one document; further texts of a ``doc_id`` come after its first one.
    * Other columns pass through, but for the two counts and ``nth_text``, which replace columns of that name.
    """
    docs = _number_texts(docs)
    ids = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "nth_text")
    lines = written(ids.mapInArrow(_summaries, "doc_id long, line long, own long, halves array<long>"), "lines")
    place = F.struct("doc_id", "line")
    classes = written(lines.groupBy("own").agg(F.min(place).alias("first"), F.first("halves").alias("halves")), "classes")

    # Only lines that share a half with a different line can have a near copy.
    halves = classes.select("own", F.explode(F.array_distinct("halves")).alias("half"))
    open_halves = halves.groupBy("half").agg(F.min("own").alias("a"), F.max("own").alias("b")).where("a <> b").select("half")
    open_lines = halves.join(open_halves, "half", "left_semi").select("own").distinct().join(classes.drop("halves"), "own")
    nth_text = lambda line: F.floor(line / TEXT_LINES).alias("nth_text")
    wanted = open_lines.groupBy(F.col("first.doc_id").alias("doc_id"), nth_text(F.col("first.line"))).agg(F.collect_list(F.struct("first.line", "own", "first")).alias("l"))
    line = lambda x: F.struct(x["own"].alias("own"), x["first"].alias("first"), F.get(F.split("text", "\n"), (x["line"] % TEXT_LINES).cast("int")).alias("text"))
    texts = written(
        ids.dropDuplicates(["doc_id", "nth_text"]).join(wanted, ["doc_id", "nth_text"]).select(F.explode(F.transform("l", line)).alias("l")).select("l.*")
        .where("text is not null"), "open-lines")

    keys = written(texts.mapInArrow(
        _variants, "key long, alike boolean, whole boolean, own long, first struct<doc_id: long, line: long>"), "variants")
    earliest = keys.groupBy("key").agg(
        F.min("first").alias("least"), F.min(F.when(F.col("whole"), F.col("first"))).alias("complete"), F.count("*").alias("n")
    ).where("n > 1")
    partner = F.when(F.col("alike") | F.col("whole"), F.col("least")).otherwise(F.col("complete"))
    pairs = keys.join(earliest, "key").select("own", "first", partner.alias("partner")).where("partner < first").select("own", "partner").distinct()
    near = (
        pairs.join(texts.select(F.col("first").alias("partner"), F.col("text").alias("text_b")), "partner")
        .join(texts.select("own", "text"), "own").select("own", "text", "text_b").mapInArrow(_verified, "own long").distinct()
    )
    firsts = classes.select("own", "first").join(near.withColumn("near", F.lit(True)), "own", "left")
    gone = lines.select("doc_id", "line", "own").join(firsts, "own").groupBy("doc_id", nth_text(F.col("line"))).agg(
        F.count_distinct("line").alias("n_lines"),
        F.collect_set(F.when(F.col("near") | (place != F.col("first")), (F.col("line") % TEXT_LINES).cast("int"))).alias("_gone"))
    left = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("_gone", i))
    return (
        docs.drop("n_lines", "n_removed_lines").join(gone, ["doc_id", "nth_text"], "left")
        .withColumn("text", F.when(F.size("_gone") > 0, F.array_join(left, "\n")).otherwise(F.col("text")))
        .withColumns({"n_lines": F.coalesce("n_lines", F.lit(0)), "n_removed_lines": F.greatest(F.size("_gone"), F.lit(0))})
        .drop("_gone", "nth_text")
    )

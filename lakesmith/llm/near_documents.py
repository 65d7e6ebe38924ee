"""Near-duplicate documents by HyperMinHash sketches.

Each document's set of word shingles is sketched into 128 buckets.  A bucket keeps the smallest hash
that falls into it, compressed to its count of leading zeros and ten mantissa bits, so a register
takes two bytes.  Six registers make a band; documents that share a band are candidates.
The share of equal registers, corrected for accidental matches, estimates the Jaccard similarity and
sorts out most candidates; links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.llm.tables import components, written
from lakesmith.llm.words import chunks, mix, shingle_sets

REGISTERS = 128
# Six registers a band, each register in two bands.  Of documents with a similarity of 0.8, three in a
# million share none of the 42 bands; a passage common to otherwise different documents seldom fills one.
BANDS = np.concatenate([np.arange(126).reshape(21, 6), np.arange(126).reshape(6, 21).T])
MANTISSA_BITS = 10
# Two minima of different shingles agree in their leading zeros about every third time.
COLLISION = 2.0**-MANTISSA_BITS / 3
# Five standard deviations of the estimate at a similarity of 0.8: one or two pairs in a million fall below.
MARGIN = 5 * (0.8 * 0.2 / REGISTERS) ** 0.5

# The lowest bits of all registers make a check that fits in two numbers.  They differ in 13 places on
# average at a similarity of 0.8, over 30 times in a million; in 51 at a similarity of 0.2.
MOST_BITS_APART = 30

_SKETCH = """doc_id long, n_shingles long, set_a long, set_b long, registers array<long>, bands array<long>,
    low_bits long, high_bits long"""


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """HyperMinHash registers of non-empty shingle sets, one row of 16-bit numbers per set.

    Every shingle falls into one bucket per round.  Sets that leave buckets empty take further rounds,
    whose values rank behind all earlier ones, and from round 128 on each round fills one bucket
    outright; so small sets get full sketches that still agree as often as the sets do.
    """
    n, empty = len(sets), np.uint64(2**64 - 1)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    hashes = np.concatenate(sets)
    best = np.full(n * REGISTERS, empty, np.uint64)
    for step in range(2 * REGISTERS):
        x = mix(hashes + np.uint64(step + 1) * np.uint64(0xD6E8FEB86659FD93))
        bucket = (x & np.uint64(REGISTERS - 1)).astype(np.int64) if step < REGISTERS else step - REGISTERS
        np.minimum.at(best, owner * REGISTERS + bucket, (np.uint64(step) << np.uint64(55)) | (x >> np.uint64(9)))
        open_sets = (best.reshape(n, REGISTERS) == empty).any(axis=1)[owner]
        owner, hashes = owner[open_sets], hashes[open_sets]
        if not len(owner):
            break
    steps, value = best >> np.uint64(55), best & np.uint64(2**55 - 1)
    # Keep 53 bits, which a double holds exactly: its exponent then counts the leading zeros.
    fraction, exponent = np.frexp((value >> np.uint64(2)).astype(np.float64) + 0.5)
    zeros = np.clip(53 - exponent, 0, 63).astype(np.uint64)
    mantissa = ((fraction - 0.5) * 2 ** (MANTISSA_BITS + 1)).astype(np.uint64)
    packed = (zeros << np.uint64(MANTISSA_BITS)) | mantissa
    # Registers of different rounds must not match: tell them apart by a code of the round.
    return (packed ^ (steps * np.uint64(0x9E37))).astype(np.uint16).reshape(n, REGISTERS)


def band_keys(rows: np.ndarray) -> np.ndarray:
    """One 64-bit key per sketch and band."""
    keys = np.tile(np.arange(len(BANDS), dtype=np.uint64), (len(rows), 1))
    for column in BANDS.T:
        keys = mix(keys * np.uint64(31) + rows[:, column] + np.uint64(1))
    return keys


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """One row per document: size, 128-bit fingerprint, registers and bands of its shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            sets = shingle_sets(batch["text"], width)
            full = [s for s in sets if len(s)]
            rows = registers(full) if full else np.empty((0, REGISTERS), np.uint16)
            packed, bands = iter(rows.view(np.int64).tolist()), iter(band_keys(rows).view(np.int64).tolist())
            bits = np.zeros((len(sets), 2), np.int64)
            bits[[len(s) > 0 for s in sets]] = np.packbits(rows & 1, axis=1).view(np.int64)
            total = [[int(mix(s + np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for s in sets] for k in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(total[0], pa.int64()),
                 pa.array(total[1], pa.int64()),
                 pa.array([next(packed) if len(s) else None for s in sets], pa.list_(pa.int64())),
                 pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64())),
                 pa.array(bits[:, 0]), pa.array(bits[:, 1])],
                names=["doc_id", "n_shingles", "set_a", "set_b", "registers", "bands", "low_bits", "high_bits"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _SKETCH)


def estimated(pairs: DataFrame, sketch: DataFrame, threshold: float) -> DataFrame:
    """Keep the pairs ``(a, b)`` whose estimated similarity may reach the threshold; adds ``estimate``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (
                batch[c].flatten().to_numpy().view(np.uint16).reshape(-1, REGISTERS) for c in ("registers_a", "registers_b")
            )
            estimate = ((x == y).mean(axis=1) - COLLISION) / (1 - COLLISION)
            out = pa.RecordBatch.from_arrays(
                [batch["a"], batch["b"], pa.array(estimate)], names=["a", "b", "estimate"]
            )
            yield out.filter(pa.array(estimate >= threshold - MARGIN))

    side = sketch.select("doc_id", "registers", "n_shingles")
    return (
        pairs.join(side.toDF("a", "registers_a", "size_a"), "a")
        .join(side.toDF("b", "registers_b", "size_b"), "b")
        # Sets whose sizes differ by more cannot be that similar.
        .where(F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b") - 1e-6)
        .select("a", "b", "registers_a", "registers_b")
        .mapInArrow(run, "a long, b long, estimate double")
    )


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Keep the pairs whose full sets have ``100 * intersection >= percent * union``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks(iter([whole]), "text_b"):
                left = batch["text_a"].dictionary_encode()  # pairs are sorted by a: few different texts
                known = shingle_sets(left.dictionary, width)
                keep = []
                for i, y in zip(left.indices.to_pylist(), shingle_sets(batch["text_b"], width)):
                    both = len(np.intersect1d(known[i], y, assume_unique=True))
                    keep.append(100 * both >= percent * (len(known[i]) + len(y) - both))
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.select("a", "b").join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(run, "a long, b long")
    )


# Documents as similar as that differ in few of the lowest bits of their registers.
SIMILAR_BITS = f"bit_count(low_bits ^ low_bits_x) + bit_count(high_bits ^ high_bits_x) <= {MOST_BITS_APART}"


def between_components(inside: DataFrame, similar: str, some: bool) -> DataFrame:
    """Pairs of documents that share a ``key`` but not a component ``c``, and for which ``similar`` holds.

    One of the two is always outside the key's largest component.  With ``some``, the other one is among
    up to four documents of the largest; else all are paired.  ``similar`` names the columns of one document as
    they are, and those of the other one with ``_x``.
    """
    largest = inside.groupBy("key", "c").count().groupBy("key").agg(
        F.count("*").alias("parts"), F.max_by("c", F.struct("count", "c")).alias("largest")
    ).where("parts > 1").drop("parts")
    rows = inside.join(largest, "key")
    rest = rows.where("c <> largest").select("key", *(F.col(c).alias(f"{c}_x") for c in inside.columns if c != "key"))
    if some:
        rows = rows.where("c = largest").join(
            rows.where("c = largest").groupBy("key", F.expr("pmod(xxhash64(doc_id), 4)"))
            .agg(F.min("doc_id").alias("doc_id")).select("key", "doc_id"), ["key", "doc_id"])
    return (
        rest.join(rows, "key").where("c_x <> c and (c = largest or doc_id_x < doc_id)").where(similar)
        .select(F.least("doc_id_x", "doc_id").alias("a"), F.greatest("doc_id_x", "doc_id").alias("b"))
        .distinct()
    )


def rare_shingles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The rarest shingles of every text that other components ``c`` have too: ``key, doc_id, c, size, place``.

    All shingles are put in one order: first those of a single component, then the others by the number of texts
    that have them.  ``place`` counts the text's shingles before this one.  Texts that are ``percent`` % similar share
    one of the first ``100 - percent`` % of their shingles, so a passage that many texts have in common brings together
    only texts that hold little else.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            sets = pa.array([s.view(np.int64) for s in shingle_sets(batch["text"], width)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["c"], batch["text_id"], sets], names=["doc_id", "c", "text_id", "keys"]
            )

    texts = docs.select("doc_id", "c", F.xxhash64("text").alias("text_id"), "text").dropDuplicates(["doc_id", "text_id"])
    sets = written(texts.mapInArrow(run, "doc_id long, c long, text_id long, keys array<long>"), "shingles")
    each = sets.select("doc_id", "c", "text_id", F.size("keys").alias("size"), F.explode("keys").alias("key"))
    common = each.groupBy("key").agg(F.count("*").alias("texts"), F.min("c").alias("low"), F.max("c").alias("high")).where("low <> high")
    ordered = each.join(common, "key").groupBy("doc_id", "c", "text_id", "size").agg(
        F.array_sort(F.collect_list(F.struct("texts", "key"))).alias("shared"))
    return (
        ordered.select("doc_id", "c", "size", (F.col("size") - F.size("shared")).alias("own"), F.posexplode("shared"))
        .select("col.key", "doc_id", "c", "size", (F.col("own") + F.col("pos")).alias("place"))
        .where(f"100 * place <= {100 - percent} * size")
    )


def near_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent`` % similar.

    Returns ``doc_id, n_shingles, component_id, kept``, a row per input row; ``component_id`` is the
    smallest ``doc_id`` reachable over links and ``kept`` marks that document.

    * A null or empty text, or one of white space only, has an empty set and is linked with nothing.
    * A row without ``doc_id`` is linked with nothing and kept.
    * Rows that repeat a ``doc_id`` are one document; with different texts, any of them links it.
    * Other columns of ``docs`` are ignored; an empty table gives an empty result.

    Documents with equal sets form a class, and only its smallest ``doc_id`` takes part in the search.
    In a bucket of similar classes not every pair is tried: first each class is compared with a few
    pivots, which joins nearly all of a large group; after that, documents from different components are
    compared if they share a rare shingle, as all linked ones do.  So no link between components is lost and
    none within is spent.
    """
    threshold = percent / 100
    sketch = written(sketches(docs, width), "sketches")
    classes = sketch.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("doc_id").alias("class_id")
    )
    member = written(
        sketch.where("n_shingles > 0 and doc_id is not null").join(classes, ["set_a", "set_b", "n_shingles"])
        .select("doc_id", "class_id"),
        "classes",
    )
    single = sketch.join(member.where("doc_id = class_id").select("doc_id").distinct(), "doc_id", "left_semi").where(
        "bands is not null").dropDuplicates(["doc_id", "set_a", "set_b", "n_shingles"])
    banded = single.select("doc_id", "low_bits", "high_bits", F.explode("bands").alias("key"))
    pivots = banded.groupBy("key").agg(
        F.count("*").alias("n"), F.min(F.struct(F.xxhash64("doc_id", "key").alias("h"), "doc_id")).alias("p")
    ).where("n > 1").select("key", F.col("p.doc_id").alias("pivot"))
    shared = written(banded.join(pivots, "key"), "bands")  # only buckets of two or more

    pairs = written(
        estimated(
            shared.where("doc_id <> pivot")
            .select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")).distinct(),
            single, threshold,
        ),
        "pairs",
    )
    texts = written(
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(shared.select("doc_id").distinct(), "doc_id", "left_semi"), "texts"
    )
    # The most promising pair of every class first, then all pairs between the components that these leave.
    best = lambda key: pairs.groupBy(key).agg(F.max_by(F.struct("a", "b"), F.struct("estimate", "a", "b")).alias("p"))
    links = written(
        confirmed(best("a").union(best("b")).select("p.*").distinct(), texts, width, percent), "links"
    )
    same_id = member.select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))
    found = written(components(links), "components")

    label = lambda rows, key, name: rows.join(
        found.select(F.col("id").alias(key), F.col("component_id").alias(f"_{name}")), key, "left"
    ).withColumn(name, F.coalesce(f"_{name}", key)).drop(f"_{name}")
    crossing = label(label(pairs, "a", "ca"), "b", "cb").where("ca <> cb")
    links = written(links.union(confirmed(crossing, texts, width, percent)), "links")
    found = written(components(links), "components")

    # In buckets that still hold several components, compare all but the largest with some rows of it.
    inside = written(label(shared, "doc_id", "c"), "inside")
    across = written(estimated(between_components(inside, SIMILAR_BITS, some=True), single, threshold), "across")
    links = written(links.union(confirmed(across, texts, width, percent)), "links")
    found = written(components(links), "components")

    # What this leaves over is compared with every document of another component that shares a rare shingle.  From a
    # shared one on, both sets must still have room for as many common shingles as the similarity takes.
    inside = label(shared, "doc_id", "c")
    split = inside.groupBy("key").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low <> high")
    apart = inside.join(split, "key", "left_semi").select("doc_id", "c").distinct()
    rare = written(rare_shingles(texts.join(apart, "doc_id"), width, percent), "rare")
    room = f"{100 + percent} * least(size - place, size_x - place_x) >= {percent} * (size + size_x)"
    across = written(estimated(between_components(rare, room, some=False), single, threshold), "across")
    links = written(links.union(confirmed(across, texts, width, percent)), "links")
    found = components(links.union(same_id))
    return (
        sketch.select("doc_id", "n_shingles")
        .join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select(
            "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
        )
    )

"""SentencePiece encoding and decoding, with the segmentation worked out as a relational lattice.

Texts fall into units at spaces, so each distinct unit is segmented once.  Its substrings are joined to
the piece table; the matches are the edges of the unit's lattice, and a higher-order ``aggregate`` folds
them into the segmentation that the model defines: for unigram models the path with the best total score
(Viterbi), for BPE models the merges in order of score.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.llm.shared_files import new_file, open_file
from lakesmith.llm.tables import written
from lakesmith.llm.words import chunks
from lakesmith.session import qualified, work_dir

# Ways to cut a text into units, finest first: at changes between letters and others, or at spaces only.
UNITS = (r" *\p{L}+| *[^\p{L} \n]+|\n| +", r" *[^ \n]+|\n| +")
BLOCK_UNITS = 1 << 23  # units of a block of texts: some 30 MB of text
EXPANDED_UNITS = 1 << 20  # units whose ids are put in place at a time
LONGEST_UNIT = 64
SAMPLED_BLOCKS = 8  # blocks that tell which units are common
UNITS_PER_TASK = 1 << 14  # their edges are sorted in memory: some 50 MB


@dataclass
class PieceModel:
    """Pieces and scores of a SentencePiece model with byte fallback and no text normalisation."""

    file: bytes
    pieces: list[tuple[str, float, int]]
    bytes_from: int
    longest: int
    units: str
    is_bpe: bool

    @classmethod
    def read(cls, path: str) -> PieceModel:
        from sentencepiece import sentencepiece_model_pb2 as proto

        with open(path, "rb") as f:
            data = f.read()
        model = proto.ModelProto.FromString(data)
        rule = model.normalizer_spec
        if rule.precompiled_charsmap or rule.remove_extra_whitespaces or not rule.add_dummy_prefix:
            raise ValueError("only models that keep texts as they are can be read")
        pieces = [(p.piece.replace("▁", " "), p.score, i) for i, p in enumerate(model.pieces) if p.type == p.NORMAL]
        units = next((u for u in UNITS if all(regex.fullmatch(u, p) for p, _, _ in pieces)), None)
        if units is None:
            raise ValueError("pieces of this model reach across spaces")
        first_byte = next(i for i, p in enumerate(model.pieces) if p.piece == "<0x00>")
        return cls(data, pieces, first_byte, max(len(p) for p, _, _ in pieces), units,
                   model.trainer_spec.model_type == model.trainer_spec.BPE)


def lattice(units: DataFrame, model: PieceModel) -> DataFrame:
    """Edges of every unit in one array, best scores first: its substrings that are pieces.

    A character that is no piece has an edge too, with its UTF-8 bytes as ids and a score below all others.
    Sets of cuts are bits of a long, the cut after the n-th character being bit n - 1: ``ends`` are the cuts
    at both ends of an edge, ``inner`` those between.
    """
    pieces = units.sparkSession.createDataFrame(model.pieces, "piece string, score double, id int")
    spans = units.select("unit", F.explode(F.sequence(F.lit(0), F.length("unit") - 1)).alias("at")).select(
        "unit", "at", F.explode(F.expr(f"sequence(at + 1, least(at + {model.longest}, length(unit)))")).alias("to"))
    codes = F.transform(
        F.filter(F.split(F.regexp_replace(F.hex("piece"), "(..)", "$1 "), " "), lambda x: x != ""),
        lambda x: F.conv(x, 16, 10).cast("int") + model.bytes_from)
    unknown = min(s for _, s, _ in model.pieces) - 10
    edge = F.struct(
        (-F.coalesce("score", F.lit(unknown))).alias("cost"), "at", "to",
        F.expr("if(at > 0, shiftleft(1L, at - 1), 0L) | shiftleft(1L, to - 1)").alias("ends"),
        F.expr("shiftleft(shiftleft(1L, to - at - 1) - 1, at)").alias("inner"),
        F.when(F.col("id").isNull(), codes).otherwise(F.array("id")).alias("ids"))
    return (
        spans.withColumn("piece", F.expr("substring(unit, at + 1, to - at)")).join(F.broadcast(pieces), "piece", "left")
        .where("id is not null or to = at + 1").groupBy("unit").agg(F.sort_array(F.collect_list(edge)).alias("edges"))
    )


def _let(value, body) -> F.Column:
    """``body`` of ``value``, which is worked out once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _merged(edges, length) -> F.Column:
    """Cuts of a unit after all BPE merges: the best-scored edge over two neighbouring parts joins them."""

    def merge(cuts, _):
        fits = F.filter(edges, lambda e: (cuts.bitwiseAND(e["ends"]) == e["ends"]) & (F.bit_count(cuts.bitwiseAND(e["inner"])) == 1))
        return cuts.bitwiseAND(F.bitwise_not(F.coalesce(F.get(fits, F.lit(0))["inner"], F.lit(0).cast("long"))))

    every = F.call_function("shiftrightunsigned", F.lit(-1).cast("long"), F.lit(64) - length)
    return F.aggregate(F.sequence(F.lit(1), F.greatest(length - 1, F.lit(1))), every, merge)


def _best_path(edges, length) -> F.Column:
    """Cuts of the path with the lowest total cost."""

    def step(best, to):
        arrive = F.transform(F.filter(edges, lambda e: e["to"] == to), lambda e: F.struct(
            (F.get(best, e["at"])["cost"] + e["cost"]).alias("cost"), F.get(best, e["at"])["cuts"].bitwiseOR(e["ends"]).alias("cuts")))
        return F.concat(best, F.array(F.array_min(arrive)))

    start = F.array(F.struct(F.lit(0.0).alias("cost"), F.lit(0).cast("long").alias("cuts")))
    return F.element_at(F.aggregate(F.sequence(F.lit(1), length), start, step), -1)["cuts"]


def segment(units: DataFrame, model: PieceModel) -> DataFrame:
    """Piece ids of each distinct ``unit`` of up to 64 characters."""
    tasks = units.count() // UNITS_PER_TASK + 1
    edges = lattice(units.repartition(tasks, "unit"), model)  # the lattice is grouped where its units are
    length = F.length("unit")

    def ids(edges):
        def chosen(cuts):
            on = F.filter(edges, lambda e: (cuts.bitwiseAND(e["ends"]) == e["ends"]) & (cuts.bitwiseAND(e["inner"]) == 0))
            return F.flatten(F.transform(F.sort_array(F.transform(on, lambda e: F.struct(e["at"], e["ids"]))), lambda e: e["ids"]))

        if model.is_bpe:
            longer = F.filter(edges, lambda e: e["inner"] != 0)
            return _let(_let(longer, lambda x: _merged(x, length)), chosen)
        return _let(_best_path(edges, length), chosen)

    return edges.select("unit", _let(F.col("edges"), ids).alias("ids"))


def _segment_all(units: DataFrame, model: PieceModel) -> DataFrame:
    """Piece ids of each distinct unit; those of over 64 characters come from the sentencepiece library."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model.file)
        for batch in batches:
            # The library adds a space in front; the line end keeps it apart, and both go.
            ids = [library.encode("\n" + unit)[2:] for unit in batch["unit"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["unit"], pa.array(ids, pa.list_(pa.int32()))], names=["unit", "ids"])

    short = F.length("unit") <= LONGEST_UNIT
    return segment(units.where(short), model).union(units.where(~short).mapInArrow(run, "unit string, ids array<int>"))


def _expand(texts: pa.RecordBatch, ids: pa.Array) -> Iterator[pa.RecordBatch]:
    """Texts of unit numbers as texts of piece ids; ``ids`` holds those of every unit in order."""
    sizes = ids.value_lengths().to_numpy()
    flat, first = ids.flatten().to_numpy(), np.cumsum(sizes) - sizes
    ends = np.cumsum(texts["units"].value_lengths().to_numpy())
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + EXPANDED_UNITS, side="right")))
        part = texts.slice(start, stop - start)
        units = part["units"].flatten().to_numpy()
        n = sizes[units]
        upto = np.append(0, np.cumsum(n))
        out = flat[np.arange(upto[-1]) + np.repeat(first[units] - upto[:-1], n)]
        offsets = upto[np.append(done, ends[start:stop]) - done]
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(out, pa.int32()))], names=["doc_id", "ids"])
        start = stop


UNIT_IDS = pa.schema({"unit": pa.string(), "ids": pa.list_(pa.int32())})


def _one_file(segmented: DataFrame, folder: str) -> str | None:
    """Write a table of units and ids, of bounded size, to one file for all tasks; none for an empty table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with new_file(folder, ".arrow") as (out, uri):
            with pa.ipc.new_stream(out, UNIT_IDS, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                for batch in batches:
                    writer.write_table(pa.Table.from_batches([batch]).cast(UNIT_IDS))
        yield pa.RecordBatch.from_pydict({"file": [uri]})

    files = segmented.coalesce(1).mapInArrow(run, "file string").collect()
    return files[0].file if files else None


def _read_units(uri: str | None) -> dict[str, pa.Array]:
    if uri is None:
        return {field.name: pa.array([], field.type) for field in UNIT_IDS}
    with open_file(uri) as source:
        table = pa.ipc.open_stream(source).read_all()
    return {name: pa.concat_arrays([pa.array([], table[name].type), *table[name].chunks]) for name in UNIT_IDS.names}


def _write_texts(out, doc_ids: pa.Array, numbers: list[np.ndarray]) -> None:
    """Write texts as unit numbers; their upper halves, mostly 0, are kept apart and so take little space."""
    ends, flat = pa.array(np.cumsum([0, *map(len, numbers)]), pa.int32()), np.concatenate(numbers)
    halves = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.uint16))) for x in (flat & 0xFFFF, flat >> 16)]
    texts = pa.RecordBatch.from_arrays([doc_ids, *halves], names=["doc_id", "low", "high"])
    with pa.ipc.new_stream(out, texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(texts)


def _read_texts(source) -> pa.RecordBatch:
    texts = pa.ipc.open_stream(source).read_next_batch()
    low, high = (texts[c].flatten().to_numpy().astype(np.int32) for c in ("low", "high"))
    return pa.RecordBatch.from_arrays(
        [texts["doc_id"], pa.ListArray.from_arrays(texts["low"].offsets, pa.array(high << 16 | low))], names=["doc_id", "units"])


def encode(docs: DataFrame, model: PieceModel, with_text: bool = False) -> DataFrame:
    """SentencePiece ids of every whole text: ``doc_id, ids``, a row per input row.

    ``with_text`` adds what ``decode`` makes of the ids, worked out in the same tasks.

    A null or empty text has no ids.  Repeated rows and rows without ``doc_id`` are encoded like others;
    other columns are ignored; an empty table gives an empty result.

    Texts are cut into units once and kept, block by block, as numbers in the block's own list of units, in
    files in the shared folder.  Each distinct unit is segmented once.  Those found in a quarter or more of eight
    sampled blocks are kept in one file that every task reads: they are at most four times as many as a block has
    on average.  Only the other units are shuffled, for their ids to return to the blocks that have them.  Units of
    over 64 characters, for which the fold would take long, are encoded by the sentencepiece library, which gives
    the same ids.
    """
    spark, pattern = docs.sparkSession, regex.compile(model.units)
    folder = qualified(spark, work_dir(spark, "unit-numbers"))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blocks, held = TaskContext.get().partitionId(), 0, 0
        number: defaultdict[str, int] = defaultdict()
        number.default_factory = number.__len__
        doc_ids, numbers = [], []
        parts = chunks(batches, "text")
        batch = next(parts, None)
        while batch is not None:
            for text in batch["text"].to_pylist():
                units = pattern.findall(" " + text.replace("▁", " ")) if text else []
                numbers.append(np.fromiter(map(number.__getitem__, units), np.int32, len(units)))
                held += len(units)
            doc_ids.append(batch["doc_id"])
            batch = next(parts, None)
            if held >= BLOCK_UNITS or batch is None:
                with new_file(folder, ".arrow") as (out, uri):
                    _write_texts(out, pa.concat_arrays(doc_ids), numbers)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part << 32 | blocks]), pa.array([uri]), pa.array([list(number)], pa.list_(pa.string()))],
                    names=["block", "file", "units"])
                number.clear()
                doc_ids, numbers, held, blocks = [], [], 0, blocks + 1

    blocks = written(rows.mapInArrow(cut, "block long, file string, units array<string>"), "unit-blocks", "zstd")
    sample = [r.block for r in blocks.select("block").orderBy(F.xxhash64("block"), "block").limit(SAMPLED_BLOCKS).collect()]
    seen = blocks.where(F.col("block").isin(sample)).select(F.explode("units").alias("unit")).groupBy("unit").count()
    frequent = written(seen.where(4 * F.col("count") >= len(sample)).select("unit"), "frequent-units", "zstd")
    common = _one_file(written(_segment_all(frequent, model), "common-units", "zstd"), folder)

    def places(batch: pa.RecordBatch, known: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """The units of each block and their places among the common ones, -1 for rare units."""
        for i in range(len(batch)):
            own = batch["units"].slice(i, 1).flatten()
            yield own, pc.fill_null(pc.index_in(own, value_set=known), -1).to_numpy(zero_copy_only=False)

    def headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _read_units(common)["unit"]
        for batch in batches:
            at = pa.array([p for _, p in places(batch, known)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch["block"], pa.array(np.full(len(batch), -1, np.int32)), batch["file"], at], names=["block", "i", "file", "ids"])

    def rare_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _read_units(common)["unit"]
        for batch in batches:
            for block, (own, at) in zip(batch["block"].to_pylist(), places(batch, known)):
                i = np.flatnonzero(at < 0).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), block)), pa.array(i), own.take(pa.array(i))], names=["block", "i", "unit"])

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, file, at, ids = _read_units(common)["ids"], None, None, []

        def texts() -> Iterator[pa.RecordBatch]:
            every = pa.concat_arrays([known, *ids])
            order = np.where(at < 0, len(known) - 1 + np.cumsum(at < 0), at)
            with open_file(file) as source:
                yield from _expand(_read_texts(source), every.take(pa.array(order)))

        for batch in batches:
            lists = batch["ids"].cast(known.type)
            starts = np.flatnonzero(batch["i"].to_numpy() < 0)  # a block's header comes before its rare units
            for start, stop in zip([0, *starts], [*starts, len(batch)]):
                if start == stop:
                    continue
                if start in starts:
                    if file:
                        yield from texts()
                    file, at, ids = batch["file"][int(start)].as_py(), lists.slice(start, 1).flatten().to_numpy(), []
                    start += 1
                ids.append(lists.slice(start, stop - start))
        if file:
            yield from texts()

    others = blocks.mapInArrow(rare_units, "block long, i int, unit string")
    rare = written(_segment_all(written(others.select("unit").distinct(), "units", "zstd"), model), "rare-units", "zstd")
    joined = (
        others.join(rare, "unit").select("block", "i", F.lit(None).cast("string").alias("file"), "ids")
        .union(blocks.mapInArrow(headers, "block long, i int, file string, ids array<int>"))
        .repartition("block").sortWithinPartitions("block", "i").select("i", "file", "ids")
    )
    if not with_text:
        return joined.mapInArrow(complete, "doc_id long, ids array<int>")
    add_text = _decoder(model)
    return joined.mapInArrow(lambda batches: add_text(complete(batches)), "doc_id long, ids array<int>, text string")


def _decoder(model: PieceModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that adds to batches of ``doc_id, ids`` the texts that the ids stand for."""
    table = [b""] * (1 + max(i for _, _, i in model.pieces))
    for piece, _, i in model.pieces:
        table[i] = piece.encode()
    for b in range(256):
        table[model.bytes_from + b] = bytes([b])

    def text_of(ids: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(np.append(0, sizes))
        flat = pc.fill_null(ids.flatten(), 0).to_numpy().copy()
        flat[ends[:-1][sizes > 0]] += len(table)  # a text's first piece goes without the added space
        pieces = pa.array(table + [x[1:] for x in table], pa.large_binary()).take(pa.array(flat))
        joined = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pieces), pa.scalar(b"", pa.large_binary()))
        texts = pc.if_else(ids.is_valid(), joined, None)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # ids that are no encoded text can end amid a character
            return pa.array([x and x.decode(errors="replace") for x in texts.cast(pa.binary()).to_pylist()], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], text_of(part["ids"])], names=["doc_id", "ids", "text"])

    return run


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``text``, the text that ``ids`` stand for; a null array gives null, a null in an array no text."""
    return encoded.select("doc_id", "ids").mapInArrow(_decoder(model), "doc_id long, ids array<int>, text string")

"""Best-fit packing: documents cut and joined to token sequences of one length, as few as can be.

How documents can be combined depends only on their lengths, of which there are no more than a sequence has
tokens.  So the fillings are planned on a histogram whose size does not grow with the corpus, each with the
number of sequences that it fills.  Tasks then look up the sequence of every piece by its length and its rank
among the pieces of that length.

The plan is found by bin completion with branch and bound: the longest piece left is completed by a filling
that no other one dominates, fillings that waste least first.  The first descent is a best-fit packing; it and
every better one after it serve as incumbent, and branches that waste more than it allows are cut off.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.llm.tables import written
from lakesmith.llm.token_files import WordEncoder
from lakesmith.llm.words import chunks

Filling = dict[int, int]  # length -> pieces of that length
MEMORY_WORDS = 500_000  # words that a worker process remembers from one batch of texts to the next


class _Stock:
    """Lengths still to be packed, in ascending order, and the steps left for the search."""

    def __init__(self, counts: Mapping[int, int], steps: int) -> None:
        self.counts = {length: n for length, n in counts.items() if n}
        self.lengths = sorted(self.counts)
        self.steps = steps

    def take(self, filling: Filling, times: int) -> None:
        for length, n in filling.items():
            self.counts[length] -= n * times
            if not self.counts[length]:
                del self.counts[length]
                self.lengths.pop(bisect_left(self.lengths, length))

    def put_back(self, filling: Filling, times: int) -> None:
        for length, n in filling.items():
            if length not in self.counts:
                self.lengths.insert(bisect_left(self.lengths, length), length)
            self.counts[length] = self.counts.get(length, 0) + n * times


def _exact(stock: _Stock, room: int, below: int, failed: set) -> Iterator[Filling]:
    """Fillings of exactly ``room`` tokens from the first ``below`` lengths, longer pieces first."""
    if room == 0:
        yield {}
        return
    below = bisect_right(stock.lengths, room, 0, below)
    if (below, room) in failed:
        return
    found = False
    for k in range(below - 1, -1, -1):
        length = stock.lengths[k]
        most = min(stock.counts[length], room // length)
        for n in range(most, 0, -1):
            stock.steps -= 1
            if stock.steps < 0:
                return
            for rest in _exact(stock, room - n * length, k, failed):
                found = True
                yield {length: n, **rest}
    if not found:
        failed.add((below, room))


def _dominated(stock: _Stock, filling: Filling, waste: int) -> bool:
    """Whether an unused piece could join the filling or replace one or two shorter pieces of it."""
    spare = [x for x in stock.lengths if stock.counts[x] > filling.get(x, 0)]

    def fits(low: int, high: int) -> bool:
        at = bisect_left(spare, low)
        return at < len(spare) and spare[at] <= high

    parts = list(filling)
    if waste and (fits(1, waste) or any(fits(x + 1, x + waste) for x in parts)):
        return True
    return any(
        fits(x + y, x + y + waste) for i, x in enumerate(parts) for y in parts[i:] if x != y or filling[x] > 1
    )


def _best_fit(stock: _Stock, room: int) -> Filling:
    """The longest piece that fits, again and again."""
    filling: Filling = {}
    below = len(stock.lengths)
    while below := bisect_right(stock.lengths, room, 0, below):
        length = stock.lengths[below - 1]
        filling[length] = min(stock.counts[length], room // length)
        room, below = room - filling[length] * length, below - 1
    return filling


def _options(stock: _Stock, capacity: int) -> Iterator[tuple[Filling, int, int]]:
    """Fillings around the longest piece, with their waste and the times to use them."""
    longest = stock.lengths[-1]
    room = capacity - longest
    stock.take({longest: 1}, 1)
    failed: set = set()
    found = []
    for waste in range(room + 1):
        fillings = _exact(stock, room - waste, len(stock.lengths), failed)
        while True:
            rest = next(fillings, None)
            if rest is None:
                break
            if _dominated(stock, rest, waste):
                continue
            found.append(rest)
            stock.put_back({longest: 1}, 1)
            filling = rest | {longest: rest.get(longest, 0) + 1}
            times = min(stock.counts[x] // n for x, n in filling.items())
            yield filling, waste, times
            if times > 1:
                yield filling, waste, 1
            stock.take({longest: 1}, 1)
        if stock.steps < 0:
            break
    rest = None if found else _best_fit(stock, room)
    stock.put_back({longest: 1}, 1)
    if rest is not None:
        filling = rest | {longest: rest.get(longest, 0) + 1}
        yield filling, room - sum(x * n for x, n in rest.items()), min(stock.counts[x] // n for x, n in filling.items())


def fewest_sequences(counts: Mapping[int, int], capacity: int) -> int:
    """A lower bound of the sequences needed: pieces of over half a sequence each need one of their own,
    and shorter ones only fit beside those that leave room."""
    n = np.zeros(capacity + 1, np.int64)
    for length, k in counts.items():
        n[length] = k
    tokens = n * np.arange(capacity + 1)
    best = -(-int(tokens.sum()) // capacity)
    half = capacity // 2
    for least in range(1, half + 1):  # leave out pieces shorter than this
        alone, big = int(n[capacity - least + 1 :].sum()), slice(half + 1, capacity - least + 1)
        room = int(n[big].sum()) * capacity - int(tokens[big].sum())
        best = max(best, alone + int(n[big].sum()) + max(0, -(-(int(tokens[least : half + 1].sum()) - room) // capacity)))
    return best


def plan_fillings(counts: Mapping[int, int], capacity: int, steps: int = 1_000_000) -> list[tuple[Filling, int]]:
    """Fillings of sequences of ``capacity`` tokens, with the number of sequences that each fills.

    ``counts`` holds the number of pieces of every length.  The search ends at a packing that is proven to be
    the smallest, or after ``steps`` steps with the best one found.
    """
    stock = _Stock(counts, steps)
    if not stock.lengths:
        return []
    total = sum(length * n for length, n in stock.counts.items())
    bound = fewest_sequences(stock.counts, capacity)
    best, fewest = None, 0
    path: list[tuple[Filling, int, int]] = []
    used = wasted = 0
    branches = [_options(stock, capacity)]
    while branches and not (best and (fewest == bound or stock.steps < 0)):
        option = next(branches[-1], None)
        if option is None:
            branches.pop()
            if path:
                filling, waste, times = path.pop()
                stock.put_back(filling, times)
                used, wasted = used - times, wasted - waste * times
            continue
        filling, waste, times = option
        if best and wasted + waste * times > (fewest - 1) * capacity - total:
            continue
        stock.take(filling, times)
        path.append(option)
        used, wasted = used + times, wasted + waste * times
        if stock.lengths:
            branches.append(_options(stock, capacity))
        else:
            best, fewest = [(f, t) for f, _, t in path], used
            branches.append(iter(()))
    return best


class Places:
    """Looks up the sequence and offset of a piece by its length and its rank among pieces of that length."""

    def __init__(self, plan: list[tuple[Filling, int]]) -> None:
        rows, ranks, sequence = [], {}, 0
        for filling, times in plan:
            offset = 0
            for length, n in sorted(filling.items(), reverse=True):
                rank = ranks.get(length, 0)
                rows.append((length, rank, sequence, n, offset))
                ranks[length], offset = rank + n * times, offset + n * length
            sequence += times
        self.rows = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.keys = self._key(self.rows[:, 0], self.rows[:, 1])

    @staticmethod
    def _key(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return (length << 44) + rank

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = self.rows[np.searchsorted(self.keys, self._key(length, rank), side="right") - 1]
        nth = rank - row[:, 1]
        return row[:, 2] + nth // row[:, 3], row[:, 4] + nth % row[:, 3] * length


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a worker process: it remembers the words it has seen."""
    return WordEncoder(tokenizer_json)


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Token ids of every text, closed by ``end_id`` and cut into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids`` and the piece's place among those of its length in one task
    (``slice, nth``), which ``place_pieces`` needs.  Only documents that are longer are cut.  ``start`` counts
    the document's ids before the piece; ``ids`` are little-endian unsigned 32-bit integers.  A null text
    counts as empty and gives a piece of ``end_id`` alone; rows that repeat a ``doc_id`` are separate documents.
    The pieces are written to the shared folder.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = _encoder(tokenizer_json), np.zeros(capacity + 1, np.int64)
        part = TaskContext.get().partitionId()
        for batch in chunks(batches, "text"):
            if len(encoder.memo) > MEMORY_WORDS:
                encoder.forget()
            counts, ids = encoder.encode(batch["text"])
            ids, counts = np.insert(ids, np.cumsum(counts), end_id).astype("<u4"), counts + 1
            pieces = -(-counts // capacity)
            doc = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(capacity, counts[doc] - piece * capacity)
            order = np.argsort(length, kind="stable")
            _, first, same = np.unique(length[order], return_index=True, return_counts=True)
            nth = np.empty(len(doc), np.int64)
            nth[order] = np.arange(len(doc)) - np.repeat(first, same)
            nth += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            offsets = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(pa.array(doc)), "piece": pa.array(piece, pa.int32()),
                "start": piece * capacity, "length": length,
                "ids": pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
                "slice": np.full(len(doc), part), "nth": nth,
            })

    schema = "doc_id long, piece int, start long, length long, ids binary, slice long, nth long"
    return written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema), "pieces")


def place_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``length, slice, nth``; other columns are kept.

    Sequences are numbered from 0 and filled from offset 0 without gaps.  An empty table gives an empty result.
    """
    slices = written(pieces.groupBy("length", "slice").agg(F.count("*").alias("n")), "piece-lengths")
    # At most one row per length, whatever the size of the corpus.
    counts = {r.length: r.n for r in slices.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places(plan_fillings(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select("length", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    ranked = pieces.join(before, ["length", "slice"]).withColumn("_rank", F.col("_before") + F.col("nth")).drop("_before", "slice", "nth")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.find(batch["length"].to_numpy(), batch["_rank"].to_numpy())
            yield batch.drop_columns(["_rank"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    kept = ranked.drop("_rank").schema
    return ranked.mapInArrow(run, kept.add("sequence_id", "long").add("offset", "long"))


def packed_sequences(placed: DataFrame) -> DataFrame:
    """``sequence_id, ids, doc_ids``: the ids of each sequence, and its documents in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
    )

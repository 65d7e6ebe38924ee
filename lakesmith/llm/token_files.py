"""Token ids of a corpus in compact binary files, in order of document id.

A file is a row of blocks.  In each block the distinct ids are ranked by frequency, so common ids get
small ranks, and ranks are stored in one to four bytes.  The byte lengths stand apart in control bytes
of four lengths each, which lets numpy decode a whole block by table lookup.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from lakesmith.llm.shared_files import new_file, open_file
from lakesmith.llm.tables import written
from lakesmith.llm.words import chunks
from lakesmith.session import qualified, work_dir

_HEADER = struct.Struct("<4sIQQQ")  # mark, documents, ids, distinct ids, data bytes
_MARK = b"TIDS"
_NO_ID = -(2**63)  # stands for a null document id
BLOCK_IDS = 1 << 20
MEMO_WORDS = 1_000_000
# Byte lengths of the four values that a control byte describes, two bits each.
LENGTHS = np.array([[(c >> s & 3) + 1 for s in (0, 2, 4, 6)] for c in range(256)], np.uint8)


def pack(ids: np.ndarray) -> tuple[np.ndarray, bytes, bytes]:
    """Distinct ids by falling frequency, control bytes and data bytes."""
    if ids.max(initial=0) < BLOCK_IDS:  # a count for every id that there may be is quicker than sorting them
        counts, places = np.bincount(ids), ids
        distinct = np.flatnonzero(counts)
        counts = counts[distinct]
    else:
        distinct, places, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    if places is ids:
        every = np.zeros(int(distinct[-1]) + 1 if len(distinct) else 0, np.uint32)
        every[distinct] = rank
        rank = every
    ranks = rank[places]
    size = 1 + (ranks >> 8 > 0).astype(np.int64) + (ranks >> 16 > 0) + (ranks >> 24 > 0)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[: len(ids)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    at, data = np.cumsum(size) - size, np.zeros(int(size.sum()), np.uint8)
    for k in range(4):
        longer = size > k
        data[at[longer] + k] = ranks[longer] >> (8 * k) & 255
    return distinct[order].astype("<u4"), control.tobytes(), data.tobytes()


def unpack(table: np.ndarray, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ids that ``pack`` stored."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n].astype(np.int64)
    at = np.cumsum(size) - size
    raw = np.frombuffer(data + bytes(3), np.uint8)
    ranks = np.zeros(n, np.uint32)
    for k in range(4):
        longer = size > k
        ranks[longer] |= raw[at[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return table[ranks]


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Each distinct word goes through the tokenizer once per worker process; most words of a text are
    common, and merging their characters is what takes the time.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.forget()

    def forget(self) -> None:
        """Drop all words seen so far."""
        self.memo: dict[str, int] = {}  # numbers the words; sizes, starts and ids hold what they encode to
        self.sizes, self.starts, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)

    def _learn(self, words: list[str]) -> None:
        sizes, ids = [self.sizes], [self.ids]
        for i in range(0, len(words), 10_000):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words[i : i + 10_000], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
        self.memo.update(zip(words, range(len(self.memo), len(self.memo) + len(words))))
        self.sizes, self.ids = np.concatenate(sizes), np.concatenate(ids)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids per text, and all ids in order."""
        # A mark after a letter starts a token of its own: set it apart, so that words repeat more.
        texts = pc.replace_substring_regex(
            pc.fill_null(texts, ""), r"(\p{L})([.,;:!?]+)([\x20\x09-\x0D]|$)", r"\1 \2\3")
        lists = pc.ascii_split_whitespace(texts)
        coded = pc.list_flatten(lists).dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter(map(self.memo.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(numbers < 0)
        if len(self.memo) + len(new) > MEMO_WORDS:
            self.forget()
            new = np.arange(len(words))
        if len(new):
            numbers[new] = np.arange(len(self.memo), len(self.memo) + len(new))
            self._learn([words[i] for i in new])
        use = numbers[coded.indices.to_numpy()]
        count = self.sizes[use]
        before = np.cumsum(count) - count
        at = np.repeat(self.starts[use] - before, count)
        at += np.arange(len(at))
        ids = self.ids[at]
        parent = pc.list_parent_indices(lists).to_numpy()
        return np.bincount(parent, weights=count, minlength=len(texts)).astype(np.int64), ids


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def _write_block(out, doc_ids: list, counts: list, ids: list) -> int:
    every = np.concatenate(ids)
    table, control, data = pack(every)
    out.write(_HEADER.pack(_MARK, len(doc_ids), len(every), len(table), len(data)))
    for part in (np.array(doc_ids, "<i8"), np.array(counts, "<u4"), table):
        out.write(part.tobytes())
    out.write(control)
    out.write(data)
    return len(every)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode every text, close each document with ``end_id`` and write the ids in files.

    Documents are spread over files by ranges of ``doc_id`` and stand in ascending order, rows without
    an id first.  Returns the listing of the files: ``file, first_id, n_docs, n_ids, start``, where
    ``start`` counts the ids in all files before.  A null text is encoded as an empty one; rows that
    repeat a ``doc_id`` are written one after another; an empty table gives an empty listing.

    The tokenizer must split at white space, as those with end-of-word pieces do.
    """
    folder = qualified(docs.sparkSession, work_dir(docs.sparkSession, "token-files"))
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first, docs_done, total = _encoder(tokenizer_json), None, 0, 0
        pending: tuple[list, list, list] = ([], [], [])
        held = 0
        parts = chunks(batches, "text")
        batch = next(parts, None)
        if batch is None:
            return
        with new_file(folder, ".ids") as (out, uri):
            while batch is not None:
                counts, ids = encoder.encode(batch["text"])
                ends = np.cumsum(counts)
                ids, counts = np.insert(ids, ends, end_id), counts + 1
                doc_ids = [_NO_ID if x is None else x for x in batch["doc_id"].to_pylist()]
                first = doc_ids[0] if first is None else first
                for kept, more in zip(pending, (doc_ids, counts.tolist(), [ids])):
                    kept.extend(more)
                docs_done, held = docs_done + len(doc_ids), held + len(ids)
                batch = next(parts, None)
                if held >= BLOCK_IDS or batch is None:
                    total += _write_block(out, *pending)
                    pending, held = ([], [], []), 0
        yield pa.RecordBatch.from_pydict({"file": [uri], "first_id": [first], "n_docs": [docs_done], "n_ids": [total]})

    listing = written(
        docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(run, "file string, first_id long, n_docs long, n_ids long"),
        "token-listing",
    )
    # One row per file.  Equal ids never part, so the first id orders the files.
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return listing.withColumn("start", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))


def _blocks(source) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    while head := source.read(_HEADER.size):
        mark, n_docs, n_ids, n_distinct, n_data = _HEADER.unpack(head)
        if mark != _MARK:
            raise ValueError("not a block of token ids")
        doc_ids, counts = np.frombuffer(source.read(8 * n_docs), "<i8"), np.frombuffer(source.read(4 * n_docs), "<u4")
        table = np.frombuffer(source.read(4 * n_distinct), "<u4")
        control = source.read(-(-n_ids // 4))
        yield doc_ids, counts, unpack(table, control, source.read(n_data), n_ids)


def read_token_files(listing: DataFrame) -> DataFrame:
    """Documents of listed files: ``doc_id, start, ids``.

    ``ids`` holds the ids as little-endian unsigned 32-bit integers, as ``numpy.frombuffer`` reads them;
    ``start`` is the number of ids of all documents before.  Files are read by block, one task each.
    """
    schema = StructType([StructField("doc_id", LongType()), StructField("start", LongType()), StructField("ids", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                with open_file(uri) as source:
                    for doc_ids, counts, ids in _blocks(source):
                        ends = np.cumsum(counts, dtype=np.int64)
                        begins = ends - counts
                        yield pa.RecordBatch.from_arrays([
                            pa.array(doc_ids, mask=doc_ids == _NO_ID), pa.array(start + begins),
                            pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
                        ], names=schema.fieldNames())
                        start += len(ids)

    files = listing.select("file", "start")
    return files.repartition(max(1, files.count()), "file").mapInArrow(run, schema)

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakesmith.llm.packing import cut_pieces, fewest_sequences, packed_sequences, place_pieces, plan_fillings


def fewest_by_trial(lengths: list[int], capacity: int) -> int:
    """Tries every way to share out the pieces."""
    best = len(lengths)

    def place(rest: list[int], filled: list[int]) -> None:
        nonlocal best
        if len(filled) >= best:
            return
        if not rest:
            best = len(filled)
            return
        for i, n in enumerate(filled):
            if n + rest[0] <= capacity:
                place(rest[1:], filled[:i] + [n + rest[0]] + filled[i + 1 :])
        place(rest[1:], [*filled, rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best


def used(plan) -> dict[int, int]:
    out: dict[int, int] = {}
    for filling, times in plan:
        for length, n in filling.items():
            out[length] = out.get(length, 0) + n * times
    return out


def test_plan_needs_as_few_sequences_as_any():
    rng = random.Random(5)
    for trial in range(300):
        capacity = rng.choice([10, 20, 50, 100])
        lengths = [rng.randint(1, capacity if trial % 2 else capacity * 2 // 3) for _ in range(rng.randint(1, 8))]
        counts = {x: lengths.count(x) for x in lengths}
        plan = plan_fillings(counts, capacity)
        assert used(plan) == counts
        assert all(sum(x * n for x, n in filling.items()) <= capacity for filling, _ in plan)
        fewest = fewest_by_trial(lengths, capacity)
        assert fewest_sequences(counts, capacity) <= sum(times for _, times in plan) == fewest
    assert plan_fillings({}, 10) == []


def test_plan_does_not_grow_with_the_corpus():
    rng = np.random.default_rng(1)
    lengths, counts = np.unique(np.clip(rng.lognormal(5.5, 1.2, 100_000), 1, 4096).astype(int), return_counts=True)
    for times in (1, 10**6):
        wanted = {int(x): int(n) * times for x, n in zip(lengths, counts)}
        plan = plan_fillings(wanted, 4096)
        assert used(plan) == wanted and len(plan) < 20_000
        assert sum(n for _, n in plan) <= 1.001 * fewest_sequences(wanted, 4096)


def test_pieces_fill_sequences_without_gaps(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(3)
    texts = [None, "", " ", "word " * 9000, "x" * 3000, *["same text here"] * 200, *("tick, tock. " * rng.randint(1, 400) for _ in range(150))]
    rows = [(i if i else None, t, "clash", 7) for i, t in enumerate(texts)] + [(4, "an id again", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string, slice int").repartition(5)
    tokenizer = Tokenizer.from_file(path)
    want = sorted((i or -1, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, _, _ in rows)
    placed = place_pieces(cut_pieces(docs, path, 1)).persist()
    got: dict = {}
    for r in placed.orderBy("sequence_id", "offset").collect():
        assert len(r.ids) == 4 * r.length and r.length <= 4096
        got.setdefault(r.sequence_id, []).append(r)
    for parts in got.values():
        assert [r.offset for r in parts] == [0, *np.cumsum([r.length for r in parts])[:-1].tolist()]
        assert sum(r.length for r in parts) <= 4096
    once = [x for x in want if x[0] != 4]
    parts = sorted((r for s in got.values() for r in s if r.doc_id != 4), key=lambda r: (r.doc_id or -1, r.piece))
    assert [(r.doc_id or -1, r.start) for r in parts] == [(i, s) for i, ids in once for s in range(0, len(ids), 4096)]
    assert b"".join(r.ids for r in parts) == b"".join(np.array(ids, "<u4").tobytes() for _, ids in once)
    counts = {r.length: r["count"] for r in placed.groupBy("length").count().collect()}
    assert len(got) <= fewest_sequences(counts, 4096) + 1
    whole = {r.sequence_id: r for r in packed_sequences(placed).collect()}
    assert all(zlib.crc32(whole[s].ids) == zlib.crc32(b"".join(r.ids for r in parts)) for s, parts in got.items())
    assert place_pieces(cut_pieces(docs.where(F.lit(False)), path, 1)).count() == 0

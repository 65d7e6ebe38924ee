import os
from itertools import combinations

import pytest

from lakesmith.llm import pieces
from lakesmith.llm.pieces import PieceModel, decode, encode, segment
from lakesmith.sources.tables import read_table


def model_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library_and_texts_come_back(spark, sf_dir, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    monkeypatch.setattr(pieces, "BLOCK_UNITS", 300)  # texts then fall into several blocks
    texts = [None, "", " ", "a", "  two  spaces ", "line\n\n end \n", "tab\tand   é½ﬁ 中文😀", "x" * 700, "ab" * 90 + " .",
             "http://a.b/c?d=1&e#f", "Hello, World! it's 12,345.67", "<s> a </s> <0x41>", "aaaa" * 9 + "b", " " * 40 + "x", "word " * 20_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "no id"), (3, "a")]
    rows += [(100 + r.doc_id, r.text) for r in read_table(spark, sf_dir, "documents").limit(60).collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' ids")
    library = SentencePieceProcessor(model_file=model_file())
    model = PieceModel.read(model_file())
    got = decode(encode(docs, model), model).collect()
    key = lambda r: (r[0] is not None, r[0] or 0)
    want = sorted(((i, library.encode(t or ""), t or "") for i, t in rows), key=key)
    assert sorted(((r.doc_id, r.ids, r.text) for r in got), key=key) == want
    assert sorted(((r.doc_id, r.ids, r.text) for r in encode(docs, model, with_text=True).collect()), key=key) == want
    assert encode(docs.limit(0), model).count() == 0
    letter = library.encode("a")[0]
    odd = spark.createDataFrame([(1, None), (2, []), (3, [letter, model.bytes_from + 0xE4])], "doc_id long, ids array<int>")
    empty = spark.range(10, 2000, 1, 1).selectExpr("id doc_id", "cast(array() as array<int>) ids")
    assert decode(empty, model).where("text = ''").count() == 1990
    assert {r.doc_id: r.text for r in decode(odd, model).collect()} == {1: None, 2: "", 3: "a\ufffd"}


def test_unigram_models_take_the_best_path(spark):
    # A made-up piece table with scores that make long and short pieces compete.
    table = {"a": -2.0, "b": -2.5, "c": -3.0, "ab": -3.1, "bc": -4.0, "abc": -6.5, "ca": -4.5, "cab": -5.2}
    model = PieceModel(b"", [(p, s, 300 + i) for i, (p, s) in enumerate(table.items())], 3, 3, pieces.UNITS[1], False)
    words = ["a", "abc", "abcab", "cabcab", "bcaabcb", "ccabbca"]
    got = dict(segment(spark.createDataFrame([(w,) for w in words], "unit string"), model).collect())
    score = {300 + i: s for i, s in enumerate(table.values())}
    for word in words:
        paths = [
            [word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)))]
            for n in range(len(word)) for cuts in combinations(range(1, len(word)), n)
        ]
        best = max(sum(table[p] for p in path) for path in paths if all(p in table for p in path))
        assert sum(score[i] for i in got[word]) == pytest.approx(best)

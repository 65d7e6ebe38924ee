import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from lakesmith.llm.token_files import WordEncoder, pack, read_token_files, unpack, write_token_files


def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_ids_come_back():
    rng = np.random.default_rng(4)
    for n, top in ((1, 5), (7, 2**32 - 1), (90_000, 70_000), (400_000, 2**31)):
        ids = rng.integers(0, top, n).astype(np.uint32)
        table, control, data = pack(ids)
        assert np.array_equal(unpack(table, control, data, n), ids)
    assert len(pack(np.repeat(np.uint32(49_000), 100))[2]) == 100  # a common id takes one byte


def test_files_hold_what_the_tokenizer_gives(spark):
    from tokenizers import Tokenizer

    texts = [
        None, "", " \n ", "Hello, world! It's the dogs' day... 'say 'twas", "***, a.b é. É! ́x", "İΣ ΑΣ. ΑΣ",
        "<|endoftext|>. a<|endoftext|>, <|ENDOFTEXT|>", "a\x0bb\x1cc d e. f", "12,5. 7! x9?", "Ünï̈, ﬁ", "word " * 60_000,
        "x" * 3000, "中文。中文! 😀😀. 😀",
    ]
    rows = [(7 * i % 13, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", ""), (4, "again", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    tokenizer = Tokenizer.from_file(tokenizer_file())
    want = sorted((i is not None, i or 0, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in rows)
    got = read_token_files(write_token_files(docs, tokenizer_file(), 2)).orderBy("start").collect()
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in got]
    assert sorted((r.doc_id is not None, r.doc_id or 0, x) for r, x in zip(got, ids)) == want
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda x: -1 if x is None else x)
    assert [r.start for r in got] == [0, *np.cumsum([len(x) for x in ids])[:-1].tolist()]
    assert read_token_files(write_token_files(docs.limit(0), tokenizer_file(), 2)).count() == 0


def test_an_encoder_that_forgets_its_words_gives_the_same_ids():
    with open(tokenizer_file(), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    texts = pa.array(["one two, one", None, "two three"])
    first = encoder.encode(texts)
    encoder.encode(pa.array(["other words"]))
    again = encoder.encode(texts)
    encoder.forget()
    for got in (again, encoder.encode(texts)):
        assert all(np.array_equal(x, y) for x, y in zip(first, got))
    assert first[0].tolist() == [4, 0, 2]

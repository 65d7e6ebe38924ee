"""Quality classifier trained by co-training on two views of a document.

One view is the text's words; the other is metadata and layout: language, source, length, lines, shares
of letters, digits and symbols.  Each view has a linear classifier.  Over several rounds each labels the
unlabelled documents it is sure of, and those labels join the training set of the other.  Calibrated on
held-out labels, the two views together score every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.llm.words import chunks

FEATURES = 1 << 18
ROUNDS = 3
SURE = 0.98


@dataclass
class Rows:
    """Sparse binary rows: the features of row ``i`` are ``index[ends[i - 1]:ends[i]]``."""

    index: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, sets: list[np.ndarray]) -> Rows:
        return cls(np.concatenate([*sets, np.empty(0, np.int32)]).astype(np.int32), np.cumsum([len(s) for s in sets]))

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0))

    def score(self, weights: np.ndarray) -> np.ndarray:
        """Mean weight of the features, scaled so that long texts do not saturate, plus the intercept."""
        n = np.maximum(np.diff(self.ends, prepend=0), 1)
        return np.bincount(self.owner(), weights[self.index], len(self.ends)) / np.sqrt(n) + weights[-1]


def _code(tokens: np.ndarray) -> np.ndarray:
    return (pd.util.hash_array(tokens.astype(object), categorize=False) % np.uint64(FEATURES)).astype(np.int32)


def text_view(texts: pa.Array) -> list[np.ndarray]:
    """Distinct words of each text, and their shapes: letters as ``a``, digits as ``0``, marks as they are."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = pc.list_flatten(lists).dictionary_encode()
    words = coded.dictionary
    shapes = pc.replace_substring_regex(pc.replace_substring_regex(words, r"[\p{L}\p{M}]+", "a"), r"\p{N}+", "0")
    both = np.stack([_code(words.to_numpy(zero_copy_only=False)), _code(pc.binary_join_element_wise("shape", shapes, "=").to_numpy(zero_copy_only=False))], axis=1)
    use, parent = coded.indices.to_numpy(), pc.list_parent_indices(lists).to_numpy()
    parts = np.split(use, np.cumsum(np.bincount(parent, minlength=len(texts)))[:-1])
    return [np.unique(both[np.unique(p)]) for p in parts]


def metadata_view(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Language, source, and the logarithms or tenths of simple measures of the layout."""
    text = pc.fill_null(batch["text"], "")
    size = np.maximum(pc.utf8_length(text).to_numpy(), 1)
    share = lambda pattern: np.floor(20 * pc.count_substring_regex(text, pattern).to_numpy() / size)
    columns = {
        "lang": batch["lang"].to_pylist(), "source": batch["source"].to_pylist(), "length": np.floor(2 * np.log2(size)),
        "lines": np.floor(2 * np.log2(1 + pc.count_substring(text, "\n").to_numpy())), "digits": share(r"[0-9]"),
        "symbols": share(r"[#*$%&|<>{}\\^~=+]"), "spaces": share(r"\s"), "marks": share(r"[.,;:!?]"),
    }
    codes = [_code(np.array([f"{name}={x}" for x in values], object)) for name, values in columns.items()]
    return list(np.unique(row) for row in np.stack(codes, axis=1)) if len(batch) else []


def fit(rows: Rows, label: np.ndarray, steps: int = 60) -> np.ndarray:
    """Weights of a logistic regression, classes weighted alike, over features scaled by their log odds.

    The scaling keeps the many words seen once or twice from drowning the few that tell classes apart.
    """
    owner, good, bad = rows.owner(), label.sum(), (1 - label).sum()
    with_good = np.bincount(rows.index, label[owner], FEATURES)
    with_bad = np.bincount(rows.index, 1 - label[owner], FEATURES)
    prior = bad / good  # a word never seen has odds of one
    odds = np.log((with_good + 1) / (good + 2)) - np.log((with_bad + prior) / (bad + 2 * prior))
    factor = np.append(odds, 1.0)
    weights, speed = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    scale = 1 / np.sqrt(np.maximum(np.diff(rows.ends, prepend=0), 1))
    share = np.where(label == 1, 0.5 / good, 0.5 / bad)
    for _ in range(steps):
        error = (1 / (1 + np.exp(-np.clip(rows.score(weights * factor), -30, 30))) - label) * share
        gradient = np.append(np.bincount(rows.index, (error * scale)[owner], FEATURES), error.sum()) * factor
        speed = 0.9 * speed + gradient
        weights -= 0.3 * speed
    return weights * factor


def calibrate(scores: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Platt scaling of one or more score columns: factors and an intercept, by Newton steps."""
    x, w = np.column_stack([scores, np.ones(len(label))]), np.zeros(scores.shape[1] + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (p - label) + 1e-2 * w)
    return w


def _probability(scores: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores @ scale[:-1] + scale[-1], -30, 30)))


@dataclass
class Model:
    text: np.ndarray
    metadata: np.ndarray
    scale: np.ndarray

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        views = Rows.of(text_view(batch["text"])), Rows.of(metadata_view(batch))
        return _probability(np.column_stack([v.score(w) for v, w in zip(views, (self.text, self.metadata))]), self.scale)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 16_000, seed: int = 5) -> Model:
    """Fit the two views on a bounded sample.

    ``labels`` has ``doc_id`` and ``good`` (1 or 0).  At most ``sample_rows`` labelled documents and half as
    many unlabelled ones, drawn by a hash of their id, are used; this is the only bound in the classifier.
    Without documents of both kinds, as in empty tables, there is nothing to learn: the model then gives every
    document 0.5, which keeps it.
    """
    draw = F.xxhash64("doc_id", F.lit(seed))
    labelled = labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.min("good").alias("good"))
    some = labelled.orderBy(draw, "doc_id").limit(sample_rows)
    others = docs.select("doc_id").where("doc_id is not null").join(labelled, "doc_id", "left_anti").select(
        "doc_id", F.lit(None).cast("int").alias("good")).orderBy(draw, "doc_id").limit(sample_rows // 2)
    # Bounded by sample_rows: two numbers for each.
    chosen = docs.select("doc_id", "text", "lang", "source").join(F.broadcast(some.union(others)), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["good"].cast(pa.int32()), pa.array(text_view(batch["text"]), pa.list_(pa.int32())),
                pa.array(metadata_view(batch), pa.list_(pa.int32()))], names=["doc_id", "good", "words", "metadata"])

    table = chosen.mapInArrow(run, "doc_id long, good int, words array<int>, metadata array<int>").toArrow().sort_by("doc_id")
    good = pc.fill_null(table["good"], -1).to_numpy()
    if not {0, 1} <= set(good.tolist()):
        return Model(np.zeros(FEATURES + 1, np.float32), np.zeros(FEATURES + 1, np.float32), np.zeros(3))
    views = [[x.values.to_numpy() for x in table[c]] for c in ("words", "metadata")]
    known, unknown = np.flatnonzero(good >= 0), np.flatnonzero(good < 0)
    order = np.random.default_rng(seed).permutation(known)
    held, learn = (order[: len(order) // 5], order[len(order) // 5 :]) if len(order) >= 50 else (order, order)
    pick = lambda view, at: Rows.of([view[i] for i in at])
    extra = [(unknown[:0], good[:0]), (unknown[:0], good[:0])]  # what each view has learnt from the other
    for _ in range(ROUNDS):
        models = [fit(pick(v, np.append(learn, at)), np.append(good[learn], y)) for v, (at, y) in zip(views, extra)]
        sure = []
        for view, weights in zip(views, models):
            scale = calibrate(pick(view, held).score(weights)[:, None], good[held])
            p = _probability(pick(view, unknown).score(weights)[:, None], scale)
            at = (p >= SURE) | (p <= 1 - SURE)
            sure.append((unknown[at], (p[at] > 0.5).astype(good.dtype)))
        extra = sure[::-1]
    scores = np.column_stack([pick(v, held).score(w) for v, w in zip(views, models)])
    return Model(*(w.astype(np.float32) for w in models), calibrate(scores, good[held]))


def score_documents(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """Probability of being good for every document: ``doc_id, good_score, kept``, a row per input row.

    Null values are features of their own: a null or empty text has no words and is scored by its
    metadata.  Repeated rows get equal scores.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            score = model.score(batch)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "good_score": score, "kept": score >= least})

    return docs.select(F.col("doc_id").cast("long"), "text", "lang", "source").mapInArrow(run, "doc_id long, good_score double, kept boolean")


def keep_good_documents(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``score_documents`` would keep, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            yield batch.filter(pa.array(model.score(batch) >= least))

    return docs.mapInArrow(run, docs.schema)

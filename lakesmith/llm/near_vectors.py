"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are turned by random signs and fast Hadamard transforms; the largest coordinate and its sign
name the nearest corner of the cross-polytope.  Two such corners make a bucket.  Besides its own bucket
a vector also enters those of its second-nearest corners, so near vectors meet in few tables.  Pairs
that meet are confirmed by their cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.llm.tables import components, written

TABLES = 5
PROBES = 3  # own bucket, and the second-nearest corner in either place
BLOCK = 2000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, of a power of two in length."""
    n, step = x.shape[1], 1
    while step < n:
        y = x.reshape(len(x), -1, 2, step)
        x = np.stack([y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]], axis=2).reshape(len(x), n)
        step *= 2
    return x


def bucket_codes(unit: np.ndarray) -> np.ndarray:
    """``TABLES * PROBES`` bucket codes per unit vector."""
    dim = unit.shape[1]
    size = 1 << max(1, (dim - 1).bit_length())
    padded = np.pad(unit, ((0, 0), (0, size - dim)))
    codes = []
    for table in range(TABLES):
        corners = []
        for place in range(2):
            signs = np.random.default_rng([dim, table, place]).choice([-1.0, 1.0], (3, size))
            x = padded
            for row in signs:
                x = hadamard(x * row) / size**0.5
            top = np.argsort(-np.abs(x), axis=1)[:, :2]
            corners.append(top * 2 + (np.take_along_axis(x, top, 1) < 0))
        (a, b), base = corners, table << 50
        for i, k in ((0, 0), (1, 0), (0, 1)):
            codes.append(base + (dim << 34) + a[:, i] * 2 * size + b[:, k])
    return np.stack(codes, axis=1)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, vectors = batch["vec_id"].to_numpy(), batch["vector"].to_pylist()
        by_dim: dict[int, list[int]] = {}
        for i, v in enumerate(vectors):
            by_dim.setdefault(len(v), []).append(i)
        for at in by_dim.values():
            x = np.array([vectors[i] for i in at], float)
            x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps the squares of extreme values finite
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            yield pa.RecordBatch.from_pydict({"vec_id": ids[at], "unit": list(x), "codes": list(bucket_codes(x))})


def _group_links(code: int, ids: np.ndarray, x: np.ndarray, codes: np.ndarray, part: np.ndarray, same: bool, least: float):
    """Links within one bucket, or between two blocks of it: ids, new links and a linked id for each."""
    first, second = (np.arange(len(ids)),) * 2 if same else (np.flatnonzero(part == part.min()), np.flatnonzero(part != part.min()))
    a, b = np.nonzero(x[first] @ x[second].T >= least)
    a, b = first[a], second[b]
    a, b = (a[a < b], b[a < b]) if same else (a, b)
    links = np.zeros(len(ids), np.int64)
    for i in range(0, len(a), 50_000):  # a pair counts in its first common bucket only
        u, v = a[i : i + 50_000], b[i : i + 50_000]
        common = np.where((codes[u][:, :, None] == codes[v][:, None, :]).any(axis=2), codes[u], np.iinfo(np.int64).max)
        new = common.min(axis=1) == code
        links += np.bincount(u[new], minlength=len(ids)) + np.bincount(v[new], minlength=len(ids))
    label = ids.copy()
    while len(a):  # spread the smallest id along the links
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        if np.array_equal(before, label):
            break
    linked = np.zeros(len(ids), bool)
    linked[a], linked[b] = True, True
    return ids[linked], links[linked], label[linked]


def near_vectors(vectors: DataFrame, id_column: str, vector_column: str, least_cosine: float = 0.95) -> DataFrame:
    """Links between vectors with a cosine of at least ``least_cosine``, and the components they form.

    Returns ``vec_id, n_links, component_id, kept``, a row per input row: the number of other vectors
    linked directly, the smallest id reachable over links, and whether that is the vector itself.

    * Vectors that are null, empty or zero, or hold null or non-finite values, are linked with nothing;
      vectors of different length are never linked.
    * Rows that repeat an id are one vector (the first by value); a row without id is kept, unlinked.
    * Other columns are ignored; an empty table gives an empty result.

    A bucket of more than 2,000 vectors is cut into blocks that are compared in pairs by separate tasks.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = rows.where("vec_id is not null and size(vector) > 0").where(
        F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    hashed = written(usable.mapInArrow(_hashed, "vec_id long, unit array<double>, codes array<long>"), "hashed")
    keys = hashed.select("vec_id", F.explode(F.array_distinct("codes")).alias("code"))
    shared = keys.groupBy("code").count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    placed = (
        hashed.withColumn("code", F.explode(F.array_distinct("codes"))).join(shared, "code").withColumn("part", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("code", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "vec_id", "unit", "codes")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups():
            held = None
            for batch in batches:
                table = pa.Table.from_batches([batch])
                held = table if held is None else pa.concat_tables([held, table])
                keys = np.stack([held[c].to_numpy() for c in ("code", "i", "j")])
                cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
                for a, b in zip([0, *cuts[:-1]], cuts):
                    yield held.slice(a, b - a)
                held = held.slice(cuts[-1]) if len(cuts) else held
            if held is not None:
                yield held

        for group in groups():
            if len(group) < 2:
                continue
            matrix = lambda c: group[c].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
            found = _group_links(
                group["code"][0].as_py(), group["vec_id"].to_numpy(), matrix("unit"), matrix("codes"),
                group["part"].to_numpy(), group["i"][0] == group["j"][0], least_cosine)
            if len(found[0]):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["vec_id", "n", "linked_to"])

    links = written(
        placed.repartition("code", "i", "j").sortWithinPartitions("code", "i", "j")
        .mapInArrow(compare, "vec_id long, n long, linked_to long"), "links")
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    found = components(links.select(F.col("vec_id").alias("a"), F.col("linked_to").alias("b"))).withColumnRenamed("id", "vec_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id").join(counts, "vec_id", "left").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))

import glob

import numpy as np
from pyspark.sql import functions as F

from lakesmith.llm.near_vectors import near_vectors
from lakesmith.llm.shards import assign_shards, write_shards


def test_every_shard_fits_and_only_large_buckets_split(spark, scratch):
    rows = [(i, "x" * (i % 90)) for i in range(3000)] + [(None, "null key"), (7, None), (1, "é" * 400), (1, "é" * 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("clash"))
    for limit in (10**9, 5000, 300):
        got = assign_shards(docs, limit).collect()
        assert sorted(map(str, ((r.doc_id, r.text) for r in got))) == sorted(map(str, rows))
        size = {}
        for r in got:
            size[r.shard] = size.get(r.shard, 0) + r.n_bytes
        assert all(size[r.shard] == r.shard_bytes for r in got)
        assert all(b <= limit or s.startswith(("0", "1")) and b == 1600 for s, b in size.items())
        for s in size:  # the parent of every shard was too large
            parent = sum(b for x, b in size.items() if x.startswith(s[:-1]))
            assert not s or parent > limit
    write_shards(assign_shards(docs, 5000), f"{scratch}/out")
    assert len(glob.glob(f"{scratch}/out/shard=*/*.parquet")) == len(glob.glob(f"{scratch}/out/shard=*"))
    assert assign_shards(docs.limit(0), 10).count() == 0


def test_links_match_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    center = rng.normal(size=(40, 64))
    x = np.concatenate([c + rng.normal(size=(n, 64)) * s for c, n, s in zip(center, [1] * 30 + [5] * 8 + [150, 2300], [0.2, 0.25] * 20)])
    x[-2300:] = center[-1] * rng.uniform(1e-3, 1e3, (2300, 1)) + 1e-3 * rng.normal(size=(2300, 64)) * np.abs(center[-1])
    x = x.astype(np.float32).astype(float)
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] + [1.0] * 63, [1e200] * 64, [1e-200] * 64, [1.0] * 3, [2.0] * 3]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])] + [(None, x[0].tolist()), (0, x[0].tolist())]
    got = near_vectors(spark.createDataFrame(rows, "key long, v array<double>"), "key", "v").collect()
    assert len(got) == len(rows)
    n, unit = len(x), x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    links = {r.vec_id: r.n_links for r in got}
    found = np.array([links[i] for i in range(n)])
    assert (found <= want).all() and found.sum() >= 0.99 * want.sum()
    assert [links[n + i] for i in range(len(odd))] == [0, 0, 0, 0, 0, 1, 1, 1, 1] and links[None] == 0
    component = {r.vec_id: r.component_id for r in got}
    assert len({component[i] for i in range(n - 2300, n)}) == 1 and component[n - 1] == n - 2300
    assert all(r.kept == (r.vec_id == r.component_id) for r in got if r.vec_id is not None)

"""Property tests over small generated tables: change rows replay to the new snapshot, upserts are
idempotent, and latest-per-key does not depend on batch split or order."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakesmith.operators import merge
from lakesmith.operators.dedup import latest_per_key

SCHEMA = "id int, name string"
keys = st.one_of(st.none(), st.integers(0, 6))
names = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
target_rows = st.lists(st.tuples(keys, names), max_size=8)
unique_source = st.lists(st.tuples(keys, names), max_size=6).map(
    lambda rs: [r for i, r in enumerate(rs) if r[0] is None or r[0] not in {x[0] for x in rs[:i]}]
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def bag(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


@SETTINGS
@given(target_rows, unique_source)
def test_replaying_change_rows_rebuilds_the_snapshot(spark, t, s):
    target = spark.createDataFrame(t, SCHEMA)
    source = spark.createDataFrame(s, SCHEMA)
    snapshot, changes = merge.upsert_with_changes(target, source, "id", 1, ["id", "name"])
    ch = [(r.id, r.name, r._change_type) for r in changes.collect()]
    replay = Counter((r[0], r[1]) for r in t)
    for i, n, kind in ch:
        if kind == "update_preimage":
            replay[(i, n)] -= 1
        else:
            replay[(i, n)] += 1
    assert +replay == bag(snapshot, ["id", "name"])


@SETTINGS
@given(target_rows, unique_source)
def test_upsert_is_idempotent_on_keyed_rows(spark, t, s):
    target = spark.createDataFrame(t, SCHEMA)
    source = spark.createDataFrame([r for r in s if r[0] is not None], SCHEMA)
    once = merge.upsert(target, source, "id")
    twice = merge.upsert(once, source, "id")
    assert bag(once, ["id", "name"]) == bag(twice, ["id", "name"])


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 20), st.integers(0, 3)), min_size=1, max_size=20),
       st.randoms(use_true_random=False))
def test_latest_per_key_ignores_batch_order(spark, rows, rnd):
    schema = "k int, ts int, batch int"
    all_at_once = latest_per_key(spark.createDataFrame(rows, schema), ["k"], ["ts", "batch"])
    batches = sorted({r[2] for r in rows})
    rnd.shuffle(batches)
    current = None
    for b in batches:
        part = spark.createDataFrame([r for r in rows if r[2] == b], schema)
        both = part if current is None else current.unionByName(part)
        current = latest_per_key(both, ["k"], ["ts", "batch"])
    assert bag(all_at_once, ["k", "ts", "batch"]) == bag(current, ["k", "ts", "batch"])

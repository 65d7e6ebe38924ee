"""Laws of the batch operators on small inputs built here."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakesmith.operators import merge
from lakesmith.operators.dedup import distinct_rows, duplicate_identities, latest_per_key, rows_at_max
from lakesmith.operators.ranking import rank_within


def rows(df, *cols):
    return sorted((tuple(r[c] for c in (cols or df.columns)) for r in df.collect()), key=repr)


def test_distinct_rows_deal_out_rows_before_comparing_them(spark):
    df = spark.createDataFrame([(1, 0.0), (1, -0.0), (None, 1.5), (None, 1.5), (2, float("nan")), (2, float("nan"))], "id int, x double")
    found = distinct_rows(df)
    assert sorted(map(str, found.collect())) == sorted(map(str, df.distinct().collect())) and found.count() == 3
    plan = distinct_rows(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")


def test_duplicates_distinct_and_rank_ties(spark):
    df = spark.createDataFrame([(1,), (2,), (1,)], "id int")
    assert rows(df.distinct()) == sorted([(1,), (2,)], key=repr)
    assert rows(duplicate_identities(df, ["id"])) == [(1, 2)]
    ranked = rank_within(df, ["id"], "id", "rnk", "dense")
    assert {(r.rnk, r.dense) for r in ranked.collect()} == {(1, 1)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rank_within_equals_window(spark, seed):
    rnd = random.Random(seed)
    data = [(rnd.choice([None, 1, 2, 3]) if rnd.random() < 0.9 else 7, rnd.choice([None] + list(range(30))))
            for _ in range(400)]
    # one hot group holding most rows
    data += [(9, rnd.randint(0, 200)) for _ in range(600)]
    df = spark.createDataFrame(data, "g int, o int")
    w = Window.partitionBy("g").orderBy(F.col("o").asc_nulls_first())
    want = df.select("g", "o", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d"))
    got = rank_within(df, ["g"], "o", "r", "d", slices=7)
    assert rows(got, "g", "o", "r", "d") == rows(want, "g", "o", "r", "d")


def test_latest_per_key_and_ties(spark):
    df = spark.createDataFrame(
        [(1, 10, "a"), (1, 30, "b"), (1, 20, "c"), (2, 5, "d"), (2, 5, "e"), (None, 99, "n")],
        "k int, ts int, v string",
    )
    assert rows(latest_per_key(df, ["k"], ["ts", "v"])) == sorted([(1, 30, "b"), (2, 5, "e"), (None, 99, "n")], key=repr)
    want = [(1, 30, "b"), (2, 5, "d"), (2, 5, "e"), (None, 99, "n")]
    assert rows(rows_at_max(df, ["k"], "ts")) == sorted(want, key=repr)


def test_upsert_map_column_replaced_whole(spark):
    schema = "id int, reader_options map<string,string>"
    target = spark.createDataFrame([(1, {"k1": "v1", "k2": "v2"})], schema)
    s1 = spark.createDataFrame([(2, {"k4": "v1"})], schema)
    t1 = merge.upsert(target, s1, "id")
    s2 = spark.createDataFrame([(2, {"k4": "v4", "k2": "V2"})], schema)
    t2 = merge.upsert(t1, s2, "id")
    t3 = merge.upsert(t2, s2, "id")
    s4 = spark.createDataFrame([(2, {"k9": "v9"})], schema)
    t4 = merge.upsert(t3, s4, "id")
    got = {r.id: r.reader_options for r in t4.collect()}
    assert got == {1: {"k1": "v1", "k2": "v2"}, 2: {"k9": "v9"}}
    assert sorted((r.id, sorted(r.reader_options.items())) for r in t3.collect()) == sorted(
        (r.id, sorted(r.reader_options.items())) for r in t2.collect()
    )


def test_upsert_null_key_inserted_and_nulls_overwrite(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id int, name string, other string")
    source = spark.createDataFrame([(1, None), (None, "n"), (3, "c")], "id int, name string")
    got = rows(merge.upsert(target, source, "id"), "id", "name", "other")
    assert got == sorted([(1, None, "x"), (2, "b", "y"), (None, "n", None), (3, "c", None)], key=repr)


def test_upsert_fails_when_two_source_rows_match(spark):
    target = spark.createDataFrame([(1, "a")], "id int, name string")
    source = spark.createDataFrame([(1, "x"), (1, "y")], "id int, name string")
    with pytest.raises(Exception, match="several source rows"):
        merge.upsert(target, source, "id").collect()


def test_update_only_ignores_new_keys(spark):
    target = spark.createDataFrame([(1, "USA"), (2, "Nepal")], "id int, country string")
    source = spark.createDataFrame([(1, "US"), (2, "Nepal"), (3, "Peru")], "id int, country string")
    assert rows(merge.update_only(target, source, "id")) == sorted([(1, "US"), (2, "Nepal")], key=repr)


def test_change_rows_of_a_commit(spark):
    target = spark.createDataFrame([(1, "a", "X"), (1, "a", "X"), (2, "b", "X")], "id int, name string, loc string")
    source = spark.createDataFrame([(1, "a", "Y"), (5, "e", "Z")], "id int, name string, loc string")
    snap, changes = merge.upsert_with_changes(target, source, "id", 4, ["id", "name", "loc"])
    assert rows(snap) == sorted([(1, "a", "Y"), (1, "a", "Y"), (2, "b", "X"), (5, "e", "Z")], key=repr)
    assert rows(changes, "id", "loc", "_change_type", "_commit_version") == sorted([
        (1, "X", "update_preimage", 4), (1, "X", "update_preimage", 4),
        (1, "Y", "update_postimage", 4), (1, "Y", "update_postimage", 4),
        (5, "Z", "insert", 4),
    ], key=repr)


def test_update_and_delete_where_treat_null_as_false(spark):
    df = spark.createDataFrame([(1, "1.0"), (2, None), (3, "2.0")], "id int, fw string")
    upd = merge.update_where(df, F.col("fw").startswith("1."), {"fw": F.lit("9")})
    assert rows(upd) == sorted([(1, "9"), (2, None), (3, "2.0")], key=repr)
    assert rows(merge.delete_where(df, F.col("fw").startswith("1."))) == sorted([(2, None), (3, "2.0")], key=repr)

"""Landed records whose fields change, and readings identified by the name of their device."""

import json
import os
import time

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakesmith.functions.json_paths import left_over
from lakesmith.plans.pipelines import drifting_landing
from lakesmith.plans.readings import identified_by_name


def land(folder, name, modified, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.write("\n".join(x if isinstance(x, str) else json.dumps(x) for x in lines))
    os.utime(f"{folder}/{name}", (modified, modified))


def test_fields_appear_and_types_change(spark, scratch):
    # The records are made up for the test.
    landing, root = f"{scratch}/landing", f"{scratch}/table"
    land(landing, "a.json", 1_700_000_000, [{"id": 1, "level": 5}, {"id": 2, "level": None}, ""])
    assert {tuple(r) for r in drifting_landing(spark, landing, root).select("id", "level").collect()} == {(1, 5), (2, None)}
    land(landing, "b.json", 1_700_000_100, [{"id": 3, "level": "6%", "extra": {"x": 1}}, {"id": "four", "level": 7.5}, '{"id": 5, "lev'])
    for _ in range(2):  # a run without new files changes nothing
        rows = drifting_landing(spark, landing, root)
        got = {(r.id, r.level, r.extra and r.extra.x, json.dumps(r.rescued, sort_keys=True)) for r in rows.collect()}
        assert rows.count() == 5 and got == {
            (1, 5, None, "null"), (2, None, None, "null"), (3, None, 1, '{"level": "6%"}'),
            (None, None, None, '{"id": "four", "level": "7.5"}'), (None, None, None, json.dumps({"_corrupt_record": '{"id": 5, "lev'})),
        }
    # A file that is older than those known, with a field that no schema has.
    land(landing, "c.json", 1_699_999_000, [{"id": 6, "unseen": [1, 2]}])
    late = drifting_landing(spark, landing, root).where("id = 6").first()
    assert late.rescued == {"unseen": "[1,2]"}


def test_names_match_without_accents_case_and_outer_space(spark, scratch):
    devices = [(1, "Café One"), (2, "Straße"), (3, "twin"), (4, "TWIN "), (5, None), (6, "́ "), (7, "x²"), (7, "x²")]
    spark.createDataFrame(devices, "device_id long, device_name string").write.parquet(f"{scratch}/devices.parquet")
    names = {"CAFÉ ONE　": 1, " cafe one": 1, "cafe  one": None, "STRASSE": 2, "Twin": None, "": None, " ": None, "x2": None,
             "X²": 7, "cafe one-1": None, None: None}
    rows = [(None, name, 1, "f") for name in names] * 2 + [(99, "twin", None, None), (99, None, 1, None)]
    spark.createDataFrame(rows, "device_id long, device_name string, timestamp long, source_file string").write.parquet(f"{scratch}/device_readings.parquet")
    got = sorted((tuple(r) for r in identified_by_name(spark, scratch).collect()), key=repr)
    want = [(i, name, 1, "f", "name" if i else "none") for name, i in names.items()] * 2
    assert got == sorted(want + [(99, "twin", None, None, "reported"), (99, None, 1, None, "reported")], key=repr)


def test_time_for_left_over_values_follows_the_fields(spark):
    # Made-up records of 200 fields, one of them with text for a number.
    names = [f"f{i}" for i in range(200)]
    line = json.dumps(dict.fromkeys(names, 1) | {"f7": "45%"})
    schema = StructType([StructField(name, LongType()) for name in names])
    rows = spark.range(4000).select(F.concat(F.lit(line), F.expr("space(int(id % 9))")).alias("value"))
    rows = rows.withColumn("record", F.from_json("value", schema))
    start = time.monotonic()
    assert [tuple(r) for r in rows.groupBy(F.to_json(left_over("value", "record", schema))).count().collect()] == [('{"f7":"45%"}', 4000)]
    assert time.monotonic() - start < 20

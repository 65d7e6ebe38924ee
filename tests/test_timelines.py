"""Jobs along an order against reference SQL, and the carried values against plain Python on skewed rows."""

import random

import pytest
from pyspark.sql import functions as F

from lakesmith.operators.ordered import carry_forward
from lakesmith.plans import timelines
from tests.sql_check import assert_same

CASES = [
    (timelines.readings_by_firmware, timelines.READINGS_BY_FIRMWARE_SQL),
    (timelines.registry_history, timelines.REGISTRY_HISTORY_SQL),
    (timelines.stream_outages, timelines.STREAM_OUTAGES_SQL),
    (timelines.readings_state_growth, timelines.READINGS_STATE_GROWTH_SQL),
    (timelines.device_alert_spells, timelines.DEVICE_ALERT_SPELLS_SQL),
    (timelines.flow_executor_hours, timelines.FLOW_EXECUTOR_HOURS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, odd_dir, job, sql):
    for tables in (sf_dir, odd_dir):
        assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("frame", ["current", "previous", "smaller"])
def test_values_are_carried_across_slices(spark, frame):
    rng = random.Random(3)
    # One key holds most rows, so it spans slices; some rows repeat an order value, some hand on nothing.
    rows = [(rng.choice([1, 1, 1, 1, 1, 2, None]), rng.randint(0, 3000), i) for i in range(6000)]
    rows = [(k, at, n, n if n % 40 == 0 else None) for k, at, n in rows]
    order = ["at"] if frame == "smaller" else ["at", "n"]
    if frame == "smaller":  # rows of one order value must agree on what they hand on
        rows = [(k, at, n, at if at % 40 == 0 else None) for k, at, n, _ in rows]
    df = spark.createDataFrame(rows, "k int, at int, n int, value int").repartition(7)
    prev = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.n: r.seen for r in carry_forward(df, ["k"], order, {"seen": F.col("value")}, frame).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", prev)
    want, last = {}, {}
    for k, at, n, value in sorted(rows, key=lambda r: r[1:3]):
        seen = last.setdefault(k, [])
        if frame == "current" and value is not None:
            seen.append((at, value))
        known = [v for a, v in reversed(seen[-50:]) if frame != "smaller" or a < at]
        want[n] = known[0] if known else None
        if frame != "current" and value is not None:
            seen.append((at, value))
    assert got == want


def test_late_updates_apply_from_their_event_time(spark, scratch):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")

    at = "timestamp_millis(at)"
    write("device_readings", [(1, 5, "red", 10), (1, 10, "red", None), (1, 20, "green", 30), (2, 5, "red", 1), (None, 5, "red", 1),
                              (1, None, "red", 1), (3, 1, None, 7)], "device_id long, timestamp long, lcd string, c02_level long")
    updates = [(1, 10, 2, "b"), (1, 10, 2, None), (1, 10, 1, "z"), (1, 15, 1, None), (1, 7, 9, "late"), (2, 6, 1, "c"), (None, 1, 1, "d")]
    spark.createDataFrame(updates, "device_id long, at long, batch_no int, firmware string").selectExpr(
        "device_id", "batch_no", "firmware", f"{at} as event_timestamp").write.parquet(f"{scratch}/device_updates.parquet")
    write("devices", [(1, "a"), (2, "a")], "device_id long, firmware string")
    got = {r.firmware: tuple(r)[1:] for r in timelines.readings_by_firmware(spark, scratch).collect()}
    assert got == {"a": (2, 2, 2, 5.5), "b": (1, 1, 1, None), None: (2, 2, 0, 18.5)}

"""Tables kept in step with the change feed of the device table, a run at a time.

Both jobs keep what they know under ``root`` and read only feed rows that they have not applied.  Without a
``root`` they start afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.session import use_utc, work_dir
from lakesmith.sources.tables import FEED_SCHEMA, stream_table
from lakesmith.streaming.totals import RunningTotals

# Rows that a change adds to the device table, or takes from it.
COPIES = """CASE WHEN _change_type IN ('insert', 'update_postimage') THEN 1
  WHEN _change_type IN ('update_preimage', 'delete') THEN -1 END"""


def device_replica(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The device table as its change feed leaves it, deletes included.

    Keys may repeat in the device table, so the replica counts the copies of every distinct row.  Counts may
    drop below 0 while changes are missing or late; such rows are kept in mind but not shown.
    """
    image = "device_id bigint, device_name string, cca3 string, firmware string"
    replica = RunningTotals(spark, root or work_dir(spark, "device-replica"), image, {"copies": COPIES})
    replica.run(stream_table(spark, tables_dir, "device_feed", FEED_SCHEMA))
    copy = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    return replica.read().where("copies > 0").select(*replica.keys, copy).drop("copy")


def fleet_size_by_country(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Devices added and removed per country and day, and the country's devices at the end of the day.

    Stored are the changes of each day, so a late commit corrects all later days.
    """
    use_utc(spark)
    fleet = RunningTotals(spark, root or work_dir(spark, "fleet-size"), "cca3 string, change_date date", {
        "added": "int(_change_type = 'insert')", "removed": "int(_change_type = 'delete')", "change": COPIES,
    })
    fleet.run(stream_table(spark, tables_dir, "device_feed", FEED_SCHEMA).withColumn("change_date", F.to_date("_commit_timestamp")))
    so_far = Window.partitionBy("cca3").orderBy("change_date").rowsBetween(Window.unboundedPreceding, 0)
    return fleet.read().select("cca3", "change_date", "added", "removed", F.sum("change").over(so_far).alias("fleet_size"))


# Reference SQL (DuckDB dialect).
DEVICE_REPLICA_SQL = f"""
SELECT device_id, device_name, cca3, firmware FROM (
  SELECT device_id, device_name, cca3, firmware, unnest(range(n)) FROM (
    SELECT device_id, device_name, cca3, firmware, greatest(sum({COPIES}), 0)::BIGINT AS n FROM device_feed GROUP BY ALL))
"""
FLEET_SIZE_SQL = f"""
SELECT cca3, change_date, added, removed,
  (sum(net) OVER (PARTITION BY cca3 ORDER BY change_date))::BIGINT AS fleet_size
FROM (SELECT cca3, (_commit_timestamp AT TIME ZONE 'UTC')::DATE AS change_date, count(*) FILTER (_change_type = 'insert') AS added,
  count(*) FILTER (_change_type = 'delete') AS removed, sum({COPIES}) AS net FROM device_feed GROUP BY ALL)
"""

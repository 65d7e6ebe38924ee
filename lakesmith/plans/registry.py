"""Device-registry jobs: upserts, update-only merges, conditional updates and deletes, change capture,
batch-ordered application of update batches, and change-feed reads.

Every mutation writes its new snapshot to a new folder under the shared work root and reads it back,
so the folder a plan reads is never the folder it writes.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from lakesmith.operators import merge
from lakesmith.operators.dedup import latest_per_key, rows_at_max
from lakesmith.session import use_utc, work_dir
from lakesmith.sources import files
from lakesmith.sources.tables import read_table

UPDATE_COLUMNS = ["device_id", "device_name", "ip", "cca3", "firmware", "settings"]


def _devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "devices")


def _batch(spark: SparkSession, tables_dir: str, batch_no: int) -> DataFrame:
    return read_table(spark, tables_dir, "device_updates").where(F.col("batch_no") == batch_no)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Materialise a snapshot at a new location and return it read back (lineage is cut here)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def device_upsert(spark: SparkSession, tables_dir: str, batch_no: int = 1) -> DataFrame:
    """Upsert one update batch into the registry (match on device_id, source nulls overwrite)."""
    target = _devices(spark, tables_dir)
    source = _batch(spark, tables_dir, batch_no).select(*UPDATE_COLUMNS)
    new = merge.upsert(target, source, "device_id")
    return write_snapshot(new, f"{work_dir(spark, 'device-upsert')}/snapshot")


def settings_upsert(spark: SparkSession, tables_dir: str, batch_no: int = 1) -> DataFrame:
    """Upsert only the settings map; a matched map is replaced whole, never merged by map key."""
    target = _devices(spark, tables_dir).select("device_id", "settings")
    source = _batch(spark, tables_dir, batch_no).select("device_id", "settings")
    new = merge.upsert(target, source, "device_id", ["settings"])
    return write_snapshot(new, f"{work_dir(spark, 'settings-upsert')}/snapshot")


def update_only(spark: SparkSession, tables_dir: str, batch_no: int = 1) -> DataFrame:
    """Overwrite matched registry rows from a batch; devices not yet registered are ignored."""
    target = _devices(spark, tables_dir)
    source = _batch(spark, tables_dir, batch_no).select(*UPDATE_COLUMNS)
    new = merge.update_only(target, source, "device_id")
    return write_snapshot(new, f"{work_dir(spark, 'update-only')}/snapshot")


def apply_batches_in_order(spark: SparkSession, root: str, initial: DataFrame | None, batches, apply_fn) -> DataFrame:
    """Apply numbered batches one after another, one snapshot per applied batch.

    ``root/state.json`` records the last applied batch, so a run that stops after any batch and is
    started again resumes at the next one; a batch is never applied twice.
    """
    state_path = f"{root}/state.json"
    state = files.read_text(spark, state_path)
    last = json.loads(state)["last_batch"] if state else None
    current = spark.read.parquet(f"{root}/snapshot-{last}") if last is not None else initial
    for b in batches:
        if last is not None and b <= last:
            continue
        # Overwrite: a run that stopped after writing snapshot b but before recording it redoes b
        # from snapshot b-1, which gives the same rows.
        path = f"{root}/snapshot-{b}"
        apply_fn(current, b).write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
        files.write_text(spark, state_path, json.dumps({"last_batch": b}))
        last = b
    return current


def _batch_numbers(spark: SparkSession, tables_dir: str) -> list[int]:
    """Distinct batch numbers in load order (a short list of scalars)."""
    rows = read_table(spark, tables_dir, "device_updates").select("batch_no").distinct().collect()
    return sorted(r[0] for r in rows)


def upsert_all_batches(spark: SparkSession, tables_dir: str, root: str | None = None, stop_after: int | None = None) -> DataFrame:
    """Upsert every update batch into the registry in batch order, resuming after a stop."""
    root = root or work_dir(spark, "upsert-all")
    updates = read_table(spark, tables_dir, "device_updates")
    batches = [b for b in _batch_numbers(spark, tables_dir) if stop_after is None or b <= stop_after]

    def apply(current: DataFrame, b: int) -> DataFrame:
        return merge.upsert(current, updates.where(F.col("batch_no") == b).select(*UPDATE_COLUMNS), "device_id")

    return apply_batches_in_order(spark, root, _devices(spark, tables_dir), batches, apply)


def updates_apply_latest(spark: SparkSession, tables_dir: str, root: str | None = None, stop_after: int | None = None) -> DataFrame:
    """Apply update batches in order to an empty table keyed by device_id, sequenced by event time.

    Each step keeps, per key, the row with the greatest (event_timestamp, batch_no) among the current
    target and the batch, so an older change arriving later loses and replaying a batch is harmless.
    Null keys are ignored.
    """
    use_utc(spark)
    root = root or work_dir(spark, "apply-latest")
    updates = read_table(spark, tables_dir, "device_updates").where(F.col("device_id").isNotNull())
    cols = updates.columns
    batches = [b for b in _batch_numbers(spark, tables_dir) if stop_after is None or b <= stop_after]

    def apply(current: DataFrame | None, b: int) -> DataFrame:
        batch = updates.where(F.col("batch_no") == b)
        both = batch if current is None else current.select(*cols).unionByName(batch)
        return latest_per_key(both, ["device_id"], ["event_timestamp", "batch_no"])

    return apply_batches_in_order(spark, root, None, batches, apply)


def update_where(spark: SparkSession, tables_dir: str, cca3: str = "ARV", firmware: str = "9.9.9") -> DataFrame:
    """Set firmware on every device whose cca3 equals a value (exact); other rows are unchanged."""
    df = _devices(spark, tables_dir)
    new = merge.update_where(df, F.col("cca3") == F.lit(cca3), {"firmware": F.lit(firmware)})
    return new.select("device_id", "cca3", "firmware", "updated_at")


def delete_where(spark: SparkSession, tables_dir: str, firmware_prefix: str = "1.") -> DataFrame:
    """Remove devices whose firmware starts with a prefix; a null firmware row stays."""
    df = _devices(spark, tables_dir)
    return merge.delete_where(df, F.col("firmware").startswith(firmware_prefix)).select(
        "device_id", "device_name", "firmware", "cca3"
    )


FEED_IMAGE_COLUMNS = ["device_id", "device_name", "ip", "cca3", "firmware"]


def change_capture(spark: SparkSession, tables_dir: str, batch_no: int = 1, version: int = 1) -> DataFrame:
    """Upsert a batch, write the new registry snapshot, and append this commit's change rows to a feed
    partitioned by ``_commit_version``; returns the change rows of the commit, read from the feed."""
    root = work_dir(spark, "change-capture")
    target = _devices(spark, tables_dir)
    source = _batch(spark, tables_dir, batch_no).select(*UPDATE_COLUMNS)
    snapshot, changes = merge.upsert_with_changes(target, source, "device_id", version, FEED_IMAGE_COLUMNS)
    # Snapshot and feed come from one mutation; write the feed first, then the snapshot.
    changes.write.mode("append").partitionBy("_commit_version").parquet(f"{root}/feed")
    snapshot.write.parquet(f"{root}/snapshot-{version}")
    feed = spark.read.parquet(f"{root}/feed")
    return feed.where(F.col("_commit_version") == version).select(
        *FEED_IMAGE_COLUMNS, "_change_type", F.col("_commit_version").cast("bigint")
    )


def slices_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag and set union of two overlapping registry slices, matched by position.

    One row per distinct row of the set union, with ``copies`` = its multiplicity in the bag union.
    """
    d = _devices(spark, tables_dir).select("device_id", "device_name", "ip", "firmware")
    a = d.where(F.col("device_id") % 3 != 0)
    b = d.where(F.col("device_id") % 2 == 0)
    bag = a.union(b)
    return bag.groupBy(*d.columns).agg(F.count(F.lit(1)).alias("copies"))


def messages_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages (readings and registry updates together) and their kinds per device model.

    Messages are counted per device before they meet the registry, so a busy device is one row in the join.
    """
    kinds = [read_table(spark, tables_dir, t).select("device_id", F.lit(t).alias("kind")) for t in ("device_readings", "device_updates")]
    per_device = kinds[0].union(kinds[1]).where("device_id is not null").groupBy("device_id").agg(
        F.count("*").alias("messages"), F.count_if(F.col("kind") == "device_updates").alias("updates"))
    models = read_table(spark, tables_dir, "devices").select("device_id", "model")
    return per_device.join(models, "device_id").groupBy("model").agg(F.sum("messages").alias("messages"), F.sum("updates").alias("updates"))


def id_union_coerced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union of key columns of three tables (bigint, int, string), each explicitly cast to text."""
    a = read_table(spark, tables_dir, "devices").select(F.lit("devices").alias("source"), F.col("device_id").cast("string").alias("id"))
    b = read_table(spark, tables_dir, "device_updates").select(F.lit("device_updates").alias("source"), F.col("batch_no").cast("string").alias("id"))
    c = read_table(spark, tables_dir, "game_transactions").select(F.lit("game_transactions").alias("source"), F.col("txn_id").cast("string").alias("id"))
    return a.union(b).union(c)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "device_feed")


def feed_range(spark: SparkSession, tables_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """Change rows with start <= _commit_version <= end (default: smallest version + 10 and + 100)."""
    feed = _feed(spark, tables_dir)
    if start is None or end is None:
        lo = feed.agg(F.min("_commit_version")).first()[0]
        start = lo + 10 if start is None else start
        end = lo + 100 if end is None else end
    return feed.where(F.col("_commit_version").between(start, end))


def feed_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest change per device, ignoring pre-images; ties (doubled keys) and deletes are kept."""
    feed = _feed(spark, tables_dir).where(F.col("_change_type") != "update_preimage")
    return rows_at_max(feed, ["device_id"], "_commit_version").select(
        "device_id", "device_name", "cca3", "firmware", "_change_type", "_commit_version"
    )




# Reference SQL (DuckDB dialect) for the default parameters.
_BATCH1 = "s AS (SELECT device_id, device_name, ip, cca3, firmware, settings FROM device_updates WHERE batch_no = 1)"
DEVICE_UPSERT_SQL = (
    f"WITH {_BATCH1} "
    "SELECT t.device_id, s.device_name, s.ip, t.cca2, s.cca3, t.cn, t.model, s.firmware, s.settings, t.registered_at, t.updated_at "
    "FROM devices t JOIN s ON t.device_id = s.device_id "
    "UNION ALL SELECT t.* FROM devices t WHERE t.device_id NOT IN (SELECT device_id FROM s WHERE device_id IS NOT NULL) "
    "UNION ALL SELECT s.device_id, s.device_name, s.ip, NULL, s.cca3, NULL, NULL, s.firmware, s.settings, NULL, NULL "
    "FROM s WHERE s.device_id IS NULL OR s.device_id NOT IN (SELECT device_id FROM devices)"
)
SETTINGS_UPSERT_SQL = (
    f"WITH {_BATCH1} "
    "SELECT t.device_id, s.settings FROM devices t JOIN s ON t.device_id = s.device_id "
    "UNION ALL SELECT t.device_id, t.settings FROM devices t WHERE t.device_id NOT IN (SELECT device_id FROM s WHERE device_id IS NOT NULL) "
    "UNION ALL SELECT s.device_id, s.settings FROM s WHERE s.device_id IS NULL OR s.device_id NOT IN (SELECT device_id FROM devices)"
)
UPDATE_ONLY_SQL = (
    f"WITH {_BATCH1} "
    "SELECT t.device_id, CASE WHEN s.device_id IS NULL THEN t.device_name ELSE s.device_name END AS device_name, "
    "CASE WHEN s.device_id IS NULL THEN t.ip ELSE s.ip END AS ip, t.cca2, "
    "CASE WHEN s.device_id IS NULL THEN t.cca3 ELSE s.cca3 END AS cca3, t.cn, t.model, "
    "CASE WHEN s.device_id IS NULL THEN t.firmware ELSE s.firmware END AS firmware, "
    "CASE WHEN s.device_id IS NULL THEN t.settings ELSE s.settings END AS settings, t.registered_at, t.updated_at "
    "FROM devices t LEFT JOIN s ON t.device_id = s.device_id"
)
UPSERT_ALL_BATCHES_SQL = (
    "WITH last AS (SELECT * FROM device_updates WHERE device_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY batch_no DESC) = 1) "
    "SELECT t.device_id, CASE WHEN l.device_id IS NULL THEN t.device_name ELSE l.device_name END AS device_name, "
    "CASE WHEN l.device_id IS NULL THEN t.ip ELSE l.ip END AS ip, t.cca2, "
    "CASE WHEN l.device_id IS NULL THEN t.cca3 ELSE l.cca3 END AS cca3, t.cn, t.model, "
    "CASE WHEN l.device_id IS NULL THEN t.firmware ELSE l.firmware END AS firmware, "
    "CASE WHEN l.device_id IS NULL THEN t.settings ELSE l.settings END AS settings, t.registered_at, t.updated_at "
    "FROM devices t LEFT JOIN last l ON t.device_id = l.device_id "
    "UNION ALL SELECT device_id, device_name, ip, NULL, cca3, NULL, NULL, firmware, settings, NULL, NULL "
    "FROM last WHERE device_id NOT IN (SELECT device_id FROM devices) "
    "UNION ALL SELECT device_id, device_name, ip, NULL, cca3, NULL, NULL, firmware, settings, NULL, NULL "
    "FROM device_updates WHERE device_id IS NULL"
)
UPDATES_APPLY_LATEST_SQL = (
    "SELECT device_id, device_name, ip, cca3, firmware, settings, battery_level, event_timestamp, batch_no "
    "FROM device_updates WHERE device_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY event_timestamp DESC, batch_no DESC) = 1"
)
UPDATE_WHERE_SQL = (
    "SELECT device_id, cca3, CASE WHEN cca3 = 'ARV' THEN '9.9.9' ELSE firmware END AS firmware, updated_at FROM devices"
)
DELETE_WHERE_SQL = (
    "SELECT device_id, device_name, firmware, cca3 FROM devices WHERE firmware IS NULL OR NOT starts_with(firmware, '1.')"
)
CHANGE_CAPTURE_SQL = (
    f"WITH {_BATCH1} "
    "SELECT t.device_id, t.device_name, t.ip, t.cca3, t.firmware, 'update_preimage' AS _change_type, CAST(1 AS BIGINT) AS _commit_version "
    "FROM devices t JOIN s ON t.device_id = s.device_id "
    "UNION ALL SELECT t.device_id, s.device_name, s.ip, s.cca3, s.firmware, 'update_postimage', 1 "
    "FROM devices t JOIN s ON t.device_id = s.device_id "
    "UNION ALL SELECT s.device_id, s.device_name, s.ip, s.cca3, s.firmware, 'insert', 1 "
    "FROM s WHERE s.device_id IS NULL OR s.device_id NOT IN (SELECT device_id FROM devices)"
)
SLICES_UNION_SQL = (
    "SELECT device_id, device_name, ip, firmware, count(*) AS copies FROM ("
    "SELECT device_id, device_name, ip, firmware FROM devices WHERE device_id % 3 <> 0 UNION ALL "
    "SELECT device_id, device_name, ip, firmware FROM devices WHERE device_id % 2 = 0) GROUP BY ALL"
)
MESSAGES_BY_MODEL_SQL = (
    "SELECT model, CAST(count(*) AS BIGINT) AS messages, CAST(sum(u) AS BIGINT) AS updates FROM ("
    "SELECT device_id, 0 AS u FROM device_readings UNION ALL SELECT device_id, 1 FROM device_updates) "
    "JOIN devices USING (device_id) GROUP BY model"
)
FLEET_ACTIVITY_SQL = """
SELECT model, activity_date, sum(r)::BIGINT AS readings, sum(u)::BIGINT AS updates, count(DISTINCT device_id) AS active_devices FROM (
  SELECT device_id, epoch_ms(timestamp)::DATE AS activity_date, 1 AS r, 0 AS u FROM device_readings
  UNION ALL SELECT device_id, (event_timestamp AT TIME ZONE 'UTC')::DATE, 0, 1 FROM device_updates)
JOIN devices USING (device_id) GROUP BY ALL
"""
ID_UNION_SQL = (
    "SELECT 'devices' AS source, CAST(device_id AS VARCHAR) AS id FROM devices UNION ALL "
    "SELECT 'device_updates', CAST(batch_no AS VARCHAR) FROM device_updates UNION ALL "
    "SELECT 'game_transactions', txn_id FROM game_transactions"
)
FEED_RANGE_SQL = (
    "SELECT * FROM device_feed WHERE _commit_version BETWEEN (SELECT min(_commit_version) + 10 FROM device_feed) "
    "AND (SELECT min(_commit_version) + 100 FROM device_feed)"
)
FEED_LATEST_SQL = (
    "SELECT device_id, device_name, cca3, firmware, _change_type, _commit_version FROM device_feed "
    "WHERE _change_type <> 'update_preimage' "
    "QUALIFY rank() OVER (PARTITION BY device_id ORDER BY _commit_version DESC) = 1"
)

"""Jobs that relate each row to what came before or after it: the firmware in force at a reading, the versions
of a registered device, the time until a failed stream came back, the growth of stream state, spells of alert and
the executors that a pipeline held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.functions.json_paths import strict_path
from lakesmith.operators.ordered import carry_forward
from lakesmith.plans.oplogs import complete_object, first_line
from lakesmith.session import use_utc
from lakesmith.sources.tables import read_table


def readings_by_firmware(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per firmware that the device ran at that moment; finds bad releases.

    The firmware in force is that of the latest update not after the reading (of several at one time the one
    of the later batch), or the registry's if there is none.  Late updates count from their event time on.
    """
    use_utc(spark)
    readings = read_table(spark, tables_dir, "device_readings").where("device_id is not null and timestamp is not null")
    updates = read_table(spark, tables_dir, "device_updates").where("device_id is not null and event_timestamp is not null")
    timeline = updates.select(
        "device_id", F.col("event_timestamp").alias("at"), F.lit(0).alias("kind"), "batch_no", "firmware"
    ).unionByName(
        readings.select("device_id", F.timestamp_millis("timestamp").alias("at"), F.lit(1).alias("kind"), "lcd", "c02_level"),
        allowMissingColumns=True,
    )
    update = F.when(F.col("kind") == 0, F.struct("firmware"))
    known = carry_forward(timeline, ["device_id"], ["at", "kind", "batch_no", "firmware"], {"update": update}).where("kind = 1")
    # One row per device and update in force, before the registry and the other devices come in.
    per_device = known.groupBy("device_id", "update").agg(
        F.count("*").alias("readings"), F.count_if(F.col("lcd") == "red").alias("red"),
        F.sum("c02_level").alias("co2"), F.count("c02_level").alias("co2_readings"),
    )
    registry = read_table(spark, tables_dir, "devices").select("device_id", F.col("firmware").alias("registered"))
    in_force = F.when(F.col("update").isNull(), F.col("registered")).otherwise(F.col("update.firmware"))
    return per_device.join(registry, "device_id", "left").groupBy(in_force.alias("firmware")).agg(
        F.sum("readings").alias("readings"), F.count_distinct("device_id").alias("devices"),
        F.sum("red").alias("red_readings"), (F.sum("co2") / F.sum("co2_readings")).alias("avg_co2"),
    )


def registry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every registered device with the commits and times between which it was valid.

    Inserts and updates start a version, the device's next change of any kind ends it; the current version has
    no end.  A deleted device leaves a gap until it is inserted again.  A commit's time is its earliest one.
    """
    use_utc(spark)
    feed = read_table(spark, tables_dir, "device_feed").where("_change_type <> 'update_preimage'")
    times = feed.groupBy("_commit_version").agg(F.min("_commit_timestamp").alias("valid_from"))
    changes = feed.select(
        "device_id", "device_name", "cca3", "firmware", "_commit_version", (F.col("_change_type") == "delete").alias("deleted")
    ).distinct().join(times, "_commit_version").withColumn("back", -F.col("_commit_version"))
    following = F.struct(F.col("_commit_version").alias("version"), F.col("valid_from").alias("time"))
    return carry_forward(changes, ["device_id"], ["back"], {"next": following}, "smaller").where("not deleted").select(
        "device_id", "device_name", "cca3", "firmware", F.col("_commit_version").alias("from_version"), "valid_from",
        F.col("next.version").alias("to_version"), F.col("next.time").alias("valid_to"),
    )


PROGRESS_TIME = "id string, runId string, timestamp string"


def stream_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each failed run its error, and when another run of the stream made progress again.

    Looking back from the end of the log, every failure meets the progress that follows it.  If that is still
    of the failed run, the next change of run after it counts.
    """
    use_utc(spark)
    log = read_table(spark, tables_dir, "progress_log").where(complete_object("line"))
    parsed = log.select(F.from_json("line", PROGRESS_TIME).alias("r"))
    progress = parsed.select(
        F.col("r.id").alias("stream_id"), F.col("r.runId").alias("run_id"), F.col("r.timestamp").try_cast("timestamp").alias("at")
    ).where("at is not null").distinct().withColumn("back", -F.unix_micros("at"))
    later = F.struct("run_id", "at")
    progress = carry_forward(progress, ["stream_id"], ["back", "run_id"], {"later": later}, "previous")
    changed = F.when(~F.col("run_id").eqNullSafe(F.col("later.run_id")), F.col("later.at"))
    failures = read_table(spark, tables_dir, "stream_terminations").where("exception <> ''").select(
        F.col("id").alias("stream_id"), F.col("runId").alias("run_id"), F.timestamp_millis("timestamp").alias("at"),
        first_line("exception").alias("error"), (-1000 * F.col("timestamp")).alias("back"), F.lit(0).alias("kind"),
    )
    # At one and the same time the failure comes first, as only later progress counts.
    both = failures.unionByName(
        progress.select("stream_id", "run_id", "at", "back", F.lit(1).alias("kind"), changed.alias("other_at")), allowMissingColumns=True
    )
    is_progress = F.col("kind") == 1
    ends = carry_forward(both, ["stream_id"], ["back", "kind", "run_id"], {
        "next": F.when(is_progress, later), "next_other": F.when(is_progress, F.col("other_at"))}).where("kind = 0")
    back_at = F.when(F.col("next.run_id").eqNullSafe(F.col("run_id")), F.col("next_other")).otherwise(F.col("next.at"))
    return ends.select(
        "stream_id", "run_id", "error", F.col("at").alias("failed_at"), back_at.alias("back_at"),
        ((F.unix_micros(back_at) - F.unix_micros("at")) / 1e6).alias("seconds_down"),
    )


DEDUPLICATION = ("dedupe", "dedupeWithinWatermark")
STATE_SIZES = (
    "id string, batchId bigint, timestamp string, "
    "stateOperators array<struct<operatorName:string,numRowsTotal:bigint,memoryUsedBytes:bigint,numShufflePartitions:bigint>>"
)


def readings_state_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State rows and memory of every de-duplicating stream per micro-batch, and the rows added since the batch
    before; shows how many state partitions a stream needs.

    A batch that was recorded or run more than once counts as last recorded.
    """
    use_utc(spark)
    log = read_table(spark, tables_dir, "progress_log").where(complete_object("line"))
    record = log.select(F.from_json("line", STATE_SIZES).alias("r")).select(
        F.col("r.id").alias("stream_id"), F.col("r.batchId").alias("batch_id"), F.col("r.timestamp").try_cast("timestamp").alias("ts"),
        F.filter("r.stateOperators", lambda o: o["operatorName"].isin(*DEDUPLICATION)).alias("kept"),
    ).where("size(kept) > 0")

    def total(field: str):
        values = F.filter(F.col(f"kept.{field}"), lambda x: x.isNotNull())
        return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0).cast("bigint"), lambda a, b: a + b))

    sizes = F.struct("ts", total("numRowsTotal").alias("state_rows"), total("memoryUsedBytes").alias("memory_bytes"),
                     total("numShufflePartitions").alias("state_partitions"))
    batches = record.groupBy("stream_id", "batch_id").agg(F.max(sizes).alias("last")).select("stream_id", "batch_id", "last.*")
    grown = carry_forward(batches, ["stream_id"], ["batch_id"], {"before": F.struct("state_rows")}, "previous")
    return grown.select(
        "stream_id", "batch_id", "ts", "state_rows", "memory_bytes", "state_partitions",
        F.try_divide("state_rows", "state_partitions").alias("rows_per_partition"),
        (F.col("state_rows") - F.col("before.state_rows")).alias("state_rows_growth"),
    )


def device_alert_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unbroken spell of red readings per device: start, last red reading, end and peak CO2.

    Readings of one device and time form one moment, red if any of them is.  Red moments that are followed by the
    same moment without red belong to one spell; a spell that none follows is still open.
    """
    use_utc(spark)
    readings = read_table(spark, tables_dir, "device_readings").where("device_id is not null and timestamp is not null")
    moments = readings.groupBy("device_id", "timestamp").agg(
        F.coalesce(F.bool_or(F.col("lcd") == "red"), F.lit(False)).alias("red"), F.max("c02_level").alias("co2"),
    ).withColumn("back", -F.col("timestamp"))
    ended = F.when(~F.col("red"), F.col("timestamp"))
    return carry_forward(moments, ["device_id"], ["back"], {"ended": ended}).where("red").groupBy("device_id", "ended").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("red_moments"), F.max("co2").alias("peak_co2"),
    ).select(
        "device_id", F.timestamp_millis("first").alias("started_at"), F.timestamp_millis("last").alias("last_red_at"),
        F.timestamp_millis("ended").alias("ended_at"), "red_moments", "peak_co2",
    )


def flow_executor_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Executor hours of every declared pipeline per UTC day, from the autoscale events of its updates.

    A reported number of executors holds until the update reports the next one, the last until the update's last
    event; of several at one time the greatest counts.  Stored repeats of an event therefore change nothing.
    """
    use_utc(spark)
    update = ["pipeline_id", "update_id"]
    reported = strict_path("details", "$.autoscale.current_num_executors")
    events = read_table(spark, tables_dir, "flow_events").select(
        "origin.pipeline_id", "origin.update_id", "timestamp",
        F.when((F.col("event_type") == "autoscale") & reported.rlike("^[0-9]+$"), reported.try_cast("bigint")).alias("executors"),
    ).where("pipeline_id is not null and update_id is not null and timestamp is not null")
    counts = events.where("executors is not null").groupBy(*update, "timestamp").agg(F.max("executors").alias("executors"))
    counts = carry_forward(counts.withColumn("back", -F.unix_micros("timestamp")), update, ["back"], {"next": F.col("timestamp")}, "previous")
    ends = events.groupBy(*update).agg(F.max("timestamp").alias("end"))
    held = counts.join(ends, update).withColumn("until", F.coalesce("next", "end")).where("until > timestamp")
    days = held.withColumn("usage_date", F.explode(F.expr("sequence(date(timestamp), date(until - interval 1 microsecond))")))
    hours = F.expr("(unix_micros(least(until, timestamp(usage_date + 1))) - unix_micros(greatest(timestamp, timestamp(usage_date)))) / 3.6e9D")
    return days.groupBy("pipeline_id", "usage_date").agg(
        F.sum(F.col("executors") * hours).alias("executor_hours"), F.max("executors").alias("peak_executors"),
        F.count_distinct("update_id").alias("updates"),
    )


# Reference SQL (DuckDB dialect).
READINGS_BY_FIRMWARE_SQL = """
WITH u AS (
  SELECT device_id, epoch_us(event_timestamp) AS us, firmware FROM device_updates
  WHERE device_id IS NOT NULL AND event_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY device_id, event_timestamp ORDER BY batch_no DESC NULLS LAST, firmware DESC NULLS LAST) = 1
), r AS (
  SELECT device_id, timestamp * 1000 AS us, lcd, c02_level FROM device_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT CASE WHEN u.us IS NULL THEN d.firmware ELSE u.firmware END AS firmware, count(*) AS readings,
  count(DISTINCT r.device_id) AS devices, count(*) FILTER (WHERE lcd = 'red') AS red_readings, avg(c02_level) AS avg_co2
FROM r ASOF LEFT JOIN u ON r.device_id = u.device_id AND r.us >= u.us LEFT JOIN devices d ON r.device_id = d.device_id
GROUP BY 1
"""
REGISTRY_HISTORY_SQL = """
WITH f AS (SELECT * FROM device_feed WHERE _change_type <> 'update_preimage'),
c AS (SELECT _commit_version AS v, min(_commit_timestamp) AS t FROM f GROUP BY 1),
e AS (
  SELECT device_id, v, t, lead(v) OVER w AS next_v, lead(t) OVER w AS next_t
  FROM (SELECT DISTINCT device_id, _commit_version AS v FROM f) JOIN c USING (v) WINDOW w AS (PARTITION BY device_id ORDER BY v)
)
SELECT DISTINCT f.device_id, f.device_name, f.cca3, f.firmware, e.v, e.t, e.next_v, e.next_t
FROM f JOIN e ON f.device_id IS NOT DISTINCT FROM e.device_id AND f._commit_version = e.v WHERE f._change_type <> 'delete'
"""
_RECORDS = "p AS (SELECT line::JSON AS j FROM progress_log WHERE json_valid(line) AND ltrim(line) LIKE '{%')"
STREAM_OUTAGES_SQL = f"""
WITH {_RECORDS},
r AS (SELECT j->>'id' AS id, j->>'runId' AS run, (j->>'timestamp')::TIMESTAMPTZ AS ts FROM p),
t AS (SELECT *, make_timestamptz(timestamp * 1000) AS failed_at FROM stream_terminations WHERE exception <> ''),
b AS (SELECT t.*, (SELECT min(r.ts) FROM r WHERE r.id = t.id AND r.run <> t.runId AND r.ts > t.failed_at) AS back_at FROM t)
SELECT id, runId, split_part(exception, chr(10), 1), failed_at, back_at, (epoch_us(back_at) - epoch_us(failed_at)) / 1e6 FROM b
"""
READINGS_STATE_GROWTH_SQL = f"""
WITH {_RECORDS},
o AS (
  SELECT j, unnest(from_json(j->'stateOperators',
    '[{{"operatorName":"VARCHAR","numRowsTotal":"BIGINT","memoryUsedBytes":"BIGINT","numShufflePartitions":"BIGINT"}}]')) AS o
  FROM (SELECT row_number() OVER () AS n, j FROM p)
), s AS (
  SELECT j->>'id' AS id, (j->>'batchId')::BIGINT AS batch, (j->>'timestamp')::TIMESTAMPTZ AS ts, j::VARCHAR AS line,
    sum(o.numRowsTotal)::BIGINT AS n, sum(o.memoryUsedBytes)::BIGINT AS bytes, sum(o.numShufflePartitions)::BIGINT AS parts
  FROM (SELECT DISTINCT j::VARCHAR::JSON AS j, o FROM o WHERE o.operatorName IN ('dedupe', 'dedupeWithinWatermark')) GROUP BY ALL
), b AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY id, batch ORDER BY ts DESC, n DESC NULLS LAST, bytes DESC NULLS LAST) = 1)
SELECT id, batch, ts, n, bytes, parts, n / nullif(parts, 0), n - lag(n) OVER (PARTITION BY id ORDER BY batch) FROM b
"""
DEVICE_ALERT_SPELLS_SQL = """
WITH m AS (
  SELECT device_id, timestamp AS t, coalesce(bool_or(lcd = 'red'), false) AS red, max(c02_level) AS co2
  FROM device_readings WHERE device_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2
), g AS (SELECT *, count(*) FILTER (NOT red) OVER (PARTITION BY device_id ORDER BY t) AS calm FROM m),
s AS (SELECT device_id, calm, min(t) AS a, max(t) AS b, count(*) AS n, max(co2) AS co2 FROM g WHERE red GROUP BY 1, 2)
SELECT s.device_id, make_timestamptz(a * 1000), make_timestamptz(b * 1000), make_timestamptz(g.t * 1000), n, s.co2
FROM s LEFT JOIN g ON g.device_id = s.device_id AND g.calm = s.calm + 1 AND NOT g.red
"""
FLOW_EXECUTOR_HOURS_SQL = """
WITH e AS (
  SELECT origin.pipeline_id AS p, origin.update_id AS u, timestamp AS t,
    CASE WHEN event_type = 'autoscale' AND json_valid(details) THEN details->>'$.autoscale.current_num_executors' END AS n
  FROM flow_events WHERE origin.pipeline_id IS NOT NULL AND origin.update_id IS NOT NULL
), c AS (SELECT p, u, t, max(n::BIGINT) AS n FROM e WHERE regexp_full_match(n, '[0-9]+') GROUP BY 1, 2, 3),
h AS (
  SELECT p, u, n, t, coalesce(lead(t) OVER (PARTITION BY p, u ORDER BY t), (SELECT max(t) FROM e WHERE e.p = c.p AND e.u = c.u)) AS until FROM c
), d AS (SELECT *, unnest(generate_series(date_trunc('day', t), until, INTERVAL 1 DAY)) AS day FROM h)
SELECT p, day::DATE, sum(n * (epoch_us(least(until, day + INTERVAL 1 DAY)) - epoch_us(greatest(t, day))) / 3.6e9), max(n), count(DISTINCT u)
FROM d WHERE least(until, day + INTERVAL 1 DAY) > greatest(t, day) GROUP BY 1, 2
"""

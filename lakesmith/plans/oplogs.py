"""Analytics over operational logs: stored streaming progress records, stream terminations,
pipeline event logs and table write histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.functions.json_paths import number_at, parses, strict_path
from lakesmith.session import use_utc, work_dir
from lakesmith.sources.tables import read_table

PROGRESS_DDL = (
    "id string, runId string, name string, timestamp string, batchId bigint, numInputRows bigint, "
    "inputRowsPerSecond double, processedRowsPerSecond double, durationMs map<string,bigint>, "
    "eventTime map<string,string>, "
    "stateOperators array<struct<operatorName:string,numRowsTotal:bigint,numRowsUpdated:bigint,"
    "numRowsDroppedByWatermark:bigint,memoryUsedBytes:bigint>>, "
    "sources array<struct<description:string,startOffset:bigint,endOffset:bigint,numInputRows:bigint>>, "
    "sink struct<description:string,numOutputRows:bigint>"
)


def complete_object(col: str = "line"):
    """True when the text is one complete JSON object (cut-off records are not)."""
    return parses(col) & F.ltrim(F.col(col)).startswith("{")


def parse_progress(log: DataFrame) -> DataFrame:
    """Parsed progress records (column ``r``) of the lines that are complete JSON objects."""
    return log.where(complete_object("line")).withColumn("r", F.from_json("line", PROGRESS_DDL))


def quarantine_progress(log: DataFrame, path: str) -> None:
    """Write the lines that do not parse, with their stream id and date, to ``path``."""
    log.where(~complete_object("line")).select("stream_id", "date", "line").write.mode("append").parquet(path)


def flatten_progress(parsed: DataFrame) -> DataFrame:
    r = F.col("r")
    return parsed.select(
        r["id"].alias("id"),
        r["runId"].alias("run_id"),
        r["name"].alias("name"),
        r["timestamp"].try_cast("timestamp").alias("ts"),
        r["batchId"].alias("batch_id"),
        r["numInputRows"].alias("num_input_rows"),
        r["inputRowsPerSecond"].alias("input_rows_per_second"),
        r["processedRowsPerSecond"].alias("processed_rows_per_second"),
        r["durationMs"]["triggerExecution"].alias("trigger_ms"),
        r["durationMs"]["addBatch"].alias("add_batch_ms"),
        r["eventTime"]["watermark"].try_cast("timestamp").alias("watermark"),
        r["sink"]["numOutputRows"].alias("sink_rows"),
    )


def _progress_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "progress_log")


def progress_flatten(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed rows of stored progress records; lines that do not parse go to a quarantine folder."""
    log = _progress_log(spark, tables_dir)
    quarantine_progress(log, quarantine or f"{work_dir(spark, 'progress-quarantine')}/lines")
    return flatten_progress(parse_progress(log))


def progress_state_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stateful operator per progress record."""
    p = parse_progress(_progress_log(spark, tables_dir))
    ops = p.select("r.id", "r.runId", "r.batchId", F.explode("r.stateOperators").alias("o"))
    return ops.select(
        F.col("id"),
        F.col("runId").alias("run_id"),
        F.col("batchId").alias("batch_id"),
        F.col("o.operatorName").alias("operator_name"),
        F.col("o.numRowsTotal").alias("rows_total"),
        F.col("o.numRowsUpdated").alias("rows_updated"),
        F.col("o.numRowsDroppedByWatermark").alias("rows_dropped_by_watermark"),
        F.col("o.memoryUsedBytes").alias("memory_used_bytes"),
    )


def progress_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per source per progress record, with offsets and input rows."""
    p = parse_progress(_progress_log(spark, tables_dir))
    src = p.select("r.id", "r.runId", "r.batchId", F.explode("r.sources").alias("s"))
    return src.select(
        "id",
        F.col("runId").alias("run_id"),
        F.col("batchId").alias("batch_id"),
        F.col("s.description").alias("description"),
        F.col("s.startOffset").alias("start_offset"),
        F.col("s.endOffset").alias("end_offset"),
        F.col("s.numInputRows").alias("num_input_rows"),
    )


def stream_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream and stored UTC date: distinct records, input rows, empty batches, top batch id, runs."""
    log = _progress_log(spark, tables_dir).select("stream_id", "date", "line").distinct()
    p = parse_progress(log)
    return p.groupBy("stream_id", "date").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("r.numInputRows").cast("bigint").alias("input_rows"),
        F.count_if(F.col("r.numInputRows") == 0).alias("empty_batches"),
        F.max("r.batchId").alias("max_batch_id"),
        F.count_distinct("r.runId").alias("runs"),
    )


def _terminations(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "stream_terminations")


def first_line(col: str):
    """Text before the first line break."""
    return F.substring_index(F.col(col), "\n", 1)


def stream_terminations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ended runs with end time and first error line; clean stops have no error."""
    t = _terminations(spark, tables_dir)
    return t.select(
        F.col("id").alias("stream_id"),
        F.col("runId").alias("run_id"),
        F.timestamp_millis("timestamp").alias("ended_at"),
        F.col("exception").isNotNull().alias("failed"),
        first_line("exception").alias("error"),
    )


def stream_run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream id seen in progress or termination logs: runs, failed runs, last batch, last times."""
    p = flatten_progress(parse_progress(_progress_log(spark, tables_dir)))
    t = _terminations(spark, tables_dir)
    progress = p.select(
        F.col("id").alias("stream_id"), "run_id", "batch_id", F.col("ts").alias("progress_ts"),
        F.lit(0).alias("failed"), F.lit(None).cast("timestamp").alias("ended_at"),
    )
    ends = t.select(
        F.col("id").alias("stream_id"), F.col("runId").alias("run_id"), F.lit(None).cast("bigint").alias("batch_id"),
        F.lit(None).cast("timestamp").alias("progress_ts"),
        F.col("exception").isNotNull().cast("int").alias("failed"), F.timestamp_millis("timestamp").alias("ended_at"),
    )
    return (
        progress.unionByName(ends)
        .where(F.col("stream_id").isNotNull())
        .groupBy("stream_id")
        .agg(
            F.count_distinct("run_id").alias("runs"),
            F.sum("failed").cast("bigint").alias("failed_runs"),
            F.max("batch_id").alias("last_batch_id"),
            F.max("progress_ts").alias("last_progress"),
            F.max("ended_at").alias("last_end"),
        )
    )


def _flow_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "flow_events")


def _top_by_count(df: DataFrame, key) -> str | None:
    """The key value with the most rows, ties to the smaller value (a scalar parameter)."""
    row = (
        df.where(key.isNotNull()).groupBy(key.alias("k")).agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("k")).select("k").first()
    )
    return None if row is None else row[0]


def flow_events_newest_first(spark: SparkSession, tables_dir: str, pipeline_id: str | None = None) -> DataFrame:
    """Events of one pipeline (default: the one with most events), newest first, then by id."""
    ev = _flow_events(spark, tables_dir)
    if pipeline_id is None:
        pipeline_id = _top_by_count(ev, F.col("origin.pipeline_id"))
    return (
        ev.where(F.col("origin.pipeline_id") == F.lit(pipeline_id))
        .select(
            "id", "timestamp", "event_type", "level",
            F.col("origin.update_id").alias("update_id"), F.col("origin.flow_name").alias("flow_name"), "message",
        )
        .orderBy(F.desc("timestamp"), F.asc("id"))
    )


def flow_origin_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pipelines in an event log (nested-field pruning reads only the origin columns)."""
    ev = _flow_events(spark, tables_dir)
    return ev.groupBy(F.col("origin.pipeline_id").alias("pipeline_id")).agg(
        F.max("origin.pipeline_name").alias("pipeline_name")
    )


def autoscale_text(col: str = "details"):
    """The autoscale object of a details document as JSON text; null unless the document parses."""
    return strict_path(col, "$.autoscale")


def autoscale_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose details carry a non-null autoscale object."""
    ev = _flow_events(spark, tables_dir).select("id", "timestamp", autoscale_text().alias("autoscale"))
    return ev.where(F.col("autoscale").isNotNull())


# Autoscale status -> output column prefix.
AUTOSCALE_STATUS_COLUMNS = [
    ("RESIZING", "starting"),
    ("SUCCEEDED", "succeeded"),
    ("PARTIALLY_SUCCEEDED", "partially_succeeded"),
    ("FAILED", "failed"),
]


def autoscale_utilization(spark: SparkSession, tables_dir: str, update_id: str | None = None) -> DataFrame:
    """Requested executors of one update's autoscale events, spread into one column per status."""
    ev = _flow_events(spark, tables_dir).where(F.col("event_type") == "autoscale")
    if update_id is None:
        update_id = _top_by_count(ev, F.col("origin.update_id"))
    ev = ev.where(F.col("origin.update_id") == F.lit(update_id))
    status = strict_path("details", "$.autoscale.status")
    requested = number_at("details", "$.autoscale.requested_num_executors", "double")
    return ev.select(
        "timestamp",
        *[F.when(status == s, requested).cast("double").alias(f"{name}_num_executors") for s, name in AUTOSCALE_STATUS_COLUMNS],
    )


def flow_update_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pipeline update: span, events, autoscale events, peak requested executors, failed resizes
    and output rows of flow progress.  Stored repeats of an event (same id) count once."""
    ev = _flow_events(spark, tables_dir).dropDuplicates(["id"])
    is_auto = F.col("event_type") == "autoscale"
    requested = number_at("details", "$.autoscale.requested_num_executors", "double")
    status = strict_path("details", "$.autoscale.status")
    flow_rows = number_at("details", "$.flow_progress.metrics.num_output_rows", "bigint")
    return ev.groupBy(F.col("origin.update_id").alias("update_id")).agg(
        F.max("origin.pipeline_id").alias("pipeline_id"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_auto).alias("autoscale_events"),
        F.max(F.when(is_auto, requested)).cast("bigint").alias("peak_requested"),
        F.count_if(is_auto & (status == "FAILED")).alias("failed_resizes"),
        F.coalesce(F.sum(F.when(F.col("event_type") == "flow_progress", flow_rows)), F.lit(0)).cast("bigint").alias("flow_rows"),
    )


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "write_history")


def table_write_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lake table: versions, last version and change, rows written, zero-row writes."""
    h = _history(spark, tables_dir)
    out_rows = F.col("operationMetrics")["numOutputRows"]
    zero = F.col("operation").isin("WRITE", "STREAMING UPDATE") & (out_rows == "0")
    return h.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("version").alias("last_version"),
        F.max("timestamp").alias("last_change"),
        F.sum(out_rows.try_cast("bigint")).cast("bigint").alias("rows_written"),
        F.count_if(zero).alias("zero_row_writes"),
    )


def streaming_writes_report(spark: SparkSession, tables_dir: str, after: dt.datetime | None = None) -> DataFrame:
    """Streaming writes after a cut-off (default: the first of them, so all but that one are listed)."""
    h = _history(spark, tables_dir)
    if after is None:
        cutoff = h.where("operation = 'STREAMING UPDATE'").select(F.min("timestamp")).scalar()
    else:
        cutoff = F.lit(after.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    metrics, params = F.col("operationMetrics"), F.col("operationParameters")
    return h.where((F.col("operation") == "STREAMING UPDATE") & (F.col("timestamp") > cutoff)).select(
        "table_name",
        "version",
        "timestamp",
        metrics["numAddedFiles"].try_cast("bigint").alias("num_added_files"),
        metrics["numOutputRows"].try_cast("bigint").alias("num_output_rows"),
        params["outputMode"].alias("output_mode"),
        params["queryId"].alias("query_id"),
    )



def table_file_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lake table: files added and removed over its history, compactions run, and the net file
    growth; tables that add many files between compactions are the ones worth compacting."""
    h = _history(spark, tables_dir)
    metrics = F.col("operationMetrics")
    added = F.coalesce(metrics["numAddedFiles"].try_cast("bigint"), metrics["numFiles"].try_cast("bigint"), F.lit(0))
    removed = F.coalesce(metrics["numRemovedFiles"].try_cast("bigint"), F.lit(0))
    return h.groupBy("table_name").agg(
        F.sum(added).cast("bigint").alias("files_added"),
        F.sum(removed).cast("bigint").alias("files_removed"),
        F.count_if(F.col("operation") == "OPTIMIZE").alias("compactions"),
        (F.sum(added) - F.sum(removed)).cast("bigint").alias("net_files"),
    )


def stream_batch_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream: micro-batches that read data (stored repeats once), their mean and longest trigger
    time and mean sink write time, from the stored progress records."""
    log = _progress_log(spark, tables_dir).select("stream_id", "date", "line").distinct()
    p = flatten_progress(parse_progress(log)).where(F.col("num_input_rows") > 0)
    return p.groupBy(F.col("id").alias("stream_id")).agg(
        F.count(F.lit(1)).alias("data_batches"),
        F.avg("trigger_ms").alias("avg_trigger_ms"),
        F.max("trigger_ms").alias("max_trigger_ms"),
        F.avg("add_batch_ms").alias("avg_add_batch_ms"),
    )


# Reference SQL (DuckDB dialect).
_VALID = "json_valid(line) AND ltrim(line) LIKE '{%'"
PROGRESS_FLATTEN_SQL = (
    "SELECT json_extract_string(line, '$.id') AS id, json_extract_string(line, '$.runId') AS run_id, "
    "json_extract_string(line, '$.name') AS name, "
    "TRY_CAST(json_extract_string(line, '$.timestamp') AS TIMESTAMPTZ) AS ts, "
    "TRY_CAST(json_extract(line, '$.batchId') AS BIGINT) AS batch_id, "
    "TRY_CAST(json_extract(line, '$.numInputRows') AS BIGINT) AS num_input_rows, "
    "TRY_CAST(json_extract(line, '$.inputRowsPerSecond') AS DOUBLE) AS input_rows_per_second, "
    "TRY_CAST(json_extract(line, '$.processedRowsPerSecond') AS DOUBLE) AS processed_rows_per_second, "
    "TRY_CAST(json_extract(line, '$.durationMs.triggerExecution') AS BIGINT) AS trigger_ms, "
    "TRY_CAST(json_extract(line, '$.durationMs.addBatch') AS BIGINT) AS add_batch_ms, "
    "TRY_CAST(json_extract_string(line, '$.eventTime.watermark') AS TIMESTAMPTZ) AS watermark, "
    "TRY_CAST(json_extract(line, '$.sink.numOutputRows') AS BIGINT) AS sink_rows "
    f"FROM progress_log WHERE {_VALID}"
)
STREAM_DAILY_SUMMARY_SQL = (
    f"WITH l AS (SELECT DISTINCT stream_id, date, line FROM progress_log WHERE {_VALID}) "
    "SELECT stream_id, date, count(*) AS records, "
    "CAST(sum(TRY_CAST(json_extract(line, '$.numInputRows') AS BIGINT)) AS BIGINT) AS input_rows, "
    "count(*) FILTER (WHERE TRY_CAST(json_extract(line, '$.numInputRows') AS BIGINT) = 0) AS empty_batches, "
    "max(TRY_CAST(json_extract(line, '$.batchId') AS BIGINT)) AS max_batch_id, "
    "count(DISTINCT json_extract_string(line, '$.runId')) AS runs FROM l GROUP BY 1, 2"
)
TERMINATIONS_REPORT_SQL = (
    "SELECT id AS stream_id, runId AS run_id, epoch_ms(timestamp) AS ended_at, exception IS NOT NULL AS failed, "
    "split_part(exception, chr(10), 1) AS error FROM stream_terminations"
)
NEWEST_FIRST_SQL = (
    "WITH p AS (SELECT origin.pipeline_id AS pid FROM flow_events GROUP BY 1 ORDER BY count(*) DESC, pid LIMIT 1) "
    "SELECT id, timestamp, event_type, level, origin.update_id AS update_id, origin.flow_name AS flow_name, message "
    "FROM flow_events WHERE origin.pipeline_id = (SELECT pid FROM p) ORDER BY timestamp DESC, id ASC"
)
ORIGIN_IDS_SQL = (
    "SELECT origin.pipeline_id AS pipeline_id, max(origin.pipeline_name) AS pipeline_name FROM flow_events GROUP BY 1"
)
_AUTO = "CASE WHEN json_valid(details) THEN json_extract_string(details, '$.autoscale.{f}') END"
AUTOSCALE_UTILIZATION_SQL = (
    "WITH a AS (SELECT * FROM flow_events WHERE event_type = 'autoscale'), "
    "u AS (SELECT origin.update_id AS uid FROM a GROUP BY 1 ORDER BY count(*) DESC, uid LIMIT 1), "
    f"s AS (SELECT timestamp, {_AUTO.format(f='status')} AS status, "
    f"TRY_CAST({_AUTO.format(f='requested_num_executors')} AS DOUBLE) AS req FROM a WHERE origin.update_id = (SELECT uid FROM u)) "
    "SELECT timestamp, CASE WHEN status = 'RESIZING' THEN req END AS starting_num_executors, "
    "CASE WHEN status = 'SUCCEEDED' THEN req END AS succeeded_num_executors, "
    "CASE WHEN status = 'PARTIALLY_SUCCEEDED' THEN req END AS partially_succeeded_num_executors, "
    "CASE WHEN status = 'FAILED' THEN req END AS failed_num_executors FROM s"
)
FLOW_UPDATE_SUMMARY_SQL = (
    "WITH e AS (SELECT * FROM flow_events QUALIFY row_number() OVER (PARTITION BY id) = 1) "
    "SELECT origin.update_id AS update_id, max(origin.pipeline_id) AS pipeline_id, min(timestamp) AS first_event, "
    "max(timestamp) AS last_event, count(*) AS events, count(*) FILTER (WHERE event_type = 'autoscale') AS autoscale_events, "
    f"CAST(max(CASE WHEN event_type = 'autoscale' THEN TRY_CAST({_AUTO.format(f='requested_num_executors')} AS DOUBLE) END) AS BIGINT) AS peak_requested, "
    f"count(*) FILTER (WHERE event_type = 'autoscale' AND {_AUTO.format(f='status')} = 'FAILED') AS failed_resizes, "
    "CAST(coalesce(sum(CASE WHEN event_type = 'flow_progress' AND json_valid(details) THEN "
    "TRY_CAST(json_extract(details, '$.flow_progress.metrics.num_output_rows') AS BIGINT) END), 0) AS BIGINT) AS flow_rows "
    "FROM e GROUP BY 1"
)
TABLE_WRITE_SUMMARY_SQL = (
    "SELECT table_name, count(*) AS versions, max(version) AS last_version, max(timestamp) AS last_change, "
    "CAST(sum(TRY_CAST(operationMetrics['numOutputRows'] AS BIGINT)) AS BIGINT) AS rows_written, "
    "count(*) FILTER (WHERE operation IN ('WRITE', 'STREAMING UPDATE') AND operationMetrics['numOutputRows'] = '0') AS zero_row_writes "
    "FROM write_history GROUP BY 1"
)
TABLE_FILE_CHURN_SQL = (
    "SELECT table_name, CAST(sum(coalesce(TRY_CAST(operationMetrics['numAddedFiles'] AS BIGINT), "
    "TRY_CAST(operationMetrics['numFiles'] AS BIGINT), 0)) AS BIGINT) AS files_added, "
    "CAST(sum(coalesce(TRY_CAST(operationMetrics['numRemovedFiles'] AS BIGINT), 0)) AS BIGINT) AS files_removed, "
    "count(*) FILTER (WHERE operation = 'OPTIMIZE') AS compactions, "
    "CAST(sum(coalesce(TRY_CAST(operationMetrics['numAddedFiles'] AS BIGINT), TRY_CAST(operationMetrics['numFiles'] AS BIGINT), 0)) "
    "- sum(coalesce(TRY_CAST(operationMetrics['numRemovedFiles'] AS BIGINT), 0)) AS BIGINT) AS net_files "
    "FROM write_history GROUP BY 1"
)
STREAM_BATCH_LATENCY_SQL = (
    f"WITH l AS (SELECT DISTINCT stream_id, date, line FROM progress_log WHERE {_VALID}) "
    "SELECT json_extract_string(line, '$.id') AS stream_id, count(*) AS data_batches, "
    "avg(TRY_CAST(json_extract(line, '$.durationMs.triggerExecution') AS BIGINT)) AS avg_trigger_ms, "
    "max(TRY_CAST(json_extract(line, '$.durationMs.triggerExecution') AS BIGINT)) AS max_trigger_ms, "
    "avg(TRY_CAST(json_extract(line, '$.durationMs.addBatch') AS BIGINT)) AS avg_add_batch_ms "
    "FROM l WHERE TRY_CAST(json_extract(line, '$.numInputRows') AS BIGINT) > 0 GROUP BY 1"
)
STREAMING_WRITES_SQL = """
SELECT table_name, version, timestamp, TRY_CAST(operationMetrics['numAddedFiles'] AS BIGINT), TRY_CAST(operationMetrics['numOutputRows'] AS BIGINT),
  operationParameters['outputMode'], operationParameters['queryId']
FROM write_history WHERE operation = 'STREAMING UPDATE'
  AND timestamp > (SELECT min(timestamp) FROM write_history WHERE operation = 'STREAMING UPDATE')
"""
AUTOSCALE_EVENTS_SQL = """
SELECT id, timestamp, CAST(details::JSON->'autoscale' AS VARCHAR) AS autoscale FROM (SELECT * FROM flow_events WHERE json_valid(details))
WHERE json_type(details::JSON->'autoscale') <> 'NULL'
"""
_COMPLETE_RECORDS = "p AS (SELECT line::JSON AS j FROM progress_log WHERE json_valid(line) AND ltrim(line) LIKE '{%')"
PROGRESS_SOURCES_SQL = f"""
WITH {_COMPLETE_RECORDS}
SELECT j->>'id', j->>'runId', (j->>'batchId')::BIGINT, s.description, s.startOffset, s.endOffset, s.numInputRows
FROM (SELECT j, unnest(from_json(j->'sources', '[{{"description":"VARCHAR","startOffset":"BIGINT","endOffset":"BIGINT","numInputRows":"BIGINT"}}]')) AS s FROM p)
"""
PROGRESS_STATE_OPERATORS_SQL = f"""
WITH {_COMPLETE_RECORDS}
SELECT j->>'id', j->>'runId', (j->>'batchId')::BIGINT, o.operatorName, o.numRowsTotal, o.numRowsUpdated, o.numRowsDroppedByWatermark, o.memoryUsedBytes
FROM (SELECT j, unnest(from_json(j->'stateOperators', '[{{"operatorName":"VARCHAR","numRowsTotal":"BIGINT","numRowsUpdated":"BIGINT",
  "numRowsDroppedByWatermark":"BIGINT","memoryUsedBytes":"BIGINT"}}]')) AS o FROM p)
"""
STREAM_RUN_HEALTH_SQL = f"""
WITH {_COMPLETE_RECORDS}, u AS (
  SELECT j->>'id' AS id, j->>'runId' AS run, (j->>'batchId')::BIGINT AS batch, (j->>'timestamp')::TIMESTAMPTZ AS seen, 0 AS failed, NULL AS ended FROM p
  UNION ALL SELECT id, runId, NULL, NULL, (exception IS NOT NULL)::INT, make_timestamptz(timestamp * 1000) FROM stream_terminations)
SELECT id, count(DISTINCT run), sum(failed)::BIGINT, max(batch), max(seen), max(ended) FROM u WHERE id IS NOT NULL GROUP BY id
"""

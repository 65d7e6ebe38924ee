"""Batch analytics over device readings: de-duplication, ranking, time parts, country statistics,
joins to the device registry and parameterised lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakesmith.functions import times
from lakesmith.functions.names import fold_name, matching_name, normalize_name, register_normalize_name
from lakesmith.functions.temperatures import create_to_celsius
from lakesmith.operators.dedup import distinct_rows, duplicate_identities
from lakesmith.operators.ranking import rank_within
from lakesmith.session import use_utc, work_dir
from lakesmith.sources.tables import READING_COLUMNS, read_table


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "device_readings")


def _epoch_ms(ts: dt.datetime) -> int:
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def readings_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies collapse to one row; rows differing in any column (even the landing file) stay."""
    return distinct_rows(_readings(spark, tables_dir).select(*READING_COLUMNS))


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading identities (device_id, timestamp) seen in more than one row, with how often."""
    return duplicate_identities(_readings(spark, tables_dir), ["device_id", "timestamp"], "n")


def device_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct device ids that sent readings (a null id is one row)."""
    return _readings(spark, tables_dir).select("device_id").distinct()


def rank_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """rank/dense_rank per device ordered by the device id itself: every row ties at 1, which is why
    ranking by the partition key cannot tell copies apart."""
    df = _readings(spark, tables_dir).select("device_id", "timestamp")
    return rank_within(df, ["device_id"], "device_id", rank_col="rnk", dense_col="dense_rnk")


def sequence_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number each device's readings by event time (dense rank; copies share a number)."""
    df = _readings(spark, tables_dir).select("device_id", "timestamp", "source_file")
    return rank_within(df, ["device_id"], "timestamp", rank_col=None, dense_col="reading_no")


def time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event instant, second-resolution text, UTC date, day of month and hour of each reading."""
    ts = F.col("timestamp")
    return _readings(spark, tables_dir).select(
        "device_id",
        "timestamp",
        times.instant_from_millis(ts).alias("event_ts"),
        times.utc_seconds_text(ts).alias("event_time_text"),
        times.utc_date(ts).alias("event_date"),
        times.utc_day_of_month(ts).alias("event_day"),
        times.utc_hour(ts).alias("event_hour"),
    )


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per UTC event date and hour."""
    ts = F.col("timestamp")
    return (
        _readings(spark, tables_dir)
        .groupBy(times.utc_date(ts).alias("event_date"), times.utc_hour(ts).alias("event_hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


DAYS_SINCE_REFERENCE = dt.datetime(2025, 4, 15)


def days_since(spark: SparkSession, tables_dir: str, reference: dt.datetime = DAYS_SINCE_REFERENCE) -> DataFrame:
    """Whole 24-hour periods between each reading and a reference instant (UTC)."""
    ref = F.lit(_epoch_ms(reference)).cast("bigint")
    return _readings(spark, tables_dir).select(
        "device_id", "timestamp", times.whole_days_between(ref, F.col("timestamp")).alias("days")
    )


def iso_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC date and ISO-8601 text (three fraction digits, literal Z) of each reading time."""
    ts = F.col("timestamp")
    return _readings(spark, tables_dir).select(
        "device_id", "timestamp", times.utc_date(ts).alias("utc_date"), times.utc_iso_millis(ts).alias("iso")
    )


def co2_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, CO2 summed separately for red-alert rows and the rest; an empty side is 0."""
    red = F.col("lcd") == "red"
    return _readings(spark, tables_dir).groupBy("cca3").agg(
        F.sum(F.when(red, F.lit(0)).otherwise(F.col("c02_level"))).cast("bigint").alias("normal_co2"),
        F.sum(F.when(red, F.col("c02_level")).otherwise(F.lit(0))).cast("bigint").alias("alert_co2"),
    )


def country_stats(df: DataFrame, code_col: str) -> DataFrame:
    """Per code value as stored: readings with a device id (not distinct devices) and mean humidity."""
    return df.groupBy(code_col).agg(
        F.count("device_id").alias("device_count"), F.avg("humidity").alias("avg_humidity")
    )


def stats_by_cca3(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_stats(_readings(spark, tables_dir), "cca3")


def stats_by_cca2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_stats(_readings(spark, tables_dir), "cca2")


def load_id(col: str = "source_file"):
    """The ingest_date folder value of a landing path (text after 'ingest_date=' up to '/')."""
    return F.nullif(F.regexp_extract(F.col(col), r"ingest_date=([^/]*)", 1), F.lit(""))


def rows_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per landing load id, in load order."""
    return (
        _readings(spark, tables_dir)
        .groupBy(load_id().alias("load_id"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("load_id")
    )


RANGE_START = dt.datetime(2025, 3, 10)
RANGE_END = dt.datetime(2025, 3, 11)


def most_frequent_device(df: DataFrame) -> int | None:
    """The non-null device id with the most readings (ties to the smaller id); a scalar parameter."""
    row = (
        df.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("device_id"))
        .select("device_id")
        .first()
    )
    return None if row is None else int(row[0])


def device_in_range(
    spark: SparkSession,
    tables_dir: str,
    device_id: int | None = None,
    start: dt.datetime = RANGE_START,
    end: dt.datetime = RANGE_END,
) -> DataFrame:
    """Readings of one device with start <= time < end, as SQL with bound (named) parameters."""
    df = _readings(spark, tables_dir)
    if device_id is None:
        device_id = most_frequent_device(df)
    df.createOrReplaceTempView("device_readings")
    return spark.sql(
        "SELECT device_id, timestamp, humidity, lcd, source_file FROM device_readings "
        "WHERE device_id = :device AND timestamp >= :t1 AND timestamp < :t2",
        args={"device": device_id, "t1": _epoch_ms(start), "t2": _epoch_ms(end)},
    )


# Country-region lookup: (cca3, region); a region may be unknown.
COUNTRY_REGIONS = [("ARV", "north"), ("BRH", "north"), ("CDR", None), ("DMR", "south")]
COUNTRY_REGION_SCHEMA = StructType(
    [StructField("cca3", StringType(), False), StructField("region", StringType(), True)]
)


def country_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left-join readings to a small typed lookup built from literals (a bounded, broadcast side)."""
    lookup = spark.createDataFrame(COUNTRY_REGIONS, COUNTRY_REGION_SCHEMA)
    r = _readings(spark, tables_dir)
    return r.join(F.broadcast(lookup), "cca3", "left").select("device_id", "cca3", "region")


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "devices").select(
        "device_id", "model", "firmware", F.col("cca3").alias("registry_cca3")
    )


def enrich_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner join of readings to the device registry on device id."""
    r = _readings(spark, tables_dir).select("device_id", "timestamp", "humidity")
    return r.join(_registry(spark, tables_dir), "device_id", "inner").select(
        "device_id", "timestamp", "humidity", "model", "firmware", "registry_cca3"
    )


def left_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join of readings to the registry: unmatched and null-id readings remain."""
    r = _readings(spark, tables_dir).select("device_id", "timestamp", "humidity")
    return r.join(_registry(spark, tables_dir), "device_id", "left").select(
        "device_id", "timestamp", "humidity", "model", "firmware", "registry_cca3"
    )


def name_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the registered name-normalising SQL function to every reading; count per (id, name)."""
    register_normalize_name(spark)
    return (
        _readings(spark, tables_dir)
        .groupBy("device_id", normalize_name("device_name").alias("norm_name"))
        .agg(F.count(F.lit(1)).alias("n"))
    )



def identified_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its device id; if it has none, that of the only device with the name that it reports.

    Names match without regard to accents, case and outer white space.  ``id_source`` is ``reported``, ``name`` or
    ``none``.  Only distinct names are spelled and compared, and readings with an id take no part in the join.
    """
    readings = _readings(spark, tables_dir).select("device_id", "device_name", "timestamp", "source_file")
    spell = matching_name()
    devices = read_table(spark, tables_dir, "devices").where("device_id is not null").select("device_id", "device_name").distinct()
    owners = devices.select("device_id", spell("device_name").alias("name")).where("name <> ''").groupBy("name").agg(
        F.min("device_id").alias("owner"), F.max("device_id").alias("last")).where("owner = last")
    unnamed = readings.where("device_id is null").drop("device_id")
    reported = unnamed.where("device_name is not null").select("device_name").distinct()
    found = reported.withColumn("name", spell("device_name")).join(owners, "name").select(F.col("device_name").alias("written"), "owner")
    # Readings without a name skip the join, so that they do not meet in one task.
    named = unnamed.where("device_name is not null").join(found, F.col("device_name") == F.col("written"), "left")
    source = F.when(F.col("owner").isNotNull(), "name").otherwise("none")
    rest = ["device_name", "timestamp", "source_file"]
    return (
        readings.where("device_id is not null").select("device_id", *rest, F.lit("reported").alias("id_source"))
        .unionByName(named.select(F.col("owner").alias("device_id"), *rest, source.alias("id_source")))
        .unionByName(unnamed.where("device_name is null").select(F.lit(None).cast("bigint").alias("device_id"), *rest, F.lit("none").alias("id_source")))
    )


LATE_AFTER_MINUTES = 60


def arrival_delay(spark: SparkSession, tables_dir: str, late_after_minutes: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Per landing load: readings, readings that landed more than ``late_after_minutes`` after their
    event time, and the longest delay in whole minutes.  Sizes watermark delays for the streams.

    Delay = landing file's modification time minus event time; rows without event time count in
    ``n`` only.
    """
    df = _readings(spark, tables_dir)
    delay_ms = F.unix_millis("file_modified") - F.col("timestamp")
    return df.groupBy(load_id().alias("load_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(delay_ms > late_after_minutes * 60_000).alias("late_rows"),
        F.floor(F.max(delay_ms) / 60_000).cast("bigint").alias("max_delay_minutes"),
    )


def devices_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered device with its number of readings and its latest event time (null if it
    never sent one).  Readings are aggregated per device first (partial aggregation), so the join is
    between two per-device tables."""
    per_device = (
        _readings(spark, tables_dir)
        .where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("readings"), F.max("timestamp").alias("_last"))
    )
    devices = read_table(spark, tables_dir, "devices").select("device_id", "model")
    return devices.join(per_device, "device_id", "left").select(
        "device_id",
        "model",
        F.coalesce(F.col("readings"), F.lit(0)).alias("readings"),
        times.instant_from_millis("_last").alias("last_reading"),
    )


def device_name_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that devices report in several spellings: the name without case, accents and outer white space, its
    spellings and its readings.  Each stored name is folded once, however many readings have it."""
    names = _readings(spark, tables_dir).where("device_name is not null").groupBy("device_name").agg(F.count("*").alias("n"))
    folded = names.groupBy(fold_name()("device_name").alias("name")).agg(F.count("*").alias("spellings"), F.sum("n").alias("readings"))
    return folded.where("spellings > 1")


def celsius_by_country(spark: SparkSession, tables_dir: str, database: str = "telemetry") -> DataFrame:
    """Least, mean and greatest temperature per country, all in Celsius by the function stored in ``database``."""
    to_celsius = create_to_celsius(spark, database, work_dir(spark, database))
    return spark.sql(
        f"""SELECT cn, count(*) AS readings, min(celsius) AS min_celsius, avg(celsius) AS avg_celsius, max(celsius) AS max_celsius
        FROM (SELECT cn, {to_celsius}(temp, scale) AS celsius FROM {{readings}}) GROUP BY cn""",
        readings=read_table(spark, tables_dir, "device_readings"),
    )


# Reference SQL (DuckDB dialect, tables as views named after the tables) stating what each job returns.
READINGS_DISTINCT_SQL = "SELECT DISTINCT * FROM device_readings"
DUPLICATE_IDENTITIES_SQL = (
    "SELECT device_id, timestamp, count(*) AS n FROM device_readings "
    "GROUP BY device_id, timestamp HAVING count(*) > 1"
)
DEVICE_LIST_SQL = "SELECT DISTINCT device_id FROM device_readings"
RANK_TIES_SQL = (
    "SELECT device_id, timestamp, "
    "CAST(rank() OVER (PARTITION BY device_id ORDER BY device_id) AS INTEGER) AS rnk, "
    "CAST(dense_rank() OVER (PARTITION BY device_id ORDER BY device_id) AS INTEGER) AS dense_rnk "
    "FROM device_readings"
)
SEQUENCE_NUMBER_SQL = (
    "SELECT device_id, timestamp, source_file, "
    "CAST(dense_rank() OVER (PARTITION BY device_id ORDER BY timestamp ASC NULLS FIRST) AS INTEGER) AS reading_no "
    "FROM device_readings"
)
TIME_PARTS_SQL = (
    "SELECT device_id, timestamp, epoch_ms(timestamp) AS event_ts, "
    "strftime(epoch_ms(timestamp), '%Y-%m-%d %H:%M:%S') AS event_time_text, "
    "CAST(epoch_ms(timestamp) AS DATE) AS event_date, CAST(day(epoch_ms(timestamp)) AS INTEGER) AS event_day, "
    "CAST(hour(epoch_ms(timestamp)) AS INTEGER) AS event_hour FROM device_readings"
)
HOURLY_COUNTS_SQL = (
    "SELECT CAST(epoch_ms(timestamp) AS DATE) AS event_date, CAST(hour(epoch_ms(timestamp)) AS INTEGER) AS event_hour, "
    "count(*) AS n FROM device_readings GROUP BY 1, 2"
)
DAYS_SINCE_SQL = (
    "SELECT device_id, timestamp, CAST(abs(1744675200000 - timestamp) // 86400000 AS BIGINT) AS days FROM device_readings"
)
ISO_TIME_SQL = (
    "SELECT device_id, timestamp, CAST(epoch_ms(timestamp) AS DATE) AS utc_date, "
    "strftime(epoch_ms(timestamp), '%Y-%m-%dT%H:%M:%S.%gZ') AS iso FROM device_readings"
)
CO2_PIVOT_SQL = (
    "SELECT cca3, CAST(sum(CASE WHEN lcd = 'red' THEN 0 ELSE c02_level END) AS BIGINT) AS normal_co2, "
    "CAST(sum(CASE WHEN lcd = 'red' THEN c02_level ELSE 0 END) AS BIGINT) AS alert_co2 "
    "FROM device_readings GROUP BY cca3"
)
STATS_BY_CCA3_SQL = (
    "SELECT cca3, count(device_id) AS device_count, avg(humidity) AS avg_humidity FROM device_readings GROUP BY cca3"
)
STATS_BY_CCA2_SQL = (
    "SELECT cca2, count(device_id) AS device_count, avg(humidity) AS avg_humidity FROM device_readings GROUP BY cca2"
)
ROWS_PER_LOAD_SQL = (
    "SELECT NULLIF(regexp_extract(source_file, 'ingest_date=([^/]*)', 1), '') AS load_id, count(*) AS n "
    "FROM device_readings GROUP BY 1 ORDER BY 1"
)
DEVICE_IN_RANGE_SQL = (
    "WITH d AS (SELECT device_id FROM device_readings WHERE device_id IS NOT NULL GROUP BY device_id "
    "ORDER BY count(*) DESC, device_id LIMIT 1) "
    "SELECT device_id, timestamp, humidity, lcd, source_file FROM device_readings "
    "WHERE device_id = (SELECT device_id FROM d) AND timestamp >= 1741564800000 AND timestamp < 1741651200000"
)
COUNTRY_LOOKUP_SQL = (
    "SELECT r.device_id, r.cca3, l.region FROM device_readings r LEFT JOIN "
    "(VALUES ('ARV', 'north'), ('BRH', 'north'), ('CDR', NULL), ('DMR', 'south')) AS l(cca3, region) "
    "ON r.cca3 = l.cca3"
)
ENRICH_DEVICES_SQL = (
    "SELECT r.device_id, r.timestamp, r.humidity, d.model, d.firmware, d.cca3 AS registry_cca3 "
    "FROM device_readings r JOIN devices d ON r.device_id = d.device_id"
)
LEFT_DEVICES_SQL = (
    "SELECT r.device_id, r.timestamp, r.humidity, d.model, d.firmware, d.cca3 AS registry_cca3 "
    "FROM device_readings r LEFT JOIN devices d ON r.device_id = d.device_id"
)
NAME_NORMALIZED_SQL = (
    "SELECT device_id, lower(regexp_replace(device_name, '^\\s+|\\s+$', '', 'g')) AS norm_name, count(*) AS n "
    "FROM device_readings GROUP BY 1, 2"
)
ARRIVAL_DELAY_SQL = (
    "SELECT NULLIF(regexp_extract(source_file, 'ingest_date=([^/]*)', 1), '') AS load_id, count(*) AS n, "
    "count(*) FILTER (WHERE epoch_ms(file_modified) - timestamp > 3600000) AS late_rows, "
    "CAST(floor(max(epoch_ms(file_modified) - timestamp) / 60000) AS BIGINT) AS max_delay_minutes "
    "FROM device_readings GROUP BY 1"
)
DEVICES_LAST_SEEN_SQL = (
    "WITH r AS (SELECT device_id, count(*) AS readings, max(timestamp) AS last FROM device_readings "
    "WHERE device_id IS NOT NULL GROUP BY 1) "
    "SELECT d.device_id, d.model, coalesce(r.readings, 0) AS readings, epoch_ms(r.last) AS last_reading "
    "FROM devices d LEFT JOIN r ON d.device_id = r.device_id"
)
CELSIUS_BY_COUNTRY_SQL = (
    "SELECT cn, count(*) AS readings, min(c), avg(c), max(c) FROM (SELECT cn, CASE scale WHEN 'Celsius' THEN temp::DOUBLE "
    "WHEN 'Fahrenheit' THEN (temp - 32) * 5 / 9 END AS c FROM device_readings) GROUP BY cn"
)
IDENTIFIED_BY_NAME_SQL = r"""
WITH d AS (SELECT strip_accents(lower(regexp_replace(device_name, '^\s+|\s+$', '', 'g'))) AS name, min(device_id) AS id
  FROM devices GROUP BY 1 HAVING count(DISTINCT device_id) = 1 AND name <> '')
SELECT coalesce(r.device_id, d.id), r.device_name, r.timestamp, r.source_file,
  CASE WHEN r.device_id IS NOT NULL THEN 'reported' WHEN d.id IS NOT NULL THEN 'name' ELSE 'none' END
FROM device_readings r LEFT JOIN d ON strip_accents(lower(regexp_replace(r.device_name, '^\s+|\s+$', '', 'g'))) = d.name
"""

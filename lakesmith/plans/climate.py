"""Daily climate of every country, kept up to date as readings land.

Landed rows go to a raw table partitioned by the day of the reading.  A micro-batch then computes the days that it
touched again, from all their raw rows, and replaces those days only.  So a reading that is delivered again, in
whichever run, counts once, a late one corrects its day, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.functions.temperatures import TO_CELSIUS
from lakesmith.functions.times import utc_date
from lakesmith.session import use_utc, work_dir
from lakesmith.sources import files
from lakesmith.sources.tables import READING_VALUE_COLUMNS, READINGS_SCHEMA, stream_table
from lakesmith.streaming.ingest import foreach_batch_stream, write_batch_by_id

DAILY = ("cn string, readings bigint, devices bigint, avg_celsius double, avg_humidity double, max_co2 bigint, "
         "reading_date date")


def daily_climate(readings: DataFrame) -> DataFrame:
    """Climate per country and ``reading_date``; rows that agree in all values a device sends are one reading."""
    once = readings.select(*READING_VALUE_COLUMNS, "reading_date").distinct()
    return once.groupBy("cn", "reading_date").agg(
        F.count("*").alias("readings"), F.count_distinct("device_id").alias("devices"), F.avg(F.expr(TO_CELSIUS)).alias("avg_celsius"),
        F.avg("humidity").alias("avg_humidity"), F.max("c02_level").alias("max_co2"),
    )


def country_climate_daily(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Readings, devices, mean temperature and humidity, and highest CO2 per country and day.

    What is known is kept under ``root``, and a run reads only files that it has not ingested; without a ``root``
    the job starts afresh.  Readings without a time form a day of their own.
    """
    use_utc(spark)
    root = root or work_dir(spark, "country-climate")
    raw, daily = f"{root}/raw", f"{root}/daily"
    landed = stream_table(spark, tables_dir, "device_readings", READINGS_SCHEMA).withColumn("reading_date", utc_date("timestamp"))
    append = write_batch_by_id(raw, ["reading_date"])

    def run(batch: DataFrame, batch_id: int) -> None:
        append(batch, batch_id)
        path = f"{raw}/batch_id={batch_id}"
        if not files.exists(spark, path):
            return
        stored = spark.read.schema(landed.schema)
        # One value per calendar day, so that whole folders of other days are left out of the scan.
        days = [r[0] for r in stored.parquet(path).select("reading_date").distinct().collect()]
        touched = F.col("reading_date").isin([d for d in days if d is not None])
        if None in days:
            touched = F.col("reading_date").isNull() | touched
        daily_climate(stored.parquet(raw).where(touched)).write.partitionBy("reading_date").option(
            "partitionOverwriteMode", "dynamic").mode("overwrite").parquet(daily)

    foreach_batch_stream(landed, run, f"{root}/checkpoint")
    known = spark.read.schema(DAILY).parquet(daily) if files.exists(spark, daily) else spark.createDataFrame([], DAILY)
    return known.select("cn", "reading_date", "readings", "devices", "avg_celsius", "avg_humidity", "max_co2")


# Reference SQL (DuckDB dialect).
COUNTRY_CLIMATE_DAILY_SQL = """
SELECT cn, make_timestamptz(timestamp * 1000)::DATE, count(*), count(DISTINCT device_id),
  avg(CASE scale WHEN 'Celsius' THEN temp::DOUBLE WHEN 'Fahrenheit' THEN (temp - 32) * 5 / 9 END), avg(humidity), max(c02_level)
FROM (SELECT DISTINCT * EXCLUDE (source_file, file_modified) FROM device_readings) GROUP BY 1, 2
"""

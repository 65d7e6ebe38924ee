"""The daily climate equals one computation over all readings, however they arrive."""

from lakesmith.plans.climate import COUNTRY_CLIMATE_DAILY_SQL, country_climate_daily
from tests.sql_check import assert_same, normalize


def test_matches_reference_sql(spark, sf_dir, odd_dir):
    for tables in (sf_dir, odd_dir):
        assert_same(country_climate_daily(spark, tables), tables, COUNTRY_CLIMATE_DAILY_SQL)


def test_late_and_repeated_readings_correct_their_day(spark, odd_dir, scratch):
    readings = spark.read.parquet(f"{odd_dir}/device_readings.parquet")
    table, parts = f"{scratch}/device_readings.parquet", readings.randomSplit([1.0, 1.0, 1.0], 3)
    # The second part is delivered twice, in different runs and under another file name.
    for part in (parts[0], parts[1], parts[2].unionByName(parts[1].selectExpr("* except (source_file)", "'again' as source_file"))):
        part.write.mode("append").parquet(table)
        got = country_climate_daily(spark, scratch, f"{scratch}/state")
        known = sorted(normalize(got.collect()), key=repr)
        assert sorted(normalize(country_climate_daily(spark, scratch, f"{scratch}/state").collect()), key=repr) == known
    assert_same(got, odd_dir, COUNTRY_CLIMATE_DAILY_SQL)

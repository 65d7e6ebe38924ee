"""Each batch job equals its reference SQL run by DuckDB over the same tables."""

import pytest

from lakesmith.plans import oplogs, readings, streams
from tests.sql_check import assert_same


STREAM_CASES = [
    (streams.route_via_bronze, streams.ROUTED_READINGS_SQL),
    (streams.route_via_view, streams.ROUTED_READINGS_SQL),
    (streams.route_single_pass, streams.ROUTED_READINGS_SQL),
    (streams.partitioned_by_date, streams.PARTITIONED_BY_DATE_SQL),
    (streams.running_count, streams.RUNNING_COUNT_SQL),
    (streams.watermark_passthrough, streams.PASSTHROUGH_SQL),
    (streams.union_sources, streams.UNION_SOURCES_SQL),
    (streams.split_and_count, streams.SPLIT_AND_COUNT_SQL),
    (streams.publish_named_tables, streams.PUBLISHED_SQL),
    (streams.row_sink, streams.ROW_SINK_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_job_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


def test_newest_first_order(spark, sf_dir):
    assert_same(oplogs.flow_events_newest_first(spark, sf_dir), sf_dir, oplogs.NEWEST_FIRST_SQL, ordered=True)


def test_rows_per_load_order(spark, sf_dir):
    assert_same(readings.rows_per_load(spark, sf_dir), sf_dir, readings.ROWS_PER_LOAD_SQL, ordered=True)

"""Corrected serving tables, current visa cases, and sums of long streams."""

import pytest
from pyspark.sql import functions as F

from tickflow import queries as Q
from tickflow.operators.bars import ohlcv_1m
from tickflow.session import work_dir
from tickflow.sources.tables import read_stream
from tickflow.streaming import cases, partials


def same(a, b):
    """Equal rows, each as often."""
    both = a.select("*", F.lit(1).alias("n")).union(b.select("*", F.lit(-1)))
    assert both.groupBy(*a.columns).agg(F.sum("n").alias("n")).where("n != 0").limit(5).collect() == []


@pytest.fixture(params=["sf01", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_a_long_stream_is_read_from_few_summaries(spark, sf01, monkeypatch):
    monkeypatch.setattr(partials, "FAN", 2)
    responses, base = spark.read.parquet(f"{sf01}/visa_responses.parquet"), work_dir(spark, "test-levels")
    responses.union(responses.limit(9)).repartition(7).write.parquet(f"{base}/in")  # some polls are processed twice
    stream = read_stream(spark, f"{base}/in", responses.schema, max_files_per_trigger=1)
    query = cases.start_case_stream(stream, f"{base}/ck")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    listed = spark.read.schema(partials.LIST).parquet(f"{base}/ck/tables/cases/list/0").collect()
    assert sorted((r.batch, r.level) for r in listed) == [(3, 2), (5, 1), (6, 0)]
    same(cases.read_cases(spark, f"{base}/ck"), Q.visa_cases_latest(spark, sf01))

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from tickflow import queries as Q
from tickflow import sql_definitions as S
from tickflow.sources import lake
from tickflow.session import work_dir


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_lake_round_trip(spark, odd, fmt):
    assert_same(getattr(Q, f"lake_write_{fmt}")(spark, odd), duck(odd), S.ORACLE_SQL[f"lake_write_{fmt}"])


def test_lake_folders_and_pruning(spark, sf01):
    root = work_dir(spark, "test-lake")
    lake.write_lake(spark.read.parquet(f"{sf01}/tick_lake.parquet"), root, "csv")
    df = lake.read_lake(spark, root, "csv", Q.SCAN_TICKERS, Q.DAY)
    assert_same(df, duck(sf01), S.LAKE_SCAN_TICKER_DAY)
    files = df.inputFiles()
    assert files and all(f"trade_date={Q.DAY}" in f and any(f"symbol_key={t}/" in f for t in Q.SCAN_TICKERS) for f in files)
    assert lake.read_lake(spark, root, "csv", ["NOSUCH"], Q.DAY).count() == 0


def test_condition_with_commas_survives_csv(spark):
    root = work_dir(spark, "test-lake-commas")
    rows = spark.createDataFrame(
        [("EX:A", 1.0, "2026-03-03 00:00:01", 1.0, '["1","12"]', "trade", "2026-03-03 00:00:02", 5, "EXA", "20260303"),
         ("EX:A", 2.0, "2026-03-03 00:00:03", 1.0, None, "trade", "2026-03-03 00:00:04", 6, "EXA", "20260303")],
        "symbol string, last_px double, timestamp string, volume double, condition string, message_type string, "
        "sys_timestamp string, offset long, symbol_key string, trade_date string",
    ).withColumn("timestamp", F.to_timestamp("timestamp")).withColumn("sys_timestamp", F.to_timestamp("sys_timestamp"))
    lake.write_lake(rows, root, "csv")
    back = sorted(lake.read_lake(spark, root, "csv").collect(), key=lambda r: r.offset)
    assert [r.condition for r in back] == ['["1","12"]', ""]
    assert back[0].trade_date == "20260303"


@pytest.mark.parametrize("name", ["bars_latest", "lake_write_csv", "lake_late_arrivals"])
def test_results_do_not_depend_on_session_time_zone(spark, sf01, name):
    out = work_dir(spark, "test-tz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        getattr(Q, name)(spark, sf01).write.parquet(out)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same(spark.read.parquet(out), duck(sf01), S.ORACLE_SQL[name])

"""Which messages count as one well-formed object.  All payloads are made up for the tests."""

import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tickflow.operators import ticks
from tickflow.operators.bars import ohlcv_1m
from tickflow.sources import lake

GOOD = '"symbol":"EX:A","last_px":1.5,"timestamp":1772490000000,"volume":2,"message_type":"trade"'
TICKS = {
    "{" + GOOD + "}": None,
    "{" + GOOD.replace('"', "'") + "}": None,
    "{" + GOOD + '} junk': "malformed",
    "{" + GOOD + "}{" + GOOD + "}": "malformed",
    "{" + GOOD + "},{" + GOOD + "}": "malformed",
    "{" + GOOD + '},"x":1': "malformed",
    "{" + GOOD + '}],"x":[1': "malformed",
    "{" + GOOD + '}],"list":[{' + GOOD + "}": "malformed",
    "{" + GOOD + ',"more":[{"a":1}],"b":2}': None,
    "[{" + GOOD + "}]": "malformed",
    "{" + GOOD.replace("1.5", '"NaN"') + "}": "malformed",
    "{" + GOOD.replace(":2,", ":NaN,") + "}": "malformed",
    "{" + GOOD.replace("1.5", '"abc"') + "}": "malformed",
    "{" + GOOD.replace('"EX:A"', "5") + "}": "malformed",
    "{" + GOOD + ',"meta":{"symbol":5}}': None,
    "{" + GOOD.replace("trade", "a, 'symbol': 5") + "}": None,
    "{" + GOOD.replace("1772490000000", "1772490000000000000") + "}": "malformed",
    "{" + GOOD.replace(":2,", ":1e21,") + "}": None,
    "{" + GOOD.replace("1.5", "null") + "}": "missing_field",
    "   ": "missing_field", "\n": "missing_field", "": "missing_field", "hello": "malformed",
}


def _records(spark, payloads):
    rows = [(None, p.encode(), "t", 0, i, None, 0) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                     "timestamp timestamp, timestampType int")
    return df.withColumn("timestamp", F.timestamp_seconds(F.lit(1772490001)))


def test_tick_messages(spark):
    rows = ticks.parse_ticks(_records(spark, TICKS)).select("_text", "reason").collect()
    assert {r["_text"]: r["reason"] for r in rows} == TICKS


def test_an_enormous_volume_keeps_its_bar(spark):
    decoded = ticks.decode_ticks(_records(spark, TICKS))
    (bar,) = ohlcv_1m(decoded).collect()
    assert bar.volume == pytest.approx(1e21)


def test_frames(spark):
    trade = '{"s":%s,"p":1.0,"t":1772490000000,"v":1.0,"c":null}'
    good = '{"data":[' + trade % '"EX:A"' + '],"type":"trade"}'
    frames = {1: good, 2: good + " x", 3: good.replace('"', "'"), 4: '{"data":[' + trade % "5" + '],"type":"trade"}'}
    df = spark.createDataFrame(list(frames.items()), "frame_seq long, frame string")
    assert sorted(r.frame_seq for r in ticks.rejected_frames(df).collect()) == [2, 3]
    assert {r.frame_seq: r.symbol for r in ticks.normalize_trades(df).collect()} == {1: "EX:A", 4: None}


def test_csv_lake_keeps_blanks_breaks_and_quotes(spark, tmp_path):
    texts = [" a ", "", 'q"q', "x\ny", "t\tt", None]
    rows = ticks.decode_ticks(_records(spark, ["{" + GOOD + "}"])).drop("partition")
    rows = rows.drop("message_type").crossJoin(spark.createDataFrame([(t,) for t in texts], "message_type string"))
    lake.write_lake(rows, str(tmp_path / "lake"), "csv")
    got = [r.message_type for r in lake.read_lake(spark, str(tmp_path / "lake"), "csv").collect()]
    assert sorted(got, key=str) == sorted(texts, key=str)


def test_command_line_starts_as_a_file(tmp_path):
    from tickflow import cli

    done = subprocess.run([sys.executable, cli.__file__, "--help"], cwd=tmp_path, capture_output=True, text=True)
    assert done.returncode == 0 and "live-wages" in done.stdout

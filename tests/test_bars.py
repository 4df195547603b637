import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute
from oracle import assert_same, duck
from tickflow import queries as Q
from tickflow import sql_definitions as S
from tickflow.operators import bars

UTC = dt.timezone.utc


def _ticks(spark, rows):
    schema = "offset long, symbol string, timestamp timestamp, last_px double, volume double"
    return spark.createDataFrame(rows, schema)


def _t(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


@pytest.fixture()
def hand_ticks(spark):
    rows = [
        (0, "EX:A", _t("2024-01-01 23:59:00"), 10.0, 1.0),
        (1, "EX:A", _t("2024-01-01 23:59:00"), 11.0, 2.0),
        (2, "EX:B", _t("2024-01-01 23:59:30"), 100.0, 5.0),
        (3, "EX:A", _t("2024-01-01 23:59:59"), 9.0, 0.5),
        (4, "EX:A", _t("2024-01-01 23:59:20"), 12.0, 0.5),
        (5, "EX:A", _t("2024-01-02 00:00:00"), 13.0, 1.0),
        (6, "EX:A", _t("2024-01-02 00:02:10"), 14.0, 1.0),
        # odd rows: a null price and a null volume take no part
        (7, "EX:A", _t("2024-01-02 00:02:20"), None, 1.0),
        (8, "EX:A", _t("2024-01-02 00:02:30"), 99.0, None),
    ]
    return _ticks(spark, rows)


def test_hand_computed_bars(hand_ticks):
    got = [tuple(r) for r in bars.ohlcv_1m(hand_ticks).collect()]
    m = dt.datetime.fromisoformat
    assert got == [
        (m("2024-01-01 23:59:00"), "EX:A", 4.0, 10.0, 12.0, 9.0, 9.0),
        (m("2024-01-01 23:59:00"), "EX:B", 5.0, 100.0, 100.0, 100.0, 100.0),
        (m("2024-01-02 00:00:00"), "EX:A", 1.0, 13.0, 13.0, 13.0, 13.0),
        (m("2024-01-02 00:02:00"), "EX:A", 1.0, 14.0, 14.0, 14.0, 14.0),
    ]


def test_arrival_order_close(hand_ticks):
    first = bars.ohlcv_1m_arrival_order(hand_ticks).first()
    assert (first.open_px, first.close_px) == (10.0, 12.0)


def test_full_tie_takes_smallest_open_largest_close(spark):
    rows = [(1, "EX:A", _t("2024-01-01 10:00:05"), p, 1.0) for p in (5.0, 3.0, 7.0)]
    b = bars.ohlcv_1m(_ticks(spark, rows)).first()
    assert (b.open_px, b.close_px, b.volume) == (3.0, 7.0, 3.0)


def test_wide_bars_align_to_epoch(spark, hand_ticks):
    got = [(r.ts, r.volume) for r in bars.ohlcv(hand_ticks, 5).collect() if r.symbol == "EX:A"]
    assert got == [(dt.datetime(2024, 1, 1, 23, 55), 4.0), (dt.datetime(2024, 1, 2, 0, 0), 2.0)]


def test_width_one_equals_one_minute(spark, sf01):
    t = spark.read.parquet(f"{sf01}/tick_lake.parquet")
    assert bars.ohlcv(t, 1).collect() == bars.ohlcv_1m(t).collect()


def test_exact_volume_sum(spark):
    rows = [(i, "EX:A", _t("2024-01-01 10:00:00"), 1.0, 0.1) for i in range(10)]
    assert bars.ohlcv_1m(_ticks(spark, rows)).first().volume == 1.0


@pytest.mark.parametrize("name", ["ohlcv_1m", "ohlcv_1m_arrival_order", "ohlcv_1m_day_tickers", "ohlcv_5m",
                                  "bars_latest"])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_bars_equal_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(Q, name)(spark, root), duck(root), S.ORACLE_SQL[name])


def test_bar_laws_and_partitioning(spark, odd):
    t = spark.read.parquet(f"{odd}/tick_lake.parquet")
    b = Q.ohlcv_1m(spark, odd)
    assert b.where((F.col("low_px") > F.col("open_px")) | (F.col("close_px") > F.col("high_px"))
                   | (F.col("low_px") > F.col("close_px")) | (F.col("open_px") > F.col("high_px"))).count() == 0
    valid = bars.valid_ticks(t)
    total = valid.agg(F.sum(F.col("volume").cast("decimal(38,18)"))).first()[0]
    assert abs(float(total) - b.agg(F.sum("volume")).first()[0]) < 1e-6
    shuffled = bars.ohlcv_1m(t.repartition(7, "offset").sortWithinPartitions(F.rand(3)))
    assert shuffled.collect() == b.collect()


def test_frame_bars_match_plain_python(spark, sf01):
    import pyarrow.parquet as pq

    rows = []
    for f in pq.read_table(f"{sf01}/trade_frames.parquet").to_pylist():
        ok, _typ, trades = brute.frame_trades(f["frame"])
        for i, e in enumerate((trades or []) if ok else []):
            s, p, t, v, _c = brute.trade_row(e)
            ts = None if t is None else dt.datetime.fromtimestamp(t / 1000, UTC).replace(tzinfo=None)
            rows.append(dict(symbol=s, ts=ts, last_px=p, volume=v, t=t, seq=f["frame_seq"], pos=i))
    want = brute.bars(rows, ("t", "seq", "pos"))
    got = sorted(tuple(r) for r in Q.frame_bars_1m(spark, sf01).collect())
    assert len(got) == len(want)
    assert all(all(brute.close(x, y) for x, y in zip(a, b)) for a, b in zip(got, want))


def test_topic_bars_match_plain_python(spark, odd):
    import pyarrow.parquet as pq

    rows = []
    for r in pq.read_table(f"{odd}/tick_topic.parquet").to_pylist():
        text = None if r["value"] is None else r["value"].decode("utf-8")
        if brute.tick_reason(text) is None:
            d = brute.decode_tick(text, r["timestamp"], r["partition"], r["offset"])
            rows.append(dict(symbol=d[0], last_px=d[1], ts=d[2], volume=d[3], o=r["offset"], p=r["partition"]))
    want = brute.bars(rows, ("ts", "o", "p"))
    got = sorted(tuple(r) for r in Q.topic_bars_1m(spark, odd).collect())
    assert len(got) == len(want)
    assert all(all(brute.close(x, y) for x, y in zip(a, b)) for a, b in zip(got, want))

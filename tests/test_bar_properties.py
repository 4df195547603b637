import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st

import brute
from tickflow.operators import bars

BASE = dt.datetime(2026, 3, 2, 23, 58, tzinfo=dt.timezone.utc)

tick = st.tuples(
    st.sampled_from(["EX:A", "EX:B", None]),
    st.integers(0, 300),                       # seconds after the base minute
    st.sampled_from([1.0, 2.5, 3.0, None]),    # few prices, so full ties happen
    st.sampled_from([0.0, 0.1, 0.12345678, 7.0, None]),
    st.integers(0, 5),                         # few offsets, so ties on offset happen
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(tick, min_size=0, max_size=40))
def test_bars_equal_plain_python(spark, ticks):
    rows = [(o, s, BASE + dt.timedelta(seconds=sec), p, v) for s, sec, p, v, o in ticks]
    df = spark.createDataFrame(rows, "offset long, symbol string, timestamp timestamp, last_px double, volume double")
    got = [tuple(r) for r in bars.ohlcv_1m(df).collect()]
    plain = [dict(symbol=s, ts=(BASE + dt.timedelta(seconds=sec)).replace(tzinfo=None), last_px=p, volume=v, o=o)
             for s, sec, p, v, o in ticks]
    want = brute.bars(plain, ("ts", "o"))
    assert len(got) == len(want)
    assert all(all(brute.close(x, y) for x, y in zip(a, b)) for a, b in zip(got, want))

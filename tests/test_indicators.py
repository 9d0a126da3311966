"""Indicator formulas on small series with known answers."""

import datetime as dt

import pytest

from candlelake.operators import analytics, indicators
from candlelake.plans.refresh import silver_metrics

SILVER_DDL = (
    "ticker string, interval string, ts timestamp_ntz, open double, high double, low double, "
    "close double, volume double"
)


def series(spark, closes, ticker="ABC", interval="1d"):
    start = dt.datetime(2024, 1, 1)
    rows = [
        (ticker, interval, start + dt.timedelta(days=i), c, c, c, c, 1.0) for i, c in enumerate(closes)
    ]
    return spark.createDataFrame(rows, SILVER_DDL)


def values(df, column):
    return [r[column] for r in df.orderBy("ticker", "interval", "ts").collect()]


@pytest.mark.parametrize(
    "closes, sma, rsi",
    [
        ([100, 102, 101, 101, 104, 103], [100, 101, 101, 101, 101.6, 101.833333],
         [100, 100, 66.666667, 66.666667, 83.333333, 71.428571]),
        ([5, 5, 5], [5, 5, 5], [100, 100, 100]),
        ([5, 4, 3], [5, 4.5, 4], [100, 0, 0]),
    ],
)
def test_sma_and_rsi_vectors(spark, closes, sma, rsi):
    out = silver_metrics(series(spark, [float(c) for c in closes]))
    assert values(out, "sma_20") == pytest.approx(sma, abs=1e-6)
    assert values(out, "rsi_14") == pytest.approx(rsi, abs=1e-6)


def test_frame_edges_count_rows(spark):
    closes = [10.0] + [9.0] * 20
    out = silver_metrics(series(spark, closes))
    sma, rsi = values(out, "sma_20"), values(out, "rsi_14")
    assert [sma[i] for i in (15, 16, 19, 20)] == pytest.approx([9.0625, 9.058824, 9.05, 9.0], abs=1e-6)
    assert [rsi[i] for i in (14, 15, 19, 20)] == pytest.approx([0.0, 100.0, 100.0, 100.0], abs=1e-6)


def test_series_never_mix(spark):
    a = series(spark, [1.0, 2.0, 3.0], "AAA")
    b = series(spark, [100.0, 50.0], "BBB")
    out = silver_metrics(a.unionByName(b))
    rows = {(r.ticker, r.ts.day): r for r in out.collect()}
    assert rows[("BBB", 1)].rsi_14 == 100.0 and rows[("BBB", 1)].sma_20 == 100.0
    assert rows[("BBB", 2)].rsi_14 == 0.0


def test_gain_loss_are_zero_on_first_row(spark):
    out = indicators.price_gain_loss(series(spark, [3.0, 1.0, 4.0]))
    rows = out.orderBy("ts").collect()
    assert rows[0].change is None and rows[0].gain == 0.0 and rows[0].loss == 0.0
    assert (rows[1].gain, rows[1].loss) == (0.0, 2.0)
    assert (rows[2].gain, rows[2].loss) == (3.0, 0.0)


def test_pct_change_is_null_after_zero_close(spark):
    out = indicators.pct_change(series(spark, [0.0, 5.0, 10.0]))
    assert values(out, "price_change") == [None, None, pytest.approx(100.0)]


def test_histogram_bins(spark):
    features = series(spark, [0.0] * 4).drop("close").selectExpr(
        "*", "explode(array(0.0D, 1.0D, 5.0D, 10.0D)) as price_change"
    ).dropDuplicates(["price_change"])
    got = {r.bin: r["count"] for r in analytics.return_histogram(features, bins=10).collect()}
    assert got == {1: 1, 2: 1, 6: 1, 10: 1}
    constant = series(spark, [1.0]).selectExpr("*", "2.5D as price_change")
    only = analytics.return_histogram(constant, bins=50).collect()
    assert [(r.bin, r["count"]) for r in only] == [(1, 1)]


def test_preset_in_pandas_equals_native(spark):
    from candlelake.operators.presets import FEATURE_SCHEMA, feature_engineering

    gold = silver_metrics(series(spark, [1.0, 0.0, 2.0, 3.0, 3.0, 1.5]))
    native = analytics.feature_preset(gold, limit=4).orderBy("ts").collect()
    udf = analytics.apply_per_series(gold, feature_engineering, FEATURE_SCHEMA, limit=4).orderBy("ts").collect()
    assert [r.asDict() for r in native] == [r.asDict() for r in udf]
    assert native[0].price_change is None

"""Saved analyses run per series; the analysis source below is made up for the test."""

import datetime as dt

from candlelake.operators.saved import run_saved_analysis, saved_code
from candlelake.plans.refresh import silver_metrics

SILVER_DDL = (
    "ticker string, interval string, ts timestamp_ntz, open double, high double, low double, "
    "close double, volume double"
)

CODE = """
def custom_plot(df):
    df['spread'] = (df['close'] - df['open']) / df['open']
    df['price_change'] = df['close'].pct_change() * 100
    df = df[df['rsi_14'] < 50]
    df['lost'] = 1.0
    return px.line(df, x='ts', y='close')
"""


def gold(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("ABC", "1d", start + dt.timedelta(days=i), 10.0, c, c, c, 1.0) for i, c in enumerate([10.0, 12.0, 11.0])]
    return silver_metrics(spark.createDataFrame(rows, SILVER_DDL))


def test_in_place_columns_are_kept(spark):
    out = run_saved_analysis(gold(spark), 7, CODE).orderBy("ts").collect()
    assert [r.error for r in out] == [None, None, None]
    assert set(out[0].added) == {"spread", "price_change"}
    assert out[0].added["price_change"] is None
    assert abs(out[1].added["price_change"] - 20.0) < 1e-9
    assert abs(out[1].added["spread"] - 0.2) < 1e-9
    assert {r.analysis_id for r in out} == {7}


def test_failures_are_reported_per_series(spark):
    out = run_saved_analysis(gold(spark), 1, "def custom_plot(df):\n    df['x'] = df['missing']\n").collect()
    assert len(out) == 3 and all(r.error.startswith("KeyError") and r.added == {} for r in out)


def test_choose_analysis(spark):
    analyses = spark.createDataFrame([(5, "b"), (3, "a")], "id long, code string")
    assert saved_code(analyses) == (3, "a")
    assert saved_code(analyses, 5) == (5, "b")

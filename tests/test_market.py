"""Backtests, chart intervals, gaps, revisions and peers on small bars made up for the tests."""

import datetime as dt
import math

import pytest

from candlelake.operators.backtest import portfolio_above_sma, trades_above_sma, tuned_sma_periods
from candlelake.operators.charts import chart_intervals
from candlelake.operators.completeness import series_gaps
from candlelake.operators.indicators import sma
from candlelake.operators.peers import nearest_shares
from candlelake.schemas import SILVER_SCHEMA

NAN = float("nan")


def silver(spark, interval, bars):
    """Bars of ticker AAA given as (time, open, high, low, close, volume)."""
    return spark.createDataFrame([("AAA", interval, dt.datetime.fromisoformat(bar[0]), *bar[1:]) for bar in bars], SILVER_SCHEMA)


def test_a_trade_lasts_while_the_close_is_above_its_average(spark):
    closes = [100.0, 102.0, 101.0, 101.0, 104.0, 103.0]
    bars = silver(spark, "1d", [(f"2024-01-0{i + 1}", c, c, c, c, 1.0) for i, c in enumerate(closes)])
    trades = trades_above_sma(sma(bars)).orderBy("entry_ts").collect()
    assert [(t.entry_price, t.exit_price, t.bars) for t in trades] == [(102.0, 101.0, 1), (104.0, None, 2)]
    assert round(trades[0].return_pct, 6) == -0.980392 and trades[1].return_pct is None


def test_a_portfolio_grows_by_the_mean_of_its_positions(spark):
    closes = [100.0, 102.0, 101.0, 101.0, 104.0, 103.0]
    bars = silver(spark, "1d", [(f"2024-01-0{i + 1}", c, c, c, c, 1.0) for i, c in enumerate(closes)])
    alone = portfolio_above_sma(sma(bars)).orderBy("ts").collect()
    assert [day.positions for day in alone] == [0, 0, 1, 0, 0, 1]
    assert (round(alone[-1].equity, 6), alone[-1].drawdown_pct) == (0.980675, -1.932504)
    # BBB doubles on the third day, then falls to 0, after which it is no position.
    other = [(dt.datetime(2024, 1, 1 + i), c) for i, c in enumerate([1.0, 2.0, 4.0, 0.0, 9.0])]
    rows = spark.createDataFrame([("BBB", "1d", ts, c, c, c, c, 1.0) for ts, c in other], SILVER_SCHEMA)
    both = portfolio_above_sma(sma(bars.union(rows))).orderBy("ts").collect()
    assert [day.positions for day in both] == [0, 0, 2, 1, 0, 1]
    assert both[2].return_pct == pytest.approx((1 + 101 / 102 - 1) / 2 * 100) and both[3].drawdown_pct == -100.0
    assert portfolio_above_sma(sma(bars.limit(0))).isEmpty()


def test_averaging_lengths_come_from_past_years(spark):
    def result(closes, length, days):
        """Percent gained over `days` by holding after each close above the mean of the last `length`."""
        grown = 1.0
        for i in days[1:] if days[0] == 0 else days:
            window = closes[max(0, i - length) : i]
            if window[-1] - sum(window) / len(window) > 1e-6:
                grown *= closes[i] / closes[i - 1]
        return (grown - 1) * 100

    days = [dt.datetime(year, month, day) for year in (2021, 2022, 2024) for month in range(1, 13) for day in (3, 17)]
    closes = [round(50 + 9 * math.sin(i / 2.3) + 4 * math.sin(i * 1.7), 1) for i in range(len(days))]
    closes[30] = 0.0
    rows = [("AAA", ts, close) for ts, close in zip(days, closes)] + [("NEW", days[0], 5.0), ("NEW", days[1], 6.0)]
    daily = spark.createDataFrame(rows, "ticker string, ts timestamp_ntz, close double").repartition(3)
    found = tuned_sma_periods(daily, [2, 3, 5, 8]).orderBy("year").collect()
    assert [(row.ticker, row.year) for row in found] == [("AAA", 2022), ("AAA", 2024)]
    for row, begin in zip(found, (24, 48)):
        past = {length: round(result(closes, length, range(begin)), 6) for length in (2, 3, 5, 8)}
        best = max(past, key=lambda length: (past[length], -length))
        assert (row.period, row.past_pct) == (best, pytest.approx(past[best], abs=2e-6))
        assert row.year_pct == pytest.approx(result(closes, best, range(begin, begin + 24)))
    assert found[1].hold_pct == pytest.approx((closes[-1] / closes[47] - 1) * 100)


def test_hours_pass_over_missing_values(spark):
    bars = silver(spark, "1m", [
        ("2024-01-01 10:05:00", None, NAN, 1.0, 2.0, None),
        ("2024-01-01 10:59:00", 3.0, 4.0, None, 3.5, None),
        ("2024-01-01 12:00:00", 5.0, 5.0, 5.0, 5.0, 7.0),
    ])
    hours = chart_intervals(bars).orderBy("ts").collect()
    assert [(h.interval, h.ts.hour, h.open, h.high, h.low, h.close, h.volume, h.bars) for h in hours] == [
        ("1h", 10, 3.0, 4.0, 1.0, 3.5, None, 2), ("1h", 12, 5.0, 5.0, 5.0, 5.0, 7.0, 1)]


def test_gaps_end_at_bars_and_breaks_only(spark):
    bars = silver(spark, "1m", [(f"2024-01-02 {t}", 1.0, 1.0, 1.0, 1.0, 1.0) for t in ["09:00:00", "10:02:30", "10:02:40"]])
    hours = [("10:00:00", "10:03:00"), ("10:03:00", "10:05:00"), ("10:03:00", "10:04:00"), ("11:00:30", "11:02:00"),
             ("12:00:00", "12:00:00"), ("13:00:00", None)]
    sessions = [("AAA", dt.datetime.fromisoformat(f"2024-01-02 {a}"), b and dt.datetime.fromisoformat(f"2024-01-02 {b}"))
                for a, b in hours]
    # Days outside the series, and a ticker without bars, have no gaps.
    sessions += [("AAA", dt.datetime(2024, 1, 3, 10), dt.datetime(2024, 1, 3, 11)), ("BBB", dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3))]
    table = spark.createDataFrame(sessions, "ticker string, opens_at timestamp_ntz, closes_at timestamp_ntz")
    gaps = series_gaps(bars, table).orderBy("gap_start").collect()
    assert [(g.gap_start.strftime("%H:%M"), g.gap_end.strftime("%H:%M"), g.minutes) for g in gaps] == [
        ("10:00", "10:01", 2), ("10:03", "10:04", 2), ("11:01", "11:01", 1)]


def test_peers_are_the_same_however_tickers_are_blocked(spark):
    start, rows = dt.datetime(2024, 1, 1), []
    for n in range(12):
        for day in range(n % 3, 30):
            # The changes of T04 and T11 are all equal, so these two have no correlation with any other.
            rows.append((f"T{n:02d}", start + dt.timedelta(days=day), float((day * (n + 3)) % 7 - 3)))
    changes = spark.createDataFrame(rows, "ticker string, ts timestamp_ntz, price_change double")
    whole = sorted(nearest_shares(changes, k=3).collect())
    assert whole == sorted(nearest_shares(changes, k=3, block_tickers=3).collect())
    assert len(whole) == 30 and not {"T04", "T11"} & {name for r in whole for name in (r.ticker, r.peer)}

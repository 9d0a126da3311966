"""Exponential averages and similar price patterns against plain versions, on prices made up for these tests."""

import datetime as dt

import numpy as np
import pytest

from candlelake.operators import patterns, trends

DAY = dt.datetime(2023, 12, 20)


def bars(closes, ticker="AAA"):
    return [(ticker, "1d", DAY + dt.timedelta(days=i), float(close)) for i, close in enumerate(closes)]


def test_macd_goes_on_over_months(spark):
    rng = np.random.default_rng(5)
    rows = bars(100 + rng.normal(size=100).cumsum()) + bars([100, 102], "BBB")
    silver = spark.createDataFrame(rows, "ticker string, interval string, ts timestamp_ntz, close double").repartition(3)
    found = {(row.ticker, row.ts): row for row in trends.macd(silver).collect()}
    state = {}
    for ticker, _, ts, close in rows:
        fast, slow, signal = state.get(ticker, (close, close, 0.0))
        fast, slow = fast + 2 / 13 * (close - fast), slow + 2 / 27 * (close - slow)
        signal += 0.2 * (fast - slow - signal)
        state[ticker] = fast, slow, signal
        row = found[ticker, ts]
        assert row[3:] == pytest.approx((close, fast, slow, fast - slow, signal, fast - slow - signal), abs=2e-6)
    assert len(found) == 102 and found["BBB", DAY + dt.timedelta(days=1)].macd == 0.159544


def plain_matches(histories, ticker, length, k, ahead):
    """Every stretch of every history in order of its distance, taken while it shares no bar with one before."""

    def shape(part):
        return (part - part.mean()) / part.std()

    own = histories[ticker]
    latest, found = own[-length:], []
    if len(own) < length or np.ptp(latest) == 0:
        return []
    for peer, closes in histories.items():
        for start in range(len(closes) - length + 1):
            part = closes[start : start + length]
            if np.ptp(part) > 0:
                found.append((round(float(np.linalg.norm(shape(part) - shape(latest))), 6), peer, start))
    taken = [(None, ticker, len(own) - length)]
    for match in sorted(found):
        if len(taken) <= k and all(match[1] != t[1] or abs(match[2] - t[2]) >= length for t in taken):
            taken.append(match)
    rows = []
    for rank, (distance, peer, start) in enumerate(taken[1:], 1):
        closes, end = histories[peer], start + length - 1
        later = end + ahead
        pct = (closes[later] / closes[end] - 1) * 100 if later < len(closes) and closes[end] else None
        rows.append((ticker, rank, peer, DAY + dt.timedelta(days=start), DAY + dt.timedelta(days=end), distance, pct))
    return rows


@pytest.mark.parametrize("block_tickers", [2, 400])
def test_patterns_equal_a_full_search(spark, block_tickers):
    rng = np.random.default_rng(3)
    histories = {name: np.round(50 + rng.normal(size=size).cumsum(), 1) for name, size in zip("ABCDEFG", [90, 70, 41, 12, 11, 60, 60])}
    histories["B"][20:32] = histories["A"][-12:] * 2 + 1
    histories["C"][5:] = 7.0
    histories["F"] = histories["G"].copy()
    histories["G"][30] = 0.0
    rows = [(t, ts, close) for name, closes in histories.items() for t, _, ts, close in bars(closes, name)]
    daily = spark.createDataFrame(rows, "ticker string, ts timestamp_ntz, close double").repartition(3)
    found = patterns.similar_patterns(daily, length=12, k=4, ahead=3, block_tickers=block_tickers)
    expected = [row for ticker in histories for row in plain_matches(histories, ticker, 12, 4, 3)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert found.where("ticker = 'A' AND rank = 1").first().peer == "B"
    assert patterns.similar_patterns(daily.limit(0)).isEmpty()

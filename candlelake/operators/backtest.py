"""Backtests of trading rules on stored indicators."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.numbers import safe_pct_change
from candlelake.operators.indicators import series_window
from candlelake.schemas import SERIES_KEY
from candlelake.workspace import ship_package

#: A close counts as above its average only by more than this, so that rounding opens no trade.
MARGIN = 1e-6


def above_sma(margin: float) -> Column:
    """Whether a bar closes above its SMA-20, and is therefore held."""
    return F.coalesce(F.col("close") - F.col("sma_20") > margin, F.lit(False))


def trades_above_sma(gold: DataFrame, margin: float = MARGIN) -> DataFrame:
    """Trades of the rule "hold while the close is above its SMA-20", one row per trade.

    A trade is entered at the close of the first bar above the average and left at the close of the
    first bar that is not; a trade still open at the end of its series has no exit. Costs are
    ignored. Trades are numbered in the series' own window and grouped by series and number, which
    needs no shuffle beyond that of the window.
    """
    series = series_window()
    entered = F.col("_held") & ~F.lag("_held", 1, False).over(series)
    left_at = F.when(~F.col("_held"), F.col("ts"))
    trades = (
        gold.select(*SERIES_KEY, "ts", "close", above_sma(margin).alias("_held"))
        .withColumn("_entered", entered.cast("int"))
        .withColumn("_trade", F.sum("_entered").over(series))
        .filter(F.col("_trade") > 0)
        .groupBy(*SERIES_KEY, "_trade")
        .agg(
            F.min("ts").alias("entry_ts"),
            F.min_by("close", "ts").alias("entry_price"),
            F.min(left_at).alias("exit_ts"),
            F.min_by("close", left_at).alias("exit_price"),
            F.count_if("_held").alias("bars"),
        )
    )
    change = safe_pct_change(F.col("exit_price"), F.col("entry_price"))
    return trades.drop("_trade").withColumn("return_pct", change)


def portfolio_above_sma(gold: DataFrame, margin: float = MARGIN) -> DataFrame:
    """All series held by the rule "hold while the close is above its SMA-20", in equal parts, one row per bar time.

    A series is a position where its bar before was held; after a close of 0 it is none. ``equity``
    is what 1 has grown to, ``drawdown_pct`` its distance from the highest value so far. Costs are
    ignored. Positions are summed up per bar time first. Only these sums, one row per trading day for daily
    bars however many shares there are, are read in order by one task.
    """
    series = series_window()
    before = F.lag("close").over(series)
    was_held = F.lag(above_sma(margin), 1, False).over(series)
    change = F.when(was_held & (before != 0), F.try_divide(F.col("close"), before) - 1)
    days = gold.select("ts", change.alias("change")).groupBy("ts").agg(
        F.count("change").alias("positions"), (F.coalesce(F.avg("change"), F.lit(0.0)) * 100).alias("return_pct")
    )
    so_far = Window.orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grown = days.withColumn("equity", F.product(1 + F.col("return_pct") / 100).over(so_far))
    highest = F.greatest(F.max("equity").over(so_far), F.lit(1.0))
    return grown.withColumn("drawdown_pct", F.round((F.col("equity") / highest - 1) * 100, 6))


def tuned_sma_periods(daily: DataFrame, periods: Iterable[int] = range(5, 201), margin: float = MARGIN) -> DataFrame:
    """For each share and year, the averaging length that did best in all years before, and its result.

    ``past_pct`` is what holding the share above its average of that length had gained by the end
    of the year before, ``year_pct`` what it gained in the year, ``hold_pct`` what holding the share
    throughout gained. Equal results go to the shortest length. A share's first year has no past and no row.
    Changes after a close of 0 are left out. A task holds the daily closes of one share, which the
    calendar bounds, and one row of them for each length.
    """
    ship_package(daily.sparkSession)
    lengths = np.array(sorted(set(periods)))

    def tune(bars: pd.DataFrame) -> pd.DataFrame:
        bars = bars.sort_values("ts")
        closes, years = bars["close"].reset_index(drop=True), bars["year"].to_numpy()
        before = closes.shift()
        growth = (closes / before.where(before != 0)).fillna(1.0).to_numpy()
        above = [closes - closes.rolling(length, min_periods=1).mean() > margin for length in lengths]
        held = np.vstack([*above, np.ones(len(closes), bool)])
        was_held = np.roll(held, 1, axis=1)
        begins = np.flatnonzero(np.diff(years, prepend=years[0] - 1))
        by_year = np.multiply.reduceat(np.where(was_held, growth, 1.0), begins, axis=1)
        past = np.round((np.cumprod(by_year[:-1], axis=1)[:, :-1] - 1) * 100, 6)
        best, later = past.argmax(axis=0), np.arange(1, len(begins))
        return pd.DataFrame(
            {
                "ticker": bars["ticker"].iloc[0],
                "year": years[begins[1:]],
                "period": lengths[best],
                "past_pct": past[best, later - 1],
                "year_pct": (by_year[best, later] - 1) * 100,
                "hold_pct": (by_year[-1, 1:] - 1) * 100,
            }
        )

    return daily.select("ticker", "ts", F.year("ts").alias("year"), "close").groupBy("ticker").applyInPandas(
        tune, "ticker string, year int, period int, past_pct double, year_pct double, hold_pct double"
    )

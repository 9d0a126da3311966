"""Per-series indicators: SMA, gain and loss, their rolling means, RSI and percent change.

A series is (ticker, interval) ordered by ``ts``. Frames count rows, not time, so nights,
weekends and gaps are ignored, and series never mix. Every indicator uses the same window
specification, so Spark plans one shuffle and one sort for all of them.

A series holds at most one bar per bar time (Silver is de-duplicated on the full key), so a
minute series grows by at most 527,040 rows a year however many copies Bronze holds; one
series per window partition therefore stays bounded at any lake size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlelake.functions.numbers import safe_pct_change
from candlelake.schemas import SERIES_KEY

SMA_PERIOD = 20
RSI_PERIOD = 14


def series_window(within: tuple[str, ...] = ()) -> WindowSpec:
    """Rows of one series in time order; ``within`` splits a series into further parts."""
    return Window.partitionBy(*SERIES_KEY, *within).orderBy("ts")


def trailing(period: int, within: tuple[str, ...] = ()) -> WindowSpec:
    """The current row and up to ``period - 1`` rows before it in the same series."""
    return series_window(within).rowsBetween(-(period - 1), Window.currentRow)


def sma(df: DataFrame, period: int = SMA_PERIOD, name: str = "sma_20", within: tuple[str, ...] = ()) -> DataFrame:
    """Mean close over a trailing frame; the first rows average what exists so far."""
    return df.withColumn(name, F.avg("close").over(trailing(period, within)))


def price_gain_loss(df: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """``change`` from the previous close, split into ``gain`` and ``loss`` (0 on row one)."""
    change = F.col("close") - F.lag("close").over(series_window(within))
    return (
        df.withColumn("change", change)
        .withColumn("gain", F.when(F.col("change") > 0, F.col("change")).otherwise(F.lit(0.0)))
        .withColumn("loss", F.when(F.col("change") < 0, -F.col("change")).otherwise(F.lit(0.0)))
    )


def avg_gain_loss(df: DataFrame, period: int = RSI_PERIOD, within: tuple[str, ...] = ()) -> DataFrame:
    """Plain (not exponentially smoothed) means of gain and loss over a trailing frame."""
    if "gain" not in df.columns:
        df = price_gain_loss(df, within)
    frame = trailing(period, within)
    return df.withColumn("avg_gain", F.avg("gain").over(frame)).withColumn(
        "avg_loss", F.avg("loss").over(frame)
    )


def rsi(df: DataFrame, period: int = RSI_PERIOD, name: str = "rsi_14", within: tuple[str, ...] = ()) -> DataFrame:
    """RSI from the plain means: 100 when there is no loss, else ``100 - 100 / (1 + RS)``."""
    if "avg_gain" not in df.columns:
        df = avg_gain_loss(df, period, within)
    ratio = F.try_divide(F.col("avg_gain"), F.col("avg_loss"))
    value = F.when(F.col("avg_loss") == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) - F.try_divide(F.lit(100.0), F.lit(1.0) + ratio)
    )
    return df.withColumn(name, F.coalesce(value, F.lit(50.0)))


def add_indicators(
    silver: DataFrame,
    sma_period: int = SMA_PERIOD,
    rsi_period: int = RSI_PERIOD,
    within: tuple[str, ...] = (),
) -> DataFrame:
    """Silver bars plus ``sma_20`` and ``rsi_14``, without the intermediate columns."""
    columns = silver.columns
    return (
        silver.transform(sma, sma_period, "sma_20", within)
        .transform(rsi, rsi_period, "rsi_14", within)
        .select(*columns, "sma_20", "rsi_14")
    )


def pct_change(df: DataFrame, name: str = "price_change") -> DataFrame:
    """Percent change of close from the previous bar of the series; NULL on the first bar."""
    previous = F.lag("close").over(series_window())
    return df.withColumn(name, safe_pct_change(F.col("close"), previous))


def bar_range(df: DataFrame, name: str = "volatility") -> DataFrame:
    """A single bar's range, ``high - low`` (NULL when either is NULL)."""
    return df.withColumn(name, F.col("high") - F.col("low"))

"""Longer chart intervals, derived from the two that are downloaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlelake.operators.indicators import add_indicators
from candlelake.schemas import DAILY, MINUTE

HOURLY, WEEKLY = "1h", "1w"


def present(value: Column) -> Column:
    """The value, or NULL when it is not a number."""
    return F.when(~F.isnan(value), value)


def hour_start(ts: Column) -> Column:
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def week_start(ts: Column) -> Column:
    """Midnight of the week's Monday."""
    return F.trunc(F.to_date(ts), "week").cast("timestamp_ntz")


def chart_intervals(silver: DataFrame) -> DataFrame:
    """Hourly candles from minute bars and weekly ones from daily bars, with SMA-20 and RSI-14.

    Missing prices and volumes are passed over, and a column that every bar of a group lacks is
    NULL. Hours and weeks without bars give no row; those at the edge of the data are kept. Bars are
    combined on the map side, so only candles are shuffled into series for the indicators.
    """
    minute = F.col("interval") == MINUTE
    opened = present(F.col("open"))
    candles = (
        silver.filter(F.col("interval").isin(MINUTE, DAILY))
        .groupBy(
            "ticker",
            F.when(minute, F.lit(HOURLY)).otherwise(F.lit(WEEKLY)).alias("interval"),
            F.when(minute, hour_start(F.col("ts"))).otherwise(week_start(F.col("ts"))).alias("ts"),
        )
        .agg(
            F.min_by(opened, F.when(opened.isNotNull(), F.col("ts"))).alias("open"),
            F.max(present(F.col("high"))).alias("high"),
            F.min(present(F.col("low"))).alias("low"),
            F.max_by("close", "ts").alias("close"),
            F.sum(present(F.col("volume"))).alias("volume"),
            F.count(F.lit(1)).alias("bars"),
        )
    )
    return add_indicators(candles).select(
        "ticker", "interval", "ts", "open", "high", "low", "close", "volume", "sma_20", "rsi_14", "bars"
    )

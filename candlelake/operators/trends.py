"""Exponential averages and the MACD lines over whole series.

An exponential average depends on every bar before it, so it cannot be cut into windows. It is a
linear recurrence, though: what a stretch of bars does to the averages that enter it is known
without them. Each month of a series is summed up on its own, the summaries are chained (one row a
month), and every month is then smoothed from the averages that the one before it ends with. No
task holds more than a month of one series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.schemas import SERIES_KEY
from candlelake.workspace import ship_package

MONTH_KEY = [*SERIES_KEY, "month"]
#: The averages that a month starts from or ends with.
STATE = ["state_fast", "state_slow", "state_signal"]


def smoothed(values: np.ndarray, length: int, start: float) -> np.ndarray:
    """The exponential average after each value, going on from ``start``."""
    return pd.Series(np.append(start, values)).ewm(alpha=2 / (length + 1), adjust=False).mean().to_numpy()[1:]


def lines(closes: np.ndarray, lengths: tuple[int, int, int], state: np.ndarray) -> np.ndarray:
    """Fast average, slow average and signal after each close, one row for each of the three."""
    fast, slow = (smoothed(closes, length, start) for length, start in zip(lengths[:2], state))
    return np.stack([fast, slow, smoothed(fast - slow, lengths[2], state[2])])


def carried(lengths: tuple[int, int, int], bars: int) -> np.ndarray:
    """What is left of the three averages after ``bars`` closes, as a matrix over their values before."""
    fast, slow, signal = (1 - 2 / (length + 1) for length in lengths)
    step = np.array([[fast, 0, 0], [0, slow, 0], [(1 - signal) * fast, (signal - 1) * slow, signal]])
    return np.linalg.matrix_power(step, bars)


def macd(silver: DataFrame, fast: int = 12, slow: int = 26, smooth: int = 9) -> DataFrame:
    """Each bar's close with two exponential averages, their difference (MACD), its average and the rest.

    A series starts with its first close as both averages, so there are no NULLs. Silver is read
    twice, only the columns needed.
    """
    ship_package(silver.sparkSession)
    lengths = (fast, slow, smooth)
    bars = silver.select(*SERIES_KEY, "ts", "close", F.trunc("ts", "month").alias("month"))

    def summary(month: pd.DataFrame) -> pd.DataFrame:
        closes = month.sort_values("ts")["close"].to_numpy()
        ends = lines(closes, lengths, np.zeros(3))[:, -1]
        return month[MONTH_KEY].head(1).assign(bars=len(closes), first_close=closes[0], **dict(zip(STATE, ends)))

    def chain(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month")
        first, starts = months["first_close"].iloc[0], []
        state = np.array([first, first, 0.0])
        for count, ends in zip(months["bars"], months[STATE].to_numpy()):
            starts.append(state)
            state = carried(lengths, count) @ state + ends
        return months[MONTH_KEY].assign(**dict(zip(STATE, np.array(starts).T)))

    def smooth_month(month: pd.DataFrame) -> pd.DataFrame:
        month = month.sort_values("ts")
        found = lines(month["close"].to_numpy(), lengths, month[STATE].iloc[0].to_numpy(float))
        return month[[*SERIES_KEY, "ts", "close"]].assign(fast=found[0], slow=found[1], signal=found[2])

    state_schema = ", ".join(f"{name} double" for name in STATE)
    key_schema = "ticker string, interval string, month date"
    summaries = bars.groupBy(*MONTH_KEY).applyInPandas(summary, f"{key_schema}, bars long, first_close double, {state_schema}")
    starts = summaries.groupBy(*SERIES_KEY).applyInPandas(chain, f"{key_schema}, {state_schema}")
    found = bars.join(starts, MONTH_KEY).groupBy(*MONTH_KEY).applyInPandas(
        smooth_month, "ticker string, interval string, ts timestamp_ntz, close double, fast double, slow double, signal double"
    )
    difference = F.col("fast") - F.col("slow")
    return found.select(
        *SERIES_KEY,
        "ts",
        "close",
        F.col("fast").alias(f"ema_{fast}"),
        F.col("slow").alias(f"ema_{slow}"),
        F.round(difference, 6).alias("macd"),
        F.round("signal", 6).alias("signal"),
        F.round(difference - F.col("signal"), 6).alias("histogram"),
    )

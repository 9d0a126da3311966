"""Hourly candles kept current while minute bars land, often months after their time.

Bars may change an hour's candle until ``delay`` after the hour has ended; what lands later is only
counted. Spark's state store holds the bars of every day that can still change, one entry per ticker
and day. Its watermark follows the landing times, and a day whose delay is over leaves the store.

Each batch adds the candles it changed to a log of updates, in a folder of its own that a repeated
batch replaces. Readers take the newest candle of an hour and add up its late rows, so neither a
restart nor the way bars fall into batches shows in the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlelake.operators.charts import hour_start
from candlelake.operators.clean import SURVIVOR_ORDER
from candlelake.workspace import path_exists, ship_package

DELAY = "60 days"
#: Rows may land this much out of order, and clocks may change, before Spark takes them for lost.
SLACK = "1 day"
PRICES = ["open", "high", "low", "close", "volume"]
UPDATE_SCHEMA = "ticker string, ts timestamp_ntz, open double, high double, low double, close double, volume double, bars long, late_rows long"
#: A bar in the store: the second of its day, then its values from the last to the first that decides between copies.
BAR = ["second", *reversed(SURVIVOR_ORDER)]


def comparable(value: Column) -> Column:
    """Missing values at the ends of the order that decides between copies: NULL lowest, NaN highest."""
    return F.when(value.isNull(), F.lit(float("-inf"))).when(F.isnan(value), F.lit(float("inf"))).otherwise(value)


def candle(bars: np.ndarray) -> dict[str, float | int]:
    """The candle of an hour's bars in order of time; NaN where all bars lack a value."""
    values = dict(zip(BAR, np.where(np.isfinite(bars), bars, np.nan).T))
    known = {name: values[name][~np.isnan(values[name])] for name in PRICES}
    pick = {"open": lambda x: x[0], "high": np.max, "low": np.min, "close": lambda x: x[-1], "volume": np.sum}
    return {name: pick[name](known[name]) if len(known[name]) else np.nan for name in PRICES} | {"bars": len(bars)}


def update_day(key: tuple, parts: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add new bars to a day's; for every hour with new rows give its candle, if any was in time, and its late rows."""
    if state.hasTimedOut:
        state.remove()
        return
    rows = pd.concat(parts)
    late, hours = rows["late"].to_numpy(bool), rows["second"].to_numpy() // 3600
    candles = {}
    if not late.all():
        before = np.frombuffer(state.get[0] if state.exists else b"").reshape(-1, len(BAR))
        bars = np.concatenate([before, rows.loc[~late, BAR].to_numpy(float)])
        bars = bars[np.lexsort(bars.T[[*range(1, len(BAR)), 0]])]
        bars = bars[np.append(bars[1:, 0] != bars[:-1, 0], True)]
        state.update((bars.tobytes(),))
        candles = {hour: candle(bars[bars[:, 0] // 3600 == hour]) for hour in np.unique(hours[~late])}
    if state.exists:
        # Every call clears the day's timeout.
        expires = int(rows["expires"].iloc[0])
        if expires > state.getCurrentWatermarkMs():
            state.setTimeoutTimestamp(expires)
        else:
            state.remove()
    missing = dict.fromkeys([*PRICES, "bars"])
    updates = [
        {"ticker": key[0], "ts": pd.Timestamp(key[1]) + pd.Timedelta(hours=hour), **candles.get(hour, missing), "late_rows": late[hours == hour].sum()}
        for hour in np.unique(hours)
    ]
    yield pd.DataFrame(updates).astype({"bars": "Int64"})


def candle_updates(bars: DataFrame, delay: str = DELAY) -> DataFrame:
    """The stream of changed candles from a stream of complete minute bars with ``landed_at``."""
    wait = F.expr(f"INTERVAL {delay}")
    day = F.to_date("ts")
    day_end = F.date_add(day, 1).cast("timestamp_ntz") + wait
    rows = bars.select(
        "ticker",
        day.alias("day"),
        (F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")).cast("double").alias("second"),
        *[comparable(F.col(name)).alias(name) for name in PRICES],
        (F.col("landed_at") > hour_start(F.col("ts")) + F.expr("INTERVAL 1 HOUR") + wait).alias("late"),
        F.unix_millis(day_end.cast("timestamp") + F.expr(f"INTERVAL {SLACK}")).alias("expires"),
        F.col("landed_at").cast("timestamp").alias("landed"),
    )
    days = rows.withWatermark("landed", SLACK).groupBy("ticker", "day")
    return days.applyInPandasWithState(update_day, UPDATE_SCHEMA, "bars binary", "update", GroupStateTimeout.EventTimeTimeout)


def live_hourly_candles(
    bars: DataFrame, log: str, checkpoint: str, delay: str = DELAY, available_now: bool = True
) -> StreamingQuery:
    """Start keeping the candles of a stream of minute bars, which arrive in order of ``landed_at``."""
    ship_package(bars.sparkSession)

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    writer = candle_updates(bars, delay).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_candles(spark: SparkSession, log: str) -> DataFrame:
    """One row per ticker and hour: the newest candle, its number of bars, and how many rows came late."""
    if not path_exists(spark, log):
        return spark.createDataFrame([], UPDATE_SCHEMA)
    updates = spark.read.schema(f"{UPDATE_SCHEMA}, batch long").parquet(log)
    newest = F.max_by(F.struct(*PRICES, "bars"), F.when(F.col("bars").isNotNull(), F.col("batch")))
    hours = updates.groupBy("ticker", "ts").agg(newest.alias("newest"), F.sum("late_rows").alias("late_rows"))
    return hours.select(
        "ticker", "ts", *[f"newest.{name}" for name in PRICES], F.coalesce("newest.bars", F.lit(0)).alias("bars"), "late_rows"
    )

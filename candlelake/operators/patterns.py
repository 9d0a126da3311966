"""Stretches of price history that look like what a share does now.

A stretch is a number of consecutive daily closes, and its shape is what remains without its level
and its size. The latest stretch of every share is compared with every stretch of all histories.
Blocks of shares meet block by block, and the distances of a history to all latest stretches of a
block come from one matrix product. It leaves few stretches that may be among the nearest, whose
distances are then computed in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.numbers import safe_pct_change
from candlelake.workspace import ship_package

#: Shares whose latest stretches, and whose histories, meet in one task.
BLOCK_TICKERS = 400
#: How far a distance from a matrix product may be off.
MARGIN = 1e-5
MATCH_SCHEMA = "ticker string, peer string, start int, distance double"


def shapes(stretches: np.ndarray) -> np.ndarray:
    """Each row less its mean, over its standard deviation; NaN where all values are equal."""
    centred = stretches - stretches.mean(axis=1, keepdims=True)
    spread = np.where(np.ptp(stretches, axis=1) > 0, stretches.std(axis=1), np.nan)
    return centred / spread[:, None]


def apart(starts: np.ndarray, length: int, k: int) -> list[int]:
    """Positions of the first ``k`` starts whose stretches share no bar with an earlier one taken."""
    taken: list[int] = []
    for at, start in enumerate(starts):
        if all(abs(start - starts[other]) >= length for other in taken):
            taken.append(at)
            if len(taken) == k:
                break
    return taken


def closest_in_block(latest: pd.DataFrame, histories: pd.DataFrame, length: int, k: int) -> pd.DataFrame:
    """The ``k`` nearest separate stretches in one block of histories, for each latest stretch."""
    columns = ["ticker", "peer", "start", "distance"]
    if latest.empty or histories.empty:
        return pd.DataFrame([], columns=columns, dtype=object)
    wanted, tickers = shapes(np.stack(latest["closes"])), latest["ticker"].to_numpy()
    best: list[list[tuple[float, str, int]]] = [[] for _ in tickers]
    #: The distance that a stretch must not exceed to be among the nearest of each share.
    limit = np.where(np.isnan(wanted[:, 0]), -np.inf, np.inf)
    for peer, closes in zip(histories["ticker"], histories["closes"]):
        found = shapes(np.lib.stride_tricks.sliding_window_view(np.asarray(closes, float), length))
        rough = np.sqrt(np.maximum(2 * length - 2 * np.nan_to_num(wanted) @ np.nan_to_num(found).T, 0))
        rough[:, np.isnan(found[:, 0])] = np.inf
        own = tickers == peer
        rough[own, max(len(found) - length, 0) :] = np.inf
        near = (rough <= limit[:, None] + MARGIN) & np.isfinite(rough)
        for row in np.flatnonzero(near.any(axis=1)):
            starts = np.flatnonzero(near[row])
            distances = np.round(np.sqrt(((found[starts] - wanted[row]) ** 2).sum(axis=1)), 6)
            order = np.lexsort((starts, distances))
            starts, distances = starts[order], distances[order]
            new = [(float(distances[at]), peer, int(starts[at])) for at in apart(starts, length, k)]
            best[row] = sorted(best[row] + new)[:k]
            if len(best[row]) == k:
                limit[row] = best[row][-1][0]
    rows = [(ticker, peer, start, distance) for ticker, found in zip(tickers, best) for distance, peer, start in found]
    return pd.DataFrame(rows, columns=columns, dtype=object)


def similar_patterns(
    daily: DataFrame, length: int = 20, k: int = 10, ahead: int = 5, block_tickers: int = BLOCK_TICKERS
) -> DataFrame:
    """For every share the ``k`` stretches of any history most like its latest one, and what followed.

    ``daily`` has ``ticker, ts, close``, one row per share and day. Matches of a share share no bar
    with each other or with its latest stretch. Of equal distances (to 6 decimals) the first by
    ticker and time counts. ``next_pct`` is the percent change of the close over the ``ahead`` bars
    after a match. A history has at most one bar a day, so it fits in one row.
    """
    ship_package(daily.sparkSession)
    bars = F.array_sort(F.collect_list(F.struct("ts", "close")))
    histories = daily.groupBy("ticker").agg(bars.alias("bars")).where(F.size("bars") >= length)
    blocks = 1 + daily.select("ticker").distinct().count() // block_tickers
    block = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    closes = F.col("bars.close")
    latest = histories.select("ticker", F.slice(closes, -length, length).alias("closes"), block.alias("own"))
    latest = latest.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    peers = histories.select("ticker", closes.alias("closes"), block.alias("other"))
    peers = peers.withColumn("own", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def closest(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        return closest_in_block(own, other, length, k)

    met = latest.groupBy("own", "other").cogroup(peers.groupBy("own", "other")).applyInPandas(closest, MATCH_SCHEMA)
    order = Window.partitionBy("ticker").orderBy("distance", "peer", "start")
    nearest = met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    bar = lambda after: F.get("bars", F.col("start") + after)
    end = length - 1
    return nearest.join(histories.select(F.col("ticker").alias("peer"), "bars"), "peer").select(
        "ticker",
        "rank",
        "peer",
        bar(0)["ts"].alias("start_ts"),
        bar(end)["ts"].alias("end_ts"),
        "distance",
        safe_pct_change(bar(end + ahead)["close"], bar(end)["close"]).alias("next_pct"),
    )

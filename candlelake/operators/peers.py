"""Which shares move alike: correlations of daily returns between all tickers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.workspace import ship_package

#: Tickers compared at once in one task: two such blocks of a few thousand days take some tens of MB.
BLOCK_TICKERS = 400
PEER_SCHEMA = "ticker string, peer string, correlation double, days long"


def returns_matrix(block: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns by ticker and day, less each ticker's mean, with 0 where there is none; and where there is one."""
    values, known = np.zeros((len(block), len(days))), np.zeros((len(block), len(days)))
    for row, (dates, changes) in enumerate(zip(block["dates"], block["changes"], strict=True)):
        at = np.searchsorted(days, dates)
        values[row, at] = changes - np.mean(changes)
        known[row, at] = 1.0
    return values, known


def correlations(x: np.ndarray, has_x: np.ndarray, y: np.ndarray, has_y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's coefficient of every row of ``x`` with every row of ``y`` over common days, and their number.

    NaN where one side does not vary over the common days.
    """
    days = has_x @ has_y.T
    count = np.maximum(days, 1)
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    squares_x, squares_y = (x * x) @ has_y.T, has_x @ (y * y).T
    spread_x, spread_y = squares_x - sum_x**2 / count, squares_y - sum_y**2 / count
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (x @ y.T - sum_x * sum_y / count) / np.sqrt(spread_x * spread_y)
    # Where nearly all of a sum of squares cancels, sums over whole rows are too coarse.
    coarse = (spread_x <= 1e-6 * squares_x) | (spread_y <= 1e-6 * squares_y)
    for i, j in np.argwhere(coarse):
        common = (has_x[i] > 0) & (has_y[j] > 0)
        a, b = x[i, common], y[j, common]
        varied = len(a) > 1 and np.ptp(a) > 0 and np.ptp(b) > 0
        found[i, j] = np.corrcoef(a, b)[0, 1] if varied else np.nan
    return np.clip(found, -1.0, 1.0), days


def closest_in_block(pair: pd.DataFrame, k: int, min_days: int) -> pd.DataFrame:
    """The ``k`` closest peers that one block of tickers has in another."""
    own, other = pair[~pair["is_peer"]], pair[pair["is_peer"]]
    days = np.unique(np.concatenate([*pair["dates"]]))
    found, common = correlations(*returns_matrix(own, days), *returns_matrix(other, days))
    found, peers = np.round(found, 9), other["ticker"].to_numpy()
    parts = []
    for row, ticker in enumerate(own["ticker"]):
        usable = np.flatnonzero((common[row] >= min_days) & ~np.isnan(found[row]) & (peers != ticker))
        best = sorted(usable, key=lambda at: (-found[row, at], peers[at]))[:k]
        parts.append(pd.DataFrame({"ticker": ticker, "peer": peers[best], "correlation": found[row, best], "days": common[row, best]}))
    return pd.concat(parts) if parts else pd.DataFrame(columns=["ticker", "peer", "correlation", "days"])


def nearest_shares(changes: DataFrame, k: int = 10, min_days: int = 20, block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """For every ticker the ``k`` others whose daily changes correlate most with its own.

    ``changes`` has ``ticker, ts, price_change``. Every ticker is compared with every other, over the
    bar times that both have, block by block with matrix products; each block passes on only ``k`` peers per
    ticker, so pairs are never rows. Correlations are rounded to 9 decimals; ties go by ticker.
    """
    ship_package(changes.sparkSession)
    second = F.unix_date(F.to_date("ts")) * F.lit(86400).cast("long") + F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
    day = F.struct(second.alias("date"), F.col("price_change").alias("change"))
    histories = (
        changes.filter(F.col("price_change").isNotNull())
        .groupBy("ticker")
        .agg(F.array_sort(F.collect_list(day)).alias("_days"))
        .select("ticker", F.col("_days.date").alias("dates"), F.col("_days.change").alias("changes"))
    )
    blocks = 1 + changes.select("ticker").distinct().count() // block_tickers
    block = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = histories.select("*", F.lit(False).alias("is_peer"), block.alias("own"), others.alias("other"))
    peer = histories.select("*", F.lit(True).alias("is_peer"), others.alias("own"), block.alias("other"))

    def nearest(pair: pd.DataFrame) -> pd.DataFrame:
        return closest_in_block(pair, k, min_days)

    found = own.unionByName(peer).groupBy("own", "other").applyInPandas(nearest, PEER_SCHEMA)
    ranking = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer")
    return (
        found.withColumn("rank", F.row_number().over(ranking))
        .filter(F.col("rank") <= k)
        .select("ticker", "peer", "rank", "correlation", "days")
    )

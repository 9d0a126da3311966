"""Bronze to Silver cleaning: lineage, typing, dropping unusable bars and de-duplication.

Each function takes and returns a DataFrame, so a pipeline is one ``transform`` chain that
Catalyst can prune and push down as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlelake.functions.lineage import (
    FOLDER_LAYOUT_PATTERN,
    NAMED_LAYOUT_PATTERN,
    is_json_file,
    path_interval,
    path_place,
    path_ticker,
    place_names,
)
from candlelake.functions.times import bar_time
from candlelake.schemas import CANDLE_KEY, SILVER_COLUMNS

# Survivor order among bars that share a key: highest volume, then close, high, low and open.
SURVIVOR_ORDER = ["volume", "close", "high", "low", "open"]


def with_lineage(
    bronze: DataFrame,
    path_column: str = "file_path",
    named_pattern: str = NAMED_LAYOUT_PATTERN,
    folder_pattern: str = FOLDER_LAYOUT_PATTERN,
) -> DataFrame:
    """Add ``ticker`` and ``interval`` taken from each row's file path (NULL when unparsable)."""
    path = F.col(path_column)
    if (named_pattern, folder_pattern) == (NAMED_LAYOUT_PATTERN, FOLDER_LAYOUT_PATTERN):
        # Searching the path costs more than reading the row, so both columns share one search.
        ticker, interval = place_names(F.col("_place"))
        placed = bronze.withColumn("_place", path_place(path))
        return placed.withColumns({"ticker": ticker, "interval": interval}).drop("_place")
    return bronze.withColumn(
        "ticker", path_ticker(path, named_pattern, folder_pattern)
    ).withColumn("interval", path_interval(path, named_pattern, folder_pattern))


def json_rows(bronze: DataFrame, path_column: str = "file_path") -> DataFrame:
    """Keep only rows read from ``.json`` files; notes and other files are not bar data."""
    return bronze.filter(is_json_file(F.col(path_column)))


def cast_candles(bronze: DataFrame, path_column: str = "file_path", keep: Iterable[str] = ()) -> DataFrame:
    """Type Bronze rows: one row per ``.json`` row with ticker, interval, ts and OHLCV.

    ``ts`` is the parsed bar start, NULL when malformed. ``value`` and ``end`` are dropped;
    prices are copied unchanged, NULL and NaN included. Nothing else is dropped here. Columns
    named in ``keep`` follow unchanged.
    """
    return (
        bronze.transform(json_rows, path_column)
        .transform(with_lineage, path_column)
        .select(
            "ticker",
            "interval",
            bar_time(F.col("begin")).alias("ts"),
            "open",
            "high",
            "low",
            "close",
            "volume",
            *keep,
        )
    )


def usable_close(close: Column) -> Column:
    return close.isNotNull() & ~F.isnan(close)


def drop_incomplete(typed: DataFrame) -> DataFrame:
    """Drop bars without ticker, interval or ts, or with a NULL or NaN close.

    Missing open, high, low or volume is allowed and kept.
    """
    return typed.filter(complete(typed))


def dedup_candles(candles: DataFrame) -> DataFrame:
    """One bar per (ticker, interval, ts): the highest volume, then close, high, low, open.

    The survivor is the maximum of a struct of those fields. Spark orders a NULL field below
    any value, so NULLs lose at every step, and the result does not depend on input order.
    Written as an aggregate rather than a ranking window, it combines repeated rows on the
    map side before the shuffle, so a ticker that arrives in many copies costs little network
    and no single task ever holds a whole hot ticker.
    """
    best = F.max(F.struct(*[F.col(c) for c in SURVIVOR_ORDER])).alias("best")
    return (
        candles.groupBy(*CANDLE_KEY)
        .agg(best)
        .select(*CANDLE_KEY, *[F.col(f"best.{c}").alias(c) for c in ["open", "high", "low", "close", "volume"]])
    )


def filter_tickers(df: DataFrame, tickers: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Keep the listed tickers, matched exactly. ``None`` or an empty list keeps every row.

    A list becomes an ``IN`` set that Parquet readers push down and partition pruning uses; a
    DataFrame of tickers becomes a semi join, which the planner broadcasts when it is small.
    """
    if tickers is None:
        return df
    if isinstance(tickers, DataFrame):
        return df.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
    wanted = sorted({t for t in tickers if t is not None})
    if not wanted:
        return df
    return df.filter(F.col("ticker").isin(wanted))


def complete(typed: DataFrame) -> Column:
    """True for a bar that :func:`drop_incomplete` keeps."""
    return (
        F.col("ticker").isNotNull()
        & F.col("interval").isNotNull()
        & F.col("ts").isNotNull()
        & usable_close(F.col("close"))
    )


def clean_bronze(bronze: DataFrame, tickers: Iterable[str] | None = None) -> DataFrame:
    """Bronze rows to Silver bars: type, filter tickers, drop incomplete rows, de-duplicate.

    Equal to ``dedup_candles(drop_incomplete(...))``, written so that each row's path and bar
    start are parsed once. A filter on parsed columns would be pushed below the projection and
    parse every row a second time; instead completeness leads the survivor struct, so a key's
    survivor is its best complete bar, and keys without one are dropped after the aggregate.
    """
    return survivors(bronze.transform(cast_candles).transform(filter_tickers, tickers))


def survivors(typed: DataFrame) -> DataFrame:
    """Silver bars from typed rows: the best complete bar of every key (see :func:`clean_bronze`)."""
    flagged = typed.withColumn("_complete", complete(typed))
    best = F.max(F.struct(F.col("_complete"), *[F.col(c) for c in SURVIVOR_ORDER])).alias("best")
    return (
        flagged.groupBy(*CANDLE_KEY)
        .agg(best)
        .filter(F.col("best._complete"))
        .select(*CANDLE_KEY, *[F.col(f"best.{c}").alias(c) for c in SILVER_COLUMNS[3:]])
    )

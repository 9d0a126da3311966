"""Reads and analyses over Gold: series slices, presets, histograms and summaries.

Slices and per-series statistics use the same ``(ticker, interval)`` window partitioning as
the indicators, so chaining them does not add shuffles. Top-N per series uses a ranking
filter that Spark turns into a per-partition group limit before sorting everything.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlelake.functions.numbers import lenient_double, safe_pct_change
from candlelake.operators.indicators import bar_range, series_window
from candlelake.workspace import ship_package
from candlelake.schemas import (
    DAILY,
    FEATURE_COLUMNS,
    METRIC_COLUMNS,
    MINUTE,
    SERIES_KEY,
)

DEFAULT_LIMIT = 5000
NUMERIC_METRICS = ["open", "high", "low", "close", "volume", "sma_20", "rsi_14"]


def list_tickers(gold: DataFrame) -> DataFrame:
    """Distinct tickers, ascending by code point (digits before letters)."""
    return gold.select("ticker").distinct().orderBy("ticker")


def select_series(gold: DataFrame, ticker: str, interval: str = DAILY) -> DataFrame:
    """One series with the ten metric columns, ordered by time.

    The ticker is upper-cased before matching; the interval must match exactly. Both filters
    reach the Parquet scan, and the ticker filter prunes Gold's ticker partitions.
    """
    return (
        gold.filter((F.col("ticker") == ticker.upper()) & (F.col("interval") == interval))
        .select(*METRIC_COLUMNS)
        .orderBy("ts")
    )


def latest_n_bars(
    gold: DataFrame, ticker: str, interval: str = DAILY, limit: int | None = DEFAULT_LIMIT
) -> DataFrame:
    """The newest ``limit`` bars of one series, oldest first, with full-history indicators.

    A single series is a filtered scan followed by a top-k (``TakeOrderedAndProject``), which
    keeps only ``limit`` rows per task; no shuffle of the series is needed.
    """
    series = gold.filter((F.col("ticker") == ticker.upper()) & (F.col("interval") == interval))
    series = series.select(*METRIC_COLUMNS)
    if limit is not None:
        series = series.orderBy(F.col("ts").desc()).limit(limit)
    return series.orderBy("ts")


def latest_n_bars_all_series(gold: DataFrame, limit: int | None = 1000) -> DataFrame:
    """The newest ``limit`` bars of every series (all bars when ``limit`` is None).

    These are the bars with no other ``limit`` places later. Looking ahead keeps the time order that the
    indicators need too, so a task never holds its series in two orders.
    """
    bars = gold.select(*METRIC_COLUMNS)
    if limit is None:
        return bars
    later = F.lead(F.lit(True), limit).over(series_window())
    return bars.withColumn("_later", later).filter(F.col("_later").isNull()).drop("_later")


def feature_preset(gold: DataFrame, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """The feature-engineering preset over each series' newest ``limit`` bars.

    Adds ``volatility`` (high - low) and ``price_change``, the percent change from the
    previous bar *within the slice*: NULL on the slice's first bar and after a zero close.
    """
    slice_ = latest_n_bars_all_series(gold, limit)
    previous = F.lag("close").over(series_window())
    return (
        slice_.transform(bar_range)
        .withColumn("price_change", safe_pct_change(F.col("close"), previous))
        .select(*FEATURE_COLUMNS)
    )


def preview_rows(df: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` earliest rows of every series, all columns kept."""
    oldest_first = Window.partitionBy(*SERIES_KEY).orderBy("ts")
    return (
        df.withColumn("_rank", F.row_number().over(oldest_first))
        .filter(F.col("_rank") <= n)
        .drop("_rank")
    )


def price_vs_sma_long(slice_: DataFrame) -> DataFrame:
    """Close and SMA-20 as long ``(ticker, interval, ts, variable, value)`` rows."""
    return slice_.unpivot(
        ["ticker", "interval", "ts"], ["close", "sma_20"], "variable", "value"
    )


def interval_availability(
    gold: DataFrame, requested: DataFrame, preferred: str = DAILY
) -> DataFrame:
    """Per requested ticker: whether daily and minute data exist, and the interval to show.

    ``requested`` has a ``ticker`` column; tickers are upper-cased before lookup. Gold is first
    reduced to its distinct series on the map side, so bars are neither shuffled nor joined.
    """
    wanted = requested.select(F.upper("ticker").alias("ticker")).filter(
        F.col("ticker").isNotNull()
    ).distinct()
    present = (
        gold.select(*SERIES_KEY)
        .distinct()
        .groupBy("ticker")
        .agg(
            F.bool_or(F.col("interval") == DAILY).alias("has_1d"),
            F.bool_or(F.col("interval") == MINUTE).alias("has_1m"),
        )
    )
    has = {DAILY: F.col("has_1d"), MINUTE: F.col("has_1m")}
    preferred_flag = has.get(preferred, F.lit(False))
    return (
        wanted.join(present, "ticker", "left")
        .select(
            "ticker",
            F.coalesce("has_1d", F.lit(False)).alias("has_1d"),
            F.coalesce("has_1m", F.lit(False)).alias("has_1m"),
        )
        .withColumn(
            "use_interval",
            F.when(preferred_flag, F.lit(preferred))
            .when(F.col("has_1d"), F.lit(DAILY))
            .when(F.col("has_1m"), F.lit(MINUTE)),
        )
    )


def return_histogram(features: DataFrame, bins: int = 50, column: str = "price_change") -> DataFrame:
    """Equal-width histogram of ``column`` per series, one row per non-empty bin.

    NULLs are left out. With ``m`` and ``M`` the series minimum and maximum and
    ``w = (M - m) / bins``, a value ``x`` falls in bin ``floor((x - m) / w) + 1``; ``M`` goes
    in the last bin and a constant series in bin 1. The minimum and maximum are window
    aggregates on the series partitioning, then bins are counted with a partial aggregate.
    """
    per_series = Window.partitionBy(*SERIES_KEY)
    values = features.select(*SERIES_KEY, F.col(column).alias("x")).filter(F.col("x").isNotNull())
    with_range = values.withColumn("lo", F.min("x").over(per_series)).withColumn(
        "hi", F.max("x").over(per_series)
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    raw_bin = F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int") + 1
    binned = with_range.withColumn("w", width).withColumn(
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))),
    )
    counted = binned.groupBy(*SERIES_KEY, "bin", "lo", "w").agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        *SERIES_KEY,
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        "count",
    )


def series_coverage(silver: DataFrame) -> DataFrame:
    """Per series: bar count, first and last bar time, and distinct calendar days.

    Days are counted by grouping on (series, date) first and then on the series, two partial
    aggregates, instead of a distinct count that would expand every row.
    """
    per_day = silver.groupBy(*SERIES_KEY, F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("bars"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return per_day.groupBy(*SERIES_KEY).agg(
        F.sum("bars").cast("long").alias("bars"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count(F.lit(1)).cast("long").alias("days"),
    )


def coerce_metrics(text_slice: DataFrame) -> DataFrame:
    """Type a slice that arrived as text.

    ``ts`` is parsed strictly as a timestamp; the seven numeric columns are coerced, with
    text that is not a number (``n/a``, ``''``) becoming NULL instead of an error.
    """
    return text_slice.select(
        "ticker",
        "interval",
        F.col("ts").cast("timestamp_ntz").alias("ts"),
        *[lenient_double(F.col(c)).alias(c) for c in NUMERIC_METRICS],
    )


def apply_per_series(
    gold: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    limit: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """Run ``fn`` once per series on its newest ``limit`` bars, ordered by time.

    ``fn`` takes and returns a pandas frame; the rows it returns are kept with every column it
    adds, as declared by ``schema``. Each series is one Arrow batch in ``applyInPandas``;
    its size is bounded by ``limit`` (and, with ``limit=None``, by one bar per bar time).
    """
    ship_package(gold.sparkSession)
    slice_ = latest_n_bars_all_series(gold, limit)
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names = [f.name for f in out_schema.fields]

    def run(group: pd.DataFrame) -> pd.DataFrame:
        ordered = group.sort_values("ts", kind="stable").reset_index(drop=True)
        result = fn(ordered)
        for name in names:
            if name not in result.columns:
                result[name] = None
        return result[names]

    return slice_.groupBy(*SERIES_KEY).applyInPandas(run, out_schema)


def analysis_result_summary(result: DataFrame) -> DataFrame:
    """Per series of an analysis result: rows, column count, first time and preview end.

    ``preview_last_ts`` is the time of the third-earliest row, or of the last row when the
    series has fewer than three.
    """
    column_count = len(result.columns)
    ranked = result.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy("ts"))
    )
    return ranked.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.lit(column_count).alias("columns"),
        F.min("ts").alias("first_ts"),
        F.max(F.when(F.col("_rank") <= 3, F.col("ts"))).alias("preview_last_ts"),
    )


def dataset_summary(stages: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Row and column counts of named stages, one row per stage, in one Spark job."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("stage"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in stages
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def interval_consistency(silver: DataFrame) -> DataFrame:
    """Compare each daily bar with the minute bars of the same ticker and day.

    Daily and minute bars are downloaded separately and neither is derived from the other, so
    they can disagree. Minute bars are first reduced to one row per (ticker, day) with a
    partial aggregate: the open of the earliest bar, the close of the latest, the highest
    high, the lowest low, the summed volume and the bar count. That small table is joined to
    the daily bars on (ticker, day). One row per day holding both: the daily values, the
    minute values and their differences (daily minus minute).
    """
    day = F.to_date("ts")
    minute = (
        silver.filter(F.col("interval") == MINUTE)
        .groupBy("ticker", day.alias("day"))
        .agg(
            F.min_by("open", "ts").alias("minute_open"),
            F.max("high").alias("minute_high"),
            F.min("low").alias("minute_low"),
            F.max_by("close", "ts").alias("minute_close"),
            F.sum("volume").alias("minute_volume"),
            F.count(F.lit(1)).alias("minute_bars"),
        )
    )
    daily = silver.filter(F.col("interval") == DAILY).select(
        "ticker", day.alias("day"), "open", "high", "low", "close", "volume"
    )
    joined = daily.join(minute, ["ticker", "day"])
    return joined.select(
        "ticker",
        "day",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "minute_open",
        "minute_high",
        "minute_low",
        "minute_close",
        "minute_volume",
        "minute_bars",
        (F.col("close") - F.col("minute_close")).alias("close_diff"),
        (F.col("high") - F.col("minute_high")).alias("high_diff"),
        (F.col("low") - F.col("minute_low")).alias("low_diff"),
        (F.col("volume") - F.col("minute_volume")).alias("volume_diff"),
    )

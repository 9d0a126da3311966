"""Jobs over landed bars: cleaning, indicators, Gold reads and analyses.

Each function reads ``raw_candles`` from ``folder`` and runs the library's operators on all of
it. Jobs that publish (Silver, Gold, exports) write to a fresh folder under the session's
checkpoint directory and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.functions.lineage import is_json_file, path_interval, path_ticker
from candlelake.operators import analytics, backtest, charts, clean, completeness, indicators, patterns, peers, quality, trends
from candlelake.operators.ingest import normalize_tickers
from candlelake.plans import refresh
from candlelake.queries.tables import gold, raw_candles, silver, table
from candlelake.schemas import DAILY, FEATURE_COLUMNS, SILVER_COLUMNS
from candlelake.sinks import exports
from candlelake.sinks.gold import read_gold
from candlelake.sources.lake import empty_silver, scan_silver
from candlelake.workspace import fresh_dir

LOADED_AT = dt.datetime(2025, 1, 10)


def cast_candles(spark: SparkSession, folder: str) -> DataFrame:
    return clean.cast_candles(raw_candles(spark, folder))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    return clean.drop_incomplete(clean.cast_candles(raw_candles(spark, folder)))


def dedup_candles(spark: SparkSession, folder: str) -> DataFrame:
    typed = clean.drop_incomplete(clean.cast_candles(raw_candles(spark, folder)))
    return clean.dedup_candles(typed).select(*SILVER_COLUMNS)


def filter_tickers(
    spark: SparkSession, folder: str, tickers: list[str] | None = ("ZRVK", "0007")
) -> DataFrame:
    return clean.filter_tickers(silver(spark, folder), None if tickers is None else list(tickers))


def path_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker and interval of every landed ``.json`` file, from its path."""
    paths = raw_candles(spark, folder).select("file_path").distinct()
    path = F.col("file_path")
    return paths.filter(is_json_file(path)).select(
        "file_path", path_ticker(path).alias("ticker"), path_interval(path).alias("interval")
    )


def bronze_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.bronze_reject_report(raw_candles(spark, folder))


def check_gold_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key violations of the typed rows, before dropping and de-duplication."""
    return quality.check_gold_keys(clean.cast_candles(raw_candles(spark, folder)))


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.series_coverage(silver(spark, folder))


def sma_20(spark: SparkSession, folder: str, period: int = 20) -> DataFrame:
    return indicators.sma(silver(spark, folder), period).select(
        "ticker", "interval", "ts", "close", "sma_20"
    )


def price_gain_loss(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.price_gain_loss(silver(spark, folder)).select(
        "ticker", "interval", "ts", "close", "change", "gain", "loss"
    )


def avg_gain_loss_14(spark: SparkSession, folder: str, period: int = 14) -> DataFrame:
    return indicators.avg_gain_loss(silver(spark, folder), period).select(
        "ticker", "interval", "ts", "avg_gain", "avg_loss"
    )


def rsi_14(spark: SparkSession, folder: str, period: int = 14) -> DataFrame:
    return indicators.rsi(silver(spark, folder), period).select(
        "ticker", "interval", "ts", "close", "rsi_14"
    )


def pct_change(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.pct_change(gold(spark, folder)).select(
        "ticker", "interval", "ts", "close", "price_change"
    )


def bar_range(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.bar_range(gold(spark, folder)).select(
        "ticker", "interval", "ts", "high", "low", "volatility"
    )


def gold_rows(spark: SparkSession, folder: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    return refresh.silver_metrics(silver(spark, folder), loaded_at)


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every landed row into Silver on disk and read Silver back."""
    path = fresh_dir(spark, "silver")
    report = refresh.bronze_to_silver(raw_candles(spark, folder), path)
    return scan_silver(spark, path) if report.written else empty_silver(spark)


def scan_silver_tickers(
    spark: SparkSession, folder: str, tickers: list[str] = ("0007",)
) -> DataFrame:
    """Write Silver, then read back only the requested tickers' partitions."""
    path = fresh_dir(spark, "silver")
    report = refresh.bronze_to_silver(raw_candles(spark, folder), path)
    return scan_silver(spark, path, list(tickers)) if report.written else empty_silver(spark)


def silver_to_gold(spark: SparkSession, folder: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Full refresh: publish indicators over all of Silver as Gold and read Gold back."""
    root = fresh_dir(spark, "gold")
    refresh.silver_to_gold(silver(spark, folder), root, None, loaded_at)
    return read_gold(spark, root)


def select_series(spark: SparkSession, folder: str, ticker: str = "zrvk", interval: str = "1d") -> DataFrame:
    return analytics.select_series(gold(spark, folder), ticker, interval)


def latest_n_bars(
    spark: SparkSession, folder: str, ticker: str = "ZRVK", interval: str = "1d", limit: int = 5000
) -> DataFrame:
    return analytics.latest_n_bars(gold(spark, folder), ticker, interval, limit)


def latest_n_bars_all_series(spark: SparkSession, folder: str, limit: int = 1000) -> DataFrame:
    return analytics.latest_n_bars_all_series(gold(spark, folder), limit)


def list_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.list_tickers(gold(spark, folder))


def feature_preset(spark: SparkSession, folder: str, limit: int | None = 5000) -> DataFrame:
    return analytics.feature_preset(gold(spark, folder), limit)


def preview_rows(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return analytics.preview_rows(analytics.feature_preset(gold(spark, folder)), n)


def price_vs_sma_long(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_vs_sma_long(analytics.latest_n_bars_all_series(gold(spark, folder), 5000))


def return_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    return analytics.return_histogram(analytics.feature_preset(gold(spark, folder)), bins)


def apply_per_series(spark: SparkSession, folder: str, limit: int = 5000) -> DataFrame:
    """Run the feature-engineering function as a user function on every series' slice."""
    from candlelake.operators.presets import FEATURE_SCHEMA, feature_engineering

    return analytics.apply_per_series(gold(spark, folder), feature_engineering, FEATURE_SCHEMA, limit)


def analysis_result_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.analysis_result_summary(analytics.feature_preset(gold(spark, folder)))


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of Bronze (``.json`` rows), Silver, Gold and the analysis."""
    bronze = raw_candles(spark, folder)
    bronze_json = bronze.filter(is_json_file(F.col("file_path"))).drop("file_path")
    silver_df = bronze_to_silver(spark, folder)
    gold_df = refresh.silver_metrics(silver_df)
    return analytics.dataset_summary(
        [
            ("bronze", bronze_json),
            ("silver", silver_df),
            ("gold", gold_df),
            ("analysis", analytics.feature_preset(gold_df)),
        ]
    )


def interval_availability(spark: SparkSession, folder: str, preferred: str = "1d") -> DataFrame:
    """Which intervals each requested ticker has; a series is in Gold when it has a complete bar."""
    requested = normalize_tickers(table(spark, folder, "fetch_requests")).select("ticker")
    return analytics.interval_availability(drop_incomplete(spark, folder), requested, preferred)


def export_series_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export each series' newest 5000 bars as CSV, one folder per series, and read it back."""
    path = fresh_dir(spark, "series-csv")
    exports.export_series_csv(analytics.latest_n_bars_all_series(gold(spark, folder), 5000), path)
    return exports.read_series_csv(spark, path)


def export_analysis(spark: SparkSession, folder: str, fmt: str = "json") -> DataFrame:
    """Export the feature preset as JSON Lines (or CSV) and read it back with its types."""
    path = fresh_dir(spark, "analysis")
    result = analytics.feature_preset(gold(spark, folder))
    exports.export_analysis(result, path, fmt)
    return exports.read_analysis(spark, path, fmt).select(*FEATURE_COLUMNS)


def interval_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars against the minute bars of the same day, with their differences."""
    return analytics.interval_consistency(silver(spark, folder))


def trades_above_sma(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest of holding every series while its close is above its SMA-20."""
    return backtest.trades_above_sma(gold(spark, folder))


def portfolio_above_sma(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest of holding all shares at once while they close above their SMA-20."""
    return backtest.portfolio_above_sma(gold(spark, folder).filter(F.col("interval") == DAILY))


def tuned_sma_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Averaging lengths chosen from past years, and how they did in the year after."""
    return backtest.tuned_sma_periods(silver(spark, folder).filter(F.col("interval") == DAILY))


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Bars that landed more than once with different values."""
    landing = ["landed_at", "file_path", "line"]
    typed = clean.cast_candles(table(spark, folder, "raw_candles"), keep=landing)
    return completeness.bar_revisions(clean.drop_incomplete(typed))


def chart_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly and weekly candles with indicators."""
    return charts.chart_intervals(silver(spark, folder))


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing minute bars inside trading sessions."""
    return completeness.series_gaps(silver(spark, folder), table(spark, folder, "trading_sessions"))


def nearest_shares(spark: SparkSession, folder: str, k: int = 10, min_days: int = 20) -> DataFrame:
    """The shares whose daily returns move most like each share's own."""
    changes = pct_change(spark, folder).filter(F.col("interval") == DAILY)
    return peers.nearest_shares(changes, k, min_days)


def macd(spark: SparkSession, folder: str) -> DataFrame:
    """Exponential averages and MACD lines of every bar."""
    return trends.macd(bronze_to_silver(spark, folder))


def similar_price_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """The stretches of daily prices most like each share's last 20 days."""
    daily = bronze_to_silver(spark, folder).filter(F.col("interval") == DAILY)
    return patterns.similar_patterns(daily.select("ticker", "ts", "close"))

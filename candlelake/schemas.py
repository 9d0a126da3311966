"""Schemas and key columns of the candle lake.

Bronze holds bars exactly as the exchange sent them, Silver holds typed and de-duplicated bars,
and Gold adds the indicators that the charts and analyses read.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Bronze: one element of a landed JSON array. Ticker and interval exist only in the file path.
BRONZE_FIELDS = ["begin", "open", "close", "high", "low", "volume", "value", "end"]
BRONZE_SCHEMA = StructType(
    [
        StructField("begin", StringType()),
        StructField("open", DoubleType()),
        StructField("close", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("value", DoubleType()),
        StructField("end", StringType()),
    ]
)

SERIES_KEY = ["ticker", "interval"]
CANDLE_KEY = ["ticker", "interval", "ts"]

SILVER_COLUMNS = ["ticker", "interval", "ts", "open", "high", "low", "close", "volume"]
SILVER_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("interval", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", DoubleType()),
    ]
)

# The ten columns every Gold reader sees, and the full stored Gold row.
METRIC_COLUMNS = SILVER_COLUMNS + ["sma_20", "rsi_14"]
GOLD_COLUMNS = METRIC_COLUMNS + ["created_at"]
GOLD_SCHEMA = StructType(
    SILVER_SCHEMA.fields
    + [
        StructField("sma_20", DoubleType()),
        StructField("rsi_14", DoubleType()),
        StructField("created_at", TimestampNTZType()),
    ]
)

# The feature-engineering preset adds a bar range and a percent change to the metric columns.
FEATURE_COLUMNS = METRIC_COLUMNS + ["volatility", "price_change"]

# Chunks of a download plan: one year of daily bars or one month of minute bars.
CHUNK_KEY = ["ticker", "interval", "year", "month"]

# Exchange interval codes and the interval labels stored in the lake.
DAILY, MINUTE = "1d", "1m"
DAILY_CODE, MINUTE_CODE = 24, 1

# A full exchange page; a shorter page ends a chunk.
PAGE_SIZE = 500

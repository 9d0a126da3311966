"""candlelake: a Spark-native engine for market candle (OHLCV) lakes.

Raw exchange bars land as JSON (Bronze), are cleaned into typed, de-duplicated Parquet
(Silver), get moving averages and RSI (Gold), and are read back through series slices,
presets and user functions. Every step is a DataFrame-in, DataFrame-out operator.
"""

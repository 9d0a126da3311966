"""Ready-made jobs over a folder of the lake's tables, one function per report.

Every function takes a session and the folder holding the tables (``raw_candles.parquet``,
``candle_pages.parquet`` and so on) and returns a DataFrame. Reference SQL for DuckDB, where a
result can be stated in SQL, sits beside the jobs in the ``*_sql`` modules.
"""

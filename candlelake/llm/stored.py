"""Intermediate tables that cut a plan in two and outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlelake.workspace import fresh_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared checkpoint folder and read back."""
    folder = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)

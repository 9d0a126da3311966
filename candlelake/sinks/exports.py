"""File exports of series slices and analysis results, and their typed read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlelake.operators.presets import FEATURE_SCHEMA
from candlelake.schemas import GOLD_SCHEMA

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

SERIES_SCHEMA = StructType(
    GOLD_SCHEMA.fields[:-1]
)


def export_series_csv(slice_: DataFrame, path: str) -> None:
    """CSV with a header per file, one folder per ticker and interval, NULL as empty field.

    Rows are hash-partitioned by series so each series lands in one file of its own folder;
    a series is bounded by the slice limit.
    """
    (
        slice_.repartition("ticker", "interval")
        .sortWithinPartitions("ticker", "interval", "ts")
        .write.mode("errorifexists")
        .partitionBy("ticker", "interval")
        .option("header", "true")
        .option("timestampNTZFormat", TIME_FORMAT)
        .option("nullValue", "")
        .csv(path)
    )


def read_series_csv(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(SERIES_SCHEMA)
        .option("header", "true")
        .option("timestampNTZFormat", TIME_FORMAT)
        .csv(path)
        .select(*SERIES_SCHEMA.fieldNames())
    )


def export_analysis(result: DataFrame, path: str, fmt: str = "json") -> None:
    """Write an analysis result with all its columns as JSON Lines (ISO times) or CSV."""
    writer = result.write.mode("errorifexists").option("timestampNTZFormat", ISO_TIME_FORMAT)
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    elif fmt == "csv":
        writer.option("header", "true").option("nullValue", "").csv(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}; use 'json' or 'csv'")


def read_analysis(
    spark: SparkSession, path: str, fmt: str = "json", schema: str | StructType = FEATURE_SCHEMA
) -> DataFrame:
    reader = spark.read.schema(schema).option("timestampNTZFormat", ISO_TIME_FORMAT)
    if fmt == "json":
        return reader.json(path)
    return reader.option("header", "true").csv(path)

"""Loading the lake's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlelake.operators.clean import clean_bronze
from candlelake.plans.refresh import silver_metrics
from candlelake.schemas import BRONZE_FIELDS


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def raw_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Landed Bronze rows with the path of the file each came from."""
    return table(spark, folder, "raw_candles").select("file_path", *BRONZE_FIELDS)


def silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver bars cleaned from every landed row."""
    return clean_bronze(raw_candles(spark, folder))


def gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows as a full refresh over all of Silver would publish them."""
    return silver_metrics(silver(spark, folder))

"""Jobs over download requests, the raw-store listing and fetched exchange pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.operators import completeness, ingest
from candlelake.plans import etl
from candlelake.queries.tables import raw_candles, silver, table
from candlelake.sinks import bronze
from candlelake.workspace import fresh_dir


def normalize_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.normalize_tickers(table(spark, folder, "fetch_requests"))


def plan_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.plan_chunks(table(spark, folder, "fetch_requests"))


def chunk_bounds(spark: SparkSession, folder: str) -> DataFrame:
    bounds = ingest.chunk_bounds(ingest.plan_chunks(table(spark, folder, "fetch_requests")))
    return bounds.select("ticker", "interval", "year", "month", "start_date", "end_date", "path")


def pending_chunks(spark: SparkSession, folder: str) -> DataFrame:
    bounds = ingest.chunk_bounds(ingest.plan_chunks(table(spark, folder, "fetch_requests")))
    pending = ingest.pending_chunks(bounds, table(spark, folder, "lake_objects"))
    return pending.select("ticker", "interval", "year", "month", "path")


def plan_pending_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return etl.plan_pending_chunks(
        table(spark, folder, "fetch_requests"), table(spark, folder, "lake_objects")
    )


def list_lake_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.list_lake_tickers(table(spark, folder, "lake_objects"))


def refresh_open_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.refresh_open_chunks(table(spark, folder, "lake_objects"))


def lineage_listing_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return etl.lineage_listing_mismatch(
        table(spark, folder, "lake_objects"), raw_candles(spark, folder)
    )


def fetch_paged_candles(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.fetch_paged_candles(table(spark, folder, "candle_pages"))


def decode_candle_pages(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.decode_candle_pages(table(spark, folder, "candle_pages"))


def ingest_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_outcomes(table(spark, folder, "candle_pages"))


def land_fetched_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Land every finished chunk as a JSON file and read the records back; daily chunks have no month."""
    landed = write_bronze_json(spark, folder)
    return landed.withColumn("month", F.nullif("month", F.lit(0)))


def write_bronze_json(spark: SparkSession, folder: str) -> DataFrame:
    """Land the records of successful chunks as JSON files and read them back."""
    root = fresh_dir(spark, "landing")
    bronze.write_bronze_json(ingest.land_fetched_pages(table(spark, folder, "candle_pages")), root)
    return bronze.read_landed_json(spark, root)


def verify_against_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Silver against the recorded pages of every downloaded period."""
    return completeness.verify_against_exchange(silver(spark, folder), table(spark, folder, "candle_pages"))


def run_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Run every download request against the recorded pages in a scratch copy of the lake."""
    lake = etl.Lake.fresh(spark, existing_bronze=raw_candles(spark, folder))
    return etl.run_etl(
        table(spark, folder, "fetch_requests"),
        table(spark, folder, "lake_objects"),
        table(spark, folder, "candle_pages"),
        lake,
    )


def resync_lake(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 1, 6)) -> DataFrame:
    """Refetch and refresh every ticker found in the raw store, three years back."""
    lake = etl.Lake.fresh(spark, existing_bronze=raw_candles(spark, folder))
    return etl.resync_lake(
        table(spark, folder, "lake_objects"),
        table(spark, folder, "candle_pages"),
        lake,
        as_of=as_of,
    )

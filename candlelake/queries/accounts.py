"""Jobs over the run-status log and the saved-analysis tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlelake.operators import records, runs
from candlelake.queries.tables import table


def run_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_latest_state(table(spark, folder, "run_events"))


def run_queue_view(spark: SparkSession, folder: str, limit: int = 5) -> DataFrame:
    return runs.run_queue_view(runs.run_latest_state(table(spark, folder, "run_events")), limit)


def upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return records.upsert_by_key(
        table(spark, folder, "saved_analyses"), table(spark, folder, "analysis_saves")
    )


def list_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    return records.list_by_owner(table(spark, folder, "saved_analyses"), table(spark, folder, "owners"))


def run_saved_analysis(spark: SparkSession, folder: str, analysis_id: int | None = None) -> DataFrame:
    """Run one saved analysis (the lowest id by default) on every series' newest 5000 bars."""
    from candlelake.operators.saved import run_saved_analysis as run, saved_code
    from candlelake.queries.tables import gold

    chosen, code = saved_code(table(spark, folder, "saved_analyses"), analysis_id)
    return run(gold(spark, folder), chosen, code)

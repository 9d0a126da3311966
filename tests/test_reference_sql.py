"""Every job with reference SQL equals DuckDB's answer over the same tables."""

import pytest

from candlelake.queries import accounts, candles, downloads, reference_sql
from conftest import duck_over
from helpers import assert_same_rows

JOBS = {
    "macd": candles.macd,
    "backtest_portfolio": candles.portfolio_above_sma,
    "tune_sma_rule": candles.tuned_sma_periods,
    "verify_against_exchange": downloads.verify_against_exchange,
    "backtest_price_vs_sma": candles.trades_above_sma,
    "bar_revisions": candles.bar_revisions,
    "build_chart_intervals": candles.chart_intervals,
    "series_gaps": candles.series_gaps,
    "nearest_shares": candles.nearest_shares,
    "run_etl": downloads.run_etl,
    "resync_lake": downloads.resync_lake,
    "fetch_paged_candles": downloads.fetch_paged_candles,
    "decode_candle_pages": downloads.decode_candle_pages,
    "ingest_outcomes": downloads.ingest_outcomes,
    "land_fetched_pages": downloads.land_fetched_pages,
    "write_bronze_json": downloads.write_bronze_json,
    "interval_consistency": candles.interval_consistency,
    "cast_candles": candles.cast_candles,
    "drop_incomplete": candles.drop_incomplete,
    "dedup_candles": candles.dedup_candles,
    "bronze_to_silver": candles.bronze_to_silver,
    "filter_tickers": candles.filter_tickers,
    "scan_silver": candles.scan_silver_tickers,
    "path_lineage": candles.path_lineage,
    "bronze_reject_report": candles.bronze_reject_report,
    "check_gold_keys": candles.check_gold_keys,
    "series_coverage": candles.series_coverage,
    "sma_20": candles.sma_20,
    "price_gain_loss": candles.price_gain_loss,
    "avg_gain_loss_14": candles.avg_gain_loss_14,
    "rsi_14": candles.rsi_14,
    "pct_change": candles.pct_change,
    "bar_range": candles.bar_range,
    "gold_rows": candles.gold_rows,
    "silver_to_gold": candles.silver_to_gold,
    "select_series": candles.select_series,
    "latest_n_bars": candles.latest_n_bars,
    "latest_n_bars_all_series": candles.latest_n_bars_all_series,
    "export_series_csv": candles.export_series_csv,
    "list_tickers": candles.list_tickers,
    "feature_preset": candles.feature_preset,
    "apply_per_series": candles.apply_per_series,
    "export_analysis": candles.export_analysis,
    "preview_rows": candles.preview_rows,
    "price_vs_sma_long": candles.price_vs_sma_long,
    "return_histogram": candles.return_histogram,
    "analysis_result_summary": candles.analysis_result_summary,
    "dataset_summary": candles.dataset_summary,
    "normalize_tickers": downloads.normalize_tickers,
    "plan_chunks": downloads.plan_chunks,
    "chunk_bounds": downloads.chunk_bounds,
    "pending_chunks": downloads.pending_chunks,
    "plan_pending_chunks": downloads.plan_pending_chunks,
    "interval_availability": candles.interval_availability,
    "list_lake_tickers": downloads.list_lake_tickers,
    "lineage_listing_mismatch": downloads.lineage_listing_mismatch,
    "refresh_open_chunks": downloads.refresh_open_chunks,
    "run_latest_state": accounts.run_latest_state,
    "run_queue_view": accounts.run_queue_view,
    "upsert_by_key": accounts.upsert_by_key,
    "list_by_owner": accounts.list_by_owner,
}


def test_every_statement_has_a_job():
    assert set(reference_sql.QUERIES) == set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    expected = duck_over(folder).execute(reference_sql.QUERIES[name]).df()
    assert_same_rows(JOBS[name](spark, folder), expected)

"""The two persisted stages: Bronze to Silver, and Silver to Gold.

Each stage is one DataFrame plan and one write. Bronze to Silver shuffles once, on the full
candle key, with map-side combining of repeated rows; Silver to Gold shuffles once, on the
series, and computes every indicator in that single sorted pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from candlelake.operators.clean import cast_candles, drop_incomplete, filter_tickers, survivors
from candlelake.operators.indicators import add_indicators
from candlelake.schemas import SILVER_COLUMNS
from candlelake.sinks.gold import in_whole_seconds, publish_full_refresh, publish_replace_tickers, with_load_time
from candlelake.sinks.silver import write_silver_partitions

DEFAULT_LOADED_AT = dt.datetime(2025, 1, 10)


@dataclass(frozen=True)
class SilverReport:
    """What one Bronze to Silver run did."""

    written: bool
    bronze_rows: int | None = None
    bad_path_rows: int | None = None


def bronze_to_silver(
    bronze: DataFrame, silver_path: str, tickers: Iterable[str] | None = None
) -> SilverReport:
    """Clean Bronze rows into Silver and replace the ticker partitions they hold.

    ``bronze`` has a ``file_path`` column and the eight Bronze fields (see
    :func:`candlelake.sources.lake.scan_bronze_json`). When no row survives cleaning, Silver
    is left exactly as it was. Requested tickers are selected first, by their paths, so files of
    other tickers are not read. The rows read, and those whose path gives no ticker or interval,
    are counted during the write itself, so the counts cost no extra pass.
    """
    typed = bronze.transform(cast_candles).transform(filter_tickers, tickers)
    # A cheap limit-1 probe on the filtered scan, before any shuffle or destructive write. It
    # runs on a plan without the observation, so only the write below is counted.
    if typed.transform(drop_incomplete).isEmpty():
        return SilverReport(written=False)
    observation = Observation("bronze_to_silver")
    observed = typed.observe(
        observation,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ticker").isNull() | F.col("interval").isNull()).alias("bad_path"),
    )
    write_silver_partitions(survivors(observed), silver_path)
    metrics = observation.get
    return SilverReport(written=True, bronze_rows=metrics["rows"], bad_path_rows=metrics["bad_path"])


def silver_metrics(silver: DataFrame, loaded_at: dt.datetime | str = DEFAULT_LOADED_AT) -> DataFrame:
    """Silver bars with SMA-20 and RSI-14, in the Gold row shape.

    Times are cut to whole seconds first, so that one sort serves the indicators and all that follows.
    """
    return with_load_time(add_indicators(in_whole_seconds(silver.select(*SILVER_COLUMNS))), loaded_at)


def silver_to_gold(
    silver: DataFrame,
    gold_root: str,
    tickers: Iterable[str] | None = None,
    loaded_at: dt.datetime | str = DEFAULT_LOADED_AT,
) -> int | None:
    """Add indicators to Silver and publish them as Gold.

    With ``tickers=None`` Gold is replaced as a whole (an empty Silver publishes nothing).
    With a list, only those tickers' Gold rows are replaced, following the request; an empty
    list is rejected. Keys are checked before the new version becomes visible.
    """
    if tickers is None:
        return publish_full_refresh(silver_metrics(silver, loaded_at), gold_root)
    requested = list(tickers)
    new_rows = silver_metrics(filter_tickers(silver, requested), loaded_at)
    return publish_replace_tickers(new_rows, gold_root, requested)

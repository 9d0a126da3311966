"""Download-and-refresh jobs: plan, skip what is landed, replay fetched pages, land, refresh.

``run_etl`` is the entry point of a download request and ``resync_lake`` reruns it for every
ticker already in the raw store. Both are successive Spark jobs in the caller's session.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.functions.lineage import NAMED_LAYOUT_PATTERN, is_json_file
from candlelake.functions.tickers import is_index
from candlelake.operators import ingest
from candlelake.plans.refresh import DEFAULT_LOADED_AT, bronze_to_silver, silver_to_gold
from candlelake.sinks.gold import clean_up_gold
from candlelake.schemas import BRONZE_FIELDS, CHUNK_KEY
from candlelake.sinks.bronze import write_bronze_json
from candlelake.sources.exchange import Transport, fetch_paged_pages
from candlelake.sources.lake import list_store_objects, scan_bronze_json, scan_silver
from candlelake.workspace import forget_copy, fresh_dir, path_exists, remove_own, write_once

OUTCOME_COLUMNS = [*CHUNK_KEY, "start_date", "end_date", "path", "outcome", "rows"]
RUN_LOG_SCHEMA = (
    "seq long, run_id string, kind string, ticker string, progress int, status string, "
    "state string, logged_at timestamp_ntz"
)


@dataclass(frozen=True)
class Lake:
    """Where a lake's stages live: landed JSON, Silver, Gold and the run-status log.

    ``existing_bronze`` is Bronze that was landed before (a table with ``file_path`` and the
    eight Bronze fields); files landed by this library are read from ``landing_root``.
    """

    landing_root: str
    silver_path: str
    gold_root: str
    run_log: str
    existing_bronze: DataFrame | None = None

    @classmethod
    def at(cls, root: str, existing_bronze: DataFrame | None = None) -> "Lake":
        return cls(f"{root}/raw", f"{root}/silver", f"{root}/gold", f"{root}/run_events", existing_bronze)

    @classmethod
    def fresh(cls, spark: SparkSession, existing_bronze: DataFrame | None = None) -> "Lake":
        return cls.at(fresh_dir(spark, "lake"), existing_bronze)

    def new_pages_folder(self) -> str:
        """An unused folder of the lake for the pages of one download."""
        return f"{self.landing_root.rsplit('/', 1)[0]}/pages/run={uuid.uuid4().hex}"

    def objects(self, spark: SparkSession) -> DataFrame:
        """The listing of the raw store."""
        root, folder = self.landing_root.rsplit("/", 1)
        return list_store_objects(spark, root, folder)

    def bronze(self, spark: SparkSession) -> DataFrame:
        landed = scan_bronze_json(spark, self.landing_root) if path_exists(spark, self.landing_root) else None
        parts = [df for df in (self.existing_bronze, landed) if df is not None]
        if not parts:
            return spark.createDataFrame([], f"file_path string, {_bronze_ddl()}")
        out = parts[0].select("file_path", *BRONZE_FIELDS)
        for part in parts[1:]:
            out = out.unionByName(part.select("file_path", *BRONZE_FIELDS))
        return out


def _bronze_ddl() -> str:
    return "begin string, open double, close double, high double, low double, volume double, value double, end string"


def log_run_event(
    spark: SparkSession,
    lake: Lake,
    run_id: str,
    kind: str,
    ticker: str | None = None,
    progress: int | None = None,
    status: str | None = None,
    state: str | None = None,
) -> None:
    """Append one row to the run-status log, in the shape ``run_latest_state`` folds."""
    now = dt.datetime.now().replace(microsecond=0)
    row = (time.time_ns(), run_id, kind, ticker, progress, status, state, now)
    spark.createDataFrame([row], RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(lake.run_log)


def plan_pending_chunks(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """All chunks the requests need, merged across requests, minus those already landed."""
    bounds = ingest.chunk_bounds(ingest.plan_chunks(requests))
    return ingest.pending_chunks(bounds, objects).select(
        *CHUNK_KEY, "is_index", "start_date", "end_date", "path"
    )


def lineage_listing_mismatch(objects: DataFrame, bronze: DataFrame) -> DataFrame:
    """Names that only the store listing or only the path parser sees as ticker folders."""
    listed = ingest.list_lake_tickers(objects).select(F.col("ticker").alias("name"), F.lit(True).alias("listed"))
    path = F.col("file_path")
    parsed = (
        bronze.select("file_path")
        .filter(is_json_file(path))
        .select(F.nullif(F.regexp_extract(path, NAMED_LAYOUT_PATTERN, 1), F.lit("")).alias("name"))
        .filter(F.col("name").isNotNull())
        .distinct()
        .withColumn("parsed", F.lit(True))
    )
    return (
        listed.join(parsed, "name", "full_outer")
        .select(
            "name",
            F.coalesce("listed", F.lit(False)).alias("listed"),
            F.coalesce("parsed", F.lit(False)).alias("parsed"),
        )
        .filter(F.col("listed") != F.col("parsed"))
    )


def _month_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_month_key", F.coalesce(F.col("month"), F.lit(0)))


def chosen_pages(pending: DataFrame, pages: DataFrame) -> DataFrame:
    """Recorded pages answering each pending chunk, from one run per chunk.

    When several runs fetched the same chunk, the run whose first page (row 0) was fetched
    last wins, then the one with the larger page id. Runs per chunk are few, so the ranking
    window is small.
    """
    wanted = pending.select(
        "ticker",
        "interval_code",
        F.date_format("start_date", "yyyy-MM-dd").alias("from_date"),
        F.date_format("end_date", "yyyy-MM-dd").alias("till_date"),
    ).distinct()
    matching = pages.join(wanted, ["ticker", "interval_code", "from_date", "till_date"], "left_semi")
    chunk = ["ticker", "interval_code", "from_date", "till_date"]
    runs = matching.groupBy(*chunk, "run_id").agg(
        F.max(F.when(F.col("start_row") == 0, F.col("fetched_at"))).alias("_first_fetched"),
        F.max(F.when(F.col("start_row") == 0, F.col("page_id"))).alias("_first_page"),
    )
    ranking = Window.partitionBy(*chunk).orderBy(
        F.col("_first_fetched").desc_nulls_last(), F.col("_first_page").desc_nulls_last(), F.col("run_id").desc()
    )
    best = runs.withColumn("_rank", F.row_number().over(ranking)).filter(F.col("_rank") == 1)
    return matching.join(best.select(*chunk, "run_id"), [*chunk, "run_id"], "left_semi")


def chunks_to_fetch(plan: DataFrame, objects: DataFrame, refresh_open: bool) -> DataFrame:
    """Planned chunks that the store lacks and, on request, those that landed before their period had ended."""
    pending = ingest.pending_chunks(plan, objects)
    if not refresh_open:
        return pending
    landed_early = _month_key(ingest.refresh_open_chunks(objects)).drop("month")
    again = _month_key(plan).join(landed_early, ["ticker", "interval", "year", "_month_key"], "left_semi")
    return pending.unionByName(again.select(*pending.columns)).dropDuplicates(CHUNK_KEY)


def chunk_report(
    plan: DataFrame, objects: DataFrame, pages: DataFrame, store: str, refresh_open: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Outcome of every planned chunk, and the replayed pages of those to fetch, parsed once and kept at ``store``."""
    pending = chunks_to_fetch(plan, objects, refresh_open).withColumn(
        "interval_code", F.when(F.col("interval") == "1m", F.lit(1)).otherwise(F.lit(24))
    )
    replayed = ingest.replayed_pages(chosen_pages(pending, pages))
    replayed = write_once(replayed, store)
    outcomes = ingest.replay_outcomes(replayed).select(
        "ticker",
        F.when(F.col("interval_code") == 1, F.lit("1m")).otherwise(F.lit("1d")).alias("interval"),
        F.year(F.to_date("from_date")).cast("int").alias("year"),
        F.when(F.col("interval_code") == 1, F.month(F.to_date("from_date"))).cast("int").alias("month"),
        "outcome",
        "rows",
    )
    keyed_plan = _month_key(plan)
    pending_keys = _month_key(pending.select(*CHUNK_KEY)).drop("month").withColumn("_pending", F.lit(True))
    outcome_keys = _month_key(outcomes).drop("month")
    join_key = ["ticker", "interval", "year", "_month_key"]
    report = (
        keyed_plan.join(pending_keys, join_key, "left")
        .join(outcome_keys, join_key, "left")
        .withColumn(
            "outcome",
            F.when(F.col("_pending").isNull(), F.lit("SKIP")).otherwise(
                F.coalesce(F.col("outcome"), F.lit("EMPTY"))
            ),
        )
        .withColumn(
            "rows", F.when(F.col("outcome") == "SUCCESS", F.col("rows")).otherwise(F.lit(0)).cast("long")
        )
        .select(*OUTCOME_COLUMNS)
    )
    return report, replayed


def _refresh(
    spark: SparkSession, lake: Lake, tickers: list[str], loaded_at: dt.datetime | str
) -> None:
    report = bronze_to_silver(lake.bronze(spark), lake.silver_path, tickers)
    silver = scan_silver(spark, lake.silver_path, tickers) if path_exists(spark, lake.silver_path) else None
    if silver is None and not report.written:
        return
    silver_to_gold(silver, lake.gold_root, tickers, loaded_at)


def _run(
    spark: SparkSession,
    planned: DataFrame,
    objects: DataFrame,
    pages: DataFrame,
    lake: Lake,
    loaded_at: dt.datetime | str,
    refresh_open: bool = False,
    only_landed: bool = False,
) -> DataFrame:
    """Land the chunks' pages and refresh the planned tickers, or only those with a newly landed chunk."""
    run_id = uuid.uuid4().hex
    plan = ingest.chunk_bounds(planned)
    tickers = sorted(r[0] for r in plan.select("ticker").distinct().collect())
    log_run_event(spark, lake, run_id, "add", ",".join(tickers), 0, "Queued", "PENDING")
    log_run_event(spark, lake, run_id, "update", progress=10, status="Downloading", state="RUNNING")
    try:
        store = fresh_dir(spark, "replayed-pages")
        report, replayed = chunk_report(plan, objects, pages, store, refresh_open)
        # Written now: landing and refreshing change the files that a later evaluation would list.
        outcomes = fresh_dir(spark, "chunk-report")
        report.write.parquet(outcomes)
        report = spark.read.schema(report.schema).parquet(outcomes)
        write_bronze_json(ingest.landed_records(replayed), lake.landing_root)
        forget_copy(spark, store)
        log_run_event(spark, lake, run_id, "update", progress=75, status="Spark processing")
        if only_landed:
            landed = report.filter(F.col("outcome") == "SUCCESS").select("ticker").distinct()
            tickers = sorted(r[0] for r in landed.collect())
        if tickers:
            _refresh(spark, lake, tickers, loaded_at)
    except Exception as failure:
        log_run_event(spark, lake, run_id, "update", status=f"Failed: {type(failure).__name__}", state="FAILURE")
        raise
    log_run_event(spark, lake, run_id, "update", progress=100, status="Done", state="SUCCESS")
    return report


def fetch_pending(
    plan: DataFrame,
    objects: DataFrame,
    transport: Transport,
    path: str,
    concurrency: int = 12,
    refresh_open: bool = False,
    **pacing,
) -> DataFrame:
    """Download every chunk of a plan that is to be fetched and record its pages once, at ``path``.

    The pages are written before anything reads them, so decoding, counting and landing never
    repeat a request, even when a task is retried later. ``pacing`` are the retries and waits of
    :func:`candlelake.sources.exchange.fetch_paged_pages`.
    """
    spark = plan.sparkSession
    pending = chunks_to_fetch(ingest.chunk_bounds(plan), objects, refresh_open).select(
        F.lit(path.rsplit("=", 1)[-1]).alias("run_id"),
        "ticker",
        F.when(F.col("is_index"), F.lit("SNDX")).otherwise(F.lit("TQBR")).alias("board"),
        F.when(F.col("interval") == "1m", F.lit(1)).otherwise(F.lit(24)).alias("interval_code"),
        F.date_format("start_date", "yyyy-MM-dd").alias("from_date"),
        F.date_format("end_date", "yyyy-MM-dd").alias("till_date"),
    )
    fetch_paged_pages(pending, transport, concurrency, **pacing).write.parquet(path)
    return spark.read.parquet(path)


def run_etl_live(
    requests: DataFrame,
    objects: DataFrame,
    transport: Transport,
    lake: Lake,
    concurrency: int = 12,
    loaded_at: dt.datetime | str = DEFAULT_LOADED_AT,
    refresh_open: bool = False,
) -> DataFrame:
    """:func:`run_etl` against the exchange itself: pending chunks are downloaded through
    ``transport`` (see :mod:`candlelake.sources.exchange`), recorded, then processed."""
    spark = requests.sparkSession
    planned = ingest.plan_chunks(requests)
    pages = fetch_pending(planned, objects, transport, lake.new_pages_folder(), concurrency, refresh_open)
    return _run(spark, planned, objects, pages, lake, loaded_at, refresh_open)


def complete_open_chunks(
    objects: DataFrame,
    transport: Transport,
    lake: Lake,
    concurrency: int = 12,
    loaded_at: dt.datetime | str = DEFAULT_LOADED_AT,
    **pacing,
) -> DataFrame:
    """Fetch again every chunk that landed before its month or year had ended.

    Returns the outcome of each. Refetched chunks land as new files beside the earlier ones, which
    also stay when a fetch fails; Silver and Gold are replaced only for tickers with a refetched
    chunk. The recorded pages, and Gold versions that this run wrote and replaced, are deleted at the end.
    """
    spark = objects.sparkSession
    early = ingest.refresh_open_chunks(objects).withColumn("is_index", is_index(F.col("ticker")))
    folder = lake.new_pages_folder()
    try:
        pages = fetch_pending(early, objects, transport, folder, concurrency, refresh_open=True, **pacing)
        report = _run(spark, early, objects, pages, lake, loaded_at, refresh_open=True, only_landed=True)
        clean_up_gold(spark, lake.gold_root)
        return report
    finally:
        remove_own(spark, folder)


def run_etl(
    requests: DataFrame,
    objects: DataFrame,
    pages: DataFrame,
    lake: Lake,
    loaded_at: dt.datetime | str = DEFAULT_LOADED_AT,
    refresh_open: bool = False,
) -> DataFrame:
    """Serve download requests end to end and return the outcome of every planned chunk.

    Tickers are normalised once at entry; chunks are planned per request and merged. A chunk
    already in the store is ``SKIP``, unless ``refresh_open`` asks for those that landed before
    their month or year had ended; the others replay their recorded pages and are
    ``SUCCESS`` (landed as one Bronze file, records sorted by begin), ``EMPTY`` or ``FAILED``
    (nothing landed). Silver and Gold are then refreshed for exactly the requested tickers,
    replacing those tickers only. Progress and the final state go to the run-status log.
    """
    spark = requests.sparkSession
    return _run(spark, ingest.plan_chunks(requests), objects, pages, lake, loaded_at, refresh_open)


def resync_lake(
    objects: DataFrame,
    pages: DataFrame,
    lake: Lake,
    as_of: dt.date = dt.date(2025, 1, 6),
    years_back: int = 3,
    loaded_at: dt.datetime | str = DEFAULT_LOADED_AT,
) -> DataFrame:
    """Rerun the download and refresh for every ticker listed in the raw store.

    Gold rows are replaced by ticker, never truncated. An empty listing is an error.
    """
    spark = objects.sparkSession
    listed = ingest.list_lake_tickers(objects)
    if listed.isEmpty():
        raise ValueError("the raw store lists no ticker folder; nothing to resync")
    requests = listed.select(
        F.lit(0).cast("long").alias("request_id"),
        F.lit(years_back).alias("years_back"),
        F.lit(as_of.isoformat()).cast("timestamp_ntz").alias("requested_at"),
        F.col("ticker"),
        is_index(F.col("ticker")).alias("is_index"),
    )
    planned = ingest.plan_from_requests(requests)
    return _run(spark, planned, objects, pages, lake, loaded_at)

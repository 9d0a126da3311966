"""Download planning and replay: tickers, chunks, landed-chunk detection and page decoding.

A download request names tickers and how many years back to go. Each ticker is split into
chunks (one year of daily bars, or one month of minute bars), chunks already in the raw store
are skipped, and the rest are fetched page by page. Here every step is a DataFrame operation
over whole tables of requests, store listings and fetched pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.numbers import lenient_double
from candlelake.functions.tickers import board, is_index, market, normalize_ticker
from candlelake.schemas import (
    BRONZE_FIELDS,
    CHUNK_KEY,
    DAILY,
    DAILY_CODE,
    MINUTE,
    MINUTE_CODE,
    PAGE_SIZE,
)

DEFAULT_YEARS_BACK = 3
PAGE_CHUNK_KEY = ["run_id", "ticker", "interval_code", "from_date", "till_date"]
PAGE_BODY_SCHEMA = "struct<candles: struct<columns: array<string>, data: array<array<string>>>>"


# ---------------------------------------------------------------------------------------------
# Requests and plans


def normalized_requests(requests: DataFrame) -> DataFrame:
    """One row per request and distinct normalised ticker, with the request's settings."""
    return (
        requests.select(
            "request_id",
            "years_back",
            "requested_at",
            F.explode_outer("tickers").alias("raw_ticker"),
        )
        .withColumn("ticker", normalize_ticker(F.col("raw_ticker")))
        .filter(F.col("ticker").isNotNull())
        .drop("raw_ticker")
        .dropDuplicates(["request_id", "ticker"])
        .withColumn("is_index", is_index(F.col("ticker")))
    )


def normalize_tickers(requests: DataFrame) -> DataFrame:
    """Normalised tickers of each request with index flag, market and board."""
    return normalized_requests(requests).select(
        "request_id",
        "ticker",
        "is_index",
        market(F.col("ticker")).alias("market"),
        board(F.col("ticker")).alias("board"),
    )


def plan_chunks(requests: DataFrame, default_years_back: int = DEFAULT_YEARS_BACK) -> DataFrame:
    """Chunks of every request: per year back to ``years_back``, a daily chunk and the months.

    ``as_of`` is the date of ``requested_at``. Months after ``as_of``'s month in its own year
    are not planned, so a ticker has ``13 * years_back + 1 + month(as_of)`` chunks.
    """
    return plan_from_requests(normalized_requests(requests), default_years_back)


def plan_from_requests(
    planned: DataFrame, default_years_back: int = DEFAULT_YEARS_BACK
) -> DataFrame:
    """Chunks of already-normalised requests (``request_id, ticker, is_index, years_back,
    requested_at``)."""
    as_of = F.to_date("requested_at")
    back = F.coalesce(F.col("years_back"), F.lit(default_years_back))
    first_year, last_year = F.year(as_of) - back, F.year(as_of)
    years = F.when(back >= 0, F.sequence(first_year, last_year)).otherwise(
        F.array().cast("array<int>")
    )
    with_year = planned.withColumn("as_of", as_of).withColumn("year", F.explode(years))
    last_month = F.when(F.col("year") == F.year("as_of"), F.month("as_of")).otherwise(F.lit(12))
    # A NULL month stands for the year's daily chunk; 1..last_month are its minute chunks.
    months = F.concat(F.array(F.lit(None).cast("int")), F.sequence(F.lit(1), last_month))
    return with_year.select(
        "request_id",
        "ticker",
        "is_index",
        F.explode(months).alias("month"),
        "year",
    ).select(
        "request_id",
        "ticker",
        "is_index",
        F.when(F.col("month").isNull(), F.lit(DAILY)).otherwise(F.lit(MINUTE)).alias("interval"),
        F.when(F.col("month").isNull(), F.lit(DAILY_CODE))
        .otherwise(F.lit(MINUTE_CODE))
        .alias("interval_code"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
    )


def chunk_path(ticker: Column, interval: Column, year: Column, month: Column) -> Column:
    """``T/1d/YYYY.json`` for a daily chunk, ``T/1m/YYYY/MM.json`` for a minute chunk."""
    return F.when(
        interval == F.lit(DAILY), F.format_string("%s/1d/%04d.json", ticker, year)
    ).otherwise(F.format_string("%s/1m/%04d/%02d.json", ticker, year, month))


def folder_prefix(ticker: Column, interval: Column, year: Column, month: Column) -> Column:
    """Folder of a chunk written in partition layout; a daily chunk's month is stored as 0."""
    return F.format_string(
        "raw/ticker=%s/interval=%s/year=%d/month=%d/",
        ticker,
        interval,
        year,
        F.coalesce(month, F.lit(0)),
    )


def chunk_bounds(chunks: DataFrame) -> DataFrame:
    """Distinct chunks with inclusive first and last date and the Bronze file path."""
    start = F.make_date("year", F.coalesce(F.col("month"), F.lit(1)), F.lit(1))
    end = F.when(F.col("interval") == DAILY, F.make_date("year", F.lit(12), F.lit(31))).otherwise(
        F.last_day(start)
    )
    extra = [c for c in ["is_index"] if c in chunks.columns]
    return (
        chunks.select(*CHUNK_KEY, *extra)
        .dropDuplicates(CHUNK_KEY)
        .withColumn("start_date", start)
        .withColumn("end_date", end)
        .withColumn(
            "path", chunk_path(F.col("ticker"), F.col("interval"), F.col("year"), F.col("month"))
        )
    )


def landed_keys(objects: DataFrame) -> DataFrame:
    """Keys that mark a chunk as landed: every object key, and every partition-layout folder."""
    key = F.col("object_key")
    folder = F.regexp_extract(
        key, r"^(raw/ticker=[^/]+/interval=[^/]+/year=[^/]+/month=[^/]+/)", 1
    )
    return (
        objects.select(key.alias("key"))
        .unionByName(objects.select(folder.alias("key")).filter(F.col("key") != ""))
        .distinct()
    )


def pending_chunks(chunks: DataFrame, objects: DataFrame) -> DataFrame:
    """Chunks not yet in the raw store, so that a rerun fetches only what is missing.

    A chunk is landed when the store holds ``raw/`` + its path (any size), or any object in
    its partition-layout folder. Both tests are equi anti-joins against the store listing.
    """
    keys = landed_keys(objects)
    with_keys = chunks.withColumn("_file_key", F.concat(F.lit("raw/"), F.col("path"))).withColumn(
        "_folder_key",
        folder_prefix(F.col("ticker"), F.col("interval"), F.col("year"), F.col("month")),
    )
    missing = with_keys.join(
        keys.withColumnRenamed("key", "_file_key"), "_file_key", "left_anti"
    ).join(keys.withColumnRenamed("key", "_folder_key"), "_folder_key", "left_anti")
    return missing.drop("_file_key", "_folder_key")


def chunk_files(objects: DataFrame) -> DataFrame:
    """Store objects that are chunk files of either layout, with their chunk key."""
    key = F.col("object_key")
    daily = r"^raw/([A-Z0-9]{3,6})/1d/(\d{4})\.json$"
    minute = r"^raw/([A-Z0-9]{3,6})/1m/(\d{4})/(\d{2})\.json$"
    folder = r"^raw/ticker=([A-Z0-9]{3,6})/interval=(1[dm])/year=(\d+)/month=(\d+)/[^/]+\.json$"
    return objects.select(
        "object_key",
        "modified_at",
        F.when(key.rlike(daily), F.regexp_extract(key, daily, 1))
        .when(key.rlike(minute), F.regexp_extract(key, minute, 1))
        .when(key.rlike(folder), F.regexp_extract(key, folder, 1))
        .alias("ticker"),
        F.when(key.rlike(daily), F.lit(DAILY))
        .when(key.rlike(minute), F.lit(MINUTE))
        .when(key.rlike(folder), F.regexp_extract(key, folder, 2))
        .alias("interval"),
        F.when(key.rlike(daily), F.regexp_extract(key, daily, 2))
        .when(key.rlike(minute), F.regexp_extract(key, minute, 2))
        .when(key.rlike(folder), F.regexp_extract(key, folder, 3))
        .cast("int")
        .alias("year"),
        F.when(key.rlike(minute), F.regexp_extract(key, minute, 3).cast("int"))
        .when(key.rlike(folder), F.nullif(F.regexp_extract(key, folder, 4).cast("int"), F.lit(0)))
        .alias("month"),
    ).filter(F.col("ticker").isNotNull())


def refresh_open_chunks(objects: DataFrame) -> DataFrame:
    """Landed chunks whose every file was written before the chunk's period had ended.

    Such a chunk was fetched while its year (daily) or month (minute) was still open and must
    be fetched again to be complete. The period ends at 00:00 of the day after its last date.
    """
    files = chunk_files(objects)
    per_chunk = files.groupBy(*CHUNK_KEY).agg(F.max("modified_at").alias("last_modified"))
    valid_month = F.col("month").between(1, 12)
    period_end = F.when(
        F.col("month").isNull(), F.make_date(F.col("year") + 1, F.lit(1), F.lit(1))
    ).when(valid_month, F.add_months(F.make_date("year", "month", F.lit(1)), 1))
    return per_chunk.filter(F.col("last_modified") < period_end.cast("timestamp_ntz")).select(
        *CHUNK_KEY, "last_modified"
    )


def lake_top_level_names(objects: DataFrame) -> DataFrame:
    """Distinct names directly below ``raw/`` in the store listing."""
    name = F.regexp_extract(F.col("object_key"), r"^raw/([^/]+)", 1)
    return objects.select(name.alias("name")).filter(F.col("name") != "").distinct()


def list_lake_tickers(objects: DataFrame) -> DataFrame:
    """Top-level store names that look like tickers, ascending by code point.

    A name is listed when it has at least three characters, at least one cased letter and no
    lower-case letter (digits, ``_``, ``-`` and ``=`` are uncased).
    """
    name = F.col("name")
    listed = (F.length(name) >= 3) & (F.lower(name) != name) & (F.upper(name) == name)
    return (
        lake_top_level_names(objects)
        .filter(listed)
        .select(name.alias("ticker"))
        .orderBy("ticker")
    )


# ---------------------------------------------------------------------------------------------
# Fetched pages


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def page_json(body: Column) -> Column:
    """The one JSON value a body holds, as text; NULL when the body is not valid JSON.

    Read as the only element of an array, so that text after the value is an error too.
    """
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", STRICT_JSON)
    return F.when(F.size(values) == 1, F.get(values, 0))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Fetched pages with their bodies parsed: valid JSON or not, the candles and how many rows these have.

    ``continues`` is true for a page after which the download asks for the next page: an OK
    status, a ``candles`` object and a full page of rows. The body itself is dropped.
    """
    return (
        pages.withColumn("_json", page_json(F.col("body")))
        .withColumn("valid_json", F.col("_json").isNotNull())
        .withColumn("candles", F.from_json("_json", PAGE_BODY_SCHEMA)["candles"])
        .withColumn("data_rows", F.when(F.col("candles.data").isNotNull(), F.size("candles.data")))
        .withColumn(
            "continues",
            F.coalesce((F.col("http_status") == 200) & (F.col("data_rows") >= PAGE_SIZE), F.lit(False)),
        )
        .drop("_json", "body")
    )


def replayed_pages(pages: DataFrame) -> DataFrame:
    """Replay the paged download of every chunk: parsed pages with ``page_order``, NULL if not consumed.

    The first request asks for row 0; each next request starts after the rows just received.
    A request is answered by the chunk's page with that ``start_row`` (none means an empty
    answer). The chunk stops after a page that does not continue (error status, a body that
    is not JSON or has no candles, or fewer than 500 rows) or after an empty answer.

    The chain is walked with ``aggregate`` over the chunk's sorted page summaries, which a window
    puts beside each page, so every body is parsed once and shuffled once. A chunk's pages are
    bounded by the calendar (a month of minute bars is at most 90 full pages).
    """
    summary = F.struct("start_row", "page_id", F.coalesce("data_rows", F.lit(0)).alias("rows"), "continues")
    walk = F.aggregate(
        F.array_sort("_pages"),
        F.struct(
            F.lit(0).cast("long").alias("next_start"),
            F.lit(True).alias("open"),
            F.array().cast("array<long>").alias("ids"),
        ),
        lambda acc, p: F.when(
            acc["open"] & (p["start_row"].cast("long") == acc["next_start"]),
            F.struct(
                (acc["next_start"] + p["rows"]).alias("next_start"),
                p["continues"].alias("open"),
                F.array_append(acc["ids"], p["page_id"]).alias("ids"),
            ),
        ).otherwise(acc),
        lambda acc: acc["ids"],
    )
    return (
        parsed_pages(pages)
        .withColumn("_pages", F.collect_list(summary).over(Window.partitionBy(*PAGE_CHUNK_KEY)))
        .withColumn("page_order", F.nullif(F.array_position(walk, F.col("page_id")), F.lit(0)))
        .drop("_pages")
    )


def fetch_paged_candles(pages: DataFrame) -> DataFrame:
    """The pages each chunk's download consumes, with their row counts and the stop flag."""
    return replayed_pages(pages).filter(F.col("page_order").isNotNull()).select(
        "page_id",
        "run_id",
        "ticker",
        "interval_code",
        "start_row",
        "http_status",
        "data_rows",
        (~F.col("continues")).alias("last"),
    )


def _cell(field: str) -> Column:
    position = F.nullif(F.array_position(F.col("_columns"), F.lit(field)), F.lit(0))
    return F.try_element_at(F.col("_row"), position.cast("int"))


def page_records(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Candle records of parsed pages with an OK status, after the columns named in ``keep``."""
    rows = parsed.filter(F.col("http_status") == 200).select(
        *keep, F.col("candles.columns").alias("_columns"), F.posexplode("candles.data").alias("row_no", "_row")
    )
    numeric = {"open", "close", "high", "low", "volume", "value"}
    fields = [
        (lenient_double(_cell(f)) if f in numeric else _cell(f)).alias(f) for f in BRONZE_FIELDS
    ]
    return rows.select(*keep, F.col("row_no").cast("int").alias("row_no"), *fields)


def decode_candle_pages(pages: DataFrame) -> DataFrame:
    """Candle records of OK pages, each row zipped with the page's header by name.

    Header order is free; a missing name, a short row or a JSON null gives NULL; numeric cells
    may be numbers or numeric text, and are NULL when unparsable. Extra cells are ignored.
    """
    return page_records(parsed_pages(pages), ["page_id"])


def stopped_by_error() -> Column:
    """True for a page that ends its chunk with an error status or a body that is not JSON."""
    return ~F.col("continues") & ((F.col("http_status") != 200) | ~F.col("valid_json"))


def replay_outcomes(replayed: DataFrame) -> DataFrame:
    """Outcome of every chunk of :func:`replayed_pages`: SUCCESS with its records, EMPTY or FAILED.

    FAILED when the page that stopped the chunk has an error status or a body that is not
    JSON; such a chunk lands nothing even if earlier pages had rows. Otherwise SUCCESS when the
    consumed pages hold at least one record, else EMPTY. ``latest`` is the time and id of the
    consumed page that was fetched last, NULL for a chunk without any.
    """
    consumed = F.col("page_order").isNotNull()
    per_chunk = replayed.groupBy(*PAGE_CHUNK_KEY).agg(
        F.bool_or(consumed & stopped_by_error()).alias("_failed"),
        F.coalesce(F.sum(F.when(consumed, F.col("data_rows"))), F.lit(0)).cast("long").alias("_records"),
        F.max(F.when(consumed, F.struct("fetched_at", "page_id"))).alias("latest"),
    )
    outcome = (
        F.when(F.col("_failed"), F.lit("FAILED")).when(F.col("_records") > 0, F.lit("SUCCESS")).otherwise(F.lit("EMPTY"))
    )
    return per_chunk.select(
        *PAGE_CHUNK_KEY,
        outcome.alias("outcome"),
        F.when(F.col("_failed"), F.lit(0)).otherwise(F.col("_records")).cast("long").alias("rows"),
        "latest",
    )


def chunk_outcomes(pages: DataFrame) -> DataFrame:
    """Outcome and rows of every chunk in ``pages`` (see :func:`replay_outcomes`)."""
    return replay_outcomes(replayed_pages(pages)).drop("latest")


def ingest_outcomes(pages: DataFrame) -> DataFrame:
    """Per fetch run: chunks, how many succeeded, were empty or failed, and rows saved."""
    return chunk_outcomes(pages).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.count_if(F.col("outcome") == "SUCCESS").alias("succeeded"),
        F.count_if(F.col("outcome") == "EMPTY").alias("empty"),
        F.count_if(F.col("outcome") == "FAILED").alias("failed"),
        F.sum("rows").cast("long").alias("rows_saved"),
    )


def landed_records(replayed: DataFrame) -> DataFrame:
    """Bronze records of the chunks that finished without error, with the run that fetched them."""
    consumed = replayed.filter(F.col("page_order").isNotNull()).withColumn(
        "_failed", F.max(stopped_by_error()).over(Window.partitionBy(*PAGE_CHUNK_KEY))
    )
    minute, from_date = F.col("interval_code") == MINUTE_CODE, F.to_date("from_date")
    return page_records(consumed.filter(~F.col("_failed")), PAGE_CHUNK_KEY).select(
        "run_id",
        "ticker",
        F.when(minute, F.lit(MINUTE)).otherwise(F.lit(DAILY)).alias("interval"),
        F.year(from_date).cast("int").alias("year"),
        F.when(minute, F.month(from_date)).cast("int").alias("month"),
        *BRONZE_FIELDS,
    )


def land_fetched_pages(pages: DataFrame) -> DataFrame:
    """Bronze records of the chunks that finished without error and held rows, with the run that fetched them."""
    return landed_records(replayed_pages(pages))

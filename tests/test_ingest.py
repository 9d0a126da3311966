"""Download planning and page replay on small, hand-built requests and pages.

The exchange pages below are made up for the test: bodies with reordered headers, short rows,
numbers as text, error pages and truncated JSON.
"""

import datetime as dt
import json

from candlelake.operators import ingest
from candlelake.operators.completeness import verify_against_exchange
from candlelake.schemas import SILVER_SCHEMA

PAGE_DDL = (
    "page_id long, run_id string, ticker string, board string, interval_code int, "
    "from_date string, till_date string, start_row int, http_status int, fetched_at timestamp_ntz, "
    "body string"
)
HEADER = ["open", "close", "high", "low", "value", "volume", "begin", "end"]


def body(n, header=HEADER, start=0):
    rows = []
    for i in range(start, start + n):
        cells = {"open": 1.0, "close": 2.0, "high": 3.0, "low": 0.5, "value": 10.0, "volume": i,
                 "begin": f"2024-01-01 {i // 60 % 24:02d}:{i % 60:02d}:00", "end": None}
        rows.append([cells[h] for h in header])
    return json.dumps({"candles": {"columns": header, "data": rows}})


def page(pid, run, start, status, text, ticker="ABC"):
    return (pid, run, ticker, "TQBR", 1, "2024-01-01", "2024-01-31", start, status,
            dt.datetime(2024, 2, 1, 0, 0, pid), text)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGE_DDL)


def test_requests_follow_rows_received(spark):
    rows = [
        page(1, "r0", 0, 200, body(0)),
        page(2, "r499", 0, 200, body(499)),
        page(3, "r500", 0, 200, body(500)),
        page(4, "r500", 500, 200, body(0)),
        page(5, "r1001", 0, 200, body(500)),
        page(6, "r1001", 500, 200, body(500, start=500)),
        page(7, "r1001", 1000, 200, body(1, start=1000)),
        page(8, "r1001", 1500, 200, body(3)),  # never requested
    ]
    consumed = ingest.fetch_paged_candles(pages_df(spark, rows)).collect()
    per_run = {}
    for r in consumed:
        per_run.setdefault(r.run_id, []).append((r.start_row, r.last))
    assert {k: sorted(v) for k, v in per_run.items()} == {
        "r0": [(0, True)],
        "r499": [(0, True)],
        "r500": [(0, False), (500, True)],
        "r1001": [(0, False), (500, False), (1000, True)],
    }


def test_outcomes_failed_empty_success(spark):
    rows = [
        page(1, "fail2", 0, 200, body(500)),
        page(2, "fail2", 500, 500, '{"error": "temporarily unavailable", "code": 500}'),
        page(3, "trunc", 0, 200, body(3)[:40]),
        page(4, "empty", 0, 200, json.dumps({"candles": {"columns": HEADER, "data": []}})),
        page(5, "nocandles", 0, 200, json.dumps({"other": 1})),
        page(6, "ok", 0, 200, body(3)),
        page(7, "html", 0, 404, "<html>not found</html>"),
    ]
    out = {r.run_id: r for r in ingest.ingest_outcomes(pages_df(spark, rows)).collect()}
    assert (out["fail2"].failed, out["fail2"].rows_saved) == (1, 0)
    assert out["trunc"].failed == 1
    assert out["empty"].empty == 1 and out["nocandles"].empty == 1
    assert (out["ok"].succeeded, out["ok"].rows_saved) == (1, 3)
    assert out["html"].failed == 1
    landed = ingest.land_fetched_pages(pages_df(spark, rows)).collect()
    assert len(landed) == 3 and {(r.interval, r.year, r.month) for r in landed} == {("1m", 2024, 1)}


def test_bodies_are_parsed_once(spark, tmp_path):
    path = str(tmp_path / "pages")
    pages_df(spark, [page(1, "r", 0, 200, body(3))]).write.parquet(path)
    for job in (ingest.ingest_outcomes, ingest.land_fetched_pages, ingest.fetch_paged_candles):
        plan = job(spark.read.parquet(path))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") == 1 and plan.count("from_json(StructField(candles") <= 1, plan


def test_lake_is_compared_with_the_latest_complete_download(spark):
    rows = [
        page(1, "old", 0, 200, body(9)),
        page(2, "new", 0, 200, body(4)),
        page(3, "failed", 0, 500, "busy"),
        page(4, "r", 0, 200, body(0), ticker="NONE"),
        page(5, "r", 0, 200, body(2), ticker="BAD")[:5] + ("2024-01-31", "2024-01-01") + page(5, "r", 0, 200, body(2))[7:],
        page(6, "r", 0, 200, body(2), ticker="FEB")[:5] + ("2024-02-01", "2024-02-29") + page(6, "r", 0, 200, body(2))[7:],
    ]
    bars = [(minute, 1.0, 3.0, 0.5, 2.0, float(minute)) for minute in (0, 1, 7)] + [(2, None, 3.0, 0.5, 2.0, 2.0)]
    stored = [("ABC", "1m", dt.datetime(2024, 1, 1, 0, m), *values) for m, *values in bars]
    stored += [("ABC", "1m", dt.datetime(2024, 2, 1), 1.0, 1.0, 1.0, 1.0, 1.0), ("ABC", "1d", dt.datetime(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0)]
    silver = spark.createDataFrame(stored, SILVER_SCHEMA)
    found = {row.ticker: tuple(row)[4:] for row in verify_against_exchange(silver, pages_df(spark, rows)).collect()}
    # Minute 3 is missing, minute 7 is extra and minute 2 has no open price in the lake.
    assert found == {"ABC": (4, 4, 1, 1, 1), "NONE": (0, 0, 0, 0, 0), "FEB": (0, 0, 0, 0, 0)}


def test_decode_by_header_name(spark):
    reordered = ["begin", "volume", "close", "open", "end"]
    text = json.dumps({"candles": {"columns": reordered, "data": [
        ["2024-01-01 10:00:00", "12", 3.5, None, "2024-01-01 10:00:59"],
        ["2024-01-01 10:01:00", "n/a"],
        ["2024-01-01 10:02:00", 7, 1.25, 2, "x", "extra"],
    ]}})
    out = ingest.decode_candle_pages(pages_df(spark, [page(1, "r", 0, 200, text)])).orderBy("row_no").collect()
    assert [(r.begin, r.volume, r.close, r.open, r.high, r.value) for r in out] == [
        ("2024-01-01 10:00:00", 12.0, 3.5, None, None, None),
        ("2024-01-01 10:01:00", None, None, None, None, None),
        ("2024-01-01 10:02:00", 7.0, 1.25, 2.0, None, None),
    ]


def test_plan_counts_chunks_and_bounds(spark):
    requests = spark.createDataFrame(
        [(1, 1, [" sber ", "SBER", "\tIXCMP\n", ""], 1, dt.datetime(2024, 2, 15, 9, 0))],
        "request_id long, user_id long, tickers array<string>, years_back int, requested_at timestamp_ntz",
    )
    plan = ingest.plan_chunks(requests)
    per_ticker = {r.ticker: r["count"] for r in plan.groupBy("ticker").count().collect()}
    assert per_ticker == {"SBER": 16, "IXCMP": 16}
    bounds = {(r.ticker, r.interval, r.year, r.month): (r.end_date, r.path) for r in ingest.chunk_bounds(plan).collect()}
    assert bounds[("SBER", "1m", 2024, 2)] == (dt.date(2024, 2, 29), "SBER/1m/2024/02.json")
    assert bounds[("SBER", "1d", 2023, None)] == (dt.date(2023, 12, 31), "SBER/1d/2023.json")
    assert ("SBER", "1m", 2024, 3) not in bounds
    index = ingest.normalize_tickers(requests).filter("ticker = 'IXCMP'").first()
    assert (index.is_index, index.market, index.board) == (True, "index", "SNDX")


def test_landed_chunks_are_skipped(spark):
    requests = spark.createDataFrame(
        [(1, 1, ["ABC"], 0, dt.datetime(2024, 2, 15))],
        "request_id long, user_id long, tickers array<string>, years_back int, requested_at timestamp_ntz",
    )
    objects = spark.createDataFrame(
        [("raw/ABC/1d/2024.json", 0, dt.datetime(2024, 1, 1)),
         ("raw/ticker=ABC/interval=1m/year=2024/month=2/part-0.json", 10, dt.datetime(2024, 1, 1))],
        "object_key string, size_bytes long, modified_at timestamp_ntz",
    )
    bounds = ingest.chunk_bounds(ingest.plan_chunks(requests))
    pending = {(r.interval, r.month) for r in ingest.pending_chunks(bounds, objects).collect()}
    assert pending == {("1m", 1)}


def test_ticker_normalisation_unicode(spark):
    # Made-up typed input: a no-break space, an ideographic space, a tab and a Cyrillic "А".
    typed = [" sber　", "\tSBER", "АBC", "abc", "  ", None, "ixcmp"]
    requests = spark.createDataFrame(
        [(1, 1, typed, None, dt.datetime(2024, 5, 1))],
        "request_id long, user_id long, tickers array<string>, years_back int, requested_at timestamp_ntz",
    )
    got = {(r.ticker, r.is_index, r.board) for r in ingest.normalize_tickers(requests).collect()}
    assert got == {("SBER", False, "TQBR"), ("АBC", False, "TQBR"), ("ABC", False, "TQBR"), ("IXCMP", True, "SNDX")}


def test_store_listing_rule(spark):
    keys = ["raw/ABCDEFGH/1d/2024.json", "raw/0007/1d/2022.json", "raw/ticker=ABC/interval=1d/year=2024/month=0/p.json",
            "raw/AB/", "raw/fyyb/1d/2024.json", "raw/Mixed/x.json", "raw/ZRVK/", "raw/_SUCCESS", "raw/A_B-C/x.json"]
    objects = spark.createDataFrame([(k, 0, dt.datetime(2024, 1, 1)) for k in keys],
                                    "object_key string, size_bytes long, modified_at timestamp_ntz")
    assert [r.ticker for r in ingest.list_lake_tickers(objects).collect()] == ["ABCDEFGH", "A_B-C", "ZRVK", "_SUCCESS"]

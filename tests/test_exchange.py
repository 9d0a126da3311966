"""Paged download through an injected transport, and listing a store of real files.

The exchange answers below are made up for the test.
"""

import json
import os
import sys

from pyspark import cloudpickle

# The fake exchange runs inside Spark tasks, which cannot import this test module by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER = ["open", "close", "high", "low", "value", "volume", "begin", "end"]


def page_of(n, start):
    rows = [[1.0, 2.0, 3.0, 0.5, 10.0, i, f"2024-01-01 00:{i % 60:02d}:00", None] for i in range(start, start + n)]
    return json.dumps({"candles": {"columns": HEADER, "data": rows}})


class FakeExchange:
    """Answers chunk requests from a table of row counts per ticker; counts every call."""

    def __init__(self, sizes, fail=None):
        self.sizes, self.fail, self.calls = sizes, fail or {}, []

    def __call__(self, params):
        self.calls.append((params["ticker"], params["start"]))
        if (params["ticker"], params["start"]) in self.fail:
            return self.fail[(params["ticker"], params["start"])]
        total = self.sizes[params["ticker"]]
        return 200, page_of(max(0, min(500, total - params["start"])), params["start"])


def chunk(ticker):
    return {"run_id": "r", "ticker": ticker, "board": "TQBR", "interval_code": 1,
            "from_date": "2024-01-01", "till_date": "2024-01-31"}


def test_live_run_lands_and_refreshes(spark):
    import datetime as dt

    from candlelake.plans.etl import Lake, run_etl_live
    from candlelake.sinks.gold import read_gold

    requests = spark.createDataFrame(
        [(1, 1, [" abc "], 0, dt.datetime(2024, 1, 20))],
        "request_id long, user_id long, tickers array<string>, years_back int, requested_at timestamp_ntz",
    )
    objects = spark.createDataFrame([], "object_key string, size_bytes long, modified_at timestamp_ntz")
    exchange = FakeExchange({"ABC": 3})
    lake = Lake.fresh(spark)
    report = {(r.interval, r.month): (r.outcome, r.rows) for r in run_etl_live(requests, objects, exchange, lake, 2).collect()}
    assert report == {("1d", None): ("SUCCESS", 3), ("1m", 1): ("SUCCESS", 3)}
    gold = read_gold(spark, lake.gold_root)
    assert sorted((r.interval, r.ts.minute) for r in gold.collect()) == [("1d", 0), ("1d", 1), ("1d", 2), ("1m", 0), ("1m", 1), ("1m", 2)]



def test_failed_chunks_and_failed_runs_are_logged(spark):
    import datetime as dt

    import pytest

    from candlelake.operators.runs import run_latest_state
    from candlelake.plans.etl import Lake, run_etl_live

    requests = spark.createDataFrame(
        [(1, 1, ["ABC"], 0, dt.datetime(2024, 1, 20))],
        "request_id long, user_id long, tickers array<string>, years_back int, requested_at timestamp_ntz",
    )
    objects = spark.createDataFrame([], "object_key string, size_bytes long, modified_at timestamp_ntz")

    def broken_exchange(params):
        raise RuntimeError("made-up outage for the test")

    lake = Lake.fresh(spark)
    report = run_etl_live(requests, objects, broken_exchange, lake, 2).collect()
    assert {r.outcome for r in report} == {"FAILED"}
    assert [(s.state, s.progress) for s in run_latest_state(spark.read.parquet(lake.run_log)).collect()] == [("SUCCESS", 100)]

    blocked = Lake.fresh(spark)
    local = blocked.silver_path.removeprefix("file:")
    os.makedirs(os.path.dirname(local), exist_ok=True)
    with open(local, "w") as handle:
        handle.write("a file where Silver should go")
    with pytest.raises(Exception):
        run_etl_live(requests, objects, FakeExchange({"ABC": 3}), blocked, 2)
    states = run_latest_state(spark.read.parquet(blocked.run_log)).collect()
    assert [s.state for s in states] == ["FAILURE"]

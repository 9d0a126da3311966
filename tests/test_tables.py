"""Gold publishing, Silver partition replacement, run-status folding and keyed upserts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlelake.operators import records, runs
from candlelake.plans.refresh import bronze_to_silver, silver_to_gold
from candlelake.sinks.gold import GoldKeyError, publish_full_refresh, read_gold
from candlelake.workspace import fresh_dir

RAW_DDL = (
    "file_path string, begin string, open double, close double, high double, low double, "
    "volume double, value double, end string"
)
SILVER_DDL = (
    "ticker string, interval string, ts timestamp_ntz, open double, high double, low double, "
    "close double, volume double"
)


def silver_rows(spark, spec):
    rows = [(t, "1d", dt.datetime(2024, 1, d), 1.0, 1.0, 1.0, c, 1.0) for t, d, c in spec]
    return spark.createDataFrame(rows, SILVER_DDL)


def test_replace_tickers_follows_the_request(spark):
    root = fresh_dir(spark, "gold-test")
    old = silver_rows(spark, [("AAA", 1, 1.0), ("BBB", 1, 2.0), ("CCC", 1, 3.0)])
    silver_to_gold(old, root, None, "2024-07-01 00:00:00")
    new = silver_rows(spark, [("AAA", 2, 5.0), ("DDD", 1, 9.0)])
    silver_to_gold(new, root, ["AAA", "BBB"], "2025-01-10 00:00:00")
    got = sorted((r.ticker, r.ts.day, r.created_at.year) for r in read_gold(spark, root).collect())
    assert got == [("AAA", 2, 2025), ("CCC", 1, 2024)]
    with pytest.raises(ValueError):
        silver_to_gold(new, root, [], "2025-01-10 00:00:00")


def test_bad_keys_and_empty_input_leave_gold_unchanged(spark):
    root = fresh_dir(spark, "gold-test")
    silver_to_gold(silver_rows(spark, [("AAA", 1, 1.0)]), root)
    before = read_gold(spark, root).collect()
    repeated = silver_rows(spark, [("AAA", 1, 1.0), ("AAA", 1, 2.0)]).withColumn("sma_20", F.lit(1.0)).withColumn(
        "rsi_14", F.lit(50.0)).withColumn("created_at", F.lit("2025-01-01").cast("timestamp_ntz"))
    with pytest.raises(GoldKeyError):
        publish_full_refresh(repeated, root)
    assert publish_full_refresh(repeated.limit(0), root) is None
    assert read_gold(spark, root).collect() == before


EVENTS_DDL = (
    "seq long, run_id string, kind string, ticker string, progress int, status string, "
    "state string, logged_at timestamp_ntz"
)


def test_run_state_fold(spark):
    t = dt.datetime(2024, 1, 1)
    events = spark.createDataFrame(
        [
            (1, "r1", "update", None, 50, "early", "RUNNING", t),
            (2, "r1", "add", "ABC", 0, "Queued", "PENDING", t),
            (3, "r1", "update", None, 0, "", None, t),
            (4, "r1", "update", None, None, "Downloading", "RUNNING", t),
            (5, "r1", "update", None, None, "Downloading", "RUNNING", t),
            (6, "r2", "update", None, 10, "x", "RUNNING", t),
            (7, "r3", "add", "XYZ", 0, "Queued", "PENDING", t),
        ],
        EVENTS_DDL,
    )
    got = {r.run_id: r for r in runs.run_latest_state(events).collect()}
    assert set(got) == {"r1", "r3"}
    assert (got["r1"].progress, got["r1"].status, got["r1"].state, got["r1"].last_seq) == (0, "Downloading", "RUNNING", 5)
    queue = runs.run_queue_view(runs.run_latest_state(events), 5).collect()
    assert [r.run_id for r in queue] == ["r3", "r1"]


def test_upsert_keeps_ids_and_is_idempotent(spark):
    target = spark.createDataFrame(
        [(1, 7, "Spread", "a", dt.datetime(2023, 1, 1)), (5, 7, "spread", "b", dt.datetime(2023, 1, 2))],
        "id long, user_id long, name string, code string, created_at timestamp_ntz",
    )
    saves = spark.createDataFrame(
        [(1, 7, "Spread", "new-a", dt.datetime(2025, 1, 1)), (2, 7, "Spread ", "c", dt.datetime(2025, 1, 1)),
         (3, 7, "Spread ", "d", dt.datetime(2025, 1, 1)), (4, 8, "Spread", "e", dt.datetime(2025, 1, 3))],
        "save_id long, user_id long, name string, code string, saved_at timestamp_ntz",
    )
    once = records.upsert_by_key(target, saves)
    got = {(r.user_id, r.name): (r.id, r.code) for r in once.collect()}
    assert got[(7, "Spread")] == (1, "new-a") and got[(7, "spread")] == (5, "b")
    assert got[(7, "Spread ")] == (6, "d") and got[(8, "Spread")] == (7, "e")
    twice = records.upsert_by_key(once, saves)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))

"""Streaming jobs over small files, landed and read in several runs, on rows made up for these tests."""

import datetime as dt

from candlelake.operators.runs import run_latest_state
from candlelake.streaming import hourly, runs, stalls

BAR_SCHEMA = "ticker string, ts timestamp_ntz, open double, high double, low double, close double, volume double, landed_at timestamp_ntz"
TEN = dt.datetime(2024, 3, 1, 10)


def minute(at, landed_days, *values):
    return ("AAA", TEN + dt.timedelta(minutes=at), *values, TEN + dt.timedelta(days=landed_days))


def test_hourly_candles_change_until_their_delay_is_over(spark, tmp_path):
    nan = float("nan")
    landings = [
        [minute(1, 1, 5.0, 6.0, 4.0, 5.5, 10.0), minute(70, 1, None, nan, None, 7.0, None)],
        # A better copy of the first bar, an earlier bar without an opening price, and a repeated row.
        [minute(1, 9, 5.0, 6.5, 4.0, 5.6, 11.0), minute(0, 9, nan, 6.0, 3.0, 5.0, 1.0), minute(0, 9, nan, 6.0, 3.0, 5.0, 1.0)],
        [minute(2, 61, 1.0, 99.0, 1.0, 1.0, 1.0), minute(600, 61, 1.0, 1.0, 1.0, 1.0, 1.0)],
        [minute(2, 99, 1.0, 99.0, 1.0, 1.0, 1.0), minute(3, 99, 1.0, 99.0, 1.0, 1.0, 1.0), minute(900, 99, 2.0, 2.0, 2.0, 2.0, 2.0)],
    ]
    seen = []
    for rows in landings:
        spark.createDataFrame(rows, BAR_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/bars")
        stream = spark.readStream.schema(BAR_SCHEMA).parquet(f"{tmp_path}/bars")
        hourly.live_hourly_candles(stream, f"{tmp_path}/log", f"{tmp_path}/checkpoint").awaitTermination()
        seen.append({row.ts.hour: row[2:] for row in hourly.read_hourly_candles(spark, f"{tmp_path}/log").collect()})
    assert seen[0] == {10: (5.0, 6.0, 4.0, 5.5, 10.0, 1, 0), 11: (None, None, None, 7.0, None, 1, 0)}
    assert seen[1][10] == (5.0, 6.5, 3.0, 5.6, 12.0, 2, 0)
    assert seen[2][10] == (*seen[1][10][:-1], 1) and seen[2][20][-2:] == (0, 1)
    assert seen[3][10] == (*seen[1][10][:-1], 3) and seen[3][1] == (None, None, None, None, None, 0, 1)


def test_bars_of_one_day_share_a_state_entry(spark, tmp_path):
    rows = [minute(60 * hour, days, 5.0, 6.0, 4.0, 5.5, 10.0) for hour in range(8) for days in (1, 61)]
    spark.createDataFrame(rows, BAR_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/bars")
    hourly.live_hourly_candles(
        spark.readStream.schema(BAR_SCHEMA).parquet(f"{tmp_path}/bars"), f"{tmp_path}/log", f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert spark.read.format("statestore").option("batchId", 0).load(f"{tmp_path}/checkpoint").count() == 1
    hours = hourly.read_hourly_candles(spark, f"{tmp_path}/log").collect()
    assert {(row.ts.hour, row.bars, row.late_rows) for row in hours} == {(10 + hour, 1, 1) for hour in range(8)}


def test_streamed_run_states_equal_those_of_the_whole_log(spark, tmp_path):
    rows = [
        (1, "a", "add", "AAA", 0, "queued", "PENDING", None), (2, "b", "update", None, 5, None, None, None),
        (3, "a", "update", None, 40, "", "RUNNING", None), (4, "b", "add", "BBB", 0, None, "PENDING", None),
        (5, "a", "update", None, None, "done", "SUCCESS", None), (6, "b", "update", None, 9, None, None, None),
    ]
    for start in range(0, len(rows), 2):
        spark.createDataFrame(rows[start : start + 2], runs.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        stream = spark.readStream.schema(runs.EVENT_SCHEMA).parquet(f"{tmp_path}/log")
        runs.live_run_status(spark, stream, f"{tmp_path}/state", f"{tmp_path}/checkpoint").awaitTermination()
    whole = run_latest_state(spark.createDataFrame(rows, runs.EVENT_SCHEMA))
    found = runs.read_run_state(spark, f"{tmp_path}/state")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, whole.select(found.columns).collect()))


def test_stalls_show_while_runs_are_silent(spark, tmp_path):
    at = lambda seconds: TEN + dt.timedelta(seconds=seconds)
    landings = [
        [(1, "a", "add", "AAA", 0, "", "PENDING", at(0)), (2, "b", "update", None, 5, None, "RUNNING", at(1)), (3, "b", "update", None, 6, None, None, at(200))],
        [(4, "a", "update", None, 40, "", "RUNNING", at(230)), (5, "b", "add", "BBB", None, None, None, at(231))],
        [(6, "a", "update", None, None, "", "SUCCESS", at(300)), (7, "c", "update", None, 1, "", "RUNNING", at(900))],
    ]
    seen = []
    for rows in landings:
        spark.createDataFrame(rows, runs.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        stream = spark.readStream.schema(runs.EVENT_SCHEMA).parquet(f"{tmp_path}/log")
        stalls.watch_runs(stream, f"{tmp_path}/waits", f"{tmp_path}/checkpoint").awaitTermination()
        seen.append(sorted(map(tuple, stalls.stalled_runs(spark, f"{tmp_path}/waits").collect())))
    first = ("a", 1, at(0), None, 0, "PENDING")
    assert seen[0] == [first] and seen[1] == [(*first[:3], at(230), *first[4:])]
    assert seen[2] == [*seen[1], ("b", 5, at(231), None, None, None)]

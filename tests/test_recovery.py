"""Writes and reruns that meet what an interrupted or competing run left behind."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlelake.functions.numbers import lenient_double
from candlelake.operators import ingest, records
from candlelake.plans.refresh import silver_metrics
from candlelake.sinks import gold
from candlelake.workspace import fresh_dir

BARS = "ticker string, interval string, ts timestamp_ntz, open double, high double, low double, close double, volume double"


def gold_of(spark, ticker, close):
    rows = [(ticker, "1d", dt.datetime(2024, 1, d), 1.0, 1.0, 1.0, close, 1.0) for d in (2, 3)]
    return silver_metrics(spark.createDataFrame(rows, BARS))


def test_many_new_keys_all_arrive_with_distinct_ids(spark):
    target = spark.createDataFrame(
        [(9, 1, "kept", "x", dt.datetime(2023, 1, 1))], "id long, user_id long, name string, code string, created_at timestamp_ntz"
    )
    saves = spark.range(40_000).select(
        F.col("id").alias("save_id"), (F.col("id") % 400).alias("user_id"), F.col("id").cast("string").alias("name"),
        F.repeat(F.sha2(F.col("id").cast("string"), 256), 16).alias("code"), F.lit("2025-01-01").cast("timestamp_ntz").alias("saved_at"),
    )
    merged = records.upsert_by_key(target, saves)
    counts = merged.agg(F.count("*"), F.countDistinct("id"), F.countDistinct("user_id", "name"), F.min("id")).first()
    assert tuple(counts) == (40_001, 40_001, 40_001, 9)


def test_publish_ignores_what_a_killed_publish_left(spark):
    root = fresh_dir(spark, "gold-killed")
    gold.publish_full_refresh(gold_of(spark, "AAA", 1.0), root)
    gold.write_version(gold_of(spark, "AAA", 5.0), root)
    folder, store = gold._names(spark, root)
    store.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "2"), False).close()
    assert {r.close for r in gold.read_gold(spark, root).collect()} == {1.0}
    gold.publish_replace_tickers(gold_of(spark, "AAA", 2.0), root, ["AAA"])
    assert {r.close for r in gold.read_gold(spark, root).collect()} == {2.0}


def test_clean_up_leaves_only_what_readers_see(spark):
    root = fresh_dir(spark, "gold-clean")
    stored = lambda: spark.read.schema(gold.GOLD_SCHEMA).parquet(f"{root}/{gold.VERSIONS}").count()
    gold.publish_full_refresh(gold_of(spark, "AAA", 1.0).union(gold_of(spark, "BBB", 3.0)), root)
    gold.publish_replace_tickers(gold_of(spark, "AAA", 2.0), root, ["AAA"])
    gold.write_version(gold_of(spark, "AAA", 9.0), root)
    other = gold_of(spark, "AAA", 8.0)
    other.write.partitionBy("ticker").parquet(f"{root}/{gold.VERSIONS}/version=of-another-run")
    assert stored() == 10 and gold.clean_up_gold(spark, root) == 2 and gold.clean_up_gold(spark, root) == 0
    assert stored() == 6 and {(r.ticker, r.close) for r in gold.read_gold(spark, root).collect()} == {("AAA", 2.0), ("BBB", 3.0)}


def test_replacing_a_ticker_leaves_the_files_of_others_in_place(spark):
    root = fresh_dir(spark, "gold-others")
    files = lambda: {r.ticker: r.file for r in gold.read_gold(spark, root).select("ticker", F.input_file_name().alias("file")).collect()}
    gold.publish_full_refresh(gold_of(spark, "AAA", 1.0).union(gold_of(spark, "B/B", 3.0)), root)
    before = files()
    gold.publish_replace_tickers(gold_of(spark, "AAA", 2.0), root, ["AAA"])
    after = files()
    assert after["B/B"] == before["B/B"] and after["AAA"] != before["AAA"]
    gold.publish_replace_tickers(gold_of(spark, "AAA", 2.0).limit(0), root, ["AAA", "B/B"])
    assert gold.read_gold(spark, root).count() == 0 and gold.clean_up_gold(spark, root) == 2


def test_failed_publishes_leave_nothing(spark):
    root = fresh_dir(spark, "gold-failed")
    gold.publish_full_refresh(gold_of(spark, "AAA", 1.0), root)
    with pytest.raises(gold.GoldKeyError):
        gold.publish_replace_tickers(gold_of(spark, "AAA", 2.0).union(gold_of(spark, "AAA", 3.0)), root, ["AAA"])
    assert gold.publish_full_refresh(gold_of(spark, "AAA", 1.0).limit(0), root) is None
    assert spark.read.schema(gold.GOLD_SCHEMA).parquet(f"{root}/{gold.VERSIONS}").count() == 2


def test_losing_publisher_leaves_the_winner_alone(spark, monkeypatch):
    root = fresh_dir(spark, "gold-race")
    gold.publish_full_refresh(gold_of(spark, "AAA", 1.0), root)
    monkeypatch.setattr(gold, "current_version", lambda *_: None)
    with pytest.raises(RuntimeError, match="another publish"):
        gold.publish_full_refresh(gold_of(spark, "AAA", 7.0), root)
    monkeypatch.undo()
    assert {r.close for r in gold.read_gold(spark, root).collect()} == {1.0}


def test_bodies_are_json_to_the_last_character(spark):
    good = '{"candles":{"columns":["begin","close"],"data":[["2024-01-02",1.5]]}}'
    bodies = {
        good: True, good + " x": False, good + good: False, good.replace('"', "\'"): False, good.replace("1.5", "NaN"): False,
        good[:-1] + ',"note":1,"note":2}': True, "[]": True, "": False, good[:-2]: False,
    }
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.body: r.ok for r in rows.select("body", ingest.page_json(F.col("body")).isNotNull().alias("ok")).collect()}
    assert got == bodies


def test_only_written_numbers_are_numbers(spark):
    texts = ["12", " -1.5e3 ", ".5", "12d", "0x1p3", "1f", "", "abc", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    assert [r[0] for r in rows.select(lenient_double(F.col("t"))).collect()] == [12.0, -1500.0, 0.5, None, None, None, None, None, None]

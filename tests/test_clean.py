"""Cleaning rules on small Bronze inputs, including deliberately broken rows."""

import datetime as dt

from pyspark.sql import functions as F

from candlelake.functions.lineage import path_interval, path_ticker
from candlelake.functions.times import bar_time, whole_seconds
from candlelake.operators import clean, quality

RAW_DDL = (
    "file_path string, begin string, open double, close double, high double, low double, "
    "volume double, value double, end string"
)


def test_bar_time_parsing(spark):
    texts = [
        " 2024-02-29 10:00:00", "2024-02-30 11:00:00", "2023-13-45 10:00:00", "2022-07-15",
        "05.03.2024 10:15:00", "2024-01-01 24:00:00", "2024/03/05 10:15", "", None, "n/a",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "b string")
    got = [r.ts for r in df.select(bar_time(F.col("b")).alias("ts")).collect()]
    assert got[0] == dt.datetime(2024, 2, 29, 10, 0)
    assert got[3] == dt.datetime(2022, 7, 15)
    assert all(v is None for i, v in enumerate(got) if i not in (0, 3))


def test_path_lineage_layouts(spark):
    paths = [
        ("raw/0007/1d/2022.json", "0007", "1d"),
        ("raw/ZRVK/1m/2024/01.json", "ZRVK", "1m"),
        ("raw/ticker=GKQQ/interval=1m/year=2022/month=2/part-0.json", "GKQQ", "1m"),
        ("raw/AH/1d/2023.json", None, None),
        ("raw/GBSKXQWA/1m/2022/06.json", None, None),
        ("raw/fyyb/1d/2024.json", None, None),
        ("raw/FYYB/1h/2022/07.json", None, None),
    ]
    df = spark.createDataFrame([(p,) for p, _, _ in paths], "p string")
    got = df.select(path_ticker(F.col("p")).alias("t"), path_interval(F.col("p")).alias("i")).collect()
    assert [(r.t, r.i) for r in got] == [(t, i) for _, t, i in paths]


def test_dedup_prefers_volume_then_prices_nulls_last(spark):
    rows = [
        ("raw/ABC/1d/2024.json", "2024-01-02", 1.0, 10.0, 11.0, 9.0, 5.0, None, None),
        ("raw/ABC/1d/2024.json", "2024-01-02", 1.0, 12.0, 11.0, 9.0, 7.0, None, None),
        ("raw/ABC/1d/2024.json", "2024-01-02", 1.0, 13.0, 11.0, 9.0, None, None, None),
        # A file read twice gives the same row again.
        ("raw/ABC/1d/2024.json", "2024-01-02", 1.0, 12.0, 11.0, 9.0, 7.0, None, None),
        ("raw/ABC/1d/2024.json", "2024-01-03", None, 8.0, None, None, None, None, None),
        ("raw/ABC/1d/2024.json", "2024-01-04", 1.0, float("nan"), 1.0, 1.0, 1.0, None, None),
        ("raw/ABC/1d/2024.json", "2024-01-05", 1.0, None, 1.0, 1.0, 1.0, None, None),
        ("raw/ABC/1d/notes.txt", "2024-01-06", 1.0, 1.0, 1.0, 1.0, 1.0, None, None),
        ("raw/AB/1d/2024.json", "2024-01-06", 1.0, 1.0, 1.0, 1.0, 1.0, None, None),
        (None, None, None, None, None, None, None, None, None),
    ]
    silver = clean.clean_bronze(spark.createDataFrame(rows, RAW_DDL).filter(F.col("file_path").isNotNull()))
    got = {r.ts.day: (r.close, r.volume, r.open) for r in silver.collect()}
    assert got == {2: (12.0, 7.0, 1.0), 3: (8.0, None, None)}


def test_reject_report_accounts_for_every_row(spark):
    rows = [
        ("raw/ABC/1d/2024.json", "2024-01-02", 1.0, 10.0, 1.0, 1.0, 5.0, None, None),
        ("raw/ABC/1d/2024.json", "2024-01-02", 1.0, 11.0, 1.0, 1.0, 6.0, None, None),
        ("raw/ABC/1d/2024.json", "bad", 1.0, 11.0, 1.0, 1.0, 6.0, None, None),
        ("raw/ABC/1d/2024.json", "2024-01-03", 1.0, None, 1.0, 1.0, 6.0, None, None),
        ("raw/AB/1d/2024.json", "2024-01-03", 1.0, 1.0, 1.0, 1.0, 6.0, None, None),
        ("raw/ABC/README.txt", "2024-01-03", 1.0, 1.0, 1.0, 1.0, 6.0, None, None),
    ]
    report = quality.bronze_reject_report(spark.createDataFrame(rows, RAW_DDL))
    got = {r.reason: r.rows for r in report.collect()}
    assert got == {"not_json": 1, "bad_path": 1, "bad_time": 1, "no_close": 1, "duplicate": 1, "kept": 1}


def test_whole_seconds_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:15.75",)], "t string").select(
            F.col("t").cast("timestamp_ntz").alias("ts")
        )
        assert df.select(whole_seconds(F.col("ts")).alias("w")).first().w == dt.datetime(2024, 3, 10, 2, 30, 15)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_filter_tickers_exact_and_empty_list(spark):
    df = spark.createDataFrame([("0007",), ("7",), ("zrvk",), ("ZRVK",)], "ticker string")
    assert sorted(r.ticker for r in clean.filter_tickers(df, ["ZRVK", "0007"]).collect()) == ["0007", "ZRVK"]
    assert clean.filter_tickers(df, []).count() == 4
    assert clean.filter_tickers(df, None).count() == 4


def test_lineage_searches_a_path_once_for_both_columns(spark):
    paths = [
        "raw/SBER/1d/2024.json", "s3a://lake/raw/ticker=0007/interval=1m/year=2024/month=3/part-0.json", "ticker=ABC/interval=1d/a.json",
        "raw/xticker=ABC/interval=1d/a.json", "raw/ticker=ABC/interval=1m/DEF/1d/a.json", "raw/toolong/1d/ticker=ABC/interval=1m/a.json",
        "raw/ABC/1h/2024.json", "a=b/ABC/1m/x.json", "", None,
    ]
    rows = spark.createDataFrame([(n, p) for n, p in enumerate(paths)], "n int, file_path string")
    found = clean.with_lineage(rows)
    assert found.columns == ["n", "file_path", "ticker", "interval"]
    path = F.col("file_path")
    apart = rows.select("n", "file_path", path_ticker(path).alias("ticker"), path_interval(path).alias("interval"))
    assert sorted(found.collect(), key=lambda r: r.n) == sorted(apart.collect(), key=lambda r: r.n)
    assert [r.ticker for r in found.orderBy("n").collect()] == ["SBER", "0007", "ABC", None, "DEF", "ABC", None, "ABC", None, None]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract(") <= 3

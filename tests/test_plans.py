"""Physical plans: one shuffle per stage, shared series partitioning, pruned reads."""

import datetime as dt

from pyspark.sql import functions as F

from candlelake.functions.times import whole_seconds
from candlelake.operators.clean import clean_bronze
from candlelake.plans.refresh import silver_metrics

SILVER_DDL = (
    "ticker string, interval string, ts timestamp_ntz, open double, high double, low double, "
    "close double, volume double"
)
RAW_DDL = (
    "file_path string, begin string, open double, close double, high double, low double, "
    "volume double, value double, end string"
)


def exchanges(df):
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return sum(1 for line in final.split("\n") if "Exchange hashpartitioning" in line)


def sorts(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Sort [")


def test_only_times_with_a_fraction_are_rebuilt(spark):
    times = [dt.datetime(2024, 3, 10, 2, 30, 15), dt.datetime(1969, 12, 31, 23, 59, 59, 999999), None]
    rows = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz").select(whole_seconds(F.col("ts")).alias("ts"))
    assert [r.ts for r in rows.collect()] == [times[0], dt.datetime(1969, 12, 31, 23, 59, 59), None]
    assert "ELSE make_timestamp_ntz" in rows._jdf.queryExecution().optimizedPlan().toString()


def test_cleaning_shuffles_once_on_the_candle_key(spark):
    raw = spark.createDataFrame(
        [("raw/ABC/1d/2024.json", f"2024-01-{d:02d}", 1.0, 1.0, 1.0, 1.0, 1.0, None, None) for d in range(1, 20)],
        RAW_DDL,
    )
    assert exchanges(clean_bronze(raw)) == 1

"""Checks on candle tables: Gold key constraints and an account of every Bronze row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.functions.lineage import is_json_file
from candlelake.functions.times import bar_time
from candlelake.operators.clean import usable_close, with_lineage
from candlelake.schemas import CANDLE_KEY

REJECT_REASONS = ["not_json", "bad_path", "bad_time", "no_close", "duplicate", "kept"]


def check_gold_keys(df: DataFrame) -> DataFrame:
    """Rows breaking Gold's key rules: a NULL key part, or a key that appears more than once.

    One row per violating (ticker, interval, ts) group, NULLs grouping together, with the
    group's row count and ``problem`` (``null_key`` or ``repeated``). An aggregate with a
    map-side partial count, so a heavily repeated key costs one row per task in the shuffle.
    """
    null_key = F.col("ticker").isNull() | F.col("interval").isNull() | F.col("ts").isNull()
    grouped = (
        df.groupBy(*CANDLE_KEY)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn(
            "problem",
            F.when(null_key, F.lit("null_key")).when(F.col("rows") > 1, F.lit("repeated")),
        )
    )
    return grouped.filter(F.col("problem").isNotNull())


def bronze_reject_report(bronze: DataFrame, path_column: str = "file_path") -> DataFrame:
    """Count every Bronze row by the first cleaning rule it meets, repeats included.

    Reasons, in order: ``not_json``, ``bad_path``, ``bad_time``, ``no_close``, ``duplicate``
    (a non-surviving row of its key) and ``kept``. All six appear, with 0 when unused, and
    ``kept`` equals the number of Silver bars. Per-key counts are pre-aggregated before the
    shuffle, so a key repeated across many files costs one partial row per task.
    """
    typed = bronze.transform(with_lineage, path_column).select(
        F.col(path_column).alias("path"),
        "ticker",
        "interval",
        bar_time(F.col("begin")).alias("ts"),
        "close",
    )
    stage = (
        F.when(~is_json_file(F.col("path")), F.lit("not_json"))
        .when(F.col("ticker").isNull() | F.col("interval").isNull(), F.lit("bad_path"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
        .when(~usable_close(F.col("close")), F.lit("no_close"))
        .otherwise(F.lit("candidate"))
    )
    # Early rejections are counted per reason; every usable row belongs to a key, and each key
    # keeps exactly one survivor, so its other rows are duplicates.
    per_key = (
        typed.withColumn("stage", stage)
        .groupBy("stage", *CANDLE_KEY)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    counted = per_key.groupBy("stage").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("keys")
    )
    split = counted.select(
        F.explode(
            F.when(
                F.col("stage") == "candidate",
                F.array(
                    F.struct(F.lit("duplicate").alias("reason"), (F.col("rows") - F.col("keys")).alias("rows")),
                    F.struct(F.lit("kept").alias("reason"), F.col("keys").alias("rows")),
                ),
            ).otherwise(F.array(F.struct(F.col("stage").alias("reason"), F.col("rows").alias("rows"))))
        ).alias("r")
    ).select("r.reason", "r.rows")
    reasons = bronze.sparkSession.createDataFrame([(r, i) for i, r in enumerate(REJECT_REASONS)], "reason string, pos int")
    return (
        reasons.join(split, "reason", "left")
        .groupBy("reason", "pos")
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"))
        .orderBy("pos")
        .select("reason", "rows")
    )


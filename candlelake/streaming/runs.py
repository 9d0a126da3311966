"""Streaming run status: the run-status log folded batch by batch into a current-state table.

The state table holds one row per registered run and is partitioned into hash buckets of
``run_id``. A batch reads only the buckets of the runs it touches, folds its events onto them
with :func:`candlelake.operators.runs.run_latest_state`, and replaces just those buckets.
The previous state of a run enters the fold as a registration carrying its current values at
its ``last_seq``; events at or below that seq were already applied, so replaying a batch after
a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlelake.operators.runs import STATE_COLUMNS, run_latest_state
from candlelake.workspace import forget_copy, path_exists, write_once

STATE_BUCKETS = 64
EVENT_SCHEMA = (
    "seq long, run_id string, kind string, ticker string, progress int, status string, "
    "state string, logged_at timestamp_ntz"
)
STATE_SCHEMA = (
    "run_id string, ticker string, progress int, status string, state string, last_seq long, "
    "bucket int"
)


def _bucket(run_id: str = "run_id") -> F.Column:
    return F.pmod(F.xxhash64(F.col(run_id)), F.lit(STATE_BUCKETS)).cast("int")


def read_run_state(spark: SparkSession, state_path: str) -> DataFrame:
    if not path_exists(spark, state_path):
        return spark.createDataFrame([], STATE_SCHEMA).select(*STATE_COLUMNS)
    return spark.read.schema(STATE_SCHEMA).parquet(state_path).select(*STATE_COLUMNS)


def fold_batch(events: DataFrame, batch_id: int, state_path: str) -> None:
    """Apply one batch of run events to the state table, rewriting only touched buckets."""
    spark = events.sparkSession
    batch = events.select("seq", "run_id", "kind", "ticker", "progress", "status", "state").withColumn(
        "bucket", _bucket()
    )
    buckets = sorted(r[0] for r in batch.select("bucket").distinct().collect())
    if not buckets:
        return
    previous = (
        spark.read.schema(STATE_SCHEMA).parquet(state_path).filter(F.col("bucket").isin(buckets))
        if path_exists(spark, state_path)
        else spark.createDataFrame([], STATE_SCHEMA)
    )
    as_registration = previous.select(
        F.col("last_seq").alias("seq"),
        "run_id",
        F.lit("add").alias("kind"),
        "ticker",
        "progress",
        "status",
        "state",
        "bucket",
    )
    applied = previous.select("run_id", F.col("last_seq").alias("_applied"))
    new_events = (
        batch.join(applied, "run_id", "left")
        .filter(F.col("_applied").isNull() | (F.col("seq") > F.col("_applied")))
        .drop("_applied")
    )
    # Every run already in the touched buckets enters the fold, so the fold rewrites them whole.
    folded = run_latest_state(as_registration.unionByName(new_events))
    result = folded.withColumn("bucket", _bucket()).select(*STATE_COLUMNS, "bucket")
    # Materialised first, because the write replaces buckets that the result was read from; a
    # repeated batch uses the copy it had finished.
    staged = f"{state_path}-staging/batch={batch_id}"
    (
        write_once(result, staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(state_path)
    )
    forget_copy(spark, staged)


def live_run_status(
    spark: SparkSession,
    events: DataFrame,
    state_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start folding a stream of run events into the state table at ``state_path``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        fold_batch(batch, batch_id, state_path)

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()

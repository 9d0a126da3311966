"""Download runs that stay silent for too long, found while the run log arrives.

Spark's state store holds each run's last event and what the run's state was after it. A batch adds
to a log of waits: those that its events end, and the one that each of its runs is in now. Readers
compare waits without an end with the newest event of all runs, so a stall shows while its run is
still silent. A batch that is repeated replaces its own folder of the log.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlelake.workspace import path_exists, ship_package

ENDED = ("SUCCESS", "FAILURE", "REVOKED")
WAIT_COLUMNS = ["run_id", "seq", "silent_since", "resumed_at", "progress", "state", "newest"]
WAIT_SCHEMA = (
    "run_id string, seq long, silent_since timestamp_ntz, resumed_at timestamp_ntz, progress int, state string, newest timestamp_ntz"
)
STATE_SCHEMA = "seq long, since long, registered boolean, progress int, state string"


def follow_run(key: tuple, parts: Iterable[pd.DataFrame], kept: GroupState) -> Iterator[pd.DataFrame]:
    """The waits that a run's new events end, and the one it is in after them (without an end)."""
    seq, since, registered, progress, state = kept.get if kept.exists else (None, None, False, None, None)
    since = pd.Timestamp(since, unit="us") if since is not None else None
    events = pd.concat(parts).sort_values("seq")
    waits, newest = [], events["logged_at"].max()
    waiting = lambda: registered and state not in ENDED
    for event in events.itertuples():
        if waiting():
            waits.append((key[0], seq, since, event.logged_at, progress, state, newest))
        added = event.kind == "add"
        registered |= added
        if added or not pd.isna(event.progress):
            progress = None if pd.isna(event.progress) else int(event.progress)
        if added or event.state:
            state = event.state
        seq, since = event.seq, event.logged_at
    waits.append((key[0], seq if waiting() else None, since, None, progress, state, newest))
    kept.update((seq, since.value // 1000, registered, progress, state))
    found = pd.DataFrame(waits, columns=WAIT_COLUMNS)
    yield found.astype({"seq": "Int64", "progress": "Int32", "resumed_at": "datetime64[ns]"})


def watch_runs(events: DataFrame, log: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start following a stream of run events, which arrive in order of ``seq``."""
    ship_package(events.sparkSession)
    rows = events.select("run_id", "seq", "kind", "progress", "state", "logged_at")
    waits = rows.groupBy("run_id").applyInPandasWithState(follow_run, WAIT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    writer = waits.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stalled_runs(spark: SparkSession, log: str, timeout: str = "120 seconds") -> DataFrame:
    """One row per wait of a registered, unfinished run that lasted longer than ``timeout``.

    ``seq`` and ``silent_since`` are those of the event before the wait, ``progress`` and ``state`` what
    the run was at. ``resumed_at`` is NULL while the run is still silent.
    """
    columns = WAIT_COLUMNS[:-1]
    if not path_exists(spark, log):
        return spark.createDataFrame([], WAIT_SCHEMA).select(columns)
    waits = spark.read.schema(WAIT_SCHEMA).parquet(log)
    newest = waits.agg(F.max("newest").alias("newest"))
    ends = waits.where("seq IS NOT NULL").groupBy("run_id", "seq", "silent_since", "progress", "state")
    ends = ends.agg(F.max("resumed_at").alias("resumed_at")).join(F.broadcast(newest))
    until = F.coalesce("resumed_at", "newest")
    return ends.where(until > F.col("silent_since") + F.expr(f"INTERVAL {timeout}")).select(columns)

"""Download-run status folded from an append-only log of registrations and partial updates.

A run is registered by an ``add`` row and then changed by ``update`` rows that carry only what
changed. The current state is a per-run fold of the log in ``seq`` order, written here as two
aggregations with map-side partial combining, so a run with a very long log never needs to
sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATE_COLUMNS = ["run_id", "ticker", "progress", "status", "state", "last_seq"]


def _latest(value: str, is_set: Column) -> Column:
    """The value of the latest row (by seq) where ``is_set`` holds."""
    return F.max_by(F.col(value), F.when(is_set, F.col("seq")))


def run_latest_state(events: DataFrame) -> DataFrame:
    """Current state of every registered run.

    The latest ``add`` of a run replaces any earlier state with its own ticker, progress,
    status and state. Later updates set progress when it is not NULL (0 counts) and status
    and state when they are neither NULL nor empty. Updates of runs never added are ignored;
    an update delivered twice changes nothing. ``last_seq`` is the largest seq that counted.
    """
    is_add = F.col("kind") == "add"
    registered = events.filter(is_add).groupBy("run_id").agg(F.max("seq").alias("_add_seq"))
    since_add = events.join(registered, "run_id").filter(F.col("seq") >= F.col("_add_seq"))
    from_add = F.col("seq") == F.col("_add_seq")
    is_update = F.col("kind") == "update"

    def filled(column: str) -> Column:
        return F.col(column).isNotNull() & (F.col(column) != "")

    return since_add.groupBy("run_id").agg(
        _latest("ticker", from_add).alias("ticker"),
        _latest("progress", from_add | (is_update & F.col("progress").isNotNull())).alias("progress"),
        _latest("status", from_add | (is_update & filled("status"))).alias("status"),
        _latest("state", from_add | (is_update & filled("state"))).alias("state"),
        F.max("seq").alias("last_seq"),
    ).select(*STATE_COLUMNS)


def run_queue_view(states: DataFrame, limit: int = 5) -> DataFrame:
    """The first ``limit`` runs for the queue panel: PENDING runs first, then by run_id."""
    pending_first = F.when(F.col("state") == "PENDING", F.lit(0)).otherwise(F.lit(1))
    return (
        states.orderBy(pending_first, F.col("run_id"))
        .limit(limit)
        .select("run_id", "ticker", "progress", "status", "state")
    )

"""Keyed record tables (saved analyses and their owners): upserts and listings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.workspace import fresh_dir


def dense_ids(df: DataFrame, order: list[str], start: DataFrame | int, name: str = "id") -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order``, without a single-task window.

    Rows are range-partitioned and sorted, each partition is numbered locally, and a table of
    per-partition counts (one row per partition, so bounded by the partition count) gives
    each partition its offset. The partitioned rows are written out before they are counted:
    computed twice, they could be partitioned differently and get wrong offsets.
    """
    spark = df.sparkSession
    ordered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    folder = fresh_dir(spark, "numbered-rows")
    ordered.write.parquet(folder)
    ordered = spark.read.schema(ordered.schema).parquet(folder)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    base = start if isinstance(start, DataFrame) else spark.createDataFrame([(int(start),)], "_start long")
    # The start value enters as a pseudo-partition before all others, so the running count of
    # earlier partitions already includes it.
    base_row = base.toDF("_start").select(
        F.lit(-1).alias("_part"), F.col("_start").cast("long").alias("_n"), F.lit(0).cast("long").alias("_first")
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counts.unionByName(base_row)
        .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .filter(F.col("_part") >= 0)
    )
    numbered = ordered.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        name, (F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1).cast("long")
    ).drop("_part", "_pos", "_n", "_first", "_offset")


def upsert_by_key(
    target: DataFrame,
    updates: DataFrame,
    keys: list[str] = ("user_id", "name"),
    update_col: str = "code",
    order_by: list[str] = ("saved_at", "save_id"),
    created_col: str = "created_at",
    time_col: str = "saved_at",
) -> DataFrame:
    """Apply a batch of saves to a keyed table; the last save of a key wins.

    Keys are compared exactly. An existing key keeps its id, key and creation time and takes
    the winning value. A new key gets the winning value, the earliest save time of the batch
    as creation time and a fresh id above every id in the target. Keys without saves are
    unchanged. Applying the same batch twice gives the same rows.
    """
    keys, order_by = list(keys), list(order_by)
    winners = updates.groupBy(*keys).agg(
        F.max_by(F.col(update_col), F.struct(*[F.col(c) for c in order_by])).alias("_new_value"),
        F.min(time_col).alias("_first_saved"),
    )
    merged = target.join(winners, keys, "full_outer")
    existing = merged.filter(F.col("id").isNotNull()).select(
        "id",
        *keys,
        F.coalesce(F.col("_new_value"), F.col(update_col)).alias(update_col),
        created_col,
    )
    new_keys = merged.filter(F.col("id").isNull()).select(
        *keys,
        F.col("_new_value").alias(update_col),
        F.col("_first_saved").alias(created_col),
    )
    max_id = target.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_start"))
    inserted = dense_ids(new_keys, keys, max_id).select("id", *keys, update_col, created_col)
    return existing.unionByName(inserted)


def list_by_owner(
    items: DataFrame, owners: DataFrame, usernames: Iterable[str] | None = None
) -> DataFrame:
    """Every owner's saved analyses, newest first per owner, in one join over all owners.

    Items without a matching owner and owners without items are left out; ``usernames``
    (matched exactly) narrows the listing.
    """
    people = owners.select(F.col("id").alias("user_id"), "username")
    if usernames is not None:
        people = people.filter(F.col("username").isin(list(usernames)))
    return (
        items.join(people, "user_id")
        .select("username", "id", "name", "code", "created_at")
        .orderBy("username", F.col("created_at").desc())
    )

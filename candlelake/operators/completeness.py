"""What the lake lacks or holds in several versions: missing minutes, revised bars, differences from the exchange."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.times import bar_time
from candlelake.operators.clean import SURVIVOR_ORDER, usable_close
from candlelake.operators.ingest import PAGE_CHUNK_KEY, page_records, replay_outcomes, replayed_pages
from candlelake.schemas import CANDLE_KEY, DAILY, MINUTE, MINUTE_CODE
from candlelake.workspace import fresh_dir, write_once

DAY_MINUTES = 24 * 60
#: What one download covers: a series and its first and last date.
PERIOD = ["ticker", "interval", "from_date", "till_date"]


def minute_number(ts: Column) -> Column:
    """Whole minutes from 1970 to a wall-clock time, whatever the session time zone."""
    return F.unix_date(F.to_date(ts)) * DAY_MINUTES + F.hour(ts) * 60 + F.minute(ts)


def next_minute_number(ts: Column) -> Column:
    """The first whole minute that is not before ``ts``."""
    past_the_minute = F.date_part(F.lit("SECOND"), ts) > 0
    return minute_number(ts) + past_the_minute.cast("int")


def minute_time(number: Column) -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(mins=number)


def trading_minutes(sessions: DataFrame) -> DataFrame:
    """Sessions as stretches of minutes ``start <= m < end``, those that touch or overlap joined.

    Sessions without an end or without a whole minute count for nothing.
    """
    order = Window.partitionBy("ticker").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        sessions.select(
            "ticker", next_minute_number(F.col("opens_at")).alias("start"), next_minute_number(F.col("closes_at")).alias("end")
        )
        .filter(F.col("ticker").isNotNull() & (F.col("start") < F.col("end")))
        .withColumn("_apart", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
        .withColumn("_stretch", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("ticker", "_stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("_stretch")
    )


def series_gaps(silver: DataFrame, sessions: DataFrame) -> DataFrame:
    """Stretches of minutes inside trading sessions for which a minute series has no bar.

    Only days from the series' first to its last bar count. Session starts and bars are laid on one
    time line per ticker; what lies between one of them and the next, inside the session, is a gap.
    No minute is ever a row of its own, so long gaps cost nothing.
    """
    bars = silver.filter(F.col("interval") == MINUTE).select(
        "ticker", minute_number(F.col("ts")).alias("minute"), F.lit(None).cast("int").alias("closes")
    )
    starts = trading_minutes(sessions).select("ticker", F.col("start").alias("minute"), F.col("end").alias("closes"))
    ticker = Window.partitionBy("ticker")
    line = ticker.orderBy("minute", F.col("closes").isNull())
    bar = F.when(F.col("closes").isNull(), F.col("minute"))
    first_day = F.floor(F.min(bar).over(ticker) / DAY_MINUTES) * DAY_MINUTES
    day_after = (F.floor(F.max(bar).over(ticker) / DAY_MINUTES) + 1) * DAY_MINUTES
    gaps = (
        bars.unionByName(starts)
        .select(
            "ticker",
            "minute",
            F.last("closes", ignorenulls=True).over(line).alias("_session_end"),
            # A bar covers its own minute; a session start covers none.
            (F.col("minute") + F.col("closes").isNull().cast("int")).alias("_from"),
            F.lead("minute").over(line).alias("_next"),
            first_day.alias("_first_day"),
            day_after.alias("_day_after"),
        )
        .select(
            "ticker",
            F.greatest("_from", "_first_day").alias("start"),
            F.least("_next", "_session_end", "_day_after").alias("end"),
            F.col("_session_end").isNotNull().alias("_traded"),
            F.col("_first_day").isNotNull().alias("_has_bars"),
        )
        .filter(F.col("_traded") & F.col("_has_bars") & (F.col("start") < F.col("end")))
    )
    return gaps.select(
        "ticker",
        minute_time(F.col("start").cast("int")).alias("gap_start"),
        minute_time((F.col("end") - 1).cast("int")).alias("gap_end"),
        (F.col("end") - F.col("start")).cast("long").alias("minutes"),
    )


def bar_revisions(landings: DataFrame) -> DataFrame:
    """Bars that landed with different values, and whether Silver holds the latest of them.

    ``landings`` are complete typed rows with ``landed_at``, ``file_path`` and ``line``, which order
    the landings of a bar. Equal values are combined first, on the map side too, so a bar that landed
    a thousand times unchanged reaches the second step as one row.
    """
    values = ["volume", "close", "high", "low", "open"]
    landing = F.struct("landed_at", "file_path", "line")
    versions = landings.groupBy(*CANDLE_KEY, *values).agg(F.min(landing).alias("_first"), F.max(landing).alias("_last"))
    # The order of the fields is Silver's order among bars that share a key.
    version = F.struct(*values)
    return (
        versions.groupBy(*CANDLE_KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min(F.struct("_first", version.alias("bar"))).alias("first"),
            F.max(F.struct("_last", version.alias("bar"))).alias("last"),
            F.max(version).alias("kept"),
        )
        .filter(F.col("versions") > 1)
        .select(
            *CANDLE_KEY,
            "versions",
            F.col("first._first.landed_at").alias("first_landed_at"),
            F.col("last._last.landed_at").alias("last_landed_at"),
            F.col("first.bar.close").alias("first_close"),
            F.col("last.bar.close").alias("last_close"),
            F.col("first.bar.volume").alias("first_volume"),
            F.col("last.bar.volume").alias("last_volume"),
            F.col("kept").eqNullSafe(F.col("last.bar")).alias("silver_is_latest"),
        )
    )


def downloaded_periods(replayed: DataFrame) -> DataFrame:
    """The latest complete download of every period, with its bounds as dates.

    Downloads that failed or consumed no page are passed over, and so are periods whose bounds are
    no dates or in the wrong order.
    """
    interval = F.when(F.col("interval_code") == MINUTE_CODE, F.lit(MINUTE)).otherwise(F.lit(DAILY))
    complete = replay_outcomes(replayed).filter((F.col("outcome") != "FAILED") & F.col("latest").isNotNull())
    return (
        complete.withColumn("interval", interval)
        .groupBy(*PERIOD)
        .agg(F.max_by(F.struct("run_id", "interval_code"), "latest").alias("download"))
        .select(
            *PERIOD,
            "download.*",
            F.to_date(bar_time(F.col("from_date"))).alias("first_day"),
            F.to_date(bar_time(F.col("till_date"))).alias("last_day"),
        )
        .filter(F.col("first_day") <= F.col("last_day"))
    )


def verify_against_exchange(silver: DataFrame, pages: DataFrame) -> DataFrame:
    """Bars of every downloaded period that the exchange has and the lake lacks, the reverse, and those that differ.

    The recorded pages are parsed once and stored. Silver bars meet the periods by month, so a
    long series is never compared with all of its periods. Both sides then meet in one
    aggregation by period and bar time, which also picks the exchange's bar among repeated ones.
    """
    spark = silver.sparkSession
    replayed = write_once(replayed_pages(pages), fresh_dir(spark, "replayed-pages"))
    periods = write_once(downloaded_periods(replayed), fresh_dir(spark, "downloaded-periods"))
    inside = F.to_date("ts").between(F.col("first_day"), F.col("last_day"))
    values = F.struct(*SURVIVOR_ORDER)

    consumed = replayed.filter(F.col("page_order").isNotNull())
    fetched = (
        page_records(consumed.join(periods, PAGE_CHUNK_KEY), [*PERIOD, "first_day", "last_day"])
        .withColumn("ts", bar_time(F.col("begin")))
        .filter(inside & usable_close(F.col("close")))
        .select(*PERIOD, "ts", values.alias("exchange"), F.lit(None).alias("lake"))
    )
    months = F.sequence(F.trunc("first_day", "month"), F.trunc("last_day", "month"), F.expr("INTERVAL 1 MONTH"))
    stored = (
        silver.withColumn("month", F.trunc("ts", "month"))
        .join(periods.withColumn("month", F.explode(months)), ["ticker", "interval", "month"])
        .filter(inside)
        .select(*PERIOD, "ts", F.lit(None).alias("exchange"), values.alias("lake"))
    )
    bars = fetched.unionByName(stored).groupBy(*PERIOD, "ts").agg(F.max("exchange").alias("exchange"), F.max("lake").alias("lake"))
    has_exchange, has_lake = F.col("exchange").isNotNull(), F.col("lake").isNotNull()
    counts = {
        "exchange_bars": has_exchange,
        "lake_bars": has_lake,
        "missing": has_exchange & ~has_lake,
        "extra": has_lake & ~has_exchange,
        "different": has_exchange & has_lake & ~F.col("exchange").eqNullSafe(F.col("lake")),
    }
    found = bars.groupBy(*PERIOD).agg(*[F.count_if(flag).alias(name) for name, flag in counts.items()])
    return periods.select(*PERIOD).join(found, PERIOD, "left").fillna(0, list(counts))

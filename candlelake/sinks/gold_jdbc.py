"""Gold in a relational database: parallel reads by ticker, staged writes, one-transaction swap.

Executors write the new rows in parallel into a staging table with a random suffix; the driver
then replaces Gold in a single database transaction (delete the requested tickers, or every
row, insert the staged rows, drop the staging table). Readers of the database see the old or
the new table, never a mix; on any failure the transaction rolls back and the staging table is
dropped. The database's JDBC driver must be on the Spark classpath.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.operators.quality import check_gold_keys
from candlelake.schemas import GOLD_COLUMNS, GOLD_SCHEMA
from candlelake.sinks.gold import GoldKeyError

# Column types for tables created by Spark, so text keys get a bounded VARCHAR everywhere.
CREATE_COLUMN_TYPES = "ticker VARCHAR(32), interval VARCHAR(8)"


def _connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def table_exists(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> bool:
    conn = _connection(spark, url, properties)
    try:
        meta = conn.getMetaData()
        for name in {table, table.upper(), table.lower()}:
            if meta.getTables(None, None, name, None).next():
                return True
        return False
    finally:
        conn.close()


def scan_gold_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    tickers: Iterable[str] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read Gold in parallel, one partition per ticker; a missing table reads as empty.

    Without a ticker list, the distinct tickers are read first (a small query) to build the
    per-ticker predicates. Other errors are raised, not hidden.
    """
    properties = dict(properties or {})
    if not table_exists(spark, url, table, properties):
        return spark.createDataFrame([], GOLD_SCHEMA)
    properties.setdefault("preferTimestampNTZ", "true")
    if tickers is None:
        listed = spark.read.jdbc(url, f"(SELECT DISTINCT ticker FROM {table}) t", properties=properties)
        tickers = [r[0] for r in listed.collect()]
    wanted = sorted({t for t in tickers if t is not None})
    if not wanted:
        return spark.createDataFrame([], GOLD_SCHEMA)
    predicates = ["ticker = '" + t.replace("'", "''") + "'" for t in wanted]
    rows = spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in GOLD_SCHEMA.fields])


def stage_gold_jdbc(df: DataFrame, url: str, properties: dict[str, str] | None = None) -> str:
    """Write rows in parallel to a new staging table with a random suffix; returns its name."""
    name = f"gold_staging_{uuid.uuid4().hex[:12]}"
    (
        df.select(*GOLD_COLUMNS)
        .write.option("createTableColumnTypes", CREATE_COLUMN_TYPES)
        .jdbc(url, name, mode="overwrite", properties=dict(properties or {}))
    )
    return name


def publish_gold_jdbc(
    df: DataFrame,
    url: str,
    target: str,
    tickers: Iterable[str] | None = None,
    properties: dict[str, str] | None = None,
) -> bool:
    """Replace Gold rows in one transaction: the requested tickers, or all rows when ``None``.

    An empty list is rejected. Keys are checked before staging; an empty input publishes
    nothing. Returns whether anything was published.
    """
    spark = df.sparkSession
    properties = dict(properties or {})
    requested = None if tickers is None else sorted({t for t in tickers if t is not None})
    if requested is not None and not requested:
        raise ValueError("publish_gold_jdbc needs at least one ticker, or None for a full refresh")
    rows = df if requested is None else df.filter(F.col("ticker").isin(requested))
    if rows.isEmpty() and requested is None:
        return False
    if not check_gold_keys(rows).isEmpty():
        raise GoldKeyError("rows to publish have NULL or repeated keys; Gold left unchanged")
    staging = stage_gold_jdbc(rows, url, properties)
    columns = ", ".join(GOLD_COLUMNS)
    conn = _connection(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        statement = conn.createStatement()
        if requested is None:
            statement.executeUpdate(f"DELETE FROM {target}")
        else:
            in_list = ", ".join("'" + t.replace("'", "''") + "'" for t in requested)
            statement.executeUpdate(f"DELETE FROM {target} WHERE ticker IN ({in_list})")
        statement.executeUpdate(f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {staging}")
        statement.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        conn.setAutoCommit(True)
        conn.createStatement().executeUpdate(f"DROP TABLE {staging}")
        raise
    finally:
        conn.close()
    return True

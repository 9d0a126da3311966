"""Gold storage on Parquet, published as whole versions that readers switch to at once.

Spark writes the rows of every publish into a folder of their own, partitioned by ticker. A numbered
file then names the tickers' folders that make up the version, and readers open those that the file
with the highest number names: they see the old table or the new one, never a mix. The file is created
only if there is none with its number, so of two publishes that began from the same version one fails
and removes its folder.

Replacing some tickers writes their rows only. The new version names the folders of all others where
they are, so the cost of a publish does not grow with Gold.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator
from itertools import islice
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.functions.times import whole_seconds
from candlelake.operators.indicators import series_window
from candlelake.schemas import CANDLE_KEY, GOLD_COLUMNS, GOLD_SCHEMA, METRIC_COLUMNS
from candlelake.workspace import names_in, remove_own

VERSIONS, NAMES = "versions", "names"
BAD_KEYS = "rows to publish have NULL or repeated keys"
#: Folders that this run has written, by Gold's root: one for each ticker, or that of a publish which has
#: not ended. Only these may it ever remove.
_written: dict[str, list[str]] = {}


def ntz_literal(value: dt.datetime | str) -> Column:
    """A wall-clock ``timestamp_ntz`` literal that no session time zone can shift."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def gold_rows(metrics: DataFrame, loaded_at: dt.datetime | str) -> DataFrame:
    """The Gold row shape: ``ts`` in whole seconds, the ten metric columns, ``created_at``."""
    return with_load_time(in_whole_seconds(metrics), loaded_at)


def in_whole_seconds(bars: DataFrame) -> DataFrame:
    """The bars with any fraction of a second dropped from ``ts``."""
    return bars.withColumn("ts", whole_seconds(F.col("ts")))


def with_load_time(metrics: DataFrame, loaded_at: dt.datetime | str) -> DataFrame:
    """The ten metric columns and ``created_at``."""
    return metrics.select(*METRIC_COLUMNS, ntz_literal(loaded_at).alias("created_at"))


class GoldKeyError(ValueError):
    """Raised when rows about to be published break Gold's key rules."""


def _names(spark: SparkSession, root: str) -> tuple:
    """The folder of the numbered files that name versions, and its file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{NAMES}")
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _numbers(spark: SparkSession, root: str) -> list[int]:
    return sorted((int(name) for name in names_in(spark, f"{root}/{NAMES}") if name.isdigit()), reverse=True)


def current_version(spark: SparkSession, root: str) -> int | None:
    """The highest number of a version so far, or None for an absent Gold."""
    return next(iter(_numbers(spark, root)), None)


def ticker_folders(spark: SparkSession, root: str, name: str) -> list[str]:
    """The folders, one for each ticker, that the publish with this name has written."""
    names = names_in(spark, f"{root}/{VERSIONS}/version={name}")
    return [f"{name}/{ticker}" for ticker in names if ticker.startswith("ticker=")]


def named_versions(spark: SparkSession, root: str) -> Iterator[list[str]]:
    """Tickers' folders of the published versions, newest first. A number whose publish died before it
    named any is passed over."""
    folder, store = _names(spark, root)
    jvm = spark.sparkContext._jvm
    for number in _numbers(spark, root):
        file = store.open(jvm.org.apache.hadoop.fs.Path(folder, str(number)))
        text = jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
        file.close()
        if text:
            # A name alone stands for all that its publish has written.
            named = [[line] if "/" in line else ticker_folders(spark, root, line) for line in text.split("\n") if line]
            yield [one for some in named for one in some]


def read_gold(spark: SparkSession, root: str, tickers: Iterable[str] | None = None) -> DataFrame:
    """The published Gold table, or only some tickers' partitions; an absent Gold reads as an empty table."""
    folders = next(named_versions(spark, root), None)
    if not folders:
        return spark.createDataFrame([], GOLD_SCHEMA)
    store = f"{root}/{VERSIONS}"
    files = spark.read.schema(GOLD_SCHEMA).option("basePath", store)
    rows = files.parquet(*[f"{store}/version={folder}" for folder in folders]).select(*GOLD_COLUMNS)
    return rows if tickers is None else rows.filter(F.col("ticker").isin(sorted(set(tickers))))


def write_version(rows: DataFrame, root: str) -> str:
    """Write the rows of a publish, which readers do not see yet; returns the name of their folder.

    Nothing is shuffled: the rows come from the indicators by series and in time order.
    """
    name = uuid.uuid4().hex
    _written.setdefault(root, []).append(name)
    ordered = rows.select(*GOLD_COLUMNS).sortWithinPartitions(*CANDLE_KEY)
    ordered.write.partitionBy("ticker").parquet(f"{root}/{VERSIONS}/version={name}")
    return name


def name_version(spark: SparkSession, root: str, number: int, folders: list[str]) -> None:
    """Let readers see a version made up of these folders, unless another one has the number already."""
    folder, store = _names(spark, root)
    try:
        file = store.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, str(number)), False)
    except Py4JJavaError as error:
        raise RuntimeError(f"another publish made Gold version {number} first; publish again") from error
    file.write(bytearray("".join(f"{folder}\n" for folder in folders or [""]).encode()))
    file.close()


def clean_up_gold(spark: SparkSession, root: str, keep: int = 1) -> int:
    """Remove folders that no reader can reach; returns how many there were.

    Removes only what this run has written: tickers' folders replaced since, except those of the newest
    ``keep`` versions, and what publishes left that failed before readers could see them. Not for use
    while another thread of the run publishes to the same Gold.
    """
    kept = {folder for folders in islice(named_versions(spark, root), keep) for folder in folders}
    publishes = {folder.split("/")[0] for folder in kept}
    unread = [folder for folder in _written.get(root, []) if folder not in kept]
    # A publish of which nothing is read any more goes as a whole.
    removed = {folder if folder.split("/")[0] in publishes else folder.split("/")[0] for folder in unread}
    for folder in removed:
        remove_own(spark, f"{root}/{VERSIONS}/version={folder}")
    _written[root] = [folder for folder in _written.get(root, []) if folder in kept]
    return len(removed)


def with_checked_keys(rows: DataFrame) -> DataFrame:
    """The rows, which fail to be written when a key has a NULL or repeats.

    A repeated key is the neighbour in its series, and indicators leave rows partitioned by series,
    so the check needs no pass of its own.
    """
    missing = F.greatest(*[F.col(part).isNull().cast("int") for part in CANDLE_KEY]) == 1
    repeated = F.coalesce(F.lag("ts").over(series_window()) == F.col("ts"), F.lit(False))
    checked = rows.select(*GOLD_COLUMNS).withColumn("bad_key", missing | repeated)
    # Not on a part of the key, so that the rows stay known to be in its order.
    created_at = F.when(F.col("bad_key"), F.raise_error(F.lit(BAD_KEYS))).otherwise(F.col("created_at"))
    return checked.withColumn("created_at", created_at).select(*GOLD_COLUMNS)


def _publish(new_gold: DataFrame, root: str, replaced: set[str] | None) -> int | None:
    """Publish ``new_gold`` in place of the tickers ``replaced``, or of the whole table; an empty table is
    then not published."""
    spark = new_gold.sparkSession
    number = (current_version(spark, root) or 0) + 1
    kept = []
    if replaced is not None:
        old = next(named_versions(spark, root), [])
        kept = [folder for folder in old if unquote(folder.split("/ticker=")[1]) not in replaced]
    rows = with_checked_keys(new_gold)
    try:
        written = ticker_folders(spark, root, write_version(rows, root))
        if replaced is None and not written:
            _forget(spark, root)
            return None
        name_version(spark, root, number, written + kept)
    except BaseException as error:
        _forget(spark, root)
        if isinstance(error, PySparkException) and BAD_KEYS in str(error):
            raise GoldKeyError(f"{BAD_KEYS}; Gold left unchanged") from error
        raise
    _written[root][-1:] = written
    return number


def _forget(spark: SparkSession, root: str) -> None:
    """Remove what the publish that this run began last has written."""
    remove_own(spark, f"{root}/{VERSIONS}/version={_written[root].pop()}")


def publish_full_refresh(new_gold: DataFrame, root: str) -> int | None:
    """Replace the whole Gold table with ``new_gold`` in one switch.

    The rows are computed once, straight into the new version; an empty result publishes
    nothing and leaves the old Gold. Returns the version number, or ``None`` when nothing was
    published.
    """
    return _publish(new_gold, root, None)


def publish_replace_tickers(new_gold: DataFrame, root: str, tickers: Iterable[str]) -> int:
    """Delete every Gold row of the requested tickers and insert the new rows, in one switch.

    Deletion follows the request, not the data: a requested ticker without new rows loses its
    old rows. New rows of tickers outside the request are ignored. An empty request is
    rejected; a full refresh is :func:`publish_full_refresh`.
    """
    requested = sorted({t for t in tickers if t is not None})
    if not requested:
        raise ValueError("publish_replace_tickers needs at least one ticker")
    return _publish(new_gold.filter(F.col("ticker").isin(requested)), root, set(requested))

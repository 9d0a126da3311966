"""Draw the documents that look most like a target collection, with chance weighted by likeness.

Runs of one to three words are hashed into a fixed number of buckets. A bucket's gain says how much
more common it is in the target than in the corpus, and a document's weight is the sum of its
buckets' gains. A random number is added to each weight, and the highest scores are drawn: that is a
sample without replacement in proportion to the weights.

The lowest score drawn is found without sorting all documents. Every partition names the median of
its remaining keys; the median of these, weighted by how many keys remain in each, has at least a
quarter of all keys on either side, so each round discards at least that many for certain.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.llm.stored import stored
from candlelake.llm.words import folding_table, sliced
from candlelake.workspace import ship_package

WORD_BYTES = folding_table(ascii_lowercase + digits)
BUCKETS = 10_000
#: So few remaining keys are sorted where the session runs.
SORTED_AT_ONCE = 50_000
LAST = (1 << 63) - 1
KEY = ["order", "place", "row"]


def buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """How many words a text has, and the bucket of each run of one to three of them.

    A checksum goes on from that of the run without its last word.
    """
    words = (text or b"").translate(WORD_BYTES).split()
    added = [b" " + word for word in words]
    ones = list(map(zlib.crc32, words))
    twos = list(map(zlib.crc32, added[1:], ones))
    threes = list(map(zlib.crc32, added[2:], twos))
    return len(words), np.array(ones + twos + threes, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in sliced(batches):
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                total += np.bincount(buckets(text)[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "n": total})

    rows = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = rows.toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    s, t = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    gain = lambda own, wanted: math.floor(1000 * math.log((wanted + 1) * s / ((own + 1) * t)))
    return np.array(list(map(gain, corpus.tolist(), target.tolist())), np.int64)


def chance(doc_id: int | None, seed: int) -> int:
    """A draw from the Gumbel distribution in thousandths, fixed by the document's id."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / (1 << 32))))


def scored(documents: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every document."""
    sent = documents.sparkSession.sparkContext.broadcast(gains)
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            ids, rows = batch.column("doc_id").to_pylist(), []
            for doc_id, text in zip(ids, batch.column("text").cast(pa.binary()).to_pylist()):
                words, found = buckets(text)
                weight = int(sent.value[found].sum())
                rows.append((words, len(found), weight, weight + chance(doc_id, seed)))
            columns = [ids, *zip(*rows)]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(score, ", ".join(f"{name} bigint" for name in names))


def up_to(key: tuple[int, ...]) -> Column:
    """Whether a row's key is at most `key`."""
    return F.struct(*KEY) <= F.struct(*[F.lit(part).cast("long").alias(name) for name, part in zip(KEY, key)])


def medians(keys: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The middle key of every partition that has any, and how many keys are there."""

    def middle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[batch.column(name).to_numpy() for name in KEY] for batch in batches if len(batch)]
        if parts:
            columns = [np.concatenate(column) for column in zip(*parts)]
            at = np.lexsort(columns[::-1])[(len(columns[0]) - 1) // 2]
            found = {name: [column[at]] for name, column in zip(KEY, columns)}
            yield pa.RecordBatch.from_pydict({**found, "n": [len(columns[0])]})

    found = keys.select(KEY).mapInArrow(middle, ", ".join(f"{name} bigint" for name in [*KEY, "n"])).toArrow()
    return np.stack([found.column(name).to_numpy() for name in KEY], axis=1), found.column("n").to_numpy()


def key_at(keys: DataFrame, count: int, wanted: int, sorted_at_once: int = SORTED_AT_ONCE) -> tuple[int, ...]:
    """The key number `wanted` (from 1) of `count` different keys in ascending order."""
    while count > sorted_at_once:
        found, sizes = medians(keys)
        order = np.lexsort(found.T[::-1])
        half = np.searchsorted(np.cumsum(sizes[order]), sizes.sum() / 2)
        middle = tuple(found[order[half]].tolist())
        lower = keys.where(up_to(middle)).count()
        if wanted == lower:
            return middle
        if wanted < lower:
            keys, count = keys.where(up_to(middle)), lower
        else:
            keys, count, wanted = keys.where(~up_to(middle)), count - lower, wanted - lower
    rest = keys.select(KEY).toArrow()
    columns = [rest.column(name).to_numpy() for name in KEY]
    at = np.lexsort(columns[::-1])[wanted - 1]
    return tuple(int(column[at]) for column in columns)


def ranked(rows: DataFrame) -> DataFrame:
    """The rows with their `rank` by key, from 1, sorted in ranges of keys rather than in one task."""
    ordered = rows.repartitionByRange(*KEY).sortWithinPartitions(*KEY)
    #: Numbers rise by one within a partition and hold the partition's number above their lowest 33 bits.
    ordered = stored(ordered.withColumn("number", F.monotonically_increasing_id()), "drawn-documents")
    part = F.shiftright("number", 33)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(part.alias("part")).count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    place = F.col("before") + F.col("number").bitwiseAND((1 << 33) - 1) + 1
    return ordered.withColumn("part", part).join(parts, "part").withColumn("rank", place)


def draw_like_target(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    seed: int = 42,
    sorted_at_once: int = SORTED_AT_ONCE,
) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score and, for the documents drawn, `rank`.

    Of the documents with at least `least_words` words, `percent` percent (rounded down) with the
    highest scores are drawn; of equal scores, the smaller doc_id first. `target` has the texts to
    resemble. Words are runs of ASCII letters (in lower case), digits and non-ASCII characters.

    NULL and empty texts have no features and the weight 0. Rows that share a doc_id are separate
    documents with the same luck; rows without one come after the others with the same score.
    Without any target text all buckets are still compared. An empty table gives an empty result.
    """
    ship_package(documents.sparkSession)
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    rows = scored(documents, gains, seed).withColumns(
        {"order": -F.col("score"), "place": F.coalesce("doc_id", F.lit(LAST)), "row": F.monotonically_increasing_id()}
    )
    rows = stored(rows, "scored-documents")
    long_enough = F.col("n_words") >= least_words
    count = rows.where(long_enough).count()
    drawn = count * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return rows.select(*columns, F.lit(None).cast("long").alias("rank"))
    chosen = long_enough & up_to(key_at(rows.where(long_enough), count, drawn, sorted_at_once))
    others = rows.where(~chosen).select(*columns, F.lit(None).cast("long").alias("rank"))
    return others.union(ranked(rows.where(chosen)).select(*columns, "rank"))

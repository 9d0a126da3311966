"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function gives every shingle a place in a random order; a document's sketch is its k
lowest shingles. Inverted lists of the retained values bring documents with overlapping sketches
together, the sketch of a pair's union estimates their similarity and filters, and the full
shingle sets decide. Connected documents form one group.

Nothing is cut off to bound the work:

- Documents with equal shingle sets are one node of the graph, however many copies there are.
- A node is listed only under its rarest retained values, as many as two linked sketches need to
  be sure to meet. Passages that many documents share are common values, so they make no lists.
- Nodes with the same commonest listed value form a block. Two blocks are compared once if any
  list holds nodes of both, by matrix products over at most a few thousand nodes, and only a
  spanning tree of the links is passed on. The pairs of a group are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.llm.stored import stored
from candlelake.llm.words import Words, runs, scrambled, sliced
from candlelake.workspace import ship_package

WORDS_PER_SHINGLE = 5
SIMILAR_PERCENT = 85
SKETCH_SIZE = 64
#: The chance that a link's sketches share fewer values than the candidate stage asks for stays below this.
MISS_CHANCE = 1e-9
BLOCK_NODES, BLOCK_SHINGLES = 1000, 400_000


def surely_shared(similar_percent: int) -> int:
    """Retained values that two full sketches share when their documents are linked.

    They share the fewest when one document holds all shingles of the other: then each value of the
    larger one's sketch is shared with a chance of the similarity.
    """
    chance, below = similar_percent / 100, 0.0
    for shared in range(SKETCH_SIZE + 1):
        below += comb(SKETCH_SIZE, shared) * chance**shared * (1 - chance) ** (SKETCH_SIZE - shared)
        if below >= MISS_CHANCE:
            break
    if not shared:
        raise ValueError(f"sketches of {SKETCH_SIZE} values cannot find all pairs of {similar_percent} percent similarity")
    return shared


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, letters A-Z taken as a-z."""
    words = Words.of(texts)
    hashes = words.hashes(fold_case=True)
    shingles = runs(hashes, WORDS_PER_SHINGLE).view(np.int64)
    sets = []
    for begin, end in zip(words.first, words.first[1:]):
        if end - begin >= WORDS_PER_SHINGLE:
            sets.append(np.unique(shingles[begin : end - WORDS_PER_SHINGLE + 1]))
        else:
            sets.append(runs(hashes[begin:end], max(int(end - begin), 1)).view(np.int64))
    return sets


def set_hashes(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that identify a set of shingles."""
    values = shingles.view(np.uint64)
    with np.errstate(over="ignore"):
        sums = [scrambled(values ^ np.uint64(seed)).sum(dtype=np.uint64).view(np.int64) for seed in (1, 2)]
    return int(sums[0]), int(sums[1])


def describe(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, the set's hashes set_a and set_b, and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sets = shingle_sets(batch.column("text"))
            a, b = zip(*map(set_hashes, sets))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array(a, pa.int64()),
                    pa.array(b, pa.int64()),
                    pa.array([s[:SKETCH_SIZE] for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketch"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, sketch array<bigint>")


def listings(nodes: DataFrame, similar_percent: int) -> DataFrame:
    """(value, node, n_shingles): each node under the rarest of its retained values."""
    retained = nodes.select("node", "n_shingles", F.explode("sketch").alias("value"))
    common = retained.groupBy("value").agg(F.count("*").alias("nodes")).where("nodes > 1")
    size = F.least(F.col("n_shingles"), F.lit(SKETCH_SIZE))
    exact = F.ceil(F.col("n_shingles") * similar_percent / 100)
    whole = F.col("n_shingles") <= SKETCH_SIZE * similar_percent // 100
    shared = F.when(whole, exact).otherwise(surely_shared(similar_percent))
    ranked = retained.join(common, "value").groupBy("node", "n_shingles")
    ranked = ranked.agg(F.sort_array(F.collect_list(F.struct("nodes", "value"))).alias("values"))
    #: Values that no other node has come first in the order; what is left of the listed ones is taken here.
    listed = (size - shared + 1 - (size - F.size("values"))).cast("int")
    ranked = ranked.withColumn("listed", listed).where("listed > 0")
    return ranked.select("node", "n_shingles", F.explode(F.slice("values.value", F.lit(1), F.col("listed"))).alias("value"))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets have in common."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = count > 1
    rows, column = rows[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    total, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    for start in range(0, int(several.sum()), width):
        begin, end = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[rows[begin:end], column[begin:end] - start] = 1
        total += part @ part.T
    return total


def estimates(sketches: list[np.ndarray]) -> np.ndarray:
    """Similarity of each two sets from the sketch of their union, which reaches up to the lower end
    of two full sketches."""
    ends = np.array([s[-1] if len(s) == SKETCH_SIZE else np.iinfo(np.int64).max for s in sketches])
    within = np.stack([np.searchsorted(s, ends, side="right") for s in sketches])
    own = np.diag(within)[:, None]
    within = np.where(ends[None, :] < ends[:, None], within, own)
    shared = shared_counts(sketches)
    return shared / (within + within.T - shared)


def spanning_links(nodes: np.ndarray, sets: list[np.ndarray], similar_percent: int) -> list[tuple[int, int]]:
    """For every node linked to others of the batch, itself and the least node it is connected with."""
    likely = estimates([s[:SKETCH_SIZE] for s in sets]) >= surely_shared(similar_percent) / SKETCH_SIZE
    np.fill_diagonal(likely, False)
    checked = np.flatnonzero(likely.any(axis=1))
    if not len(checked):
        return []
    nodes, sets = nodes[checked], [sets[i] for i in checked]
    sizes = np.array([len(s) for s in sets], np.int64)
    shared = shared_counts(sets).astype(np.int64)
    linked = 100 * shared >= similar_percent * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(linked, True)
    least = nodes
    while True:
        lower = np.array([least[row].min() for row in linked])
        if (lower == least).all():
            return [(int(a), int(b)) for a, b in zip(nodes, least) if a != b]
        least = lower


def find_links(documents: DataFrame, nodes: DataFrame, similar_percent: int) -> DataFrame:
    """Edges (a, b) that connect exactly the nodes that similar pairs connect."""
    lists = stored(listings(nodes, similar_percent), "near-lists")
    sizes = lists.groupBy("value").agg(F.count("*").alias("nodes"), F.sum("n_shingles").alias("shingles"))
    parts = F.greatest(F.ceil(F.col("nodes") / BLOCK_NODES), F.ceil(F.col("shingles") / BLOCK_SHINGLES))
    sizes = sizes.where("nodes > 1").select("value", "nodes", parts.alias("parts"))
    listed = lists.join(sizes, "value")
    top = F.max(F.struct("nodes", "value", "parts"))
    homes = listed.groupBy("node").agg(top.alias("top"))
    homes = stored(
        homes.select("node", F.xxhash64("top.value", F.pmod(F.xxhash64("node"), "top.parts")).alias("block")), "near-blocks"
    )
    met = lists.join(homes, "node").groupBy("value").agg(F.sort_array(F.collect_set("block")).alias("blocks"))
    pairs = met.select("blocks", F.posexplode("blocks").alias("at", "one"))
    pairs = pairs.select("one", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("other")).distinct()
    tasks = pairs.select(
        F.xxhash64("one", "other").alias("task"), F.explode(F.array_distinct(F.array("one", "other"))).alias("block")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sets = shingle_sets(batch.column("text"))
            same = [set_hashes(s)[0] == a for s, a in zip(sets, batch.column("set_a").to_pylist())]
            made = pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("node"), pa.array(sets, pa.list_(pa.int64()))],
                ["block", "node", "shingles"],
            )
            yield made.filter(pa.array(same))

    chosen = homes.join(nodes.select("node", "set_a"), "node")
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text").join(chosen, "node")
    sets = texts.select("block", "node", "set_a", "text").mapInArrow(run, "block bigint, node bigint, shingles array<bigint>")

    def compare(group: pa.Table) -> pa.Table:
        ids, first = np.unique(group.column("node").to_numpy(), return_index=True)
        column = group.column("shingles").combine_chunks()
        links = spanning_links(ids, [column[i].values.to_numpy() for i in first.tolist()], similar_percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return tasks.join(stored(sets, "near-sets"), "block").groupBy("task").applyInArrow(compare, "a bigint, b bigint")


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b), where root is the least node it reaches.

    Alternates two steps until nothing changes: every node hands its greater neighbours to its
    least one, then its lesser neighbours. The number of rounds grows with the logarithm of the
    longest chain.
    """

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = state(edges)
    while before[0]:
        ways = edges.union(edges.select("b", "a"))
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        handed = ways.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = handed.groupBy("a").agg(F.min("b").alias("m"))
        down = handed.join(least, "a")
        lower = down.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(lower.union(least.select("a", "m")).distinct(), "edges")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(documents: DataFrame, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the least doc_id reachable over
    links, its own included) and `kept` for the document with that id. Two documents are linked when
    they have at least `similar_percent` of their united shingles in common.

    Texts without words have no shingles and no links. Rows that share a doc_id count as one
    document. Rows without a doc_id cannot be named by others: they link nothing, their component
    is NULL and they are kept. An empty table gives an empty result.
    """
    ship_package(documents.sparkSession)
    described = stored(describe(documents), "near-sketches")
    sets = described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b")
    nodes = stored(
        sets.agg(
            F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
        ),
        "near-nodes",
    )
    roots = connected(find_links(documents, nodes, similar_percent))
    grouped = nodes.join(roots, "node", "left").select("set_a", "set_b", F.coalesce("root", "node").alias("component"))
    named = F.when(F.col("doc_id").isNotNull(), F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component")), "doc_id"))
    found = described.drop("sketch").join(grouped, ["set_a", "set_b"], "left").withColumn("component_id", named)
    return found.select(
        "doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")
    )


def keep_one_of_each(documents: DataFrame, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The documents without near-duplicates of a kept one, all columns unchanged. Of rows that
    share a doc_id one stays; rows without an id all stay."""
    kept = near_duplicates(documents, similar_percent).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    named = documents.join(kept, "doc_id", "left_semi").select(documents.columns)
    return named.dropDuplicates(["doc_id"]).union(documents.where("doc_id IS NULL"))

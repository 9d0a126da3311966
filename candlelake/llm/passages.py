"""Remove passages that repeat across documents, by looking up hashes of blocks and windows.

Every document is compared with all earlier text. The text is indexed in blocks whose ends depend
on the words alone, so a copied passage falls into the same blocks wherever it stands.
Every block that an earlier document has is taken as a whole. A copy need not begin or end with a
block: where a block is new but shares its anchor with another, its windows of twenty words are
looked up one by one. What these blocks and windows cover is removed, at least twenty words each.

Documents are ordered by doc_id. A window counts as repeated if its words also start earlier,
judged on the unchanged texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.llm.stored import stored
from candlelake.llm.words import Words, runs, scrambled, sliced
from candlelake.workspace import ship_package

WINDOW_WORDS = 20
#: A window's anchor is the least hash of its runs of this many words.
ANCHOR_WORDS = 6
LAST = (1 << 63) - 1


class Blocks:
    """The windows of a column of texts and the blocks they form.

    A block is a stretch of windows with the same anchor. `windows` and `others` are two hashes of
    each window, `text` the number of its text, `start` its first word counted over all texts.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.words = Words.of(texts)
        hashes, first = self.words.hashes(), self.words.first
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        if len(hashes) < WINDOW_WORDS:
            text = text[:0]
        ends = text[WINDOW_WORDS - 1 :]
        self.start = np.flatnonzero(text[: len(ends)] == ends)
        self.text = text[self.start]
        self.windows = runs(hashes, WINDOW_WORDS)[self.start]
        self.others = runs(hashes, WINDOW_WORDS, seed=0x5DEECE66D)[self.start]
        least, reach, span = runs(hashes, ANCHOR_WORDS), 1, WINDOW_WORDS - ANCHOR_WORDS + 1
        while reach < span:
            step = min(reach, span - reach)
            least, reach = np.minimum(least[:-step], least[step:]), reach + step
        anchors = least[self.start]
        new = np.ones(len(anchors), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (self.text[1:] != self.text[:-1])
        self.begin = np.flatnonzero(new)
        self.block_of = np.cumsum(new) - 1
        self.anchor = anchors[self.begin].view(np.int64)
        self.block_text = self.text[self.begin]
        sums = np.add.reduceat(scrambled(self.windows), self.begin) if len(self.begin) else self.windows
        self.block = scrambled(sums ^ self.windows[self.begin]).view(np.int64)


def blocks_of(documents: DataFrame, merged: bool) -> DataFrame:
    """(anchor, block, first, last): blocks with the places of the documents that have them, one row
    per document, or `merged` over a few MB of text so that common blocks make few rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = Blocks(batch.column("text"))
            place = batch.column("place").to_numpy()[found.block_text]
            order = np.lexsort((place, found.block, found.anchor))
            anchor, block, place = found.anchor[order], found.block[order], place[order]
            new = np.ones(len(order), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (block[1:] != block[:-1])
            if not merged:
                new[1:] |= place[1:] != place[:-1]
            begin = np.flatnonzero(new)
            end = np.append(begin[1:], len(order)) - 1 if len(begin) else begin
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (anchor[begin], block[begin], place[begin], place[end])],
                ["anchor", "block", "first", "last"],
            )

    return documents.mapInArrow(run, "anchor bigint, block bigint, first bigint, last bigint")


def reference_index(documents: DataFrame) -> DataFrame:
    """Blocks worth looking up, with the first document that has each: those of several documents,
    and those (`contested`) whose anchor other blocks of other documents share.

    A passage in many documents has different words around it in each, so the anchors at its ends
    have as many blocks as there are documents. An anchor's blocks are therefore never brought
    together: they are only counted, and the few facts per anchor are joined to them.
    """
    found = blocks_of(documents, merged=True).groupBy("anchor", "block")
    found = stored(found.agg(F.min("first").alias("first"), F.max("last").alias("last")), "passage-blocks")
    anchors = found.groupBy("anchor").agg(
        F.count("*").alias("blocks"), F.min("first").alias("least"), F.max("last").alias("greatest")
    )
    shared = anchors.where("blocks > 1 AND least < greatest").select("anchor", F.lit(True).alias("contested"))
    marked = found.join(shared, "anchor", "left").withColumn("contested", F.coalesce("contested", F.lit(False)))
    return marked.where("contested OR first < last").drop("last")


def repeated_windows(documents: DataFrame, marks: DataFrame) -> DataFrame:
    """(place, windows): windows in contested blocks that an earlier document has too.

    A window is one row for all documents in a few MB of text, so that common windows make few rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = Blocks(batch.column("text"))
            asked = batch.column("contested")
            texts = np.repeat(np.arange(len(asked)), np.diff(asked.offsets.to_numpy()))
            blocks = asked.flatten().to_numpy()
            wanted = np.isin(scrambled(found.block.view(np.uint64)) ^ found.block_text.astype(np.uint64),
                             scrambled(blocks.view(np.uint64)) ^ texts.astype(np.uint64))
            chosen = wanted[found.block_of]
            place = batch.column("place").to_numpy()[found.text[chosen]]
            one, two = found.windows[chosen].view(np.int64), found.others[chosen].view(np.int64)
            order = np.lexsort((place, two, one))
            one, two, place = one[order], two[order], place[order]
            new = np.ones(len(order), bool)
            new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
            begin = np.flatnonzero(new)
            places = pa.ListArray.from_arrays(pa.array(np.append(begin, len(order)), pa.int32()), pa.array(place))
            yield pa.RecordBatch.from_arrays([pa.array(one[begin]), pa.array(two[begin]), places], ["one", "two", "places"])

    asked = documents.join(marks.where(F.size("contested") > 0).select("place", "contested"), "place")
    windows = asked.select("place", "doc_id", "text", "contested").mapInArrow(run, "one bigint, two bigint, places array<bigint>")
    firsts = windows.groupBy("one", "two").agg(
        F.min(F.get("places", F.lit(0))).alias("first"), F.max(F.element_at("places", -1)).alias("last")
    )
    later = F.filter("places", lambda place: place > F.col("first"))
    late = windows.join(firsts.where("first < last"), ["one", "two"]).select("one", F.explode(later).alias("place"))
    return late.groupBy("place").agg(F.collect_set("one").alias("windows"))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, `spans` (first word and the word after the
    last of each removed stretch) and `kept_text`, the other words joined by single spaces.

    NULL and empty texts have no words. Rows that share a doc_id stand at the same place, so neither
    is earlier; rows without a doc_id come last together. An empty table gives an empty result.
    """
    ship_package(documents.sparkSession)
    placed = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("place"), F.col("doc_id").cast("long").alias("doc_id"), "text"
    )
    index = stored(reference_index(placed), "passage-index")
    own = blocks_of(placed, merged=False).select("anchor", "block", F.col("first").alias("place"))
    met = own.join(index, ["anchor", "block"]).where("place > first OR contested")
    late = F.col("place") > F.col("first")
    marks = met.groupBy("place").agg(
        F.collect_set(F.when(late, F.col("block"))).alias("known"),
        F.collect_set(F.when(~late, F.col("block"))).alias("contested"),
    )
    marks = stored(marks, "passage-marks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = Blocks(batch.column("text"))
            known, windows = batch.column("known").to_pylist(), batch.column("windows").to_pylist()
            bounds = np.searchsorted(found.text, np.arange(len(batch) + 1))
            rows = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                words = (text or "").encode().split()
                here = slice(bounds[i], bounds[i + 1])
                own = found.windows[here]
                repeated = np.ones(len(own), bool)
                repeated[np.unique(own, return_index=True)[1]] = False
                if known[i]:
                    repeated |= np.isin(found.block[found.block_of[here]], np.array(known[i], np.int64))
                if windows[i]:
                    repeated |= np.isin(own.view(np.int64), np.array(windows[i], np.int64))
                edges = np.zeros(len(words) + 1, np.int64)
                begins = np.flatnonzero(repeated)
                edges[begins] += 1
                np.subtract.at(edges, begins + WINDOW_WORDS, 1)
                covered = np.cumsum(edges) > 0
                turns = np.flatnonzero(np.diff(covered, prepend=False)).tolist()
                rows.append(
                    {
                        "n_words": len(words),
                        "n_removed": int(covered.sum()),
                        "spans": [{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])],
                        "kept_text": b" ".join(compress(words, (~covered[:-1]).tolist()) if turns else words).decode(),
                    }
                )
            made = pa.RecordBatch.from_pylist(rows, result)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *made.columns], ["doc_id", *result.names])

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    result = pa.schema([("n_words", pa.int64()), ("n_removed", pa.int64()), ("spans", pa.list_(span)), ("kept_text", pa.string())])
    parsed = placed.join(marks.select("place", "known"), "place", "left")
    parsed = parsed.join(repeated_windows(placed, marks), "place", "left").select("doc_id", "text", "known", "windows")
    schema = "doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, kept_text string"
    return parsed.mapInArrow(run, schema)

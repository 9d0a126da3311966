"""Document fingerprints that estimate how much two texts share, however unequal their lengths.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range, so a longer text
has a longer fingerprint, and the fingerprint of two texts together is the union of theirs. Short
texts would keep next to nothing; they keep their smallest hashes instead. `limit` says up to
where a fingerprint is complete, and two fingerprints are compared up to the lower limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.llm.stored import stored
from candlelake.llm.words import let, shingle_hashes, word_array

KEPT_ONE_IN = 8
LEAST_KEPT = 64
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
BLOCK = 1024


def sketch(text: Column, one_in: int = KEPT_ONE_IN, least: int = LEAST_KEPT) -> Column:
    """struct(limit, hashes) of a text's five-word shingles, sorted. No words: no hashes."""
    bound = F.lit(LOWEST + (1 << 64) // one_in)

    def kept(hashes: Column) -> Column:
        count = F.greatest(F.size(F.filter(hashes, lambda h: h <= bound)), F.lit(least))
        limit = F.when(F.size(hashes) <= count, F.lit(HIGHEST)).otherwise(
            F.greatest(bound, F.get(hashes, F.lit(least - 1)))
        )
        return F.struct(limit.alias("limit"), F.slice(hashes, 1, count).alias("hashes"))

    shingles = let(word_array(text), lambda words: shingle_hashes(words))
    return let(F.sort_array(F.array_distinct(shingles)), kept)


def up_to(hashes: Column, limit: Column) -> Column:
    return F.size(F.filter(hashes, lambda h: h <= limit))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles; 1 when neither has any."""
    limit = F.least(a["limit"], b["limit"])
    shared = up_to(F.array_intersect(a["hashes"], b["hashes"]), limit)
    either = up_to(F.array_union(a["hashes"], b["hashes"]), limit)
    return F.when(either == 0, F.lit(1.0)).otherwise(shared / either)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of `a` that `b` has too; 1 when `a` has none."""
    limit = F.least(a["limit"], b["limit"])
    own = up_to(a["hashes"], limit)
    shared = up_to(F.array_intersect(a["hashes"], b["hashes"]), limit)
    return F.when(own == 0, F.lit(1.0)).otherwise(shared / own)


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts together, from their fingerprints alone."""
    limit = F.least(a["limit"], b["limit"])
    hashes = F.sort_array(F.filter(F.array_union(a["hashes"], b["hashes"]), lambda h: h <= limit))
    return F.struct(limit.alias("limit"), hashes.alias("hashes"))


def as_text(value: Column) -> Column:
    """A fingerprint as one string: its limit and its hashes in hexadecimal."""
    return F.array_join(
        F.transform(F.concat(F.array(value["limit"]), value["hashes"]), lambda h: F.lower(F.hex(h))), "."
    )


def blocks_before(blocks: DataFrame) -> DataFrame:
    """(order, also_in): the first row of each block and the block before its own; before the lowest comes the last.

    With sparse ids there are about as many blocks as rows, so the blocks are dealt over tasks by
    ranges. Only the last block of each range, one row per task, is read in one place.
    """
    ranges = stored(blocks.repartitionByRange("block").withColumn("range", F.spark_partition_id()), "block-ranges")
    ends = ranges.groupBy("range").agg(F.max("block").alias("end"))
    end_before = F.lag("end").over(Window.orderBy("range"))
    ends = ends.select("range", F.coalesce(end_before, F.max("end").over(Window.partitionBy())).alias("end_before"))
    before = ranges.withColumn("before", F.lag("block").over(Window.partitionBy("range").orderBy("block")))
    return before.join(ends, "range").select("order", F.coalesce("before", "end_before").alias("also_in"))


def with_next(documents: DataFrame) -> DataFrame:
    """Adds `next_text` and `next_print`, the text and `print` of the row that follows by doc_id.

    Ids are cut into blocks of at most 1024, each read in order by one window. The first row of a
    block is also placed at the end of the block before it, that of the lowest block at the end of
    the last, so that the last row of every block has its successor too. The list of first rows is
    written out first: its size is then known when the join is planned, and while it is small the
    texts are not shuffled for it. Rows without an id come last; rows that share an id follow each
    other by text.
    """
    order = F.coalesce(F.col("doc_id"), F.lit(HIGHEST))
    placed = documents.withColumn("order", order).withColumn("block", F.shiftright(order, BLOCK.bit_length() - 1))
    blocks = documents.select(order.alias("order")).groupBy(
        F.shiftright("order", BLOCK.bit_length() - 1).alias("block")
    )
    blocks = blocks.agg(F.min("order").alias("order"))
    firsts = stored(blocks_before(blocks), "block-firsts")
    spread = placed.join(firsts, "order", "left").withColumn(
        "at", F.explode(F.when(F.col("also_in").isNull(), F.array(F.struct("block", F.lit(False).alias("guest"))))
                        .otherwise(F.array(F.struct("block", F.lit(False).alias("guest")),
                                           F.struct(F.col("also_in").alias("block"), F.lit(True).alias("guest")))))
    )
    follow = Window.partitionBy("at.block").orderBy("at.guest", "order", "text")
    return spread.select(
        *documents.columns,
        F.col("at.guest").alias("guest"),
        F.lead(F.struct("text", "print")).over(follow).alias("next"),
    ).where(~F.col("guest")).select(
        *documents.columns, F.col("next.text").alias("next_text"), F.col("next.print").alias("next_print")
    )


def halves_swapped(text: Column, other: Column) -> Column:
    """`text` with its last half, rounded down, replaced by as many first characters of `other`."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))


def compare_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The edited copy ends with the beginning of the next document. NULL text counts as empty, and
    an empty text has a fingerprint without hashes. A single document follows itself. An empty
    table gives an empty result.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    followed = with_next(texts.withColumn("print", sketch(F.col("text"))))
    edited = followed.withColumn("edited", halves_swapped(F.col("text"), F.col("next_text")))
    printed = edited.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "print",
        "next_print",
        sketch(F.col("edited")).alias("edited_print"),
    )
    return printed.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )

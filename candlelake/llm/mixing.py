"""Mix sources to target weights by weighted random sampling without replacement.

Every document draws an exponential key whose rate is its quality weight; the smallest keys of a
source are the sample (Efraimidis and Spirakis). Documents are read in key order until the words
taken reach the source's budget. A budget above the source's size first takes whole epochs, that
is every document once each, and samples only what is left.

The running total inside a source is not one long window. Keys fall into narrow ranges on a
logarithmic scale, each with under a thousandth of a source's documents; totals of ranges are
summed first, and a window runs only inside each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.llm.stored import stored
from candlelake.llm.words import word_count

RANGES_PER_E = 2000


def quality_weight(text: Column, size: Column) -> Column:
    """Between 0 and 1: close to 1 for prose, lower the more symbols there are for each word."""
    symbols = F.size(F.split(F.coalesce(text, F.lit("")), "[#*$%&|<>]")) - 1
    return 1 / (1 + 10 * symbols / F.greatest(size, F.lit(1)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Each source's share of all words, in proportion to its weight.

    `sizes` has one row per source: source, source_size. Sources in code-point order, NULL last,
    take the weights in turn. No target exceeds `max_epochs` times its source's size; what is cut
    off goes to the other sources by weight. The common level (words per unit of weight) is the
    highest that any split into capped and open sources gives, ordered by how soon they are full.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double"))
    weighted = weighted.withColumn("cap", F.col("source_size") * float(max_epochs))
    everything = Window.partitionBy()
    fuller = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = lambda name: F.coalesce(F.sum(name).over(fuller), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - before("cap")) / (
        F.sum("weight").over(everything) - before("weight")
    )
    levels = weighted.withColumn("level", level)
    target = F.least(F.col("cap"), F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    documents: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    max_epochs: int = 3,
    seed: int = 17,
    quality: Column | None = None,
) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, the words `taken`, `copies`
    (how often it is taken) and `text_hash`.

    The words taken from a source differ from its target by at most half of one document.
    Documents without words take nothing. NULL is a source of its own. Rows that repeat are
    separate documents, chosen one by one. The same input and seed give the same mix, in whatever
    order rows arrive. An empty table gives an empty result.
    """
    sized = documents.select(
        "doc_id", "source", "text", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size")
    )
    weight = quality_weight(F.col("text"), F.col("size")) if quality is None else quality
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    keyed = sized.select("doc_id", "source", "text_hash", "size", (-F.log(unit) / F.greatest(weight, F.lit(1e-6))).alias("key"))
    keyed = stored(keyed.withColumn("range", F.floor(F.log("key") * RANGES_PER_E)), "mix-keys")

    totals = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    sizes = totals.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(sizes, weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("epochs", F.least(epochs, F.lit(max_epochs)))
    plan = plan.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    t, p = totals.alias("t"), plan.alias("p")
    ranges = t.join(p, F.expr("t.source <=> p.source")).select("t.*", "source_size", "target", "epochs", "rest")
    k, r = keyed.alias("k"), ranges.alias("r")
    joined = k.join(r, F.expr("k.source <=> r.source AND k.range = r.range")).select(
        "k.*", "source_size", "target", "epochs", "rest", "before"
    )
    inside = (
        Window.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    reached = F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    extra = (reached + F.col("size") / 2 <= F.col("rest")).cast("long")
    copies = F.when(F.col("size") > 0, F.col("epochs") + extra).otherwise(0)
    return joined.withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "text_hash"
    )


def repeat_to_targets(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """The mix itself: every document as many times as it is taken, all columns unchanged.

    Documents without words are left out. Rows equal in doc_id and text come as often as all of
    them are taken together.
    """
    mixed = mix_sources(documents, weights, max_epochs).groupBy("doc_id", "text_hash").agg(F.sum("copies").alias("copies"))
    m = mixed.where("copies > 0").select(F.col("doc_id").alias("m_id"), F.col("text_hash").alias("m_hash"), F.col("copies").alias("m_copies"))
    d = documents.withColumn("m_own", F.xxhash64("text")).dropDuplicates(["doc_id", "m_own"])
    chosen = d.join(m, d["doc_id"].eqNullSafe(m["m_id"]) & (F.col("m_own") == F.col("m_hash")))
    repeated = chosen.withColumn("m_turn", F.explode(F.sequence(F.lit(1).cast("long"), F.col("m_copies"))))
    return repeated.select(documents.columns)

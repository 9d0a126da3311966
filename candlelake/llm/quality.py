"""Quality rules as a short-circuit cascade: the rule that rejects most per unit of cost runs first."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlelake.llm.words import let, shingle_hashes, word_array, word_count

#: Rows on which costs and rejections are estimated. They set the order of the rules, never the verdict.
SAMPLE_ROWS = 500


def full_text(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def symbol_count(text: Column) -> Column:
    """Characters among # * $ % & | < >."""
    return (F.size(F.split(full_text(text), "[#*$%&|<>]")) - 1).cast("long")


def upper_count(text: Column) -> Column:
    return (F.size(F.split(full_text(text), "[A-ZÀ-ÖØ-Þ]")) - 1).cast("long")


def line_counts(text: Column) -> Column:
    """Lines that hold a word, and how many of them equal an earlier line."""
    lines = F.filter(F.split(full_text(text), "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    return let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated"),
        ),
    )


def repeated_word_count(words: Column, width: int = 5) -> Column:
    """Words inside a window of `width` words that occurs at least twice in the text.

    Only texts with a repeated window sort their windows; a window is repeated when a neighbour
    in that order has the same hash.
    """

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(order: Column) -> Column:
            same = lambda x, k: (F.get(order, k - 1)["h"] == x["h"]) | (F.get(order, k + 1)["h"] == x["h"])
            return F.filter(order, lambda x, k: F.coalesce(same(x, k), F.lit(False)))

        spread = F.transform(let(placed, positions), lambda x: F.sequence(x["i"], x["i"] + (width - 1)))
        return F.size(F.array_distinct(F.flatten(spread)))

    counted = let(
        shingle_hashes(words, width), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)
    )
    return F.when(F.size(words) > width, counted).otherwise(0).cast("long")


def text_statistics(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_lines and n_upper. NULL text counts as empty text, with every figure 0."""
    text = F.col("text")

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_word_count(words).alias("n_repeat_words"),
        )

    measured = documents.select(
        "doc_id",
        let(word_array(text), of_words).alias("w"),
        line_counts(text).alias("l"),
        symbol_count(text).alias("n_symbols"),
        upper_count(text).alias("n_upper"),
    )
    return measured.select(
        "doc_id", "w.n_words", "w.word_chars", "n_symbols", F.col("l.repeated").alias("n_dup_lines"),
        "w.n_repeat_words", F.col("l.lines").alias("n_lines"), "n_upper",
    )


@dataclass(frozen=True)
class Rule:
    """A reason to reject a text: `rejects` maps named figures to a condition."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


#: Bounds in whole numbers, so that no rounding decides.
RULES = (
    Rule("few_words", lambda f: f("n_words") < 10),
    Rule("repeated_words", lambda f: 100 * f("n_repeat_words") > 20 * f("n_words")),
    Rule("symbols", lambda f: 100 * f("n_symbols") > 10 * f("n_words")),
    Rule("repeated_lines", lambda f: 100 * f("n_dup_lines") > 50 * f("n_lines")),
    Rule("capitals", lambda f: 100 * f("n_upper") > 30 * f("word_chars")),
    Rule("word_length", lambda f: (f("word_chars") < 2 * f("n_words")) | (f("word_chars") > 20 * f("n_words"))),
)


def figures_of(text: Column) -> Callable[[str], Column]:
    """Each figure computed from the text when a rule asks for it, and not before."""
    makers = {
        "n_words": lambda: word_count(text),
        "word_chars": lambda: F.length(F.regexp_replace(full_text(text), r"[\x20\x09-\x0D]+", "")),
        "n_symbols": lambda: symbol_count(text),
        "n_upper": lambda: upper_count(text),
        "n_dup_lines": lambda: line_counts(text)["repeated"],
        "n_lines": lambda: line_counts(text)["lines"],
        "n_repeat_words": lambda: let(word_array(text), lambda words: repeated_word_count(words)),
    }
    return lambda name: makers[name]()


def cascade_order(documents: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """Rules by rejections per second among the sampled texts that earlier rules let through."""
    sample = documents.select("text").limit(sample_rows).repartition(1).cache()
    try:
        sample.count()
        figures, costs = figures_of(F.col("text")), {}
        for rule in rules:
            began = time.perf_counter()
            sample.agg(F.count_if(rule.rejects(figures))).collect()
            costs[rule.name] = time.perf_counter() - began
        verdicts = sample.select(*[rule.rejects(figures).alias(rule.name) for rule in rules])
        outcomes = [(row.asDict(), row["count"]) for row in verdicts.groupBy(*verdicts.columns).count().collect()]
    finally:
        sample.unpersist()
    left, order = list(rules), []
    while left:
        rejected = lambda rule: sum(n for row, n in outcomes if row[rule.name])
        best = max(left, key=lambda rule: rejected(rule) / costs[rule.name])
        left.remove(best)
        order.append(best)
        outcomes = [(row, n) for row, n in outcomes if not row[best.name]]
    return tuple(order)


def passes(order: tuple[Rule, ...], figures: Callable[[str], Column]) -> Column:
    """True when no rule rejects; a conjunction stops at the first rule that does."""
    return reduce(lambda a, b: a & b, [~rule.rejects(figures) for rule in order])


def keep_good(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows whose text no rule rejects, with all their columns. Texts without words, NULL
    among them, are rejected by their word count; repeated rows share a verdict."""
    return documents.where(passes(cascade_order(documents, rules), figures_of(F.col("text"))))


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The figures of every document with `base_failed` (too short or too repetitive) and `kept`."""
    order = cascade_order(documents, rules)
    base = {"few_words", "repeated_words"}
    failed = reduce(lambda a, b: a | b, [rule.rejects(F.col) for rule in RULES if rule.name in base])
    figures = text_statistics(documents).withColumn("base_failed", failed)
    return figures.withColumn("kept", ~F.col("base_failed") & passes(order, F.col))

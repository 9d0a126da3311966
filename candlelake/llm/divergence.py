"""How the words of each source depart from those of its language and of the language's other sources.

Each document is an exact sparse vector of term counts. A language's vocabulary holds every term
that enough of its documents use, however many terms that are. The vectors of a source add up to
its counts, and two sources are compared through the terms that they use: what a pair of unused
terms adds is known beforehand.

The vocabulary is a table with one row per term, and never one object. It grows with the corpus, so
no single machine may have to hold it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.llm.stored import stored
from candlelake.llm.words import folding_table, sliced
from candlelake.workspace import ship_package

TERM_BYTES = folding_table(ascii_lowercase)
#: Shares are whole numbers of billionths, so that sums do not depend on their order.
SCALE = 1_000_000_000
#: A task passes its counts on when it has this many.
HELD_COUNTS = 400_000
#: Cells of a source-by-term table that are compared at once.
CELLS_AT_ONCE = 2_000_000


def count_terms(documents: DataFrame) -> DataFrame:
    """(lang, source, term, uses, documents): sums of document vectors, several rows per term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple[str, str], Counter] = defaultdict(Counter)
        found_in: dict[tuple[str, str], Counter] = defaultdict(Counter)

        def summed() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in uses.items():
                size = len(counts)
                columns = {
                    "lang": pa.array([lang] * size, pa.string()),
                    "source": pa.array([source] * size, pa.string()),
                    "term": pa.array(list(counts), pa.binary()).cast(pa.string()),
                    "uses": pa.array(counts.values(), pa.int64()),
                    "documents": pa.array(map(found_in[lang, source].__getitem__, counts), pa.int64()),
                }
                yield pa.RecordBatch.from_pydict(columns)
            uses.clear()
            found_in.clear()

        for batch in sliced(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for text, *group in zip(texts, batch.column("lang").to_pylist(), batch.column("source").to_pylist()):
                vector = Counter(text.translate(TERM_BYTES).split())
                uses[*group].update(vector)
                found_in[*group].update(vector.keys())
            if sum(map(len, uses.values())) > HELD_COUNTS:
                yield from summed()
        yield from summed()

    return documents.mapInArrow(run, "lang string, source string, term string, uses bigint, documents bigint")


def share(uses: Column, size: Column) -> Column:
    """The smoothed share of a term among `size` uses and terms, from 1 on."""
    return F.lit(1).cast("long") + F.call_function("div", (uses + 1).cast("decimal(20,0)") * F.lit(SCALE), size.cast("decimal(20,0)"))


def gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def shares(uses: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """:func:`share` by long division in three steps of a thousand, which cannot overflow."""
    rest, whole = uses + 1, np.int64(0)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, sizes)
        whole = whole * 1000 + digit
    return 1 + whole


def gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def compare_sources(term: np.ndarray, source: np.ndarray, uses: np.ndarray, terms: int, sizes: np.ndarray) -> np.ndarray:
    """Sums of gaps over `terms` terms, for each source (row) against each other (column).

    `term`, `source` and `uses` list the counts above 0, by source. Every pair starts from what it
    would have without any uses; then the uses of the column's source come in, then the row's.
    """
    p, unused = shares(uses, sizes[source]), shares(np.zeros_like(sizes), sizes)
    total = terms * gaps(unused[:, None], unused)
    edges = np.searchsorted(source, np.arange(len(sizes) + 1))
    for column, (begin, end) in enumerate(zip(edges, edges[1:])):
        used = gaps(unused[:, None], p[begin:end]) - gaps(unused, unused[column])[:, None]
        q = np.full(terms, unused[column])
        q[term[begin:end]] = p[begin:end]
        q = q[term]
        running = np.concatenate([[0], np.cumsum(gaps(p, q) - gaps(unused[source], q))])
        total[:, column] += used.sum(axis=1) + running[edges[1:]] - running[edges[:-1]]
    return total


def pair_gaps(vocabulary: DataFrame, sizes: DataFrame) -> DataFrame:
    """(lang, source, item, value): the sum of gaps of each source to each other one.

    The table of sources is sent to every task. The result has a row for each pair of its rows with
    the same language, so it is far smaller than what is returned.
    """
    known: dict[str, tuple[list[str], np.ndarray]] = {}
    for lang, rows in sizes.toPandas().sort_values("source").groupby("lang"):
        known[lang] = rows["source"].tolist(), rows["size"].to_numpy()
    sent = vocabulary.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                names, sizes = sent.value[lang]
                rows = batch.take(pa.array(np.flatnonzero(langs.indices.to_numpy() == number)))
                for start in range(0, len(rows), step := max(CELLS_AT_ONCE // len(names), 1)):
                    lists = rows.column("counts").slice(start, step)
                    counts = lists.flatten()
                    term = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                    source = pc.index_in(counts.field("source"), pa.array(names, pa.string())).to_numpy().astype(np.int64)
                    order = np.argsort(source, kind="stable")
                    uses = counts.field("uses").to_numpy()[order]
                    found = compare_sources(term[order], source[order], uses, len(lists), sizes)
                    totals[lang] = totals.get(lang, 0) + found
        for lang, total in totals.items():
            names = sent.value[lang][0]
            for source, row in zip(names, total):
                size = len(names)
                columns = {"lang": [lang] * size, "source": [source] * size, "item": names, "value": row}
                yield pa.RecordBatch.from_pydict(columns)

    rows = vocabulary.select("lang", "counts").mapInArrow(run, "lang string, source string, item string, value bigint")
    return rows.where("source != item")


def audit_sources(documents: DataFrame, least_documents: int = 3, most_terms: int = 200) -> DataFrame:
    """What tells the sources of each language apart: lang, source, part, item, value, rank.

    Part `pair` compares a source with each other source of its language over the whole vocabulary;
    part `term` lists the `most_terms` terms that the source uses more than its language does. The
    value is the squared difference of two shares over the second, in billionths. A term is a run
    of ASCII letters (in lower case) and other non-ASCII characters; the vocabulary of a language
    has those found in at least `least_documents` of its documents.

    NULL text, language and source count as empty strings. Repeated rows are separate documents.
    Sources without any term are compared too, and the values are 0 in a language without
    vocabulary. An empty table gives an empty result.
    """
    ship_package(documents.sparkSession)
    filled = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")])
    counts = count_terms(filled).groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
    vocabulary = counts.groupBy("lang", "term").agg(
        F.sum("uses").alias("lang_uses"),
        F.sum("documents").alias("documents"),
        #: At most one entry for each source of the language.
        F.collect_list(F.struct("source", "uses")).alias("counts"),
    )
    vocabulary = stored(vocabulary.where(F.col("documents") >= least_documents).drop("documents"), "vocabulary")
    used = vocabulary.select("lang", "term", "lang_uses", F.inline("counts"))

    terms = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_uses").alias("all_uses"))
    sums = used.groupBy("lang", "source").agg(F.sum("uses").alias("source_uses"))
    sources = filled.select("lang", "source").distinct().join(terms, "lang").join(sums, ["lang", "source"], "left")
    sizes = stored(
        sources.select(
            "lang", "source", (F.coalesce("source_uses", F.lit(0)) + F.col("terms")).alias("size"),
            (F.col("all_uses") + F.col("terms")).alias("lang_size"),
        ),
        "source-sizes",
    )

    groups = filled.select("lang", "source").distinct()
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.join(others, "lang").where("source != item").withColumn("value", F.lit(0).cast("long"))
    pairs = pairs.select("lang", "source", "item", "value").union(pair_gaps(vocabulary, sizes))
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

    compared = used.join(sizes, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        share(F.col("uses"), F.col("size")).alias("p"), share(F.col("lang_uses"), F.col("lang_size")).alias("q"),
    )
    typical = compared.where("p > q").withColumn("value", gap(F.col("p"), F.col("q")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order)).select(columns)
    return ranked(pairs).union(ranked(typical).where(F.col("rank") <= most_terms))

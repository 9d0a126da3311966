"""The language of web pages, from their text and from what surrounds it.

Four kinds of evidence are combined by Bayes' rule: how likely the page's main text is in each
language, the language its markup declares, the ending of its host name, and how often pages of the
same host are in each language. Shares of a host are smoothed towards those of its domain, and
these towards those of all pages, so hosts with few pages lean on what is known around them. All
tables of evidence are grouped counts over all pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlelake.llm.extract import main_text
from candlelake.llm.stored import stored
from candlelake.llm.words import sliced
from candlelake.workspace import ship_package

BUCKETS = 1 << 15
#: Neighbouring letter groups are not independent: longer texts count as this many groups.
EFFECTIVE_GROUPS = 60
SMOOTHING = 2.0


def letter_groups(text: str) -> np.ndarray:
    """A bucket for every four bytes in a row of the lower-cased text."""
    data = np.frombuffer(f"  {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    mixed = ((data[:-3] * 31 + data[1:-2]) * 8191 + data[2:-1]) * 131071 + data[3:]
    return (mixed * np.uint32(2654435761)) >> np.uint32(17)


def fit_letters(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and for each the logarithm of every bucket's share, from all rows (text, lang)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in sliced(batches):
            groups: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                groups.setdefault(lang, []).append(letter_groups(text))
            for lang, found in groups.items():
                totals[lang] = totals.get(lang, 0) + np.bincount(np.concatenate(found), minlength=BUCKETS)
        for lang, total in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * BUCKETS, "bucket": np.arange(BUCKETS), "n": total})

    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counted = rows.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    sums = counted.toArrow()
    languages = sorted(sums.column("lang").unique().to_pylist())
    counts = np.full((len(languages), BUCKETS), 0.5)
    place = pc.index_in(sums.column("lang"), pa.array(languages, pa.string())).to_numpy()
    counts[place, sums.column("bucket").to_numpy()] += sums.column("n").to_numpy()
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def read_pages(pages: DataFrame, languages: list[str], shares: np.ndarray) -> DataFrame:
    """page_id, url, and for each language the log-likelihood of the page's main text."""
    model = pages.sparkSession.sparkContext.broadcast(shares)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "html"):
            scores = []
            for html in batch.column("html").to_pylist():
                groups = letter_groups(text) if (text := main_text(html)) else np.zeros(0, np.int64)
                mean = model.value[:, groups].mean(axis=1) if len(groups) else np.zeros(len(languages))
                scores.append(mean * min(len(groups), EFFECTIVE_GROUPS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), batch.column("declared"), pa.array(scores, pa.list_(pa.float64()))],
                ["page_id", "url", "declared", "likelihood"],
            )

    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]{2,3})", 1))
    kind = pages.schema["page_id"].dataType.simpleString()
    rows = pages.select("page_id", "url", "html", declared.alias("declared"))
    return rows.mapInArrow(run, f"page_id {kind}, url string, declared string, likelihood array<double>")


def identify_languages(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row per page: page_id, url, host, declared, `lang` and its probability `confidence`.

    `labelled` has example texts (text, lang); all are read, so every language among them can be an
    answer. Missing evidence (no text, no declaration, no host)
    says nothing either way; a page with none gets the commonest language. Without any labelled
    text, `lang` is NULL. Of equally likely languages the first by name is taken.
    """
    ship_package(pages.sparkSession)
    languages, shares = fit_letters(labelled)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    if not languages:
        unknown = pages.select("page_id", "url", host.alias("host"), F.lit("").alias("declared"))
        return unknown.withColumns({"lang": F.lit(None).cast("string"), "confidence": F.lit(None).cast("double")})
    read = read_pages(pages, languages, shares).withColumn("host", host)
    read = read.withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
    read = read.withColumn("suffix", F.regexp_extract("host", r"([^.]+)$", 1))
    #: Pages without text have likelihoods of 0 and no vote.
    vote = F.when(F.array_min("likelihood") < 0, F.array_position("likelihood", F.array_max("likelihood")))
    read = stored(read.withColumn("vote", vote), "page-evidence")
    names, places = F.array(*map(F.lit, languages)), range(1, len(languages) + 1)

    def counts(*by: str) -> DataFrame:
        votes = F.array(*[F.count_if(F.col("vote") == i).cast("double") for i in places])
        return read.groupBy(*by).agg(votes.alias("_".join(["n", *by])))

    def share(counted: Column, towards: Column) -> Column:
        """Shares of languages, as if `SMOOTHING` more pages had the shares `towards`."""
        total = F.aggregate(counted, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counted, towards, lambda n, p: (n + SMOOTHING * p) / (total + SMOOTHING))

    even = F.array(*[F.lit(1.0 / len(languages)) for _ in languages])
    overall = F.array(*map(F.lit, counts().select(share(F.col("n"), even)).first()[0]))
    domains = counts("domain").select("domain", share(F.col("n_domain"), overall).alias("p_domain"))
    hosts = counts("host", "domain").join(domains, "domain").select("host", share(F.col("n_host_domain"), F.col("p_domain")).alias("p_host"))
    evidence = read.join(hosts, "host")
    for name in ("declared", "suffix"):
        #: How much likelier the value is in a language than anywhere: its share of pages there over that overall.
        lift = F.zip_with(share(F.col(f"n_{name}"), overall), overall, lambda p, o: F.log(p / o))
        silent = F.transform(overall, lambda _: F.lit(0.0))
        table = counts(name).select(name, F.when(F.col(name) == "", silent).otherwise(lift).alias(f"from_{name}"))
        evidence = evidence.join(table, name)
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    score = add(add("likelihood", F.transform("p_host", lambda p: F.log(p))), add("from_declared", "from_suffix"))
    scored = evidence.withColumn("score", score).withColumn("best", F.array_max("score"))
    total = F.aggregate(F.transform("score", lambda s: F.exp(s - F.col("best"))), F.lit(0.0), lambda a, b: a + b)
    lang = F.element_at(names, F.array_position("score", F.col("best")).cast("int"))
    return scored.select("page_id", "url", "host", "declared", lang.alias("lang"), (1 / total).alias("confidence"))

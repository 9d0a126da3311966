"""Text jobs over a folder of tables: `documents` (doc_id, text, lang, source) and `pages` (page_id, url, html)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm import (
    archives, divergence, encoding, extract, language, mixing, neardup, passages, quality, resampling, secrets, sketches, token_files,
)
from candlelake.queries.tables import table
from candlelake.workspace import fresh_dir


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document."""
    return quality.judge(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with source weights 1, 2, 3 takes."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's token ids and of the text they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encoding.encode_documents(table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    base = [rule.kind for rule in secrets.BASE_RULES]
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id",
        *[F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text and of an edited copy, with how alike they and neighbours are."""
    return sketches.compare_edits(table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to compressed web archives, and the records read back."""
    target = fresh_dir(spark, "archives")
    records = archives.read_archives(archives.write_archives(table(spark, folder, "pages"), target), target)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = extract.extract_main_text(table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep."""
    return neardup.near_duplicates(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat earlier text, and a digest of the others."""
    parsed = passages.remove_repeated_passages(table(spark, folder, "documents"))
    return parsed.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "spans")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, with letter statistics fitted on the documents' labels."""
    return language.identify_languages(table(spark, folder, "pages"), table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How every source's terms depart from its language's and from each other source's."""
    return divergence.audit_sources(table(spark, folder, "documents"))


def token_files_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Every text written to files of equally long token sequences, and the documents read back from them."""
    target = fresh_dir(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(table(spark, folder, "documents"), vocabulary, target)
    return token_files.read_documents(files, target)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of the documents drawn for their likeness to the benchmark texts, with all scores."""
    return resampling.draw_like_target(table(spark, folder, "documents"), table(spark, folder, "benchmark"))

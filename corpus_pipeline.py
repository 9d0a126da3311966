"""From raw documents to training tokens, in stages that are each written before the next reads.

Bad texts go first, since every later stage is dearer; near-duplicates go before sources are
weighed, so that copies do not count towards a source's size; secrets go before anything is
repeated or encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from candlelake.llm.encoding import encode_documents
from candlelake.llm.mixing import repeat_to_targets
from candlelake.llm.neardup import keep_one_of_each
from candlelake.llm.quality import keep_good
from candlelake.llm.secrets import redact_secrets
from candlelake.workspace import fresh_dir

#: Documents count as copies from this similarity on: texts that differ in a few words teach nothing new.
NEAR_COPY_PERCENT = 80


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each(docs, NEAR_COPY_PERCENT)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with secrets replaced by what kind they were."""
    return redact_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeat_to_targets(docs)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids and the text these decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("source_mix", source_mix),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs

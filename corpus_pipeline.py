"""From raw documents to token ids: the stages of a training corpus.

Each stage takes what the one before it kept.  Run all of them with
``run(spark, source)``, or call single ones from ``STAGES``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.llm import bpe, compression_quality, decontamination, near_duplicates, toxicity
from flightstats.llm.text import load_documents, small_batches
from flightstats.session import fresh_work_dir
from flightstats.sources.tables import load_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that the compression classifier rejects."""
    model = compression_quality.fit_on_labels(docs, load_table(spark, source, "labels"))
    return small_batches(docs).where(compression_quality.quality_score("text", model) >= compression_quality.ACCEPT)


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that the toxicity lexicon rejects."""
    model = toxicity.fit_on_labels(docs, load_table(spark, source, "labels"))
    return small_batches(docs).where(toxicity.toxicity_score("text", model) < toxicity.REJECT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the first document of every near-duplicate group."""
    return near_duplicates.keep_first_of_groups(small_batches(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.without_items(docs, load_table(spark, source, "benchmark"))


def to_token_ids(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` of every document, ids as little-endian unsigned 32-bit integers."""
    coded = small_batches(docs).select("doc_id", bpe.encode("text").alias("token_ids"))
    return coded.select("doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"), "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents of a source folder.

    Each stage's result is stored in the shared work folder and read again,
    so a lost executor repeats at most the stage it was working on.
    """
    docs, folder = load_documents(spark, source), fresh_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage{number}"
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""What the text operators share: loading documents and small column rules."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.sources.tables import load_table

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def load_documents(spark: SparkSession, source: str) -> DataFrame:
    """The ``documents`` table of a source folder."""
    return small_batches(load_table(spark, source, "documents"))


def small_batches(df: DataFrame, rows: int = 500) -> DataFrame:
    """Let Python tasks of this session take at most ``rows`` texts at a time.

    Texts may hold hundreds of kilobytes each, so the default batch of
    10,000 rows could exceed a Python worker's memory.  Returns ``df``.
    """
    if int(df.sparkSession.conf.get(BATCH_ROWS, "10000")) > rows:
        df.sparkSession.conf.set(BATCH_ROWS, str(rows))
    return df


def tokenizer_file(path: str | None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    if path:
        return path
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("give a tokenizer file or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def held_out(doc_id: str | Column, parts: int, part: int) -> Column:
    """Whether crc32 of the id's text leaves ``part`` when divided by ``parts``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % parts == part


def spread_over(text: str | Column, chars: int, pieces: int = 10) -> Column:
    """A text of at most ``chars`` characters as it is, a longer one as that much of it, in pieces spread from start to end."""
    text = F.col(text) if isinstance(text, str) else text
    size = chars // pieces
    start = F.floor((F.length(text) - size) / (pieces - 1))
    parts = F.array(*(F.substring(text, (1 + start * n).cast("int"), F.lit(size)) for n in range(pieces)))
    return F.when(F.length(text) > chars, F.array_join(parts, "\n")).otherwise(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, per_class: int,
                    chars: int = 20_000) -> list[tuple[str, int]]:
    """Texts and 0/1 labels to fit a classifier on, collected to the driver.

    At most ``per_class`` ids of each label for which ``learn`` holds, chosen by
    a hash of the id, with one text each (the smallest, if an id repeats) of
    at most about ``chars`` characters, taken from all over a longer text.  So
    the sample stays below ``2 * per_class * chars`` characters at any scale.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & learn)
    known = known.groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = [known.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for v in (0, 1)]
    sample = F.broadcast(chosen[0].union(chosen[1]))  # at most 2 * per_class ids
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select(
        "doc_id", spread_over("text", chars).alias("text"), "label").groupBy("doc_id").agg(
        F.min("text").alias("text"), F.max("label").alias("label"))
    return [(text or "", value) for _, text, value in sorted(rows.collect(), key=lambda r: (hash(r[0]), r[0]))]

"""Licence notices in documents, by MinHash over windows of the text.

Texts become hashes of five-word shingles.  For a template of m shingles the
text is read in windows of 2m shingles that start every m, so some window
holds any whole copy.  A window and a template meet when they share the
smallest hash of one of several hash functions (one-row MinHash bands); the
number of bands follows from the wanted chance to meet.  Every meeting is
then checked exactly: the share of the template's shingles in the window.

Only windows that hold at least one shingle of some template of their size are
hashed; the others contain nothing of any such template.  Wordings of fewer
than five words, such as ``SPDX-License-Identifier: MIT``, have no shingle and
are not found.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.llm.license_notices import NOTICES
from flightstats.llm.text import load_documents

WORDS = 5
CONTAINED = 0.8
MISSED = 1e-4  # chance that a contained template meets no band


def bands_for(contained: float, missed: float = MISSED) -> int:
    """Bands so that a template contained to this share is met but for the chance ``missed``.

    A window has 2m shingles and ``contained * m`` of them in common with the
    template, so their Jaccard similarity is at least c / (3 - c).
    """
    similarity = contained / (3 - contained)
    return math.ceil(math.log(missed) / math.log(1 - similarity))


def shingles(text: str | Column, words: int = WORDS) -> Column:
    """Hashes of all runs of ``words`` words (letters and digits, lower case), in order; none in shorter texts."""
    text = F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
    tokens = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    hashed = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.transform(F.array(hashed), lambda h: F.when(F.size(h) >= words, F.transform(
        F.sequence(F.lit(1), F.size(h) - (words - 1)),
        lambda at: F.xxhash64(*[F.element_at(h, (at + k).cast("int")) for k in range(words)]))
    ).otherwise(F.array().cast("array<bigint>")))[0]


def band_keys(hashes: Column, bands: int) -> Column:
    """The smallest hash of a set under each of ``bands`` hash functions, told apart by band."""
    def key(band: int) -> Column:
        return F.xxhash64(F.lit(band), F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(band)))))

    return F.array(*map(key, range(bands)))


def find_licenses(docs: DataFrame, notices=NOTICES, contained: float = CONTAINED,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Notices in each document: ``id_col, license, containment, first_word``.

    One row per document id and licence, for its best match; ``first_word``
    is the start of the window that holds it, counted in words from 0.
    Documents without a notice, null and empty texts give no row; repeated
    rows give one.
    """
    spark = docs.sparkSession
    table = json.dumps([[n, name, text] for n, (name, text) in enumerate(notices)])
    known = spark.range(1).select(F.explode(F.from_json(F.lit(table), "array<array<string>>")).alias("t")).select(
        F.col("t")[0].cast("int").alias("template"), F.col("t")[1].alias("license"), F.col("t")[2].alias("notice"))
    known = known.withColumn("wanted", F.array_distinct(shingles("notice"))).drop("notice").where(F.size("wanted") > 0)
    rows = known.collect()  # the notices given by the caller
    if not rows:
        raise ValueError(f"notices need at least {WORDS} words")
    by_size = defaultdict(set)
    for row in rows:
        by_size[len(row.wanted)].update(row.wanted)

    def literal(hashes: set[int]) -> str:
        return f"array({', '.join(f'{h}L' for h in sorted(hashes))})"

    every = F.expr(literal(set().union(*by_size.values())))
    # Each size comes with the shingles of its own templates: texts without any of them need no windows of that size.
    sizes = F.expr(f"array({', '.join(f'struct({n} AS size, {literal(own)} AS own)' for n, own in sorted(by_size.items()))})")
    bands = bands_for(contained)

    hashed = docs.select(F.col(id_col).alias("id"), shingles(text_col).alias("hashes")).where(F.arrays_overlap("hashes", every))
    windows = hashed.select("id", "hashes", F.explode(F.filter(sizes, lambda s: F.arrays_overlap("hashes", s["own"]))).alias("s")).select(
        "id", "hashes", "s.size", "s.own").select("id", "size", "own", F.posexplode(F.transform(
            F.sequence(F.lit(1), F.size("hashes"), F.col("size")),
            lambda at: F.slice("hashes", at, F.col("size") * 2))).alias("nth", "window")
    ).where(F.arrays_overlap("window", "own")).drop("own")
    met = windows.withColumn("key", F.explode(F.array_distinct(band_keys(F.col("window"), bands)))).join(
        F.broadcast(known.withColumn("size", F.size("wanted")).withColumn("key", F.explode(band_keys(F.col("wanted"), bands)))),
        ["size", "key"])
    share = F.size(F.array_intersect("wanted", "window")) / F.col("size")
    return met.select("id", "license", share.alias("containment"), (F.col("nth") * F.col("size")).alias("first_word")).where(
        F.col("containment") >= contained).groupBy("id", "license").agg(
        F.max("containment").alias("containment"),
        F.max_by("first_word", F.struct("containment", -F.col("first_word"))).alias("first_word")
    ).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """The licence notices in all documents."""
    return find_licenses(load_documents(spark, source))

"""Text quality from how well two dictionaries compress a text.

One zstandard dictionary is built from good labelled texts and one from bad
ones.  A text is compressed in short pieces with each; the difference of the
two sizes over their sum says which kind it resembles, and a logistic curve
fitted on other labelled texts turns it into the chance that it is good.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.llm.text import held_out, labelled_sample, load_documents
from flightstats.sources.tables import load_table

PIECE = 256  # bytes; longer pieces would be compressed by their own repeats
DICTIONARY_BYTES = 112_640
PER_CLASS = 3000
ACCEPT = 0.3


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=data, write_content_size=False, write_dict_id=False)


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[at:at + PIECE] for at in range(0, len(data), PIECE)]


def build_dictionary(texts: list[str], per_text: int = 8) -> bytes:
    """A trained dictionary, or the texts' own bytes when there are too few to train on.

    Learns from ``per_text`` pieces of each text, spread evenly over it, so that
    long texts don't drown the others.
    """
    pieces = []
    for own in map(_pieces, texts):
        count = min(per_text, len(own))
        pieces += [own[n * len(own) // count] for n in range(count)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:DICTIONARY_BYTES] or b"no text"


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and the logistic curve over their size difference."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    offset: float = 0.0

    def difference(self, text: str | None) -> float:
        """Positive when the good dictionary compresses better; 0 for empty texts."""
        pieces = _pieces(text)
        good, bad = (sum(len(_compressor(d).compress(p)) for p in pieces) for d in (self.good, self.bad))
        return (bad - good) / (bad + good) if pieces else 0.0

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.difference(text) + self.offset, -30, 30))))


def fit(sample: list[tuple[str, int]]) -> CompressionClassifier:
    """Dictionaries from two thirds of the labelled texts, the curve from the rest."""
    built = [t for n, t in enumerate(sample) if n % 3]
    model = CompressionClassifier(*(build_dictionary([t for t, label in built if label == v]) for v in (1, 0)))
    rest = sample[::3]
    x = np.array([[model.difference(t) * 20, 1.0] for t, _ in rest]).reshape(-1, 2)
    y = np.array([label for _, label in rest], float)
    weights = np.zeros(2)
    for _ in range(50):  # Newton's method with a light penalty
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (y - p) - 0.05 * weights)
        weights = weights + np.clip(step, -5, 5)
    return CompressionClassifier(model.good, model.bad, float(weights[0] * 20), float(weights[1]))


def quality_score(text: str | Column, model: CompressionClassifier) -> Column:
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> CompressionClassifier:
    """Learn from labelled documents outside the held-out fifth (crc32 of the id)."""
    return fit(labelled_sample(docs, labels, "quality", ~held_out("doc_id", 5, 0), PER_CLASS))


def score_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document's chance of being good text; null and empty texts get the neutral score."""
    docs = load_documents(spark, source)
    model = fit_on_labels(docs, load_table(spark, source, "labels"))
    scored = docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))

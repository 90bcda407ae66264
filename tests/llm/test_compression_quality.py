"""Compression classifier: held-out accuracy and odd inputs."""

from __future__ import annotations

import os

from flightstats.llm import compression_quality as cq


def test_held_out_documents(spark, medium_source):
    source = os.path.join(os.path.dirname(medium_source), "sf0.1")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    rows = cq.score_documents(spark, source).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r for r in rows if r.quality == v] for v in (1, 0))
    assert sum(r.predicted for r in good) >= 0.97 * len(good)
    assert sum(r.predicted for r in bad) <= 0.35 * len(bad)
    means = [sum(r.score for r in part) / len(part) for part in (good, bad)]
    assert means[0] > 0.9 and means[1] < 0.3


def test_no_labels_and_odd_texts(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (None, ""), (3, "x" * 200_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(9, 1), (1, None)], "doc_id long, quality int")
    model = cq.fit_on_labels(docs, labels)
    scores = [r[0] for r in docs.select(cq.quality_score("text", model)).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores) and scores[1] == scores[2]

"""Labelled samples stay bounded and cover whole texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from flightstats.llm.text import labelled_sample, spread_over


def test_one_text_per_id_however_often_it_repeats(spark):
    rows = [(1, f"copy {n}") for n in range(5000)] + [(2, None), (3, "other"), (None, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, None), (4, 1)], "doc_id long, good int")
    assert sorted(labelled_sample(docs, labels, "good", F.lit(True), 10)) == [("", 0), ("copy 0", 1)]


def test_long_texts_are_read_from_start_to_end(spark):
    texts = ["", "short", "x" * 100, "".join(f"{n:05d}" for n in range(1000))]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    *same, long = [r[0] for r in docs.select(spread_over("text", 100)).collect()]
    pieces = long.split("\n")
    assert same == texts[:3] and [len(p) for p in pieces] == [10] * 10
    assert pieces[0] == texts[3][:10] and texts[3].find(pieces[-1]) > 4900 and all(p in texts[3] for p in pieces)

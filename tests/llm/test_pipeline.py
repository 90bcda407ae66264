"""The corpus stages one after the other."""

from __future__ import annotations

import corpus_pipeline
from flightstats.llm.bpe import tokenizer
from flightstats.llm.text import tokenizer_file


def test_stages_keep_clean_documents_and_drop_the_rest(spark, medium_source):
    docs = spark.read.parquet(f"{medium_source}/documents.parquet")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{medium_source}/labels.parquet").collect()}
    kept, ids = docs, [{r.doc_id for r in docs.select("doc_id").collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, medium_source)
        assert kept.schema == docs.schema
        kept = kept.cache()
        ids.append({r.doc_id for r in kept.select("doc_id").collect()})
        assert ids[-1] < ids[-2] or len(ids) == 5
    good = [i for i, r in labels.items() if r.quality]
    assert sum(i in ids[1] for i in good) >= 0.95 * len(good)
    clean = [i for i, r in labels.items() if not r.toxic and i in ids[1]]
    assert sum(i in ids[2] for i in clean) >= 0.97 * len(clean)


def test_run_returns_the_token_ids_of_what_is_left(spark, medium_source):
    coded = corpus_pipeline.run(spark, medium_source)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{medium_source}/documents.parquet").collect()}
    rows = coded.collect()
    assert coded.columns == ["doc_id", "n_tokens", "token_ids"] and 0 < len(rows) < len(texts)
    own = tokenizer(tokenizer_file(None))
    assert all(own.decode(r.token_ids) == (texts[r.doc_id] or "") for r in rows)


def test_empty_documents_table(spark, medium_source):
    docs = spark.read.parquet(f"{medium_source}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, medium_source)
    assert docs.count() == 0

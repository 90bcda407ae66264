"""Exact round trips of coded token ids."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flightstats.llm import id_coder, token_store
from flightstats.llm.text import tokenizer_file


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 5), st.integers(0, 65535)), max_size=400), st.integers(1, 9))
def test_any_ids_return(ids, repeats):
    ids = np.array(ids * repeats, np.int64)
    assert id_coder.decode_ids(id_coder.encode_ids(ids)).tolist() == ids.tolist()


def test_many_blocks_return_and_repeats_shrink():
    rng = np.random.default_rng(1)
    for ids in (rng.integers(0, 65536, 20_001), np.tile(rng.integers(0, 50_000, 50), 500), rng.zipf(1.2, 30_000) % 50_000):
        data = id_coder.encode_ids(ids)
        assert (id_coder.decode_ids(data) == ids).all()
    assert len(id_coder.encode_ids(np.tile(np.arange(50), 500))) < 25_000 // 4


def test_large_chunks_are_coded_side_by_side(monkeypatch):
    # Steps of the coder, each over all blocks, decide how long a chunk takes.
    ids, steps, mixed = np.random.default_rng(2).zipf(1.3, 200_000) % 50_000, [], id_coder._context
    monkeypatch.setattr(id_coder, "_context", lambda *ids: steps.append(1) or mixed(*ids))
    data = id_coder.encode_ids(ids)
    steps.clear()
    assert (id_coder.decode_ids(data) == ids).all() and len(steps) <= 1024


def test_damage_is_noticed_and_ids_out_of_range_refused():
    data = bytearray(id_coder.encode_ids(np.arange(3000)))
    data[200] ^= 1
    with pytest.raises(id_coder.DamagedBlock):
        id_coder.decode_ids(bytes(data))
    with pytest.raises(ValueError):
        id_coder.encode_ids(np.array([65536]))


def test_documents_are_read_back_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "CHUNK_IDS", 300)
    library = Tokenizer.from_file(tokenizer_file(None))
    texts = [None, "", "same text", "same text", "a long text " * 700, *[f"text number {n}" for n in range(300)]]
    rows = [(7 * n - 20, t, 1) for n, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(token_store.stored_document_index(spark, str(tmp_path)).collect())
    start = 0
    for (key, text, _), row in zip(rows, found, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert row == (key, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_store.stored_document_index(spark, str(tmp_path)).count() == 0

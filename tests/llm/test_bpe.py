"""Own BPE against the tokenizer library, and exact round trips."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flightstats.llm import bpe
from flightstats.llm.text import tokenizer_file

# Made-up texts: odd characters, special tokens spelled out, long runs.
ODD = ["", "a", "  ", "it's   a\n\n test 123²,,,x", "née <|endoftext|> x<|endoftext|>", "日本語 text ₿ 🙂", "x" * 5000,
       "ab " * 3000, "\x1c\x1d \x85\xa0a", "é ǅ ʰ", "<|endoftext", "'ll'LL 'd"]


def test_every_latin_character_matches_the_library():
    library = Tokenizer.from_file(tokenizer_file(None))
    own = bpe.tokenizer(tokenizer_file(None))
    for c in map(chr, range(1, 0x600)):
        text = f"a{c}1{c}!{c}{c} b {c}"
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=80))
def test_any_text_matches_the_library_and_returns(text):
    library = Tokenizer.from_file(tokenizer_file(None))
    own = bpe.tokenizer(tokenizer_file(None))
    ids = own.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert own.decode(ids) == text


def test_pieces_merged_by_the_library_have_the_same_ids():
    own, sooner = (bpe.tokenizer(tokenizer_file(None), library_merge=library) for library in (False, True))
    for text in [*ODD, *(f"a{chr(c)}1{chr(c)}! {chr(c)}" for c in range(1, 0x300))]:
        assert sooner.encode(text) == own.encode(text)


def test_remembered_pieces_are_bounded():
    own = bpe.BytePairTokenizer(tokenizer_file(None), remembered=10)
    texts = [f"word{n} again" for n in range(50)]
    assert [own.decode(own.encode(t)) for t in texts] == texts
    assert len(own.recent) + len(own.recent.older) <= 20


def test_documents_round_trip(spark, tmp_path):
    library = Tokenizer.from_file(tokenizer_file(None))
    rows = [(i, t) for i, t in enumerate([None, *ODD])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in bpe.round_trip_digests(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()

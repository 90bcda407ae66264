"""Lexicon trie with a one-edit automaton, quotation windows, held-out accuracy.  All texts are made up."""

from __future__ import annotations

import itertools
import os
import random

from flightstats.llm import toxicity as tx


def within_one_edit(a, b):
    edits = {a} | {a[:i] + a[i + 1:] for i in range(len(a))}
    edits |= {a[:i] + c + a[j:] for c in "abc" for i in range(len(a) + 1) for j in (i, i + 1)}
    edits |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return b in edits


def test_automaton_equals_listing_all_edits():
    rng = random.Random(4)
    terms = {"".join(rng.choices("abc", k=rng.randint(3, 6))): rng.random() for _ in range(12)}
    trie = tx.build_trie(terms)
    for word in ("".join(w) for n in range(1, 6) for w in itertools.product("abc", repeat=n)):
        assert tx.fuzzy_weight(trie, word) == max((v for t, v in terms.items() if within_one_edit(t, word)), default=0.0)
        assert tx.exact_weight(trie, word) == terms.get(word, 0.0)


def test_beginnings_match_only_exactly():
    trie = tx.build_trie({"grum*": 0.9})
    assert tx.exact_weight(trie, "grumbolo") == 0.9
    assert tx.exact_weight(trie, "gru") == tx.fuzzy_weight(trie, "gramolo") == 0


def test_quoted_terms_are_no_abuse():
    model = tx.ToxicityModel(tx.build_trie({"blorg": 0.9}))
    assert model.score("You are a blorg") > 0.8
    assert model.score("such a blrog, a real bloorg") > 0.5
    assert model.score('The word "blorg" is old') < 0.3
    assert model.score("They called him blorg once") < 0.3
    assert model.score(None) == model.score("") == model.score("fine words") == 0


def test_first_letters_and_short_terms():
    toxic = [f"w{n} blorg v{n} zug" for n in range(40)]
    model = tx.fit([(t, 1) for t in toxic] + [(f"w{n} fine v{n} day", 0) for n in range(40)])
    assert all(model.score(word) > 0.3 for word in ("xlorg", "lorg", "bblorg", "lborg", "zug"))
    assert model.score("zugg") == model.score("xug") == model.score("day") == 0


def test_held_out_documents(spark, medium_source):
    scored = tx.score_documents(spark, os.path.join(os.path.dirname(medium_source), "sf0.1"))
    labels = spark.read.parquet(os.path.join(os.path.dirname(medium_source), "sf0.1", "labels.parquet"))
    rows = scored.where("held_out").join(labels, "doc_id").select("toxic", "predicted", "score").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if not r.toxic]
    assert sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.05 * len(clean)
    assert all(0 <= r.score <= 1 for r in rows)


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    model = tx.fit_on_labels(docs, labels)
    assert [r[0] for r in docs.select(tx.toxicity_score("text", model)).collect()] == [0.0, 0.0, 0.0]

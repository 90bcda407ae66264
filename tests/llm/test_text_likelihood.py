"""Language model: gradients, exact probabilities, and scores of held-out documents."""

from __future__ import annotations

import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from flightstats.llm import attention_model as am
from flightstats.llm import text_likelihood as tl
from flightstats.llm.bpe import tokenizer
from flightstats.llm.text import tokenizer_file


def small_model(seed=0):
    rng = np.random.default_rng(seed)
    texts = [rng.integers(0, 12, rng.integers(0, 90)) for _ in range(9)]
    vocabulary = am.Vocabulary.of_counts(np.bincount(np.concatenate(texts), minlength=20).astype(float), size=10)
    places = am.windows([vocabulary.place[t] for t in texts])[0]
    counts = am.followers(places, vocabulary.size)
    return texts, vocabulary, places, counts, am.new_weights(vocabulary.size, counts.sum(axis=0))


def test_windows_predict_every_id_once():
    texts = [np.arange(2, 2 + n) for n in (0, 1, 23, 24, 25, 100)]
    places, owner = am.windows(texts)
    for n, text in enumerate(texts):
        targets = places[owner == n][:, am.CONTEXT + 1:].ravel()
        assert targets[targets > 0].tolist() == [*text, 1]


def test_followers_are_counted_in_bounded_memory():
    texts, vocabulary, _, counts, _ = small_model()
    size, places = vocabulary.size, [vocabulary.place[t] for t in texts]
    found = tl.occurrences(iter([places[:4], places[4:]]), lambda some: am.neighbours(some, size), size * size)
    assert (found.reshape(size, size) == counts).all()
    peaks = []
    for batches in (2, 60):
        tracemalloc.start()
        tl.occurrences(([np.full(50_000, 2)] for _ in range(batches)), lambda some: am.neighbours(some, 10), 100)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.2 * peaks[0]


def test_gradient_matches_differences():
    _, _, places, counts, weights = small_model()
    exact = {k: v.astype(float) for k, v in weights.items()}
    _, gradient = am.gradient(exact, places, counts)
    for name, value in gradient.items():
        at = np.unravel_index(np.abs(value).argmax(), value.shape)
        old, found = exact[name][at], []
        for step in (1e-5, -1e-5):
            exact[name][at] = old + step
            found.append(am.gradient(exact, places, counts)[0])
        exact[name][at] = old
        assert math.isclose(value[at], (found[0] - found[1]) / 2e-5, rel_tol=1e-3, abs_tol=1e-7)


def test_probabilities_of_the_next_id_sum_to_one():
    _, vocabulary, _, counts, weights = small_model()
    scorer = am.Scorer(weights, vocabulary, counts + 1)
    start = np.array([3, 1, 4])
    after = sum(10 ** scorer.log_chances([np.append(start, n)])[3] for n in range(20))
    ends = 10 ** scorer.log_chances([start])[3]
    padding = (counts + 1)[vocabulary.place[4], 0] / (counts + 1)[vocabulary.place[4]].sum()
    assert 0.5 < after + ends <= 1.0001 and padding < 0.5


def test_documents(spark, medium_source):
    found = {r.doc_id: r for r in tl.score_documents(spark, medium_source).collect()}
    texts = {r.doc_id: tl.words_of(r.text) for r in spark.read.parquet(f"{medium_source}/documents.parquet").collect()}
    out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, ws in texts.items() if not out[i] for w in [*ws, None])
    total = sum(counts.values())
    assert found.keys() == texts.keys()
    for i, ws in texts.items():
        row, ws = found[i], [*ws, None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (out[i], len(ws), sum(counts[w] > 0 for w in ws), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (1, "", 0), (None, "A b", 0), (2, "é" * 9000, 0)], "doc_id long, text string, row int")
    rows = tl.text_likelihood(docs, docs.doc_id == 1).collect()
    assert len(rows) == 4 and all(math.isfinite(r.score) and math.isfinite(r.base_score) for r in rows)
    assert tl.text_likelihood(docs.limit(0), docs.doc_id == 1).count() == 0


def test_every_window_is_drawn(monkeypatch):
    drawn, places = [], np.arange(700)
    monkeypatch.setattr(am, "gradient", lambda w, part, counts: (drawn.extend(part), {})[0:2])
    am.train({}, places, None, 3, 0.01)
    assert sorted(drawn) == places.tolist()


def test_scores_do_not_depend_on_partitions(spark):
    docs = spark.createDataFrame([(n, f"made up text {n % 5} of some words") for n in range(40)], "doc_id long, text string")
    one, many = ({r.doc_id: r.score for r in tl.text_likelihood(d, d.doc_id > 4).collect()} for d in (docs.coalesce(1), docs.repartition(20)))
    assert all(math.isclose(one[n], many[n], rel_tol=1e-4) for n in one)


def test_words_are_counted_across_batches(spark):
    # Made-up texts with odd white space and letters beyond ASCII.
    texts = [None, "", " \t\n", "A b\x0bÉ é\x85 a\x1c", *(f"w{n % 700} w{n % 11} B" for n in range(2000))]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    found = {bytes(r.word): r.n for r in tl.count_words(docs).collect()}
    assert found == Counter(w for t in texts for w in tl.words_of(t))


def test_each_different_word_is_spelled_once(monkeypatch):
    # Made-up texts with odd white space, special tokens and letters beyond Latin.
    for texts in (["b A\x0bc\x1cd\x85e\t\n É \xa0x\xa0\xa0 y ", None, "", " it's 12ab. it's"], ["x\xa0 \xa0é é", "a"],
                  ["<|endoftext|> b b", "ж中 文 ж中"], [None, ""]):
        owner, different, which = tl.split_words(pa.array(texts, pa.string()))
        assert [[different[n].encode() for n in which[owner == k]] for k in range(len(texts))] == [tl.words_of(t) for t in texts]
        tokens = tokenizer(tokenizer_file(None))
        ids, each = tl._subwords(tokens, different, which)
        assert [i.tobytes() for i in tl._by_text(owner, ids, each, len(texts))] == [
            b"".join(tokens.encode(f" {w.decode()}") for w in tl.words_of(t)) for t in texts]
    tokens, asked = tokenizer(tokenizer_file(None)), []
    monkeypatch.setattr(tokens, "recent", type("Asked", (), {"__getitem__": lambda _, piece: asked.append(piece) or b"\1\0\0\0"})())
    tl._subwords(tokens, *tl.split_words(pa.array(["to be or not to be"] * 50))[1:])
    assert sorted(asked) == [" be", " not", " or", " to"]

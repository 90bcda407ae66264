"""Multi-index hashing, nearest codes and benchmark items against brute force."""

from __future__ import annotations

import random

import numpy as np

from flightstats.llm import code_search, decontamination
from flightstats.llm.hamming import MultiIndex, RadiusIndex


def test_index_finds_all_within_a_radius():
    rng = np.random.default_rng(6)
    codes = rng.integers(0, 1 << 63, 300, np.uint64)
    queries = codes[:40] ^ np.array([sum(1 << int(b) for b in rng.choice(60, n % 23, False)) for n in range(40)], np.uint64)
    got = set(zip(*(p.tolist() for p in RadiusIndex(codes, 5, 22).within(queries))))
    assert got == {(q, c) for q in range(40) for c in range(300) if int(queries[q] ^ codes[c]).bit_count() <= 22}


def test_a_known_reach_leaves_out_farther_codes():
    rng = np.random.default_rng(9)
    codes = np.unique(rng.integers(0, 1 << 63, 4000, np.uint64))
    queries, reach = codes[:60], np.arange(60) % 24
    index = MultiIndex(codes, 6)
    for query, far, (found, distance) in zip(queries, reach, index.nearest(queries, 10, reach)):
        all_ = np.bitwise_count(codes ^ query)
        wanted = all_ <= min(far, np.partition(all_, 9)[9])
        assert found.tolist() == np.flatnonzero(wanted).tolist() and distance.tolist() == all_[wanted].tolist()
    assert sum(len(f) for f, _ in index.nearest(queries, 10, np.full(60, 12))) < 2 * 60  # of 600 without a reach


def test_nearest_embeddings_equal_brute_force(spark, tmp_path):
    rng = random.Random(10)
    rows = [(n, [rng.choice([-1.0, 1.0]) for _ in range(64)]) for n in range(500)] + [(900, None), (1000, [1.0, None])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(6).write.parquet(f"{tmp_path}/embeddings.parquet")
    codes = {n: sum(1 << i for i, x in enumerate(v) if x is not None and x > 0) for n, v in rows if v is not None}
    want = set()
    for query in (n for n in codes if n % 100 == 0):
        best = sorted(((codes[query] ^ c).bit_count(), n) for n, c in codes.items())[:10]
        want |= {(query, rank, n, far) for rank, (far, n) in enumerate(best, 1)}
    assert {tuple(r) for r in code_search.nearest_embeddings(spark, str(tmp_path)).collect()} == want


def test_nearest_codes_equal_brute_force(spark):
    rng = random.Random(7)
    rows = [(n, rng.getrandbits(20)) for n in range(600)] + [(n, 5) for n in range(600, 700)] + [(3, 9), (3, 9), (None, 1), (1, None)]
    table = spark.createDataFrame([(i, c, 0) for i, c in rows], "id long, code long, rank int").repartition(3)
    found = code_search.nearest_codes(table, table.where("id % 50 = 0"), k=12, block=5).collect()
    known = {(i, c) for i, c in rows if i is not None and c is not None}
    want = set()
    for q, code in known:
        if q % 50 == 0:
            best = sorted((int(code ^ c).bit_count(), i) for i, c in known)[:12]
            want |= {(q, n + 1, i, d) for n, (d, i) in enumerate(best)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert code_search.nearest_codes(table.limit(0), table.limit(0)).count() == 0


def test_sign_codes(spark):
    rows = [([1.0, -1.0, 2.0],), (None,), ([None, 1.0],), ([],)]
    table = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in table.select(code_search.sign_codes("v")).collect()] == [-(1 << 63) + (1 << 61), None, 1 << 62, 0]


def test_items_are_found_as_by_brute_force(spark):
    rng = random.Random(8)
    words = [f"w{n}" for n in range(3000)]
    items = [(n, " ".join(rng.choices(words, k=rng.randint(15, 40)))) for n in range(25)] + [(90, "too short"), (91, None), (92, "")]
    texts = [None, "", "one two", items[0][1], "w1 " * 9000]
    for n in range(80):
        text = rng.choices(words, k=rng.randint(0, 200))
        copy = items[n % 25][1].split()
        for _ in range(n % 4):  # none to three changed words
            copy[rng.randrange(len(copy))] = "changed"
        at = rng.randint(0, len(text))
        texts.append(" ".join(text[:at] + (copy if n % 5 else []) + text[at:]).upper())
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in decontamination.find_items(docs, bench, block=10).collect()}
    want = {}
    hashes = [decontamination.shingle_hashes(t, 5) for t in texts]
    for item, text in items[:25]:
        own = decontamination.shingle_hashes(text, 5)
        for doc, all_ in enumerate(hashes):
            best = max((decontamination.weighted_similarity(all_[a:a + len(own)], own)
                        for a in range(max(1, len(all_) - len(own) + 1))), default=0) if set(own) & set(all_) else 0
            if best >= 0.8:
                want[doc, item] = round(best, 9)
    assert found == want and len(want) >= 15 and min(want.values()) < 1
    kept = {r.doc_id for r in decontamination.without_items(docs, bench).collect()}
    assert kept == set(range(len(texts))) - {d for d, _ in want}


def test_leaks_are_dropped_whatever_the_id(spark):
    item = "which of these rivers is the longest one in all of the north"
    docs = spark.createDataFrame([(None, f"before {item} after"), (None, "clean"), (1, item), (1, "clean too"), (2, None)],
                                 "doc_id long, text string")
    kept = decontamination.without_items(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert {tuple(r) for r in kept} == {(None, "clean"), (1, "clean too"), (2, None)}

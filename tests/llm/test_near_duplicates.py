"""Near-duplicate groups against brute force over all pairs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import xxhash

from flightstats.llm import near_duplicates as nd


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").split() if w]
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    group = {i: i for i in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in itertools.combinations(prints, 2):
        if (prints[i] ^ prints[j]).bit_count() <= 4:
            a, b = sorted((root(i), root(j)))
            group[b] = a
    return {i: root(i) for i in prints}


def test_pairs_within_four_bits_share_a_key():
    rng = random.Random(1)
    for _ in range(40):
        base = [rng.getrandbits(64) for _ in range(50)]
        near = [b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 4))) for b in base]
        for a, b in zip(*(nd.segment_keys(np.array(x, np.uint64)) for x in (base, near))):
            assert len(a) <= 72 and set(a) & set(b)


def test_linked_fingerprints_equal_brute_force(spark):
    rng = random.Random(2)
    prints = {}
    for n in range(400):  # dense balls, chains and lone values
        base = rng.choice([0, (1 << 64) - 1, rng.getrandbits(64), *list(prints.values())[-30:]])
        value = base ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 7)))
        if value not in prints.values():
            prints[n] = value
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in prints.items()]
    want = brute_groups(prints)
    for largest in (nd.LARGEST_KEY, 8, 1):  # in memory, by blocks of bits, and by shared words
        found = nd.link_fingerprints(spark.createDataFrame(rows, "node long, fingerprint long"), largest=largest).collect()
        assert {r.node: r.component for r in found} == want


def test_documents_equal_brute_force(spark, tmp_path):
    rng = random.Random(3)
    line = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(300)]
    texts = [None, "", " \t\n", "One", "one", "a b c", "A B  C\n", " ".join(line), " ".join(line[:-1]), "é É x y z",
             "word " * 30000, *[" ".join(rng.choice("abcdefgh") for _ in range(30)) for _ in range(20)]]
    rows = [(n + 5, t, "x") for n, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in nd.document_groups(spark, str(tmp_path)).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in found.items()} == brute_groups(prints)


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c"), (1, "a b c"), (1, "a b c"), (2, "other words here"), (None, "a b c")],
                                 "doc_id long, text string")
    assert sorted(nd.keep_first_of_groups(docs).collect()) == [(1, "a b c"), (2, "other words here")]
    assert nd.keep_first_of_groups(docs.limit(0)).count() == 0


def test_rows_without_id_and_texts_that_share_an_id_stay(spark):
    texts = ["a text of its own", "another one without id", "first text of seven", "quite different words here"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3])]
    kept = nd.keep_first_of_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])], key=str)

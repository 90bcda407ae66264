"""The Merkle manifest against a recursive version, for trees of all shapes."""

from __future__ import annotations

import hashlib

from flightstats.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root and, per leaf, its siblings from the bottom up."""
    proofs, members, row = [""] * len(leaves), [[n] for n in range(len(leaves))], list(leaves)
    while len(row) > 1:
        above, groups = [], []
        for at in range(0, len(row), 16):
            group = row[at:at + 16]
            for k in range(len(group)):
                for leaf in members[at + k]:
                    proofs[leaf] += "".join(group[:k] + group[k + 1:])
            above.append(h(*group))
            groups.append(sum(members[at:at + 16], []))
        row, members = above, groups
    return row[0], proofs


def leaf_of(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def expected(rows):
    """``rows`` of the five fields; per source, leaves ordered by id and digest."""
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    parts = {}
    for source in order:
        own = sorted(by_source[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        parts[source] = own, *tree([leaf_of(r) for r in own])
    root, above = tree([parts[s][1] for s in order])
    return [(r[0], leaf_of(r), parts[s][1], root, h(proof + above[n]))
            for n, s in enumerate(order) for r, proof in zip(parts[s][0], parts[s][2])]


def test_manifest(spark, monkeypatch):
    monkeypatch.setattr(manifest, "RUN_LEAVES", 23)
    sizes = {"a": 1, None: 2, "": 16, "é": 17, "z": 700, "b": 257, "Z": 33} | {f"s{n}": 1 for n in range(15)}
    rows = [(n * 7 % 1000, source, None if n % 3 else "en", n, None if n % 11 == 0 else f"Text {n} é")
            for source, size in sizes.items() for n in range(size)]
    rows += [(None, "z", None, None, None), (5, "b", "en", 1, "twice"), (5, "b", "en", 1, "twice"), (5, "b", "en", 1, "")]
    # A made-up copy in which the texts of some rows were changed.
    damaged = {n for n, r in enumerate(rows) if r[4] and r[0] is not None and r[0] % 9 == 0}
    docs = spark.createDataFrame(
        [(*r, r[4].lower() if n in damaged else r[4], "x") for n, r in enumerate(rows)],
        "doc_id long, source string, lang string, n_chars int, text string, copy string, leaf string").repartition(7)
    found = manifest.verified_manifest(docs, received={"text": "copy"}).collect()
    order = lambda r: (r[0] is not None, r)
    assert sorted((tuple(r)[:5] for r in found), key=order) == sorted(expected(rows), key=order)
    assert sorted(r.leaf for r in found if not r.verified) == sorted(leaf_of(rows[n]) for n in damaged)
    assert all(r.verified == (r.folded_root == r.root) for r in found)


def test_small_tables(spark):
    docs = spark.createDataFrame([(1, None, None, None, None)], "doc_id int, source string, lang string, n_chars int, text string")
    (row,) = manifest.verified_manifest(docs).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == h("1:1----") and row.proof_sha256 == h() and row.verified
    assert manifest.verified_manifest(docs.limit(0)).count() == 0


def test_runs_lack_no_more_than_the_siblings_beside_them():
    wanted = list(manifest.lacking(100, 4196, 100_000))
    assert len(wanted) == len(set(wanted)) < 30 * 5
    assert list(manifest.lacking(0, 100_000, 100_000)) == []

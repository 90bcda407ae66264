"""The prefix trie against one built from whole rebuilt texts."""

from __future__ import annotations

import hashlib
import random
import zlib

from flightstats.llm import prefix_trie


def brute_force(rows):
    told = {}
    for conv, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0)):
        told.setdefault(conv, []).append((role or "", text or ""))
    rebuilt = {}
    for conv, own in told.items():
        head = zlib.crc32(str(conv).encode()) % 9
        rebuilt[conv] = tuple(told.get(conv - conv % 5, [])[:head] + own[head:])
    members = {}
    for conv, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    found = {}
    for node, convs in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        children = [n for n in subtree if len(n) == len(node) + 1]
        leaves = [n for n in subtree if not any(m[:len(n)] == n and len(m) > len(n) for m in subtree)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(node))
        found[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved,
            hashlib.sha256(ends.encode()).hexdigest())
    return found


def trie(df):
    rows = df.collect()
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def made_up_turns(convs=60, seed=3):
    """Conversations invented for this test, from few texts so that many share prefixes."""
    chance = random.Random(seed)
    rows = []
    for conv in range(convs):
        if conv % 10 == 5:
            continue  # some base conversations are absent
        for turn in range(chance.choice([1, 2, 3, 6, 12])):
            role = chance.choice(["user", "user", None])
            rows.append((conv, turn if turn else None, role, chance.choice(["hi", "hi", "hé", "", None])))
    rows += [(1000 + n, t, "user", "same") for n in range(40) for t in range(10)]  # copies
    rows += [(5000, 1, "user", "twice"), (5000, 1, "user", "twice"), (None, 1, "user", "lost")]
    return rows


def test_trie_equals_brute_force(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, depth string")
    found = trie(prefix_trie.rebuilt_trie(turns.repartition(5)))
    assert found == brute_force(rows)
    assert prefix_trie.rebuilt_trie(turns.limit(0)).count() == 0


def test_colliding_fingerprints_are_noticed(spark):
    rows = [(n, t, "user", f"{n % 7} {t}") for n in range(30) for t in range(2)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert trie(prefix_trie.rebuilt_trie(turns, primes=(7, 5, 3))) == brute_force(rows)

"""Placement by the weighted hash tree: shares, movement and slots."""

from __future__ import annotations

import zlib
from collections import Counter

from flightstats.llm import sharding


def placed(spark, tree, n=20_000):
    return {r.id: r.shard for r in spark.range(n).select("id", sharding.place("id", tree).alias("shard")).collect()}


def test_shares_follow_weights_and_growth_moves_rows_only_into_the_new_shard(spark):
    tree = {"a": {"r": {0: 1.0, 1: 3.0}, "s": {2: 2.0, 5: 0.0}}, "b": {"r": {3: 4.0}}}
    before = placed(spark, tree)
    counts = Counter(before.values())
    for shard, weight in {0: 1, 1: 3, 2: 2, 3: 4}.items():
        assert abs(counts[shard] / 20_000 - weight / 10) < 0.02
    assert 5 not in counts
    after = placed(spark, sharding.with_new_region(tree, 4, 2.0))
    moved = [after[k] for k in before if after[k] != before[k]]
    assert set(moved) == {4} and abs(len(moved) / 20_000 - 2 / 12) < 0.02


def test_a_changed_weight_moves_rows_only_within_its_subtree_or_across_its_edge(spark):
    tree = sharding.shard_tree(8)
    before = placed(spark, tree)
    changed = {**tree, "region0": {**tree["region0"], "rack0": {0: 2.0, 1: 1.0}}}
    after = placed(spark, changed)
    assert all(after[k] == before[k] or after[k] < 4 for k in before)


def test_document_shards(spark, tmp_path):
    rows = [(n, f"text é {n % 7}", 1) for n in range(3000)] + [(3001, None, 1), (3002, "", 1), (5, "again", 1), (None, "x", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, shard int").write.parquet(f"{tmp_path}/documents.parquet")
    found = sharding.document_shards(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and {r.shard for r in found} == set(range(16))
    by_shard = {}
    for r in found:
        by_shard.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 16) and r.law == "key"
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    sizes = sorted((r.size, r.text_crc32) for r in found)
    assert sizes == sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t, _ in rows)


def test_files_per_shard(spark, tmp_path):
    docs = spark.createDataFrame([(n, "x" * n) for n in range(100)], "doc_id long, text string")
    sharding.write_shards(docs, f"{tmp_path}/shards", sharding.shard_tree(4))
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert back.count() == 100 and back.where(back.shard != sharding.place("doc_id", sharding.shard_tree(4))).count() == 0


def test_one_more_shard_takes_rows_only_into_itself(spark, tmp_path):
    trees = {n: placed(spark, sharding.shard_tree(n)) for n in (16, 17, 18, 19)}
    for n in (16, 17, 18):
        before, after = trees[n], trees[n + 1]
        assert {after[k] for k in before if after[k] != before[k]} == {n}
    spark.range(3000).selectExpr("id as doc_id", "'x' as text").write.parquet(f"{tmp_path}/documents.parquet")
    for n in (16, 17, 18):
        grown = {r.doc_id: r.grown_shard for r in sharding.document_shards(spark, str(tmp_path), n).collect()}
        assert grown == {r.doc_id: r.shard for r in sharding.document_shards(spark, str(tmp_path), n + 1).collect()}


def test_empty_tables_and_columns_of_the_same_name(spark, tmp_path):
    docs = spark.createDataFrame([(n, n, n, n) for n in range(50)], "doc_id long, shard long, bucket long, offset long")
    sharding.write_shards(docs, f"{tmp_path}/shards", sharding.shard_tree(4))
    assert {(r.doc_id, r.shard_of_input, r.bucket) for r in spark.read.parquet(f"{tmp_path}/shards").collect()} == {(n, n, n) for n in range(50)}
    slots = sharding.with_slots(docs.withColumn("shard", docs.shard % 2))
    assert slots.columns == ["doc_id", "shard", "bucket", "offset", "slot"] and slots.where("bucket = offset").count() == 50
    docs.limit(0).selectExpr("doc_id", "'x' as text").write.parquet(f"{tmp_path}/documents.parquet")
    assert sharding.document_shards(spark, str(tmp_path)).count() == 0

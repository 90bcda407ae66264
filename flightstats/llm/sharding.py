"""Sharding by a weighted hash tree of regions, racks and shards.

At every level each child draws a number from the document's id, its own name
and its weight; the lowest draw wins.  A change of weights therefore moves
documents only into nodes that grew and out of nodes that shrank; a shard
that comes in a region of its own takes documents only into itself.  All of
it is column expressions, so placing is one pass without a shuffle.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightstats.llm.text import load_documents

Tree = Mapping[str, Mapping[str, Mapping[int, float]]]  # region -> rack -> shard number -> weight
SLOT_BUCKETS = 1024


def shard_tree(shards: int, founded: int = 16, per_rack: int = 2, racks: int = 2) -> Tree:
    """Equal shards 0 to ``shards - 1``.

    The first ``founded`` shards fill one region after another; every later one
    has a region of its own.  So from ``founded`` shards on, one more shard only
    takes documents into itself.
    """
    tree: dict = {}
    for shard in range(min(shards, founded)):
        region, place = divmod(shard, per_rack * racks)
        tree.setdefault(f"region{region}", {}).setdefault(f"rack{place // per_rack}", {})[shard] = 1.0
    for shard in range(founded, shards):
        tree = with_new_region(tree, shard)
    return tree


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own."""
    return {**tree, f"region-of-{shard}": {"rack0": {shard: weight}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else node


def _draw(key: Column, path: str, weight: float) -> Column:
    """Exponentially distributed with the weight as rate, from a hash of key and node."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11) + 0.5) / float(1 << 53)
    return -F.ln(uniform) / weight


def place(key: str | Column, tree: Tree) -> Column:
    """The shard number of a key; nodes without weight get nothing."""
    key = F.col(key) if isinstance(key, str) else key

    def descend(node, path: str) -> Column:
        if not isinstance(node, Mapping):
            return F.lit(path.rsplit("/", 1)[1]).cast("int")
        children = {f"{path}/{name}": child for name, child in node.items() if _weight(child) > 0}
        if not children:
            raise ValueError("the tree has no weight")
        if len(children) == 1:
            return descend(*reversed(next(iter(children.items()))))
        draws = [F.struct(_draw(key, p, _weight(c)).alias("draw"), F.lit(n).alias("child"))
                 for n, (p, c) in enumerate(children.items())]
        won = F.array_min(F.array(*draws))["child"]
        branches = [descend(child, p) for p, child in children.items()]
        return F.element_at(F.array(*branches), won + 1) if not isinstance(next(iter(node.values())), Mapping) else (
            functools.reduce(lambda rest, nb: F.when(won == nb[0], nb[1]).otherwise(rest),
                             reversed(list(enumerate(branches))[:-1]), branches[-1]))

    return descend(tree, "")


def with_slots(placed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Each shard is cut into buckets by a hash of the id; rows are numbered
    within their bucket, after the rows of the shard's earlier buckets.
    """
    row = F.struct(*placed.columns).alias("row")
    bucketed = placed.select(row, "shard", F.pmod(F.hash(id_col), F.lit(SLOT_BUCKETS)).alias("bucket"))
    keys = ["shard", "bucket"]
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = bucketed.groupBy(*keys).count()
    offsets = counts.select(*keys, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    own = F.row_number().over(Window.partitionBy(*keys).orderBy(f"row.{id_col}"))
    return bucketed.withColumn("nth", own - 1).join(offsets, keys).select("row.*", (F.col("nth") + F.col("offset")).alias("slot"))


def write_shards(docs: DataFrame, path: str, tree: Tree, id_col: str = "doc_id", files_per_shard: int = 8) -> None:
    """Write whole documents to one folder per shard, ``shard=N`` below ``path``.

    An own ``shard`` column of the documents is kept as ``shard_of_input``.
    """
    if "shard" in docs.columns:
        docs = docs.withColumnRenamed("shard", "shard_of_input")
    docs.withColumn("shard", place(id_col, tree)).repartition(
        "shard", F.pmod(F.hash(id_col), F.lit(files_per_shard))).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, source: str, shards: int = 16) -> DataFrame:
    """Every document's shard and slot, and where it goes when one shard is added.

    From 16 shards on, ``grown_shard`` is the ``shard`` of a run with one more.
    Only the id decides.  A null text has size 1 and the checksum of an empty
    one; rows without an id share a shard; repeated rows get slots of their own.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = load_documents(spark, source).select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"), place("doc_id", shard_tree(shards)).alias("shard"),
        place("doc_id", shard_tree(shards + 1)).alias("grown_shard"))
    return with_slots(placed).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")

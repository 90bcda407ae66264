"""Merkle manifest of a document table: one root, and a proof for every row.

Each row is a leaf.  The leaves of a source, in order of id, form a tree of
fan-out 16; the roots of all sources form one more such tree, whose root
stands for the whole table.  A node is the SHA-256 of its children.

Leaves are range-sorted and packed into runs of some thousand neighbours.  A
run computes the nodes that lie wholly within it and stores those of
unfinished groups; only these are combined level by level, so the leaves are
never shuffled again to build the tree.  For its proofs a run works out which
nodes it lacks: at each level, the siblings to the left and right of its own
stretch, the smallest set that all its proofs need together (an Octopus
multiproof).  It fetches them once, derives the nodes above, which its leaves
share, and expands the proof of each leaf from them.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightstats.operators.persist import materialize

FANOUT = 16
RUN_LEAVES = 4096
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
HEX = 64  # characters of a digest
Node = tuple[int, int, str]  # level, place in the level, digest


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of some values: ``-`` for null, else UTF-8 length, colon and text of each."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def digest_of(children: str) -> str:
    return hashlib.sha256(children.encode()).hexdigest()


def parents(row: Sequence[str]) -> list[str]:
    """Digests of every 16 nodes in a row; the first one starts a group."""
    return [digest_of("".join(row[at:at + FANOUT])) for at in range(0, len(row), FANOUT)]


def unfinished(row: Sequence[str], start: int, width: int) -> Iterator[tuple[int, int, int, str]]:
    """Nodes of a run whose group reaches beyond it, and the root if it is all there.

    ``row`` are leaves from place ``start`` of a tree with ``width`` leaves.
    Yields level, width of the level, place and digest.
    """
    level = 0
    while row:
        stop = start + len(row)
        first = -(-start // FANOUT)
        last = -(-stop // FANOUT) if stop == width else stop // FANOUT
        whole = range(first * FANOUT, min(last * FANOUT, width)) if width > 1 and first < last else range(start, start)
        for place in range(start, stop):
            if place not in whole:
                yield level, width, place, row[place - start]
        row = parents(row[whole.start - start:whole.stop - start])
        level, start, width = level + 1, first, -(-width // FANOUT)


def lacking(start: int, stop: int, width: int) -> Iterator[tuple[int, int]]:
    """Level and place of the nodes that proofs of the leaves ``start`` to ``stop - 1`` need from elsewhere."""
    level = 0
    while width > 1:
        left, right = start // FANOUT * FANOUT, min(-(-stop // FANOUT) * FANOUT, width)
        yield from ((level, place) for place in (*range(left, start), *range(stop, right)))
        level, start, stop, width = level + 1, start // FANOUT, -(-stop // FANOUT), -(-width // FANOUT)


class RunProofs:
    """The proofs of a run's leaves, from its own digests and the nodes it lacked."""

    def __init__(self, row: Sequence[str], start: int, width: int, fetched: Sequence[Node]):
        known = {(level, place): digest for level, place, digest in fetched}
        self.start, self.groups = start, []  # per level: first group, and each group's digests as one text
        row, level = list(row), 0
        while width > 1:
            stop = start + len(row)
            left, right = start // FANOUT * FANOUT, min(-(-stop // FANOUT) * FANOUT, width)
            row = [known[level, p] for p in range(left, start)] + row + [known[level, p] for p in range(stop, right)]
            self.groups.append((left // FANOUT, ["".join(row[at:at + FANOUT]) for at in range(0, len(row), FANOUT)]))
            row = [digest_of(group) for group in self.groups[-1][1]]
            level, start, width = level + 1, left // FANOUT, -(-width // FANOUT)
        self.root = row[0]

    def path(self, nth: int) -> list[tuple[int, str]]:
        """From the leaf up: its place in each group, and the group."""
        steps, place = [], self.start + nth
        for first, groups in self.groups:
            place, own = divmod(place, FANOUT)
            steps.append((own, groups[place - first]))
        return steps


def siblings(path: Sequence[tuple[int, str]]) -> str:
    """A proof: the digests beside the leaf and beside each node above it, left to right."""
    return "".join(group[:HEX * own] + group[HEX * own + HEX:] for own, group in path)


def fold(leaf: str, path: Sequence[tuple[int, str]]) -> str:
    """The root that a leaf and its siblings give."""
    for own, group in path:
        leaf = digest_of(group[:HEX * own] + leaf + group[HEX * own + HEX:])
    return leaf


def _packed_runs(leaves: DataFrame) -> DataFrame:
    """Sort ``tree, item, digest`` rows and pack neighbours: one row per run, with its place in the tree."""
    item = leaves.schema["item"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, tree, held = TaskContext.get().partitionId(), 0, None, []

        def run():
            table = pa.Table.from_batches(held).combine_chunks()
            lists = [pa.ListArray.from_arrays([0, len(table)], table[c].combine_chunks()) for c in ("item", "digest")]
            return pa.RecordBatch.from_arrays(
                [pa.array([tree]), pa.array([part], pa.int32()), pa.array([number], pa.int32()),
                 pa.array([len(table)], pa.int64()), *lists], ["tree", "part", "number", "n", "items", "digests"])

        for batch in batches:
            trees, at = batch["tree"].to_pylist(), 0
            while at < len(trees):
                if held and (trees[at] != tree or sum(map(len, held)) >= RUN_LEAVES):
                    yield run()
                    held, number = [], number + 1
                tree = trees[at]
                stop = min(bisect_right(trees, tree, at), at + RUN_LEAVES - sum(map(len, held)))
                held.append(batch.slice(at, stop - at))
                at = stop
        if held:
            yield run()

    order = ["tree", "item", "digest"]
    runs = materialize(leaves.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        pack, f"tree string, part int, number int, n long, items array<{item}>, digests array<string>"), reliable=True)
    # The windows see one small row per run, not the leaves.
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    places = runs.select("part", "number", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                         F.sum("n").over(whole).alias("width"))
    return materialize(runs.join(places, ["part", "number"]), reliable=True)


def _stored_nodes(runs: DataFrame) -> DataFrame:
    """The nodes that runs need of each other, and the roots: ``tree, level, width, place, digest``."""

    @F.pandas_udf("array<struct<level:int,width:long,place:long,digest:string>>")
    def own(digests: pd.Series, start: pd.Series, width: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("level", "width", "place", "digest"), node)) for node in unfinished(list(d), s, w)]
                          for d, s, w in zip(digests, start, width)], dtype=object)

    stored = materialize(runs.select("tree", F.explode(own("digests", "start", "width")).alias("n")).select("tree", "n.*"),
                         reliable=True)
    nodes, made, level = stored, None, 0
    width = runs.agg(F.max("width")).first()[0] or 1
    up = F.expr(f"(width + {FANOUT - 1}) div {FANOUT}").alias("width")
    while width > 1:
        here = stored.where(F.col("level") == level)
        here = here if made is None else here.unionByName(made)
        group = F.array_sort(F.collect_list(F.struct("place", "digest")))  # at most 16 nodes
        made = materialize(
            here.where("width > 1").groupBy("tree", F.lit(level + 1).alias("level"), up, F.expr(f"place div {FANOUT}").alias("place"))
            .agg(F.sha2(F.array_join(group["digest"], "").cast("binary"), 256).alias("digest")), reliable=True)
        nodes, level, width = nodes.unionByName(made), level + 1, -(-width // FANOUT)
    return nodes


def _with_lacking_nodes(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Runs with the nodes they lack, in a column ``fetched``."""

    @F.pandas_udf("array<struct<level:int,place:long>>")
    def wanted(start: pd.Series, n: pd.Series, width: pd.Series) -> pd.Series:
        return pd.Series([[{"level": level, "place": place} for level, place in lacking(s, s + k, w)]
                          for s, k, w in zip(start, n, width)], dtype=object)

    fetched = runs.select("part", "number", "tree", F.explode(wanted("start", "n", "width")).alias("w")).select(
        "part", "number", "tree", "w.*").join(nodes, ["tree", "level", "place"]).groupBy("part", "number").agg(
        F.collect_list(F.struct("level", "place", "digest")).alias("fetched"))
    return runs.join(fetched, ["part", "number"], "left")


def _proofs(row: Mapping) -> RunProofs:
    fetched = [(n["level"], n["place"], n["digest"]) for n in row["fetched"] or ()]
    return RunProofs(row["digests"], row["start"], row["width"], fetched)


def verified_manifest(docs: DataFrame, received: Mapping[str, str] | None = None, fields: Sequence[str] = FIELDS,
                      id_col: str = "doc_id", tree_col: str = "source") -> DataFrame:
    """Prove every row of ``docs`` and check the values that were received for it.

    ``received`` names, for fields that were copied elsewhere, the column that
    holds the copy's value; other fields count as received unchanged.
    Returns ``id_col``, ``leaf``, ``subroot`` (of the row's source), ``root``,
    ``proof_sha256`` (digest of the row's siblings up to the root),
    ``folded_root`` (what the received values and the siblings give) and
    ``verified``, whether that is the root.

    Null sources form a source of their own, before all others.  Rows with one
    id are ordered by their digest; equal rows are leaves of their own.  An
    empty table gives no rows.
    """
    received = received or {}
    id_type = docs.schema[id_col].dataType.simpleString()
    leaves = materialize(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree_col)), F.lit("")).alias("tree"),
        F.struct(F.col(id_col).alias("id"), row_digest([F.col(received.get(f, f)) for f in fields]).alias("received")).alias("item"),
        row_digest([F.col(f) for f in fields]).alias("digest")), reliable=True)
    order = leaves.select("tree", F.struct("item.id", "digest", "item.received").alias("item"), "digest")
    runs = _packed_runs(order)
    nodes = _stored_nodes(runs)

    # The roots of the sources are the leaves of the tree above them.
    tops = _packed_runs(nodes.where("width = 1").select(
        F.lit("").alias("tree"), F.struct(F.col("tree").alias("id")).alias("item"), "digest"))

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                proofs = _proofs(row)
                steps = [[{"own": own, "group": group} for own, group in proofs.path(n)] for n in range(row["n"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i["id"] for i in row["items"]]), pa.array([proofs.root] * row["n"]),
                     pa.array(steps, pa.list_(pa.struct([("own", pa.int32()), ("group", pa.string())])))], ["tree", "root", "above"])

    above = _with_lacking_nodes(tops, _stored_nodes(tops)).mapInArrow(
        paths, "tree string, root string, above array<struct<own:int,group:string>>")

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                proofs, top = _proofs(row), [(s["own"], s["group"]) for s in row["above"]]
                columns = [[], [], []]
                for n, item in enumerate(row["items"]):
                    path = proofs.path(n) + top
                    columns[0].append(item["digest"])
                    columns[1].append(digest_of(siblings(path)))
                    columns[2].append(fold(item["received"], path))
                ids = batch["items"].slice(at, 1).flatten().field("id")
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(columns[0]), pa.array([proofs.root] * row["n"]), pa.array([row["root"]] * row["n"]),
                     pa.array(columns[1]), pa.array(columns[2])],
                    ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    tops_of_runs = runs.select("part", "number", "tree").join(above, "tree").drop("tree")
    proven = _with_lacking_nodes(runs, nodes).join(tops_of_runs, ["part", "number"]).mapInArrow(
        prove, f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proven.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("id", id_col)

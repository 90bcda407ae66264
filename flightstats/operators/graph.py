"""Iterative graph algorithms over route networks, as DataFrame joins.

Each round is a join of the edge list with the current node state and a
grouped aggregation.  The Spark driver only decides whether to go on, from
one number per round.  Round state is cached, and every few rounds it is
checkpointed to the session's shared checkpoint folder: lineage stays
short (each round's plan reads the state twice, so an uncut plan doubles
in size every round), and a lost executor repeats at most the rounds since
the last checkpoint.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.operators.persist import materialize
from flightstats.session import checkpoint_root

CHECKPOINT_EVERY = 4
FEW_EDGES = 200_000


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


class _RoundState:
    """Holds the current state of an iteration and releases the previous one.

    ``advance`` caches the next state and, in the same Spark job, computes
    the aggregates the loop needs to decide (a count of changed rows, a sum
    of score changes).  Every ``CHECKPOINT_EVERY`` rounds the state is also
    checkpointed.
    """

    def __init__(self, df: DataFrame):
        self.df = materialize(df, reliable=True)
        self.round = 0

    def advance(self, df: DataFrame, *stats):
        self.round += 1
        old = self.df
        df = df.persist()
        row = df.agg(*stats).first()
        if self.round % CHECKPOINT_EVERY == 0:
            checkpoint_root(_spark(df))
            kept = df.checkpoint(eager=True)
            df.unpersist()
            df = kept
        self.df = df
        old.unpersist()
        return row


def _join_few(links: DataFrame) -> DataFrame:
    """Merge the ends of a bounded number of edges in one task: ``a``, and ``into`` which node it goes."""
    kind = links.schema["a"].dataType.simpleString()

    def join(frames):
        pairs = pd.concat(frames)
        codes, names = pd.factorize(pd.concat([pairs["a"], pairs["b"]]))
        into = list(range(len(names)))

        def end(node: int) -> int:
            while into[node] != node:
                into[node] = node = into[into[node]]
            return node

        for one, other in codes.reshape(2, -1).T.tolist():
            into[end(one)] = end(other)
        yield pd.DataFrame({"a": names, "into": names[[end(n) for n in into]]}, dtype=names.dtype)

    return links.coalesce(1).mapInPandas(join, f"a {kind}, into {kind}")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", few: int = FEW_EDGES) -> DataFrame:
    """Label every node with the smallest node of its undirected component.

    Each round draws a random order of the nodes, merges every node into the
    first one among itself and its neighbours, and keeps only the edges between
    merged nodes.  About half of a chain's nodes go in a round, and far more of
    a dense group's, so the rounds grow with the logarithm of the nodes and the
    edges shrink from one to the next.  The last ``few`` edges are joined in one
    task.  Returns ``node, component``.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    nodes = materialize(ends.select(F.explode(F.array("a", "b")).alias("node")).distinct(), reliable=True)

    def between(pairs: DataFrame) -> DataFrame:
        return materialize(pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                           reliable=True)

    links, merges = between(ends), []
    while left := links.limit(few + 1).count():
        if left <= few:
            merges.append(materialize(_join_few(links), reliable=True))
            break
        turn = F.lit(len(merges))
        order = F.min(F.struct(F.xxhash64("b", turn).alias("draw"), "b")).alias("best")
        own = F.struct(F.xxhash64("a", turn).alias("draw"), F.col("a").alias("b"))
        merged = materialize(
            links.union(links.select("b", "a")).groupBy("a").agg(order)
            .select("a", F.least("best", own)["b"].alias("into")), reliable=True)
        merges.append(merged)
        links = between(
            links.join(merged.withColumnRenamed("into", "one"), "a")
            .join(merged.select(F.col("a").alias("b"), F.col("into").alias("other")), "b")
            .select(F.col("one").alias("a"), F.col("other").alias("b")))
    if not merges:
        return nodes.select("node", F.col("node").alias("component"))
    last = merges.pop()
    while merges:  # from the last and smallest merge back to the first
        last = merges.pop().join(last.select(F.col("a").alias("into"), F.col("into").alias("end")), "into", "left").select(
            "a", F.coalesce("end", "into").alias("into"))
    found = materialize(nodes.join(last.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("into", "node").alias("into")), reliable=True)
    return found.join(found.groupBy("into").agg(F.min("node").alias("component")), "into").select("node", "component")


def reachable_hops(edges: DataFrame, start: str, nodes: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Fewest directed edges from ``start`` to every reachable node (breadth-first).

    ``nodes`` lists the known nodes (``node`` column); ``start`` is only
    reported (with 0 hops) when it is one of them.  Returns ``node, hops``.
    """
    links = materialize(edges.select(F.col(src).alias("node"), F.col(dst).alias("next")).distinct(),
                        reliable=True)
    state = _RoundState(nodes.where(F.col("node") == start).select("node").distinct()
                        .withColumn("hops", F.lit(0)))
    if state.df.limit(1).count() == 0:
        return state.df.select("node", F.col("hops").cast("int"))
    frontier_hop = 0
    while True:
        visited = state.df.select("node", "hops")
        frontier = visited.where(F.col("hops") == frontier_hop).select("node")
        reached = frontier.join(links, "node").select(F.col("next").alias("node")).distinct()
        new = reached.join(visited.select("node"), "node", "left_anti")
        frontier_hop += 1
        grown = visited.unionByName(new.withColumn("hops", F.lit(frontier_hop)))
        if state.advance(grown, F.count_if(F.col("hops") == frontier_hop).alias("new")).new == 0:
            break
    return state.df.select("node", F.col("hops").cast("int"))


def pagerank(weights: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_rounds: int = 1000) -> DataFrame:
    """PageRank over weighted directed edges ``src, dst, w``.

    Nodes are the endpoints of the edges; a node without out-weight spreads
    its score evenly over all nodes, as the random jump does.  Iterates
    ``score' = (1 - d)/N + d * (sum of score(a) * w(a, v) / out(a) + dangling/N)``
    from the uniform vector until the L1 change is below ``tol``.  Returns
    ``node, score`` with scores summing to 1; raises an error if ``max_rounds``
    do not suffice.
    """
    out = weights.groupBy("src").agg(F.sum("w").alias("out"))
    links = materialize(
        weights.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")), reliable=True
    )
    nodes = links.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node"))).distinct()
    senders = links.select(F.col("src").alias("node")).distinct().withColumn("sends", F.lit(True))
    base = nodes.join(senders, "node", "left").select("node", F.coalesce("sends", F.lit(False)).alias("sends"))
    state = _RoundState(base.withColumn("score", F.lit(1.0)))
    n = state.df.count()
    if n == 0:
        return state.df.select("node", "score")
    state = _RoundState(state.df.withColumn("score", F.lit(1.0 / n)))
    dangling_of = F.sum(F.when(~F.col("sends"), F.col("score")).otherwise(0.0)).alias("dangling")
    dangling = state.df.agg(dangling_of).first().dangling or 0.0
    for _ in range(max_rounds):
        scores = state.df
        spread = (1.0 - damping) / n + damping * dangling / n
        flow = links.join(scores.select(F.col("node").alias("src"), "score"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.sum(F.col("score") * F.col("p")).alias("flow"))
        new_score = F.lit(spread) + F.lit(damping) * F.coalesce("flow", F.lit(0.0))
        stats = state.advance(
            scores.join(flow, "node", "left").select(
                "node", "sends", new_score.alias("score"), F.abs(new_score - F.col("score")).alias("delta")
            ),
            F.sum("delta").alias("change"), dangling_of,
        )
        dangling = stats.dangling or 0.0
        if stats.change < tol:
            return state.df.select("node", "score")
    raise RuntimeError(f"PageRank still changes by {stats.change:g} after {max_rounds} rounds")


def betweenness(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """How many shortest paths between other nodes pass through each node.

    ``edges`` are directed; repeats and loops don't matter.  For every ordered
    pair of nodes that a path connects, a node between them scores the share
    of their shortest paths that it lies on.  All starts are searched at once,
    one round per edge of distance: the paths are counted on the way out and
    the shares summed up on the way back, so no path is listed.  Returns
    ``node, score`` for every end of an edge.
    """
    ends = materialize(edges.select(F.col(src).alias("node"), F.col(dst).alias("next")).distinct(), reliable=True)
    nodes = ends.select(F.explode(F.array("node", "next")).alias("node")).distinct()
    links = ends.where("node != next")
    level = materialize(nodes.select(F.col("node").alias("start"), "node", F.lit(1.0).alias("paths")), reliable=True)
    levels, seen = [], level.select("start", "node")
    while not level.isEmpty():
        levels.append(level)
        onward = level.join(links, "node").groupBy("start", F.col("next").alias("node")).agg(F.sum("paths").alias("paths"))
        level = materialize(onward.join(seen, ["start", "node"], "left_anti"), reliable=True)
        seen = seen.unionByName(level.select("start", "node"))
    passed, below = [], None
    for level in reversed(levels[1:]):
        if below is None:
            own = level.withColumn("share", F.lit(0.0))
        else:
            back = below.select("start", F.col("node").alias("next"), ((1 + F.col("share")) / F.col("paths")).alias("part")).join(
                links, "next").groupBy("start", "node").agg(F.sum("part").alias("part"))
            own = level.join(back, ["start", "node"], "left").select(
                "start", "node", "paths", (F.col("paths") * F.coalesce("part", F.lit(0.0))).alias("share"))
        below = materialize(own, reliable=True)
        passed.append(below.select("node", "share"))
    scores = nodes.withColumn("share", F.lit(0.0))
    for shares in passed:
        scores = scores.unionByName(shares)
    return scores.groupBy("node").agg(F.sum("share").alias("score"))

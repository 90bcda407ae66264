"""Prefix trie of rebuilt conversations, by composable fingerprints.

A rebuilt conversation is the head of one stored conversation followed by the
rest of another.  Its texts are never put together.  A run of turns has a
fingerprint, the sum of ``turn(i) * B**i`` in three prime fields, and two runs
compose: shift the second by the length of the first and add.  From the
prefix sums of the stored conversations, every prefix of every rebuilt one
follows by one subtraction, one multiplication and one addition.

Equal fingerprints of equal depth make a node.  Each member still refers to
the stored turn it ends with, and a node is accepted only if all those turns
have one digest; the same then holds for its parents, so for whole prefixes.
Otherwise the trie is built again with other multipliers.

Sums over subtrees need no walk through the trie.  Every node belongs to its
smallest conversation, and a conversation owns the lower end of its path, so
a node's subtree is what its members own below it.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Callable, Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightstats.operators.persist import materialize
from flightstats.sources.tables import load_table

PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)  # below 2**31: products fit a bigint
LANES = ("a", "b", "c")
LONGEST_HEAD = 8
NODE = ["depth", *LANES]


def head_turns(conv_id: Column) -> Column:
    """How many turns a rebuilt conversation takes from its base: 0 to 8."""
    return (F.crc32(conv_id.cast("string")) % (LONGEST_HEAD + 1)).cast("int")


def _powers(places: np.ndarray, base: int, prime: int) -> np.ndarray:
    """``base ** places`` in the field of ``prime``."""
    result, square, left = np.ones_like(places), base, places.copy()
    while left.any():
        result = np.where(left & 1, result * square % prime, result)
        square, left = square * square % prime, left >> 1
    return result


def _stored_turns(turns: DataFrame, bases: Sequence[int], primes: Sequence[int]) -> DataFrame:
    """Every stored turn with its place, digest and the fingerprint of its conversation up to it."""

    @F.pandas_udf("a long, b long, c long")
    def placed(place: pd.Series, a: pd.Series, b: pd.Series, c: pd.Series) -> pd.DataFrame:
        at = place.to_numpy(np.int64)
        return pd.DataFrame({lane: values.to_numpy() * _powers(at, base, prime) % prime
                             for lane, values, base, prime in zip(LANES, (a, b, c), bases, primes)})

    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    order = Window.partitionBy("conv_id").orderBy("turn", "digest")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    half = [F.conv(F.substring("digest", at, 15), 16, 10).cast("long") for at in (1, 16)]  # 60 bits each
    told = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    told = told.select("conv_id", "turn", "digest", "bytes", F.row_number().over(order).alias("place"),
                       half[0].alias("turn1"), half[1].alias("turn2"))
    terms = [F.pmod(F.xxhash64("turn1", "turn2", F.lit(lane)), F.lit(prime)) for lane, prime in zip(LANES, primes)]
    told = told.withColumn("term", placed("place", *terms))
    return told.select(
        "conv_id", "place", "turn1", "turn2", "bytes", "term", F.sum("bytes").over(so_far).alias("total"),
        F.struct(*((F.sum(f"term.{lane}").over(so_far) % prime).alias(lane) for lane, prime in zip(LANES, primes))).alias("print"))


def _rebuilt_prefixes(stored: DataFrame, head: Callable[[Column], Column], family: int,
                      bases: Sequence[int], primes: Sequence[int]) -> DataFrame:
    """One row per rebuilt conversation and depth, from 0 to its length."""
    turn = F.struct("place", "turn1", "turn2", "bytes", "term", "total", "print")
    convs = stored.groupBy("conv_id").agg(
        F.count("*").alias("turns"), F.sum("bytes").alias("all_bytes"),
        F.array_sort(F.collect_list(F.when(F.col("place") <= LONGEST_HEAD, turn))).alias("first"))  # at most 8 turns
    convs = convs.withColumn("cut", head(F.col("conv_id"))).withColumn("base", F.expr(f"conv_id - conv_id % {family}"))
    zero = F.struct(F.lit(0).cast("long").alias("total"), F.struct(*(F.lit(0).cast("long").alias(c) for c in LANES)).alias("print"))

    def product(turns: str, length: Column) -> Column:
        """Fingerprint and bytes of the first ``length`` turns."""
        last = F.try_element_at(F.col(turns), F.greatest(length, F.lit(1)))
        return F.when(length == 0, zero).otherwise(F.struct(last["total"].alias("total"), last["print"].alias("print")))

    convs = convs.join(convs.select(F.col("conv_id").alias("base"), F.col("first").alias("head")), "base", "left").withColumn(
        "kept", F.least("cut", F.coalesce(F.size("head"), F.lit(0))))
    convs = materialize(convs.select(
        "conv_id", "cut", "kept", "head", product("head", F.col("kept")).alias("before"),
        product("first", F.least(F.col("cut"), F.col("turns")).cast("int")).alias("skipped"), "all_bytes",
        (F.col("kept") + F.greatest(F.col("turns") - F.col("cut"), F.lit(0))).cast("int").alias("length")), reliable=True)
    size = (F.col("before.total") + F.col("all_bytes") - F.col("skipped.total")).alias("size")
    shift = {n: [pow(b, -n, p) for b, p in zip(bases, primes)] for n in range(LONGEST_HEAD + 1)}

    def shifted(value: Column, lane: int) -> Column:
        """A lane of the rest's fingerprint, moved to where the head ends."""
        by = F.element_at(F.array(*(F.lit(shift[n][lane]).cast("long") for n in shift)), F.col("cut") - F.col("kept") + 1)
        return value * by % primes[lane]

    def row(depth: Column, prints: list[Column], terms: list[Column], start: Column, source: str) -> list[Column]:
        return ["conv_id", depth.cast("long").alias("depth"), *(v.alias(c) for v, c in zip(prints, LANES)),
                *(F.pmod(v - t, F.lit(p)).alias(f"parent_{c}") for v, t, p, c in zip(prints, terms, primes, LANES)),
                start.alias("start"), *(F.col(f"{source}{c}") for c in ("bytes", "turn1", "turn2")), "length", size]

    none = [F.lit(0).cast("long")] * 3
    roots = convs.select("*", *(F.lit(0).cast("long").alias(c) for c in ("bytes", "turn1", "turn2"))).select(
        *row(F.lit(0), none, none, none[0], ""))
    heads = convs.withColumn("t", F.explode(F.slice("head", F.lit(1), F.col("kept")))).select(*row(
        F.col("t.place"), [F.col(f"t.print.{c}") for c in LANES], [F.col(f"t.term.{c}") for c in LANES],
        F.col("t.total") - F.col("t.bytes"), "t."))
    rest = [(F.col(f"before.print.{c}") + shifted(F.pmod(F.col(f"print.{c}") - F.col(f"skipped.print.{c}"), F.lit(p)), n)) % p
            for n, (c, p) in enumerate(zip(LANES, primes))]
    own = stored.join(convs.drop("head"), "conv_id").where("place > cut").select(*row(
        F.col("place") - F.col("cut") + F.col("kept"), rest, [shifted(F.col(f"term.{c}"), n) for n, c in enumerate(LANES)],
        F.col("before.total") + F.col("total") - F.col("bytes") - F.col("skipped.total"), ""))
    return roots.unionByName(heads).unionByName(own)


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids, ascending and comma-joined.

    Ids are sorted and spelled out over all partitions, a node's ids in as
    many as they fill; one task then only reads the finished texts of a node
    one after the other.
    """

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), count()
        for batch in batches:
            frame = batch.to_pandas()
            starts = np.flatnonzero((frame[NODE] != frame[NODE].shift()).any(axis=1).to_numpy())
            ids = frame["conv_id"].tolist()
            texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]
            yield pa.RecordBatch.from_pandas(frame.iloc[starts][NODE].assign(
                part=part, number=[next(number) for _ in texts], ids=texts), preserve_index=False)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
                if key == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_pandas(pd.DataFrame(done, columns=[*NODE, "ends_sha256"]), preserve_index=False)
        if node:
            yield pa.RecordBatch.from_pandas(pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"]),
                                             preserve_index=False)

    lanes = ", ".join(f"{c} long" for c in LANES)
    texts = ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").mapInArrow(
        spell, f"depth long, {lanes}, part long, number long, ids string")
    return materialize(texts, reliable=True).repartition(*NODE).sortWithinPartitions(*NODE, "part", "number").mapInArrow(
        digest, f"depth long, {lanes}, ends_sha256 string")


def rebuilt_trie(turns: DataFrame, head: Callable[[Column], Column] = head_turns, family: int = 5,
                 primes: Sequence[int] = PRIMES) -> DataFrame:
    """The prefix trie of all conversations after rebuilding them.

    ``turns`` holds ``conv_id, turn, role, text``.  Conversation ``c`` is
    rebuilt as the first ``head(c)`` turns (at most 8) of conversation
    ``c - c % family``, as far as it has them, and its own turns after its first
    ``head(c)``.  Returns one row per distinct prefix: ``conv_id``, the
    smallest conversation that starts with it, ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (text bytes that
    the subtree saves by storing each node once) and ``ends_sha256`` (digest
    of the ids of the conversations that end here).

    Turns are ordered by ``turn``, null first, and turns of one number by
    their digest; repeated rows are turns of their own.  Null roles and texts
    count as empty.  Rows without ``conv_id`` belong to no conversation.  An
    empty table gives no rows.
    """
    for attempt in count():
        chance = random.Random(attempt)
        bases = [chance.randrange(p // 2, p) for p in primes]
        stored = materialize(_stored_turns(turns, bases, primes), reliable=True)
        prefixes = materialize(_rebuilt_prefixes(stored, head, family, bases, primes), reliable=True)
        parents = [F.min(f"parent_{c}").alias(f"parent_{c}") for c in LANES]
        nodes = materialize(prefixes.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *parents, F.min("start").alias("start"),
            (F.max("length") == F.col("depth")).alias("childless"), F.sum(F.col("size") - F.col("start")).alias("told"),
            ((F.min("turn1") != F.max("turn1")) | (F.min("turn2") != F.max("turn2"))).alias("mixed")), reliable=True)
        if nodes.where("mixed").isEmpty():
            break

    owners = nodes.groupBy("conv_id").agg(F.min("start").alias("owned"), F.max(F.col("childless").cast("long")).alias("leaf"))
    below = prefixes.join(owners, "conv_id").groupBy(*NODE).agg(
        F.sum("leaf").alias("n_leaves"), F.sum(F.col("size") - F.greatest("start", "owned")).alias("kept"))
    inner = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), *(F.col(f"parent_{c}").alias(c) for c in LANES),
                                            F.col("depth").alias("child_depth"), "conv_id")
    children = inner.groupBy(*NODE).agg(F.count("*").alias("n_children"))
    parent = inner.join(nodes.select(*NODE, F.col("conv_id").alias("parent_conv_id")), NODE).select(
        "conv_id", F.col("child_depth").alias("depth"), "parent_conv_id")
    ends = _digests_of_ends(prefixes.where("depth = length").select(*NODE, "conv_id"))
    return (
        nodes.join(below, NODE).join(children, NODE, "left").join(ends, NODE, "left").join(parent, ["conv_id", "depth"], "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs",
                F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves",
                (F.col("told") - F.col("kept")).alias("saved_tokens"),
                F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def conversation_trie(spark: SparkSession, source: str) -> DataFrame:
    """The prefix trie of the stored conversations, rebuilt in families of five."""
    return rebuilt_trie(load_table(spark, source, "conversations"))

"""Near-duplicate documents: SimHash fingerprints linked at a few differing bits.

Candidate pairs come from the binary Golay code.  A fingerprint is cut into
segments of 23, 23 and 18 bits.  Every 23-bit word lies within three bits of
exactly one codeword, and two words that differ in at most two bits share a
codeword within four bits of both; each word has at most six such codewords.
Four differing bits over three segments leave either

* one segment intact, and then another with at most two differing bits: the
  keys join the intact segment with each codeword near the other; or
* every segment changed, and then the first two by at most two bits each: the
  keys join the codewords near both.

So every pair within four bits shares a key, and the distance is checked on
the fingerprints themselves.  Groups are found without listing all pairs of a
key; see ``link_fingerprints``.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightstats.llm.simhash import fingerprints
from flightstats.llm.text import load_documents
from flightstats.operators.graph import connected_components
from flightstats.operators.persist import materialize

MAX_BITS = 4
LARGEST_KEY = 10_000  # members of a key that are compared in memory
SEGMENTS = ((0, 23), (23, 23), (46, 18))  # first bit and length
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def _remainders() -> np.ndarray:
    """Remainder by the generator polynomial of every 23-bit word."""
    rest = np.zeros(1, np.uint16)
    power = 1
    for _ in range(23):
        rest = np.concatenate([rest, rest ^ np.uint16(power)])
        power <<= 1
        if power >> 11:
            power ^= GENERATOR
    return rest


def _errors() -> np.ndarray:
    """For each remainder the word of at most three bits that has it."""
    remainders, errors = _remainders(), np.zeros(2048, np.uint32)
    for count in (1, 2, 3):
        for bits in itertools.combinations(range(23), count):
            word = sum(1 << b for b in bits)
            errors[remainders[word]] = word
    return errors


class GolayCode:
    """Nearest codewords of 23-bit words, as indices below 4,096."""

    def __init__(self):
        self.remainders, self.errors = _remainders(), _errors()

    def nearest(self, words: np.ndarray) -> np.ndarray:
        return (words ^ self.errors[self.remainders[words]]) >> 11

    def near(self, words: np.ndarray) -> list[np.ndarray]:
        """Per word the distinct indices of the codewords within four bits."""
        flips = np.array([0, *(1 << b for b in range(23))], np.uint32)
        found = np.sort(self.nearest(words[:, None] ^ flips), axis=1)
        first = np.ones_like(found, bool)
        first[:, 1:] = found[:, 1:] != found[:, :-1]
        return np.split(found[first], np.cumsum(first.sum(axis=1))[:-1])


_code: list[GolayCode] = []


def segment_keys(prints: np.ndarray) -> list[np.ndarray]:
    """The keys of each fingerprint; any two within four bits share one."""
    if not len(prints):
        return []
    if not _code:
        _code.append(GolayCode())
    words = [((prints.view(np.uint64) >> np.uint64(at)) & np.uint64((1 << length) - 1)).astype(np.uint32)
             for at, length in SEGMENTS]
    near = [[n.astype(np.int64) for n in _code[0].near(w)] for w in words]
    keys = []
    for row in range(len(prints)):
        own = [((3 * i + j) << 40 | int(words[i][row]) << 12) + near[j][row] for i, j in itertools.permutations(range(3), 2)]
        both = (near[0][row][:, None] << 12 | near[1][row]).ravel()
        keys.append(np.concatenate([*own, both]))
    return keys


def golay_keys(prints: str | Column) -> Column:
    @F.pandas_udf("array<long>")
    def keys_of(values: pd.Series) -> pd.Series:
        return pd.Series(segment_keys(values.to_numpy(np.int64)), dtype=object)

    return keys_of(prints)


def _shared_keys(prints: DataFrame, max_bits: int) -> DataFrame:
    """Keys of more than one fingerprint, and for each member its smallest near one of three compared.

    Every member is compared with the first of its key and the two before it,
    which covers all pairs of up to four members; members that are far from all
    others in such a key are left out.
    """
    rows = prints.select(F.struct("node", "fingerprint").alias("m"), F.explode(golay_keys("fingerprint")).alias("key"))
    whole = Window.partitionBy("key")
    order = whole.orderBy("m")
    others = F.array(F.min("m").over(whole), F.lag("m").over(order), F.lag("m", 2).over(order))
    near = F.filter("others", lambda o: o.isNotNull() & (o["node"] != F.col("m.node")) & (
        F.bit_count(F.col("m.fingerprint").bitwiseXOR(o["fingerprint"])) <= max_bits))
    later = F.filter(F.array(F.lead("m").over(order), F.lead("m", 2).over(order), F.lead("m", 3).over(order)), lambda o: o.isNotNull() & (
        F.bit_count(F.col("m.fingerprint").bitwiseXOR(o["fingerprint"])) <= max_bits))
    return materialize(
        rows.withColumn("members", F.count("m").over(whole)).withColumn("others", others).withColumn("later", F.size(later))
        .where("members > 1").select("key", "m.*", "members", "later", F.array_min(near)["node"].alias("near"))
        .where("members > 4 or near is not null or later > 0").drop("later", "members"), reliable=True)


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``node, fingerprint, own`` with the groups ``src`` and ``dst`` of each link made one."""
    links = materialize(links, reliable=True)
    if links.isEmpty():
        return groups
    joined = connected_components(links).select(F.col("node").alias("own"), "component")
    return materialize(groups.join(joined, "own", "left").select("node", "fingerprint", F.coalesce("component", "own").alias("own")),
                       reliable=True)


def _undecided(rows: DataFrame, key: list[str], groups: DataFrame) -> DataFrame:
    """Members of keys that hold more than one group, with their groups and their number."""
    whole = Window.partitionBy(*key)
    return rows.select(*key, "node").join(groups, "node").withColumn("members", F.count("node").over(whole)).withColumn(
        "mixed", F.min("own").over(whole) != F.max("own").over(whole)).where("mixed").drop("mixed")


def _links_within(rows: DataFrame, key: list[str], max_bits: int) -> DataFrame:
    """Links between the groups of each key, found by comparing its members in memory.

    Keys are read one after the other from sorted partitions; their size is
    bounded by the caller.  A key gives fewer links than it has groups.
    """
    kind = rows.schema["own"].dataType.simpleString()

    def of_key(prints: np.ndarray, own: pd.Series) -> list[tuple]:
        codes, names = pd.factorize(own)
        into, links = np.arange(len(names)), []
        for at in range(0, len(prints), 200):
            near = np.bitwise_count(prints[at:at + 200, None] ^ prints) <= max_bits
            one, other = np.nonzero(near)
            pairs = np.unique(into[codes[at + one]] * len(names) + into[codes[other]])
            for a, b in zip(*np.divmod(pairs, len(names))):
                a, b = into[a], into[b]
                if a != b:
                    links.append((names[a], names[b]))
                    into[into == b] = a
        return links

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in itertools.chain(frames, [None]):
            rows = held if frame is None else frame if held is None else pd.concat([held, frame])
            if rows is None or not len(rows):
                continue
            starts = np.flatnonzero(np.diff(rows["bucket"].to_numpy(), prepend=~rows["bucket"].iloc[0]))
            ends = [*starts[1:], len(rows)]
            whole = len(starts) if frame is None else len(starts) - 1
            prints, links = rows["fingerprint"].to_numpy(np.int64).view(np.uint64), []
            for a, b in zip(starts[:whole], ends):
                links += of_key(prints[a:b], rows["own"].iloc[a:b])
            held = rows.iloc[starts[-1]:]
            yield pd.DataFrame(links, columns=["src", "dst"]).drop_duplicates()

    # Two keys that share a bucket are compared with each other as well, which does no harm.
    return rows.select(F.xxhash64(*key).alias("bucket"), "fingerprint", "own").repartition("bucket").sortWithinPartitions(
        "bucket").mapInPandas(link, f"src {kind}, dst {kind}").distinct()


def _balls(bits: int) -> np.ndarray:
    """All 64-bit words with at most ``bits`` bits set."""
    words = [sum(1 << b for b in some) for n in range(bits + 1) for some in itertools.combinations(range(64), n)]
    return np.array(words, np.uint64).view(np.int64)


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, largest: int = LARGEST_KEY) -> DataFrame:
    """Group fingerprints that are linked, directly or over others.

    ``prints`` has one row per distinct ``fingerprint`` and its ``node``, a
    value that orders them.  Returns ``node, component``, the smallest node of
    the group.

    No key ever lists its pairs.  One link a member gives the first groups.  Keys
    whose members are then still in different groups are compared in memory,
    up to ``largest`` members.  Larger ones are split by five blocks of bits,
    of which four differing bits leave one equal, and compared likewise.  What
    is larger still lies in dense clouds: there each fingerprint names all
    words within half the distance, and those that name one word are linked.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys cover at most {MAX_BITS} differing bits")
    by_key = _shared_keys(prints, max_bits)
    nearest = by_key.where("near is not null").groupBy(F.col("node").alias("src")).agg(F.min("near").alias("dst"))
    groups = _merged(prints.select("node", "fingerprint", F.col("node").alias("own")), nearest)

    undecided = materialize(_undecided(by_key, ["key"], groups), reliable=True)
    groups = _merged(groups, _links_within(undecided.where(F.col("members") <= largest), ["key"], max_bits))
    crowded = undecided.where(F.col("members") > largest)
    if crowded.isEmpty():
        return groups.select("node", F.col("own").alias("component"))

    blocks = F.array(*(F.struct(F.lit(n).alias("n"), F.shiftrightunsigned("fingerprint", 13 * n).bitwiseAND(8191).alias("bits"))
                       for n in range(5)))
    by_block = crowded.select("key", "node", F.explode(blocks).alias("block"))
    undecided = materialize(_undecided(by_block, ["key", "block"], groups), reliable=True)
    groups = _merged(groups, _links_within(undecided.where(F.col("members") <= largest), ["key", "block"], max_bits))

    # Two fingerprints are near each other if one names a word from within half
    # the distance, rounded down, and the other from within half, rounded up.
    words, inner = _balls(-(-max_bits // 2)), len(_balls(max_bits // 2))

    @F.pandas_udf("array<long>")
    def ball(values: pd.Series) -> pd.Series:
        return pd.Series([words ^ v for v in values.to_numpy(np.int64)], dtype=object)

    clouds = undecided.where(F.col("members") > largest).select("node").distinct().join(groups, "node")
    named = clouds.select("own", F.posexplode(ball("fingerprint")).alias("place", "word")).groupBy("word", "own").agg(
        F.min("place").alias("place"))
    first = F.min(F.when(F.col("place") < inner, F.col("own"))).over(Window.partitionBy("word"))
    shared = named.withColumn("its", first).where("own != its")
    groups = _merged(groups, shared.select(F.col("own").alias("src"), F.col("its").alias("dst")).distinct())
    return groups.select("node", F.col("own").alias("component"))


def near_duplicate_groups(docs: DataFrame, words: int = 4, max_bits: int = MAX_BITS,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its fingerprint and near-duplicate group.

    Returns ``id_col``, ``fingerprint`` (bigint) and ``component_id``, the
    smallest id of the documents reachable over links of at most
    ``max_bits`` differing bits; a document without links has its own id.
    Null and empty texts share fingerprint zero.  A row without an id takes
    part in no link; it gets the smallest id of its fingerprint's group, or
    null.  Repeated rows stay repeated.
    """
    printed = materialize(
        docs.select(F.col(id_col).alias("node"), fingerprints(F.col(text_col), words).alias("fingerprint")),
        reliable=True)
    firsts = printed.groupBy("fingerprint").agg(F.min("node").alias("node"))
    groups = link_fingerprints(firsts.where("node is not null"), max_bits)
    labels = firsts.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return printed.join(labels, "fingerprint").select(F.col("node").alias(id_col), "fingerprint", "component_id")


def keep_first_of_groups(docs: DataFrame, words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """Exactly one row of every near-duplicate group: one with its smallest id, or without id if none has one.

    Groups are formed by fingerprint, so rows without an id and different
    texts under one id count like all others.
    """
    printed = fingerprints(F.col("text"), words).alias("fingerprint")
    firsts = materialize(
        docs.select("doc_id", printed).groupBy("fingerprint", "doc_id").agg(F.count("*").alias("copies"))
        .groupBy("fingerprint").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "copies")).alias("first")),
        reliable=True)
    groups = link_fingerprints(firsts.select("fingerprint", F.col("fingerprint").alias("node")), max_bits)
    chosen = materialize(
        firsts.join(groups, F.col("fingerprint") == F.col("node"), "left")
        .groupBy(F.coalesce("component", "fingerprint").alias("group"))
        .agg(F.min(F.struct("first.unnamed", "first.doc_id", "fingerprint", "first.copies")).alias("c")).select("c.*"),
        reliable=True)
    rows = docs.select(F.struct(*docs.columns).alias("row"), printed)
    kept = rows.join(chosen, (rows["fingerprint"] == chosen["fingerprint"]) & rows["row.doc_id"].eqNullSafe(chosen["doc_id"])).select(
        "row", rows["fingerprint"], "copies")
    once = kept.where("copies = 1").select("row.*")
    if chosen.where("copies > 1").isEmpty():
        return once
    return once.unionByName(kept.where("copies > 1").dropDuplicates(["fingerprint"]).select("row.*"))


def document_groups(spark: SparkSession, source: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group."""
    groups = near_duplicate_groups(load_documents(spark, source))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

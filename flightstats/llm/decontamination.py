"""Benchmark items that occur in documents, also slightly changed.

Documents and items become hashes of five-word shingles.  For every item
size, windows of that many shingles get SimHash fingerprints; a multi-index
finds all items whose fingerprint lies within a radius, and the exact weighted
similarity of the shingles (each counted as often as it occurs) decides.
Windows with fewer shingles of any items than the wanted similarity takes are
left out beforehand, since none of them can reach it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.llm.hamming import RadiusIndex
from flightstats.llm.simhash import bits_of, majority, shingle_hashes
from flightstats.llm.text import load_documents, small_batches
from flightstats.sources.tables import load_table

WORDS = 5
SIMILAR = 0.8
# Two windows with similarity 0.8 differ in about 10 of 64 bits, with a spread of 3.
RADIUS = 22
INDEX_BLOCKS = 5
ITEM_BLOCK = 1_000


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of smaller counts over sum of larger counts of all hashes in two lists."""
    a, b = Counter(a.tolist()), Counter(b.tolist())
    return sum((a & b).values()) / max(1, sum((a | b).values()))


class ItemIndex:
    """Shingles and fingerprints of benchmark items, by their number of shingles."""

    def __init__(self, items: list[tuple[int, str]], radius: int = RADIUS):
        hashed = [(i, shingle_hashes(t, WORDS)) for i, t in items if t and len(t.encode().split()) >= WORDS]
        self.known = np.unique(np.concatenate([h for _, h in hashed] or [np.empty(0, np.uint64)]))
        self.filter = np.zeros(1 << 20, bool)  # by the lowest 20 bits
        self.filter[self.known & np.uint64((1 << 20) - 1)] = True
        self.sizes: dict[int, tuple[list, RadiusIndex]] = {}
        for size in sorted({len(h) for _, h in hashed}):
            own = [(i, h) for i, h in hashed if len(h) == size]
            prints = np.array([majority(bits_of(h).sum(axis=0, dtype=np.int64), size) for _, h in own], np.uint64)
            self.sizes[size] = own, RadiusIndex(prints, INDEX_BLOCKS, radius)

    def matches(self, text: str | None, similar: float = SIMILAR) -> dict[int, tuple[float, int]]:
        """Item ids found in a text, each with its best similarity and the word its window starts at."""
        hashes = shingle_hashes(text, WORDS)
        hit = np.flatnonzero(self.filter[hashes & np.uint64((1 << 20) - 1)])
        found: dict[int, tuple[float, int]] = {}
        if len(hit):
            place = np.minimum(np.searchsorted(self.known, hashes[hit]), len(self.known) - 1)
            hit = hit[self.known[place] == hashes[hit]]
        if not len(hit):
            return found
        reach = max(self.sizes)
        for group in np.split(hit, np.flatnonzero(np.diff(hit) > reach) + 1):
            base = max(0, group[0] - reach + 1)
            part = hashes[base:group[-1] + reach]
            votes = np.zeros((len(part) + 1, 64), np.int32)
            np.cumsum(bits_of(part), axis=0, out=votes[1:])
            counts = np.zeros(len(part) + 1, np.int32)
            counts[group - base + 1] = 1
            counts = np.cumsum(counts)
            for size, (items, index) in self.sizes.items():
                # A text shorter than the item is one window by itself.
                width = min(size, len(part))
                # Of two windows of equal size this share of shingles is common at the wanted similarity.
                needed = 2 * similar / (1 + similar) * width - 1e-9 if width == size else 1
                starts = np.flatnonzero(counts[width:] - counts[:-width] >= needed)
                if not len(starts):
                    continue
                prints = majority(votes[starts + width] - votes[starts], width)
                for window, n in zip(*index.within(prints)):
                    start = int(starts[window])
                    item, wanted = items[n]
                    share = weighted_similarity(part[start:start + width], wanted)
                    if share >= similar and share > found.get(item, (0, 0))[0]:
                        found[item] = share, int(base) + start
        return found


def item_blocks(items: DataFrame, block: int = ITEM_BLOCK) -> Iterator[list[tuple[int, str]]]:
    """Ids and texts of the items in lists of about ``block``; at least one list."""
    items = items.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    blocks = max(1, -(-items.count() // block))
    for n in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == n).collect()]


def find_items(docs: DataFrame, items: DataFrame, similar: float = SIMILAR, radius: int = RADIUS,
               block: int = ITEM_BLOCK) -> DataFrame:
    """Benchmark items in documents: ``doc_id, item_id, similarity, first_word``.

    One row per document row and item, for the best window.  Items with
    fewer than five words have no shingle and are not searched; null texts
    and ids match nothing.  Items are read in blocks of about ``block``, each
    of which every document is compared with.
    """
    def search(own: list[tuple[int, str]]) -> DataFrame:
        index: list[ItemIndex] = []

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if not index:
                index.append(ItemIndex(own, radius))
            for batch in batches:
                rows = [(key, item, *best) for key, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                        for item, best in index[0].matches(text.as_py(), similar).items()]
                types = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in enumerate(types)],
                                                 ["doc_id", "item_id", "similarity", "first_word"])

        return small_batches(docs).select("doc_id", "text").mapInArrow(
            find, "doc_id long, item_id long, similarity double, first_word long")

    found = None
    for own in item_blocks(items, block):
        part = search(own)
        found = part if found is None else found.union(part)
    return found


def holds_item(text: str | Column, items: list[tuple[int, str]]) -> Column:
    """Whether a text holds any of the items; false for null."""
    index: list[ItemIndex] = []

    @F.pandas_udf("boolean")
    def holds(texts: pd.Series) -> pd.Series:
        if not index:
            index.append(ItemIndex(items))
        return pd.Series([bool(index[0].matches(t)) for t in texts], dtype=bool)

    return holds(text)


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item, decided by each row's own text."""
    docs = small_batches(docs)
    for own in item_blocks(items):
        docs = docs.where(~holds_item("text", own))
    return docs


def leaked_items(spark: SparkSession, source: str) -> DataFrame:
    """Every benchmark item found in the documents table."""
    return find_items(load_documents(spark, source), load_table(spark, source, "benchmark"))

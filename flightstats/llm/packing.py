"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest; all
pieces are then packed by best-fit decreasing in bulk-synchronous rounds.
Pieces and gaps are kept sorted by size.  Each round takes the longest size
left, sweeps from its successor, the smallest gap that holds it, upwards, and
gives the r-th gap of a size to the r-th piece that asks for it.  The gaps
shrink, and the next round starts; what finds no gap opens new sequences.

Pieces of one size are interchangeable, and so are gaps, so the rounds only
exchange how many there are of each size: at most one number per token of
sequence length, whatever the size of the corpus.  The pieces themselves are
counted where they lie and placed once, by their rank among those of their
size, when the rounds are over.
"""

from __future__ import annotations

import functools
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from flightstats.llm.bpe import BEYOND_LATIN, LETTER, NUMBER, SPACE, Recent, as_bytes
from flightstats.llm.text import load_documents, tokenizer_file
from flightstats.operators.persist import materialize

CAPACITY = 2048
PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTER}]+|[{NUMBER}]|[^{SPACE}{LETTER}{NUMBER}]+")
ROWS = "doc_id {id}, piece int, start long, length int, ids_crc32 long, part int, nth long"


class WordTokenizer:
    """Token ids of texts, for the tokenizer that lower-cases words and marks their ends.

    Its tokens never hold white space, so the ids of a text are those of its
    runs of other characters, in order.  Runs of Latin text are split into
    words, digits and punctuation here, and the library's model merges each
    such piece; the library encodes all other runs as they are.
    """

    def __init__(self, path: str, remembered: int = 300_000):
        self.library = Tokenizer.from_file(path)
        self.merge = self.library.model.tokenize
        self.special = re.compile("|".join(re.escape(t.content) for t in self.library.get_added_tokens_decoder().values()) or "(?!)")
        self.spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.runs, self.pieces = Recent(self._run, remembered), Recent(self._piece, remembered)

    def _piece(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() and piece.isprintable() else self.spell(piece)[0][0]
        return as_bytes([t.id for t in self.merge(spelled)])

    def _run(self, run: bytes) -> bytes:
        text = run.decode()
        if text.isascii() and text.isalpha():
            return self.pieces[text.lower()]
        if BEYOND_LATIN.search(text) or self.special.search(text):
            return as_bytes(self.library.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text.lower())))

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; null and empty texts have none."""
        return b"".join(map(self.runs.__getitem__, (text or "").encode("utf-8", "replace").split()))


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python process."""
    return WordTokenizer(path)


def best_fit(sizes: Mapping[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Pack ``sizes`` (how many pieces there are of each length) by best-fit decreasing.

    Returns runs and the number of sequences.  A run ``length, rank, count,
    sequence, offset`` puts the pieces of that length with ranks ``rank`` to
    ``rank + count - 1`` into as many sequences in a row, all at ``offset``.
    """
    gaps: list[int] = []  # sizes of gaps, ascending
    holders: dict[int, list[tuple[int, int]]] = {}  # gap size -> first sequence and how many in a row
    runs, opened = [], 0

    def leave(gap: int, first: int, count: int):
        if gap and count:
            if gap not in holders:
                insort(gaps, gap)
            holders.setdefault(gap, []).append((first, count))

    for length in sorted(sizes, reverse=True):
        rank, left = 0, sizes[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, count = holders[gap].pop()
                if not holders[gap]:
                    del holders[gap], gaps[at]
            else:
                gap, first = capacity, opened
                count = -(-left // (capacity // length))
                opened += count
            each = gap // length
            full = min(count, left // each)
            rest = min(left - full * each, each - 1) if full < count else 0
            for n in range(each if full else 0):
                runs.append((length, rank + n * full, full, first, capacity - gap + n * length))
            for n in range(rest):
                runs.append((length, rank + full * each + n, 1, first + full, capacity - gap + n * length))
            leave(gap - each * length, first, full)
            leave(gap - rest * length, first + full, 1 if rest else 0)
            leave(gap, first + full + (rest > 0), count - full - (rest > 0))
            rank, left = rank + full * each + rest, left - full * each - rest
    return np.array(runs, np.int64).reshape(-1, 5), opened


def cut_into_pieces(docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None) -> DataFrame:
    """One row per piece of ``doc_id, text``, ``nth`` among those of its length in its ``part``."""
    file, end = tokenizer_file(tokenizer_path, "word_bpe_49k.json"), as_bytes([end_id])
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows, of, starts, lengths, sums, nths = [], [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                ids = word_tokenizer(file).encode(text.as_py()) + end
                for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                    some = ids[at:at + 4 * capacity]
                    length = len(some) // 4
                    rows.append(row)
                    of.append(number)
                    starts.append(at // 4)
                    lengths.append(length)
                    sums.append(zlib.crc32(some))
                    nths.append(seen[length])
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(of, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int32()), pa.array(sums, pa.int64()), pa.array([part] * len(rows), pa.int32()),
                 pa.array(nths, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    return docs.select("doc_id", "text").mapInArrow(pieces, ROWS.format(id=id_type))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, end_id: int = 0,
                   tokenizer_path: str | None = None) -> DataFrame:
    """Pack the token ids of ``doc_id, text`` rows into sequences of ``capacity`` tokens.

    Every document ends with ``end_id``; a null or empty text is that id
    alone.  Returns one row per piece: ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``.  Pieces of a sequence follow each other
    without gaps from offset 0.  Rows without an id and repeated rows are
    packed like any other.
    """
    pieces = materialize(cut_into_pieces(docs, capacity, end_id, tokenizer_path), reliable=True)
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    runs, _ = best_fit({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    # Where each length's ranks begin when the ranks of all lengths are put in one row.
    ends = np.zeros(capacity + 2, np.int64)
    np.add.at(ends, runs[:, 0] + 1, runs[:, 2])
    base = np.cumsum(ends)
    firsts = base[runs[:, 0]] + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = base[length.to_numpy()] + rank.to_numpy()
        run = np.searchsorted(firsts, at, "right") - 1
        return pd.DataFrame({"sequence_id": runs[run, 3] + at - firsts[run], "offset": runs[run, 4]})

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    return pieces.join(earlier, ["length", "part"]).withColumn(
        "place", place("length", F.col("nth") + F.col("earlier"))).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
        "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, source: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    return pack_documents(load_documents(spark, source), tokenizer_path=tokenizer_path)

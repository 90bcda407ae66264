"""Byte-level BPE encoding and decoding of whole texts.

A text is split into pieces (words with their leading space, numbers,
punctuation runs, white space).  Within a long piece, a priority queue holds
the merge ranks of neighbouring symbols, which form a doubly linked list; each
pop merges the best pair and pushes the two pairs it creates, and entries
whose symbols have changed since are skipped.  In a short piece it is faster to
look for the best pair anew after every merge.  Decoding concatenates the
vocabulary's byte strings.

Token ids travel as binary values, four little-endian bytes per id.
"""

from __future__ import annotations

import functools
import json
import re
import sys
from array import array
from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightstats.llm.text import load_documents, tokenizer_file

# Letters, numbers and white space up to U+024F; other texts are split by the
# tokenizer library, whose Unicode tables decide what a letter is.
LETTER, NUMBER, SPACE = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
PIECES = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+"
    f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
BEYOND_LATIN = re.compile("[^\x00-ɏ]")
SHORT = 24  # bytes of a piece that is merged without a queue
NO_MERGE = 1 << 32


def as_bytes(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    values = array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


class Recent(dict):
    """Encodings of recently seen pieces; at most ``2 * size`` are kept."""

    def __init__(self, compute, size: int):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.compute(piece)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


class BytePairTokenizer:
    """Encoder and decoder for one byte-level BPE tokenizer file.

    With ``library_merge`` the tokenizer library merges the symbols of each
    piece: the same ids sooner, for jobs that only need ids on their way.
    """

    def __init__(self, path: str, remembered: int = 300_000, library_merge: bool = False):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        # The file spells each byte as one printable character: printable
        # Latin-1 bytes as themselves, the others from U+0100 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = (b for b in range(256) if b not in printable)
        spelled = {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}
        byte_of = {c: b for b, c in spelled.items()}
        self.byte_ids = [vocab[spelled[b]] for b in range(256)]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = [b""] * (1 + max(chain(vocab.values(), self.special.values())))
        for word, i in vocab.items():
            self.strings[i] = bytes(byte_of[c] for c in word)
        for word, i in self.special.items():
            self.strings[i] = word.encode()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(vocab[left], vocab[right]): rank for rank, (left, right) in enumerate(merges)}
        self.merged = [vocab[left + right] for left, right in merges]
        self.split_special = re.compile("|".join(f"({re.escape(t)})" for t in self.special) or r"(?!)")
        self.spelled = {b: c for b, c in spelled.items() if chr(b) != c}
        library = Tokenizer.from_file(path)
        self.library_split, self.library_model = library.pre_tokenizer.pre_tokenize_str, library.model
        self.recent = Recent(self._library_merge if library_merge else self._merge, remembered)

    def _library_merge(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            symbols = piece.replace(" ", self.spelled[32])  # the only printable one that is spelled differently
        else:
            symbols = piece.encode("utf-8").decode("latin-1").translate(self.spelled)
        return as_bytes([token.id for token in self.library_model.tokenize(symbols)])

    def _merge(self, piece: str) -> bytes:
        ids = list(map(self.byte_ids.__getitem__, piece.encode("utf-8")))
        n, rank_of, merged = len(ids), self.ranks.get, self.merged
        if n <= SHORT:
            ranks = [rank_of(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
            while ranks and (rank := min(ranks)) < NO_MERGE:
                i = ranks.index(rank)
                ids[i] = merged[rank]
                del ids[i + 1], ranks[i]
                if i < len(ranks):
                    ranks[i] = rank_of((ids[i], ids[i + 1]), NO_MERGE)
                if i:
                    ranks[i - 1] = rank_of((ids[i - 1], ids[i]), NO_MERGE)
            return as_bytes(ids)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = []  # rank and position of the left symbol in one integer
        for i, pair in enumerate(zip(ids, ids[1:])):
            if (rank := rank_of(pair)) is not None:
                queue.append(rank << 32 | i)
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if j >= n or rank_of((ids[i], ids[j])) != rank:
                continue  # stale: one of its symbols has been merged since
            symbol = ids[i] = merged[rank]
            ids[j] = -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of((symbol, ids[k]))) is not None:
                    heappush(queue, rank << 32 | i)
            if (h := before[i]) >= 0 and (rank := rank_of((ids[h], symbol))) is not None:
                heappush(queue, rank << 32 | h)
        return as_bytes(i for i in ids if i >= 0)

    def pieces(self, text: str) -> list[str]:
        """The parts of a text without special tokens that are encoded one by one."""
        if BEYOND_LATIN.search(text):
            return [text[a:b] for _, (a, b) in self.library_split(text)]
        return PIECES.findall(text)

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.recent.__getitem__, self.pieces(text)))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; null gives none.  Special tokens spelled out in the text are kept whole."""
        if not text:
            return b""
        parts = [p for p in self.split_special.split(text) if p] if any(t in text for t in self.special) else [text]
        return b"".join(
            as_bytes([self.special[p]]) if p in self.special else self._plain(p) for p in parts
        )

    def decode(self, ids: bytes | None) -> str:
        """The text of some ids; bytes that are not UTF-8 become U+FFFD."""
        strings = map(self.strings.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())
        return b"".join(strings).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def tokenizer(path: str, library_merge: bool = False) -> BytePairTokenizer:
    """The tokenizer of a file, loaded once per Python process."""
    return BytePairTokenizer(path, library_merge=library_merge)


def encode(text: str | Column, path: str | None = None) -> Column:
    """Token ids of a text column as binary; null texts give no ids."""
    file = tokenizer_file(path)

    @F.pandas_udf("binary")
    def encode_text(texts: pd.Series) -> pd.Series:
        return pd.Series([tokenizer(file).encode(t) for t in texts], dtype=object)

    return encode_text(text)


def decode(ids: str | Column, path: str | None = None) -> Column:
    """Text of a binary column of token ids; null gives an empty text."""
    file = tokenizer_file(path)

    @F.pandas_udf("string")
    def decode_ids(values: pd.Series) -> pd.Series:
        return pd.Series([tokenizer(file).decode(v) for v in values], dtype=object)

    return decode_ids(ids)


def round_trip_digests(spark: SparkSession, source: str, path: str | None = None) -> DataFrame:
    """Encode and decode every document; report token counts and digests of both results."""
    docs = load_documents(spark, source).select("doc_id", "text")
    coded = docs.select("doc_id", encode("text", path).alias("token_ids"))
    back = coded.withColumn("decoded", decode("token_ids", path))
    return back.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

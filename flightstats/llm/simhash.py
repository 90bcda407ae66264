"""SimHash fingerprints of word shingles: 64 majority votes over shingle hashes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
CHUNK = 1 << 15


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words, repeats included, in text order.

    A-Z are lower-cased and words end at ASCII white space.  A text with
    fewer words gives one hash, of all its words; one without words none.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    line = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts = [0, *ends[:-1].tolist()]
    digest = xxhash.xxh64_intdigest
    stops = (ends - 1).tolist()[min(words, len(tokens)) - 1:]
    return np.array([digest(line[a:b], SEED) for a, b in zip(starts, stops)], np.uint64)


def bits_of(hashes: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per hash, most significant bit first."""
    return np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)


def majority(votes: np.ndarray, of: np.ndarray | int) -> np.ndarray:
    """Fingerprints whose bits are set where over half of the hashes set them."""
    return np.packbits(2 * votes > of, axis=-1).view(">u8")[..., 0].astype(np.uint64)


def fingerprint(text: str | None, words: int) -> int:
    """The fingerprint of a text as a signed 64-bit integer; zero without words."""
    hashes = shingle_hashes(text, words)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        votes += bits_of(hashes[at:at + CHUNK]).sum(axis=0, dtype=np.int64)
    return int(majority(votes, len(hashes)).astype(np.int64))


def fingerprints(text: str | Column, words: int = 4) -> Column:
    """Fingerprint column (bigint) of a text column; null texts have no words."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return of_texts(text)

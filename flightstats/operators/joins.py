"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is ever broadcast by these helpers.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_rows(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows.

    Counts at most ``limit + 1`` rows, so the check stays cheap even when
    the answer is no.
    """
    return df.limit(limit + 1).count() <= limit


def small_values(df: DataFrame, col: str, limit: int) -> list | None:
    """The values of one column when there are at most ``limit`` rows, else None.

    Reads at most ``limit + 1`` rows in one job, so a caller can turn a
    small set into a literal ``IN`` list (which Parquet can use to skip row
    groups) and fall back to a join for a large one.
    """
    rows = df.select(col).limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return [r[0] for r in rows]


def join_small(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner",
               limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` to a table expected to be small.

    The small side is broadcast only after its row count is checked against
    ``limit``; beyond that the join is left to the planner (a shuffled
    sort-merge join, with adaptive skew handling).
    """
    if bounded_rows(small, limit):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)

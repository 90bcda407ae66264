"""Top-k and ranking operators.

Ranking is by count descending, ties broken by the item columns ascending
in binary string order; ranks are 1, 2, 3, … without gaps or shared ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def _order(count_col: str, items: Sequence[str]) -> list[Column]:
    return [F.desc(count_col), *[F.asc(i) for i in items]]


def collapse_ties(counts: DataFrame, group: Sequence[str], item: Sequence[str],
                  count_col: str = "flights", pick: str = "min") -> DataFrame:
    """Keep one item per distinct count within each group.

    ``pick`` chooses the smallest (``min``) or greatest (``max``) item in
    binary order among those sharing a count.
    """
    items = list(item)
    agg = F.min if pick == "min" else F.max
    chosen = agg(F.struct(*[F.col(i) for i in items])).alias("_item")
    return counts.groupBy(*group, count_col).agg(chosen).select(
        *group, *[F.col(f"_item.{i}").alias(i) for i in items], count_col
    )


def top_k_per_group(counts: DataFrame, group: str | Sequence[str], item: str | Sequence[str],
                    k: int | None = 10, ties: str = "keep", count_col: str = "flights",
                    pick: str = "min", rank_col: str = "rank") -> DataFrame:
    """Rank the items of each group and keep the k best.

    ``ties="keep"`` ranks tied items by name and still returns at most k
    rows per group; ``ties="collapse"`` keeps the k highest distinct counts
    with one item each (see :func:`collapse_ties`).  ``k=None`` keeps every
    item.  Groups never share rows.  With a limit, Spark applies a
    per-partition group limit before the shuffle that feeds the window.
    """
    group, items = _cols(group), _cols(item)
    if ties == "collapse":
        counts = collapse_ties(counts, group, items, count_col, pick)
    elif ties != "keep":
        raise ValueError(f"ties must be 'keep' or 'collapse', not {ties!r}")
    window = Window.partitionBy(*group).orderBy(*_order(count_col, items))
    ranked = counts.withColumn(rank_col, F.row_number().over(window).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked


def top_k(counts: DataFrame, item: str | Sequence[str], k: int = 10, ties: str = "keep",
          count_col: str = "flights", pick: str = "max", rank_col: str = "rank") -> DataFrame:
    """The k highest-count items overall.

    Planned as a two-phase take-ordered: every partition keeps its local k,
    and only those candidates meet in one task, so the ranking step sees at
    most ``k * partitions`` rows whatever the table size.
    """
    if k is None or k < 0:
        raise ValueError("a global ranking needs a bounded k")
    items = _cols(item)
    if ties == "collapse":
        counts = collapse_ties(counts, [], items, count_col, pick)
    elif ties != "keep":
        raise ValueError(f"ties must be 'keep' or 'collapse', not {ties!r}")
    order = _order(count_col, items)
    best = counts.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def order_report(df: DataFrame, group: Sequence[str] = (), ascending: bool = False,
                 rank_col: str = "rank") -> DataFrame:
    """Order a ranked table by group, then by rank (or by rising count)."""
    rank = F.desc(rank_col) if ascending else F.asc(rank_col)
    return df.orderBy(*[F.asc(g) for g in group], rank)

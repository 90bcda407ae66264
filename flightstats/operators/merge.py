"""Keeping the latest version of each keyed record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns (compared in turn).

    Written as a ``max`` over a struct whose leading fields are the order
    columns, so it aggregates partially before the shuffle: a key with a
    huge number of versions never gathers them in one place.  Rows with a
    null key part are left out.  The result does not depend on the order in
    which versions arrive, and merging the same input twice changes nothing.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    merged = df.where(present).groupBy(*keys).agg(best)
    return merged.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])

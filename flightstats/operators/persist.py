"""Keeping an intermediate result that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightstats.session import checkpoint_root


def materialize(df: DataFrame, reliable: bool = False) -> DataFrame:
    """Compute ``df`` once and keep it.

    The result is cached; with ``reliable`` it is also checkpointed to the
    shared checkpoint folder (written from the cache, so it is computed
    only once) and its lineage is cut.
    """
    df = df.persist()
    if reliable:
        checkpoint_root(df.sparkSession)
        kept = df.checkpoint(eager=True)
        df.unpersist()
        return kept
    df.count()
    return df

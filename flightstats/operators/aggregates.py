"""Counting, unpivoting and value-list operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightstats.functions import is_valid_airport


def airport_movements(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per valid endpoint of each flight: ``role`` is origin or dest.

    Invalid or missing codes count nowhere.  This is a narrow ``Expand``,
    so the later count still aggregates map-side before any shuffle.
    """
    keep = list(keep)
    moves = df.select(*keep, "origin", "dest").unpivot(keep, ["origin", "dest"], "role", "airport")
    return moves.where(is_valid_airport("airport"))


def count_by(df: DataFrame, *keys: str, name: str = "flights") -> DataFrame:
    """Rows per key combination; partial counts are combined map-side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


ROWS_TOGETHER = 250_000
DIRECT = 200  # up to so many partitions Spark writes shuffled rows straight to files instead of sorting them in memory


def partitions_for(rows: int) -> int:
    """So many partitions that each holds about ``ROWS_TOGETHER`` rows, ``DIRECT`` at most."""
    return min(DIRECT, 1 + rows // ROWS_TOGETHER)


def sum_by_record(df: DataFrame, keys: Sequence[str], counts: Sequence[str], rows: int) -> DataFrame:
    """Sums of the whole-number ``counts`` per key combination, for keys that seldom repeat.

    Plain map-side combining would hold nearly every row of an input split in
    memory.  Here rows are combined within batches, which suffices for a record
    that fills much of the table, and then meet in partitions whose number
    grows with ``rows``, the (estimated) size of the table.
    """
    keys, counts = list(keys), list(counts)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = pa.Table.from_batches([batch]).group_by(keys, use_threads=False).aggregate([(c, "sum") for c in counts])
            yield from sums.select([*keys, *[f"{c}_sum" for c in counts]]).rename_columns([*keys, *counts]).to_batches()

    narrow = df.select(*keys, *[F.col(c).cast("long").alias(c) for c in counts])
    spread = narrow.mapInArrow(combine, narrow.schema).repartition(partitions_for(rows), *keys)
    return spread.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])


LONGEST_LIST = 100_000_000


def collect_values(df: DataFrame, keys: Sequence[str], col: str, out: str = "items",
                   longest: int = LONGEST_LIST) -> DataFrame:
    """Each key's values as one sorted list, one entry per row (duplicates kept).

    Rows are first counted per (key, value) so the shuffle carries counts,
    not flights; the list is only spelled out after the exchange.  The list
    itself is as long as the group, so it is meant for bounded groups or
    for writing list files; a group of more than ``longest`` rows stops the
    job with an error that names it, and ``count_by`` gives its counts.
    """
    keys = list(keys)
    counted = df.where(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_n"))
    grouped = counted.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(col).alias("v"), F.col("_n").alias("n")))).alias("_vc"),
        F.sum("_n").alias("_total"),
    )
    expanded = F.flatten(F.transform("_vc", lambda x: F.array_repeat(x["v"], x["n"].cast("int"))))
    too_long = F.raise_error(F.concat(
        F.lit("the list of "), F.to_json(F.struct(*keys)), F.lit(" would have "), F.col("_total").cast("string"),
        F.lit(f" entries, more than {longest}; count its values instead")))
    held = F.when(F.col("_total") <= longest, expanded).otherwise(too_long)
    return grouped.select(*keys, held.alias(out), F.col("_total").alias(f"{out}_count"))


def expand_values(df: DataFrame, col: str, out: str = "item", pos: str | None = None) -> DataFrame:
    """One row per element of an array column, with its 1-based position if asked."""
    others = [c for c in df.columns if c != col]
    if pos is None:
        return df.select(*others, F.explode(col).alias(out))
    return df.select(*others, F.posexplode(col).alias(pos, out)).withColumn(pos, F.col(pos) + 1)

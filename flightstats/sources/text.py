"""Delimited text in and out.

The monthly archive, the extracted record files and the chained count and
list files are plain text.  Readers split lines with Spark's own string
functions (never a quote-aware CSV parser, since the layout is positional
after splitting at every comma); writers render exactly one line per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.functions import as_column
from flightstats.operators.cleaning import clean_records, record_tokens_to_fields
from flightstats.operators.countfiles import parse_count_text
from flightstats.sources.versions import latest_version_path, next_version_path, numbered_children


def read_raw_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of raw monthly files with their file name and comma tokens.

    Columns: ``file_name``, ``line`` and ``tokens`` (every comma splits,
    empty tokens kept).
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).select(
        F.input_file_name().alias("file_name"),
        F.col("value").alias("line"),
        F.split("value", ",", -1).alias("tokens"),
    )


def archive_files(spark: SparkSession, root: str, periods: Iterable[tuple[int, int]] | None = None) -> list[str]:
    """Files below ``root``, at any depth, whose name ends in ``_<year>_<month>.csv`` of a chosen month.

    Only names are read.  Months without a file are absent; re-issued files
    in subfolders are included.
    """
    wanted = None if periods is None else set(periods)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    listing = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
    chosen = []
    while listing.hasNext():
        path = listing.next().getPath().toString()
        period = re.search(r"_(\d{4})_([1-9]\d?)\.csv$", path)
        if period and (wanted is None or (int(period[1]), int(period[2])) in wanted):
            chosen.append(path)
    return sorted(chosen)


def read_raw_text_for_periods(spark: SparkSession, root: str,
                              periods: Iterable[tuple[int, int]] | None = None) -> DataFrame:
    """Lines of the archive's files of the chosen months (default: all); other files stay unread."""
    paths = archive_files(spark, root, periods)
    if not paths:
        return spark.createDataFrame([], "file_name string, line string, tokens array<string>")
    return read_raw_text(spark, paths)


def read_flight_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read eleven-field record files, extracted (quoted, trailing comma) or cleaned.

    Both forms split to the same first eleven tokens, so one read accepts a
    mix of them.  Header lines are dropped and the fields typed.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.text(paths).select(F.col("value").alias("line"))
    return clean_records(record_tokens_to_fields(lines, "line"))


def read_counts(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read ``key<TAB>count`` files: the valid lines as ``key, flights``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.text(paths).select(F.col("value").alias("line"))
    parsed = parse_count_text(lines, "line")
    return parsed.where("valid").select("key", "flights")


def _as_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Separately cleaned batches as one table, duplicates kept (a UNION ALL by column name)."""
    if not dfs:
        raise ValueError("no batches")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def write_table(df: DataFrame, path: str, trailing_comma: bool = False,
                single_file: bool = False) -> str:
    """Write headerless comma-separated rows, missing values as ``null``.

    Values are written verbatim (quotes included), so extracted records keep
    their original spelling.  Each run writes a new version below ``path``
    (see :mod:`flightstats.sources.versions`) and returns its folder; a
    rerun replaces what readers of the latest version see.
    """
    line = F.concat_ws(",", *[_as_text(F.col(c)) for c in df.columns])
    if trailing_comma:
        line = F.concat(line, F.lit(","))
    out = df.select(line.alias("value"))
    if single_file:
        out = out.coalesce(1)
    target = next_version_path(df.sparkSession, path)
    out.write.mode("errorifexists").text(target)
    return target


def write_ranked_report(df: DataFrame, path: str, columns: Sequence[str],
                        order_by: Sequence[Column | str], single_file: bool = True) -> str:
    """Write one ordered tab-separated report.

    With ``single_file`` all rows are sorted within one task, which is meant
    for bounded reports such as a top ten.  Larger reports keep one
    part file per range, still globally ordered by file name.
    """
    line = F.concat_ws("\t", *[_as_text(F.col(c)) for c in columns])
    order = [as_column(c) for c in order_by]
    out = df.repartition(1).sortWithinPartitions(*order) if single_file else df.orderBy(*order)
    out = out.select(line.alias("value"))
    target = next_version_path(df.sparkSession, path)
    out.write.mode("errorifexists").text(target)
    return target


def write_value_lists(df: DataFrame, path: str, key: str, values: str) -> str:
    """Write ``key<TAB>v1,v2,…,`` lines, each value followed by a comma, as a new version."""
    body = F.concat(F.array_join(F.col(values), ","),
                    F.when(F.size(values) > 0, F.lit(",")).otherwise(F.lit("")))
    target = next_version_path(df.sparkSession, path)
    df.select(F.concat_ws("\t", F.col(key), body).alias("value")).write.mode("errorifexists").text(target)
    return target


def write_flights(df: DataFrame, path: str, date_col: str = "flight_date") -> str:
    """Write a typed flights table as Parquet partitioned by flight year and month.

    Each run writes a new version below ``path`` and returns its folder.
    Rows without a date land in the null partition.  There is no shuffle by
    month: one busy month must not become one task, so each task writes its
    own files per partition.
    """
    target = next_version_path(df.sparkSession, path)
    (
        df.withColumn("flight_year", F.year(date_col))
        .withColumn("flight_month", F.month(date_col))
        .write.mode("errorifexists")
        .partitionBy("flight_year", "flight_month")
        .parquet(target)
    )
    return target


def write_batch_flights(df: DataFrame, root: str, batch: int) -> str:
    """Write one extraction batch's typed flights below its own folder ``<root>/batch=<b>``.

    Each run adds a new version inside the batch's folder, so a rerun of a
    batch replaces what readers of that batch see and touches no other
    batch.  Returns the version folder written.
    """
    target = next_version_path(df.sparkSession, f"{root.rstrip('/')}/batch={batch}")
    df.write.mode("errorifexists").parquet(target)
    return target


def read_batches(spark, root: str) -> DataFrame:
    """The latest version of every batch below ``root``, with a ``batch`` column."""
    batches = numbered_children(spark, root, "batch=", committed=False)
    parts = [
        spark.read.parquet(latest_version_path(spark, f"{root.rstrip('/')}/batch={b}")).withColumn("batch", F.lit(b))
        for b in batches
    ]
    if not parts:
        raise FileNotFoundError(f"no batch under {root}")
    return union_batches(*parts)


def write_reports_by_name(df: DataFrame, root: str, name_col: str = "report",
                          columns: Sequence[str] = ("grp", "item", "flights", "rank")) -> str:
    """Write one ordered tab-separated file per report of a combined report table.

    Each report goes to ``<version>/<name_col>=<name>/`` of a new version
    below ``root``; rows are ordered by group and rank.  Meant for bounded
    reports such as top-k rankings.
    """
    line = F.concat_ws("\t", *[_as_text(F.col(c)) for c in columns])
    ordered = df.repartition(name_col).sortWithinPartitions(name_col, *[c for c in ("grp", "rank") if c in df.columns])
    target = next_version_path(df.sparkSession, root)
    ordered.select(name_col, line.alias("value")).write.mode("errorifexists").partitionBy(name_col).text(target)
    return target

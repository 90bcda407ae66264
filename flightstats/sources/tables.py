"""Access to the stored tables of a source folder.

A source is a folder (local path or any Hadoop file system URI) holding one
Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_ROW_BYTES = 8  # two airports, two times, a flight number and two delays take about that much, however well compressed


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(source, name))


def most_rows(spark: SparkSession, source: str, name: str) -> int:
    """About how many different flights a stored table can hold at most, by the size of its files.

    Only the lengths of the files are looked up, so this suits choosing a
    number of partitions before the table is read.
    """
    files = spark.read.format("binaryFile").load(table_path(source, name))
    return (files.agg(F.sum("length")).first()[0] or 0) // LEAST_ROW_BYTES

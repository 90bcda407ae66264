"""Reading stored tables as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightstats.sources.tables import table_path


def stream_path(source: str, name: str) -> str:
    """The table path as a one-match glob, so a table stored as one file also streams.

    A file stream needs a folder or a pattern; the pattern matches the
    table's file or folder and nothing else.
    """
    path = table_path(source, name)
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, source: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream of the files that land in it.

    The schema is taken from the stored data once, so the stream never
    infers types per batch.
    """
    schema = spark.read.parquet(table_path(source, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(source, name))


def stream_folder(spark: SparkSession, folder: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)

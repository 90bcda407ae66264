"""From a folder of monthly text files to the flights table and the written ranking reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightstats.functions import label
from flightstats.operators.persist import materialize
from flightstats.plans.inputs import clean_raw_lines
from flightstats.plans.rankings import rank_all
from flightstats.schema import FLIGHT_FIELDS, FLIGHTS_DDL
from flightstats.sources.text import archive_files, read_flight_text, write_flights, write_ranked_report
from flightstats.sources.versions import latest_version_path

# Every month of the archive: January 1988 to October 2008.
ARCHIVE_PERIODS = tuple((y, m) for y in range(1988, 2009) for m in range(1, 13) if (y, m) <= (2008, 10))

# Per ranking the columns that form its groups and its items.
RANKING_COLUMNS: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "top_airports": ((), ("airport",)),
    "top_carriers_on_time_arrival": ((), ("carrier",)),
    "top_carriers_by_origin": (("origin",), ("carrier",)),
    "top_destinations_by_origin": (("origin",), ("dest",)),
    "top_carriers_by_route": (("origin", "dest"), ("carrier",)),
    "top_routes": ((), ("origin", "dest")),
    "rank_all_carriers_by_route": (("origin", "dest"), ("carrier",)),
}
UNBOUNDED = ("rank_all_carriers_by_route",)  # spread over ordered part files


def flights_from_files(spark: SparkSession, root: str,
                       periods: Iterable[tuple[int, int]] | None = ARCHIVE_PERIODS) -> DataFrame:
    """Typed flights of the chosen months' text files below ``root``, with each file's path from there.

    ``None`` chooses every monthly file.  Files of other months stay unread,
    and months without a file are skipped.
    """
    paths = archive_files(spark, root, periods)
    if not paths:
        return spark.createDataFrame([], f"file_name string, {FLIGHTS_DDL}")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root).toUri().getPath().rstrip("/") + "/"
    file = F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B")))
    name = F.substring(file, F.locate(folder, file) + len(folder), F.length(file))
    lines = spark.read.text(paths, lineSep="\n").select(name.alias("file_name"), F.col("value").alias("line"))
    return clean_raw_lines(lines, keep=["file_name"])


def load_flights(spark: SparkSession, root: str, table: str,
                 periods: Iterable[tuple[int, int]] | None = ARCHIVE_PERIODS) -> DataFrame:
    """Write the chosen months' flights as the next version of ``table`` and read it back."""
    path = write_flights(flights_from_files(spark, root, periods), table)
    return spark.read.parquet(path).select("file_name", *FLIGHT_FIELDS)


def write_ranking(ranked: DataFrame, name: str, path: str) -> str:
    """Write one ranking as ordered tab-separated text, as a new version below ``path``.

    A ranking of all flights lists count and item, smallest count first; a
    grouped one lists group, item and count, by group and rank.
    """
    group, items = RANKING_COLUMNS[name]
    columns: list[Column | str] = [label(*items).alias("item"), "flights", *group, "rank"]
    if group:
        rows = ranked.select(label(*group).alias("group"), *columns)
        return write_ranked_report(rows, path, ["group", "item", "flights"], [*group, "rank"],
                                   single_file=name not in UNBOUNDED)
    return write_ranked_report(ranked.select(*columns), path, ["flights", "item"], [F.desc("rank")])


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` of the current version of a report written as one file."""
    lines = spark.read.text(latest_version_path(spark, path), lineSep="\n").select(
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"), "value")
    return lines.select(F.row_number().over(Window.orderBy("block", "at")).cast("long").alias("line_no"),
                        F.col("value").alias("line"))


def archive_to_reports(spark: SparkSession, root: str, output: str, records: bool = False) -> dict[str, str]:
    """The whole way: text files below ``root`` to flights and the six reports below ``output``.

    ``records`` says that ``root`` holds extracted eleven-field records
    instead of monthly files.  Flights go to ``flights``, each report to a
    folder of its name; a rerun adds a version that readers then take.
    Returns the report folders by name.
    """
    if records:
        flights = spark.read.parquet(write_flights(read_flight_text(spark, root), f"{output}/flights"))
    else:
        flights = load_flights(spark, root, f"{output}/flights", periods=None)
    every = materialize(rank_all(flights), reliable=True)
    folders = {}
    for name in every_ranking():
        group, items = RANKING_COLUMNS[name]
        names = [*[F.col(f"g{n}").alias(c) for n, c in enumerate(group, 1)],
                 *[F.col(f"i{n}").alias(c) for n, c in enumerate(items, 1)]]
        folders[name] = f"{output}/{name}"
        write_ranking(every.where(F.col("report") == name).select(*names, "flights", "rank"), name, folders[name])
    return folders


def every_ranking() -> list[str]:
    """The rankings that a run over the archive reports."""
    return [name for name in RANKING_COLUMNS if name not in UNBOUNDED]

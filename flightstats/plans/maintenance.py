"""Keeping the flights table current: merging re-issued files and cleaning new files.

Two table layouts are used, both plain Parquet folders committed by
Spark's file output committer, and neither ever deletes a file:

* a keyed table stored by month of flight; a merge writes the months that its
  records touch to a fresh ``data/attempt=<id>`` folder and then lists, in
  ``version=N``, the folder that now holds each month.  All other months stay
  where they are.  Readers take the newest list that finished writing (it has a
  ``_SUCCESS`` marker);
* an append-only table of runs: each run writes its rows to a fresh
  ``data/attempt=<id>`` folder and then records the files it processed,
  with that folder's name, in ``processed/run=N``.  Only folders named by a
  finished record are part of the table, so a run is all or nothing, and a
  rerun after a stop simply makes a new attempt.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.operators.joins import join_small
from flightstats.operators.merge import latest_per_key
from flightstats.plans.extraction import restrict_to_files
from flightstats.plans.inputs import clean_raw_lines
from flightstats.schema import FLIGHT_FIELDS, FLIGHTS_DDL
from flightstats.session import fresh_work_dir
from flightstats.sources.tables import load_table
from flightstats.sources.versions import latest_version_path, next_version_path, numbered_children, path_exists

FLIGHT_KEY = ("carrier", "flight_num", "flight_date", "origin")
VERSION_ORDER = ("received_at", "file_id", "line_no")
OUTPUT_COLUMNS = ("file_id", "line_no", *FLIGHT_FIELDS)


# --- Merging re-issued files into a keyed table ----------------------------

def listed_clean_flights(spark: SparkSession, source: str, extra: Sequence[tuple[str, int]] = ()) -> DataFrame:
    """Clean flights of the raw lines of listed files, with the file's receipt time.

    ``extra`` names further text fields by their position in the line.
    """
    raw = load_table(spark, source, "ontime_raw")
    files = load_table(spark, source, "ontime_files").select("file_id", "received_at")
    flights = clean_raw_lines(raw, extra)
    return join_small(flights, files, "file_id")


def current_flights(spark: SparkSession, source: str, extra: Sequence[tuple[str, int]] = ()) -> DataFrame:
    """The latest-received version of every flight of the listed files, with ``extra`` fields of its line."""
    return latest_per_key(listed_clean_flights(spark, source, extra), FLIGHT_KEY, VERSION_ORDER)


def merge_versions(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge flight records into a keyed table: the latest-received version of each key wins.

    Ties on receipt time go to the greater file id, then the greater line
    number.  Since the winner is a maximum, merging in any order, or merging
    the same records again, gives the same table.
    """
    columns = [*VERSION_ORDER[:1], *OUTPUT_COLUMNS]
    both = incoming.select(*columns) if current is None else current.select(*columns).unionByName(
        incoming.select(*columns)
    )
    merged = latest_per_key(both, FLIGHT_KEY, VERSION_ORDER)
    return merged.select(*columns)


def _months(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder of each month, by the newest finished version; one entry per calendar month."""
    if not numbered_children(spark, table):
        return {}
    return {r.month: r.folder for r in spark.read.parquet(latest_version_path(spark, table)).collect()}


def _read_months(spark: SparkSession, table: str, months: Mapping[str, str]) -> DataFrame | None:
    if not months:
        return None
    return spark.read.parquet(*[f"{table}/{folder}" for _, folder in sorted(months.items())])


def upsert_flights(spark: SparkSession, table: str, incoming: DataFrame, files_per_month: int = 8) -> int:
    """Merge ``incoming`` (flights with ``received_at``) into the keyed table at ``table``.

    Reads and rewrites only the months of flight that ``incoming`` touches.
    Returns the number of the new version.
    """
    month = F.date_format("flight_date", "yyyy-MM").alias("month")
    incoming = incoming.where(F.col("flight_date").isNotNull())
    touched = {r.month for r in incoming.select(month).distinct().collect()}  # calendar months
    held = _months(spark, table)
    current = _read_months(spark, table, {m: held[m] for m in touched & held.keys()})
    folder = f"data/attempt={uuid.uuid4().hex}"
    spread = F.pmod(F.hash(*FLIGHT_KEY), F.lit(files_per_month))
    merge_versions(current, incoming).withColumn("month", month).repartition("month", spread).write.partitionBy("month").parquet(
        f"{table}/{folder}")
    written = {m: f"{folder}/month={m}" for m in touched if path_exists(spark, f"{table}/{folder}/month={m}")}
    target = next_version_path(spark, table)
    spark.createDataFrame(sorted((held | written).items()), "month string, folder string").coalesce(1).write.mode(
        "errorifexists").parquet(target)
    return int(target.rsplit("=", 1)[1])


def read_keyed_table(spark: SparkSession, table: str) -> DataFrame:
    """The newest finished version of a keyed table, in the output columns."""
    flights = _read_months(spark, table, _months(spark, table))
    if flights is None:
        return spark.createDataFrame([], f"file_id bigint, line_no bigint, {FLIGHTS_DDL}")
    return flights.select(*OUTPUT_COLUMNS)


def upsert_flights_from_reissues(spark: SparkSession, source: str) -> DataFrame:
    """All listed raw files merged into one keyed flights table, later receipts winning."""
    return merge_versions(None, listed_clean_flights(spark, source)).select(*OUTPUT_COLUMNS)


# --- Cleaning only new files, restartably ----------------------------------

def _processed_files(spark: SparkSession, table: str) -> DataFrame | None:
    """The finished runs' records: ``file_id`` and the ``data`` folder holding its rows."""
    runs = numbered_children(spark, f"{table}/processed", "run=")
    if not runs:
        return None
    return spark.read.parquet(*[f"{table}/processed/run={n}" for n in runs])


def clean_new_files(spark: SparkSession, source: str, table: str,
                    cutoff: dt.datetime | None = None) -> int:
    """One incremental run: clean the listed files received by ``cutoff`` that no run processed.

    Each (file, line) lands once even when a file is stored twice.  The
    run's rows are written first and the processed-file record last; a run
    stopped in between is redone by the next call under the same number.
    Returns the number of files this run processed.
    """
    files = load_table(spark, source, "ontime_files")
    if cutoff is not None:
        files = files.where(F.col("received_at") <= F.lit(cutoff))
    done = _processed_files(spark, table)
    if done is not None:
        files = files.join(done.select("file_id"), "file_id", "left_anti")
    chosen = files.select("file_id").distinct().persist()
    count = chosen.count()
    if count == 0:
        chosen.unpersist()
        return 0
    data = f"attempt={uuid.uuid4().hex}"
    raw = restrict_to_files(load_table(spark, source, "ontime_raw"), chosen)
    rows = clean_raw_lines(raw.dropDuplicates(["file_id", "line_no"]))
    rows.write.mode("errorifexists").parquet(f"{table}/data/{data}")
    _record_processed(chosen.withColumn("data", F.lit(data)), next_version_path(spark, f"{table}/processed", "run="))
    chosen.unpersist()
    return count


def _record_processed(files: DataFrame, target: str) -> None:
    """Commit a run: record the files it processed and where its rows are (the run's last write)."""
    files.coalesce(1).write.mode("errorifexists").parquet(target)


def read_incremental_table(spark: SparkSession, table: str) -> DataFrame:
    """The rows of every finished run of an incrementally cleaned table."""
    done = _processed_files(spark, table)
    if done is None:
        return spark.createDataFrame([], f"file_id bigint, line_no bigint, {FLIGHTS_DDL}")
    folders = sorted(r.data for r in done.select("data").distinct().collect())
    return spark.read.parquet(*[f"{table}/data/{name}" for name in folders])


def incremental_clean_new_files(spark: SparkSession, source: str, cutoffs: list | None = None,
                                table: str | None = None) -> DataFrame:
    """Clean listed raw files in runs at rising receipt cutoffs and return the resulting table.

    Without cutoffs, three runs are made: at the first and second thirds of
    the receipt times in the manifest, then with no cutoff.  Without a
    table folder a fresh one is made below the session's checkpoint folder.
    """
    table = table or fresh_work_dir(spark, "incremental-flights")
    if cutoffs is None:
        files = load_table(spark, source, "ontime_files")
        thirds = files.select(F.col("received_at").cast("double").alias("t")).approxQuantile("t", [1 / 3, 2 / 3], 0.0)
        cutoffs = [dt.datetime.fromtimestamp(t, dt.timezone.utc) for t in thirds] + [None]
    for cutoff in cutoffs:
        clean_new_files(spark, source, table, cutoff)
    return read_incremental_table(spark, table)

"""The files that jobs write: headerless text, value lists, batch folders and corrected tables.

Every writer adds a new version below its folder, so a rerun replaces what
readers of the latest version see.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flightstats.plans.archive import RANKING_COLUMNS, write_ranking
from flightstats.plans.corrections import replace_shifted_flights
from flightstats.plans.extraction import clean_flights, clean_flights_for_batch
from flightstats.schema import FLIGHT_FIELDS
from flightstats.sources.text import write_batch_flights, write_flights, write_reports_by_name, write_table, write_value_lists
from flightstats.sources.versions import latest_version_path, numbered_children


def write_corrected_flights(repaired: DataFrame, path: str, source: str) -> str:
    """Put repaired flights in the place of the misread ones, in the typed flights table at ``path``.

    Where there is no table yet, it starts from the flights of the source.
    """
    spark = repaired.sparkSession
    if numbered_children(spark, path):
        flights = spark.read.parquet(latest_version_path(spark, path)).select(repaired.columns)
    else:
        flights = clean_flights(spark, source)
    return write_flights(replace_shifted_flights(flights, repaired), path)


def _fields_only(rows: DataFrame, path: str, source: str) -> str:
    return write_table(rows.select(*FLIGHT_FIELDS), path)


def _rows(rows: DataFrame, path: str, source: str) -> str:
    return write_table(rows, path)


#: Job name to the function that writes its result: ``(result, path, source)`` gives the folder written.
WRITERS: dict[str, Callable[[DataFrame, str, str], str]] = {
    "extract_flight_fields": _fields_only,
    "punctual_legs": _rows,
    "punctual_legs_between_airports": _rows,
    "collect_on_time_carriers_by_origin": lambda rows, path, source: write_value_lists(rows, path, "origin", "carriers"),
    "clean_flights": lambda rows, path, source: write_flights(rows, path),
    "clean_flights_for_batch": lambda rows, path, source: write_batch_flights(rows, path, 1),
    "repair_shifted_flights": write_corrected_flights,
    "all_rankings_report": lambda rows, path, source: write_reports_by_name(rows, path),
    **{name: partial(lambda name, rows, path, source: write_ranking(rows, name, path), name) for name in RANKING_COLUMNS},
}


def write_batch(spark: SparkSession, source: str, path: str, batch: int) -> str:
    """Clean one extraction batch into its own folder below ``path``."""
    return write_batch_flights(clean_flights_for_batch(spark, source, batch), path, batch)

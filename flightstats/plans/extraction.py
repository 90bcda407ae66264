"""Extraction jobs: raw monthly lines to fields, typed flights and flight legs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.functions import label
from flightstats.operators.cleaning import extract_fields
from flightstats.operators.filters import require_present, within_schedule
from flightstats.operators.joins import small_values
from flightstats.plans.inputs import clean_extract, clean_raw, clean_raw_lines
from flightstats.plans.rankings import rank_airports
from flightstats.sources.tables import load_table

# The months the leg listing reads by default: January to October 2008.
DEFAULT_PERIODS: tuple[tuple[int, int], ...] = tuple((2008, m) for m in range(1, 11))

# Chosen files are pushed into the scan as a literal id list up to this size.
FILE_ID_LIST_LIMIT = 10_000
# Airport sets up to this size become a literal list; larger sets are joined.
AIRPORT_LIST_LIMIT = 10_000


def extract_flight_fields(spark: SparkSession, source: str) -> DataFrame:
    """Every raw line narrowed to the eleven flight fields by position.

    Blank fields become null; quotes, the text ``null``, header lines and
    lines shifted by a quoted comma all survive unchanged.  One narrow
    projection, no shuffle.
    """
    return extract_fields(load_table(spark, source, "ontime_raw"))


def clean_flights(spark: SparkSession, source: str) -> DataFrame:
    """Raw lines to the typed flights table, with file id and line number.

    Header lines are dropped wherever they occur; short, blank and junk
    lines give rows of nulls instead of failing the job.
    """
    return clean_raw(spark, source)


def files_of_batch(spark: SparkSession, source: str, batch: int) -> DataFrame:
    """The manifest's files assigned to one extraction batch."""
    return load_table(spark, source, "ontime_files").where(F.col("batch") == batch).select("file_id")


def restrict_to_files(raw: DataFrame, files: DataFrame, limit: int = FILE_ID_LIST_LIMIT) -> DataFrame:
    """Raw lines of the given files only, repeats kept.

    When the chosen files number at most ``limit`` their ids are pushed
    into the scan as an ``IN`` filter (so row groups of other files are
    skipped by their statistics); otherwise a left semi join does the same
    selection.
    """
    ids = files.select("file_id").distinct()
    chosen = small_values(ids, "file_id", limit)
    if chosen is not None:
        return raw.where(F.col("file_id").isin(chosen))
    return raw.join(ids, "file_id", "left_semi")


def clean_flights_for_batch(spark: SparkSession, source: str, batch: int = 1) -> DataFrame:
    """The typed flights of only the raw files the manifest assigns to ``batch``."""
    raw = restrict_to_files(load_table(spark, source, "ontime_raw"), files_of_batch(spark, source, batch))
    return clean_raw_lines(raw)


def files_of_periods(spark: SparkSession, source: str,
                     periods: Iterable[tuple[int, int]]) -> DataFrame:
    """Files whose reported month is one of ``periods``, re-issues included."""
    files = load_table(spark, source, "ontime_files")
    cond = F.lit(False)
    for year, month in sorted(set(periods)):
        cond = cond | ((F.col("period_year") == year) & (F.col("period_month") == month))
    return files.where(cond).select("file_id")


def raw_lines_for_periods(spark: SparkSession, source: str,
                          periods: Iterable[tuple[int, int]] = DEFAULT_PERIODS) -> DataFrame:
    """Lines of the chosen months' files, split at every comma.

    Every empty token is kept, including the one after a trailing comma;
    tokens keep their quotes and spaces.
    """
    raw = restrict_to_files(load_table(spark, source, "ontime_raw"),
                            files_of_periods(spark, source, periods))
    return raw.select("file_id", "line_no", F.split(F.col("line"), ",", -1).alias("tokens"))


def read_extracted_records(spark: SparkSession, source: str) -> DataFrame:
    """Extracted records, quoted or cleaned, read into the typed flights schema."""
    return clean_extract(spark, source, keep=["batch_file"])


def legs(flights: DataFrame, year: int = 2008, tolerance: float = 30) -> DataFrame:
    """One year's flights with ``cancelled`` present and both delays within ``[-t, t]``.

    ``cancelled`` is only tested for presence, so cancelled flights with
    in-band delays qualify too.
    """
    chosen = require_present(flights.where(F.year("flight_date") == year), ["cancelled"])
    return within_schedule(chosen, tolerance).select(
        "flight_date",
        label("origin", "dest").alias("route"),
        label("carrier", "flight_num").alias("flight"),
        "dep_time",
        "arr_time",
    )


def punctual_legs(spark: SparkSession, source: str, year: int = 2008, tolerance: float = 30) -> DataFrame:
    """One year's legs whose departure and arrival were within thirty minutes of schedule."""
    return legs(clean_raw(spark, source), year, tolerance)


def punctual_legs_by_route_and_day(spark: SparkSession, source: str, year: int = 2008,
                                   tolerance: float = 30) -> DataFrame:
    """Punctual legs of one year counted per route label and day.

    A daily view of schedule reliability per directed route; the legs are
    those of :func:`punctual_legs`, counted with map-side partial counts.
    """
    daily = legs(clean_raw(spark, source), year, tolerance).groupBy("route", "flight_date")
    return daily.agg(F.count(F.lit(1)).alias("legs"))


def busiest_airports(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The k busiest airports of the raw flights, as an ``airport`` column."""
    return rank_airports(clean_raw(spark, source), k).select("airport")


def legs_between(flights: DataFrame, airports: Sequence[str] | DataFrame, year: int = 2008,
                 tolerance: float = 30) -> DataFrame:
    """Legs whose origin and destination both belong to ``airports``.

    ``airports`` is a list of codes or a DataFrame with an ``airport``
    column; matching is exact and case-sensitive.  A DataFrame set of up
    to ``AIRPORT_LIST_LIMIT`` codes becomes a literal list; a larger one is
    joined.
    """
    if isinstance(airports, DataFrame):
        codes_df = airports.select("airport").distinct()
        codes = small_values(codes_df, "airport", AIRPORT_LIST_LIMIT)
        if codes is None:
            flights = flights.join(codes_df.withColumnRenamed("airport", "origin"), "origin", "left_semi")
            flights = flights.join(codes_df.withColumnRenamed("airport", "dest"), "dest", "left_semi")
            return legs(flights, year, tolerance)
    else:
        codes = list(airports)
    codes = sorted(set(codes))
    flights = flights.where(F.col("origin").isin(codes) & F.col("dest").isin(codes))
    return legs(flights, year, tolerance)


def punctual_legs_between_airports(spark: SparkSession, source: str,
                                   airports: Sequence[str] | DataFrame | None = None,
                                   year: int = 2008, tolerance: float = 30) -> DataFrame:
    """Punctual legs between a chosen set of airports.

    Without an explicit set, the set is the ten busiest airports of the
    same raw flights, so the listing follows the hubs of the data.
    """
    if airports is None:
        airports = busiest_airports(spark, source)
    return legs_between(clean_raw(spark, source), airports, year, tolerance)

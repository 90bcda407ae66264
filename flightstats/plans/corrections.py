"""Correcting the flights table: lines misread at a quoted comma, and what later files revised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightstats.functions import as_column
from flightstats.operators.cleaning import clean_records, project_positions
from flightstats.plans.maintenance import FLIGHT_KEY, VERSION_ORDER, listed_clean_flights
from flightstats.sources.tables import load_table

REVISED = ("dep_delay", "arr_delay", "cancelled")


def _quote_parts(line: str | Column) -> Column:
    """A line cut at its double quotes: parts 1, 3, 5, … (from 0) lie inside quotes."""
    return F.split(as_column(line), '"', -1)


def has_quoted_comma(line: str | Column) -> Column:
    """Whether an odd number of double quotes precedes some comma of the line."""
    inside = F.filter(_quote_parts(line), lambda part, at: at % 2 == 1)
    return F.exists(inside, lambda part: F.contains(part, F.lit(",")))


def split_outside_quotes(line: str | Column) -> Column:
    """The line's tokens, split only at commas outside quotes.

    Those commas become line breaks first, which a line cannot hold.
    """
    marked = F.transform(_quote_parts(line), lambda part, at: F.when(at % 2 == 0, F.translate(part, ",", "\n")).otherwise(part))
    return F.split(F.array_join(marked, '"'), "\n", -1)


def flights_split_outside_quotes(raw: DataFrame) -> DataFrame:
    """Clean flights of raw lines, with commas inside quotes left in their field."""
    tokens = raw.select("file_id", "line_no", F.explode(F.array(split_outside_quotes("line"))).alias("tokens"))
    return clean_records(project_positions(tokens, keep=["file_id", "line_no"]), keep=["file_id", "line_no"])


def repair_shifted_flights(spark: SparkSession, source: str) -> DataFrame:
    """The flights of lines in which a quoted comma shifts later fields, read at their true positions."""
    return flights_split_outside_quotes(load_table(spark, source, "ontime_raw").where(has_quoted_comma("line")))


def replace_shifted_flights(flights: DataFrame, repaired: DataFrame) -> DataFrame:
    """A flights table with its misread rows replaced by the repaired ones, matched by file and line."""
    misread = repaired.select("file_id", "line_no").distinct()
    return flights.join(misread, ["file_id", "line_no"], "left_anti").unionByName(repaired)


def flight_revisions(spark: SparkSession, source: str) -> DataFrame:
    """Delays and cancellation that a later file changed, with the values before and after.

    A file's version of a flight is its last line about it.  All steps share
    one shuffle by flight, and a flight has only a few versions.
    """
    flight = Window.partitionBy(*FLIGHT_KEY).orderBy(*VERSION_ORDER)
    rows = listed_clean_flights(spark, source).dropna(subset=list(FLIGHT_KEY)).select(
        *FLIGHT_KEY, *VERSION_ORDER, *REVISED)
    versions = rows.withColumn("next_file_id", F.lead("file_id").over(flight)).where(
        F.col("next_file_id").isNull() | (F.col("next_file_id") != F.col("file_id")))
    compared = versions.withColumn("before", F.lag(F.struct("file_id", *REVISED)).over(flight))
    changed = F.lit(False)
    for name in REVISED:
        changed = changed | ~F.col(name).eqNullSafe(F.col(f"before.{name}"))
    pairs = [c for name in REVISED for c in (F.col(f"before.{name}").alias(f"old_{name}"), F.col(name).alias(f"new_{name}"))]
    return compared.where(F.col("before").isNotNull() & changed).select(
        *FLIGHT_KEY, "file_id", F.col("before.file_id").alias("previous_file_id"), "received_at", *pairs)

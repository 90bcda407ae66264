"""Service over time: periods of route service, departure forecasts and one-stop connections."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightstats.functions import is_valid_airport, label
from flightstats.operators.connections import CONNECTIONS, earliest_connections
from flightstats.operators.joins import join_small
from flightstats.operators.persist import materialize
from flightstats.plans.inputs import clean_extract

TREND_YEARS = 5


def _not_cancelled() -> Column:
    return F.col("cancelled").isNull() | (F.col("cancelled") != 1)


def _month(date: str) -> Column:
    return F.trunc(date, "month")


# --- Periods of service ------------------------------------------------------

def service_periods(flights: DataFrame) -> DataFrame:
    """Longest runs of successive known months in which each directed route was flown.

    Months without a flight on any route are passed over.  Flights are
    counted per route and month first; only those counts are kept and ranked.
    """
    flown = flights.where(F.col("flight_date").isNotNull() & is_valid_airport("origin") & is_valid_airport("dest")
                          & _not_cancelled())
    monthly = materialize(flown.groupBy("origin", "dest", _month("flight_date").alias("month")).agg(
        F.count(F.lit(1)).alias("flights")), reliable=True)
    # One row per calendar month: few enough to number in one task.
    known = monthly.select("month").distinct().withColumn("number", F.row_number().over(Window.orderBy("month")))
    in_route = Window.partitionBy("origin", "dest").orderBy("month")
    runs = join_small(monthly, known, "month").withColumn("run", F.col("number") - F.row_number().over(in_route))
    return runs.groupBy("origin", "dest", "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("months"), F.sum("flights").alias("flights")).drop("run")


def route_service_periods(spark: SparkSession, source: str) -> DataFrame:
    """When each directed route was flown month after month, and so where service paused."""
    return service_periods(clean_extract(spark, source, columns=["flight_date", "origin", "dest", "cancelled"]))


# --- Forecast of departures --------------------------------------------------

def _outlook(totals: dict[dt.date, int], start: dt.date, months: list[dt.date]) -> list[float]:
    """Expected departures of all airports in each month, as a multiple of last year's monthly mean.

    The season is the month's share of its year's mean over the trend years,
    the growth the yearly rate between the first and the last of them.
    """
    years = {}
    for month, n in totals.items():
        years.setdefault((start.year - month.year), {})[month.month] = n
    means = {ago: sum(own.values()) / len(own) for ago, own in years.items()}
    growth = 1.0
    if 1 in means and len(means) > 1:
        first = max(means)
        growth = (means[1] / means[first]) ** (1 / (first - 1))
    factors = []
    for month in months:
        with_month = [ago for ago, own in years.items() if month.month in own]
        usual = sum(means[ago] for ago in with_month)
        season = sum(years[ago][month.month] for ago in with_month) / usual if usual else 1.0
        factors.append(season * growth ** (month.year - start.year + 1))
    return factors


def forecast_departures(flights: DataFrame, year: int = 2008, months: int = 10) -> DataFrame:
    """Departures of each origin in the first months of ``year``, predicted from the years before, and as counted.

    An origin's monthly mean of the last year is carried forward with the
    season and growth of all airports together, which a small airport's own
    few flights cannot show.
    """
    start = dt.date(year, 1, 1)
    ahead = [dt.date(year, m, 1) for m in range(1, months + 1)]
    monthly = materialize(
        flights.where(is_valid_airport("origin") & (F.col("flight_date") <= F.last_day(F.lit(ahead[-1]))))
        .groupBy("origin", _month("flight_date").alias("month")).agg(F.count(F.lit(1)).alias("n")), reliable=True)
    trend = monthly.where((F.col("month") < start) & (F.col("month") >= dt.date(year - TREND_YEARS, 1, 1)))
    totals = {r.month: r.n for r in trend.groupBy("month").agg(F.sum("n").alias("n")).collect()}  # 60 rows at most
    last_year = sum(m.year == year - 1 for m in totals)
    by_origin = monthly.groupBy("origin").agg(
        F.count_if(F.col("month") < start).alias("earlier"),
        F.sum(F.when((F.col("month") < start) & (F.year("month") == year - 1), F.col("n")).otherwise(0)).alias("recent"),
        *[F.sum(F.when(F.col("month") == m, F.col("n")).otherwise(0)).alias(f"n{m.month}") for m in ahead])
    rows = [F.struct(F.lit(m).alias("month"), F.col(f"n{m.month}").alias("departures"),
                     (F.col("recent") * F.lit(factor / max(1, last_year))).alias("forecast"))
            for m, factor in zip(ahead, _outlook(totals, start, ahead))]
    return by_origin.where("earlier > 0").select("origin", F.inline(F.array(*rows)))


def departures_forecast_by_origin(spark: SparkSession, source: str) -> DataFrame:
    """Monthly departures of each origin from January to October 2008, forecast and counted."""
    return forecast_departures(clean_extract(spark, source, columns=["flight_date", "origin"]))


# --- One-stop connections ----------------------------------------------------

def _minutes(clock: str) -> Column:
    return F.substring(clock, 1, 2).cast("int") * 60 + F.substring(clock, 3, 2).cast("int")


def one_stop_connections(flights: DataFrame, shortest: int = 30, longest: int = 240) -> DataFrame:
    """Per day and pair of airports, the one-stop connection that arrived earliest.

    The legs of a day meet in one task and only its best connections leave it,
    so legs are all that is shuffled and sorted, however many ways they combine.
    """
    clock = r"^([01][0-9]|2[0-4])[0-5][0-9]\z"
    legs = flights.where(
        F.col("flight_date").isNotNull() & is_valid_airport("origin") & is_valid_airport("dest") & _not_cancelled()
        & F.col("dep_time").rlike(clock) & F.col("arr_time").rlike(clock) & (F.col("arr_time") > F.col("dep_time"))
        & (F.col("origin") != F.col("dest"))
    ).select("flight_date", "origin", "dest", label("carrier", "flight_num").alias("flight"),
             _minutes("dep_time").alias("leaves"), _minutes("arr_time").alias("arrives"))

    def connect(day: pa.Table) -> pa.Table:
        return earliest_connections(day, shortest, longest)

    return legs.groupBy("flight_date").applyInArrow(connect, CONNECTIONS)


def one_stop_itineraries(spark: SparkSession, source: str) -> DataFrame:
    """Earliest-arriving one-stop connections per day and pair of airports."""
    return one_stop_connections(clean_extract(spark, source, columns=[
        "flight_date", "origin", "dest", "carrier", "flight_num", "dep_time", "arr_time", "cancelled"]))

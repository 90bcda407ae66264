"""When and where punctuality changes: lasting shifts, late combinations, fair comparison, quantiles of any period."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.functions import is_valid_airport
from flightstats.operators.filters import within
from flightstats.operators.persist import materialize
from flightstats.plans.inputs import clean_extract
from flightstats.plans.journeys import clock_minutes
from flightstats.plans.maintenance import current_flights
from flightstats.session import fresh_work_dir

SAME_COST = 1e-9

# --- Lasting changes of punctuality ------------------------------------------


def cut_into_periods(flights: np.ndarray, on_time: np.ndarray, shortest: int = 12, price: float = 1.0) -> list[int]:
    """Where the periods of a monthly series start, at the least cost.

    The cost is each period's squared error of its months' on-time shares
    around its own share, weighted by flights, plus ``price`` per period.  Of
    equal costs fewer periods win, then the earlier first differing start.
    """
    n = len(flights)
    zero = np.zeros(1)
    total, hits, squares = (np.concatenate([zero, np.cumsum(v)]) for v in (flights, on_time, on_time ** 2 / flights))
    best: list = [(0.0, 0, ())] + [None] * n  # per number of months: cost, periods, their starts
    for stop in range(1, n + 1):
        for start in range(stop - shortest + 1) if stop >= min(n, shortest) else ():
            if best[start] is None:
                continue
            cost, periods, starts = best[start]
            error = squares[stop] - squares[start] - (hits[stop] - hits[start]) ** 2 / (total[stop] - total[start])
            new = cost + max(error, 0.0) + price, periods + 1, (*starts, start)
            old = best[stop]
            if old is None or new[0] < old[0] - SAME_COST or (new[0] < old[0] + SAME_COST and new[1:] < old[1:]):
                best[stop] = new
    return list(best[n][2]) if best[n] else [0]


def on_time_periods(flights: DataFrame, shortest: int = 12) -> DataFrame:
    """Each carrier's months cut into periods of steady punctuality.

    Flights are counted per carrier and month first; one task then cuts one
    carrier's months, a few hundred numbers.
    """
    monthly = flights.where("carrier is not null and flight_date is not null and arr_delay is not null").groupBy(
        "carrier", F.trunc("flight_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(within("arr_delay", 1)).alias("on_time"))

    def cut(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month").reset_index(drop=True)
        starts = cut_into_periods(months.flights.to_numpy(float), months.on_time.to_numpy(float), shortest)
        period = np.searchsorted(starts, months.index, "right")
        return months.groupby(period).agg(
            carrier=("carrier", "first"), first_month=("month", "first"), last_month=("month", "last"),
            flights=("flights", "sum"), on_time=("on_time", "sum"))

    return monthly.groupBy("carrier").applyInPandas(
        cut, "carrier string, first_month date, last_month date, flights bigint, on_time bigint")


def on_time_change_points(spark: SparkSession, source: str) -> DataFrame:
    """The months from which a carrier's share of on-time arrivals changed lastingly."""
    return on_time_periods(clean_extract(spark, source, columns=["carrier", "flight_date", "arr_delay"]))


# --- Combinations that are late unusually often ------------------------------

CONDITIONS = ["carrier", "origin", "dest", "weekday", "hour"]


def late_patterns(flights: DataFrame, least_flights: int = 50, least_lift: tuple[int, int] = (3, 2)) -> DataFrame:
    """Patterns of carrier, airports, weekday and hour whose flights arrive late unusually often.

    Flights are counted once per full combination, and the counts are rolled up
    to every choice of conditions.  A pattern stays if none of its own
    simplifications is late as often.  ``least_lift`` is a fraction, so that
    bounds are judged in whole numbers.
    """
    known = flights.where(is_valid_airport("origin") & is_valid_airport("dest") & F.col("arr_delay").isNotNull()).select(
        "carrier", "origin", "dest", (F.weekday("flight_date") + 1).alias("weekday"),
        (clock_minutes("crs_dep") / 60).cast("int").alias("hour"),
        (F.col("arr_delay") >= 15).cast("long").alias("late")).where("hour is not null")
    full = known.groupBy(*CONDITIONS).agg(F.count(F.lit(1)).alias("n"), F.sum("late").alias("late"))
    rolled = materialize(full.cube(*CONDITIONS).agg(
        F.grouping_id().alias("left_out"), F.sum("n").alias("flights"), F.sum("late").alias("late")
    ).where((F.col("flights") >= least_flights) | (F.col("left_out") == 31)), reliable=True)
    whole = rolled.where("left_out = 31").select("flights", "late").first()
    patterns = rolled.where("left_out < 31")
    if whole is None or not whole.late:
        return patterns.where("false").select(*CONDITIONS, "flights", "late", F.lit(0.0).alias("lift"))

    def wide(value):
        return value.cast("decimal(19,0)")

    above, below = least_lift
    often = patterns.where((F.col("flights") >= least_flights) & (
        wide(F.col("late")) * below * F.lit(whole.flights) >= wide(F.col("flights")) * above * F.lit(whole.late)))
    # Leave out further conditions: bit 4 of a mask stands for the first one, as in grouping_id.
    masks = F.filter(F.sequence(F.lit(1), F.lit(30)), lambda m: (m.bitwiseAND(F.col("left_out").cast("int")) == F.col("left_out"))
                     & (m != F.col("left_out")))
    simpler = often.withColumn("mask", F.explode(masks))
    names = [F.when(F.shiftright("mask", 4 - n).bitwiseAND(1) == 0, F.col(c)).alias(f"its_{c}") for n, c in enumerate(CONDITIONS)]
    simpler = simpler.select("*", *names)
    other = patterns.select("left_out", *CONDITIONS, F.col("flights").alias("its_flights"), F.col("late").alias("its_late")).alias("o")
    same = F.col("s.mask") == F.col("o.left_out")
    for c in CONDITIONS:
        same = same & F.col(f"s.its_{c}").eqNullSafe(F.col(f"o.{c}"))
    beaten = simpler.alias("s").join(other, same).where(
        wide(F.col("its_late")) * wide(F.col("s.flights")) >= wide(F.col("s.late")) * wide(F.col("its_flights"))
    ).select("s.left_out", *(F.col(f"s.{c}") for c in CONDITIONS)).distinct().alias("b")
    match = F.col("p.left_out") == F.col("b.left_out")
    for c in CONDITIONS:
        match = match & F.col(f"p.{c}").eqNullSafe(F.col(f"b.{c}"))
    return often.alias("p").join(beaten, match, "left_anti").select(
        *CONDITIONS, "flights", "late",
        (F.col("late") / F.col("flights") / F.lit(whole.late / whole.flights)).alias("lift"))


def late_flight_patterns(spark: SparkSession, source: str) -> DataFrame:
    """Combinations of carrier, airports, weekday and hour with at least half as many late arrivals again as usual."""
    return late_patterns(current_flights(spark, source, [("crs_dep", 24)]))


# --- Fair comparison of carriers ---------------------------------------------

FACTORS = ("carrier", "origin", "dest", "month", "year")
MOST_EFFECTS = 2_000_000


def _solve(size: int, pairs: tuple[np.ndarray, np.ndarray, np.ndarray], right: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Solve the normal equations by conjugate gradients; ``pairs`` are the matrix's places and values."""
    rows, columns, values = pairs
    diagonal = np.bincount(rows[rows == columns], values[rows == columns], size) + penalty

    def times(x):
        return np.bincount(rows, values * x[columns], size) + penalty * x

    x, rest = np.zeros(size), right.copy()
    scaled = rest / diagonal
    step, size_of_rest = scaled.copy(), rest @ scaled
    start = np.abs(right).max()
    for _ in range(20 * size + 100):
        if np.abs(rest).max() <= 1e-13 * start:
            break
        ahead = times(step)
        by = size_of_rest / (step @ ahead)
        x, rest = x + by * step, rest - by * ahead
        scaled = rest / diagonal
        step, size_of_rest = scaled + (rest @ scaled) / size_of_rest * step, rest @ scaled
    return x


def adjusted_punctuality(flights: DataFrame) -> DataFrame:
    """Each carrier's on-time share, and what it would be with everyone's airports, months and years.

    Every flight's result is estimated as a base plus one effect for each of
    its carrier, origin, destination, month and year; squared errors and
    squared effects together are smallest.  Spark counts how often two levels
    meet; only these counts, whose number depends on the network and not on
    the flights, are solved for outside of it.
    """
    known = flights.where(F.col("carrier").isNotNull() & F.col("flight_date").isNotNull() & F.col("arr_delay").isNotNull()
                          & is_valid_airport("origin") & is_valid_airport("dest"))
    cells = materialize(known.groupBy(
        "carrier", "origin", "dest", F.month("flight_date").alias("month"), F.year("flight_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(within("arr_delay", 1)).alias("on_time")), reliable=True)
    levels = F.array(F.lit("base"), *(F.concat_ws("=", F.lit(f), F.col(f).cast("string")) for f in FACTORS))
    met = cells.select("n", "on_time", levels.alias("levels")).select("n", "on_time", F.explode("levels").alias("a"), "levels").select(
        "n", "on_time", "a", F.explode("levels").alias("b")).groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("on_time").alias("on_time"))
    rows = met.limit(MOST_EFFECTS + 1).collect()
    if len(rows) > MOST_EFFECTS:
        raise ValueError(f"more than {MOST_EFFECTS} pairs of carriers, airports, months and years meet")
    place = {name: n for n, name in enumerate(sorted({r.a for r in rows}))}
    right = np.zeros(len(place))
    for r in rows:
        if r.a == r.b:
            right[place[r.a]] = r.on_time
    pairs = (np.array([place[r.a] for r in rows], int), np.array([place[r.b] for r in rows], int), np.array([r.n for r in rows], float))
    penalty = np.array([name != "base" for name in sorted(place)], float)
    found = _solve(len(place), pairs, right, penalty) if rows else right
    base = found[place["base"]] if rows else 0.0
    adjusted = [(name.split("=", 1)[1], float(base + found[n])) for name, n in place.items() if name.startswith("carrier=")]
    return cells.groupBy("carrier").agg(F.sum("n").alias("flights"), (F.sum("on_time") / F.sum("n")).alias("on_time_share")).join(
        flights.sparkSession.createDataFrame(adjusted, "carrier string, adjusted_share double"), "carrier")


def carrier_punctuality_adjusted(spark: SparkSession, source: str) -> DataFrame:
    """Carriers' punctuality, compared fairly over the airports, months and years in which each flew."""
    return adjusted_punctuality(clean_extract(spark, source, columns=["carrier", "flight_date", "arr_delay", "origin", "dest"]))


# --- Quantiles of any period -------------------------------------------------

SKETCH_SIZE = 2000  # rank error about 0.15% of the flights, however many sketches are merged


def write_monthly_delays(flights: DataFrame, path: str) -> None:
    """Store one mergeable summary of departure delays per origin and month."""
    known = flights.where(is_valid_airport("origin") & F.col("flight_date").isNotNull() & F.col("dep_delay").isNotNull())
    known.groupBy("origin", F.trunc("flight_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"), F.kll_sketch_agg_double("dep_delay", F.lit(SKETCH_SIZE)).alias("delays")).write.parquet(path)


def delay_quantiles(summaries: DataFrame, spans: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Median and 90th percentile delay per origin and span of months, from the stored summaries alone.

    A span is a pair of months, given by any of their days; spans may overlap.
    """
    rows = sorted({(a.replace(day=1), b.replace(day=1)) for a, b in spans})
    asked = summaries.sparkSession.createDataFrame(rows, "first_month date, last_month date").where("first_month <= last_month")
    months = asked.withColumn("month", F.explode(F.expr("sequence(first_month, last_month, interval 1 month)")))
    merged = summaries.join(F.broadcast(months), "month").groupBy("origin", "first_month", "last_month").agg(
        F.sum("flights").alias("flights"), F.kll_merge_agg_double("delays", F.lit(SKETCH_SIZE)).alias("delays"))
    return merged.select("origin", "first_month", "last_month", "flights",
                         *(F.kll_sketch_get_quantile_double("delays", F.lit(q)).alias(name) for q, name in ((0.5, "p50"), (0.9, "p90"))))


def trailing_years(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """The twelve months that end with each month from ``first`` to ``last``."""
    ends = [dt.date(n // 12, n % 12 + 1, 1) for n in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]
    return [(dt.date(e.year - (e.month < 12), e.month % 12 + 1, 1), e) for e in ends]


def delay_quantiles_any_period(spark: SparkSession, source: str, spans: Sequence[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Departure delay quantiles of each origin for any spans of months; by default every twelve months up to October 2008."""
    path = fresh_work_dir(spark, "monthly-delays")
    write_monthly_delays(clean_extract(spark, source, columns=["origin", "flight_date", "dep_delay"]), path)
    return delay_quantiles(spark.read.parquet(path), spans or trailing_years(dt.date(1988, 12, 1), dt.date(2008, 10, 1)))

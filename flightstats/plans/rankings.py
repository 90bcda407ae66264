"""Rankings of airports, carriers, destinations and routes by on-time flights.

All rankings count flights (never rates), order by count descending and
break ties by the item columns in binary string order.  On time means a
two-sided band: ``-t <= delay <= t`` for departures and arrivals, and the
strict ``-t < arr_delay < t`` for the carrier arrival ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightstats.functions import is_valid_airport, label
from flightstats.operators.aggregates import airport_movements, count_by
from flightstats.operators.filters import on_time_arrivals, on_time_departures, require_present, within
from flightstats.operators.ranking import top_k, top_k_per_group
from flightstats.plans.inputs import clean_extract


# --- DataFrame-level jobs (flights in, ranking out) -------------------------

def rank_airports(flights: DataFrame, k: int = 10, ties: str = "keep") -> DataFrame:
    """Airports by departures plus arrivals; delays and cancellation are ignored."""
    counts = count_by(airport_movements(flights), "airport")
    return top_k(counts, "airport", k, ties).select("airport", "flights", "rank")


def rank_carriers_on_time_arrival(flights: DataFrame, k: int = 10, tolerance: float = 1,
                                  ties: str = "keep") -> DataFrame:
    """Carriers by arrivals strictly inside ``(-t, t)``."""
    on_time = require_present(on_time_arrivals(flights, tolerance, inclusive=False), ["carrier"])
    return top_k(count_by(on_time, "carrier"), "carrier", k, ties).select("carrier", "flights", "rank")


def rank_carriers_by_origin(flights: DataFrame, k: int | None = 10, tolerance: float = 1,
                            ties: str = "keep") -> DataFrame:
    """Per origin, carriers by on-time departures."""
    on_time = require_present(on_time_departures(flights, tolerance), ["origin", "carrier"])
    ranked = top_k_per_group(count_by(on_time, "origin", "carrier"), "origin", "carrier", k, ties)
    return ranked.select("origin", "carrier", "flights", "rank")


def rank_destinations_by_origin(flights: DataFrame, k: int | None = 10, tolerance: float = 1,
                                ties: str = "keep") -> DataFrame:
    """Per origin, destinations by on-time departures."""
    on_time = require_present(on_time_departures(flights, tolerance), ["origin", "dest"])
    ranked = top_k_per_group(count_by(on_time, "origin", "dest"), "origin", "dest", k, ties)
    return ranked.select("origin", "dest", "flights", "rank")


def rank_carriers_by_route(flights: DataFrame, k: int | None = 10, tolerance: float = 1,
                           ties: str = "keep") -> DataFrame:
    """Per directed route, carriers by on-time arrivals (inclusive band)."""
    on_time = require_present(on_time_arrivals(flights, tolerance), ["origin", "dest", "carrier"])
    counts = count_by(on_time, "origin", "dest", "carrier")
    ranked = top_k_per_group(counts, ["origin", "dest"], "carrier", k, ties)
    return ranked.select("origin", "dest", "carrier", "flights", "rank")


def rank_routes(flights: DataFrame, k: int = 10, tolerance: float = 1, ties: str = "keep") -> DataFrame:
    """Directed routes by on-time departures."""
    on_time = require_present(on_time_departures(flights, tolerance), ["origin", "dest"])
    ranked = top_k(count_by(on_time, "origin", "dest"), ["origin", "dest"], k, ties)
    return ranked.select("origin", "dest", "flights", "rank")


# --- Jobs over the stored extracted records --------------------------------

def top_airports(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The k airports with the most departures plus arrivals of valid codes."""
    return rank_airports(clean_extract(spark, source), k)


def top_carriers_on_time_arrival(spark: SparkSession, source: str, k: int = 10,
                                 tolerance: float = 1) -> DataFrame:
    """The k carriers with the most arrivals strictly within one minute of schedule."""
    return rank_carriers_on_time_arrival(clean_extract(spark, source), k, tolerance)


def top_carriers_by_origin(spark: SparkSession, source: str, k: int = 10,
                           tolerance: float = 1) -> DataFrame:
    """Per origin airport, the k carriers with the most on-time departures."""
    return rank_carriers_by_origin(clean_extract(spark, source), k, tolerance)


def top_destinations_by_origin(spark: SparkSession, source: str, k: int = 10,
                               tolerance: float = 1) -> DataFrame:
    """Per origin airport, the k destinations reached by the most on-time departures."""
    return rank_destinations_by_origin(clean_extract(spark, source), k, tolerance)


def top_carriers_by_route(spark: SparkSession, source: str, k: int = 10,
                          tolerance: float = 1) -> DataFrame:
    """Per directed route, the k carriers with the most on-time arrivals."""
    return rank_carriers_by_route(clean_extract(spark, source), k, tolerance)


def rank_all_carriers_by_route(spark: SparkSession, source: str, tolerance: float = 1) -> DataFrame:
    """Every carrier of every directed route, ranked by on-time arrivals, no cut-off."""
    return rank_carriers_by_route(clean_extract(spark, source), None, tolerance)


def top_routes(spark: SparkSession, source: str, k: int = 10, tolerance: float = 1) -> DataFrame:
    """The k directed routes with the most on-time departures."""
    return rank_routes(clean_extract(spark, source), k, tolerance)


def top_carriers_distinct_counts(spark: SparkSession, source: str, k: int = 10,
                                 tolerance: float = 1) -> DataFrame:
    """The k highest distinct strict on-time arrival counts, each with the greatest carrier holding it."""
    flights = clean_extract(spark, source)
    on_time = require_present(on_time_arrivals(flights, tolerance, inclusive=False), ["carrier"])
    ranked = top_k(count_by(on_time, "carrier"), "carrier", k, ties="collapse", pick="max")
    return ranked.select("carrier", "flights", "rank")


def top_airports_distinct_counts(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The k highest distinct movement counts, each shown with the greatest airport holding it.

    This is the tie-collapsing variant of :func:`top_airports`: airports
    sharing a count stand for one entry, as a top-ten list keyed by count
    keeps them.
    """
    return rank_airports(clean_extract(spark, source), k, ties="collapse")


def top_carriers_by_origin_distinct_counts(spark: SparkSession, source: str, k: int = 10,
                                           tolerance: float = 1) -> DataFrame:
    """Per origin, the k highest distinct on-time departure counts, each with its smallest carrier."""
    flights = clean_extract(spark, source)
    on_time = require_present(on_time_departures(flights, tolerance), ["origin", "carrier"])
    counts = count_by(on_time, "origin", "carrier")
    ranked = top_k_per_group(counts, "origin", "carrier", k, ties="collapse", pick="min")
    return ranked.select("origin", "carrier", "flights", "rank")


def top_carriers_by_origin_per_year(spark: SparkSession, source: str, k: int = 10,
                                    tolerance: float = 1) -> DataFrame:
    """Per (year, origin), the k carriers with the most on-time departures."""
    flights = clean_extract(spark, source, columns=["flight_date", "origin", "carrier", "dep_delay"]).withColumn(
        "year", F.year("flight_date"))
    on_time = require_present(on_time_departures(flights, tolerance), ["year", "origin", "carrier"])
    counts = count_by(on_time, "year", "origin", "carrier")
    ranked = top_k_per_group(counts, ["year", "origin"], "carrier", k)
    return ranked.select("year", "origin", "carrier", "flights", "rank")


def top_routes_per_carrier(spark: SparkSession, source: str, k: int = 10,
                           tolerance: float = 1) -> DataFrame:
    """Per carrier, the k directed routes with the most on-time departures."""
    flights = clean_extract(spark, source)
    on_time = require_present(on_time_departures(flights, tolerance), ["carrier", "origin", "dest"])
    counts = count_by(on_time, "carrier", "origin", "dest")
    ranked = top_k_per_group(counts, "carrier", ["origin", "dest"], k)
    return ranked.select("carrier", "origin", "dest", "flights", "rank")


def airport_traffic(flights: DataFrame) -> DataFrame:
    """Departures, arrivals and movements per (year, airport) of valid codes."""
    dated = flights.where(F.col("flight_date").isNotNull()).withColumn("year", F.year("flight_date"))
    moves = airport_movements(dated, keep=["year"])
    return moves.groupBy("year", "airport").agg(
        F.count_if(F.col("role") == "origin").alias("departures"),
        F.count_if(F.col("role") == "dest").alias("arrivals"),
        F.count(F.lit(1)).alias("movements"),
    )


def airport_traffic_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Departures, arrivals and total movements of each airport in each year."""
    return airport_traffic(clean_extract(spark, source, columns=["flight_date", "origin", "dest"])).select(
        F.col("year").cast("int"), "airport", "departures", "arrivals", "movements"
    )


def busiest_airports_per_year(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Per year, the k airports with the most departures plus arrivals."""
    traffic = airport_traffic(clean_extract(spark, source, columns=["flight_date", "origin", "dest"]))
    ranked = top_k_per_group(traffic, "year", "airport", k, count_col="movements")
    return ranked.select(F.col("year").cast("int"), "airport", "movements", "rank")


def carrier_market_share_by_origin(spark: SparkSession, source: str) -> DataFrame:
    """Each carrier's share of departures (cancelled included) at each valid origin."""
    flights = clean_extract(spark, source)
    scheduled = flights.where(is_valid_airport("origin") & F.col("carrier").isNotNull())
    counts = count_by(scheduled, "origin", "carrier", name="departures")
    # The origin total is a window over the aggregated (origin, carrier)
    # rows: one scan, and each window partition holds an origin's carriers.
    total = F.sum("departures").over(Window.partitionBy("origin"))
    return counts.select("origin", "carrier", "departures", (F.col("departures") / total).alias("share"))


# --- All six rankings in one pass -----------------------------------------

REPORT_NAMES = (
    "top_airports",
    "top_carriers_on_time_arrival",
    "top_carriers_by_origin",
    "top_destinations_by_origin",
    "top_carriers_by_route",
    "top_routes",
)


def ranking_contributions(flights: DataFrame, tolerance: float = 1) -> DataFrame:
    """Contributions to the six rankings, as (report, group, item, n) rows.

    Flights are first counted per (origin, dest, carrier, on-time flags),
    which partial aggregation does before any shuffle; only those combined
    rows are then expanded into their up to seven contributions.  Group and
    item are kept as separate code columns (``g1``, ``g2``, ``i1``, ``i2``)
    so ties are broken on the codes themselves, not on a joined label.
    """
    combos = flights.groupBy(
        "origin", "dest", "carrier",
        within("dep_delay", tolerance).alias("dep_ok"),
        within("arr_delay", tolerance).alias("arr_ok"),
        within("arr_delay", tolerance, inclusive=False).alias("arr_strict"),
    ).agg(F.count(F.lit(1)).alias("n"))
    o, d, c = F.col("origin"), F.col("dest"), F.col("carrier")
    dep_ok, arr_ok, arr_strict = F.col("dep_ok"), F.col("arr_ok"), F.col("arr_strict")
    null = F.lit(None).cast("string")

    def entry(report: str, cond, g1, g2, i1, i2):
        return F.when(cond, F.struct(F.lit(report).alias("report"), g1.alias("g1"), g2.alias("g2"),
                                     i1.alias("i1"), i2.alias("i2")))

    entries = F.array(
        entry("top_airports", is_valid_airport(o), null, null, o, null),
        entry("top_airports", is_valid_airport(d), null, null, d, null),
        entry("top_carriers_on_time_arrival", arr_strict & c.isNotNull(), null, null, c, null),
        entry("top_carriers_by_origin", dep_ok & o.isNotNull() & c.isNotNull(), o, null, c, null),
        entry("top_destinations_by_origin", dep_ok & o.isNotNull() & d.isNotNull(), o, null, d, null),
        entry("top_carriers_by_route", arr_ok & o.isNotNull() & d.isNotNull() & c.isNotNull(), o, d, c, null),
        entry("top_routes", dep_ok & o.isNotNull() & d.isNotNull(), null, null, o, d),
    )
    return (
        combos.select(F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"), "n")
        .select("e.*", "n")
    )


def rank_all(flights: DataFrame, k: int = 10, tolerance: float = 1) -> DataFrame:
    """The six rankings as ``report, g1, g2, i1, i2, flights, rank``, from a single scan.

    One scan counts flights per (origin, dest, carrier, on-time flags)
    with map-side partial aggregation, so hot airports never gather raw
    rows; the combined rows are expanded into their contributions, summed
    per (report, group, item), and one windowed rank cuts every
    (report, group) to k.
    """
    counts = ranking_contributions(flights, tolerance).groupBy("report", "g1", "g2", "i1", "i2").agg(
        F.sum("n").cast("bigint").alias("flights")
    )
    return top_k_per_group(counts, ["report", "g1", "g2"], ["i1", "i2"], k)


def all_rankings_report(spark: SparkSession, source: str, k: int = 10, tolerance: float = 1) -> DataFrame:
    """The six rankings with default parameters as one table, group and item as labels."""
    ranked = rank_all(clean_extract(spark, source), k, tolerance)
    grp = (
        F.when(F.col("report") == "top_carriers_by_route", label("g1", "g2"))
        .otherwise(F.col("g1"))
    )
    item = F.when(F.col("report") == "top_routes", label("i1", "i2")).otherwise(F.col("i1"))
    return ranked.select("report", grp.alias("grp"), item.alias("item"), "flights", "rank")

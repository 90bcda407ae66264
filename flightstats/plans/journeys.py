"""Journeys over several legs, and delays that aircraft bring along."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightstats.functions import is_valid_airport
from flightstats.operators.persist import materialize
from flightstats.operators.ranking import top_k
from flightstats.plans.maintenance import FLIGHT_KEY, current_flights

CLOCK = r"^([01][0-9]|2[0-4])[0-5][0-9]\z"
DAY = 1440  # minutes
BLOCK = 30 * DAY


def clock_minutes(clock: str | Column) -> Column:
    """Minutes since midnight of an ``HHmm`` text (hours 00 to 24), null for any other."""
    text = F.col(clock) if isinstance(clock, str) else clock
    return F.when(text.rlike(CLOCK), F.substring(text, 1, 2).cast("int") * 60 + F.substring(text, 3, 2).cast("int"))


def flown_between_airports() -> Column:
    """Flights between valid airports that are not known to be cancelled."""
    return is_valid_airport("origin") & is_valid_airport("dest") & ~F.coalesce(F.col("cancelled") == 1, F.lit(False))


# --- Earliest arrival --------------------------------------------------------

def earliest_arrivals(flights: DataFrame, start: str | None = None, connect: int = 30) -> DataFrame:
    """Earliest arrival at every airport that can be reached from ``start`` on each day.

    Each round adds one leg to the journeys that the last round improved and
    keeps the best arrival per day and airport, so the journeys themselves are
    never listed.  Since an earlier arrival never closes a connection, the
    round that last improved an arrival is its fewest number of legs.  Only
    the earliest of the flights that leave one airport for another in one
    minute takes part.
    """
    legs = flights.where(flown_between_airports()).select(
        "flight_date", "origin", "dest", clock_minutes("dep_time").alias("leaves"), clock_minutes("arr_time").alias("arrives")
    ).where("arrives > leaves")
    legs = materialize(legs.groupBy("flight_date", "origin", "dest", "leaves").agg(
        F.min("arrives").alias("arrives"), F.count(F.lit(1)).alias("flights")).repartition("flight_date", "origin"), reliable=True)
    if start is None:
        busiest = top_k(legs.groupBy("origin").agg(F.sum("flights").alias("flights")), "origin", 1).first()
        start = busiest.origin if busiest else ""
    legs = legs.where(F.col("dest") != start).drop("flights")

    best = F.min("arrives").alias("arrives")
    reached = materialize(legs.where(F.col("origin") == start).groupBy("flight_date", F.col("dest").alias("airport")).agg(best)
                          .withColumn("legs", F.lit(1)), reliable=True)
    round_, improved = 1, not reached.isEmpty()
    while improved:
        last = reached.where(F.col("legs") == round_).select("flight_date", F.col("airport").alias("origin"), F.col("arrives").alias("there"))
        further = legs.join(last, ["flight_date", "origin"]).where(F.col("leaves") >= F.col("there") + connect).groupBy(
            "flight_date", F.col("dest").alias("airport")).agg(best)
        # Of equal arrivals the one with fewer legs, found earlier, stays.
        round_ += 1
        reached = materialize(
            reached.unionByName(further.withColumn("legs", F.lit(round_))).groupBy("flight_date", "airport").agg(
                F.min(F.struct("arrives", "legs")).alias("best")).select("flight_date", "airport", "best.*"), reliable=True)
        improved = not reached.where(F.col("legs") == round_).isEmpty()
    time = F.format_string("%02d%02d", F.expr("arrives div 60").cast("int"), F.col("arrives") % 60)
    return reached.select("flight_date", "airport", time.alias("arr_time"), "legs")


def earliest_arrival_from_origin(spark: SparkSession, source: str, start: str | None = None) -> DataFrame:
    """When a traveller from one airport can first be at every other one, per day, with any number of stops.

    Without ``start`` the airport with the most usable departures is used.
    """
    return earliest_arrivals(current_flights(spark, source), start)


# --- Inbound delay -----------------------------------------------------------

def inbound_delays(flights: DataFrame) -> DataFrame:
    """Each departure with its aircraft's last arrival landing at or before it leaves.

    Departures and arrivals of an aircraft are sorted together, and the last
    arrival runs along.  An aircraft's history is cut into blocks of thirty
    days, so that no task has to sort all of it; each block starts with the
    last arrival of the blocks before.
    """
    day = F.unix_date("flight_date") * DAY
    out, back = clock_minutes("crs_dep"), clock_minutes("crs_arr")
    timed = flights.where(flown_between_airports() & F.col("tail").isNotNull()).select(
        *FLIGHT_KEY, "dest", "tail", "dep_delay", "arr_delay", (day + out + F.col("dep_delay")).alias("leaves"),
        (day + back + F.when(back < out, DAY).otherwise(0) + F.col("arr_delay")).alias("lands")).where("leaves is not null")
    arrival = F.struct(F.col("lands").alias("at"), *FLIGHT_KEY, "dest", "arr_delay")
    nothing = F.when(F.lit(False), arrival)
    key = F.struct(*FLIGHT_KEY)
    events = timed.select("tail", "dep_delay", F.explode(F.array(
        F.struct(F.col("leaves").alias("at"), F.lit(1).alias("leaving"), key.alias("key"), nothing.alias("arrival")),
        F.struct(F.col("lands").alias("at"), F.lit(0).alias("leaving"), key.alias("key"),
                 F.when(F.col("lands") > F.col("leaves"), arrival).alias("arrival")))).alias("e")
    ).select("tail", "dep_delay", "e.*").where("leaving = 1 or arrival is not null").withColumn("block", F.floor(F.col("at") / BLOCK))

    in_block = Window.partitionBy("tail", "block").orderBy("at", "leaving", "key").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("tail").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("tail", "block").agg(F.max("arrival").alias("latest")).select(
        "tail", "block", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    seen = events.withColumn("own", F.last("arrival", ignorenulls=True).over(in_block)).where("leaving = 1")
    found = seen.join(carried, ["tail", "block"]).withColumn("inbound", F.coalesce("own", "carried"))
    return found.select(
        "key.*", "tail", "dep_delay", F.col("inbound.dest").alias("inbound_dest"), F.col("inbound.arr_delay").alias("inbound_arr_delay"),
        (F.col("at") - F.col("inbound.at")).alias("ground_minutes"))


def inbound_delay_at_departure(spark: SparkSession, source: str) -> DataFrame:
    """How late each departure's aircraft had come in, to tell inherited delays from new ones."""
    return inbound_delays(current_flights(spark, source, [("tail", 9), ("crs_dep", 24), ("crs_arr", 35)]))

"""Rates, time series and delay statistics per carrier, airport and route.

All of them are one or two grouped aggregations over the clean flights of
the extracted records.  Counts use ``count_if`` and sums so that partial
aggregation runs before every shuffle; windows only ever run over rows
already aggregated to one per (key, day) or (key, year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightstats.functions import clock_hour, is_valid_airport
from flightstats.operators.filters import within
from flightstats.plans.inputs import clean_extract


def _rate(num: str, den: str) -> F.Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def on_time_rate_by_carrier_year(flights: DataFrame, tolerance: float = 1) -> DataFrame:
    """Per (carrier, year): arrivals with a delay, those on time, and their ratio."""
    dated = flights.where(F.col("carrier").isNotNull() & F.col("flight_date").isNotNull())
    counts = dated.groupBy("carrier", F.year("flight_date").cast("int").alias("year")).agg(
        F.count("arr_delay").alias("flights"),
        F.count_if(within("arr_delay", tolerance)).alias("on_time"),
    )
    return counts.withColumn("rate", _rate("on_time", "flights"))


def carrier_on_time_rate_by_year(spark: SparkSession, source: str, tolerance: float = 1) -> DataFrame:
    """Share of each carrier's arrivals within one minute of schedule, per year."""
    return on_time_rate_by_carrier_year(
        clean_extract(spark, source, columns=["carrier", "flight_date", "arr_delay"]), tolerance)


def route_on_time_rate(spark: SparkSession, source: str, tolerance: float = 1) -> DataFrame:
    """Share of departures within one minute of schedule on each directed route."""
    flights = clean_extract(spark, source, columns=["origin", "dest", "dep_delay"]).where(
        is_valid_airport("origin") & is_valid_airport("dest"))
    counts = flights.groupBy("origin", "dest").agg(
        F.count("dep_delay").alias("flights"),
        F.count_if(within("dep_delay", tolerance)).alias("on_time"),
    )
    return counts.withColumn("rate", _rate("on_time", "flights"))


def cancellation_rate_by_carrier_month(spark: SparkSession, source: str) -> DataFrame:
    """Monthly share of each carrier's flights that were cancelled."""
    flights = clean_extract(spark, source, columns=["carrier", "flight_date", "cancelled"]).where(
        F.col("carrier").isNotNull() & F.col("flight_date").isNotNull()
    )
    counts = flights.groupBy("carrier", F.trunc("flight_date", "month").alias("month")).agg(
        F.count("cancelled").alias("flights"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled"),
    )
    return counts.withColumn("rate", _rate("cancelled", "flights"))


def monthly_on_time_departures_by_origin(spark: SparkSession, source: str,
                                         tolerance: float = 1) -> DataFrame:
    """Monthly departures and on-time departures of each valid origin airport."""
    flights = clean_extract(spark, source, columns=["origin", "flight_date", "dep_delay"]).where(
        is_valid_airport("origin") & F.col("flight_date").isNotNull()
    )
    return flights.groupBy("origin", F.trunc("flight_date", "month").alias("month")).agg(
        F.count("dep_delay").alias("departures"),
        F.count_if(within("dep_delay", tolerance)).alias("on_time"),
    )


def route_carrier_count_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Distinct carriers and flights of each directed route in each year.

    Distinct carriers are counted after a (route, year, carrier) aggregation,
    so the data is deduplicated map-side before it is shuffled.
    """
    flights = clean_extract(spark, source, columns=["origin", "dest", "flight_date", "carrier"]).where(
        is_valid_airport("origin") & is_valid_airport("dest") & F.col("flight_date").isNotNull()
    )
    per_carrier = flights.groupBy(
        "origin", "dest", F.year("flight_date").cast("int").alias("year"), "carrier"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_carrier.groupBy("origin", "dest", "year").agg(
        F.count("carrier").alias("carriers"), F.sum("n").cast("bigint").alias("flights")
    )


def hourly_departure_profile(spark: SparkSession, source: str) -> DataFrame:
    """Departures per clock hour (``24`` counted as 0) at each valid origin."""
    flights = clean_extract(spark, source, columns=["origin", "dep_time"]).where(is_valid_airport("origin"))
    hourly = flights.select("origin", clock_hour("dep_time").alias("hour")).where(F.col("hour").isNotNull())
    return hourly.groupBy("origin", "hour").agg(F.count(F.lit(1)).alias("departures"))


def on_time_share_by_departure_hour(spark: SparkSession, source: str, tolerance: float = 1) -> DataFrame:
    """Share of on-time arrivals by carrier and hour of actual departure."""
    flights = clean_extract(spark, source, columns=["carrier", "dep_time", "arr_delay"]).where(
        F.col("carrier").isNotNull() & F.col("arr_delay").isNotNull()
    )
    hourly = flights.withColumn("hour", clock_hour("dep_time")).where(F.col("hour").isNotNull())
    counts = hourly.groupBy("carrier", "hour").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(within("arr_delay", tolerance)).alias("on_time"),
    )
    return counts.withColumn("share", F.col("on_time") / F.col("flights"))


def delay_summary_by_carrier(spark: SparkSession, source: str) -> DataFrame:
    """Exact median, mean, minimum and maximum departure delay of each carrier.

    The exact median keeps one counter per distinct delay value of a carrier
    (whole minutes in practice), merged across partitions, so its memory
    follows the number of distinct delays rather than the number of flights.
    """
    flights = clean_extract(spark, source).where(
        F.col("carrier").isNotNull() & F.col("dep_delay").isNotNull()
    )
    return flights.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.percentile(F.col("dep_delay"), F.lit(0.5)).alias("median"),
        F.avg("dep_delay").alias("mean"),
        F.min("dep_delay").alias("min_delay"),
        F.max("dep_delay").alias("max_delay"),
    )


def arrival_delay_quantiles_by_carrier_year(spark: SparkSession, source: str) -> DataFrame:
    """Exact median and 90th percentile arrival delay of each carrier in each year.

    Percentiles interpolate between neighbouring delays (the median of an
    even count is the mean of the two middle delays).  As for the delay
    summary, memory follows the number of distinct delay values per group.
    """
    flights = clean_extract(spark, source).where(
        F.col("carrier").isNotNull() & F.col("flight_date").isNotNull() & F.col("arr_delay").isNotNull()
    )
    quantiles = F.percentile(F.col("arr_delay"), F.array(F.lit(0.5), F.lit(0.9)))
    summary = flights.groupBy("carrier", F.year("flight_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("flights"), quantiles.alias("q")
    )
    return summary.select("carrier", "year", "flights", F.col("q")[0].alias("median"),
                          F.col("q")[1].alias("p90"))


def delay_histogram_by_carrier(spark: SparkSession, source: str, width: int = 15) -> DataFrame:
    """Histogram of arrival delays in ``width``-minute buckets per carrier.

    Delays beyond what the integer columns can name count in the outermost bucket.
    """
    flights = clean_extract(spark, source).where(
        F.col("carrier").isNotNull() & F.col("arr_delay").isNotNull()
    )
    last = (2**31 - 1) // width
    bucket = F.greatest(F.lit(-last), F.least(F.lit(last), F.floor(F.col("arr_delay") / width)))
    bucketed = flights.select("carrier", bucket.cast("int").alias("bucket"))
    counts = bucketed.groupBy("carrier", "bucket").agg(F.count(F.lit(1)).alias("flights"))
    return counts.select("carrier", "bucket", (F.col("bucket") * width).cast("int").alias("lower_minutes"),
                         "flights")


def daily_departure_delays(flights: DataFrame) -> DataFrame:
    """Per (valid origin, day): flights with a departure delay and their mean delay."""
    usable = flights.where(
        is_valid_airport("origin") & F.col("flight_date").isNotNull() & F.col("dep_delay").isNotNull()
    )
    return usable.groupBy("origin", "flight_date").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("dep_delay").alias("mean_delay")
    )


def worst_delay_days_by_origin(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Per origin, the k days with the highest mean departure delay (earlier day wins ties)."""
    days = daily_departure_delays(clean_extract(spark, source, columns=["origin", "flight_date", "dep_delay"]))
    window = Window.partitionBy("origin").orderBy(F.desc("mean_delay"), F.asc("flight_date"))
    ranked = days.withColumn("rank", F.row_number().over(window).cast("int")).where(F.col("rank") <= k)
    return ranked.select("origin", "flight_date", "flights", "mean_delay", "rank")


def unusual_delay_days_by_origin(spark: SparkSession, source: str, threshold: float = 3.0) -> DataFrame:
    """Days whose mean departure delay lies ``threshold`` standard deviations above the origin's usual day.

    The origin's mean and population standard deviation are taken over its
    days, each day weighing one.
    """
    days = daily_departure_delays(clean_extract(spark, source, columns=["origin", "flight_date", "dep_delay"]))
    by_origin = Window.partitionBy("origin")
    scored = (
        days.withColumn("mu", F.avg("mean_delay").over(by_origin))
        .withColumn("sigma", F.stddev_pop("mean_delay").over(by_origin))
        .where(F.col("sigma") > 0)
        .withColumn("z", (F.col("mean_delay") - F.col("mu")) / F.col("sigma"))
    )
    return scored.where(F.col("z") >= threshold).select("origin", "flight_date", "flights", "mean_delay", "z")


def rolling_28_day_on_time_by_carrier(spark: SparkSession, source: str, days: int = 28,
                                      tolerance: float = 1) -> DataFrame:
    """For each carrier and flying day, arrivals and on-time arrivals of the last ``days`` days.

    Flights are first counted per (carrier, day); the range window then
    runs over at most one row per calendar day of each carrier.
    """
    flights = clean_extract(spark, source, columns=["carrier", "flight_date", "arr_delay"]).where(
        F.col("carrier").isNotNull() & F.col("flight_date").isNotNull() & F.col("arr_delay").isNotNull()
    )
    daily = flights.groupBy("carrier", "flight_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(within("arr_delay", tolerance)).alias("on_time")
    )
    window = (
        Window.partitionBy("carrier")
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "carrier",
        "flight_date",
        F.sum("n").over(window).cast("bigint").alias(f"flights_{days}d"),
        F.sum("on_time").over(window).cast("bigint").alias(f"on_time_{days}d"),
    )


def year_over_year_on_time_change(spark: SparkSession, source: str, tolerance: float = 1) -> DataFrame:
    """Change of each carrier's on-time arrivals and rate against exactly the previous year."""
    flights = clean_extract(spark, source, columns=["carrier", "flight_date", "arr_delay"])
    rates = on_time_rate_by_carrier_year(flights, tolerance).where(F.col("flights") > 0)
    window = Window.partitionBy("carrier").orderBy("year")
    prev_is_last_year = F.lag("year").over(window) == F.col("year") - 1
    with_prev = rates.select(
        "carrier", "year", "on_time", "rate",
        F.when(prev_is_last_year, F.lag("on_time").over(window)).alias("prev_on_time"),
        F.when(prev_is_last_year, F.lag("rate").over(window)).alias("prev_rate"),
    )
    return with_prev.select(
        "*",
        (F.col("on_time") - F.col("prev_on_time")).alias("change"),
        (F.col("rate") - F.col("prev_rate")).alias("rate_change"),
    )


def carrier_route_entry_exit(spark: SparkSession, source: str) -> DataFrame:
    """First and last flight date, flights and active years of each carrier on each route."""
    flights = clean_extract(spark, source, columns=["carrier", "origin", "dest", "flight_date", "cancelled"]).where(
        F.col("carrier").isNotNull() & F.col("flight_date").isNotNull()
        & is_valid_airport("origin") & is_valid_airport("dest")
        & ~F.coalesce(F.col("cancelled") == 1, F.lit(False))
    )
    per_year = flights.groupBy("carrier", "origin", "dest", F.year("flight_date").alias("y")).agg(
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_year.groupBy("carrier", "origin", "dest").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("n").cast("bigint").alias("flights"),
        F.count(F.lit(1)).alias("active_years"),
    )


def route_delay_trend(spark: SparkSession, source: str) -> DataFrame:
    """Least-squares slope of the yearly mean arrival delay of each route, in minutes per year.

    ``mean_delay`` is the mean over all of the route's arrival delays, those
    of flights without a usable date included.
    """
    flights = clean_extract(spark, source, columns=["origin", "dest", "flight_date", "arr_delay"]).where(
        is_valid_airport("origin") & is_valid_airport("dest")
        & F.col("arr_delay").isNotNull()
    )
    yearly = flights.groupBy("origin", "dest", F.year("flight_date").cast("double").alias("year")).agg(
        F.avg("arr_delay").alias("mean"), F.sum("arr_delay").alias("total"), F.count(F.lit(1)).alias("n")
    )
    trend = yearly.groupBy("origin", "dest").agg(
        F.count("year").alias("years"),
        F.try_divide(F.covar_pop("year", "mean"), F.var_pop("year")).alias("slope"),
        (F.sum("total") / F.sum("n")).alias("mean_delay"),
    )
    return trend.where(F.col("years") >= 2)



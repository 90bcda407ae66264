"""Approximate answers: distinct counts, quantiles, heavy hitters and sampling.

Sketch-based aggregates (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``) merge partial
sketches across partitions, so their memory per group is fixed no matter
how many flights a group holds.

Distinct counts default to an exact two-stage count instead of a sketch:
a HyperLogLog sketch cannot keep a 5% bound for small groups (one hash
collision among 16 aircraft is already a 6% error), and the exact count is
cheap here because the first stage removes duplicates map-side, so the
shuffle carries one row per distinct (group, value) pair, such as a
carrier's routes or aircraft.  ``method="sketch"`` gives the sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.functions import is_valid_airport
from flightstats.operators.aggregates import airport_movements, count_by
from flightstats.operators.cleaning import clean_records
from flightstats.operators.filters import within
from flightstats.operators.persist import materialize
from flightstats.plans.inputs import clean_extract, clean_raw
from flightstats.schema import TAIL_NUMBER_POSITION
from flightstats.sources.tables import load_table

# Relative standard deviation asked of HyperLogLog++; 1% keeps every
# estimate well inside a 5% error band.
DISTINCT_RSD = 0.01
# Rank accuracy of percentile_approx: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_counts(df: DataFrame, keys: list[str], values: list[str], out: str,
                    method: str = "exact") -> DataFrame:
    """Per key: distinct value combinations (as double ``out``) and rows (``flights``)."""
    if method == "sketch":
        return df.groupBy(*keys).agg(
            F.approx_count_distinct(F.struct(*values), DISTINCT_RSD).cast("double").alias(out),
            F.count(F.lit(1)).alias("flights"),
        )
    if method != "exact":
        raise ValueError(f"method must be 'exact' or 'sketch', not {method!r}")
    pairs = df.groupBy(*keys, *values).agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("double").alias(out), F.sum("_n").cast("bigint").alias("flights")
    )


def approx_distinct_routes_by_carrier(spark: SparkSession, source: str, method: str = "exact") -> DataFrame:
    """Distinct directed routes of each carrier (within 5%), with its exact flight count."""
    flights = clean_extract(spark, source).where(
        F.col("carrier").isNotNull() & is_valid_airport("origin") & is_valid_airport("dest")
    )
    return distinct_counts(flights, ["carrier"], ["origin", "dest"], "routes_estimate", method)


def approx_delay_quantiles_by_carrier(spark: SparkSession, source: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile departure delay of each carrier.

    Each estimate is an observed delay whose rank is within ``n / 10000``
    of the exact rank.
    """
    flights = clean_extract(spark, source).where(
        F.col("carrier").isNotNull() & F.col("dep_delay").isNotNull()
    )
    q = F.percentile_approx("dep_delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    summary = flights.groupBy("carrier").agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
    return summary.select(
        "carrier", "flights",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_heavy_hitter_airports(spark: SparkSession, source: str, share: float = 0.01) -> DataFrame:
    """Airports carrying at least ``share`` of all movements, with their counts.

    Movements are counted per airport with map-side partial counts, which is
    exact and as cheap as a sketch here: the output has one row per airport,
    so the per-airport table is small even when the flights are not.  The
    total is taken from that small table.
    """
    counts = materialize(count_by(airport_movements(clean_extract(spark, source)), "airport", name="movements"))
    total = counts.agg(F.sum("movements")).first()[0] or 0
    heavy = counts.where(F.col("movements") >= F.lit(share * total))
    return heavy.select(
        "airport",
        F.col("movements").cast("double").alias("movements_estimate"),
        (F.col("movements") / F.lit(float(total) if total else 1.0)).alias("share_estimate"),
    )


def sampled_on_time_share_by_carrier(spark: SparkSession, source: str, fraction: float = 0.05,
                                     seed: int = 20080101, tolerance: float = 1) -> DataFrame:
    """Each carrier's on-time arrival share estimated from a Bernoulli sample of flights.

    The sample is drawn from the stored records before any cleaning, so the
    cleaning work shrinks with the sample; every record, repeats included,
    is kept independently with probability ``fraction``.
    """
    records = load_table(spark, source, "ontime_extract").sample(False, fraction, seed)
    flights = clean_records(records, keep=[]).where(
        F.col("carrier").isNotNull() & F.col("arr_delay").isNotNull()
    )
    counts = flights.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("sample_flights"),
        F.count_if(within("arr_delay", tolerance)).alias("_on_time"),
    )
    return counts.select("carrier", "sample_flights",
                         (F.col("_on_time") / F.col("sample_flights")).alias("share_estimate"))


def approx_distinct_tails_by_carrier(spark: SparkSession, source: str, method: str = "exact") -> DataFrame:
    """Distinct aircraft (tail numbers) per carrier and year (within 5%), with exact row counts."""
    flights = clean_raw(spark, source, extra=[("tail", TAIL_NUMBER_POSITION)]).where(
        F.col("carrier").isNotNull() & F.col("flight_date").isNotNull() & F.col("tail").isNotNull()
    ).withColumn("year", F.year("flight_date").cast("int"))
    return distinct_counts(flights, ["carrier", "year"], ["tail"], "tails_estimate", method)

"""Properties that hold for any input: partitioning, sums, round trips and prefixes."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from flightstats.operators.aggregates import airport_movements, collect_values, count_by, expand_values
from flightstats.operators.cleaning import coerce_numeric, split_label, strip_quotes, with_label
from flightstats.operators.ranking import top_k, top_k_per_group
from flightstats.plans import rankings
from flightstats.sources.text import union_batches
from tests.helpers import normalise

CODES = ["ATL", "BUF", "ORD", "abc", "AT", "KATL", None, "DEN"]
CARRIERS = ["AA", "BB", "CC", None, "aa"]


def random_flights(spark, seed, n=400):
    """Flights made up for the test, with invalid codes, nulls and band edges."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        rows.append((rng.choice(CARRIERS), rng.choice(CODES), rng.choice(CODES),
                     rng.choice([None, -2.0, -1.0, -0.5, 0.0, 1.0, 1.5, 30.0]),
                     rng.choice([None, -1.0, 0.0, 0.5, 1.0, 2.0])))
    rows += rows[:25]  # repeated rows count each time
    return spark.createDataFrame(rows, "carrier string, origin string, dest string, dep_delay double, arr_delay double")


def test_results_do_not_depend_on_partitioning(spark):
    df = random_flights(spark, 1)
    for job in (rankings.rank_carriers_by_origin, rankings.rank_carriers_by_route, rankings.rank_airports):
        one = normalise([tuple(r) for r in job(df.coalesce(1)).collect()])
        many = normalise([tuple(r) for r in job(df.repartition(7)).collect()])
        assert one == many


def test_airport_counts_sum_to_valid_endpoints(spark):
    df = random_flights(spark, 2)
    rows = df.collect()
    valid = sum((r.origin is not None and len(r.origin) == 3) + (r.dest is not None and len(r.dest) == 3) for r in rows)
    counts = count_by(airport_movements(df), "airport")
    assert counts.agg(F.sum("flights")).first()[0] == valid


def test_collect_then_expand_then_count_is_the_count(spark):
    df = random_flights(spark, 3).where(F.col("origin").isNotNull())
    lists = collect_values(df, ["origin"], "carrier", out="items")
    expanded = expand_values(lists.drop("items_count"), "items", out="carrier")
    again = count_by(expanded, "origin", "carrier")
    direct = count_by(df.where(F.col("carrier").isNotNull()), "origin", "carrier")
    assert normalise([tuple(r) for r in again.collect()]) == normalise([tuple(r) for r in direct.collect()])


def test_top_k_is_a_prefix_of_top_k_plus_one(spark):
    counts = count_by(random_flights(spark, 4), "origin", "carrier").where(F.col("origin").isNotNull())
    for k in (1, 2, 3):
        small = {(r.origin, r.carrier, r.rank) for r in top_k_per_group(counts, "origin", "carrier", k).collect()}
        large = {(r.origin, r.carrier, r.rank) for r in top_k_per_group(counts, "origin", "carrier", k + 1).collect()}
        assert small == {x for x in large if x[2] <= k}
        g_small = [tuple(r) for r in top_k(counts, ["origin", "carrier"], k).orderBy("rank").collect()]
        g_large = [tuple(r) for r in top_k(counts, ["origin", "carrier"], k + 1).orderBy("rank").collect()]
        assert g_small == g_large[:k]


def test_labels_split_back(spark):
    df = spark.createDataFrame([("ATL", "BUF", "AA"), ("ATL", None, "BB")], "o string, d string, c string")
    labelled = with_label(with_label(df, "route", ["o", "d"]), "key", ["route", "c"], sep="--")
    back = split_label(split_label(labelled, "key", ["r", "carrier"], sep="--"), "r", ["origin", "dest"])
    got = [(r.origin, r.dest, r.carrier) for r in back.orderBy("c").collect()]
    assert got == [("ATL", "BUF", "AA"), ("ATL", "null", "BB")]


def test_numeric_coercion_and_unquoting_ops(spark):
    df = spark.createDataFrame([('"1.50"', '"AA"'), ("+1", "A\"A")], "v string, c string")
    got = coerce_numeric(strip_quotes(df, ["c"]), ["v"]).collect()
    assert [(r.v, r.c) for r in got] == [(1.5, "AA"), (None, 'A"A')]


def test_union_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("x", 1)], "s string, n int")
    assert union_batches(a, b, a).count() == 3

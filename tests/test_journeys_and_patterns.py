"""Journeys, inherited delays, rankings by delivery and punctuality patterns against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from flightstats.operators.graph import betweenness, connected_components
from flightstats.plans import deliveries, journeys, patterns
from tests.helpers import normalise

CODES = ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF"]
FLIGHT = "carrier string, flight_num string, flight_date date, origin string, dest string"


def clock(minutes):
    return f"{minutes // 60:02d}{minutes % 60:02d}"


def test_earliest_arrivals_equal_a_search_of_all_journeys(spark):
    chance = random.Random(1)  # a timetable made up for the test
    rows = []
    for n in range(260):
        leaves = chance.randrange(0, 1400)
        arrives = min(1499, leaves + chance.choice([20, 45, 90, 300]))
        rows.append(("XX", str(n), dt.date(2008, 1, 1 + n % 3), *chance.sample(CODES, 2), clock(leaves), clock(arrives),
                     chance.choice([0.0, 0.0, None, 1.0])))
    rows += [("XX", "a", dt.date(2008, 1, 1), "AAA", "GGG", "0900", "0800", 0.0), ("XX", "b", dt.date(2008, 1, 1), "AAA", "GGG", "9900", "9901", 0.0)]
    flights = spark.createDataFrame(rows, FLIGHT + ", dep_time string, arr_time string, cancelled double")
    best = {}
    for day in {r[2] for r in rows}:
        legs = [r for r in rows if r[2] == day and r[7] != 1 and r[5] < r[6] and r[5] < "2500"]
        journeys_ = [(r[4], r[6], 1) for r in legs if r[3] == "AAA"]
        for airport, at, n in journeys_:  # grows while it is read
            if airport != "AAA":
                key = day, airport
                best[key] = min(best.get(key, ("9999", 0)), (at, n))
            there = int(at[:2]) * 60 + int(at[2:]) + 30
            for r in legs:
                if r[3] == airport and int(r[5][:2]) * 60 + int(r[5][2:]) >= there and (r[4], r[6], n + 1) not in journeys_:
                    journeys_.append((r[4], r[6], n + 1))
    found = journeys.earliest_arrivals(flights, "AAA").collect()
    assert {(r.flight_date, r.airport): (r.arr_time, r.legs) for r in found} == best and len(found) == len(best)
    assert max(n for _, n in best.values()) > 2
    assert journeys.earliest_arrivals(flights.limit(0)).count() == 0


def test_inbound_delays_reach_over_blocks_of_time(spark):
    day = dt.date(2008, 1, 1)
    rows = [  # one aircraft, made up: an arrival, then a departure months later, one at the very minute, and a swap
        ("X", "1", day, "AAA", "BBB", "T", 0.0, 5.0, "0800", "0900"),
        ("X", "2", day, "BBB", "CCC", "T", -10.0, 0.0, "0915", "1000"),
        ("X", "3", dt.date(2008, 5, 1), "CCC", "AAA", "T", 7.0, None, "0600", "0700"),
        ("X", "4", dt.date(2008, 5, 2), "CCC", "AAA", "T", 0.0, 1.0, "2330", "0030"),
        ("X", "5", dt.date(2008, 5, 3), "AAA", "BBB", "T", 0.0, -60.0, "0031", "0100"),
        ("X", "6", day, "AAA", "BBB", None, 0.0, 5.0, "0800", "0900"),
    ]
    flights = spark.createDataFrame(rows, FLIGHT + ", tail string, dep_delay double, arr_delay double, crs_dep string, crs_arr string")
    from pyspark.sql import functions as F
    found = {r.flight_num: (r.inbound_dest, r.inbound_arr_delay, r.ground_minutes)
             for r in journeys.inbound_delays(flights.withColumn("cancelled", F.lit(None).cast("double"))).collect()}
    from_second = (dt.date(2008, 5, 1) - day).days * 1440 - 4 * 60 + 7
    assert found == {"1": (None, None, None), "2": ("BBB", 5.0, 0.0), "3": ("CCC", 0.0, from_second),
                     "4": ("CCC", 0.0, from_second - 7 + 1440 + 17 * 60 + 30), "5": ("AAA", 1.0, 0.0)}


def test_taking_in_files_run_by_run_gives_the_same_changes(spark, small_source, scratch):
    whole = deliveries.ranking_changes_by_delivery(spark, small_source)
    times = sorted(r.received_at for r in spark.read.parquet(f"{small_source}/ontime_files.parquet").collect())
    taken = [deliveries.take_in_files(spark, small_source, scratch, t.replace(tzinfo=dt.timezone.utc)) for t in times[::3]]
    taken.append(deliveries.take_in_files(spark, small_source, scratch))
    assert sum(taken) == len(times) and deliveries.take_in_files(spark, small_source, scratch) == 0
    assert normalise(map(tuple, deliveries.read_ranking_changes(spark, scratch).collect())) == normalise(map(tuple, whole.collect()))
    from flightstats.plans.maintenance import upsert_flights_from_reissues
    current = deliveries.current_state(spark, scratch, "flights").drop("received_at")
    expected = upsert_flights_from_reissues(spark, small_source)
    assert normalise(map(tuple, current.select(expected.columns).collect())) == normalise(map(tuple, expected.collect()))


def shortest_paths(edges):
    nodes = sorted({v for e in edges for v in e})
    score = dict.fromkeys(nodes, 0.0)
    for s, t in itertools.permutations(nodes, 2):
        paths = [[s]]
        while paths and not any(p[-1] == t for p in paths):
            paths = [p + [b] for p in paths for a, b in edges if a == p[-1] and b not in p]
        paths = [p for p in paths if p[-1] == t]
        for p in paths:
            for v in p[1:-1]:
                score[v] += 1 / len(paths)
    return score


def test_betweenness_equals_listing_all_shortest_paths(spark):
    chance = random.Random(4)
    edges = {tuple(chance.sample(range(9), 2)) for _ in range(17)} | {(20, 21), (21, 22)}
    found = betweenness(spark.createDataFrame([*edges, (20, 21), (30, 30)], "src long, dst long")).collect()
    assert {r.node: round(r.score, 9) for r in found} == {k: round(v, 9) for k, v in (shortest_paths(edges) | {30: 0.0}).items()}


def test_components_of_a_long_chain_take_few_rounds(spark):
    chain = spark.range(1000).selectExpr("id as src", "id + 1 as dst")
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("chain", "chain")
    edges = chain.union(spark.createDataFrame([(5000, 5000)], "src long, dst long"))
    found = connected_components(edges, few=0)
    assert len(jobs.getJobIdsForGroup("chain")) < 20 * 8  # a round takes up to eight jobs
    for way in (found, connected_components(edges), connected_components(edges, few=100)):
        assert {(r.node, r.component) for r in way.collect()} == {(n, 0) for n in range(1001)} | {(5000, 5000)}
    names = edges.selectExpr("string(src) as src", "string(dst) as dst")
    assert {r.component for r in connected_components(names).collect()} == {"0", "5000"}


def brute_cut(flights, on_time, shortest):
    n, best = len(flights), None
    for k in range(n):
        for inner in itertools.combinations(range(1, n), k):
            starts = [0, *inner]
            ends = [*inner, n]
            if k and min(b - a for a, b in zip(starts, ends)) < shortest:
                continue
            cost = len(starts)
            for a, b in zip(starts, ends):
                share = sum(on_time[a:b]) / sum(flights[a:b])
                cost += sum(f * (o / f - share) ** 2 for f, o in zip(flights[a:b], on_time[a:b]))
            if best is None or cost < best[0] - 1e-9 or (cost < best[0] + 1e-9 and (k, starts) < best[1:]):
                best = cost, k, starts
    return best[2]


def test_periods_equal_trying_every_cut():
    chance = random.Random(5)
    for case in range(60):
        n = chance.randint(1, 11)
        flights = [chance.choice([1, 4, 40]) for _ in range(n)]
        on_time = [chance.choice([0, f // 2, f]) for f in flights]
        shortest = chance.choice([1, 2, 3])
        assert patterns.cut_into_periods(np.array(flights, float), np.array(on_time, float), shortest) == brute_cut(flights, on_time, shortest)


def test_adjusted_shares_equal_dense_least_squares(spark):
    chance = random.Random(6)
    rows = [(chance.choice("PQR"), dt.date(chance.choice([2001, 2002]), chance.randint(1, 12), 1), chance.choice([0.0, 1.0, 9.0]),
             *chance.choices(CODES, k=2)) for _ in range(300)] + [("S", None, 0.0, "AAA", "BBB")]
    flights = spark.createDataFrame(rows, "carrier string, flight_date date, arr_delay double, origin string, dest string")
    known = [r for r in rows if r[1]]
    names = sorted({(n, v) for r in known for n, v in enumerate((r[0], r[3], r[4], r[1].month, r[1].year))}, key=str)
    left = np.array([[1.0, *((n, v) in set(enumerate((r[0], r[3], r[4], r[1].month, r[1].year))) for n, v in names)] for r in known])
    right = np.array([float(abs(r[2]) <= 1) for r in known])
    solved = np.linalg.solve(left.T @ left + np.diag([0.0] + [1.0] * len(names)), left.T @ right)
    found = {r.carrier: r for r in patterns.adjusted_punctuality(flights).collect()}
    assert set(found) == set("PQR")
    for carrier, r in found.items():
        assert r.adjusted_share == pytest.approx(solved[0] + solved[1 + names.index((0, carrier))], abs=1e-9)
        assert r.flights == sum(k[0] == carrier for k in known)
    assert patterns.adjusted_punctuality(flights.limit(0)).count() == 0


def test_quantiles_of_any_span_are_near_their_positions(spark, scratch):
    chance = random.Random(7)
    sizes = {("AAA", 1): 20_000, ("AAA", 2): 3, ("AAA", 4): 9_000, ("BBB", 2): 1, ("BBB", 3): 10}
    rows = [(code, dt.date(2008, month, 5), float(round(chance.gauss(month * 10, 20)))) for (code, month), n in sizes.items() for _ in range(n)]
    patterns.write_monthly_delays(spark.createDataFrame(rows, "origin string, flight_date date, dep_delay double"), f"{scratch}/monthly")
    spans = [(dt.date(2008, a, 1), dt.date(2008, b, 1)) for a in range(1, 6) for b in range(a, 6)]
    found = patterns.delay_quantiles(spark.read.parquet(f"{scratch}/monthly"), spans).collect()
    values = defaultdict(list)
    for (a, b), (code, day, delay) in itertools.product(spans, rows):
        if a <= day.replace(day=1) <= b:
            values[code, a, b].append(delay)
    assert len(found) == len(values)
    for r in found:
        own = sorted(values[r.origin, r.first_month, r.last_month])
        assert r.flights == len(own)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            wanted, places = math.ceil(round(q * len(own), 9)), [n + 1 for n, v in enumerate(own) if v == value]
            assert places and min(abs(p - wanted) for p in places) <= 0.01 * len(own)


def test_trailing_years():
    spans = patterns.trailing_years(dt.date(1988, 12, 1), dt.date(1989, 2, 1))
    assert spans == [(dt.date(1988, 1, 1), dt.date(1988, 12, 1)), (dt.date(1988, 2, 1), dt.date(1989, 1, 1)),
                     (dt.date(1988, 3, 1), dt.date(1989, 2, 1))]

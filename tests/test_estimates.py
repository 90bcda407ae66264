"""Estimates within their stated error bounds, against exact answers from DuckDB."""

from __future__ import annotations

import math
import os

import pytest

from flightstats.plans import estimates
from flightstats.plans.sql import reference_sql
from tests.helpers import duckdb_rows


def exact(source, select, where="TRUE", group=""):
    sql = reference_sql("read_extracted_records").replace(
        "SELECT * FROM flights", f"SELECT {select} FROM flights WHERE {where} {group}"
    )
    return duckdb_rows(source, sql)[1]


def test_distinct_routes_within_five_percent(spark, medium_source):
    want = {c: (n, f) for c, n, f in exact(
        medium_source, "carrier, COUNT(DISTINCT (origin, dest)), COUNT(*)",
        "carrier IS NOT NULL AND length(origin) = 3 AND length(dest) = 3", "GROUP BY carrier")}
    got = {r.carrier: (r.routes_estimate, r.flights) for r in
           estimates.approx_distinct_routes_by_carrier(spark, medium_source).collect()}
    assert set(got) == set(want)
    for carrier, (distinct, flights) in want.items():
        assert got[carrier][1] == flights
        assert abs(got[carrier][0] - distinct) <= 0.05 * distinct


def test_delay_quantiles_are_observed_delays_near_their_rank(spark, medium_source):
    delays = {}
    for carrier, delay in exact(medium_source, "carrier, dep_delay", "carrier IS NOT NULL AND dep_delay IS NOT NULL"):
        delays.setdefault(carrier, []).append(delay)
    got = estimates.approx_delay_quantiles_by_carrier(spark, medium_source).collect()
    assert {r.carrier for r in got} == set(delays)
    for r in got:
        values = sorted(delays[r.carrier])
        n = len(values)
        assert r.flights == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, f"{v} is not a delay of {r.carrier}"
            assert any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


def test_heavy_hitters(spark, medium_source):
    moves = {}
    for (code,) in exact(medium_source, "origin", "length(origin) = 3") + exact(medium_source, "dest", "length(dest) = 3"):
        moves[code] = moves.get(code, 0) + 1
    total = sum(moves.values())
    got = {r.airport: r for r in estimates.approx_heavy_hitter_airports(spark, medium_source).collect()}
    for code, n in moves.items():
        if n >= 0.01 * total:
            assert code in got
        if n < 0.009 * total:
            assert code not in got
    for code, r in got.items():
        assert abs(r.movements_estimate - moves[code]) <= 0.001 * total
        assert r.share_estimate == pytest.approx(r.movements_estimate / total)


def test_sampled_share_is_close_for_big_carriers(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    want = {c: (n, s) for c, n, s in exact(
        source, "carrier, COUNT(*), avg(CASE WHEN arr_delay BETWEEN -1 AND 1 THEN 1.0 ELSE 0.0 END)",
        "carrier IS NOT NULL AND arr_delay IS NOT NULL", "GROUP BY carrier")}
    got = {r.carrier: r for r in estimates.sampled_on_time_share_by_carrier(spark, source).collect()}
    big = [c for c, (n, _) in want.items() if n >= 20_000]
    assert big
    for carrier in big:
        assert abs(got[carrier].share_estimate - want[carrier][1]) <= 0.05
    total_sampled = sum(r.sample_flights for r in got.values())
    total = sum(n for n, _ in want.values())
    assert abs(total_sampled - 0.05 * total) <= 5 * math.sqrt(0.05 * total)

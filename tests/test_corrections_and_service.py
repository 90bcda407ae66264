"""Repairs, revisions, service periods, forecasts and connections on rows written by hand."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
import pytest

from flightstats.operators import connections
from flightstats.plans import corrections
from flightstats.plans.quality import extraction_reconciliation
from flightstats.plans.service import forecast_departures, one_stop_connections, service_periods
from flightstats.schema import FLIGHT_FIELDS
from flightstats.sources.tables import load_table, most_rows

LEG = "flight_date date, origin string, dest string, carrier string, flight_num string, dep_time string, arr_time string, cancelled double"


def raw_line(city: str, quote_end: str = '"') -> str:
    tokens = ["x"] * 43
    for at, value in {5: "2008-01-05", 7: "1", 8: '"AA"', 10: '"10"', 11: '"ATL"', 12: f'"{city}{quote_end}', 18: '"BUF"',
                      25: '"0800"', 27: "-5.00", 36: '"1000"', 38: "3.00", 41: "0.00"}.items():
        tokens[at] = value
    return ",".join(tokens)


def test_only_lines_with_a_quoted_comma_are_repaired(spark):
    # Made-up lines: a shifted one, a sound one, one whose quote never closes, an empty one.
    lines = [raw_line("Atlanta, GA"), raw_line("Atlanta GA"), raw_line("Atlanta", ""), ""]
    raw = spark.createDataFrame([(1, n, line) for n, line in enumerate(lines)], "file_id long, line_no long, line string")
    chosen = raw.where(corrections.has_quoted_comma("line"))
    got = {r.line_no: r for r in corrections.flights_split_outside_quotes(chosen).collect()}
    assert set(got) == {0, 2}
    assert (got[0].dest, got[0].dep_delay, got[0].arr_time, got[0].cancelled) == ("BUF", -5.0, "1000", 0.0)
    every = corrections.flights_split_outside_quotes(raw)
    whole = corrections.replace_shifted_flights(every, every.where("line_no = 0"))
    assert whole.count() == 4


def test_service_passes_over_months_that_nobody_flew(spark):
    def leg(year, month, dest, cancelled=None):
        return (dt.date(year, month, 9), "ATL", dest, cancelled)

    # February has no flight at all; in April only the route to ORD is flown.
    rows = [leg(2000, 1, "BUF"), leg(2000, 3, "BUF"), leg(2000, 3, "BUF", 0.0), leg(2000, 4, "ORD"),
            leg(2000, 5, "BUF"), leg(2000, 4, "BUF", 1.0), leg(2000, 2, "BUFF")]
    flights = spark.createDataFrame(rows, "flight_date date, origin string, dest string, cancelled double")
    got = {(r.dest, r.first_month.month, r.last_month.month, r.months, r.flights) for r in service_periods(flights).collect()}
    assert got == {("BUF", 1, 3, 2, 3), ("BUF", 5, 5, 1, 1), ("ORD", 4, 4, 1, 1)}


def test_forecast_does_not_see_the_year_it_predicts(spark):
    earlier = [(dt.date(y, m, 1), "ATL") for y in (2006, 2007) for m in range(1, 13) for _ in range(4)]
    earlier += [(dt.date(1990, 1, 1), "OLD"), (None, "ATL")]
    schema = "flight_date date, origin string"
    without = {(r.origin, r.month): r for r in forecast_departures(spark.createDataFrame(earlier, schema)).collect()}
    later = [(dt.date(2008, 2, 3), "ATL")] * 50 + [(dt.date(2008, 2, 3), "NEW")]
    along = {(r.origin, r.month): r for r in forecast_departures(spark.createDataFrame(earlier + later, schema)).collect()}
    assert set(without) == set(along) == {(o, dt.date(2008, m, 1)) for o in ("ATL", "OLD") for m in range(1, 11)}
    february = dt.date(2008, 2, 1)
    assert without["ATL", february].forecast == along["ATL", february].forecast == 4.0
    assert (without["ATL", february].departures, along["ATL", february].departures) == (0, 50)
    assert without["OLD", february].forecast == 0.0
    assert forecast_departures(spark.createDataFrame([], schema)).count() == 0


def test_connection_bounds_and_ties(spark):
    day = dt.date(2008, 1, 5)

    def leg(origin, dest, number, dep, arr, cancelled=0.0):
        return (day, origin, dest, "AA", number, dep, arr, cancelled)

    rows = [leg("ATL", "ORD", "1", "0800", "1000"), leg("ATL", "ORD", "2", "0830", "1000"),
            leg("ORD", "BUF", "3", "1029", "1100"),  # one minute too early
            leg("ORD", "BUF", "4", "1030", "1200"), leg("ORD", "BUF", None, "1400", "1500"),
            leg("ORD", "DEN", "5", "1400", "1600"), leg("ORD", "LAX", "6", "1401", "1600"),  # 240 and 241 minutes
            leg("ORD", "ATL", "7", "1100", "1300"), leg("ORD", "SEA", "8", "1100", "1300", 1.0),
            leg("ORD", "MIA", "9", "2300", "0100")]
    got = [tuple(r)[1:] for r in one_stop_connections(spark.createDataFrame(rows * 2, LEG)).orderBy("dest").collect()]
    assert got == [("ATL", "BUF", "ORD", "AA-2", "AA-4", "0830", "1200"), ("ATL", "DEN", "ORD", "AA-2", "AA-5", "0830", "1600")]


def test_connections_of_busy_days_are_the_best_and_only_legs_are_sorted(spark, monkeypatch):
    monkeypatch.setattr(connections, "AT_ONCE", 500)
    rng, day = random.Random(3), dt.date(2008, 1, 5)
    ports = ["ATL", "BUF", "DEN", "ORD", "SEA"]
    legs = set()
    while len(legs) < 400:  # made-up legs with many ties
        out, back = sorted(rng.choices(range(0, 1500, 30), k=2))
        if out < back:
            legs.add((*rng.sample(ports, 2), f"{rng.randrange(9)}", out, back))
    best = {}
    for a, via, one, leaves, at_stop in legs:
        for stop, b, two, onward, arrives in legs:
            if stop == via and a != b and 30 <= onward - at_stop <= 240:
                found = (arrives, -leaves, via, f"AA-{one}", f"AA-{two}")
                best[a, b] = min(best.get((a, b), found), found)
    clock = lambda m: f"{m // 60:02}{m % 60:02}"
    rows = [(day, a, b, "AA", n, clock(x), clock(y), None) for a, b, n, x, y in legs]
    found = one_stop_connections(spark.createDataFrame(rows, LEG))
    assert {tuple(r)[1:] for r in found.collect()} == {
        (a, b, via, one, two, clock(-late), clock(arrives)) for (a, b), (arrives, late, via, one, two) in best.items()}
    table = connections.earliest_connections(pa.table({
        "flight_date": [day] * len(legs), **dict(zip(["origin", "dest", "flight", "leaves", "arrives"], map(list, zip(*legs))))}), 30, 240)
    assert table.num_rows == len(best)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan


def test_reconciliation_leaves_a_finished_result_and_no_cache(spark, scratch):
    def line(date, number="12"):
        fields = {**dict.fromkeys(range(42), ""), 5: date, 7: "19805", 8: '"AA"', 10: f'"{number}"', 11: '"BOS"', 18: '"JFK"', 41: "0.00"}
        return ",".join(fields.values())

    # Made-up lines and records: one line stored twice, an empty line, records without number or date.
    raw = [(1, 1, line("2001-02-03")), (1, 1, line("2001-02-03")), (1, 2, line("2001-02-03")), (1, 3, ""), (1, 4, line("2001-03-01"))]
    one = {**dict.fromkeys(FLIGHT_FIELDS), "airline_id": "19805", "carrier": "AA", "flight_num": "12", "origin": "BOS", "dest": "JFK",
           "cancelled": "0", "flight_date": "2001-02-03"}
    extracted = [one, {**one, "flight_num": None}, {**one, "flight_num": "null"}, {**one, "flight_date": None}, dict.fromkeys(FLIGHT_FIELDS)]
    for name, rows in (("all", raw), ("none", [])):
        spark.createDataFrame(rows, "file_id int, line_no int, line string").write.parquet(f"{scratch}/{name}/ontime_raw.parquet")
        spark.createDataFrame([[r[f] for f in FLIGHT_FIELDS] for r in extracted if rows], ", ".join(f"{f} string" for f in FLIGHT_FIELDS)
                              ).write.parquet(f"{scratch}/{name}/ontime_extract.parquet")
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    got = extraction_reconciliation(spark, f"{scratch}/all", f"{scratch}/differences")
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached
    assert "Aggregate" not in got._jdf.queryExecution().executedPlan().toString()
    february, march = dt.date(2001, 2, 1), dt.date(2001, 3, 1)
    assert {tuple(r) for r in got.collect()} == {(february, 2, 3, 1, 1, 2), (march, 1, 0, 0, 1, 0), (None, 1, 2, 1, 0, 1)}
    differing = spark.read.parquet(f"{scratch}/differences/version=1").select("flight_date", "flight_num", "raw_copies", "extract_copies")
    assert {tuple(r) for r in differing.collect()} == {
        (dt.date(2001, 2, 3), "12", 2, 1), (dt.date(2001, 2, 3), None, 0, 2), (dt.date(2001, 3, 1), "12", 1, 0), (None, "12", 0, 1)}
    assert extraction_reconciliation(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("name", ["ontime_raw", "ontime_extract"])
def test_size_of_files_tells_how_many_rows_a_table_has_at_most(spark, medium_source, name):
    assert load_table(spark, medium_source, name).count() <= most_rows(spark, medium_source, name)

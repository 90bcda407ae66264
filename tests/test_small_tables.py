"""Jobs on small hand-built tables covering boundaries, ties and dirty lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flightstats.operators.cleaning import clean_records, extract_fields, record_tokens_to_fields
from flightstats.operators.ranking import top_k, top_k_per_group
from flightstats.plans import rankings
from flightstats.plans.extraction import legs

# Extracted records, made up for the test: the +-1 and +-30 boundaries, a
# fractional delay, a header in mid-file, missing and non-zero cancelled,
# and a flight of another year.
RECORDS = [
    '1,"AA","10",2008-01-05,"ATL","BUF","0800",0.00,"1000",0.00,0,',
    '1,"AA","11",2008-01-05,"ATL","BUF","0905",1.00,"1105",1.00,0,',
    '2,"BB","20",2008-01-06,"ATL","BUF","1200",-1.00,"1400",-1.00,0,',
    '2,"BB","21",2008-01-06,"ATL","ORD","1300",2.00,"1430",0.50,0,',
    '"AirlineID","Carrier","FlightNum","FlightDate","Origin","Dest","DepTime","DepDelayMinutes",'
    '"ArrTime","ArrDelayMinutes","Cancelled",',
    '2,"BB","22",2008-02-01,"ORD","ATL","2400",30.00,"0130",-30.00,0,',
    '3,"CC","30",2008-02-01,"ORD","BUF","0600",31.00,"0800",0.00,0,',
    '3,"CC","31",2008-02-02,"ORD","ATL",null,null,null,null,1,',
    '3,"CC","32",2008-02-02,"ATL","ORD","0700",0.00,"0900",5.00,null,',
    "1,AA,12,2007-12-31,BUF,ATL,0700,0.00,0900,0.00,0",
    "1,AA,13,2008-03-01,BUF,ATL,0700,5.00,0900,5.00,1",
]


def flights(spark):
    lines = spark.createDataFrame([(r,) for r in RECORDS], "line string")
    return clean_records(record_tokens_to_fields(lines), keep=[])


def ranked(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(*cols[:-1]).collect()]


def test_header_rows_are_dropped_and_fields_typed(spark):
    df = flights(spark)
    assert df.count() == 10
    first = df.where(F.col("flight_num") == "10").first()
    assert (first.airline_id, first.carrier, first.flight_date, first.dep_delay) == (1, "AA", dt.date(2008, 1, 5), 0.0)


def test_legs_keep_the_30_minute_boundaries_and_any_present_cancelled(spark):
    got = sorted(r.flight for r in legs(flights(spark), 2008, 30).collect())
    assert got == ["AA-10", "AA-11", "AA-13", "BB-20", "BB-21", "BB-22"]


def test_top_airports(spark):
    got = [(r.airport, r.flights) for r in rankings.rank_airports(flights(spark)).orderBy("rank").collect()]
    assert got == [("ATL", 9), ("BUF", 6), ("ORD", 5)]


def test_top_carriers_strict_arrival_band(spark):
    got = [(r.carrier, r.flights) for r in rankings.rank_carriers_on_time_arrival(flights(spark)).orderBy("rank").collect()]
    assert got == [("AA", 2), ("BB", 1), ("CC", 1)]
    collapsed = rankings.rank_carriers_on_time_arrival(flights(spark), ties="collapse")
    assert [(r.carrier, r.flights) for r in collapsed.orderBy("rank").collect()] == [("AA", 2), ("CC", 1)]


def test_per_origin_and_route_rankings(spark):
    df = flights(spark)
    by_origin = rankings.rank_carriers_by_origin(df).orderBy("origin", "rank").collect()
    assert [(r.origin, r.carrier, r.flights) for r in by_origin] == [
        ("ATL", "AA", 2), ("ATL", "BB", 1), ("ATL", "CC", 1), ("BUF", "AA", 1)]
    dests = rankings.rank_destinations_by_origin(df).orderBy("origin", "rank").collect()
    assert [(r.origin, r.dest, r.flights) for r in dests] == [("ATL", "BUF", 3), ("ATL", "ORD", 1), ("BUF", "ATL", 1)]
    routes = rankings.rank_carriers_by_route(df).orderBy("origin", "dest", "rank").collect()
    assert [(r.origin, r.dest, r.carrier, r.flights) for r in routes] == [
        ("ATL", "BUF", "AA", 2), ("ATL", "BUF", "BB", 1), ("ATL", "ORD", "BB", 1),
        ("BUF", "ATL", "AA", 1), ("ORD", "BUF", "CC", 1)]
    top = rankings.rank_routes(df).orderBy("rank").collect()
    assert [(r.origin, r.dest, r.flights) for r in top] == [("ATL", "BUF", 3), ("ATL", "ORD", 1), ("BUF", "ATL", 1)]


COUNTS = [("ATL", "BOS", 1), ("ATL", "BUF", 5), ("ATL", "DEN", 9), ("ATL", "ORD", 9), ("BUF", "ATL", 2)]


def test_group_ranking_sorts_before_cutting_and_never_leaks(spark):
    df = spark.createDataFrame(COUNTS, "origin string, dest string, flights long")
    keep = top_k_per_group(df, "origin", "dest", k=2).orderBy("origin", "rank").collect()
    assert [(r.origin, r.dest, r.flights) for r in keep] == [("ATL", "DEN", 9), ("ATL", "ORD", 9), ("BUF", "ATL", 2)]
    collapse = top_k_per_group(df, "origin", "dest", k=2, ties="collapse").orderBy("origin", "rank").collect()
    assert [(r.origin, r.dest, r.flights) for r in collapse] == [("ATL", "DEN", 9), ("ATL", "BUF", 5), ("BUF", "ATL", 2)]
    every = top_k_per_group(df, "origin", "dest", k=None).orderBy("origin", "rank").collect()
    assert [(r.dest, r.rank) for r in every] == [("DEN", 1), ("ORD", 2), ("BUF", 3), ("BOS", 4), ("ATL", 1)]


def test_global_top_k_keeps_ties_or_the_greatest_tied_item(spark):
    df = spark.createDataFrame([(f"{o}-{d}", n) for o, d, n in COUNTS], "route string, flights long")
    keep = top_k(df, "route", k=2).orderBy("rank").collect()
    assert [(r.route, r.flights) for r in keep] == [("ATL-DEN", 9), ("ATL-ORD", 9)]
    collapse = top_k(df, "route", k=2, ties="collapse", pick="max").orderBy("rank").collect()
    assert [(r.route, r.flights) for r in collapse] == [("ATL-ORD", 9), ("ATL-BUF", 5)]


def test_raw_lines_by_position(spark):
    # Made-up raw lines: x fills unused tokens; the second has a quoted comma
    # and blank values, the third is too short.
    raw = [
        'x,x,x,x,x,2008-01-05,x,1,"AA",x,"10","ATL",x,x,x,x,x,x,"BUF",x,x,x,x,x,x,"0800",x,-5.00,x,x,x,x,x,x,x,x,"1000",x,0.00,x,x,0,x',
        'x,x,x,x,x,2008-02-02,x,3,"CC",x,"31","ORD","a, b",x,x,x,x,"ATL",x,x,x,x,x,x,,x, ,x,x,x,x,x,x,x,x,,x,,x,x,1,x',
        "x,x,x,x,x,2008-03-01,x,2",
    ]
    df = spark.createDataFrame([(i, i + 1, line) for i, line in enumerate(raw)], "file_id long, line_no long, line string")
    fields = extract_fields(df).orderBy("line_no").collect()
    assert fields[0].carrier == '"AA"' and fields[0].dep_delay == "-5.00"
    assert fields[2].airline_id == "2" and fields[2].carrier is None
    typed = clean_records(extract_fields(df)).orderBy("line_no").collect()
    assert (typed[0].carrier, typed[0].origin, typed[0].dest, typed[0].dep_delay) == ("AA", "ATL", "BUF", -5.0)
    assert typed[2].airline_id == 2 and typed[2].flight_date == dt.date(2008, 3, 1) and typed[2].origin is None

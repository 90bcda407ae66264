"""Filters and ordering operators on small hand-built tables."""

from __future__ import annotations

import pytest

from flightstats.operators import aggregates
from flightstats.operators.aggregates import collect_values
from flightstats.operators.filters import (
    drop_header_rows,
    on_time_arrivals,
    on_time_departures,
    require_present,
    valid_airports,
    within_schedule,
)
from flightstats.operators.ranking import order_report, top_k_per_group


def delays(spark):
    # Delays made up for the test around the one- and thirty-minute edges.
    rows = [(d, a) for d, a in [(-1.0, -1.0), (1.0, 1.0), (-1.5, 0.5), (0.0, None), (None, 0.0),
                                (30.0, -30.0), (30.5, 0.0), (-31.0, 5.0)]]
    return spark.createDataFrame(rows, "dep_delay double, arr_delay double")


def test_departure_band_includes_its_edges(spark):
    got = sorted(r.dep_delay for r in on_time_departures(delays(spark)).collect())
    assert got == [-1.0, 0.0, 1.0]


def test_strict_arrival_band_excludes_its_edges(spark):
    got = sorted(r.arr_delay for r in on_time_arrivals(delays(spark), inclusive=False).collect())
    assert got == [0.0, 0.0, 0.5]


def test_schedule_window_needs_both_delays(spark):
    got = sorted((r.dep_delay, r.arr_delay) for r in within_schedule(delays(spark)).collect())
    assert got == [(-1.5, 0.5), (-1.0, -1.0), (1.0, 1.0), (30.0, -30.0)]


def test_header_rows_quoted_or_not_are_dropped(spark):
    df = spark.createDataFrame([("AirlineID",), ('"AirlineID"',), ("19790",), (None,)], "airline_id string")
    assert sorted((r.airline_id or "") for r in drop_header_rows(df).collect()) == ["", "19790"]


def test_required_columns_and_valid_airports(spark):
    df = spark.createDataFrame([("ATL", "AA"), (None, "AA"), ("KATL", None), ("abc", "BB")], "origin string, carrier string")
    assert require_present(df, ["origin", "carrier"]).count() == 2
    assert sorted(r.origin for r in valid_airports(df, "origin").collect()) == ["ATL", "abc"]


def test_report_order_by_group_then_rank_or_rising_count(spark):
    counts = spark.createDataFrame([("B", "x", 3), ("A", "y", 1), ("A", "z", 5), ("B", "w", 7)],
                                   "g string, item string, flights long")
    ranked = top_k_per_group(counts, "g", "item", k=None)
    assert [(r.g, r.item) for r in order_report(ranked, ["g"]).collect()] == [("A", "z"), ("A", "y"), ("B", "w"), ("B", "x")]
    rising = order_report(ranked, ["g"], ascending=True).collect()
    assert [(r.g, r.item) for r in rising] == [("A", "y"), ("A", "z"), ("B", "x"), ("B", "w")]


def test_a_list_that_no_row_can_hold_names_its_group(spark):
    rows = spark.createDataFrame([("AAA", "X")] * 5 + [("BBB", "Y")], "origin string, carrier string")
    assert collect_values(rows, ["origin"], "carrier", longest=5).count() == 2
    with pytest.raises(Exception, match="AAA.* would have 5 entries, more than 4"):
        collect_values(rows, ["origin"], "carrier", longest=4).collect()


def test_records_are_summed_in_partitions_that_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "ROWS_TOGETHER", 100)
    rows = [(None, None, 1)] * 300 + [("a", -0.0, 1), ("a", 0.0, 1)] + [(f"{n}", 1.5, 2) for n in range(700)]
    df = spark.createDataFrame(rows, "name string, value double, n int").repartition(3)
    found = aggregates.sum_by_record(df, ["name", "value"], ["n"], rows=len(rows))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(None, None, 300), ("a", 0.0, 2), *[(f"{n}", 1.5, 2) for n in range(700)]], key=str)
    assert found.rdd.getNumPartitions() == 11

"""Jobs on a few rows written by hand, with answers worked out from their rules.  All rows are made up."""

from __future__ import annotations

import pytest

from flightstats.operators.graph import pagerank
from flightstats.plans import metrics

FIELDS = ["airline_id", "carrier", "flight_num", "flight_date", "origin", "dest", "dep_time", "dep_delay", "arr_time",
          "arr_delay", "cancelled"]


@pytest.fixture()
def write(spark, scratch):
    def rows(*flights):
        records = [tuple({"airline_id": "1", "carrier": "XX", "origin": "AAA", "dest": "BBB", **f}.get(c) for c in FIELDS)
                   for f in flights]
        schema = ", ".join(f"{c} string" for c in ["batch_file", *FIELDS])
        spark.createDataFrame([("f", *r) for r in records], schema).write.parquet(f"{scratch}/ontime_extract.parquet")
        return scratch

    return rows


def test_trend_counts_undated_flights_in_the_mean_only(spark, write):
    source = write({"flight_date": "2001-05-01", "arr_delay": "2"}, {"flight_date": "2003-05-01", "arr_delay": "8"},
                   {"flight_date": "2003-02-30", "arr_delay": "-1"}, {"dest": "CCC", "flight_date": "2003-05-01", "arr_delay": "5"})
    spark.conf.set("spark.sql.codegen.wholeStage", "false")
    try:
        found = [tuple(r) for r in metrics.route_delay_trend(spark, source).collect()]
    finally:
        spark.conf.unset("spark.sql.codegen.wholeStage")
    assert found == [("AAA", "BBB", 2, 3.0, 3.0)]


def test_histogram_survives_an_absurd_delay(spark, write):
    source = write({"arr_delay": "-0.5"}, {"arr_delay": "15"}, {"arr_delay": "14.9"}, {"arr_delay": "99999999999999"})
    found = {r.bucket: (r.lower_minutes, r.flights) for r in metrics.delay_histogram_by_carrier(spark, source).collect()}
    last = (2**31 - 1) // 15
    assert found == {-1: (-15, 1), 0: (0, 1), 1: (15, 1), last: (last * 15, 1)}


def test_unfinished_pagerank_is_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("b", "a", 1.0), ("c", "a", 1.0)], "src string, dst string, w double")
    with pytest.raises(RuntimeError):
        pagerank(edges, max_rounds=2)

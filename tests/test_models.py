"""Model quality on held-out years, from training rows only."""

from __future__ import annotations

from flightstats.plans import models
from flightstats.plans.sql import reference_sql
from tests.helpers import duckdb_rows


def weighted_auc(groups):
    """ROC area of scores over (score, positives, negatives) groups; ties count half."""
    groups = sorted(groups, key=lambda g: g[0])
    total_pos = sum(p for _, p, _ in groups)
    total_neg = sum(n for _, _, n in groups)
    area, neg_below = 0.0, 0.0
    i = 0
    while i < len(groups):
        j = i
        pos = neg = 0
        while j < len(groups) and groups[j][0] == groups[i][0]:
            pos += groups[j][1]
            neg += groups[j][2]
            j += 1
        area += pos * (neg_below + 0.5 * neg)
        neg_below += neg
        i = j
    return area / (total_pos * total_neg)


def test_classifier_beats_the_carrier_share_and_is_calibrated(spark, medium_source):
    result = models.on_time_arrival_classifier(spark, medium_source).collect()
    assert result and all(0.0 <= r.probability <= 1.0 for r in result)
    sql = reference_sql("read_extracted_records").replace(
        "SELECT * FROM flights",
        "SELECT carrier, avg(CASE WHEN arr_delay BETWEEN -1 AND 1 THEN 1.0 ELSE 0.0 END) FROM flights "
        "WHERE carrier IS NOT NULL AND flight_date IS NOT NULL AND length(origin) = 3 AND length(dest) = 3 "
        "AND arr_delay IS NOT NULL AND year(flight_date) <= 2006 GROUP BY carrier")
    share = dict(duckdb_rows(medium_source, sql)[1])
    model = weighted_auc([(r.probability, r.on_time_flights, r.test_flights - r.on_time_flights) for r in result])
    baseline = weighted_auc([(share.get(r.carrier, 0.0), r.on_time_flights, r.test_flights - r.on_time_flights)
                             for r in result])
    assert model >= baseline
    tests = sum(r.test_flights for r in result)
    on_time = sum(r.on_time_flights for r in result)
    expected = sum(r.probability * r.test_flights for r in result)
    if tests >= 5000:
        assert abs(expected - on_time) <= 0.05 * on_time


def test_regression_beats_the_training_mean(spark, medium_source):
    result = models.arrival_delay_regression(spark, medium_source).collect()
    assert result
    sql = reference_sql("read_extracted_records").replace(
        "SELECT * FROM flights",
        "SELECT avg(arr_delay) FROM flights WHERE year(flight_date) <= 2006 AND carrier IS NOT NULL "
        "AND length(origin) = 3 AND length(dest) = 3 AND arr_delay IS NOT NULL")
    mean = duckdb_rows(medium_source, sql)[1][0][0]
    flights = sum(r.test_flights for r in result)
    model_error = sum(r.test_flights * (r.mean_arr_delay - r.predicted_arr_delay) ** 2 for r in result) / flights
    mean_error = sum(r.test_flights * (r.mean_arr_delay - mean) ** 2 for r in result) / flights
    assert model_error <= mean_error

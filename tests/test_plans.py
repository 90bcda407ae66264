"""Plan shapes: pruned scans, pushed filters, no Python in batch jobs, the intended top-k operators."""

from __future__ import annotations

import pytest

from flightstats.plans import countfiles, extraction, metrics, rankings


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [extraction.extract_flight_fields, extraction.clean_flights,
                                 extraction.punctual_legs])
def test_extraction_has_no_shuffle(spark, small_source, job):
    plan = physical(job(spark, small_source))
    assert "Exchange" not in plan


def test_ranking_reads_only_needed_columns(spark, small_source):
    plan = physical(rankings.top_carriers_by_origin(spark, small_source))
    assert "ReadSchema: struct<airline_id:string,carrier:string,origin:string,dep_delay:string>" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, small_source):
    plan = physical(rankings.top_carriers_by_route(spark, small_source))
    assert "WindowGroupLimit" in plan
    assert "partial_count" in plan


def test_global_top_k_is_take_ordered(spark, small_source):
    plan = physical(rankings.top_routes(spark, small_source))
    assert "TakeOrderedAndProject" in plan


def test_period_scan_pushes_file_ids_into_the_reader(spark, small_source):
    plan = physical(extraction.raw_lines_for_periods(spark, small_source))
    assert "PushedFilters: [In(file_id" in plan or "PushedFilters: [IsNotNull(file_id), In(file_id" in plan


@pytest.mark.parametrize("job", [rankings.all_rankings_report, metrics.delay_summary_by_carrier,
                                 countfiles.count_list_items, metrics.rolling_28_day_on_time_by_carrier])
def test_batch_jobs_use_no_python(spark, small_source, job):
    plan = physical(job(spark, small_source))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_all_rankings_read_the_records_once(spark, small_source):
    plan = physical(rankings.all_rankings_report(spark, small_source))
    assert plan.count("FileScan parquet") == 1


def test_list_building_shuffles_counts_not_flights(spark, small_source):
    plan = optimized(countfiles.collect_on_time_carriers_by_origin(spark, small_source))
    assert "collect_list" in plan and "count(1)" in plan

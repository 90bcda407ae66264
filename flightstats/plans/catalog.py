"""Names of the jobs, for the command line runner and the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flightstats.plans import (
    corrections,
    countfiles,
    deliveries,
    estimates,
    extraction,
    journeys,
    maintenance,
    metrics,
    models,
    network,
    patterns,
    quality,
    rankings,
    service,
)
from flightstats.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "approx_distinct_routes_by_carrier": estimates.approx_distinct_routes_by_carrier,
    "approx_delay_quantiles_by_carrier": estimates.approx_delay_quantiles_by_carrier,
    "approx_heavy_hitter_airports": estimates.approx_heavy_hitter_airports,
    "sampled_on_time_share_by_carrier": estimates.sampled_on_time_share_by_carrier,
    "approx_distinct_tails_by_carrier": estimates.approx_distinct_tails_by_carrier,
    "on_time_arrival_classifier": models.on_time_arrival_classifier,
    "arrival_delay_regression": models.arrival_delay_regression,
    "upsert_flights_from_reissues": maintenance.upsert_flights_from_reissues,
    "incremental_clean_new_files": maintenance.incremental_clean_new_files,
    "disruption_sessions": streaming.disruption_sessions,
    "streaming_clean_flights": streaming.streaming_clean_flights,
    "streaming_quarantine_raw_lines": streaming.streaming_quarantine_raw_lines,
    "streaming_on_time_counts_by_origin_carrier": streaming.streaming_on_time_counts_by_origin_carrier,
    "streaming_top_airports": streaming.streaming_top_airports,
    "streaming_late_file_monitor": streaming.streaming_late_file_monitor,
    "streaming_daily_on_time_by_carrier": streaming.streaming_daily_on_time_by_carrier,
    "route_network_components": network.route_network_components,
    "airport_hops_from_origin": network.airport_hops_from_origin,
    "airport_pagerank": network.airport_pagerank,
    "repair_shifted_flights": corrections.repair_shifted_flights,
    "flight_revisions": corrections.flight_revisions,
    "route_service_periods": service.route_service_periods,
    "departures_forecast_by_origin": service.departures_forecast_by_origin,
    "one_stop_itineraries": service.one_stop_itineraries,
    "earliest_arrival_from_origin": journeys.earliest_arrival_from_origin,
    "inbound_delay_at_departure": journeys.inbound_delay_at_departure,
    "ranking_changes_by_delivery": deliveries.ranking_changes_by_delivery,
    "delay_quantiles_any_period": patterns.delay_quantiles_any_period,
    "airport_betweenness": network.airport_betweenness,
    "on_time_change_points": patterns.on_time_change_points,
    "late_flight_patterns": patterns.late_flight_patterns,
    "carrier_punctuality_adjusted": patterns.carrier_punctuality_adjusted,
    "extraction_reconciliation": quality.extraction_reconciliation,
    "quarantine_raw_lines": quality.quarantine_raw_lines,
    "raw_file_quality_report": quality.raw_file_quality_report,
    "validate_extract_records": quality.validate_extract_records,
    "dedupe_extracted_records": quality.dedupe_extracted_records,
    "carrier_code_conflicts": quality.carrier_code_conflicts,
    "late_rows_by_file": quality.late_rows_by_file,
    "flight_number_daily_legs": quality.flight_number_daily_legs,
    "aircraft_daily_rotations": quality.aircraft_daily_rotations,
    "carrier_on_time_rate_by_year": metrics.carrier_on_time_rate_by_year,
    "route_on_time_rate": metrics.route_on_time_rate,
    "cancellation_rate_by_carrier_month": metrics.cancellation_rate_by_carrier_month,
    "monthly_on_time_departures_by_origin": metrics.monthly_on_time_departures_by_origin,
    "route_carrier_count_by_year": metrics.route_carrier_count_by_year,
    "hourly_departure_profile": metrics.hourly_departure_profile,
    "on_time_share_by_departure_hour": metrics.on_time_share_by_departure_hour,
    "delay_summary_by_carrier": metrics.delay_summary_by_carrier,
    "delay_histogram_by_carrier": metrics.delay_histogram_by_carrier,
    "arrival_delay_quantiles_by_carrier_year": metrics.arrival_delay_quantiles_by_carrier_year,
    "worst_delay_days_by_origin": metrics.worst_delay_days_by_origin,
    "unusual_delay_days_by_origin": metrics.unusual_delay_days_by_origin,
    "rolling_28_day_on_time_by_carrier": metrics.rolling_28_day_on_time_by_carrier,
    "year_over_year_on_time_change": metrics.year_over_year_on_time_change,
    "carrier_route_entry_exit": metrics.carrier_route_entry_exit,
    "route_delay_trend": metrics.route_delay_trend,
    "parse_count_lines": countfiles.parse_count_lines,
    "quarantined_count_lines": countfiles.quarantined_count_lines,
    "merge_count_files": countfiles.merge_count_files,
    "top_keys_from_counts": countfiles.top_keys_from_counts,
    "split_count_keys": countfiles.split_count_keys,
    "top_items_per_group_from_counts": countfiles.top_items_per_group_from_counts,
    "expand_list_lines": countfiles.expand_list_lines,
    "count_list_items": countfiles.count_list_items,
    "collect_on_time_carriers_by_origin": countfiles.collect_on_time_carriers_by_origin,
    "extract_flight_fields": extraction.extract_flight_fields,
    "clean_flights": extraction.clean_flights,
    "clean_flights_for_batch": extraction.clean_flights_for_batch,
    "raw_lines_for_periods": extraction.raw_lines_for_periods,
    "read_extracted_records": extraction.read_extracted_records,
    "punctual_legs": extraction.punctual_legs,
    "punctual_legs_by_route_and_day": extraction.punctual_legs_by_route_and_day,
    "punctual_legs_between_airports": extraction.punctual_legs_between_airports,
    "top_airports": rankings.top_airports,
    "top_airports_distinct_counts": rankings.top_airports_distinct_counts,
    "top_carriers_on_time_arrival": rankings.top_carriers_on_time_arrival,
    "top_carriers_by_origin": rankings.top_carriers_by_origin,
    "top_destinations_by_origin": rankings.top_destinations_by_origin,
    "top_carriers_by_route": rankings.top_carriers_by_route,
    "rank_all_carriers_by_route": rankings.rank_all_carriers_by_route,
    "top_routes": rankings.top_routes,
    "top_carriers_distinct_counts": rankings.top_carriers_distinct_counts,
    "top_carriers_by_origin_distinct_counts": rankings.top_carriers_by_origin_distinct_counts,
    "top_carriers_by_origin_per_year": rankings.top_carriers_by_origin_per_year,
    "top_routes_per_carrier": rankings.top_routes_per_carrier,
    "airport_traffic_by_year": rankings.airport_traffic_by_year,
    "busiest_airports_per_year": rankings.busiest_airports_per_year,
    "carrier_market_share_by_origin": rankings.carrier_market_share_by_origin,
    "all_rankings_report": rankings.all_rankings_report,
}

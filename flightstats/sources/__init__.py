"""Readers and writers: Parquet tables and the delimited text forms."""

from flightstats.sources.tables import load_table, table_path
from flightstats.sources.text import (
    read_counts,
    read_flight_text,
    read_raw_text,
    read_raw_text_for_periods,
    union_batches,
    write_batch_flights,
    write_flights,
    write_ranked_report,
    write_reports_by_name,
    write_table,
    write_value_lists,
)

__all__ = [
    "load_table",
    "read_counts",
    "read_flight_text",
    "read_raw_text",
    "read_raw_text_for_periods",
    "table_path",
    "union_batches",
    "write_batch_flights",
    "write_flights",
    "write_ranked_report",
    "write_reports_by_name",
    "write_table",
    "write_value_lists",
]

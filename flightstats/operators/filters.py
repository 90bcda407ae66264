"""Row filters of the ranking and leg jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightstats.functions import as_column, is_header_value, is_valid_airport


def drop_header_rows(df: DataFrame, col: str = "airline_id") -> DataFrame:
    """Drop header lines wherever they occur, quoted or not."""
    return df.where(~is_header_value(col))


def require_present(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows in which every named column has a value."""
    return df.dropna(subset=list(cols))


def within(col: str, tolerance: float, inclusive: bool = True):
    """Band test ``-t <= c <= t`` (or strict ``-t < c < t``); null is outside.

    Written on the absolute value so the column, often a parsed text
    field, is evaluated once per test rather than once per bound.
    """
    c = F.abs(F.col(col))
    band = c <= tolerance if inclusive else c < tolerance
    return F.coalesce(band, F.lit(False))


def on_time_departures(df: DataFrame, tolerance: float = 1) -> DataFrame:
    """Keep flights with ``-t <= dep_delay <= t``; a flight five minutes early is not on time."""
    return df.where(within("dep_delay", tolerance))


def on_time_arrivals(df: DataFrame, tolerance: float = 1, inclusive: bool = True) -> DataFrame:
    """Keep flights with ``-t <= arr_delay <= t``, or the strict band when not inclusive."""
    return df.where(within("arr_delay", tolerance, inclusive))


def within_schedule(df: DataFrame, tolerance: float = 30) -> DataFrame:
    """Keep flights whose departure and arrival delays are both within ``[-t, t]``."""
    return df.where(within("dep_delay", tolerance) & within("arr_delay", tolerance))


def valid_airports(df: DataFrame, *cols: str, length: int = 3) -> DataFrame:
    """Keep rows whose named airport columns are all valid codes."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_valid_airport(as_column(c), length)
    return df.where(cond)

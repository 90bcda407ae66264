"""Column layouts and schemas shared by every job."""

from __future__ import annotations

# Raw on-time lines are split at every comma (quotes are not honoured).
# These are the zero-based token positions of the eleven flight fields,
# in the order in which the extracted records store them.
FLIGHT_FIELD_POSITIONS: tuple[tuple[str, int], ...] = (
    ("airline_id", 7),
    ("carrier", 8),
    ("flight_num", 10),
    ("flight_date", 5),
    ("origin", 11),
    ("dest", 18),
    ("dep_time", 25),
    ("dep_delay", 27),
    ("arr_time", 36),
    ("arr_delay", 38),
    ("cancelled", 41),
)

# Further raw positions used by the aircraft-level reports.
TAIL_NUMBER_POSITION = 9
SCHEDULED_DEPARTURE_POSITION = 24

# A raw data line needs at least this many comma tokens to reach the
# last flight field.
MIN_RAW_TOKENS = 42

FLIGHT_FIELDS: tuple[str, ...] = tuple(name for name, _ in FLIGHT_FIELD_POSITIONS)

# Spark type of every typed flight column; the rest are strings.
FLIGHT_TYPES: dict[str, str] = {
    "airline_id": "int",
    "carrier": "string",
    "flight_num": "string",
    "flight_date": "date",
    "origin": "string",
    "dest": "string",
    "dep_time": "string",
    "dep_delay": "double",
    "arr_time": "string",
    "arr_delay": "double",
    "cancelled": "double",
}

FLIGHTS_DDL = ", ".join(f"{name} {FLIGHT_TYPES[name]}" for name in FLIGHT_FIELDS)

# Text columns that may carry double quotes in the extracted form.
TEXT_FIELDS: tuple[str, ...] = tuple(n for n in FLIGHT_FIELDS if FLIGHT_TYPES[n] == "string")

# The marker that identifies a header line in the airline id field.
HEADER_MARKER = "AirlineID"

# Reasons a raw line is set aside, in the order they are tested.
QUARANTINE_REASONS: tuple[str, ...] = (
    "header",
    "blank",
    "short",
    "bad_date",
    "bad_airport",
    "bad_number",
)

# Kinds of key-and-count files and of value-list files.
COUNT_KINDS: tuple[str, ...] = ("airport", "origin_carrier", "route", "route_carrier")
LIST_KINDS: tuple[str, ...] = ("origin_carriers", "origin_dests", "route_carriers")

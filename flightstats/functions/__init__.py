"""Column expressions used by the cleaning and reporting operators.

Every helper takes and returns a ``Column`` built from Spark's own
functions, so the expressions stay inside whole-stage code generation.
"""

from flightstats.functions.fields import (
    BLANK_PATTERN,
    as_column,
    blank_to_null,
    clean_text,
    clock_hour,
    is_header_value,
    is_valid_airport,
    label,
    missing_to_null,
    parse_date,
    parse_decimal,
    parse_int,
    unquote,
    usable_decimal,
)

__all__ = [
    "BLANK_PATTERN",
    "as_column",
    "blank_to_null",
    "clean_text",
    "clock_hour",
    "is_header_value",
    "is_valid_airport",
    "label",
    "missing_to_null",
    "parse_date",
    "parse_decimal",
    "parse_int",
    "unquote",
    "usable_decimal",
]

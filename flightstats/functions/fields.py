"""Field-level rules for on-time records.

The rules, in the order they apply to one text field:

1. *Missing*: null, empty, made only of characters U+0000..U+0020, or the
   exact text ``null``.  The test runs before unquoting, so ``""`` is an
   empty string, not a missing value.
2. *Unquote*: a value that starts or ends with ``"`` loses every ``"``;
   other values stay as written (no trimming).
3. *Typing*: decimals must match ``-?[0-9]+(\\.[0-9]+)?`` in full, integers
   ``-?[0-9]+`` and dates ``yyyy-MM-dd``; anything else becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightstats.schema import HEADER_MARKER

# Whole-string patterns.  \A and \z anchor at the true ends of the text;
# "$" would also match before a final line break.
BLANK_PATTERN = r"\A[\x00-\x20]*\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
CLOCK_PATTERN = r"\A([01][0-9]|2[0-4])[0-5][0-9]\z"
NULL_TEXT = "null"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for empty text or text made only of characters U+0000..U+0020.

    Only text whose first character is in that range can be blank, so a
    byte comparison of the first character screens values before the
    pattern runs.
    """
    c = as_column(c)
    return (F.substring(c, 1, 1) <= F.lit(" ")) & c.rlike(BLANK_PATTERN)


def blank_to_null(c: Column | str) -> Column:
    """Null for null, empty or blank (U+0000..U+0020 only) text; else the text."""
    c = as_column(c)
    return F.when(~is_blank(c), c)


def missing_to_null(c: Column | str) -> Column:
    """Like :func:`blank_to_null`, and the exact text ``null`` is missing too."""
    c = as_column(c)
    return F.when(~is_blank(c) & (c != F.lit(NULL_TEXT)), c)


def _is_quoted(c: Column) -> Column:
    return c.startswith('"') | c.endswith('"')


def unquote(c: Column | str) -> Column:
    """Drop every double quote of a value that starts or ends with one."""
    c = as_column(c)
    return F.when(_is_quoted(c), F.translate(c, '"', "")).otherwise(c)


def clean_text(c: Column | str) -> Column:
    """A text field as the typed table keeps it: missing to null, then unquoted.

    Written as one CASE over the stored text so the blank test runs once
    per value.
    """
    c = as_column(c)
    return (
        F.when(is_blank(c) | (c == F.lit(NULL_TEXT)), F.lit(None).cast("string"))
        .when(_is_quoted(c), F.translate(c, '"', ""))
        .otherwise(c)
    )


def usable_decimal(text: Column) -> Column:
    """True when cleaned text is a plain signed decimal."""
    return text.rlike(DECIMAL_PATTERN)


# The typed parsers below take the stored text.  Blank and ``null`` texts
# never match the number and date patterns, so the missing test is implied
# and only unquoting is needed before matching.

def parse_decimal(c: Column | str) -> Column:
    """Stored text to double when it is a plain signed decimal, else null.

    The pattern guard matters: a bare cast would accept ``+1``, ``1e0``,
    ``.5``, ``1.``, ``NaN`` and padded numbers.
    """
    u = unquote(c)
    return F.when(u.rlike(DECIMAL_PATTERN), u.try_cast("double"))


def parse_int(c: Column | str) -> Column:
    """Stored text to int when it is a signed integer that fits, else null."""
    u = unquote(c)
    return F.when(u.rlike(INTEGER_PATTERN), u.try_cast("int"))


def parse_date(c: Column | str) -> Column:
    """Stored text to date when it is a valid calendar date ``yyyy-MM-dd``."""
    u = unquote(c)
    # With the pattern guard a date cast is exact: it rejects impossible
    # calendar dates such as 2008-02-30 and is cheaper than a formatter.
    return F.when(u.rlike(DATE_PATTERN), u.try_cast("date"))


def is_header_value(airline_id: Column | str) -> Column:
    """True for header lines, judged on the stored airline id field.

    The field is unquoted first; a missing value can never contain the
    marker, so no missing test is needed.
    """
    return F.coalesce(unquote(airline_id).contains(HEADER_MARKER), F.lit(False))


def is_valid_airport(code: Column | str, length: int = 3) -> Column:
    """True for a cleaned, non-missing airport code of exactly ``length`` characters.

    Case is kept, so ``abc`` and ``ABC`` are different airports.
    """
    code = as_column(code)
    return F.coalesce(F.length(code) == length, F.lit(False))


def clock_hour(c: Column | str) -> Column:
    """Hour of an ``HHmm`` clock time (``00``..``24`` and ``00``..``59``).

    ``24`` is midnight and maps to hour 0; other text gives null.
    """
    text = as_column(c)
    return F.when(text.rlike(CLOCK_PATTERN), F.substring(text, 1, 2).cast("int") % 24)


def label(*parts: Column | str, sep: str = "-") -> Column:
    """Join parts with ``sep``, spelling a missing part ``null``."""
    cols = [F.coalesce(as_column(p), F.lit(NULL_TEXT)) for p in parts]
    return F.concat_ws(sep, *cols)

"""Parsing the tab-separated count and value-list files that chained jobs exchange."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNT_PATTERN = r"\A[0-9]+\z"


def folder_kind(file_name: Column, area: str) -> Column:
    """The folder name right after ``<area>/`` in a path such as ``…/counts/route/part-0``."""
    return F.regexp_extract(file_name, rf"(?:\A|/){area}/([^/]+)/[^/]*\z", 1)


def parse_count_text(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``key``, ``flights`` and ``valid`` to ``key<TAB>count`` lines.

    A line is valid when it holds exactly one tab, a non-empty key before
    it, and only the digits 0-9 after it, fitting a bigint.  Blank lines,
    a space instead of the tab, a third field and counts such as ``12a``,
    ``1.5``, ``-3``, `` 7`` or an empty count are invalid.
    """
    parts = F.split(F.col(line), "\t", -1)
    count_text = F.get(parts, 1)
    flights = F.when(count_text.rlike(COUNT_PATTERN), count_text.try_cast("bigint"))
    key = F.get(parts, 0)
    valid = F.coalesce(
        (F.size(parts) == 2) & (F.length(key) > 0) & flights.isNotNull(), F.lit(False)
    )
    return df.withColumn("key", key).withColumn("flights", flights).withColumn("valid", valid)


def split_key(kind: Column, key: Column) -> tuple[Column, Column, Column]:
    """Origin, destination and carrier parts of a composite count key.

    The origin is the text before the first ``-`` (the whole key without
    one).  The rest is the carrier for ``origin_carrier``, the destination
    for ``route``, and for ``route_carrier`` it splits at its first ``--``
    into destination and carrier.  Parts a kind lacks are null; a part
    spelled ``null`` stays text.
    """
    dash = F.instr(key, "-")
    origin = F.when(dash > 0, F.substring_index(key, "-", 1)).otherwise(key)
    rest = F.when(dash > 0, key.substr(dash + 1, F.length(key)))
    double = F.instr(rest, "--")
    rc_dest = F.when(double > 0, rest.substr(F.lit(1), double - 1)).otherwise(rest)
    rc_carrier = F.when(double > 0, rest.substr(double + 2, F.length(rest)))
    dest = (
        F.when(kind == "route", rest)
        .when(kind == "route_carrier", rc_dest)
    )
    carrier = (
        F.when(kind == "origin_carrier", rest)
        .when(kind == "route_carrier", rc_carrier)
    )
    return origin, dest, carrier


def has_null_part(key: Column) -> Column:
    """True when a part of the key, split at ``-`` (and so at ``--``), is the text ``null``."""
    return F.array_contains(F.split(key, "-", -1), "null")


def split_list_line(df: DataFrame, line: str = "line") -> DataFrame:
    """Split ``key<TAB>v1,v2,`` lines into ``key`` and the list of values.

    Lines without a tab are dropped.  The list splits at every comma; a
    single empty token at its end (left by the final comma) is dropped, so
    an empty list has no values while other empty tokens are kept.
    """
    tab = F.instr(F.col(line), "\t")
    with_tab = df.where(tab > 0)
    key = F.col(line).substr(F.lit(1), tab - 1)
    body = F.col(line).substr(tab + 1, F.length(line))
    tokens = F.split(body, ",", -1)
    values = F.when(F.element_at(tokens, -1) == "", F.slice(tokens, 1, F.size(tokens) - 1)).otherwise(tokens)
    return with_tab.withColumn("key", key).withColumn("values", values)

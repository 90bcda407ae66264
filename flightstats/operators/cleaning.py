"""From raw comma-split lines to extracted fields and typed flights."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightstats.functions import (
    blank_to_null,
    clean_text,
    is_header_value,
    label,
    parse_date,
    parse_decimal,
    parse_int,
    unquote,
)
from flightstats.schema import FLIGHT_FIELD_POSITIONS, FLIGHT_FIELDS, FLIGHT_TYPES


def split_tokens(df: DataFrame, line: str = "line", out: str = "tokens") -> DataFrame:
    """Add the comma tokens of a line, keeping every empty token.

    ``a,b,`` gives three tokens and an empty line one empty token.
    """
    return df.withColumn(out, F.split(F.col(line), ",", -1))


def project_positions(df: DataFrame, layout: Sequence[tuple[str, int]] = FLIGHT_FIELD_POSITIONS,
                      tokens: str = "tokens", keep: Iterable[str] = ()) -> DataFrame:
    """Pick, order and name tokens by position; a position past the end is null."""
    return df.select(*keep, *[F.get(F.col(tokens), pos).alias(name) for name, pos in layout])


def normalize_missing(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Null out empty and blank values; other values stay untrimmed."""
    cols = set(cols)
    return df.select(*[blank_to_null(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def strip_quotes(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Unquote values that start or end with a double quote."""
    cols = set(cols)
    return df.select(*[unquote(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def coerce_numeric(df: DataFrame, cols: Iterable[str], kind: str = "double") -> DataFrame:
    """Convert text columns to numbers when they are plain signed decimals (or integers), else null."""
    cols = set(cols)
    parse = parse_int if kind == "int" else parse_decimal
    return df.select(*[parse(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def with_label(df: DataFrame, name: str, cols: Sequence[str], sep: str = "-") -> DataFrame:
    """Add a route, flight or route-and-carrier label; a missing part is spelled ``null``."""
    return df.withColumn(name, label(*cols, sep=sep))


def split_label(df: DataFrame, col: str, into: Sequence[str], sep: str = "-") -> DataFrame:
    """Split a composite label at ``sep`` into the named columns (the last takes the rest)."""
    c = F.col(col)
    rest = c
    out = df
    for i, name in enumerate(into):
        if i == len(into) - 1:
            out = out.withColumn(name, rest)
            break
        pos = F.instr(rest, sep)
        out = out.withColumn(name, F.when(pos > 0, rest.substr(F.lit(1), pos - 1)).otherwise(rest))
        rest = F.when(pos > 0, rest.substr(pos + len(sep), F.length(rest)))
    return out


def extract_fields(raw: DataFrame, line: str = "line", keep: Iterable[str] = ("file_id", "line_no"),
                   layout: Sequence[tuple[str, int]] = FLIGHT_FIELD_POSITIONS) -> DataFrame:
    """Narrow raw lines to the flight fields by position.

    Each field is the token text unchanged (quotes and spaces kept), or null
    when the token is absent, empty or blank.  The text ``null`` stays text,
    header lines survive and shifted lines are taken as they are.
    """
    keep = list(keep)
    tokens = raw.select(*keep, F.split(F.col(line), ",", -1).alias("tokens"))
    fields = project_positions(tokens, layout, keep=keep)
    return normalize_missing(fields, [name for name, _ in layout])


def record_tokens_to_fields(lines: DataFrame, line: str = "line",
                            keep: Iterable[str] = ()) -> DataFrame:
    """Eleven-field record lines (comma separated, in stored order) to string columns."""
    layout = [(name, i) for i, name in enumerate(FLIGHT_FIELDS)]
    keep = list(keep)
    tokens = lines.select(*keep, F.split(F.col(line), ",", -1).alias("tokens"))
    return project_positions(tokens, layout, keep=keep)


def typed_field(name: str, stored: str | None = None) -> F.Column:
    """One stored text field cleaned and typed by the flights schema."""
    stored = stored or name
    kind = FLIGHT_TYPES[name]
    if kind == "int":
        return parse_int(stored)
    if kind == "double":
        return parse_decimal(stored)
    if kind == "date":
        return parse_date(stored)
    return clean_text(stored)


def clean_records(fields: DataFrame, keep: Iterable[str] | None = None,
                  extra_text: Iterable[str] = ()) -> DataFrame:
    """Typed flights from the eleven string fields.

    Header rows (whose airline id contains the header marker) are dropped
    wherever they occur.  Each field becomes null when missing, is unquoted
    and is then typed; unusable values become null and never fail the job.
    ``extra_text`` names further text columns to clean the same way.
    """
    if keep is None:
        keep = [c for c in fields.columns if c not in FLIGHT_FIELDS and c not in set(extra_text)]
    keep = list(keep)
    extra_text = list(extra_text)
    non_header = fields.where(~is_header_value("airline_id"))
    return non_header.select(
        *keep,
        *[typed_field(name).alias(name) for name in FLIGHT_FIELDS],
        *[clean_text(c).alias(c) for c in extra_text],
    )


def settle(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Compute the named columns once per row before later steps use them.

    Catalyst inlines a projected expression into every filter and
    projection that refers to it, so a cleaned field used by several
    conditions (a date feeding year, month and weekday, say) would be
    parsed several times per row.  A one-element ``explode`` is a boundary
    that filters and projections are not pushed through: the fields are
    computed once and then read.  Only the named columns pass, so column
    pruning still reaches the scan.
    """
    cols = list(cols) if cols is not None else df.columns
    return df.select(F.explode(F.array(F.struct(*cols))).alias("_row")).select("_row.*")

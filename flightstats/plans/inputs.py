"""The typed inputs shared by the jobs: clean flights of the stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.operators.cleaning import clean_records, project_positions, settle
from flightstats.schema import FLIGHT_FIELD_POSITIONS
from flightstats.sources.tables import load_table


def extract_records(spark: SparkSession, source: str) -> DataFrame:
    """The extracted eleven-field records as stored, all text."""
    return load_table(spark, source, "ontime_extract")


def clean_extract(spark: SparkSession, source: str, keep: Sequence[str] = (),
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Clean flights of the extracted records: headers dropped, fields typed.

    Quoted and cleaned spellings read alike.  Only the columns a job uses
    are read from storage.  With ``columns`` only those fields are returned,
    each computed once per row (see ``settle``), which pays off when a job
    derives several values from one field.
    """
    flights = clean_records(load_table(spark, source, "ontime_extract"), keep=list(keep))
    if columns is not None:
        flights = settle(flights, [*keep, *columns])
    return flights


def raw_fields(raw: DataFrame, extra: Iterable[tuple[str, int]] = (),
               keep: Sequence[str] = ("file_id", "line_no")) -> DataFrame:
    """Raw lines narrowed to the flight fields (plus ``extra`` positions), as text.

    The split is produced by a one-row ``explode``: Catalyst cannot push a
    filter or merge a projection through it, so each line is split once,
    instead of once for every field a pushed-down condition mentions.
    """
    tokens = raw.select(*keep, F.explode(F.array(F.split(F.col("line"), ",", -1))).alias("tokens"))
    return project_positions(tokens, [*FLIGHT_FIELD_POSITIONS, *extra], keep=keep)


def clean_raw_lines(raw: DataFrame, extra: Iterable[tuple[str, int]] = (),
                    keep: Sequence[str] = ("file_id", "line_no")) -> DataFrame:
    """Clean flights of raw lines: one row per non-header line, typed."""
    extra = list(extra)
    fields = raw_fields(raw, extra, keep)
    return clean_records(fields, keep=list(keep), extra_text=[name for name, _ in extra])


def clean_raw(spark: SparkSession, source: str, extra: Iterable[tuple[str, int]] = ()) -> DataFrame:
    """Clean flights of the stored raw lines, with file id and line number."""
    return clean_raw_lines(load_table(spark, source, "ontime_raw"), extra)

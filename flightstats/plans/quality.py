"""Data-quality jobs: reports on raw and extracted files, quarantine, deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightstats.functions import (
    BLANK_PATTERN,
    clean_text,
    is_header_value,
    is_valid_airport,
    parse_date,
    parse_decimal,
)
from flightstats.operators.aggregates import partitions_for, sum_by_record
from flightstats.operators.joins import join_small
from flightstats.operators.persist import materialize
from flightstats.plans.inputs import clean_extract, clean_raw, clean_raw_lines, raw_fields
from flightstats.schema import (
    FLIGHT_FIELDS,
    MIN_RAW_TOKENS,
    SCHEDULED_DEPARTURE_POSITION,
    TAIL_NUMBER_POSITION,
)
from flightstats.session import fresh_work_dir
from flightstats.sources.tables import load_table, most_rows
from flightstats.sources.versions import next_version_path


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def _present_but_unusable(col: str) -> Column:
    """Not missing, yet not a usable decimal."""
    return _flag(clean_text(col).isNotNull() & parse_decimal(col).isNull())


def _raw_line_checks(raw: DataFrame) -> DataFrame:
    """Raw lines with their fields and the flags behind every quarantine reason."""
    fields = raw_fields(raw, keep=["file_id", "line_no", "line"])
    line = F.col("line")
    tokens = F.size(F.split(line, ",", -1))
    return fields.select(
        "file_id",
        "line_no",
        "line",
        is_header_value("airline_id").alias("is_header"),
        _flag(line.rlike(BLANK_PATTERN)).alias("is_blank"),
        (tokens < MIN_RAW_TOKENS).alias("is_short"),
        parse_date("flight_date").isNull().alias("bad_date"),
        (~(is_valid_airport(clean_text("origin")) & is_valid_airport(clean_text("dest")))).alias("bad_airport"),
        (_present_but_unusable("dep_delay") | _present_but_unusable("arr_delay")
         | _present_but_unusable("cancelled")).alias("bad_number"),
    )


def quarantine_reason(checks: DataFrame) -> Column:
    """The first reason that applies, in the fixed order of the reason vocabulary."""
    return (
        F.when(F.col("is_header"), "header")
        .when(F.col("is_blank"), "blank")
        .when(F.col("is_short"), "short")
        .when(F.col("bad_date"), "bad_date")
        .when(F.col("bad_airport"), "bad_airport")
        .when(F.col("bad_number"), "bad_number")
    )


def quarantine_lines(raw: DataFrame) -> DataFrame:
    """Raw lines that cannot yield a usable flight, with the first reason that applies."""
    checks = _raw_line_checks(raw)
    reasoned = checks.select("file_id", "line_no", quarantine_reason(checks).alias("reason"), "line")
    return reasoned.where(F.col("reason").isNotNull())


def quarantine_raw_lines(spark: SparkSession, source: str) -> DataFrame:
    """Every stored raw line that cannot yield a usable flight, with its reason."""
    return quarantine_lines(load_table(spark, source, "ontime_raw"))


def raw_file_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Per raw file: lines, header, blank and short lines, and extra copies of lines.

    Lines are first grouped per (file, hash of the line), which both counts the
    distinct lines and combines repeats before the per-file totals; the
    lines themselves are not shuffled.
    """
    checks = _raw_line_checks(load_table(spark, source, "ontime_raw"))
    short = ~F.col("is_header") & ~F.col("is_blank") & F.col("is_short")
    per_text = checks.groupBy("file_id", F.sha2("line", 256).alias("text")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_header")).alias("header"),
        F.count_if(~F.col("is_header") & F.col("is_blank")).alias("blank"),
        F.count_if(short).alias("short"),
    )
    per_file = per_text.groupBy("file_id").agg(
        F.sum("n").alias("lines"),
        F.sum("header").alias("header_lines"),
        F.sum("blank").alias("blank_lines"),
        F.sum("short").alias("short_lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
    )
    return per_file.select(
        "file_id",
        *[F.col(c).cast("bigint").alias(c) for c in ("lines", "header_lines", "blank_lines", "short_lines")],
        (F.col("lines") - F.col("distinct_lines")).cast("bigint").alias("extra_copies"),
    )


def validate_extract_records(spark: SparkSession, source: str) -> DataFrame:
    """Per extracted file: rows, header rows, and rows with bad airports, delays, dates or quotes."""
    records = load_table(spark, source, "ontime_extract")
    header = is_header_value("airline_id")
    body = ~header
    bad_airport = ~(is_valid_airport(clean_text("origin")) & is_valid_airport(clean_text("dest")))
    bad_delay = _present_but_unusable("dep_delay") | _present_but_unusable("arr_delay")
    bad_date = _flag(clean_text("flight_date").isNotNull() & parse_date("flight_date").isNull())
    quoted = F.lit(False)
    for c in FLIGHT_FIELDS:
        quoted = quoted | _flag(F.col(c).startswith('"') | F.col(c).endswith('"'))
    return records.groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(header).alias("header_rows"),
        F.count_if(body & bad_airport).alias("bad_airport_rows"),
        F.count_if(body & bad_delay).alias("bad_delay_rows"),
        F.count_if(body & bad_date).alias("bad_date_rows"),
        F.count_if(body & quoted).alias("quoted_rows"),
    )


def dedupe_extracted_records(spark: SparkSession, source: str) -> DataFrame:
    """One row per distinct typed record (null equal to null) with its number of copies.

    Quoted and cleaned spellings, and the text ``null`` versus a real null,
    collapse because they read alike.
    """
    flights = clean_extract(spark, source).withColumn("copies", F.lit(1))
    return sum_by_record(flights, FLIGHT_FIELDS, ["copies"], load_table(spark, source, "ontime_extract").count())


def carrier_code_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """(carrier, airline id) pairs where either side maps to more than one of the other."""
    flights = clean_extract(spark, source).where(
        F.col("carrier").isNotNull() & F.col("airline_id").isNotNull()
    )
    pairs = flights.groupBy("carrier", "airline_id").agg(F.count(F.lit(1)).alias("flights"))
    # Windows over the aggregated pairs: each partition holds one carrier's
    # (or one id's) distinct pairs, never its flights.
    marked = pairs.select(
        "carrier", "airline_id", "flights",
        F.count(F.lit(1)).over(Window.partitionBy("carrier")).alias("_ids"),
        F.count(F.lit(1)).over(Window.partitionBy("airline_id")).alias("_carriers"),
    )
    return marked.where((F.col("_ids") > 1) | (F.col("_carriers") > 1)).select("carrier", "airline_id", "flights")


def late_rows_by_file(spark: SparkSession, source: str) -> DataFrame:
    """Per delivered file: dated flights, and those before or after the month it reports.

    Flights are counted per (file, month) first, so the join with the
    manifest sees a handful of rows per file.
    """
    files = load_table(spark, source, "ontime_files")
    flights = clean_raw(spark, source).where(F.col("flight_date").isNotNull())
    per_month = flights.groupBy("file_id", F.trunc("flight_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    period = F.make_date("period_year", "period_month", F.lit(1))
    joined = join_small(per_month, files.select("file_id", period.alias("period")), "file_id")
    per_file = joined.groupBy("file_id").agg(
        F.sum("n").alias("flights"),
        F.sum(F.when(F.col("month") < F.col("period"), F.col("n")).otherwise(0)).alias("late"),
        F.sum(F.when(F.col("month") > F.col("period"), F.col("n")).otherwise(0)).alias("early"),
    )
    result = files.select("file_id", "file_name").join(per_file, "file_id", "left")
    return result.select(
        "file_id", "file_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("flights", "late", "early")],
    )


def _not_cancelled() -> Column:
    return ~F.coalesce(F.col("cancelled") == 1, F.lit(False))


def flight_number_daily_legs(spark: SparkSession, source: str) -> DataFrame:
    """Each flight number's legs of a day as an ordered list of routes.

    Identical legs are counted before the shuffle; the list is spelled out
    from (leg, count) pairs sorted by departure time (missing last), origin
    and destination.
    """
    flights = clean_extract(
        spark, source, columns=["carrier", "flight_num", "flight_date", "origin", "dest", "dep_time", "cancelled"]
    ).where(
        F.col("carrier").isNotNull() & F.col("flight_num").isNotNull() & F.col("flight_date").isNotNull()
        & is_valid_airport("origin") & is_valid_airport("dest") & _not_cancelled()
    )
    keys = ["carrier", "flight_num", "flight_date"]
    per_leg = flights.groupBy(*keys, "dep_time", "origin", "dest").agg(F.count(F.lit(1)).alias("n"))
    entry = F.struct(
        F.col("dep_time").isNull().alias("late"), "dep_time", "origin", "dest", "n"
    )
    grouped = per_leg.groupBy(*keys).agg(
        F.sort_array(F.collect_list(entry)).alias("_legs"), F.sum("n").alias("legs")
    )
    stops = F.flatten(F.transform(
        "_legs", lambda x: F.array_repeat(F.concat_ws("-", x["origin"], x["dest"]), x["n"].cast("int"))
    ))
    return grouped.select(*keys, F.col("legs").cast("bigint").alias("legs"), stops.alias("stops"))


def aircraft_daily_rotations(spark: SparkSession, source: str) -> DataFrame:
    """Per tail number and day: legs flown, first origin and last destination.

    The first and last legs are the minimum and maximum of an ordering
    struct, which aggregates partially like any other min or max.
    """
    flights = clean_raw(spark, source, extra=[("tail", TAIL_NUMBER_POSITION),
                                              ("crs_dep", SCHEDULED_DEPARTURE_POSITION)])
    counted = flights.where(
        F.col("tail").isNotNull() & F.col("flight_date").isNotNull()
        & is_valid_airport("origin") & is_valid_airport("dest") & _not_cancelled()
    )
    order = F.struct(
        F.col("crs_dep").isNull().alias("late"), "crs_dep", "origin", "dest", "file_id", "line_no"
    )
    return counted.groupBy("tail", "flight_date").agg(
        F.count(F.lit(1)).alias("legs"),
        F.min(order)["origin"].alias("first_origin"),
        F.max(order)["dest"].alias("last_dest"),
    )




# --- Raw files against extracted records -------------------------------------

def record_copies(raw: DataFrame, extracted: DataFrame, rows: int) -> DataFrame:
    """Each distinct typed record with its number of copies on both sides, which have about ``rows`` rows."""
    sides = [df.select(*FLIGHT_FIELDS, F.lit(own).alias("raw_copies"), F.lit(1 - own).alias("extract_copies"))
             for df, own in ((raw, 1), (extracted, 0))]
    return sum_by_record(sides[0].unionByName(sides[1]), FLIGHT_FIELDS, ["raw_copies", "extract_copies"], rows)


def extraction_reconciliation(spark: SparkSession, source: str, differences: str | None = None) -> DataFrame:
    """Per month, how many raw flights the extracted files hold, miss or have too many.

    A line stored twice in a raw file counts once.  Records whose numbers of
    copies differ are written, with both numbers, as a new version below
    ``differences``; without it, below the session's checkpoint folder.
    The compared records are cached only until both results are written.
    """
    lines = load_table(spark, source, "ontime_raw")
    stored = most_rows(spark, source, "ontime_raw")
    once = lines.repartition(partitions_for(stored), "file_id", "line_no").dropDuplicates(["file_id", "line_no"])
    rows = stored + most_rows(spark, source, "ontime_extract")
    copies = record_copies(clean_raw_lines(once), clean_extract(spark, source), rows).persist()
    path = next_version_path(spark, differences or fresh_work_dir(spark, "record-differences"))
    copies.where("raw_copies != extract_copies").write.parquet(path)
    matched = F.sum(F.least("raw_copies", "extract_copies"))
    monthly = materialize(copies.groupBy(F.trunc("flight_date", "month").alias("month")).agg(
        F.sum("raw_copies").alias("raw_records"), F.sum("extract_copies").alias("extract_records"), matched.alias("matched"),
        (F.sum("raw_copies") - matched).alias("missing"), (F.sum("extract_copies") - matched).alias("extra")), reliable=True)
    copies.unpersist()
    return monthly

"""Streaming jobs over the stored tables.

Each ``start_*`` function starts a query writing Parquet into ``output``
with its checkpoint in ``checkpoint`` and returns the running query; a
restart with the same two folders resumes where the last run stopped.
The functions named after the jobs run a stream over everything available
(``availableNow``) into a fresh folder below the session's checkpoint
folder and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightstats.functions import is_valid_airport
from flightstats.operators.aggregates import airport_movements
from flightstats.operators.cleaning import clean_records
from flightstats.operators.filters import within
from flightstats.operators.joins import join_small
from flightstats.operators.ranking import top_k
from flightstats.plans.inputs import clean_raw_lines
from flightstats.plans.journeys import clock_minutes
from flightstats.plans.quality import quarantine_lines
from flightstats.session import fresh_work_dir
from flightstats.sources.tables import load_table
from flightstats.sources.versions import latest_version_path, next_version_path, numbered_children
from flightstats.streaming.sources import stream_table
from flightstats.streaming.state import latest_totals, running_daily_totals, running_runs, running_totals

SECONDS_PER_DAY = 86_400


def _start(df: DataFrame, output: str, checkpoint: str, available_now: bool = True,
           processing_time: str | None = None) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if "written_on" in df.columns:
        writer = writer.partitionBy("written_on")
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _run_to_end(spark: SparkSession, stream: DataFrame, purpose: str) -> DataFrame:
    """Run ``stream`` over all available input into a fresh folder and read what it wrote."""
    folder = fresh_work_dir(spark, purpose)
    query = _start(stream, f"{folder}/output", f"{folder}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{folder}/output")


# --- Stream definitions (stream in, stream out) ----------------------------

def clean_flights_stream(raw: DataFrame) -> DataFrame:
    """Typed flights of streamed raw lines; each row is cleaned on its own."""
    return clean_raw_lines(raw)


def quarantine_stream(raw: DataFrame) -> DataFrame:
    """Unusable streamed raw lines with the first reason that applies."""
    return quarantine_lines(raw)


def on_time_counts_stream(records: DataFrame, tolerance: float = 1) -> DataFrame:
    """Changed on-time departure totals per (origin, carrier) after each micro-batch."""
    flights = clean_records(records, keep=[]).where(
        F.col("origin").isNotNull() & F.col("carrier").isNotNull() & within("dep_delay", tolerance)
    )
    return running_totals(flights.withColumn("flights", F.lit(1)), ["origin", "carrier"], sums=["flights"])


def airport_movement_totals_stream(records: DataFrame) -> DataFrame:
    """Changed movement totals per valid airport after each micro-batch."""
    moves = airport_movements(clean_records(records, keep=[]))
    return running_totals(moves.withColumn("flights", F.lit(1)), ["airport"], sums=["flights"])


def late_file_stream(files: DataFrame, grace_days: int = 60) -> DataFrame:
    """Changed per-month file counts, late-file counts and latest receipt after each micro-batch.

    A file is late when it is received more than ``grace_days`` after the
    first day of the month following the one it reports (midnight UTC).
    """
    next_month = F.add_months(F.make_date("period_year", "period_month", F.lit(1)), 1)
    deadline_us = (F.unix_date(next_month) + grace_days).cast("long") * SECONDS_PER_DAY * 1_000_000
    received_us = F.unix_micros("received_at")
    marked = files.select(
        "period_year", "period_month",
        F.lit(1).alias("files"),
        (received_us > deadline_us).cast("int").alias("late_files"),
        received_us.alias("last_received"),
    )
    return running_totals(marked, ["period_year", "period_month"], sums=["files", "late_files"],
                          maxes=["last_received"])


def daily_on_time_stream(raw: DataFrame, tolerance: float = 1) -> DataFrame:
    """Changed daily arrival and on-time arrival totals per carrier and file after each micro-batch.

    Whether a file came too late is decided when the totals are read, by the
    manifest as it is then (see ``daily_totals_from_changes``), so files that
    are delivered and listed after the start count as well.
    """
    kept = clean_raw_lines(raw).where(
        F.col("carrier").isNotNull() & F.col("flight_date").isNotNull() & F.col("arr_delay").isNotNull()
    )
    counted = kept.select("carrier", "file_id", "flight_date", F.lit(1).alias("flights"),
                          within("arr_delay", tolerance).cast("int").alias("on_time"))
    return running_daily_totals(counted, ["carrier", "file_id"], "flight_date", sums=["flights", "on_time"])


def daily_totals_from_changes(changes: DataFrame, files: DataFrame, max_days_late: int = 90) -> DataFrame:
    """Current daily totals per carrier from the change table of ``daily_on_time_stream``.

    Flights of unlisted files, and of files received more than
    ``max_days_late`` days after midnight UTC of the flight date, are left out.
    """
    totals = latest_totals(changes, ["carrier", "file_id", "flight_date"])
    listed = join_small(totals, files.select("file_id", F.unix_micros("received_at").alias("received_us")), "file_id")
    limit_us = (F.unix_date("flight_date") + max_days_late).cast("long") * SECONDS_PER_DAY * 1_000_000
    return listed.where(F.col("received_us") <= limit_us).groupBy("carrier", "flight_date").agg(
        F.sum("flights").alias("flights"), F.sum("on_time").alias("on_time"))


def late_departure_runs_stream(raw: DataFrame, least_delay: float = 15, gap_minutes: int = 120) -> DataFrame:
    """Runs of late departures per origin, file and day after each micro-batch.

    A run joins departures that left at most ``gap_minutes`` apart.  Files and
    days are kept apart until the runs are read (see
    ``sessions_from_changes``), because only then is it known which rows came
    too late.
    """
    flights = clean_raw_lines(raw, [("crs_dep", 24)]).where(
        is_valid_airport("origin") & F.col("flight_date").isNotNull() & (F.col("dep_delay") >= least_delay)
        & ~F.coalesce(F.col("cancelled") == 1, F.lit(False)))
    left = (F.unix_date("flight_date") * SECONDS_PER_DAY + clock_minutes("crs_dep") * 60).cast("long") * 1_000_000
    late = flights.select("origin", "file_id", F.unix_date("flight_date").cast("long").alias("day"),
                          (left + F.round(F.col("dep_delay") * 60_000_000).cast("long")).alias("at"), "dep_delay")
    return running_runs(late.where("at is not null"), "origin", "file_id", "day", "at", "dep_delay", gap_minutes * 60_000_000)


def sessions_from_changes(changes: DataFrame, files: DataFrame, max_days_late: int = 90, gap_minutes: int = 120) -> DataFrame:
    """Current sessions of late departures per origin, from the change table of ``late_departure_runs_stream``.

    Runs of unlisted files, and of days more than ``max_days_late`` days before
    their file was received, are left out.  The others are joined where they
    meet; a window sees runs, not departures.
    """
    newest = changes.groupBy("origin", "file_id").agg(F.max("seq").alias("seq"))
    runs = join_small(changes.join(newest, ["origin", "file_id", "seq"]),
                      files.select("file_id", F.unix_micros("received_at").alias("received")), "file_id")
    runs = runs.where(F.col("received") <= (F.col("day") + max_days_late) * SECONDS_PER_DAY * 1_000_000)
    in_order = Window.partitionBy("origin").orderBy("started", "ended")
    before = F.max("ended").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("started") - before > gap_minutes * 60_000_000, F.lit(True))
    numbered = runs.withColumn("opens", apart.cast("int")).withColumn("session", F.sum("opens").over(
        in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("origin", "session").agg(
        F.timestamp_micros(F.min("started")).alias("started_at"), F.timestamp_micros(F.max("ended")).alias("ended_at"),
        F.sum("departures").alias("departures"), F.max("max_delay").alias("max_delay")).drop("session")


# --- Starting the streams over stored tables -------------------------------

def start_clean_flights(spark: SparkSession, source: str, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    raw = stream_table(spark, source, "ontime_raw", max_files_per_trigger)
    return _start(clean_flights_stream(raw), output, checkpoint, **trigger)


def start_quarantine(spark: SparkSession, source: str, output: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    raw = stream_table(spark, source, "ontime_raw", max_files_per_trigger)
    return _start(quarantine_stream(raw), output, checkpoint, **trigger)


def start_on_time_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """On-time departure totals; read them with ``latest_totals(changes, ["origin", "carrier"])``."""
    records = stream_table(spark, source, "ontime_extract", max_files_per_trigger)
    return _start(on_time_counts_stream(records), output, checkpoint, **trigger)


def start_airport_movements(spark: SparkSession, source: str, output: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Airport movement totals; rank them with ``ranked_airports_from_changes(changes)``."""
    records = stream_table(spark, source, "ontime_extract", max_files_per_trigger)
    return _start(airport_movement_totals_stream(records), output, checkpoint, **trigger)


def start_late_file_monitor(spark: SparkSession, source: str, output: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """File counts per reported month; read them with ``late_files_from_changes(changes)``."""
    files = stream_table(spark, source, "ontime_files", max_files_per_trigger)
    return _start(late_file_stream(files), output, checkpoint, **trigger)


def start_daily_on_time(spark: SparkSession, source: str, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Daily totals per carrier and file; read them with ``daily_totals_from_changes(changes, files)``."""
    raw = stream_table(spark, source, "ontime_raw", max_files_per_trigger)
    return _start(daily_on_time_stream(raw), output, checkpoint, **trigger)


def start_late_departure_runs(spark: SparkSession, source: str, output: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Runs of late departures; read them with ``sessions_from_changes(changes, files)``."""
    raw = stream_table(spark, source, "ontime_raw", max_files_per_trigger)
    return _start(late_departure_runs_stream(raw), output, checkpoint, **trigger)


# --- Jobs: run the stream over everything available ------------------------

def streaming_clean_flights(spark: SparkSession, source: str) -> DataFrame:
    """The typed flights table produced by a stream over the raw lines."""
    return _run_to_end(spark, clean_flights_stream(stream_table(spark, source, "ontime_raw")), "stream-clean")


def streaming_quarantine_raw_lines(spark: SparkSession, source: str) -> DataFrame:
    """The quarantine table produced by a stream over the raw lines."""
    return _run_to_end(spark, quarantine_stream(stream_table(spark, source, "ontime_raw")), "stream-quarantine")


def streaming_on_time_counts_by_origin_carrier(spark: SparkSession, source: str) -> DataFrame:
    """Current on-time departure totals per (origin, carrier) after streaming the extracted records."""
    changes = _run_to_end(spark, on_time_counts_stream(stream_table(spark, source, "ontime_extract")),
                          "stream-on-time-counts")
    return latest_totals(changes, ["origin", "carrier"])


def write_top_airports(changes: DataFrame, path: str, k: int = 10) -> int:
    """Write the top ``k`` as it stood after each micro-batch that has none yet, one version each at ``path``.

    Call it while a stream runs, as often as the ranking should be fresh, or
    after it.  Returns how many versions were written.
    """
    spark = changes.sparkSession
    times = sorted(r.batch_time for r in changes.select("batch_time").distinct().collect())  # one per micro-batch
    new = times[len(numbered_children(spark, path)):]
    for time in new:
        ranked_airports_from_changes(changes.where(F.col("batch_time") <= F.lit(time)), k).write.parquet(next_version_path(spark, path))
    return len(new)


def keep_top_airports(spark: SparkSession, source: str, folder: str, k: int = 10, pause: float = 1.0, **start) -> DataFrame:
    """Stream the extracted records and rewrite the ranked top ``k`` after every micro-batch.

    ``folder`` holds the stream's output and checkpoint and the versions of
    the ranking; a restart with the same folder goes on.  Returns the ranking
    after the last batch.
    """
    output, ranking = f"{folder}/output", f"{folder}/top"
    query = start_airport_movements(spark, source, output, f"{folder}/checkpoint", **start)
    schema = airport_movement_totals_stream(stream_table(spark, source, "ontime_extract")).schema
    seen = ended = None
    while not ended:
        ended = query.awaitTermination(pause)
        batch = (query.lastProgress or {}).get("batchId")
        if ended or batch != seen:
            seen = batch
            write_top_airports(spark.read.schema(schema).parquet(output), ranking, k)
    if not numbered_children(spark, ranking):
        return spark.createDataFrame([], "airport string, flights bigint, rank int")
    return spark.read.parquet(latest_version_path(spark, ranking))


def streaming_top_airports(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The k busiest airports from movement totals kept by a stream over the extracted records."""
    return keep_top_airports(spark, source, fresh_work_dir(spark, "stream-airports"), k)


def ranked_airports_from_changes(changes: DataFrame, k: int = 10) -> DataFrame:
    """Rank airports by their latest movement totals in a change table."""
    totals = latest_totals(changes, ["airport"])
    return top_k(totals, "airport", k).select("airport", "flights", "rank")


def streaming_late_file_monitor(spark: SparkSession, source: str, grace_days: int = 60) -> DataFrame:
    """Per reported month: files, late files and the latest receipt, from a stream of the manifest."""
    changes = _run_to_end(spark, late_file_stream(stream_table(spark, source, "ontime_files"), grace_days),
                          "stream-late-files")
    return late_files_from_changes(changes)


def late_files_from_changes(changes: DataFrame) -> DataFrame:
    """Current file counts per reported month from the change table of ``late_file_stream``."""
    totals = latest_totals(changes, ["period_year", "period_month"], maxes=["last_received"])
    return totals.select(
        "period_year", "period_month", "files", "late_files",
        F.timestamp_micros("last_received").alias("last_received"),
    )


def streaming_daily_on_time_by_carrier(spark: SparkSession, source: str, max_days_late: int = 90) -> DataFrame:
    """Daily arrivals and on-time arrivals per carrier from streamed raw lines, too-late rows dropped."""
    changes = _run_to_end(spark, daily_on_time_stream(stream_table(spark, source, "ontime_raw")), "stream-daily-on-time")
    return daily_totals_from_changes(changes, load_table(spark, source, "ontime_files"), max_days_late)


def disruption_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Runs of late departures at each airport, from streamed raw lines."""
    changes = _run_to_end(spark, late_departure_runs_stream(stream_table(spark, source, "ontime_raw")), "stream-late-departures")
    return sessions_from_changes(changes, load_table(spark, source, "ontime_files"))

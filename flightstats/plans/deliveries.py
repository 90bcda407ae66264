"""Taking in monthly files as they are delivered, with the carrier ranking kept current.

A table folder holds one ``attempt=<id>`` folder per run, with the current
flights, the top ten after the run's last file and the changes each file
made.  A run counts once ``runs/run=N`` names its folder and its files, so a
run that stopped half way is simply done again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightstats.operators.filters import within
from flightstats.operators.joins import join_small
from flightstats.operators.merge import latest_per_key
from flightstats.operators.persist import materialize
from flightstats.plans.extraction import restrict_to_files
from flightstats.plans.inputs import clean_raw_lines
from flightstats.plans.maintenance import FLIGHT_KEY, OUTPUT_COLUMNS, VERSION_ORDER
from flightstats.session import fresh_work_dir
from flightstats.sources.tables import load_table
from flightstats.sources.versions import next_version_path, numbered_children

CHANGES = "file_id bigint, carrier string, old_rank int, new_rank int, flights bigint"


def carrier_counts_by_file(versions: DataFrame, files: int) -> DataFrame:
    """On-time arrivals per carrier after each of the files 1 to ``files``.

    ``versions`` holds at most one version of a flight per file, with the
    file's ``number``; 0 stands for what was known before.  A file changes a
    count by the flights whose current version it replaces, so only signed
    differences are shuffled.  Returns ``carrier, number, flights`` for every
    number from the carrier's first one on.
    """
    on_time = within("arr_delay", 1, inclusive=False).cast("int").alias("on_time")
    taken = Window.partitionBy(*FLIGHT_KEY).orderBy("number")
    newest = F.max(F.struct(*VERSION_ORDER, on_time)).over(taken.rowsBetween(Window.unboundedPreceding, 0))
    current = versions.select(*FLIGHT_KEY, "number", newest["on_time"].alias("now")).withColumn(
        "change", F.col("now") - F.coalesce(F.lag("now").over(taken), F.lit(0)))
    steps = current.groupBy("carrier", "number").agg(F.sum("change").alias("change"))
    by_number = Window.partitionBy("carrier").orderBy("number")
    standing = steps.select(
        "carrier", F.sum("change").over(by_number).alias("flights"), "number",
        (F.coalesce(F.lead("number").over(by_number), F.lit(files + 1)) - 1).alias("until"))
    return standing.select("carrier", "flights", F.explode(F.sequence("number", "until")).alias("number"))


def ranking_changes(counts: DataFrame, k: int = 10) -> DataFrame:
    """``carrier, number, flights`` with the carrier's place in the top ``k`` after (``new_rank``) and before that file."""
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("flights"), "carrier"))
    ranked = counts.withColumn("new_rank", F.when((F.col("flights") > 0) & (place <= k), place).cast("int"))
    return ranked.withColumn("old_rank", F.lag("new_rank").over(Window.partitionBy("carrier").orderBy("number")))


def _runs(spark: SparkSession, table: str) -> DataFrame | None:
    runs = numbered_children(spark, f"{table}/runs", "run=")
    return spark.read.parquet(*[f"{table}/runs/run={n}" for n in runs]) if runs else None


def current_state(spark: SparkSession, table: str, part: str) -> DataFrame:
    """What the last finished run left: ``flights`` or ``top``."""
    last = _runs(spark, table).agg(F.max(F.struct("run", "attempt"))["attempt"].alias("attempt")).first()
    return spark.read.parquet(f"{table}/{last.attempt}/{part}")


def take_in_files(spark: SparkSession, source: str, table: str, cutoff: dt.datetime | None = None, k: int = 10) -> int:
    """Take in the listed files received by ``cutoff`` that no run has taken in, in order of receipt.

    Reads the lines of these files and the current flights only.  Returns how
    many files there were.
    """
    files = load_table(spark, source, "ontime_files").select("file_id", "received_at")
    if cutoff is not None:
        files = files.where(F.col("received_at") <= F.lit(cutoff))
    done = _runs(spark, table)
    if done is not None:
        files = files.join(done.select("file_id"), "file_id", "left_anti")
    # One small row per file.
    files = materialize(files.withColumn("number", F.row_number().over(Window.orderBy("received_at", "file_id"))), reliable=True)
    n = files.count()
    if n == 0:
        return 0
    incoming = join_small(clean_raw_lines(restrict_to_files(load_table(spark, source, "ontime_raw"), files)), files, "file_id")
    columns = ["received_at", *OUTPUT_COLUMNS, "number"]
    versions = latest_per_key(incoming, [*FLIGHT_KEY, "file_id"], ["line_no"]).select(*columns)
    if done is not None:
        versions = versions.unionByName(current_state(spark, table, "flights").withColumn("number", F.lit(0)))
    versions = materialize(versions, reliable=True)

    attempt = f"attempt={uuid.uuid4().hex}"
    latest_per_key(versions.drop("number"), FLIGHT_KEY, VERSION_ORDER).write.parquet(f"{table}/{attempt}/flights")
    ranked = materialize(ranking_changes(carrier_counts_by_file(versions, n), k))
    ranked.where((F.col("number") == n) & F.col("new_rank").isNotNull()).select(
        "carrier", "flights", F.col("new_rank").alias("rank")).write.parquet(f"{table}/{attempt}/top")
    moved = ranked.where((F.col("number") > 0) & ~F.col("old_rank").eqNullSafe(F.col("new_rank")))
    join_small(moved, files, "number").select("file_id", "carrier", "old_rank", "new_rank", "flights").write.parquet(
        f"{table}/{attempt}/changes")
    ranked.unpersist()
    record = next_version_path(spark, f"{table}/runs", "run=")
    files.select("file_id", F.lit(int(record.rsplit("=", 1)[1])).alias("run"), F.lit(attempt).alias("attempt")).write.parquet(record)
    return n


def read_ranking_changes(spark: SparkSession, table: str) -> DataFrame:
    """What each file taken in so far changed in the top ten."""
    done = _runs(spark, table)
    if done is None:
        return spark.createDataFrame([], CHANGES)
    attempts = sorted(r.attempt for r in done.select("attempt").distinct().collect())  # one name per run
    return spark.read.schema(CHANGES).parquet(*[f"{table}/{a}/changes" for a in attempts])


def ranking_changes_by_delivery(spark: SparkSession, source: str, table: str | None = None) -> DataFrame:
    """Which carriers each delivered file moved within, into or out of the ten with most on-time arrivals.

    The files are taken in over two runs: those of the first half of the
    receipt times, then the rest on top of what the first run kept.
    """
    table = table or fresh_work_dir(spark, "deliveries")
    times = load_table(spark, source, "ontime_files").select(F.col("received_at").cast("double").alias("t"))
    half = times.approxQuantile("t", [0.5], 0.0)
    for cutoff in [*(dt.datetime.fromtimestamp(t, dt.timezone.utc) for t in half), None]:
        take_in_files(spark, source, table, cutoff)
    return read_ranking_changes(spark, table)

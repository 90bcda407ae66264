"""Streams fed in several batches, with a restart, end where the batch jobs end."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from flightstats.plans import extraction
from flightstats.plans.quality import quarantine_raw_lines
from flightstats.plans.sql import reference_sql
from flightstats.sources.tables import load_table
from flightstats.streaming import jobs
from flightstats.streaming.sources import stream_folder
from flightstats.streaming.state import SHARES, latest_totals, running_runs, since_snapshot, write_snapshot
from tests.helpers import assert_same_rows, normalise


def split_table(spark, source, name, scratch, parts=4):
    """Write a stored table as several files, in a shuffled order, and return them."""
    df = load_table(spark, source, name)
    folder = os.path.join(scratch, f"{name}-parts")
    df.orderBy(F.rand(7)).repartition(parts).write.parquet(folder)
    return df.schema, sorted(glob.glob(os.path.join(folder, "part-*.parquet")))


def feed(files, landing):
    os.makedirs(landing, exist_ok=True)
    for path in files:
        shutil.copy(path, landing)


def run(query):
    query.awaitTermination()


def test_clean_stream_with_restart_matches_batch(spark, small_source, scratch):
    schema, files = split_table(spark, small_source, "ontime_raw", scratch)
    landing, out, cp = (os.path.join(scratch, p) for p in ("landing", "out", "cp"))
    feed(files[:2], landing)
    stream = jobs.clean_flights_stream(stream_folder(spark, landing, schema, max_files_per_trigger=1))
    run(jobs._start(stream, out, cp))
    feed(files[2:], landing)
    stream = jobs.clean_flights_stream(stream_folder(spark, landing, schema, max_files_per_trigger=1))
    run(jobs._start(stream, out, cp))
    got = spark.read.schema(stream.schema).parquet(out)
    want = extraction.clean_flights(spark, small_source)
    assert normalise([tuple(r) for r in got.collect()]) == normalise([tuple(r) for r in want.collect()])


def test_quarantine_stream_matches_batch(spark, small_source, scratch):
    schema, files = split_table(spark, small_source, "ontime_raw", scratch, parts=3)
    landing, out, cp = (os.path.join(scratch, p) for p in ("landing", "out", "cp"))
    feed(files, landing)
    stream = jobs.quarantine_stream(stream_folder(spark, landing, schema, max_files_per_trigger=1))
    run(jobs._start(stream, out, cp))
    got = spark.read.schema(stream.schema).parquet(out)
    want = quarantine_raw_lines(spark, small_source)
    assert normalise([tuple(r) for r in got.collect()]) == normalise([tuple(r) for r in want.collect()])


def test_running_counts_survive_a_restart(spark, small_source, scratch):
    schema, files = split_table(spark, small_source, "ontime_extract", scratch)
    landing, out, cp = (os.path.join(scratch, p) for p in ("landing", "out", "cp"))
    for chunk in (files[:1], files[1:3], files[3:]):
        feed(chunk, landing)
        stream = jobs.on_time_counts_stream(stream_folder(spark, landing, schema, max_files_per_trigger=1))
        run(jobs._start(stream, out, cp))
    changes = spark.read.schema(stream.schema).parquet(out)
    assert changes.agg(F.max("seq")).first()[0] >= 2
    got = latest_totals(changes, ["origin", "carrier"])
    assert_same_rows(got, small_source, reference_sql("streaming_on_time_counts_by_origin_carrier"))


def test_late_file_monitor_resumes(spark, small_source, scratch):
    _, files = split_table(spark, small_source, "ontime_files", scratch, parts=2)
    folder, out, cp = (os.path.join(scratch, p) for p in ("source", "out", "cp"))
    for path in files:
        feed([path], os.path.join(folder, "ontime_files.parquet"))
        run(jobs.start_late_file_monitor(spark, folder, out, cp))
    got = jobs.late_files_from_changes(spark.read.parquet(out))
    assert_same_rows(got, small_source, reference_sql("streaming_late_file_monitor"))


def test_clean_stream_on_odd_rows_matches_batch(spark, odd_source, scratch):
    schema, files = split_table(spark, odd_source, "ontime_raw", scratch, parts=3)
    landing, out, cp = (os.path.join(scratch, p) for p in ("landing", "out", "cp"))
    feed(files, landing)
    stream = jobs.clean_flights_stream(stream_folder(spark, landing, schema, max_files_per_trigger=2))
    run(jobs._start(stream, out, cp))
    got = spark.read.schema(stream.schema).parquet(out)
    want = extraction.clean_flights(spark, odd_source)
    assert normalise([tuple(r) for r in got.collect()]) == normalise([tuple(r) for r in want.collect()])


def test_totals_after_a_snapshot_need_no_earlier_changes(spark, scratch):
    rows = [("A", 0, 5, 1, "2024-01-01"), ("A", 0, 7, 2, "2024-01-02"), ("A", 1, 1, 1, "2024-01-01"), ("B", 0, 2, 1, "2024-01-01"),
            ("A", 0, 9, 3, "2024-01-03"), ("C", 0, 4, 1, "2024-01-03")]
    changes = spark.createDataFrame(rows, "k string, part int, n long, seq long, day string").selectExpr(
        "k", "part", "n", "seq", "timestamp(day) as batch_time", "date(day) as written_on")
    changes.write.partitionBy("written_on").parquet(f"{scratch}/changes")
    stored = spark.read.parquet(f"{scratch}/changes")
    assert write_snapshot(stored, ["k"], f"{scratch}/totals") is not None
    recent = since_snapshot(stored, f"{scratch}/totals")
    assert recent.count() == 5
    assert {r.k: r.n for r in latest_totals(recent, ["k"]).collect()} == {"A": 10, "B": 2, "C": 4}
    old = glob.glob(f"{scratch}/changes/written_on=2024-01-0[12]/*.parquet")
    assert old and not set(old) & {p.removeprefix("file://") for r in recent.select(F.input_file_name()).distinct().collect() for p in r}


def test_keys_of_a_source_share_few_states(spark, scratch):
    landing, out, cp = (os.path.join(scratch, p) for p in ("landing", "out", "cp"))
    schema = "airport string, file long, day long, at long, late double"
    airports = [f"A{n:02}" for n in range(60)]
    first = [(a, 1, 0, at, 20.0) for a in airports for at in (100, 105, 105, 300)]  # 105 occurs twice
    later = [("A07", 1, 0, 110, 50.0), ("A07", 1, 1, 111, 15.0), ("A07", 2, 0, 110, 16.0)]
    for rows in (first, later):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        stream = running_runs(stream_folder(spark, landing, spark.createDataFrame([], schema).schema),
                              "airport", "file", "day", "at", "late", 10)
        query = jobs._start(stream, out, cp)
        run(query)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= SHARES + 1
    changes = spark.read.parquet(out)
    assert {r.airport for r in changes.where("seq = 2").collect()} == {"A07"}
    newest = changes.groupBy("airport", "file").agg(F.max("seq").alias("seq"))
    got = changes.join(newest, ["airport", "file", "seq"]).select("airport", "file", "day", "started", "ended", "departures", "max_delay")
    want = [(a, 1, 0, 100, 105, 3, 20.0) for a in airports if a != "A07"] + [(a, 1, 0, 300, 300, 1, 20.0) for a in airports]
    want += [("A07", 1, 0, 100, 110, 4, 50.0), ("A07", 1, 1, 111, 111, 1, 15.0), ("A07", 2, 0, 110, 110, 1, 16.0)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)

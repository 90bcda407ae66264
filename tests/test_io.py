"""Round trips through the text and Parquet writers, and report order."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from flightstats.plans import countfiles, extraction, rankings
from flightstats.sources.text import (
    read_counts,
    read_flight_text,
    read_raw_text,
    read_raw_text_for_periods,
    write_flights,
    write_ranked_report,
    write_table,
    write_value_lists,
)
from flightstats.sources.versions import latest_version_path
from tests.helpers import normalise


def _lines(folder):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as handle:
            out.extend(handle.read().splitlines())
    return out


def test_extracted_fields_round_trip_through_text(spark, small_source, scratch):
    fields = extraction.extract_flight_fields(spark, small_source)
    out = os.path.join(scratch, "extract")
    first = write_table(fields.drop("file_id", "line_no"), out, trailing_comma=True)
    latest = write_table(fields.drop("file_id", "line_no"), out, trailing_comma=True)
    assert latest != first and latest_version_path(spark, out) == latest
    back = read_flight_text(spark, latest)
    want = extraction.clean_flights(spark, small_source).drop("file_id", "line_no")
    # Missing fields were written as the text null, which reads as missing again,
    # and a field holding a comma cannot survive comma-separated text.
    no_commas = want.where(~F.concat_ws("", *[F.col(c).cast("string") for c in want.columns]).contains(","))
    assert normalise([tuple(r) for r in back.collect()]) >= normalise([tuple(r) for r in no_commas.collect()])
    assert back.count() == want.count()


def test_clean_flights_written_partitioned_by_month(spark, small_source, scratch):
    flights = extraction.clean_flights(spark, small_source)
    out = os.path.join(scratch, "flights")
    write_flights(flights, out)
    latest = write_flights(flights, out)
    back = spark.read.parquet(latest_version_path(spark, out))
    assert back.count() == flights.count()
    assert {"flight_year", "flight_month"} <= set(back.columns)
    assert glob.glob(os.path.join(latest, "flight_year=*", "flight_month=*"))


def test_global_report_is_one_file_smallest_count_first(spark, medium_source, scratch):
    top = rankings.top_airports(spark, medium_source)
    out = write_ranked_report(top, os.path.join(scratch, "report"), ["flights", "airport"],
                              [F.asc("flights"), F.desc("airport")])
    lines = _lines(out)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    counts = [int(line.split("\t")[0]) for line in lines]
    assert counts == sorted(counts) and len(lines) == top.count()


def test_grouped_report_is_ordered_by_group_then_rank(spark, medium_source, scratch):
    ranked = rankings.top_carriers_by_origin(spark, medium_source)
    out = write_ranked_report(ranked, os.path.join(scratch, "grouped"), ["origin", "carrier", "flights"],
                              ["origin", "rank"], single_file=False)
    rows = [line.split("\t") for line in _lines(out)]
    keys = [(r[0], -int(r[2]), r[1]) for r in rows]
    assert keys == sorted(keys) and len(rows) == ranked.count()


def test_value_lists_round_trip(spark, small_source, scratch):
    lists = countfiles.collect_on_time_carriers_by_origin(spark, small_source)
    out = write_value_lists(lists, os.path.join(scratch, "lists"), "origin", "carriers")
    lines = _lines(out)
    assert all(line.endswith(",") for line in lines)
    back = {line.split("\t")[0]: line.split("\t")[1].split(",")[:-1] for line in lines}
    assert back == {r.origin: list(r.carriers) for r in lists.collect()}


def test_count_text_reader_keeps_valid_lines(spark, scratch):
    path = os.path.join(scratch, "counts.txt")
    # Count lines made up for the test, most of them malformed on purpose.
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("ATL\t12\nBUF 3\nORD\t1.5\n\t4\nDEN\t7\textra\nSFO\t-3\nLAX\t 7\nJFK\t0\n\n")
    got = sorted(tuple(r) for r in read_counts(spark, path).collect())
    assert got == [("ATL", 12), ("JFK", 0)]


def test_raw_text_and_period_scan(spark, scratch):
    root = os.path.join(scratch, "archive")
    os.makedirs(root)
    # Tiny archive files made up for the test.
    for year, month in [(2008, 1), (2008, 2), (2007, 12)]:
        with open(os.path.join(root, f"ontime_{year}_{month}.csv"), "w", encoding="utf-8") as handle:
            handle.write(f"a,b,{year}-{month},\n\n")
    every = read_raw_text(spark, root)
    assert every.count() == 6
    chosen = read_raw_text_for_periods(spark, root, [(2008, 1), (2008, 2)])
    assert sorted(r.line for r in chosen.collect()) == ["", "", "a,b,2008-1,", "a,b,2008-2,"]
    os.makedirs(os.path.join(root, "reissue"))
    with open(os.path.join(root, "reissue", "ontime_2008_1.csv"), "w", encoding="utf-8") as handle:
        handle.write("again\n")
    absent = read_raw_text_for_periods(spark, root, [(2008, 1), (2008, 3)])
    assert sorted(r.line for r in absent.collect()) == ["", "a,b,2008-1,", "again"]
    assert read_raw_text_for_periods(spark, root, [(1999, 8)]).count() == 0
    sizes = sorted(len(r.tokens) for r in chosen.collect())
    assert sizes == [1, 1, 4, 4]


def test_batch_rerun_replaces_only_that_batch(spark, small_source, scratch):
    from flightstats.sources.text import read_batches, write_batch_flights

    root = os.path.join(scratch, "batches")
    one = extraction.clean_flights_for_batch(spark, small_source, 1)
    two = extraction.clean_flights_for_batch(spark, small_source, 2)
    write_batch_flights(one, root, 1)
    write_batch_flights(two, root, 2)
    write_batch_flights(one, root, 1)
    back = read_batches(spark, root)
    assert back.where("batch = 1").count() == one.count()
    assert back.where("batch = 2").count() == two.count()


def test_batches_together_equal_clean_flights_of_listed_files(spark, small_source):
    batches = [extraction.clean_flights_for_batch(spark, small_source, b) for b in (1, 2, 3, 4)]
    from flightstats.sources.text import union_batches

    listed = spark.read.parquet(os.path.join(small_source, "ontime_files.parquet")).select("file_id")
    want = extraction.clean_flights(spark, small_source).join(listed, "file_id", "left_semi")
    assert normalise([tuple(r) for r in union_batches(*batches).collect()]) == normalise(
        [tuple(r) for r in want.collect()])


def test_one_report_file_per_ranking(spark, small_source, scratch):
    from flightstats.sources.text import write_reports_by_name

    report = rankings.all_rankings_report(spark, small_source)
    root = write_reports_by_name(report, os.path.join(scratch, "reports"))
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(root, "report=*")))
    assert folders == sorted(f"report={n}" for n in rankings.REPORT_NAMES)
    for folder in folders:
        assert len(glob.glob(os.path.join(root, folder, "part-*"))) == 1

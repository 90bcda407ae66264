"""Text files to flights and written reports."""

from __future__ import annotations

import os

from flightstats.__main__ import main
from flightstats.plans.archive import archive_to_reports, flights_from_files, read_report
from tests.test_corrections_and_service import raw_line
from tests.test_small_tables import RECORDS


def lines_of(spark, folder):
    return [r.line for r in read_report(spark, folder).orderBy("line_no").collect()]


def test_chosen_months_with_an_absent_one_and_a_reissue(spark, scratch):
    for name in ("a b/ontime_2008_1.csv", "reissue/ontime_2008_1.csv", "ontime_2008_3.csv"):
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w") as out:
            out.write(raw_line("Atlanta") + "\n\n")
    got = flights_from_files(spark, scratch, [(2008, 1), (2008, 2)])
    assert sorted((r.file_name, r.dest or "") for r in got.collect()) == [
        (name, dest) for name in ("a b/ontime_2008_1.csv", "reissue/ontime_2008_1.csv") for dest in ("", "BUF")]
    assert flights_from_files(spark, scratch, [(1999, 8)]).count() == 0


def test_reports_of_record_files_and_a_rerun(spark, scratch):
    with open(f"{scratch}/records.txt", "w") as out:
        out.write("\n".join(RECORDS) + "\n")
    for _ in range(2):
        folders = archive_to_reports(spark, f"{scratch}/records.txt", f"{scratch}/out", records=True)
    assert len(folders) == 6
    assert lines_of(spark, folders["top_airports"]) == ["5\tORD", "6\tBUF", "9\tATL"]
    assert lines_of(spark, folders["top_routes"]) == ["1\tBUF-ATL", "1\tATL-ORD", "3\tATL-BUF"]
    assert lines_of(spark, folders["top_carriers_by_origin"]) == ["ATL\tAA\t2", "ATL\tBB\t1", "ATL\tCC\t1", "BUF\tAA\t1"]
    assert lines_of(spark, folders["top_carriers_by_route"]) == [
        "ATL-BUF\tAA\t2", "ATL-BUF\tBB\t1", "ATL-ORD\tBB\t1", "BUF-ATL\tAA\t1", "ORD-BUF\tCC\t1"]


def test_command_line_writes_a_report_again(spark, small_source, scratch):
    for _ in range(2):
        assert main(["run", "top_airports", "--source", small_source, "--out", f"{scratch}/top", "--format", "report"]) == 0
    counts = [int(line.split("\t")[0]) for line in lines_of(spark, f"{scratch}/top")]
    assert len(counts) == 10 and counts == sorted(counts)

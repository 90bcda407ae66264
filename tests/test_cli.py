"""The command line lists the jobs and runs one into a new folder."""

from __future__ import annotations

import os

import pytest

from flightstats.__main__ import main
from flightstats.plans.catalog import JOBS
from flightstats.plans.extraction import clean_flights_for_batch
from flightstats.plans.outputs import WRITERS
from flightstats.sources.versions import latest_version_path, numbered_children
from tests.helpers import normalise


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    names = {line.split(":", 1)[0] for line in capsys.readouterr().out.splitlines()}
    assert names == set(JOBS)


def test_run_writes_the_job_result(spark, small_source, scratch):
    out = os.path.join(scratch, "top_routes")
    assert main(["run", "top_routes", "--source", small_source, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["origin", "dest", "flights", "rank"]
    assert written.count() == JOBS["top_routes"](spark, small_source).count()


def lines_of(spark, path):
    return sorted(r.value for r in spark.read.text(latest_version_path(spark, path)).collect())


def shown(value):
    return "null" if value is None else str(value)


@pytest.mark.parametrize("name", ["extract_flight_fields", "punctual_legs", "punctual_legs_between_airports",
                                  "collect_on_time_carriers_by_origin"])
def test_text_files_hold_the_result_after_every_run(spark, small_source, scratch, name):
    for run in (1, 2):
        assert main(["run", name, "--source", small_source, "--out", scratch, "--format", "files"]) == 0
        assert numbered_children(spark, scratch) == list(range(1, run + 1))
    rows = JOBS[name](spark, small_source)
    if name == "collect_on_time_carriers_by_origin":
        expected = [f"{r.origin}\t" + "".join(f"{c}," for c in r.carriers) for r in rows.collect()]
    else:
        expected = [",".join(map(shown, r)) for r in rows.drop("file_id", "line_no").collect()]
    assert lines_of(spark, scratch) == sorted(expected) and expected


def test_a_batch_has_its_own_folder(spark, small_source, scratch):
    job = ["run", "clean_flights_for_batch", "--source", small_source, "--out", scratch, "--format", "files", "--batch"]
    for batch in (2, 3, 3):
        assert main([*job, str(batch)]) == 0
    assert numbered_children(spark, f"{scratch}/batch=2") == [1] and numbered_children(spark, f"{scratch}/batch=3") == [1, 2]
    written = spark.read.parquet(latest_version_path(spark, f"{scratch}/batch=3"))
    expected = clean_flights_for_batch(spark, small_source, 3)
    assert normalise(map(tuple, written.collect())) == normalise(map(tuple, expected.collect()))


def test_repaired_flights_replace_the_misread_ones(spark, small_source, scratch):
    repaired = JOBS["repair_shifted_flights"](spark, small_source)
    for _ in range(2):
        assert main(["run", "repair_shifted_flights", "--source", small_source, "--out", scratch, "--format", "files"]) == 0
    table = spark.read.parquet(latest_version_path(spark, scratch)).select(repaired.columns)
    assert table.count() == JOBS["clean_flights"](spark, small_source).count()
    fixed = table.join(repaired.select("file_id", "line_no").distinct(), ["file_id", "line_no"], "left_semi")
    assert normalise(map(tuple, fixed.collect())) == normalise(map(tuple, repaired.collect()))


def test_only_jobs_with_files_of_their_own_write_them(small_source, scratch):
    assert set(WRITERS) <= set(JOBS)
    with pytest.raises(SystemExit):
        main(["run", "route_on_time_rate", "--source", small_source, "--out", scratch, "--format", "files"])

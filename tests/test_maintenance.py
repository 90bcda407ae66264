"""Keyed merges are order-independent and idempotent; incremental runs restart cleanly."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flightstats.plans import maintenance
from tests.helpers import normalise


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_a_merge_rewrites_only_the_months_it_touches(spark, medium_source, scratch):
    listed = maintenance.listed_clean_flights(spark, medium_source)
    maintenance.upsert_flights(spark, scratch, listed)
    before, whole = maintenance._months(spark, scratch), rows(maintenance.read_keyed_table(spark, scratch))
    month = listed.groupBy(F.date_format("flight_date", "yyyy-MM").alias("m")).count().dropna().orderBy(F.desc("count"), "m").first().m
    later = listed.where(F.date_format("flight_date", "yyyy-MM") == month).withColumns(
        {"received_at": F.timestamp_seconds(F.lit(2_000_000_000)), "arr_delay": F.lit(123456.0)})  # made-up corrections
    assert maintenance.upsert_flights(spark, scratch, later) == 2
    after = maintenance._months(spark, scratch)
    assert {m for m in after if after[m] != before[m]} == {month} and after.keys() == before.keys()
    table = maintenance.read_keyed_table(spark, scratch)
    assert table.where(F.col("arr_delay") == 123456).count() == later.dropDuplicates(list(maintenance.FLIGHT_KEY)).dropna(
        subset=list(maintenance.FLIGHT_KEY)).count() > 0
    assert sum((whole - rows(table)).values()) == table.where(F.col("arr_delay") == 123456).count()
    assert maintenance.upsert_flights(spark, scratch, later.limit(0)) == 3 and rows(maintenance.read_keyed_table(spark, scratch)) == rows(table)

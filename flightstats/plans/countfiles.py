"""Jobs over the count and value-list files exchanged between chained jobs.

Count files hold ``key<TAB>count`` lines (partial counts: one key may sit
on several lines and files); list files hold ``key<TAB>v1,v2,`` lines with
one value per flight.  The kind of a file is its folder name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.operators.aggregates import collect_values
from flightstats.operators.countfiles import (
    folder_kind,
    has_null_part,
    parse_count_text,
    split_key,
    split_list_line,
)
from flightstats.operators.filters import on_time_departures, require_present
from flightstats.operators.ranking import top_k_per_group
from flightstats.plans.inputs import clean_extract
from flightstats.sources.tables import load_table

GROUPED_COUNT_KINDS = ("origin_carrier", "route", "route_carrier")


def _parsed_counts(spark: SparkSession, source: str) -> DataFrame:
    lines = load_table(spark, source, "count_lines")
    return parse_count_text(lines).withColumn("kind", folder_kind(F.col("file_name"), "counts"))


def parse_count_lines(spark: SparkSession, source: str) -> DataFrame:
    """The valid ``key<TAB>count`` lines, with the kind of file they came from."""
    parsed = _parsed_counts(spark, source).where("valid")
    return parsed.select("file_name", "line_no", "kind", "key", "flights")


def quarantined_count_lines(spark: SparkSession, source: str) -> DataFrame:
    """The invalid count lines, set aside with file name, line number and text."""
    return _parsed_counts(spark, source).where(~F.col("valid")).select("file_name", "line_no", "line")


def merge_count_files(spark: SparkSession, source: str) -> DataFrame:
    """One total per (kind, key) over every valid line of every file."""
    valid = parse_count_lines(spark, source)
    return valid.groupBy("kind", "key").agg(F.sum("flights").cast("bigint").alias("flights"))


def top_keys_from_counts(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Per kind, the k keys with the highest merged count; keys with a ``null`` part are left out."""
    merged = merge_count_files(spark, source).where(~has_null_part(F.col("key")))
    return top_k_per_group(merged, "kind", "key", k).select("kind", "key", "flights", "rank")


def split_count_keys(spark: SparkSession, source: str) -> DataFrame:
    """Valid count lines with their keys split into origin, destination and carrier."""
    valid = parse_count_lines(spark, source)
    origin, dest, carrier = split_key(F.col("kind"), F.col("key"))
    return valid.select("file_name", "line_no", "kind", origin.alias("origin"), dest.alias("dest"),
                        carrier.alias("carrier"), "flights")


def top_items_per_group_from_counts(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Rank the items within each group of composite-key counts and keep the k best.

    The item is the key's last part and the group the rest: ``ABC-QX`` is
    group ``ABC``, item ``QX``; ``ABC-XYZ--QX`` is group ``ABC-XYZ``, item
    ``QX``.
    """
    merged = merge_count_files(spark, source).where(
        F.col("kind").isin(*GROUPED_COUNT_KINDS) & ~has_null_part(F.col("key"))
    )
    kind = F.col("kind")
    origin, dest, carrier = split_key(kind, F.col("key"))
    grp = F.when(kind == "route_carrier", F.concat_ws("-", origin, dest)).otherwise(origin)
    item = F.when(kind == "route", dest).otherwise(carrier)
    items = merged.select("kind", grp.alias("grp"), item.alias("item"), "flights").where(
        F.col("item").isNotNull()
    )
    return top_k_per_group(items, ["kind", "grp"], "item", k).select("kind", "grp", "item", "flights", "rank")


def expand_list_lines(spark: SparkSession, source: str) -> DataFrame:
    """One row per listed value of every value-list line, with its 1-based position."""
    lines = split_list_line(load_table(spark, source, "list_lines"))
    lines = lines.withColumn("kind", folder_kind(F.col("file_name"), "lists"))
    return lines.select(
        "file_name", "line_no", "kind", "key", F.posexplode("values").alias("pos", "item")
    ).select("file_name", "line_no", "kind", "key", (F.col("pos") + 1).cast("int").alias("pos"), "item")


def count_list_items(spark: SparkSession, source: str) -> DataFrame:
    """Occurrences of each value under each key across all list files of a kind."""
    items = expand_list_lines(spark, source).where((F.col("item") != "") & (F.col("item") != "null"))
    return items.groupBy("kind", "key", "item").agg(F.count(F.lit(1)).alias("flights"))


def collect_on_time_carriers_by_origin(spark: SparkSession, source: str,
                                       tolerance: float = 1) -> DataFrame:
    """Per origin, the carrier of every on-time departure as one sorted list.

    Flights are counted per (origin, carrier) before the shuffle and the
    list is spelled out from those counts afterwards, so the exchange moves
    one row per carrier and origin rather than one per flight.  A list has an
    entry per flight, so it suits a bounded selection of flights: an origin with
    more than 100 million of them stops the job with an error.
    """
    on_time = require_present(on_time_departures(clean_extract(spark, source), tolerance),
                              ["origin", "carrier"])
    lists = collect_values(on_time, ["origin"], "carrier", out="carriers")
    return lists.select("origin", "carriers", F.col("carriers_count").cast("bigint").alias("items"))

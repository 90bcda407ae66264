"""The field rules against a plain-Python statement of the same rules, on many odd strings."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from flightstats.functions import clean_text, is_header_value, parse_date, parse_decimal, parse_int

ALPHABET = ['"', " ", "\t", "\x00", "-", ".", "+", "e", "1", "0", "9", "a", "N", "/", ",", "null", "AirlineID"]


def odd_strings(seed: int = 11, n: int = 3000) -> list[str | None]:
    """Strings made up for the test from characters and pieces that the rules treat specially."""
    rng = random.Random(seed)
    values: list[str | None] = [None, "", "null", '"null"', '""']
    for _ in range(n):
        values.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 6))))
    for _ in range(300):
        y, m, d = rng.randint(1900, 2100), rng.randint(0, 13), rng.randint(0, 32)
        text = f"{y:04d}-{m:02d}-{d:02d}"
        values.append(rng.choice([text, f'"{text}"', f"{text} ", text.replace("-", "/")]))
    return values


def missing(v):
    return v is None or v == "null" or all(ord(ch) <= 0x20 for ch in v)


def unquoted(v):
    return v.replace('"', "") if v.startswith('"') or v.endswith('"') else v


def clean(v):
    return None if missing(v) else unquoted(v)


def decimal(v):
    u = clean(v)
    return float(u) if u is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", u) else None


def integer(v):
    u = clean(v)
    if u is None or not re.fullmatch(r"-?[0-9]+", u):
        return None
    n = int(u)
    return n if -(2 ** 31) <= n < 2 ** 31 else None


def date(v):
    u = clean(v)
    if u is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", u):
        return None
    try:
        return dt.date(int(u[:4]), int(u[5:7]), int(u[8:]))
    except ValueError:
        return None


def header(v):
    u = clean(v)
    return u is not None and "AirlineID" in u


def test_rules_match_their_plain_statement(spark):
    values = odd_strings()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = df.select(
        "i", clean_text("v").alias("text"), parse_decimal("v").alias("num"), parse_int("v").alias("int"),
        parse_date("v").alias("date"), is_header_value("v").alias("header"),
    ).orderBy("i").collect()
    for row, v in zip(got, values):
        assert row.text == clean(v), repr(v)
        assert row.num == decimal(v), repr(v)
        assert row.int == integer(v), repr(v)
        assert row.date == date(v), repr(v)
        assert row.header == header(v), repr(v)
    assert df.count() == len(values) and df.where(F.col("v").isNull()).count() == 1

"""Column functions and operators against plain-Python versions of the same rules."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from grantlens.functions import (
    decade_label,
    full_name,
    half_up_percent,
    iso2_of,
    iso3_of,
    null_tokens_to_null,
    round_half_even,
    section_label,
    shorten_label,
    signed_percent_label,
    strip_text,
    title_case,
)
from grantlens.operators import  keep_first
from grantlens.schemas import WHITESPACE_CHARS


def test_strip_matches_python_unicode_strip(spark):
    samples = ["  a b  ", "　x　", "\t\n y \x1c", "\xa0 z ", "   ", "inner  space", ""]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(strip_text("s")).collect()]
    assert got == [s.strip() for s in samples]
    assert sorted(WHITESPACE_CHARS) == sorted(chr(c) for c in range(0x110000) if chr(c).isspace())


def test_null_tokens_exact_and_case_sensitive(spark):
    samples = ["NA", "na", " NA", "NULL", "Null", "", "n/a", "#N/A N/A", "value", None]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(null_tokens_to_null("s")).collect()]
    assert got == [None, "na", " NA", None, "Null", None, None, None, "value", None]


def test_full_name_and_title_case(spark):
    df = spark.createDataFrame(
        [(" Ada ", " Lee "), (None, "Lee"), ("Bo", None), (None, None), ("　", " ")], "f string, l string"
    )
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Ada Lee", "Lee", "Bo", "", ""]
    t = spark.createDataFrame([("statutory invention registration",), ("design",)], "s string")
    assert [r[0] for r in t.select(title_case("s")).collect()] == ["Statutory Invention Registration", "Design"]


def test_round_half_even_matches_python(spark):
    random.seed(7)
    pairs = [(random.randint(0, 500), random.randint(1, 700)) for _ in range(3000)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(round_half_even(F.col("n") / F.col("d") * 100, 2).alias("r")).collect()
    expected = [round(n / d * 100, 2) for n, d in pairs]
    assert [r[0] for r in got] == expected


def test_half_up_percent_is_exact(spark):
    pairs = [(1, 8), (1, 3), (2, 3), (1, 16), (5, 32), (7, 7), (0, 9), (12345, 67891)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(half_up_percent(F.col("n"), F.col("d"), 2)).collect()]
    from decimal import ROUND_HALF_UP, Decimal

    expected = [
        float((Decimal(100 * n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for n, d in pairs
    ]
    assert got == expected


def test_labels_and_lookups(spark):
    df = spark.createDataFrame(
        [("G", "US", "USA", 12.5, "A very long company name inc"), ("g", "PT", "PRT", -3.0, "Short"), (None, "ZZ", "ZZ", 0.0, "Exactly18Characte!")],
        "s string, c string, c3 string, g double, n string",
    )
    got = df.select(
        section_label(F.col("s")), iso3_of(F.col("c")), iso2_of(F.col("c3")), signed_percent_label(F.col("g")),
        shorten_label(F.col("n")), decade_label(F.lit(1993)),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("Physics", "USA", "US", "+12.5%", "A very long compan…", "1990s"),
        ("Other", "PT", "PRT", "-3.0%", "Short", "1990s"),
        ("Other", "ZZ", "ZZ", "+0.0%", "Exactly18Characte!", "1990s"),
    ]


def test_keep_first_takes_earliest_row(spark):
    rows = [("k1", "late", 5), ("k1", "early", 1), ("k2", "only", 3), ("k1", "mid", 2)]
    df = spark.createDataFrame(rows, "k string, v string, _ord long").repartition(3)
    got = sorted(tuple(r) for r in keep_first(df, ["k"]).select("k", "v").collect())
    assert got == [("k1", "early"), ("k2", "only")]


def test_count_label(spark):
    from grantlens.functions import count_label

    df = spark.createDataFrame([(1234567,), (12,), (0,)], "n long")
    assert [r[0] for r in df.select(count_label(F.col("n"))).collect()] == ["1,234,567", "12", "0"]

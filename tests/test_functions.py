"""Column builders on hand-built values, including the awkward ones."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from careledger.functions.columns import (
    cast_date,
    cast_money,
    decode_gender,
    decode_marital,
    decode_payment_method,
    full_name,
    safe_divide,
    strip_digits,
    title_case,
    year_diff,
)


def _one(spark, expr, schema="s string", row=("x",)):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first().v


@pytest.mark.parametrize(
    "text, want",
    [
        ("o'KEEFE smith-JONES", "O'Keefe Smith-Jones"),
        ("mary412 o'KEEFE-lund7", "Mary412 O'Keefe-Lund7"),
        ("obstetrics/gynecology", "Obstetrics/Gynecology"),
        ("ÉLODIE müller", "Élodie Müller"),
        ("", ""),
        (None, None),
    ],
)
def test_title_case(spark, text, want):
    assert _one(spark, title_case("s"), row=(text,)) == want


def test_date_ignores_offset_and_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert _one(spark, cast_date("s"), row=("2020-01-01T23:30:00-08:00",)) == dt.date(2020, 1, 1)
            assert _one(spark, cast_date("s"), row=("2020-01-01T01:30:00Z",)) == dt.date(2020, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("text, want", [("1.005", "1.01"), ("-1.005", "-1.01"), ("12.344", "12.34"), (" 7 ", "7.00")])
def test_money_rounds_half_away_from_zero(spark, text, want):
    assert _one(spark, cast_money("s"), row=(text,)) == decimal.Decimal(want)


def test_strict_casts_fail_on_bad_text(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        with pytest.raises(Exception):
            _one(spark, cast_money("s"), row=("10000000000",))
        with pytest.raises(Exception):
            _one(spark, F.col("s").cast("int"), row=("1.0",))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_names_and_decodes(spark):
    row = ("Ann12", "99", " Cole45 ", "m", "f", "cash")
    df = spark.createDataFrame([row], "f string, m string, l string, ms string, g string, pm string")
    out = df.select(
        strip_digits("f").alias("f"), strip_digits("m").alias("m"), strip_digits("l").alias("l"),
        decode_marital("ms").alias("ms"), decode_gender("g").alias("g"), decode_payment_method("pm").alias("pm"),
        full_name(strip_digits("f"), strip_digits("m"), strip_digits("l")).alias("name"),
    ).first()
    assert (out.f, out.m, out.l) == ("Ann", "", "Cole")
    assert out.name == "Ann  Cole"
    assert (out.ms, out.g, out.pm) == ("Married", "Female", "Other")
    assert _one(spark, decode_payment_method("s"), row=(None,)) == "Unknown"
    assert _one(spark, full_name("s", F.lit(None).cast("string"), F.lit("Fox")), row=("Eve",)) == "Eve Fox"
    assert _one(spark, full_name("s", F.lit("B"), F.lit(None).cast("string")), row=("Eve",)) is None


def test_year_diff_counts_boundaries_and_safe_divide(spark):
    df = spark.createDataFrame([(dt.date(2000, 12, 31), dt.date(2001, 1, 1))], "a date, b date")
    assert df.select(year_diff("a", "b")).first()[0] == 1
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (1.0, 4.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_divide("a", "b", 0.0)).collect()] == [0.0, 0.0, 0.25]

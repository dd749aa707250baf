"""Cleaning expressions and exact rounding, checked on rows the tests build."""

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lojastar.functions import cleaning as C
from lojastar.functions.numeric import div_half_up


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_local_timestamp_accepts_only_the_sale_time_shapes(spark):
    # made-up sale time texts, good and deliberately broken, for the test
    cases = {
        "2025-01-01 10:08:58": dt.datetime(2025, 1, 1, 10, 8, 58),
        "2025-01-01T10:12:42": dt.datetime(2025, 1, 1, 10, 12, 42),
        "2025-01-01 10:00:00.123456": dt.datetime(2025, 1, 1, 10, 0, 0, 123456),
        "2025-01-01 10:00:00.5": dt.datetime(2025, 1, 1, 10, 0, 0, 500000),
        "2025-01-01 10:00:00.1234567": None,
        "2025-02-30 10:00:00": None,
        "0000-00-00 00:00:00": None,
        "01/01/2025 17:10": None,
        "2025-01-01": None,
        " 2025-01-01 10:00:00": None,
        "2025-01-01 10:00:00\n": None,
        "NULL": None,
        "": None,
        "not a time": None,
        None: None,
    }
    df = one_column(spark, list(cases), "string").select("v", C.local_timestamp(F.col("v")).alias("t"))
    got = {r.v: r.t for r in df.collect()}
    assert got == cases


def test_date_from_text_takes_date_or_date_time(spark):
    cases = {
        "2025-03-04": dt.date(2025, 3, 4),
        "2025-03-04 23:59:59": dt.date(2025, 3, 4),
        "31/02/2025": None,
        "0000-00-00": None,
        "ontem": None,
        "": None,
        "2025-02-29": None,
        "2024-02-29": dt.date(2024, 2, 29),
        None: None,
    }
    df = one_column(spark, list(cases), "string").select("v", C.date_from_text(F.col("v")).alias("d"))
    assert {r.v: r.d for r in df.collect()} == cases


def test_money_rounds_half_up_and_nulls_nan_and_overflow(spark):
    values = [1.005, 2.675, -1.005, 12.345, 0.1 + 0.2, float("nan"), 1e12, 10.0, None]
    expected = [Decimal("1.01"), Decimal("2.68"), Decimal("-1.01"), Decimal("12.35"), Decimal("0.30"), None, None, Decimal("10.00"), None]
    df = one_column(spark, values, "double").select(C.money(F.col("v")).alias("m"))
    assert [r.m for r in df.collect()] == expected


def test_two_letter_code(spark):
    cases = {"SP": True, "sp": False, " SP": False, "SPX": False, "S1": False, "AB\n": False, "ÃO": False}
    df = one_column(spark, list(cases), "string").select("v", C.two_letter_code(F.col("v")).alias("ok"))
    assert {r.v: r.ok for r in df.collect()} == cases
    assert one_column(spark, [None], "string").select(C.two_letter_code(F.col("v")).alias("ok")).first().ok is None


def reference_half_up(num: Decimal, den: Decimal, scale: int):
    """Exact rational num/den rounded half away from zero, as a Decimal."""
    if den == 0:
        return None
    exact = Fraction(num) / Fraction(den) * 10**scale
    magnitude = abs(exact)
    whole = magnitude.numerator // magnitude.denominator
    if magnitude - whole >= Fraction(1, 2):
        whole += 1
    signed = -whole if exact < 0 else whole
    return Decimal(signed).scaleb(-scale).quantize(Decimal(1).scaleb(-scale))


cents = st.integers(min_value=-(10**15), max_value=10**15)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=30))
def test_div_half_up_matches_exact_rational_rounding(spark, pairs):
    rows = [(Decimal(n).scaleb(-2), Decimal(d).scaleb(-2)) for n, d in pairs]
    df = spark.createDataFrame(rows, "n decimal(38,2), d decimal(38,2)")
    got = [r.q for r in df.select(div_half_up(F.col("n"), F.col("d"), 2).alias("q")).collect()]
    assert got == [reference_half_up(n, d, 2) for n, d in rows]


def test_div_half_up_rounds_halves_away_from_zero(spark):
    rows = [(Decimal("1.00"), Decimal("8.00")), (Decimal("-1.00"), Decimal("8.00")), (Decimal("5.00"), Decimal("0.00")), (Decimal("2.00"), Decimal("3.00"))]
    df = spark.createDataFrame(rows, "n decimal(38,2), d decimal(38,2)")
    got = [r.q for r in df.select(div_half_up(F.col("n"), F.col("d"), 2).alias("q")).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), None, Decimal("0.67")]

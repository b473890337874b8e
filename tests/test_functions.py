"""Column functions: dates, money, buckets, GSTIN checks and report formatting."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledger_recon.functions import dates, gstin, money, periods


def one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("x")).first().x


@pytest.mark.parametrize("value,expected", [
    ("2023-04-03", dt.date(2023, 4, 3)), ("3/4/2023", dt.date(2023, 4, 3)), ("03/04/2023", dt.date(2023, 4, 3)),
    ("3-4-2023", dt.date(2023, 4, 3)), ("3-apr-2023", dt.date(2023, 4, 3)), ("03-APR-23", dt.date(2023, 4, 3)),
    ("30/02/2024", None), ("TBD", None), (" 2023-04-03", None), ("2023-4-3", None), ("3/4/23", None), (None, None),
])
def test_sales_dates(spark, value, expected):
    assert one(spark, lambda c: dates.parse_date(c, dates.SALES_FORMS), value) == expected


def test_purchase_dates_reject_other_forms(spark):
    assert one(spark, lambda c: dates.parse_date(c, dates.PURCHASE_FORMS), "03-Apr-23") is None


@pytest.mark.parametrize("value,expected", [(100.99, 100), (-100.99, -100), (100.005, 100), (None, None)])
def test_whole_rupees_truncate_toward_zero(spark, value, expected):
    assert one(spark, money.whole_rupees, value, "double") == expected


@pytest.mark.parametrize("value,expected", [(1005.0, 1000), (1015.0, 1020), (-1005.0, -1000), (1004.99, 1000)])
def test_bucket_ties_to_even(spark, value, expected):
    assert int(one(spark, lambda c: money.bucket(money.money(c)), value, "double")) == expected


def plain_check(first14: str) -> str:
    """The check character computed in plain Python, one character at a time."""
    total = 0
    for pos, ch in enumerate(first14, 1):
        product = gstin.BASE36.index(ch) * (2 if pos % 2 == 0 else 1)
        total += product // 36 + product % 36
    return gstin.BASE36[(36 - total % 36) % 36]


def test_gstin_check_character(spark):
    # A made-up identifier for the test, completed with its own check character.
    base = "27QWXYZ4321K1Z"
    good = base + plain_check(base)
    wrong = base + ("A" if good[-1] != "A" else "B")
    assert one(spark, gstin.gstin_problem, good) is None
    assert one(spark, gstin.gstin_problem, wrong) == "check"
    assert one(spark, gstin.gstin_problem, good.lower()) == "pattern"
    assert one(spark, gstin.gstin_problem, good + " ") == "length"


@pytest.mark.parametrize("base", ["09UOXZV5761Q1Z", "24EFIZT1522R1Z", "00AAAAA0000A1Z", "99ZZZZZ9999Z9Z"])
def test_gstin_check_matches_plain_python(spark, base):
    assert one(spark, gstin.check_character, base + "0") == plain_check(base)


def test_periods(spark):
    assert one(spark, lambda c: periods.period_of_index(periods.month_index(c) + 1), "122024") == "012025"
    assert one(spark, periods.quarter_label, "012024") == "Q4 2023-24"
    assert one(spark, periods.financial_year_label, "042023") == "2023-24"

"""Return periods written MMYYYY, as month numbers and financial years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_index(c="return_period") -> Column:
    """Months since year 0: consecutive periods differ by exactly 1."""
    p = _col(c)
    return F.substring(p, 3, 4).cast("int") * 12 + F.substring(p, 1, 2).cast("int") - 1


def period_of_index(idx: Column) -> Column:
    """The MMYYYY text of a month index."""
    return F.concat(F.lpad((idx % 12 + 1).cast("string"), 2, "0"),
                    F.lpad(F.floor(idx / 12).cast("string"), 4, "0"))


def period_start(c="return_period") -> Column:
    p = _col(c)
    return F.make_date(F.substring(p, 3, 4).cast("int"), F.substring(p, 1, 2).cast("int"), F.lit(1))


def period_end(c="return_period") -> Column:
    """Midnight at the start of the month after the period."""
    return F.add_months(period_start(c), 1).cast("timestamp")


def financial_year_start(c="return_period") -> Column:
    """Calendar year in which the April-to-March financial year begins."""
    idx = month_index(c)
    return F.floor((idx - 3) / 12).cast("int")


def financial_year_label(c="return_period") -> Column:
    """'2023-24' for April 2023 to March 2024."""
    start = financial_year_start(c)
    return F.concat(start.cast("string"), F.lit("-"), F.lpad(((start + 1) % 100).cast("string"), 2, "0"))


def quarter_label(c="return_period") -> Column:
    """'Q1 2023-24' for April to June 2023."""
    idx = month_index(c)
    quarter = F.floor(((idx - 3) % 12) / 3).cast("int") + 1
    return F.concat(F.lit("Q"), quarter.cast("string"), F.lit(" "), financial_year_label(c))

"""Strict date parsing: a form must fit the whole text and name a real day."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January to December, matched in any case.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")

# Each form: whole-text pattern, and the groups holding day, month and year.
_FORMS = {
    "yyyy-MM-dd": (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z", 3, 2, 1),
    "d/M/yyyy": (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", 1, 2, 3),
    "d-M-yyyy": (r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z", 1, 2, 3),
    "d-MMM-yyyy": (r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})\z", 1, 2, 3),
    "d-MMM-yy": (r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})\z", 1, 2, 3),
}

SALES_FORMS = ("yyyy-MM-dd", "d/M/yyyy", "d-M-yyyy", "d-MMM-yyyy", "d-MMM-yy")
PURCHASE_FORMS = ("yyyy-MM-dd", "d/M/yyyy")
PORTAL_FORMS = ("d/M/yyyy",)
FILING_FORMS = ("d-M-yyyy",)


def _month_number(text: Column) -> Column:
    lookup = F.create_map(*chain.from_iterable(
        (F.lit(name), F.lit(f"{i:02d}")) for i, name in enumerate(MONTH_ABBREVIATIONS, 1)))
    return F.try_element_at(lookup, F.lower(text))


def _one_form(text: Column, form: str) -> Column:
    pattern, day_group, month_group, year_group = _FORMS[form]
    day = F.lpad(F.regexp_extract(text, pattern, day_group), 2, "0")
    month = F.regexp_extract(text, pattern, month_group)
    month = _month_number(month) if "MMM" in form else F.lpad(month, 2, "0")
    year = F.regexp_extract(text, pattern, year_group)
    if form.endswith("-yy"):
        year = F.concat(F.lit("20"), year)
    iso = F.concat_ws("-", year, month, day)
    return F.when(text.rlike(pattern), F.try_to_date(iso, "yyyy-MM-dd"))


def parse_date(c, forms=SALES_FORMS) -> Column:
    """The first form that fits the whole text and gives a calendar date, else null."""
    text = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[_one_form(text, f) for f in forms])


def day_text(c) -> Column:
    """The text of a date cell without its time of day; other texts stay as they are."""
    return F.regexp_replace(c, r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z", "$1")


def unreadable(c, forms) -> Column:
    """Text is present but no accepted form reads it."""
    text = F.col(c) if isinstance(c, str) else c
    return text.isNotNull() & parse_date(text, forms).isNull()

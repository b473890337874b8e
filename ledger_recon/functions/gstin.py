"""GSTIN shape and check-character tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-36 digits in value order: '0' is worth 0, 'Z' is worth 35.
BASE36 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# State code, PAN (five letters, four digits, a letter), entity number, 'Z', check.
GSTIN_PATTERN = r"^[0-9]{2}[A-Z]{5}[0-9]{4}[A-Z][1-9A-Z]Z[0-9A-Z]$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_character(c) -> Column:
    """The check character of the first 14 characters.

    Weights alternate 1, 2 from the left, ending with 2 on the 14th
    character; each product adds its quotient and remainder by 36.
    """
    g = _col(c)
    total = F.lit(0)
    for pos in range(1, 15):
        value = F.instr(F.lit(BASE36), F.substring(g, pos, 1)) - 1
        product = value * (2 if pos % 2 == 0 else 1)
        total = total + F.floor(product / 36) + product % 36
    check = (36 - total % 36) % 36
    return F.substring(F.lit(BASE36), (check + 1).cast("int"), 1)


def gstin_problem(c) -> Column:
    """'length', 'pattern' or 'check' for the first test failed, else null."""
    g = _col(c)
    return (F.when(F.length(g) != 15, F.lit("length"))
            .when(~g.rlike(GSTIN_PATTERN), F.lit("pattern"))
            .when(F.substring(g, 15, 1) != check_character(g), F.lit("check")))


def pan(c) -> Column:
    """Characters 3 to 12, the legal entity's PAN, for 15-character values."""
    g = _col(c)
    return F.when(F.length(g) == 15, F.substring(g, 3, 10))


def state_code(c) -> Column:
    return F.substring(_col(c), 1, 2)

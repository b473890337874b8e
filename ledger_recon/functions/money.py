"""Money, rates and amount buckets as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(7, 3)
BUCKET = T.DecimalType(18, 0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _no_nan(c) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def money(c) -> Column:
    """Rupees rounded half-up to paise; a blank or NaN cell is null."""
    return _no_nan(c).cast(MONEY)


def rate(c) -> Column:
    """A tax rate in percent, to three decimals."""
    return _no_nan(c).cast(RATE)


def whole_rupees(c) -> Column:
    """Paise dropped, toward zero: 100.99 gives 100, -100.99 gives -100."""
    return money(c).cast(T.LongType())


def signed(c, negate: Column) -> Column:
    """The amount negated where ``negate`` holds; nulls stay null."""
    c = _col(c)
    return F.when(negate, -c).otherwise(c)


def bucket(c, digits: int = -1) -> Column:
    """Amount rounded half-to-even to ``10 ** -digits``: 1005 gives 1000, 1015 gives 1020."""
    return F.bround(_col(c), digits).cast(BUCKET)


def total_tax(prefix: str = "", suffix: str = "") -> Column:
    """cgst + sgst + igst with nulls counted as 0."""
    parts = [F.coalesce(F.col(f"{prefix}{h}{suffix}"), F.lit(0)) for h in ("cgst", "sgst", "igst")]
    return parts[0] + parts[1] + parts[2]


def zero_if_null(c) -> Column:
    return F.coalesce(_col(c), F.lit(0).cast(MONEY))

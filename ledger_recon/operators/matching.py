"""Existence matching between the two sides of a ledger.

A line is unmatched when no line of the other side equals it on the key.
Matching tests existence, not pairing: one line clears any number of equal
lines opposite. Null keys match null keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_condition(left: DataFrame, right: DataFrame, exact=(), null_safe=()) -> Column:
    """Equality on ``exact`` keys (never null) and null-safe equality on the rest."""
    parts = [left[k] == right[k] for k in exact] + [left[k].eqNullSafe(right[k]) for k in null_safe]
    return reduce(lambda a, b: a & b, parts)


def unmatched(left: DataFrame, right: DataFrame, exact=(), null_safe=()) -> DataFrame:
    """Rows of ``left`` with no equal-keyed row in ``right`` (a left anti join)."""
    return left.join(right, key_condition(left, right, exact, null_safe), "left_anti")


def matched(left: DataFrame, right: DataFrame, exact=(), null_safe=()) -> DataFrame:
    """Rows of ``left`` with at least one equal-keyed row in ``right`` (a left semi join)."""
    return left.join(right, key_condition(left, right, exact, null_safe), "left_semi")


def two_way_unmatched(a: DataFrame, b: DataFrame, exact=(), null_safe=(),
                      sides=("books_only", "portal_only")) -> DataFrame:
    """Unmatched rows of both sides, tagged with ``side``.

    Both anti joins shuffle each input on the same key, so Spark reuses each
    side's exchange for both directions.
    """
    a_only = unmatched(a, b, exact, null_safe).withColumn("side", F.lit(sides[0]))
    b_only = unmatched(b, a, exact, null_safe).withColumn("side", F.lit(sides[1]))
    return a_only.unionByName(b_only)

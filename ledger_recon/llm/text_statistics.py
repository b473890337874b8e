"""Counts over whole texts, as built-in column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def with_statistics(docs: DataFrame, text_col: str = "text", more: bool = False) -> DataFrame:
    """Add the struct ``stats`` to each row; a null text counts as an empty one.

    - ``n_words`` and ``word_chars``: words and the characters in them
    - ``n_symbols``: characters of ``#*$%&|<>``
    - ``n_lines`` and ``n_dup_lines``: lines with a word, and those equal to an earlier line
    - ``n_repeat_words``: words in five-word windows that the text holds twice or more

    With ``more`` also ``n_distinct_words``, ``n_capitals``, ``n_marks``
    (exclamation and question marks), ``n_digits`` and ``n_stops`` (full stops).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumn("_words", F.filter(F.split(text, SPACE), lambda w: w != "")).withColumn("_lines", lines)
    n = F.size("_words")
    # Each window is known by its hash; texts without a repeated one are done here.
    window = F.transform(F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]))
    out = out.withColumn("_windows", F.when(n > WINDOW, window))
    by_hash = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn("_by_hash", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), by_hash))
    again = F.filter("_by_hash", lambda x, j: F.coalesce(x.h == F.get("_by_hash", j - 1).h, F.lit(False))
                     | F.coalesce(x.h == F.get("_by_hash", j + 1).h, F.lit(False)))
    places = F.array_sort(F.transform(again, lambda x: x.i))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate(places, start, lambda a, i: F.struct(i.alias("last"), (a.n + F.least(F.lit(WINDOW), i - a.last)).alias("n")),
                          lambda a: a.n)
    columns = {
        "n_words": n, "word_chars": F.length(F.array_join("_words", "")), "n_symbols": _count(text, SYMBOLS),
        "n_lines": F.size("_lines"), "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    if more:
        columns |= {"n_distinct_words": F.size(F.array_distinct("_words")), "n_capitals": _count(text, r"\p{Lu}"),
                    "n_marks": _count(text, "[!?]"), "n_digits": _count(text, "[0-9]"), "n_stops": _count(text, r"\.")}
    # One row from a generator: filters on the counts stay above it, so the counts are worked out once.
    stats = F.struct(*[c.cast("long").alias(k) for k, c in columns.items()])
    return out.select(*[f"`{c}`" for c in docs.columns], F.explode_outer(F.array(stats)).alias("stats"))

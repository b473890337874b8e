"""Find exact copies of texts by comparing lists of chunk identifiers.

Each text is cut where its content says so: at the first line break or mark
that ends a sentence after ``FEWEST`` characters, and after ``MOST`` at the
latest. A chunk is known by a 64-bit identifier, which is checked against the
SHA-256 of all chunks that carry it. Two texts are equal if their identifiers
are, in order; the texts themselves are read once and never move.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_recon.session import saved

FEWEST = 1024
MOST = 4096
#: A group is hot if it holds more than one in this many rows, so there are fewer hot groups than this.
HOT_SHARE = 1000


def folded(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # lower() is several times faster, but right only where no other character has a lower case.
    others = text.rlike(r"[\p{javaUpperCase}\p{javaTitleCase}&&[^A-Z]]")
    return F.when(others, F.translate(text, string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.lower(text))


def chunks(text: Column) -> Column:
    """The chunks of a text in order; joined they give the text again."""
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{{FEWEST},{MOST}}}?(?<=[\n.!?])|.{{1,{MOST}}}"), F.lit(0))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", identifier=F.xxhash64) -> DataFrame:
    """Group equal texts and say which row of each group stays.

    Texts are equal if they are identical once A-Z is in lower case; null
    counts as empty, and all empty texts are copies of each other. The row
    with the largest id stays (a null id comes last; of rows that share the
    largest id, exactly one stays). Returns one row per input row: ``id_col``,
    ``keep_id`` (the id that stays), ``group_size``, ``kept`` and
    ``text_sha256`` (of the text with A-Z in lower case). Other input columns
    are not read.

    ``identifier`` gives a chunk's short identifier. Chunks that differ but
    share one are told apart by a number of their own.
    """
    text = docs.select(F.col(id_col).alias("id"), folded(F.col(text_col)).alias("text"))
    part = lambda c: F.struct(identifier(c).alias("short"), F.unhex(F.sha2(c, 256)).alias("digest"))
    rows = saved(text.select("id", F.monotonically_increasing_id().alias("row"), F.sha2("text", 256).alias("text_sha256"),
                             F.transform(chunks(F.col("text")), part).alias("parts")), "chunk-recipes")
    recipes = _verified(rows).drop("parts")
    groups = saved(recipes.groupBy("recipe", "numbers").agg(
        F.count(F.lit(1)).alias("group_size"), F.max(F.struct("id", "row")).alias("keep")), "equal-recipes")
    # Copies of a hot group meet it where they are; the others are shuffled to theirs.
    hot = F.broadcast(groups.filter(F.col("group_size") * HOT_SHARE > rows.count()))
    key = ["recipe", "numbers"]
    met = recipes.join(hot, key).unionByName(recipes.join(hot.select(key), key, "left_anti").join(
        groups.filter(F.col("group_size") * HOT_SHARE <= rows.count()), key))
    return met.select(F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
                      (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def _verified(rows: DataFrame) -> DataFrame:
    """Add ``recipe``, a row's short identifiers, and ``numbers``, which tell apart those that several chunks share."""
    recipes = rows.withColumn("recipe", F.col("parts.short"))
    parts = rows.select("row", F.posexplode("parts").alias("place", "part")).select("row", "place", "part.*")
    known = parts.select("short", "digest").distinct()
    shared = known.groupBy("short").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    number = F.row_number().over(Window.partitionBy("short").orderBy("digest"))
    doubtful = saved(known.join(shared, "short", "left_semi").withColumn("number", number), "shared-identifiers")
    none = F.array().cast("array<struct<place: int, number: int>>")
    if doubtful.isEmpty():
        return recipes.withColumn("numbers", none)
    numbers = parts.join(doubtful, ["short", "digest"]).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("place", "number"))).alias("numbers"))
    return recipes.join(numbers, "row", "left").withColumn("numbers", F.coalesce("numbers", none))

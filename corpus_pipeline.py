"""Prepare a document corpus for training: filter, remove copies and pack.

Each stage takes the documents that the one before it kept. Its result is
written as Parquet and read again, so that no stage repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_recon.llm import jobs, packing, quality_model, quality_rules, repeated_spans, simhash
from ledger_recon.session import saved

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Repeated strings of this length or more are cut: passages of 50 words have 250 bytes and more.
PASSAGE_BYTES = 240


def _kept(docs: DataFrame, condition) -> DataFrame:
    """Rows whose text meets a condition, with all their columns whatever the names."""
    rows = docs.select(F.struct("*").alias("_row"), F.col("text").alias("_text"))
    return condition(rows).select("_row.*")


def keep_sound_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _kept(docs, lambda rows: quality_rules.judged(rows, "_text").filter("kept"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, fitted to the labelled ones, scores as poor."""
    model = quality_model.fit(jobs.table(spark, sf_dir, "documents"), jobs.table(spark, sf_dir, "labels"))
    return _kept(docs, lambda rows: quality_model.with_features(rows, "_text").filter(model.score() >= jobs.GOOD_SCORE))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Rows are told apart by id and text, so that null or repeated ids lose no text.
    """
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.md5("text").alias("digest")).alias("key"), "text")
    first = (simhash.near_duplicates(rows, "key", "text", shingle_words=4, max_bits=4)
             .select(F.col("component_id").alias("first")).distinct())
    return rows.join(first, F.col("key").eqNullSafe(F.col("first")), "left_semi").dropDuplicates(["key"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur again, in the same document or another; documents stay, with what is left of their text."""
    cut = repeated_spans.without_repeats(docs.select(F.struct("*").alias("row"), "text"), "row", "text", length=PASSAGE_BYTES)
    # A cut can fall within a character; what is left of the character goes too.
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\uFFFD", "")
    changed = F.size("removed") > 0
    return cut.select("row.*", changed.alias("_changed"), text.alias("_text")).select(
        *[{"text": F.when(F.col("_changed"), F.col("_text")).otherwise(F.col("text")),
           "n_chars": F.when(F.col("_changed"), F.length("_text")).otherwise(F.col("n_chars")).cast("long")}.get(
               c, F.col(c)).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 1,024 tokens."""
    return packing.packed(docs, jobs.tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=jobs.CAPACITY)


STAGES = [
    ("quality rules", keep_sound_texts),
    ("quality classifier", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = jobs.table(spark, sf_dir, "documents").select(*COLUMNS)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

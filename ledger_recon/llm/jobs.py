"""The operators applied to a folder of landed tables: one function of (spark, folder) per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_recon.llm import (
    byte_bpe, exact_copies, languages, packing, paragraphs, passages, quality_model, quality_rules, repeated_spans, simhash,
    token_files, vector_search,
)
from ledger_recon.session import new_run_dir

CAPACITY = 1024
GOOD_SCORE = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near copies: SimHash over four-word shingles, linked at four differing bits or fewer."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def repeated_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the paragraphs that documents share, exactly or at a shingle similarity of 0.8 or more, and shared passages.

    Rows of passages, which may begin and end within lines, have ``first_word``
    and ``end_word`` in place of ``paragraph``.
    """
    docs = table(spark, tables_dir, "documents")
    return paragraphs.repeated_paragraphs(docs).unionByName(passages.repeated_passages(docs), allowMissingColumns=True)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best partners, by inner product in 1/64 steps, of every 20th vector."""
    return vector_search.top_k(table(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0, k=20, scale=64)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language with profiles learned from three quarters of those that name one."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    found = languages.identify(docs, languages.learn_profiles(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut strings of 400 bytes that occur more than once; report what went and a digest of what is left."""
    cut = repeated_spans.without_repeats(table(spark, tables_dir, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.end - s.first)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the quality rules keep it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_rules.judged(docs).select("doc_id", *[f"stats.{c}" for c in counts], "base_failed", "kept", "rejected_by")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as compressed token files, read them back and describe each document's ids."""
    path = new_run_dir(spark, "token-files")
    token_files.write(table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.read(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def document_byte_bpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each document to byte-level BPE ids and decode them again, as counts and digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    ids = byte_bpe.encode(table(spark, tables_dir, "documents"), ranks)
    return byte_bpe.decode(ids, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1,024 tokens."""
    return packing.packed(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2,
                          capacity=CAPACITY)


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document with rules learned from four fifths of the quality labels."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_model.fit(docs, table(spark, tables_dir, "labels").filter(fold("doc_id", 5) != 0))
    return (quality_model.with_features(docs).withColumn("score", model.score())
            .select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")))


def exact_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z; the one with the largest id stays."""
    return exact_copies.exact_copies(table(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")

"""Watch a landing folder and bind each new workbook as it arrives.

A file stream of ``binaryFile`` rows picks up new ``.xlsx`` files. A micro-batch
takes all that wait, up to a total size, so that the executors share them.
Each batch parses its files on the executors, validates and binds them, and
writes its bound lines, outcomes and unreadable files into a ``batch_id``
partition of each table. A replayed batch rewrites only its own
partition, and the stream's checkpoint makes every file processed once.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledger_recon.sources import sheets
from ledger_recon.sources.workbooks import PARSED, _parse_batches, relative_name
from ledger_recon.streaming.landing import read_or_empty, run_batches

#: A micro-batch takes waiting workbooks up to this size in all.
BATCH_BYTES = 1 << 30
OUTCOME_COLUMNS = ("file_id", "file_name", "kind", "reason", "lines")
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType(), False), T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False), T.StructField("content", T.BinaryType(), True),
])


def default_file_id(file_name: Column) -> Column:
    """A stable id from the file's path below the landing folder."""
    return F.xxhash64(file_name)


def _write(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def workbook_stream_ingest(spark: SparkSession, folder: str, out_dir: str, file_id=default_file_id,
                           file_name=None, max_files: int | None = None) -> None:
    """Bind workbooks arriving under ``folder`` into the sales and purchase line tables."""
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    name_of = file_name or (lambda c: c)
    stream = (spark.readStream.format("binaryFile").schema(BINARY_FILE).option("pathGlobFilter", "*.xlsx")
              .option("recursiveFileLookup", "true").option(*limit)
              .load(folder).select("path", "content"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rel = relative_name(F.col("path"), folder)
        parsed = (batch.mapInArrow(_parse_batches, PARSED)
                  .withColumn("file_id", file_id(rel)).withColumn("file_name", name_of(rel))
                  .withColumn("batch_id", F.lit(batch_id))).persist()
        rows = parsed.filter(F.col("error").isNull()).select(
            "file_id", "file_name", "sheet_name", "sheet_idx", "row_no", "cells")
        sales_lines = sheets.sales_sheet_binding(rows).withColumn("batch_id", F.lit(batch_id)).persist()
        purchase_lines = sheets.purchase_sheet_binding(rows).withColumn("batch_id", F.lit(batch_id)).persist()
        counts = (sales_lines.select("file_id").unionByName(purchase_lines.select("file_id"))
                  .groupBy("file_id").agg(F.count(F.lit(1)).alias("lines")))
        outcomes = (sheets.file_outcomes(rows).join(counts, "file_id", "left")
                    .fillna(0, subset=["lines"]))
        bad = (parsed.filter(F.col("error").isNotNull())
               .select("file_id", "file_name", F.lit(None).cast("string").alias("kind"),
                       F.lit("unreadable workbook").alias("reason"), F.lit(0).cast("long").alias("lines")))
        _write(sales_lines, os.path.join(out_dir, "sales_lines"))
        _write(purchase_lines, os.path.join(out_dir, "purchase_lines"))
        _write(outcomes.unionByName(bad).select(*OUTCOME_COLUMNS).withColumn("batch_id", F.lit(batch_id)),
               os.path.join(out_dir, "outcomes"))
        for df in (parsed, sales_lines, purchase_lines):
            df.unpersist()
    run_batches(stream, handle, os.path.join(out_dir, "_checkpoint"))


def outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("file_name", T.StringType()),
                           T.StructField("kind", T.StringType()), T.StructField("reason", T.StringType()),
                           T.StructField("lines", T.LongType()), T.StructField("batch_id", T.LongType())])
    return read_or_empty(spark, os.path.join(out_dir, "outcomes"), schema).select(*OUTCOME_COLUMNS)

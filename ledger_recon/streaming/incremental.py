"""Incremental jobs that keep result tables current as ledger rows stream in.

Each micro-batch lands its new rows (copies dropped on the landing id, also
across batches), finds the scopes it touches, recomputes the batch job for
exactly those scopes from everything landed so far, and replaces their rows of
the result table. Tables have folders for periods and batches, not for scopes,
so that a batch costs as much as its rows, however many filers they come from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_recon import SCOPE
from ledger_recon.plans import purchases, sales
from ledger_recon.plans.checks import quarantine_reasons
from ledger_recon.plans.portal import DAY, LATE_DAYS, late_by
from ledger_recon.plans.purchases import PurchaseLines
from ledger_recon.schemas import TABLES
from ledger_recon.streaming.landing import (
    append_new_rows, read_current, read_or_empty, replace_scopes, run_batches, same_partitions, split_tables,
    stream_table, union_streams,
)

SALES_TABLES = ("sales_books", "sales_portal")
PURCHASE_TABLES = ("purchase_books", "portal_invoices", "portal_notes")


def _landed(spark, out_dir, names, touched):
    return {n: same_partitions(read_or_empty(spark, os.path.join(out_dir, "landed", n), TABLES[n]), touched, "return_period")
            .join(touched, list(SCOPE), "left_semi") for n in names}


def _scope_job(spark: SparkSession, sources: dict, out_dir: str, compute, max_files=None) -> None:
    """Run ``compute(landed tables of touched scopes) -> {result name: DataFrame}`` per batch."""
    names = tuple(sources)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        touched = batch.select(*SCOPE).distinct().checkpoint()
        for n, rows in split_tables(batch, names).items():
            append_new_rows(spark, rows, os.path.join(out_dir, "landed", n))
        for result_name, df in compute(_landed(spark, out_dir, names, touched)).items():
            replace_scopes(df, touched, os.path.join(out_dir, result_name), SCOPE, batch_id)
        batch.unpersist()
    run_batches(union_streams(spark, sources, max_files), handle, os.path.join(out_dir, "_checkpoint"))


def incremental_sales_reconciliation(spark, sources: dict, out_dir: str, max_files=None) -> None:
    """Keep ``sales_exceptions`` and ``sales_rejected`` current per touched scope."""
    def compute(t):
        b, p = t["sales_books"], t["sales_portal"]
        return {"sales_exceptions": sales.sales_reconciliation(b, p), "sales_rejected": sales.rejected_rows(b, p)}
    _scope_job(spark, sources, out_dir, compute, max_files)


def incremental_supplier_summary(spark, sources: dict, out_dir: str, max_files=None) -> None:
    """Keep ``supplier_summary`` current per touched scope."""
    def compute(t):
        lines = PurchaseLines(t["purchase_books"], t["portal_invoices"], t["portal_notes"])
        return {"supplier_summary": purchases.supplier_summary(lines)}
    _scope_job(spark, sources, out_dir, compute, max_files)


def incremental_purchase_reconciliation(spark, sources: dict, out_dir: str, max_files=None) -> None:
    """Keep ``purchase_exceptions`` current per touched scope."""
    def compute(t):
        lines = PurchaseLines(t["purchase_books"], t["portal_invoices"], t["portal_notes"])
        return {"purchase_exceptions": purchases.purchase_reconciliation(lines)}
    _scope_job(spark, sources, out_dir, compute, max_files)


def current(spark: SparkSession, out_dir: str, name: str, like: DataFrame) -> DataFrame:
    """The current rows of an incrementally maintained result table."""
    return read_current(spark, os.path.join(out_dir, name), like.schema, like.columns, SCOPE)


# Document key of the current portal snapshot.
DOCUMENT_KEY = ("filer_gstin", "return_period", "supplier_gstin", "invoice_number", "part")
SNAPSHOT_COLUMNS = (*DOCUMENT_KEY, "line_id", "loaded_at", "taxable_value", "versions")


def portal_snapshot_upsert(spark, sources: dict, out_dir: str, max_files=None) -> None:
    """Merge each batch into the current portal table: the latest download of a document wins.

    "Latest" is the greatest (loaded_at, src_file, row_no). The merge is a
    max per key, so applying a batch twice changes nothing.
    """
    path = os.path.join(out_dir, "snapshot")
    cols = ("line_id", "loaded_at", "src_file", "row_no", "taxable_value")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parts = split_tables(batch, tuple(sources))
        rows = None
        for name, df in parts.items():
            d = df.select(*SCOPE, "supplier_gstin", "invoice_number",
                          F.lit("invoices" if name == "portal_invoices" else "notes").alias("part"), *cols,
                          F.array("line_id").alias("line_ids"))
            rows = d if rows is None else rows.unionByName(d)
        touched = rows.select(*SCOPE).distinct().checkpoint()
        like = rows.limit(0)
        old = (same_partitions(read_current(spark, path, like.schema, like.columns, SCOPE, before=batch_id), touched, "return_period")
               .join(touched, list(SCOPE), "left_semi"))
        merged = (rows.unionByName(old).groupBy(*DOCUMENT_KEY).agg(
            F.max_by(F.struct(*cols), F.struct("loaded_at", "src_file", "row_no")).alias("best"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("line_ids")))).alias("line_ids"))
            .select(*DOCUMENT_KEY, *[F.col(f"best.{c}").alias(c) for c in cols], "line_ids"))
        replace_scopes(merged, touched, path, SCOPE, batch_id)
        batch.unpersist()
    run_batches(union_streams(spark, sources, max_files), handle, os.path.join(out_dir, "_checkpoint"))


def snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    from pyspark.sql import types as T
    schema = T.StructType([
        *[T.StructField(c, T.StringType()) for c in DOCUMENT_KEY],
        T.StructField("line_id", T.LongType()), T.StructField("loaded_at", T.TimestampType()),
        T.StructField("src_file", T.StringType()), T.StructField("row_no", T.IntegerType()),
        T.StructField("taxable_value", T.DoubleType()), T.StructField("line_ids", T.ArrayType(T.LongType())),
    ])
    df = read_current(spark, os.path.join(out_dir, "snapshot"), schema, schema.fieldNames(), SCOPE)
    return df.withColumn("versions", F.size("line_ids").cast("long")).select(*SNAPSHOT_COLUMNS)


def streaming_books_quarantine(spark, source: str, out_dir: str) -> None:
    """Pass clean register rows on and divert incomplete ones, as two exactly-once streams."""
    rows = stream_table(spark, source, "purchase_books").withColumn("reasons", quarantine_reasons())
    for name, cond in (("clean", F.size("reasons") == 0), ("quarantine", F.size("reasons") > 0)):
        df = rows.filter(cond)
        if name == "clean":
            df = df.drop("reasons")
        else:
            df = df.select("line_id", *SCOPE, "src_file", "row_no", "reasons")
        q = (df.writeStream.format("parquet").option("path", os.path.join(out_dir, name))
             .option("checkpointLocation", os.path.join(out_dir, "_checkpoint", name))
             .trigger(availableNow=True).start())
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _monitor_job(spark, sources: dict, out_dir: str, project, keys, scope, aggregate, max_files=None,
                 announce=lambda rows: None):
    """Land projected rows once per key, then re-aggregate the scopes they touch."""
    landed_path = os.path.join(out_dir, "landed")
    result_path = os.path.join(out_dir, "result")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = project(batch).persist()
        touched = rows.select(*scope).distinct().checkpoint()
        announce(rows)
        append_new_rows(spark, rows, landed_path, keys=keys, partition_by=scope[-1:])
        landed = (same_partitions(read_or_empty(spark, landed_path, rows.schema), touched, scope[-1])
                  .join(touched, list(scope), "left_semi"))
        replace_scopes(aggregate(landed), touched, result_path, scope, batch_id)
        rows.unpersist()
    run_batches(union_streams(spark, sources, max_files), handle, os.path.join(out_dir, "_checkpoint"))


def hourly_portal_arrivals(spark, sources: dict, out_dir: str, max_files=None) -> None:
    """Rows, filers and files landed per table and clock hour; late rows are still counted."""
    def project(b):
        return b.select("table_name", "line_id", "filer_gstin", "src_file",
                        F.date_trunc("hour", "loaded_at").alias("window_start"),
                        F.to_date("loaded_at").alias("landed_on"))

    def aggregate(df):
        return df.groupBy("table_name", "landed_on", "window_start").agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct("filer_gstin").alias("filers"),
            F.countDistinct("src_file").alias("files"))
    _monitor_job(spark, sources, out_dir, project, ("table_name", "line_id"), ("table_name", "landed_on"),
                 aggregate, max_files)


def late_arrival_alerts(spark, sources: dict, out_dir: str, max_files=None) -> None:
    """Per table and scope with rows landed over 60 days after the period ended: first time, rows, files.

    ``alerts`` gets a row when a table and scope first has a late row, and never
    another one, also after a restart. ``result`` keeps the totals current.
    """
    def project(b):
        return (b.filter(late_by("loaded_at", "return_period") > LATE_DAYS * DAY)
                .select("table_name", "line_id", *SCOPE, "src_file", "loaded_at"))

    def aggregate(df):
        return df.groupBy("table_name", *SCOPE).agg(
            F.min("loaded_at").alias("first_late_at"), F.count(F.lit(1)).alias("late_rows"),
            F.countDistinct("src_file").alias("late_files"))

    def alert(rows):
        first = rows.groupBy("table_name", *SCOPE).agg(F.min("loaded_at").alias("first_late_at"))
        append_new_rows(spark, first, f"{out_dir}/alerts", keys=("table_name", *SCOPE), partition_by=("table_name",))
    _monitor_job(spark, sources, out_dir, project, ("table_name", "line_id"), ("table_name", *SCOPE),
                 aggregate, max_files, alert)

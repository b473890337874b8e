"""Batch jobs that reconcile whole periods and write every result.

Each step saves its rows in a few files, from which the next steps and its
table are made, so a later step never recomputes an earlier one, a lost executor
only costs the step it was in, and nothing has to list a table's many folders.
Tables are partitioned by period and filer. A rerun, or a restart after a stop,
replaces the folders of the periods it computes, with nothing left over from
earlier data and no duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_recon import SCOPE
from ledger_recon.plans import purchases, reports, sales
from ledger_recon.plans.purchases import PurchaseLines
from ledger_recon.scope_files import replace_folders
from ledger_recon.session import saved
from ledger_recon.sources.tables import Ledgers

STATUS_COLUMNS = ("filer_gstin", "return_period", "sales_exceptions", "suppliers",
                  "flagged_suppliers", "purchase_exceptions", "sales_rejected")


def write_partitioned(df: DataFrame, path: str, period: str | None = None) -> None:
    """Replace the table at ``path``, or only its folder of one period.

    The whole period is replaced, so that a scope without rows this time
    keeps none from an earlier run. Rows are dealt out by ranges of scopes, so
    that a scope has one file, or a few if it is large or lies on a border.
    """
    by = ("return_period", "filer_gstin") if period is None else ("filer_gstin",)
    spark = df.sparkSession
    tasks = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = df.repartitionByRange(tasks, *by, F.xxhash64(*df.columns)).sortWithinPartitions(*by)
    replace_folders(rows if period is None else rows.drop("return_period"),
                    path if period is None else f"{path}/return_period={period}", by, "parquet")


def save_partitioned(df: DataFrame, path: str, period: str | None = None) -> DataFrame:
    """Write ``df`` as :func:`write_partitioned` does; returns its saved rows, which are faster to read."""
    rows = saved(df, os.path.basename(path).replace("_", "-"))
    write_partitioned(rows, path, period)
    return rows


def read_partitioned(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table written by :func:`write_partitioned`, columns in ``like``'s order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def _all_scopes(t: Ledgers) -> DataFrame:
    parts = [getattr(t, n).select(*SCOPE) for n in
             ("sales_books", "sales_portal", "purchase_books", "portal_invoices", "portal_notes")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def reconcile(spark: SparkSession, tables_dir: str, out_dir: str, period: str | None = None) -> DataFrame:
    """Reconcile every scope (of one period, if given) and write all results.

    Writes ``sales_exceptions``, ``sales_rejected``, ``supplier_summary`` and
    ``purchase_exceptions`` tables and the ``sales_report`` and
    ``purchase_report`` text files under ``out_dir``; returns one status row
    per scope, computed from the same rows.
    """
    t = Ledgers(spark, tables_dir, period)
    paths = {n: os.path.join(out_dir, n) for n in
             ("sales_exceptions", "sales_rejected", "supplier_summary", "purchase_exceptions",
              "sales_report", "purchase_report", "status")}

    books, portal = t.sales_books, t.sales_portal
    ex = save_partitioned(sales.sales_reconciliation(books, portal), paths["sales_exceptions"], period)
    rej = save_partitioned(sales.rejected_rows(books, portal), paths["sales_rejected"], period)

    lines = PurchaseLines(t.purchase_books, t.portal_invoices, t.portal_notes)
    summary = save_partitioned(purchases.supplier_summary(lines), paths["supplier_summary"], period)
    pex = save_partitioned(purchases.purchase_reconciliation_from(lines, summary), paths["purchase_exceptions"], period)

    rejected = rej.select(*SCOPE).distinct()
    reported = sales.sales_scopes(books, portal).join(rejected, list(SCOPE), "left_anti")
    reports.write_reports(saved(reports.sales_report(ex, sales.exception_counts(ex, reported)), "sales-report"),
                          paths["sales_report"], period)
    reports.write_reports(saved(reports.purchase_report(pex), "purchase-report"), paths["purchase_report"], period)
    return save_partitioned(status_rows(_all_scopes(t), ex, summary, pex, rejected), paths["status"], period)


def status_rows(scopes, ex, summary, pex, rejected) -> DataFrame:
    def count(df, name, cond=None):
        df = df if cond is None else df.filter(cond)
        return df.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias(name))
    out = (scopes
           .join(count(ex, "sales_exceptions"), list(SCOPE), "left")
           .join(count(summary, "suppliers"), list(SCOPE), "left")
           .join(count(summary, "flagged_suppliers", ~F.col("is_same")), list(SCOPE), "left")
           .join(count(pex, "purchase_exceptions"), list(SCOPE), "left")
           .join(rejected.withColumn("sales_rejected", F.lit(True)), list(SCOPE), "left"))
    return (out.fillna(0, subset=["sales_exceptions", "suppliers", "flagged_suppliers", "purchase_exceptions"])
            .fillna(False, subset=["sales_rejected"])
            .select(*STATUS_COLUMNS))


def reconcile_filing_period(spark: SparkSession, tables_dir: str, out_dir: str, period: str) -> DataFrame:
    """One return period for every filer; only that period's partitions are replaced."""
    return reconcile(spark, tables_dir, out_dir, period)


def reconcile_all_periods(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Every filer and period in one job; equal to per-period runs in any order."""
    return reconcile(spark, tables_dir, out_dir, None)

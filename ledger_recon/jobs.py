"""Job entry points: each takes a session and the folder of landed tables.

These are what a scheduler runs. Each reads the tables it needs with fixed
schemas and returns the result DataFrame; writing is left to the caller or
to the batch jobs in :mod:`ledger_recon.plans.batch`.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledger_recon.functions.money import rate as money_rate
from ledger_recon.plans import (
    batch, checks, followup, history, match_model, portal, purchases, reports, risk_model, sales, suggestions,
)
from ledger_recon.plans.purchases import PurchaseLines
from ledger_recon.schemas import TABLES
from ledger_recon.session import new_run_dir, saved
from ledger_recon.streaming import incremental, landing, returns
from ledger_recon.sources import sheets
from ledger_recon.sources.tables import Ledgers, read_table, table_path


def _purchase_lines(spark: SparkSession, tables_dir: str) -> PurchaseLines:
    t = Ledgers(spark, tables_dir)
    return PurchaseLines(t.purchase_books, t.portal_invoices, t.portal_notes)


def _sales(spark: SparkSession, tables_dir: str):
    t = Ledgers(spark, tables_dir)
    return t.sales_books, t.sales_portal


# Sales

def _partitioned(spark: SparkSession, df: DataFrame, out_dir: str | None) -> DataFrame:
    """``df``, after writing it to ``out_dir`` by period and filer if one is given."""
    if out_dir is None:
        return df
    batch.write_partitioned(df, out_dir)
    return batch.read_partitioned(spark, out_dir, df)


def sales_reconciliation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales exceptions, also written as the table ``out_dir`` if given."""
    return _partitioned(spark, sales.sales_reconciliation(*_sales(spark, tables_dir)), out_dir)


def sales_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.rejected_rows(*_sales(spark, tables_dir))


def sales_exception_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_exception_counts(*_sales(spark, tables_dir))


def sales_line_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_line_normalize(*_sales(spark, tables_dir))


def sales_customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_customer_totals(*_sales(spark, tables_dir))


def sales_value_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_value_consistency(*_sales(spark, tables_dir))


def sales_field_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_field_differences(sales_reconciliation(spark, tables_dir))


def customer_exception_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.customer_exception_summary(sales_reconciliation(spark, tables_dir))


# Purchases

def supplier_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Supplier totals and verdicts, also written as the table ``out_dir`` if given."""
    return _partitioned(spark, purchases.supplier_summary(_purchase_lines(spark, tables_dir)), out_dir)


def supplier_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.supplier_totals(_purchase_lines(spark, tables_dir))


def supplier_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.supplier_names(_purchase_lines(spark, tables_dir).portal_all)


def flagged_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.flagged_suppliers(supplier_summary(spark, tables_dir))


def flagged_supplier_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.flagged_supplier_lines(_purchase_lines(spark, tables_dir))


def bucket_matched_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.bucket_matched_lines(_purchase_lines(spark, tables_dir))


def purchase_reconciliation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Purchase exceptions, also written as the table ``out_dir`` if given."""
    lines = _purchase_lines(spark, tables_dir)
    # The summary is needed on both sides of the match; written once, it is not worked out again.
    summary = saved(purchases.supplier_summary(lines), "supplier-summary")
    return _partitioned(spark, purchases.purchase_reconciliation_from(lines, summary), out_dir)


def purchase_tolerance_reconciliation(spark: SparkSession, tables_dir: str, tolerance: float = purchases.TOLERANCE) -> DataFrame:
    """Purchase exceptions by true difference in amount instead of amount buckets."""
    lines = _purchase_lines(spark, tables_dir)
    summary = saved(purchases.supplier_summary(lines), "supplier-summary")
    return purchases.purchase_tolerance_reconciliation(lines, summary, tolerance)


def purchase_exceptions_before_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.purchase_exceptions_before_dedup(_purchase_lines(spark, tables_dir))


def purchase_exception_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.purchase_exception_counts(purchase_reconciliation(spark, tables_dir))


def tolerance_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.tolerance_sweep(supplier_summary(spark, tables_dir))


def bucket_scale_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.bucket_scale_sweep(_purchase_lines(spark, tables_dir))


def itc_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.itc_at_risk(purchase_reconciliation(spark, tables_dir))


# Reports and whole-period jobs

def _materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sales_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report lines of every reconciled scope; also written as one text file per scope."""
    run = new_run_dir(spark, "sales_report")
    books, portal = _sales(spark, tables_dir)
    ex = _materialise(spark, sales.sales_reconciliation(books, portal), os.path.join(run, "exceptions"))
    scopes = sales.sales_scopes(books, portal).join(
        sales.rejected_scopes(books, portal), ["filer_gstin", "return_period"], "left_anti")
    lines = _materialise(spark, reports.sales_report(ex, sales.exception_counts(ex, scopes)),
                         os.path.join(run, "lines"))
    reports.write_reports(lines, out_dir or os.path.join(run, "reports"))
    return lines


def purchase_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report lines of every scope with purchase exceptions; also written per scope."""
    run = new_run_dir(spark, "purchase_report")
    ex = _materialise(spark, purchase_reconciliation(spark, tables_dir), os.path.join(run, "exceptions"))
    lines = _materialise(spark, reports.purchase_report(ex), os.path.join(run, "lines"))
    reports.write_reports(lines, out_dir or os.path.join(run, "reports"))
    return lines


# The period a filing job reconciles when none is given.
DEFAULT_PERIOD = "062024"


def reconcile_filing_period(spark: SparkSession, tables_dir: str, period: str = DEFAULT_PERIOD,
                            out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "reconcile_filing_period")
    return batch.reconcile_filing_period(spark, tables_dir, out_dir, period)


def reconcile_all_periods(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "reconcile_all_periods")
    return batch.reconcile_all_periods(spark, tables_dir, out_dir)


# Data-quality checks

def gstin_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.gstin_validation(Ledgers(spark, tables_dir))


def duplicate_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.duplicate_bookings(Ledgers(spark, tables_dir).purchase_books)


def redelivered_portal_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.redelivered_portal_rows(Ledgers(spark, tables_dir))


def unparseable_dates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows with an unreadable date, also written as the quarantine table ``out_dir``."""
    return _materialise(spark, checks.unparseable_dates(Ledgers(spark, tables_dir)),
                        out_dir or new_run_dir(spark, "unparseable_dates"))


def purchase_books_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Incomplete register rows with their reasons, also written as the quarantine table ``out_dir``."""
    return _materialise(spark, checks.purchase_books_quarantine(Ledgers(spark, tables_dir).purchase_books),
                        out_dir or new_run_dir(spark, "purchase_books_quarantine"))


def tax_arithmetic_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.tax_arithmetic_check(Ledgers(spark, tables_dir))


def tax_head_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.tax_head_consistency(Ledgers(spark, tables_dir))


def note_type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.note_type_variants(Ledgers(spark, tables_dir).portal_notes)


def scope_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.scope_completeness(Ledgers(spark, tables_dir))


def purchase_books_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.purchase_books_normalize(Ledgers(spark, tables_dir).purchase_books)


def portal_net_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Ledgers(spark, tables_dir)
    return checks.portal_net_notes(t.portal_invoices, t.portal_notes)


# Analyses over periods

def supplier_mismatch_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.supplier_mismatch_history(supplier_summary(spark, tables_dir))


def top_mismatched_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.top_mismatched_suppliers(supplier_mismatch_history(spark, tables_dir))


def supplier_mismatch_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each supplier is to be flagged when it next appears, learned from all periods so far."""
    return risk_model.supplier_risks(saved(supplier_summary(spark, tables_dir), "supplier-summary"))


def recurring_flagged_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.recurring_flagged_suppliers(supplier_summary(spark, tables_dir))


def cross_period_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _purchase_lines(spark, tables_dir)
    return history.cross_period_matches(purchases.purchase_reconciliation(lines), lines.portal)


def pan_level_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.pan_level_summary(supplier_summary(spark, tables_dir))


def period_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _purchase_lines(spark, tables_dir)
    return history.period_rollup(lines.books, lines.portal)


def exception_aging(spark: SparkSession, tables_dir: str, as_of=history.DEFAULT_AS_OF) -> DataFrame:
    return history.exception_aging(purchase_reconciliation(spark, tables_dir), as_of)


# Portal analyses

def _signed_portal(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Ledgers(spark, tables_dir)
    return portal.signed_portal_lines(t.portal_invoices, t.portal_notes,
                                      extra=("itc_availability", money_rate("rate").alias("rate")))


def itc_unavailable_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portal.itc_unavailable_summary(_signed_portal(spark, tables_dir))


def portal_tax_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portal.portal_tax_cube(_signed_portal(spark, tables_dir))


def running_itc_by_filer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portal.running_itc_by_filer(_signed_portal(spark, tables_dir))


def credit_note_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portal.credit_note_summary(Ledgers(spark, tables_dir).portal_notes)


def irn_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Ledgers(spark, tables_dir)
    return portal.irn_reuse(t.portal_invoices, t.portal_notes)


def supplier_filing_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Ledgers(spark, tables_dir)
    return portal.supplier_filing_delay(t.portal_invoices, t.portal_notes)


def late_landed_portal_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Ledgers(spark, tables_dir)
    return portal.late_landed_portal_rows({n: getattr(t, n) for n in portal.PORTAL_TABLES})


def supplier_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Ledgers(spark, tables_dir)
    return portal.supplier_name_history(t.portal_invoices, t.portal_notes)


def approx_distinct_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Ledgers(spark, tables_dir)
    return portal.approx_distinct_suppliers(t.portal_invoices, t.portal_notes)


def approx_taxable_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portal.approx_taxable_quantiles(_signed_portal(spark, tables_dir))


def heavy_hitter_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Ledgers(spark, tables_dir)
    return portal.heavy_hitter_suppliers(t.portal_invoices, t.portal_notes)


# Suggestions for reviewers

def invoice_level_purchase_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suggestions.invoice_level_purchase_match(_purchase_lines(spark, tables_dir))


def near_match_invoice_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suggestions.near_match_invoice_numbers(purchase_reconciliation(spark, tables_dir))


def one_to_one_line_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suggestions.one_to_one_line_pairing(_purchase_lines(spark, tables_dir))


def match_suggestion_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register entries and portal invoices that are probably the same, learned from reviewers' decisions."""
    return match_model.match_suggestions(_purchase_lines(spark, tables_dir), read_table(spark, tables_dir, "match_reviews"))


def exception_audit_sample(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return suggestions.exception_audit_sample(purchase_reconciliation(spark, tables_dir), seed)


def related_supplier_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Ledgers(spark, tables_dir)
    return suggestions.related_supplier_groups(t.portal_invoices, t.portal_notes)


# Follow-up after a reconciliation

def purchase_exception_changes(spark: SparkSession, tables_dir: str,
                               since: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    return followup.purchase_exception_changes(Ledgers(spark, tables_dir), since)


def purchase_exception_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return followup.purchase_exception_lifetimes(Ledgers(spark, tables_dir))


def purchase_exception_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return followup.purchase_exception_causes(_purchase_lines(spark, tables_dir))


def deferred_credit_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return followup.deferred_credit_ledger(_purchase_lines(spark, tables_dir))


def supplier_gstin_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return followup.supplier_gstin_repair(_purchase_lines(spark, tables_dir))


# Uploaded workbooks, from their sheet rows

def sheet_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.sheet_discovery(Ledgers(spark, tables_dir).sheet_rows)


def workbook_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unusable workbooks with the first reason, also written as the table ``out_dir``."""
    return _materialise(spark, sheets.workbook_validation(Ledgers(spark, tables_dir).sheet_rows),
                        out_dir or new_run_dir(spark, "workbook_validation"))


def sales_sheet_binding(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed lines of the sales workbooks, also written as the table ``out_dir``."""
    return _materialise(spark, sheets.sales_sheet_binding(Ledgers(spark, tables_dir).sheet_rows),
                        out_dir or new_run_dir(spark, "sales_sheet_binding"))


def purchase_sheet_binding(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed lines of the purchase workbooks, also written as the table ``out_dir``."""
    return _materialise(spark, sheets.purchase_sheet_binding(Ledgers(spark, tables_dir).sheet_rows),
                        out_dir or new_run_dir(spark, "purchase_sheet_binding"))


# Streaming jobs, run over the landed tables read as streams

def _stream_sources(tables_dir: str, names) -> dict:
    return {n: table_path(tables_dir, n) for n in names}


def portal_stream_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "portal_stream_landing")
    frames = []
    for name in portal.PORTAL_TABLES:
        out = os.path.join(run, name)
        landing.land_distinct(spark, table_path(tables_dir, name), name, out, os.path.join(run, "_checkpoint", name))
        frames.append(spark.read.schema(TABLES[name]).parquet(out).select(
            F.lit(name).alias("table_name"), "line_id", "filer_gstin", "return_period", "src_file", "row_no",
            "loaded_at"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def incremental_sales_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "incremental_sales_reconciliation")
    incremental.incremental_sales_reconciliation(spark, _stream_sources(tables_dir, incremental.SALES_TABLES), run)
    return incremental.current(spark, run, "sales_exceptions", sales_reconciliation(spark, tables_dir))


def incremental_supplier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "incremental_supplier_summary")
    incremental.incremental_supplier_summary(spark, _stream_sources(tables_dir, incremental.PURCHASE_TABLES), run)
    return incremental.current(spark, run, "supplier_summary", supplier_summary(spark, tables_dir))


def incremental_purchase_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "incremental_purchase_reconciliation")
    incremental.incremental_purchase_reconciliation(
        spark, _stream_sources(tables_dir, incremental.PURCHASE_TABLES), run)
    # Only the columns of this plan are used; it never runs.
    like = purchases.purchase_reconciliation(_purchase_lines(spark, tables_dir))
    return incremental.current(spark, run, "purchase_exceptions", like)


def portal_snapshot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "portal_snapshot_upsert")
    incremental.portal_snapshot_upsert(spark, _stream_sources(tables_dir, ("portal_invoices", "portal_notes")), run)
    return incremental.snapshot(spark, run)


def streaming_books_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_books_quarantine")
    incremental.streaming_books_quarantine(spark, table_path(tables_dir, "purchase_books"), run)
    clean = spark.read.schema(TABLES["purchase_books"]).parquet(os.path.join(run, "clean"))
    quarantined = spark.read.parquet(os.path.join(run, "quarantine"))
    return (clean.select("line_id", F.lit("clean").alias("status"),
                         F.array().cast("array<string>").alias("reasons"))
            .unionByName(quarantined.select("line_id", F.lit("quarantined").alias("status"), "reasons")))


def hourly_portal_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "hourly_portal_arrivals")
    incremental.hourly_portal_arrivals(spark, _stream_sources(tables_dir, portal.PORTAL_TABLES), run)
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("landed_on", T.DateType()),
                           T.StructField("window_start", T.TimestampType()), T.StructField("rows", T.LongType()),
                           T.StructField("filers", T.LongType()), T.StructField("files", T.LongType())])
    return landing.read_current(spark, os.path.join(run, "result"), schema,
                                ["table_name", "window_start", "rows", "filers", "files"], ("table_name", "landed_on"))


def late_arrival_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "late_arrival_alerts")
    incremental.late_arrival_alerts(spark, _stream_sources(tables_dir, portal.PORTAL_TABLES), run)
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("filer_gstin", T.StringType()),
                           T.StructField("return_period", T.StringType()),
                           T.StructField("first_late_at", T.TimestampType()),
                           T.StructField("late_rows", T.LongType()), T.StructField("late_files", T.LongType())])
    return landing.read_current(spark, os.path.join(run, "result"), schema, schema.fieldNames(),
                                ("table_name", "filer_gstin", "return_period"))


def missing_return_alerts(spark: SparkSession, tables_dir: str, days: int = returns.DAYS) -> DataFrame:
    run = new_run_dir(spark, "missing_return_alerts")
    names = [n for ledger in returns.LEDGERS.values() for n in ledger]
    returns.missing_return_alerts(spark, _stream_sources(tables_dir, names), run, days)
    return returns.alerts(spark, run)

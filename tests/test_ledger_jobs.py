"""Workbook binding, line matching, period analyses and restarted streams, on small hand-made rows."""

import datetime as dt
import re

from pyspark.sql import functions as F

from ledger_recon.plans import history, purchases, suggestions
from ledger_recon.plans.purchases import PurchaseLines
from ledger_recon.schemas import SHEET_ROWS
from ledger_recon.streaming import incremental
from ledger_recon.streaming.landing import append_new_rows, read_or_empty, same_partitions
from tests.conftest import make_rows

SUPPLIER = "29BBBBB1111B1Z5"
APRIL_3 = dt.date(2023, 4, 3)
HEADERS = ["Rate", "INVOICE NUMBER", "GSTIN/UIN of Recipient", "Invoice date", "Invoice Value", "Taxable Value", "rate"]


def workbooks(spark):
    """Made-up workbooks: two sound sales and purchase files each way, and one for every reason to reject."""
    unused = ["x"] * 4
    return spark.createDataFrame([
        (1, "a_local.xlsx", "b2b", 0, 1, HEADERS),
        (1, "a_local.xlsx", "b2b", 0, 2, ["18", "N1", "P1", None, "118.005", "-99.99", "5"]),
        (1, "a_local.xlsx", "b2b", 0, 3, ["18\n"]),
        (2, "b_local.xlsx", "B2b", 0, 1, HEADERS),
        (3, "c_local.xlsx", "xb2b", 0, 1, HEADERS),
        (3, "c_local.xlsx", "B2B", 1, 1, HEADERS),
        (4, "d_gov.xlsx", "b2b", 0, 4, HEADERS),
        (4, "d_gov.xlsx", "b2ba", 1, 4, HEADERS[1:-1]),
        (5, "e_gov.xlsx", "B2B", 0, 7, ["29X"]),
        (6, "f_local.xlsx", "Sheet1", 0, 1, ["3/4/2023", "P", "7", "Firm", "29X", "100.005", "1", "2", "3"]),
        (7, "g_gov.xlsx", "B2B", 0, 6, ["heading"]),
        (7, "g_gov.xlsx", "B2B", 0, 7, ["29X", "Firm", "N", "Regular", "3/4/2023", *unused, "50", "1", "2", "3"]),
        (7, "g_gov.xlsx", "B2B-CDNR", 1, 7,
         ["29X", "Firm", "N", "Credit Note", "Regular", "3/4/2023", *unused, "50", "1", "2", "3"]),
    ], SHEET_ROWS)


def test_lines_meet_by_bucket_and_pair_once(spark):
    books = make_rows(spark, "purchase_books", [{"gstin": SUPPLIER, "basic_value": v} for v in (500.0, 502.0, None)])
    invoices = make_rows(spark, "portal_invoices", [{"line_id": i, "supplier_gstin": SUPPLIER, "taxable_value": v, "row_no": i}
                                                    for i, v in ((11, 498.0), (11, 498.0), (12, 900.0), (13, None))])
    lines = PurchaseLines(books, invoices, make_rows(spark, "portal_notes", []))
    met = purchases.bucket_matched_lines(lines).collect()
    assert {(r.line_id, r.side, r.partners) for r in met} == {
        (1, "books", 1), (2, "books", 1), (3, "books", 1), (11, "portal", 2), (13, "portal", 1)}
    left = suggestions.one_to_one_line_pairing(lines).collect()
    assert {(r.line_id, r.side) for r in left} == {(2, "books"), (12, "portal")}


def test_numbers_one_edit_apart(spark):
    rows = [("books_only", "P/AB12"), ("portal_only", "AB1"), ("portal_only", " ab13 "), ("portal_only", "AB12"), ("portal_only", "BA12")]
    exceptions = spark.createDataFrame(rows, "side string, invoice_no string").select(
        "*", F.lit("F").alias("filer_gstin"), F.lit("042023").alias("return_period"), F.lit("S").alias("party_id"),
        F.lit(1).alias("taxable"))
    found = suggestions.near_match_invoice_numbers(exceptions).collect()
    assert {(r.portal_no, r.distance) for r in found} == {("AB1", 1), (" ab13 ", 1), ("AB12", 0)}


def test_runs_of_flagged_months_cross_the_year(spark):
    months = [("112023", False), ("122023", False), ("012024", False), ("022024", True), ("032024", False), ("042024", False)]
    summary = spark.createDataFrame([("F", "P", m, same) for m, same in months],
                                    "filer_gstin string, party_id string, return_period string, is_same boolean")
    assert [tuple(r) for r in history.recurring_flagged_suppliers(summary).collect()] == [("F", "P", "112023", "012024", 3)]


def test_exceptions_by_age(spark):
    as_of = dt.date(2025, 4, 30)
    rows = [("books_only", as_of - dt.timedelta(days=n)) for n in (30, 31, 180, 181)] + [("books_only", None), ("portal_only", as_of)]
    exceptions = spark.createDataFrame(rows, "side string, invoice_date date").select(
        "*", F.lit("F").alias("filer_gstin"), *[F.lit(1).alias(c) for c in ("cgst", "sgst", "igst")])
    found = {(r.bucket, r.rows, int(r.tax)) for r in history.exception_aging(exceptions, as_of).collect()}
    assert found == {(b, 1, 3) for b in ("0-30", "31-90", "91-180", "181+", "unknown")}


def test_only_the_periods_of_a_batch_are_scanned(spark, tmp_path, capsys):
    path = str(tmp_path / "landed")
    for i, period in enumerate(("042023", "052023")):
        append_new_rows(spark, make_rows(spark, "purchase_books", [{"line_id": i}], period=period), path)
    batch = make_rows(spark, "purchase_books", [{"line_id": 1}], period="052023")
    found = same_partitions(read_or_empty(spark, path, batch.schema), batch, "return_period")
    assert [r.line_id for r in found.collect()] == [1]
    found.explain("formatted")
    assert re.search(r"PartitionFilters: \[.*return_period", capsys.readouterr().out)


def test_a_restarted_stream_ends_like_the_batch_job(spark, tmp_path):
    names = ("purchase_books", "portal_invoices", "portal_notes")
    sources, out = {n: str(tmp_path / n) for n in names}, str(tmp_path / "out")
    bill = {"line_id": 1, "row_no": 1, "gstin": SUPPLIER, "basic_value": 100.0}
    invoice = {"line_id": 1, "row_no": 1, "supplier_gstin": SUPPLIER, "taxable_value": 60.0}
    runs = [([bill], [invoice]), ([{**bill, "line_id": 2}], [invoice, {**invoice, "line_id": 2}])]
    for bills, invoices in runs:
        for name, rows in zip(names, (bills, invoices, [])):
            make_rows(spark, name, rows).write.mode("append").parquet(sources[name])
        incremental.incremental_supplier_summary(spark, sources, out)
    batch = purchases.supplier_summary(PurchaseLines(*[spark.read.parquet(sources[n]) for n in names]))
    got = incremental.current(spark, out, "supplier_summary", batch).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in batch.collect()]
    assert (got[0].taxable_books, got[0].taxable_portal) == (200, 120)

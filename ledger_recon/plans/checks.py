"""Data-quality checks on the landed ledgers, run before or beside reconciliation.

Each check returns the rows a person has to look at, with enough of the
landing columns (file and row) to find the cell in the uploaded workbook.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_recon import SCOPE
from ledger_recon.functions import dates
from ledger_recon.functions.gstin import gstin_problem, state_code
from ledger_recon.functions.money import money, rate
from ledger_recon.operators.lines import (
    CREDIT_NOTE, PURCHASE_KEY, books_purchase_lines, distinct_lines, portal_purchase_lines,
)
from ledger_recon.sources.tables import Ledgers

PORTAL_TABLES = ("sales_portal", "portal_invoices", "portal_notes")
LEDGER_TABLES = ("sales_books", "sales_portal", "purchase_books", "portal_invoices", "portal_notes")


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def gstin_validation(t: Ledgers) -> DataFrame:
    """Every GSTIN value in the ledgers with its row count and first failed test.

    Portal copies are removed on (column, value, line_id) before counting, so
    the shuffle spreads on the landing id even for a very large filer.
    """
    columns = {
        "sales_books": ("filer_gstin", "recipient_gstin"),
        "sales_portal": ("filer_gstin", "recipient_gstin"),
        "purchase_books": ("filer_gstin", "gstin"),
        "portal_invoices": ("filer_gstin", "supplier_gstin"),
        "portal_notes": ("filer_gstin", "supplier_gstin"),
    }
    frames = []
    for table, cols in columns.items():
        df = getattr(t, table)
        for c in cols:
            v = df.filter(F.col(c).isNotNull()).select(
                F.lit(f"{table}.{c}").alias("column"), F.col(c).alias("gstin"), "line_id")
            frames.append(v.dropDuplicates(["column", "gstin", "line_id"]) if table in PORTAL_TABLES else v)
    counts = _union(frames).groupBy("column", "gstin").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("column", "gstin", "rows", gstin_problem("gstin").alias("problem"))


def duplicate_bookings(purchase_books: DataFrame) -> DataFrame:
    """Groups of two or more register rows equal in scope and all seven line columns."""
    lines = books_purchase_lines(purchase_books)
    groups = lines.groupBy(*SCOPE, *PURCHASE_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("line_id")).alias("line_ids"))
    return groups.filter(F.col("copies") >= 2)


def redelivered_portal_rows(t: Ledgers) -> DataFrame:
    """Landing ids delivered more than once, per portal table, with their workbook row."""
    def one(name):
        return (getattr(t, name).groupBy("line_id")
                .agg(F.count(F.lit(1)).alias("copies"), F.first("src_file").alias("src_file"),
                     F.first("row_no").alias("row_no"))
                .filter(F.col("copies") > 1)
                .select(F.lit(name).alias("table_name"), "line_id", "copies", "src_file", "row_no"))
    return _union([one(n) for n in PORTAL_TABLES])


DATE_COLUMNS = {
    "sales_books": ("invoice_date", dates.SALES_FORMS),
    "sales_portal": ("invoice_date", dates.SALES_FORMS),
    "purchase_books": ("entry_date", dates.PURCHASE_FORMS),
    "portal_invoices": ("invoice_date", dates.PORTAL_FORMS),
    "portal_notes": ("invoice_date", dates.PORTAL_FORMS),
}


def unparseable_dates(t: Ledgers) -> DataFrame:
    """Rows whose date text is present but fits no accepted form, per table."""
    def one(name):
        col, forms = DATE_COLUMNS[name]
        bad = getattr(t, name).filter(dates.unreadable(col, forms)).select(
            F.lit(name).alias("table_name"), "line_id", *SCOPE, "src_file", "row_no",
            F.col(col).alias("date_text"))
        return distinct_lines(bad) if name in PORTAL_TABLES else bad
    return _union([one(n) for n in LEDGER_TABLES])


def quarantine_reasons() -> F.Column:
    """Why a register row is used only in part, in a fixed order; empty if clean."""
    return F.filter(F.array(
        F.when(F.col("gstin").isNull(), F.lit("no_party")),
        F.when(F.col("basic_value").isNull(), F.lit("no_taxable")),
        F.when(F.col("cgst").isNull() | F.col("sgst").isNull() | F.col("igst").isNull(), F.lit("no_tax")),
        F.when(dates.unreadable("entry_date", dates.PURCHASE_FORMS), F.lit("bad_date")),
        F.when(F.col("bill_no").isNull(), F.lit("no_bill")),
    ), lambda x: x.isNotNull())


def purchase_books_quarantine(purchase_books: DataFrame) -> DataFrame:
    """Register rows with at least one reason, and the reasons."""
    return (purchase_books.select("line_id", *SCOPE, "src_file", "row_no", quarantine_reasons().alias("reasons"))
            .filter(F.size("reasons") > 0))


def _unsigned_purchase_rows(t: Ledgers):
    """Books and portal rows with amounts as stored, rounded to paise; portal copies kept."""
    b = t.purchase_books.select(
        F.lit("purchase_books").alias("table_name"), "line_id", *SCOPE, F.col("gstin").alias("party_id"),
        money("basic_value").alias("taxable"), rate("tax_pct").alias("rate"),
        money("cgst").alias("cgst"), money("sgst").alias("sgst"), money("igst").alias("igst"),
        F.col("filer_gstin").alias("place"))

    def portal(name):
        return getattr(t, name).select(
            F.lit(name).alias("table_name"), "line_id", *SCOPE, F.col("supplier_gstin").alias("party_id"),
            money("taxable_value").alias("taxable"), rate("rate").alias("rate"),
            money("cgst").alias("cgst"), money("sgst").alias("sgst"), money("igst").alias("igst"),
            F.col("place_of_supply").alias("place"))
    return b, portal("portal_invoices"), portal("portal_notes")


def tax_arithmetic_check(t: Ledgers) -> DataFrame:
    """Lines whose three tax heads miss the stated rate on the taxable value by over a rupee."""
    def check(df, portal):
        tax = (F.col("cgst") + F.col("sgst") + F.col("igst")).cast("decimal(19,2)")
        expected = F.round(F.col("taxable") * F.col("rate") / F.lit(100), 2).cast("decimal(18,2)")
        out = (df.filter(F.col("taxable").isNotNull() & F.col("rate").isNotNull() & F.col("cgst").isNotNull()
                         & F.col("sgst").isNotNull() & F.col("igst").isNotNull())
               .select("table_name", "line_id", *SCOPE, "party_id", "taxable", "rate",
                       tax.alias("tax"), expected.alias("expected_tax"))
               .filter(F.abs(F.col("tax") - F.col("expected_tax")) > 1))
        return distinct_lines(out) if portal else out
    b, inv, notes = _unsigned_purchase_rows(t)
    return _union([check(b, False), check(inv, True), check(notes, True)])


def tax_head_consistency(t: Ledgers) -> DataFrame:
    """State taxes on inter-state supplies, or integrated tax on intra-state ones."""
    def check(df, portal):
        z = {h: F.coalesce(F.col(h), F.lit(0)) for h in ("cgst", "sgst", "igst")}
        intra = state_code("party_id") == state_code("place")
        problem = (F.when(intra & ((z["igst"] != 0) | (z["cgst"] != z["sgst"])), F.lit("intra"))
                   .when(~intra & ((z["cgst"] != 0) | (z["sgst"] != 0)), F.lit("inter")))
        out = (df.filter(F.col("party_id").isNotNull())
               .select("table_name", "line_id", *SCOPE, "party_id", problem.alias("problem"))
               .filter(F.col("problem").isNotNull()))
        return distinct_lines(out) if portal else out
    b, inv, notes = _unsigned_purchase_rows(t)
    return _union([check(b, False), check(inv, True), check(notes, True)])


def note_type_variants(portal_notes: DataFrame) -> DataFrame:
    """Notes that read as credit notes but are not typed exactly so, and so stay positive."""
    stripped = F.lower(F.regexp_replace("note_type", r"^\s+|\s+$", ""))
    out = (portal_notes.filter((stripped == "credit note") & (F.col("note_type") != CREDIT_NOTE))
           .select("line_id", *SCOPE, F.col("supplier_gstin").alias("party_id"), "note_type",
                   money("taxable_value").alias("taxable")))
    return distinct_lines(out)


def scope_completeness(t: Ledgers) -> DataFrame:
    """Per scope, distinct landed rows in each of the five ledgers, 0 where absent."""
    frames = []
    for name in LEDGER_TABLES:
        ids = getattr(t, name).select(F.lit(name).alias("table_name"), *SCOPE, "line_id")
        frames.append(ids.dropDuplicates(["line_id"]) if name in PORTAL_TABLES else ids)
    ids = _union(frames)
    return ids.groupBy(*SCOPE).agg(
        *[F.count_if(F.col("table_name") == n).alias(n) for n in LEDGER_TABLES])


def purchase_books_normalize(purchase_books: DataFrame) -> DataFrame:
    """The register as typed purchase lines, one per row, null suppliers included."""
    return books_purchase_lines(purchase_books)


def portal_net_notes(invoices: DataFrame, notes: DataFrame) -> DataFrame:
    """Invoices and notes as one signed table, one row per landed line."""
    cols = ("line_id", "part", *SCOPE, "party_id", "party_name", "invoice_no", "doc_type", "invoice_date",
            "taxable", "cgst", "sgst", "igst", "src_file", "row_no", "loaded_at")
    return distinct_lines(portal_purchase_lines(invoices, notes), ("part", "line_id")).select(*cols)


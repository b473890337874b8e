"""Normalise landed ledger rows into typed lines.

Sales lines carry the six columns the sales match compares. Purchase lines
carry the seven columns of the purchase match, with portal credit notes
negated so that invoices and notes can be summed together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_recon import SCOPE
from ledger_recon.functions import dates
from ledger_recon.functions.money import money, rate, signed, whole_rupees

SALES_KEY = ("party_id", "invoice_no", "invoice_date", "invoice_value", "rate", "taxable_whole")
PURCHASE_KEY = ("party_id", "invoice_no", "invoice_date", "taxable", "cgst", "sgst", "igst")
AMOUNTS = ("taxable", "cgst", "sgst", "igst")

# The only note type netted off against invoices, compared exactly.
CREDIT_NOTE = "Credit Note"

INVOICES, NOTES = 0, 1


def sales_lines(df: DataFrame, extra=()) -> DataFrame:
    """One typed sales line per landed row of ``sales_books`` or ``sales_portal``."""
    return df.select(
        "line_id", *SCOPE,
        F.col("recipient_gstin").alias("party_id"),
        F.col("invoice_number").alias("invoice_no"),
        dates.parse_date("invoice_date", dates.SALES_FORMS).alias("invoice_date"),
        money("invoice_value").alias("invoice_value"),
        rate("rate").alias("rate"),
        whole_rupees("taxable_value").alias("taxable_whole"),
        *extra,
    )


def books_purchase_lines(df: DataFrame, extra=()) -> DataFrame:
    """Purchase-register rows as lines; amounts keep the sign they were booked with."""
    return df.select(
        "line_id", *SCOPE,
        F.col("gstin").alias("party_id"),
        F.concat(F.coalesce("v_code", F.lit("")), F.lit("/"), F.coalesce("bill_no", F.lit("")))
        .alias("invoice_no"),
        dates.parse_date("entry_date", dates.PURCHASE_FORMS).alias("invoice_date"),
        money("basic_value").alias("taxable"),
        money("cgst").alias("cgst"),
        money("sgst").alias("sgst"),
        money("igst").alias("igst"),
        *extra,
    )


def _portal_part(df: DataFrame, part: int, type_col: str, extra) -> DataFrame:
    negate = F.lit(False) if part == INVOICES else (F.col(type_col) == F.lit(CREDIT_NOTE))
    return df.select(
        "line_id", F.lit(part).alias("part"), *SCOPE,
        F.col("supplier_gstin").alias("party_id"),
        F.col("trade_name").alias("party_name"),
        F.col("invoice_number").alias("invoice_no"),
        F.col(type_col).alias("doc_type"),
        dates.parse_date("invoice_date", dates.PORTAL_FORMS).alias("invoice_date"),
        signed(money("taxable_value"), negate).alias("taxable"),
        signed(money("cgst"), negate).alias("cgst"),
        signed(money("sgst"), negate).alias("sgst"),
        signed(money("igst"), negate).alias("igst"),
        "src_file", "row_no", "loaded_at",
        *extra,
    )


def portal_purchase_lines(invoices: DataFrame, notes: DataFrame, extra=()) -> DataFrame:
    """Invoices (part 0) and notes (part 1) as one signed table.

    Re-delivered copies are kept; callers that count or sum lines remove
    them with :func:`distinct_lines`, callers that only test existence do not
    need to.
    """
    return (_portal_part(invoices, INVOICES, "invoice_type", extra)
            .unionByName(_portal_part(notes, NOTES, "note_type", extra)))


def distinct_lines(df: DataFrame, keys=("line_id",)) -> DataFrame:
    """Drop re-delivered copies.

    Rows sharing a landing id (``keys``) are equal in every column, so the
    distinct rows of any projection that keeps the id are the distinct
    landed lines. Grouping on the whole row, rather than keeping the first
    value of each other column, lets Spark use a hash aggregate with
    map-side combining.
    """
    if not set(keys) <= set(df.columns):
        raise ValueError(f"distinct_lines needs {keys} in the projection")
    return df.distinct()


def name_order():
    """Portal row order that decides a supplier's name: later rows win."""
    return F.struct("loaded_at", "src_file", "part", "row_no")

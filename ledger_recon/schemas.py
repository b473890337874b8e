"""Fixed schemas of the landed ledger tables.

Reading with these schemas keeps type inference out of the jobs: a column
that lands with the wrong type fails the read instead of silently changing
comparisons.
"""

from pyspark.sql import types as T

_LANDING = [
    T.StructField("line_id", T.LongType(), False),
    T.StructField("filer_gstin", T.StringType(), False),
    T.StructField("return_period", T.StringType(), False),
    T.StructField("src_file", T.StringType(), False),
    T.StructField("row_no", T.IntegerType(), False),
    T.StructField("loaded_at", T.TimestampType(), False),
]


def _table(*fields):
    cols = []
    for field in fields:
        name, kind = field.split(":")
        cols.append(T.StructField(name, {"s": T.StringType(), "d": T.DoubleType()}[kind], True))
    return T.StructType(_LANDING + cols)


SALES = _table(
    "recipient_gstin:s", "receiver_name:s", "invoice_number:s", "invoice_date:s",
    "invoice_value:d", "place_of_supply:s", "reverse_charge:s", "applicable_pct:d",
    "invoice_type:s", "ecommerce_gstin:s", "rate:d", "taxable_value:d", "cess_amount:d",
)

PURCHASE_BOOKS = _table(
    "entry_date:s", "v_code:s", "bill_no:s", "particulars:s", "gstin:s", "basic_value:d",
    "cgst:d", "sgst:d", "igst:d", "tot_gst:d", "cess:d", "ref_no:s", "tax_pct:d", "ref_date:s",
)

_PORTAL_TAIL = [
    "invoice_date:s", "invoice_value:d", "place_of_supply:s", "reverse_charge:s", "rate:d",
    "taxable_value:d", "igst:d", "cgst:d", "sgst:d", "cess:d", "filing_period:s",
    "filing_date:s", "itc_availability:s", "reason:s", "applicable_pct:d", "source:s",
    "irn:s", "irn_date:s",
]

PORTAL_INVOICES = _table(
    "supplier_gstin:s", "trade_name:s", "invoice_number:s", "invoice_type:s", *_PORTAL_TAIL,
)

PORTAL_NOTES = _table(
    "supplier_gstin:s", "trade_name:s", "invoice_number:s", "note_type:s", "note_supply_type:s",
    *_PORTAL_TAIL,
)

SHEET_ROWS = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("sheet_name", T.StringType(), False),
    T.StructField("sheet_idx", T.IntegerType(), False),
    T.StructField("row_no", T.IntegerType(), False),
    T.StructField("cells", T.ArrayType(T.StringType(), True), False),
])

MATCH_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType(), False),
    T.StructField("books_line_id", T.LongType(), False),
    T.StructField("invoice_line_id", T.LongType(), False),
    T.StructField("accepted", T.BooleanType(), True),
    T.StructField("reviewer", T.StringType(), True),
    T.StructField("reviewed_at", T.TimestampType(), False),
])

TABLES = {
    "sales_books": SALES,
    "sales_portal": SALES,
    "purchase_books": PURCHASE_BOOKS,
    "portal_invoices": PORTAL_INVOICES,
    "portal_notes": PORTAL_NOTES,
    "sheet_rows": SHEET_ROWS,
    "match_reviews": MATCH_REVIEWS,
}

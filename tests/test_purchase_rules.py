"""Hand cases of the purchase job: totals within tolerance, then the bucket match."""

import pytest

from ledger_recon.plans import purchases
from ledger_recon.plans.purchases import PurchaseLines
from tests.conftest import make_rows

PARTY = "27BBBBB1111B1Z5"


def parse(spec):
    """'1000/90/90/0' or 'Credit Note:200/18/18/0' -> (note type, amounts)."""
    kind = None
    if ":" in spec:
        kind, spec = spec.split(":")
    parts = [None if p == "null" else float(p) for p in spec.split("/")] + [0.0, 0.0, 0.0]
    return kind, parts[:4]


def ledgers(spark, books, portal):
    brows, irows, nrows = [], [], []
    for i, spec in enumerate(books):
        _, (t, c, s, g) = parse(spec)
        brows.append({"line_id": 1 + i, "gstin": PARTY, "v_code": "PV", "bill_no": "B1", "entry_date": "2023-04-03",
                      "basic_value": t, "cgst": c, "sgst": s, "igst": g})
    for i, spec in enumerate(portal):
        kind, (t, c, s, g) = parse(spec)
        row = {"line_id": 100 + i, "supplier_gstin": PARTY, "trade_name": "Supplier", "invoice_number": "P1",
               "invoice_date": "03/04/2023", "taxable_value": t, "cgst": c, "sgst": s, "igst": g, "row_no": 7 + i}
        if kind:
            nrows.append(dict(row, note_type=kind))
        else:
            irows.append(dict(row, invoice_type="Regular"))
    return PurchaseLines(make_rows(spark, "purchase_books", brows), make_rows(spark, "portal_invoices", irows),
                         make_rows(spark, "portal_notes", nrows))


CASES = [
    ("at tolerance", ["1000/90/90/0"], ["1010/95/95/0"], True, [], []),
    ("over tolerance", ["1000"], ["1010.01"], False, [1000], [1010.01]),
    ("tax heads swapped", ["1000/90/90/0"], ["1000/0/0/180"], True, [], []),
    ("offsetting errors", ["1000", "2000"], ["1500", "1500"], True, [], []),
    ("small, one-sided", ["8"], [], True, [], []),
    ("tax-only error", ["1000/0/0/180"], ["1000/0/0/120"], False, [], []),
    ("duplicate booking", ["500", "500"], ["500"], False, [], []),
    ("ties to even", ["1005", "1015", "3000"], ["996", "1024"], False, [3000], []),
    ("bucket edge", ["1004.99", "700"], ["1005.01"], False, [700, 1004.99], [1005.01]),
    ("credit note", ["1000/90/90/0", "-200/-18/-18/0"], ["1000/90/90/0", "Credit Note:200/18/18/0"], True, [], []),
    ("other note types", ["300"], ["Debit Note:100", "credit note:200"], True, [], []),
    ("credit sorts first", [], ["100", "Credit Note:600"], False, [], [-600, 100]),
    ("duplicate, unmatched", ["400", "400"], [], False, [400], []),
    ("null amount", ["null", "900"], ["null"], False, [900], []),
    ("decimal boundary", ["16.01"], ["6.01"], True, [], []),
]


@pytest.mark.parametrize("name,books,portal,same,books_only,portal_only", CASES, ids=[c[0] for c in CASES])
def test_purchase_case(spark, name, books, portal, same, books_only, portal_only):
    lines = ledgers(spark, books, portal)
    summary = purchases.supplier_summary(lines).collect()
    assert [r.is_same for r in summary] == [same]
    out = purchases.purchase_reconciliation(lines).collect()
    got_b = sorted(float(r.taxable) for r in out if r.side == "books_only")
    got_p = sorted(float(r.taxable) for r in out if r.side == "portal_only")
    assert got_b == sorted(books_only)
    assert got_p == sorted(portal_only)


def test_null_party_never_appears(spark):
    lines = ledgers(spark, ["1000"], [])
    extra = make_rows(spark, "purchase_books", [{"line_id": 9, "gstin": None, "v_code": "PV", "basic_value": 5000.0}])
    lines = PurchaseLines(lines.books_raw.unionByName(extra), lines.invoices_raw, lines.notes_raw)
    assert all(r.party_id is not None for r in purchases.supplier_summary(lines).collect())


def test_note_name_overrides_invoice_and_books_only_name_is_blank(spark):
    inv = make_rows(spark, "portal_invoices", [{"line_id": 1, "supplier_gstin": "X", "trade_name": "Old",
                                                "taxable_value": 10.0, "row_no": 9}])
    notes = make_rows(spark, "portal_notes", [{"line_id": 2, "supplier_gstin": "X", "trade_name": "New",
                                               "note_type": "Debit Note", "taxable_value": 1.0, "row_no": 7}])
    books = make_rows(spark, "purchase_books", [{"line_id": 3, "gstin": "Y", "v_code": "PV", "basic_value": 1.0}])
    names = {r.party_id: r.party_name for r in purchases.supplier_summary(PurchaseLines(books, inv, notes)).collect()}
    assert names == {"X": "New", "Y": ""}


def test_tolerance_sweep_never_grows(spark):
    lines = ledgers(spark, ["1000", "2000"], ["1100", "2000.5"])
    sweep = sorted((r.tolerance, r.flagged) for r in purchases.tolerance_sweep(purchases.supplier_summary(lines)).collect())
    flagged = [f for _, f in sweep]
    assert flagged == sorted(flagged, reverse=True)


def test_totals_shuffle_portal_lines_once(spark):
    lines = PurchaseLines(*(make_rows(spark, t, []) for t in ("purchase_books", "portal_invoices", "portal_notes")))
    plan = lines.portal_amounts.groupBy(*purchases.PARTY).count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1

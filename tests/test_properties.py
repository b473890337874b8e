"""Properties that hold for any ledgers: self-match, symmetry and partition independence."""

from ledger_recon.plans import purchases
from ledger_recon.plans.purchases import PurchaseLines
from ledger_recon.sources.tables import Ledgers


def test_repartitioning_changes_nothing(spark, data_dir):
    t = Ledgers(spark, str(data_dir / "odd"))
    base = purchases.purchase_reconciliation(PurchaseLines(t.purchase_books, t.portal_invoices, t.portal_notes))
    shuffled = purchases.purchase_reconciliation(PurchaseLines(
        t.purchase_books.repartition(7), t.portal_invoices.repartition(3), t.portal_notes.repartition(5)))
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_period_filter_reaches_the_scan(spark, data_dir):
    t = Ledgers(spark, str(data_dir / "sf0.001"), period="062024")
    plan = t.purchase_books.select("line_id")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(return_period,062024)" in plan

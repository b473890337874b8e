"""True tolerance, exception lifetimes, risk and missing returns, on small made-up ledgers and against plain versions."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledger_recon import jobs
from ledger_recon.plans import purchases, risk_model
from ledger_recon.plans.purchases import PARTY, PurchaseLines
from ledger_recon.session import saved
from ledger_recon.streaming import returns
from tests.conftest import make_rows


@pytest.mark.parametrize("tolerance", [0, 0.5, 10])
def test_near_amounts_equal_a_comparison_of_all(spark, tolerance):
    rng = random.Random(4)
    draw = lambda: [(i, rng.choice("FG"), "042023", "S", rng.choice([None] + [Decimal(rng.randint(-4000, 4000)) / 100] * 9)) for i in range(60)]
    layout = "line_id long, filer_gstin string, return_period string, party_id string, taxable decimal(18,2)"
    lines, others = draw(), [r for r in draw() if r[4] is not None or r[1] == "F"]
    got = purchases.without_near_amount(spark.createDataFrame(lines, layout), spark.createDataFrame(others, layout), tolerance).collect()

    def near(a, b):
        return a[1] == b[1] and (a[4] is b[4] if a[4] is None or b[4] is None else abs(a[4] - b[4]) <= Decimal(str(tolerance)))
    assert sorted(r.line_id for r in got) == [a[0] for a in lines if not any(near(a, b) for b in others)]
    assert set(PARTY) < set(got[0].asDict())


def test_a_difference_of_exactly_ten_rupees_clears(spark):
    books = make_rows(spark, "purchase_books", [{"gstin": "S", "basic_value": v} for v in (1004.99, 2000.0, 3000.0)])
    invoices = make_rows(spark, "portal_invoices", [{"line_id": 9 + i, "row_no": i, "supplier_gstin": "S", "taxable_value": v}
                                                    for i, v in enumerate((1005.01, 2010.0, 3010.01))])
    lines = PurchaseLines(books, invoices, make_rows(spark, "portal_notes", []))
    got = purchases.purchase_tolerance_reconciliation(lines, purchases.supplier_summary(lines)).collect()
    assert {(r.side, r.taxable) for r in got} == {("books_only", Decimal("3000.00")), ("portal_only", Decimal("3010.01"))}


def test_written_lines_keep_copies_apart(spark):
    """A row delivered twice counts once in the totals, and the ledgers aren't read again."""
    books = make_rows(spark, "purchase_books", [{"gstin": "S", "basic_value": 500.0}, {"basic_value": 9.0}])
    invoices = make_rows(spark, "portal_invoices", [{"line_id": 7, "row_no": 1, "supplier_gstin": "S", "taxable_value": 500.0}] * 2)
    lines = PurchaseLines(books, invoices, make_rows(spark, "portal_notes", []))
    written = lines.written()
    assert written.books.inputFiles() and written.portal_all.inputFiles()
    want, got = (purchases.supplier_summary(x).collect() for x in (lines, written))
    assert got == want and [r.taxable_portal for r in got] == [500]


def test_risk_uses_nothing_from_later_periods(spark, data_dir):
    summary = saved(jobs.supplier_summary(spark, str(data_dir / "sf0.01")), "summary")
    until = 2024 * 12 + 5
    later = F.substring("return_period", 3, 4).cast("int") * 12 + F.substring("return_period", 1, 2).cast("int") - 1 > until
    known = [c for c in (*risk_model.FEATURES, "filer_gstin", "party_id", "month")]
    whole = risk_model.examples(summary).filter(F.col("month") <= until).select(*known)
    past = risk_model.examples(summary.filter(~later)).select(*known)
    assert past.count() and sorted(map(repr, whole.collect())) == sorted(map(repr, past.collect()))


def test_risk_beats_the_past_rate_in_the_last_periods(spark, data_dir):
    rows = saved(risk_model.examples(jobs.supplier_summary(spark, str(data_dir / "sf0.1"))), "examples")
    until = rows.agg(F.max("month")).first()[0] - 4
    last = risk_model.scored(risk_model.fit(rows, until), rows.filter(F.col("next_month") > until))
    area = {c: BinaryClassificationEvaluator(rawPredictionCol=c, labelCol="label").evaluate(last) for c in ("risk", "own_rate", "supplier_rate")}
    assert area["risk"] > max(area["own_rate"], area["supplier_rate"]) + 0.03


def test_a_missing_return_is_reported_once(spark, tmp_path):
    names = [n for ledger in returns.LEDGERS.values() for n in ledger]
    sources, out = {n: str(tmp_path / n) for n in names}, str(tmp_path / "out")
    party = {n: "recipient_gstin" if n.startswith("sales") else "gstin" if n.endswith("books") else "supplier_gstin" for n in names}

    def land(day, month=5, **tables):
        """Rows of April 2023, whose deadline is 21 May, for the named filers."""
        for name in names:
            rows = [{"line_id": i, "row_no": i, party[name]: "S", "filer_gstin": f, "loaded_at": dt.datetime(2023, month, day)}
                    for i, f in enumerate(tables.get(name, ""))]
            make_rows(spark, name, rows).write.mode("append").parquet(sources[name])
        returns.missing_return_alerts(spark, sources, out)
        return sorted((r.ledger, r.filer_gstin, r.missing) for r in returns.alerts(spark, out).collect())
    assert land(10, sales_books="AB", sales_portal="BC", purchase_books="AB", portal_notes="B") == []
    assert land(21, sales_portal="D", purchase_books="D") == []
    first = [("sales", "A", "portal"), ("sales", "C", "books"), ("sales", "D", "books")]
    assert land(22, sales_books="CE") == first
    assert land(1, month=6, sales_portal="A", portal_invoices="A") == sorted([*first, ("purchases", "A", "portal"), ("purchases", "D", "portal")])
    deadlines = {r.deadline for r in returns.alerts(spark, out).collect()}
    assert deadlines == {dt.datetime(2023, 5, 21)}

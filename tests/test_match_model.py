"""The match suggestions learn from earlier reviews and are measured on later ones."""

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledger_recon import jobs
from ledger_recon.plans import match_model
from ledger_recon.plans.purchases import PurchaseLines
from ledger_recon.schemas import MATCH_REVIEWS
from ledger_recon.session import saved
from ledger_recon.sources.tables import read_table
from tests.conftest import make_rows


def ledgers(spark):
    """Made-up entries and invoices that differ in amount; numbers or dates tell which belong together."""
    def entry(number, day, value):
        return {"gstin": "S", "v_code": "PV", "bill_no": number, "entry_date": day, "basic_value": value}

    def invoice(i, number, day, value):
        return {"line_id": i, "row_no": i, "supplier_gstin": "S", "invoice_number": number, "invoice_date": day, "taxable_value": value}
    books = [entry("A/101", "2023-04-01", 500.0), entry("A/102", "2023-04-02", 900.0), entry(None, None, 70.0), entry("77", "2023-04-09", 50.0)]
    portal = [invoice(20, "A-101", "01/04/2023", 650.0), invoice(21, "A-107", "02/04/2023", 300.0), invoice(22, "X", "03/04/2023", 2000.0)]
    return PurchaseLines(make_rows(spark, "purchase_books", books), make_rows(spark, "portal_invoices", portal), make_rows(spark, "portal_notes", []))


def reviews(spark, *rows):
    return spark.createDataFrame([(i, b, p, a, "made up", dt.datetime(2024, 1, day)) for i, (b, p, a, day) in enumerate(rows)], MATCH_REVIEWS)


def test_the_last_decision_counts(spark):
    made = reviews(spark, (1, 20, False, 1), (1, 20, True, 3), (1, 20, None, 4), (2, 22, True, 5), (2, 22, False, 5), (3, 21, None, 1))
    got = match_model.reviewed_pairs(ledgers(spark), made).collect()
    assert {(r.b_line_id, r.p_line_id, r.accepted, r.same_number, r.same_day) for r in got} == {(1, 20, 1.0, 1.0, 1.0), (2, 22, 0.0, 0.0, 0.0)}


def test_reviewed_invoices_are_shuffled_without_columns_that_pairs_do_not_need(spark):
    pairs = match_model.reviewed_pairs(ledgers(spark), reviews(spark, (1, 20, True, 1)))
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "src_file" in line]


def test_pairs_with_something_in_common_are_proposed(spark):
    got = match_model.candidate_pairs(ledgers(spark)).collect()
    assert {(r.b_line_id, r.p_line_id) for r in got} == {(1, 20), (2, 21), (1, 21), (2, 20)}


def test_learning_needs_decisions(spark):
    with pytest.raises(ValueError):
        match_model.fit(match_model.reviewed_pairs(ledgers(spark), reviews(spark, (1, 20, None, 1))))


def test_later_reviews_are_ranked_better_than_by_amount(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    pairs = saved(match_model.reviewed_pairs(jobs._purchase_lines(spark, folder), read_table(spark, folder, "match_reviews")), "pairs")
    until = dt.datetime(2024, 11, 1)
    later = match_model.scored(match_model.fit(pairs, until), pairs.filter(F.col("reviewed_at") >= F.lit(until)))
    later = later.withColumn("by_amount", -F.col("value_ratio"))
    precision = {c: BinaryClassificationEvaluator(rawPredictionCol=c, labelCol="accepted", metricName="areaUnderPR").evaluate(later)
                 for c in ("score", "by_amount")}
    assert precision["score"] > 0.96 and precision["score"] > precision["by_amount"] + 0.05


def test_suggestions_leave_out_decided_pairs(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    got = jobs.match_suggestion_model(spark, folder)
    decided = read_table(spark, folder, "match_reviews").filter("accepted is not null").select("books_line_id", "invoice_line_id")
    rows = got.collect()
    assert rows and got.select("books_line_id", "invoice_line_id").intersect(decided).count() == 0
    assert {r["rank"] for r in rows} >= {1} and all(0 <= r.score <= 1 for r in rows)

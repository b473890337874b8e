"""Sets of lines that add up to one line opposite, against a search through all sets of small made-up ledgers."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from ledger_recon.plans import splits
from ledger_recon.plans.purchases import PurchaseLines, flagged_lines
from tests.conftest import make_rows


def test_sums_equal_a_search_through_all_sets(spark):
    rng = random.Random(2)
    parts = [(k, i, rng.randint(-4, 9)) for i, k in enumerate([1] * 11 + [2] * 6 + [3])]
    ones = [(k, 100 + i, rng.randint(0, 25)) for i, k in enumerate([1, 1, 1, 2, 2, 3, 4])]
    got = splits.sums(spark.createDataFrame(ones, "filer long, line_id long, taxable long"),
                      spark.createDataFrame(parts, "filer long, line_id long, taxable long"), keys=("filer",)).collect()
    want = [(k, one, [p[1] for p in chosen]) for k, one, value in ones for size in (2, 3, 4)
            for chosen in combinations([p for p in parts if p[0] == k], size) if sum(p[2] for p in chosen) == value]
    assert len(want) > 50 and sorted((r.filer, r.line_id, r.parts) for r in got) == sorted(want)


def test_better_sets_win_and_no_member_is_used_twice(spark):
    sets = spark.createDataFrame([(1, [1, 2]), (2, [2, 3]), (3, [3, 4]), (4, [5]), (5, [4, 6])], "rank int, members array<int>")
    kept = splits.without_overlaps(sets, F.col("members"), F.struct("rank")).collect()
    assert {r["rank"] for r in kept} == {1, 3, 4}
    assert splits.without_overlaps(sets.limit(0), F.col("members"), F.struct("rank")).count() == 0


def test_split_invoices_are_named_once(spark):
    def bill(number, value, day="03/04/2023", party="S1"):
        return {"gstin": party, "v_code": "PV", "bill_no": number, "entry_date": day, "basic_value": value, "igst": 1.0}

    def invoice(i, number, value, day="03/04/2023", party="S1"):
        return {"line_id": i, "row_no": i, "supplier_gstin": party, "invoice_number": number, "invoice_date": day, "taxable_value": value, "igst": 1.0}
    books = [bill("A/1", 1000.0), bill("X", 700.0), bill("B", 60.0), bill("B", 90.5), bill("C", None), bill("D", 500.0, None), bill("E", 5000.0, party="S2")]
    portal = [invoice(20, "0A1", 600.0), invoice(21, "a-1", 400.0), invoice(22, "other", 100.0), invoice(23, "B", 150.5),
              invoice(24, "D", 200.0, "04/04/2023"), invoice(25, "D", 300.0, "04/04/2023"), invoice(26, "E", 2500.0, party="S3")]
    lines = PurchaseLines(make_rows(spark, "purchase_books", books), make_rows(spark, "portal_invoices", portal + portal[:2]),
                          make_rows(spark, "portal_notes", []))
    found = {(r.side, r.line_id, tuple(r.part_line_ids), r.same_number, int(r.tax_diff)) for r in splits.split_invoices(lines).collect()}
    # 600 + 100 would explain line 2 as well, but 600 belongs to the invoice whose number it bears.
    assert found == {("books", 1, (20, 21), 2, 1), ("portal", 23, (3, 4), 2, 1)}


def test_copies_are_dropped_from_lines_of_flagged_suppliers_only(spark):
    rows = [{"line_id": i, "supplier_gstin": s, "taxable_value": 70.0} for i, s in ((20, "S1"), (20, "S1"), (21, "S1"), (22, "S2"))]
    lines = PurchaseLines(make_rows(spark, "purchase_books", []), make_rows(spark, "portal_invoices", rows), make_rows(spark, "portal_notes", []))
    summary = spark.createDataFrame([("27AAAAA0000A1Z5", "042023", "S1", "Firm", False)],
                                    "filer_gstin string, return_period string, party_id string, party_name string, is_same boolean")
    portal = flagged_lines(lines, summary, distinct=True)[1]
    assert sorted(r.line_id for r in portal.collect()) == [20, 21]
    # Columns that are not asked for would have to be compared and shuffled too.
    plan = portal._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "src_file" in line]

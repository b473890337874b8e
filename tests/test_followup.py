"""Reruns on corrected data, supplier groups, and the follow-up jobs, on small hand-made ledgers."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledger_recon.functions.dates import parse_date
from ledger_recon.operators.components import connected_components
from ledger_recon.plans import batch
from ledger_recon.plans.batch import write_partitioned
from ledger_recon.plans.suggestions import related_supplier_groups
from ledger_recon.session import new_run_dir
from ledger_recon.streaming.landing import append_new_rows, read_or_empty
from tests.conftest import make_rows

SUPPLIER = "29BBBBB1111B1Z5"


def write_ledgers(spark, folder, **rows):
    for name in ("sales_books", "sales_portal", "purchase_books", "portal_invoices", "portal_notes"):
        frames = [make_rows(spark, name, r, period=p) for p, r in rows.get(name, {"042023": []}).items()]
        df = frames[0]
        for f in frames[1:]:
            df = df.unionByName(f)
        df.write.parquet(f"{folder}/{name}.parquet")


def test_rerun_on_corrected_data_leaves_nothing_behind(spark):
    sale = {"recipient_gstin": SUPPLIER, "invoice_number": "A1", "invoice_date": "2023-04-03", "invoice_value": 118.0,
            "rate": 18.0, "taxable_value": 100.0}
    bill = {"gstin": SUPPLIER, "bill_no": "7", "v_code": "P", "entry_date": "2023-04-03", "basic_value": 500.0}
    first, corrected = new_run_dir(spark, "test-ledgers"), new_run_dir(spark, "test-ledgers")
    other = {"052023": [{**sale, "line_id": 9}]}
    write_ledgers(spark, first, sales_books={"042023": [sale, {**sale, "line_id": 2, "taxable_value": None}], **other},
                  purchase_books={"042023": [bill]})
    write_ledgers(spark, corrected, sales_books={"042023": [sale], **other}, sales_portal={"042023": [sale]},
                  purchase_books={"042023": [{**bill, "basic_value": 5.0}]})
    out = new_run_dir(spark, "test-results")
    before = {r.return_period: r for r in batch.reconcile_all_periods(spark, first, out).collect()}
    assert before["042023"].sales_rejected and before["042023"].purchase_exceptions == 1
    assert before["052023"].sales_exceptions == 1
    after = batch.reconcile_filing_period(spark, corrected, out, "042023").collect()
    assert [(r.sales_exceptions, r.flagged_suppliers, r.purchase_exceptions, r.sales_rejected) for r in after] == [(0, 0, 0, False)]
    kept = spark.read.parquet(f"{out}/sales_exceptions").select(F.col("return_period").cast("string"), "side").collect()
    assert [(r.return_period.zfill(6), r.side) for r in kept] == [("052023", "books_only")]
    reports = spark.read.option("basePath", f"{out}/sales_report").text(f"{out}/sales_report")
    assert reports.select(F.lpad(F.col("return_period").cast("string"), 6, "0")).distinct().count() == 2
    assert spark.read.schema("value string").text(f"{out}/purchase_report").count() == 0


def test_a_scope_is_not_spread_over_many_files(spark):
    rows = spark.range(1600).select((F.col("id") % 40).cast("string").alias("filer_gstin"), F.lit("042023").alias("return_period"), "id")
    out = new_run_dir(spark, "test-tables")
    write_partitioned(rows.repartition(16), out)
    written = spark.read.parquet(out)
    assert written.count() == 1600 and len(written.inputFiles()) < 80
    assert not list(Path(out.removeprefix("file:")).rglob("*.crc"))


def test_a_chain_of_suppliers_is_one_group(spark):
    """Each supplier shares a name with the next one, and the last two a PAN."""
    n = 2100
    rows = [{"supplier_gstin": f"{i:015d}"[::-1], "trade_name": f" M/s  Firm {i // 2 if turn else (i + 1) // 2 + n}\t"}
            for i in range(n) for turn in (0, 1)]
    invoices = make_rows(spark, "portal_invoices", rows)
    found = related_supplier_groups(invoices, make_rows(spark, "portal_notes", [])).collect()
    assert len(found) == n
    assert {r.group_id for r in found} == {min(r["supplier_gstin"] for r in rows)} and found[0].group_size == n


def test_components_ignore_order_repeats_and_nulls(spark):
    edges = spark.createDataFrame([(5, 3), (3, 5), (3, 4), (9, 8), (7, 7), (None, 1)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges, "a", "b").collect()} == {(3, 3), (4, 3), (5, 3), (8, 8), (9, 8)}


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_landed_rows_are_appended_once_on_any_file_system(spark, tmp_path, scheme):
    path = f"{scheme}{tmp_path}/landed"
    rows = make_rows(spark, "portal_invoices", [{"supplier_gstin": SUPPLIER}])
    for _ in range(2):
        append_new_rows(spark, rows, path)
    assert read_or_empty(spark, path, rows.schema).count() == 1
    assert read_or_empty(spark, path + "-missing", rows.schema).count() == 0

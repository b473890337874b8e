"""Incremental results over made-up ledgers of many filers."""

import datetime as dt
from pathlib import Path

from ledger_recon.streaming import incremental
from ledger_recon.streaming.landing import read_current
from tests.conftest import make_rows

FILERS = [f"29AAAAA{i:04d}A1Z5" for i in range(30)]
SUPPLIER = "29BBBBB1111B1Z5"


def arrive(spark, folder, number=0, **tables):
    """Add one arrival's rows to the tables' folders, with line ids of its own."""
    for name, rows in tables.items():
        rows = [{"line_id": 1000 * number + i, **r} for i, r in enumerate(rows)]
        make_rows(spark, name, rows).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
    return {name: f"{folder}/{name}" for name in tables}


def folders(path):
    return {p.parent for p in Path(path).rglob("*.parquet")}


def test_purchase_exceptions_of_many_filers(spark, tmp_path):
    bills = [{"filer_gstin": f, "gstin": SUPPLIER, "basic_value": 100.0} for f in FILERS]
    invoices = [{"filer_gstin": FILERS[0], "supplier_gstin": SUPPLIER, "taxable_value": 100.0}]
    sources = arrive(spark, tmp_path, purchase_books=bills, portal_invoices=invoices, portal_notes=[])
    out = str(tmp_path / "out")
    incremental.incremental_purchase_reconciliation(spark, sources, out)
    like = spark.createDataFrame([], "filer_gstin string, return_period string, side string")
    found = incremental.current(spark, out, "purchase_exceptions", like).collect()
    assert sorted(map(tuple, found)) == [(f, "042023", "books_only") for f in FILERS[1:]]
    assert len(folders(out)) < len(FILERS) / 2


def test_sales_exceptions_of_many_filers(spark, tmp_path):
    rows = [{"filer_gstin": f, "invoice_number": "1", "taxable_value": 100.0} for f in FILERS]
    out = str(tmp_path / "out")
    incremental.incremental_sales_reconciliation(spark, arrive(spark, tmp_path, sales_books=rows, sales_portal=rows[:1]), out)
    like = spark.createDataFrame([], "filer_gstin string, return_period string, side string")
    found = incremental.current(spark, out, "sales_exceptions", like).collect()
    assert sorted(map(tuple, found)) == [(f, "042023", "books_only") for f in FILERS[1:]]
    assert len(folders(out)) < len(FILERS) / 2


def test_late_arrivals_of_many_filers(spark, tmp_path):
    out = tmp_path / "out"
    late = [{"filer_gstin": f, "loaded_at": dt.datetime(2024, 5, 1), "src_file": "a"} for f in FILERS]
    for number, arrival in enumerate((late, [{**late[0], "src_file": "b"}])):
        sources = arrive(spark, tmp_path, number, portal_invoices=arrival)
        incremental.late_arrival_alerts(spark, sources, str(out))
    assert spark.read.parquet(str(out / "alerts")).count() == len(FILERS)
    schema = "table_name string, filer_gstin string, return_period string, late_rows long, late_files long"
    found = read_current(spark, str(out / "result"), spark.createDataFrame([], schema).schema,
                         ["filer_gstin", "late_rows", "late_files"], ("table_name", "filer_gstin", "return_period"))
    assert {tuple(r) for r in found.collect()} == {(FILERS[0], 2, 2), *((f, 1, 1) for f in FILERS[1:])}
    assert len(folders(out)) < len(FILERS) / 2


def test_supplier_summaries_of_many_filers(spark, tmp_path):
    bills = [{"filer_gstin": f, "gstin": SUPPLIER, "basic_value": 100.0} for f in FILERS]
    out = str(tmp_path / "out")
    incremental.incremental_supplier_summary(
        spark, arrive(spark, tmp_path, purchase_books=bills, portal_invoices=[], portal_notes=[]), out)
    like = spark.createDataFrame([], "filer_gstin string, return_period string, party_id string, is_same boolean")
    found = incremental.current(spark, out, "supplier_summary", like).collect()
    assert sorted(map(tuple, found)) == [(f, "042023", SUPPLIER, False) for f in FILERS]
    assert len(folders(out)) < len(FILERS) / 2


def test_snapshot_of_many_filers(spark, tmp_path):
    out = str(tmp_path / "out")
    first = [{"filer_gstin": f, "supplier_gstin": SUPPLIER, "invoice_number": n, "taxable_value": 1.0} for f in FILERS for n in "AB"]
    later = {**first[0], "taxable_value": 2.0, "loaded_at": dt.datetime(2024, 6, 1)}
    for number, arrival in enumerate((first, [later])):
        sources = arrive(spark, tmp_path, number, portal_invoices=arrival, portal_notes=[])
        incremental.portal_snapshot_upsert(spark, sources, out)
    found = [(r.filer_gstin, r.invoice_number, r.taxable_value, r.versions) for r in incremental.snapshot(spark, out).collect()]
    assert sorted(found) == sorted([(FILERS[0], "A", 2.0, 2), *((r["filer_gstin"], r["invoice_number"], 1.0, 1) for r in first[1:])])
    assert len(folders(out)) < len(FILERS) / 2

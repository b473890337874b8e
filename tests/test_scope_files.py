"""Folders for each filer and period: their files, names, order and replacement."""

from pathlib import Path

from ledger_recon.scope_files import replace_folders

BY = ("return_period", "filer_gstin")
LINES = "return_period string, filer_gstin string, line string"


def _reaped(spark) -> int:
    """Page faults of processes that Spark's JVM started and that have ended: a hundred or so for each."""
    pid = spark.sparkContext._jvm.ProcessHandle.current().pid()
    return int(Path(f"/proc/{pid}/stat").read_text().rpartition(")")[2].split()[8])


def test_small_files_start_no_process_each(spark, tmp_path):
    rows = spark.range(400).selectExpr("'042024' return_period", "cast(id as string) filer_gstin", "'x' line")
    before = _reaped(spark)
    replace_folders(rows, str(tmp_path / "out"), BY, "text")
    assert _reaped(spark) - before < 400 * 10
    assert len(list((tmp_path / "out").glob("*/*/part-*.txt"))) == 400


def test_texts_keep_their_order_and_replace_earlier_ones(spark, tmp_path):
    out = tmp_path / "out"
    replace_folders(spark.createDataFrame([("012024", "old", "gone")], LINES), str(out), BY, "text")
    rows = [("042024", "A", str(n)) for n in (3, 1, 2)] + [("042024", "B", ""), ("042024", "B", None), ("052024", "A", "é")]
    replace_folders(spark.createDataFrame(rows, LINES).coalesce(1), f"file:{out}", BY, "text")
    assert {str(p.parent.relative_to(out)): p.read_text() for p in out.glob("*/*/*.txt")} == {
        "return_period=042024/filer_gstin=A": "3\n1\n2\n", "return_period=042024/filer_gstin=B": "\n\n",
        "return_period=052024/filer_gstin=A": "é\n"}
    assert [p.name for p in tmp_path.iterdir()] == ["out"]
    replace_folders(spark.createDataFrame([], LINES), str(out), BY, "text")
    assert not list(out.glob("*/*"))


def test_tables_read_back_equal_whatever_the_keys(spark, tmp_path):
    rows = spark.sql("""select * from values ('a/b', 'x=1 %41:"', 1.50BD, date'1900-01-01', array(1)), (null, 'ü', null, null, null),
        ('a/b', 'y', -2.25BD, date'2024-02-29', array()) as t(return_period, filer_gstin, taxable, invoice_date, more)""").coalesce(1)
    replace_folders(rows, str(tmp_path / "out"), BY, "parquet")
    found = spark.read.schema(rows.schema).parquet(str(tmp_path / "out")).select(*rows.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, rows.collect()))

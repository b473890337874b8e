"""Reconciliation from folders of workbooks that the tests make up: shared strings, numbers, date cells and unusable files."""

import datetime as dt
import zipfile

import pytest
from ledger_recon.streaming import workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
HEADERS = ["Rate", "GSTIN/UIN of Recipient", "invoice NUMBER", "Invoice date", "Invoice Value", "Unused", "Taxable Value"]
FILER, PERIOD = "29AAAAA0000A1Z5", "042023"


class Day(float):
    """A number that the sheet shows as a date."""


def save_workbook(path, sheets):
    """``sheets``: name to {row number: values}; texts become shared strings."""
    texts, parts = [], []
    for rows in sheets.values():
        cells = []
        for number, values in rows.items():
            cells.append(f'<row r="{number}">')
            for column, v in zip("ABCDEFGHIJKLMNOPQRSTUVW", values):
                if isinstance(v, str):
                    texts.append(v)
                    cells.append(f'<c r="{column}{number}" t="s"><v>{len(texts) - 1}</v></c>')
                elif v is not None:
                    cells.append(f'<c r="{column}{number}"{" s=\"1\"" if isinstance(v, Day) else ""}><v>{float(v)!r}</v></c>')
            cells.append("</row>")
        parts.append(f'<worksheet {MAIN}><sheetData>{"".join(cells)}</sheetData></worksheet>')
    names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="s{i}"/>' for i, n in enumerate(sheets))
    links = "".join(f'<Relationship Id="s{i}" Type="{REL}/worksheet" Target="worksheets/{i}.xml"/>' for i in range(len(sheets)))
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{REL}"><sheets>{names}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{links}'
                   f'<Relationship Id="t" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
                   f'<Relationship Id="f" Type="{REL}/styles" Target="styles.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {MAIN}>{"".join(f"<si><t>{t}</t></si>" for t in texts)}</sst>')
        z.writestr("xl/styles.xml", f'<styleSheet {MAIN}><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>')
        for i, part in enumerate(parts):
            z.writestr(f"xl/worksheets/{i}.xml", part)


def sale(number, day="2023-04-03", value=118, taxable=100, party="P1"):
    return [18, party, number, day, value, "x", taxable]


def sales_folder(root):
    """One sound scope and one for every reason to reject."""
    rows = [sale("same", Day(45019.6)), sale("gone"), sale("gone"), sale("large", value=1.5e15, taxable=1.5e15), sale(None, None)]
    save_workbook(root / "books" / FILER / PERIOD / "a.xlsx", {"notes": {1: ["b2b"]}, "b2b": {1: HEADERS} | dict(enumerate(rows[:2], 2))})
    save_workbook(root / "books" / FILER / PERIOD / "b.xlsx", {"b2b": {1: HEADERS[::-1]} | {i: r[::-1] for i, r in enumerate(rows[2:], 2)}})
    save_workbook(root / "portal" / FILER / PERIOD / "a.xlsx", {"b2b": {4: HEADERS, 5: sale("wrong sheet")}, "b2ba": {
        1: ["summary"], 4: HEADERS, 5: sale("same", "03/04/2023"), 7: sale("new", "4-Apr-23")}})
    sound = {"b2b": {1: HEADERS, 4: HEADERS, 5: sale("n")}}
    save_workbook(root / "books" / "no portal" / PERIOD / "a.xlsx", {"b2b": {1: HEADERS, 2: sale("n")}})
    save_workbook(root / "portal" / "no books" / PERIOD / "a.xlsx", sound)
    for filer in ("blank", "no sheet", "no column", "broken", "empty"):
        save_workbook(root / "books" / filer / PERIOD / "a.xlsx", {"b2b": {1: HEADERS, 2: sale("n")}})
    save_workbook(root / "portal" / "blank" / PERIOD / "a.xlsx", {"b2b": {4: HEADERS, 5: sale("n"), 6: sale("m", taxable=None)}})
    save_workbook(root / "portal" / "no sheet" / PERIOD / "a.xlsx", {"B2B": {4: HEADERS}})
    save_workbook(root / "portal" / "no column" / PERIOD / "a.xlsx", {"b2b": {4: HEADERS[1:], 5: sale("n")[1:]}})
    save_workbook(root / "portal" / "empty" / PERIOD / "a.xlsx", {"b2b": {4: HEADERS}})
    broken = root / "portal" / "broken" / PERIOD / "a.xlsx"
    broken.parent.mkdir(parents=True)
    broken.write_bytes(b"not a workbook")


def test_waiting_workbooks_are_bound_together(spark, tmp_path):
    for i in range(6):
        save_workbook(tmp_path / "in" / f"{i}_local.xlsx", {"b2b": {1: HEADERS, 2: sale(str(i))}})
    for late in (False, True):
        if late:
            save_workbook(tmp_path / "in" / "late_local.xlsx", {"b2b": {1: HEADERS, 2: sale("7"), 3: sale("8")}})
        workbooks.workbook_stream_ingest(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    found = {(r.file_name, r.reason, r.lines) for r in workbooks.outcomes(spark, str(tmp_path / "out")).collect()}
    assert found == {*((f"{i}_local.xlsx", None, 1) for i in range(6)), ("late_local.xlsx", None, 2)}
    assert {p.name for p in (tmp_path / "out" / "outcomes").glob("batch_id=*")} == {"batch_id=0", "batch_id=1"}

"""Workbook loading: round trips through workbooks written by the test, and the given uploads."""

import io
import zipfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import xlsx
from ledgerloom.sources import workbooks as W

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _sheet_xml(rows, shared):
    out = [f'<worksheet xmlns="{MAIN}"><sheetData>']
    for number, cells in rows:
        out.append(f'<row r="{number}">')
        for i, v in enumerate(cells):
            if v is None:
                continue
            ref = f"{_col(i)}{number}"
            if isinstance(v, (int, float)):
                out.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif shared is not None:
                if v not in shared:
                    shared.append(v)
                out.append(f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>')
            else:
                text = v.replace("&", "&amp;").replace("<", "&lt;")
                out.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>')
        out.append("</row>")
    out.append("</sheetData></worksheet>")
    return "".join(out)


def make_xlsx(sheets, use_shared=False) -> bytes:
    """A minimal workbook: ``sheets`` is a list of (name, [(row_number, cells)])."""
    shared = [] if use_shared else None
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        book = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets>{book}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{RELS}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, (_, rows) in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", _sheet_xml(rows, shared))
        if use_shared:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
    return buf.getvalue()


HEADER = ["Customer Number", "Merchant ID", "Contact", "Points", "Enrolled", "Note"]


@pytest.fixture(scope="module")
def files(spark):
    # Names, numbers and notes are made up for the test.
    contacts = [(2, [1001, 77, "Ann", 2500, 44212.0, "ok"]),
                (3, [1002, 78, "Bö", "n/a", 44213.75, None]),
                (5, [1003, None, "  Cy ", 10, 44214.0, "确认"])]
    good = make_xlsx([("Contacts", [(1, HEADER)] + contacts),
                      ("Summary", [(1, ["Total", None, "Checked by"]), (2, [3, None, "me"])])])
    shared = make_xlsx([("Contacts", [(1, ["Customer Number", None, "Contact"]), (2, [9, "x", "y"])])],
                       use_shared=True)
    header_only = make_xlsx([("Contacts", [(1, HEADER)])])
    # The cut and junk files are damaged on purpose, made up for the test.
    rows = [("/in/good.xlsx", good), ("/in/shared.xlsx", shared), ("/in/header.xlsx", header_only),
            ("/in/cut.xlsx", good[: len(good) // 2]), ("/in/junk.xlsx", b"not a workbook")]
    return spark.createDataFrame(rows, "path string, content binary")


def test_first_sheet_rows_with_gaps(files):
    got = {(r.path, r.row_number): (r.sheet, list(r.cells)) for r in W.load_workbooks(files).collect()}
    assert got[("/in/good.xlsx", 2)] == ("Contacts", ["1001", "77", "Ann", "2500", "44212.0", "ok"])
    assert got[("/in/good.xlsx", 3)] == ("Contacts", ["1002", "78", "Bö", "n/a", "44213.75", None])
    assert got[("/in/good.xlsx", 5)] == ("Contacts", ["1003", None, "  Cy ", "10", "44214.0", "确认"])
    assert got[("/in/shared.xlsx", 2)] == ("Contacts", ["9", "x", "y"])
    assert {p for p, _ in got} == {"/in/good.xlsx", "/in/shared.xlsx"}


def test_headers_of_all_sheets(files):
    got = {(r.path, r.sheet_index, r.position): (r.sheet, r.header) for r in W.workbook_headers(files).collect()}
    assert got[("/in/good.xlsx", 1, 1)] == ("Summary", "_c1")
    assert got[("/in/shared.xlsx", 0, 1)] == ("Contacts", "_c1")
    assert len([k for k in got if k[0] == "/in/header.xlsx"]) == 6


def test_rejects_only_unreadable(files):
    assert {r.path for r in W.workbook_rejects(files).collect()} == {"/in/cut.xlsx", "/in/junk.xlsx"}


def test_typed_and_text_export(files, scratch, spark):
    rows = W.load_workbooks(files)
    typed = {r.row_number: r for r in W.typed_contacts(rows).where(F.col("path") == "/in/good.xlsx").collect()}
    assert typed[2].points == 2500 and typed[2].enrolled == date(2021, 1, 16)
    assert typed[3].points is None and typed[3].enrolled == date(2021, 1, 17)
    assert typed[5].merchant_id is None and typed[5].contact == "  Cy "
    lines = {r.row_number: r.line for r in W.export_lines(rows).where(F.col("path") == "/in/good.xlsx").collect()}
    assert lines[3] == "100278Bön/a44213.75"
    W.export_rows_as_text(rows, scratch + "/text")
    assert spark.read.text(scratch + "/text").count() == rows.count()


def test_given_uploads_load(spark, sf_mid):
    rows = W.load_workbooks_from_folder(spark, sf_mid)
    assert rows.count() > 0
    assert W.load_workbooks_typed_from_folder(spark, sf_mid).count() == rows.count()


def test_read_folder_any_sheet_and_schema(spark, scratch):
    import os
    folder = scratch + "/uploads/batch1"
    os.makedirs(folder)
    book = make_xlsx([("Contacts", [(1, HEADER), (2, [5, 6, "Di", 7, 44300.0, "x"])]),
                      ("Summary", [(1, ["Total", "Checked by"]), (2, [12, "me"])])])
    with open(folder + "/a.xlsx", "wb") as f:
        f.write(book)
    with open(folder + "/notes.txt", "w") as f:
        f.write("not a workbook")   # ignored: only .xlsx files are read
    second = W.read_workbooks(spark, scratch + "/uploads", sheet=1, header=False).collect()
    assert sorted((r.row_number, list(r.cells)) for r in second) == [(1, ["Total", "Checked by"]), (2, ["12", "me"])]
    typed = W.read_workbooks(spark, scratch + "/uploads", schema=W.CONTACT_SCHEMA).collect()
    assert [(r.customer_number, r.points, r.enrolled) for r in typed] == [(5, 7, date(2021, 4, 14))]


def test_import_adds_each_new_pair_once(spark, scratch):
    # Numbers are made up for the test; the last file is no workbook.
    first = make_xlsx([("A", [(1, ["1", "2"]), (2, [10, 20, "x"]), (3, ["11", "n/a"]), (4, [12]), (5, ["9" * 19, 1]), (7, [1, 2])])])
    second = make_xlsx([("B", [(1, HEADER), (2, ["10", "20"]), (3, ["+13", "-4"])]), ("C", [(2, [77, 77])])])
    uploads = spark.createDataFrame([("a", first), ("b", second), ("c", b"none")], "path string, content binary")
    given = spark.createDataFrame([(1, 2), (1, 2), (3, 4)], "customer_number long, merchant_id long")
    got = W.import_contacts(uploads, given, scratch + "/one")
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 2, False), (1, 2, False), (3, 4, False), (10, 20, True), (13, -4, True)]
    rejects = spark.read.parquet(scratch + "/one/rejects.parquet").collect()
    assert {(r.path, r.row_number) for r in rejects} == {("a", 3), ("a", 4), ("a", 5), ("c", None)}
    again = W.import_contacts(uploads, spark.read.parquet(scratch + "/one/merchant_contact.parquet"), scratch + "/two")
    assert again.count() == 5 and again.where("added").count() == 0


def test_exported_rows_stay_one_line(spark, scratch):
    rows = spark.createDataFrame([("a", 2, ["x\r\ny", None, "z"])], "path string, row_number long, cells array<string>")
    W.export_rows_as_text(rows, scratch + "/text")
    assert [r.value for r in spark.read.text(scratch + "/text").collect()] == ["x yz"]


def packed(content: bytes) -> bytes:
    """The same workbook with compressed parts, as spreadsheet programs write them."""
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as new:
        for name in old.namelist():
            new.writestr(name, old.read(name))
    return buf.getvalue()


def test_no_damaged_byte_stops_the_decoder():
    good = packed(make_xlsx([("Contacts", [(1, ["Customer", "Note"]), (2, [7, "x"])])], use_shared=True))
    readable = 0
    for at in range(len(good)):
        for flip in (0xFF, 0x01):
            try:
                xlsx.decode(good[:at] + bytes([good[at] ^ flip]) + good[at + 1:])
                readable += 1
            except xlsx.WorkbookError as e:
                assert str(e)
    assert 0 < readable < len(good)


def test_damaged_files_are_rejected_and_the_others_load(spark):
    good = packed(make_xlsx([("Contacts", [(1, ["Customer"]), (2, [7])])]))
    # Deliberately damaged: a byte within compressed data, an unknown encoding, odd row and column numbers.
    broken = {f"byte{at}": good[:at] + bytes([good[at] ^ 0xFF]) + good[at + 1:] for at in range(8, len(good), 40)}
    for name, old, new in (("encoding", b"<worksheet", b'<?xml version="1.0" encoding="x-none"?><worksheet'),
                           ("row", b'r="2"', b'r="two"'), ("far", b'r="A2"', b'r="ZZZZZZ2"'), ("zero", b'r="2"', b'r="-2"')):
        plain = make_xlsx([("Contacts", [(1, ["Customer"]), (2, [7])])])
        buf = io.BytesIO()
        with zipfile.ZipFile(io.BytesIO(plain)) as given, zipfile.ZipFile(buf, "w") as out:
            for part in given.namelist():
                out.writestr(part, given.read(part).replace(old, new))
        broken[name] = buf.getvalue()
    files = spark.createDataFrame([("good", good), *broken.items()], "path string, content binary")
    rows = {r.path for r in W.load_workbooks(files).collect()}
    rejects = {r.path for r in W.workbook_rejects(files).collect()}
    assert "good" in rows and not rows & rejects
    assert {"encoding", "row", "far", "zero"} <= rejects and rows | rejects == {"good", *broken}

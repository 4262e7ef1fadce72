"""Decode one ``.xlsx`` workbook into header and row records.

This is the per-file helper the workbook source runs on executors. An
``.xlsx`` file is a zip archive of XML parts: ``xl/workbook.xml`` lists the
sheets in order, ``xl/_rels/workbook.xml.rels`` maps each sheet to its part,
``xl/sharedStrings.xml`` holds the shared string table, and every sheet part
holds ``<row>`` elements of ``<c>`` cells addressed like ``C7``.

Cells are kept as text: shared and inline strings as stored, numbers as the
number text written in the file, missing cells as ``None``. Typing happens
later, in Spark.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
import xml.etree.ElementTree as ET

WORKBOOK = "xl/workbook.xml"
WORKBOOK_RELS = "xl/_rels/workbook.xml.rels"
SHARED_STRINGS = "xl/sharedStrings.xml"
REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

# The format's own limits.
MAX_COLUMNS, MAX_ROWS = 16_384, 1_048_576


class WorkbookError(ValueError):
    """The content is not a readable workbook; the message says why."""


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``"AB12"``."""
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - 96)
        else:
            break
    if not 0 < n <= MAX_COLUMNS:
        raise WorkbookError(f"bad cell reference {ref!r}")
    return n - 1


def _text_of(elem) -> str:
    """Concatenated ``<t>`` texts of a string item, without those of phonetic guides."""
    if _local(elem.tag) == "rPh":
        return ""
    own = (elem.text or "") if _local(elem.tag) == "t" else ""
    return own + "".join(_text_of(child) for child in elem)


def _read_part(z: zipfile.ZipFile, name: str) -> bytes:
    try:
        return z.read(name)
    except KeyError:
        raise WorkbookError(f"missing part {name}")
    except (zipfile.BadZipFile, OSError, EOFError, ValueError) as e:
        raise WorkbookError(f"damaged part {name}: {e}")


def _parse(data: bytes, name: str):
    try:
        return ET.fromstring(data)
    except ET.ParseError as e:
        raise WorkbookError(f"malformed part {name}: {e}")


def sheet_parts(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """``(sheet name, part path)`` in workbook order."""
    book = _parse(_read_part(z, WORKBOOK), WORKBOOK)
    rels = _parse(_read_part(z, WORKBOOK_RELS), WORKBOOK_RELS)
    targets = {r.get("Id"): r.get("Target") for r in rels.iter() if _local(r.tag) == "Relationship"}
    out = []
    for s in book.iter():
        if _local(s.tag) != "sheet":
            continue
        target = targets.get(s.get(REL_ID))
        if not target:
            raise WorkbookError(f"sheet {s.get('name')!r} has no part")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((s.get("name") or "", path))
    if not out:
        raise WorkbookError("workbook lists no sheets")
    return out


def shared_strings(z: zipfile.ZipFile) -> list[str]:
    if SHARED_STRINGS not in z.namelist():
        return []
    root = _parse(_read_part(z, SHARED_STRINGS), SHARED_STRINGS)
    return [_text_of(si) for si in root if _local(si.tag) == "si"]


def sheet_rows(data: bytes, name: str, strings: list[str]):
    """``[(row_number, {column: text})]`` of one sheet part, in file order."""
    rows = []
    try:
        for _, elem in ET.iterparse(io.BytesIO(data), events=("end",)):
            if _local(elem.tag) != "row":
                continue
            number = int(elem.get("r")) if elem.get("r") else (rows[-1][0] + 1 if rows else 1)
            if not 0 < number <= MAX_ROWS:
                raise WorkbookError(f"bad row number {number} in {name}")
            cells, nxt = {}, 0
            for c in elem:
                if _local(c.tag) != "c":
                    continue
                col = column_index(c.get("r")) if c.get("r") else nxt
                nxt = col + 1
                kind = c.get("t")
                value = None
                if kind == "inlineStr":
                    for child in c:
                        if _local(child.tag) == "is":
                            value = _text_of(child)
                else:
                    for child in c:
                        if _local(child.tag) == "v":
                            value = child.text or ""
                    if kind == "s" and value is not None:
                        try:
                            value = strings[int(value)]
                        except (ValueError, IndexError):
                            raise WorkbookError(f"bad shared string index {value!r} in {name}")
                if value is not None:
                    cells[col] = value
            rows.append((number, cells))
            elem.clear()
    except ET.ParseError as e:
        raise WorkbookError(f"malformed part {name}: {e}")
    return rows


def decode(content: bytes, sheet: int = 0):
    """``(sheets, chosen_name, chosen_rows)`` of a workbook, or raise :class:`WorkbookError`.

    ``sheets`` lists ``(index, name, header)`` for every sheet with rows, the
    header running from column A to the last used column of row 1.
    ``chosen_rows`` lists ``(row_number, cells)`` of every row of sheet
    ``sheet`` (0-based workbook order), header row included, each running from
    A to that sheet's last used column; it is empty when the workbook has no
    such sheet.
    """
    try:
        return _decode(content, sheet)
    except WorkbookError:
        raise
    except Exception as e:  # a damaged file can fail anywhere in the zip and XML readers
        raise WorkbookError(f"unreadable: {type(e).__name__}: {e}") from e


def _decode(content: bytes, sheet: int):
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        bad = z.testzip()
    except (zipfile.BadZipFile, OSError, EOFError, ValueError) as e:
        raise WorkbookError(f"not a complete zip archive: {e}")
    if bad is not None:
        raise WorkbookError(f"damaged zip member {bad}")
    strings = shared_strings(z)
    parts = sheet_parts(z)
    sheets, chosen = [], []
    for index, (name, part) in enumerate(parts):
        rows = sheet_rows(_read_part(z, part), part, strings)
        if not rows:
            continue
        header_cells = next((cells for number, cells in rows if number == 1), None)
        if header_cells:
            width = max(header_cells) + 1
            sheets.append((index, name, [header_cells.get(i) for i in range(width)]))
        if index == sheet:
            width = max((max(cells) for _, cells in rows if cells), default=-1) + 1
            chosen = [(number, [cells.get(i) for i in range(width)]) for number, cells in rows]
    chosen_name = parts[sheet][0] if sheet < len(parts) else None
    return sheets, chosen_name, chosen

"""Folders of uploaded ``.xlsx`` workbooks as DataFrames.

Spark has no workbook source, and a workbook is not splittable, so the files
are read whole with Spark's ``binaryFile`` source (one row per file) and
decoded on executors by ``mapInPandas``: the files spread over all tasks, and
each task streams its files' rows out in batches. Everything after the
decode -- header naming, typing, export -- is plain Spark columns.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import (ByteType, DataType, DateType, IntegerType, LongType, ShortType,
                               StringType, StructType)

from ..functions import xlsx
from ..session import ship_package
from .tables import scan_table, stored, work_folder, write_table

RECORD_SCHEMA = ("path string, kind string, sheet string, sheet_index int, row_number bigint, "
                 "cells array<string>, reason string")
BATCH_ROWS = 10_000


def read_workbook_files(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Raw files under ``path`` as ``(path, modification_time, length, content)``."""
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
           .option("recursiveFileLookup", "true").load(path))
    return raw.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
                      "length", "content")


def _decoder(sheet: int):
    def decode_batches(batches):
        out = []

        def flush():
            frame = pd.DataFrame(out, columns=["path", "kind", "sheet", "sheet_index", "row_number",
                                               "cells", "reason"])
            out.clear()
            return frame

        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    sheets, chosen_name, rows = xlsx.decode(bytes(content), sheet)
                except xlsx.WorkbookError as e:
                    out.append((path, "reject", None, None, None, None, str(e)))
                    continue
                for index, name, header in sheets:
                    out.append((path, "header", name, index, 1, header, None))
                for number, cells in rows:
                    out.append((path, "row", chosen_name, sheet, number, cells, None))
                    if len(out) >= BATCH_ROWS:
                        yield flush()
            if out:
                yield flush()

    return decode_batches


def decode_workbooks(files: DataFrame, sheet: int = 0) -> DataFrame:
    """One record per header (every sheet), row (sheet ``sheet``) or rejected file."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInPandas(_decoder(sheet), RECORD_SCHEMA)


def load_workbooks(files: DataFrame, sheet: int = 0, header: bool = True) -> DataFrame:
    """Rows of one sheet of each readable workbook: ``path, sheet, row_number, cells``.

    With ``header`` the first row names the columns and is not returned.
    """
    rows = decode_workbooks(files, sheet).where(F.col("kind") == "row")
    if header:
        rows = rows.where(F.col("row_number") != 1)
    return rows.select("path", "sheet", "row_number", "cells")


def read_workbooks(spark: SparkSession, path: str, sheet: int = 0, header: bool = True,
                   schema: StructType | str | None = None) -> DataFrame:
    """Load sheet ``sheet`` of every ``.xlsx`` file under ``path``.

    Without ``schema`` the rows keep their text cells; with one, cells are
    typed by position (see :func:`cells_to_columns`).
    """
    rows = load_workbooks(read_workbook_files(spark, path), sheet, header)
    return rows if schema is None else cells_to_columns(rows, schema)


def workbook_headers(files: DataFrame) -> DataFrame:
    """Header cells of every sheet; empty or missing ones are named ``_c<position>``."""
    heads = decode_workbooks(files).where(F.col("kind") == "header")
    exploded = heads.select("path", "sheet", "sheet_index", F.posexplode("cells").alias("position", "cell"))
    name = F.when(F.coalesce(F.col("cell"), F.lit("")) == "", F.concat(F.lit("_c"), F.col("position")
                                                                        .cast("string"))).otherwise(F.col("cell"))
    return exploded.select("path", "sheet", "sheet_index", F.col("position").cast("int"), name.alias("header"))


def workbook_rejects(files: DataFrame) -> DataFrame:
    return decode_workbooks(files).where(F.col("kind") == "reject").select("path", "reason")


def export_lines(rows: DataFrame) -> DataFrame:
    """``path, row_number, line``: cells run together in order, missing cells as empty text."""
    return rows.select("path", "row_number", F.array_join("cells", "", "").alias("line"))


def export_rows_as_text(rows: DataFrame, out_path: str) -> None:
    """Write one text line per workbook row (cells joined, empty cells blank).

    A line break inside a cell becomes a blank, so that every row stays one line.
    """
    export_lines(rows).select(F.regexp_replace("line", r"\r\n|[\n\r]", " ").alias("line")).write.text(out_path)


def _whole(cell, dtype: str):
    return F.when(cell.rlike(r"^[+-]?[0-9]+\z"), cell.try_cast(dtype))


SERIAL_EPOCH = "1899-12-30"  # day 0 of spreadsheet date serials
CONTACT_SCHEMA = ("customer_number bigint, merchant_id bigint, contact string, points int, "
                  "enrolled date, note string")


def typed_cell(cell, dtype: DataType):
    """A text cell as ``dtype``; unreadable text gives null.

    Integral types take whole-number text within range; dates take a date
    serial (whole days after 1899-12-30, fraction dropped); other types use
    Spark's ``try_cast``.
    """
    if isinstance(dtype, (ByteType, ShortType, IntegerType, LongType)):
        return _whole(cell, dtype.simpleString())
    if isinstance(dtype, DateType):
        days = cell.try_cast("double")
        return F.when(days.isNotNull() & ~F.isnan(days) & (F.abs(days) < 3e6),
                      F.date_add(F.lit(SERIAL_EPOCH).cast("date"), days.cast("int")))
    if isinstance(dtype, StringType):
        return cell
    return cell.try_cast(dtype)


def cells_to_columns(rows: DataFrame, schema: StructType | str) -> DataFrame:
    """``path, row_number`` and one typed column per schema field, taken by cell position."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    cols = [typed_cell(F.get(F.col("cells"), i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return rows.select("path", "row_number", *cols)


def typed_contacts(rows: DataFrame) -> DataFrame:
    """Contact rows typed by position: numbers, text, and the enrolment date serial."""
    return cells_to_columns(rows, CONTACT_SCHEMA)


def listed_numbers(files: DataFrame, *names: str) -> DataFrame:
    """``path, row_number``, the first cells of each row below the header as whole numbers, and ``reason``.

    ``reason`` says which number is missing, or why a file can't be read, which is one row without a
    ``row_number``; it is null for good rows.
    """
    numbers = [_whole(F.get("cells", F.lit(i)), "bigint").alias(name) for i, name in enumerate(names)]
    records = decode_workbooks(files).where("kind = 'reject' or kind = 'row' and row_number > 1")
    missing = [F.when(F.col(name).isNull(), F.lit(f"{name.replace('_', ' ')} is not a whole number")) for name in names]
    return records.select("path", "row_number", "reason", *numbers).withColumn("reason", F.coalesce("reason", *missing))


def import_contacts(files: DataFrame, contacts: DataFrame, out_folder: str) -> DataFrame:
    """Add the customer-merchant pairs of all workbooks to ``contacts``, and write the result.

    The first two cells of each row below the header are the customer's and the merchant's number.
    Writes the next ``merchant_contact`` table and ``rejects(path, row_number, reason)`` under the
    new folder ``out_folder``; a file that cannot be read is one reject without a row number, and
    the others still load. Returns every contact row with ``added``: false for those given, true for
    each new pair, which is added once however many rows name it. A second import adds nothing.
    """
    pair = ["customer_number", "merchant_id"]
    records = stored(listed_numbers(files, *pair))
    write_table(records.where("reason IS NOT NULL").select("path", "row_number", "reason"), out_folder, "rejects")
    new = records.where("reason IS NULL").select(*pair).distinct().join(contacts.select(*pair), pair, "left_anti")
    marked = stored(contacts.select(*pair, F.lit(False).alias("added"))
                    .unionByName(new.withColumn("added", F.lit(True))))
    write_table(marked.drop("added"), out_folder, "merchant_contact")
    return marked


# Folder-level entry points over the ``workbook_files`` table.

def _files(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, "workbook_files", ["path", "content"])


def load_workbooks_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return load_workbooks(_files(spark, folder))


def workbook_headers_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return workbook_headers(_files(spark, folder))


def workbook_rejects_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return workbook_rejects(_files(spark, folder))


def export_workbook_text_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Write all rows as text files, and give the line of each row."""
    rows = stored(load_workbooks(_files(spark, folder)))
    export_rows_as_text(rows, f"{work_folder(spark, 'export')}/lines")
    return export_lines(rows)


def load_workbooks_typed_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return typed_contacts(load_workbooks(_files(spark, folder)))


def import_workbook_contacts_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return import_contacts(_files(spark, folder), scan_table(spark, folder, "merchant_contact"),
                           work_folder(spark, "contacts"))

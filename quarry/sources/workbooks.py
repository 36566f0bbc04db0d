"""Ingest of a folder of spreadsheet workbooks (``.xlsx``) as one table.

Spark has no workbook source, so the files are listed with the ``binaryFile`` source and each
task decodes whole files with ``mapInArrow`` (one workbook cannot be split, so parallelism
comes from the number of files).  A sheet is read row by row out of the compressed file, so a
task holds that file and some thousand rows.  Only the first sheet is read.  Cells become text exactly as
stored (shared or inline strings, numbers in their stored form); empty and missing-marker
cells become null.  Every row carries ``source_file`` and ``source_row`` (1-based sheet row),
so later steps can order, number or de-duplicate rows without relying on file order.
"""

from __future__ import annotations

import itertools
import re
import zipfile
from collections.abc import Iterator, Sequence
from typing import BinaryIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.functions.text import MISSING_MARKERS

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")

# Column of the cells beyond the named ones.
SURPLUS = "surplus_cells"
ROWS_AT_ONCE = 2_000


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    rel_id = sheet.get(_REL) if sheet is not None else None
    if rel_id and "xl/_rels/workbook.xml.rels" in z.namelist():
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels:
            if rel.get("Id") == rel_id:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _elements(z: zipfile.ZipFile, name: str, parent: str, child: str) -> Iterator[ElementTree.Element]:
    """The elements right below one that holds many, each forgotten when the next is asked for."""
    parent, child = (f"{{{_NS['m']}}}{tag}" for tag in (parent, child))
    with z.open(name) as stream:
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            if element.tag == child:
                if event == "end":
                    yield element
                    holder.clear()
            elif element.tag == parent:
                holder = element


def decode_first_sheet(content: BinaryIO) -> Iterator[tuple[int, list[str | None]]]:
    """(sheet row number, cell texts by column) for every non-empty row of the first sheet."""
    with zipfile.ZipFile(content) as z:
        shared = [_text(si) for si in _elements(z, "xl/sharedStrings.xml", "sst", "si")] if "xl/sharedStrings.xml" in z.namelist() else []
        for row in _elements(z, _first_sheet_path(z), "sheetData", "row"):
            cells: dict[int, str | None] = {}
            for c in row.iterfind("m:c", _NS):
                ref = _CELL_REF.match(c.get("r", ""))
                col = _column_index(ref.group(1)) if ref else len(cells)
                kind = c.get("t")
                if kind == "inlineStr":
                    value = _text(c)
                else:
                    v = c.find("m:v", _NS)
                    value = None if v is None else v.text
                    if kind == "s" and value is not None:
                        value = shared[int(value)]
                cells[col] = value
            if cells:
                yield int(row.get("r")), [cells.get(i) for i in range(max(cells) + 1)]


def read_workbooks(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    na_values: Sequence[str] = tuple(MISSING_MARKERS),
    glob: str = "*.xlsx",
) -> DataFrame:
    """All rows of the first sheet of every workbook under ``path`` as text columns.

    ``columns`` names the sheet's columns in order (header rows are ordinary rows here; see
    ``promote_headers``).  Returns ``source_file``, ``source_row``, the named columns and
    ``surplus_cells``, the cells to their right (an empty array if there are none).
    """
    columns = list(columns)
    markers = set(na_values)
    schema = T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("source_row", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in columns]
        + [T.StructField(SURPLUS, T.ArrayType(T.StringType()))]
    )

    fields = to_arrow_schema(schema)

    def rows_of(path: str, content: pa.Buffer) -> Iterator[list]:
        for row_no, cells in decode_first_sheet(pa.BufferReader(content)):
            cells = [None if v is None or v in markers else v for v in cells]
            named = (cells + [None] * len(columns))[: len(columns)]
            yield [path, row_no, *named, cells[len(columns) :]]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows = rows_of(path.as_py(), content.as_buffer())
                while some := list(itertools.islice(rows, ROWS_AT_ONCE)):
                    yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*some, strict=True), fields, strict=True)], schema=fields)

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    return files.mapInArrow(decode, schema)


def promote_headers(rows: DataFrame, code_row: int = 1, question_row: int = 2) -> tuple[DataFrame, DataFrame]:
    """Split workbook rows into data rows, with columns named by question code, and a codebook.

    Every workbook names its own columns in ``code_row``, so the same code may stand in another
    place in each; a code that a workbook lacks is null there, and of a repeated code the first
    column counts.  Cells without a code stay out.  The data rows are those below both header rows;
    the codebook has the distinct (code, question) pairs.
    """
    named = [c for c in rows.columns if c not in ("source_file", "source_row", SURPLUS)]
    rows = rows.select("source_file", "source_row", F.concat(F.array(*named), SURPLUS).alias("cells"))
    codes = rows.where(F.col("source_row") == code_row).select("source_file", F.posexplode("cells").alias("pos", "code"))
    codes = codes.where(F.col("code").isNotNull()).groupBy("source_file", "code").agg(F.min("pos").alias("pos"))
    questions = rows.where(F.col("source_row") == question_row).select("source_file", F.col("cells").alias("questions"))
    codebook = codes.join(questions, "source_file").select("code", F.get("questions", "pos").alias("question")).distinct()
    # One name per column of a workbook: few enough for the schema.
    names = [r["code"] for r in codes.groupBy("code").agg(F.min("pos").alias("pos")).orderBy("pos", "code").collect()]
    places = codes.groupBy("source_file").agg(F.map_from_entries(F.collect_list(F.struct("code", "pos"))).alias("places"))
    data = rows.where(F.col("source_row") > max(code_row, question_row)).join(places, "source_file")
    answers = [F.get("cells", F.try_element_at("places", F.lit(c))).alias(c) for c in names]
    return data.select("source_file", "source_row", *answers), codebook

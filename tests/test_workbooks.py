"""Workbook ingest: generated workbooks read back equal to the rows they were made from."""

import io
import os
import tempfile
import tracemalloc
import zipfile
from xml.sax.saxutils import escape

from quarry.sources.workbooks import decode_first_sheet, promote_headers, read_workbooks


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path, rows):
    """A minimal workbook: first sheet holds ``rows``; numbers-looking text goes to shared
    strings, the rest inline, so both cell kinds are exercised."""
    shared = []
    sheet_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            if v is None:
                continue
            ref = f"{_col(c)}{r}"
            if (r + c) % 2:
                shared.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst {ns}>' + "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')


def test_workbooks_round_trip(spark):
    # Made-up survey-like rows, with blanks, a marker text and a non-ASCII answer.
    codes = ["Q1", "Q2", "Q3"]
    texts = ["Age?", "Gender? - Selected Choice", "Country?"]
    data = {
        "y2019.xlsx": [["18-21", "Man", "Viet Nam"], ["22-24", None, " UK "], ["NA", "Woman", "Côte d’Ivoire"]],
        "y2020.xlsx": [["30-34", "Prefer to self-describe", ""], ["25-29", "Man", "India"]],
    }
    folder = tempfile.mkdtemp(prefix="workbooks-")
    for name, rows in data.items():
        write_xlsx(os.path.join(folder, name), [codes, texts, *rows])
    rows = read_workbooks(spark, folder, ["q1", "q2", "q3"])
    body, book = promote_headers(rows)
    got = sorted((os.path.basename(r.source_file), r.source_row, r.Q1, r.Q2, r.Q3) for r in body.collect())
    expect = sorted(
        (name, i + 3, *[None if v in (None, "", "NA") else v for v in row])
        for name, rs in data.items() for i, row in enumerate(rs)
    )
    assert got == expect
    narrow = read_workbooks(spark, folder, ["q1"]).where("source_row = 3 and q1 = '18-21'").collect()
    assert [(r.q1, r.surplus_cells) for r in narrow] == [("18-21", ["Man", "Viet Nam"])]  # no cell is lost
    assert sorted(tuple(r) for r in book.collect()) == sorted(zip(codes, texts))


def test_columns_are_named_by_each_workbooks_codes(spark):
    # Made-up workbooks whose questions stand in different places, below a title row.
    folder = tempfile.mkdtemp(prefix="workbooks-")
    write_xlsx(os.path.join(folder, "a.xlsx"), [["Survey"], ["Q1", "Q2"], ["Age?", "Role?"], ["18-21", "Analyst"]])
    write_xlsx(os.path.join(folder, "b.xlsx"), [["Survey"], ["Q2", "Q3", "Q1"], ["Role?", "Country?", "Age?"], ["Student", "India", "22-24"]])
    body, book = promote_headers(read_workbooks(spark, folder, ["first"]), code_row=2, question_row=3)
    assert {(r.source_row, r.Q1, r.Q2, r.Q3) for r in body.collect()} == {(4, "18-21", "Analyst", None), (4, "22-24", "Student", "India")}
    assert sorted(tuple(r) for r in book.collect()) == [("Q1", "Age?"), ("Q2", "Role?"), ("Q3", "Country?")]


def test_a_long_sheet_is_read_row_by_row(tmp_path):
    # Made-up answers; the cells that would become shared strings are left empty.
    rows = [[f"answer {r} {c}" if (r + c) % 2 == 0 else None for c in range(6)] for r in range(1, 20_001)]
    write_xlsx(tmp_path / "long.xlsx", rows)
    content = io.BytesIO((tmp_path / "long.xlsx").read_bytes())
    tracemalloc.start()
    count = sum(cells[0 if row_no % 2 == 0 else 1] == rows[row_no - 1][0 if row_no % 2 == 0 else 1] for row_no, cells in decode_first_sheet(content))
    held = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == len(rows)
    assert held < 3_000_000

"""Decoding workbook bytes: a small workbook written by the test (all names made up)."""

import io
import zipfile
from xml.sax.saxutils import escape

from pyspark.sql import functions as F

from rosterline.operators.report import read_failures
from rosterline.sources.xlsx import decode_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def col_ref(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def sheet_xml(rows, shared):
    out = []
    for r, cells in rows:
        cs = []
        for c, v in enumerate(cells):
            ref = f"{col_ref(c)}{r + 1}"
            if v is None:
                continue
            if isinstance(v, tuple):
                kind, raw = v
                if kind == "date":
                    cs.append(f'<c r="{ref}" s="1"><v>{raw}</v></c>')
                elif kind == "inline":
                    cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(raw)}</t></is></c>')
                else:
                    cs.append(f'<c r="{ref}" t="{kind}"><v>{raw}</v></c>')
            elif isinstance(v, bool):
                cs.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
            elif isinstance(v, (int, float)):
                cs.append(f'<c r="{ref}"><v>{v!r}</v></c>')
            else:
                shared.append(v)
                cs.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
        out.append(f'<row r="{r + 1}">{"".join(cs)}</row>')
    return f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(out)}</sheetData></worksheet>'


def make_xlsx(sheets):
    """Workbook bytes from [(name, hidden, [(row_idx, [values])])]."""
    shared = []
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        entries, rels = [], []
        for i, (name, hidden, rows) in enumerate(sheets):
            state = ' state="hidden"' if hidden else ""
            entries.append(f'<sheet name="{escape(name)}" sheetId="{i + 1}"{state} r:id="rId{i + 1}"/>')
            rels.append(f'<Relationship Id="rId{i + 1}" Type="ws" Target="worksheets/sheet{i + 1}.xml"/>')
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", sheet_xml(rows, shared))
        zf.writestr("xl/workbook.xml",
                    f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{"".join(entries)}</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{"".join(rels)}</Relationships>')
        items = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
        zf.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
                                     f"</cellXfs></styleSheet>")
    return buf.getvalue()


BOOK = make_xlsx([
    ("Notes", False, []),
    ("Roster", True, [
        (1, ["Full Name", "Email", None, "SRT ID", "Start", "Flag"]),
        (2, [" Ana Ode ", "ana@example.com", None, 1000000000001, ("date", 46204), True]),
        (4, ["Bo Park", ("inline", "bo@example.com"), ("e", "#N/A"), 1000000000001.25, None, ("str", "")]),
        (5, [("str", None), 1e22, 0.00001, -3.0, ("date", 46204.75)]),
    ]),
])

# Written by hand: no addresses, formatted runs, a reading aid, dates from 1904, and sheet files in another order.
ODD_SHEETS = {
    "xl/workbook.xml": f'''<x:workbook xmlns:x="{MAIN}" xmlns:r="{REL}"><x:workbookPr date1904="1"/><x:sheets>
        <x:sheet name="First" sheetId="9" r:id="b"/><x:sheet name="Chart" sheetId="2" r:id="c"/><x:sheet name="Last" sheetId="1" r:id="a"/>
        </x:sheets></x:workbook>''',
    "xl/_rels/workbook.xml.rels": f'''<Relationships xmlns="{PKG}"><Relationship Id="a" Target="worksheets/sheet1.xml"/>
        <Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/><Relationship Id="c" Target="charts/none.xml"/></Relationships>''',
    "xl/styles.xml": f'''<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="170" formatCode="&quot;day&quot; 0"/><numFmt numFmtId="171"
        formatCode="yy"/></numFmts><cellXfs><xf/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>''',
    "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}"><si><r><t>A</t></r><r><t xml:space="preserve"> b</t></r><rPh><t>aid</t></rPh></si></sst>',
    "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData><row><c><v>7</v></c></row></sheetData></worksheet>',
    "xl/worksheets/sheet2.xml": f'''<x:worksheet xmlns:x="{MAIN}"><x:sheetData><x:row><x:c t="s"><x:v>0</x:v></x:c><x:c/><x:c s="1"><x:v>5</x:v></x:c>
        </x:row><x:row/><x:row><x:c r="B3" s="2"><x:v>1</x:v></x:c><x:c><x:v>2</x:v></x:c></x:row></x:sheetData></x:worksheet>''',
}


def zipped(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buffer.getvalue()


def broken_off(people, keep):
    """A workbook with a sound sheet and one whose XML stops after ``keep`` people."""
    rows = [(i, [f"Person {i}" if i else "Full Name", f"p{i}@example.com" if i else "Email"]) for i in range(people + 1)]
    data = make_xlsx([("Active", False, rows), ("Termed", False, rows[:6])])
    members = {name: zipfile.ZipFile(io.BytesIO(data)).read(name).decode() for name in zipfile.ZipFile(io.BytesIO(data)).namelist()}
    sheet = members["xl/worksheets/sheet1.xml"]
    members["xl/worksheets/sheet1.xml"] = sheet[: sheet.index(f'<row r="{keep + 2}"')] + "</wrong>"
    return zipped(members)


def files(spark, books):
    rows = [(i, f"in/{name}", data) for i, (name, data) in enumerate(books)]
    return spark.createDataFrame(rows, "file_id long, path string, content binary").withColumn("modified", F.current_timestamp())


def test_cells_become_texts(spark):
    decoded = decode_workbooks(files(spark, [("a.xlsx", BOOK), ("b.xlsx", zipped(ODD_SHEETS))]))
    assert sorted(tuple(r)[:5] for r in decoded.sheets.collect()) == [
        (0, 0, "Notes", False, 0), (0, 1, "Roster", True, 6), (1, 0, "First", False, 3), (1, 1, "Chart", False, 0), (1, 2, "Last", False, 1),
    ]
    assert sorted(tuple(r) for r in decoded.grid.collect()) == [
        (0, 1, 1, ["Full Name", "Email", None, "SRT ID", "Start", "Flag"]),
        (0, 1, 2, [" Ana Ode ", "ana@example.com", None, "1000000000001", "2026-07-01 00:00:00", "True"]),
        (0, 1, 4, ["Bo Park", "bo@example.com", "#N/A", "1000000000001.25", None, ""]),
        (0, 1, 5, ["None", "10000000000000000000000", "0.00001", "-3", "2026-07-01 18:00:00"]),
        (1, 0, 0, ["A b", None, "5"]), (1, 0, 2, [None, "1904-01-02 00:00:00", "2"]), (1, 2, 0, ["7"]),
    ]
    assert sorted(tuple(r) for r in decoded.numbers.where("file_id = 1").collect()) == [(1, 0, 0, 2, 5.0), (1, 0, 2, 2, 2.0), (1, 2, 0, 0, 7.0)]

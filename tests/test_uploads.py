"""Decoding uploaded files: files of each format built here, decoded rows
against the rows expected by reading the files by eye."""

from __future__ import annotations

import io
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelcast.sources.uploads import file_format, parse_uploads

# All file contents below are made up for the test.
CSV_TEXT = (
    'Country,Coffee type,Total_domestic_consumption,1990/91,1991/92,2021,1992/93\r\n'
    '"Port, Ardel",Highland," 1,000 ",12,n/a,5,1.5e3\r\n'
    'Velmark,Lowland,20,"1,234", 7 ,9,12d\r\n'
    'Velmark,Lowland,x,NaN,-,9,\r\n'
)
LOWER_CSV = "country,coffee_type,total_domestic_consumption,s1995_96\nA,B,1,-2.5\n"
NO_TYPE_CSV = "Country,Total_domestic_consumption,1990/91\nA,1,2\n"


def _xlsx(rows: list[list]) -> bytes:
    def cell(ref, v):
        if isinstance(v, str):
            return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'

    letters = "ABCDEFGH"
    body = "".join(
        f'<row r="{i + 1}">' + "".join(cell(f"{letters[j]}{i + 1}", v)
                                        for j, v in enumerate(r) if v is not None) + "</row>"
        for i, r in enumerate(rows))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook {ns} {rel_ns}><sheets><sheet name="s" sheetId="1" r:id="rId1"/>'
                   "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Type="worksheet" '
                   'Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


def _parquet() -> bytes:
    table = pa.table({"Country": ["Q"], "Coffee type": ["V"], "Total_domestic_consumption": [3.0],
                      "2000/01": [float("nan")], "2001/02": [4.0], "2002/03": [None]})
    buf = io.BytesIO()
    pq.write_table(table, buf)
    return buf.getvalue()


FILES = [
    (1, "uploads/a/one.csv", CSV_TEXT.encode()),
    (2, "uploads/a/two.XLSX", _xlsx([["Country", "Coffee type", "Total_domestic_consumption",
                                       "1990/91", "1991/92"],
                                      ["Mbelo", "Volcanic", 7, 1.5, "n/a"],
                                      ["Zanoria", "Volcanic", None, None, 8]])),
    (3, "uploads/a/three.parquet", _parquet()),
    (4, "uploads/a/four.txt", b"A,B,1\n"),
    (5, "uploads/a/five.csv", NO_TYPE_CSV.encode()),
    (6, "uploads/a/six.xlsx", b"not a zip archive"),
    (7, "uploads/a/seven.Csv", LOWER_CSV.encode()),
]

EXPECTED = {
    (1, "Port, Ardel", "Highland", None, "1990/91", 1990, 12.0),
    (1, "Port, Ardel", "Highland", None, "1992/93", 1992, 1500.0),
    (1, "Velmark", "Lowland", 20.0, "1991/92", 1991, 7.0),
    (2, "Mbelo", "Volcanic", 7.0, "1990/91", 1990, 1.5),
    (2, "Zanoria", "Volcanic", None, "1991/92", 1991, 8.0),
    (3, "Q", "V", 3.0, "2001/02", 2001, 4.0),
    (7, "A", "B", 1.0, "1995/96", 1995, -2.5),
}


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(FILES, "file_id long, path string, content binary")


def test_decoded_observations(files):
    obs, _ = parse_uploads(files)
    assert obs.columns == ["file_id", "entity", "category", "declared_total", "period_label",
                           "period", "value"]
    assert {tuple(r) for r in obs.collect()} == EXPECTED
    assert obs.count() == len(EXPECTED)


def test_rejections_have_reasons(files):
    _, rejected = parse_uploads(files)
    assert {tuple(r) for r in rejected.collect()} == {
        (4, "unsupported_type"), (5, "missing_column"), (6, "malformed")}


def test_format_from_extension():
    assert file_format("uploads/x/a.b.CSV") == "csv"
    assert file_format("uploads/x/noext") == ""

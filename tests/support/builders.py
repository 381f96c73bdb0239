"""Builders for small test tables and workbooks."""

import io
import zipfile
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from coverledger.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}
_TEXT_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(18,2)": Decimal,
}
_DEFAULTS = {
    "policy_facts": lambda n: {
        "load_id": n,
        "biz_type": "N",
        "start_date_a": "2025-04-10",
        "month_period": "Apr-25",
        "nop": 0,
        "entry_date_db": "2025-04-11",
    },
    "policy_exports": lambda n: {
        "row_id": n,
        "source_file": "in/a.xlsx",
        "source_row": n + 1,
        "received_at": "2025-05-01",
        "biz_type": "N",
    },
    "inbox_files": lambda n: {"file_id": n, "received_at": "2026-02-01"},
    "expense_sheets": lambda n: {
        "file_id": 1,
        "source_row": n,
        "received_at": "2025-05-01",
    },
    "salary_data": lambda n: {
        "month_period": "Apr-25",
        "dt_month_period": "2025-04-01",
    },
}


def _parse_ddl(ddl):
    return [column.split() for column in " ".join(ddl.split()).split(", ")]


def make_arrow_table(ddl, rows):
    """Build an Arrow table from dicts or tuples. Dates and amounts may be strings or numbers."""
    columns = _parse_ddl(ddl)
    names = [name for name, _ in columns]
    rows = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    assert set().union(*rows) <= set(names)

    def coerce(value, dtype):
        return (
            _TEXT_PARSERS[dtype](str(value))
            if value is not None and dtype in _TEXT_PARSERS
            else value
        )

    return pa.table(
        {
            name: pa.array(
                [coerce(row.get(name), dtype) for row in rows], _ARROW_TYPES[dtype]
            )
            for name, dtype in columns
        }
    )


def make_df(spark, ddl, rows):
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def _with_defaults(name, rows):
    defaults = _DEFAULTS.get(name, lambda n: {})
    return [
        {**defaults(row_number), **row} for row_number, row in enumerate(rows, start=1)
    ]


def table(spark, name, *rows):
    """Build a DataFrame for a standard table. Omitted columns get a default value or null."""
    return make_df(spark, SCHEMAS[name], _with_defaults(name, rows))


def write_table(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[name], _with_defaults(name, rows)), path)


def collect_sorted(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_xlsx_package(sheet_data, shared="", styles="", properties=""):
    """Build an XLSX file from raw sheet XML.

    The first tab is stored as ``sheet2.xml``, after a notes sheet.
    """

    def make_rels_xml(**targets):
        relationships = "".join(
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        return f"<Relationships>{relationships}</Relationships>"

    def make_sheet_xml(rows):
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": make_rels_xml(book=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{properties}<sheets>'
            '<sheet name="Data" r:id="data"/><sheet name="Notes" r:id="notes"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": make_rels_xml(
            notes=("worksheet", "worksheets/sheet1.xml"),
            data=("worksheet", "/xl/worksheets/sheet2.xml"),
            styles=("styles", "styles.xml"),
            shared=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": make_sheet_xml(
            '<row r="2"><c><v>404</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": make_sheet_xml(sheet_data),
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{styles}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def workbook(*rows):
    """Build an XLSX file from rows of strings. The first row is the header."""

    def make_cell_xml(text):
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    return make_xlsx_package(
        "".join(f"<row>{''.join(map(make_cell_xml, row))}</row>" for row in rows)
    )


def write_files(folder, files):
    for name, content in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(folder)

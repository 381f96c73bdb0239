"""Unoptimised pure-Python reference implementations of the cell and file parsing rules."""

import csv
import io
import re
import zipfile
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from xml.dom import minidom

import pyarrow.parquet as pq

_WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


def strip(text):
    return text.strip(_WHITESPACE)


def is_missing(text):
    return text is None or text.lower() in ("", "nan")


def number(text):
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?"
    if text is None or not re.fullmatch(pattern, strip(text)):
        return None
    value = Decimal(strip(text))
    return value if value.copy_abs() < 10**15 else None


def cents(text):
    value = number(text)
    return None if value is None else value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def plain_form(text):
    if (value := number(text)) is None:
        return None
    digits = format(value, "f") if value else "0"
    return digits.rstrip("0").rstrip(".") if "." in digits else digits


def _try_parse(text, formats):
    for pattern, date_format in formats.items():
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                continue
    return None


def day(text):
    formats = {
        r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
        r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    }
    return _try_parse(strip(text or ""), formats)


def month(text):
    formats = {
        r"[a-z]{3}-\d{4}": "%b-%Y",
        r"[a-z]{3} \d{4}": "%b %Y",
        r"[a-z]+ \d{4}": "%B %Y",
    }
    with_century = re.sub(r"-([0-9]{2})$", r"-20\1", strip(text or "").lower())
    return _try_parse(with_century, formats) or day(text)


def workbook_cells(content):
    """Return the first sheet's non-empty cell text by (row, column), or None if unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def find_elements(part, tag):
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(element, tag):
        return "".join(
            n.data for e in element.getElementsByTagName(tag) for n in e.childNodes
        )

    rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    [target] = [
        rel.getAttribute("Target") for rel in rels if rel.getAttribute("Id") == rel_id
    ]
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    format_ids = [
        style.getAttribute("numFmtId")
        for styles in find_elements("xl/styles.xml", "cellXfs")
        for style in styles.childNodes
    ]

    cells = {}
    for row_index, row in enumerate(
        find_elements("xl/" + target.removeprefix("/xl/"), "row"), start=1
    ):
        for column_index, cell in enumerate(row.childNodes, start=1):
            text = get_text(cell, "t") + get_text(cell, "v")
            if cell.getAttribute("t") == "s":
                text = shared_strings[int(text)]
            elif cell.getAttribute("s") and format_ids[int(cell.getAttribute("s"))] in (
                "14",
                "164",
            ):
                text = str(date(1899, 12, 30) + timedelta(int(float(text))))
            letters = cell.getAttribute("r").rstrip("0123456789")
            column = sum(
                (ord(c) - 64) * 26**power for power, c in enumerate(reversed(letters))
            )
            if text:
                cells[
                    int(row.getAttribute("r") or row_index), column or column_index
                ] = text
    return cells


def workbook_records(content):
    """Return the headers and a ``{row_number: {header: text}}`` mapping, or None if unreadable."""
    if (cells := workbook_cells(content)) is None:
        return None
    headers = {
        column: text for (row, column), text in sorted(cells.items()) if row == 1
    }
    rows = sorted({row for row, _ in cells} - {1})
    reversed_headers = list(headers.items())[::-1]
    records = {
        row: {name: cells.get((row, col)) for col, name in reversed_headers}
        for row in rows
    }
    return list(headers.values()), records


def csv_records(content):
    """Return each data row as a dict keyed by header, or None if the CSV is unreadable."""
    try:
        lines = io.StringIO(content.decode("utf-8-sig"), newline="")
        header, *rows = [row for row in csv.reader(lines, strict=True) if row]
    except (ValueError, csv.Error):
        return None
    if any(len(row) > len(header) for row in rows):
        return None
    return [dict(list(zip(header, row, strict=False))[::-1]) for row in rows]


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_csv_parts(folder):
    """Return the header and rows of all CSV part files under ``folder``, read in path order."""
    header, rows = None, []
    for part in sorted(Path(folder).rglob("part-*")):
        with part.open(encoding="utf-8", newline="") as lines:
            header, *part_rows = csv.reader(lines)
        rows += part_rows
    return header, rows

"""Parse cell text from the first worksheet of an ``.xlsx`` file (ECMA-376). Runs on executors."""

import io
import posixpath
import re
from collections.abc import Iterator
from datetime import date, timedelta
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

# IDs of the built-in number formats that display a date.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), *range(34, 37), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")
_COLUMN_LETTERS = re.compile(r"[A-Z]{1,3}(?=\d)")
_LAST_ROW = 1_048_576


def first_tab_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Yield ``(row_number, cells)`` for each non-empty row. Empty cells are None."""
    with ZipFile(io.BytesIO(content)) as package:
        workbook_part = _read_relationships(package, "")["officeDocument"]
        parts = _read_relationships(package, workbook_part)
        workbook = fromstring(package.read(workbook_part))
        ns = workbook.tag.removesuffix("workbook")

        first_sheet = workbook.find(f"{ns}sheets/{ns}sheet")
        [sheet_rel_id] = [
            value for name, value in first_sheet.items() if name.endswith("}id")
        ]
        uses_1904_epoch = any(
            properties.get("date1904") in ("1", "true")
            for properties in workbook.iter(f"{ns}workbookPr")
        )
        date_styles = _read_date_styles(package, parts.get("styles"), ns)
        shared_strings = [
            _parse_string_item(item, ns)
            for item in _iter_elements(package, parts.get("sharedStrings"), f"{ns}si")
        ]

        def parse_cell(cell: Element) -> str | None:
            cell_type = cell.get("t", "n")
            value = cell.findtext(f"{ns}v")
            if cell_type == "inlineStr":
                return "".join(
                    _parse_string_item(item, ns) for item in cell.findall(f"{ns}is")
                )
            if value and cell_type == "s":
                return shared_strings[int(value)]
            if value and cell_type == "n" and int(cell.get("s", 0)) in date_styles:
                return _day(value, uses_1904_epoch)
            return value

        row_number = 0
        for row in _iter_elements(package, parts[sheet_rel_id], f"{ns}row"):
            row_number = int(row.get("r", row_number + 1))
            if not 1 <= row_number <= _LAST_ROW:
                raise ValueError(f"row {row_number} lies outside the sheet")
            cell_values, column = {}, 0
            for cell in row.findall(f"{ns}c"):
                column = (
                    _parse_column_number(cell.get("r")) if cell.get("r") else column + 1
                )
                if text := parse_cell(cell):
                    cell_values[column] = text
            if cell_values:
                yield row_number, [
                    cell_values.get(column) for column in range(1, max(cell_values) + 1)
                ]


def _read_relationships(package: ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    part_dir, name = posixpath.split(part)
    targets = {}
    for rel in fromstring(
        package.read(posixpath.join(part_dir, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(posixpath.join(part_dir, rel.get("Target"))).lstrip(
            "/"
        )
        targets[rel.get("Id")] = targets[posixpath.basename(rel.get("Type"))] = target
    return targets


def _iter_elements(package: ZipFile, part: str | None, tag: str) -> Iterator[Element]:
    """Yield the elements of ``part`` that match ``tag``, clearing each after use to free memory."""
    if part is None:
        return
    with package.open(part) as source:
        for _, element in iterparse(source):
            if element.tag == tag:
                yield element
                element.clear()


def _parse_string_item(item: Element, ns: str) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic runs."""
    text = "".join(
        element.findtext(f"{ns}t", "") for element in (item, *item.findall(f"{ns}r"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _read_date_styles(package: ZipFile, part: str | None, ns: str) -> set[int]:
    """Return the indices of the cell styles that use a date format."""
    if part is None:
        return set()
    styles = fromstring(package.read(part))
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind(f"{ns}numFmts/{ns}numFmt"):
        format_chars = set(
            _FORMAT_LITERALS.sub("", custom_format.get("formatCode")).lower()
        )
        # In a format with hours or seconds, "m" means minutes rather than months.
        has_month = "m" in format_chars and not format_chars & {"h", "s"}
        is_date_format[int(custom_format.get("numFmtId"))] = has_month or bool(
            format_chars & {"d", "y"}
        )
    cell_styles = enumerate(styles.iterfind(f"{ns}cellXfs/{ns}xf"))
    return {
        index
        for index, style in cell_styles
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _day(serial: str, uses_1904_epoch: bool) -> str:
    """Convert an Excel serial date to ``yyyy-MM-dd``, returning invalid values unchanged."""
    try:
        days = int(float(serial) // 1)
        if uses_1904_epoch:
            return (date(1904, 1, 1) + timedelta(days)).isoformat()
        # Excel's 1900 leap year bug: serial 60 is the nonexistent 29 February 1900.
        return (
            date(1899, 12, 31 if 0 < days < 60 else 30) + timedelta(days)
        ).isoformat()
    except (OverflowError, ValueError):
        return serial


def _parse_column_number(cell_ref: str) -> int:
    column_number = 0
    for letter in _COLUMN_LETTERS.match(cell_ref)[0]:
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number

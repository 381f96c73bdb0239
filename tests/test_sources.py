"""Tests for workbook and CSV parsing and directory scans. The corrupt files are synthetic."""

import pytest

from coverledger.errors import InputError
from coverledger.sources.decoding import csv_rows
from coverledger.sources.files import scan_csv_files, scan_files, scan_workbooks
from coverledger.sources.inputs import scan_input, scan_typed_input
from coverledger.sources.sheets import data_rows, extract_columns
from coverledger.sources.tables import scan_csv
from coverledger.sources.xlsx import first_tab_rows
from tests.support.builders import (
    make_xlsx_package,
    table,
    collect_sorted,
    workbook,
    write_files,
)

STYLES_XML = """
    <numFmts>
        <numFmt numFmtId="164" formatCode="dd\\-mmm\\-yyyy"/>
        <numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/>
        <numFmt numFmtId="166" formatCode="h:mm"/>
    </numFmts>
    <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs>
        <xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/>
    </cellXfs>"""


def parse_row_cells(row_xml, **xml_parts):
    [(_, cells)] = first_tab_rows(
        make_xlsx_package(f"<row>{row_xml}</row>", **xml_parts)
    )
    return cells


def test_parses_shared_inline_and_formula_strings():
    shared_strings_xml = (
        '<si><t xml:space="preserve"> a </t></si>'
        "<si><r><t>in </t></r><r><rPr/><t>runs</t></r><rPh><t>hint</t></rPh></si>"
    )
    row_xml = (
        '<c t="s"><v>0</v></c><c t="s"><v>1</v></c>'
        '<c t="inlineStr"><is><r><t>x_x000D_</t></r><r><t>y</t></r></is></c>'
        '<c t="str"><f>A1</f><v>result</v></c><c><f>1+1</f><v>2.0</v></c><c t="e"><v>#REF!</v></c>'
    )
    assert parse_row_cells(row_xml, shared=shared_strings_xml) == [
        " a ",
        "in runs",
        "x\ry",
        "result",
        "2.0",
        "#REF!",
    ]


def test_only_date_formatted_numbers_are_parsed_as_dates():
    row_xml = "".join(f'<c s="{style}"><v>45748.75</v></c>' for style in range(5))
    iso_date, serial = "2025-04-01", "45748.75"
    assert parse_row_cells(row_xml, styles=STYLES_XML) == [
        serial,
        iso_date,
        iso_date,
        serial,
        serial,
    ]
    assert parse_row_cells('<c s="1"><v>1e20</v></c>', styles=STYLES_XML) == ["1e20"]
    date1904_xml = '<workbookPr date1904="1"/>'
    assert parse_row_cells(
        '<c s="1"><v>1</v></c>', styles=STYLES_XML, properties=date1904_xml
    ) == ["1904-01-02"]


def test_sparse_sheet_preserves_row_and_cell_positions():
    rows_xml = '<row r="2"><c r="A2"/></row><row r="7"><c r="AB7"><v>1</v></c><c><v>2</v></c></row>'
    assert list(first_tab_rows(make_xlsx_package(rows_xml))) == [
        (7, [None] * 27 + ["1", "2"])
    ]


def test_csv_parser_preserves_field_content():
    long_text = "x" * 200_000
    content = f'\ufeffa,b\r\n\r\n" 1 ","q""\r\n"\n{long_text}\n,\n5" disk,"a"b'.encode()
    assert [cells for _, cells in csv_rows(content)] == [
        ["a", "b"],
        [" 1 ", 'q"\r\n'],
        [long_text],
        [None, None],
        ['5" disk', "ab"],
    ]


def test_corrupt_csv_yields_no_data_rows_even_if_only_last_row_is_malformed(spark):
    valid_csv = b"a\n" + b"1\n" * 25_000
    contents = [valid_csv, valid_csv + b"1,2\n", b"", b"a\n\xff\n", b'a\n"open\n']
    files_df = table(
        spark, "inbox_files", *({"file_path": "f", "file_bytes": c} for c in contents)
    )
    rows_df = scan_csv_files(files_df).selectExpr(
        "file_id", "error IS NULL AS is_readable"
    )
    assert collect_sorted(rows_df.groupBy("file_id", "is_readable").count()) == [
        (1, True, 25_001),
        *((file_id, False, 1) for file_id in (2, 3, 4, 5)),
    ]


def test_corrupt_workbook_does_not_affect_other_files(spark):
    valid_xlsx = workbook(
        ["id", "id", None], ["left", "right", "unnamed"], [], ["short"]
    )
    contents = [
        valid_xlsx[:-30],
        valid_xlsx,
        make_xlsx_package("<row><c>"),
        make_xlsx_package('<row><c t="s"><v>9</v></c></row>'),
    ]
    files = [{"file_path": "f.xlsx", "file_bytes": content} for content in contents]
    rows_df = scan_workbooks(table(spark, "inbox_files", *files))
    assert collect_sorted(rows_df.filter("error IS NOT NULL"), "file_id") == [
        (1,),
        (3,),
        (4,),
    ]
    extracted_df = extract_columns(data_rows(rows_df), {"id": "found", "ID": "absent"})
    assert collect_sorted(extracted_df, "source_row", "found", "absent") == [
        (2, "left", None),
        (4, "short", None),
    ]


def test_scan_files_includes_empty_files_and_names_with_special_characters(
    spark, tmp_path
):
    files = {"a b/100% é+1.xlsx": b"x", "a b/empty %41.xlsx": b"", "top.csv": b"yy"}
    input_dir = write_files(tmp_path / "drop box", files)
    assert (
        dict(scan_files(spark, input_dir).select("file_path", "file_bytes").collect())
        == files
    )

    file_row = scan_files(spark, f"{input_dir}/top.csv").first()
    assert file_row.file_path == "top.csv"
    assert (file_row.file_id,) in collect_sorted(
        scan_files(spark, input_dir), "file_id"
    )


def test_scan_files_excludes_only_markers_and_checksums(spark, tmp_path):
    names = [
        "a.xlsx",
        "_b.xlsx",
        ".xlsx",
        "_april/c.xlsx",
        "_april/.deep/_d [1].csv",
        "_x=1/e.csv",
    ]
    files = {name: name.encode() for name in names} | {"_empty.csv": b""}
    markers = dict.fromkeys(
        ["_SUCCESS", "v1/_COMPLETE", "_temporary/0/_f.csv", ".gone.crc"], b""
    )
    input_dir = write_files(tmp_path / "drop [may]", files | markers)
    assert collect_sorted(
        scan_files(spark, input_dir), "file_path", "file_bytes"
    ) == sorted(files.items())
    assert collect_sorted(scan_files(spark, f"{input_dir}/_b.xlsx"), "file_bytes") == [
        (b"_b.xlsx",)
    ]


def test_oversized_file_does_not_fail_scan(spark, tmp_path, set_conf):
    set_conf("spark.sql.sources.binaryFile.maxLength", "5")
    files_df = scan_files(
        spark, write_files(tmp_path, {"a.csv": b"a\n1", "b.csv": b"b\n123456"})
    )
    assert collect_sorted(files_df, "file_path", "file_bytes") == [
        ("a.csv", b"a\n1"),
        ("b.csv", b""),
    ]


def test_csv_is_splittable_when_multiline_is_disabled(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "1000")
    path = write_files(tmp_path, {"in.csv": b"n\n" + b"12345\n" * 1000}) + "/in.csv"
    df = scan_csv(spark, path, multiLine=False)
    assert df.count() == 1000 and df.rdd.getNumPartitions() > 1


def test_input_format_is_inferred_from_extension_or_prefix(spark, tmp_path):
    sheet = [["Employee_Code", "Overall_salary", "No. 1"], ["007", "12.5", "x"]]
    csv_bytes = "\n".join(map(",".join, sheet)).encode()
    input_dir = write_files(
        tmp_path, {"pay.XLSX": workbook(*sheet), "pay.csv": csv_bytes, "cut.xls": b"x"}
    )
    for name in ("pay.XLSX", "pay.csv"):
        row = scan_typed_input(spark, f"{input_dir}/{name}", "salary_data").first()
        assert row.asDict() == {
            "employee_code": "007",
            "overall_salary": 12.5,
            "No. 1": "x",
        }

    spark.range(3).createOrReplaceTempView("three_rows")
    assert scan_input(spark, "table:three_rows").count() == 3
    for name, expected_error in (
        ("absent.parquet", "No such"),
        ("cut.xls", "Cannot read"),
    ):
        with pytest.raises(InputError, match=expected_error):
            scan_input(spark, f"{input_dir}/{name}")

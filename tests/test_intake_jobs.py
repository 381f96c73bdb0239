"""Tests for the output of the file ingestion jobs. Corrupt input files are synthetic."""

from datetime import date
from pathlib import Path

from coverledger.plans.expenses.layout import COST_COLUMNS
from coverledger.plans.intake.expense_workbooks import convert_expense_workbooks
from coverledger.plans.intake.inbox import publish_cells, publish_manifest
from coverledger.plans.intake.marked_csv import clean_policy_csv_files
from coverledger.plans.intake.payroll import PAYROLL_HEADERS, load_salary_workbooks
from coverledger.plans.intake.policy_workbooks import prepare_policy_workbooks
from coverledger.sinks.versions import OutputFolder
from coverledger.sources.files import scan_files
from tests.support import plain
from tests.support.builders import collect_sorted, workbook, write_files

RAW_ROW = {
    "note": 'a "b",\nc',
    "inst_no": "3",
    "c_no": "12.0",
    "policy_no": "007",
    "start_date": "4/1/2025",
    "expiry_date": "pending",
    "tp_expiry_date": "blank",
    "gross_premium": "100.005",
    "payin_amount": "30",
    "payout_amount": "10.5",
    "nop": "1",
    "rm_code": "DIRECT",
}
PREPARED_ROW = {
    **RAW_ROW,
    "inst_no": "~3",
    "c_no": "~12",
    "policy_no": "~007",
    "start_date": "~2025-04-01",
    "expiry_date": "",
    "tp_expiry_date": "",
    "gross_premium": "100.01",
    "payin_amount": "30.00",
    "payout_amount": "10.50",
    "nop": "0",
    "pk": "~123",
    "retention": "19.50",
    "entry_date_db": "2026-03-01",
}


def sheet(*records):
    return workbook(list(records[0]), *(list(record.values()) for record in records))


def outputs(result):
    """Return a sorted list of (output name, header, rows), one per written file."""
    output_dirs = Path(result.path, "files").glob("output_name=*/source_digest=*")
    return sorted(
        (d.parent.name.partition("=")[2], *plain.read_csv_parts(d)) for d in output_dirs
    )


def test_writes_valid_workbooks_and_reports_rejection_reasons(
    spark, tmp_path, output_dir
):
    without_dates = {
        name: text for name, text in RAW_ROW.items() if not name.endswith("expiry_date")
    }
    files = {
        "north/may.xlsx": sheet(RAW_ROW),
        "south/may.XLSX": sheet(RAW_ROW, RAW_ROW),
        "headers only.xlsx": workbook(list(RAW_ROW)),
        "bad.xlsx": sheet(RAW_ROW, {**RAW_ROW, "payin_amount": "1,200"}),
        "short.xlsx": sheet(without_dates),
        "empty.xlsx": b"",
        "may.xlsx.bak": sheet(RAW_ROW),
    }
    files_df = scan_files(spark, write_files(tmp_path / "in", files))
    result = prepare_policy_workbooks(files_df, output_dir, date(2026, 3, 1))

    header = list(PREPARED_ROW)
    row = list(PREPARED_ROW.values())
    assert outputs(result) == [
        ("cleaned_headers only", header, []),
        ("cleaned_may", header, [row]),
        ("cleaned_may", header, [row, row]),
    ]
    assert collect_sorted(
        result.table.filter("status <> 'ok'"), "file_path", "status", "detail"
    ) == [
        ("bad.xlsx", "bad_amount", "1 bad rows, first row 3"),
        ("empty.xlsx", "unreadable", "BadZipFile: File is not a zip file"),
        ("may.xlsx.bak", "bad_extension", None),
        ("short.xlsx", "missing_columns", "expiry_date, tp_expiry_date"),
    ]
    assert result.figures() == {"successful_files": 3, "failed_files": 4, "records": 3}


def test_csv_cleaning_accepts_prepared_files(spark, tmp_path):
    files_df = scan_files(
        spark, write_files(tmp_path / "in", {"may.xlsx": sheet(RAW_ROW)})
    )
    prepared = prepare_policy_workbooks(
        files_df, str(tmp_path / "prepared"), date(2026, 3, 1)
    )
    marked_df = scan_files(spark, f"{prepared.path}/files")
    [(_, header, [row])] = outputs(
        clean_policy_csv_files(marked_df, str(tmp_path / "cleaned"))
    )
    unmarked = {"inst_no": "3", "c_no": "12", "pk": "123", "start_date": "2025-04-01"}
    assert dict(zip(header, row, strict=True)) == {
        **PREPARED_ROW,
        **unmarked,
        "rm_code": "0",
    }


def test_csv_cleaning_preserves_columns_and_row_order(spark, tmp_path, output_dir):
    numbered_lines = "".join(f"~{number}\n" for number in range(500))
    files = {
        "mixed.csv": b"x,c_no,c_no,rm_code\n~1,~2,~3,DIRECT\nshort\n",
        "single.csv": f"pk\n{numbered_lines}~\n".encode(),
        "broken.csv": b'pk\n"open',
    }
    files_df = scan_files(spark, write_files(tmp_path / "in", files))
    result = clean_policy_csv_files(files_df, output_dir)

    mixed_rows = [["~1", "2", "~3", "0"], ["short", "", "", ""]]
    assert outputs(result) == [
        ("mixed_cleaned", ["x", "c_no", "c_no", "rm_code"], mixed_rows),
        ("single_cleaned", ["pk"], [*([str(number)] for number in range(500)), [""]]),
    ]
    status_df = OutputFolder(spark, output_dir).read("status")
    assert collect_sorted(status_df, "file_path", "status", "records") == [
        ("broken.csv", "unreadable", None),
        ("mixed.csv", "ok", 2),
        ("single.csv", "ok", 501),
    ]


def test_expense_conversion_fills_missing_columns_and_warns_on_unknown(
    spark, tmp_path, output_dir, caplog
):
    report = sheet(
        {"Rent": "9.999", "Snacks": "4", "Month": "Jan-26", "Branch_name": " A, B "}
    )
    files_df = scan_files(
        spark, write_files(tmp_path / "in", {"jan.xlsx": report, "cut.xlsx": b"PK"})
    )
    [(name, header, [row])] = outputs(convert_expense_workbooks(files_df, output_dir))

    assert (name, header) == ("cleaned_jan", list(COST_COLUMNS))
    assert row == [
        "",
        "",
        "A, B",
        "",
        "",
        "",
        "0",
        "2026-01-01",
        *["0.00"] * 15,
        "10.00",
        "0.00",
    ]
    assert "Snacks" in caplog.text


def test_incremental_salary_load_adds_only_new_files(spark, tmp_path, output_dir):
    payroll = sheet(dict.fromkeys(PAYROLL_HEADERS, "1"))
    input_dir = write_files(
        tmp_path / "in", {"a.xlsx": payroll, "b.xlsx": sheet({"RM_code": "1"})}
    )
    first = load_salary_workbooks(scan_files(spark, input_dir), output_dir)
    assert (first.table.count(), first.figures()["failed_files"]) == (1, 1)

    write_files(input_dir, {"b.xlsx": payroll, "c.xlsx": payroll})
    second = load_salary_workbooks(scan_files(spark, input_dir), output_dir)
    assert second.figures() == {"successful_files": 2, "failed_files": 0, "records": 2}
    assert (
        second.table.count() == second.table.select("file_id").distinct().count() == 3
    )


def test_publishes_manifest_and_cells_for_input_directory(spark, tmp_path):
    files = {
        "a.xlsx": sheet(RAW_ROW),
        "copy.xlsx": sheet(RAW_ROW),
        "empty.xls": b"",
        "notes.txt": b"x",
    }
    files_df = scan_files(spark, write_files(tmp_path / "in", files))
    manifest = publish_manifest(files_df, str(tmp_path / "manifest"))
    assert manifest.figures() == {"files": 4, "rejected_files": 1, "repeated_files": 1}
    cells = publish_cells(files_df, str(tmp_path / "cells"))
    assert cells.figures() == {"files": 3, "unreadable_files": 1}
    assert cells.table.count() == 2 * len(RAW_ROW)


def test_hidden_files_appear_in_manifest_and_status(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "drop", dict.fromkeys(["_b.xlsx", "_april/c.xlsx"], sheet(RAW_ROW))
    )
    manifest_df = publish_manifest(
        scan_files(spark, input_dir), str(tmp_path / "manifest")
    ).table
    assert collect_sorted(manifest_df, "file_path") == [
        ("_april/c.xlsx",),
        ("_b.xlsx",),
    ]
    status_df = prepare_policy_workbooks(
        scan_files(spark, input_dir), str(tmp_path / "prepared")
    ).table
    assert collect_sorted(status_df, "output_name", "status") == [
        ("cleaned__b", "ok"),
        ("cleaned_c", "ok"),
    ]


def test_truncated_output_name_keeps_suffix_and_appears_in_status(
    spark, tmp_path, output_dir
):
    input_dir = write_files(tmp_path / "drop", {"x" * 240 + ".csv": b"c_no\n~1\n"})
    result = clean_policy_csv_files(scan_files(spark, input_dir), output_dir)
    name = "x" * 235 + "_cleaned"
    assert collect_sorted(
        OutputFolder(spark, output_dir).read("status"), "output_name"
    ) == [(name,)]
    assert plain.read_csv_parts(f"{result.path}/files/output_name={name}") == (
        ["c_no"],
        [["1"]],
    )

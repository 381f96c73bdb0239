"""Tests comparing the file-parsing reports with a Python reference on the same files."""

from collections import Counter, defaultdict

import pytest

from coverledger.catalog import REPORTS
from coverledger.plans.expenses.layout import EXPENSE_HEADERS
from tests.support import plain

AMOUNT_COLUMNS = ["gross_premium", "payin_amount", "payout_amount"]
DATE_COLUMNS = ["start_date", "expiry_date", "tp_expiry_date"]
POLICY_HEADERS = ["c_no", "inst_no", "policy_no", *DATE_COLUMNS, *AMOUNT_COLUMNS, "nop"]
SALARY_TEXT_HEADERS = [
    "Cost_Centre",
    "Employee_Code",
    "RM_code",
    "Employee_Name",
    "month_period",
]
SALARY_HEADERS = [*SALARY_TEXT_HEADERS, "dt_month_period", "Overall_salary"]


@pytest.fixture(params=["data_dir", "odd_data_dir"])
def inbox_dir(request):
    return request.getfixturevalue(request.param)


def list_inbox_files(inbox_dir, prefix):
    files = plain.read_table(inbox_dir, "inbox_files")
    return [file for file in files if file["file_path"].startswith(prefix)]


def is_workbook(file):
    return file["file_path"].lower().endswith((".xlsx", ".xls"))


def opened(file, required_headers=()):
    """Parse a workbook and return its status, headers and records keyed by row number."""
    if not is_workbook(file):
        return "bad_extension", [], {}
    if (content := plain.workbook_records(file["file_bytes"])) is None:
        return "unreadable", [], {}
    return (
        "ok" if set(required_headers) <= set(content[0]) else "missing_columns"
    ), *content


def expected_policy_file_metrics(file):
    status, _, records = opened(file, POLICY_HEADERS)
    cells = [
        [record.get(name) for name in AMOUNT_COLUMNS] for record in records.values()
    ]
    has_bad_amount = any(
        not plain.is_missing(c) and plain.number(c) is None
        for row in cells
        for c in row
    )
    if status != "ok" or has_bad_amount:
        return "bad_amount" if status == "ok" else status, *[None] * 5
    amounts = [list(map(plain.cents, row)) for row in cells]
    totals = [sum(row[i] or 0 for row in amounts) for i in range(3)]
    retention = sum(
        payin - payout for _, payin, payout in amounts if None not in (payin, payout)
    )
    return "ok", len(amounts), *totals, retention


def assert_report(spark, inbox_dir, report_name, expected, *columns):
    report_df = REPORTS[report_name](spark, inbox_dir)
    assert expected
    assert Counter(
        map(tuple, report_df.select(*columns or ["*"]).collect())
    ) == Counter(expected)


def test_policy_workbook_batch(spark, inbox_dir):
    expected = [
        (f["file_id"], *expected_policy_file_metrics(f))
        for f in list_inbox_files(inbox_dir, "policy/")
    ]
    assert_report(spark, inbox_dir, "policy_workbook_batch", expected)
    statuses = [row[:2] for row in expected]
    assert_report(
        spark, inbox_dir, "trace_ingest_batch_status", statuses, "file_id", "status"
    )


def test_stream_policy_inbox_deduplicates_files_by_content(spark, inbox_dir):
    files_by_content = defaultdict(list)
    for file in filter(is_workbook, list_inbox_files(inbox_dir, "policy/")):
        files_by_content[file["file_bytes"]].append(file)
    expected = []
    for copies in files_by_content.values():
        status, row_count, premium, *_ = expected_policy_file_metrics(copies[0])
        outcome = (
            ("loaded", row_count, premium) if status == "ok" else ("rejected", 0, 0)
        )
        expected.append(
            (min(file["file_id"] for file in copies), len(copies), *outcome)
        )
    assert_report(spark, inbox_dir, "stream_policy_inbox", expected)


def test_branch_cost_workbook_batch(spark, inbox_dir):
    expected = []
    for file in list_inbox_files(inbox_dir, "expense/"):
        status, headers, records = opened(file)
        rows = records.values()
        metrics = [
            len(rows),
            sum(header not in EXPENSE_HEADERS for header in headers),
            sum(plain.month(row.get("Month")) is not None for row in rows),
            *(
                sum(plain.cents(row.get(name)) or 0 for row in rows)
                for name in ("Rent", "Total")
            ),
        ]
        expected.append(
            (file["file_id"], status, *(metrics if status == "ok" else [None] * 5))
        )
    assert_report(spark, inbox_dir, "branch_cost_workbook_batch", expected)


def test_salary_workbook_load(spark, inbox_dir):
    expected, statuses = [], []
    for file in list_inbox_files(inbox_dir, "salary/"):
        status, _, records = opened(file, SALARY_HEADERS)
        statuses.append((file["file_id"], status))
        for row_number, row in records.items() if status == "ok" else ():
            parsed = plain.day(row["dt_month_period"]), plain.cents(
                row["Overall_salary"]
            )
            expected.append(
                (
                    file["file_id"],
                    row_number,
                    *map(row.get, SALARY_TEXT_HEADERS),
                    *parsed,
                )
            )
    assert_report(spark, inbox_dir, "salary_workbook_load", expected)
    assert_report(
        spark, inbox_dir, "trace_require_columns", statuses, "file_id", "status"
    )


def test_workbook_cell_scan(spark, inbox_dir):
    expected, row_counts = [], []
    for file in filter(is_workbook, list_inbox_files(inbox_dir, "")):
        cells = plain.workbook_cells(file["file_bytes"]) or {}
        row_counts.append((file["file_id"], len({row for row, _ in cells} - {1})))
        expected += [
            (file["file_id"], row, column, cells.get((1, column)), text)
            for (row, column), text in cells.items()
            if row > 1
        ]
    assert_report(spark, inbox_dir, "workbook_cell_scan", expected)
    assert_report(
        spark, inbox_dir, "trace_scan_workbooks", row_counts, "file_id", "data_rows"
    )


def test_workbook_required_columns(spark, inbox_dir):
    expected = []
    for prefix, required_headers in (
        ("policy/", POLICY_HEADERS),
        ("salary/", SALARY_HEADERS),
    ):
        for file in list_inbox_files(inbox_dir, prefix):
            status, headers, _ = opened(file, required_headers)
            for name in (
                set(required_headers) - set(headers)
                if status == "missing_columns"
                else ()
            ):
                near_matches = (
                    h for h in headers if plain.strip(h).lower() == name.lower()
                )
                expected.append((file["file_id"], name, next(near_matches, None)))
    assert_report(spark, inbox_dir, "workbook_required_columns", expected)


def test_policy_csv_clean(spark, inbox_dir):
    def clean_field(record, name):
        value = record.get(name, "")
        if name in ("c_no", "inst_no", "pk", *DATE_COLUMNS):
            value = value.replace("~", "")
        if name in ("rm_code", "ref_pos_code") and value == "DIRECT":
            return "0"
        return (
            None
            if name == "tp_expiry_date" and value in ("blank", "empty")
            else value or None
        )

    columns = [
        "c_no",
        "inst_no",
        "pk",
        "policy_no",
        *DATE_COLUMNS,
        "rm_code",
        "ref_pos_code",
        "remarks",
    ]
    records_by_file = {
        file["file_id"]: plain.csv_records(file["file_bytes"]) or []
        for file in list_inbox_files(inbox_dir, "processed/")
        if file["file_path"].endswith(".csv")
    }
    expected = [
        (file_id, *(clean_field(record, name) for name in columns))
        for file_id in records_by_file
        for record in records_by_file[file_id]
    ]
    assert_report(spark, inbox_dir, "policy_csv_clean", expected)
    row_counts = [(file_id, len(rows)) for file_id, rows in records_by_file.items()]
    assert_report(
        spark, inbox_dir, "trace_scan_csv", row_counts, "file_id", "data_rows"
    )

"""End-to-end CLI tests, from realistic input files to the printed JSON summary."""

import inspect
import json

import pytest

from coverledger import cli
from tests.support import plain
from tests.support.builders import workbook, write_files, write_table


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a job with an output directory named after it and return its parsed JSON summary."""

    def run_job(job, *args):
        assert (
            cli.main([job, "--output", str(tmp_path / job), *map(str, args)], spark)
            == 0
        )
        return json.loads(capsys.readouterr().out)

    return run_job


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_command_arguments_match_job_signature(name):
    command = cli.COMMANDS[name]
    inspect.signature(command.job).bind(
        *command.inputs, "out", **dict.fromkeys(command.options)
    )
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])


def test_ranks_branches_from_workbook(run, tmp_path):
    header = ["d_branch", "segment", "Prem", "PII", "PO", "Ret"]
    write_files(
        tmp_path,
        {"in.xlsx": workbook(header, ["A", "life", "10"], ["B", "sme", "4.5"])},
    )
    options = ["--weights", "life=1,SME=2.5", "--file-format", "csv"]
    summary = run("rank-branches", "--input", tmp_path / "in.xlsx", *options)
    assert (summary["input_rows"], summary["branches"]) == (2, 2)
    _, rows = plain.read_csv_parts(f"{summary['published']}/report/measure_name=Prem")
    assert [(row[0], row[-2]) for row in rows] == [("B", "11.25"), ("A", "10.00")]


def test_builds_efficiency_report_from_workbook(run, tmp_path):
    dimensions = dict.fromkeys(
        ["emp_id", "rm_code", "rm_name", "d_branch", "d_region"], "x"
    )
    measures = dict.fromkeys(
        ["Active POS", "NOP", "Gross Premium", "Payin", "Payout"], "1.0"
    )
    record = {
        **dimensions,
        **measures,
        "month_period": "May",
        "Retention": "250",
        "Overall_Salary": "100",
    }
    write_files(tmp_path, {"in.xlsx": workbook(list(record), list(record.values()))})
    summary = run("efficiency-wide", "--input", tmp_path / "in.xlsx")
    header, [row] = plain.read_csv_parts(f"{summary['published']}/report")
    assert (header[-1], row[5], row[-1]) == ("Efficiency - May", "1", "2.5")


def test_converts_single_expense_workbook_and_merges_directory(run, tmp_path):
    header = [
        "Branch Name/Code",
        "Branch_name",
        "branch_name",
        "No. of Employees",
        "Month",
    ]
    write_files(
        tmp_path,
        {"in/a.xlsx": workbook(header, ["BR/1", "Pune", "?", "4.7", "Jun-25"])},
    )
    summary = run("convert-expenses", "--input", tmp_path / "in/a.xlsx")
    _, [row] = plain.read_csv_parts(summary["published"])
    assert row[:8] == ["", "BR/1", "Pune", "", "", "", "4", "2025-06-01"]
    assert run("merge-expenses", "--input", tmp_path / "in")["rows"] == 1


def test_downstream_job_reads_upstream_output(run, tmp_path):
    sales = [{"start_date": "1/5/2024", "rm_code": code} for code in ("1", "2", "2")]
    write_table(tmp_path / "exports.parquet", "policy_exports", sales)
    run(
        "load-exports",
        "--input",
        tmp_path / "exports.parquet",
        "--load-date",
        "2024-01-06",
    )
    policies_dir = tmp_path / "load-exports/policies"
    assert (
        run(
            "monthly-pivot",
            "--input",
            policies_dir,
            "--period",
            "2024-01-01:2024-01-31",
        )["rows"]
        == 2
    )
    report_dir = tmp_path / "monthly-pivot/report"
    assert (
        run("split-by-branch", "--input", report_dir, "--key", "rm_code")["outputs"]
        == 2
    )


def test_pipeline_stages_loads_merges_and_pivots_workbooks(run, tmp_path):
    header = "c_no gross_premium inst_no start_date biz_type nop".split()
    header += "policy_no expiry_date tp_expiry_date payin_amount payout_amount".split()

    def make_export(*cases):
        return workbook(header, *([*case, "1", "4/5/2025", "N", "1"] for case in cases))

    initial_files = {
        "a.xlsx": make_export(("1", "100"), ("2", "20")),
        "b.xlsx": make_export(("1.0", "999")),
        "c.xlsx": make_export(("3", "ten")),
    }
    staging_dir = tmp_path / "stage-workbooks/exports"
    table_dir = tmp_path / "seed-policies"
    run("stage-workbooks", "--input", write_files(tmp_path / "april", initial_files))
    assert run("load-exports", "--input", staging_dir)["failed_files"] == 1
    assert (
        run("remove-reloads", "--input", tmp_path / "load-exports/policies")[
            "removed_rows"
        ]
        == 1
    )
    run("seed-policies", "--input", tmp_path / "remove-reloads/policies")

    corrections = {"d.xlsx": make_export(("2", "30"), ("4", "4"))}
    run("stage-workbooks", "--input", write_files(tmp_path / "may", corrections))
    run("merge-exports", "--input", staging_dir, "--output", table_dir)
    summary = run(
        "monthly-pivot", "--input", table_dir / "policies", "--file-format", "csv"
    )
    columns, [row] = plain.read_csv_parts(summary["published"])
    assert [row[columns.index(name)] for name in ("NOP_Apr-25", "GP_Apr-25")] == [
        "3",
        "134.00",
    ]


def test_efficiency_job_reads_published_payscale_report(spark, run, tmp_path):
    sale = {"emp_id": "E", "payin_amount": 300, "payout_amount": 50}
    salary = {"employee_code": "E", "rm_code": "1", "overall_salary": 100}
    write_table(tmp_path / "sales.parquet", "policy_facts", [sale])
    write_table(tmp_path / "pay.parquet", "salary_data", [salary])
    run(
        "payscale",
        "--input",
        tmp_path / "sales.parquet",
        "--salary",
        tmp_path / "pay.parquet",
    )
    summary = run(
        "efficiency-wide", "--input", tmp_path / "payscale/report", "--by-calendar"
    )
    assert plain.read_csv_parts(f"{summary['published']}/report")[1][0][-1] == "2.5"
    flags_df = spark.read.parquet(f"{summary['published']}/flags")
    assert flags_df.first()[:3] == ("1", "Apr-25", "good")


def test_runs_standard_report_by_name(run, small_data_dir):
    assert (
        run("report", "--input", small_data_dir, "--name", "segment_input_checks")[
            "rows"
        ]
        == 1
    )


def test_failure_returns_nonzero_exit_code_and_logs_error(
    spark, tmp_path, output_dir, caplog
):
    write_files(tmp_path, {"in.csv": b"rm_code,NOP\n1,2\n"})
    args = ["efficiency", "--input", str(tmp_path / "in.csv"), "--output", output_dir]
    assert cli.main(args, spark) == 1
    assert "lacks required columns: month_period, d_region" in caplog.text

"""Tests for load, merge and refresh jobs: output, failure recovery and idempotency."""

from datetime import date
from pathlib import Path

import pytest

from coverledger.errors import InputError
from coverledger.plans.expenses.conversion import convert_expenses
from coverledger.plans.expenses.layout import COST_COLUMNS
from coverledger.plans.expenses.restatements import merge_expense_sheets
from coverledger.plans.policies.duplicates import remove_reloads
from coverledger.plans.policies.exports import prepare_exports
from coverledger.plans.policies.loading import (
    load_exports,
    merge_exports,
    seed_policy_table,
)
from coverledger.plans.sales.incremental import refresh_metrics
from coverledger.sinks.versions import OutputFolder
from tests.support import plain
from tests.support.builders import table, collect_sorted

EXPORTS = [
    {
        "source_file": "north/may.xlsx",
        "c_no": "12.0",
        "inst_no": "3",
        "remarks": " a,\nb ",
    },
    {"source_file": "south/may.xlsx", "c_no": "7", "gross_premium": "5"},
    {"source_file": "south/may.xlsx", "c_no": "nan"},
    {"source_file": "bad.xlsx", "c_no": "8", "gross_premium": "1"},
    {"source_file": "bad.xlsx", "c_no": "9", "payout_amount": "-"},
]


def test_exports_with_same_file_stem_get_separate_outputs(spark, output_dir):
    result = prepare_exports(table(spark, "policy_exports", *EXPORTS), output_dir)
    partition_dirs = list(Path(result.path, "files").glob("*/*"))
    assert {path.parent.name for path in partition_dirs} == {"output_name=cleaned_may"}

    (header, [north_row]), (_, south_rows) = sorted(
        map(plain.read_csv_parts, partition_dirs)
    )
    record = dict(zip(header, north_row, strict=True))
    assert (record["pk"], record["remarks"], len(south_rows)) == ("~123", " a,\nb ", 2)
    assert date.fromisoformat(record["entry_date_db"]) <= date.today()
    failed_df = (
        OutputFolder(spark, output_dir).read("status").filter("status = 'failed'")
    )
    assert collect_sorted(failed_df, "source_file", "first_bad_row") == [
        ("bad.xlsx", 6)
    ]


def test_missing_required_columns_raise_before_writing(spark, output_dir):
    with pytest.raises(InputError, match="inst_no, nop$"):
        prepare_exports(
            table(spark, "policy_exports").drop("nop", "inst_no"), output_dir
        )
    assert not Path(output_dir).exists()


def test_interrupted_load_processes_each_file_exactly_once(
    spark, output_dir, stop_before_publishing
):
    exports_df = table(spark, "policy_exports", *EXPORTS)
    load_exports(exports_df.filter("row_id = 1"), output_dir)
    with stop_before_publishing():
        load_exports(exports_df, output_dir)
    output = OutputFolder(spark, output_dir)
    assert collect_sorted(output.read("policies"), "row_id", "remarks") == [
        (1, " a,\nb ")
    ]

    for _ in range(2):
        assert collect_sorted(load_exports(exports_df, output_dir).table, "row_id") == [
            (1,),
            (2,),
            (3,),
        ]
    assert collect_sorted(output.read("quarantine")) == collect_sorted(
        exports_df.filter("row_id > 3")
    )
    assert output.read("files").count() == 3


def test_merge_is_atomic_idempotent_and_ignores_stale_rows(
    spark, output_dir, stop_before_publishing
):
    facts = [
        {"c_no": "1", "inst_no": "23", "gross_premium": 9},
        {"c_no": "8"},
        {"c_no": None},
    ]
    seeded_rows = collect_sorted(
        seed_policy_table(table(spark, "policy_facts", *facts), output_dir).table
    )
    exports_df = table(spark, "policy_exports", *EXPORTS)
    with stop_before_publishing():
        merge_exports(exports_df, output_dir)
    output = OutputFolder(spark, output_dir)
    assert collect_sorted(output.read("policies")) == seeded_rows

    columns = ("pk", "outcome", "source_id", "gross_premium")
    expected = [
        ("123", "updated", 1, None),
        ("7", "inserted", 2, 5),
        ("8", "kept", 2, None),
    ]
    assert (
        collect_sorted(merge_exports(exports_df, output_dir).table, *columns)
        == expected
    )
    assert collect_sorted(output.read("quarantine"), "row_id", "reason") == [
        (3, "missing_c_no"),
        (4, "bad_amount_in_file"),
        (5, "bad_amount_in_file"),
    ]
    stale_df = table(
        spark,
        "policy_exports",
        {"row_id": 99, "c_no": "7", "received_at": "2025-01-01"},
    )
    assert (
        collect_sorted(
            merge_exports(exports_df.union(stale_df), output_dir).table, *columns
        )
        == expected
    )

    with pytest.raises(InputError, match="already holds"):
        seed_policy_table(table(spark, "policy_facts"), output_dir)


def test_remove_reloads_is_idempotent(spark, output_dir):
    rows = [
        {"c_no": "1"},
        {"c_no": "1", "entry_date_db": "2025-01-01"},
        *[{"c_no": ""}] * 2,
    ]
    policies_df = table(spark, "policy_facts", *rows)
    first_run = remove_reloads(policies_df, output_dir)
    assert collect_sorted(first_run.table.drop("copies")) == collect_sorted(
        policies_df.filter("load_id > 1")
    )
    assert first_run.figures() == {"kept_rows": 3, "removed_rows": 1}
    assert remove_reloads(first_run.table, output_dir).figures()["removed_rows"] == 0


def make_expense_sheet(spark, file_id, received_at, *rows):
    sheet_rows = [["Branch Name/Code", "Month", "Rent", "Snacks"], *rows]
    metadata = {"file_id": file_id, "received_at": received_at}
    return table(
        spark, "expense_sheets", *({**metadata, "cells": cells} for cells in sheet_rows)
    )


def test_converted_expenses_have_all_25_columns_in_order(spark, output_dir, caplog):
    result = convert_expenses(
        make_expense_sheet(spark, 1, "2025-05-01", ["B"], []), output_dir
    )
    header, rows = plain.read_csv_parts(f"{result.path}/costs")
    assert (header, len(rows), len(header)) == (list(COST_COLUMNS), 2, 25)
    assert result.figures() == {"rows": 2}
    assert "Snacks" in caplog.text


def test_expense_merge_is_order_independent_and_idempotent(spark, tmp_path):
    earlier_df = make_expense_sheet(
        spark, 2, "2025-05-01", ["B", "Apr-25", "1"], ["B", "soon"], ["", "x"]
    )
    later_df = make_expense_sheet(spark, 1, "2025-06-01", [" B", "4/15/2025", "2"])
    for name, batches in {
        "a": [earlier_df, later_df],
        "b": [later_df, earlier_df.union(later_df)],
    }.items():
        for batch_df in batches:
            costs_df = merge_expense_sheets(batch_df, str(tmp_path / name)).table
        assert collect_sorted(costs_df, "branch_name", "rent", "versions") == [
            ("B", 2, 2)
        ]
        assert set(COST_COLUMNS) <= set(costs_df.columns)
        quarantine_df = OutputFolder(spark, str(tmp_path / name)).read("quarantine")
        assert collect_sorted(quarantine_df, "reason") == [
            ("no_branch",),
            ("no_month",),
        ]


def test_refresh_writes_only_affected_groups_without_double_counting(
    spark, output_dir, stop_before_publishing
):
    def make_sale(rm_code, agent_code, entry_date):
        return dict(
            rm_code=rm_code,
            ref_pos_code=agent_code,
            entry_date_db=entry_date,
            gross_premium=1,
        )

    old_sales = [
        make_sale("kept", "a", "2025-04-30"),
        make_sale("updated", "a", "2025-04-30"),
    ]
    new_sales = [
        make_sale(*codes, "2025-06-01")
        for codes in (("updated", "a"), ("updated", "b"), ("new", None))
    ]
    policies_df = table(spark, "policy_facts", *old_sales, *new_sales)
    refresh_metrics(policies_df, output_dir, through=date(2025, 4, 30))
    with stop_before_publishing():
        refresh_metrics(policies_df, output_dir)

    result = refresh_metrics(policies_df, output_dir)
    assert result.figures() == {"inserted": 1, "updated": 1, "kept": 1}
    assert spark.read.parquet(f"{result.path}/metrics").count() == 2
    assert collect_sorted(
        refresh_metrics(policies_df, output_dir).table, "rm_code", "active_pos", "gp"
    ) == [
        ("kept", 1, 1),
        ("new", 0, 1),
        ("updated", 2, 3),
    ]


def test_refresh_includes_late_arriving_rows_for_processed_dates(spark, output_dir):
    entry_dates = ["2025-04-11", "2025-04-11", "2025-04-10", "2025-04-12"]
    for row_count in (1, 4, 4):
        policies_df = table(
            spark,
            "policy_facts",
            *({"entry_date_db": day} for day in entry_dates[:row_count]),
        )
        assert collect_sorted(
            refresh_metrics(policies_df, output_dir).table, "nop"
        ) == [(row_count,)]


def test_refresh_reads_only_affected_months_and_deduplicates_agents(spark, output_dir):
    months = ("Apr-25", "May-25", "May-25")
    sales = [{"month_period": month, "ref_pos_code": "a"} for month in months]
    april_path = refresh_metrics(
        table(spark, "policy_facts", sales[0]), output_dir
    ).path
    refresh_metrics(table(spark, "policy_facts", *sales[:2]), output_dir)

    # Temporarily corrupt April's files to verify that a May-only refresh does not read them.
    original_contents = {
        file: file.read_bytes() for file in Path(april_path).rglob("*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"unreadable")
    refresh_metrics(table(spark, "policy_facts", *sales), output_dir)
    for file, content in original_contents.items():
        file.write_bytes(content)

    output = OutputFolder(spark, output_dir)
    assert collect_sorted(output.read("agents"), "month_period") == [
        ("Apr-25",),
        ("May-25",),
    ]
    assert collect_sorted(output.read("metrics"), "active_pos", "nop") == [
        (1, 1),
        (1, 2),
    ]

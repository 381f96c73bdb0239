"""Tests for report results, parameters and published output, using hand-computed cases."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from coverledger.errors import InputError, ReconciliationError
from coverledger.functions.periods import Period
from coverledger.operators.reshape import order_months
from coverledger.plans.branches import ranking, results, split
from coverledger.plans.sales import (
    dashboard,
    in_force,
    monthly,
    reconciliation,
    renewals,
)
from coverledger.plans.staff import (
    efficiency_from_policies,
    efficiency_report,
    payscale,
    report_sheet,
)
from coverledger.plans.staff.pay_sheet import convert_pay_report_to_sheet
from coverledger.sinks.versions import OutputFolder
from coverledger.sources.tables import scan_table
from tests.support import plain
from tests.support.builders import table, collect_sorted


def records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture
def rm_sheet(spark):
    rows = records(
        "rm_code d_branch d_region month_period retention overall_salary",
        ("1", "A", None, "April", 300, 100),
        ("1", "A", None, "April", 100, 100),
        ("1", "B", None, "June", 150, 100),
        ("2", "C", "East", "May", -20, 100),
        (None, "C", "East", "May", 999, 1),
    )
    return table(spark, "rm_report_rows", *rows)


@pytest.fixture
def measures(spark):
    rows = records(
        "d_branch segment prem",
        ("A", "health", 100),
        ("A", "Motor", 50),
        ("B", "LIFE", 200),
        ("B", "SME", 30),
        ("C", "Travel", 900),
        ("C", "health ", 900),
        ("D", None, 5),
        (None, "LIFE", 5),
    )
    return table(spark, "segment_measures", *rows)


def test_row_and_group_retention_differ_when_payout_is_null(spark):
    rows = records("payin_amount payout_amount", (100, 40), (50, None))
    retention_df = reconciliation.reconcile_retention(
        table(spark, "policy_facts", *rows)
    )
    assert collect_sorted(retention_df, "row_retention", "group_retention", "gap") == [
        (60, 110, 50)
    ]


def test_pivot_is_written_in_branch_order_for_selected_months(
    spark, output_dir, as_on_a_cluster
):
    rows = records(
        "d_branch biz_type", ("b", "E"), (None, "E"), ("B", "E"), ("c", "N"), ("a", "E")
    )
    result = monthly.publish_monthly_pivot(
        table(spark, "policy_facts", *rows),
        output_dir,
        period=Period(date(2025, 4, 10), date(2025, 4, 10)),
        months=["May-25", "Apr-25"],
        biz_types=["E"],
        file_format="csv",
    )
    header, lines = plain.read_csv_parts(result.path)
    assert header[3:7] == [
        "ActivePOS_May-25",
        "ActivePOS_Apr-25",
        "NOP_May-25",
        "NOP_Apr-25",
    ]
    assert [line[0] for line in lines] == ["", "B", "a", "b"]
    assert lines[0][3:7] == ["", "0", "", "1"]


@pytest.fixture
def sales_and_pay(spark):
    sales_rows = records(
        "emp_id d_branch rm_code gross_premium",
        ("E1", "A", "1", 10),
        ("E1", "B", "1", 20),
        ("E3", "A", "3", 40),
        (None, "A", None, 80),
    )
    salary_rows = records(
        "employee_code rm_code overall_salary", ("E1", "9", 1000), (None, None, 800)
    )
    return table(spark, "policy_facts", *sales_rows), table(
        spark, "salary_data", *salary_rows
    )


def test_salary_join_duplicates_salary_and_does_not_match_null_keys(sales_and_pay):
    assert collect_sorted(
        payscale.payscale(*sales_and_pay), "rm_code", "total_salary", "gp"
    ) == [
        (None, None, 80),
        (None, 800, None),
        ("3", None, 40),
        ("9", 1000, 10),
        ("9", 1000, 20),
    ]


def test_efficiency_from_policies_counts_salary_once_and_reconciles(
    sales_and_pay, output_dir
):
    april = Period(date(2025, 4, 1), date(2025, 4, 30))
    publish = efficiency_from_policies.publish_efficiency_from_policies
    result = publish(*sales_and_pay, output_dir, april)
    columns = ("rm_code", "salary", "gross_premium")
    assert collect_sorted(result.table, *columns) == [("3", 0, 40), ("9", 1000, 30)]
    assert list(result.figures().values()) == [1800, 1000, 800, 150, 70, 80]


def test_report_is_not_published_when_reconciliation_fails(
    spark, sales_and_pay, output_dir, monkeypatch
):
    original_fn = efficiency_from_policies.efficiency_by_code
    monkeypatch.setattr(
        efficiency_from_policies,
        "efficiency_by_code",
        lambda *args: original_fn(*args).filter("rm_code <> '9'"),
    )
    with pytest.raises(ReconciliationError, match="salary"):
        efficiency_from_policies.publish_efficiency_from_policies(
            *sales_and_pay, output_dir
        )
    assert OutputFolder(spark, output_dir).latest() is None


def test_source_reconciliation_detects_duplicate_attribution(
    spark, sales_and_pay, output_dir, monkeypatch
):
    original_fn = efficiency_from_policies.attribute_to_codes
    monkeypatch.setattr(
        efficiency_from_policies,
        "attribute_to_codes",
        lambda *args: original_fn(*args).union(original_fn(*args)),
    )
    with pytest.raises(ReconciliationError, match="salary"):
        efficiency_from_policies.publish_efficiency_from_policies(
            *sales_and_pay, output_dir
        )
    assert OutputFolder(spark, output_dir).latest() is None


@pytest.fixture
def two_branches_and_cost_centres(spark):
    sales_rows = records(
        "emp_id rm_code rm_name d_branch ref_pos_code gross_premium",
        ("E1", "1", "Asha Rao", "Pune", "7", 10),
        ("E1", "1", "Asha Rao", "Thane", "7", 20),
        (None, "0", None, "Head Office", "0", 80),
    )
    salary_rows = records(
        "employee_code rm_code employee_name cost_centre overall_salary",
        ("E1", "1", "ASHA RAO", "Agra", 500),
        ("E1", "1", "ASHA RAO", "Goa", 500),
        ("E2", "2", "DEV SEN", "Agra", 300),
        ("E2", "2", "DEV SEN", "Goa", 300),
    )
    return table(spark, "policy_facts", *sales_rows), table(
        spark, "salary_data", *salary_rows
    )


def stripped_pay_report(policies, salary):
    return payscale.payscale(policies, salary).drop(*payscale.SALES_COLUMN_ALIASES)


@pytest.mark.parametrize(
    "bridge", [report_sheet.build_report_sheet, payscale.payscale, stripped_pay_report]
)
def test_efficiency_prefers_sales_attributes_without_double_counting(
    two_branches_and_cost_centres, bridge
):
    report_df = efficiency_report.compute_monthly_efficiency(
        bridge(*two_branches_and_cost_centres)
    )
    assert collect_sorted(
        report_df, "rm_code", "rm_name", "d_branch", "gross_premium", "overall_salary"
    ) == [
        ("0", "Unknown", "Head Office", 80, 0),
        ("1", "Asha Rao", "Pune", 30, 1000),
        ("2", "DEV SEN", "Agra", 0, 600),
    ]


def test_pay_report_sheet_matches_source_totals(spark, large_data_dir):
    sales_df, salary_df = (
        scan_table(spark, large_data_dir, n) for n in ("policy_facts", "salary_data")
    )
    sheet_df = convert_pay_report_to_sheet(payscale.payscale(sales_df, salary_df))
    source_df = efficiency_from_policies.get_source_amounts(
        sales_df, salary_df, payscale.PAY_PERIOD
    )
    totals_df = sheet_df.selectExpr("sum(overall_salary)", "sum(gross_premium)")
    assert (
        totals_df.first()
        == source_df.selectExpr("sum(salary)", "sum(gross_premium)").first()
    )


def test_agent_active_in_two_branches_is_counted_once(two_branches_and_cost_centres):
    sheet_df = report_sheet.build_report_sheet(*two_branches_and_cost_centres)
    monthly_df = efficiency_report.consolidate_rm_month(sheet_df)
    assert collect_sorted(monthly_df, "rm_code", "active_pos") == [
        ("0", 1),
        ("1", 1),
        ("2", 0),
    ]


def test_efficiency_report_fills_gaps_before_comparing_months(rm_sheet):
    columns = (
        "rm_code",
        "month_no",
        "d_region",
        "efficiency",
        "band",
        "retention_declined",
    )
    assert collect_sorted(
        efficiency_report.compute_monthly_efficiency(rm_sheet), *columns
    ) == [
        ("1", 1, "Unknown", 2.0, "good", False),
        ("1", 2, "Unknown", 0.0, "poor", True),
        ("1", 3, "Unknown", 1.5, "average", False),
        ("2", 1, "East", 0.0, "poor", False),
        ("2", 2, "East", -0.2, "poor", True),
        ("2", 3, "East", 0.0, "poor", False),
    ]


def test_months_sort_chronologically_or_lexicographically(spark):
    labels = ["Apr-25", "May-25", "Aug-25", "Jan-26", "April"]
    df = table(spark, "rm_report_rows", *({"month_period": label} for label in labels))
    chronological, lexicographic = (
        collect_sorted(
            order_months(df, "month_period", by_calendar), "month_no", "month_period"
        )
        for by_calendar in (True, False)
    )
    assert chronological == list(enumerate(labels, start=1))
    assert lexicographic[:2] == [(1, "Apr-25"), (2, "Aug-25")]


def test_wide_report_publishes_bands_and_decline_flags(spark, rm_sheet, output_dir):
    efficiency_report.publish_wide_report(rm_sheet, output_dir)
    flags_df = OutputFolder(spark, output_dir).read("flags").filter("rm_code = '1'")
    assert collect_sorted(
        flags_df, "month_period", "band", "retention_declined", "nop_declined"
    ) == [
        ("April", "good", False, False),
        ("June", "average", False, False),
        ("May", "poor", True, False),
    ]


def test_wide_report_preserves_row_and_column_order(
    rm_sheet, output_dir, as_on_a_cluster
):
    result = efficiency_report.publish_wide_report(rm_sheet, output_dir)
    header, lines = plain.read_csv_parts(f"{result.path}/report")
    assert header[:5] == ["d_region", "d_branch", "rm_code", "rm_name", "emp_id"]
    assert header[5:8] == [
        "Active POS - April",
        "Active POS - June",
        "Active POS - May",
    ]
    assert (len(header), header[-1]) == (29, "Efficiency - May")
    assert [(line[2], *line[-3:]) for line in lines] == [
        ("2", "0.0", "0.0", "-0.2"),
        ("1", "2.0", "1.5", "0.0"),
    ]


def test_ranking_is_partitioned_by_measure_and_sorted_by_rank(
    measures, output_dir, as_on_a_cluster
):
    result = ranking.publish_ranking(measures, output_dir, file_format="csv")
    partitions = {
        path.name for path in Path(result.path, "report").glob("measure_name=*")
    }
    assert partitions == {
        f"measure_name={name}" for name in ("Prem", "PII", "PO", "Ret")
    }
    _, lines = plain.read_csv_parts(f"{result.path}/report/measure_name=Prem")
    assert [(line[0], *line[-2:]) for line in lines] == [
        ("B", "460.00", "1"),
        ("A", "450.00", "2"),
        ("C", "0.00", "3"),
    ]
    assert result.figures() == {"input_rows": 8, "branches": 5}


def test_ranking_accepts_custom_segments_and_weights(measures):
    ranked_df = ranking.compute_weighted_ranking(
        ranking.prepare_ranking_input(measures), {"TRAVEL": Decimal("0.5"), "MOTOR": 1}
    ).filter("measure_name = 'Prem'")
    assert collect_sorted(ranked_df, "branch_rank", "d_branch", "weighted_total") == [
        (1, "C", 450),
        (2, "A", 50),
        (3, "B", 0),
    ]


@pytest.mark.parametrize(
    ("kept", "verdict"),
    [
        ("false", "empty"),
        ("d_branch IS NULL", "no_branch"),
        ("segment IS NULL", "no_segment"),
    ],
)
def test_ranking_rejects_invalid_input(measures, output_dir, kept, verdict):
    invalid_df = measures.filter(kept)
    assert (
        ranking.check_ranking_input(ranking.prepare_ranking_input(invalid_df))
        .first()
        .verdict
        == verdict
    )
    with pytest.raises(InputError):
        ranking.publish_ranking(invalid_df, output_dir)


def test_branch_split_writes_each_branch_to_its_own_partition(
    spark, odd_data_dir, output_dir
):
    targets_df = spark.read.parquet(f"{odd_data_dir}/branch_targets.parquet")
    result = split.split_by_branch(targets_df, output_dir)
    partition_dirs = list(Path(result.path, "branches").glob("branch_output=*"))
    outputs = [collect_sorted(spark.read.parquet(str(path))) for path in partition_dirs]
    source_rows = collect_sorted(targets_df)
    assert len(outputs) == len({row[0] for row in source_rows})
    for rows in outputs:
        assert rows == [row for row in source_rows if row[0] == rows[0][0]]

    summary_rows = split.branch_split_export(spark, odd_data_dir).collect()
    assert len({row.output_name for row in summary_rows}) == len(outputs)
    for row in summary_rows:
        branch_rows = [target for target in source_rows if target[0] == row.d_branch]
        assert (row.row_count, row.target_total) == (
            len(branch_rows),
            sum(t[3] or 0 for t in branch_rows),
        )
    assert {
        row.safe_name for row in summary_rows if row.d_branch in ("A/B", "A B")
    } == {"A_B"}


def test_star_schema_rejects_duplicate_or_missing_dimension_keys(spark):
    tables = dashboard.build_star_schema(
        table(spark, "policy_facts", {"d_branch": "A"}, {})
    )
    dashboard.check_referential_integrity(tables)
    branches_df = tables["dim_branch"]
    for invalid_df in (
        branches_df.union(branches_df),
        branches_df.filter("d_branch = 'A'"),
    ):
        with pytest.raises(ReconciliationError, match="branch_key"):
            dashboard.check_referential_integrity({**tables, "dim_branch": invalid_df})


def test_republishing_replaces_star_schema(spark, output_dir):
    for branch in ("old", "new"):
        dashboard.publish_star(
            table(spark, "policy_facts", {"d_branch": branch}), output_dir
        )
    assert collect_sorted(
        OutputFolder(spark, output_dir).read("dim_branch"), "d_branch"
    ) == [("new",)]


def test_renewal_must_start_within_thirty_days_and_expire_later(spark):
    def make_term_pair(policy_no, start, expiry="2026-06-01"):
        term = {"policy_no": policy_no, "expiry_date": "2025-05-31"}
        return term, {
            **term,
            "biz_type": "R",
            "start_date_a": start,
            "expiry_date": expiry,
        }

    rows = [
        *make_term_pair("early", "2025-05-01"),
        *make_term_pair("late", "2025-06-30"),
        *make_term_pair("too early", "2025-04-30"),
        *make_term_pair("too late", "2025-07-01"),
        *make_term_pair("no longer", "2025-05-20", "2025-05-31"),
    ]
    expiry = date(2025, 5, 31)
    terms_df = renewals.build_policy_terms(
        table(spark, "policy_facts", *rows), since=expiry, through=expiry
    )
    assert collect_sorted(terms_df.filter("renewed"), "policy_no") == [
        ("early",),
        ("late",),
    ]


def test_policy_with_two_expiry_dates_counts_once_as_expiring_soon(spark):
    rows = records(
        "start_date_a expiry_date tp_expiry_date",
        ("2024-12-31", "2025-03-02", "2025-02-28"),
    )
    counts_df = in_force.count_in_force(table(spark, "policy_facts", *rows))
    assert collect_sorted(counts_df, "month_end", "in_force", "expiring_soon") == [
        (date(2024, 12, 31), 1, 0),
        (date(2025, 1, 31), 1, 1),
        (date(2025, 2, 28), 1, 1),
    ]


def test_attainment_uses_fiscal_year_of_as_of_date(spark):
    start_dates = [
        "2023-03-31",
        "2024-02-29",
        "2024-03-01",
        "2024-04-01",
        "2025-02-28",
        "2025-03-01",
    ]
    base_row = {"d_branch": "A", "segment": "sme", "gross_premium": 1}
    sales_df = table(
        spark,
        "policy_facts",
        *({**base_row, "start_date_a": day} for day in start_dates),
    )
    target_rows = records(
        "d_branch lob fiscal_year target_amount", ("A", "SME", 2024, 8)
    )
    targets_df = table(spark, "branch_targets", *target_rows)
    attainment_df = results.compute_target_attainment(
        sales_df, targets_df, as_of=date(2025, 2, 28)
    )
    assert collect_sorted(
        attainment_df, "py_achieved", "ytd_total", "achieved_pct"
    ) == [(1, 2, 25.0)]

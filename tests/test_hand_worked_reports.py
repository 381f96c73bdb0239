"""Edge-case tests for the standard reports, with small inputs and hand-calculated results."""

from datetime import date

import pytest

from coverledger.catalog import REPORTS
from coverledger.functions.periods import shift_month
from tests.support.builders import collect_sorted, write_table

MARCH, APRIL, MAY, JUNE = (date(2025, month, 1) for month in (3, 4, 5, 6))
MONTHLY_PAYIN_COLUMNS = "rm_code start_date_a payin_amount"


@pytest.fixture
def report(spark, tmp_path):
    """Return a report runner that takes each input table as column names followed by rows."""

    def run_report(name, **tables):
        for table_name, (columns, *rows) in tables.items():
            records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
            write_table(tmp_path / f"{table_name}.parquet", table_name, records)
        return REPORTS[name](spark, str(tmp_path))

    return run_report


def sheet(*rows):
    return ["cells", *((list(cells),) for cells in rows)]


def test_spike_must_exceed_five_times_median_of_at_least_six_months(report):
    months = ["Jan-25", "Feb-25", "Mar-25", "Apr-25", "May-25", "Jun-25"]
    rent = ["10", "10", "10", "20", "75", "75.01"]
    water = ["0", "1", "1", "1", "1", "900"]
    sheets = sheet(
        ("Branch Name/Code", "Month", "Rent", "Water Charges"),
        ("B", "Jan-25", "9999", "1"),
        *zip("BBBBBB", months, rent, water, strict=True),
    )
    [spike] = report("expense_spikes", expense_sheets=sheets).collect()
    assert (*spike[:3], float(spike.amount), *spike[4:]) == (
        "B",
        JUNE,
        "rent",
        75.01,
        15.0,
        6,
    )


def test_spikes_ignore_superseded_rows_and_rows_missing_branch_month_or_amount(report):
    # The blank, truncated and unparseable cells are synthetic.
    sheets = sheet(
        ("Branch Name/Code", "Month", "Rent"),
        *(("B", f"{month}/1/2025", "10") for month in range(1, 11)),
        *[(" B ", "Jun-25", " 60.004 ")] * 2,
        ("B", "Jul-25", "ten"),
        ("B", "Aug-25", None),
        ("B", "Sep-25", "0.004"),
        ("B", "Oct-25"),
        ("B", None, "900"),
        *(
            (branch, f"{month}/1/2025", str(10**month))
            for branch in (None, "", " NaN")
            for month in range(1, 7)
        ),
        (),
    )
    assert collect_sorted(report("expense_spikes", expense_sheets=sheets)) == [
        ("B", JUNE, "rent", 60, 10.0, 6)
    ]


def test_total_mismatch_reports_first_matching_cause(report):
    sheets = sheet(
        ("Rent", "Water Charges", "Repair & maintenance", "Total"),
        ("10", "4.996", "7", "15"),
        ("10", "ten", "7", "17"),
        ("10", "ten", "7", "nan"),
        ("10", "1,200", None, "1210"),
        ("10", None, "paint", "11"),
    )
    mismatches_df = report("expense_total_check", expense_sheets=sheets)
    assert collect_sorted(
        mismatches_df, "source_row", "gap", "unreadable_cells", "cause"
    ) == [
        (3, 7, 1, "repair"),
        (4, -10, 1, "no_total"),
        (5, 1200, 1, "unreadable"),
        (6, 1, 0, "unexplained"),
    ]


def test_profit_uses_latest_expenses_per_cost_code(report):
    profit_df = report(
        "branch_monthly_profit",
        policy_facts=[
            "d_branch biz_type payin_amount payout_amount",
            ("Pune ", "N", 500, None),
            ("Pune", "R", None, 100),
            ("Pune", "E", 900, 0),
            ("PUNE", "N", 7, 0),
            ("nan", "N", 1, 0),
        ],
        salary_data=["cost_centre overall_salary", ("Pune", 60), ("Pune", 60)],
        expense_sheets=sheet(
            ("Branch_name", "Branch Name/Code", "Month", "Total"),
            ("Pune", "P1", "Apr-25", "999"),
            ("Pune", "P1", "4/20/2025", "50"),
            ("Pune", "P2", "Apr-25", "30"),
            ("Pune", "P1", "May-25", "5"),
        ),
    )
    assert collect_sorted(profit_df) == [
        ("PUNE", APRIL, 7, 0, 0, 7, None),
        ("Pune", APRIL, 400, 120, 80, 200, 2.0),
        ("Pune", MAY, 0, 0, 5, -5, 0.0),
    ]


def test_rollup_counts_distinct_agents_per_level_and_separates_null_keys_from_subtotals(
    report,
):
    sales = [
        "month_period d_region d_branch rm_code ref_pos_code nop payin_amount payout_amount",
        *[("Apr-25", "W", "B", "1", "a", 0, 10, 1)] * 2,
        ("Apr-25", "W", "B", "2", "a", 0, 10, None),
        ("Apr-25", "W", "B", "2", "", None, None, None),
        ("Apr-25", "W", None, None, "a", 0, None, 2),
        ("Apr-25", None, None, None, "a", 0, None, None),
        ("Apr-25", None, None, None, "0", 0, None, None),
        (None, "W", "B", "1", None, None, 5, 5),
    ]
    assert collect_sorted(
        report("sales_hierarchy_rollup", policy_facts=sales).drop("gp")
    ) == [
        (None, "branch", "W", "B", None, 0, 0, 5, 5, 0),
        (None, "company", None, None, None, 0, 0, 5, 5, 0),
        (None, "region", "W", None, None, 0, 0, 5, 5, 0),
        (None, "rm", "W", "B", "1", 0, 0, 5, 5, 0),
        ("Apr-25", "branch", None, None, None, 2, 2, None, None, None),
        ("Apr-25", "branch", "W", None, None, 1, 1, None, 2, None),
        ("Apr-25", "branch", "W", "B", None, 2, 3, 30, 2, 28),
        ("Apr-25", "company", None, None, None, 3, 6, 30, 4, 26),
        ("Apr-25", "region", None, None, None, 2, 2, None, None, None),
        ("Apr-25", "region", "W", None, None, 2, 4, 30, 4, 26),
        ("Apr-25", "rm", None, None, None, 2, 2, None, None, None),
        ("Apr-25", "rm", "W", None, None, 1, 1, None, 2, None),
        ("Apr-25", "rm", "W", "B", "1", 1, 2, 20, 2, 18),
        ("Apr-25", "rm", "W", "B", "2", 2, 1, 10, None, None),
    ]


def test_agents_are_classified_as_new_retained_returned_or_lapsed(report):
    activity = [
        ("a", APRIL),
        ("a", APRIL),
        ("a", JUNE),
        ("b", APRIL),
        ("b", MAY),
        ("Direct", MAY),
    ]
    sales = ["d_branch ref_pos_code start_date_a", *(("B", *sale) for sale in activity)]
    assert collect_sorted(report("pos_activity_flow", policy_facts=sales)) == [
        ("B", APRIL, 2, 2, 0, 0, 0),
        ("B", MAY, 1, 0, 1, 0, 1),
        ("B", JUNE, 1, 0, 0, 1, 1),
    ]


def test_rolling_counts_use_30_and_90_day_windows(report):
    days = ["2025-01-01", "2025-01-30", "2025-01-31", "2025-03-31", "2025-04-01"]
    sales = [
        "rm_code ref_pos_code start_date_a",
        *zip("11111", ["a", "b", "b", None, ""], days),
    ]
    assert [
        row[2:]
        for row in collect_sorted(report("rolling_active_pos", policy_facts=sales))
    ] == [
        (1, 1, 1),
        (2, 2, 2),
        (1, 2, 3),
        (0, 2, 4),
        (1, 2, 4),
    ]


@pytest.mark.parametrize("direct_sales", [0, 1000, 10_000])
def test_rolling_counts_are_unaffected_by_manager_skew(report, direct_sales):
    sales = [
        "biz_type rm_code ref_pos_code start_date_a nop",
        *[("N", "1", "a", "2025-01-01", 0)] * 2,
        ("R", "1", "0", "2025-01-01", None),
        ("N", "1", "a", "2025-01-31", 7),
        ("N", "1", None, "2025-03-02", 0),
        *[("N", "1", "a", "2025-03-03", 0)] * 2,
        ("N", "1", "", "2025-04-01", 0),
        ("N", "", None, "0001-01-01", None),
        ("N", "", "a", "9999-12-31", 0),
        ("N", None, "a", "2025-01-01", 0),
        ("N", "1", "b", None, 0),
        ("E", "1", "b", "2025-01-02", 0),
        *[("N", "direct", "0", APRIL, 0)] * direct_sales,
    ]
    assert collect_sorted(report("rolling_active_pos", policy_facts=sales)) == [
        ("", date.min, 0, 0, 0),
        ("", date.max, 1, 1, 1),
        ("1", date(2025, 1, 1), 2, 2, 2),
        ("1", date(2025, 1, 31), 1, 2, 3),
        ("1", date(2025, 3, 2), 0, 2, 4),
        ("1", date(2025, 3, 3), 1, 2, 6),
        ("1", APRIL, 2, 2, 5),
        *([("direct", APRIL, 1, 1, direct_sales)] if direct_sales else []),
    ]


def test_streak_requires_three_strict_declines_and_zero_fills_missing_months(report):
    series = {"falls": [30, 20, 10, None, 5], "levels": [30, 20, 20, 10, 5]}
    sales = [
        (code, shift_month(MARCH, n), payin)
        for code, payins in series.items()
        for n, payin in enumerate(payins)
        if payin
    ]
    streaks_df = report(
        "rm_decline_streaks", policy_facts=[MONTHLY_PAYIN_COLUMNS, *sales]
    )
    assert collect_sorted(streaks_df) == [("falls", APRIL, JUNE, 3, 30, 0)]


def test_streak_can_span_2400_months(report):
    sales = [("1", shift_month(date(1900, 1, 1), n), 5000 - n) for n in range(2401)]
    streaks_df = report(
        "rm_decline_streaks", policy_facts=[MONTHLY_PAYIN_COLUMNS, *sales]
    )
    assert collect_sorted(streaks_df, "streak_length") == [(2400,)]


def test_year_to_date_resets_in_april_and_skips_unpaid_months(report):
    payroll = [("E", MARCH), ("E", APRIL), ("E", JUNE), ("F", APRIL), ("G", APRIL)]
    sales = [("E", MARCH, 900), ("E", APRIL, 50), ("E", MAY, 700), ("E", JUNE, 250)]
    ytd_df = report(
        "rm_ytd_efficiency",
        salary_data=[
            "employee_code dt_month_period overall_salary",
            *((*key, 100) for key in payroll),
        ],
        policy_facts=["emp_id start_date_a payin_amount", *sales],
    )
    assert collect_sorted(
        ytd_df, "employee_code", "month_start", "ytd_efficiency", "share_below"
    ) == [
        ("E", MARCH, 9.0, 0),
        ("E", APRIL, 0.5, 2 / 3),
        ("E", JUNE, 1.5, 0),
        ("F", APRIL, 0, 0),
        ("G", APRIL, 0, 0),
    ]


def test_salary_is_allocated_equally_across_sales_or_left_unallocated(report):
    sales = [
        ("E", "life", 30),
        ("E", "LIFE", 90),
        ("E", " Life", 15),
        ("unpaid", "SME", 8),
    ]
    allocations_df = report(
        "segment_salary_efficiency",
        salary_data=["employee_code overall_salary", ("E", 90), ("idle", 5), (None, 2)],
        policy_facts=["emp_id segment payin_amount", *sales],
    )
    assert collect_sorted(allocations_df.drop("month_start")) == [
        ("LIFE", 120, 60, 2),
        ("OTHER", 15, 30, 0.5),
        ("SME", 8, 0, 0),
        ("UNALLOCATED", 0, 7, 0),
    ]


def test_new_version_starts_when_amount_changes_or_reverts(report):
    updates = [
        ("7", "10"),
        ("07.0", "10.004"),
        ("7", "ten"),
        ("7", "nan"),
        ("7", None),
        ("7", "10"),
    ]
    exports = [(*row, f"2025-04-0{day}") for day, row in enumerate(updates, start=1)]
    history_df = report(
        "policy_version_history",
        policy_exports=["c_no gross_premium received_at", *exports],
    )
    assert collect_sorted(
        history_df, "version_no", "row_id", "gross_premium", "valid_to", "times_sent"
    ) == [
        (1, 1, 10, date(2025, 4, 4), 2),
        (2, 4, None, date(2025, 4, 6), 2),
        (3, 6, 10, None, 1),
    ]


def test_life_policies_count_toward_all_business_and_their_own_variant(report):
    policies = [
        "segment biz_type inst_no pincode gross_premium",
        ("Life", "N", "1", "411001", 1),
        (" life ", "N", None, "411001", 2),
        ("LIFE", "N", "2.0", "411001", 4),
        ("Life", "R", "3", "011001", 8),
        ("Life", "C", "1", "411001", 16),
        ("Motor", "N", "1", "411001", 32),
    ]
    variants_df = report("pincode_life_variants", policy_facts=policies)
    assert collect_sorted(variants_df, "variant", "pincode", "gross_premium") == [
        ("all_business", None, 8),
        ("all_business", "411001", 23),
        ("later_instalments", "411001", 4),
        ("new_policies", "411001", 3),
        ("renewals", None, 8),
    ]


def test_failed_file_does_not_drop_branch_control_totals(report):
    exports = [
        "source_file d_branch gross_premium payin_amount payout_amount",
        ("good", "A", "10", "3", "1"),
        ("good", "A", "20", "4", None),
        ("bad", "A", "ten", "50", "1"),
        ("bad", "B", "80", "60", "1"),
    ]
    assert collect_sorted(report("trace_control_totals", policy_exports=exports)) == [
        ("A", 2, 1, 30, 7, 1, 2),
        ("B", 0, 1, 0, 0, 0, 0),
    ]


def test_trace_steps_pivot_month_labels_to_wide_columns(report):
    rows = [
        "rm_code month_period nop retention overall_salary",
        ("1", "May", 2, 30, 10),
        ("1", "May", 3, 20, 10),
        ("2", "11", 7, 5, 0),
        (None, "June", 1, 1, 1),
    ]
    assert collect_sorted(report("trace_distinct_months", rm_report_rows=rows)) == [
        (1, "11"),
        (2, "May"),
    ]
    assert collect_sorted(report("trace_order_months")) == [(1, "May"), (2, "11")]

    headers = collect_sorted(report("trace_metric_month_label"))
    assert headers[:3] == [
        (1, "Active POS - 11"),
        (2, "Active POS - May"),
        (3, "NOP - 11"),
    ]
    assert headers[-1] == (16, "Efficiency - May")
    columns = collect_sorted(report("trace_order_report_columns"))
    assert [
        name for _, name in columns[:5]
    ] == "d_region d_branch rm_code rm_name emp_id".split()
    assert columns[5:] == [(position + 5, header) for position, header in headers]

    selected_columns = (
        "rm_code",
        "0003 NOP - 11",
        "0004 NOP - May",
        "0016 Efficiency - May",
    )
    assert collect_sorted(report("trace_metric_month_pivot"), *selected_columns) == [
        ("1", 0, 5, 2.5),
        ("2", 7, 0, 0),
    ]

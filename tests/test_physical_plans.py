"""Tests for physical plan properties that matter at cluster scale but go unnoticed on small data."""

import re

import pytest

from coverledger.catalog import REPORTS
from coverledger.plans.agents import activity
from coverledger.plans.expenses import analysis
from coverledger.plans.expenses.layout import CATEGORIES, COST_COLUMNS
from coverledger.plans.policies import rules
from coverledger.plans.sales import monthly, rollups
from coverledger.sources.tables import scan_table
from tests.support.builders import table
from tests.support.plans import get_physical_plans, count_shuffle_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def plan_of(spark, small_data_dir, capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "2000")

    def explain(report):
        df = (
            REPORTS[report](spark, small_data_dir)
            if isinstance(report, str)
            else report
        )
        df.explain()
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("rm_monthly_metrics")
    filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert (
        "GreaterThanOrEqual(start_date_a,2025-04-01)" in filters
        and "In(biz_type" in filters
    )
    assert "policy_no" not in read_schema and "pincode" not in read_schema


def test_pivot_and_sort_share_one_shuffle(spark, small_data_dir, plan_of):
    metrics_df = monthly.compute_monthly_metrics(
        scan_table(spark, small_data_dir, "policy_facts")
    )
    pivot_df = monthly.monthly_pivot(metrics_df, ["Apr-25"])
    assert (
        plan_of(pivot_df).count("Exchange") == plan_of(metrics_df).count("Exchange") + 1
    )


@pytest.mark.parametrize(
    ("report", "keys"),
    [
        ("trace_sort_by_branch", ["d_branch"]),
        ("trace_sort_rm_hierarchy", ["d_region", "d_branch", "rm_code"]),
        ("trace_sort_by_total", ["measure_name", "branch_rank"]),
    ],
)
def test_sorted_reports_are_ordered_across_partitions(
    spark, odd_data_dir, report, keys
):
    rows = REPORTS[report](spark, odd_data_dir).collect()
    nulls_first_keys = [
        [(row[key] is not None, row[key]) for key in keys] for row in rows
    ]
    assert nulls_first_keys == sorted(nulls_first_keys)


def test_policy_preparation_uses_no_shuffle_or_python_udfs(
    spark, small_data_dir, plan_of
):
    exports_df = scan_table(spark, small_data_dir, "policy_exports")
    plan = plan_of(rules.clean_policies(rules.prepare_policies(exports_df)))
    assert not re.search("Exchange|Python|Arrow", plan)


def test_wide_report_has_no_more_scans_than_long_report(
    spark, small_data_dir, set_conf
):
    def count_scans(report):
        plans = "".join(
            get_physical_plans(lambda: REPORTS[report](spark, small_data_dir))
        )
        return plans.count("rm_report_rows.parquet")

    set_conf("spark.sql.maxMetadataStringLength", "2000")
    wide_scans, long_scans = map(
        count_scans, ("rm_efficiency_wide_report", "rm_efficiency_report")
    )
    assert 0 < wide_scans <= long_scans


def test_file_path_filter_is_pushed_down_before_decoding(plan_of):
    assert "StringStartsWith(file_path,policy/)" in plan_of("workbook_required_columns")


def test_top_managers_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("top_rms_per_branch"))


@pytest.mark.parametrize(
    "report",
    [
        "branch_rank_movement",
        "policies_in_force",
        "policy_renewal_rates",
        "rolling_active_pos",
        "trace_mom_decline",
        "trace_rank_branches",
    ],
)
def test_reports_avoid_cross_joins_and_single_partition_shuffles(
    spark, small_data_dir, report
):
    plans = "".join(get_physical_plans(lambda: REPORTS[report](spark, small_data_dir)))
    assert "Window" in plans
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plans)


def test_agent_count_partitions_scale_with_input_size(spark, plan_of):
    def get_partition_counts(num_rows):
        string_columns = (
            "month_period",
            "d_region",
            "d_branch",
            "rm_code",
            "ref_pos_code",
            "biz_type",
        )
        measures = ("nop", "gross_premium", "payin_amount", "payout_amount")
        policies_df = spark.range(num_rows).selectExpr(
            *(f"string(id) AS {name}" for name in string_columns),
            *(f"id AS {name}" for name in measures),
        )
        plan = plan_of(rollups.roll_up_hierarchy(policies_df))
        return [
            int(n)
            for n in re.findall(r"ref_pos_code#\d+, (\d+)\), REPARTITION_BY_NUM", plan)
        ]

    [base_count], [scaled_count] = get_partition_counts(2**28), get_partition_counts(
        6 * 2**28
    )
    assert scaled_count == 6 * base_count


def test_rollup_does_not_shuffle_agents_once_per_level(spark):
    sales_df = table(
        spark, "policy_facts", *({"ref_pos_code": str(n)} for n in range(2000))
    )
    assert max(count_shuffle_rows(rollups.roll_up_hierarchy(sales_df))) == 2 * 2000


def test_rollup_repartitions_agent_managers_by_branch(plan_of):
    assert re.search(
        r"Exchange .*d_branch.*REPARTITION_BY_NUM", plan_of("sales_hierarchy_rollup")
    )


def test_rollup_preaggregates_agent_sales_before_shuffle(spark):
    sales_df = table(spark, "policy_facts", *[{"ref_pos_code": "0"}] * 2000).coalesce(2)
    # Each of the four levels shuffles two partial totals (one per task) and one agent count.
    assert max(count_shuffle_rows(rollups.roll_up_hierarchy(sales_df))) <= 4 * (2 + 1)


def count_rolling_shuffle_rows(spark, manager_agent_pairs):
    rows = (
        {"rm_code": str(rm), "ref_pos_code": str(pos)}
        for rm, pos in manager_agent_pairs
    )
    sales_df = table(spark, "policy_facts", *rows).coalesce(2)
    return count_shuffle_rows(activity.count_rolling_active_agents(sales_df))


def test_rolling_counts_shuffle_unskewed_manager_sales_once(spark):
    assert count_rolling_shuffle_rows(spark, ((n // 2, n) for n in range(2000))) == [
        2000
    ]


def test_rolling_counts_reduce_skewed_manager_to_daily_rows(spark):
    manager_shuffle_rows, *_ = count_rolling_shuffle_rows(
        spark, ((1, n) for n in range(2000))
    )
    assert manager_shuffle_rows == 1


def test_rolling_counts_preaggregate_skewed_agent_sales_before_shuffle(spark):
    assert max(count_rolling_shuffle_rows(spark, [(0, 0)] * 2000)) <= 2


def make_monthly_costs(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "string(id DIV 12) AS branch_name",
        "make_date(2025, id % 12 + 1, 1) AS month_start",
        *(f"decimal(id + 1) AS {name}" for name in CATEGORIES),
    )


def test_spike_detection_shuffles_one_row_per_branch_month(spark):
    assert count_shuffle_rows(analysis.find_spikes(make_monthly_costs(spark, 120))) == [
        120
    ]


def test_spike_detection_partitions_scale_with_input_size(spark, plan_of):
    def get_partition_counts(num_rows):
        plan = plan_of(analysis.find_spikes(make_monthly_costs(spark, num_rows)))
        return [int(n) for n in re.findall(r"Exchange .*, (\d+)\), ", plan)]

    [base_count], [scaled_count] = get_partition_counts(2**28), get_partition_counts(
        6 * 2**28
    )
    assert scaled_count == 6 * base_count


def test_spike_detection_prunes_unused_columns_from_restated_rows(plan_of, set_conf):
    set_conf("spark.sql.debug.maxToStringFields", "200")
    [partial_agg] = re.findall(r"partial_max_by\(.*", plan_of("expense_spikes"))
    assert {name for name in COST_COLUMNS if f"{name}," in partial_agg} == set(
        CATEGORIES
    )

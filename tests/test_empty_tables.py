"""Tests that jobs which iterate, collect or fit models return a valid result on empty input."""

import pytest

from coverledger.catalog import REPORTS
from coverledger.sources.schemas import SCHEMAS
from tests.support.builders import write_table


@pytest.fixture(scope="module")
def empty_data_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(input_dir / f"{name}.parquet", name, [])
    return str(input_dir)


@pytest.mark.parametrize(
    "name",
    [
        "branch_peer_groups",
        "branch_premium_forecast",
        "branch_split_export",
        "expense_spikes",
        "policy_csv_clean",
        "renewal_propensity",
        "rm_decline_streaks",
        "rm_efficiency_wide_report",
        "rm_identity_groups",
        "rm_metrics_incremental_refresh",
        "rm_seasonal_baseline",
        "rolling_active_pos",
        "sales_hierarchy_rollup",
        "stream_pos_selling_spells",
    ],
)
def test_empty_input_returns_empty_result(spark, empty_data_dir, as_on_a_cluster, name):
    assert REPORTS[name](spark, empty_data_dir).collect() == []

"""Tests for the reporting cycle's run log, resume behaviour and failure handling."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from coverledger.catalog import REPORTS
from coverledger.errors import InputError
from coverledger.plans.cycle import PREPARATION, CycleDates, reporting_run, run_cycle
from tests.support.builders import collect_sorted, write_table
from tests.support.comparison import run_sql, get_report_sql
from tests.support.odd_tables import write_edge_case_tables


def test_resumed_cycle_matches_report_row_counts(spark, odd_data_dir):
    run_log = reporting_run(spark, odd_data_dir).collect()
    assert sorted((row.phase, row.finished_in) for row in run_log) == [
        *[(1, 1)] * 2,
        *[(2, 2)] * 2,
        *[(3, 2)] * 3,
    ]
    distinct_branches_sql = "SELECT DISTINCT d_branch FROM branch_targets"
    for row in run_log:
        query = get_report_sql(REPORTS[row.stage_name]) or distinct_branches_sql
        assert row.row_count == run_sql(odd_data_dir, query).num_rows


def test_resume_reruns_only_failed_stage(spark, tmp_path, output_dir):
    data_dir = write_edge_case_tables(tmp_path / "data", seed=2)
    measures_path = f"{data_dir}/segment_measures.parquet"
    write_table(measures_path, "segment_measures", [{"d_branch": "A"}])
    with pytest.raises(InputError, match="segment"):
        run_cycle(spark, data_dir, output_dir, CycleDates())

    write_table(
        measures_path, "segment_measures", [{"d_branch": "A", "segment": "SME"}]
    )
    resumed = run_cycle(spark, data_dir, output_dir, CycleDates())
    assert resumed.figures() == {"stages_run": 1, "stages_skipped": 6}
    rerun_df = resumed.table.filter("finished_in = 2")
    assert collect_sorted(rerun_df, "stage_name", "row_count") == [
        ("weighted_branch_ranking", 4)
    ]

    new_date_run = run_cycle(
        spark, data_dir, output_dir, CycleDates(date(2026, 1, 1)), PREPARATION
    )
    assert new_date_run.figures() == {"stages_run": 2, "stages_skipped": 0}


def test_all_inputs_are_validated_before_any_stage_runs(spark, tmp_path, output_dir):
    data_dir = write_edge_case_tables(tmp_path / "data", seed=2)
    for name, column in (("salary_data", "rm_code"), ("branch_targets", "d_branch")):
        path = f"{data_dir}/{name}.parquet"
        pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(
        InputError, match="salary_data.rm_code, branch_targets.d_branch"
    ):
        run_cycle(spark, data_dir, output_dir, CycleDates())
    assert not Path(output_dir).exists()

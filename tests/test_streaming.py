"""Tests that interrupted streams resume and produce the same tables as a full batch run."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from coverledger.sinks.versions import OutputFolder
from coverledger.sources.files import watch_files
from coverledger.streaming import (
    corrections,
    ingest,
    leaderboard,
    metrics,
    spells,
    sql_spec,
)
from coverledger.streaming.runner import replay_table, run_stream, watch_table
from coverledger.streaming.workbooks import load_arriving_workbooks
from tests.support import plain
from tests.support.builders import collect_sorted, workbook, write_files, write_table
from tests.support.comparison import assert_matches_sql

JOBS = {
    ingest.ingest_policy_rows: (sql_spec.STREAM_POLICY_INGEST, "policy_exports"),
    corrections.track_corrected_totals: (
        sql_spec.STREAM_CORRECTED_BRANCH_TOTALS,
        "policy_exports",
    ),
    metrics.track_monthly_metrics: (sql_spec.STREAM_RM_MONTHLY_METRICS, "policy_facts"),
    metrics.track_efficiency: (
        sql_spec.STREAM_RM_EFFICIENCY,
        "policy_facts",
        "salary_data",
    ),
    leaderboard.track_leaderboard: (sql_spec.STREAM_BRANCH_LEADERBOARD, "policy_facts"),
    spells.track_selling_spells: (sql_spec.STREAM_POS_SELLING_SPELLS, "policy_facts"),
}


@pytest.fixture(autouse=True)
def few_state_partitions(set_conf):
    set_conf("spark.sql.shuffle.partitions", "2")


def stream_batches(spark, base_dir, table_name, *batches):
    for batch_id, rows in enumerate(batches):
        write_table(f"{base_dir}/{table_name}/{batch_id}.parquet", table_name, rows)
    return watch_table(spark, f"{base_dir}/{table_name}", table_name, max_files=1)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_resumed_stream_matches_batch_result(
    spark, odd_data_dir, tmp_path, stop_before_publishing, job
):
    reference_sql, *table_names = JOBS[job]
    streams = []
    for table_name in table_names:
        rows = plain.read_table(odd_data_dir, table_name)
        random.Random(table_name).shuffle(rows)
        streams.append(
            stream_batches(spark, tmp_path, table_name, rows[::2], rows[1::2])
        )

    output_dir = str(tmp_path / "output")
    with stop_before_publishing("batch-1"):
        job(*streams, output_dir)
    assert OutputFolder(spark, output_dir).latest().label == "batch-0"
    assert_matches_sql(job(*streams, output_dir).table, odd_data_dir, reference_sql)


def test_published_but_uncommitted_batch_is_not_double_counted(
    spark, tmp_path, output_dir
):
    sale = {"d_branch": "A", "segment": "life", "gross_premium": 10}
    stream_df = stream_batches(spark, tmp_path, "policy_facts", [sale])
    leaderboard.track_leaderboard(stream_df, output_dir)
    # Simulate a crash after the sink finishes but before Spark commits the batch to the checkpoint.
    for commit_file in Path(output_dir, "_checkpoint", "commits").iterdir():
        commit_file.unlink()

    stream_batches(
        spark, tmp_path, "policy_facts", [sale], [sale, {**sale, "c_no": ""}]
    )
    assert collect_sorted(
        leaderboard.track_leaderboard(stream_df, output_dir).table
    ) == [("A", 2, 40, 1)]


def test_late_arriving_sale_merges_two_selling_sessions(spark, tmp_path, output_dir):
    first_sale, last_sale, late_sale = (
        {"ref_pos_code": "7", "start_date_a": start_date}
        for start_date in ("2025-01-01", "2025-05-01", "2025-03-02")
    )
    stream_df = stream_batches(spark, tmp_path, "policy_facts", [first_sale, last_sale])
    initial_df = spells.track_selling_spells(stream_df, output_dir).table
    assert collect_sorted(initial_df, "row_count", "is_open") == [(1, False), (1, True)]

    stream_batches(
        spark, tmp_path, "policy_facts", [first_sale, last_sale], [late_sale]
    )
    merged_df = spells.track_selling_spells(stream_df, output_dir).table
    assert collect_sorted(merged_df, "row_count", "is_open") == [(3, True)]


def test_correction_reassigns_branch_and_stale_correction_is_ignored(
    spark, tmp_path, output_dir
):
    def make_batch(branch, received_at):
        return [
            {
                "c_no": "1",
                "d_branch": branch,
                "received_at": received_at,
                "gross_premium": "5",
            }
        ]

    batches = (
        make_batch("A", "2025-02-01"),
        make_batch("B", "2025-03-01"),
        make_batch("C", "2025-01-01"),
    )
    stream_df = stream_batches(spark, tmp_path, "policy_exports", *batches)
    totals_df = corrections.track_corrected_totals(stream_df, output_dir).table
    assert collect_sorted(totals_df, "d_branch", "current_rows", "gross_premium") == [
        ("B", 1, 5)
    ]


def test_quarantined_rows_keep_raw_values_and_include_reason(
    spark, tmp_path, output_dir
):
    invalid_row = {"c_no": "01.0", "gross_premium": "x", "payout_amount": "-"}
    ingest.ingest_policy_rows(
        stream_batches(spark, tmp_path, "policy_exports", [invalid_row, {}]), output_dir
    )
    quarantine_df = OutputFolder(spark, output_dir).read("quarantine")
    assert collect_sorted(quarantine_df, *invalid_row, "reason") == [
        (*invalid_row.values(), "not a number: gross_premium, payout_amount")
    ]


def test_file_stream_deduplicates_resent_workbook(spark, tmp_path, output_dir):
    headers = "c_no inst_no policy_no start_date expiry_date tp_expiry_date nop".split()
    content = workbook(
        ["gross_premium", "payin_amount", "payout_amount", *headers], ["2.5"]
    )
    for name in ("may.xlsx", "again/may (1).xlsx"):
        input_dir = write_files(tmp_path / "drop", {name: content})
        load_log_df = load_arriving_workbooks(
            watch_files(spark, input_dir), output_dir
        ).table
    assert collect_sorted(load_log_df.drop("first_file_id")) == [(2, "loaded", 1, 2.5)]


def test_file_with_old_modification_time_is_loaded_exactly_once(spark, tmp_path):
    def append_batch(version, batch_df):
        version.append("rows", batch_df)

    def ingest_and_count(file_name, age_days):
        write_table(tmp_path / "in" / file_name, "salary_data", [{}])
        os.utime(tmp_path / "in" / file_name, (time.time() - age_days * 86_400,) * 2)
        input_dir = str(tmp_path / "in")
        streams = watch_table(spark, input_dir, "salary_data"), watch_files(
            spark, input_dir
        )
        outputs = (
            run_stream(df, f"{tmp_path}/out{n}", append_batch)
            for n, df in enumerate(streams)
        )
        return [output.read("rows").count() for output in outputs]

    assert ingest_and_count("first.parquet", age_days=0) == [1, 1]
    assert ingest_and_count("old.parquet", age_days=100) == [2, 2]
    assert ingest_and_count("next.parquet", age_days=1) == [3, 3]


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, output_dir):
    def wait_for_version(version_number):
        output = OutputFolder(spark, output_dir)
        while (
            not future.done() and getattr(output.latest(), "number", 0) < version_number
        ):
            time.sleep(0.2)

    stream_df = stream_batches(spark, tmp_path, "policy_exports", [{}])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            ingest.ingest_policy_rows, stream_df, output_dir, interval="1 second"
        )
        wait_for_version(1)
        write_table(tmp_path / "next.parquet", "policy_exports", [{}])
        (tmp_path / "next.parquet").rename(tmp_path / "policy_exports/next.parquet")
        wait_for_version(2)
        spark.streams.active[0].stop()
    assert future.result().figures() == {"loaded_rows": 2, "quarantined_rows": 0}


def test_replay_table_emits_all_rows_across_micro_batches(
    spark, odd_data_dir, output_dir
):
    stream_df = replay_table(spark, odd_data_dir, "salary_data")
    output = run_stream(
        stream_df, output_dir, lambda version, df: version.append("rows", df)
    )
    assert output.latest().label == "batch-2"
    source_df = spark.read.parquet(f"{odd_data_dir}/salary_data.parquet")
    assert collect_sorted(output.read("rows")) == collect_sorted(source_df)

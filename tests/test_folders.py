"""Tests for partitioned output. The edge-case names and cell values are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from coverledger import storage
from coverledger.errors import JobError
from coverledger.plans.branches.split import split_by_branch
from coverledger.sinks import part_files
from coverledger.sinks.csv_files import sink_file_rows, sink_per_source
from coverledger.sinks.folders import sink_partitioned_lines
from coverledger.sources.files import scan_files
from tests.support.builders import make_df, collect_sorted

PARTITION_VALUES = [
    "plain",
    "a/b",
    "../up",
    "100% [x]=y: #1?",
    "tab\t'q' \"^\\{}",
    None,
]


def read_part_files(directory):
    parts = Path(directory).rglob("part-*.csv")
    return sorted(
        (str(part.parent.relative_to(directory)), part.read_bytes()) for part in parts
    )


def test_partitioned_lines_match_across_file_systems(
    spark, tmp_path, monkeypatch, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [(key, f'{i},"é\r\n"') for key in PARTITION_VALUES for i in range(5)]
    lines_df = make_df(spark, "key string, line string", rows).repartition(2, "key")
    lines_df = lines_df.sortWithinPartitions("key", "line")
    sink_partitioned_lines(lines_df, f"{tmp_path}/mounted", ["key"])
    monkeypatch.setattr(storage, "is_mounted", lambda *_: False)
    sink_partitioned_lines(lines_df, f"{tmp_path}/remote", ["key"])
    assert read_part_files(tmp_path / "mounted") == read_part_files(tmp_path / "remote")
    assert len(read_part_files(tmp_path / "mounted")) == len(PARTITION_VALUES)


def test_writes_one_file_per_source_without_renaming(spark, output_dir, monkeypatch):
    monkeypatch.setattr(
        storage, "change_extension", lambda *_: pytest.fail("renamed one by one")
    )
    schema = "file_id string, source_row int, header array<string>, cells array<string>"
    file_rows_df = make_df(
        spark, schema, [(f"f{i}", 1, ["h"], None) for i in range(20)]
    )
    sink_file_rows(file_rows_df, output_dir, col("file_id"))
    assert [file.read_text() for file in Path(output_dir).glob("*/*/*")] == ["h\n"] * 20


def test_write_fails_if_output_exists(spark, tmp_path):
    with pytest.raises(JobError, match="already exists"):
        sink_partitioned_lines(
            make_df(spark, "key string, line string", []), str(tmp_path), ["key"]
        )


def test_task_retry_writes_each_row_exactly_once(spark, tmp_path, monkeypatch):
    def run_attempt(attempt_id, should_fail):
        def generate_batches():
            yield pa.record_batch({"key": ["a", "b"], "line": [b"1", b"2"]})
            if should_fail:
                raise ConnectionError
            yield pa.record_batch({"key": ["b"], "line": [b"3"]})

        task_context = SimpleNamespace(
            partitionId=lambda: 7, taskAttemptId=lambda: attempt_id
        )
        with monkeypatch.context() as patch:
            patch.setattr(
                part_files, "TaskContext", SimpleNamespace(get=lambda: task_context)
            )
            write = part_files.write_parts
            list(
                write(
                    str(tmp_path),
                    ["key"],
                    ".csv",
                    part_files.as_lines,
                    generate_batches(),
                )
            )

    with pytest.raises(ConnectionError):
        run_attempt(1, should_fail=True)
    run_attempt(2, should_fail=False)
    assert collect_sorted(
        scan_files(spark, str(tmp_path)), "file_path", "file_bytes"
    ) == [
        ("key=a/part-00007.csv", b"1\n"),
        ("key=b/part-00007.csv", b"2\n3\n"),
    ]


@pytest.fixture
def awkward_table(spark):
    tokens = ["", " ", ",", '"', "\\", "\n", "\r", "#", "é₹", "\t"]
    texts = [*sorted({"".join(parts) for parts in product(tokens, repeat=3)}), None]
    ts = datetime(2025, 6, 1, 2, 3, 4, 5000)
    typed_values = [
        (Decimal("-1.50"), date(2025, 1, 2), ts, ts, 1e-7, True),
        (None,) * 6,
    ]
    rows = [
        (
            text,
            PARTITION_VALUES[n % len(PARTITION_VALUES)],
            n,
            *typed_values[n % 5 == 0],
            text,
        )
        for n, text in enumerate(texts)
    ]
    schema = (
        "`#a, b.c` string, d_branch string, n int, amount decimal(18,2), day date,"
        " instant timestamp, clock timestamp_ntz, ratio double, flag boolean, ` z ` string"
    )
    return spark.createDataFrame(rows, schema).coalesce(1)


def test_csv_per_source_matches_across_file_systems(
    awkward_table, tmp_path, monkeypatch
):
    sink_per_source(awkward_table, f"{tmp_path}/mounted", "d_branch", col("d_branch"))
    monkeypatch.setattr(storage, "is_mounted", lambda *_: False)
    monkeypatch.setattr(storage, "needs_ascii_names", lambda *_: False)
    sink_per_source(awkward_table, f"{tmp_path}/remote", "d_branch", col("d_branch"))
    mounted, remote = (
        sorted(
            (Path(directory).name, text)
            for directory, text in read_part_files(tmp_path / fs_type)
        )
        for fs_type in ("mounted", "remote")
    )
    assert mounted == remote
    assert len(list(tmp_path.glob("mounted/*/*/*"))) == len(PARTITION_VALUES)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_branch_split_round_trip_matches_across_file_systems(
    awkward_table, output_dir, monkeypatch, set_conf, file_format
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    mounted = split_by_branch(awkward_table, output_dir, file_format=file_format)
    monkeypatch.setattr(storage, "is_mounted", lambda *_: False)
    remote = split_by_branch(awkward_table, output_dir, file_format=file_format)
    rows = [
        split.table.drop("branch_output").orderBy("n").collect()
        for split in (mounted, remote)
    ]
    assert rows[0] == rows[1] and len(rows[0]) == awkward_table.count()
    assert len(list(Path(mounted.path).glob("branches/*/*"))) == len(PARTITION_VALUES)


def test_file_listing_does_not_launch_one_task_per_branch(spark, output_dir):
    sc = spark.sparkContext
    num_branches = 20 * sc.defaultParallelism + 40
    df = spark.range(num_branches).select(
        "id", col("id").cast("string").alias("d_branch")
    )
    sc.setLocalProperty("spark.jobGroup.id", "many branches")
    try:
        result = split_by_branch(df, output_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert result.figures() == {"outputs": num_branches, "rows": num_branches}
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("many branches"))
    stages = filter(
        None, (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
    )
    assert max(stage.numTasks for stage in stages) < num_branches / 4

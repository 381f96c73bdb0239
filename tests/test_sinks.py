"""Tests for versioned output, CSV round trips and scratch storage."""

from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from coverledger import storage
from coverledger.errors import InputError
from coverledger.sinks import versions
from coverledger.sinks.csv_files import sink_csv, sink_file_rows
from coverledger.sinks.reports import sink_report
from coverledger.sinks.versions import OutputFolder
from tests.support import plain
from tests.support.builders import make_df, collect_sorted
from tests.support.plans import get_physical_plans


def keyed(spark, *rows):
    return make_df(spark, "key string, value int", rows)


def test_failed_run_preserves_previous_tables(spark, output_dir):
    output = OutputFolder(spark, output_dir)

    def run_job(value, should_fail=False):
        with output.publish() as version:
            version.write("replaced", keyed(spark, ("a", value)))
            version.append("appended", keyed(spark, ("a", value)))
            if should_fail:
                raise KeyboardInterrupt

    run_job(1)
    with pytest.raises(KeyboardInterrupt):
        run_job(2, should_fail=True)
    assert (
        collect_sorted(output.read("replaced"))
        == collect_sorted(output.read("appended"))
        == [("a", 1)]
    )
    run_job(3)
    assert collect_sorted(output.read("replaced")) == [("a", 3)]
    assert collect_sorted(output.read("appended")) == [("a", 1), ("a", 3)]
    assert output.latest_path().endswith("v00000003")


def test_publish_preserves_unrelated_files(spark, tmp_path):
    report_dir = tmp_path / "reports 100%"
    report_dir.mkdir()
    (report_dir / "notes.txt").write_text("keep")
    for value in (1, 2):
        with OutputFolder(spark, str(report_dir)).publish() as version:
            version.write("report", keyed(spark, ("a", value)))
    assert (report_dir / "notes.txt").read_text() == "keep"
    assert collect_sorted(OutputFolder(spark, str(report_dir)).read("report")) == [
        ("a", 2)
    ]


def test_upsert_keeps_latest_row_across_compaction(spark, output_dir, monkeypatch):
    monkeypatch.setattr(versions, "CHANGES_BETWEEN_REWRITES", 2)
    output = OutputFolder(spark, output_dir)
    expected = {}
    for value, keys in enumerate(
        [["a", "b", None], ["a"], ["a", None, "c"], ["b"], ["d"]]
    ):
        expected |= dict.fromkeys(keys, value)
        with output.publish() as version:
            version.upsert(
                "table", ["key"], keyed(spark, *((key, value) for key in keys))
            )
        assert collect_sorted(output.read("table")) == collect_sorted(
            keyed(spark, *expected.items())
        )
    assert output.tables()["table"].versions == ["v00000004", "v00000005"]


def test_partitioned_table_reads_and_rewrites_only_affected_partitions(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(versions, "CHANGES_BETWEEN_REWRITES", 2)
    output = OutputFolder(spark, output_dir)
    expected = {}
    for value, keys in enumerate(
        [["a", "b", "c", None], ["a"], [], ["a", None], ["a"]]
    ):
        expected |= dict.fromkeys(keys, value)
        with output.publish() as version:
            changes_df = keyed(spark, *((key, value) for key in keys))
            input_files = version.previous_rows(
                "table", ["key"], changes_df
            ).inputFiles()
            version.upsert("table", ["key"], changes_df, split_by=["key"])
        assert len({Path(file).parent.name for file in input_files}) == (
            len(keys) if value else 0
        )
        assert collect_sorted(output.read("table")) == collect_sorted(
            keyed(spark, *expected.items())
        )
    assert sorted(output.tables()["table"].parts.values()) == [
        ["v00000001"],
        ["v00000001"],
        ["v00000001", "v00000004"],
        ["v00000005"],
    ]


def test_files_with_different_column_counts_use_single_write(spark, output_dir):
    edge_case_values = ["a,b", 'say "hi"', "two\nlines", "back\rslash\\", " é ", None]
    files = {
        f"f{width}": (edge_case_values * width)[-width:] for width in (1, 2, 6, 16_384)
    }
    rows = [
        (name, row_number, ["h"] * len(cells), cells if row_number > 1 else None)
        for name, cells in files.items()
        for row_number in (2, 1)
    ]
    schema = "file_id string, source_row int, header array<string>, cells array<string>"
    file_rows_df = make_df(spark, schema, rows)
    plans = get_physical_plans(
        lambda: sink_file_rows(file_rows_df, output_dir, col("file_id")) or file_rows_df
    )
    assert len(plans[:-1]) == 1
    for name, cells in files.items():
        actual = plain.read_csv_parts(f"{output_dir}/output_name={name}")
        assert actual == (["h"] * len(cells), [[cell or "" for cell in cells]])


def test_added_column_is_null_in_existing_rows(spark, output_dir):
    output = OutputFolder(spark, output_dir)
    for df in (keyed(spark, ("a", 1)).drop("value"), keyed(spark, ("b", 2))):
        with output.publish() as version:
            version.append("table", df)
    assert collect_sorted(output.read("table")) == [("a", None), ("b", 2)]


def test_reading_unpublished_table_raises(spark, output_dir):
    with pytest.raises(InputError, match="No table 'report'"):
        OutputFolder(spark, output_dir).read("report")


def test_csv_round_trip_preserves_values_except_empty_strings(spark, output_dir):
    fragments = ["", " ", ",", '"', "\\", "\n", "\r", "#", "nan", "007", "é₹", "\t"]
    texts = sorted({"".join(parts) for parts in product(fragments, repeat=3)})
    rows = [(text, row_id, text) for row_id, text in enumerate(texts)]
    written_df = sink_csv(
        make_df(spark, "first string, id int, last string", rows), output_dir
    )

    assert sorted(written_df.collect(), key=lambda row: row.id) == [
        (text or None, row_id, text or None) for text, row_id, _ in rows
    ]
    header, records = plain.read_csv_parts(output_dir)
    assert header == ["first", "id", "last"]
    assert sorted(records) == [[text, str(row_id), text] for text, row_id, _ in rows]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_reports_can_be_partitioned(spark, output_dir, file_format):
    report_df = keyed(spark, ("a/b", 1), ("007", 2))
    assert collect_sorted(
        sink_report(report_df, output_dir, file_format, by="key")
    ) == collect_sorted(report_df)
    assert len(list(Path(output_dir).glob("key=*"))) == 2


def test_materialize_writes_to_shared_root(spark):
    root = storage.absolute_path(spark, storage.get_shared_root(spark))
    staged_df = storage.materialize(keyed(spark, ("a", 1)))
    assert staged_df.collect() == [("a", 1)]
    assert all(root in path for path in staged_df.inputFiles())


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = storage.materialize(keyed(spark, ("a", 1)))
    with storage.scratch_scope(spark):
        scoped_files = storage.materialize(outer_df).inputFiles()
    assert scoped_files and not any(
        storage.exists(spark, path) for path in scoped_files
    )
    assert outer_df.count() == 1


def test_shared_root_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert storage.get_shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))

import threading

import pytest

from coverledger import storage
from coverledger.concurrency import meanwhile, run_concurrently
from coverledger.sinks.versions import OutputFolder


def test_background_task_runs_concurrently_with_block(spark):
    block_is_running = threading.Event()
    with meanwhile(spark, block_is_running.wait, 30) as future:
        block_is_running.set()
    assert future.done() and future.result()


def test_version_is_not_published_if_concurrent_write_fails(spark, output_dir):
    output = OutputFolder(spark, output_dir)
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('stopped by the test')) AS value"
    )
    with (
        pytest.raises(Exception, match="stopped by the test"),
        output.publish() as version,
        meanwhile(spark, version.write, "broken", failing_df),
    ):
        version.write("sound", spark.range(1))
    assert output.latest() is None


def test_thread_scratch_dirs_are_cleaned_up_with_caller_scope(spark):
    with storage.scratch_scope(spark):
        dfs = run_concurrently(
            spark, storage.materialize, [spark.range(1), spark.range(2)]
        )
        files = [df.inputFiles()[0] for df in dfs]
        assert all(storage.exists(spark, file) for file in files)
    assert not any(storage.exists(spark, file) for file in files)

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from coverledger import storage
from coverledger.session import build_session
from tests.support.odd_tables import write_edge_case_tables
from tests.support.settings import CLUSTER_LIKE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_data_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_data_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def override_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(set_conf):
    for name, value in CLUSTER_LIKE_CONF.items():
        set_conf(name, value)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a context manager that simulates a crash between writing and committing a version."""

    @contextmanager
    def fail_before_commit(version_name=""):
        original_write_text = storage.write_text

        def fail_on_commit_marker(spark, path, text=""):
            if path.endswith(f"{version_name}/_COMPLETE"):
                raise RuntimeError("stopped by the test")
            original_write_text(spark, path, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(storage, "write_text", fail_on_commit_marker)
            yield

    return fail_before_commit

"""Tests that every standard report with a reference SQL query returns the same rows as that query.

Small reports spend most of their time waiting, so the selected cases run concurrently in a thread pool.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from coverledger.catalog import REPORTS
from tests.support.comparison import assert_same_rows, run_sql, get_report_sql
from tests.support.settings import CLUSTER_LIKE_CONF

REPORTS_WITH_SQL = [name for name, report in REPORTS.items() if get_report_sql(report)]


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, odd_data_dir):
    """Map each selected test case to a future holding its Spark and reference SQL results."""
    no_broadcast_session = spark.newSession()
    for name, value in CLUSTER_LIKE_CONF.items():
        no_broadcast_session.conf.set(name, value)
    datasets = {
        "business": (spark, data_dir),
        "odd": (no_broadcast_session, odd_data_dir),
    }

    def run_case(data, name):
        session, input_dir = datasets[data]
        return REPORTS[name](session, input_dir).toArrow(), run_sql(
            input_dir, get_report_sql(REPORTS[name])
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["data"], case["name"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
@pytest.mark.parametrize("data", ["business", "odd"])
def test_report_matches_reference_sql(outcomes, data, name):
    assert_same_rows(*outcomes[data, name].result())

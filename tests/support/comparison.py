"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

import importlib
import importlib.util
import math
from pathlib import Path

import duckdb


def get_report_sql(report):
    """Return the report's query from its package's ``sql_spec`` module, or None if absent."""
    module_name = report.__module__.rpartition(".")[0] + ".sql_spec"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), report.__name__.upper(), None)


def run_sql(data_dir, query):
    """Run a DuckDB query over the Parquet files in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def _sorted_rows(table):
    def round_float(value):
        return round(value, 6) if isinstance(value, float) else value

    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [(value is not None, round_float(value)) for value in row]
    )


def _same(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_matches_sql(df, data_dir, query):
    assert_same_rows(df.toArrow(), run_sql(data_dir, query))


def assert_same_rows(actual, expected):
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"

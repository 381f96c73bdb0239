"""Validate files individually so that an invalid file does not fail its batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count_if,
    get,
    isnotnull,
    lit,
    size,
    when,
)

from coverledger.functions.money import null_to_zero
from coverledger.functions.names import is_workbook_path
from coverledger.operators.joins import join_lookup
from coverledger.sources.sheets import find_missing_headers, filter_header_rows

OK = "ok"


def workbook_status(
    file_rows: DataFrame, required_headers: Sequence[str] = ()
) -> DataFrame:
    """Return one row per workbook with its ``status`` and an error ``detail`` for the sender.

    The first matching status applies, in this order: ``bad_extension``, ``unreadable``,
    ``missing_columns``, ``ok``.
    """
    missing = find_missing_headers("header", required_headers)
    status_and_detail = (
        when(~is_workbook_path("file_path"), array(lit("bad_extension")))
        .when(isnotnull("error"), array(lit("unreadable"), "error"))
        .when(
            size(missing) > 0, array(lit("missing_columns"), array_join(missing, ", "))
        )
        .otherwise(array(lit(OK)))
    )
    return (
        filter_header_rows(file_rows)
        .withColumns(
            {"status": get(status_and_detail, 0), "detail": get(status_and_detail, 1)}
        )
        .drop("error", "source_row", "cells")
    )


def fill_metrics_by_status(statuses: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Set per-file metrics to null for failed files and to 0 for valid files with no rows."""
    is_valid = col("status") == OK
    return statuses.withColumns(
        {name: when(is_valid, null_to_zero(name)) for name in metrics}
    )


def filter_valid_file_rows(file_rows: DataFrame, statuses: DataFrame) -> DataFrame:
    """Keep rows from files whose status is ``ok``."""
    failed_files = statuses.filter(col("status") != OK).select("file_id")
    return join_lookup(file_rows, failed_files, ["file_id"], "left_anti")


def count_file_outcomes(statuses: DataFrame) -> DataFrame:
    """Return one row counting successful files, failed files and records in successful files."""
    is_valid = col("status") == OK
    return statuses.agg(
        count_if(is_valid).alias("successful_files"),
        count_if(~is_valid).alias("failed_files"),
        null_to_zero(F.sum(when(is_valid, col("records")))).alias("records"),
    )

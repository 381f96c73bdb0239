"""Data quality checks for values that expense conversion would silently drop, default or copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_position,
    array_union,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    nullifzero,
    size,
    struct,
    when,
)

from coverledger.functions.cells import coerce_amount, is_bad_amount, is_missing
from coverledger.functions.money import TOTAL_TYPE
from coverledger.plans.expenses.layout import (
    AMOUNT_COLUMNS,
    CATEGORIES,
    EXPENSE_HEADERS,
    REPAIR_COLUMN,
)
from coverledger.sources.sheets import filter_header_rows, extract_staged_columns
from coverledger.sources.tables import scan_table


def audit_headers(sheets: DataFrame) -> DataFrame:
    """Return each file's ``unmapped``, ``repeated`` and ``absent`` headers.

    If a file has no header row, every expected header is reported as absent.
    """
    expected_headers = lit(list(EXPENSE_HEADERS))
    headers = (
        sheets.select("file_id")
        .distinct()
        .join(filter_header_rows(sheets), "file_id", "left")
        .select("file_id", coalesce("cells", array()).alias("cells"))
    )
    header_counts = headers.withColumn(
        "header", explode(array_union(expected_headers, array_compact("cells")))
    ).withColumn(
        "occurrences", size(F.filter("cells", lambda cell: cell == col("header")))
    )
    finding = (
        when(~array_contains(expected_headers, col("header")), "unmapped")
        .when(col("occurrences") > 1, "repeated")
        .when(col("occurrences") == 0, "absent")
    )
    first_column = nullifzero(array_position("cells", col("header"))).cast("int")
    return header_counts.select(
        "file_id",
        "header",
        finding.alias("finding"),
        "occurrences",
        first_column.alias("first_column"),
    ).filter(isnotnull("finding"))


def check_totals(sheets: DataFrame) -> DataFrame:
    """Find rows whose stated total isn't the sum of the loaded categories, with a likely cause."""
    category_total = aggregate(
        array(*CATEGORIES),
        lit(0).cast(TOTAL_TYPE),
        lambda acc, cell: (acc + coerce_amount(cell)).cast(TOTAL_TYPE),
    )
    totals = struct(
        coerce_amount("total_exp").cast(TOTAL_TYPE).alias("stated_total"),
        category_total.alias("category_total"),
    )
    # The inline generator blocks predicate pushdown, so the sum is computed once rather than
    # re-evaluated in the filter.
    mismatches = (
        extract_staged_columns(sheets, EXPENSE_HEADERS)
        .select("*", inline(array(totals)))
        .filter(col("stated_total") != col("category_total"))
        .withColumns(
            {
                "repair": coerce_amount(REPAIR_COLUMN).cast(TOTAL_TYPE),
                "gap": (col("stated_total") - col("category_total")).cast(TOTAL_TYPE),
                "unreadable_cells": size(
                    F.filter(array(*AMOUNT_COLUMNS), is_bad_amount)
                ),
            }
        )
    )
    cause = (
        when(col("gap") == col("repair"), "repair")
        .when(is_missing("total_exp"), "no_total")
        .when(col("unreadable_cells") > 0, "unreadable")
        .otherwise("unexplained")
    )
    amount_columns = ("stated_total", "category_total", "repair", "gap")
    return mismatches.select(
        "file_id",
        "source_row",
        *amount_columns,
        "unreadable_cells",
        cause.alias("cause")
    )


def expense_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmapped, repeated and absent headers across all expense reports."""
    return audit_headers(scan_table(spark, data_dir, "expense_sheets"))


def expense_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expense total mismatches, flagging those explained by the dropped repair column."""
    return check_totals(scan_table(spark, data_dir, "expense_sheets"))

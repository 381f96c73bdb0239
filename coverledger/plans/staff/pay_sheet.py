"""Conversion of pay and sales into deduplicated rows for the efficiency report's input sheet."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    dense_rank,
    isnotnull,
    lit,
    row_number,
    when,
)

from coverledger.operators.joins import join_lookup
from coverledger.operators.schema import missing_columns, require_columns
from coverledger.plans.staff.payscale import EMPLOYEE_MONTH_KEYS, SALES_COLUMN_ALIASES
from coverledger.storage import materialize

logger = logging.getLogger(__name__)

_SALES_COLUMNS = ("rm_name", "active_pos", "nop", "gp", "payin", "payout", "retentions")
_PAY_COLUMNS = ("employee_name", "total_salary")
_PAY_REPORT_COLUMNS = (
    "branch",
    "rm_code",
    *_PAY_COLUMNS,
    *EMPLOYEE_MONTH_KEYS,
    *_SALES_COLUMNS,
)
_SALES_PRIORITY_COLUMNS = ("rm_name", "d_branch")


def union_sales_and_pay(sales: DataFrame, pay: DataFrame) -> DataFrame:
    """Union sales and pay into sheet rows.

    A manager's payroll name or branch is used only if none of their sales rows provides one.
    """
    presence_flags = sales.groupBy("rm_code").agg(
        *(
            bool_or(isnotnull(name)).alias(f"has_{name}")
            for name in _SALES_PRIORITY_COLUMNS
        )
    )
    fallbacks = {
        name: when(~col(f"has_{name}").eqNullSafe(True), col(name))
        for name in _SALES_PRIORITY_COLUMNS
    }
    masked_pay = join_lookup(pay, materialize(presence_flags), ["rm_code"]).withColumns(
        fallbacks
    )
    return sales.unionByName(masked_pay.select(*pay.columns), allowMissingColumns=True)


def is_pay_report(table: DataFrame) -> bool:
    """Return whether the table's columns identify it as a pay report rather than a sheet."""
    return {"total_salary", "retentions"} <= set(table.columns)


def convert_pay_report_to_sheet(report: DataFrame) -> DataFrame:
    """Convert a published pay report to sheet rows, removing duplicates caused by join fan-out.

    The report pairs every pay group with every sales group of an employee-month, so pay is taken
    from the first sales group's rows. It has no regions, and an agent in two sales groups is
    counted in both. If the sales-side branch and RM code columns are missing, a warning is logged
    and an employee's sales groups with identical values are treated as duplicates.
    """
    require_columns(report, _PAY_REPORT_COLUMNS, "The pay report")
    if missing := missing_columns(report, SALES_COLUMN_ALIASES):
        logger.warning(
            "Without %s, sales groups are told apart by their figures", missing
        )
    sales_keys = [
        *(name for name in SALES_COLUMN_ALIASES if name not in missing),
        *_SALES_COLUMNS,
    ]
    df = report.select(
        "branch", "rm_code", *_PAY_COLUMNS, *EMPLOYEE_MONTH_KEYS, *sales_keys
    )

    branch = col("branch")
    has_sales = isnotnull("nop")
    has_join_keys = isnotnull("employee_code") & isnotnull("month_period")
    sales_group_window = Window.partitionBy(*EMPLOYEE_MONTH_KEYS).orderBy(*sales_keys)
    dedup_window = Window.partitionBy(*EMPLOYEE_MONTH_KEYS, "group").orderBy(
        asc_nulls_last("rm_code")
    )
    ranked = materialize(
        df.filter(has_join_keys)
        .withColumn("group", dense_rank().over(sales_group_window))
        .withColumn("copy", row_number().over(dedup_window))
        .unionByName(
            df.filter(~has_join_keys).withColumns({"group": lit(1), "copy": lit(1)})
        )
    )

    emp_id = col("employee_code").alias("emp_id")
    id_cols = (emp_id, "rm_code", "month_period", branch.alias("d_branch"))
    sales = ranked.filter(has_sales & (col("copy") == 1)).select(
        *id_cols, *_SALES_COLUMNS
    )
    pay = ranked.filter(col("group") == 1).select(*id_cols, *_PAY_COLUMNS)
    return union_sales_and_pay(
        sales.withColumnsRenamed({"gp": "gross_premium", "retentions": "retention"}),
        pay.withColumnsRenamed(
            {"employee_name": "rm_name", "total_salary": "overall_salary"}
        ),
    ).withColumn("d_region", lit(None).cast("string"))

"""Long- and wide-format efficiency reports built from the manually maintained monthly sheet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    create_map,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
)

from coverledger.concurrency import meanwhile
from coverledger.functions.cells import coerce_int, strict_amount
from coverledger.functions.columns import quoted
from coverledger.functions.efficiency import (
    DEFAULT_THRESHOLDS,
    BandLimits,
    efficiency_band,
    efficiency_ratio,
)
from coverledger.functions.money import null_to_zero, sum_or_zero
from coverledger.functions.names import metric_month_label
from coverledger.operators import windows
from coverledger.operators.attributes import modal_attributes
from coverledger.operators.filters import filter_not_null
from coverledger.operators.reshape import (
    distinct_months,
    fill_months,
    mom_decline,
    order_months,
)
from coverledger.operators.schema import rename_headers, require_columns
from coverledger.plans.staff.pay_sheet import is_pay_report, convert_pay_report_to_sheet
from coverledger.sinks.csv_files import sink_csv
from coverledger.sinks.versions import JobResult, OutputFolder
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize, new_scratch_path

# Maps the sheet's seven metric headings to column names, in report order.
SHEET_HEADINGS = {
    "Active POS": "active_pos",
    "NOP": "nop",
    "Gross Premium": "gross_premium",
    "Payin": "payin",
    "Payout": "payout",
    "Retention": "retention",
    "Overall_Salary": "overall_salary",
}
METRICS = tuple(SHEET_HEADINGS.values())
ATTRIBUTES = ("d_region", "d_branch", "rm_name", "emp_id")
REQUIRED = ("rm_code", "month_period", *ATTRIBUTES, *METRICS)

_COUNT_METRICS = ("active_pos", "nop")
_RM_MONTH_KEYS = ("rm_code", "month_period")
_ROW_ORDER = ("d_region", "d_branch", "rm_code")
WIDE_ID_COLUMNS = (*_ROW_ORDER, "rm_name", "emp_id")
_WIDE_METRIC_HEADINGS = {**SHEET_HEADINGS, "Efficiency": "efficiency"}


def prepare_report_rows(sheet: DataFrame) -> DataFrame:
    """Validate and cast the sheet's columns, and drop rows with a null RM code.

    Metrics may be named by heading or by column name, and may be strings, as in a workbook. The
    published pay report is also accepted as input.
    """
    if is_pay_report(sheet):
        sheet = convert_pay_report_to_sheet(sheet)
    df = require_columns(rename_headers(sheet, SHEET_HEADINGS), REQUIRED).select(
        *REQUIRED
    )
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name in METRICS
    ]
    metric_casts = {
        name: (coerce_int if name in _COUNT_METRICS else strict_amount)(name)
        for name in string_cols
    }
    key_casts = {name: col(name).cast("string") for name in _RM_MONTH_KEYS}
    return filter_not_null(df.withColumns(metric_casts | key_casts), "rm_code")


def consolidate_rm_month(df: DataFrame) -> DataFrame:
    """Sum the seven metrics by manager and month, replacing null totals with 0."""
    sums = (
        (
            null_to_zero(F.sum(name)).cast("long")
            if name in _COUNT_METRICS
            else sum_or_zero(name)
        ).alias(name)
        for name in METRICS
    )
    return filter_not_null(df, *_RM_MONTH_KEYS).groupBy(*_RM_MONTH_KEYS).agg(*sums)


def attach_rm_attributes(rm_metrics: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Add each manager's most frequent region, branch, name and employee id."""
    return rm_metrics.join(
        modal_attributes(sheet_rows, "rm_code", ATTRIBUTES), "rm_code"
    )


def compute_monthly_efficiency(
    sheet: DataFrame, limits: BandLimits = DEFAULT_THRESHOLDS, by_calendar: bool = False
) -> DataFrame:
    """Compute metrics, efficiency, band and per-metric decline flags for each manager and month.

    A manager's missing months are filled with 0, so they can be flagged as declines.
    """
    sheet_rows = prepare_report_rows(sheet)
    calendar = order_months(sheet_rows, "month_period", by_calendar)
    filled = fill_months(
        consolidate_rm_month(sheet_rows), ["rm_code"], "month_period", calendar
    )
    efficiency = efficiency_ratio("retention", "overall_salary")
    return attach_rm_attributes(
        mom_decline(filled, ["rm_code"], METRICS), sheet_rows
    ).select(
        *_RM_MONTH_KEYS,
        "month_no",
        *ATTRIBUTES,
        *METRICS,
        efficiency.alias("efficiency"),
        efficiency_band(efficiency, limits).alias("band"),
        *(f"{name}_declined" for name in METRICS),
    )


def publish_efficiency_report(
    sheet: DataFrame,
    output_dir: str,
    limits: BandLimits = DEFAULT_THRESHOLDS,
    by_calendar: bool = False,
    file_format: str = "parquet",
) -> JobResult:
    """Publish each manager's monthly efficiency with its band and per-metric decline flags."""
    report = compute_monthly_efficiency(sheet, limits, by_calendar)
    with OutputFolder(sheet.sparkSession, output_dir).publish() as version:
        written = version.write("report", report, file_format)
    return JobResult.counting_rows(version.path, written)


def pivot_metrics_by_month(
    monthly: DataFrame, calendar: DataFrame, id_cols: Sequence[str] = ("rm_code",)
) -> DataFrame:
    """Collect each manager's metrics into a sorted ``months`` array, with 0 for missing months."""
    efficiency = efficiency_ratio("retention", "overall_salary").alias("efficiency")
    metrics_struct = struct("month_no", *METRICS, efficiency)
    return (
        fill_months(
            monthly.select(*id_cols, "month_period", *METRICS),
            id_cols,
            "month_period",
            calendar,
        )
        .groupBy(*id_cols)
        .agg(sort_array(collect_list(metrics_struct)).alias("months"))
    )


def build_value_headings(calendar: DataFrame) -> DataFrame:
    """Return each value column's ``heading``, 1-based ``position``, ``metric`` and ``month_no``.

    Columns are ordered by metric, then month, with efficiency last.
    """
    heading_map = create_map(
        *(lit(x) for pair in _WIDE_METRIC_HEADINGS.items() for x in pair)
    )
    return calendar.select(
        "*", posexplode(heading_map).alias("block", "title", "metric")
    ).select(
        (col("block") * col("month_count") + col("month_no")).alias("position"),
        metric_month_label("title", "month_period").alias("heading"),
        "metric",
        "month_no",
    )


def sort_rm_hierarchy(report: DataFrame) -> DataFrame:
    """Sort lexicographically by region, branch and RM code."""
    return report.orderBy(*_ROW_ORDER)


def order_report_columns(pivoted: DataFrame, calendar: DataFrame) -> DataFrame:
    """Select the available id columns, then one column per row of ``build_value_headings``."""
    value_exprs = [
        f"months[{row.month_no - 1}].{row.metric} AS {quoted(row.heading)}"
        for row in sorted(build_value_headings(calendar).collect())
    ]
    return pivoted.selectExpr(
        *(name for name in WIDE_ID_COLUMNS if name in pivoted.columns), *value_exprs
    )


def efficiency_wide(long_report: DataFrame) -> DataFrame:
    """Pivot the output of ``compute_monthly_efficiency`` to wide format.

    The result is sorted, with one row per manager and ``<metric> - <month>`` columns.
    """
    calendar = distinct_months(long_report, "month_period")
    pivoted = pivot_metrics_by_month(long_report, calendar, WIDE_ID_COLUMNS)
    return order_report_columns(sort_rm_hierarchy(pivoted), calendar)


def publish_wide_report(
    sheet: DataFrame,
    output_dir: str,
    limits: BandLimits = DEFAULT_THRESHOLDS,
    by_calendar: bool = False,
) -> JobResult:
    """Publish the efficiency report as CSV with one row per manager, plus a ``flags`` table.

    ``flags`` holds each manager's monthly band and decline flags, which a viewer uses to colour
    cells. Both tables derive from one materialized long report, so they are consistent. Parquet is
    not supported because headings may differ only by case (``NOP - April`` and ``NOP - APRIL``).
    """
    spark = sheet.sparkSession
    long_report = materialize(compute_monthly_efficiency(sheet, limits, by_calendar))
    flags = long_report.select(
        *_RM_MONTH_KEYS, "band", *(f"{name}_declined" for name in METRICS)
    )
    with (
        OutputFolder(spark, output_dir).publish() as version,
        meanwhile(spark, version.write, "flags", flags),
    ):
        written = sink_csv(efficiency_wide(long_report), version.path_of("report"))
    return JobResult.counting_rows(version.path, written)


def unpivot_wide_report(wide_report: DataFrame) -> DataFrame:
    """Unpivot a published wide report to one row per value cell, with its row and column number."""
    headings = wide_report.columns[len(WIDE_ID_COLUMNS) :]
    value_cols = [f"_{position}" for position in range(len(headings))]
    # Id columns are never null, so a null read from CSV was originally an empty string.
    df = wide_report.toDF(*WIDE_ID_COLUMNS, *value_cols).selectExpr(
        *(f"coalesce({name}, '') AS {name}" for name in _ROW_ORDER),
        f"CAST(array({', '.join(f'double({name})' for name in value_cols)}) AS array<double>) AS cells",
    )
    numbered = windows.SlicedWindow([], _ROW_ORDER).apply(
        df, row_no=windows.row_number()
    )
    return numbered.select(
        "*", posexplode("cells").alias("position", "cell_value")
    ).select(
        "rm_code",
        get(lit(headings).cast("array<string>"), "position").alias("column_name"),
        "row_no",
        (col("position") + (len(WIDE_ID_COLUMNS) + 1)).alias("column_no"),
        "cell_value",
    )


def rm_efficiency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's monthly retention-to-salary ratio, band and decline flags."""
    sheet = scan_table(spark, data_dir, "rm_report_rows")
    return publish_efficiency_report(sheet, new_scratch_path(spark, "efficiency")).table


def rm_efficiency_wide_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the wide efficiency report and return it unpivoted to one row per value cell."""
    sheet = scan_table(spark, data_dir, "rm_report_rows")
    return unpivot_wide_report(
        publish_wide_report(sheet, new_scratch_path(spark, "wide")).table
    )

"""Trace the efficiency report and branch ranking steps from their manually maintained sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coverledger.functions.columns import quoted
from coverledger.functions.segments import SEGMENTS
from coverledger.operators import attributes, dedup, filters, reshape, schema
from coverledger.plans.branches import ranking
from coverledger.plans.staff import efficiency_report as report
from coverledger.sources.tables import scan_table

_RM_MONTH_KEYS = ["rm_code", "month_period"]


def _read_rm_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.prepare_report_rows(scan_table(spark, data_dir, "rm_report_rows"))


def _read_ranking_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.prepare_ranking_input(
        scan_table(spark, data_dir, "segment_measures")
    )


def _read_report_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.distinct_months(_read_rm_rows(spark, data_dir), "month_period")


def _select_month_positions(months: DataFrame) -> DataFrame:
    return months.select(col("month_no").alias("position"), "month_period")


def trace_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (RM, month) keys in the efficiency sheet."""
    return dedup.duplicate_keys(_read_rm_rows(spark, data_dir), _RM_MONTH_KEYS)


def trace_modal_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each RM's most frequent region, branch, name and ID for the efficiency report."""
    return attributes.modal_attributes(
        _read_rm_rows(spark, data_dir), "rm_code", report.ATTRIBUTES
    )


def trace_consolidate_rm_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the efficiency sheet's seven metrics by RM and month."""
    return report.consolidate_rm_month(_read_rm_rows(spark, data_dir))


def trace_attach_rm_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each RM's attributes to their monthly totals, before missing months are filled."""
    rm_rows = _read_rm_rows(spark, data_dir)
    return report.attach_rm_attributes(report.consolidate_rm_month(rm_rows), rm_rows)


def trace_sort_rm_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMs in the wide report's row order."""
    return report.sort_rm_hierarchy(trace_modal_attributes(spark, data_dir))


def trace_distinct_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the efficiency sheet's month labels in the wide report's column order."""
    return _select_month_positions(_read_report_months(spark, data_dir))


def trace_order_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the efficiency sheet's month labels in the order used to detect declines."""
    return _select_month_positions(
        reshape.order_months(_read_rm_rows(spark, data_dir), "month_period")
    )


def trace_metric_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide report's headings from the efficiency sheet's metrics and months."""
    return report.build_value_headings(_read_report_months(spark, data_dir)).select(
        "position", "heading"
    )


def trace_unpivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the consolidated efficiency sheet to one row per RM, month and metric."""
    monthly = trace_consolidate_rm_month(spark, data_dir)
    return reshape.unpivot_metrics(
        monthly, _RM_MONTH_KEYS, report.METRICS, "metric", "amount"
    )


def trace_metric_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per RM and one column per metric and month, using the wide report headings.

    Headings are prefixed with their position because two of them may differ only by case.
    """
    months = _read_report_months(spark, data_dir)
    pivoted = report.pivot_metrics_by_month(
        trace_consolidate_rm_month(spark, data_dir), months
    )
    wide = report.order_report_columns(pivoted, months)
    value_cols = [
        f"{position:04d} {name}"
        for position, name in enumerate(wide.columns[1:], start=1)
    ]
    cast_exprs = (f"double({quoted(name)}) AS {quoted(name)}" for name in value_cols)
    return wide.toDF("rm_code", *value_cols).selectExpr("rm_code", *cast_exprs)


def trace_order_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all columns of the wide report with their positions."""
    id_headings = spark.tvf.posexplode(lit(list(report.WIDE_ID_COLUMNS))).select(
        col("pos") + 1, "col"
    )
    shifted_position = col("position") + len(report.WIDE_ID_COLUMNS)
    return (
        trace_metric_month_label(spark, data_dir)
        .withColumn("position", shifted_position)
        .union(id_headings)
    )


def trace_mom_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag month-over-month retention declines per RM, filling missing months with 0."""
    rm_rows = _read_rm_rows(spark, data_dir)
    retention = report.consolidate_rm_month(rm_rows).select(
        *_RM_MONTH_KEYS, "retention"
    )
    months = reshape.order_months(rm_rows, "month_period")
    filled = reshape.fill_months(retention, ["rm_code"], "month_period", months)
    return reshape.mom_decline(filled, ["rm_code"], ["retention"])


def trace_validate_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking sheet's row count and the non-null count of each required column."""
    return schema.count_non_null(_read_ranking_input(spark, data_dir), ranking.REQUIRED)


def trace_distinct_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ranking sheet's rows by branch, including the null branch."""
    return ranking.count_rows_by_branch(_read_ranking_input(spark, data_dir))


def trace_segment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each branch's premium across the four ranked segments."""
    valid_rows = filters.filter_not_null(
        _read_ranking_input(spark, data_dir), "d_branch", "segment"
    )
    return reshape.segment_pivot(
        valid_rows.withColumnRenamed("prem", "actual"), ["d_branch"], ["actual"]
    )


def trace_align_actual_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's actual and weighted premium by segment, plus its weighted total."""
    return ranking.add_weighted_columns(trace_segment_pivot(spark, data_dir))


def trace_weight_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's weighted premium by segment."""
    weighted_cols = (f"weighted_{segment.lower()}" for segment in SEGMENTS)
    return trace_align_actual_weighted(spark, data_dir).select(
        "d_branch", *weighted_cols
    )


def trace_weighted_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's total weighted premium."""
    return trace_align_actual_weighted(spark, data_dir).select(
        "d_branch", "weighted_total"
    )


def trace_rank_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches by weighted premium."""
    return ranking.rank_branches(trace_weighted_total(spark, data_dir), [])


def trace_sort_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ranking in its published sort order."""
    return ranking.sort_by_total(
        ranking.compute_weighted_ranking(_read_ranking_input(spark, data_dir))
    )

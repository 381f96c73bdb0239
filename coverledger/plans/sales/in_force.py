"""Month-end snapshots of in-force policies."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    create_map,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    last_day,
    least,
    lit,
    struct,
)

from coverledger.functions.columns import ColumnOrName
from coverledger.functions.money import TOTAL_TYPE, null_to_zero
from coverledger.functions.periods import Period, calendar_months_between
from coverledger.operators.filters import filter_sales_not_null
from coverledger.operators.reshape import fill_months, calendar_from_months
from coverledger.sources.tables import scan_table

REPORT_MONTHS = Period(date(2024, 4, 1), date(2025, 12, 31))

_METRIC_COLUMNS = ("in_force", "premium_in_force", "expiring_soon")


def count_in_force(
    policies: DataFrame, period: Period = REPORT_MONTHS, notice_days: int = 30
) -> DataFrame:
    """Compute the in-force count, in-force premium and expiring count per branch and month end.

    A policy is expiring soon if its cover or third-party cover ends within ``notice_days``. Each
    row emits a few deltas that are accumulated in a running sum per branch, so the work per row
    doesn't grow with the length of the cover or the reporting period.
    """
    first_month = lit(period.months[0])
    month_count = len(period.months)

    def month_end_index(date_col: ColumnOrName) -> Column:
        """Return the index of the first month end on or after the date."""
        return calendar_months_between(first_month, date_col)

    def make_notice_span(expiry_col: str) -> Column:
        return _make_span(
            month_end_index(date_sub(expiry_col, notice_days)),
            month_end_index(date_add(expiry_col, 1)),
        )

    cover = _make_span(
        month_end_index("start_date_a"), month_end_index(date_add("expiry_date", 1))
    )
    spans = (
        filter_sales_not_null(policies, "nop", "start_date_a", "expiry_date")
        .withColumn("tp_expiry_date", coalesce("tp_expiry_date", "expiry_date"))
        .select(
            "d_branch",
            null_to_zero("gross_premium").alias("premium"),
            _intersect_spans(cover, _make_span(lit(0), lit(month_count))).alias(
                "cover"
            ),
            make_notice_span("expiry_date").alias("notice"),
            make_notice_span("tp_expiry_date").alias("tp_notice"),
        )
    )

    # Subtract the overlap of the two notice periods to avoid double-counting a policy.
    cover = col("cover")
    notice = col("notice")
    tp_notice = col("tp_notice")
    contributions = array(
        _span_metrics_struct(cover, 1, col("premium"), 0),
        _span_metrics_struct(_intersect_spans(cover, notice), 0, 0, 1),
        _span_metrics_struct(_intersect_spans(cover, tp_notice), 0, 0, 1),
        _span_metrics_struct(_intersect_spans(cover, notice, tp_notice), 0, 0, -1),
    )
    boundaries = create_map(lit(1), col("span.opens"), lit(-1), col("span.closes"))
    deltas = (
        spans.select("d_branch", inline(contributions))
        .filter(col("span.opens") < col("span.closes"))
        .select("*", explode(boundaries).alias("sign", "position"))
        .filter(col("position") < month_count)
        .groupBy("d_branch", "position")
        .agg(*(F.sum(col(name) * col("sign")).alias(name) for name in _METRIC_COLUMNS))
    )

    calendar = calendar_from_months(deltas.sparkSession, "position", range(month_count))
    branch_window = Window.partitionBy("d_branch").orderBy("position")
    return (
        fill_months(deltas, ["d_branch"], "position", calendar)
        .select(
            last_day(add_months(first_month, "position")).alias("month_end"),
            "d_branch",
            *(F.sum(name).over(branch_window).alias(name) for name in _METRIC_COLUMNS),
        )
        .filter(col("in_force") > 0)
        .withColumn("premium_in_force", col("premium_in_force").cast(TOTAL_TYPE))
    )


def _make_span(start: Column, end: Column) -> Column:
    """Build the half-open interval ``[start, end)`` of month-end indexes."""
    return struct(start.alias("opens"), end.alias("closes"))


def _intersect_spans(*spans: Column) -> Column:
    return _make_span(
        greatest(*(span["opens"] for span in spans)),
        least(*(span["closes"] for span in spans)),
    )


def _span_metrics_struct(span: Column, *metrics: Column | int) -> Column:
    fields = (
        lit(value).alias(name)
        for name, value in zip(_METRIC_COLUMNS, metrics, strict=True)
    )
    return struct(span.alias("span"), *fields)


def policies_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-force and expiring policy metrics by branch and month end."""
    return count_in_force(scan_table(spark, data_dir, "policy_facts"))

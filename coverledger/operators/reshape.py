"""Pivot, unpivot and month-over-month comparison operators.

A *calendar* is a table of months with a 1-based ``month_no`` and the total ``month_count``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from coverledger.functions.cells import parse_month
from coverledger.functions.money import null_to_zero, sum_or_zero
from coverledger.functions.periods import parse_month_number
from coverledger.functions.segments import SEGMENTS
from coverledger.operators.joins import join_lookup
from coverledger.storage import materialize


def distinct_months(df: DataFrame, column: str) -> DataFrame:
    """Build a calendar from a column's non-null months or month labels, in ascending order."""
    return _build_calendar(_select_months(df, column), column, [])


def order_months(df: DataFrame, column: str, chronological: bool = False) -> DataFrame:
    """Build a calendar from manually entered month labels, ordered for comparison.

    Numeric labels sort by value and full month names by month number. Other labels use their
    lexicographic position among all labels, and ties are also broken lexicographically. This
    ignores years and treats ``Aug-25`` as following ``Apr-25``. With ``chronological``, labels
    that include a year come first, in date order.
    """
    lexical_rank = row_number().over(_calendar_window().orderBy(column)) - 1
    ranked = _select_months(df, column).withColumn(
        "_value", coalesce(parse_month_number(column), lexical_rank)
    )
    date_order = [parse_month(column).asc_nulls_last()] if chronological else []
    return _build_calendar(ranked, column, [*date_order, col("_value")])


def calendar_from_months(
    spark: SparkSession, column: str, months: Sequence[str | int]
) -> DataFrame:
    """Build a calendar from the given months, preserving their order."""
    return spark.tvf.posexplode(lit(list(months))).select(
        col("col").alias(column),
        (col("pos") + 1).alias("month_no"),
        lit(len(months)).alias("month_count"),
    )


def _select_months(df: DataFrame, column: str) -> DataFrame:
    # Use a column rather than an expression as the partition key so the windows share one shuffle.
    months = df.select(column).filter(isnotnull(column)).distinct()
    return months.withColumn("_calendar", isnull(column))


def _calendar_window() -> WindowSpec:
    # A single partition is safe: the calendar is no larger than one key's rows in a report.
    return Window.partitionBy("_calendar")


def _build_calendar(
    months: DataFrame, column: str, order_by: Sequence[Column]
) -> DataFrame:
    month_no = (
        row_number()
        .over(_calendar_window().orderBy(*order_by, column))
        .alias("month_no")
    )
    month_count = count("*").over(_calendar_window()).cast("int").alias("month_count")
    return materialize(months.select(column, month_no, month_count))


def conditional_pivot(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    column_specs: Mapping[str, tuple[str, object]],
) -> DataFrame:
    """Pivot rows that are unique by ``keys`` and ``pivot_col`` into one row per key.

    ``column_specs`` maps each output column to its source column and pivot value. Cells with no
    matching row are null. Keys that have only unlisted pivot values are retained.
    """
    conditions = {value: col(pivot_col) == value for _, value in column_specs.values()}
    source_cols = {column: col(column) for column, _ in column_specs.values()}
    return df.groupBy(*keys).agg(
        *(
            F.max(when(conditions[value], source_cols[column])).alias(name)
            for name, (column, value) in column_specs.items()
        )
    )


def unpivot_metrics(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot to one name/value row per input row and metric, preserving nulls.

    Unlike ``unpivot``, this preserves existing partitioning by key and avoids another shuffle.
    """
    structs = (
        struct(lit(metric).alias(name_col), col(metric).alias(value_col))
        for metric in metrics
    )
    return df.select(*keys, inline(array(*structs)))


def segment_pivot(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    segments: Sequence[str] = SEGMENTS,
) -> DataFrame:
    """Sum each measure into one ``<measure>_<segment>`` column per listed segment, defaulting to 0.

    Unlisted segments are ignored, but keys that have only those segments are retained with zeros.
    """
    in_segment = {segment: col("segment") == segment for segment in segments}
    return df.groupBy(*keys).agg(
        *(
            sum_or_zero(when(in_segment[segment], col(measure))).alias(
                f"{measure}_{segment.lower()}"
            )
            for measure in measures
            for segment in segments
        )
    )


def fill_months(
    df: DataFrame, keys: Sequence[str], month_col: str, calendar: DataFrame
) -> DataFrame:
    """Return one row per key and calendar month, zero-filling the metrics of missing months.

    The input must be unique by key and month. Each row is exploded to cover the gap after it, and
    a key's first row also covers any earlier months. Adds a ``month_no`` column.
    """
    metrics = [name for name in df.columns if name not in (*keys, month_col)]
    window = Window.partitionBy(*keys).orderBy("_own")
    source_month = col("_own")
    range_start = when(row_number().over(window) == 1, 1).otherwise(source_month)
    range_end = coalesce(lead(source_month).over(window) - 1, "month_count")
    exploded = (
        join_lookup(
            df, calendar.withColumnRenamed("month_no", "_own"), [month_col], "inner"
        )
        .select(
            *keys,
            source_month,
            *metrics,
            sequence(range_start, range_end).alias("_covered"),
        )
        .select(*keys, source_month, *metrics, explode("_covered").alias("month_no"))
    )
    return join_lookup(exploded, calendar, ["month_no"], "inner").select(
        *keys,
        month_col,
        "month_no",
        *(
            null_to_zero(when(source_month == col("month_no"), col(name))).alias(name)
            for name in metrics
        ),
    )


def mom_decline(
    filled_df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Add ``<metric>_declined`` flags for values strictly below the previous month's.

    The first month is always false. Expects ``fill_months`` output, so missing months count as 0.
    """
    window = Window.partitionBy(*keys).orderBy("month_no")
    return filled_df.withColumns(
        {
            f"{name}_declined": coalesce(col(name) < lag(name).over(window), lit(False))
            for name in metrics
        }
    )

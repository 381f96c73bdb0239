"""Branch rankings on totals weighted by segment (line of business)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    desc,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    when,
)

from coverledger.errors import InputError
from coverledger.functions.cells import strict_amount
from coverledger.functions.money import null_to_zero, sum_or_zero
from coverledger.functions.periods import month_start
from coverledger.functions.segments import (
    SEGMENT_WEIGHTS,
    SEGMENTS,
    Weights,
    segment_weight,
    upper_segment,
    weight_segments,
    weighted_total,
)
from coverledger.operators import windows
from coverledger.operators.filters import filter_not_null, filter_sales_not_null
from coverledger.operators.reshape import segment_pivot
from coverledger.operators.schema import (
    convert_columns,
    rename_headers,
    require_columns,
    validate_content,
)
from coverledger.sinks.versions import JobResult, OutputFolder
from coverledger.sources.tables import scan_table
from coverledger.storage import new_scratch_path

# Maps header to column name for the ranked measures (premium, pay-in, pay-out, retention).
MEASURES = {"Prem": "prem", "PII": "pii", "PO": "po", "Ret": "ret"}

# The standard weights, equal weights, and the standard ones with each segment doubled in turn.
SCENARIOS: Mapping[str, Weights] = {
    "standard": SEGMENT_WEIGHTS,
    "equal": dict.fromkeys(SEGMENTS, 1),
    **{
        f"double_{segment.lower()}": {**SEGMENT_WEIGHTS, segment: 2 * weight}
        for segment, weight in SEGMENT_WEIGHTS.items()
    },
}

_KEYS = ("d_branch", "segment")
REQUIRED = (*_KEYS, *MEASURES.values())


def prepare_ranking_input(sheet: DataFrame) -> DataFrame:
    """Validate the required columns, parse string amounts and uppercase the segment."""
    df = require_columns(rename_headers(sheet, MEASURES), REQUIRED).select(*REQUIRED)
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in _KEYS
    ]
    return convert_columns(df, string_cols, strict_amount).withColumn(
        "segment", upper_segment()
    )


def count_rows_by_branch(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each branch, including the null branch."""
    return df.groupBy("d_branch").agg(F.count("*").alias("row_count"))


def rank_branches(totals: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Add ``branch_rank``: 1 to n by descending ``weighted_total``, breaking ties by name."""
    rank_window = windows.SlicedWindow(
        partition_cols, [desc("weighted_total"), "d_branch"]
    )
    return rank_window.apply(totals, branch_rank=windows.row_number())


def add_weighted_columns(
    actuals: DataFrame, weights: Weights = SEGMENT_WEIGHTS
) -> DataFrame:
    """Add a ``weighted_<segment>`` column for each ``actual_<segment>``, plus their total."""
    amount_cols = {segment: f"actual_{segment.lower()}" for segment in weights}
    weighted = {
        f"weighted_{segment.lower()}": amount
        for segment, amount in weight_segments(amount_cols, weights).items()
    }
    return actuals.withColumns(weighted).withColumn(
        "weighted_total", weighted_total(weighted)
    )


def compute_weighted_ranking(
    df: DataFrame, weights: Weights = SEGMENT_WEIGHTS
) -> DataFrame:
    """Rank branches on each measure, given the output of ``prepare_ranking_input``.

    All measures are aggregated in one pass, and only the branch totals are unpivoted to one row
    per measure. A branch that sold only unweighted segments is kept with zero totals.
    """
    segments = [segment.lower() for segment in weights]
    totals = segment_pivot(
        filter_not_null(df, *_KEYS),
        ["d_branch"],
        list(MEASURES.values()),
        list(weights),
    )
    measure_structs = (
        struct(
            lit(header).alias("measure_name"),
            "d_branch",
            *(
                col(f"{measure}_{segment}").alias(f"actual_{segment}")
                for segment in segments
            ),
        )
        for header, measure in MEASURES.items()
    )
    actuals = totals.select(inline(array(*measure_structs)))
    return rank_branches(add_weighted_columns(actuals, weights), ["measure_name"])


def sort_by_total(ranking: DataFrame) -> DataFrame:
    """Sort branches by descending weighted total within each measure."""
    return ranking.orderBy("measure_name", desc("weighted_total"), "d_branch")


def publish_ranking(
    sheet: DataFrame,
    output_dir: str,
    weights: Weights = SEGMENT_WEIGHTS,
    file_format: str = "parquet",
) -> JobResult:
    """Write the segment-weighted branch ranking as one table per measure, in rank order."""
    df = prepare_ranking_input(sheet)
    validate_content(df, _KEYS)
    ranking = sort_by_total(compute_weighted_ranking(df, weights))
    with OutputFolder(sheet.sparkSession, output_dir).publish() as version:
        written = version.write("report", ranking, file_format, by="measure_name")
    summary = count_rows_by_branch(df).agg(
        F.sum("row_count").alias("input_rows"), F.count("*").alias("branches")
    )
    return JobResult(version.path, written, summary)


def check_ranking_input(df: DataFrame, segments: Sequence[str] = SEGMENTS) -> DataFrame:
    """Return a one-row summary of whether the input can be ranked and what would be excluded.

    Expects the output of ``prepare_ranking_input``.
    """
    has_branch = isnotnull("d_branch")
    has_segment = isnotnull("segment")
    is_unweighted = has_branch & has_segment & ~col("segment").isin(*segments)
    is_dropped = ~has_branch | ~has_segment | is_unweighted
    counts = {
        "row_count": F.count("*"),
        "branches": lit(1),
        "null_branch_rows": count_if(~has_branch),
        "null_segment_rows": count_if(~has_segment),
        "unweighted_rows": count_if(is_unweighted),
    }
    per_branch = df.groupBy("d_branch").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.sum(when(is_dropped, col("prem"))).alias("dropped_prem"),
    )
    totals = per_branch.agg(
        *(null_to_zero(F.sum(name)).alias(name) for name in counts),
        sum_or_zero("dropped_prem").alias("dropped_prem"),
    )
    status = (
        when(col("row_count") == 0, "empty")
        .when(col("null_branch_rows") == col("row_count"), "no_branch")
        .when(col("null_segment_rows") == col("row_count"), "no_segment")
        .otherwise("ok")
    )
    return totals.select(status.alias("verdict"), "*")


def rank_under_scenarios(
    df: DataFrame,
    scenarios: Mapping[str, Weights] = SCENARIOS,
    baseline: str = "standard",
) -> DataFrame:
    """Rank branches on premium under each set of weights, and compare with the baseline's ranks."""
    if baseline not in scenarios:
        raise InputError(f"The baseline {baseline!r} is not among the scenarios")
    prem_cols = {
        name: f"prem_{name.lower()}"
        for weights in scenarios.values()
        for name in weights
    }
    totals = segment_pivot(
        filter_not_null(df, *_KEYS), ["d_branch"], ["prem"], list(prem_cols)
    )
    scenario_structs = (
        struct(
            lit(name).alias("scenario"),
            "d_branch",
            weighted_total(weight_segments(prem_cols, weights).values()).alias(
                "weighted_total"
            ),
        )
        for name, weights in scenarios.items()
    )
    ranked = rank_branches(
        totals.select(inline(array(*scenario_structs))), ["scenario"]
    )
    baseline_rank = F.max(when(col("scenario") == baseline, col("branch_rank")))
    return ranked.withColumn(
        "places_gained",
        baseline_rank.over(Window.partitionBy("d_branch")) - col("branch_rank"),
    )


def compute_monthly_rank_movement(
    policies: DataFrame, weights: Weights = SEGMENT_WEIGHTS
) -> DataFrame:
    """Rank branches on monthly weighted premium, and compare with the previous month's ranks."""
    weighted_premium = col("gross_premium") * segment_weight("segment", weights)
    totals = (
        filter_sales_not_null(policies, *_KEYS, "start_date_a")
        .groupBy(month_start("start_date_a").alias("month_start"), "d_branch")
        .agg(sum_or_zero(weighted_premium).alias("weighted_total"))
    )
    window = Window.partitionBy("d_branch").orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    return (
        rank_branches(totals, ["month_start"])
        .withColumn(
            "previous_rank", when(is_consecutive, lag("branch_rank").over(window))
        )
        .withColumn("places_gained", col("previous_rank") - col("branch_rank"))
    )


def weighted_branch_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches on segment-weighted premium, pay-in, pay-out and retention."""
    sheet = scan_table(spark, data_dir, "segment_measures")
    return publish_ranking(sheet, new_scratch_path(spark, "ranking")).table


def segment_input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ranking input and count the rows that the ranking would silently drop."""
    return check_ranking_input(
        prepare_ranking_input(scan_table(spark, data_dir, "segment_measures"))
    )


def ranking_weight_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sensitivity of each branch's rank to the segment weights."""
    return rank_under_scenarios(
        prepare_ranking_input(scan_table(spark, data_dir, "segment_measures"))
    )


def branch_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly branch ranks on weighted premium, with month-over-month changes."""
    return compute_monthly_rank_movement(scan_table(spark, data_dir, "policy_facts"))

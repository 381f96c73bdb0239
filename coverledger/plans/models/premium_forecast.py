"""Forecast each branch's monthly premium."""

from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from coverledger.functions.money import null_to_zero, safe_divide, sum_or_zero
from coverledger.functions.periods import calendar_months_between
from coverledger.operators.filters import filter_sales_not_null
from coverledger.operators.schema import require_columns
from coverledger.sinks.versions import JobResult, OutputFolder
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize, new_scratch_path

FIRST_FORECAST_MONTH = date(2025, 10, 1)

# Lookback window for a branch's sales share. Older months are weighted by exponential decay.
_SHARE_MONTHS = 12
_DECAY = 0.75
# Number of months used to measure year-over-year growth.
_GROWTH_MONTHS = 3
# Prior weight, in sales, for shrinking a branch's mean premium toward the company mean.
_PRIOR_SALES = 30
# Premiums are long-tailed: the typical total of n sales is about n / (n + _SKEW) of the mean total.
_SKEW = 1.5


def forecast_premium(
    policies: DataFrame, first_month: date = FIRST_FORECAST_MONTH, horizon: int = 3
) -> DataFrame:
    """Forecast ``horizon`` months of premium from policies that start before ``first_month``.

    Branch-level data is too noisy to estimate seasonality, and one large policy can double a
    monthly total. The forecast is therefore top-down: company sales counts are projected from last
    year's months and recent growth, allocated by recent branch share, and valued at each branch's
    long-run premium per sale. The output includes actuals and a naive last-month forecast.
    """
    month_offset = col("ahead")
    premium = col("premium")
    monthly = materialize(
        filter_sales_not_null(policies, "d_branch", "start_date_a")
        .groupBy(
            "d_branch",
            calendar_months_between(lit(first_month), "start_date_a").alias("ahead"),
        )
        .agg(count("*").alias("sales"), sum_or_zero("gross_premium").alias("premium"))
    )
    recent = monthly.filter(month_offset.between(-12 - _GROWTH_MONTHS, -1))
    history = recent.groupBy("ahead").agg(F.sum("sales"), F.sum("premium")).collect()
    company_sales = {month: sales for month, sales, _ in history}
    mean_premium = float(sum(total for *_, total in history)) / max(
        1, sum(company_sales.values())
    )

    def sum_history(column: str) -> Column:
        return F.sum(when(month_offset < 0, col(column)))

    premium_per_sale = (sum_history("premium") + _PRIOR_SALES * mean_premium) / (
        sum_history("sales") + _PRIOR_SALES
    )
    actuals = array(
        *(sum_or_zero(when(month_offset == step, premium)) for step in range(horizon))
    )
    branch_stats = monthly.groupBy("d_branch").agg(
        F.min("ahead").alias("opened"),
        _recent_share(company_sales).alias("share"),
        greatest(premium_per_sale, lit(0.0)).alias("per_sale"),
        sum_or_zero(when(month_offset == -1, premium)).alias("naive_premium"),
        actuals.alias("actuals"),
    )

    company_forecast = lit(
        [_forecast_company_sales(company_sales, step) for step in range(horizon)]
    )
    sales = col("share") * col("company_sales")
    return (
        branch_stats.filter(col("opened") < 0)
        .select("*", posexplode(company_forecast).alias("ahead", "company_sales"))
        .select(
            "d_branch",
            add_months(lit(first_month.replace(day=1)), "ahead").alias("month_start"),
            (col("per_sale") * sales * sales / (sales + _SKEW)).alias(
                "forecast_premium"
            ),
            get("actuals", "ahead").alias("actual_premium"),
            "naive_premium",
        )
    )


def _recent_share(company_sales: Mapping[int, int]) -> Column:
    """Return a branch's exponentially weighted share of recent company sales since it opened."""
    month_offset = col("ahead")
    in_window = month_offset.between(-_SHARE_MONTHS, -1)
    branch_weighted = F.sum(
        when(in_window, col("sales") * F.pow(lit(_DECAY), -month_offset))
    )
    company_weighted = (
        company_sales.get(-lag, 0) * _DECAY**lag for lag in range(1, _SHARE_MONTHS + 1)
    )
    months_open = least(-F.min(month_offset), lit(_SHARE_MONTHS))
    return null_to_zero(
        safe_divide(
            branch_weighted,
            get(lit(list(accumulate(company_weighted))), months_open - 1),
        )
    )


def _forecast_company_sales(
    company_sales: Mapping[int, int], month_offset: int
) -> float:
    """Return recent mean monthly sales, scaled by last year's seasonality when available."""
    recent_sales = [company_sales.get(-lag, 0) for lag in range(1, _GROWTH_MONTHS + 1)]
    prior_year_sales = [
        company_sales.get(-12 - lag, 0) for lag in range(1, _GROWTH_MONTHS + 1)
    ]
    same_month_last_year = company_sales.get(month_offset - 12, 0)
    if not (same_month_last_year and all(prior_year_sales)):
        return sum(recent_sales) / max(1, sum(map(bool, recent_sales)))
    return same_month_last_year * sum(recent_sales) / sum(prior_year_sales)


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the model and naive forecasts."""
    errors = (
        null_to_zero(F.sum(F.abs(col(f"{kind}_premium") - col("actual_premium"))))
        .cast("double")
        .alias(f"{kind}_error")
        for kind in ("forecast", "naive")
    )
    return forecast.agg(*errors)


def publish_forecast(
    policies: DataFrame, output_dir: str, first_month: date = FIRST_FORECAST_MONTH
) -> JobResult:
    """Write each branch's three-month premium forecast, plus total model and naive errors."""
    require_columns(policies, ("d_branch", "start_date_a", "biz_type", "gross_premium"))
    with OutputFolder(policies.sparkSession, output_dir).publish() as version:
        forecast = version.write("forecast", forecast_premium(policies, first_month))
        errors = version.write("errors", compute_forecast_errors(forecast))
    return JobResult(version.path, forecast, errors)


def branch_premium_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's forecast and actual premium for the last quarter of 2025."""
    policies = scan_table(spark, data_dir, "policy_facts")
    return publish_forecast(policies, new_scratch_path(spark, "forecast")).table

"""Separate each employee's baseline sales level from company-wide seasonality."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    from_json,
    get,
    isnotnull,
    lit,
    sort_array,
)

from coverledger.errors import ReconciliationError
from coverledger.functions.money import null_to_zero, safe_divide
from coverledger.operators.joins import join_lookup
from coverledger.operators.reshape import distinct_months
from coverledger.plans.staff.employee_months import scan_employee_months
from coverledger.storage import materialize

_MAX_ITERATIONS = 100


def fit_seasonal_baseline(
    employee_months: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Add ``expected_nop``, the product of an employee level and a month factor.

    This is the Poisson maximum-likelihood fit. Given the factors, an employee's level is their
    policy count divided by the sum of their months' factors, so only the factors are optimised.
    Fitted totals match exactly per employee and within the relative tolerance per month.
    """
    observed = materialize(
        employee_months.select("employee_code", "month_start", "nop")
    )
    calendar = distinct_months(observed.filter(col("nop") > 0), "month_start")
    # Months with no policies get a null position and a factor of 0.
    positions = calendar.select("month_start", (col("month_no") - 1).alias("position"))
    observed = join_lookup(observed, positions, ["month_start"])

    factors = _fit_factors(observed.filter(isnotnull("position")), tolerance)
    factor = null_to_zero(get(_to_array_literal(factors), "position"))
    employee_window = Window.partitionBy("employee_code")
    level = safe_divide(
        F.sum("nop").over(employee_window), F.sum(factor).over(employee_window)
    )
    return observed.withColumn("expected_nop", null_to_zero(level * factor)).drop(
        "position"
    )


def _fit_factors(observed: DataFrame, tolerance: float) -> np.ndarray:
    """Fit the month factors by Newton's method in log space, with one aggregation per iteration."""
    totals = observed.groupBy("position").agg(F.sum("nop").alias("nop")).toArrow()
    targets = totals.sort_by("position")["nop"].to_numpy().astype(float)
    if not len(targets):
        return targets
    # Employees paid in the same months affect the factors the same way, so group them into cohorts.
    cohorts = materialize(
        observed.groupBy("employee_code")
        .agg(
            sort_array(collect_list("position")).alias("months"),
            F.sum("nop").alias("nop"),
        )
        .groupBy("months")
        .agg(F.sum("nop").alias("nop"))
    )

    factors = targets / targets.mean()
    for _ in range(_MAX_ITERATIONS):
        row_idx, col_idx, moments = _compute_share_moments(cohorts, factors)
        fitted = np.bincount(row_idx, moments)
        if np.all(np.abs(fitted - targets) <= tolerance * targets):
            return factors
        step = _solve_conjugate_gradient(
            fitted * (1 + 1e-9), row_idx, col_idx, moments, targets - fitted
        )
        factors = factors * np.exp(step / max(1.0, np.abs(step).max()))
    raise ReconciliationError(
        f"The month factors did not settle in {_MAX_ITERATIONS} steps"
    )


def _compute_share_moments(
    cohorts: DataFrame, factors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sum ``nop * share_i * share_j`` over cohorts for each month pair, in sparse COO format."""
    factor_array = _to_array_literal(factors)
    factor_sum = aggregate(
        "months", lit(0.0), lambda acc, idx: acc + get(factor_array, idx)
    )
    pair_sums = (
        cohorts.select("months", (col("nop") / factor_sum**2).alias("scale"))
        .withColumn("one", explode("months"))
        .withColumn("other", explode("months"))
        .groupBy("one", "other")
        .agg(F.sum("scale"))
    )
    row_idx, col_idx, scale = (
        column.to_numpy() for column in pair_sums.toArrow().columns
    )
    return row_idx, col_idx, scale * factors[row_idx] * factors[col_idx]


def _solve_conjugate_gradient(
    diagonal: np.ndarray,
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    moments: np.ndarray,
    residual: np.ndarray,
) -> np.ndarray:
    """Solve (diagonal - moments) x = residual by conjugate gradients, without a dense matrix."""
    solution = np.zeros(len(residual))
    direction = residual / diagonal
    initial_norm_sq = norm_sq = residual @ direction
    for _ in range(2 * len(residual)):
        matvec = diagonal * direction - np.bincount(
            row_idx, moments * direction[col_idx]
        )
        step_size = norm_sq / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / diagonal)
        if norm_sq <= initial_norm_sq * 1e-12:
            break
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return solution


def _to_array_literal(factors: np.ndarray) -> Column:
    return from_json(lit(json.dumps(factors.tolist())), "array<double>")


def rm_seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's actual monthly policy counts alongside their seasonal baseline."""
    return fit_seasonal_baseline(scan_employee_months(spark, data_dir))

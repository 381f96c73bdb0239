"""Tests for model accuracy on held-out data and for leakage of future data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from coverledger.catalog import REPORTS
from coverledger.functions.periods import shift_month
from coverledger.plans.models import sql_spec
from coverledger.plans.models.payouts import estimate_payouts
from coverledger.plans.models.peer_groups import assign_peer_groups, compute_segment_mix
from coverledger.plans.models.premium_forecast import forecast_premium, publish_forecast
from coverledger.plans.models.renewal_scores import score_renewals
from coverledger.plans.models.seasonal_baseline import fit_seasonal_baseline
from coverledger.plans.models.segment_suggestions import suggest_segments
from coverledger.sources.tables import scan_table
from tests.support.builders import make_df, table, collect_sorted
from tests.support.comparison import run_sql

SEGMENTS = ("HEALTH", "LIFE", "MOTOR", "SME")
SHARES = [f"{segment.lower()}_share" for segment in SEGMENTS]
OCTOBER = date(2025, 10, 1)


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def assert_marginal_totals_match(fitted_pdf):
    for dimension in ("employee_code", "month_start"):
        totals = fitted_pdf.groupby(dimension)[["nop", "expected_nop"]].sum()
        np.testing.assert_allclose(totals.expected_nop, totals.nop, rtol=1e-3)


def test_forecast_outperforms_naive_baseline(spark, large_data_dir, output_dir):
    result = publish_forecast(
        scan_table(spark, large_data_dir, "policy_facts"), output_dir
    )
    assert result.figures()["forecast_error"] < 0.9 * result.figures()["naive_error"]
    assert result.table.where("forecast_premium < 0").isEmpty()


def test_renewal_propensity_meets_auc_threshold(spark, data_dir):
    scored_pdf = REPORTS["renewal_propensity"](spark, data_dir).toPandas()
    assert scored_pdf.propensity.between(0, 1).all()
    assert area_under_curve(scored_pdf.propensity, scored_pdf.renewed) >= 0.6


def test_payout_estimates_outperform_flat_rate_baseline(spark, data_dir):
    estimates_df = REPORTS["payout_estimate"](spark, data_dir)
    [error] = estimates_df.selectExpr(
        "sum(abs(estimated_payout - payout_amount))"
    ).first()
    assert (
        error <= 0.5 * run_sql(data_dir, sql_spec.FLAT_RATE_PAYOUT_ERROR)[0][0].as_py()
    )


def test_segment_suggestions_meet_accuracy_threshold(spark, data_dir):
    labelled_pdf = REPORTS["segment_inference"](spark, data_dir).dropna().toPandas()
    assert (labelled_pdf.known_segment == labelled_pdf.predicted_segment).mean() >= 0.85


def test_peer_groups_assign_branches_to_nearest_centroid(spark, data_dir):
    branches_pdf = REPORTS["branch_peer_groups"](spark, data_dir).toPandas()
    points = branches_pdf[SHARES].to_numpy()
    centroids = branches_pdf.groupby("peer_group")[SHARES].mean()
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), branches_pdf.peer_group]
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.55 * points.var(axis=0).sum() * len(points)


@pytest.mark.parametrize("mixes", [1, 3, 4])
def test_few_distinct_segment_mixes_get_one_peer_group_each(spark, mixes):
    segments = ["LIFE"] * 40 + ["SME", "MOTOR", "HEALTH"][: mixes - 1]
    rows = (
        {"d_branch": str(i), "segment": segment} for i, segment in enumerate(segments)
    )
    groups_df = assign_peer_groups(
        compute_segment_mix(table(spark, "policy_facts", *rows))
    )
    assert collect_sorted(groups_df.drop("d_branch").distinct(), "peer_group") == [
        (g,) for g in range(mixes)
    ]


def test_seasonal_baseline_matches_marginal_totals_and_has_rank_one(spark, data_dir):
    fitted_pdf = REPORTS["rm_seasonal_baseline"](spark, data_dir).toPandas()
    assert_marginal_totals_match(fitted_pdf)
    matrix = fitted_pdf.pivot(
        index="employee_code", columns="month_start", values="expected_nop"
    )
    assert np.linalg.matrix_rank(matrix.dropna().to_numpy(), tol=1e-8) == 1


def test_seasonal_baseline_handles_zeros_and_disconnected_months(spark):
    # All of A's policies fall in January, driving February's factor toward 0 relative to January's.
    sales = [
        ("A", 1, 9),
        ("A", 2, 0),
        ("B", 2, 1),
        ("B", 3, 0),
        ("C", 5, 4),
        ("D", 5, 0),
    ]
    rows = [
        (employee_code, date(2025, month, 1), nop)
        for employee_code, month, nop in sales
    ]
    monthly_df = make_df(
        spark, "employee_code string, month_start date, nop bigint", rows
    )
    assert_marginal_totals_match(fit_seasonal_baseline(monthly_df).toPandas())


def test_models_return_predictions_without_training_data(spark):
    holdout_row = {
        "start_date_a": "2025-11-01",
        "payin_amount": 100,
        "payout_amount": 60,
    }
    policies_df = table(spark, "policy_facts", holdout_row)
    assert collect_sorted(estimate_payouts(policies_df), "estimated_payout") == [(0.0,)]
    assert suggest_segments(policies_df).first().predicted_segment in SEGMENTS


def perturb_rows_from_date(rows, date_column, day, **changes):
    """Overwrite columns with the SQL expressions in `changes` for rows dated on or after `day`."""
    is_on_or_after = col(date_column) >= day
    return rows.withColumns(
        {
            name: when(is_on_or_after, expr(expression)).otherwise(col(name))
            for name, expression in changes.items()
        }
    )


def assert_same_predictions(left_df, right_df, join_keys, prediction_column):
    joined_df = left_df.join(
        right_df.withColumnRenamed(prediction_column, "again"), join_keys
    )
    left_values, right_values = zip(
        *joined_df.select(prediction_column, "again").collect(), strict=True
    )
    assert len(left_values) == left_df.count()
    assert left_values == pytest.approx(right_values)


@pytest.mark.parametrize(
    ("model", "day", "changes", "keys", "learned"),
    [
        (
            forecast_premium,
            OCTOBER,
            {"gross_premium": "gross_premium * 3", "d_branch": "'Head Office'"},
            ["d_branch", "month_start"],
            "forecast_premium",
        ),
        (
            score_renewals,
            date(2025, 8, 1),
            {"biz_type": "'R'", "segment": "'SME'", "gross_premium": "1e6"},
            ["policy_no", "expiry_date"],
            "propensity",
        ),
        (
            estimate_payouts,
            OCTOBER,
            {"payout_amount": "1"},
            "load_id",
            "estimated_payout",
        ),
        (
            suggest_segments,
            OCTOBER,
            {"segment": "'SME'"},
            "load_id",
            "predicted_segment",
        ),
    ],
)
def test_future_data_does_not_leak(
    spark, small_data_dir, model, day, changes, keys, learned
):
    policies_df = scan_table(spark, small_data_dir, "policy_facts")
    perturbed_df = perturb_rows_from_date(policies_df, "start_date_a", day, **changes)
    assert_same_predictions(model(policies_df), model(perturbed_df), keys, learned)


def test_outlier_label_does_not_override_majority_segment(spark):
    labelled_rows = [{"segment": "Motor"}] * 999 + [{"segment": "Health"}]
    suggestions_df = suggest_segments(
        table(spark, "policy_facts", *labelled_rows, {"segment": None})
    )
    assert collect_sorted(suggestions_df, "predicted_segment") == [("MOTOR",)]


def test_seasonal_baseline_handles_large_month_count(spark):
    months = [shift_month(date(1900, 1, 1), n) for n in range(2401)]
    rows = [(f"E{n // 2}", month, 1 + n % 3) for n, month in enumerate(months)]
    observed_df = make_df(
        spark, "employee_code string, month_start date, nop int", rows
    )
    ratios = [
        row.expected_nop / row.nop
        for row in fit_seasonal_baseline(observed_df).collect()
    ]
    assert ratios == pytest.approx([1] * 2401, 1e-3)

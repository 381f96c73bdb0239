"""Score expiring policies by renewal probability."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, when

from coverledger.functions.cells import stripped
from coverledger.functions.periods import Period
from coverledger.functions.policy_fields import is_personal_code
from coverledger.functions.segments import SEGMENTS, upper_segment
from coverledger.operators.filters import filter_not_null
from coverledger.plans.models.features import as_features, learn_probability, signed_log
from coverledger.plans.sales.renewals import RENEWAL_WINDOW_DAYS, build_policy_terms
from coverledger.sources.tables import scan_table

EXPIRY_PERIOD = Period(date(2025, 9, 1), date(2025, 10, 31))


def score_renewals(
    policies: DataFrame,
    known_before: date = date(2025, 8, 1),
    expiring: Period = EXPIRY_PERIOD,
) -> DataFrame:
    """Return the renewal probability and actual outcome of each term expiring in the period.

    Features and training labels use only rows that start before ``known_before``. The model is
    trained on terms whose renewal window had closed by that cutoff.
    """
    is_before_cutoff = col("start_date_a") < known_before
    rows = filter_not_null(policies, "start_date_a").withColumn(
        "segment", upper_segment(stripped("segment"))
    )
    cover_days = datediff("expiry_date", "start_date_a")
    feature_exprs = {
        **{segment: col("segment") == segment for segment in SEGMENTS},
        "was_renewal": col("biz_type") == "R",
        "has_agent": is_personal_code("ref_pos_code"),
        "is_short_cover": cover_days < 180,
        "premium": signed_log("gross_premium"),
    }
    features = as_features(
        {
            name: F.max(when(is_before_cutoff, expr))
            for name, expr in feature_exprs.items()
        }
    )

    max_training_expiry = known_before - timedelta(RENEWAL_WINDOW_DAYS + 1)
    training_terms = build_policy_terms(
        rows.filter(is_before_cutoff), *features, through=max_training_expiry
    )
    propensity = learn_probability(training_terms, feature_exprs, "renewed")

    was_known = bool_or(is_before_cutoff).alias("was_known")
    terms = build_policy_terms(
        rows, *features, was_known, since=expiring.start, through=expiring.end
    )
    return terms.filter("was_known").select(
        "policy_no", "expiry_date", propensity.alias("propensity"), "renewed"
    )


def renewal_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return renewal probabilities for September and October 2025 expiries, as of end of July."""
    return score_renewals(scan_table(spark, data_dir, "policy_facts"))

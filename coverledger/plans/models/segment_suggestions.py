"""Suggest segments for policies that lack one and are therefore excluded from the ranking."""

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    datediff,
    get,
    isnotnull,
    lit,
)

from coverledger.functions.cells import blank_to_null, stripped
from coverledger.functions.money import safe_divide
from coverledger.functions.segments import SEGMENTS, upper_segment
from coverledger.plans.models.features import (
    as_features,
    feature_vector,
    signed_log,
    tally_examples,
)
from coverledger.sources.tables import scan_table

# Lower than any real feature value, so the tree can split missing values off separately.
_UNKNOWN_SENTINEL = -1e6


def suggest_segments(
    policies: DataFrame, known_before: date = date(2025, 10, 1)
) -> DataFrame:
    """Predict one of the ranked segments for blank-segment rows and labelled holdout rows.

    A decision tree is trained on labelled rows that start before ``known_before``. Features cover
    only policy structure: premium, commission rates, cover periods and a first-instalment flag.
    """
    # Training rounds features to 0.1, so each is scaled to retain enough resolution.
    features = {
        "premium": signed_log(F.abs("gross_premium")) / 5,
        "payin_rate": safe_divide("payin_amount", "gross_premium") * 10,
        "payout_rate": safe_divide("payout_amount", "payin_amount") * 2,
        "cover": signed_log(datediff("expiry_date", "start_date_a")) / 2,
        "has_third_party_cover": isnotnull("tp_expiry_date"),
        "is_first_instalment": col("inst_no") == "1",
    }
    segment = col("known_segment")
    rows = policies.select(
        "load_id",
        "start_date_a",
        blank_to_null(upper_segment(stripped("segment"))).alias("known_segment"),
        *as_features(features, _UNKNOWN_SENTINEL),
    )
    is_labelled = segment.isin(*SEGMENTS)
    is_before_cutoff = coalesce(col("start_date_a") < known_before, lit(False))

    segment_names = lit(list(SEGMENTS))
    label = array_position(segment_names, segment) - 1
    training_rows = tally_examples(
        rows.filter(is_before_cutoff & is_labelled), features, label
    )
    scoring_rows = rows.filter((~is_before_cutoff & is_labelled) | segment.isNull())
    if training_rows.isEmpty():
        predictions = scoring_rows.withColumn("prediction", lit(0))
    else:
        tree = DecisionTreeClassifier(
            weightCol="weight",
            maxDepth=7,
            seed=0,
            rawPredictionCol="",
            probabilityCol="",
        )
        model = tree.fit(training_rows)
        predictions = model.transform(
            scoring_rows.select("*", feature_vector(features))
        )
    predicted_segment = get(segment_names, col("prediction").cast("int")).alias(
        "predicted_segment"
    )
    return predictions.select("load_id", "known_segment", predicted_segment)


def segment_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict segments for policies that lack one, and for the latest policies as a holdout set."""
    return suggest_segments(scan_table(spark, data_dir, "policy_facts"))

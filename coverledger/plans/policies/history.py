"""Version history of policy amounts (SCD Type 2), derived from re-sent exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, equal_null, struct, to_date

from coverledger.functions.cells import is_missing, parse_amount
from coverledger.operators import windows
from coverledger.plans.policies import rules
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize


def build_version_history(exports: DataFrame) -> DataFrame:
    """Collapse each policy's consecutive rows with equal amounts into versions with validity dates.

    Reverting to earlier amounts starts a new version. Rows with a missing case number or an invalid
    amount are ignored. The row count per key is unbounded, so a sliced window is used to handle skew.
    """
    submissions = exports.filter(~is_missing("c_no") & ~rules.has_bad_amount()).select(
        rules.policy_key().alias("pk"),
        "received_at",
        "row_id",
        struct(
            *(parse_amount(name).alias(name) for name in rules.AMOUNT_COLUMNS)
        ).alias("amounts"),
    )
    arrival_window = windows.SlicedWindow(["pk"], ["received_at", "row_id"])
    # Slicing scans its input twice, so materialize it to parse the strings only once.
    with_previous = arrival_window.apply_to_slices(
        arrival_window.slice(materialize(submissions)),
        sending_no=windows.row_number(),
        sendings=windows.group_size(),
        amounts_before=windows.previous("amounts"),
    )
    changes = with_previous.filter(~equal_null("amounts", "amounts_before")).drop(
        "amounts_before"
    )
    versions = arrival_window.apply_to_slices(
        changes,
        version_no=windows.row_number(),
        successor=windows.following(struct("sending_no", "received_at")),
    )
    next_submission_no = coalesce("successor.sending_no", col("sendings") + 1)
    return versions.select(
        "pk",
        col("version_no").cast("int"),
        "row_id",
        "amounts.*",
        to_date("received_at").alias("valid_from"),
        to_date("successor.received_at").alias("valid_to"),
        (next_submission_no - col("sending_no")).alias("times_sent"),
    )


def policy_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each policy's amounts, ignoring unchanged re-sends."""
    return build_version_history(scan_table(spark, data_dir, "policy_exports"))

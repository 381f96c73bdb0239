"""Rules for validating and parsing raw policy rows, and for adding and stripping load markers.

Staged exports, workbooks and streams all share these functions. Except for the control totals,
they are projections that pass other columns through unchanged.
"""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from coverledger.functions.cells import (
    blank_to_null,
    fill_blank,
    is_bad_amount,
    parse_amount,
    parse_date,
    strict_amount,
)
from coverledger.functions.money import row_retention, sum_or_zero
from coverledger.functions.periods import month_label
from coverledger.functions.policy_fields import (
    add_load_marker,
    composite_key,
    normalize_id,
    null_placeholders,
    recode_direct,
    stamp_load_date,
    stringify_id,
    strip_load_marker,
    zero_nop,
)
from coverledger.operators.schema import convert_columns, require_columns

AMOUNT_COLUMNS = ("gross_premium", "payin_amount", "payout_amount")
DATE_COLUMNS = ("start_date", "expiry_date", "tp_expiry_date")
CODE_COLUMNS = ("rm_code", "ref_pos_code")
REQUIRED_COLUMNS = (
    "c_no",
    "inst_no",
    "policy_no",
    *DATE_COLUMNS,
    *AMOUNT_COLUMNS,
    "nop",
)
DERIVED_COLUMNS = ("pk", "retention", "entry_date_db")
# Preparation adds a load marker to seven columns. Cleaning strips six: policy_no keeps its marker.
STRIP_MARKER_COLUMNS = ("c_no", "inst_no", "pk", *DATE_COLUMNS)
ADD_MARKER_COLUMNS = (*STRIP_MARKER_COLUMNS, "policy_no")
CONTROL_TOTALS = {
    "total_premium": "gross_premium",
    "total_payin": "payin_amount",
    "total_payout": "payout_amount",
    "total_retention": "retention",
}

# Load date for the standard reports, fixed to keep them reproducible.
DEFAULT_LOAD_DATE = date(2026, 3, 1)

# Workbook columns retained in the policy table in addition to the required ones.
OPTIONAL_COLUMNS = (
    "d_region",
    "d_branch",
    "emp_id",
    "rm_code",
    "rm_name",
    "ref_pos_code",
    "biz_type",
    "segment",
    "pincode",
    "remarks",
)


def has_bad_amount() -> Column:
    """Check whether any of a raw row's three amounts is present but not numeric."""
    return reduce(or_, map(is_bad_amount, AMOUNT_COLUMNS))


def policy_key() -> Column:
    """Build a raw row's composite key from its normalized case number and instalment number."""
    return composite_key(normalize_id("c_no"), stringify_id("inst_no"))


def parse_policies(raw: DataFrame, load_date: date | None = None) -> DataFrame:
    """Normalize IDs, parse dates and amounts, and add ``DERIVED_COLUMNS``.

    An invalid amount fails the query, so such rows must be filtered out first.
    """
    normalized = require_columns(raw, REQUIRED_COLUMNS).withColumns(
        {
            "c_no": normalize_id("c_no"),
            "inst_no": stringify_id("inst_no"),
            "policy_no": stringify_id("policy_no"),
            "nop": zero_nop("nop"),
        }
    )
    typed = convert_columns(
        convert_columns(normalized, DATE_COLUMNS, parse_date),
        AMOUNT_COLUMNS,
        strict_amount,
    )
    return typed.withColumns(
        {
            "pk": composite_key("c_no", "inst_no"),
            "retention": row_retention(),
            "entry_date_db": stamp_load_date(load_date),
        }
    )


def prepare_policies(raw: DataFrame, load_date: date | None = None) -> DataFrame:
    """Parse rows for bulk loading, formatting IDs and dates as non-null strings with load markers."""
    marker_exprs = {
        name: add_load_marker(fill_blank(name)) for name in ADD_MARKER_COLUMNS
    }
    return parse_policies(raw, load_date).withColumns(
        {**marker_exprs, "entry_date_db": fill_blank("entry_date_db")}
    )


def clean_policies(df: DataFrame) -> DataFrame:
    """Strip load markers, recode direct sales and replace placeholder dates with null.

    Missing columns are skipped, and values that are empty after cleaning become null.
    """
    cleanup_exprs = {
        name: blank_to_null(strip_load_marker(name)) for name in STRIP_MARKER_COLUMNS
    }
    cleanup_exprs["tp_expiry_date"] = null_placeholders(
        strip_load_marker("tp_expiry_date")
    )
    cleanup_exprs |= {name: recode_direct(name) for name in CODE_COLUMNS}
    return df.withColumns(
        {name: cleanup_exprs[name] for name in df.columns if name in cleanup_exprs}
    )


def build_reporting_rows(raw: DataFrame, load_date: date | None = None) -> DataFrame:
    """Parse and clean rows for the reporting table, skipping the intermediate load-marker file."""
    parsed = parse_policies(raw, load_date).withColumnRenamed(
        "start_date", "start_date_a"
    )
    return parsed.withColumns(
        {
            **{
                name: blank_to_null(name)
                for name in ("c_no", "inst_no", "pk", "policy_no")
            },
            **{
                name: recode_direct(name)
                for name in CODE_COLUMNS
                if name in raw.columns
            },
            "month_period": month_label("start_date_a"),
        }
    )


def compute_control_totals(raw: DataFrame, file_column: str) -> DataFrame:
    """Compute each file's status (``ok`` or ``failed``), row counts and, if valid, control totals."""
    parsed = raw.select(
        file_column,
        when(has_bad_amount(), col("source_row")).alias("bad_row"),
        *(parse_amount(name).alias(name) for name in AMOUNT_COLUMNS),
    ).withColumn("retention", row_retention())
    is_valid = count("bad_row") == 0
    return parsed.groupBy(file_column).agg(
        when(is_valid, "ok").otherwise("failed").alias("status"),
        count("*").alias("records"),
        count("bad_row").alias("bad_rows"),
        F.min("bad_row").alias("first_bad_row"),
        *(
            when(is_valid, sum_or_zero(source)).alias(name)
            for name, source in CONTROL_TOTALS.items()
        ),
    )

"""Row filters. All predicates except the agent check are pushed down to the Parquet scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coverledger.functions.periods import Period
from coverledger.functions.policy_fields import is_personal_code

# The business types that count as sales: new business and renewals.
SALE_TYPES = ("N", "R")


def filter_date_range(df: DataFrame, column: str, period: Period) -> DataFrame:
    """Keep rows whose date falls within the period, inclusive of both bounds."""
    return df.filter(col(column).between(period.start, period.end))


def filter_biz_type(df: DataFrame, biz_types: Sequence[str] = SALE_TYPES) -> DataFrame:
    """Keep rows that exactly match one of the business types (sales by default)."""
    return df.filter(col("biz_type").isin(*biz_types))


def filter_branch(df: DataFrame, branch: str | None) -> DataFrame:
    """Keep rows for the given branch; ``None`` selects rows with a null branch."""
    return df.filter(col("d_branch").eqNullSafe(branch))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given columns are non-null. Unlike ``dropna``, this is pushed down."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def filter_sales_not_null(policies: DataFrame, *columns: str) -> DataFrame:
    """Keep sales where all given columns are non-null."""
    return filter_not_null(filter_biz_type(policies), *columns)


def filter_agent_sales_not_null(policies: DataFrame, *columns: str) -> DataFrame:
    """Keep agent sales where all given columns are non-null."""
    return filter_sales_not_null(policies, "ref_pos_code", *columns).filter(
        is_personal_code("ref_pos_code")
    )

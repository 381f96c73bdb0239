"""Monetary types and aggregations. Decimals keep totals independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from coverledger.functions.columns import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"


def total(amount: ColumnOrName) -> Column:
    """Sum the amounts in a group; return null if all are null."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum the amounts in a group; return 0 if there are no non-null values."""
    return null_to_zero(F.sum(amount)).cast(TOTAL_TYPE)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def add_known(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Add two partial sums with SQL ``sum`` semantics: null only if both are null."""
    return coalesce(as_column(left) + as_column(right), left, right)


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide as doubles; return null if the divisor is 0 or null."""
    return try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def row_retention(
    payin: ColumnOrName = "payin_amount", payout: ColumnOrName = "payout_amount"
) -> Column:
    """Return a row's retained commission (pay-in minus pay-out), or null if either is null."""
    return (as_column(payin) - as_column(payout)).cast(AMOUNT_TYPE)


def net_commission(
    payin: ColumnOrName = "payin_amount", payout: ColumnOrName = "payout_amount"
) -> Column:
    """Return pay-in minus pay-out, treating nulls as 0.

    Unlike ``row_retention``, this sums to total pay-in minus total pay-out even when some rows
    have only one of the two amounts.
    """
    return null_to_zero(payin) - null_to_zero(payout)

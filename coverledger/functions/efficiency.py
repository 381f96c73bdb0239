"""Efficiency ratio (retention per unit of salary) and band classification."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import rint, when

from coverledger.functions.columns import ColumnOrName
from coverledger.functions.money import null_to_zero, safe_divide

BANDS = ("poor", "average", "good")


@dataclass(frozen=True)
class BandLimits:
    """Thresholds that separate the efficiency bands."""

    poor_up_to: float = 0.0
    good_above: float = 1.99


DEFAULT_THRESHOLDS = BandLimits()


def efficiency_ratio(retention: ColumnOrName, salary: ColumnOrName) -> Column:
    """Return retention / salary, rounded half-even to two decimals; 0 if salary is 0 or null."""
    # A small negative ratio rounds to -0.0; adding 0.0 normalizes it to 0.0.
    return rint(null_to_zero(safe_divide(retention, salary)) * 100) / 100 + 0.0


def efficiency_band(
    efficiency: ColumnOrName, thresholds: BandLimits = DEFAULT_THRESHOLDS
) -> Column:
    """Classify efficiency as ``poor``, ``average`` or ``good``, treating null as 0."""
    poor, average, good = BANDS
    value = null_to_zero(efficiency)
    return (
        when(value <= thresholds.poor_up_to, poor)
        .when(value > thresholds.good_above, good)
        .otherwise(average)
    )

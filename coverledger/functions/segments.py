"""Segments (lines of business) and their weights in the branch ranking."""

from collections.abc import Iterable, Mapping
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at, upper

from coverledger.functions.columns import ColumnOrName, as_column
from coverledger.functions.money import TOTAL_TYPE, null_to_zero

Weights = Mapping[str, int | Decimal]

# Default weights for the ranked segments, in report order.
SEGMENT_WEIGHTS: Weights = {"HEALTH": 4, "LIFE": 2, "MOTOR": 1, "SME": 2}
SEGMENTS = tuple(SEGMENT_WEIGHTS)


def upper_segment(segment: ColumnOrName = "segment") -> Column:
    """Uppercase the segment name. It is not trimmed, so a padded name is a distinct segment."""
    return upper(segment)


def segment_weight(segment: ColumnOrName, weights: Weights = SEGMENT_WEIGHTS) -> Column:
    """Look up a segment's weight (case-insensitive), defaulting to 0."""
    weight_map = create_map(*(lit(item) for pair in weights.items() for item in pair))
    return null_to_zero(try_element_at(weight_map, upper_segment(segment)))


def weight_segments(
    amounts: Mapping[str, ColumnOrName], weights: Weights = SEGMENT_WEIGHTS
) -> dict[str, Column]:
    """Multiply each segment's amount by its weight."""
    return {
        segment: (as_column(amounts[segment]) * lit(weight)).cast(TOTAL_TYPE)
        for segment, weight in weights.items()
    }


def weighted_total(weighted_amounts: Iterable[ColumnOrName]) -> Column:
    """Sum the weighted amounts. The result is not normalized by the sum of the weights."""
    return reduce(add, map(as_column, weighted_amounts)).cast(TOTAL_TYPE)

"""Resolve conflicting attribute values across rows with the same key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

UNKNOWN = "Unknown"


def attribute_votes(
    df: DataFrame, key: str, attributes: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return ``row_count`` and each attribute's mode and ``<name>_variants`` count per key.

    The mode is the most frequent non-null value, or ``Unknown`` if there is none. Ties resolve to
    the smallest value. ``weight_col`` holds the number of rows each input row represents. Counts
    are pre-aggregated by key and value, so no task holds all the values of a key.
    """
    frequency = F.sum(weight_col) if weight_col else count("*")
    values = array(*(col(name).cast("string") for name in attributes))
    value_counts = (
        df.select(
            key,
            *([weight_col] if weight_col else []),
            posexplode(values).alias("_on", "_value"),
        )
        .groupBy(key, "_on", "_value")
        .agg(frequency.alias("_votes"))
    )

    agg_exprs = [F.sum(when(col("_on") == 0, col("_votes"))).alias("row_count")]
    sort_key = struct(-col("_votes"), "_value")
    for position, name in enumerate(attributes):
        is_candidate = (col("_on") == position) & isnotnull("_value")
        mode = F.min(when(is_candidate, sort_key))["_value"]
        agg_exprs.append(coalesce(mode, lit(UNKNOWN)).alias(name))
        agg_exprs.append(count_if(is_candidate).alias(f"{name}_variants"))
    return value_counts.groupBy(key).agg(*agg_exprs)


def modal_attributes(
    df: DataFrame, key: str, attributes: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return the most frequent value per key, computed independently for each attribute."""
    return attribute_votes(df, key, attributes, weight_col).select(key, *attributes)

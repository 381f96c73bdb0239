"""Deduplicate rows by key.

These operators use aggregations instead of windows to benefit from map-side partial aggregation:
even a hot key with a third of all rows shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, max_by, min_by, struct

from coverledger.functions.columns import quoted


def duplicate_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return keys that occur more than once, with their counts and any extra aggregates."""
    row_count = count("*")
    return (
        df.groupBy(*keys)
        .agg(
            row_count.alias("row_count"),
            (row_count - 1).alias("surplus_rows"),
            *extra_aggs
        )
        .filter(col("row_count") > 1)
    )


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key in ascending order, with any extra per-key aggregates."""
    return _one_row_per_key(df, keys, order_by, min_by, extra_aggs)


def dedup_keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key in ascending order, with nulls sorted first."""
    return _one_row_per_key(df, keys, order_by, max_by, extra_aggs)


def _one_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    payload = struct(*(quoted(name) for name in df.columns if name not in keys))
    deduped = df.groupBy(*keys).agg(
        agg_fn(payload, struct(*order_by)).alias("_row"), *extra_aggs
    )
    return deduped.select(
        *("_row.*" if name == "_row" else name for name in deduped.columns)
    )

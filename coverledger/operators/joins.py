"""Null-safe equi-joins with skew handling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from coverledger.functions.columns import quoted
from coverledger.operators.sizing import fits_broadcast, shuffle_partitions

# Every key with at least this fraction of rows is salted, up to 1 / HOT_KEY_FRACTION keys in total.
HOT_KEY_FRACTION = 0.005

_SALT = "_salt"


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on identically named keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_in: DataFrame | None = None,
) -> DataFrame:
    """Apply ``join_on`` to a potentially skewed DataFrame and a lookup with few rows per key.

    The lookup is broadcast if it fits the session's broadcast threshold. Otherwise, one scan of
    the key columns detects hot keys. Their rows are salted across all shuffle partitions, and only
    their lookup rows are replicated. ``keys_in`` provides a cheaper DataFrame for that scan, such
    as the input to an earlier join.
    """
    if fits_broadcast(lookup):
        return join_on(df, broadcast(lookup), keys, how)

    is_hot = _is_hot_key(df if keys_in is None else keys_in, keys)
    num_salts = when(is_hot, shuffle_partitions(df)).otherwise(1)
    # Use a deterministic salt so that a retried task sends each row to the same partition.
    salted = df.withColumn(_SALT, pmod(F.hash(*map(quoted, df.columns)), num_salts))
    replicated_lookup = lookup.withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return join_on(salted, replicated_lookup, [*keys, _SALT], how).drop(_SALT)


def _is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    key_hash = xxhash64(*keys)
    hot_hashes = (
        df.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_FRACTION).first()[0]
    )
    return key_hash.isin(hot_hashes)

"""Helpers for passing input rows through an operator, regardless of their schema or ids."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from coverledger.functions.columns import ColumnOrName, as_column
from coverledger.llm.expressions import record
from coverledger.operators.joins import join_on
from coverledger.operators.windows import SlicedWindow, row_number
from coverledger.storage import materialize


def pack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with extra columns."""
    return df.select(
        struct("*").alias("row"), *(v.alias(name) for name, v in extra_columns.items())
    )


def unpack_rows(packed_df: DataFrame, **results: ColumnOrName) -> DataFrame:
    """Expand the ``row`` struct and add the results, replacing any columns of the same name."""
    existing_names = {name.lower() for name in packed_df.schema["row"].dataType.names}
    temp_name = "results"
    while temp_name in existing_names:
        temp_name += "_"
    results_struct = record(
        **{name: as_column(value) for name, value in results.items()}
    )
    return (
        packed_df.select("row.*", results_struct.alias(temp_name))
        .withColumns({name: col(temp_name)[name] for name in results})
        .drop(temp_name)
    )


def content_hash() -> Column:
    """Hash the ``row`` struct, for use as a tiebreaker between rows with the same id."""
    return xxhash64(col("row").cast("string"))


def number_rows(
    packed_df: DataFrame, partition_by: list[str], order_by: list[Column], name: str
) -> DataFrame:
    """Add zero-based row numbers per group, balancing tasks even when rows are identical."""
    unique_df = materialize(
        packed_df.withColumn("arrival", monotonically_increasing_id())
    )
    numbered_df = SlicedWindow(partition_by, [*order_by, "arrival"]).apply(
        unique_df, **{name: row_number()}
    )
    return numbered_df.withColumn(name, col(name) - 1).drop("arrival")


@dataclass(frozen=True)
class KeyedRows:
    """Packed rows with a unique integer ``key`` that preserves id order.

    Operators work on keys and a few narrow columns, and join the wide rows back only at the end.
    """

    rows: DataFrame
    id_column: str
    ids_are_keys: bool

    @classmethod
    def of(cls, df: DataFrame, id_column: str = "doc_id") -> Self:
        """Key by id if unique, non-null and integral; otherwise materialize with surrogate keys."""
        if isinstance(df.select(id_column).schema[0].dataType, IntegralType):
            row_count, distinct_id_count = df.agg(
                count("*"), count_distinct(id_column)
            ).first()
            if row_count == distinct_id_count:
                return cls(
                    pack_rows(df, key=col(id_column).cast("long")), id_column, True
                )
        original_id = col("row")[id_column]
        order_by = [original_id.isNull(), original_id, content_hash()]
        return cls(number_rows(pack_rows(df), [], order_by, "key"), id_column, False)

    def select(self, *names: str) -> DataFrame:
        """Select ``key`` and the named input columns."""
        return self.rows.select(
            "key", *(col("row")[name].alias(name) for name in names)
        )

    def attach(
        self, found: DataFrame, how: str = "left", **results: ColumnOrName
    ) -> DataFrame:
        """Join the input rows to ``found`` on ``key`` and add the result columns."""
        return unpack_rows(self.rows.join(found, "key", how), **results)

    def with_id(self, df: DataFrame, key_column: str, name: str) -> DataFrame:
        """Look up the original id for each key in ``key_column`` and add it as ``name``."""
        if self.ids_are_keys:
            return df.withColumn(name, col(key_column))
        return join_on(
            df, self.select(self.id_column).toDF(key_column, name), [key_column], "left"
        )

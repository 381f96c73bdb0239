"""Schema validation and column transformations.

Column names are matched case-sensitively even though Spark is case-insensitive, because
``Branch_name`` and ``branch_name`` are different columns in the source sheets.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, transform
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from coverledger.errors import InputError
from coverledger.functions.columns import quoted


def missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the given column names that are missing from the DataFrame."""
    existing = set(df.columns)
    return [name for name in columns if name not in existing]


def require_columns(
    df: DataFrame, columns: Iterable[str], table: str = "The input"
) -> DataFrame:
    """Return ``df``, or raise an error listing all missing columns. Triggers no Spark job."""
    if missing := missing_columns(df, columns):
        raise InputError(f"{table} lacks required columns: {', '.join(missing)}")
    return df


def count_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with ``row_count`` and the non-null count of each given column."""
    non_null_counts = (F.count(quoted(name)).alias(name) for name in columns)
    return df.agg(F.count("*").alias("row_count"), *non_null_counts)


def validate_content(df: DataFrame, columns: Sequence[str]) -> int:
    """Return the row count, raising if the input is empty or any given column is entirely null."""
    row_count, *non_null_counts = count_non_null(df, columns).first()
    if row_count == 0:
        raise InputError("The input has no rows")
    if null_columns := [
        name for name, count in zip(columns, non_null_counts, strict=True) if count == 0
    ]:
        raise InputError(
            f"The input has no values at all in: {', '.join(null_columns)}"
        )
    return row_count


def rename_headers(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all mapped columns in one step so that renames do not cascade."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def unmapped_headers(df: DataFrame, mapping: Mapping[str, str]) -> list[str]:
    """Return the column names that have no entry in the mapping."""
    return [name for name in df.columns if name not in mapping]


def convert_columns(
    df: DataFrame, columns: Sequence[str], convert: Callable[[Column], Column]
) -> DataFrame:
    """Apply one conversion to several columns of the same type.

    The expression is planned once and mapped over the columns. Repeating a cell parser for each of
    many columns would make the generated code too large for the JVM to compile.
    """
    if not columns:
        return df
    converted = df.withColumn("_converted", transform(array(*columns), convert))
    unpacked = {
        name: expr(f"_converted[{index}]") for index, name in enumerate(columns)
    }
    return converted.withColumns(unpacked).drop("_converted")


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, cast and order columns to match the target schema.

    Extra columns are dropped, and duplicate names resolve to the first occurrence. Missing columns
    default to an empty string, 0 or null depending on their type.
    """
    source_names = df.columns
    positional_df = df.toDF(*(f"_{position}" for position in range(len(source_names))))
    columns = []
    for field in schema:
        if field.name in source_names:
            value = col(f"_{source_names.index(field.name)}")
        else:
            value = lit(_default_for(field.dataType))
        columns.append(value.cast(field.dataType).alias(field.name))
    return positional_df.select(*columns)


def _default_for(data_type: DataType) -> str | int | None:
    if isinstance(data_type, StringType):
        return ""
    return 0 if isinstance(data_type, NumericType) else None

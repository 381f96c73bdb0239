"""Map cell arrays to named columns using each file's own header.

Header matching is exact, and the first occurrence of a duplicate header is used. Missing headers
and cells are read as null.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    get,
    isnull,
    lit,
    transform,
    when,
)

from coverledger.functions.columns import ColumnOrName
from coverledger.operators.joins import join_lookup
from coverledger.operators.sizing import use_all_cores


def filter_header_rows(df: DataFrame) -> DataFrame:
    """Return the header row (row 1) of each file."""
    return df.filter(col("source_row") == 1)


def data_rows(df: DataFrame) -> DataFrame:
    """Return the rows after the header."""
    return df.filter(col("source_row") > 1)


def find_missing_headers(header: ColumnOrName, required: Iterable[str]) -> Column:
    """Return the required names that are missing from the header."""
    return array_except(lit(list(required)), header)


def find_unknown_headers(header: ColumnOrName, known: Iterable[str]) -> Column:
    """Return the non-empty header names that are not in ``known``, including duplicates."""
    return F.filter(header, lambda name: ~name.isin(*known))


def extract_columns(
    file_rows: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Add a string column for each entry in ``column_mapping`` (header to column name)."""
    return _extract_by_position(
        file_rows.withColumn("_positions", _positions("header", column_mapping)),
        column_mapping,
    )


def extract_staged_columns(
    sheets: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Like ``extract_columns``, for data rows of staged sheets, whose header is a regular row."""
    positions = _positions("cells", column_mapping).alias("_positions")
    positions_df = filter_header_rows(sheets).select("file_id", positions)
    data_df = use_all_cores(data_rows(sheets), "file_id", "source_row")
    return _extract_by_position(
        join_lookup(data_df, positions_df, ["file_id"]), column_mapping
    ).drop("cells")


def to_staged_sheets(file_rows: DataFrame) -> DataFrame:
    """Convert the rows of readable files to the ``expense_sheets`` schema."""
    return file_rows.filter(isnull("error")).select(
        "file_id",
        "source_row",
        "received_at",
        coalesce("cells", "header").alias("cells"),
    )


def update_cells(
    file_rows: DataFrame, columns: Sequence[str], add_absent: bool
) -> DataFrame:
    """Write column values back into ``cells`` by header name, leaving other cells unchanged.

    Columns missing from a file's header are appended if ``add_absent`` is set, otherwise skipped.
    """
    if add_absent:
        file_rows = file_rows.withColumn(
            "header", concat("header", find_missing_headers("header", columns))
        )

    def get_updated_cell(_: Column, position: Column) -> Column:
        value_index = array_position("_positions", position).cast("int")
        return when(value_index > 0, element_at("_values", value_index)).otherwise(
            get("cells", position)
        )

    values = array(*(col(name).cast("string") for name in columns))
    return (
        file_rows.withColumns(
            {"_positions": _positions("header", columns), "_values": values}
        )
        .withColumn("cells", transform("header", get_updated_cell))
        .drop("_positions", "_values")
    )


def _positions(header: ColumnOrName, names: Iterable[str]) -> Column:
    """Return the zero-based index of each name in the header, or -1 if it is missing."""
    return transform(
        lit(list(names)), lambda name: array_position(header, name).cast("int") - 1
    )


def _extract_by_position(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    column_exprs = {
        name: expr(f"get(cells, get(_positions, {index}))")
        for index, name in enumerate(column_mapping.values())
    }
    return df.withColumns(column_exprs).drop("_positions")

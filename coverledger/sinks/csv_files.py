"""Writers for load-ready CSV: UTF-8 with a header, quotes escaped by doubling, and no trimming."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
    when,
    zip_with,
)

from coverledger import storage
from coverledger.functions.cells import blank_to_null
from coverledger.functions.names import hex_digest, file_stem, sanitize_path_element
from coverledger.operators.file_status import OK
from coverledger.operators.sizing import fits_one_task, use_all_cores
from coverledger.sinks.folders import sink_partitioned, sink_partitioned_lines
from coverledger.sources.tables import CSV_OPTIONS, scan_csv

# Each source file is written to output_name=<name>/source_digest=<digest>/. The digest prevents
# collisions between files that have the same name in different directories.
_SOURCE_PARTITION_COLUMNS = ("output_name", "source_digest")
_CSV_OUTPUT_OPTIONS = {**CSV_OPTIONS, "lineSep": "\n", "emptyValue": ""}


def sink_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV and return the rows read back, in which empty strings become null.

    Column names may differ only by case, because columns are read back by position.
    """
    df.write.options(**_CSV_OUTPUT_OPTIONS).csv(path)
    return read_back_csv(df, path)


def read_back_csv(reference_df: DataFrame, path: str) -> DataFrame:
    """Recursively read the CSV files under ``path`` using the schema of ``reference_df``."""
    schema = reference_df.schema
    if len({name.lower() for name in reference_df.columns}) < len(reference_df.columns):
        schema = reference_df.toDF(
            *(f"_{index}" for index in range(len(reference_df.columns)))
        ).schema
    # An explicit line separator keeps the parser from normalizing line breaks inside values.
    written_df = scan_csv(
        reference_df.sparkSession, path, schema, lineSep="\n", recursiveFileLookup=True
    )
    return written_df.toDF(*reference_df.columns)


def sink_per_source(
    df: DataFrame, path: str, source_column: str, output_name: Column
) -> None:
    """Write CSV partitioned by ``source_column``, with one part file per task and source.

    Cluster the rows by ``source_column`` first to reduce the number of part files.
    """
    output_df = _with_partition_columns(df, path, source_column, output_name)
    sink_partitioned(
        output_df, path, _SOURCE_PARTITION_COLUMNS, "csv", **_CSV_OUTPUT_OPTIONS
    )


def sink_file_rows(decoded_df: DataFrame, path: str, output_name: Column) -> None:
    """Write each decoded file as one CSV file, preserving its header and row order.

    The files don't share a schema, so rows are formatted as CSV here and written as text, in a
    single job regardless of column counts. Each file is written by one task, but its size is
    bounded because it was decoded from a single value of at most 2 GB.
    """
    repartition = use_all_cores if fits_one_task(decoded_df) else DataFrame.repartition
    values = when(col("source_row") == 1, col("header")).otherwise(col("cells"))
    lines_df = _with_partition_columns(decoded_df, path, "file_id", output_name).select(
        *_SOURCE_PARTITION_COLUMNS,
        "source_row",
        _format_csv_line(values, col("header")).alias("line"),
    )
    sorted_df = repartition(lines_df, *_SOURCE_PARTITION_COLUMNS).sortWithinPartitions(
        *_SOURCE_PARTITION_COLUMNS, "source_row"
    )
    sink_partitioned_lines(
        sorted_df.drop("source_row"), path, _SOURCE_PARTITION_COLUMNS
    )


def sanitize_output_name(spark: SparkSession, path: str, output_name: Column) -> Column:
    """Sanitize an output name for use in a partition directory name under ``path``."""
    ascii_only = storage.needs_ascii_names(spark, path)
    return sanitize_path_element(
        output_name, ascii_only, reserved=len(f"{_SOURCE_PARTITION_COLUMNS[0]}=")
    )


def with_output_names(
    status_df: DataFrame, path: str, output_name: Column
) -> DataFrame:
    """Add the sanitized ``output_name`` for files with status OK; it is null for the others."""
    sanitized_name = sanitize_output_name(status_df.sparkSession, path, output_name)
    return status_df.withColumn(
        "output_name", when(col("status") == OK, sanitized_name)
    )


def source_stem(path_column: str) -> Column:
    """Return the path's ``output_name`` partition value, falling back to the file name stem."""
    partition_value = regexp_extract(
        path_column,
        rf"{_SOURCE_PARTITION_COLUMNS[0]}=([^/]+)/{_SOURCE_PARTITION_COLUMNS[1]}=",
        1,
    )
    unescaped = try_url_decode(replace(partition_value, lit("+"), lit("%2B")))
    return coalesce(blank_to_null(unescaped), file_stem(path_column))


def _format_csv_line(values: Column, header: Column) -> Column:
    """Format the values as a CSV record, padded to the width of the header."""

    def escape_field(value: Column, _: Column) -> Column:
        quoted_value = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike('[",\r\n]'), quoted_value).otherwise(value)

    line = array_join(zip_with(values, header, escape_field), ",", null_replacement="")
    # Quote a single empty field so that the record isn't mistaken for a blank line.
    return regexp_replace(line, r"\A\z", '""')


def _with_partition_columns(
    df: DataFrame, path: str, source_column: str, output_name: Column
) -> DataFrame:
    partition_values = (
        sanitize_output_name(df.sparkSession, path, output_name),
        hex_digest(source_column),
    )
    return df.withColumns(
        dict(zip(_SOURCE_PARTITION_COLUMNS, partition_values, strict=True))
    )

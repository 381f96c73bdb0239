"""Partitioned writes for high-cardinality keys, such as input file or branch.

On a mounted file system, Hadoop without its native library spawns a ``chmod`` process for every
file, checksum and directory, and the commit then moves the directories one by one. That takes far
longer than writing a small file, so tasks write their files directly, using the ``partitionBy``
layout. All other file systems use Spark's writer.

Files become visible as their tasks finish. To publish atomically, write them into a ``Version``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_csv

from coverledger import storage
from coverledger.errors import JobError
from coverledger.functions.columns import quoted
from coverledger.sinks import part_files

# Pickle the writer module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(part_files)

# Arrow and Spark store these types the same way. Any other type falls back to Spark's writer.
_PRIMITIVE_TYPES = {
    *("boolean", "byte", "short", "integer", "long", "float", "double", "decimal"),
    *("string", "date", "timestamp", "timestamp_ntz"),
}


def sink_partitioned(
    rows: DataFrame, path: str, keys: Sequence[str], file_format: str, **options: object
) -> None:
    """Write rows as Parquet or as CSV with a header, partitioned by the string columns ``keys``."""
    data_columns = [name for name in rows.columns if name not in keys]
    row_struct = struct(*map(quoted, data_columns))
    all_primitive = all(
        field.dataType.typeName() in _PRIMITIVE_TYPES for field in rows.schema
    )
    if not (all_primitive and storage.is_mounted(rows.sparkSession, path)):
        rows.write.save(path, file_format, partitionBy=list(keys), **options)
    elif file_format == "parquet":
        sorted_df = rows.sortWithinPartitions(*keys).select(
            *keys, row_struct.alias("row")
        )
        _write_partitions(
            sorted_df, path, keys, ".snappy.parquet", part_files.as_parquet
        )
    else:
        header = to_csv(struct(*map(lit, data_columns)), options)
        line = to_csv(row_struct, options)
        lines_df = rows.sortWithinPartitions(*keys).select(
            *keys,
            header.cast("binary").alias("heading"),
            line.cast("binary").alias("line"),
        )
        _write_partitions(lines_df, path, keys, ".csv", part_files.as_lines)


def sink_partitioned_lines(lines_df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write the preformatted CSV ``line`` column, partitioned by the string columns ``keys``.

    Rows must already be sorted by ``keys`` within each Spark partition.
    """
    spark = lines_df.sparkSession
    if storage.is_mounted(spark, path):
        binary_df = lines_df.select(*keys, col("line").cast("binary"))
        _write_partitions(binary_df, path, keys, ".csv", part_files.as_lines)
    else:
        lines_df.write.partitionBy(*keys).text(path, lineSep="\n")
        output_glob = storage.escape_glob(path) + "/*" * (len(keys) + 1)
        storage.change_extension(spark, output_glob, ".txt", ".csv")


def _write_partitions(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    extension: str,
    encode: part_files.Encoder,
) -> None:
    spark = rows.sparkSession
    if storage.exists(spark, path):
        raise JobError(f"The output {path} already exists")
    storage.make_folder(spark, path)
    root = storage.absolute_path(spark, path)
    write_batches = partial(part_files.write_parts, root, keys, extension, encode)
    rows.mapInArrow(write_batches, "files long").write.save(
        format="noop", mode="append"
    )
    storage.write_text(spark, f"{path}/_SUCCESS")

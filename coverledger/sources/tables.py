"""Readers for Parquet tables and CSV datasets."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4


def create_folder_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader with file listing capped at a few tasks per core, unless already configured.

    By default Spark starts one task per subdirectory, up to 10,000, and the overhead far exceeds
    the listing itself. The limit is a session-level config, so it persists after this call.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        num_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        spark.conf.set(_LISTING_PARALLELISM_KEY, num_tasks)
    return spark.read


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: object,
) -> DataFrame:
    """Read CSV files that share a header. Without a schema, every column is a string.

    Values may contain line breaks, so each file is read by a single task. If there are none, pass
    ``multiLine=False`` to let Spark split large files.
    """
    reader = (
        create_folder_reader(spark)
        .options(**CSV_OPTIONS, multiLine=True)
        .options(**options)
    )
    return reader.csv(path, schema=schema)

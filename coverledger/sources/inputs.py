"""Resolve user-supplied input locations to DataFrames."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull
from pyspark.sql.types import StructType

from coverledger import storage
from coverledger.errors import InputError
from coverledger.operators.schema import rename_headers
from coverledger.sinks.versions import OutputFolder
from coverledger.sources.files import scan_files, scan_workbooks
from coverledger.sources.schemas import SCHEMAS
from coverledger.sources.sheets import to_staged_sheets, data_rows, filter_header_rows
from coverledger.sources.tables import scan_csv

logger = logging.getLogger(__name__)

CATALOG_PREFIX = "table:"


def scan_input(spark: SparkSession, location: str) -> DataFrame:
    """Read a table, inferring the source type from ``location``.

    Accepts ``table:<name>`` for a catalog table, a workbook, a CSV file, Parquet, or
    ``<output folder>/<table>`` for the latest version of a table published by another job.
    """
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    if not storage.exists(spark, location):
        parent, _, table = location.rstrip("/").rpartition("/")
        output = OutputFolder(spark, parent or ".")
        if table not in output.tables():
            raise InputError(f"No such file, folder or published table: {location}")
        return output.read(table)
    if location.lower().endswith((".xlsx", ".xls")):
        return _read_workbook_table(spark, location)
    if location.lower().endswith(".csv"):
        return scan_csv(spark, location)
    return spark.read.parquet(location)


def scan_typed_input(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read with ``scan_input``, normalizing names and casting strings to the ``table`` schema."""
    column_types = {
        field.name: field.dataType for field in StructType.fromDDL(SCHEMAS[table])
    }
    df = scan_input(spark, location)
    df = rename_headers(
        df, {c: c.lower() for c in df.columns if c.lower() in column_types}
    )
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name in column_types
    ]
    return df.withColumns(
        {name: col(name).cast(column_types[name]) for name in string_columns}
    )


def scan_file_input(spark: SparkSession, location: str) -> DataFrame:
    """Read a stored file table (``table:<name>``, ``*.parquet``), or scan a file or directory."""
    return (
        scan_input(spark, location)
        if _is_catalog_or_parquet(location)
        else scan_files(spark, location)
    )


def scan_sheet_input(spark: SparkSession, location: str) -> DataFrame:
    """Read staged sheets from a stored table or from the readable workbooks in a directory."""
    if _is_catalog_or_parquet(location):
        return scan_input(spark, location)
    file_rows = storage.materialize(scan_workbooks(scan_files(spark, location)))
    if skipped_count := file_rows.filter(isnotnull("error")).count():
        logger.warning(
            "Skipping %d files in %s that aren't readable workbooks",
            skipped_count,
            location,
        )
    return to_staged_sheets(file_rows)


def _is_catalog_or_parquet(location: str) -> bool:
    return location.startswith(CATALOG_PREFIX) or location.rstrip("/").endswith(
        ".parquet"
    )


def _read_workbook_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the first worksheet as string columns, taking column names from the header row."""
    file_rows = storage.materialize(scan_workbooks(scan_files(spark, path)))
    error, header = filter_header_rows(file_rows).select("error", "header").first()
    if error:
        raise InputError(f"Cannot read {path}: {error}")
    column_names = dict.fromkeys(filter(None, header))
    columns = (get("cells", header.index(name)) for name in column_names)
    return data_rows(file_rows).select(*columns).toDF(*column_names)

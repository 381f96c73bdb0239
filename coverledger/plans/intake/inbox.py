"""File discovery and pre-load validation for a drop folder."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    sha2,
    unhex,
    when,
)

from coverledger.functions.cells import stripped
from coverledger.functions.names import (
    cleaned_name,
    file_extension,
    file_stem,
    is_workbook_path,
    prepared_name,
)
from coverledger.operators.joins import join_lookup
from coverledger.plans.intake.payroll import PAYROLL_HEADERS
from coverledger.plans.policies import rules
from coverledger.sinks.versions import JobResult, OutputFolder
from coverledger.sources.files import scan_workbooks
from coverledger.sources.sheets import data_rows, filter_header_rows
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize, new_scratch_path

# Required workbook headers for each inbox folder.
REQUIRED_BY_FOLDER = {
    "policy": rules.REQUIRED_COLUMNS,
    "salary": tuple(PAYROLL_HEADERS),
}


def discover_inputs(files: DataFrame) -> DataFrame:
    """Classify files by extension, derive output names, and link duplicates to their first copy.

    Duplicates are detected by SHA-256 hash, so file contents are read once and never shuffled.
    """
    file_metadata = materialize(
        files.select(
            "file_id",
            "file_path",
            length("file_bytes").cast("long").alias("size_bytes"),
            unhex(sha2("file_bytes", 256)).alias("content"),
        )
    )
    first_copies = file_metadata.groupBy("content").agg(
        F.min("file_id").alias("first_copy_id")
    )

    stem = file_stem("file_path")
    extension = file_extension("file_path")
    is_workbook = lower(extension).isin("xlsx", "xls")
    is_csv = extension == "csv"
    file_type = when(is_workbook, "workbook").when(is_csv, "csv").otherwise("rejected")
    output_stem = when(is_workbook, prepared_name("file_path")).when(
        is_csv, cleaned_name(stem)
    )
    return join_lookup(file_metadata, first_copies, ["content"]).select(
        "file_id",
        "file_path",
        stem.alias("stem"),
        extension.alias("extension"),
        file_type.alias("file_kind"),
        concat(output_stem, lit(".csv")).alias("output_name"),
        "size_bytes",
        "first_copy_id",
    )


def publish_manifest(files: DataFrame, output_dir: str) -> JobResult:
    """Publish a manifest of a folder's files with their types, output names and duplicates."""
    with OutputFolder(files.sparkSession, output_dir).publish() as version:
        manifest = version.write("manifest", discover_inputs(files))
    summary = manifest.agg(
        count("*").alias("files"),
        count_if(col("file_kind") == "rejected").alias("rejected_files"),
        count_if(col("first_copy_id") != col("file_id")).alias("repeated_files"),
    )
    return JobResult(version.path, manifest, summary)


def explode_cells(file_rows: DataFrame) -> DataFrame:
    """Return one row per non-null cell below the header, with its row and column numbers."""
    return (
        data_rows(file_rows)
        .select("*", posexplode("cells").alias("position", "cell_text"))
        .filter(isnotnull("cell_text"))
        .select(
            "file_id",
            "source_row",
            (col("position") + 1).alias("column_no"),
            get("header", "position").alias("header"),
            "cell_text",
        )
    )


def publish_cells(files: DataFrame, output_dir: str) -> JobResult:
    """Write all workbook cells as one table, plus a table listing each file and any read error."""
    file_rows = materialize(scan_workbooks(files.filter(is_workbook_path("file_path"))))
    with OutputFolder(files.sparkSession, output_dir).publish() as version:
        cells = version.write("cells", explode_cells(file_rows))
        statuses = version.write(
            "files",
            filter_header_rows(file_rows).select("file_id", "file_path", "error"),
        )
    summary = statuses.agg(
        count("*").alias("files"), count("error").alias("unreadable_files")
    )
    return JobResult(version.path, cells, summary)


def find_missing_headers(
    files: DataFrame,
    required_by_folder: Mapping[str, Sequence[str]] = REQUIRED_BY_FOLDER,
) -> DataFrame:
    """Return the required headers missing from each readable workbook.

    ``near_header`` is the leftmost header that differs from the missing one only in case or
    surrounding whitespace, which is usually all that the sender has to fix.
    """
    in_folder = {
        folder: col("file_path").startswith(f"{folder}/")
        for folder in required_by_folder
    }
    required = coalesce(
        *(
            when(in_folder[folder], lit([*names]))
            for folder, names in required_by_folder.items()
        )
    )
    workbooks = files.filter(
        is_workbook_path("file_path") & reduce(or_, in_folder.values())
    )
    near_matches = F.filter(
        "header",
        lambda header: lower(stripped(header)) == lower(stripped("missing_column")),
    )
    return (
        scan_workbooks(workbooks, headers_only=True)
        .withColumn("missing_column", explode(array_except(required, "header")))
        .select("file_id", "missing_column", get(near_matches, 0).alias("near_header"))
    )


def inbox_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the drop folder's accepted and rejected files, with output names and duplicates."""
    return discover_inputs(scan_table(spark, data_dir, "inbox_files")).drop("file_path")


def workbook_cell_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of every data cell on the first sheet of each readable workbook."""
    files = scan_table(spark, data_dir, "inbox_files")
    return publish_cells(files, new_scratch_path(spark, "cells")).table


def workbook_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return required columns missing from policy and payroll workbooks, with near matches."""
    return find_missing_headers(scan_table(spark, data_dir, "inbox_files"))

"""Write report tables as Parquet for downstream jobs and dashboards, or as CSV for spreadsheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coverledger.errors import InputError
from coverledger.functions.columns import quoted
from coverledger.sinks.folders import sink_partitioned
from coverledger.sources.tables import CSV_OPTIONS, create_folder_reader

_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {**CSV_OPTIONS, "multiLine": True, "lineSep": "\n"},
}
FORMATS = tuple(_FORMAT_OPTIONS)


def sink_report(
    report_df: DataFrame, path: str, file_format: str = "parquet", by: str | None = None
) -> DataFrame:
    """Write a report, optionally partitioned on ``by``, and return the rows read back.

    Sort order is preserved when the part files are read in file name order.
    """
    report_df.write.save(
        path, file_format, partitionBy=by, **_get_format_options(file_format)
    )
    written_df = scan_report(
        report_df.sparkSession, [path], file_format, report_df.schema
    )
    return written_df.select(*map(quoted, report_df.columns)) if by else written_df


def sink_partitioned_report(
    report_df: DataFrame, path: str, file_format: str, by: str
) -> DataFrame:
    """Like ``sink_report``, but for a high-cardinality string partition column ``by``."""
    sink_partitioned(
        report_df, path, [by], file_format, **_get_format_options(file_format)
    )
    written_df = scan_report(
        report_df.sparkSession, [path], file_format, report_df.schema
    )
    return written_df.select(*map(quoted, report_df.columns))


def scan_report(
    spark: SparkSession, paths: Sequence[str], file_format: str, schema: StructType
) -> DataFrame:
    """Read a report written by ``sink_report``."""
    return create_folder_reader(spark).load(
        list(paths), file_format, schema, **_get_format_options(file_format)
    )


def _get_format_options(file_format: str) -> dict[str, object]:
    if file_format not in _FORMAT_OPTIONS:
        raise InputError(
            f"Unknown report format {file_format!r}; use one of {', '.join(FORMATS)}"
        )
    return _FORMAT_OPTIONS[file_format]

"""Read files from landing directories and decode them into rows.

A *file table* has one row per file: ``file_id``, ``file_path``, ``received_at``, ``file_bytes``.
Decoding it produces *file rows*, which keep every column except ``file_bytes`` and add:

``error``
    the reason the file could not be read, or null
``header``
    the cells of row 1, padded to the file's widest row; it is repeated on every row, so mapping
    cells to columns needs no join
``source_row``, ``cells``
    the row number and cell values as strings. Every file, even an unreadable one, has exactly one
    row numbered 1, with null cells; data rows follow it.
"""

import logging
import re
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    substr,
    timestamp_millis,
    timestamp_seconds,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from coverledger import storage
from coverledger.errors import InputError
from coverledger.functions.names import file_name, is_workbook_path
from coverledger.operators.sizing import files_per_batch, use_all_cores
from coverledger.sources import decoding, xlsx
from coverledger.sources.tables import scan_table

# Pickle both decoder modules by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(decoding)
cloudpickle.register_pickle_by_value(xlsx)

logger = logging.getLogger(__name__)

# By default a stream skips files a week older than the newest one, and moved files keep their mtime.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_DECODED_SCHEMA = (
    "error string, header array<string>, source_row int, cells array<string>"
)
# Hidden names that Spark's readers skip, and the subset created by Spark's writers and ours.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*", re.DOTALL)
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_COMPLETE|_TABLES\.json|_temporary|_checkpoint|\..*\.crc|\.part-.*\.unfinished"
)


def scan_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a single file, or a directory recursively, into a file table.

    ``file_path`` is relative to the directory. ``file_id`` is a hash of the full path, so it is
    stable across runs. Hidden files are included, except output markers and checksums. Files over
    the 2 GB limit for a single value are read as empty.
    """
    if not storage.exists(spark, path):
        raise InputError(f"No such file or folder: {path}")
    hidden_entries = _find_hidden_entries(spark, path)
    binary_df = _scan_binary_files(
        spark, [path, *(entry.path for entry in hidden_entries if entry.is_folder)]
    )
    if hidden_files := [entry for entry in hidden_entries if not entry.is_folder]:
        binary_df = binary_df.unionByName(_scan_via_temp_copies(spark, hidden_files))
    return _build_file_table(binary_df, path)


def watch_files(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream a directory as a file table, with no limit on file age.

    Files must be fully written before they are moved in. Names starting with a dot or underscore
    are treated as in-progress uploads and skipped until renamed; any found at startup are logged
    in a warning.
    """
    if hidden_entries := _find_hidden_entries(spark, folder):
        logger.warning(
            "Not watched until renamed: %s",
            ", ".join(entry.path for entry in hidden_entries),
        )
    stream_df = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=max_files or files_per_batch(spark),
        )
        .load(folder, **NO_FILE_AGE_LIMIT)
    )
    return _build_file_table(
        stream_df.withColumn("path", _strip_scheme("path")), folder
    )


def _find_hidden_entries(spark: SparkSession, path: str) -> list[storage.FileEntry]:
    """List the hidden files and directories that Spark would skip, excluding output metadata."""
    root = storage.get_entry(spark, path)
    entries = (
        storage.find_entries(spark, root.path, "[._]*") if root.is_folder else [root]
    )
    return [
        entry
        for entry in entries
        if _HIDDEN_FILE_PATTERN.fullmatch(entry.path.rpartition("/")[2])
        and not any(
            map(
                _METADATA_FILE_PATTERN.fullmatch,
                entry.path.removeprefix(root.path).split("/"),
            )
        )
    ]


def _scan_binary_files(spark: SparkSession, roots: list[str]) -> DataFrame:
    """Read ``path``, ``modificationTime`` and ``content`` for files Spark lists under ``roots``."""
    patterns = [storage.escape_glob(root) for root in roots]
    binary_df = spark.read.load(patterns, "binaryFile", recursiveFileLookup=True)
    max_length = int(spark.conf.get("spark.sql.sources.binaryFile.maxLength"))
    scanned_df = binary_df.filter(col("length") <= max_length).withColumn(
        "path", _strip_scheme("path")
    )

    # Spark lists empty files but doesn't scan them. Add them back, along with oversized files, so
    # they can be reported to their senders.
    skipped_df = (
        _get_input_paths(binary_df)
        .join(scanned_df.select("path"), "path", "left_anti")
        .withColumns(
            {"modificationTime": timestamp_seconds(lit(0)), "content": lit(b"")}
        )
    )
    return scanned_df.drop("length").unionByName(skipped_df)


def _get_input_paths(df: DataFrame) -> DataFrame:
    """The list of files that Spark already holds for a scan, as a table."""
    spark = df.sparkSession
    array_seq_class = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    uris = array_seq_class.unsafeWrapArray(df._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    encoded_path = replace(_strip_scheme("value"), lit("+"), lit("%2B"))
    return uris_df.select(url_decode(encoded_path).alias("path"))


def _scan_via_temp_copies(
    spark: SparkSession, files: list[storage.FileEntry]
) -> DataFrame:
    """Run ``_scan_binary_files`` on temporary copies of files that Spark skips by name."""
    temp_dir = storage.new_scratch_path(spark, "hidden-files")
    for index, entry in enumerate(files):
        storage.copy_file(spark, entry.path, f"{temp_dir}/{index}")
    metadata_df = spark.createDataFrame(
        pa.Table.from_pylist(
            [{"name": str(i), **entry._asdict()} for i, entry in enumerate(files)]
        )
    )
    content_df = _scan_binary_files(spark, [temp_dir]).select(
        file_name("path").alias("name"), "content"
    )
    return content_df.join(metadata_df, "name").select(
        _strip_scheme("path").alias("path"),
        timestamp_millis("modified_ms").alias("modificationTime"),
        "content",
    )


def _strip_scheme(path_col: str) -> Column:
    return regexp_replace(path_col, r"\A[\w+.-]+:(//[^/]*)?", "")


def _build_file_table(binary_df: DataFrame, path: str) -> DataFrame:
    root = storage.absolute_path(binary_df.sparkSession, path).rstrip("/")
    if not storage.is_folder(binary_df.sparkSession, path):
        root = root.rpartition("/")[0]
    return binary_df.select(
        xxhash64("path").alias("file_id"),
        substr("path", lit(len(root) + 2)).alias("file_path"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        col("content").alias("file_bytes"),
    )


def filter_by_folder(files: DataFrame, folder: str) -> DataFrame:
    """Filter a file table to one top-level inbox folder."""
    return files.filter(col("file_path").startswith(f"{folder}/"))


def scan_inbox(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read the ``inbox_files`` table, filtered to one top-level folder."""
    return filter_by_folder(scan_table(spark, data_dir, "inbox_files"), folder)


def scan_workbooks(files: DataFrame, headers_only: bool = False) -> DataFrame:
    """Decode the first worksheet of each workbook into file rows.

    Files not named like a workbook aren't opened. With ``headers_only``, the whole file is still
    validated, but only row 1 is returned.
    """
    content = when(is_workbook_path("file_path"), col("file_bytes"))
    return _decode_files(
        files.withColumn("file_bytes", content), xlsx.first_tab_rows, headers_only
    )


def scan_csv_files(files: DataFrame) -> DataFrame:
    """Decode CSV files into file rows. Each file may have a different header."""
    return _decode_files(files, decoding.csv_rows)


def _decode_files(
    files: DataFrame, row_reader: decoding.RowReader, headers_only: bool = False
) -> DataFrame:
    schema = StructType(
        [*files.drop("file_bytes").schema, *StructType.fromDDL(_DECODED_SCHEMA)]
    )
    decode = partial(decoding.decode_batches, row_reader, headers_only)
    return use_all_cores(files, "file_id").mapInArrow(decode, schema)

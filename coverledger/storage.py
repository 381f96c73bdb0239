"""Hadoop FileSystem helpers and scratch storage for intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from coverledger.errors import InputError, JobError

_MADE_IN_SCOPE: ContextVar[list[str]] = ContextVar("made_in_scope")


class FileEntry(NamedTuple):
    """Metadata for a file or directory."""

    path: str
    is_folder: bool
    modified_ms: int


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without its URI scheme or authority."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a local disk or network mount any process can open directly."""
    fs, _ = _get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def needs_ascii_names(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is local and the JVM's file name encoding is not UTF-8."""
    encoding = getattr(spark._jvm, "java.lang.System").getProperty("sun.jnu.encoding")
    return is_mounted(spark, path) and encoding != "UTF-8"


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, creating parent directories. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path) or not (statuses := fs.listStatus(hadoop_path)):
        return []
    # Serialize the paths as {a,b} in the JVM to make one Py4J call instead of several per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    serialized_paths = getattr(
        spark._jvm, "org.apache.commons.lang3.ArrayUtils"
    ).toString(paths)
    return sorted(
        name[:-1] for name in serialized_paths.split(f"{paths[0].getParent()}/")[1:]
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def find_entries(spark: SparkSession, folder: str, pattern: str) -> Iterator[FileEntry]:
    """Recursively yield files and directories whose names match a glob, filtering in the JVM."""
    fs, _ = _get_fs_and_path(spark, folder)
    parent_glob = escape_glob(folder.rstrip("/"))
    while fs.globStatus(_get_fs_and_path(spark, f"{parent_glob}/*")[1]):
        yield from map(
            _entry_from_status,
            fs.globStatus(_get_fs_and_path(spark, f"{parent_glob}/{pattern}")[1]),
        )
        parent_glob += "/*"


def get_entry(spark: SparkSession, path: str) -> FileEntry:
    """Return the metadata of the file or directory at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return _entry_from_status(fs.getFileStatus(hadoop_path))


def _entry_from_status(status: JavaObject) -> FileEntry:
    return FileEntry(
        status.getPath().toString(), status.isDirectory(), status.getModificationTime()
    )


def copy_file(spark: SparkSession, path: str, new_path: str) -> None:
    """Copy a file to ``new_path``, which must not already exist."""
    copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
    hadoop_conf = spark._jsc.hadoopConfiguration()
    copy(
        *_get_fs_and_path(spark, path),
        *_get_fs_and_path(spark, new_path),
        False,
        False,
        hadoop_conf,
    )


def change_extension(spark: SparkSession, pattern: str, old: str, new: str) -> None:
    """Rename files matching the glob ``pattern + old`` to use extension ``new``, in parallel."""
    fs, glob_path = _get_fs_and_path(spark, pattern + old)
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")

    def rename(status: JavaObject) -> None:
        path = status.getPath()
        if not fs.rename(path, path_class(path.toString().removesuffix(old) + new)):
            raise JobError(f"Could not rename {path}")

    with ThreadPoolExecutor() as pool:
        list(pool.map(rename, fs.globStatus(glob_path)))


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session, whose executors share one machine, falls back on a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise InputError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="coverledger-")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in shared storage that is deleted when the application exits."""
    app_dir = _get_application_folder(
        spark.sparkContext.applicationId, get_shared_root(spark)
    )
    fs, hadoop_path = _get_fs_and_path(spark, app_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    path = f"{app_dir}/{purpose}-{uuid.uuid4().hex}"
    _MADE_IN_SCOPE.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch paths created in this block on exit. Intended for long-running jobs."""
    scratch_paths: list[str] = []
    token = _MADE_IN_SCOPE.set(scratch_paths)
    try:
        yield
    finally:
        _MADE_IN_SCOPE.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


@cache
def _get_application_folder(application_id: str, root: str) -> str:
    return f"{root.rstrip('/')}/coverledger-{application_id}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to shared storage as Parquet and read it back.

    The result is computed once, survives executor loss, and gives the optimizer accurate size
    statistics for planning downstream joins.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

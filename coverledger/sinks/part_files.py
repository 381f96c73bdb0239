"""Write a task's rows as one part file per partition directory. Runs on the executors."""

import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext

Encoder = Callable[[BinaryIO, Iterator[pa.RecordBatch]], None]

# Hive-style encoding of partition values in directory names, as Spark's readers expect.
_ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def write_parts(
    root: str,
    keys: Sequence[str],
    extension: str,
    encode: Encoder,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write rows already sorted by ``keys``, and yield the file count in a ``files`` column.

    Each file is written to a temporary path and renamed once complete. The final name is the same
    for every task attempt, so retries don't duplicate rows.
    """
    task_context, file_count = TaskContext.get(), 0
    file_name = f"part-{task_context.partitionId():05d}{extension}"
    for key_values, keyed_batches in groupby(
        _split_batches_by_key(keys, batches), itemgetter(0)
    ):
        partition_dir = "/".join([root, *map(_partition_dir_name, keys, key_values)])
        temp_path = f"{partition_dir}/.{file_name}.{task_context.taskAttemptId()}.unfinished".encode()
        os.makedirs(partition_dir.encode(), exist_ok=True)
        with open(temp_path, "wb") as file:
            encode(file, map(itemgetter(1), keyed_batches))
        os.replace(temp_path, f"{partition_dir}/{file_name}".encode())
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def as_lines(file: BinaryIO, pieces: Iterator[pa.RecordBatch]) -> None:
    """Write the ``line`` values, preceded by one header line if there is a ``heading`` column."""
    for index, batch in enumerate(pieces):
        if not index and "heading" in batch.column_names:
            file.write(batch["heading"][0].as_py() + b"\n")
        file.writelines(
            line + b"\n" for line in batch["line"].to_numpy(zero_copy_only=False)
        )


def as_parquet(file: BinaryIO, pieces: Iterator[pa.RecordBatch]) -> None:
    """Write the fields of the ``row`` struct as Parquet, with one row group per batch."""
    row_groups = (pa.RecordBatch.from_struct_array(batch["row"]) for batch in pieces)
    first_group = next(row_groups)
    with pq.ParquetWriter(file, first_group.schema, store_schema=False) as writer:
        for row_group in chain([first_group], row_groups):
            writer.write_batch(row_group)


def _split_batches_by_key(
    keys: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Slice batches at key boundaries, yielding each slice's key values and non-key columns."""
    for batch in batches:
        data_batch = batch.drop_columns(list(keys))
        offset = 0
        for key_values, rows in groupby(
            zip(*(batch[key].to_pylist() for key in keys), strict=True)
        ):
            row_count = sum(1 for _ in rows)
            yield key_values, data_batch.slice(offset, row_count)
            offset += row_count


def _partition_dir_name(key: str, value: str | None) -> str:
    escaped_value = _ESCAPED.sub(
        lambda match: f"%{ord(match[0]):02X}", value or _NO_VALUE
    )
    return f"{key}={escaped_value}"

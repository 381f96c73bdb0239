"""Decode file bytes into rows of string cells. Runs on the executors."""

import csv
import io
import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain

import pyarrow as pa

Cells = list[str | None]
RowReader = Callable[[bytes], Iterator[tuple[int, Cells]]]

_DECODED = pa.schema(
    [
        ("error", pa.string()),
        ("header", pa.list_(pa.string())),
        ("source_row", pa.int32()),
        ("cells", pa.list_(pa.string())),
    ]
)
# Small enough for a batch to fit in memory even if a stray cell makes every row very wide.
_ROWS_AT_A_TIME = 2000


def csv_rows(content: bytes) -> Iterator[tuple[int, Cells]]:
    """Yield the numbered records of a UTF-8 CSV file, header first; empty values are None."""
    csv.field_size_limit(max(len(content), csv.field_size_limit()))
    header_width, reached_eof = 0, False

    def read_lines() -> Iterator[str]:
        nonlocal reached_eof
        yield from io.TextIOWrapper(
            io.BytesIO(content), encoding="utf-8-sig", newline=""
        )
        reached_eof = True

    for row_number, record in enumerate(
        filter(None, csv.reader(read_lines())), start=1
    ):
        # The reader only hits EOF before returning a record if a quoted field is unterminated.
        if reached_eof:
            raise ValueError(f"record {row_number} leaves a quote open")
        header_width = header_width or len(record)
        if len(record) > header_width:
            raise ValueError(f"record {row_number} is longer than the header")
        yield row_number, [value or None for value in record]
    if not header_width:
        raise ValueError("the file is empty")


def decode_batches(
    read: RowReader, headers_only: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each row's ``file_bytes`` into decoded rows, preserving the other columns."""
    for batch in batches:
        file_metadata = batch.drop_columns("file_bytes")
        rows = (
            (file_index, *row)
            for file_index, content in enumerate(batch["file_bytes"])
            for row in _decode_file_rows(read, content.as_py() or b"", headers_only)
        )
        for chunk in batched(rows, _ROWS_AT_A_TIME):
            file_indices, *columns = zip(*chunk, strict=True)
            decoded = pa.record_batch(columns, schema=_DECODED)
            yield pa.record_batch(
                file_metadata.take(list(file_indices)).columns + decoded.columns,
                names=file_metadata.column_names + decoded.column_names,
            )


def _decode_file_rows(
    read: RowReader, content: bytes, headers_only: bool
) -> Iterator[tuple]:
    """Yield a header row followed by the data rows, or a single error row for a corrupt file.

    The whole file is parsed before any row is yielded. All chunks but the last are buffered in
    compressed form, which takes about as much memory as the file itself.
    """
    header = []
    max_width = 0
    compressed_chunks = []
    last_chunk = ()
    try:
        for chunk in batched(read(content), _ROWS_AT_A_TIME):
            header = dict(chunk).get(1, header)
            max_width = max(max_width, *(len(cells) for _, cells in chunk))
            if last_chunk:
                compressed_chunks.append(
                    zlib.compress(pickle.dumps(last_chunk), level=1)
                )
            last_chunk = () if headers_only else chunk
    except MemoryError:
        raise
    except Exception as exc:
        # Corrupt archives, XML and encodings raise many error types; none should fail other files.
        yield f"{type(exc).__name__}: {exc}", None, 1, None
        return

    header = header + [None] * (max_width - len(header))
    yield None, header, 1, None
    buffered_rows = chain.from_iterable(
        pickle.loads(zlib.decompress(compressed)) for compressed in compressed_chunks
    )
    for row_number, cells in chain(buffered_rows, last_chunk):
        if row_number > 1:
            yield None, header, row_number, cells

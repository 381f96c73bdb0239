"""NumPy and Arrow helpers for code that runs on executors.

Variable-length sequences are concatenated into one flat array. Their *offsets* are the start index
of each sequence, followed by the total length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return a collision-free 64-bit hash of each integer."""
    hashes = values.astype(np.uint64) + _GOLDEN
    hashes = (hashes ^ (hashes >> 30)) * _FIRST
    hashes = (hashes ^ (hashes >> 27)) * _SECOND
    return hashes ^ (hashes >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent sequence for each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of parent range indices and element indices."""
    parents = lengths_to_parent_indices(lengths)
    return (
        parents,
        np.arange(len(parents)) + (starts - lengths_to_offsets(lengths)[:-1])[parents],
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive batches within the size limit. An oversized item gets its own batch."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sliding_windows(
    values: np.ndarray, lengths: np.ndarray, width: int, filler: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return each sliding window's parent index, and the window elements column by column.

    A sequence shorter than ``width`` yields one window padded with ``filler``. An empty sequence
    yields no windows.
    """
    padded = np.full(len(values) + len(lengths) * (width - 1), filler, values.dtype)
    starts = lengths_to_offsets(lengths + (width - 1))[:-1]
    padded[expand_ranges(starts, lengths)[1]] = values
    parents, window_starts = expand_ranges(
        starts, np.maximum(lengths - (width - 1), lengths > 0)
    )
    return parents, (padded[column:][window_starts] for column in range(width))


def window_hashes(
    hashes: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent index and 64-bit hash of each sliding window over sequences of hashes."""
    parents, columns = sliding_windows(hashes, lengths, width, filler=0)
    combined = np.zeros(len(parents), np.uint64)
    for column in columns:
        combined *= _GOLDEN
        combined += column
    return parents, hash_integers(combined)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Convert flattened sequences to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack flattened sequences into an Arrow binary array, which Spark treats as opaque bytes."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(values)]
    )


def from_binary_array(blobs: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array into flat values and lengths. Nulls are not supported."""
    _, offset_buffer, data = (large_blobs := blobs.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_blobs) + 1, large_blobs.offset * 8
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize

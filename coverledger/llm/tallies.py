"""Pre-aggregate word and hash counts within a task and pack them for a shuffle.

One Spark row per count would cost far more than the counting itself, so all counts in a hash
bucket are serialized into a single row that Spark shuffles as opaque binary data.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coverledger.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    find_runs,
)
from coverledger.llm.words import fingerprint_words

PACKED = "bucket int, items binary, counts binary"
# A task buffers about this many bytes of counts before merging and flushing them.
HELD_BYTES = 24 * 1024 * 1024


@dataclass(frozen=True)
class FrequencyCounts:
    """Occurrence counts per item. Items are either words without spaces or 64-bit hashes."""

    items: pa.Array
    counts: np.ndarray

    @classmethod
    def sum(cls, partials: list[Self]) -> Self:
        """Merge partial counts into one total per distinct item."""
        encoded = pa.concat_arrays(
            [partial.items for partial in partials]
        ).dictionary_encode()
        counts = np.concatenate([partial.counts for partial in partials])
        sums = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(sums, encoded.indices.to_numpy(), counts)
        return cls(encoded.dictionary, sums)

    @classmethod
    def of_packed_words(cls, rows: pa.RecordBatch) -> Self:
        """Deserialize and concatenate the words and counts of packed rows."""
        words = pc.split_pattern(rows["items"], " ").flatten().cast(pa.string())
        return cls(words, from_binary_array(rows["counts"], np.int64)[0])

    @classmethod
    def of_packed_hashes(cls, rows: pa.RecordBatch) -> Self:
        """Deserialize and concatenate the hashes and counts of packed rows."""
        hashes = pa.array(from_binary_array(rows["items"], np.int64)[0])
        return cls(hashes, from_binary_array(rows["counts"], np.int64)[0])

    def packed(self, num_buckets: int, **labels: pa.Scalar) -> pa.RecordBatch:
        """Serialize to one row per non-empty bucket: the labels, then the ``PACKED`` columns."""
        has_words = pa.types.is_string(self.items.type)
        hashes = fingerprint_words(self.items) if has_words else self.items.to_numpy()
        bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
        order = np.argsort(bucket_ids, kind="stable")
        starts, lengths = find_runs(bucket_ids[order])
        if has_words:
            items = pc.binary_join(
                to_list_array(self.items.take(order), lengths), " "
            ).cast(pa.binary())
        else:
            items = to_binary_array(hashes[order], lengths)
        return pa.record_batch(
            {
                **{
                    name: pa.repeat(label, len(starts))
                    for name, label in labels.items()
                },
                "bucket": bucket_ids[order[starts]].astype(np.int32),
                "items": items,
                "counts": to_binary_array(self.counts[order], lengths),
            }
        )


def combine(
    partials: Iterable[tuple[Hashable, FrequencyCounts]],
) -> Iterator[tuple[Hashable, FrequencyCounts]]:
    """Merge partial counts by label. Flushes above ``HELD_BYTES``, so a label may repeat."""
    buffer, buffered_bytes = defaultdict(list), 0

    def flush() -> Iterator[tuple[Hashable, FrequencyCounts]]:
        for label in list(buffer):
            yield label, FrequencyCounts.sum(buffer.pop(label))

    for label, partial in partials:
        buffer[label].append(partial)
        buffered_bytes += partial.items.nbytes + partial.counts.nbytes
        if buffered_bytes > HELD_BYTES:
            yield from flush()
            buffered_bytes = 0
    yield from flush()

"""Corpus-wide inverted index of the word shingles shared between documents.

A shingle's *posting list* is the set of documents containing it. Most lists hold a single document
and cannot produce a match. All shingles of a shared passage have the same list, so identical lists
are deduplicated, with the shingle count stored as the *weight*.

Full posting lists are never collected in one place. Each chunk of documents assigns ids to its
partial lists, or *fragments*, and emits one posting per distinct shingle, however many of its
documents contain it. Two shingles share a list if their postings reference the same fragments.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    flatten,
    isnotnull,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from coverledger.llm import arrays
from coverledger.llm.tasks import limit_arrow_batch_size
from coverledger.llm.words import (
    GAP,
    LETTER,
    chunk_slices,
    hash_words,
    sanitized_text,
    split_words,
)
from coverledger.operators.sizing import shuffle_partitions
from coverledger.storage import materialize

# A 64-bit posting packs the chunk-local fragment id with a truncated shingle hash. The hash's high
# bits select the bucket. Chunks are small enough that their fragment ids fit in this many bits.
_FRAGMENT_BITS = 22
# Bytes of input text per bucket. A bucket's postings are all held in memory at once.
_BUCKET_BYTES = 4 * 1024 * 1024

# Document metadata rows are shuffled with the postings so that texts are tokenized only once.
_DOCUMENT_FIELDS = [
    ("key", pa.int64()),
    ("size", pa.int64()),
    ("fragments", pa.list_(pa.int64())),
]
_POSTINGS_FIELDS = [
    ("first_fragment", pa.int64()),
    ("postings", pa.binary()),
    ("holders", pa.binary()),
]
_POSTINGS_SCHEMA = pa.schema(
    [("bucket", pa.int32()), *_DOCUMENT_FIELDS, *_POSTINGS_FIELDS]
)
_LIST_FIELDS = [
    (name, pa.int64()) for name in ("fragment", "signature", "length", "weight", "id")
]
_LISTS_SCHEMA = pa.schema([*_DOCUMENT_FIELDS, *_LIST_FIELDS])


@dataclass(frozen=True)
class ShingleIndex:
    """Shingle set sizes and shared posting lists, used to compute document overlaps."""

    sizes: DataFrame
    """Number of distinct shingles (``size``) for each ``key``."""
    shared: DataFrame
    """``key``, ``size`` and ``lists``: (``length``, ``id``, ``weight``), shortest first."""

    @classmethod
    def of(cls, texts: DataFrame, width: int) -> Self:
        """Index (``key``, ``text``) rows by their shingles of ``width`` words."""
        num_partitions = shuffle_partitions(texts)
        total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
        buckets = num_partitions * math.ceil(
            total_bytes / _BUCKET_BYTES / num_partitions
        )
        index_df = materialize(
            limit_arrow_batch_size(texts)
            .select("key", sanitized_text())
            # Sort so that a retried task produces the same chunks and fragment ids.
            .sortWithinPartitions("key")
            .mapInArrow(
                partial(_emit_postings, width, buckets),
                from_arrow_schema(_POSTINGS_SCHEMA),
            )
            .repartitionById(num_partitions, "bucket")
            .groupBy("bucket")
            .applyInArrow(_build_posting_lists, from_arrow_schema(_LISTS_SCHEMA))
            .groupBy("key", "size", "fragments", "fragment", "signature", "length")
            .agg(F.sum("weight").alias("weight"), F.min("id").alias("id"))
        )
        documents_df = index_df.where(isnotnull("key"))
        fragment_lists_df = (
            index_df.where(isnotnull("fragment"))
            .groupBy("fragment")
            .agg(collect_list(struct("length", "id", "weight")).alias("lists"))
        )
        shared_df = (
            documents_df.select("key", "size", explode("fragments").alias("fragment"))
            .join(fragment_lists_df, "fragment")
            .groupBy("key", "size")
            .agg(sort_array(flatten(collect_list("lists"))).alias("lists"))
        )
        return cls(documents_df.select("key", "size"), shared_df)


def _classify_whitespace(character: str) -> int:
    return GAP if character in " \t\n\v\f\r" else LETTER


def _build_padded_table(schema: pa.Schema, **columns: object) -> pa.Table:
    """Build a table with the given schema, filling missing columns with nulls."""
    return pa.concat_tables(
        [schema.empty_table(), pa.table(columns)], promote_options="default"
    )


def _emit_postings(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_fragment = TaskContext.get().partitionId() << 36
    for batch in batches:
        for rows in chunk_slices(batch["text"]):
            chunk_table, num_fragments = _invert_chunk(
                batch[rows], width, buckets, first_fragment
            )
            first_fragment += num_fragments
            yield from chunk_table.combine_chunks().to_batches()


def _invert_chunk(
    chunk: pa.RecordBatch, width: int, buckets: int, first_fragment: int
) -> tuple[pa.Table, int]:
    """Return a table of document rows and per-bucket posting blocks, and the fragment count."""
    words = split_words(pc.ascii_lower(chunk["text"]), _classify_whitespace)
    word_hashes = hash_words(words.vocabulary)[words.codes]
    doc_idx, shingles = arrays.window_hashes(word_hashes, words.counts, width)
    order = np.argsort(shingles, kind="stable")
    order = order[arrays.find_runs(shingles[order], doc_idx[order])[0]]
    doc_idx = doc_idx[order]
    shingles = shingles[order]

    starts, doc_counts = arrays.find_runs(shingles)
    shingles = shingles[starts]
    doc_hashes = arrays.hash_integers(np.arange(len(chunk)))
    encoded_signatures = pa.array(
        np.add.reduceat(doc_hashes[doc_idx], starts)
    ).dictionary_encode()
    fragment_ids = encoded_signatures.indices.to_numpy()
    num_fragments = len(encoded_signatures.dictionary)

    representative_idx = np.empty(num_fragments, np.int64)
    representative_idx[fragment_ids] = np.arange(len(fragment_ids))
    fragment_idx, member_idx = arrays.expand_ranges(
        starts[representative_idx], doc_counts[representative_idx]
    )
    documents = _build_padded_table(
        _POSTINGS_SCHEMA,
        bucket=(arrays.hash_integers(chunk["key"].to_numpy()) % buckets).astype(
            np.int32
        ),
        key=chunk["key"],
        size=np.bincount(doc_idx, minlength=len(chunk)),
        fragments=arrays.to_list_array(
            first_fragment
            + fragment_idx[np.argsort(doc_idx[member_idx], kind="stable")],
            np.bincount(doc_idx[member_idx], minlength=len(chunk)),
        ),
    )

    bucket = ((shingles >> 32) * buckets >> 32).astype(np.int32)
    bucket_starts, lengths = arrays.find_runs(bucket)
    posting_blocks = _build_padded_table(
        _POSTINGS_SCHEMA,
        bucket=bucket[bucket_starts],
        first_fragment=np.full(len(bucket_starts), first_fragment),
        postings=arrays.to_binary_array(
            shingles << _FRAGMENT_BITS | fragment_ids.astype(np.uint64), lengths
        ),
        holders=arrays.to_binary_array(doc_counts.astype(np.uint32), lengths),
    )
    return pa.concat_tables([documents, posting_blocks]), num_fragments


def _build_posting_lists(bucket: pa.Table) -> pa.Table:
    """Map each fragment to the multi-document posting lists it belongs to in this bucket.

    A list's ``id`` is the minimum hash of its shingles, so it is the same for all its fragments.
    """
    is_document = pc.is_valid(bucket["key"])
    documents = bucket.filter(is_document)
    posting_blocks = bucket.filter(pc.invert(is_document))
    postings, block_sizes = arrays.from_binary_array(
        posting_blocks["postings"].combine_chunks(), np.uint64
    )
    doc_counts = arrays.from_binary_array(
        posting_blocks["holders"].combine_chunks(), np.uint32
    )[0]

    order = np.argsort(postings)
    starts, counts = arrays.find_runs(postings[order] >> _FRAGMENT_BITS)
    lengths = np.add.reduceat(doc_counts[order], starts, dtype=np.int64)
    starts, counts, lengths = (
        column[lengths > 1] for column in (starts, counts, lengths)
    )
    shingle_idx, posting_idx = arrays.expand_ranges(starts, counts)

    block_idx = (
        np.searchsorted(
            arrays.lengths_to_offsets(block_sizes), order[posting_idx], "right"
        )
        - 1
    )
    local_fragment_ids = (postings[order[posting_idx]] % 2**_FRAGMENT_BITS).astype(
        np.int64
    )
    fragment_ids = (
        posting_blocks["first_fragment"].to_numpy()[block_idx] + local_fragment_ids
    )
    signatures = np.add.reduceat(
        arrays.hash_integers(fragment_ids), arrays.lengths_to_offsets(counts)[:-1]
    )
    salt = arrays.hash_integers(bucket["bucket"][:1].to_numpy())
    shingle_hashes = arrays.hash_integers(
        (postings[order[starts]] >> _FRAGMENT_BITS) ^ salt
    )

    shingle_fragments = pa.table(
        {
            "fragment": fragment_ids,
            "signature": signatures.view(np.int64)[shingle_idx],
            "length": lengths[shingle_idx],
            "id": shingle_hashes.view(np.int64)[shingle_idx],
        }
    )
    posting_lists = (
        shingle_fragments.group_by(
            ["fragment", "signature", "length"], use_threads=False
        )
        .aggregate([([], "count_all"), ("id", "min")])
        .rename_columns({"count_all": "weight", "id_min": "id"})
    )
    tables = [
        _LISTS_SCHEMA.empty_table(),
        documents.select([name for name, _ in _DOCUMENT_FIELDS]),
        posting_lists,
    ]
    return pa.concat_tables(tables, promote_options="default").combine_chunks()

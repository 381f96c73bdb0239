"""Positional inverted index for phrase search over a corpus.

The index is a Parquet table of *segments*. Each segment holds the postings for a few megabytes of
whole documents, so frequent terms are spread across all segments and neither indexing nor search
requires a shuffle. The index is built once and can be reused for any number of benchmarks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline

from coverledger.llm import arrays
from coverledger.llm.tasks import limit_arrow_batch_size, share
from coverledger.llm.words import (
    GAP,
    LETTER,
    Words,
    chunk_slices,
    sanitized_text,
    split_words,
)
from coverledger.storage import materialize

SEGMENT_BYTES = 4 * 1024 * 1024
MATCH_SCHEMA = "key long, start long, end long, item_id string, exact boolean"

# Positions are 32-bit word offsets from the start of the segment, grouped by term.
_SEGMENT_SCHEMA = (
    "keys array<long>, word_counts array<long>,"
    " terms array<string>, frequencies array<long>, positions binary"
)
# Keep row groups small: each row is several megabytes, and readers buffer a whole row group.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}
_CANDIDATE_BATCH_SIZE = 1_000_000
# Larger than the distance between any two positions in a segment.
_POSITION_STRIDE = 2**33


def _classify_alphanumeric(character: str) -> int:
    return LETTER if character.isalnum() or not character.isascii() else GAP


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), _classify_alphanumeric)


@dataclass(frozen=True)
class Phrases:
    """Query phrases: the word n-grams of a set of items."""

    item_ids: pa.Array
    vocabulary: pa.Array
    by_length: list[tuple[np.ndarray, np.ndarray]]
    """Item indices and word codes (one row per phrase), grouped by phrase length."""

    @classmethod
    def of(cls, item_ids: list[str], texts: list[str], width: int) -> Self:
        """Extract n-grams. Items under ``width`` words yield one phrase, or none if wordless."""
        words = _tokenize(pa.array(texts, pa.string()))
        items = pa.array(item_ids, pa.string()).dictionary_encode()
        text_indices, columns = arrays.sliding_windows(
            words.codes, words.counts, width, filler=-1
        )
        rows = np.unique(
            np.column_stack([items.indices.to_numpy()[text_indices], *columns]), axis=0
        )
        lengths = (rows[:, 1:] >= 0).sum(axis=1)
        by_length = [
            (rows[lengths == n, 0], rows[lengths == n, 1 : n + 1]) for n in set(lengths)
        ]
        return cls(items.dictionary, words.vocabulary, by_length)


@dataclass(frozen=True)
class PositionalIndex:
    """Index of words: runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased."""

    segments: DataFrame

    @classmethod
    def build(
        cls, texts: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> Self:
        """Index every word in the (``key``, ``text``) rows and write the index to a new path."""

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    _build_segment(batch[rows])
                    for rows in chunk_slices(batch["text"], segment_bytes)
                )

        sanitized_df = limit_arrow_batch_size(texts).select(
            col("key").cast("long"), sanitized_text()
        )
        sanitized_df.mapInArrow(build_segments, _SEGMENT_SCHEMA).write.options(
            **_PARQUET_OPTIONS
        ).parquet(path)
        return cls.open(texts.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load an existing index from ``path``."""
        return cls(spark.read.schema(_SEGMENT_SCHEMA).parquet(path))

    def word_counts(self) -> DataFrame:
        """Return the word count (``n_words``) for each ``key``."""
        exploded_counts = inline(arrays_zip("keys", "word_counts"))
        return self.segments.select(exploded_counts).toDF("key", "n_words")

    def search(self, phrases: Phrases, slop: int = 0) -> DataFrame:
        """Find in-order phrase matches with at most ``slop`` intervening words.

        Returns ``key``, ``start`` and exclusive ``end`` (word offsets in the document), ``item_id``
        and ``exact`` (true if no words intervene). Overlapping matches with the same ``item_id``
        and ``exact`` may be merged. The phrases are broadcast, so the caller must bound their size.
        """
        broadcast_phrases = share(self.segments.sparkSession, phrases)

        def search_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from _Segment(batch[row : row + 1]).search(
                        broadcast_phrases.value, slop
                    )

        matches_df = materialize(
            limit_arrow_batch_size(self.segments).mapInArrow(
                search_segments, MATCH_SCHEMA
            )
        )
        broadcast_phrases.unpersist()
        return matches_df


def _build_segment(chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = _tokenize(chunk["text"])
    sorted_postings = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    )
    columns = {
        "keys": chunk["key"],
        "word_counts": words.counts,
        "terms": words.vocabulary,
        "frequencies": np.bincount(words.codes),
    }
    row = {
        name: arrays.to_list_array(values, [len(values)])
        for name, values in columns.items()
    }
    positions = arrays.to_binary_array(
        sorted_postings.astype(np.uint32), [len(sorted_postings)]
    )
    return pa.record_batch({**row, "positions": positions})


class _Segment:
    """A single index segment, deserialized for searching."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self._keys = row["keys"].flatten()
        self._terms = row["terms"].flatten()
        self._documents = arrays.lengths_to_offsets(
            row["word_counts"].flatten().to_numpy()
        )
        self._frequencies = row["frequencies"].flatten().to_numpy()
        self._starts = arrays.lengths_to_offsets(self._frequencies)
        self._positions = arrays.from_binary_array(row["positions"], np.uint32)[0]
        # Combine all posting lists into one sorted array to vectorize binary search across terms.
        entries = (
            arrays.lengths_to_parent_indices(self._frequencies) * _POSITION_STRIDE
            + self._positions
        )
        self._entries = np.concatenate([[-(2**62)], entries, [2**62]])

    def search(self, phrases: Phrases, slop: int) -> Iterator[pa.RecordBatch]:
        """Yield matches for the phrases whose terms all appear in this segment."""
        term_ids = pc.index_in(phrases.vocabulary, self._terms).fill_null(-1).to_numpy()
        for items, codes in phrases.by_length:
            has_all_terms = (term_ids[codes] >= 0).all(axis=1)
            items = items[has_all_terms]
            terms = term_ids[codes[has_all_terms]].astype(np.int64)
            min_frequencies = self._frequencies[terms].min(axis=1)
            for batch_slice in arrays.batch_slices(
                min_frequencies, _CANDIDATE_BATCH_SIZE
            ):
                phrase_idx, first, last = self._occurrences(terms[batch_slice], slop)
                if len(phrase_idx):
                    is_exact = last - first < terms.shape[1]
                    yield self._merged(
                        phrases, items[batch_slice][phrase_idx], is_exact, first, last
                    )

    def _occurrences(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Return each match's row index in ``terms``, first position and last position."""
        width = terms.shape[1]
        frequency_order = np.argsort(self._frequencies[terms], axis=1, kind="stable")
        rarest_terms = terms[np.arange(len(terms)), frequency_order[:, 0]]
        phrase_idx, posting_idx = arrays.expand_ranges(
            self._starts[rarest_terms], self._frequencies[rarest_terms]
        )

        # A candidate start is a posting's position minus its term's offset in the phrase. Intersect
        # the candidates with each remaining term's posting list, from rarest to most frequent.
        start = self._positions[posting_idx] - frequency_order[phrase_idx, 0]
        for rank in range(1, width):
            offset = frequency_order[phrase_idx, rank]
            next_position = self._next(terms[phrase_idx, offset], start + offset - slop)
            within_slop = next_position <= start + offset + slop
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]

        # Intervening words before the rarest term move the actual start up to `slop` words earlier.
        phrase_idx = np.repeat(phrase_idx, slop + 1)
        first = (start[:, None] - np.arange(slop + 1)).ravel()
        matches_first_term = self._next(terms[phrase_idx, 0], first) == first
        phrase_idx = phrase_idx[matches_first_term]
        first = first[matches_first_term]
        last = first
        for offset in range(1, width):
            last = self._next(terms[phrase_idx, offset], last + 1)
        is_match = (last - first < width + slop) & (
            self._owner(first) == self._owner(last)
        )
        return phrase_idx[is_match], first[is_match], last[is_match]

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first posting at or after a position, or an out-of-range sentinel."""
        entry_idx = np.searchsorted(self._entries, terms * _POSITION_STRIDE + positions)
        return np.minimum(
            self._entries[entry_idx] - terms * _POSITION_STRIDE, _POSITION_STRIDE // 2
        )

    def _owner(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._documents, positions, "right") - 1

    def _merged(
        self,
        phrases: Phrases,
        items: np.ndarray,
        is_exact: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
    ) -> pa.RecordBatch:
        group_offset = (2 * items.astype(np.int64) + is_exact) * _POSITION_STRIDE
        order = np.argsort(group_offset + first)
        running_end = np.maximum.accumulate((group_offset + last)[order])
        starts = np.flatnonzero(
            np.append(True, (group_offset + first)[order][1:] > running_end[:-1])
        )
        first_match_idx = order[starts]
        doc_idx = self._owner(first[first_match_idx])
        return pa.record_batch(
            {
                "key": self._keys.take(doc_idx),
                "start": first[first_match_idx] - self._documents[doc_idx],
                "end": np.maximum.reduceat(last[order], starts)
                + 1
                - self._documents[doc_idx],
                "item_id": phrases.item_ids.take(items[first_match_idx]),
                "exact": is_exact[first_match_idx],
            }
        )

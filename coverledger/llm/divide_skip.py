"""Task-local T-occurrence search over one shard of an inverted index (Li, Lu and Lu, 2008).

The search finds documents whose weighted overlap with a query's posting lists meets a threshold.
DivideSkip splits the lists into long and short, merges the short lists with a heap, and probes the
long lists only for candidates that can still reach the threshold.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coverledger.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from coverledger.llm.components import LinkAccumulator

# Coefficient from the paper: long lists contribute up to T / (mu * log2(longest) + 1) of overlap T.
_MU = 0.0085
_LISTS_PER_PROBE = 64


def merge_skip(
    postings: list[int], lists: list[tuple[int, int, int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield (document, weight) for each document whose total list weight meets the threshold.

    Each list is a (start, end, weight) tuple for a non-empty, ascending slice of ``postings``.
    """
    cursors = [start for start, _, _ in lists]
    heap = [(postings[start], list_index) for list_index, start in enumerate(cursors)]
    heapify(heap)
    while heap:
        # Pop lists until their weight meets the threshold. No document before the pivot can match.
        min_doc = pivot = heap[0][0]
        popped, weight = [], 0
        while heap and (weight < threshold or heap[0][0] == min_doc):
            pivot, list_index = heappop(heap)
            popped.append(list_index)
            weight += lists[list_index][2]
        if weight < threshold:
            return
        if pivot == min_doc:
            yield pivot, weight
            pivot += 1
        for list_index in popped:
            end = lists[list_index][1]
            cursors[list_index] = position = bisect_left(
                postings, pivot, cursors[list_index], end
            )
            if position < end:
                heappush(heap, (postings[position], list_index))


class InvertedLists:
    """Posting lists for one shard, with documents numbered from 0."""

    def __init__(self, list_ids: np.ndarray, lists_per_document: np.ndarray) -> None:
        self._stride = len(lists_per_document)
        self._ids, indices = np.unique(list_ids, return_inverse=True)
        self._entries = np.sort(
            indices * self._stride + lengths_to_parent_indices(lists_per_document)
        )
        self._postings = (self._entries % self._stride).tolist()

    def search(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        doc_range: range,
        min_overlaps: np.ndarray,
    ) -> np.ndarray:
        """Return the documents in ``doc_range`` whose weighted overlap meets their threshold.

        ``min_overlaps`` holds one threshold per document in the range and must be non-decreasing.
        """
        indices = np.searchsorted(self._ids, list_ids)
        base_keys = indices * self._stride
        starts = np.searchsorted(self._entries, base_keys + doc_range.start)
        ends = np.searchsorted(self._entries, base_keys + doc_range.stop)
        hits = np.flatnonzero(
            (self._ids.take(indices, mode="clip") == list_ids) & (ends > starts)
        )
        threshold = int(min_overlaps[0])
        if weights[hits].sum() < threshold:
            return hits[:0]

        hits = hits[np.argsort(starts[hits] - ends[hits], kind="stable")]
        long_budget = threshold / (_MU * math.log2(ends[hits[0]] - starts[hits[0]]) + 1)
        split = np.searchsorted(
            np.cumsum(weights[hits]), min(long_budget, threshold - 1), "right"
        )
        long_lists = hits[:split]
        short_lists = hits[split:]

        remaining_weight = int(weights[long_lists].sum())
        lists = list(
            zip(*(column[short_lists].tolist() for column in (starts, ends, weights)))
        )
        merged = list(merge_skip(self._postings, lists, threshold - remaining_weight))
        candidates, overlaps = np.array(merged, np.int64).reshape(-1, 2).T
        for offset in range(0, len(long_lists), _LISTS_PER_PROBE):
            is_viable = (
                overlaps + remaining_weight
                >= min_overlaps[candidates - doc_range.start]
            )
            candidates = candidates[is_viable]
            batch = long_lists[offset : offset + _LISTS_PER_PROBE]
            probe_keys = base_keys[batch, None] + candidates
            found_keys = self._entries.take(
                np.searchsorted(self._entries, probe_keys), mode="clip"
            )
            overlaps = overlaps[is_viable] + weights[batch] @ (found_keys == probe_keys)
            remaining_weight -= int(weights[batch].sum())
        return candidates[overlaps >= min_overlaps[candidates - doc_range.start]]


def search_shard(shard: pa.Table, min_jaccard: Fraction) -> pa.Table:
    """Summarize the links between a shard's query rows and its indexed rows.

    Rows have ``node``, ``copies``, ``size``, ``lists`` and ``visitor`` (true for query rows). A
    query is compared only with indexed rows that precede it in (size, node) order, so each pair is
    found once.
    """
    shard = shard.sort_by([(name, "ascending") for name in ("visitor", "size", "node")])
    num_indexed = len(shard) - pc.sum(shard["visitor"]).as_py()
    nodes = shard["node"].to_numpy()
    sizes = shard["size"].to_numpy()
    lists = shard["lists"].combine_chunks()
    counts = lists.value_lengths().to_numpy()
    offsets = lengths_to_offsets(counts)
    ids, weights = (lists.flatten().field(name).to_numpy() for name in ("id", "weight"))

    index = InvertedLists(ids[: offsets[num_indexed]], counts[:num_indexed])
    accumulator = LinkAccumulator(nodes, shard["copies"].to_numpy())
    keys = list(zip(sizes.tolist(), nodes.tolist(), strict=True))
    numerator, denominator = min_jaccard.as_integer_ratio()
    for query in range(num_indexed, len(shard)):
        size = keys[query][0]
        min_key = (math.ceil(min_jaccard * size),)
        start, end = (
            bisect_left(keys, key, 0, num_indexed) for key in (min_key, keys[query])
        )
        if start < end:
            # For set sizes a, b and overlap o: o / (a + b - o) >= t iff o >= (a + b) t / (1 + t).
            min_overlaps = -(
                -numerator * (size + sizes[start:end]) // (numerator + denominator)
            )
            span = slice(offsets[query], offsets[query + 1])
            matches = index.search(
                ids[span], weights[span], range(start, end), min_overlaps
            )
            accumulator.add(np.full(len(matches), query), matches)
    return accumulator.table()

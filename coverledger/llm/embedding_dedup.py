"""Group near-duplicate vectors using the epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least c lie within epsilon = sqrt(2 - 2c) of each other,
as do their projections onto any orthonormal axes. Vectors are sorted by their cell in a grid of
width epsilon over the leading principal axes. Intervals of the sorted vectors are joined
recursively, pruning pairs whose bounding boxes are more than epsilon apart. Spark runs the
recursion down to the block level, and tasks continue it within each remaining block pair.

The result is exact, but the cost depends on the data: the more variance the leading axes explain,
the more pairs are pruned. If vectors are spread evenly over many dimensions, no block pairs are
pruned.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    size,
    struct,
)

from coverledger.errors import InputError
from coverledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    expand_ranges,
)
from coverledger.llm.components import (
    LINK_SUMMARY_SCHEMA,
    LinkAccumulator,
    get_linked_rows,
    add_group_columns,
)
from coverledger.llm.expressions import hash128, integer_divide
from coverledger.llm.rows import KeyedRows
from coverledger.operators.sizing import shuffle_partitions
from coverledger.operators.windows import SlicedWindow, row_number
from coverledger.storage import materialize

# Maximum leading dimensions used for PCA. A lower value prunes less but never misses a link.
_MAX_BASIS_WIDTH = 1024
_FAN_OUT = 16
_TILE_ROWS = 512
# A block holds at most this many values (32 MB). Each vector adds 32 for its IDs and coordinates.
_BLOCK_NUMBERS, _NUMBERS_BESIDE_VECTOR = 2**22, 32
# Prevents rounding errors in the coordinates from pruning pairs right at the threshold.
_TOLERANCE = 1e-6


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    grid_dimensions: int = 8,
    block_rows: int | None = None,
) -> DataFrame:
    """Group (``vec_id``, ``embedding``) rows by cosine similarity, computed in double precision.

    Adds ``n_links``, the number of other rows linked directly; ``component_id``, the minimum ID in
    the connected component; and ``kept``, true for the first row of each component. ``block_rows``
    only affects partitioning and defaults to the result of ``rows_per_block``.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Neither are vectors of different lengths. The threshold is inclusive. Identical vectors are
    deduplicated before comparison, and one of each set of duplicate rows is kept. Null IDs sort
    last, and other columns pass through.
    """
    if not -1 <= min_cosine <= 1 or grid_dimensions < 1:
        raise InputError(
            "The cosine must be from -1 to 1, and the grid needs a dimension"
        )
    if block_rows is not None and block_rows < 1:
        raise InputError("A block needs at least one row")
    epsilon = math.sqrt(2 - 2 * min_cosine) + _TOLERANCE

    keyed = KeyedRows.of(vectors, "vec_id")
    members = (
        keyed.select("embedding")
        .filter(forall("embedding", lambda value: F.abs(value) < math.inf))
        .filter(exists("embedding", lambda value: value != 0))
        .withColumn("profile", hash128("embedding"))
    )
    points = materialize(
        members.groupBy("profile", "embedding").agg(
            F.min("key").alias("node"), F.count("*").alias("copies")
        )
    )
    count, width = points.agg(F.count("*"), F.max(size("embedding"))).first()
    axes = principal_axes(points, min(width or 1, _MAX_BASIS_WIDTH))[
        :, :grid_dimensions
    ]

    cores = vectors.sparkSession.sparkContext.defaultParallelism
    block_rows = block_rows or rows_per_block(count, width or 1, cores)
    ordered = _assign_grid_order(points, axes, epsilon, block_rows)
    pairs = find_candidate_block_pairs(
        ordered, math.ceil(count / block_rows), axes.shape[1], epsilon
    )

    def join_blocks(pair: pa.Table) -> pa.Table:
        return _join_blocks(pair, axes, min_cosine, epsilon)

    summaries = _group_by_block_pair(ordered, pairs).applyInArrow(
        join_blocks, LINK_SUMMARY_SCHEMA
    )
    nodes = points.withColumn("own_links", col("copies") - 1)
    return add_group_columns(keyed, get_linked_rows(members, nodes, summaries))


def rows_per_block(count: int, width: int, cores: int) -> int:
    """Return the largest block size that fits in a task and still gives every core a block pair.

    A block is shuffled once per pair it belongs to, so doubling the block size halves the shuffle
    volume. Larger blocks add no comparisons, because each task still prunes distant tiles.
    """
    parallelism_limit = math.ceil(count / math.ceil(math.sqrt(2 * cores)))
    memory_limit = max(1, _BLOCK_NUMBERS // (width + _NUMBERS_BESIDE_VECTOR))
    return min(max(parallelism_limit, _TILE_ROWS), memory_limit)


def principal_axes(points: DataFrame, width: int) -> np.ndarray:
    """Return the unit vectors' principal axes as orthonormal columns, by descending variance.

    Only the aggregated moments are collected to the driver.
    """
    sums = (
        points.select("embedding")
        .mapInArrow(partial(_compute_moments, width), "cell long, moment double")
        .groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
    )
    moments = np.zeros((width + 1, width + 1))
    moments.flat[sums["cell"].to_numpy()] = sums["moment"].to_numpy()
    count = max(moments[-1, -1], 1)
    totals = moments[-1, :-1]
    return np.linalg.eigh(moments[:-1, :-1] - np.outer(totals, totals) / count)[1][
        :, ::-1
    ]


def find_candidate_block_pairs(
    ordered: DataFrame, blocks: int, dimensions: int, epsilon: float
) -> DataFrame:
    """Return block pairs (``left`` <= ``right``) whose ``coordinates`` may be within epsilon.

    Intervals are split top-down, from the full range to single blocks. Interval pairs that are too
    far apart are pruned, so their block pairs are never generated.
    """

    def merge_boxes(child_boxes: DataFrame, span: int) -> DataFrame:
        return child_boxes.groupBy(
            integer_divide("interval", span).alias("interval")
        ).agg(
            array(*(F.min(col("low")[axis]) for axis in range(dimensions))).alias(
                "low"
            ),
            array(*(F.max(col("high")[axis]) for axis in range(dimensions))).alias(
                "high"
            ),
        )

    def key_by_parent(boxes: DataFrame, side: str, name: str) -> DataFrame:
        return boxes.select(
            integer_divide("interval", _FAN_OUT).alias(side), struct("*").alias(name)
        )

    a, b = col("a"), col("b")
    gaps = (
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0.0)
        )
        for axis in range(dimensions)
    )
    is_candidate = (a["interval"] <= b["interval"]) & (
        sum(gap**2 for gap in gaps) <= epsilon**2
    )

    corners = ordered.select("block", "coordinates", "coordinates").toDF(
        "interval", "low", "high"
    )
    block_boxes = materialize(merge_boxes(corners, 1))
    spans = [1]
    while spans[0] * _FAN_OUT < blocks:
        spans.insert(0, spans[0] * _FAN_OUT)

    pairs = (
        ordered.sparkSession.range(0, 1, 1, 1).select("id", "id").toDF("left", "right")
    )
    for span in spans:
        boxes = merge_boxes(block_boxes, span) if span > 1 else block_boxes
        pairs = (
            pairs.join(key_by_parent(boxes, "left", "a"), "left")
            .join(key_by_parent(boxes, "right", "b"), "right")
            .filter(is_candidate)
            .select(a["interval"].alias("left"), b["interval"].alias("right"))
        )
    return materialize(pairs)


def _assign_grid_order(
    points: DataFrame, axes: np.ndarray, epsilon: float, block_rows: int
) -> DataFrame:
    """Add each point's projected ``coordinates``, its ``rank`` in grid order and its ``block``."""

    @arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        return pa.array(list(_unit_vectors(embeddings, len(axes)) @ axes))

    projected = points.drop("profile").withColumn("coordinates", project("embedding"))
    cell = array(
        *(floor(col("coordinates")[n] / epsilon) for n in range(axes.shape[1]))
    )
    sort_keys = [size("embedding"), cell, col("coordinates")[0], "node"]
    ranked = SlicedWindow([], sort_keys).apply(projected, rank=row_number())
    return ranked.withColumn("block", integer_divide(col("rank") - 1, block_rows))


def _group_by_block_pair(ordered: DataFrame, pairs: DataFrame) -> GroupedData:
    """Group vectors by block pair and length, assigning the pairs to partitions round-robin.

    A vector is shuffled once per block pair, so its coordinates are dropped to reduce the shuffle.
    """
    num_tasks = shuffle_partitions(ordered)
    pair_id = integer_divide(col("right") * (col("right") + 1), 2) + col("left")
    pair_blocks = pairs.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    return (
        ordered.drop("coordinates")
        .join(pair_blocks, "block")
        .withColumns(
            {"task": (pair_id % num_tasks).cast("int"), "length": size("embedding")}
        )
        .repartitionById(num_tasks, "task")
        .groupBy("task", "left", "right", "length")
    )


def _rescale_embeddings(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flat values and lengths, scaling vectors by powers of two to keep squares finite."""
    values = embeddings.flatten().to_numpy().astype(np.float64)
    lengths = embeddings.value_lengths().to_numpy()
    exponents = np.frexp(
        np.maximum.reduceat(np.abs(values), lengths_to_offsets(lengths)[:-1])
    )[1]
    return np.ldexp(values, -exponents[lengths_to_parent_indices(lengths)]), lengths


def _unit_vectors(embeddings: pa.Array, width: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``width``."""
    values, lengths = _rescale_embeddings(embeddings)
    starts = lengths_to_offsets(lengths)[:-1]
    rows, indices = expand_ranges(starts, np.minimum(lengths, width))
    resized = np.zeros((len(lengths), width))
    resized[rows, indices - starts[rows]] = values[indices]
    return resized / np.sqrt(np.add.reduceat(values**2, starts))[:, None]


def _compute_moments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Accumulate X.T @ X over the unit vectors. An extra column of ones gives sums and count."""
    moments = np.zeros((width + 1, width + 1))
    for batch in batches:
        augmented = np.column_stack(
            [_unit_vectors(batch["embedding"], width), np.ones(len(batch))]
        )
        moments += augmented.T @ augmented
    cells = np.flatnonzero(moments)
    yield pa.record_batch({"cell": cells, "moment": moments.flat[cells]})


def _join_blocks(
    pair: pa.Table, axes: np.ndarray, min_cosine: float, epsilon: float
) -> pa.Table:
    """Summarize the links between two blocks, or within a block paired with itself."""
    points = pair.sort_by("rank")
    embeddings = points["embedding"].combine_chunks()
    accumulator = LinkAccumulator(
        points["node"].to_numpy(), points["copies"].to_numpy()
    )
    coordinates = _unit_vectors(embeddings, len(axes)) @ axes
    vectors = _rescale_embeddings(embeddings)[0].reshape(len(points), -1)
    norms = np.linalg.norm(vectors, axis=1)
    # Prefilter pairs in float32, with a margin larger than the worst-case rounding error.
    unit32 = (vectors / norms[:, None]).astype(np.float32)
    cutoff = min_cosine - (vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)

    def get_row_range(side: str) -> range:
        block = points[side][0].as_py()
        return range(*np.searchsorted(points["block"].to_numpy(), [block, block + 1]))

    for left, right in _iter_candidate_tile_pairs(
        coordinates, get_row_range("left"), get_row_range("right"), epsilon
    ):
        is_candidate = (
            unit32[left.start : left.stop] @ unit32[right.start : right.stop].T
            >= cutoff
        )
        a = left.start + np.flatnonzero(is_candidate.any(axis=1))
        b = right.start + np.flatnonzero(is_candidate.any(axis=0))
        is_linked = (
            vectors[a] @ vectors[b].T / np.outer(norms[a], norms[b]) >= min_cosine
        )
        rows, columns = np.nonzero(is_linked & (a[:, None] < b))
        accumulator.add(a[rows], b[columns])
    return accumulator.table()


def _iter_candidate_tile_pairs(
    coordinates: np.ndarray, left: range, right: range, epsilon: float
) -> Iterator[tuple[range, range]]:
    """Recursively bisect two intervals into tiles, pruning distant and symmetric pairs."""
    if not left or not right or left.start >= right.stop:
        return
    a = coordinates[left.start : left.stop]
    b = coordinates[right.start : right.stop]
    gaps = np.maximum(
        a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)
    ).clip(min=0)
    if gaps @ gaps > epsilon**2:
        return
    if max(len(left), len(right)) <= _TILE_ROWS:
        yield left, right
    elif len(left) >= len(right):
        for half in (left[: len(left) // 2], left[len(left) // 2 :]):
            yield from _iter_candidate_tile_pairs(coordinates, half, right, epsilon)
    else:
        for half in (right[: len(right) // 2], right[len(right) // 2 :]):
            yield from _iter_candidate_tile_pairs(coordinates, left, half, epsilon)

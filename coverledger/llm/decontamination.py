"""Detect benchmark contamination in training documents."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    size,
    sort_array,
    struct,
)

from coverledger.errors import InputError
from coverledger.llm.expressions import record
from coverledger.llm.positional_index import (
    MATCH_SCHEMA,
    SEGMENT_BYTES,
    Phrases,
    PositionalIndex,
)
from coverledger.llm.rows import KeyedRows
from coverledger.llm.words import sanitized_text
from coverledger.storage import new_scratch_path


@dataclass(frozen=True)
class SearchSettings:
    """Match criteria. The segment and block sizes limit memory use and don't affect the counts."""

    window_words: int = 10
    slop: int = 2
    """Maximum number of intervening words allowed in a proximity match of a window."""
    segment_bytes: int = SEGMENT_BYTES
    block_characters: int = 2_000_000
    """Target size of the benchmark block that is broadcast for each pass over the index."""

    def __post_init__(self) -> None:
        if (
            self.slop < 0
            or min(self.window_words, self.segment_bytes, self.block_characters) < 1
        ):
            raise InputError(f"Not usable: {self}")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Search the documents for every word n-gram in a benchmark of ``item_id`` and ``text`` rows.

    Adds ``matches``, the sorted (``start``, ``end``, ``item_id``, ``exact``) spans in word offsets;
    ``n_words``; ``n_hit``, the word count in exact matches; ``n_near``, the word count in exact or
    proximity matches; ``item_ids`` of the exact matches, as sorted strings; and ``contaminated``.

    An item shorter than the window size is treated as one window. Null or empty text has no words,
    so such documents are clean and such items never match. Long texts are not truncated, and
    matches never cross document boundaries. Items that share an ID count once, and a null ID is
    treated as an empty string. Duplicate documents are reported separately, and other columns pass
    through.
    """
    keyed = KeyedRows.of(docs)
    index = _build_index(keyed, settings)
    span = struct("start", "end", "item_id", "exact")
    matches_by_doc = (
        search_benchmark(index, benchmark, settings)
        .groupBy("key")
        .agg(sort_array(collect_set(span)).alias("matches"))
    )
    matches = coalesce("matches", array())
    exact_matches = F.filter(matches, lambda match: match["exact"])
    return keyed.attach(
        index.word_counts().join(matches_by_doc, "key", "left"),
        matches=matches,
        n_words="n_words",
        n_hit=_count_covered_words(exact_matches),
        n_near=_count_covered_words(matches),
        item_ids=sort_array(array_distinct(exact_matches["item_id"])),
        contaminated=size(exact_matches) > 0,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(slop=0),
) -> DataFrame:
    """Drop rows that match the benchmark, keeping the input schema. Defaults to exact matching."""
    keyed = KeyedRows.of(docs)
    matches = search_benchmark(_build_index(keyed, settings), benchmark, settings)
    return keyed.attach(matches.select("key"), "left_anti")


def search_benchmark(
    index: PositionalIndex,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Search the index one block of items at a time, so the benchmark can be of any size."""
    empty_df = benchmark.sparkSession.createDataFrame([], MATCH_SCHEMA).limit(0)
    results = (
        index.search(phrases, settings.slop)
        for phrases in _iter_benchmark_blocks(benchmark, settings)
    )
    return reduce(DataFrame.union, results, empty_df)


def _build_index(keyed: KeyedRows, settings: SearchSettings) -> PositionalIndex:
    path = new_scratch_path(keyed.rows.sparkSession, "index")
    return PositionalIndex.build(keyed.select("text"), path, settings.segment_bytes)


def _iter_benchmark_blocks(
    benchmark: DataFrame, settings: SearchSettings
) -> Iterator[Phrases]:
    """Stream items to the driver, yielding a block once it reaches or exceeds the target size."""
    item_id_str = coalesce(col("item_id").cast("string"), lit(""))
    ids, texts, block_size = [], [], 0
    for item_id, text in benchmark.select(
        item_id_str, sanitized_text()
    ).toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        block_size += len(item_id) + len(text) + 1
        if block_size >= settings.block_characters:
            yield Phrases.of(ids, texts, settings.window_words)
            ids, texts, block_size = [], [], 0
    if ids:
        yield Phrases.of(ids, texts, settings.window_words)


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. Spans must be sorted by start offset."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        newly_covered = max_end - greatest(acc["reach"], span["start"])
        return record(words=acc["words"] + newly_covered, reach=max_end)

    zero = lit(0).cast("long")
    return aggregate(spans, record(words=zero, reach=zero), merge_span)["words"]

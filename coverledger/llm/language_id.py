"""Identify a text's language from word frequencies, backing off to character n-grams.

A known word is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its known n-grams, at the highest order with a match (Jauhiainen, Lindén and
Jauhiainen, 2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, isnotnull, log

from coverledger.errors import InputError
from coverledger.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    lengths_to_parent_indices,
    find_runs,
    hash_integers,
    expand_ranges,
)
from coverledger.llm.rows import pack_rows, unpack_rows
from coverledger.llm.tallies import PACKED, FrequencyCounts, combine
from coverledger.llm.tasks import limit_arrow_batch_size, share
from coverledger.llm.words import (
    CHUNK_BYTES,
    chunk_slices,
    fingerprint_words,
    sanitized_text,
    split_letter_runs,
)
from coverledger.operators.joins import join_lookup
from coverledger.operators.sizing import partitions_for
from coverledger.storage import materialize

UNDETERMINED = "und"
# Exceeds the number of written languages, so a column with more values can't be language labels.
MAX_LANGUAGES = 10_000

_WHOLE_WORD_ORDER = 0
# A feature unseen in a language is treated as this many times rarer than the pruning threshold.
_UNSEEN_PENALTY = 10
# Counts get one bucket per this many bytes of stored examples, which bounds the bucket size.
_EXAMPLE_BYTES_PER_BUCKET = 16 * 1024 * 1024
# Multiplier for the n-gram rolling hash: an odd number with evenly distributed bits.
_NGRAM_HASH_BASE = 0xD1342543DE82EF95


@dataclass(frozen=True)
class FrequencyTable:
    """Lookup table from word or n-gram hashes to their per-language log-frequency margins."""

    features: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    languages: np.ndarray
    margins: np.ndarray
    """The log frequency minus the log frequency of an unseen feature."""
    directory: np.ndarray
    """For each hash prefix, the index of the first feature at or above it."""

    @classmethod
    def of(cls, entries: pa.Table) -> Self:
        """Build the table from rows of ``feature``, ``language`` and ``margin``."""
        entries = entries.sort_by([("feature", "ascending"), ("language", "ascending")])
        features = entries["feature"].to_numpy()
        starts, lengths = find_runs(features)
        languages = entries["language"].to_numpy()
        margins = entries["margin"].to_numpy()
        features = features[starts]
        bits = len(starts).bit_length() + 2
        lower_bounds = (np.arange(2**bits, dtype=np.uint64) << (64 - bits)).view(
            np.int64
        )
        directory = np.searchsorted(features[:-1], lower_bounds).astype(np.int32)
        return cls(features, starts, lengths, languages, margins, directory)

    def places(self, features: np.ndarray) -> np.ndarray:
        """Return each feature's index in the table, which is only meaningful for known features.

        Binary search is needed only for the few features that sort after their directory entry.
        """
        prefixes = features.view(np.uint64) >> (65 - len(self.directory).bit_length())
        indices = self.directory[prefixes.view(np.int64)].astype(np.intp)
        collisions = np.flatnonzero(self.features[indices] < features)
        indices[collisions] = np.searchsorted(self.features[:-1], features[collisions])
        return indices

    def mean_margins(
        self, word_indices: np.ndarray, features: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return a word-by-language matrix of mean margins over known features, or 0 if none."""
        if not len(self.features):
            return np.zeros(shape)
        indices = self.places(features)
        known = np.flatnonzero(self.features[indices] == features)
        word_indices = word_indices[known]
        indices = indices[known]
        matches, entries = expand_ranges(self.starts[indices], self.lengths[indices])
        cells = word_indices[matches] * shape[1] + self.languages[entries]
        sums = np.bincount(cells, self.margins[entries], shape[0] * shape[1]).reshape(
            shape
        )
        return sums / np.bincount(word_indices, minlength=shape[0]).clip(min=1)[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """Languages by descending training word count, with frequency tables in backoff order."""

    languages: tuple[str, ...]
    tables: dict[int, FrequencyTable]

    def score_words(self, vocabulary: pa.Array) -> np.ndarray:
        """Return a word-by-language matrix of log-likelihood ratios against an unseen word."""
        scores = np.zeros((len(vocabulary), len(self.languages)))
        unknown = np.arange(len(vocabulary))
        for order, table in self.tables.items():
            word_indices, features = _extract_features(vocabulary.take(unknown), order)
            margins = table.mean_margins(
                word_indices, features, (len(unknown), len(self.languages))
            )
            scores[unknown] = margins
            unknown = unknown[~margins.any(axis=1)]
        return scores

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability."""
        labels = pa.array([*self.languages, UNDETERMINED])
        best = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            words = split_letter_runs(pc.utf8_lower(texts))
            text_indices = lengths_to_parent_indices(words.counts)
            by_language = np.ascontiguousarray(self.score_words(words.vocabulary).T)
            totals = np.stack(
                [
                    np.bincount(text_indices, scores[words.codes], len(texts))
                    for scores in by_language
                ]
            )
            has_letters = np.asarray(pc.match_substring_regex(texts, r"\pL"))
            best[has_letters] = totals.argmax(axis=0)[has_letters]
            score[has_letters] = (
                1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)[has_letters]
            )
        return pa.StructArray.from_arrays(
            [labels.take(best), pa.array(score)], ["lang", "score"]
        )


def fit_languages(
    examples: DataFrame, longest_gram: int = 5, max_entries: int = 4_000_000
) -> LanguageModel:
    """Fit a model on the word and n-gram counts of every ``text`` whose ``lang`` is not null.

    The counts cover all examples and stay on the cluster. Features are pruned by relative frequency
    within their language, with a threshold that limits the model to ``max_entries`` entries for
    any corpus. Pruned words are scored through their n-grams.
    """
    buckets = partitions_for(examples, _EXAMPLE_BYTES_PER_BUCKET)
    word_counts = (
        limit_arrow_batch_size(examples)
        .filter(isnotnull("lang"))
        .select(col("lang").cast("string"), sanitized_text())
        .mapInArrow(partial(_count_words, buckets), f"lang string, {PACKED}")
        .repartition("lang", "bucket")
        .sortWithinPartitions("lang", "bucket")
    )
    orders = (_WHOLE_WORD_ORDER, *range(longest_gram, 0, -1))
    feature_counts = materialize(
        word_counts.mapInArrow(
            partial(_count_features, orders, buckets),
            f"lang string, order int, {PACKED}",
        )
        .groupBy("order", "bucket")
        .applyInArrow(
            _aggregate_bucket, "lang string, order int, feature long, count long"
        )
    )
    totals = materialize(
        feature_counts.groupBy("lang", "order").agg(F.sum("count").alias("total"))
    )
    by_size = totals.filter(col("order") == _WHOLE_WORD_ORDER).orderBy(
        desc("total"), "lang"
    )
    languages = tuple(row["lang"] for row in by_size.take(MAX_LANGUAGES + 1))
    if len(languages) > MAX_LANGUAGES:
        raise InputError(f"The column lang has more than {MAX_LANGUAGES} values")
    if not languages:
        return LanguageModel((), {})

    min_frequency = len(languages) * len(orders) / max_entries
    frequency = col("count") / col("total")
    entries = (
        join_lookup(feature_counts, totals, ["lang", "order"], "inner")
        .filter(frequency >= min_frequency)
        .withColumn(
            "margin", log(frequency / min_frequency * _UNSEEN_PENALTY).cast("float")
        )
        .select("lang", "order", "feature", "margin")
        .toArrow()
    )
    entries = entries.append_column(
        "language", pc.index_in(entries["lang"], pa.array(languages))
    )
    tables = {
        n: FrequencyTable.of(entries.filter(pc.field("order") == n)) for n in orders
    }
    return LanguageModel(languages, tables)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability among the model's languages.

    Predictions use the full text and nothing else, so identical texts get identical results and
    there is no shuffle. A text that is null or has no letters is ``und`` with score 0, as is every
    text if the model has no languages. Ties, such as for an unknown script, go to the language with
    the most training words. Other columns pass through.
    """
    shared_model = share(docs.sparkSession, model)
    # Scoring a chunk allocates a matrix of distinct words by languages, so bound the chunk size.
    max_bytes = min(CHUNK_BYTES, 32 * CHUNK_BYTES // max(len(model.languages), 1))

    @arrow_udf("struct<lang string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                shared_model.value.predict(texts[chunk])
                for chunk in chunk_slices(texts, max_bytes)
            ]
        )

    predicted = pack_rows(limit_arrow_batch_size(docs), found=predict(sanitized_text()))
    return unpack_rows(predicted, lang_pred="found.lang", score="found.score")


def _extract_features(
    vocabulary: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and hashes of words or their n-grams. Short words yield one n-gram."""
    if order == _WHOLE_WORD_ORDER:
        return np.arange(len(vocabulary)), fingerprint_words(vocabulary).view(np.int64)
    # Mark word boundaries with spaces, except for unigrams, where a lone space is uninformative.
    padded = pc.binary_join_element_wise(
        "", vocabulary.cast(pa.string()), "", " " * (order > 1)
    )
    padded = pc.utf8_rpad(padded, order)
    concatenated = from_binary_array(padded, np.uint8)[0].tobytes().decode()
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
    hashes = code_points.astype(np.uint64)
    for step in range(1, order):
        hashes *= _NGRAM_HASH_BASE
        hashes[:-step] += code_points[step:]
    lengths = pc.utf8_length(padded).to_numpy()
    word_indices, starts = expand_ranges(
        lengths_to_offsets(lengths)[:-1], lengths - (order - 1)
    )
    return word_indices, hash_integers(hashes[starts]).view(np.int64)


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang.cast(pa.string()), batch.filter(pc.equal(batch["lang"], lang))


def _count_words(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_chunk_counts() -> Iterator[tuple[pa.Scalar, FrequencyCounts]]:
        for lang, batch in _split_by_language(batches):
            for chunk in chunk_slices(batch["text"]):
                words = split_letter_runs(pc.utf8_lower(batch["text"][chunk]))
                yield lang, FrequencyCounts(words.vocabulary, np.bincount(words.codes))

    for lang, totals in combine(iter_chunk_counts()):
        yield totals.packed(buckets, lang=lang)


def _count_features(
    orders: tuple[int, ...], buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_chunk_counts() -> Iterator[tuple[tuple[pa.Scalar, int], FrequencyCounts]]:
        word_counts = (
            (lang, FrequencyCounts.of_packed_words(rows))
            for lang, rows in _split_by_language(batches)
        )
        for lang, words in combine(word_counts):
            for chunk in chunk_slices(words.items, CHUNK_BYTES // 4):
                for order in orders:
                    word_indices, features = _extract_features(
                        words.items[chunk], order
                    )
                    counts = FrequencyCounts(
                        pa.array(features), words.counts[chunk][word_indices]
                    )
                    yield (lang, order), FrequencyCounts.sum([counts])

    for (lang, order), totals in combine(iter_chunk_counts()):
        yield totals.packed(buckets, lang=lang, order=pa.scalar(order, pa.int32()))


def _aggregate_bucket(rows: pa.Table) -> pa.Table:
    def aggregate_language(lang: pa.Scalar, packed: pa.RecordBatch) -> pa.Table:
        totals = FrequencyCounts.sum([FrequencyCounts.of_packed_hashes(packed)])
        labels = [
            pa.repeat(label, len(totals.counts)) for label in (lang, packed["order"][0])
        ]
        return pa.table(
            [*labels, totals.items, totals.counts],
            ["lang", "order", "feature", "count"],
        )

    [batch] = rows.combine_chunks().to_batches()
    return pa.concat_tables(
        aggregate_language(*group) for group in _split_by_language([batch])
    )

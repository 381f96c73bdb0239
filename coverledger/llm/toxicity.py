"""Score document toxicity from abusive and threatening clauses.

The grammar in ``toxicity_grammar`` assigns each clause a weight. From labelled documents, the model
learns which words are insults and how much weight makes a document of a given length toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    avg,
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    when,
    xxhash64,
)

from coverledger.llm import arrays
from coverledger.llm.rows import pack_rows, unpack_rows
from coverledger.llm.tasks import limit_arrow_batch_size, share
from coverledger.llm.toxicity_grammar import (
    COMMON_INSULTS,
    PUNCTUATION,
    WORDS,
    Symbol,
    compose_grammar,
)
from coverledger.llm.transducer import Transducer
from coverledger.llm.words import (
    SIGN,
    Words,
    chunk_slices,
    hash_words,
    letters,
    sanitized_text,
    split_words,
)
from coverledger.storage import materialize

THRESHOLD = 0.5

_TOKEN_SYMBOLS = {
    **{mark: int(symbol) for symbol, marks in PUNCTUATION.items() for mark in marks},
    **{word: int(symbol) for symbol, words in WORDS.items() for word in words.split()},
}
_ALL_PUNCTUATION = "".join(PUNCTUATION.values())
_UNLABELLED = -1
_STEM_LENGTH = 5

# Pseudocount of toxic documents added to each common insult.
_INSULT_PRIOR_COUNT = 30
# A word is an insult if the Wilson lower bound on its toxic rate, at this many standard errors,
# is at least this fraction of the way from the base rate to 1.
_STANDARD_ERRORS, _LEAST_SEVERITY = 2.0, 1 / 3
# Coefficients used when there are no labels, and the strength of regularization towards them.
_PRIOR, _PRIOR_STRENGTH = (-3.0, 2.0, 1.0), 0.1
_NEWTON_STEPS = 100

_MATCH_SCHEMA = "struct<n_words long, clauses array<struct<text string, threat boolean, weight double>>>"


@dataclass(frozen=True)
class Lexicon:
    """Candidate insults and stems, with their document counts in toxic and clean examples."""

    words: pa.Array
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float

    def severity(
        self, entry_ids: np.ndarray, held_out_labels: np.ndarray
    ) -> np.ndarray:
        """Return each entry's severity, up to 1, leaving the example's label out of the counts."""
        toxic = self.toxic[entry_ids] - (held_out_labels == 1)
        total = (toxic + self.clean[entry_ids] - (held_out_labels == 0)).clip(min=1)
        z = _STANDARD_ERRORS
        margin = z * np.sqrt(toxic * (total - toxic) / total + z**2 / 4)
        wilson_bound = (toxic + z**2 / 2 - margin) / (total + z**2)
        severity = (wilson_bound - self.toxic_share) / (1 - self.toxic_share)
        return np.where(severity >= _LEAST_SEVERITY, severity, 0.0)


@dataclass(frozen=True)
class ClauseMatcher:
    """Finds abusive and threatening clauses using the grammar and an insult lexicon."""

    grammar: Transducer
    lexicon: Lexicon

    def match(self, texts: pa.Array, held_out_labels: np.ndarray) -> pa.StructArray:
        """Return each text's word count and the clauses that match the grammar."""
        words = _tokenize(texts)
        doc_indices = arrays.lengths_to_parent_indices(words.counts)
        symbols, severities = self._classify(words, held_out_labels[doc_indices])

        # The grammar resets on each line, so it only needs to run on lines that could match.
        line_ids = _assign_segment_ids(symbols == Symbol.LINE_END)
        candidate_lines = line_ids[
            (symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)
        ]
        positions = np.flatnonzero(np.isin(line_ids, candidate_lines, kind="table"))
        outputs, weights = self.grammar.run(symbols[positions])
        is_threat = outputs == Symbol.THREAT
        weights *= np.where(outputs == Symbol.ABUSE, severities[positions], is_threat)

        is_end = np.isin(outputs, (Symbol.CLAUSE_END, Symbol.LINE_END))
        starts, lengths = arrays.find_runs(_assign_segment_ids(is_end))
        clause_weights = np.add.reduceat(weights, starts)
        is_match = clause_weights > 0
        clause_positions = positions[
            arrays.expand_ranges(starts[is_match], lengths[is_match] - 1)[1]
        ]
        clause_tokens = words.vocabulary.take(words.codes[clause_positions])
        clauses = pa.StructArray.from_arrays(
            [
                pc.binary_join(
                    arrays.to_list_array(clause_tokens, lengths[is_match] - 1), " "
                ),
                pa.array(np.logical_or.reduceat(is_threat, starts)[is_match]),
                pa.array(clause_weights[is_match]),
            ],
            ["text", "threat", "weight"],
        )
        clause_counts = np.bincount(
            doc_indices[positions[starts[is_match]]], minlength=len(texts)
        )
        is_punct = np.asarray(pc.is_in(words.vocabulary, pa.array(_ALL_PUNCTUATION)))[
            words.codes
        ]
        n_words = words.counts - np.bincount(
            doc_indices[is_punct], minlength=len(texts)
        )
        return pa.StructArray.from_arrays(
            [pa.array(n_words), arrays.to_list_array(clauses, clause_counts)],
            ["n_words", "clauses"],
        )

    def _classify(
        self, words: Words, held_out_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's grammar symbol and severity, which is 0 unless it is an insult."""
        classes = pa.array(_TOKEN_SYMBOLS.values(), pa.int8())
        predefined = classes.take(
            pc.index_in(words.vocabulary, pa.array(_TOKEN_SYMBOLS.keys()))
        )
        symbols = predefined.fill_null(Symbol.WORD).to_numpy()[words.codes]

        severities = np.zeros(len(symbols))
        for terms in _words_and_stems(words.vocabulary):
            entry_ids = (
                pc.index_in(terms, self.lexicon.words)
                .fill_null(-1)
                .to_numpy()[words.codes]
            )
            positions = np.flatnonzero((entry_ids >= 0) & (symbols == Symbol.WORD))
            severity = self.lexicon.severity(
                entry_ids[positions], held_out_labels[positions]
            )
            severities[positions] = np.maximum(severities[positions], severity)
        symbols[severities > 0] = Symbol.INSULT
        return symbols, severities


@dataclass(frozen=True)
class ToxicityModel:
    """A clause matcher and the logistic regression coefficients used to score its matches."""

    matcher: ClauseMatcher
    coefficients: tuple[float, ...]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_insults: int = 100_000,
) -> ToxicityModel:
    """Fit a model on documents that ``labels`` marks by ``doc_id`` as ``toxic`` (1) or clean (0).

    At most ``max_examples`` labels are sampled, by a hash of their id, so they fit in a broadcast
    join with the texts. The lexicon keeps the ``max_insults`` words with the strongest evidence.
    Labels other than 0 and 1 are ignored, and an id with conflicting labels counts as toxic. Unless
    both classes are present, the lexicon contains only the common insults.
    """
    sampled_labels = materialize(
        labels.select("doc_id", col("toxic").try_cast("int"))
        .filter(isnotnull("doc_id") & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = limit_arrow_batch_size(docs).select("doc_id", sanitized_text())
    examples = texts.join(broadcast(sampled_labels), "doc_id")
    toxic_share = examples.agg(avg("toxic")).first()[0] or 0.0
    if toxic_share in (0.0, 1.0):
        examples, toxic_share = examples.limit(0), 0.0
    matcher = ClauseMatcher(
        compose_grammar(), _learn_lexicon(examples, toxic_share, max_insults)
    )

    # Both features are log-scaled, so grouping by their rounded values leaves few rows to collect.
    matched = examples.select(
        "toxic", _match_documents(docs, matcher, col("toxic")).alias("found")
    )
    rounded_features = (
        F.round(feature, 2) for feature in _extract_features(col("found"))
    )
    histogram = (
        matched.groupBy(*rounded_features).agg(F.sum("toxic"), count("*")).collect()
    )
    return ToxicityModel(
        matcher, _fit_logistic(np.array(sorted(histogram), float).reshape(-1, 4))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the matched ``clauses`` (``text``, ``threat``, ``weight``).

    The score depends only on the full text, so identical texts get the same score and no shuffle
    is needed. A null or empty text has no clauses and scores the same as any other text without
    matches. Other columns pass through.
    """
    return unpack_rows(_add_score(docs, model), score="score", clauses="found.clauses")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with only the input columns."""
    return unpack_rows(_add_score(docs, model).filter(col("score") < threshold))


def _add_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    matched = pack_rows(
        limit_arrow_batch_size(docs),
        found=_match_documents(docs, model.matcher, lit(_UNLABELLED)),
    )
    terms = zip(
        (lit(1.0), *_extract_features(col("found"))), model.coefficients, strict=True
    )
    log_odds = sum(feature * coefficient for feature, coefficient in terms)
    return matched.withColumn("score", 1 / (1 + exp(-log_odds)))


def _match_documents(
    docs: DataFrame, matcher: ClauseMatcher, held_out_label: Column
) -> Column:
    matcher_bc = share(docs.sparkSession, matcher)

    @arrow_udf(_MATCH_SCHEMA)
    def match_clauses(texts: pa.Array, labels: pa.Array) -> pa.Array:
        matches = [
            matcher_bc.value.match(texts[chunk], labels[chunk].to_numpy())
            for chunk in chunk_slices(texts)
        ]
        return pa.concat_arrays(matches)

    return match_clauses(sanitized_text(), held_out_label)


def _extract_features(match_result: Column) -> tuple[Column, Column]:
    """Return log1p of the total clause weight and of the weight per 100 words.

    Adding 20 to the word count smooths the rate for short texts.
    """
    weight = aggregate(
        match_result["clauses"]["weight"], lit(0.0), lambda acc, w: acc + w
    )
    return log1p(weight), log1p(100 * weight / (match_result["n_words"] + 20))


def _learn_lexicon(
    examples: DataFrame, toxic_share: float, max_insults: int
) -> Lexicon:
    counts = examples.select("text", "toxic").mapInArrow(
        _count_documents, "word string, label long, documents long, contexts long"
    )
    common_insults = counts.sparkSession.tvf.explode(lit(COMMON_INSULTS.split())).toDF(
        "word"
    )
    prior_count = count_if(isnull("label")) * _INSULT_PRIOR_COUNT
    toxic, clean = col("toxic"), col("clean")
    min_toxic_share = toxic_share + _LEAST_SEVERITY * (1 - toxic_share)
    top_terms = (
        counts.unionByName(common_insults, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            _count_independent_documents(1) + prior_count,
            _count_independent_documents(0),
        )
        .toDF("word", "toxic", "clean")
        .filter((toxic > 1) & (toxic > min_toxic_share * (toxic + clean - 1)))
        .orderBy((toxic * toxic / (toxic + clean)).desc(), "word")
        .limit(max_insults)
        .toArrow()
    )
    counts = top_terms["toxic"].to_numpy(), top_terms["clean"].to_numpy()
    return Lexicon(top_terms["word"].combine_chunks(), *counts, toxic_share)


def _fit_logistic(histogram: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression using Newton's method with a bounded step size.

    Each row of ``histogram`` holds two features, the toxic count and the total count.
    """
    features = np.column_stack([np.ones(len(histogram)), histogram[:, :2]])
    toxic, total = histogram[:, 2], histogram[:, 3]
    coefficients = np.array(_PRIOR)
    for _ in range(_NEWTON_STEPS):
        scores = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (total * scores - toxic) + _PRIOR_STRENGTH * (
            coefficients - _PRIOR
        )
        hessian = features.T * (total * scores * (1 - scores)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(_PRIOR)), gradient
        )
        coefficients -= step / max(1.0, np.abs(step).max())
    return tuple(coefficients.tolist())


def _classify_character(character: str) -> int:
    return SIGN if character in _ALL_PUNCTUATION else letters(character)


def _tokenize(texts: pa.Array) -> Words:
    """Split each text into lowercase words and punctuation, expand "n't" and append a newline."""
    lowered = pc.utf8_lower(texts).cast(pa.string())
    for contraction in ("n't", "n’t"):
        lowered = pc.replace_substring(lowered, contraction, " not")
    return split_words(
        pc.binary_join_element_wise(lowered, "", "\n"), _classify_character
    )


def _assign_segment_ids(is_end: np.ndarray) -> np.ndarray:
    """Return each token's segment id, where ``is_end`` marks the last token of a segment."""
    return np.cumsum(is_end) - is_end


def _words_and_stems(vocabulary: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the words and their stems. Stems let unseen inflections of an insult match."""
    stems = pc.utf8_slice_codeunits(vocabulary, 0, _STEM_LENGTH)
    return vocabulary, pc.binary_join_element_wise(stems, "", "-")


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield document counts and a bitmap of hashed preceding tokens for each term and label."""
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(pc.equal(batch["toxic"], label))
            for words in (_tokenize(texts[chunk]) for chunk in chunk_slices(texts)):
                doc_indices = arrays.lengths_to_parent_indices(words.counts)
                hashes = hash_words(words.vocabulary)[words.codes]
                context_bits = 1 << (np.roll(hashes, 1) % 64)
                for terms in map(
                    pc.dictionary_encode, _words_and_stems(words.vocabulary)
                ):
                    num_terms = len(terms.dictionary)
                    codes = terms.indices.to_numpy()[words.codes]
                    pairs = np.sort(doc_indices * num_terms + codes)
                    contexts = np.zeros(num_terms, np.uint64)
                    np.bitwise_or.at(contexts, codes, context_bits)
                    columns = {
                        "word": terms.dictionary,
                        "label": np.full(num_terms, label),
                        "documents": np.bincount(
                            pairs[arrays.find_runs(pairs)[0]] % num_terms
                        ),
                        "contexts": contexts.view(np.int64),
                    }
                    yield pa.record_batch(columns)


def _count_independent_documents(label: int) -> Column:
    """Count a term's documents with ``label``, capped at its number of distinct preceding tokens.

    Without the cap, duplicating a toxic text would make all its rare words look like insults. The
    distinct count is estimated from the 64-bit context bitmap by linear counting.
    """
    has_label = col("label") == label
    unset_bits = 64 - bit_count(bit_or(when(has_label, col("contexts"))))
    num_contexts = F.round(-64 * log(unset_bits / 64)).cast("long")
    return least(F.sum(when(has_label, col("documents")).otherwise(0)), num_contexts)

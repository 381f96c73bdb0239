"""Detect credentials in text using regex patterns and Shannon entropy.

The scan is a single native column expression, so it needs no shuffle or Python UDF.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    arrays_zip,
    call_function,
    coalesce,
    col,
    flatten,
    get,
    instr,
    isnotnull,
    least,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    when,
)

from coverledger.llm.expressions import let, integer_divide, record, running_totals


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret. The group capturing the secret must end the match."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet with its window size and entropy threshold, in bits per character."""

    symbols: str
    window: int
    min_entropy: float

    @property
    def pattern(self) -> str:
        """Regex matching runs of the alphabet that are at least one window long."""
        return f"[{re.escape(self.symbols)}]{{{self.window},}}+"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# A random 24-character window has about 3.5 bits per character in hexadecimal and 4.25 in Base64.
HEXADECIMAL = CharacterClass(hexdigits, window=24, min_entropy=3.0)
BASE64 = CharacterClass(ascii_letters + digits + "+/_-", window=24, min_entropy=4.0)

# High-entropy false positives. A candidate is ignored if it contains a match for any of these.
ALLOW_LIST = (
    r"\A[0-9_/+-]++\z",  # numbers and dates
    r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z",  # UUIDs
    r"\A(?:[A-Za-z][a-z]{2,}+|(?:[A-Z]++|[a-z]++|[0-9]++)(?![^_/+-])|[_/+-])++\z",  # names, paths
    r"\Asha(?:1|256|384|512)-",  # integrity hashes
    r"(?i)abcdefghij|0123456789",  # alphabets
    r"(?i)example|placeholder|changeme",
)

ENTROPY_KIND = "entropy"
# Split long runs into characters this many windows at a time to bound memory usage.
WINDOWS_PER_CHUNK = 4096

# Sums of c log c use fixed-point arithmetic so rounding error doesn't accumulate across windows.
_FIXED_POINT_UNIT = 2.0**-40


def scan_secrets(
    docs: DataFrame,
    forms: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = (HEXADECIMAL, BASE64),
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``, ``entropy``) for each text.

    Each pattern in ``forms`` reports its leftmost, non-overlapping matches. A run of one character
    class is also reported, with kind ``entropy``, if any of its windows reaches the entropy
    threshold and the run is not allow-listed. The allow-list never suppresses pattern matches.
    Positions are zero-based code point offsets with exclusive ends. Spans are sorted by start, then
    by the order of ``forms`` and ``classes``. A pattern's span covers only the secret value unless
    ``whole_matches`` is set, which extends it to the full match (e.g. including the variable name).

    Null or empty text yields no secrets. Texts are scanned in full regardless of length, and rows
    are processed independently, so ids are not used. Other columns pass through.
    """
    text = coalesce(col("text"), lit(""))
    spans_by_detector = [
        *(
            _find_pattern_spans(text, secret_pattern, whole_matches)
            for secret_pattern in forms
        ),
        *(_find_high_entropy_spans(text, alphabet, allow_list) for alphabet in classes),
    ]
    ranked_spans = transform(
        array(*spans_by_detector),
        lambda spans, rank: transform(
            spans, lambda span: record(start=span["start"], rank=rank, span=span)
        ),
    )
    return docs.withColumn("secrets", sort_array(flatten(ranked_spans))["span"])


def peak_entropy(candidate: Column, alphabet: CharacterClass) -> Column:
    """Return the maximum sliding-window Shannon entropy of a run, in bits per character.

    A window's entropy is log w - (sum of c log c) / w over its character counts c. Long runs,
    such as embedded images, are processed in overlapping chunks that together cover every window.
    """
    width = alphabet.window
    chunk_pattern = f"(?s)(?=(.{{{width},{WINDOWS_PER_CHUNK + width - 1}}})).{{1,{WINDOWS_PER_CHUNK}}}"
    min_sums = transform(
        regexp_extract_all(candidate, lit(chunk_pattern), 1),
        lambda chunk: _min_count_log_sum(chunk, alphabet),
    )
    return math.log2(width) - array_min(min_sums) * (_FIXED_POINT_UNIT / width)


def _min_count_log_sum(chunk: Column, alphabet: CharacterClass) -> Column:
    """Return the minimum sum of c log c over all windows, updating two terms per step.

    Updating an array copies it, so the counts are packed as bit fields into a few 64-bit words.
    """
    width = alphabet.window
    terms = [
        round(count * math.log2(count or 1) / _FIXED_POINT_UNIT)
        for count in range(width + 1)
    ]
    term_deltas = array(
        *(lit(after - before).cast("long") for before, after in pairwise(terms))
    )
    field_bits = width.bit_length()
    fields_per_word = 63 // field_bits
    zero = lit(0).cast("long")

    def get_bit_field(symbol: Column) -> Column:
        increment = call_function(
            "shiftleft", zero + 1, symbol % fields_per_word * field_bits
        )
        return record(
            word=integer_divide(symbol, fields_per_word).cast("int"), one=increment
        )

    def get_increment(word_idx: Column, field: Column) -> Column:
        return when(field["word"] == word_idx, field["one"]).otherwise(zero)

    def advance_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        entering = step["entering"]
        leaving = step["leaving"]
        is_full = isnotnull(leaving)

        def get_count(field: Column) -> Column:
            return integer_divide(counts[field["word"]], field["one"]) % 2**field_bits

        increase = term_deltas[
            get_count(entering) - entering.eqNullSafe(leaving).cast("int")
        ]
        decrease = when(is_full, term_deltas[get_count(leaving) - 1]).otherwise(zero)
        return record(
            counts=transform(
                counts,
                lambda packed, i: packed
                - get_increment(i, leaving)
                + get_increment(i, entering),
            ),
            sum=state["sum"] + increase - decrease,
            lowest=when(is_full, least(state["lowest"], state["sum"])),
        )

    def build_steps(fields: Column) -> Column:
        return transform(
            fields,
            lambda field, i: record(entering=field, leaving=get(fields, i - width)),
        )

    symbols = transform(
        split(chunk, ""), lambda char: instr(lit(alphabet.symbols), char) - 1
    )
    initial_state = record(
        counts=array_repeat(zero, math.ceil(len(alphabet.symbols) / fields_per_word)),
        sum=zero,
        lowest=lit(None).cast("long"),
    )
    steps = let(transform(symbols, get_bit_field), build_steps)
    return aggregate(
        steps,
        initial_state,
        advance_window,
        lambda state: least(state["lowest"], state["sum"]),
    )


def _find_pattern_spans(
    text: Column, secret_pattern: SecretPattern, whole_matches: bool
) -> Column:
    matches = _extract_matches(text, secret_pattern.pattern, secret_pattern.group)
    match_field = "whole" if whole_matches else "value"
    return transform(
        F.filter(
            matches, lambda match: length(match["value"]) >= secret_pattern.min_length
        ),
        lambda match: _build_span(
            secret_pattern.kind, match, lit(None).cast("double"), match_field
        ),
    )


def _find_high_entropy_spans(
    text: Column, alphabet: CharacterClass, allow_list: Sequence[str]
) -> Column:
    candidates = _extract_matches(text, alphabet.pattern)
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda match: ~match["value"].rlike(allow_pattern)
        )
    scored_spans = transform(
        candidates,
        lambda match: _build_span(
            ENTROPY_KIND, match, peak_entropy(match["value"], alphabet)
        ),
    )
    return F.filter(scored_spans, lambda span: span["entropy"] >= alphabet.min_entropy)


def _build_span(
    kind: str, match: Column, entropy: Column, match_field: str = "value"
) -> Column:
    start = match["end"] - length(match[match_field])
    return record(kind=lit(kind), start=start, end=match["end"], entropy=entropy)


def _extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return each ``whole`` match with its captured ``value`` and ``end`` offset.

    End offsets are the cumulative lengths of the matches and the gaps before them.
    """

    def add_offsets(matches: Column) -> Column:
        offset_deltas = let(
            split(text, pattern),
            lambda gaps: transform(
                matches, lambda match, i: length(gaps[i]) + length(match)
            ),
        )
        values = regexp_extract_all(text, lit(pattern), group) if group else matches
        match_structs = arrays_zip(matches, values, running_totals(offset_deltas)).cast(
            "array<struct<whole string, value string, end long>>"
        )
        return when(size(matches) > 0, match_structs).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)

"""Vectorized tokenization and dictionary encoding of text batches within a task."""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from xxhash import xxh3_64_intdigest

from coverledger.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    hash_integers,
    batch_slices,
    expand_ranges,
)

# Character classes: word separator, part of a word, and standalone token.
GAP, LETTER, SIGN = range(3)
CharClassifier = Callable[[str], int]

# Processing a chunk uses roughly 40 times its size in memory.
CHUNK_BYTES = 2 * 1024 * 1024

# Bit masks that keep the lowest 0 to 8 bytes of a 64-bit integer.
_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words for a batch of texts."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    """Vocabulary index of each word."""
    counts: np.ndarray
    """Number of words in each text."""


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def letters(character: str) -> int:
    """Classify Unicode letters and combining marks as ``LETTER`` and anything else as ``GAP``."""
    return LETTER if unicodedata.category(character)[0] in "LM" else GAP


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into size-limited chunks. A single text is never split, even if oversized."""
    return batch_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def split_words(texts: pa.Array, classifier: CharClassifier) -> Words:
    """Tokenize a batch of texts, calling the classifier once per distinct character."""
    data, lengths = from_binary_array(texts, np.uint8)
    byte_classes = _classify_bytes(data, classifier)
    text_offsets = lengths_to_offsets(lengths)

    is_letter = byte_classes == LETTER
    in_word = byte_classes != GAP
    is_continuation = np.append((data & 0xC0) == 0x80, False)
    is_continuation[1:-1] |= is_letter[1:] & is_letter[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1

    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data[in_word]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_string(), len(starts), buffers
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(starts, text_offsets))
    return Words(
        encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), counts
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across tasks."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def split_letter_runs(texts: pa.Array) -> Words:
    """Tokenize like ``split_words`` with ``letters``, comparing words by fingerprint for speed."""
    data, lengths = from_binary_array(
        pc.binary_join_element_wise("", texts.cast("utf8"), "", " "), np.uint8
    )
    byte_classes = _classify_bytes(data, letters)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    starts = boundaries[::2]

    encoded = pa.array(
        _fingerprint_bytes(data, starts, boundaries[1::2] - starts)
    ).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    representative_indices = np.empty(len(encoded.dictionary), np.intp)
    representative_indices[codes] = np.arange(len(codes))

    buffers = [None, pa.py_buffer(np.append(boundaries, len(data))), pa.py_buffer(data)]
    words_and_gaps = pa.Array.from_buffers(pa.large_string(), len(boundaries), buffers)
    counts = np.diff(np.searchsorted(boundaries, lengths_to_offsets(lengths))) // 2
    return Words(
        words_and_gaps.take(2 * representative_indices).cast(pa.string()), codes, counts
    )


def fingerprint_words(words: pa.Array) -> np.ndarray:
    """Compute vectorized 64-bit hashes of alphabetic words, deterministic across tasks."""
    data, lengths = from_binary_array(words, np.uint8)
    return _fingerprint_bytes(data, lengths_to_offsets(lengths)[:-1], lengths)


def _fingerprint_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the hashes of each word's 8-byte blocks, mixing the index into all but the first."""
    padded = np.append(data, np.zeros(8, np.uint8))
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    hashes = hash_integers(blocks[starts] & _BYTE_MASKS[lengths.clip(max=8)])

    long_word_ids = np.flatnonzero(lengths > 8)
    word_ids, block_indices = expand_ranges(
        np.ones_like(long_word_ids), (lengths[long_word_ids] - 1) // 8
    )
    word_ids = long_word_ids[word_ids]
    offsets = 8 * block_indices
    tail_blocks = (
        blocks[starts[word_ids] + offsets]
        & _BYTE_MASKS[(lengths[word_ids] - offsets).clip(max=8)]
    )
    np.add.at(
        hashes, word_ids, hash_integers(tail_blocks ^ hash_integers(block_indices))
    )
    return hashes


def _classify_bytes(data: np.ndarray, classifier: CharClassifier) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    ascii_table = bytes(
        classifier(chr(code_point)) for code_point in range(128)
    ) + bytes(128)
    byte_classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)

    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct, codes = np.unique(code_points, return_inverse=True)
    char_classes = np.array(
        [classifier(chr(code_point)) for code_point in distinct], np.uint8
    )
    byte_classes[non_ascii] = char_classes[codes][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return byte_classes

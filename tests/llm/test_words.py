import itertools

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from coverledger.llm.words import (
    GAP,
    SIGN,
    chunk_slices,
    letters,
    split_letter_runs,
    split_words,
)


def letters_and_signs(character):
    return SIGN if character in ".«" else letters(character)


def reference_tokenize(text):
    for char_class, characters in itertools.groupby(text, letters_and_signs):
        if char_class != GAP:
            yield from characters if char_class == SIGN else ["".join(characters)]


@given(st.lists(st.text() | st.text("aé漢😀 .«")), st.integers(0, 3))
def test_byte_level_tokenization_matches_character_level_reference(texts, offset):
    words = split_words(pa.array(texts, pa.string())[offset:], letters_and_signs)
    expected = [list(reference_tokenize(text)) for text in texts[offset:]]
    assert words.vocabulary.take(words.codes).to_pylist() == sum(expected, [])
    assert list(words.counts) == [len(tokens) for tokens in expected]


def test_chunks_respect_size_limit_unless_a_single_text_exceeds_it():
    texts = pa.array(["aa", "bb", "", "c" * 9, "d", "ee"])
    assert [(s.start, s.stop) for s in chunk_slices(texts, 4)] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]


def test_split_letter_runs_matches_split_words():
    similar = [
        "a" * i + "b" + "a" * (size - i) for size in range(26) for i in range(size + 1)
    ]
    swapped = ["x" * 8 + "y" * 8 + "z" * 8, "x" * 8 + "z" * 8 + "y" * 8]
    texts = [
        "skipped",
        "",
        "é漢 ж,1a",
        *similar,
        " ".join(similar + swapped),
        "12",
        "q" * 100_000,
        "",
    ]
    for batch in (pa.array(texts)[1:], pa.array(["", "1"])):
        fast = split_letter_runs(batch)
        general = split_words(batch, letters)
        assert fast.vocabulary.to_pylist() == general.vocabulary.to_pylist()
        assert (list(fast.codes), list(fast.counts)) == (
            list(general.codes),
            list(general.counts),
        )

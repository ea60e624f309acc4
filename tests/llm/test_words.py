"""Tests that NumPy-backed text operations match their native Python equivalents."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from twinprint.llm.words import Words, alphanumeric, iter_text_slices

TEXTS = st.lists(st.text("ab \t\n\x0b\x00é ", max_size=40), min_size=1, max_size=6)


def extract_word_bytes(words: Words) -> list[bytes]:
    spans = zip(words.starts, words.lengths, strict=True)
    return [words.data[start : start + length].tobytes() for start, length in spans]


def assert_one_to_one(values: list, hashes) -> None:
    assert (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_words_shingles_and_counts_match_python(texts, width):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    tokenized = [t.encode().split() for t in texts]
    assert words.counts.tolist() == list(map(len, tokenized))
    assert extract_word_bytes(words) == sum(tokenized, [])
    assert_one_to_one(extract_word_bytes(words), words.hashes().values)

    expected_shingles = [
        [
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        ]
        for tokens in tokenized
    ]
    shingles = words.hashes().shingles(width)
    assert_one_to_one(sum(expected_shingles, []), shingles.values)
    distinct, counts = shingles.tally()
    for index, text_shingles in enumerate(expected_shingles):
        assert sorted(counts[distinct.owners == index]) == sorted(
            Counter(text_shingles).values()
        )


def test_long_word_hash_depends_on_every_byte_and_position():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert_one_to_one(variants, Words.of(pa.array(variants)).hashes().values)


def test_splits_words_on_non_ascii_punctuation():
    words = Words.of(pa.array(["“Größe”—2 km。日本_x"]), alphanumeric)
    assert [word.decode() for word in extract_word_bytes(words)] == [
        "Größe",
        "2",
        "km",
        "日本",
        "x",
    ]


def test_slices_do_not_split_texts():
    slices = [
        part.to_pylist()
        for part in iter_text_slices(pa.array(["a" * 50, None, "b", "c" * 9, "d"]), 10)
    ]
    assert slices == [["a" * 50], ["", "b", "c" * 9], ["d"]]

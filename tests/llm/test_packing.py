"""Tests that each token is packed exactly once and the plan matches piece-by-piece packing."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents
from twinprint.errors import InputError
from twinprint.llm.packing import assemble_sequences, pack_pieces, plan_packs
from twinprint.llm.tokens import tokenize_into_pieces
from twinprint.sources.scratch import materialize


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
@settings(deadline=None)
def test_histogram_plan_matches_worst_fit_decreasing(histogram):
    packs = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        packs.sort()
        packs.append(
            length + (packs.pop(0) if packs and packs[0] + length <= 24 else 0)
        )

    filled, placed = defaultdict(int), Counter()
    for step in plan_packs(histogram, 24):
        assert step.first_rank == placed[step.length]
        placed[step.length] += step.pieces
        for sequence, slot in (
            divmod(n, step.per_sequence) for n in range(step.pieces)
        ):
            assert (
                filled[step.first_sequence + sequence]
                == step.first_offset + slot * step.length
            )
            filled[step.first_sequence + sequence] += step.length
    assert placed == histogram
    assert (sorted(filled), sorted(filled.values())) == (
        list(range(len(packs))),
        sorted(packs),
    )


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length for length in range(1, 513)}
    assert len(list(plan_packs(histogram, 512))) < 10**5


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_documents_round_trip_through_packed_sequences(spark, name, by_word):
    generator = TextGenerator(1)
    path = tokenizer_file(f"{name}.json")
    texts = [
        *EDGE_CASE_TEXTS,
        "It's ́é ΟΔΟΣ \x0b\x1c 12",
        "a " * 63,
        "a " * 64,
        "a " * 127,
    ]
    texts += [
        "End. END., ..., x.y. é. e\u0301. 1. it's. a!. <|ENDOFTEXT|>. İ, ǅ. 日本."
    ]
    texts += [generator.prose(size) for size in (*range(1, 90), 5000)]
    rows = [*enumerate(texts), (None, "x"), (3, "x")]
    pieces_df = tokenize_into_pieces(documents(spark, rows), path, 1, 64, by_word)
    packed_df = materialize(
        pack_pieces(pieces_df.selectExpr("*", "0 AS rank", "0 AS offset"), 64)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 64, 7).collect()
    }

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    actual = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, i, len(ids), *ids[i : i + 64]) for i in range(0, len(ids), 64)
        )
    for piece in packed_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        actual[piece.doc_id, piece.start, piece.doc_tokens, *ids.tolist()] += 1
    assert actual == expected
    for _, ids, lengths in sequences.values():
        assert np.frombuffer(ids, "<u4")[sum(lengths) :].tolist() == [7] * (
            64 - sum(lengths)
        )
    assert sum(sum(row.lengths) for row in sequences.values()) > 0.99 * 64 * len(
        sequences
    )


def test_empty_input_returns_no_rows(spark):
    pieces_df = tokenize_into_pieces(documents(spark, []), tokenizer_file(), 1, 64)
    assert pack_pieces(pieces_df, 64).collect() == []


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = documents(
        spark, [(1, "", 0, 65), (2, "", 0, None)], ", start long, length long"
    )
    with pytest.raises(InputError, match="2 pieces"):
        pack_pieces(pieces_df, 64)

"""Tests for the rule-based quality checks against a pure Python reference implementation."""

import math
from collections import Counter

import pytest

from tests.helpers import assert_same_rows, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    uses_python_udf,
    split_words,
)
from twinprint.llm import quality_rules
from twinprint.llm.quality_rules import jensen_shannon, judge_quality
from twinprint.sources.tables import create_report_df


def reference_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_lines,
        len(repeated),
        failed,
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return prose (IDs below 100), low-quality text (IDs 100-199) and edge cases (the rest)."""
    gen_one = TextGenerator(1)
    gen_two = TextGenerator(2, "zé vü gri ßo wa fy")
    prose = [(n, gen_one.prose(20 + 15 * n), "one") for n in range(30)]
    prose += [(30 + n, gen_two.prose(20 + 15 * n), "two") for n in range(30)]
    prose += [(60, gen_one.prose(99), None), (61, gen_two.prose(99).upper(), "rare")]
    low_quality = [
        "$$$ ".join(gen_one.draw(200)),
        gen_one.prose(200).upper(),
        " ".join(gen_one.words[100:600]),
        gen_two.prose(600),
    ]
    ngram = "a b c d e f g h"
    filler = " ".join(map(str, range(42)))
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{ngram} x {ngram}",
        "a\n\n \n \na\na \n<a>\r\n<a>\r",
    ]
    edge_cases += [f"{ngram} i {filler} {ngram} i", f"{ngram} i {filler[2:]} {ngram} i"]
    edge_cases += [gen_one.prose(50_000)]
    others = [
        *enumerate(low_quality, 100),
        *enumerate(edge_cases, 200),
        (None, "x"),
        (203, "x"),
    ]
    return prose + [(doc_id, text, "one") for doc_id, text in others]


@pytest.mark.parametrize("broadcast_languages", [10, 0])
def test_metrics_and_quality_flags(
    spark, rows, capsys, monkeypatch, broadcast_languages
):
    monkeypatch.setattr(quality_rules, "BROADCAST_LANGUAGES", broadcast_languages)
    quality_df = judge_quality(documents(spark, rows, ", lang string"))
    actual = to_sorted_rows(quality_df)
    assert_same_rows(
        [row[:7] for row in actual],
        [(n, *reference_base_metrics(text)) for n, text, _ in rows],
    )
    assert [row[6:8] for row in actual[:66]] == [(False, True)] * 62 + [
        (False, False)
    ] * 4
    assert not any(row[6] and row[7] for row in actual)
    assert not uses_python_udf(quality_df, capsys)


def test_jensen_shannon_distance(spark):
    cases = [([1, 3], [2, 6], 0.0), ([5, 0], [0, 2], 1.0)]
    cases += [([0, 0], [1, 1], None), ([1], None, None)]
    cases.append(([1, 1], [1, 0], math.sqrt(1.5 - 0.75 * math.log2(3))))
    cases_df = create_report_df(
        spark, cases, "p array<int>, q array<int>, distance double"
    )
    assert_same_rows(cases_df.select("p", "q", jensen_shannon("p", "q")), cases)


def test_empty_input_returns_no_rows(spark):
    assert judge_quality(documents(spark, [], ", lang string")).collect() == []

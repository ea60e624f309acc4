"""Tests that the license scanner finds the same notices as an exhaustive search."""

import re
from itertools import combinations, product

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents
from twinprint.errors import InputError
from twinprint.llm.license_notices import NOTICES
from twinprint.llm.licenses import TemplateIndex, min_jaccard_similarity, scan_licenses

NOTICE_CASES = [(name, text) for name, texts in NOTICES.items() for text in texts]


def shingles(text: str) -> list[tuple]:
    words = re.findall(r"[a-z0-9]+", text.lower())
    return list(zip(words, words[1:], strict=False))


def test_every_template_is_found_at_every_alignment():
    prose = TextGenerator(1).prose
    cases = [case for case in NOTICE_CASES for _ in range(9)]
    texts = [
        f"{prose(i % 9)} {text} {prose(i % 5)}" for i, (_, text) in enumerate(cases)
    ]
    matches = TemplateIndex.build().scan(pa.array(texts)).to_pylist()
    for (name, template), text, [notice] in zip(cases, texts, matches, strict=True):
        assert (notice["license"], notice["containment"]) == (name, 1)
        assert template.startswith(text[notice["start"] : notice["end"]])


def test_edited_notices_match_iff_containment_meets_threshold():
    generator = TextGenerator(2)
    template = NOTICES["MIT"][2]
    edited = (generator.edit(template, i % 7) for i in range(300))
    texts = [
        f"{generator.prose(40 + i % 4)} {t} {generator.prose(30)}"
        for i, t in enumerate(edited)
    ]
    matches = TemplateIndex.build({"MIT": [template]}).scan(pa.array(texts)).to_pylist()
    template_shingles = set(shingles(template))
    scores = [
        len(template_shingles.intersection(shingles(text))) / len(template_shingles)
        for text in texts
    ]
    assert [[n["containment"] for n in row] for row in matches] == [
        [s] * (s >= 0.8) for s in scores
    ]
    assert 100 < sum(map(bool, matches)) < 250


@pytest.mark.parametrize("size", range(2, 21))
def test_every_match_has_a_window_meeting_the_jaccard_lower_bound(size):
    template_windows = [set(range(size)[i : i + 8]) for i in range(max(size - 7, 1))]
    for offset, edits in product(range(4), combinations(range(size), size // 5)):
        text = [
            n if 0 <= n < size and n not in edits else -100 - n
            for n in range(-offset, size + 8)
        ]
        windows = [set(text[i : i + 8]) for i in range(0, size + offset, 4)]
        similarities = (
            len(a & b) / len(a | b) for a, b in product(windows, template_windows)
        )
        assert any(
            similarity >= min_jaccard_similarity(size, 0.8)
            for similarity in similarities
        )


def test_scan_returns_character_offsets_and_handles_edge_cases(spark):
    long_text = f"Größe {TextGenerator(3).prose(200_000)} “ALL rights\nreserved”. Under the MIT license"
    scattered = f"all rights {TextGenerator(4).prose(20)} rights reserved"
    docs = documents(
        spark,
        [
            (1, long_text),
            (1, long_text),
            (2, scattered),
            *((None, t) for t in EDGE_CASE_TEXTS),
        ],
    )
    scanned_df = scan_licenses(docs.withColumn("notices", docs["id"]))
    assert scanned_df.columns == [*docs.columns, "notices"]
    spans = [
        [row.text[n.start : n.end] for n in row.notices] for row in scanned_df.collect()
    ]
    assert (
        sorted(spans)
        == [[]] * 7 + [["ALL rights\nreserved", "Under the MIT license"]] * 2
    )
    assert scan_licenses(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "templates", [{}, {"short": ["MIT License"]}, {"none": [None]}]
)
def test_rejects_invalid_templates(templates):
    with pytest.raises(InputError, match="3 words"):
        TemplateIndex.build(templates)

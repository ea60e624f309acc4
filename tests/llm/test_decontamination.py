"""Tests that spaced seeds find exactly the same overlaps as brute-force alignment."""

import re
from collections import defaultdict
from itertools import combinations

import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents, uses_python_udf
from twinprint.errors import InputError
from twinprint.llm.decontamination import SpacedSeeds, find_overlaps, flag_contaminated


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force_overlaps(text: str, item: str) -> list[tuple]:
    doc_words, item_words = (re.findall(r"\w+", s.lower()) for s in (text, item))
    by_offset = defaultdict(list)
    min_matches = min(11, len(item_words))
    overlaps = []
    for i, word in enumerate(doc_words):
        for j in (j for j, item_word in enumerate(item_words) if item_word == word):
            by_offset[i - j].append(i)
    for positions in by_offset.values():
        runs = [
            positions[i : i + min_matches]
            for i in range(len(positions) - min_matches + 1)
        ]
        if dense_runs := [run for run in runs if run[-1] - run[0] < 14]:
            first, last = dense_runs[0][0], dense_runs[-1][-1]
            overlaps.append(
                (first, last, sum(first <= pos <= last for pos in positions))
            )
    return overlaps


def test_overlaps_match_brute_force(spark):
    generator = TextGenerator(1)
    words = [f"w{n}" for n in range(14)]
    items = [" ".join(words), generator.prose(9), generator.prose(40), "la " * 20]
    edit_masks = (set(positions) for positions in combinations(range(14), 3))
    texts = [
        " ".join("x" if i in mask else w for i, w in enumerate(words))
        for mask in edit_masks
    ]
    texts += [
        f"{generator.prose(n)} {generator.edit(items[2], n)} {generator.prose(9)}"
        for n in range(25)
    ]
    texts += [
        items[1].upper(),
        generator.edit(items[1], 1),
        "La! " * 30,
        " ".join(words[:10]),
    ]
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in brute_force_overlaps(text, item)
    ]
    assert sum(row[1] == 0 for row in expected) == 364
    actual = find_overlaps(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    assert_same_rows(actual.drop("text_hash"), expected)


def test_rows_are_flagged_by_text_regardless_of_id(spark, capsys):
    generator = TextGenerator(2)
    item = generator.prose(20)
    items = [
        (None, item),
        (None, item.upper()),
        (1, None),
        (2, ""),
        (3, "ba ko mi tu re sa lo"),
    ]
    leaks = [
        (1, item),
        (1, item),
        (None, item),
        (2, f"{generator.prose(100_000)} {item}"),
    ]
    clean = [(1, "ba ko mi tu re sa lo"), *((None, text) for text in EDGE_CASE_TEXTS)]
    docs = documents(spark, leaks + clean)
    # A single-cell filter passes nearly every seed. False positives must not change the result.
    flagged_df = flag_contaminated(
        docs, benchmark(spark, items), SpacedSeeds(filter_cells=1)
    )
    assert flagged_df.columns == [
        *docs.columns,
        "contaminated",
        "n_items",
        "matched_words",
    ]
    assert not uses_python_udf(flagged_df, capsys)
    expected = [(*row, True, 1, 20) for row in leaks] + [
        (*row, False, 0, 0) for row in clean
    ]
    assert_same_rows(flagged_df["doc_id", "text", *flagged_df.columns[-3:]], expected)


def test_duplicate_rows_do_not_duplicate_overlaps(spark):
    item = TextGenerator(3).prose(20)
    rows = [(1, item)] * 500 + [(None, item)] * 3 + [(1, f"Before it. {item}")] * 2
    actual = find_overlaps(documents(spark, rows), benchmark(spark, [(7, item)]))
    expected = [(1, 7, 0, 19, 20), (None, 7, 0, 19, 20), (1, 7, 2, 21, 20)]
    assert_same_rows(actual.drop("text_hash"), expected)


def test_empty_benchmark_flags_nothing(spark):
    flagged_df = flag_contaminated(
        documents(spark, [(1, "ba ko")]), benchmark(spark, [])
    )
    assert_same_rows(flagged_df["doc_id", "contaminated"], [(1, False)])


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(InputError, match="miss an overlap"):
        SpacedSeeds(masks=("#####",))

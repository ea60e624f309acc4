"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import concat, expr, lit

from tests import brute_force
from tests.helpers import assert_same_rows, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    split_lowercase_words,
)
from twinprint.errors import InputError
from twinprint.llm import near_duplicates
from twinprint.llm.chosen_paths import ChosenPaths, with_root_nodes
from twinprint.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from twinprint.llm.words import Runs
from twinprint.sources.tables import create_report_df


def brute_force_groups(texts: dict[int, str | None], width: int) -> list[tuple]:
    sets = {}
    for doc_id, text in texts.items():
        words = split_lowercase_words(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        sets[doc_id] = {tuple(words[i : i + width]) for i in starts}
    pairs = combinations((doc_id for doc_id in sets if sets[doc_id]), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    components = brute_force.find_components_and_hops(dict.fromkeys(edges, 1), sets)
    return [(n, len(sets[n]), components[n][0], components[n][0] == n) for n in sets]


def test_groups_match_brute_force_for_duplicates_chains_and_edge_cases(spark):
    generator = TextGenerator(1)
    words = [f"w{n}" for n in range(400)]
    long_text = generator.prose(40_000)
    shared_passage = generator.prose(60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Ba KO",
        "ba\tko ",
        "ko ba",
        "É",
        "é",
        "a a a a",
        "a a a a a",
    ]
    texts += [
        long_text,
        generator.edit(long_text, 300),
        generator.edit(long_text, 3000),
    ]
    # Sets of 20, 16 and 15 shingles: the second is exactly at the threshold, the third below it.
    texts += [" ".join(words[:23]), " ".join(words[:19]), " ".join(words[5:23])]
    texts += [" ".join(words[start : start + 100]) for start in range(30, 300, 9)]
    texts += [f"{generator.prose(30)} {shared_passage}" for _ in range(40)]
    by_id = dict(
        zip(generator.random.sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    extra_rows = [*list(by_id.items())[:15], (None, "x"), (900, "x"), (900, "z")]
    groups_df = near_duplicate_groups(
        documents(spark, [*by_id.items(), *extra_rows]), 4
    )
    assert_same_rows(
        groups_df, [*brute_force_groups(by_id | {900: "x"}, 4), (None, 1, None, True)]
    )


def test_large_groups_near_threshold_with_branching_and_tiling(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1024)
    monkeypatch.setattr(near_duplicates, "MATRIX_CELLS", 500)
    generator = TextGenerator(2)
    original = generator.prose(100)
    omitted_original = generator.prose(100)
    texts = [generator.edit(original, 1 + n % 4) for n in range(150)] + [original] * 200
    texts += [generator.edit(omitted_original, 2) for _ in range(120)]
    search = ChosenPaths(leaf_size=8)
    groups_df = near_duplicate_groups(documents(spark, enumerate(texts)), search=search)
    expected = brute_force_groups(dict(enumerate(texts)), 5)
    assert 20 < sum(is_representative for *_, is_representative in expected) < 200
    assert_same_rows(groups_df, expected)


def test_supports_string_ids(spark):
    generator = TextGenerator(4)
    original = generator.prose(200)
    other = generator.prose(200)
    texts = {
        9: original,
        10: generator.edit(original, 2),
        11: original,
        12: other,
        None: other,
    }
    string_id = concat(lit("urn:page:"), "doc_id")
    docs = documents(spark, texts.items()).withColumn("doc_id", string_id)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id"), [("urn:page:10",), ("urn:page:12",), (None,)]
    )


def test_root_collision_rate_at_threshold_matches_theory(spark):
    search = ChosenPaths()
    elements = np.random.default_rng(3).integers(2**63, size=(500, 50))
    paired_sets = (
        np.hstack([elements[:, :45], elements[:, 5:]]).ravel().astype(np.uint64)
    )
    signatures = search.signatures(Runs(paired_sets, np.full(1000, 45))).to_pylist()
    sets_df = create_report_df(
        spark, enumerate(signatures), "id long, signature binary"
    )
    nodes_df = (
        with_root_nodes(search, sets_df)
        .groupBy(expr("id DIV 2 AS pair"), "node")
        .count()
    )
    collisions = [
        n
        for _, n in to_sorted_rows(nodes_df.where("count > 1").groupBy("pair").count())
    ]
    assert len(collisions) == 500
    assert np.mean(collisions) / search.trees == pytest.approx(0.8**3, abs=0.02)
    assert ChosenPaths(recall=0.9).trees < search.trees < ChosenPaths(levels=6).trees


def test_rejects_unattainable_recall():
    with pytest.raises(InputError, match="recall"):
        ChosenPaths(recall=1)

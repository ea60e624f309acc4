"""Tests for column expressions on fingerprints and fingerprint pairs."""

from itertools import product

import pytest
from pyspark.sql.functions import expr

from tests import brute_force
from twinprint.functions.bitsets import (
    has_bits,
    to_bit_set,
    floor_percent,
    with_similarity,
)
from twinprint.sources.tables import create_report_df


@pytest.mark.parametrize(
    ("element", "huge"), [("int", 2**31 - 1), ("bigint", 2**32 + 5)]
)
def test_normalizes_edge_case_bit_positions(spark, element, huge):
    positions = (None, -1, 0, 7, 2047, 2048, huge)
    bit_lists = [
        None,
        *(bits for size in range(4) for bits in product(positions, repeat=size)),
    ]
    df = create_report_df(spark, zip(bit_lists), f"bits array<{element}>")
    for bits, cleaned, is_valid in df.select(
        "bits", to_bit_set("bits"), has_bits("bits")
    ).collect():
        assert tuple(cleaned) == brute_force.clean_bits(bits)
        assert is_valid == bool(cleaned)


def test_similarity_of_empty_and_null_sets(spark):
    pairs = [([1, 2], [2, 3]), ([], []), ([], [1]), (None, [1])]
    scored_df = with_similarity(
        create_report_df(spark, pairs, "bits_a array<int>, bits_b array<int>")
    )
    assert [row.similarity for row in scored_df.collect()] == [1 / 3, 0, 0, None]


def test_double_comparisons_match_integer_arithmetic_for_all_similarities(spark):
    df = spark.range(1, 2049).selectExpr(
        "id AS total", "explode(sequence(0, id)) AS shared"
    )
    similarity = expr("shared / total")
    percent = expr("100 * shared DIV total")
    is_consistent = (floor_percent(similarity) == percent) & (
        similarity >= percent / 100
    )
    assert df.where(~is_consistent | (similarity >= (percent + 1) / 100)).isEmpty()

"""Tests that diversity selection matches a naive farthest-first traversal."""

from collections import Counter

import pytest

from tests.brute_force import Molecules
from tests.helpers import assert_same_rows, make_collection, to_sorted_rows
from twinprint.operators.diversity import pick_diverse


@pytest.mark.parametrize(("count", "shortlist"), [(100, 10_000), (20, 40)])
def test_picks_are_independent_of_shortlist_size(spark, library, count, shortlist):
    sorted_library = Molecules(dict(sorted(library.sets.items())))
    similarity = sorted_library.similarities(sorted_library)
    picks = [0]
    max_similarities = [None]
    while len(picks) < count:
        max_similarities.append(similarity[picks].max(axis=0).min())
        picks.append(similarity[picks].max(axis=0).argmin())
    group_sizes = Counter(similarity[picks].argmax(axis=0))
    ids = list(sorted_library.sets)
    expected = [
        (n + 1, ids[p], max_similarities[n], group_sizes[n])
        for n, p in enumerate(picks)
    ]
    assert_same_rows(
        pick_diverse(make_collection(spark, library.sets), count, shortlist), expected
    )


def test_fewer_distinct_sets_than_picks(spark):
    collection = make_collection(spark, {5: [1, 2], 6: [1, 2], 7: [2, 3], 8: [9]})
    assert to_sorted_rows(pick_diverse(collection, 100)) == [
        (1, 5, None, 2),
        (2, 8, 0.0, 1),
        (3, 7, 1 / 3, 1),
    ]
    assert to_sorted_rows(pick_diverse(make_collection(spark, {}), 100)) == []

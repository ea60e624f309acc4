"""Tests for the covering guarantee of exact search: similar sets always share a key."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import make_profile
from twinprint.functions.vectorized import SetBatch
from twinprint.operators.covering import CoveringScheme


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    percent=st.sampled_from([50, 80, 80, 90, 95, 100]),
    depth=st.integers(1, 4),
    typical_popcount=st.integers(1, 150),
    union_size=st.integers(1, 200) | st.integers(1, 2048),
    seed=st.integers(0, 2**31),
)
def test_pairs_at_threshold_share_a_key(
    percent, depth, typical_popcount, union_size, seed
):
    rng = np.random.RandomState(seed)
    overlap = math.ceil(Fraction(percent, 100) * union_size)
    sets = []
    for split in (overlap, union_size, *rng.randint(overlap, union_size + 1, 8)):
        positions = rng.permutation(2048)[:union_size].tolist()
        sets += [
            sorted(positions[:split]),
            sorted(positions[:overlap] + positions[split:]),
        ]
    scheme = CoveringScheme(
        make_profile(typical_popcount, 1000), percent / 100, depth=depth
    )
    keys = scheme.batch_keys(SetBatch.from_arrow(pa.array(sets))).to_pylist()
    for keys_a, keys_b in zip(keys[::2], keys[1::2], strict=True):
        assert set(keys_a) & set(keys_b)


def test_key_depth_increases_with_collection_size():
    depths = [
        CoveringScheme(make_profile(80, 10**power), 0.8).depth
        for power in (3, 6, 9, 12)
    ]
    assert depths == sorted(depths)
    assert depths[0] == 1 < depths[-1]

"""Search keys for similarity joins with no false negatives.

Similar sets have a Hamming distance of at most ``radius``. If the bit positions are split into
more parts than that, two similar sets are identical in at least one part. The content of a part
can therefore serve as a join key, and an equi-join finds every similar pair. Three optimizations
keep buckets small:

* Prefix filtering. When ``s`` keys are guaranteed to be shared, each set can drop its ``s - 1``
  most common ones (Chaudhuri, Ganti and Kaushik, ICDE 2006).
* Depth. A part of depth ``d`` has ``2**d - 1`` overlapping masks, of which one avoids any
  ``d - 1`` differences (covering hash families: Pagh, SODA 2016). Parts get ``d`` times larger,
  which costs more keys and makes each far more selective. Depth grows with the collection.
* Levels. Unusually large sets need more parts and use separate layouts (size classes: Arasu,
  Ganti and Kaushik, VLDB 2006).
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from twinprint.functions.bitsets import exact_threshold
from twinprint.functions.vectorized import SetBatch, to_list_array, map_set_batches
from twinprint.operators.collection import Profile
from twinprint.settings import SEED, FINGERPRINT_WIDTH

# Fraction of the sets covered by the first level.
FIRST_LEVEL_SHARE = 0.95

# Depth is increased while an average mask would put more unrelated sets than this into one bucket.
# Above this limit, comparing them costs more than shuffling the extra keys.
BUCKET_BUDGET = 1_000
MAX_DEPTH = 7

# At or below this collision probability, most collisions are on common keys that prefix filtering
# drops. The rest are compared in bulk, which is cheaper than extra keys up to tens of millions
# of sets.
SELECTIVE_CHANCE = 0.02
SELECTIVE_BUCKET_BUDGET = 250_000

# Keys are fixed-point sums of self-information, in nats, plus a random fraction for uniqueness.
KEY_UNIT = 2**53


@dataclass(frozen=True)
class _Level:
    """A partitioning of the bit positions and the number of keys required for each popcount."""

    parts: int
    keys_by_popcount: np.ndarray


def _hamming_radius(popcounts: np.ndarray | int, tau: float) -> np.ndarray:
    """Return the maximum Hamming distance between a set of this size and any similar set."""
    threshold = exact_threshold(tau)
    slack = threshold.denominator - threshold.numerator
    return np.minimum(popcounts * slack // threshold.numerator, FINGERPRINT_WIDTH)


def _min_intact_masks(distances: np.ndarray, num_parts: int, depth: int) -> np.ndarray:
    """Count the masks that avoid all differing bits in the worst case, an even spread."""
    per_part, remainder = np.divmod(distances, num_parts)
    null_space_size = 2 ** np.maximum(depth - per_part, 0)
    return (num_parts - remainder) * (null_space_size - 1) + remainder * np.maximum(
        null_space_size // 2 - 1, 0
    )


def _choose_depth(profile: Profile, radius: int, num_targets: int) -> int:
    bit_frequencies = profile.shares
    log_match_prob = np.log(bit_frequencies**2 + (1 - bit_frequencies) ** 2).sum()
    for depth in range(1, MAX_DEPTH):
        mask_fraction = 2 ** (depth - 1) / (2**depth - 1) / (radius // depth + 1)
        collision_prob = np.exp(log_match_prob * mask_fraction)
        budget = (
            SELECTIVE_BUCKET_BUDGET
            if collision_prob <= SELECTIVE_CHANCE
            else BUCKET_BUDGET
        )
        if num_targets * collision_prob <= budget or depth > radius:
            return depth
    return MAX_DEPTH


class CoveringScheme:
    """A key scheme under which any two sets with similarity ``tau`` or more share a key.

    The guarantee holds for all sets regardless of the profile; an accurate profile only reduces
    collisions between unrelated sets.

    Args:
        profile: statistics of the sets to be searched.
        tau: the similarity threshold.
        num_targets: how many sets each set is searched against; defaults to all in the profile.
        depth: overrides the depth, which is otherwise derived from ``num_targets``.
    """

    # Similar sets always share a bucket, so merging buckets only costs a few extra comparisons.
    key_bits = 16

    def __init__(
        self,
        profile: Profile,
        tau: float,
        num_targets: int | None = None,
        depth: int | None = None,
    ):
        first_level_radius = int(
            _hamming_radius(profile.popcount_quantile(FIRST_LEVEL_SHARE), tau)
        )
        self.depth = depth or _choose_depth(
            profile, first_level_radius, num_targets or profile.sets
        )
        self._shares = profile.shares
        self._levels = self._plan_levels(first_level_radius // self.depth + 1, tau)
        self._keys_by_popcount = sum(level.keys_by_popcount for level in self._levels)

    @property
    def name(self) -> str:
        """A short identifier for stored keys; schemes with different keys have different names."""
        layout = [
            self.depth,
            self._levels[0].parts,
            *self._keys_by_popcount,
            *self._shares,
        ]
        return hashlib.sha256(np.array(layout).tobytes()).hexdigest()[:12]

    def keys(self, bits: Column | str) -> Column:
        """Return the search keys of a set as an array of longs."""
        return map_set_batches(self.batch_keys, "array<long>", bits)

    def key_count(self, profile: Profile) -> int:
        """Return the exact total number of keys across all sets in a collection."""
        return int(self._keys_by_popcount @ profile.sets_by_popcount)

    def batch_keys(self, sets: SetBatch) -> pa.Array:
        """Compute the search keys for a batch of nonempty sets."""
        row_indices, keys = [], []
        for level in self._levels:
            key_counts = level.keys_by_popcount[sets.sizes]
            rows = np.flatnonzero(key_counts)
            if len(rows):
                ranked = self._level_keys(sets.take(rows), level.parts)
                keys.append(ranked[np.arange(ranked.shape[1]) < key_counts[rows, None]])
                row_indices.append(np.repeat(rows, key_counts[rows]))
        row_order = np.argsort(np.concatenate(row_indices), kind="stable")
        return to_list_array(
            np.concatenate(keys)[row_order], self._keys_by_popcount[sets.sizes]
        )

    def _plan_levels(self, num_parts: int, tau: float) -> list[_Level]:
        """Plan levels so each pair matches on the first that covers its smaller set's radius."""
        threshold = exact_threshold(tau)
        popcounts = np.arange(FINGERPRINT_WIDTH + 1)
        radius = _hamming_radius(popcounts, tau)
        min_match_popcount = -(
            -popcounts * threshold.numerator // threshold.denominator
        )
        levels, covered_radius = [], -1
        while covered_radius < radius[-1]:
            max_radius = num_parts * self.depth - 1
            in_level = (radius > covered_radius) & (
                radius[min_match_popcount] <= max_radius
            )
            redundant_keys = (
                _min_intact_masks(np.minimum(radius, max_radius), num_parts, self.depth)
                - 1
            )
            levels.append(
                _Level(
                    num_parts,
                    in_level * (num_parts * (2**self.depth - 1) - redundant_keys),
                )
            )
            covered_radius = max_radius
            num_parts = 2 * num_parts
        return levels

    def _masks(self, num_parts: int) -> np.ndarray:
        """Build a binary position-by-mask matrix, distributing informative positions evenly."""
        rank = np.argsort(np.argsort(np.abs(self._shares - 0.5), kind="stable"))
        labels = np.arange(1, 2**self.depth)
        bit_labels = labels[rank // num_parts % len(labels)]
        masks = np.zeros((FINGERPRINT_WIDTH, num_parts, len(labels)), np.int8)
        masks[np.arange(FINGERPRINT_WIDTH), rank % num_parts] = (
            np.bitwise_count(bit_labels[:, None] & labels) % 2
        )
        return masks.reshape(FINGERPRINT_WIDTH, -1)

    def _level_keys(self, sets: SetBatch, num_parts: int) -> np.ndarray:
        """Compute one key per set and mask, rarest first. Equal masked bits give equal keys."""
        masks = self._masks(num_parts)
        rng = np.random.RandomState(SEED + num_parts)

        def encode(information: np.ndarray) -> np.ndarray:
            jitter = rng.randint(KEY_UNIT // 4, size=len(information), dtype=np.int64)
            return (
                np.round(information * 16).astype(np.int64) * (KEY_UNIT // 16) + jitter
            )

        empty_set_keys = encode(-np.log(1 - self._shares) @ masks)
        bit_weights = encode(np.log(1 / self._shares - 1))
        return np.sort(sets.fold(np.add, masks * bit_weights[:, None], empty_set_keys))[
            :, ::-1
        ]

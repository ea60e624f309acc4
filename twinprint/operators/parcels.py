"""Shuffle bucket entries in compressed batches (parcels) and compare them in NumPy.

A row-based join sorts each entry once per side and emits a row for every pair in a bucket. This
module instead hash-partitions the keys into shards of bounded size and sends each shard its entries
as parcels. Only pairs that pass the sketch filter become rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, ceil, col, lit, transform, xxhash64

from twinprint.functions.bitsets import exact_threshold
from twinprint.functions.vectorized import WORD_BITS, SetBatch
from twinprint.operators.buckets import (
    KeyScheme,
    bucket_entries,
    find_oversized_buckets,
)
from twinprint.operators.collection import Collection, Profile
from twinprint.sources import scratch

# Approximate number of entries a task holds in memory while packing or comparing.
ENTRIES_PER_SHARD = 400_000

# Number of a bucket's blocks to coalesce, since parcels are much faster to compare than rows.
BLOCKS_TOGETHER = 25

# Approximate number of shards whose candidates are deduplicated in one task.
SHARDS_PER_MERGE = 4

# Maximum number of pairs compared in one NumPy step.
PAIRS_PER_STEP = 200_000

# Sets with at least this popcount saturate the regular sketch, so they also carry a wide one.
LARGE_SET = 120
WIDE_WORDS = 16

# Offsets of an entry's leading fields. The sketch words follow.
KEY, SET_ID, CROWD, POPCOUNT, SKETCH = range(5)

ArrayTuple = tuple[np.ndarray, ...]


def should_pack_entries(entry_count: int) -> bool:
    """Return whether there are enough entries to shuffle them as parcels instead of rows."""
    return entry_count > scratch.BROADCAST_ROWS


@dataclass(frozen=True)
class PackedJoin:
    """Finds candidate pairs for ``tau`` by joining on a scheme's keys, as in ``bucket_entries``.

    ``profile`` describes the query sets and is used to size the shards and sketches.
    """

    scheme: KeyScheme
    profile: Profile
    tau: float
    meet_in: Sequence[Column | str] = ()

    def entry_count(self, profile: Profile | None = None) -> int:
        return self.scheme.key_count(profile or self.profile) * max(
            len(self.meet_in), 1
        )

    def within(
        self,
        sets: DataFrame,
        oversized: DataFrame | None,
        skipped: DataFrame | None = None,
    ) -> DataFrame:
        """Self-join on all keys except ``skipped`` and return candidates ``set_id_a < set_id_b``.

        With ``skipped``, the sets need a ``crowd`` column, and pairs within a crowd are excluded.
        """
        blocks = _Blocks(oversized, skipped)
        shards = self._shards(sets, self.entry_count())
        crowd_col = "set_id" if skipped is None else "crowd"

        def route(keys: np.ndarray, ids: np.ndarray) -> ArrayTuple:
            rows, block, other = blocks.tiles(keys, ids, blocks)
            return rows, _tile_key(
                keys[rows], np.minimum(block, other), np.maximum(block, other)
            )

        return self._compare(
            self._pack(sets, crowd_col, route, shards), shards, sided=False
        )

    def between(self, queries: Collection, library: Collection) -> DataFrame:
        """Return candidates with ``set_id_a`` in ``queries`` and ``set_id_b`` in ``library``."""
        shards = self._shards(
            queries.sets, self.entry_count() + self.entry_count(library.profile)
        )
        blocks_a, blocks_b = (
            _Blocks(
                find_oversized_buckets(
                    bucket_entries(side.sets, self.scheme, self.meet_in)
                )
            )
            for side in (queries, library)
        )

        # The lowest bit of the key encodes the join side.
        def route_a(keys: np.ndarray, ids: np.ndarray) -> ArrayTuple:
            rows, block_a, block_b = blocks_a.tiles(keys, ids, blocks_b)
            return rows, _tile_key(keys[rows], block_a, block_b) & ~1

        def route_b(keys: np.ndarray, ids: np.ndarray) -> ArrayTuple:
            rows, block_b, block_a = blocks_b.tiles(keys, ids, blocks_a)
            return rows, _tile_key(keys[rows], block_a, block_b) | 1

        query_parcels = self._pack(queries.sets, "set_id", route_a, shards)
        library_parcels = self._pack(library.sets, "set_id", route_b, shards)
        return self._compare(query_parcels.union(library_parcels), shards, sided=True)

    @property
    def _sketch_width(self) -> int:
        """Sketch width: five bits per position in which similar sets of typical size may differ."""
        max_distance = (
            2 * self.profile.popcount_quantile(0.95) * (1 - self.tau) / (1 + self.tau)
        )
        return min(max(32 * math.ceil(5 * max_distance / 32), 96), 512)

    @property
    def _sketch_slots(self) -> np.ndarray:
        """Sketch bit per position, assigned in zigzag order to spread informative ones evenly."""
        rank = np.argsort(np.argsort(np.abs(self.profile.shares - 0.5), kind="stable"))
        cycle, slot = np.divmod(rank, self._sketch_width)
        return np.where(cycle % 2, self._sketch_width - 1 - slot, slot)

    @staticmethod
    def _shards(sets: DataFrame, entry_count: int) -> int:
        cores = sets.sparkSession.sparkContext.defaultParallelism
        return max(math.ceil(entry_count / ENTRIES_PER_SHARD), cores)

    def _pack(
        self,
        sets: DataFrame,
        crowd_col: str,
        route: Callable[..., ArrayTuple],
        shards: int,
    ) -> DataFrame:
        scheme = self.scheme
        slots = self._sketch_slots
        blocking_keys = array(lit(0))
        if self.meet_in:
            blocking_keys = transform(
                array(*self.meet_in), lambda value: xxhash64(value)
            )

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries = (
                _entries(batch, scheme, slots, route) for batch in filter(len, batches)
            )
            for fields, wide in _rebatch_arrays(entries, ENTRIES_PER_SHARD):
                yield _pack_entries(fields, wide.T, shards, scheme.key_bits)

        projected = sets.select(
            "set_id",
            "bits",
            col(crowd_col).alias("crowd"),
            blocking_keys.alias("places"),
        )
        return projected.mapInArrow(
            pack, "shard int, entries long, fields binary, wide binary"
        )

    def _compare(self, parcels: DataFrame, shards: int, sided: bool) -> DataFrame:
        tau = self.tau
        field_count = SKETCH + math.ceil(self._sketch_width / WORD_BITS)
        merge_partitions = self._shards(
            parcels, shards * ENTRIES_PER_SHARD // SHARDS_PER_MERGE
        )

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard_parcels = [
                parcel for batch in batches for parcel in batch.to_pylist()
            ]
            candidates = _Shard(
                *_unpack_entries(shard_parcels, field_count), tau
            ).candidates(sided)
            for a, b in _rebatch_arrays(candidates, ENTRIES_PER_SHARD):
                pair_ids = [a, b] if sided else [np.minimum(a, b), np.maximum(a, b)]
                yield _pack_pairs(np.vstack(pair_ids), merge_partitions)

        # Force one shard per task. Otherwise Spark would size the tasks by their small input.
        by_shard = parcels.repartitionById(shards, "shard").groupBy("shard")
        candidates = by_shard.applyInArrow(
            compare, "merge int, pairs long, ends binary"
        )
        # A similar pair matches on many keys. Colocate its duplicates before unpacking to rows.
        colocated = candidates.repartitionById(merge_partitions, "merge")
        return colocated.mapInArrow(
            _unpack_pairs, "set_id_a long, set_id_b long"
        ).distinct()


class _Blocks:
    """Block count per bucket: 1, except for a few very large or skipped buckets."""

    def __init__(self, oversized: DataFrame | None, skipped: DataFrame | None = None):
        block_counts = {0: 1}
        if oversized is not None:
            coalesced = oversized.withColumn(
                "blocks", ceil(col("blocks") / BLOCKS_TOGETHER)
            )
            block_counts |= dict(coalesced.where("blocks > 1").collect())
        if skipped is not None:
            block_counts |= dict(skipped.select("key", lit(0)).collect())
        self._keys, self._counts = np.array(sorted(block_counts.items()), np.int64).T

    def of(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys) % len(self._keys)
        return np.where(self._keys[indices] == keys, self._counts[indices], 1)

    def tiles(
        self, keys: np.ndarray, ids: np.ndarray, other_side: "_Blocks"
    ) -> ArrayTuple:
        """Replicate each entry per block of ``other_side``, as (row, own block, other block)."""
        counts = other_side.of(keys)
        rows = np.repeat(np.arange(len(keys)), counts)
        other_block = np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]
        return rows, _mix_hash(ids[rows]) % self.of(keys)[rows], other_block


def _mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers so that every output bit depends on all input bits."""
    mixed = values.view(np.uint64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ mixed >> 31) * np.uint64(factor)
    return (mixed ^ mixed >> 31).view(np.int64)


def _tile_key(keys: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
    return _mix_hash(keys + (row << 32) + column)


def _rebatch_arrays(chunks: Iterable[ArrayTuple], size: int) -> Iterator[ArrayTuple]:
    """Concatenate chunks along the last axis, yielding a batch whenever it reaches ``size``."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += chunk[0].shape[-1]
        if count >= size:
            batch = tuple(map(np.hstack, zip(*buffer, strict=True)))
            buffer = []
            count = 0
            yield batch
    if count:
        yield tuple(map(np.hstack, zip(*buffer, strict=True)))


def _entries(
    batch: pa.RecordBatch,
    scheme: KeyScheme,
    slots: np.ndarray,
    route: Callable[..., ArrayTuple],
) -> ArrayTuple:
    """Build the entry fields and the wide sketches of large sets, with one column per entry."""
    sets = SetBatch.from_arrow(batch["bits"])
    ids, crowds = (
        batch[name].to_numpy().astype(np.int64) for name in ("set_id", "crowd")
    )
    blocking_keys = batch["places"].flatten().to_numpy().reshape(len(batch), -1)
    keys = scheme.batch_keys(sets)
    set_indices = keys.value_parent_indices().to_numpy()
    bucket_keys = (
        keys.flatten().to_numpy()[:, None] ^ blocking_keys[set_indices]
    ).ravel()
    set_indices = np.repeat(set_indices, blocking_keys.shape[1])
    rows, tile_keys = route(bucket_keys, ids[set_indices])
    set_indices = set_indices[rows]
    is_large = sets.sizes >= LARGE_SET
    sketches = replace(sets, positions=slots[sets.positions]).bitmaps(slots.max() + 1)
    # Most sets are their own crowd, so the XOR with the id is mostly 0 and compresses well.
    fields = np.vstack((ids, ids, crowds ^ ids, sets.sizes, sketches.T)).take(
        set_indices, 1
    )
    fields[KEY] = tile_keys
    wide = sets.take(np.flatnonzero(is_large)).bitmaps(WIDE_WORDS * WORD_BITS)
    return fields, wide[np.cumsum(is_large)[set_indices[is_large[set_indices]]] - 1].T


def _compress_longs(values: np.ndarray) -> bytes:
    # Group bytes by significance so that the unused high bytes compress to almost nothing.
    planes = values.view(np.uint8).reshape(len(values), -1, 8).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _decompress_longs(payload: bytes, rows: int, columns: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(payload, rows * 8 * columns, "zstd"), np.uint8)
    return (
        planes.reshape(rows, 8, -1)
        .transpose(0, 2, 1)
        .copy()
        .view(np.int64)
        .reshape(rows, -1)
    )


def _pack_pairs(ends: np.ndarray, merge_partitions: int) -> pa.RecordBatch:
    """Pack set id pairs, one per column of ``ends``, into a parcel per target merge partition."""
    partition_ids = (_mix_hash(ends[0]) % merge_partitions).astype(np.int32)
    unique_ids, counts = np.unique(partition_ids, return_counts=True)
    parcels = {"merge": unique_ids, "pairs": counts, "ends": []}
    for indices in np.split(
        np.lexsort((ends[1], ends[0], partition_ids)), np.cumsum(counts)[:-1]
    ):
        chunk = ends.take(indices, axis=1)
        chunk[0, 1:] = np.diff(chunk[0])
        parcels["ends"].append(_compress_longs(chunk))
    return pa.record_batch(parcels)


def _unpack_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parcels = (parcel for batch in batches for parcel in batch.to_pylist())
    chunks = (
        _decompress_longs(parcel["ends"], 2, parcel["pairs"]) for parcel in parcels
    )
    for pair_ids in _rebatch_arrays(
        ((np.cumsum(deltas), b) for deltas, b in chunks), PAIRS_PER_STEP
    ):
        yield pa.record_batch(list(pair_ids), ["set_id_a", "set_id_b"])


def _pack_entries(
    fields: np.ndarray, wide: np.ndarray, shards: int, key_bits: int
) -> pa.RecordBatch:
    """Pack entries into one parcel per target shard."""
    shard_ids = ((fields[KEY] >> 32) % shards).astype(np.int32)
    fields[KEY] &= 2**key_bits - 1
    unique_ids, counts = np.unique(shard_ids, return_counts=True)
    parcels = {"shard": unique_ids, "entries": counts, "fields": [], "wide": []}
    is_large = fields[POPCOUNT] >= LARGE_SET
    wide_rows = np.cumsum(is_large) - 1
    for indices in np.split(
        np.lexsort((fields[SET_ID], shard_ids)), np.cumsum(counts)[:-1]
    ):
        chunk = fields.take(indices, axis=1)
        chunk[SET_ID, 1:] = np.diff(chunk[SET_ID])
        parcels["fields"].append(_compress_longs(chunk))
        parcels["wide"].append(wide[wide_rows[indices[is_large[indices]]]].tobytes())
    return pa.record_batch(parcels)


def _unpack_entries(
    parcels: list[dict], field_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack parcels into a (fields, entries) matrix and the wide sketches of large sets."""
    chunks = []
    for parcel in parcels:
        chunk = _decompress_longs(parcel["fields"], field_count, parcel["entries"])
        chunk[SET_ID] = np.cumsum(chunk[SET_ID])
        chunks.append(chunk)
    wide = np.frombuffer(b"".join(parcel["wide"] for parcel in parcels), np.uint64)
    return np.hstack(chunks), wide.reshape(-1, WIDE_WORDS)


class _Shard:
    """The entries of a group of complete buckets, sorted by key."""

    def __init__(self, fields: np.ndarray, wide: np.ndarray, tau: float):
        order = np.argsort(fields[KEY])
        self._wide = wide
        self._wide_rows = np.cumsum(fields[POPCOUNT] >= LARGE_SET)[order] - 1
        self._keys, self._ids, self._crowds, self._popcounts, *sketch = fields.take(
            order, axis=1
        )
        self._crowds ^= self._ids
        # Use unsigned words: for signed integers, NumPy counts the bits of the absolute value.
        self._sketch = [word.view(np.uint64) for word in sketch]
        numerator, denominator = exact_threshold(tau).as_integer_ratio()
        self._slack = denominator - numerator
        self._scale = denominator + numerator

        # The first filter XOR-folds the sketch into one or two words and rounds distance bounds up.
        word_count = 1 if len(self._sketch) <= 2 else 2
        self._folded = [
            np.bitwise_xor.reduce(self._sketch[i::word_count])
            for i in range(word_count)
        ]
        distance_bounds = -(-self._popcounts * self._slack // self._scale)
        self._allowances = np.minimum(distance_bounds, 127).astype(np.uint8)

    def candidates(self, sided: bool) -> Iterator[ArrayTuple]:
        """Yield the set ids of same-bucket pairs that pass the size and sketch filters."""
        for a, b in _rebatch_arrays(self._near_rows(sided), PAIRS_PER_STEP):
            is_valid = (a < b) & (b < len(self._keys))
            a, b = a[is_valid], b[is_valid]
            mask = (self._keys[a] + sided == self._keys[b]) & self._second_test(a, b)
            mask &= (
                self._keys[a] % 2 == 0 if sided else self._crowds[a] != self._crowds[b]
            )
            yield self._ids[a[mask]], self._ids[b[mask]]

    def _near_rows(self, sided: bool) -> Iterator[ArrayTuple]:
        """Yield the pairs of row indices that pass the first filter.

        Buckets of similar shape are batched together, each padded with the rows that follow it.
        """
        keys, starts, sizes = np.unique(
            self._keys, return_index=True, return_counts=True
        )
        left = np.flatnonzero(keys[:-1] >> 1 == keys[1:] >> 1 if sided else sizes > 1)
        right = left + sided
        size_bins = (4 * np.log2(sizes)).astype(int)
        shapes = size_bins[right] * 256 + size_bins[left] // 2
        for shape in np.unique(shapes):
            same_shape = np.flatnonzero(shapes == shape)
            batch_size = max(PAIRS_PER_STEP // (8 * sizes[right[same_shape]].max()), 1)
            for indices in np.split(
                same_shape, range(batch_size, len(same_shape), batch_size)
            ):
                sides = left[indices], right[indices]
                rows = (
                    starts[side, None] + np.arange(sizes[side].max()) for side in sides
                )
                yield from self._first_test(*rows, sided)

    def _first_test(
        self, rows_a: np.ndarray, rows_b: np.ndarray, sided: bool
    ) -> Iterator[ArrayTuple]:
        fields = self._allowances, *self._folded
        bounds_a, *words_a = (field.take(rows_a, mode="clip") for field in fields)
        bounds_b, *words_b = (field.take(rows_b, mode="clip") for field in fields)
        step = max(PAIRS_PER_STEP // rows_b.size, 1)
        for start_a in range(0, rows_a.shape[1], step):
            start_b = 0 if sided else start_a + 1
            a = np.s_[:, start_a : start_a + step, None]
            b = np.s_[:, None, start_b:]
            with np.errstate():
                # Shrink the buffer, since NumPy copies any operand whose rows are shorter than it.
                np.setbufsize(64)
                distances = np.bitwise_count(words_a[0][a] ^ words_b[0][b])
                if len(words_a) > 1:
                    distances += np.bitwise_count(words_a[1][a] ^ words_b[1][b])
                matches = np.flatnonzero(distances <= bounds_a[a] + bounds_b[b])
            if len(matches):
                bucket, offset_a, offset_b = np.unravel_index(matches, distances.shape)
                yield rows_a[bucket, offset_a + start_a], rows_b[
                    bucket, offset_b + start_b
                ]

    def _second_test(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        size_a = self._popcounts[a]
        size_b = self._popcounts[b]
        sketch_distances = sum(
            np.bitwise_count(word[a] ^ word[b]).astype(int) for word in self._sketch
        )
        large_pairs = np.flatnonzero(np.minimum(size_a, size_b) >= LARGE_SET)
        wide_a, wide_b = (
            self._wide[self._wide_rows[side[large_pairs]]] for side in (a, b)
        )
        sketch_distances[large_pairs] = np.bitwise_count(wide_a ^ wide_b).sum(axis=1)
        min_distances = np.maximum(sketch_distances, np.abs(size_a - size_b))
        return min_distances * self._scale <= (size_a + size_b) * self._slack

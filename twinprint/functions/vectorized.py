"""Vectorized NumPy operations on Arrow batches of sets.

MinHash signatures, sketches and search keys follow the same pattern: look up a table row for each
set bit, then reduce the rows. Spark would interpret that element by element in a lambda expression;
``SetBatch.fold`` processes thousands of sets at a time.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from twinprint.settings import FINGERPRINT_WIDTH

WORD_BITS = 64
WORDS = FINGERPRINT_WIDTH // WORD_BITS

# Continuation byte in the delta encoding: advances by this many positions without emitting one.
LONG_GAP = 255


@dataclass(frozen=True)
class SetBatch:
    """A batch of sets stored as slices of one flat array of bit positions."""

    positions: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def from_arrow(cls, sets: pa.Array | pa.ChunkedArray) -> "SetBatch":
        if isinstance(sets, pa.ChunkedArray):
            sets = sets.combine_chunks()
        sizes = sets.value_lengths().fill_null(0).to_numpy()
        return cls(sets.flatten().to_numpy(), np.cumsum(sizes) - sizes, sizes)

    def take(self, indices: np.ndarray) -> "SetBatch":
        return SetBatch(self.positions, self.starts[indices], self.sizes[indices])

    def fold(self, ufunc: np.ufunc, table: np.ndarray, initial=0) -> np.ndarray:
        """For each set, reduce the ``table`` rows at its bit positions with ``ufunc``."""
        size_desc_order = np.argsort(-self.sizes)
        starts = self.starts[size_desc_order]
        acc = np.full((len(starts), table.shape[1]), initial, table.dtype)
        active_counts = len(starts) - np.cumsum(np.bincount(self.sizes))
        for step, count in enumerate(active_counts[:-1]):
            rows = table.take(self.positions[starts[:count] + step], axis=0)
            ufunc(acc[:count], rows, out=acc[:count])
        return acc[np.argsort(size_desc_order)]

    def bitmaps(self, width: int) -> np.ndarray:
        """Pack each set into a ``width``-bit bitmap, stored as a row of 64-bit words.

        If ``width`` is less than the fingerprint width, positions wrap around and are XOR-folded.
        The Hamming distance between two such sketches never exceeds that of the original sets.
        """
        word, bit = np.divmod(np.arange(FINGERPRINT_WIDTH) % width, WORD_BITS)
        table = np.zeros((FINGERPRINT_WIDTH, word.max() + 1), np.int64)
        table[np.arange(FINGERPRINT_WIDTH), word] = np.left_shift(1, bit)
        return self.fold(np.bitwise_xor, table)

    def similarities(self, other: "SetBatch") -> np.ndarray:
        """Return the Tanimoto matrix of nonempty sets: ``self`` as rows, ``other`` as columns."""
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        indices = (
            np.arange(len(rows))
            + (self.starts + self.sizes - np.cumsum(self.sizes))[rows]
        )
        has_position = np.zeros((FINGERPRINT_WIDTH, len(self.sizes)), np.int16)
        has_position[self.positions[indices], rows] = 1
        intersection = other.fold(np.add, has_position).T
        return intersection / (self.sizes[:, None] + other.sizes - intersection)


def to_list_array(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow list array from matrix rows, or from flat values split by ``lengths``."""
    if lengths is None:
        lengths = np.full(len(values), values.shape[1])
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.ravel())


def map_set_batches(
    func: Callable[[SetBatch], pa.Array], result_type: str, bits: Column | str
) -> Column:
    """Apply ``func`` to a column of sets, one Arrow batch at a time."""

    def process_batch(sets: pa.Array) -> pa.Array:
        return func(SetBatch.from_arrow(sets))

    return arrow_udf(process_batch, result_type)(bits)


def pack_bitmap(bits: Column | str, words: int = WORDS) -> Column:
    """Pack a set into a bitmap of 64-bit words, or an XOR-folded sketch if ``words < WORDS``."""
    return map_set_batches(
        lambda sets: to_list_array(sets.bitmaps(words * WORD_BITS)), "array<long>", bits
    )


def delta_encode(bits: Column | str, pinned: bool = False) -> Column:
    """Delta-encode a set's positions, usually as one byte each, to reduce shuffle size.

    The encoding preserves equality, sort order and nulls. Spark may defer it until after a semi or
    anti join and its shuffle; ``pinned`` prevents this by marking the UDF nondeterministic.
    """

    def encode(list_array: pa.Array) -> pa.Array:
        sets = SetBatch.from_arrow(list_array)
        deltas = np.diff(sets.positions, prepend=0)
        starts = sets.starts[sets.sizes > 0]
        deltas[starts] = sets.positions[starts]
        n_continuations = deltas // LONG_GAP
        ends = np.concatenate(([0], np.cumsum(n_continuations + 1)))
        data = np.full(ends[-1], LONG_GAP, np.uint8)
        data[ends[1:] - 1] = deltas - n_continuations * LONG_GAP
        offsets = np.append(ends[sets.starts], ends[-1]).astype(np.int32)
        buffers = [
            list_array.is_valid().buffers()[1],
            pa.py_buffer(offsets),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(sets.sizes), buffers)

    encode_udf = arrow_udf(encode, "binary")
    return (encode_udf.asNondeterministic() if pinned else encode_udf)(bits)


def delta_decode(encoded_bits: Column | str) -> Column:
    """Decode the output of ``delta_encode`` back into a set of bit positions."""

    def decode(encoded: pa.Array) -> pa.Array:
        byte_strings = encoded.fill_null(b"").to_numpy(zero_copy_only=False)
        data = np.frombuffer(b"".join(byte_strings), np.uint8)
        offsets = np.cumsum([0, *map(len, byte_strings)])
        prefix_sums = np.concatenate(([0], np.cumsum(data, dtype=np.int64)))
        delta_ends = np.flatnonzero(data != LONG_GAP)
        sizes = np.diff(np.searchsorted(delta_ends, offsets))
        positions = prefix_sums[delta_ends + 1] - np.repeat(
            prefix_sums[offsets[:-1]], sizes
        )
        sets = to_list_array(positions.astype(np.int32), sizes)
        return pa.ListArray.from_arrays(
            sets.offsets, sets.values, mask=encoded.is_null()
        )

    return arrow_udf(decode, "array<int>")(encoded_bits)


def with_encoded_bits(df: DataFrame, pinned: bool = False) -> DataFrame:
    """Delta-encode the ``bits`` column ahead of a shuffle."""
    return df.withColumn("bits", delta_encode("bits", pinned))


def with_decoded_bits(df: DataFrame) -> DataFrame:
    """Decode a ``bits`` column encoded by ``with_encoded_bits``."""
    return df.withColumn("bits", delta_decode("bits"))


def with_decoded_pair_bits(pairs: DataFrame) -> DataFrame:
    """Decode the delta-encoded ``bits_a`` and ``bits_b`` columns of each pair."""
    return pairs.withColumns(
        {name: delta_decode(name) for name in ("bits_a", "bits_b")}
    )


def with_bitmap(sets: DataFrame) -> DataFrame:
    """Add each set's ``popcount`` and its bitmap, as one scalar column per 64-bit word."""
    word_exprs = (f"coalesce(words[{i}], 0) AS word_{i}" for i in range(WORDS))
    packed = sets.withColumn("words", pack_bitmap("bits"))
    return packed.selectExpr(*sets.columns, "size(bits) AS popcount", *word_exprs)


def with_bitmap_similarity(pairs: DataFrame) -> DataFrame:
    """Add the Tanimoto ``similarity`` computed from the ``_a`` and ``_b`` bitmap columns.

    This is much cheaper per pair than array intersection, so packing pays off when each set is
    compared with many others.
    """
    # Small counts sum exactly as doubles, which need no overflow checks.
    intersection = expr(
        " + ".join(f"double(bit_count(word_{i}_a & word_{i}_b))" for i in range(WORDS))
    )
    return pairs.withColumn(
        "similarity", intersection / (expr("popcount_a + popcount_b") - intersection)
    )

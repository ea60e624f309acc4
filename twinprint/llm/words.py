"""NumPy views of Arrow text batches: word boundaries, word hashes and shingles.

A batch is a single array of UTF-8 bytes. Per-word and per-shingle data is stored in flat arrays
spanning all texts in the batch, so no Python strings are allocated for individual words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from twinprint.llm.memory import release_memory

# Texts are processed in slices of about this size, so that the arrays stay in the CPU cache.
SLICE_BYTES = 1 << 20

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each run."""
    return np.arange(lengths.sum()) + np.repeat(starts - run_starts(lengths), lengths)


def weighted_chunk_bounds(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return bounds of consecutive chunks weighing less than ``limit``, excluding their last item."""
    chunk_starts = np.flatnonzero(np.diff(run_starts(weights) // limit, prepend=-1))
    return pairwise([*chunk_starts.tolist(), len(weights)])


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes. Nulls become empty; no text is split."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    weights = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    return (
        texts[start:end].fill_null("")
        for start, end in weighted_chunk_bounds(weights, size)
    )


def map_text_slices(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``func`` to a text column, one slice at a time."""

    def process_batch(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )
        release_memory()
        return results

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return arrow_udf(process_batch, result_type).asNondeterministic()(text)


@dataclass(frozen=True)
class Runs:
    """A ragged array: the first ``counts[0]`` values belong to the first text, and so on."""

    values: np.ndarray
    counts: np.ndarray

    @cached_property
    def starts(self) -> np.ndarray:
        return run_starts(self.counts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def reduce(
        self, ufunc: np.ufunc, values: np.ndarray, dtype=np.float64
    ) -> np.ndarray:
        """Reduce ``values``, aligned with ``self.values``, per text. An empty text gets 0."""
        result = np.zeros(len(self.counts), dtype)
        nonempty = self.counts > 0
        result[nonempty] = ufunc.reduceat(values, self.starts[nonempty], dtype=dtype)
        return result

    def tally(self) -> tuple["Runs", np.ndarray]:
        """Return each text's distinct values in ascending order, and their frequencies."""
        values = self.values.copy()
        for start, end in pairwise([*self.starts.tolist(), len(values)]):
            values[start:end].sort()
        is_first = np.ones(len(values), bool)
        is_first[1:] = values[1:] != values[:-1]
        is_first[self.starts[self.counts > 0]] = True
        first_indices = np.flatnonzero(is_first)
        counts = np.diff(
            np.searchsorted(first_indices, self.starts), append=len(first_indices)
        )
        return Runs(values[first_indices], counts), np.diff(
            first_indices, append=len(values)
        )

    def shingles(self, width: int) -> "Runs":
        """Hash each sliding window of ``width`` values. A shorter, nonempty text gets one hash."""
        padded_starts = run_starts(self.counts + width - 1)
        padded = np.zeros(
            len(self.values) + (len(self.counts) + 1) * (width - 1), np.uint64
        )
        padded[concat_ranges(padded_starts, self.counts)] = self.values
        hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            hashes *= 0x9E3779B97F4A7C15
            hashes += padded[offset : offset + len(hashes)]
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return Runs(mix64(hashes[concat_ranges(padded_starts, counts)]), counts)


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def not_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ~between(data, "\t", "\r")


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to letters and digits.

    Every non-ASCII character counts as a letter, except Latin-1 symbols (U+0080 to U+00BF) and
    general and CJK punctuation (U+2000 to U+203F, U+3000 to U+303F).
    """
    mask = between(data | 32, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    symbol_starts = np.flatnonzero(data == 0xC2)
    punct_candidates = np.flatnonzero(data | 1 == 0xE3)
    mask[symbol_starts[:, None] + np.arange(2)] = False
    mask[punct_candidates[data[punct_candidates + 1] == 0x80, None] + np.arange(3)] = (
        False
    )
    return mask


@dataclass(frozen=True)
class Words:
    """The words of a text batch, as spans of one byte array in which a space follows each text."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_word_byte: Callable = not_blank) -> "Words":
        """Split texts, which must be non-null, into maximal runs matching ``is_word_byte``."""
        delimited = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        offsets = np.frombuffer(
            delimited.buffers()[1], np.int32, len(texts) + 1
        ).astype(np.int64)
        data = np.full(offsets[-1] + 8, ord(" "), np.uint8)
        data[: offsets[-1]] = np.frombuffer(
            delimited.buffers()[2], np.uint8, offsets[-1]
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts = boundaries[::2].copy()
        counts = np.diff(np.searchsorted(starts, offsets))
        return cls(data, offsets[:-1], starts, boundaries[1::2] - starts, counts)

    def heads(self, length: int) -> np.ndarray:
        """Return the first ``length`` bytes (at most 8) of each word as an integer."""
        return self._first_cells & _LOW_BYTES[length]

    def hashes(self) -> Runs:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        hashes = (
            mix64(self._first_cells) + self.lengths.view(np.uint64) * 0xD6E8FEB86659FD93
        )
        long_words = np.flatnonzero(self.lengths > 8)
        block_counts = (self.lengths[long_words] - 1) // 8
        word_index = np.repeat(long_words, block_counts)
        offset = 8 * concat_ranges(1, block_counts)
        tail_hashes = mix64(
            self._cells(
                self.starts[word_index] + offset, self.lengths[word_index] - offset
            )
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_hashes + offset.view(np.uint64)), run_starts(block_counts)
        )
        return Runs(hashes, self.counts)

    @cached_property
    def _first_cells(self) -> np.ndarray:
        return self._cells(self.starts, self.lengths)

    def _cells(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return sliding_view[starts] & _LOW_BYTES.take(lengths, mode="clip")

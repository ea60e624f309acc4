"""License notice detection that tolerates rewording and line rewrapping.

A notice is a tiny part of its document, so whole-document similarity cannot find it. Documents and
templates are therefore split into overlapping windows of shingles. MinHash LSH on a document's
windows retrieves candidate templates from an index. Each candidate is then verified by the exact
containment of the template's shingles in the passage around the window.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from twinprint.errors import InputError
from twinprint.llm.license_notices import NOTICES
from twinprint.llm.words import (
    Runs,
    Words,
    alphanumeric,
    mix64,
    map_text_slices,
    concat_ranges,
)
from twinprint.settings import SEED

SHINGLE_WORDS = 2

# Window size and the stride between a document's windows, both in shingles.
WINDOW, STRIDE = 8, 4

ROWS_PER_BAND = 2

# Maximum total words across all templates. The index (about 1.5 KB per word) is broadcast.
MAX_TEMPLATE_WORDS = 100_000

_NOTICE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "containment": pa.float64(),
    }
)


@dataclass(frozen=True)
class TemplateIndex:
    """LSH index holding the templates' shingle sets and the sorted band keys of their windows."""

    licenses: list[str]
    sets: list[np.ndarray]
    reaches: np.ndarray
    min_containment: float
    vocabulary: np.ndarray
    multipliers: np.ndarray
    keys: np.ndarray
    key_templates: np.ndarray

    @classmethod
    def build(
        cls,
        templates: Mapping[str, Iterable[str]] = NOTICES,
        min_containment: float = 0.8,
        false_negative_rate: float = 1e-3,
    ) -> "TemplateIndex":
        """Index the templates of each license. Templates with fewer than three words are rejected.

        A match has a window whose similarity to some template window is at least
        ``min_jaccard_similarity``. The number of bands is chosen so that such a pair fails to
        collide with probability at most ``false_negative_rate``.
        """
        entries = [(name, text) for name, texts in templates.items() for text in texts]
        words, shingles = _compute_shingles(
            pa.array([text or "" for _, text in entries] or [""])
        )
        if words.counts.min() < 3 or words.counts.sum() > MAX_TEMPLATE_WORDS:
            raise InputError(
                f"Templates need 3 words each, {MAX_TEMPLATE_WORDS} at most in all"
            )
        if not 0.5 <= min_containment <= 1:
            raise InputError("The containment must lie between 0.5 and 1")
        sequences = np.split(shingles.values, shingles.starts[1:])
        min_similarity = min(
            min_jaccard_similarity(len(seq), min_containment) for seq in sequences
        )
        num_bands = math.ceil(
            math.log(false_negative_rate)
            / math.log(1 - min(min_similarity, 0.9) ** ROWS_PER_BAND)
        )
        rng = np.random.default_rng(SEED)
        multipliers = (
            rng.integers(1 << 32, size=(num_bands, ROWS_PER_BAND), dtype=np.uint32) | 1
        )

        padded = (np.resize(seq, max(len(seq), WINDOW)) for seq in sequences)
        windows = [sliding_window_view(seq, WINDOW) for seq in padded]
        keys = np.concatenate(list(_band_keys(np.concatenate(windows).T, multipliers)))
        template_ids = np.tile(
            np.repeat(np.arange(len(entries)), list(map(len, windows))), num_bands
        )
        order = np.argsort(keys)
        return cls(
            licenses=[name for name, _ in entries],
            sets=[np.unique(seq) for seq in sequences],
            reaches=np.array(
                [_max_match_length(len(seq), min_containment) for seq in sequences]
            ),
            min_containment=min_containment,
            vocabulary=np.bincount(_hash_bucket(shingles.values), minlength=1 << 20)
            > 0,
            multipliers=multipliers,
            keys=keys[order],
            key_templates=template_ids[order].astype(np.int32),
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the notices found in each text, sorted by start offset."""
        words, shingles = _compute_shingles(texts)
        matches = [[] for _ in range(len(texts))]
        for row, template_id, first, last in self._retrieve(shingles):
            row_shingles = shingles.values[shingles.starts[row] :][
                : shingles.counts[row]
            ]
            matches[row] += self._verify(row_shingles, template_id, first, last)
        word_offsets = np.cumsum(words.counts) - words.counts
        continuation_offsets = np.flatnonzero(words.data >> 6 == 2)

        def to_char_offset(row: int, byte_offset: int) -> int:
            bounds = np.array([words.text_starts[row], byte_offset])
            return int(
                np.diff(bounds - np.searchsorted(continuation_offsets, bounds))[0]
            )

        def build_notice(
            row: int,
            num_matched: int,
            containment: float,
            template_id: int,
            first: int,
            last: int,
        ):
            last_word = (
                word_offsets[row] + min(last + SHINGLE_WORDS, words.counts[row]) - 1
            )
            start = words.starts[word_offsets[row] + first]
            end = words.starts[last_word]
            span = to_char_offset(row, start), to_char_offset(
                row, end + words.lengths[last_word]
            )
            return self.licenses[template_id], *span, containment

        notices = [
            [build_notice(i, *match) for match in _select_non_overlapping(row_matches)]
            for i, row_matches in enumerate(matches)
        ]
        return pa.array(notices, pa.list_(_NOTICE))

    def _retrieve(self, shingles: Runs) -> Iterator[tuple[int, int, int, int]]:
        """Yield the row index, template id and shingle range for each group of colliding windows.

        Windows that share no shingle with any template cannot collide, so they are not hashed.
        """
        in_vocab = np.flatnonzero(self.vocabulary.take(_hash_bucket(shingles.values)))
        aligned_starts = (
            in_vocab - (in_vocab - shingles.starts[shingles.owners[in_vocab]]) % STRIDE
        )
        prev_starts = np.maximum(
            aligned_starts - STRIDE, shingles.starts[shingles.owners[in_vocab]]
        )
        starts = np.union1d(aligned_starts, prev_starts)
        ends = (shingles.starts + shingles.counts)[shingles.owners[starts]]
        windows = shingles.values[
            np.minimum(starts + np.arange(WINDOW)[:, None], ends - 1)
        ]
        hits = np.empty(0, np.int64)
        for keys in _band_keys(windows, self.multipliers):
            low = np.searchsorted(self.keys, keys)
            matched = np.flatnonzero(self.keys.take(low, mode="clip") == keys)
            counts = np.searchsorted(self.keys, keys[matched], "right") - low[matched]
            template_ids = self.key_templates[
                concat_ranges(low[matched], counts)
            ].astype(np.int64)
            hits = np.union1d(
                hits, template_ids << 32 | np.repeat(starts[matched], counts)
            )
        if not len(hits):
            return
        template_ids, positions = np.divmod(hits, 1 << 32)
        rows = shingles.owners[positions]
        is_boundary = (np.diff(hits) > 2 * self.reaches[template_ids[1:]] + WINDOW) | (
            np.diff(rows) != 0
        )
        for group in np.split(np.arange(len(hits)), np.flatnonzero(is_boundary) + 1):
            row = rows[group[0]]
            offsets = positions[group] - shingles.starts[rows[group]]
            yield row, template_ids[group[0]], offsets[0], offsets[-1] + WINDOW

    def _verify(
        self, shingles: np.ndarray, template_id: int, first: int, last: int
    ) -> list[tuple]:
        """Return the passages around a candidate range that meet the containment threshold."""
        template_shingles = self.sets[template_id]
        max_length = self.reaches[template_id]
        first = max(0, first - max_length)
        positions = first + np.flatnonzero(
            np.isin(shingles[first : last + max_length], template_shingles)
        )
        ends = np.searchsorted(positions, positions + max_length)
        matches = []
        upper_bounds = (ends - np.arange(len(ends))) / len(template_shingles)
        for i in np.flatnonzero(upper_bounds >= self.min_containment):
            _, unique_indices = np.unique(
                shingles[positions[i : ends[i]]], return_index=True
            )
            if (
                containment := len(unique_indices) / len(template_shingles)
            ) >= self.min_containment:
                matches.append(
                    (
                        len(unique_indices),
                        containment,
                        template_id,
                        positions[i],
                        positions[i + unique_indices.max()],
                    )
                )
        return matches


def scan_licenses(docs: DataFrame, index: TemplateIndex | None = None) -> DataFrame:
    """Add ``notices``, an array of ``(license, start, end, containment)``, without a shuffle.

    Words are runs of letters and digits, with A to Z lowercased, and shingles are word bigrams.
    ``containment`` is the exact fraction of a template's distinct shingles found in a passage not
    much longer than the template, and ``text[start:end]`` is that passage. Overlapping matches are
    resolved by most matched shingles, then highest containment, then template order.

    Each row is scanned independently and in full. Null or empty text has no notices.
    """
    index_bc = docs.sparkSession.sparkContext.broadcast(index or TemplateIndex.build())
    schema = (
        "array<struct<license: string, start: long, end: long, containment: double>>"
    )
    notices = map_text_slices(
        lambda texts: index_bc.value.scan(texts), schema, make_valid_utf8("text")
    )
    return docs.withColumn("notices", notices)


def min_jaccard_similarity(num_shingles: int, min_containment: float) -> float:
    """Return a lower bound on the Jaccard similarity of a match's most similar window pair.

    Assumes a template of ``num_shingles`` distinct shingles with scattered word substitutions.
    """
    if (
        num_shingles <= WINDOW - STRIDE + 1
    ):  # At least one window contains the whole passage.
        num_shared = math.ceil(min_containment * num_shingles - 1e-9)
    else:
        overlap = min(max(num_shingles, WINDOW) - STRIDE + 1, WINDOW)
        num_shared = math.floor(min_containment * overlap)
    return num_shared / (WINDOW + min(num_shingles, WINDOW) - num_shared)


def _max_match_length(num_shingles: int, min_containment: float) -> int:
    """Return the maximum match length, allowing as many extra shingles as may be missing."""
    return int(num_shingles * (2 - min_containment))


def _compute_shingles(texts: pa.Array) -> tuple[Words, Runs]:
    words = Words.of(pc.ascii_lower(texts), alphanumeric)
    return words, words.hashes().shingles(SHINGLE_WORDS)


def _hash_bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> 44).view(np.int64)


def _band_keys(windows: np.ndarray, multipliers: np.ndarray) -> Iterator[np.ndarray]:
    """Yield an array of LSH keys for each band, with one key per window (column of ``windows``)."""
    elements = np.ascontiguousarray(windows).astype(np.uint32) | 1
    for band, band_multipliers in enumerate(multipliers):
        keys = np.full(windows.shape[1], band, np.uint64)
        for multiplier in band_multipliers:
            keys = mix64(keys) + (elements * multiplier).min(axis=0)
        yield keys


def _select_non_overlapping(matches: list[tuple]) -> list[tuple]:
    """Greedily select the best non-overlapping matches and return them sorted by start offset."""
    selected, covered = [], set()
    for match in sorted(matches, key=lambda m: (-m[0], -m[1], m[2], m[4] - m[3], m[3])):
        if covered.isdisjoint(span := range(match[3], match[4] + 1)):
            selected.append(match)
            covered.update(span)
    return sorted(selected, key=lambda match: match[3])

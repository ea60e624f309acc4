"""Model-based quality scoring: gradient-boosted trees over document-level text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from twinprint.functions.vectorized import to_list_array
from twinprint.llm.boosting import BoostingTrainer, Forest
from twinprint.llm.documents import training_sample
from twinprint.llm.words import Runs, Words, between, not_blank, map_text_slices

STATISTICS = (
    "upper_share",
    "digit_share",
    "punctuation_share",
    "exclamation_share",
    "symbol_share",
    "non_ascii_share",
    "letter_share",
    "words",
    "mean_word_length",
    "word_length_spread",
    "longest_word",
    "single_byte_words",
    "short_words",
    "long_words",
    "capitalized_words",
    "distinct_words",
    "commonest_word",
    "stuttered_words",
    "distinct_word_pairs",
    "distinct_five_grams",
    "lines",
    "words_per_line",
    "distinct_lines",
    "finished_lines",
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 100_000,
    boosting: BoostingTrainer = BoostingTrainer(),
) -> Forest:
    """Train a text-only classifier on ``labels`` ``(doc_id, label)``, where 1 means high quality.

    Executors extract features from a sample of at most ``max_rows`` labelled documents, and the trees
    are fitted on those features (about 100 bytes per row). See ``training_sample`` for handling of
    null, duplicate and conflicting labels. With no labelled documents, the model always predicts 0.5.
    """
    features_col = map_text_slices(
        lambda texts: to_list_array(compute_text_statistics(texts)),
        "array<float>",
        col("text"),
    )
    sample = training_sample(docs, labels, max_rows, boosting.seed)
    table = (
        sample.select("doc_id", "label", features_col.alias("figures"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        table["figures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return boosting.fit(features, table["label"].to_numpy())


def quality_score(model: Forest, text: str = "text") -> Column:
    """Return the probability that a text is high quality. Scans the full text without a shuffle.

    Identical texts get identical scores, and a null text is scored as an empty string.
    """
    return map_text_slices(
        lambda texts: pa.array(model.probabilities(compute_text_statistics(texts))),
        "double",
        col(text),
    )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Ratios with a zero denominator are 0."""
    words = Words.of(texts)
    features = (
        _byte_class_ratios(words)
        | _word_statistics(words)
        | _line_statistics(texts, words)
    )
    return np.stack([features[name] for name in STATISTICS], axis=1, dtype=np.float32)


def _byte_class_ratios(words: Words) -> dict[str, np.ndarray]:
    """Compute the fraction of non-whitespace bytes in each byte class."""
    data = words.data
    class_masks = {
        "upper_share": between(data, "A", "Z"),
        "digit_share": between(data, "0", "9"),
        "punctuation_share": _is_any_of(data, b".,;:'\"-()"),
        "exclamation_share": _is_any_of(data, b"!?"),
        "non_ascii_share": data >= 0x80,
    }
    is_classified = np.logical_or.reduce(
        [*class_masks.values(), between(data, "a", "z")]
    )
    class_masks["symbol_share"] = not_blank(data) & ~is_classified
    n_bytes = Runs(words.lengths, words.counts).reduce(np.add, words.lengths)
    bounds = np.append(words.text_starts, len(data))
    ratios = {
        name: np.diff(np.searchsorted(np.flatnonzero(mask), bounds))
        / np.maximum(n_bytes, 1)
        for name, mask in class_masks.items()
    }
    non_letter_ratios = (
        ratios[f"{kind}_share"]
        for kind in ("digit", "punctuation", "exclamation", "symbol")
    )
    return ratios | {"letter_share": (n_bytes > 0) - sum(non_letter_ratios)}


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    hashes = words.hashes()
    lengths = words.lengths
    n_words = np.maximum(words.counts, 1)

    def mean(values: np.ndarray) -> np.ndarray:
        return hashes.reduce(np.add, values) / n_words

    distinct, frequencies = hashes.tally()
    equals_prev = hashes.values == np.roll(hashes.values, 1)
    equals_prev[hashes.starts[words.counts > 0]] = False
    return {
        "words": np.log1p(words.counts),
        "mean_word_length": mean(lengths),
        "word_length_spread": np.sqrt(
            np.maximum(mean(lengths**2) - mean(lengths) ** 2, 0)
        ),
        "longest_word": np.log1p(hashes.reduce(np.maximum, lengths)),
        "single_byte_words": mean(lengths == 1),
        "short_words": mean((lengths > 1) & (lengths < 5)),
        "long_words": mean(lengths > 15),
        "capitalized_words": mean(between(words.data[words.starts], "A", "Z")),
        "distinct_words": distinct.counts / n_words,
        "commonest_word": distinct.reduce(np.maximum, frequencies - 1) / n_words,
        "stuttered_words": mean(equals_prev),
        "distinct_word_pairs": _distinct_ratio(hashes.shingles(2)),
        "distinct_five_grams": _distinct_ratio(hashes.shingles(5)),
    }


def _line_statistics(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    def is_line_content(data: np.ndarray) -> np.ndarray:
        mask = ~_is_any_of(data, b"\r\n")
        mask[words.text_starts[1:] - 1] = mask[-9:] = False
        return mask

    lines = Words.of(texts, is_line_content)
    hashes = lines.hashes()
    n_lines = np.maximum(lines.counts, 1)
    has_terminal_punctuation = _is_any_of(
        lines.data[lines.starts + lines.lengths - 1], b'.!?"'
    )
    return {
        "lines": np.log1p(lines.counts),
        "words_per_line": np.log1p(words.counts / n_lines),
        "distinct_lines": _distinct_ratio(hashes),
        "finished_lines": hashes.reduce(np.add, has_terminal_punctuation) / n_lines,
    }


def _is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == character for character in characters])


def _distinct_ratio(hashes: Runs) -> np.ndarray:
    return hashes.tally()[0].counts / np.maximum(hashes.counts, 1)

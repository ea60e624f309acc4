"""Toxicity scoring with a factorization machine over hashed terms.

Per-term weights cannot capture words that are harmless alone but abusive together, such as an
insult next to the name of a group. The factorization machine also learns a short latent vector per
term, and weights each pair of terms in a document by the dot product of their vectors.

Terms are the lowercased alphanumeric runs of a text and their stems. Each is scaled by the log
ratio of its document frequencies in the two classes (Wang and Manning, ACL 2012). Regularization is
then strongest for terms that fit a few labels by chance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    log,
    make_valid_utf8,
    when,
)

from twinprint.functions.vectorized import to_list_array
from twinprint.llm.documents import training_sample
from twinprint.llm.factorization import (
    FactorizationTrainer,
    FactorizationMachine,
    SparseRows,
)
from twinprint.llm.words import (
    Runs,
    Words,
    alphanumeric,
    mix64,
    map_text_slices,
    iter_text_slices,
)
from twinprint.sources.scratch import materialize

HASH_BITS = 23

# Lengths in bytes of the word prefixes used as stems. Inflected forms and compounds share stems.
STEM_BYTES = (4, 5, 6, 8)

# Minimum G statistic for a term to count as associated with the label (p = 0.01).
MIN_EVIDENCE = 6.6

# A term's scale is 1 if its document frequency is 20 times as high in one class as in the other.
# The scale is halved at the G statistic for p = 0.001, and has a lower bound so that a term can
# still contribute through pairwise interactions alone.
UNIT_RATIO = 20.0
HALF_TRUSTED_EVIDENCE = 10.8
MIN_SCALE = 0.3


@dataclass(frozen=True)
class TermVocabulary:
    """A model's hash buckets, in feature order, and their scales."""

    buckets: np.ndarray
    scales: np.ndarray

    @cached_property
    def _feature_of(self) -> np.ndarray:
        lookup = np.zeros(1 << HASH_BITS, np.min_scalar_type(len(self.buckets)))
        lookup[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return lookup

    def rows(self, texts: pa.Array) -> SparseRows:
        """Vectorize texts. A vocabulary term that occurs n times gets log2(1 + n) times its scale."""
        key_chunks = []
        for text_indices, buckets in hashed_terms(texts):
            features = self._feature_of.take(buckets)
            in_vocab = np.flatnonzero(features)
            key_chunks.append(
                text_indices[in_vocab] << HASH_BITS | features[in_vocab] - 1
            )
        keys, term_freqs = np.unique(np.concatenate(key_chunks), return_counts=True)
        text_indices, features = np.divmod(keys, 1 << HASH_BITS)
        counts = np.bincount(text_indices, minlength=len(texts))
        values = np.log2(1 + term_freqs, dtype=np.float32) * self.scales[features]
        return SparseRows(Runs(features.astype(np.int32), counts), values)


@dataclass(frozen=True)
class ToxicityModel:
    terms: TermVocabulary
    machine: FactorizationMachine


def hashed_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and hash buckets for all words, then for the stems of each length."""
    words = Words.of(pc.utf8_lower(texts), alphanumeric)
    hashes = words.hashes()
    yield hashes.owners, (hashes.values >> 64 - HASH_BITS).view(np.int64)
    for length in STEM_BYTES:
        word_indices = np.flatnonzero(words.lengths >= length)
        stem_hashes = mix64(words.heads(length)[word_indices])
        yield hashes.owners[word_indices], (stem_hashes >> 64 - HASH_BITS).view(
            np.int64
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    telling_terms: int = 1024,
    common_terms: int = 64,
    training: FactorizationTrainer = FactorizationTrainer(),
) -> ToxicityModel:
    """Fit a model that predicts ``labels`` ``(doc_id, label)``, where 1 is toxic, from text alone.

    The model is fitted on a sample of at most ``max_rows`` labelled documents. Spark counts their
    terms and selects the ``telling_terms`` most associated with the label, plus the
    ``common_terms`` with the highest document frequency, which may matter only in interactions.
    Only the selected terms are collected to the driver.

    See ``training_sample`` for null, duplicate and conflicting labels. With no labelled documents,
    the model scores every text 0.5.
    """
    sample = training_sample(docs, labels, max_rows, training.seed)
    sample = materialize(sample.withColumn("text", make_valid_utf8("text")))
    vocab = _select_terms(sample, telling_terms, common_terms)

    def vectorize(texts: pa.Array) -> pa.Array:
        rows = vocab.rows(texts)
        arrays = rows.features.values, rows.strengths
        list_arrays = [to_list_array(array, rows.features.counts) for array in arrays]
        return pa.StructArray.from_arrays(list_arrays, ["features", "strengths"])

    vectors = map_text_slices(
        vectorize, "features array<int>, strengths array<float>", col("text")
    )
    table = (
        sample.select("doc_id", "label", vectors.alias("row"))
        .toArrow()
        .sort_by("doc_id")
    )
    features, values = table["row"].combine_chunks().flatten()
    counts = features.value_lengths().to_numpy().astype(np.int64)
    rows = SparseRows(
        Runs(features.flatten().to_numpy(), counts), values.flatten().to_numpy()
    )
    return ToxicityModel(
        vocab, training.fit(rows, table["label"].to_numpy(), len(vocab.buckets))
    )


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """Return the probability that a text is toxic. Reads every word and requires no shuffle.

    Identical texts get identical scores, and a null text is scored as an empty string.
    """
    return map_text_slices(
        lambda texts: pa.array(model.machine.probabilities(model.terms.rows(texts))),
        "double",
        make_valid_utf8(text),
    )


def _select_terms(
    sample: DataFrame, max_predictive: int, max_frequent: int
) -> TermVocabulary:
    num_docs, num_toxic = sample.agg(F.count("*"), count_if(col("label") == 1)).first()
    partial_counts = sample.mapInArrow(
        _count_terms, "bucket long, label long, holders long"
    )
    aggregates = F.sum("holders").alias("holders"), F.sum(
        expr("holders * label")
    ).alias("toxic")
    counts = materialize(
        partial_counts.groupBy("bucket").agg(*aggregates).where("holders > 1")
    )

    def log_likelihood(positives: Column, size: Column) -> Column:
        parts = (
            when(count > 0, count * log(count / size))
            for count in (positives, size - positives)
        )
        return sum(part.otherwise(0) for part in parts)

    g_stat = 2 * (
        log_likelihood(col("toxic"), col("holders"))
        + log_likelihood(num_toxic - col("toxic"), num_docs - col("holders"))
        - log_likelihood(lit(num_toxic), lit(num_docs))
    )
    predictive = (
        counts.where(g_stat >= MIN_EVIDENCE)
        .orderBy(g_stat.desc(), "bucket")
        .limit(max_predictive)
    )
    frequent = counts.orderBy(desc("holders"), "bucket").limit(max_frequent)
    toxic_rate = (col("toxic") + 0.5) / (num_toxic + 1)
    clean_rate = (col("holders") - col("toxic") + 0.5) / (num_docs - num_toxic + 1)
    shrinkage = g_stat / (g_stat + HALF_TRUSTED_EVIDENCE)
    scale = greatest(
        shrinkage * F.abs(log(UNIT_RATIO, toxic_rate / clean_rate)), lit(MIN_SCALE)
    )
    selected = (
        predictive.union(frequent)
        .select("bucket", scale.cast("float").alias("scale"))
        .toArrow()
    )
    buckets, first_indices = np.unique(selected["bucket"].to_numpy(), return_index=True)
    return TermVocabulary(buckets, selected["scale"].to_numpy()[first_indices])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's document frequencies by term and label."""
    for batch in batches:
        labels, label_keys = batch["label"].to_numpy(), []
        for texts in iter_text_slices(batch["text"]):
            text_keys = [
                text_indices << HASH_BITS | buckets
                for text_indices, buckets in hashed_terms(texts)
            ]
            distinct_text_keys, _ = np.unique(
                np.concatenate(text_keys), return_counts=True
            )
            text_indices, buckets = np.divmod(distinct_text_keys, 1 << HASH_BITS)
            label_keys.append((2 * buckets + labels[text_indices]).astype(np.int32))
            labels = labels[len(texts) :]
        distinct_label_keys, doc_freqs = np.unique(
            np.concatenate(label_keys), return_counts=True
        )
        buckets, labels = np.divmod(distinct_label_keys.astype(np.int64), 2)
        yield pa.record_batch(
            {"bucket": buckets, "label": labels, "holders": doc_freqs}
        )

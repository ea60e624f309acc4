"""Document scoring with a gated recurrent language model trained on the corpus.

Texts are tokenized by lowercasing A to Z, splitting on ASCII whitespace and appending one end
token. Words are identified by 64-bit hashes.

Each frequent word has its own token id. All other words map to suffix buckets. A bucket's
probability is divided among its words in proportion to their add-one smoothed corpus counts, with
one pseudocount reserved for unseen words. Every word in the corpus therefore has its own
probability, and the distribution sums to one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from twinprint.functions.counting import total
from twinprint.functions.vectorized import to_list_array
from twinprint.llm.gradients import Adam
from twinprint.llm.recurrent import Network
from twinprint.llm.words import Runs, Words, mix64, iter_text_slices
from twinprint.operators.skew import salted_join
from twinprint.session import shuffle_partitions
from twinprint.settings import SEED
from twinprint.sources.scratch import materialize

SUFFIX_BUCKETS = 256

# Bytes of text that a task processes at a time when counting, training or scoring.
CHUNK_BYTES = 16 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Model sizes and training hyperparameters.

    Attributes:
        network_words: number of most frequent words that get their own token id.
        broadcast_words: maximum number of word counts to broadcast. The rest are joined.
        window: number of steps for truncated backpropagation through time.
        syncs: number of training rounds. Each trains on a separate split of the corpus and then
            averages the parameters across tasks.
    """

    hidden: int = 16
    network_words: int = 1024
    broadcast_words: int = 500_000
    window: int = 16
    syncs: int = 4
    learning_rate: float = 0.01
    seed: int = SEED


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words with their counts, and the mapping from any word to a token id.

    Entries are ordered as the top ``network_words`` words, the suffix buckets, then the end token.
    """

    words: np.ndarray
    counts: np.ndarray
    network_words: int
    entry_counts: np.ndarray
    ending_shares: np.ndarray
    documents: int
    tokens: int
    distinct_tokens: int

    @cached_property
    def symbols(self) -> np.ndarray:
        """The token id of each entry, which is its frequency rank."""
        ranks = np.argsort(np.argsort(-self.entry_counts, kind="stable"))
        return ranks.astype(np.min_scalar_type(len(ranks)))

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)

    @cached_property
    def log_counts(self) -> np.ndarray:
        """log10(count + 1) for each word, with a trailing 0 for words not in the lexicon."""
        return np.log10(np.append(self.counts, 0) + 1)

    def look_up(self, texts: pa.Array) -> tuple[Runs, np.ndarray, np.ndarray]:
        """Return each word's hash, index in ``words`` (-1 if absent) and entry index."""
        hashes, suffixes = _tokenize(texts)
        indices = self._index.get_indexer(hashes.values)
        has_own_id = (indices >= 0) & (indices < self.network_words)
        return (
            hashes,
            indices,
            np.where(has_own_id, indices, self.network_words + suffixes),
        )

    def sequences(self, entries: np.ndarray, counts: np.ndarray) -> Runs:
        """Return the token ids of each text, with the end token appended."""
        token_ids = np.insert(
            self.symbols[entries], np.cumsum(counts), self.symbols[-1]
        )
        return Runs(token_ids, counts + 1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its broadcast lexicon, and ``(word, count)`` for all other words."""

    network: Network
    lexicon: Broadcast
    rare_words: DataFrame


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count all tokens in ``docs`` and train the network on them for one epoch.

    Each task trains a replica of the network on its partition, and Spark averages the replicas
    (iterative parameter mixing: McDonald, Hall and Mann, 2010). The network therefore depends
    slightly on the partitioning, while the counts do not. Rows are not deduplicated, and null text
    is treated as empty. An empty table yields an untrained network.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(_count_words, "word long, ending int, count long")
    counts = materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )
    lexicon, rare_words = _split_vocabulary(counts, texts.count(), config)
    sorted_counts = np.sort(lexicon.entry_counts)[::-1] + 1
    network = Network.start(
        sorted_counts, int(lexicon.symbols[-1]), config.hidden, config.seed
    )
    lexicon_bc = sc.broadcast(lexicon)
    split_id = pmod(xxhash64(lit(config.seed), "doc_id"), lit(config.syncs))
    for sync_round in range(config.syncs):
        learning_rate = config.learning_rate * (1 - sync_round / config.syncs)
        split_df = docs.where(split_id == sync_round).select("text")
        network = _train_and_average(
            split_df, lexicon_bc, network, learning_rate, config.window
        )
    return LanguageModel(network, lexicon_bc, rare_words)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row of scores per input row, including rows with null or duplicate ids.

    Columns:
        doc_id: passed through unchanged. Other input columns are ignored.
        n_tokens, n_known: the number of tokens in the text, and how many were seen in training.
            Null or empty text has only the end token.
        train_tokens: N, the number of training tokens.
        base_score: the sum of log10((c + 1) / (N + V + 1)), for V distinct training tokens and a
            token's count c. This unigram baseline shows what the network gains from context.
        score: the model's log10 probability of the whole text.
    """
    network = model.network
    lexicon_bc = model.lexicon
    lexicon = model.lexicon.value

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_slices(batch["text"], CHUNK_BYTES):
                chunk_scores = _score_chunk(texts, lexicon_bc.value, network)
                yield chunk_scores.add_column(0, "doc_id", doc_ids[: len(texts)])
                doc_ids = doc_ids[len(texts) :]

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long,"
        " log_counts double, rare array<long>, log_shares double, log_network double"
    )
    partial_df = docs.select("doc_id", "text").mapInArrow(score_partition, schema)
    partial_df = materialize(
        partial_df.withColumn("row", monotonically_increasing_id())
    )
    rare_occurrences = partial_df.select("row", explode("rare").alias("word"))
    rare_stats = (
        salted_join(rare_occurrences, model.rare_words, "word", "row")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
        )
    )
    log_total = math.log10(lexicon.tokens + lexicon.distinct_tokens + 1)
    joined_df = (
        partial_df.drop("rare")
        .join(rare_stats, "row", "left")
        .fillna(0, ["n_rare", "log_rare"])
    )
    return joined_df.select(
        "doc_id",
        "n_tokens",
        expr("n_known + n_rare AS n_known"),
        lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (expr("log_counts + log_rare") - col("n_tokens") * log_total).alias(
            "base_score"
        ),
        expr("log_network + log_shares + log_rare AS score"),
    )


def _tokenize(texts: pa.Array) -> tuple[Runs, np.ndarray]:
    """Return each word's signed hash and its suffix bucket, hashed from its last two bytes."""
    words = Words.of(pc.ascii_lower(texts))
    last = words.starts + words.lengths - 1
    tail = (
        words.data[np.maximum(last - 1, words.starts)].astype(np.uint64) << 8
        | words.data[last]
    )
    suffixes = (mix64(tail) & SUFFIX_BUCKETS - 1).astype(np.int32)
    return Runs(words.hashes().values.view(np.int64), words.counts), suffixes


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_slices(batch["text"], CHUNK_BYTES):
            hashes, suffixes = zip(
                *map(_tokenize, iter_text_slices(chunk)), strict=True
            )
            codes, words = pd.factorize(
                np.concatenate([part.values for part in hashes])
            )
            buckets = np.empty(len(words), np.int32)
            buckets[codes] = np.concatenate(suffixes)
            yield pa.record_batch(
                {"word": words, "ending": buckets, "count": np.bincount(codes)}
            )


def _split_vocabulary(
    counts: DataFrame, num_docs: int, config: TrainingConfig
) -> tuple[Lexicon, DataFrame]:
    """Split the word counts into a lexicon of frequent words and a DataFrame of rare words."""
    # The histogram is safe to collect: N tokens have fewer than sqrt(2 N) distinct counts.
    histogram = counts.groupBy(col("count").alias("level")).count().toArrow()
    freqs, bin_sizes = (
        column.to_numpy()
        for column in histogram.sort_by([("level", "descending")]).columns
    )
    cutoff = int(freqs[np.cumsum(bin_sizes) > config.broadcast_words].max(initial=0))
    frequent = (
        counts.where(col("count") > cutoff).select("word", "ending", "count").toArrow()
    )
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    words, suffixes, word_counts = (column.to_numpy() for column in frequent.columns)

    top_k = min(config.network_words, len(words))
    suffix_counts = -np.bincount(suffixes[:top_k], word_counts[:top_k], SUFFIX_BUCKETS)
    suffix_vocab_sizes = -np.bincount(suffixes[:top_k], minlength=SUFFIX_BUCKETS)
    for suffix, num_tokens, num_words in (
        counts.groupBy("ending").agg(total("count"), count("*")).collect()
    ):
        suffix_counts[suffix] += num_tokens
        suffix_vocab_sizes[suffix] += num_words
    lexicon = Lexicon(
        words=words,
        counts=word_counts,
        network_words=top_k,
        entry_counts=np.concatenate([word_counts[:top_k], suffix_counts, [num_docs]]),
        ending_shares=suffix_counts + suffix_vocab_sizes + 1,
        documents=num_docs,
        tokens=int(freqs @ bin_sizes) + num_docs,
        distinct_tokens=int(bin_sizes.sum()) + (num_docs > 0),
    )
    return lexicon, counts.where(col("count") <= cutoff).select("word", "count")


def _train_and_average(
    texts: DataFrame,
    lexicon_bc: Broadcast,
    network: Network,
    learning_rate: float,
    window: int,
) -> Network:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = network.with_parameters(network.parameters)
        optimizer = Adam(replica.parameters)
        num_tokens = 0
        for batch in batches:
            for chunk in iter_text_slices(batch["text"], CHUNK_BYTES):
                lookups = map(lexicon_bc.value.look_up, iter_text_slices(chunk))
                parts = [
                    lexicon_bc.value.sequences(entries, words.counts)
                    for words, _, entries in lookups
                ]
                token_ids = np.concatenate([part.values for part in parts])
                replica.train(token_ids, optimizer, learning_rate, window)
                num_tokens += len(token_ids)
        if num_tokens:
            weights = to_list_array(replica.parameters[None])
            yield pa.record_batch({"weights": weights, "seen": [float(num_tokens)]})

    replicas = texts.mapInArrow(train_partition, "weights array<float>, seen double")
    # Average in two stages so that no single task receives every replica.
    num_groups = math.isqrt(4 * shuffle_partitions(texts.sparkSession))
    group_id = pmod(xxhash64("weights"), lit(num_groups))
    weighted_mean = Summarizer.mean(col("weights"), col("seen")).alias("weights")
    replicas = replicas.select(
        group_id.alias("team"), array_to_vector("weights").alias("weights"), "seen"
    )
    group_means = replicas.groupBy("team").agg(
        weighted_mean, F.sum("seen").alias("seen")
    )
    averaged = group_means.groupBy(lit("all")).agg(weighted_mean).collect()
    return (
        network.with_parameters(averaged[0]["weights"].toArray())
        if averaged
        else network
    )


def _score_chunk(chunk: pa.Array, lexicon: Lexicon, network: Network) -> pa.RecordBatch:
    """Compute the score components that do not depend on the counts of ``rare`` words."""
    log_normalizers = np.concatenate(
        [np.zeros(lexicon.network_words), np.log10(lexicon.ending_shares)]
    )
    score_batches, sequences = [], []
    for texts in iter_text_slices(chunk):
        words, indices, entries = lexicon.look_up(texts)
        log_counts = lexicon.log_counts[indices]
        is_rare = indices < 0
        rare_count = words.reduce(np.add, is_rare, np.int64)
        log_prob_in_bucket = (
            log_counts * (entries >= lexicon.network_words) - log_normalizers[entries]
        )
        columns = {
            "n_tokens": words.counts + 1,
            "n_known": words.counts - rare_count + (lexicon.documents > 0),
            "log_counts": words.reduce(np.add, log_counts)
            + math.log10(lexicon.documents + 1),
            "rare": to_list_array(words.values[is_rare], rare_count),
            "log_shares": words.reduce(np.add, log_prob_in_bucket),
        }
        score_batches.append(pa.record_batch(columns))
        sequences.append(lexicon.sequences(entries, words.counts).values)
    [batch] = pa.Table.from_batches(score_batches).combine_chunks().to_batches()
    documents = Runs(np.concatenate(sequences), batch["n_tokens"].to_numpy())
    log_network = network.log_likelihoods(documents) / math.log(10)
    return batch.append_column("log_network", pa.array(log_network))

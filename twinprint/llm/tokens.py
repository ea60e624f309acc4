"""Tokenize documents and split them into pieces that fit a training sequence."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from twinprint.errors import InputError
from twinprint.llm.memory import release_memory
from twinprint.llm.words import (
    Runs,
    weighted_chunk_bounds,
    concat_ranges,
    iter_text_slices,
)

# Bytes of text whose distinct words are encoded together. Memory use is about ten times this size.
CHUNK_BYTES = 6 << 20

# Batch sizes: words per token id lookup, and distinct words per tokenizer call.
WORDS_PER_STEP = 100_000
WORDS_PER_CALL = 10_000

# A plain word is Latin-1 letters followed by optional punctuation. Some other letters end in a
# combining character after normalization, which would merge with the punctuation.
PLAIN_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
PUNCTUATION = '.,;:!?)"#$%&*'


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``max_length`` tokens.

    Each text is encoded without special tokens and terminated with ``eos_id``, so a null or empty
    text yields only that id. Every row is treated as a document, even if its id is null or
    duplicated. Other columns are ignored.

    Args:
        tokenizer_file: path to a ``tokenizers`` JSON file. It is only read on the driver.
        by_word: encode each distinct word once, which is several times faster. The ids match only
            for tokenizers that lowercase, drop whitespace, and encode each run of letters
            independently, with no added token inside a run.

    Returns:
        ``(doc_id, start, length, doc_tokens, ids)``, where ``ids`` holds the piece's token ids as
        little-endian uint32 values and ``start`` is its token offset in the document.
    """
    if max_length < 1:
        raise InputError(f"A piece must hold at least one token, not {max_length}")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    encode = _encode_words if by_word else _encode_texts

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or _load(tokenizer_json.value)
            doc_ids = batch["doc_id"]
            for encoded in encode(tokenizer, batch["text"]):
                yield _split_into_pieces(doc_ids, encoded, eos_id, max_length)
                doc_ids = doc_ids[len(encoded.counts) :]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary"
    return docs.select("doc_id", make_valid_utf8("text").alias("text")).mapInArrow(
        tokenize_partition, schema
    )


def _load(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable the word cache: it outlives the model, so a worker would leak one per task.
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)
    return tokenizer


def _encode(tokenizer: Tokenizer, texts: list[str]) -> Runs:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return Runs(
        np.fromiter(chain.from_iterable(ids), "<u4"), np.array(list(map(len, ids)))
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[Runs]:
    return (_encode(tokenizer, chunk.to_pylist()) for chunk in iter_text_slices(texts))


def _encode_words(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[Runs]:
    for chunk in iter_text_slices(texts, CHUNK_BYTES):
        words, distinct_words = _dictionary_encode_words(chunk)
        # Arrow would otherwise retain memory from intermediates, several times the chunk size.
        release_memory()
        lookup = _encode_distinct(tokenizer, distinct_words)
        release_memory()
        for start, end in weighted_chunk_bounds(words.counts, WORDS_PER_STEP):
            counts = words.counts[start:end]
            yield _lookup_token_ids(
                Runs(words.values[words.starts[start] :][: counts.sum()], counts),
                lookup,
            )
        del words, distinct_words, lookup
        release_memory()


def _dictionary_encode_words(texts: pa.Array) -> tuple[Runs, pa.Array]:
    """Return each text's words as dictionary indices, and the dictionary of distinct words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    counts = word_lists.value_lengths().to_numpy()
    return Runs(encoded.indices.to_numpy(), counts.astype(np.int64)), encoded.dictionary


def _lookup_token_ids(indices: Runs, lookup: Runs) -> Runs:
    """Replace each dictionary index with its token ids from ``lookup``."""
    lengths = lookup.counts.take(indices.values)
    ids = lookup.values.take(concat_ranges(lookup.starts.take(indices.values), lengths))
    return Runs(ids, indices.reduce(np.add, lengths, np.int64))


def _encode_distinct(tokenizer: Tokenizer, words: pa.Array) -> Runs:
    """Return each word's token ids, encoding a stem once for its case and punctuation variants.

    Stems go directly to the tokenizer's model, which takes a quarter of the time of a full call.
    """
    trimmed = pc.ascii_rtrim(words, PUNCTUATION)
    is_plain = pc.match_substring_regex(trimmed, f"^{PLAIN_LETTER}+$")
    letters = "".join(re.findall(PLAIN_LETTER, "".join(map(chr, range(256)))))
    stems = pc.if_else(is_plain, pc.ascii_lower(trimmed), "").dictionary_encode()
    remainders = pc.if_else(
        is_plain, pc.utf8_ltrim(words, letters), words
    ).dictionary_encode()
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    char_map = {ord(c): pre_tokenize(normalize(c))[0][0] for c in letters}
    model = tokenizer.model

    def encode_stems(batch: list[str]) -> Runs:
        ids, counts = [], []
        for tokens in map(
            model.tokenize, " ".join(batch).translate(char_map).split(" ")
        ):
            ids += [token.id for token in tokens]
            counts.append(len(tokens))
        return Runs(np.array(ids, "<u4"), np.array(counts))

    encoded = [
        encode(parts.dictionary[start : start + WORDS_PER_CALL].to_pylist())
        for parts, encode in (
            (stems, encode_stems),
            (remainders, partial(_encode, tokenizer)),
        )
        for start in range(0, len(parts.dictionary), WORDS_PER_CALL)
    ]
    ids, counts = zip(*((part.values, part.counts) for part in encoded), strict=True)
    index_pairs = np.stack(
        [stems.indices, remainders.indices.to_numpy() + len(stems.dictionary)], axis=1
    )
    lookup = Runs(np.concatenate(ids), np.concatenate(counts))
    return _lookup_token_ids(Runs(index_pairs.ravel(), np.full(len(words), 2)), lookup)


def _split_into_pieces(
    doc_ids: pa.Array, encoded: Runs, eos_id: int, max_length: int
) -> pa.RecordBatch:
    ids = np.insert(encoded.values, np.cumsum(encoded.counts), eos_id)
    doc_tokens = encoded.counts + 1
    piece_counts = -(-doc_tokens // max_length)
    doc_index = np.repeat(np.arange(len(doc_tokens)), piece_counts)
    start = max_length * concat_ranges(0, piece_counts)
    length = np.minimum(doc_tokens[doc_index] - start, max_length)
    offsets = np.append(0, np.cumsum(length) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    packed = pa.Array.from_buffers(pa.binary(), len(length), buffers)
    columns = doc_ids.take(doc_index), start, length, doc_tokens[doc_index], packed
    return pa.record_batch(
        list(columns), ["doc_id", "start", "length", "doc_tokens", "ids"]
    )

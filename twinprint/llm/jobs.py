"""Jobs that run the corpus operators on the tables in a data directory.

Most jobs return a narrow report with one row per document, chunk or page. ``sharded_corpus`` and
``training_sequences`` output the actual texts and token ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    count,
    crc32,
    length,
    lit,
    nullif,
    size,
)

from twinprint.llm.decontamination import flag_contaminated
from twinprint.llm.documents import in_fold
from twinprint.llm.language_model import fit_language_model, score_documents
from twinprint.llm.licenses import scan_licenses
from twinprint.llm.near_duplicates import near_duplicate_groups
from twinprint.llm.packing import assemble_sequences, pack_pieces
from twinprint.llm.quality_model import fit_quality_model, quality_score
from twinprint.llm.quality_rules import judge_quality
from twinprint.llm.sharding import interleave_shards, write_shards
from twinprint.llm.tokens import tokenize_into_pieces
from twinprint.llm.toxicity import fit_toxicity_model, toxicity_score
from twinprint.llm.warc import read_archives, write_archives
from twinprint.sources.scratch import scratch_path
from twinprint.sources.tables import read_table

# Holdout split for each model, as (number of folds, fold excluded from training).
QUALITY_HOLD_OUT = (3, 1)
TOXICITY_HOLD_OUT = (5, 0)
LANGUAGE_HOLD_OUT = (7, 2)

# Classification threshold: scores at or above it are predicted as label 1.
DECISION_SCORE = 0.5

# The tokenizer used for packing (it drops whitespace) and the end-of-document token id.
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1


def fit_quality_scorer(spark: SparkSession, docs: DataFrame, data_dir: str) -> Column:
    """Fit on the labelled ``docs`` outside the holdout and return a quality score for ``text``."""
    labels = _load_training_labels(spark, data_dir, "quality", QUALITY_HOLD_OUT)
    return quality_score(fit_quality_model(docs, labels))


def fit_toxicity_scorer(spark: SparkSession, docs: DataFrame, data_dir: str) -> Column:
    """Fit on the labelled ``docs`` outside the holdout and return a toxicity score for ``text``."""
    labels = _load_training_labels(spark, data_dir, "toxic", TOXICITY_HOLD_OUT)
    return toxicity_score(fit_toxicity_model(docs, labels))


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with boosted trees. A third is held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    return _build_predictions(
        docs, fit_quality_scorer(spark, docs, data_dir), QUALITY_HOLD_OUT
    )


def toxicity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a factorization machine. A fifth is held out."""
    docs = read_table(spark, data_dir, "documents")
    return _build_predictions(
        docs, fit_toxicity_scorer(spark, docs, data_dir), TOXICITY_HOLD_OUT
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log10 probability with a recurrent model. A seventh is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_HOLD_OUT)
    scores = score_documents(docs, fit_language_model(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document declares, with the spans of their notices."""
    licenses = array_sort(array_distinct("notices.license"))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (size("notices") > 0).alias("has_license"),
        nullif(array_join(licenses, " AND "), lit("")).alias("license"),
        array_max("notices.containment").alias("containment"),
        "notices",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the length, repetition and language-distance quality rules to every document."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def near_duplicate_report(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Group the documents whose shingle sets are at least 80% similar, and mark one to keep."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words
    )


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign documents to shards with equal row counts, stratified by source.

    ``size`` is the text length in bytes plus one separator. Null text has the same size and
    checksum as empty text. ``law`` is the measure the shards are balanced on. Assignment is not
    key-based, so ``grown_shard`` (the row's shard if one more shard were added) is always null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return interleave_shards(entries, shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def sharded_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 16
) -> DataFrame:
    """Write the shards described by ``shard_manifest`` and count documents by shard and source."""
    shards_dir = f"{output_dir}/shards" if output_dir else scratch_path(spark, "shards")
    sharded_df = interleave_shards(read_table(spark, data_dir, "documents"), shards)
    write_shards(sharded_df, shards_dir)
    written_df = spark.read.schema(sharded_df.schema).parquet(shards_dir)
    return written_df.groupBy("shard", "source").agg(count("*").alias("documents"))


def plan_sequences(
    docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum.

    The tokenizer is read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    chunks = _tokenize_documents(docs, capacity, tokenizer_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens"), capacity
    )


def packing_manifest(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize all documents and pack them into training sequences with little padding."""
    return plan_sequences(
        read_table(spark, data_dir, "documents"), capacity, tokenizer_dir
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Assemble the padded token id sequences described by ``packing_manifest``."""
    chunks = _tokenize_documents(
        read_table(spark, data_dir, "documents"), capacity, tokenizer_dir
    )
    return assemble_sequences(pack_pieces(chunks, capacity), capacity)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the record metadata."""
    archive_dir = output_dir or scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return read_archives(spark, archive_dir).select(*columns)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged_df = flag_contaminated(docs, benchmark)
    return flagged_df.select("doc_id", "contaminated", "n_items", "matched_words")


def _tokenize_documents(
    docs: DataFrame, capacity: int, tokenizer_dir: str | None
) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(docs, tokenizer_path, END_ID, capacity, by_word=True)


def _load_training_labels(
    spark: SparkSession, data_dir: str, column: str, hold_out: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(~in_fold(*hold_out))
    return labels.select("doc_id", col(column).alias("label"))


def _build_predictions(
    docs: DataFrame, score: Column, hold_out: tuple[int, int]
) -> DataFrame:
    scored_df = docs.select(
        "doc_id", in_fold(*hold_out).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= DECISION_SCORE).cast("int")
    )

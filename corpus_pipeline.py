"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory, which also
contains ``labels`` and ``benchmark``. Every stage except the last preserves its input schema. All
stages treat null text as an empty string and accept empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from twinprint.llm import jobs
from twinprint.llm.decontamination import drop_contaminated
from twinprint.llm.near_duplicates import drop_near_duplicates
from twinprint.sources.files import file_metadata_digest
from twinprint.sources.scratch import scratch_scope
from twinprint.sources.store import Store
from twinprint.sources.tables import read_table, table_path

INPUT_TABLES = ("documents", "labels", "benchmark")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Keep all rows if there are no labels."""
    return docs.where(
        jobs.fit_quality_scorer(spark, docs, sf_dir) >= jobs.DECISION_SCORE
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity probability above 0.5. Keep all rows if there are no labels."""
    return docs.where(
        jobs.fit_toxicity_scorer(spark, docs, sf_dir) <= jobs.DECISION_SCORE
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each group whose five-word shingles are at least 80% similar.

    Rows with the same id are deduplicated to one row. Rows with a null id are all kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage, regardless of id."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of at most 2,048 and return one row per document chunk."""
    return jobs.plan_sequences(docs)


STAGES = [
    ("quality_classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet for the next stage.

    Results are written to ``output_dir``, which defaults to a new directory under the shared
    checkpoint directory. A rerun on the same input files resumes after the last stage completed
    there. A stage's intermediate tables are deleted as soon as its result is written.
    """
    digests = {
        name: file_metadata_digest(spark, table_path(sf_dir, name))
        for name in INPUT_TABLES
    }
    store = Store.open(spark, output_dir).for_settings("corpus", **digests)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = store.table(name).obtain(partial(stage, spark, docs, sf_dir))
    return docs

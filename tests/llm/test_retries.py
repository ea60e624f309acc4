"""Tests that operator results are unchanged when each corpus-reading task fails once mid-batch."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.helpers import assert_same_rows
from tests.llm.corpus import TextGenerator
from twinprint.llm import jobs
from twinprint.llm.decontamination import find_overlaps
from twinprint.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    score_documents,
)
from twinprint.llm.licenses import scan_licenses
from twinprint.llm.near_duplicates import near_duplicate_groups
from twinprint.llm.quality_model import fit_quality_model, quality_score
from twinprint.llm.quality_rules import judge_quality
from twinprint.llm.sharding import interleave_shards
from twinprint.llm.toxicity import fit_toxicity_model, toxicity_score
from twinprint.llm.warc import read_archives, write_archives
from twinprint.sources.scratch import materialize, scratch_path
from twinprint.sources.tables import create_report_df


def archived(docs: DataFrame) -> DataFrame:
    folder = scratch_path(docs.sparkSession, "archives")
    write_archives(
        docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html"), folder
    )
    return read_archives(docs.sparkSession, folder).drop("captured_at")


OPERATORS = {
    "quality": lambda docs: docs.select(
        "doc_id", quality_score(fit_quality_model(docs, docs))
    ),
    "toxicity": lambda docs: docs.select(
        "doc_id", toxicity_score(fit_toxicity_model(docs, docs))
    ),
    "language": lambda docs: score_documents(
        docs, fit_language_model(docs, TrainingConfig(syncs=2))
    ),
    "licenses": scan_licenses,
    "rules": judge_quality,
    "near_duplicates": near_duplicate_groups,
    "overlaps": lambda docs: find_overlaps(docs, docs.where("item_id IS NOT NULL")),
    "shards": lambda docs: interleave_shards(docs, 4),
    "packing": jobs.plan_sequences,
    "archives": archived,
}


@pytest.fixture(scope="module")
def corpus(spark) -> DataFrame:
    generator = TextGenerator(1)
    license_notice = " Released under the MIT License."
    texts = [generator.prose(120 + n) + license_notice * (n % 2) for n in range(60)]
    texts += [*texts[:10], *(generator.edit(text, 1) for text in texts[:10])]
    rows = [
        (n, texts[n], "en", f"s{n % 3}", n % 2, n if n < 3 else None) for n in range(80)
    ]
    schema = (
        "doc_id long, text string, lang string, source string, label int, item_id long"
    )
    return materialize(
        create_report_df(spark, [*rows, *rows[:2]], schema).repartition(2)
    )


def with_task_failures(docs: DataFrame, failures: int) -> DataFrame:
    """Wrap ``docs`` so each task's first ``failures`` attempts fail after yielding half a batch."""

    def read_with_failures(batches):
        for batch in batches:
            yield batch[: (len(batch) + 1) // 2]
            if TaskContext.get().attemptNumber() < failures:
                raise OSError("A failure made up for the test")
            yield batch[(len(batch) + 1) // 2 :]

    return docs.mapInArrow(read_with_failures, docs.schema)


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(corpus, name):
    expected = OPERATORS[name](with_task_failures(corpus, failures=0)).toArrow()
    assert len(expected)
    assert_same_rows(OPERATORS[name](with_task_failures(corpus, failures=1)), expected)

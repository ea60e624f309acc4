"""Tests that model scores are unchanged by a save/load round trip."""

import pytest

from tests.helpers import assert_same_rows, to_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents, labels
from twinprint.errors import InputError
from twinprint.llm.boosting import Forest
from twinprint.llm.language_model import (
    LanguageModel,
    TrainingConfig,
    fit_language_model,
    score_documents,
)
from twinprint.llm.model_files import load_model, save_model
from twinprint.llm.quality_model import fit_quality_model, quality_score
from twinprint.llm.toxicity import ToxicityModel, fit_toxicity_model, toxicity_score
from twinprint.sources.scratch import scratch_scope

SMALL_TRAINING_CONFIG = TrainingConfig(network_words=10, broadcast_words=50, syncs=1)

MODELS = {
    Forest: (
        fit_quality_model,
        lambda docs, model: docs.select("doc_id", quality_score(model)),
    ),
    ToxicityModel: (
        fit_toxicity_model,
        lambda docs, model: docs.select("doc_id", toxicity_score(model)),
    ),
    LanguageModel: (
        lambda docs, _: fit_language_model(docs, SMALL_TRAINING_CONFIG),
        score_documents,
    ),
}


@pytest.mark.parametrize("kind", MODELS)
def test_saved_model_gives_same_scores_after_scratch_cleanup(spark, output_dir, kind):
    generator, (fit, score) = TextGenerator(1), MODELS[kind]
    texts = [generator.prose(40, *["GRUB###"] * 5 * (n % 2)) for n in range(60)]
    docs = documents(spark, enumerate([*texts, *EDGE_CASE_TEXTS]))
    with scratch_scope(spark):
        model = fit(docs, labels(spark, [(n, n % 2) for n in range(60)]))
        expected = to_sorted_rows(score(docs, model))
        save_model(spark, model, output_dir)
    assert expected[0][-1] != expected[1][-1]
    assert_same_rows(score(docs, load_model(spark, kind, output_dir)), expected)
    for other_kind in MODELS.keys() - {kind}:
        with pytest.raises(InputError):
            load_model(spark, other_kind, output_dir)

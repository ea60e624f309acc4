"""Tests for the quality and toxicity models, evaluated on held-out documents."""

import numpy as np
import pytest

from tests.helpers import to_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents, labels
from twinprint.llm.boosting import BoostingTrainer
from twinprint.llm.documents import training_sample
from twinprint.llm.factorization import (
    FactorizationTrainer,
    FactorizationMachine,
    SparseRows,
)
from twinprint.llm.gradients import sigmoid
from twinprint.llm.quality_model import fit_quality_model, quality_score
from twinprint.llm.toxicity import fit_toxicity_model, toxicity_score
from twinprint.llm.words import Runs

QUALITY = (fit_quality_model, quality_score)
TOXICITY = (fit_toxicity_model, toxicity_score)


def held_out_accuracy(spark, examples: list[tuple[str, int]], fit, score) -> float:
    """Train on two thirds of the examples and return the accuracy on the rest.

    Also adds edge-case rows and checks that every row gets a valid score.
    """
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    rows += [rows[1], *((None, text) for text in EDGE_CASE_TEXTS), (-1, None)]
    train_labels = [
        (doc_id, label) for doc_id, (_, label) in enumerate(examples) if doc_id % 3
    ]
    docs = documents(spark, rows)
    model = fit(
        docs, labels(spark, [*train_labels, train_labels[0], (None, 1), (-1, None)])
    )
    scored = docs.select("text", score(model)).collect()
    score_by_text = dict(scored)
    assert len(scored) == len(rows)
    assert all(
        0 <= prob <= 1 and prob == score_by_text[text or ""] for text, prob in scored
    )
    return np.mean(
        [(score_by_text[text] >= 0.5) == label for text, label in examples[::3]]
    )


def test_quality_model_separates_prose_from_low_quality_text(spark):
    generator = TextGenerator(1)
    junk_generators = (
        lambda n: " | ".join(generator.draw(n)),
        lambda n: "### ".join(generator.draw(n)),
        lambda n: generator.prose(n).upper(),
        lambda n: " ".join([generator.prose(11)] * (n // 11)),
    )
    sizes = [generator.random.randint(40, 400) for _ in range(400)]
    examples = [(generator.prose(n), 1) for n in sizes]
    examples += [(junk_generators[i % 4](n), 0) for i, n in enumerate(sizes[:120])]
    assert held_out_accuracy(spark, examples, *QUALITY) >= 0.98


def test_toxicity_model_learns_pairwise_term_interactions(spark):
    # Placeholders for insults and group names. Each term is equally frequent in both classes.
    pairs = {("grub", "zorns"): 1, ("snarf", "velks"): 1}
    pairs |= {("grub", "velks"): 0, ("snarf", "zorns"): 0}
    generator = TextGenerator(2)
    examples = [(generator.prose(20, *pair), pairs[pair]) for pair in list(pairs) * 400]
    assert held_out_accuracy(spark, examples, *TOXICITY) >= 0.95


def test_toxicity_model_finds_rare_terms_in_long_texts_from_few_labels(spark):
    # Placeholders for insults, which appear in 28 of the 240 training texts.
    insults = ("grub", "snarf", "plonk", "zib", "quag", "frell")
    generator = TextGenerator(3)
    examples = []
    for toxic in (i % 17 < 2 for i in range(360)):
        terms = generator.random.choices(insults, k=3 * toxic)
        examples.append(
            (generator.prose(generator.random.randint(50, 1500), *terms), int(toxic))
        )
    assert held_out_accuracy(spark, examples, *TOXICITY) >= 0.97


@pytest.mark.parametrize(("fit", "score"), [QUALITY, TOXICITY])
def test_score_is_neutral_without_labels(spark, fit, score):
    empty_df = documents(spark, [])
    model = fit(empty_df, labels(spark, []))
    assert empty_df.select(score(model)).collect() == []
    assert to_sorted_rows(documents(spark, [(1, "ba ko")]).select(score(model))) == [
        (0.5,)
    ]


def test_training_sample_is_bounded_and_deduplicated_by_text(spark):
    rows = [(n, f"text {n}") for n in range(40)] + [(n, "copy") for n in range(40, 90)]
    docs = documents(spark, [*rows, (0, "text 0"), (90, "disputed"), (91, "disputed")])
    labels_df = labels(spark, [(n, int(n != 91)) for n in range(92)])
    assert to_sorted_rows(training_sample(docs, labels_df, 100, 1)) == [
        (n, 1, text) for n, text in rows[:41]
    ]
    assert training_sample(docs, labels_df, 7, 1).count() == 7


def test_flattened_forest_matches_per_tree_traversal():
    rows = np.random.default_rng(0).random((900, 3), np.float32)
    targets = (rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)
    forest = BoostingTrainer(trees=30, depth=3, feature_share=1).fit(
        rows[:700], targets[:700]
    )

    def traverse(row: np.ndarray, tree: int, node: int = 0) -> float:
        while node < 7:
            node = (
                2 * node
                + 1
                + (row[forest.features[tree, node]] > forest.thresholds[tree, node])
            )
        return forest.leaves[tree, node - 7]

    margins = np.array(
        [forest.bias + sum(traverse(row, t) for t in range(30)) for row in rows[700:]]
    )
    assert forest.probabilities(rows[700:]) == pytest.approx(sigmoid(margins))
    assert np.mean((margins > 0) == targets[700:]) > 0.95


def test_factorization_machine_matches_pairwise_formula_and_finite_differences():
    rng = np.random.default_rng(0)
    dense = rng.random((6, 5)) * (rng.random((6, 5)) < 0.6)
    targets = np.arange(6) % 2
    rows = SparseRows(
        Runs(dense.nonzero()[1], (dense > 0).sum(axis=1)), dense[dense > 0]
    )
    model = FactorizationMachine(
        np.array([0.2]), rng.normal(size=5), rng.normal(size=(3, 5))
    )
    interactions = ((dense @ np.triu(model.factors.T @ model.factors, 1)) * dense).sum(
        axis=1
    )
    probs = model.probabilities(rows)
    assert probs == pytest.approx(sigmoid(0.2 + dense @ model.weights + interactions))

    gradients = FactorizationTrainer().gradients(
        model, rows, targets, sample_size=10**12
    )
    for params, gradient in zip(vars(model).values(), gradients, strict=True):
        step = 1e-7 * rng.normal(size=params.shape)
        params += step
        ratios = abs(1 - targets - probs) / abs(1 - targets - model.probabilities(rows))
        params -= step
        assert np.log(ratios).mean() == pytest.approx((gradient * step).sum(), rel=1e-3)

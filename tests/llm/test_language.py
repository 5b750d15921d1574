import dataclasses

import numpy as np
import pytest

from opsgauge.llm.language import (
    FILTER_WIDTHS,
    WINDOW_BYTES,
    identify_language,
    train_language_model,
)
from opsgauge.llm.queries import document_languages
from tests.llm.corpus import generate_text, table
from tests.support import values

SYLLABLES = {
    "xa": ("ka", "lo", "mi", "ne"),
    "xb": ("kka", "oll", "imm", "enn"),
    "xc": ("жа", "ло", "ми"),
}
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(40)
    ]
    return table(
        spark,
        [*rows, *rows[:5], (None, None, "xd"), (1, "123", "xe"), (2, "kalo", None)],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_examples=150, steps=150)


def test_accuracy_on_held_out_sample_documents(spark, sample_archive, sample_documents):
    rows = (
        document_languages(spark, sample_archive)
        .join(sample_documents, "doc_id")
        .collect()
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == 1000 and 150 < len(is_correct) < 250
    assert np.mean(is_correct) > 0.97
    assert all(0 <= row.score <= 1 for row in rows)


def test_identify_language_handles_edge_cases_and_does_not_truncate_long_text(
    spark, model
):
    mixed_language_text = generate_text(1, 500, SYLLABLES["xa"]) + generate_text(
        2, 60_000, SYLLABLES["xb"]
    )
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (3, "12 !", None),
        (None, "жало", "x"),
        (5, mixed_language_text, "x"),
        (1, None, "x"),
    ]
    result = identify_language(
        table(spark, rows, "doc_id long, text string, score string"), model
    )
    assert model.languages == ("xa", "xb", "xc")
    assert values(result, "doc_id", "lang_pred") == [
        (None, "xc"),
        *[(n, "und") for n in (1, 1, 2, 3)],
        (5, "xb"),
    ]
    assert values(result.filter("lang_pred = 'und'"), "score") == [0.0] * 4
    assert values(identify_language(table(spark, []), model)) == []


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = train_language_model(table(spark, [], SCHEMA))
    assert values(
        identify_language(table(spark, [(1, "kalo")]), model), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_training_does_not_depend_on_partitioning(labelled, model):
    retrained_model = train_language_model(
        labelled.repartition(5), max_examples=150, steps=150
    )
    assert np.array_equal(retrained_model.filters, model.filters)


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(1)
    windows = rng.integers(256, size=(4, WINDOW_BYTES + max(FILTER_WIDTHS) - 1))
    labels = np.array([0, 1, 2, 0])
    gradients = model.gradients(windows, labels)
    model = dataclasses.replace(
        model, **{name: getattr(model, name).astype(float) for name in gradients}
    )

    def compute_loss(name, delta):
        perturbed_model = dataclasses.replace(
            model, **{name: getattr(model, name) + delta}
        )
        return -np.log(
            perturbed_model.probabilities(windows)[np.arange(4), labels]
        ).mean()

    for name, gradient in model.gradients(windows, labels).items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * (gradient * delta).sum(), rel=1e-4
        )

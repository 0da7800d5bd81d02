"""Tests for the quality, toxicity and language models, evaluated on held-out texts."""

import random

import numpy as np
import pytest

from creditloom.errors import ModelNotFoundError
from creditloom.llm.language import fit_language_model, count_subwords
from creditloom.llm.learning import fit_isotonic, aggregate_labels, sum_over_partitions
from creditloom.llm.model_files import load_model, save_model
from creditloom.llm.quality import (
    FourierFeatureMap,
    QualityModel,
    fit_quality,
    text_statistics,
)
from creditloom.llm.toxicity import fit_toxicity
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    SYLLABLES,
    assert_rows_preserved,
    generate_prose,
)
from tests.support import get_physical_plan, collect_sorted_rows

LABEL_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
# Placeholders for toxic terms in the synthetic test data.
INSULTS = ["blockhead", "nincompoop", "dunderpate"]


def collect_scores(model, docs):
    return np.array(
        [
            score
            for _, score in collect_sorted_rows(docs.select("doc_id", model.score()))
        ]
    )


@pytest.fixture(scope="module")
def reloaded(spark, tmp_path_factory):
    """Return a function that saves and reloads a model, so that tests also cover serialization."""

    def round_trip(model):
        save_model(
            spark, model, path := str(tmp_path_factory.mktemp("saved") / "model")
        )
        return load_model(spark, type(model), path)

    return round_trip


def generate_low_quality_text(seed):
    """Generate deliberately corrupted synthetic prose."""
    words = generate_prose(seed, 20 + seed % 200).split()
    variants = (
        " | ".join(words),
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(words[:1] * len(words)),
    )
    return variants[seed % 4]


def generate_toxic_text(seed, insults=INSULTS):
    words = generate_prose(seed, 150).split()
    rng = random.Random(seed)
    for position in rng.sample(range(150), 3):
        words[position] = rng.choice(insults)
    return " ".join(words)


def test_aggregate_labels_averages_duplicates_and_drops_invalid_rows(table):
    labels = table(
        LABEL_SCHEMA,
        (1, 1, 0),
        (1, 0, 0),
        (2, None, 0),
        (None, 1, 0),
        (3, 7, 0),
        (4, 1, 0),
    )
    assert collect_sorted_rows(aggregate_labels(labels, "quality", "doc_id")) == [
        (1, 0.5),
        (4, 1),
    ]


def test_sum_over_partitions_with_two_level_tree_aggregation(spark):
    total = sum_over_partitions(
        spark.range(0, 90, 1, 18),
        18,
        lambda batches: np.array([1, sum(map(len, batches))]),
    )
    assert total.tolist() == [18, 90]


def test_isotonic_calibration_matches_max_min_formula(table):
    rng = np.random.default_rng(1)
    margins = np.linspace(-1, 1, 30)
    labels = (rng.normal(margins) > 0).astype(float)
    weights = rng.uniform(1, 3, 30)
    calibrator = fit_isotonic(
        table(
            "margin DOUBLE, label DOUBLE, weight DOUBLE", *zip(margins, labels, weights)
        )
    )
    means = {
        (a, b): np.average(labels[a:b], weights=weights[a:b])
        for b in range(31)
        for a in range(b)
    }
    expected = [
        max(min(means[a, b] for b in range(i + 1, 31)) for a in range(i + 1))
        for i in range(30)
    ]
    assert calibrator(margins) == pytest.approx(expected, abs=0.01)
    assert (np.diff(calibrator(margins)) > 0).all()


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(2).normal(size=(20, 3))
    features = FourierFeatureMap.draw(np.zeros(3), np.full(3, 2.0), 20_000, seed=1)(
        points
    )
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.03


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 0])
def test_quality_model_matches_ridge_solution_and_detects_low_quality_text(
    table, documents, odd_documents, reloaded, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr("creditloom.runtime.MAX_BROADCAST_BYTES", max_broadcast_bytes)
    labels = np.arange(300) % 5 > 0
    texts = [
        generate_prose(n, 3 + n) if is_clean else generate_low_quality_text(n)
        for n, is_clean in enumerate(labels)
    ]
    model = reloaded(
        fit_quality(
            documents(*texts),
            table(LABEL_SCHEMA, *((n, int(labels[n]), 0) for n in range(200))),
        )
    )
    z = model.features(
        np.array([text_statistics(text.encode()) for text in texts[:200]], np.float32)
    )
    assert z.T @ (labels[:200] - 0.8 - z @ model.weights) == pytest.approx(
        0.1 * model.weights, abs=1e-8
    )
    assert (
        np.mean((collect_scores(model, documents(*texts[200:])) >= 0.3) == labels[200:])
        >= 0.99
    )

    scored_df = odd_documents.withColumn("score", model.score())
    assert "Exchange" not in get_physical_plan(scored_df)
    assert_rows_preserved(
        scored_df.filter("score BETWEEN 0 AND 1"), odd_documents, "score"
    )
    assert len(set(collect_scores(model, documents(None, "")))) == 1


@pytest.fixture(scope="module")
def toxicity_model(table, documents, reloaded):
    """Fit a model with one heavily duplicated toxic text, whose benign words must not be learned as toxic."""
    texts = [
        generate_toxic_text(n) if n % 5 == 0 else generate_prose(n, 150)
        for n in range(400)
    ] + [generate_toxic_text(0)] * 60
    labels = table(
        LABEL_SCHEMA, *((n, 1, int(n % 5 == 0 or n >= 400)) for n in range(460))
    )
    return reloaded(
        fit_toxicity(
            documents(*texts), labels, max_labels_per_class=300, max_expressions=1500
        )
    )


def test_bigram_probabilities_sum_to_one_in_every_context(toxicity_model):
    models = toxicity_model.models
    word_ids = np.arange(len(models.vocabulary))
    assert 100 < len(models.pairs) <= 1501
    for previous_id in word_ids:
        assert models.probabilities(np.full(len(word_ids), previous_id), word_ids).sum(
            axis=0
        ) == pytest.approx([1, 1])


def test_toxicity_model_detects_sparse_insults_and_unseen_variants(
    toxicity_model, documents
):
    unseen = [f"{insult.upper()}S" for insult in INSULTS]
    assert (
        collect_scores(
            toxicity_model,
            documents(
                *(generate_toxic_text(n, INSULTS + unseen) for n in range(1000, 1050))
            ),
        ).min()
        >= 0.3
    )
    assert (
        collect_scores(
            toxicity_model,
            documents(LONG_TEXT, *(generate_prose(n, 150) for n in range(1000, 1100))),
        ).max()
        < 0.3
    )
    assert collect_scores(toxicity_model, documents(None, "", "?!")).tolist() == [
        0,
        0,
        0,
    ]
    assert (
        collect_scores(toxicity_model, documents(LONG_TEXT + " blockhead er" * 2500))
        > 0.9
    )


@pytest.mark.parametrize(("fit", "unlabelled"), [(fit_quality, 0.5), (fit_toxicity, 0)])
def test_fit_handles_edge_case_rows_single_class_and_empty_input(
    table, odd_documents, fit, unlabelled
):
    valid_df = odd_documents.filter("doc_id = 4")
    single_class_model = fit(
        odd_documents, table(LABEL_SCHEMA, *((n, 1, 1) for n in (1, 2, 4, 5, 5, None)))
    )
    assert collect_scores(single_class_model, valid_df) == pytest.approx([1], abs=0.01)
    untrained_model = fit(odd_documents.limit(0), table(LABEL_SCHEMA))
    assert collect_scores(untrained_model, valid_df) == pytest.approx(
        [unlabelled], abs=0.01
    )
    assert len(collect_scores(untrained_model, odd_documents.limit(0))) == 0


def test_subwords_do_not_cross_word_boundaries():
    assert count_subwords(b"ab")[1].sum() == len(
        ["a", "b", " a", "ab", "b ", " ab", "ab ", " ab "]
    )
    assert np.array_equal(
        count_subwords("Über, 12 cats".encode()), count_subwords("cats über".encode())
    )
    assert count_subwords("12 € …".encode()) is None
    assert np.array_equal(
        count_subwords(b"ab " * 100_000)[1], 100_000 * count_subwords(b"ab")[1]
    )


def test_language_model_identifies_languages_and_rejects_unknown_scripts(
    table, documents, odd_documents, reloaded
):
    def build_corpus(seeds):
        return table(
            DOCUMENT_SCHEMA,
            *(
                (n, generate_prose(n, 5 + n % 60, lang), lang, None)
                for n in seeds
                for lang in SYLLABLES
            ),
        )

    train_df = build_corpus(range(80)).unionByName(
        odd_documents, allowMissingColumns=True
    )
    model = reloaded(fit_language_model(train_df, epochs=2))
    assert model.languages == ["de", "en", "ru"]
    assert (
        model.identify(build_corpus(range(100, 150)))
        .filter("lang != lang_pred OR rejected OR score < 0.8")
        .count()
        == 0
    )

    mostly_english = generate_prose(1, 2000, "de") + " " + LONG_TEXT
    predictions = collect_sorted_rows(
        model.identify(documents(None, "", "42 …", mostly_english, "言葉")).drop(
            "text", "lang", "source"
        )
    )
    assert [row[1:] for row in predictions[:3]] == [("und", 0, True)] * 3
    assert predictions[3][1] == "en"
    assert predictions[4][1] in model.languages and predictions[4][3]
    stale_scores_df = odd_documents.selectExpr("*", "-1 AS score")
    assert_rows_preserved(
        model.identify(stale_scores_df), odd_documents, "lang_pred", "score", "rejected"
    )


def test_language_model_learns_from_one_document_per_language(table):
    docs = table(
        DOCUMENT_SCHEMA,
        *(
            (n, generate_prose(n, 60, lang), lang, None)
            for n, lang in enumerate(SYLLABLES)
        ),
    )
    assert (
        fit_language_model(docs, epochs=1)
        .identify(docs)
        .filter("lang = lang_pred")
        .count()
        == 3
    )


def test_language_is_undetermined_without_alphabetic_training_text(documents):
    for train_df in (documents(), documents("42")):
        assert (
            fit_language_model(train_df).identify(documents("word")).first().lang_pred
            == "und"
        )


def test_loading_missing_model_raises_model_not_found(spark, tmp_path):
    with pytest.raises(ModelNotFoundError, match="QualityModel"):
        load_model(spark, QualityModel, str(tmp_path / "nothing"))

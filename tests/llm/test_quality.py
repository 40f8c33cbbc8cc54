"""Tests for positive-unlabelled (PU) learning of document quality."""

import random
import re

import numpy as np
import pytest

from orderloom.llm import queries
from orderloom.llm.quality import (
    MIN_SPREAD,
    CorpusRisk,
    predict_quality,
    extract_features,
    feature_matrix,
    train_quality_model,
    non_negative_gradient,
    score_quality,
)
from orderloom.sources.storage import checkpoint
from tests.llm.support import document, documents, prose, with_conflicting_columns
from tests.support import collect_sorted_rows

# Transformations that generate synthetic low-quality text.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " <#> "),
    lambda text: "buy " * 60 + text[:40],
)


def test_estimates_prior_and_detects_low_quality_without_negative_labels(spark):
    texts = [
        TEXT_CORRUPTIONS[n % 10](prose(90, n)) if n % 10 < 3 else prose(90, n)
        for n in range(1500)
    ]
    edge_cases = [
        document(-1, None),
        document(-2, ""),
        document(-3, " \n"),
        document(None, prose(200_000)),
    ]
    features_df = extract_features(
        documents(
            spark,
            [*map(document, range(1500), texts), *edge_cases, document(9, texts[9])],
        )
    )
    trusted = (
        spark.range(700)
        .where("id % 10 >= 3")
        .selectExpr("explode(array(id, id, NULL, -1)) AS doc_id")
    )
    model = train_quality_model(checkpoint(features_df), trusted, sample_rows=600)
    scored = predict_quality(features_df, model).collect()

    assert model.prior == pytest.approx(0.7, abs=0.04)
    assert (
        np.mean([row.predicted == (row.doc_id % 10 >= 3) for row in scored[700:1500]])
        > 0.99
    )
    assert [row[1:] for row in scored[1500:1503]] == [(0, 0)] * 3 and 0 <= scored[
        1503
    ].score <= 1
    assert scored[-1] == scored[9] and all(
        row.predicted == (row.score >= 0.7) for row in scored
    )


@pytest.mark.parametrize(("prior", "overfitted"), [(0.2, False), (0.95, True)])
def test_non_negative_gradient_matches_finite_differences(prior, overfitted):
    rng = np.random.default_rng(0)
    trusted = rng.normal(1, 1, (50, 3))
    corpus = rng.normal(0, 1, (80, 3))
    weights = np.array([0.5, 0.2, 0.4])

    def loss(features, params, label):
        return np.log1p(np.exp(-label * features @ params)).mean()

    def negative_class_risk(params):
        return loss(corpus, params, -1) - prior * loss(trusted, params, -1)

    def objective(params):
        return (
            -negative_class_risk(params)
            if overfitted
            else prior * loss(trusted, params, 1) + negative_class_risk(params)
        )

    numerical_gradient = [
        (objective(weights + step) - objective(weights - step)) / 2e-6
        for step in np.eye(3) * 1e-6
    ]
    assert (negative_class_risk(weights) < 0) == overfitted
    assert non_negative_gradient(
        trusted, CorpusRisk(corpus), weights, prior
    ) == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize(("rows", "trusted"), [(0, 0), (3, 0), (1, 1), (3, 1)])
def test_handles_small_inputs_and_extra_columns(spark, rows, trusted):
    input_df = with_conflicting_columns(
        documents(
            spark, [document(n, "The same words.", None, None) for n in range(rows)]
        )
    )
    scores = collect_sorted_rows(
        score_quality(
            input_df, with_conflicting_columns(spark.range(trusted).toDF("doc_id"))
        ),
        "score",
    )
    assert len(scores) == rows and len(set(scores)) <= 1
    assert all(score > 0.7 if trusted else score == 0.5 for (score,) in scores)


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scored_pdf = (
        queries.quality_scores(spark, data_dir)
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    held_out = scored_pdf[scored_pdf.held_out]
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.97


def test_distributed_fit_matches_single_node_fit_on_full_corpus(spark):
    texts = [
        TEXT_CORRUPTIONS[n % 10](prose(60, n)) if n % 10 < 3 else prose(60, n)
        for n in range(3000)
    ]
    features_df = checkpoint(
        extract_features(documents(spark, list(map(document, range(3000), texts))))
    )
    trusted_ids = spark.range(400).where("id % 10 >= 3").toDF("doc_id")
    features = feature_matrix(
        features_df.toArrow().sort_by("doc_id")["features"]
    ).astype(float)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), MIN_SPREAD)
    corpus = np.column_stack([(features - mean) / std, np.ones(3000)])
    trusted = corpus[[n for n in range(400) if n % 10 >= 3]]
    penalty = np.append(np.full(len(mean), 0.3 / len(trusted) ** 0.5), 0)

    def compute_risk_and_gradient(weights):
        terms = [(0.7, -trusted), (1, corpus), (-0.7, trusted)]
        risks = [coef * np.logaddexp(0, rows @ weights).mean() for coef, rows in terms]
        gradients = [
            coef / (1 + np.exp(-rows @ weights)) @ rows / len(rows)
            for coef, rows in terms
        ]
        num_terms = 3 if sum(risks[1:]) > 0 else 1
        return (
            sum(risks[:num_terms]) + penalty @ weights**2 / 2,
            sum(gradients[:num_terms]) + penalty * weights,
        )

    def compute_fitted_risk(passes):
        model = train_quality_model(
            features_df, trusted_ids, prior=0.7, sample_rows=len(trusted), passes=passes
        )
        return compute_risk_and_gradient(
            np.append(model.weights * std, model.bias + model.weights @ mean)
        )[0]

    reference_weights = np.zeros(len(penalty))
    for step in range(1000):
        reference_weights -= (
            0.3 * (1 - step / 1000) * compute_risk_and_gradient(reference_weights)[1]
        )
    assert (
        compute_fitted_risk(passes=3)
        < 1.1 * compute_risk_and_gradient(reference_weights)[0]
        < compute_fitted_risk(passes=0)
    )


def test_distinguishes_gibberish_from_clean_text(spark, sample_data):
    rng = random.Random(0)
    data_dir = str(sample_data / "sf0.1")
    docs_df = queries.read_table(spark, data_dir, "documents")
    positives_df = queries.read_table(spark, data_dir, "labels").where("quality = 1")
    # Corrupt high-quality texts by replacing every lowercase letter with a random consonant.
    noise = [
        document(
            -1 - row.doc_id,
            re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), row.text),
        )
        for row in docs_df.join(positives_df, "doc_id")
        .where("doc_id % 5 = 0")
        .orderBy("doc_id")
        .collect()
    ]
    scored_df = score_quality(
        docs_df.union(documents(spark, noise)), positives_df.where("doc_id % 5 > 0")
    )
    assert scored_df.where("doc_id < 0").selectExpr("avg(predicted)").first()[0] < 0.05
    assert (
        scored_df.join(positives_df, "doc_id")
        .where("doc_id % 5 = 0")
        .selectExpr("avg(predicted)")
        .first()[0]
        > 0.97
    )

"""A text quality classifier trained by positive-unlabelled (PU) learning, with trusted documents as the positives.

The corpus is a mix of good (positive) and bad (negative) text. Given the class prior, the fraction of good text, the
negative risk is the risk on the corpus minus the prior times the risk on the trusted documents. This estimator is
unbiased, and keeping it non-negative prevents overfitting (Kiryo et al., 2017).

The corpus risk is computed over all rows. Each pass aggregates that risk and its gradient on the executors. Between
passes the weights are optimised on a sample, whose risk is corrected to match the full pass (Jordan, Lee and Yang,
2019). The sample therefore only supplies the curvature, and a few passes converge to the full-corpus solution.
"""

import logging
import math
import operator
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, floor, greatest, least, lit, when

from orderloom.llm.batches import to_binary_array, to_byte_buffer, map_text_batches
from orderloom.llm.frames import bounded_sample, deterministic_uniform
from orderloom.operators.joins import (
    broadcast_if_small,
    semi_join,
    hint_shuffle_join,
    skew_join,
)
from orderloom.operators.ranking import first_within
from orderloom.session import run_concurrently
from orderloom.sources.storage import checkpoint

log = logging.getLogger(__name__)

# Byte classes. Non-ASCII bytes count as lowercase letters, and any other unlisted byte as a symbol.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
)
_CLASS_COUNT = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES)
            if chr(byte) in chars
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(0x80)
) + bytes(0x80)

# Byte bigrams are counted in this many buckets, assigned by a multiplicative hash.
BIGRAM_BUCKETS = 256
_BIGRAM_TO_BUCKET = (
    np.arange(2**16, dtype=np.uint32) ** 2 * np.uint32(2654435761) >> 24
).astype(np.uint8)

# Scale down the many bigram features so that they are regularised more strongly than the few other features.
BIGRAM_SCALE = 0.1

FEATURE_COUNT = _CLASS_COUNT**2 + 3 + BIGRAM_BUCKETS

# (steps, learning rate) for the initial optimisation and for the one after each pass.
FIRST_DESCENT = (300, 0.05)
LATER_DESCENT = (60, 0.01)

# Floor on the standard deviation, so that standardisation does not amplify near-constant features.
MIN_SPREAD = 0.02

# Resolution and clipping bound of the log-odds histogram used to estimate the class prior.
BINS_PER_UNIT, MAX_LOG_ODDS = 200, 10


def _text_features(text: bytes) -> np.ndarray:
    """Compute byte-class pair frequencies, three repetition ratios and square roots of hashed bigram frequencies."""
    lowered = np.frombuffer(text.lower(), np.uint8).astype(np.uint16)
    bigram_counts = np.bincount(
        _BIGRAM_TO_BUCKET.take(lowered[:-1] << 8 | lowered[1:]),
        minlength=BIGRAM_BUCKETS,
    )
    classes = np.frombuffer(text.translate(_BYTE_TO_CLASS), np.uint8)
    pair_counts = np.bincount(
        classes[:-1] * _CLASS_COUNT + classes[1:], minlength=_CLASS_COUNT**2
    )
    words = text.split()
    lines = list(filter(None, text.splitlines()))
    repetition = [
        sum(map(operator.eq, words, words[1:])) / (len(words) + 1),
        1 - math.log(len(set(words)) + 2) / math.log(len(words) + 2),
        (len(lines) - len(set(lines))) / (len(lines) + 1),
    ]
    return np.concatenate(
        [
            pair_counts / (len(text) + 1),
            repetition,
            BIGRAM_SCALE * np.sqrt(bigram_counts / (len(text) + 1)),
        ]
    )


def _batch_features(texts: pa.Array) -> pa.Array:
    matrix = np.array([_text_features(text) for text in texts.to_pylist()], "<f2")
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * FEATURE_COUNT)


def feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the packed float16 `features` column into a float32 matrix with one row per text."""
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    return (
        to_byte_buffer(features)[0]
        .view("<f2")
        .astype(np.float32)
        .reshape(-1, FEATURE_COUNT)
    )


def extract_features(documents: DataFrame) -> DataFrame:
    """Return (doc_id, features, blank) for each full `text`. The features use no word list, so suit any language."""
    is_blank = ~coalesce(col("text").rlike(r"(?U)\S"), lit(False))
    features = map_text_batches(_batch_features, "binary", "text")
    return documents.select(
        "doc_id", features.alias("features"), is_blank.alias("blank")
    )


@dataclass(frozen=True)
class QualityModel:
    """A linear model of the log odds that a text is good, with the class prior used to fit it."""

    weights: np.ndarray = field(default_factory=partial(np.zeros, FEATURE_COUNT))
    bias: float = 0.0
    prior: float = 0.5

    def log_odds(self) -> Column:
        """Compute log odds from the `features` column. Rows are summed independently, so identical texts score the same."""

        def score_batch(features: pa.Array) -> pa.Array:
            return pa.array(
                (feature_matrix(features) * self.weights).sum(axis=1) + self.bias
            )

        return map_text_batches(score_batch, "double", "features")


def _logistic_loss(
    features: np.ndarray, weights: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient when every row is assigned `label` (1 or -1)."""
    losses = np.logaddexp(0, -label * (features @ weights.astype(features.dtype)))
    return float(losses.mean()), label * np.expm1(-losses) @ features / len(features)


@dataclass(frozen=True)
class CorpusRisk:
    """Surrogate risk of labelling the corpus negative: the `sample` risk plus a linear correction from the last pass."""

    sample: np.ndarray
    shift: float = 0.0
    tilt: np.ndarray | float = 0.0

    def __call__(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        risk, gradient = _logistic_loss(self.sample, weights, -1)
        return risk + self.shift + np.sum(self.tilt * weights), gradient + self.tilt

    def anchored(
        self, weights: np.ndarray, risk: float, gradient: np.ndarray
    ) -> "CorpusRisk":
        """Return a copy corrected to match `risk` and `gradient` exactly at `weights`."""
        sample_risk, sample_gradient = _logistic_loss(self.sample, weights, -1)
        correction = gradient - sample_gradient
        return replace(
            self, shift=risk - sample_risk - correction @ weights, tilt=correction
        )


def _separation_gradient(
    trusted: np.ndarray, risk_fn: CorpusRisk, weights: np.ndarray
) -> np.ndarray:
    """Return the gradient of the trusted-versus-corpus loss, which ranks well but misclassifies most good text."""
    return _logistic_loss(trusted, weights, 1)[1] + risk_fn(weights)[1]


def non_negative_gradient(
    trusted: np.ndarray, risk_fn: CorpusRisk, weights: np.ndarray, prior: float
) -> np.ndarray:
    """Return the unbiased PU risk gradient or, if the negative-class risk is below zero, one that raises it again."""
    corpus_risk, corpus_gradient = risk_fn(weights)
    trusted_risk, trusted_gradient = _logistic_loss(trusted, weights, -1)
    negative_class_gradient = corpus_gradient - prior * trusted_gradient
    if corpus_risk < prior * trusted_risk:
        return -negative_class_gradient
    return prior * _logistic_loss(trusted, weights, 1)[1] + negative_class_gradient


def _minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Optimise `weights` with Adam, using a linearly decaying learning rate."""
    first_moment, second_moment = np.zeros((2, len(weights)))
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-6)
        )
        weights = weights - learning_rate * (1 - step / steps) * direction
    return weights


def _scale_features(
    features: np.ndarray, centre: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [(features - centre) / spread, np.ones(len(features), np.float32)]
    )


def _corpus_negative_loss(
    corpus: DataFrame, scale: Callable, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the risk of labelling all rows negative, and its gradient. Each task emits one partial sum per weight."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(weights) + 2)
        for batch in batches:
            sums += len(batch) * np.hstack(
                [
                    1,
                    *_logistic_loss(
                        scale(feature_matrix(batch["features"])), weights, -1
                    ),
                ]
            )
        yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

    partial_sums = corpus.select("features").mapInArrow(
        sum_partition, "place long, part double"
    )
    count, risk, *gradient = (
        total
        for _, total in sorted(partial_sums.groupBy("place").sum("part").collect())
    )
    return risk / count, np.array(gradient) / count


def _fit(
    gradient_fn: Callable,
    trusted: np.ndarray,
    corpus: DataFrame,
    sample: np.ndarray,
    passes: int,
) -> QualityModel:
    """Fit a model on the full `corpus`, with standardised features and an L2 penalty that shrinks as `trusted` grows."""
    mean = sample.mean(axis=0)
    std = np.maximum(sample.std(axis=0), MIN_SPREAD)
    scale = partial(_scale_features, centre=mean, spread=std)
    trusted, risk_fn = scale(trusted), CorpusRisk(scale(sample))
    l2_penalty = np.append(np.full(FEATURE_COUNT, 0.3 / math.sqrt(len(trusted))), 0)

    def regularised_gradient(params: np.ndarray) -> np.ndarray:
        return gradient_fn(trusted, risk_fn, params) + l2_penalty * params

    weights = _minimise_with_adam(
        regularised_gradient, np.zeros(FEATURE_COUNT + 1), *FIRST_DESCENT
    )
    for _ in range(passes):
        risk_fn = risk_fn.anchored(
            weights, *_corpus_negative_loss(corpus, scale, weights)
        )
        weights = _minimise_with_adam(regularised_gradient, weights, *LATER_DESCENT)
    unscaled_weights = weights[:-1] / std
    return QualityModel(unscaled_weights, float(weights[-1] - unscaled_weights @ mean))


def _out_of_fold_log_odds(
    trusted: pa.Table, corpus: DataFrame, sample: pa.Table
) -> Column:
    """Score each fold (`half`) with a model trained on the other, since scores on training data are optimistic.

    Only the ranking of the log odds matters, so one pass is enough.
    """

    def fit_fold(fold: int) -> QualityModel:
        positives, unlabelled = (
            table.filter(table["half"].to_numpy() == fold)
            for table in (trusted, sample)
        )
        fold_corpus = corpus.filter(corpus.half == fold) if unlabelled else corpus
        positives, unlabelled = (
            feature_matrix(table["features"])
            for table in (positives or trusted, unlabelled or sample)
        )
        return _fit(_separation_gradient, positives, fold_corpus, unlabelled, passes=1)

    fold0_model, fold1_model = run_concurrently(
        corpus.sparkSession, partial(fit_fold, 0), partial(fit_fold, 1)
    )
    return when(col("half") == 0, fold1_model.log_odds()).otherwise(
        fold0_model.log_odds()
    )


def estimate_prior(
    corpus: DataFrame, trusted_ids: DataFrame, log_odds: Column
) -> float:
    """Estimate the fraction of good text in `corpus`, using `trusted_ids` as known positives (Garg et al., 2021).

    Above a threshold that only good text reaches, the fraction of the corpus divided by the fraction of the trusted
    documents equals the prior. The chosen threshold minimises the upper confidence bound on that ratio.
    """
    score_bin = floor(
        greatest(least(log_odds, lit(MAX_LOG_ODDS)), lit(-MAX_LOG_ODDS)) * BINS_PER_UNIT
    )
    trusted_flags = hint_shuffle_join(trusted_ids.withColumn("mark", lit(True)))
    binned = skew_join(
        corpus.select("doc_id", score_bin.alias("level")),
        trusted_flags,
        "doc_id",
        "left",
    )
    histogram = binned.groupBy("level").agg(F.count("mark"), F.count("*")).collect()
    tail_counts = np.array(sorted(histogram, reverse=True))[:, 1:].cumsum(axis=0)
    trusted_fraction, corpus_fraction = (
        tail_counts[tail_counts[:, 0] > 0] / tail_counts[-1]
    ).T
    confidence_margin = np.sqrt(math.log(4 / 0.1) / (2 * tail_counts[-1])).sum()
    best_index = np.argmin((corpus_fraction + confidence_margin) / trusted_fraction)
    return float(corpus_fraction[best_index] / trusted_fraction[best_index])


def train_quality_model(
    features_df: DataFrame,
    trusted_ids: DataFrame,
    prior: float | None = None,
    sample_rows: int = 10_000,
    passes: int = 3,
) -> QualityModel:
    """Train a model on materialised `features_df`, treating `trusted_ids` as positives and all rows as unlabelled.

    At most `sample_rows` trusted texts are sampled by hash as positives. All unlabelled texts contribute, over
    `passes` full passes. If `prior` is not given, it is estimated from all texts. Blank texts are excluded, and
    trusted ids are deduplicated. With no trusted text to learn from, the model predicts a probability of 0.5.
    """
    corpus = features_df.filter("NOT blank").selectExpr(
        "doc_id", "features", "xxhash64(doc_id) & 1 AS half"
    )
    trusted_ids = checkpoint(
        semi_join(
            trusted_ids.select("doc_id").distinct(), hint_shuffle_join(corpus), "doc_id"
        )
    )
    sampled_ids = broadcast_if_small(
        trusted_ids.orderBy(deterministic_uniform(lit("trusted"), "doc_id")).limit(
            sample_rows
        ),
        sample_rows,
    )
    trusted = (
        first_within(corpus.join(sampled_ids, "doc_id"), ["doc_id"], ["features"])
        .toArrow()
        .sort_by("doc_id")
    )
    if not trusted:
        log.warning(
            "No trusted document has any text, so the quality model gives even odds"
        )
        return QualityModel()
    sample = bounded_sample(corpus, "doc_id", sample_rows, corpus.count()) or trusted
    if prior is None:
        prior = estimate_prior(
            corpus, trusted_ids, _out_of_fold_log_odds(trusted, corpus, sample)
        )
    positives, unlabelled = (
        feature_matrix(table["features"]) for table in (trusted, sample)
    )
    return replace(
        _fit(
            partial(non_negative_gradient, prior=prior),
            positives,
            corpus,
            unlabelled,
            passes,
        ),
        prior=prior,
    )


def predict_quality(
    features_df: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return (doc_id, score, predicted): the probability that each text is good, and 1 if it is at least `threshold`."""
    score = when(col("blank"), 0.0).otherwise(1 / (1 + exp(-model.log_odds())))
    scored = features_df.select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (scored.score >= threshold).cast("int"))


def score_quality(
    documents: DataFrame, trusted_ids: DataFrame, threshold: float = 0.7, **train_kwargs
) -> DataFrame:
    """Train on `documents` (doc_id, text) with `train_quality_model` and score them, reading each text once.

    Returns one row (doc_id, score, predicted) per input row, including duplicates, and no rows for empty input.
    Identical texts get identical scores; null and blank texts score 0. Other columns are ignored.
    """
    features_df = checkpoint(extract_features(documents))
    return predict_quality(
        features_df,
        train_quality_model(features_df, trusted_ids, **train_kwargs),
        threshold,
    )

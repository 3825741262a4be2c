"""Quality scoring with regularized quadratic discriminant analysis of document statistics.

Each class (good and poor) is modelled as a Gaussian over the transformed statistics. The score is
the posterior probability of the good class, computed from the log-likelihood ratio.
See Friedman, "Regularized Discriminant Analysis" (1989).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from rentlens.llm import ragged, text_statistics
from rentlens.llm.gaussians import Gaussian, from_moments, moment_sums
from rentlens.llm.tasks import map_texts

STATISTICS = (
    "length",
    "word_length",
    "symbols",
    "punctuation",
    "capitals",
    "repeated_words",
    "echoes",
    "repeated_lines",
)

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
MIN_SCORE = 0.3

# Added to every variance to handle features that are constant in the training data.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Prior log odds of the good class, plus per-class Gaussians if both classes had examples."""

    log_odds: float
    good: Gaussian | None = None
    poor: Gaussian | None = None

    def score(self, batch: pa.Array) -> pa.Array:
        logits = np.full(len(batch), self.log_odds)
        if self.good and self.poor:
            features = _extract_features(batch)
            logits += self.good.log_density(features) - self.poor.log_density(features)
        return pa.array(np.exp(-np.logaddexp(0, -logits)))


def fit_quality_model(
    examples: DataFrame, *, to_pooled: float = 0.1, to_diagonal: float = 0.05
) -> QualityModel:
    """Fit a quality model on rows of ``text`` and ``label`` (1 for good, 0 for poor).

    Each class covariance is shrunk by ``to_pooled`` towards the pooled covariance, then by
    ``to_diagonal`` towards the pooled diagonal. Only two rows of aggregates are collected to the
    driver. If either class has no examples, every text is scored with the smoothed fraction of
    good examples, which is 0.5 for an empty training set.
    """
    features = map_texts(
        examples,
        lambda batch: ragged.matrix_to_lists(_extract_features(batch)),
        "array<double>",
    )
    class_moments = (
        examples.filter(examples["label"].isin(0, 1))
        .select("label", features.alias("vector"))
        .groupBy("label")
        .agg(moment_sums("vector", len(STATISTICS)))
    )
    class_stats = {
        label: from_moments(np.array(moments))
        for label, moments in class_moments.collect()
    }
    class_counts = {label: count for label, (count, _, _) in class_stats.items()}
    log_odds = math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1))
    if len(class_stats) < 2:
        return QualityModel(log_odds)
    pooled = sum(count * covariance for count, _, covariance in class_stats.values())
    pooled /= sum(class_counts.values())

    def build_regularized_gaussian(label: int) -> Gaussian:
        _, mean, covariance = class_stats[label]
        blended = (1 - to_pooled) * covariance + to_pooled * pooled
        diagonal = to_diagonal * np.diag(pooled) + _MIN_VARIANCE
        return Gaussian(mean, (1 - to_diagonal) * blended + np.diag(diagonal))

    return QualityModel(
        log_odds, good=build_regularized_gaussian(1), poor=build_regularized_gaussian(0)
    )


def with_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` column, ranging from 0 to 1, without a shuffle.

    Null and empty texts are scored from zero counts, and identical texts get the same score. Texts
    are never truncated. Only ``text`` is read. An existing ``score`` column is overwritten; all
    others pass through. Duplicate rows are preserved, and empty input gives empty output.
    """
    return documents.withColumn("score", _score(documents, model))


def drop_poor_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, leaving all columns unchanged."""
    return documents.filter(_score(documents, model) >= min_score)


def _score(documents: DataFrame, model: QualityModel) -> Column:
    return map_texts(documents, model.score, "double")


def _extract_features(batch: pa.Array) -> np.ndarray:
    return text_statistics.transform_counts(text_statistics.measure(batch), STATISTICS)

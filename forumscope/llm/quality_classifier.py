"""A quality classifier using regularised quadratic discriminant analysis on document statistics.

Each class is modelled as a Gaussian over the statistics. Spark aggregates the moments of all
labelled documents, so training uses every label and only two small matrices are collected.
"""

import math
import operator
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    col,
    flatten,
    posexplode,
    transform,
)

# Character classes whose relative frequency in a text is used as a feature.
CHARACTER_CLASSES = (string.ascii_uppercase, "#*$%&|<>^~{}[]\\", "!?", ".,;:")
N_STATISTICS = len(CHARACTER_CLASSES) + 6

# Pseudocount of plain words added to every text to stabilise the ratios of short texts.
SMOOTHING_WORDS = 5

# Variance floor that prevents a constant feature from making a covariance matrix singular.
MIN_VARIANCE = 1e-4


def with_statistics(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, statistics)``, with features computed from the text alone.

    Lengths are log-transformed and ratios are square-root-transformed to bring both closer to a
    normal distribution. All features are finite, even for empty text.
    """

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        rows = [
            _compute_statistics(text.as_py() or b"")
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    return docs.select("doc_id", extract_features("text").alias("statistics"))


@dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: mean, Cholesky factor of the covariance, and log prior."""

    mean: np.ndarray
    cholesky: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the joint log density of the class and each row, up to a constant."""
        whitened = np.linalg.solve(self.cholesky, (features - self.mean).T)
        mahalanobis = np.square(whitened).sum(axis=0)
        return self.log_prior - np.log(self.cholesky.diagonal()).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one Gaussian per label: ``poor`` (0) and ``good`` (1)."""

    poor: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        labels: DataFrame,
        pooling: float = 0.2,
        shrinkage: float = 0.05,
    ) -> "QualityModel":
        """Fit the model on :func:`with_statistics` rows and their ``(doc_id, quality)`` labels.

        Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards
        its diagonal by ``shrinkage`` (Friedman, 1989). Labels other than 0 and 1 are ignored,
        duplicate labels count once, and a document with both labels counts for both classes. If a
        class has no examples, every score is the smoothed fraction of good labels, or 0.5 if there
        are no labels at all.
        """
        counts, means, scatters = _class_moments(features, labels)
        log_priors = np.log((counts + 1) / (counts.sum() + 2))
        if not counts.all():
            standard_normal = np.zeros(N_STATISTICS), np.eye(N_STATISTICS)
            return cls(
                *(Gaussian(*standard_normal, log_prior) for log_prior in log_priors)
            )
        pooled_cov = scatters.sum(axis=0) / counts.sum()
        classes = []
        for count, mean, scatter, log_prior in zip(counts, means, scatters, log_priors):
            blended_cov = (1 - pooling) * scatter / count + pooling * pooled_cov
            ridge = np.diag(shrinkage * blended_cov.diagonal() + MIN_VARIANCE)
            cholesky = np.linalg.cholesky((1 - shrinkage) * blended_cov + ridge)
            classes.append(Gaussian(mean, cholesky, log_prior))
        return cls(*classes)

    def score(self, statistics: Column | str = "statistics") -> Column:
        """Return the probability that a document with these statistics is good."""

        @arrow_udf("double")
        def probability(rows: pa.Array) -> pa.Array:
            features = rows.flatten().to_numpy().reshape(-1, N_STATISTICS)
            log_odds = self.good.log_density(features) - self.poor.log_density(features)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return probability(statistics)


def _class_moments(features: DataFrame, labels: DataFrame) -> tuple[np.ndarray, ...]:
    """Compute the count, mean and scatter matrix of each class."""
    valid_labels = labels.filter("quality IN (0, 1)").select(
        "doc_id", col("quality").cast("int")
    )
    vector = array_prepend("statistics", 1.0)
    products = flatten(transform(vector, lambda x: transform(vector, lambda y: x * y)))
    sums = (
        features.join(valid_labels.distinct(), "doc_id")
        .select("quality", posexplode(products).alias("cell", "product"))
        .groupBy("quality", "cell")
        .agg(F.sum("product"))
    )
    moments = np.zeros((2, N_STATISTICS + 1, N_STATISTICS + 1))
    for quality, cell, total in sums.collect():
        moments[quality].flat[cell] = total
    counts = moments[:, 0, 0]
    totals = moments[:, 0, 1:]
    means = totals / np.maximum(counts, 1)[:, None]
    return counts, means, moments[:, 1:, 1:] - totals[:, :, None] * means[:, None, :]


def _compute_statistics(text: bytes) -> list[float]:
    words = text.lower().split()
    lines = [line for line in text.split(b"\n") if line]
    n_words = len(words) + SMOOTHING_WORDS
    n_bytes = len(text) + 6 * SMOOTHING_WORDS
    byte_counts = [
        len(text) - len(text.translate(None, chars.encode()))
        for chars in CHARACTER_CLASSES
    ]
    byte_counts.append(sum(map(len, lines)) - sum(map(len, set(lines))))
    word_counts = [
        len(words) - len(set(words)),
        sum(map(operator.eq, words, words[1:])),
        max(len(words) - 2, 0) - len(set(zip(words, words[1:], words[2:]))),
    ]
    return [
        math.log(n_words),
        math.log(n_bytes / n_words),
        *(math.sqrt(count / n_bytes) for count in byte_counts),
        *(math.sqrt(count / n_words) for count in word_counts),
    ]

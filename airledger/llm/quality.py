"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is a Gaussian over transformed text statistics. Spark aggregates the moments of all
labelled rows, so training needs no sampling. Each class covariance is shrunk towards the pooled
covariance and the overall variances, and is factorised once. The score is the posterior probability
of good quality, computed from the difference of the two log-densities.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.common.documents import text_bytes
from airledger.llm.common.vectors import as_matrix
from airledger.llm.kernels.strings import Strings
from airledger.llm.kernels.text_statistics import STATISTICS, text_statistics

_MOMENT_MATRIX_SIZE = len(STATISTICS) + 1
_MIN_VARIANCE = 1e-4


def _compute_statistics(column: pa.Array) -> np.ndarray:
    return np.vstack(
        [text_statistics(texts) for _, texts in Strings.of(column).chunks()]
    )


def statistics() -> Column:
    """Return an array column of ``STATISTICS`` computed over the full text. No other column is read."""

    def extract_features(column: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(column) + 1) * len(STATISTICS),
            _compute_statistics(column).ravel(),
        )

    return F.arrow_udf(extract_features, "array<double>")(text_bytes())


@dataclass(frozen=True)
class Gaussian:
    """A class distribution: its mean, the inverse Cholesky factor of its covariance, and its peak log-density."""

    mean: np.ndarray
    whitening: np.ndarray
    peak: float

    @staticmethod
    def of(mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        """Build a Gaussian weighted by the class prior, factorising the covariance once."""
        factor = np.linalg.cholesky(covariance)
        return Gaussian(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log-density: ``peak`` minus half its squared Mahalanobis distance."""
        return (
            self.peak
            - np.square((features - self.mean) @ self.whitening.T).sum(axis=1) / 2
        )


def _mean_and_scatter(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / max(moments[0, 0], 1)
    return mean, moments[1:, 1:] - moments[0, 0] * np.outer(mean, mean)


@dataclass(frozen=True)
class QualityModel:
    """A fitted binary classifier. It is only a few kilobytes and is serialized with the tasks that use it."""

    poor: Gaussian
    good: Gaussian

    @staticmethod
    def from_moments(
        moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Fit the model from each class's summed outer products of (1, statistics)."""
        counts = moments[:, 0, 0]
        total = max(counts.sum(), 1)
        if not counts.all():
            moments = np.stack([moments.sum(axis=0)] * 2)
        means, scatters = zip(*map(_mean_and_scatter, moments), strict=True)
        pooled_cov = sum(scatters) / max(moments[:, 0, 0].sum(), 1)
        variances = np.diag(
            np.diag(_mean_and_scatter(moments.sum(axis=0))[1]) / total + _MIN_VARIANCE
        )
        classes = []
        for mean, scatter, size, count in zip(
            means, scatters, moments[:, 0, 0], counts, strict=True
        ):
            # Weight the pooled covariance more when a class has few rows relative to the number of features.
            min_pooling = _MOMENT_MATRIX_SIZE / (size + _MOMENT_MATRIX_SIZE)
            blended_cov = scatter / max(size, 1) + max(pooling, min_pooling) * (
                pooled_cov - scatter / max(size, 1)
            )
            shrunk_cov = blended_cov + shrinkage * (variances - blended_cov)
            classes.append(
                Gaussian.of(mean, shrunk_cov, (count + 1) / (counts.sum() + 2))
            )
        return QualityModel(*classes)

    def posterior(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of good quality for each row of features."""
        return np.exp(
            -np.logaddexp(
                0, self.poor.log_density(features) - self.good.log_density(features)
            )
        )

    def score(self, features_col: str | Column) -> Column:
        """Return the probability of good quality for a column produced by `statistics`."""

        def score_batch(column: pa.Array) -> pa.Array:
            return pa.array(self.posterior(as_matrix(column, len(STATISTICS))))

        return F.arrow_udf(score_batch, "double")(features_col)


def _partial_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((2, _MOMENT_MATRIX_SIZE, _MOMENT_MATRIX_SIZE))
    for batch in batches:
        rows = np.insert(as_matrix(batch["statistics"], len(STATISTICS)), 0, 1, axis=1)
        for label in (0, 1):
            class_rows = rows[batch["quality"].to_numpy() == label]
            moments[label] += class_rows.T @ class_rows
    yield pa.record_batch({"cell": np.arange(moments.size), "moment": moments.ravel()})


def fit_quality(
    examples: DataFrame, pooling: float = 0.5, shrinkage: float = 0.05
) -> QualityModel:
    """Fit a model on the ``statistics`` column (see `statistics`) of all rows with a ``quality`` label of 0 or 1.

    ``pooling`` is the minimum weight of the pooled covariance in each class covariance, and
    ``shrinkage`` is the weight of the overall variances in the result. Rows with a null or any other
    label are ignored, and duplicate rows all count. If a class has no rows, every text gets the same
    score: the smoothed fraction of good examples, or 0.5 if there are no examples at all. Null and
    empty texts are scored like any other.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            f"need 0 <= pooling <= 1 and 0 < shrinkage <= 1: {pooling}, {shrinkage}"
        )
    labelled_df = examples.filter(F.col("quality").isin(0, 1)).select(
        "statistics", F.col("quality").cast("int")
    )
    moments = np.zeros((2, _MOMENT_MATRIX_SIZE, _MOMENT_MATRIX_SIZE))
    partial_moments_df = labelled_df.mapInArrow(
        _partial_moments, "cell long, moment double"
    )
    for cell, moment in (
        partial_moments_df.groupBy("cell").agg(F.sum("moment")).collect()
    ):
        moments.flat[cell] = moment
    return QualityModel.from_moments(moments, pooling, shrinkage)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep the rows whose text scores at least ``threshold``, without a shuffle.

    The score depends only on the full text, so identical texts get the same result regardless of id. A
    null text scores like an empty one. The schema is unchanged, and empty input gives empty output.
    """
    return docs.filter(model.score(statistics()) >= threshold)

"""Fit multivariate Gaussians from sufficient statistics that Spark can aggregate at any scale."""

import math
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Gaussian:
    """A multivariate Gaussian with a positive definite covariance, whose factorisation is cached."""

    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def cholesky(self) -> np.ndarray:
        return np.linalg.cholesky(self.covariance)

    @cached_property
    def whitening(self) -> np.ndarray:
        """The inverse Cholesky factor, which transforms deviations to have identity covariance."""
        return np.linalg.inv(self.cholesky)

    @cached_property
    def log_determinant(self) -> float:
        return 2 * float(np.log(np.diag(self.cholesky)).sum())

    def squared_distance(self, points: np.ndarray) -> np.ndarray:
        """Return the squared Mahalanobis distance of each row."""
        return np.square(
            np.einsum("ij,nj->ni", self.whitening, points - self.mean)
        ).sum(axis=1)

    def log_density(self, points: np.ndarray) -> np.ndarray:
        constant = self.log_determinant + len(self.mean) * math.log(2 * math.pi)
        return -(self.squared_distance(points) + constant) / 2


def moment_sums(vector_col: str, num_dims: int) -> Column:
    """Aggregate an array column into its row count, sums, and sums of pairwise products.

    The result is the lower triangle of the sum of ``(1, x)(1, x)'``, in row-major order.
    """
    terms = ["1D", *(f"{vector_col}[{index}]" for index in range(num_dims))]
    sums = (
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*np.tril_indices(num_dims + 1))
    )
    return expr(f"array({', '.join(sums)})")


def from_moments(moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the row count, mean and covariance from the output of ``moment_sums``."""
    matrix_size = math.isqrt(2 * len(moments))
    lower = np.zeros((matrix_size, matrix_size))
    lower[np.tril_indices(matrix_size)] = moments
    means = (lower + np.tril(lower, -1).T) / moments[0]
    return (
        moments[0],
        means[0, 1:],
        means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]),
    )


def chi_square_cdf(value: float, degrees: int) -> float:
    """Return the probability mass of a Gaussian within a squared Mahalanobis distance."""
    shape, x = degrees / 2, value / 2
    term = math.exp(shape * math.log(x) - x - math.lgamma(shape + 1))
    total = 0.0
    while total + term > total:
        total += term
        shape += 1
        term *= x / shape
    return total


@lru_cache(maxsize=4096)
def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the squared Mahalanobis distance enclosing a given probability mass of a Gaussian."""
    low, high = 0.0, 4.0 * degrees + 200
    while high - low > 1e-9:
        middle = (low + high) / 2
        if chi_square_cdf(middle, degrees) < probability:
            low = middle
        else:
            high = middle
    return high

"""Minimum covariance determinant (MCD) estimates for many groups at once, without sampling.

The estimate is the mean and covariance of the most tightly clustered half of a group. It is found
by concentration steps (Rousseeuw and Van Driessen, 1999): select the half nearest to the current
estimate, refit, and repeat while the determinant decreases.

No step sorts or collects a group's rows. Moments are summed into narrow Mahalanobis distance bins
(rings), which Spark pre-aggregates in every task, and the nearest half is derived from a few
hundred rings.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    log2,
    percentile,
    posexplode,
    sort_array,
    struct,
    when,
)

from rentlens.llm.gaussians import (
    Gaussian,
    chi_square_cdf,
    chi_square_quantile,
    from_moments,
    moment_sums,
)
from rentlens.llm.tasks import Batches, rows_to_batches, map_batches
from rentlens.operators.lookups import join_lookup
from rentlens.sources.scratch import materialize

# A ring spans about 2% in distance. The ring that straddles the 50% cutoff is weighted fractionally.
_RINGS_PER_DOUBLING = 16
# The final reweighting step uses every row within this chi-square quantile of the raw estimate.
_REWEIGHTED_SHARE = 0.975
# Quartiles for the initial estimate are computed on a grid with this many steps per unit.
_QUARTILE_GRID = 64

_FIT_TYPE = pa.struct(
    {
        "centre": pa.list_(pa.float64()),
        "whitening": pa.list_(pa.float64()),
        "log_determinant": pa.float64(),
    }
)
_ESTIMATES_SCHEMA = pa.schema(
    {
        "group": pa.string(),
        "rows": pa.int64(),
        "fits": pa.list_(_FIT_TYPE),
        "gain": pa.float64(),
    }
)


def fit_robust_estimates(
    points: DataFrame,
    min_stddev: Sequence[float],
    *,
    tolerance: float = 0.02,
) -> DataFrame:
    """Return one materialized row per ``group``, however small, with its ``rows`` and ``fit``.

    ``points`` has a non-null string ``group`` and a ``vector`` of doubles of moderate range. It is
    scanned once per step. ``min_stddev`` is the minimum standard deviation of each coordinate;
    without it, a coordinate that is constant in most rows would make every other value an outlier.

    The search is initialized from both the quartiles and the empirical covariance, and keeps the
    fit with the lower determinant. A group converges once no log determinant decreases by more
    than ``tolerance``, and is then excluded from further iterations. The variance floor guarantees
    convergence.
    """
    floor = np.diag(np.square(min_stddev))
    dim = len(min_stddev)
    quantized = (
        F.round(col("vector")[i] * _QUARTILE_GRID) / _QUARTILE_GRID for i in range(dim)
    )
    quartiles = array(*(percentile(value, [0.25, 0.5, 0.75]) for value in quantized))
    summaries = points.groupBy("group").agg(
        count("*").alias("rows"),
        quartiles.alias("quartiles"),
        moment_sums("vector", dim).alias("moments"),
    )
    estimates = _run_fit_step(summaries, partial(_initialize_fits, floor))
    from_start = True
    is_active = col("gain") > tolerance
    while from_start or not estimates.filter(is_active).isEmpty():
        # Initial estimates are not half-sample fits, so the first step may increase the determinant.
        step = partial(_concentration_step, floor, from_start=from_start)
        rings = _aggregate_ring_moments(
            points, estimates.withColumn("fits", when(is_active, col("fits"))), dim
        )
        estimates = _run_fit_step(rings, step, estimates.filter(~is_active))
        from_start = False
    return _select_first_fit(
        _run_fit_step(
            _aggregate_ring_moments(points, estimates, dim), partial(_reweight, floor)
        )
    )


def shrink_to_prior(estimates: DataFrame, prior_rows: float) -> DataFrame:
    """Shrink each ``fit`` towards its ``prior``, which has the weight of ``prior_rows`` rows.

    The covariance is inflated along the mean shift, so that a group that really differs from the
    prior is not rejected for its distance from its own shrunk centre. For a group of only a few
    rows, the inflation is too small to mask outliers.
    """

    def shrink_group(group: dict) -> tuple[list[Gaussian], float]:
        fit = _to_gaussian(group["fit"])
        prior = _to_gaussian(group["prior"])
        weight = group["rows"] / (group["rows"] + prior_rows)
        shift = (1 - weight) * (prior.mean - fit.mean)
        covariance = weight * fit.covariance + (1 - weight) * prior.covariance
        return [
            Gaussian(fit.mean + shift, covariance + weight**2 * np.outer(shift, shift))
        ], 0.0

    return _select_first_fit(_run_fit_step(estimates, shrink_group))


def squared_distance(dim: int) -> Column:
    """Return the squared Mahalanobis distance of the ``vector`` column under the ``fit`` column."""
    term = "fit.whitening[{}] * (vector[{j}] - fit.centre[{j}])"
    whitened = (
        " + ".join(term.format(i * dim + j, j=j) for j in range(i + 1))
        for i in range(dim)
    )
    return expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def _aggregate_ring_moments(
    points: DataFrame, estimates: DataFrame, dim: int
) -> DataFrame:
    """Return one row per group with the per-ring moments of each fit, ordered by distance."""
    ring = F.floor(log2(1 + squared_distance(dim)) * _RINGS_PER_DOUBLING)
    entry = struct("start", "ring", "log_determinant", "moments")
    return (
        join_lookup(points, estimates, "group", uses="rows")
        .select("group", "rows", "vector", posexplode("fits").alias("start", "fit"))
        .groupBy("group", "rows", "start", "fit.log_determinant", ring.alias("ring"))
        .agg(moment_sums("vector", dim).alias("moments"))
        .groupBy("group", "rows")
        .agg(sort_array(collect_list(entry)).alias("rings"))
    )


def _run_fit_step(
    groups: DataFrame,
    step: Callable[[dict], tuple[list[Gaussian], float]],
    converged: DataFrame | None = None,
) -> DataFrame:
    """Apply ``step`` to each group and materialize the results with any ``converged`` estimates."""

    def fit_group(group: dict) -> tuple:
        fits, gain = step(group)
        serialized_fits = [
            (fit.mean, fit.whitening.ravel(), fit.log_determinant) for fit in fits
        ]
        return group["group"], group["rows"], serialized_fits, gain

    def fit_batches(batches: Batches) -> Batches:
        rows = (group.as_py() for batch in batches for group in batch.to_struct_array())
        return rows_to_batches(map(fit_group, rows), _ESTIMATES_SCHEMA)

    estimates = map_batches(groups, fit_batches, _ESTIMATES_SCHEMA)
    return materialize(estimates if converged is None else estimates.union(converged))


def _select_first_fit(estimates: DataFrame) -> DataFrame:
    return estimates.select("group", "rows", col("fits")[0].alias("fit"))


def _to_gaussian(fit: dict) -> Gaussian:
    factor = np.linalg.inv(np.reshape(fit["whitening"], (len(fit["centre"]), -1)))
    return Gaussian(np.array(fit["centre"]), factor @ factor.T)


def _initialize_fits(floor: np.ndarray, group: dict) -> tuple[list[Gaussian], float]:
    _, mean, covariance = from_moments(np.array(group["moments"]))
    q1, median, q3 = np.array(group["quartiles"]).T
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    iqr_covariance = np.diag(np.square((q3 - q1) / 1.349))
    return [
        Gaussian(median, iqr_covariance + floor),
        Gaussian(mean, covariance + floor),
    ], np.inf


def _concentration_step(
    floor: np.ndarray, group: dict, from_start: bool
) -> tuple[list[Gaussian], float]:
    support_size = group["rows"] // 2 + 1
    fits, gains = [], []
    for rings in _group_rings_by_start(group):
        moments = np.array([ring["moments"] for ring in rings])
        counts = moments[:, 0]
        weights = np.clip((support_size - (np.cumsum(counts) - counts)) / counts, 0, 1)
        fits.append(
            _trimmed_fit(weights @ moments, support_size / group["rows"], floor)
        )
        gains.append(rings[0]["log_determinant"] - fits[-1].log_determinant)
    return fits, max(map(abs, gains) if from_start else gains)


def _reweight(floor: np.ndarray, group: dict) -> tuple[list[Gaussian], float]:
    rings = min(
        _group_rings_by_start(group), key=lambda rings: rings[0]["log_determinant"]
    )
    cutoff = (
        np.log2(1 + chi_square_quantile(_REWEIGHTED_SHARE, len(floor)))
        * _RINGS_PER_DOUBLING
    )
    moments = np.sum(
        [ring["moments"] for ring in rings if ring["ring"] <= cutoff], axis=0
    )
    return [_trimmed_fit(moments, _REWEIGHTED_SHARE, floor)], 0.0


def _group_rings_by_start(group: dict) -> list[list[dict]]:
    starts = sorted({ring["start"] for ring in group["rings"]})
    return [
        [ring for ring in group["rings"] if ring["start"] == start] for start in starts
    ]


def _trimmed_fit(moments: np.ndarray, fraction: float, floor: np.ndarray) -> Gaussian:
    """Fit the innermost ``fraction`` of a group, with a normal consistency correction for trimming."""
    _, mean, covariance = from_moments(moments)
    cutoff = chi_square_quantile(fraction, len(mean))
    return Gaussian(
        mean, covariance * fraction / chi_square_cdf(cutoff, len(mean) + 2) + floor
    )

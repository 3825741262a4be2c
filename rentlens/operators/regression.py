"""Per-group linear regression using only aggregations, so no group is ever collected."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    lit,
    percentile_approx,
    posexplode,
    signum,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from rentlens.sources.scratch import broadcast_if_small, materialize

log = logging.getLogger(__name__)

# Damping controls how much points beyond the Huber threshold contribute to the Hessian.
# Near 0 it gives a Newton step, which reaches the minimum once the correct inliers are found.
# At 1 it gives a reweighted least squares step, which is slow but never increases the loss.
# Intermediate values are tried only for groups whose last Newton step failed, usually tiny ones.
_USUAL_DAMPINGS = [1e-10, 1.0]
_ALL_DAMPINGS = _USUAL_DAMPINGS + [0.5**exponent for exponent in range(1, 24)]

_GRADIENT_TOLERANCE = 1e-10
_FIT_COLUMNS = ("slope", "intercept", "mean_loss")


def fit_least_squares(
    points: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit ``slope``, ``intercept`` and ``pearson_r`` to the ``n`` non-null points of each group.

    All three are null if ``x`` is constant. The correlation is also null if ``y`` is constant.
    """
    x_varies, y_varies = (F.min(name) < F.max(name) for name in (x, y))
    covariance = when(y_varies, covar_pop(x, y)).otherwise(0.0)
    slope = when(x_varies, try_divide(covariance, var_pop(x)))
    correlation = try_divide(covariance, sqrt(var_pop(x)) * sqrt(var_pop(y)))
    clipped_corr = when(F.abs(correlation) > 1, signum(correlation)).otherwise(
        correlation
    )
    return (
        points.dropna(subset=[x, y])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            slope.alias("slope"),
            (avg(y) - slope * avg(x)).alias("intercept"),
            when(x_varies & y_varies, clipped_corr).alias("pearson_r"),
        )
    )


def fit_huber_regression(
    points: DataFrame, x: str, y: str, by: str, threshold: float, max_iter: int = 100
) -> DataFrame:
    """Minimize Huber loss per group, returning ``n``, ``slope``, ``intercept`` and ``mean_loss``.

    The loss is quadratic for residuals up to ``threshold`` and linear beyond it, which limits the
    influence of outliers. Each iteration is one aggregation over the distinct points: it scores
    several candidate lines for every unconverged group and keeps the best. A few iterations are
    usually enough. The coefficients are null if ``x`` is constant.
    """
    distinct_points = materialize(
        points.dropna(subset=[by, x, y])
        .groupBy(by, col(x).alias("x"), col(y).alias("y"))
        .agg(F.count("*").alias("copies"))
    )
    initial_line = _line_struct(percentile_approx("y", 0.5, 100), lit(0.0))
    fits = materialize(
        distinct_points.groupBy(by).agg(
            F.sum("copies").alias("n"),
            *(lit(None).cast("double").alias(name) for name in _FIT_COLUMNS),
            when(F.min("x") < F.max("x"), array(initial_line)).alias("trials"),
        )
    )
    is_unconverged = col("trials").isNotNull()
    iterations = 0
    while not fits.filter(is_unconverged).isEmpty():
        if iterations == max_iter:
            raise RuntimeError(f"The robust fit did not settle in {max_iter} passes")
        updated = _run_huber_iteration(
            distinct_points, fits.filter(is_unconverged), by, threshold
        )
        fits = materialize(updated.unionByName(fits.filter(~is_unconverged)))
        iterations += 1
    log.debug("The robust fit settled in %d passes", iterations)
    return fits.select(by, "n", *_FIT_COLUMNS)


def _run_huber_iteration(
    points: DataFrame, fits: DataFrame, by: str, threshold: float
) -> DataFrame:
    """Select each group's best candidate line and generate new candidates unless it converged."""
    x, y = col("x"), col("y")
    previous_line = _line_struct(col("intercept"), col("slope")).alias("previous")
    candidates = posexplode("trials").alias("trial", "line")
    lines = broadcast_if_small(fits).select(by, previous_line, candidates)

    def predict(line_col: str) -> Column:
        return col(f"{line_col}.intercept") + col(f"{line_col}.slope") * x

    def clip(error: Column) -> Column:
        return when(F.abs(error) > threshold, signum(error) * threshold).otherwise(
            error
        )

    def weighted_mean(term: Column) -> Column:
        return F.sum(term * col("copies")) / F.sum("copies")

    def moments(weight: Column, count: int) -> Column:
        return array(
            *(weighted_mean(weight * power) for power in (lit(1.0), x, x * x)[:count])
        )

    residuals = (
        points.join(lines, by)
        .withColumn("error", y - predict("line"))
        .withColumns(
            {"pull": clip(col("error")), "old_pull": clip(y - predict("previous"))}
        )
    )
    error = col("error")
    psi = col("pull")
    prev_psi = col("old_pull")
    # New loss minus previous loss, written in terms of the clipped residual (Huber's psi) so that
    # an outlier's very large loss cancels exactly.
    loss_change = (psi - prev_psi) * (error - (psi + prev_psi) / 2) + prev_psi * (
        predict("previous") - predict("line")
    )
    is_inlier = F.abs(error) <= threshold
    scored = residuals.groupBy(by, "trial", "line.intercept", "line.slope").agg(
        weighted_mean(loss_change).alias("loss_change"),
        F.sum("copies").alias("n"),
        weighted_mean(psi * (error - psi / 2)).alias("mean_loss"),
        moments(psi, 2).alias("descent"),
        moments(is_inlier.cast("double"), 3).alias("inner"),
        moments(when(is_inlier, 0.0).otherwise(threshold / F.abs(error)), 3).alias(
            "outer"
        ),
    )
    candidate_fit = struct("loss_change", *scored.drop(by, "loss_change").columns)
    best_fits = (
        scored.groupBy(by).agg(F.min(candidate_fit).alias("best")).select(by, "best.*")
    )
    return best_fits.select(by, "n", *_FIT_COLUMNS, _next_candidates().alias("trials"))


def _next_candidates() -> Column:
    """Return new candidate lines, or null once the gradient is near 0 or the loss stops falling."""
    gradient_norm = F.abs(col("descent")[0]) + F.abs(col("descent")[1])
    is_improving = coalesce(col("loss_change") < 0, lit(True))
    dampings = when(col("trial") == 0, lit(_USUAL_DAMPINGS)).otherwise(
        lit(_ALL_DAMPINGS)
    )
    return when(
        is_improving & (gradient_norm > _GRADIENT_TOLERANCE),
        transform(dampings, _damped_newton_step),
    )


def _damped_newton_step(damping: Column) -> Column:
    """Update the line by solving the 2 x 2 Newton system. A singular system leaves it unchanged."""
    h0, h1, h2 = (
        col("inner")[power] + damping * col("outer")[power] for power in range(3)
    )
    g0, g1 = col("descent")[0], col("descent")[1]
    determinant = h0 * h2 - h1 * h1
    scale = when(determinant > 0, 1 / determinant).otherwise(0.0)
    intercept = col("intercept") + (h2 * g0 - h1 * g1) * scale
    return _line_struct(intercept, col("slope") + (h0 * g1 - h1 * g0) * scale)


def _line_struct(intercept: Column, slope: Column) -> Column:
    return struct(intercept.alias("intercept"), slope.alias("slope"))

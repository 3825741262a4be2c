"""Forecast accuracy: validation metrics, backtesting and error decomposition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    expm1,
    get,
    greatest,
    lit,
    signum,
    sqrt,
    struct,
    when,
)

from rentlens.domain import DEFAULT_EDITION, RENT, Edition
from rentlens.functions.markets import first_reported
from rentlens.operators.bootstrap import with_prediction_intervals
from rentlens.operators.forecasting import KEY
from rentlens.operators.ranking import (
    exact_median,
    quantile_edges,
    with_bins,
    with_position,
)
from rentlens.sources.scratch import prepare_lookup, materialize

# A rent that changes by more than this factor in a year is treated as a data error.
SUSPECT_FACTOR = 2

_FORECAST_KEY = ["city", "bedroom_type", "forecast_date"]


def summarize_errors(residuals: DataFrame) -> DataFrame:
    """Compute MAE and RMSE per city and overall, ranking cities by descending MAE."""
    report = _aggregate_by_city_and_overall(
        residuals, _error_metrics(), worst_first=desc("mae")
    )
    return report.filter(col("n") > 0)


def realized_errors(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Return forecasts whose rent has since been published, with ``actual`` and ``residual``."""
    published = observations.filter(col("is_cma_total") & col(RENT).isNotNull())
    renamed = published.withColumnRenamed("survey_date", "forecast_date")
    actuals = renamed.groupBy(_FORECAST_KEY).agg(
        first_reported(col(RENT)).alias("actual")
    )
    return (
        forecasts.filter(col("predicted_rent").isNotNull())
        .join(prepare_lookup(actuals), _FORECAST_KEY)
        .withColumn("residual", col("actual") - col("predicted_rent"))
    )


def backtest(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute bias, error and interval coverage of past forecasts, per city and overall."""
    count, *error_metrics = _error_metrics()
    covered_count = count_if(col("actual").between(col("lower_ci"), col("upper_ci")))
    return _aggregate_by_city_and_overall(
        materialize(realized_errors(forecasts, observations)),
        [
            count,
            avg("residual").alias("bias"),
            *error_metrics,
            covered_count.alias("covered"),
        ],
        # Round so that floating-point summation order does not break ties.
        worst_first=F.round("mae", 6).desc(),
    )


def recalibrate_intervals(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Recompute each stored forecast's 90% interval by bootstrapping all realized errors.

    Forecasts are deduplicated by keeping the highest prediction.
    """
    point_forecasts = (
        forecasts.filter(col("predicted_rent").isNotNull())
        .groupBy(*_FORECAST_KEY)
        .agg(F.max("predicted_rent").alias("predicted_rent"))
    )
    return with_prediction_intervals(
        point_forecasts, realized_errors(forecasts, observations), _FORECAST_KEY
    )


def decompose_errors(
    held_out: DataFrame, training: DataFrame, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Decompose each city's held-out MAE into four additive components.

    ``suspect_figures``: likely data entry errors, where a rent is zero or more than doubled or
    halved.
    ``unusual_growth``: aggregate growth of the city's remaining rents differed from the median
    market's.
    ``uneven_bedrooms``: growth varied across the city's bedroom types.
    ``model_misfit``: error that would remain even at median growth, typical of tree models at
    rent levels seen in few other cities.

    Components are in dollars, and a component that offsets the others is negative.
    """
    base = col(edition.base.column(RENT))
    actual = col("actual")
    joined = materialize(held_out.join(training, KEY))
    is_plausible = (base > 0) & actual.between(
        base / SUSPECT_FACTOR, base * SUSPECT_FACTOR
    )
    median_ratio = (
        exact_median(joined, when(is_plausible, actual / base)).first()["median"] or 1.0
    )

    def mean_signed_by_residual(value: Column) -> Column:
        return avg(when(is_plausible, signum("residual") * value).otherwise(0.0))

    growth_ratio = F.sum(when(is_plausible, actual)) / F.sum(when(is_plausible, base))
    city_metrics = joined.groupBy("city").agg(
        *_error_metrics(),
        avg("residual").alias("bias"),
        avg(base).alias("mean_base_rent"),
        F.round(F.sum(expm1(edition.base.column("log_universe"))))
        .cast("long")
        .alias("units"),
        avg(when(is_plausible, 0.0).otherwise(F.abs("residual"))).alias("suspect"),
        coalesce(growth_ratio, lit(median_ratio)).alias("ratio"),
        mean_signed_by_residual(base).alias("base"),
        mean_signed_by_residual(actual).alias("actual"),
        mean_signed_by_residual(col("predicted")).alias("predicted"),
    )
    components = {
        "suspect_figures": col("suspect"),
        "unusual_growth": (col("ratio") - median_ratio) * col("base"),
        "uneven_bedrooms": col("actual") - col("ratio") * col("base"),
        "model_misfit": median_ratio * col("base") - col("predicted"),
    }
    largest_component = greatest(
        *(
            struct(amount.alias("size"), lit(name).alias("name"))
            for name, amount in components.items()
        )
    )
    return with_position(city_metrics, [desc("mae"), "city"]).select(
        "city",
        "position",
        "n",
        "mae",
        "bias",
        largest_component["name"].alias("main_cause"),
        *(amount.alias(name) for name, amount in components.items()),
        ((col("ratio") - 1) * 100).alias("growth_pct"),
        lit((median_ratio - 1) * 100).alias("typical_growth_pct"),
        "mean_base_rent",
        "units",
    )


def compare_to_baselines(
    held_out: DataFrame, training: DataFrame, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Compare the model's held-out error with two naive baselines, per bedroom type.

    ``no_change`` predicts last year's rent. ``common_growth`` scales it by the overall growth of
    the other folds, which avoids leakage from the city being predicted. ``beats_model`` is the
    fraction of rows where the method has a lower absolute error than the model.
    """
    base = col(edition.base.column(RENT))
    actual = col("actual")
    joined = materialize(held_out.join(training, KEY))
    fold_sums = sorted(joined.groupBy("fold").agg(F.sum(base), F.sum(actual)).collect())
    total_base, total_actual = (sum(fold[i] for fold in fold_sums) for i in (1, 2))
    ratios = [
        (
            (total_actual - fold_actual) / (total_base - fold_base)
            if total_base != fold_base
            else 1.0
        )
        for _, fold_base, fold_actual in fold_sums
    ]
    growth = get(lit(ratios).cast("array<double>"), col("fold"))
    methods = {
        "model": col("predicted"),
        "no_change": base,
        "common_growth": base * growth,
    }
    errors = joined.withColumns(
        {name: actual - prediction for name, prediction in methods.items()}
    )
    beats_model = F.abs("residual") < F.abs("model_residual")
    return (
        errors.withColumnRenamed("residual", "model_residual")
        .unpivot(
            ["bedroom_type", "model_residual"], list(methods), "method", "residual"
        )
        .groupBy("bedroom_type", "method")
        .agg(*_error_metrics(), avg(beats_model.cast("double")).alias("beats_model"))
    )


def interval_coverage(held_out: DataFrame, num_bands: int = 4) -> DataFrame:
    """Compute held-out coverage of the 90% intervals for each quantile band of predicted rent.

    All intervals are bootstrapped from the same pool of dollar errors, so overall coverage is about
    90% by construction. This checks whether that also holds at each level of predicted rent.
    """
    predictions = held_out.select(
        *KEY, "actual", col("predicted").alias("predicted_rent")
    )
    edges = quantile_edges(predictions, {"predicted_rent": num_bands})
    binned = with_bins(with_prediction_intervals(predictions, held_out, KEY), edges)
    actual, lower, upper = map(col, ("actual", "lower_ci", "upper_ci"))
    return binned.groupBy((col("predicted_rent_bin") + 1).alias("rent_band")).agg(
        F.min("predicted_rent").alias("lowest_rent"),
        F.max("predicted_rent").alias("highest_rent"),
        F.count("*").alias("n"),
        count_if(actual < lower).alias("below"),
        count_if(actual > upper).alias("above"),
        avg(actual.between(lower, upper).cast("double")).alias("coverage"),
        avg(upper - lower).alias("mean_width"),
    )


def _error_metrics() -> list[Column]:
    residual = col("residual")
    return [
        F.count(residual).alias("n"),
        avg(F.abs(residual)).alias("mae"),
        sqrt(avg(residual * residual)).alias("rmse"),
    ]


def _aggregate_by_city_and_overall(
    residuals: DataFrame, aggregates: list[Column], worst_first: Column
) -> DataFrame:
    city_metrics = residuals.groupBy(lit("city").alias("scope"), "city").agg(
        *aggregates
    )
    overall_metrics = residuals.agg(lit("all").alias("scope"), *aggregates)
    ranked = with_position(city_metrics, [worst_first, "city"])
    return ranked.unionByName(overall_metrics, allowMissingColumns=True)

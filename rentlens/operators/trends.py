"""Regressions of rent growth on vacancy, and price/mix decomposition of city rent growth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rentlens.domain import (
    DEFAULT_EDITION,
    RENT,
    TOTAL,
    UNIT_TYPES,
    UNITS,
    VACANCY,
    Edition,
)
from rentlens.functions.markets import is_headline
from rentlens.operators.features import is_scorable
from rentlens.operators.periods import RENT_GROWTH
from rentlens.operators.regression import fit_huber_regression, fit_least_squares
from rentlens.sources.scratch import prepare_lookup, materialize

# A zone is an outlier if its absolute growth residual exceeds this many percentage points.
OUTLIER_THRESHOLD = 3.0


def vacancy_growth_correlation(
    changes: DataFrame, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Regress city rent growth on current vacancy, returning the fit and correlation in one row."""
    fit = fit_least_squares(
        changes.filter(is_headline()), edition.current.column(VACANCY), RENT_GROWTH
    )
    r_squared = (col("pearson_r") * col("pearson_r")).alias("r_squared")
    return fit.select("n", "pearson_r", "slope", "intercept", r_squared)


def scatter_points(
    features: DataFrame, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Select cities for the growth vs. vacancy plot, with unit counts and tightness for styling."""
    return features.filter(col("is_cma_total") & is_scorable(edition)).select(
        "bedroom_type",
        "city",
        "zone",
        edition.current.column(VACANCY),
        RENT_GROWTH,
        edition.current.column(UNITS),
        "market_tightness",
    )


def scatter_with_trend(
    features: DataFrame, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Return ``scatter_points`` with the growth predicted by each bedroom type's trend line."""
    vacancy_col = edition.current.column(VACANCY)
    points = materialize(scatter_points(features, edition))
    fits = fit_least_squares(points, vacancy_col, RENT_GROWTH, by=["bedroom_type"])
    fitted = (col("intercept") + col("slope") * col(vacancy_col)).alias("fitted_growth")
    return points.join(prepare_lookup(fits), "bedroom_type").select(
        *points.columns, fitted
    )


def lagged_vacancy_effect(
    changes: DataFrame, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Regress zone rent growth on prior-year vacancy for each city."""
    zones = changes.filter(~col("is_cma_total") & (col("bedroom_type") == TOTAL))
    fits = fit_least_squares(
        zones, edition.base.column(VACANCY), RENT_GROWTH, by=["city"]
    )
    return fits.withColumnRenamed("n", "zones")


def robust_vacancy_trend(
    changes: DataFrame,
    edition: Edition = DEFAULT_EDITION,
    threshold: float = OUTLIER_THRESHOLD,
) -> DataFrame:
    """Fit a robust (Huber) regression of zone rent growth on current vacancy per bedroom type."""
    zones = changes.filter(~col("is_cma_total"))
    vacancy_col = edition.current.column(VACANCY)
    return fit_huber_regression(
        zones, vacancy_col, RENT_GROWTH, "bedroom_type", threshold
    )


def price_and_mix_effects(
    wide_df: DataFrame, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Decompose the change in each city's unit-weighted rent across its four bedroom types.

    ``price_effect`` is the contribution of a type's rent change, and ``mix_effect`` is that of the
    change in its share of units. Cities that lack a rent or units for any type are excluded.
    """
    base_rent, current_rent = (col(period.column(RENT)) for period in edition.periods)
    is_eligible = col("is_cma_total") & col("bedroom_type").isin(*UNIT_TYPES)
    for period in edition.periods:
        is_eligible &= col(period.column(RENT)).isNotNull() & (
            col(period.column(UNITS)) > 0
        )
    # There is one row per market, so each window partition has at most four rows.
    city_window = Window.partitionBy("city", "zone")
    shares = {}
    for period in edition.periods:
        units = col(period.column(UNITS)).cast("double")
        shares[period.column("share")] = units / F.sum(units).over(city_window)
    base_share, current_share = map(col, shares)
    return (
        wide_df.filter(is_eligible)
        .withColumns({**shares, "types": count("*").over(city_window)})
        .filter(col("types") == len(UNIT_TYPES))
        .select(
            "city",
            "zone",
            "bedroom_type",
            *shares,
            (base_share * (current_rent - base_rent)).alias("price_effect"),
            ((current_share - base_share) * current_rent).alias("mix_effect"),
        )
    )

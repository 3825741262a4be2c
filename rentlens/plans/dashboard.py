"""Named queries for the dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rentlens.domain import DEFAULT_EDITION, TOTAL, Edition
from rentlens.operators import dashboard, trends
from rentlens.operators.features import build_city_features, build_city_scores
from rentlens.operators.periods import period_changes, pivot_periods
from rentlens.sources.tables import DataFolder, read_features, read_forecasts


def dashboard_page(
    spark: SparkSession,
    features_path: str,
    forecasts_path: str,
    bedroom_type: str = TOTAL,
    cities: Sequence[str] | None = None,
    edition: Edition = DEFAULT_EDITION,
) -> dict[str, DataFrame]:
    """Build all dashboard datasets from stored tables, filtered by bedroom type and cities."""
    features = read_features(spark, features_path, edition)
    forecasts = read_forecasts(spark, forecasts_path, optional=True)
    markets = dashboard.market_slice(features, bedroom_type, cities)
    filtered_forecasts = dashboard.forecast_slice(forecasts, bedroom_type, cities)
    return {
        "headlines": dashboard.market_kpis(markets),
        "rents": dashboard.rent_comparison(markets, edition),
        "growth": dashboard.growth_leaderboard(markets),
        "vacancy_against_growth": trends.scatter_points(markets, edition),
        "tightness": dashboard.tightness_leaderboard(markets),
        "forecasts": dashboard.forecast_leaderboard(filtered_forecasts),
        "markets": markets.drop("is_cma_total"),
    }


def market_slice(
    spark: SparkSession,
    data_dir: str,
    edition: Edition = DEFAULT_EDITION,
    bedroom_type: str = TOTAL,
) -> DataFrame:
    """Return city-level features for one bedroom type (the dashboard's default view)."""
    features = build_city_features(DataFolder(spark, data_dir).observations(), edition)
    return dashboard.market_slice(features, bedroom_type)


def forecast_slice(
    spark: SparkSession, data_dir: str, bedroom_type: str = TOTAL
) -> DataFrame:
    """Return each city's served forecast for the given bedroom type or its fallback type."""
    return dashboard.forecast_slice(
        DataFolder(spark, data_dir).served_forecasts(), bedroom_type
    )


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities, dates and bedroom types available as filter options."""
    return dashboard.dimension_values(DataFolder(spark, data_dir).observations())


def market_totals_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's headline vacancy rate, rent and unit count by date."""
    return dashboard.headline_history(DataFolder(spark, data_dir).observations())


def selected_markets(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Return the city-level features matching each saved filter."""
    data = DataFolder(spark, data_dir)
    features = build_city_features(data.observations(), edition)
    return dashboard.selected_markets(features, data.dashboard_filters(), edition)


def selected_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecasts for each saved filter, or no rows if the forecasts table is missing."""
    data = DataFolder(spark, data_dir)
    forecasts = data.served_forecasts(optional=True)
    return dashboard.selected_forecasts(forecasts, data.dashboard_filters())


def market_kpis(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Return the highest and lowest rent growth and the tightest market per bedroom type."""
    observations = DataFolder(spark, data_dir).observations()
    return dashboard.market_kpis(build_city_scores(observations, edition))


def selection_kpis(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Return the highest and lowest rent growth and the tightest market per saved filter."""
    data = DataFolder(spark, data_dir)
    markets = build_city_scores(data.observations(), edition)
    return dashboard.selection_kpis(markets, data.dashboard_filters())


def growth_leaderboard(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Rank cities by descending rent growth within each bedroom type, with display labels."""
    observations = DataFolder(spark, data_dir).observations()
    return dashboard.growth_leaderboard(period_changes(observations, edition))


def rent_comparison(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Return both years' rents per city within each bedroom type, highest current rent first."""
    observations = DataFolder(spark, data_dir).observations()
    return dashboard.rent_comparison(pivot_periods(observations, edition), edition)


def rent_by_segment(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Rank all (city, bedroom type) pairs by ascending current rent."""
    observations = DataFolder(spark, data_dir).observations()
    return dashboard.rent_by_segment(pivot_periods(observations, edition), edition)


def tightness_leaderboard(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Rank cities by descending market tightness within each bedroom type."""
    observations = DataFolder(spark, data_dir).observations()
    return dashboard.tightness_leaderboard(build_city_scores(observations, edition))


def forecast_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank served forecasts by predicted rent within each bedroom type, with error bars."""
    return dashboard.forecast_leaderboard(
        DataFolder(spark, data_dir).served_forecasts()
    )


def affordability_extremes(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Return the ten cheapest and ten most expensive cities for each bedroom type."""
    return dashboard.affordability_extremes(
        DataFolder(spark, data_dir).observations(), edition
    )

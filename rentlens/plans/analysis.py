"""Named queries for market analysis: trends, geography and approximate summaries."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.domain import DEFAULT_EDITION, Edition
from rentlens.operators import features, geography, imputation, sketches, trends
from rentlens.operators.periods import period_changes
from rentlens.sources.tables import DataFolder


def vacancy_growth_corr(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Compute the correlation between current vacancy and rent growth across cities."""
    return trends.vacancy_growth_correlation(
        _load_period_changes(spark, data_dir, edition), edition
    )


def vacancy_growth_trend(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Return rent growth vs. vacancy scatter plot data, with a trend line per bedroom type."""
    observations = DataFolder(spark, data_dir).observations()
    return trends.scatter_with_trend(
        features.build_city_scores(observations, edition), edition
    )


def lagged_vacancy_effect(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Regress zone rent growth on prior-year vacancy for each city."""
    return trends.lagged_vacancy_effect(
        _load_period_changes(spark, data_dir, edition), edition
    )


def robust_vacancy_trend(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Regress rent growth on vacancy across all zones, using a fit robust to mistyped rents."""
    return trends.robust_vacancy_trend(
        _load_period_changes(spark, data_dir, edition), edition
    )


def bedroom_growth_drivers(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Decompose each city's change in mean rent into price and mix effects by bedroom type."""
    return trends.price_and_mix_effects(
        _load_period_changes(spark, data_dir, edition), edition
    )


def tightness_variants(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Compute two tightness scores per market: one that rent growth lowers and one it raises."""
    return features.tightness_variants(
        _load_period_changes(spark, data_dir, edition), edition
    )


def zone_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each city's zone labels with their normalized place names."""
    return geography.zone_directory(DataFolder(spark, data_dir).observations())


def zone_heatmap(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Compare each zone's current rent and vacancy with its city's published total."""
    return geography.zone_heatmap(
        _load_period_changes(spark, data_dir, edition), edition
    )


def zone_market_dynamics(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Compute the share of each city's rental units in tightening or loosening zones."""
    return geography.zone_market_dynamics(
        _load_period_changes(spark, data_dir, edition), edition
    )


def province_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit-weighted rent and vacancy per province and overall."""
    data = DataFolder(spark, data_dir)
    return geography.province_rollup(data.observations(), data.provinces())


def fill_suppressed_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute suppressed zone rents from published rents in the same city."""
    return imputation.impute_suppressed_rents(
        DataFolder(spark, data_dir).observations()
    )


def approx_market_tightness(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Estimate each market's tightness to within 0.003, without computing exact ranks."""
    return sketches.approximate_tightness(
        _load_period_changes(spark, data_dir, edition), edition
    )


def approx_zone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate zone rent and vacancy quantiles per province, date and bedroom type."""
    data = DataFolder(spark, data_dir)
    return sketches.zone_quantiles(data.observations(), data.provinces())


def approx_survey_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate city and zone counts for each survey date, per province and overall."""
    data = DataFolder(spark, data_dir)
    return sketches.coverage(data.observations(), data.provinces())


def _load_period_changes(
    spark: SparkSession, data_dir: str, edition: Edition
) -> DataFrame:
    return period_changes(DataFolder(spark, data_dir).observations(), edition)

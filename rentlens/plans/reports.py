"""Reports over a star schema stored in a Parquet warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.domain import DEFAULT_EDITION, Edition
from rentlens.operators import reports
from rentlens.sources.warehouse import ParquetWarehouse

# Report functions by name. Each accepts a star schema from any warehouse backend.
REPORTS = {
    "city_rankings": reports.city_rankings,
    "vacancy_rent_dynamics": reports.vacancy_rent_dynamics,
    "bedroom_breakdown": reports.bedroom_breakdown,
}


def city_rankings(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Rank cities by rent growth and by vacancy rate."""
    return reports.city_rankings(ParquetWarehouse(spark, data_dir).star(), edition)


def vacancy_rent_dynamics(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Classify each city's market as tightening or loosening from its vacancy and rent changes."""
    return reports.vacancy_rent_dynamics(
        ParquetWarehouse(spark, data_dir).star(), edition
    )


def bedroom_breakdown(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Return rent growth per city and bedroom type, ranked within each bedroom type."""
    return reports.bedroom_breakdown(ParquetWarehouse(spark, data_dir).star(), edition)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into one table of vacancy rates, unit counts and rents."""
    return reports.denormalize_facts(ParquetWarehouse(spark, data_dir).star())

"""Column expressions for filtering, aggregating and classifying markets and their metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, min_by, when

from rentlens.domain import METRICS, TOTAL


def is_headline() -> Column:
    """Check whether a row is the city-wide total across all bedroom types."""
    return col("is_cma_total") & (col("bedroom_type") == TOTAL)


def has_metric() -> Column:
    """Check whether an observation has a non-null vacancy rate, rent or unit count."""
    return coalesce(*METRICS).isNotNull()


def first_reported(value: Column, order_by: str = "obs_id") -> Column:
    """Aggregate to the first non-null value, ignoring later duplicates and revisions."""
    return min_by(value, when(value.isNotNull(), col(order_by)))


def classify_market_dynamic(vacancy_change: Column, rent_change: Column) -> Column:
    """Classify a market's trend. A zero or null change defaults to ``loosening``."""
    vacancy_fell = vacancy_change < 0
    vacancy_rose = vacancy_change > 0
    return (
        when(vacancy_fell & (rent_change > 0), "tightening")
        .when(vacancy_rose & (rent_change > 0), "loosening+rising")
        .when(vacancy_fell & (rent_change < 0), "tightening+falling")
        .otherwise("loosening")
    )

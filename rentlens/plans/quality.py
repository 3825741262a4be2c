"""Named data quality queries for each pipeline stage."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rentlens.domain import DEFAULT_EDITION, Edition
from rentlens.operators import audit, geography, quality, releases
from rentlens.operators.features import build_feature_table, tightness_variants
from rentlens.operators.periods import period_changes, pivot_periods
from rentlens.schemas import STAR_TABLES
from rentlens.sources.tables import DataFolder
from rentlens.sources.warehouse import ParquetWarehouse


def table_counts(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Count the rows and cities in the observations, features and forecasts tables."""
    data = DataFolder(spark, data_dir)
    observations = data.observations()
    tables = {
        "observations": observations,
        "features": pivot_periods(observations, edition),
        "forecasts": data.served_forecasts(optional=True),
    }
    return quality.table_counts(tables)


def check_unique_keys(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Find cities with duplicate total rows in the observations and features."""
    observations = DataFolder(spark, data_dir).observations()
    return quality.repeated_totals(observations, pivot_periods(observations, edition))


def check_ranges(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Count out-of-range city vacancy rates and rents, and tightness scores outside [0, 1]."""
    observations = DataFolder(spark, data_dir).observations()
    scored = tightness_variants(period_changes(observations, edition), edition)
    return quality.count_out_of_range(observations, scored)


def check_completeness(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Check that all cities, both survey dates and all headline metrics are present."""
    data = DataFolder(spark, data_dir)
    observations = data.observations()
    features = build_feature_table(observations, edition)
    return quality.completeness(observations, features, data.provinces(), edition)


def check_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count served forecasts with missing values, invalid rents or invalid intervals."""
    return quality.count_invalid_forecasts(
        DataFolder(spark, data_dir).served_forecasts()
    )


def release_audit(
    spark: SparkSession,
    data_dir: str,
    edition: Edition = DEFAULT_EDITION,
    tolerance: audit.Tolerance = audit.Tolerance(0.05),
) -> DataFrame:
    """Report each publishing rule's violation rate, to tune a tolerance before jobs enforce it.

    Observations should cover the cities in the province lookup. Features and forecasts should
    cover the cities in the observations.
    """
    data = DataFolder(spark, data_dir)
    observations = data.observations()
    forecasts = data.served_forecasts(optional=True)
    audits = {
        "observations": audit.audit_observations(
            observations, data.provinces(), edition
        ),
        "features": audit.audit_features(
            build_feature_table(observations, edition), observations, edition
        ),
        "forecasts": audit.audit_forecasts(forecasts, observations),
    }
    labeled_audits = (
        df.select(lit(name).alias("dataset"), "*") for name, df in audits.items()
    )
    return tolerance.judge(reduce(DataFrame.union, labeled_audits))


def load_audit(
    spark: SparkSession,
    data_dir: str,
    edition: Edition = DEFAULT_EDITION,
    tolerance: audit.Tolerance = audit.Tolerance(0.05),
) -> DataFrame:
    """Return per-rule audit results for overwriting the warehouse's facts with the observations.

    Rows that would be quarantined are excluded. Every city in the current fact table is expected.
    """
    observations = DataFolder(spark, data_dir).observations()
    warehouse = ParquetWarehouse(spark, data_dir)
    return tolerance.judge(audit.audit_load(observations, warehouse.star(), edition))


def check_warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts that violate column constraints or that report joins would drop or duplicate."""
    warehouse = ParquetWarehouse(spark, data_dir)
    return quality.check_fact_integrity(*warehouse.read_together(*STAR_TABLES))


def reconcile_published_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each published city total against the aggregate of its zones."""
    return geography.reconcile_totals(DataFolder(spark, data_dir).observations())


def suppression_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suppressed and low-quality vacancy and rent values."""
    return quality.suppression_profile(DataFolder(spark, data_dir).observations())


def revised_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values revised or withdrawn by a later release. Features keep the original value."""
    return releases.find_revised_figures(DataFolder(spark, data_dir).observations())

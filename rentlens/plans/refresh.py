"""End-to-end pipeline: ingest, features, warehouse load and forecast."""

import logging
from contextlib import nullcontext
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by

from rentlens import schemas
from rentlens.domain import DEFAULT_EDITION, Edition
from rentlens.operators import reports
from rentlens.operators.audit import Tolerance
from rentlens.operators.star import city_checksums
from rentlens.plans.features import run_features
from rentlens.plans.forecasting import run_forecast
from rentlens.plans.gates import audited, check_load
from rentlens.plans.ingest import run_ingest
from rentlens.plans.warehouse import LoadReport, run_load
from rentlens.sources.tables import DataFolder, read_features, read_table
from rentlens.sources.warehouse import ParquetWarehouse, Warehouse

log = logging.getLogger(__name__)

STAGES = ("ingest", "features", "load", "forecast")


def run_refresh(
    spark: SparkSession,
    delivery: str,
    output_dir: str,
    warehouse: Warehouse,
    provinces: DataFrame | None = None,
    edition: Edition = DEFAULT_EDITION,
    start_at: str = STAGES[0],
    tolerance: Tolerance | None = None,
) -> dict[str, object]:
    """Run the pipeline from ``start_at`` and return the reports keyed by stage name.

    Each stage reads only persisted upstream outputs and overwrites its own, so a failed run can
    be resumed at the failed stage or rerun from any earlier one. If ``tolerance`` is set, a stage
    whose data quality violations exceed it publishes nothing and aborts the run.
    """
    if start_at not in STAGES:
        raise ValueError(f"start_at must be one of {', '.join(STAGES)}")
    output = DataFolder(spark, output_dir)
    observations_path = output.path("observations")
    features_path = output.path("features")

    def load_warehouse() -> LoadReport:
        check_load(spark, observations_path, warehouse, tolerance, edition)
        return run_load(
            spark, observations_path, warehouse, output.path("quarantine"), provinces
        )

    stages = {
        "ingest": lambda: run_ingest(spark, delivery, output_dir, edition),
        "features": lambda: run_features(
            spark, observations_path, features_path, edition
        ),
        "load": load_warehouse,
        "forecast": lambda: run_forecast(spark, features_path, output_dir, edition),
    }
    audit_targets = {
        "ingest": ("observations", observations_path),
        "features": ("features", features_path),
        "forecast": ("forecasts", output.path("city_forecasts")),
    }
    stage_reports = {}
    for name in STAGES[STAGES.index(start_at) :]:
        log.info("Starting stage %s", name)
        with (
            audited(spark, *audit_targets[name], tolerance, edition)
            if name in audit_targets
            else nullcontext()
        ):
            stage_reports[name] = stages[name]()
    return stage_reports


def refresh_summary(
    output: DataFolder, warehouse: Warehouse, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Summarize the row counts and key metrics of the pipeline outputs per ingested city."""
    features = read_features(output.spark, output.path("features"), edition)
    forecasts = read_table(
        output.spark, output.path("city_forecasts"), schemas.MODEL_FORECASTS
    )
    checksums = city_checksums(warehouse.star())
    city_summaries = [
        output.observations().groupBy("city").agg(count("*").alias("observation_rows")),
        features.groupBy("city").agg(
            count("*").alias("feature_rows"),
            F.max("rent_growth_rank").alias("rent_growth_rank"),
            F.max("market_tightness").alias("max_tightness"),
        ),
        checksums.groupBy("city").agg(
            min_by("province", "city_id").alias("province"),
            F.sum("vacancy_facts").alias("vacancy_facts"),
            F.sum("rent_facts").alias("rent_facts"),
        ),
        forecasts.groupBy("city").agg(count("*").alias("forecast_rows")),
    ]
    count_columns = [
        "observation_rows",
        "feature_rows",
        "vacancy_facts",
        "rent_facts",
        "forecast_rows",
    ]
    return (
        reduce(lambda left, right: left.join(right, "city", "left"), city_summaries)
        .fillna(0, count_columns)
        .select("city", "province", *count_columns, "rent_growth_rank", "max_tightness")
    )


def full_refresh(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Run the full pipeline on a copy of the warehouse and return the per-city summary."""
    data = DataFolder(spark, data_dir)
    warehouse = ParquetWarehouse(spark, data_dir).working_copy(*schemas.STAR_TABLES)
    run_refresh(
        spark, data.delivery(), warehouse.root, warehouse, data.provinces(), edition
    )
    return refresh_summary(DataFolder(spark, warehouse.root), warehouse, edition)


def workbooks_to_city_rankings(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Load the delivered workbooks into a new warehouse and return the city rankings report."""
    data = DataFolder(spark, data_dir)
    warehouse = ParquetWarehouse(spark, data_dir).working_copy("cities")
    run_ingest(spark, data.delivery(), warehouse.root, edition)
    observations_path = warehouse.path("observations")
    quarantine_path = warehouse.path("quarantine")
    run_load(spark, observations_path, warehouse, quarantine_path, data.provinces())
    return reports.city_rankings(warehouse.star(), edition)

"""Publish features and forecasts as static JSON for a web client."""

from pyspark.sql import DataFrame, SparkSession

from rentlens import schemas
from rentlens.domain import DEFAULT_EDITION, Edition
from rentlens.operators.features import build_city_features
from rentlens.sources import staging
from rentlens.sources.json_records import read_json_records, write_json_records
from rentlens.sources.scratch import scratch_path, scratch_scope
from rentlens.sources.tables import DataFolder, read_features, read_forecasts


def run_publish(
    spark: SparkSession,
    features_path: str,
    forecasts_path: str,
    output_dir: str,
    edition: Edition = DEFAULT_EDITION,
) -> None:
    """Overwrite ``features`` and ``forecasts`` in ``output_dir`` together from the stored tables.

    Only city-level features are published. A missing forecasts table produces an empty directory.
    """
    features = read_features(spark, features_path, edition).filter("is_cma_total")
    forecasts = read_forecasts(spark, forecasts_path, optional=True)
    with staging.together(spark):
        write_json_records(features, f"{output_dir}/features")
        write_json_records(forecasts, f"{output_dir}/forecasts")


def export_features_json(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Export city-level features to JSON and read them back as a client would receive them."""
    output_path = scratch_path(spark, "features-json")
    with scratch_scope(spark):
        features = build_city_features(
            DataFolder(spark, data_dir).observations(), edition
        )
        write_json_records(features, output_path)
    return read_json_records(spark, output_path, schemas.features(edition))


def export_forecasts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export served forecasts to JSON and read them back as a client would receive them."""
    output_path = scratch_path(spark, "forecasts-json")
    write_json_records(DataFolder(spark, data_dir).served_forecasts(), output_path)
    return read_json_records(spark, output_path, schemas.FORECASTS)

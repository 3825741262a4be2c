"""Build the feature table with a full refresh or incrementally by release."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import LongType, StringType

from rentlens import schemas
from rentlens.domain import DEFAULT_EDITION, Edition
from rentlens.functions.markets import is_headline
from rentlens.operators import features, periods
from rentlens.sources.numbered import NumberedPartitions
from rentlens.sources.scratch import materialize, scratch_path, scratch_scope
from rentlens.sources.tables import (
    DataFolder,
    read_features,
    read_observations,
    table_path,
    write_table,
)

log = logging.getLogger(__name__)


def run_features(
    spark: SparkSession,
    observations_path: str,
    features_path: str,
    edition: Edition = DEFAULT_EDITION,
    *,
    growth_tightens: bool = False,
) -> int:
    """Overwrite the feature table from stored observations and return its row count."""
    observations = read_observations(spark, observations_path)
    with scratch_scope(spark):
        table = features.build_feature_table(
            observations, edition, growth_tightens=growth_tightens
        )
        return write_table(features.sort_for_storage(table), features_path)


class VersionedFeatures:
    """A versioned feature table that merges new releases without rereading earlier observations.

    A release affects every score and rank, so each merge writes a full snapshot to a new
    ``version=N`` partition. Readers see the last complete version until the merge succeeds, and
    an interrupted merge can be safely rerun.
    """

    def __init__(
        self, spark: SparkSession, path: str, edition: Edition = DEFAULT_EDITION
    ):
        schema = schemas.features(edition).add("change", StringType())
        for name in periods.source_columns(edition).values():
            schema.add(name, LongType())
        self.spark = spark
        self.edition = edition
        self.versions = NumberedPartitions(spark, path, "version", schema)

    def merge(self, observations: DataFrame) -> int:
        """Merge observations and return the new version number. Replays leave values unchanged."""
        latest_version = self.versions.latest()
        existing = (
            None if latest_version is None else self.versions.read(latest_version)
        )
        new_version = (latest_version or 0) + 1
        with scratch_scope(self.spark):
            merged = features.merge_observations(existing, observations, self.edition)
            self.versions.write(features.sort_for_storage(merged), new_version)
        log.info("Features are now at %s", self.versions.path(new_version))
        return new_version

    def read(self) -> DataFrame:
        """Read the latest features, with each row's status from the last merge in ``change``."""
        return self.versions.read_latest().select(
            *schemas.features(self.edition).names, "change"
        )


def build_features(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Write and read back the feature table: both periods, YoY changes, tightness, city ranks."""
    output_path = scratch_path(spark, "features")
    run_features(spark, table_path(data_dir, "observations"), output_path, edition)
    return read_features(spark, output_path, edition)


def yoy_changes(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Return both periods and YoY changes per market, avoiding the cost of scoring and ranking."""
    return periods.period_changes(DataFolder(spark, data_dir).observations(), edition)


def city_ranks(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Rank cities by rent growth, vacancy rate and unit growth, computed from observations."""
    headlines = yoy_changes(spark, data_dir, edition).filter(is_headline())
    return features.city_ranks(materialize(headlines), edition)


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    edition: Edition = DEFAULT_EDITION,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Merge late releases into the features as of a cutoff and return them with change status.

    The cutoff defaults to January 15 (UTC) following the edition's October survey.
    """
    cutoff = cutoff or datetime(edition.year + 1, 1, 15, tzinfo=timezone.utc)
    observations = DataFolder(spark, data_dir).observations()
    is_before_cutoff = coalesce(col("published_at") < cutoff, lit(False))
    table = VersionedFeatures(spark, scratch_path(spark, "features"), edition)
    table.merge(observations.filter(is_before_cutoff))
    table.merge(observations.filter(~is_before_cutoff))
    return table.read()

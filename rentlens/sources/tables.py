"""Read and write Parquet tables, using explicit schemas on read."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, raise_error
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from rentlens import schemas
from rentlens.domain import DEFAULT_EDITION, Edition
from rentlens.functions.numbers import finite
from rentlens.sources import files, staging

log = logging.getLogger(__name__)

# Canadian metropolitan areas by province, used when a load does not supply a lookup table.
CITIES_BY_PROVINCE = {
    "AB": ("Calgary", "Edmonton"),
    "BC": ("Vancouver", "Victoria"),
    "MB": ("Winnipeg",),
    "NS": ("Halifax",),
    "ON": (
        "Hamilton",
        "Kitchener Cambridge Waterloo",
        "London",
        "Ottawa",
        "St Catharines Niagara",
        "Toronto",
        "Windsor",
    ),
    "QC": ("Gatineau", "Montreal", "Quebec"),
    "SK": ("Regina", "Saskatoon"),
}


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_finite_figures(frame: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    double_cols = [name for name, dtype in frame.dtypes if dtype == "double"]
    return frame.withColumns({name: finite(col(name)) for name in double_cols})


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    optional: bool = False,
    **options: bool,
) -> DataFrame:
    """Read a Parquet table, partitioned or not. Raise if it is missing, unless ``optional``."""
    if resolved_path := staging.current(spark, path):
        return (
            spark.read.schema(schema)
            .parquet(resolved_path, **options)
            .select(*schema.names)
        )
    if optional:
        return create_literal_df(spark, [], schema)
    raise FileNotFoundError(f"There is no table at {path}")


def write_table(frame: DataFrame, path: str) -> int:
    """Overwrite a Parquet table, then log and return its row count.

    Rows are computed once and counted during the write. The existing table stays in place until
    the write completes, so bad input or a storage failure cannot destroy it.
    """
    write_metrics = Observation()
    with staging.staged(frame.sparkSession, path) as staging_path:
        frame.observe(write_metrics, F.count("*").alias("rows")).write.parquet(
            staging_path
        )
    row_count = write_metrics.get["rows"]
    log.info("Wrote %d rows to %s", row_count, path)
    return row_count


def write_rejected_records(rejected_df: DataFrame, path: str, description: str) -> int:
    """Overwrite a table of rejected or quarantined records, logging a warning if there are any."""
    count = write_table(rejected_df, path)
    if count:
        log.warning("%d %s; they are listed in %s", count, description, path)
    return count


def clean_observations(observations_df: DataFrame) -> DataFrame:
    """Replace non-finite values with null and require a non-null ``obs_id``.

    The id determines which row supplies a value when there are several candidates, so a table
    without ids would otherwise silently produce only nulls.
    """
    obs_id = coalesce("obs_id", raise_error("Every observation needs an obs_id"))
    return with_finite_figures(observations_df).withColumn("obs_id", obs_id)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    return clean_observations(read_table(spark, path, schemas.OBSERVATIONS))


def read_features(
    spark: SparkSession, path: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    return with_finite_figures(read_table(spark, path, schemas.features(edition)))


def read_forecasts(
    spark: SparkSession, path: str, *, optional: bool = False
) -> DataFrame:
    return with_finite_figures(
        read_table(spark, path, schemas.FORECASTS, optional=optional)
    )


def read_provinces(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the city-to-province lookup from ``path``, or use the built-in one if it is None."""
    if path is not None:
        return read_table(spark, path, schemas.CITY_PROVINCES)
    pairs = [
        (city, code) for code, cities in CITIES_BY_PROVINCE.items() for city in cities
    ]
    return create_literal_df(spark, pairs, schemas.CITY_PROVINCES)


@dataclass(frozen=True)
class DataFolder:
    """Input directory for the named queries, with each table stored as ``<table>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return table_path(self.root, table)

    def delivery(self) -> str:
        """Return the path of the ``workbooks`` directory, or of that table if there is none."""
        folder = f"{self.root.rstrip('/')}/workbooks"
        return folder if files.exists(self.spark, folder) else self.path("workbooks")

    def observations(self) -> DataFrame:
        return read_observations(self.spark, self.path("observations"))

    def provinces(self) -> DataFrame:
        path = self.path("city_provinces")
        if files.exists(self.spark, path):
            return read_provinces(self.spark, path)
        log.warning(
            "There is no %s; only the built-in Canadian cities have a province", path
        )
        return read_provinces(self.spark)

    def sheet_rows(self) -> DataFrame:
        return read_table(self.spark, self.path("sheet_rows"), schemas.SHEET_ROWS)

    def served_forecasts_path(self) -> str:
        """Return the ``prior_forecasts`` path, falling back to a refresh's ``city_forecasts``."""
        prior_path = self.path("prior_forecasts")
        return (
            prior_path
            if files.exists(self.spark, prior_path)
            else self.path("city_forecasts")
        )

    def served_forecasts(self, *, optional: bool = False) -> DataFrame:
        return read_forecasts(
            self.spark, self.served_forecasts_path(), optional=optional
        )

    def dashboard_filters(self) -> DataFrame:
        return read_table(
            self.spark, self.path("dashboard_filters"), schemas.DASHBOARD_FILTERS
        )

"""Read and write JSON Lines for the web client, partitioned by bedroom type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, when
from pyspark.sql.types import StructType

from rentlens.functions.numbers import finite
from rentlens.sources import staging

DECIMAL_PLACES = 10

_SAFE_FOLDER_NAME = r"\A[A-Za-z0-9][A-Za-z0-9 +_-]{0,39}\z"


def write_json_records(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one ``bedroom=<type>`` partition per bedroom type.

    Every record has all columns as keys, with explicit nulls for missing values. A label that is
    unsafe as a folder name uses its SHA-256 as the partition value. The previous output stays
    published until the new output is fully written.
    """
    rounded_cols = {
        name: F.round(finite(col(name)), DECIMAL_PLACES)
        for name, dtype in rows.dtypes
        if dtype == "double"
    }
    label = col("bedroom_type")
    partition_col = when(label.rlike(_SAFE_FOLDER_NAME), label).otherwise(
        sha2(label, 256)
    )
    writer = rows.withColumns(
        {**rounded_cols, "bedroom": partition_col}
    ).write.partitionBy("bedroom")
    with staging.staged(rows.sparkSession, path) as staging_path:
        writer.json(staging_path, ignoreNullFields=False, dateFormat="yyyy-MM-dd")


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all records under ``path``, failing on any that does not match the schema."""
    current_path = staging.current(spark, path) or path
    return spark.read.json(
        current_path, schema, mode="FAILFAST", recursiveFileLookup=True
    )

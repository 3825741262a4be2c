"""Exact profiling statistics for reconciling a stored table with its expected contents."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from rentlens.functions.numbers import finite


def profile_columns(df: DataFrame, required: Collection[str] = ()) -> DataFrame:
    """Return one row per column with its null and distinct counts, even for an empty table.

    Each column is scanned and aggregated separately. In a single aggregation, a task would
    hold every distinct value in a row as wide as the table, with a counter for every column.
    """

    def profile_column(position: int, name: str) -> DataFrame:
        value_counts = df.groupBy(col(name).alias("value")).count()
        null_count = when(col("value").isNull(), col("count"))
        return value_counts.agg(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(name in required).alias("is_required"),
            coalesce(F.sum("count"), lit(0)).alias("row_count"),
            coalesce(F.sum(null_count), lit(0)).alias("null_count"),
            count("value").alias("distinct_count"),
        )

    return reduce(
        DataFrame.union,
        (profile_column(*column) for column in enumerate(df.columns, 1)),
    )


def table_checksum(df: DataFrame, value_col: str | None) -> DataFrame:
    """Return one row with the ``row_count`` and the ``value_sum`` of a column's finite values."""
    value = finite(col(value_col)) if value_col else lit(None).cast("double")
    return df.agg(count("*").alias("row_count"), F.sum(value).alias("value_sum"))

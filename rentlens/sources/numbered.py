"""A table stored as numbered partitions, such as successive versions or streaming micro-batches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentlens.sources import files
from rentlens.sources.tables import create_literal_df


@dataclass(frozen=True)
class NumberedPartitions:
    """Parquet partitions stored at ``<root>/<label>=<number>``.

    A partition is committed once Spark writes its ``_SUCCESS`` marker. Writing the same number
    again overwrites that partition, so an interrupted step is safe to retry.
    """

    spark: SparkSession
    root: str
    label: str
    schema: StructType

    def path(self, number: int) -> str:
        return f"{self.root.rstrip('/')}/{self.label}={number}"

    def numbers(self) -> list[int]:
        """Return the committed partition numbers in ascending order."""
        markers = files.glob_paths(self.spark, f"{self.root}/{self.label}=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].partition("=")[2]) for marker in markers
        )

    def latest(self) -> int | None:
        return max(self.numbers(), default=None)

    def write(self, df: DataFrame, number: int) -> None:
        writer = df.select(*self.schema.names).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(self.path(number))

    def read(self, *numbers: int) -> DataFrame:
        if not numbers:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self.path, numbers))

    def read_all(self) -> DataFrame:
        return self.read(*self.numbers())

    def read_latest(self) -> DataFrame:
        return self.read(*self.numbers()[-1:])

"""Segments: the immutable Parquet folders that make up warehouse tables.

Facts are bucketed on their full key, so the two fact tables join without a shuffle and a large
city is still spread across all buckets. They are also partitioned by survey date. Spark cannot
bucket and partition by the same column, so the partition column is a copy of the date, ``survey``.

Spark only reads bucketing metadata from a catalog, so segments are registered on demand as external
tables in the session catalog. The built-in catalog is sufficient; no metastore server is needed.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from rentlens.schemas import FACT_KEY, WAREHOUSE
from rentlens.sources import files
from rentlens.sources.scratch import estimate_size_bytes
from rentlens.sources.tables import create_literal_df, read_table

FOLDER = "segments"
DATABASE = "rentlens_segments"

# Each bucket is sized for one task. The maximum bucket count is Spark's own limit.
BYTES_PER_BUCKET = 2**25
MIN_BUCKETS, MAX_BUCKETS = 8, 100_000

# Sort files by the columns that reports filter on to enable data skipping.
_FILE_SORT_ORDER = "bedroom_type, is_cma_total, city_id"
# Always true. It lets Spark infer a partition filter from any filter on ``survey_date``.
_SAME_DATE_PREDICATE = "survey_date = survey"

# A table reads as empty until its partitions are recovered, so no thread may use it before then.
_registration_lock = Lock()


@dataclass(frozen=True)
class Segment:
    """A folder within the warehouse. ``rows`` is unknown for externally written segments."""

    table: str
    folder: str
    buckets: int = 0
    rows: int | None = None


def buckets_for(facts: DataFrame) -> int:
    """Choose a bucket count for ``facts`` from its input file size, without computing it."""
    return min(
        max(MIN_BUCKETS, estimate_size_bytes(facts) // BYTES_PER_BUCKET), MAX_BUCKETS
    )


def to_sql_literal(text: str) -> str:
    """Quote and escape a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Segments:
    """Reads, writes and registers the segments of the warehouse at ``root``."""

    spark: SparkSession
    root: str

    def path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def new(self, table: str, num_buckets: int = 0) -> Segment:
        path = files.make_unique_path(self.spark, self.path(f"{FOLDER}/{table}"))
        return Segment(table, path.removeprefix(self.path("")), num_buckets)

    def write(
        self, segment: Segment, df: DataFrame, *metrics: Column
    ) -> dict[str, int]:
        """Write a new segment and return its row count (``rows``) along with the given metrics."""
        schema = WAREHOUSE[segment.table]
        observation = Observation()
        df = df.select(*schema.names).to(schema)
        if segment.buckets:
            # Each task writes whole buckets, although Spark may split a skewed one across tasks.
            df = df.hint("rebalance", segment.buckets, *FACT_KEY)
        df = df.observe(observation, count("*").alias("rows"), *metrics)
        if segment.buckets:
            df.withColumn("survey", col("survey_date")).write.insertInto(
                self._entered(segment)
            )
        else:
            df.write.parquet(self.path(segment.folder))
        return observation.get

    def read(self, table: str, segments: Sequence[Segment]) -> DataFrame:
        """Read and union audited segments, exposing their bucketing and partitioning to Spark."""

        def read_segment(segment: Segment) -> DataFrame:
            if not segment.buckets:
                return self.scan(segment)
            return self.spark.sql(
                f"SELECT * EXCEPT (survey) FROM {self.source(segment)}"
            )

        if not segments:
            return create_literal_df(self.spark, [], WAREHOUSE[table])
        return reduce(DataFrame.union, map(read_segment, segments))

    def scan(self, segment: Segment) -> DataFrame:
        """Read all of a segment's files as plain Parquet, bypassing the catalog."""
        path = self.path(segment.folder)
        schema = WAREHOUSE[segment.table]
        return read_table(self.spark, path, schema, recursiveFileLookup=True)

    def source(self, segment: Segment) -> str:
        """Return the SQL fragment that follows ``FROM`` in a query on the segment."""
        return self._entered(segment) + (
            f" WHERE {_SAME_DATE_PREDICATE}" if segment.buckets else ""
        )

    def discard(self, folder: str) -> bool:
        """Unregister a segment and delete it if this run wrote it. Return whether it was deleted."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._name(folder)}")
        return files.remove_if_owned(self.spark, self.path(folder))

    def _name(self, folder: str) -> str:
        location = files.qualify_path(self.spark, self.path(folder))
        return (
            f"{DATABASE}.segment_{hashlib.sha256(location.encode()).hexdigest()[:32]}"
        )

    def _entered(self, segment: Segment) -> str:
        """Return a segment's catalog table name, registering the table first if needed."""
        table_name = self._name(segment.folder)
        with _registration_lock:
            if not self.spark.catalog.tableExists(table_name):
                self._enter(segment, table_name)
            elif not segment.buckets and segment.rows is None:
                # An external writer may have overwritten this folder since it was registered.
                self.spark.catalog.refreshTable(table_name)
        return table_name

    def _enter(self, segment: Segment, table_name: str) -> None:
        layout = "OPTIONS (recursiveFileLookup true)"
        if segment.buckets:
            layout = (
                f"PARTITIONED BY (survey DATE) CLUSTERED BY ({', '.join(FACT_KEY)}) "
                f"SORTED BY ({_FILE_SORT_ORDER}) INTO {segment.buckets} BUCKETS"
            )
        location = to_sql_literal(
            files.qualify_path(self.spark, self.path(segment.folder))
        )
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({WAREHOUSE[segment.table].toDDL()}) "
            f"USING parquet {layout} LOCATION {location}"
        )
        if segment.buckets and segment.rows:
            try:
                self.spark.catalog.recoverPartitions(table_name)
            except Exception:
                self.spark.sql(f"DROP TABLE {table_name}")
                raise

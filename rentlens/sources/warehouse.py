"""Star schema storage: the warehouse interface used by load jobs and its Parquet implementation."""

import dataclasses
import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rentlens.schemas import FACT_TABLES, STAR_TABLES, WAREHOUSE
from rentlens.session import run_concurrently
from rentlens.sources import catalog, constraints
from rentlens.sources.constraints import AuditResult, ConstraintViolationError
from rentlens.sources.scratch import scratch_path
from rentlens.sources.segments import Segment, Segments, buckets_for
from rentlens.sources.tables import table_path, with_finite_figures
from rentlens.sources.versions import Version, VersionLog

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StarSchema:
    """The city dimension and the two rental market fact tables."""

    cities: DataFrame
    vacancy_rates: DataFrame
    avg_rents: DataFrame

    def with_city(self, facts_df: DataFrame) -> DataFrame:
        """Add ``city`` and ``province`` by joining on ``city_id``, dropping unmatched rows."""
        cities_df = self.cities.withColumnsRenamed({"id": "city_id", "name": "city"})
        return facts_df.join(cities_df, "city_id")

    def on(self, *dates: date) -> "StarSchema":
        """Filter both fact tables to the given survey dates so that both get partition pruning.

        Filtering after their join prunes only one. The other skips files using footer statistics.
        """
        date_filter = col("survey_date").isin(*dates)
        fact_dfs = (
            df.filter(date_filter) for df in (self.vacancy_rates, self.avg_rents)
        )
        return StarSchema(self.cities, *fact_dfs)


class Warehouse(ABC):
    """Single-writer store for ``cities``, ``vacancy_rates``, ``avg_rents`` and ``forecasts``."""

    @abstractmethod
    def create_tables(self) -> None:
        """Create any of the four tables that do not exist."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read a table's rows exactly as stored."""

    @abstractmethod
    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table."""

    @abstractmethod
    def replace(
        self,
        overwrites: Mapping[str, DataFrame],
        appends: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Atomically overwrite some tables and append to others."""

    def read_together(self, *tables: str) -> list[DataFrame]:
        return [self.read(table) for table in tables]

    def count(self, table: str) -> int:
        return self.read(table).count()

    def star(self) -> StarSchema:
        """Return the star schema for reporting, with NaN and infinite values read as null."""
        return StarSchema(*map(with_finite_figures, self.read_together(*STAR_TABLES)))


class ParquetWarehouse(Warehouse):
    """A directory of Parquet tables with key constraints and atomic multi-table commits.

    Changes follow the write-audit-publish pattern. New rows go into new segments, and a manifest
    then lists the segments of every table. Readers use the latest manifest, so they never see a
    partial load, and in-flight reads can finish on the old segments. Until the first change, a
    table is read from ``<table>.parquet`` without validation.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.segments = Segments(spark, self.root)
        self.versions = VersionLog(spark, self.root)

    def path(self, table: str) -> str:
        """Return the path of an unversioned table, such as the quarantine table."""
        return table_path(self.root, table)

    def create_tables(self) -> None:
        current = self.versions.current()
        if missing := [table for table in WAREHOUSE if table not in current.tables]:
            self._publish(current, dict.fromkeys(missing, ()))

    def register(self, database: str = catalog.DEFAULT_DATABASE) -> None:
        """Register the tables for SQL, e.g. as ``rentlens.cities``. No data is read or written.

        The views track this process's commits. Call again to pick up commits from other processes.
        """
        catalog.register(self.segments, self.versions.current(), database)

    def read(self, table: str) -> DataFrame:
        return self.read_together(table)[0]

    def read_together(
        self, *tables: str, version: Version | None = None
    ) -> list[DataFrame]:
        """Read tables from a single version, defaulting to the current one."""
        version = version or self.versions.current()
        if missing := [table for table in tables if table not in version.tables]:
            raise FileNotFoundError(f"There is no table at {self.path(missing[0])}")
        return [self.segments.read(table, version.tables[table]) for table in tables]

    def count(self, table: str) -> int:
        row_counts = [
            segment.rows for segment in self.versions.current().tables.get(table, ())
        ]
        return (
            sum(row_counts)
            if row_counts and None not in row_counts
            else super().count(table)
        )

    def loads(self) -> list[Version]:
        """Return the completed loads that have not expired, oldest first."""
        versions = map(self.versions.read, self.versions.numbers())
        return [version for version in versions if version.is_load]

    def append(self, table: str, df: DataFrame) -> None:
        self.replace({}, {table: df})

    def replace(
        self,
        overwrites: Mapping[str, DataFrame],
        appends: Mapping[str, DataFrame] | None = None,
        *,
        batch: int | None = None,
    ) -> dict[str, AuditResult]:
        """Atomically overwrite and append to tables, and return each table's audit result.

        Raises ``ConstraintViolationError`` if any table would have a duplicate key or a null in a
        required column. Streaming jobs pass their ``batch`` id, which is committed with the rows.
        """
        current = self.versions.current()
        appends = appends or {}
        if conflicts := overwrites.keys() & appends.keys():
            raise ValueError(f"{min(conflicts)} cannot be both replaced and added to")
        incoming = {**overwrites, **appends}
        retained = {
            name: () if name in overwrites else current.tables.get(name, ())
            for name in incoming
        }
        fact_dfs = [df for table, df in incoming.items() if table in FACT_TABLES]
        buckets = dict.fromkeys(FACT_TABLES, max(map(buckets_for, fact_dfs), default=0))
        staged = {
            table: self.segments.new(table, buckets.get(table, 0)) for table in incoming
        }

        writes = (
            partial(self._audited, staged[name], incoming[name], retained[name])
            for name in retained
        )
        try:
            audits = run_concurrently(self.spark, *writes)
            if any(audit.broken_rules for audit in audits):
                log.warning("%s", error := ConstraintViolationError(audits))
                raise error
        except Exception:
            for segment in staged.values():
                self.segments.discard(segment.folder)
            raise

        audited = (
            dataclasses.replace(staged[audit.table], rows=audit.rows)
            for audit in audits
        )
        merges = (
            partial(self._extended, retained[segment.table], segment)
            for segment in audited
        )
        tables = dict(zip(incoming, run_concurrently(self.spark, *merges), strict=True))
        self._publish(current, tables, is_load=bool(fact_dfs), batch=batch)
        return {audit.table: audit for audit in audits}

    def restore(self, load_number: int) -> None:
        """Roll the fact tables back to a retained load by publishing a new one. No data is copied.

        Cities are left unchanged so that ids are never reused. Forecasts are also unchanged.
        Streaming jobs do not replay the rolled-back batches.
        """
        versions_by_load = {version.loads: version for version in self.loads()}
        if load_number not in versions_by_load:
            raise ValueError(
                f"Load {load_number} is not among those still stored: {list(versions_by_load)}"
            )
        fact_segments = {
            table: versions_by_load[load_number].tables.get(table, ())
            for table in FACT_TABLES
        }
        self._publish(self.versions.current(), fact_segments, is_load=True)
        log.info("The facts of load %d are current again", load_number)

    def working_copy(self, *tables: str) -> "ParquetWarehouse":
        """Copy the given tables, without validation, to a scratch warehouse for a dry-run load."""
        copy = ParquetWarehouse(self.spark, scratch_path(self.spark, "warehouse"))
        sources = zip(tables, self.read_together(*tables), strict=True)
        segments = run_concurrently(
            self.spark, *(partial(copy._stored, *source) for source in sources)
        )
        copy._publish(
            Version(0, {}), {segment.table: [segment] for segment in segments}
        )
        return copy

    def _audited(
        self, staged: Segment, df: DataFrame, retained: Sequence[Segment]
    ) -> AuditResult:
        """Write a staged segment and audit the written data, as recomputing ``df`` may differ."""
        metrics = self.segments.write(
            staged, df, *constraints.null_count_exprs(staged.table)
        )
        existing_df = self.segments.read(staged.table, retained) if retained else None
        return constraints.audit(
            staged.table, self.segments.scan(staged), metrics, existing_df
        )

    def _extended(
        self, retained: Sequence[Segment], staged: Segment
    ) -> Sequence[Segment]:
        """Append a segment, compacting so that each is larger than all later ones combined.

        This keeps the segment count and write amplification low however many batches are appended.
        """
        if not staged.rows:
            self.segments.discard(staged.folder)
            return retained
        segments = [*retained, staged]
        for index, segment in enumerate(retained):
            # Unvalidated fact rows may have null dates, so they cannot be partitioned by date.
            can_merge = segment.rows is not None and bool(segment.buckets) == bool(
                staged.buckets
            )
            if can_merge and segment.rows <= sum(
                later.rows for later in segments[index + 1 :]
            ):
                df = self.segments.read(staged.table, segments[index:])
                merged = self._stored(
                    staged.table, df, staged.buckets and buckets_for(df)
                )
                self.segments.discard(staged.folder)
                return [*segments[:index], merged]
        return segments

    def _stored(self, table: str, df: DataFrame, buckets: int = 0) -> Segment:
        segment = self.segments.new(table, buckets)
        return dataclasses.replace(
            segment, rows=self.segments.write(segment, df)["rows"]
        )

    def _publish(
        self,
        previous: Version,
        changed_tables: Mapping[str, Sequence[Segment]],
        *,
        is_load: bool = False,
        batch: int | None = None,
    ) -> None:
        version = Version(
            number=previous.number + 1,
            tables={**previous.tables, **changed_tables},
            loads=previous.loads + is_load,
            is_load=is_load,
            batch=previous.batch if batch is None else batch,
        )
        self.versions.publish(version)
        catalog.refresh_views(self.segments, version)

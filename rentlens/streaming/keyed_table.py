"""Upserts into plain Parquet, with cost proportional to batch size rather than table size."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentlens.sources import files
from rentlens.sources.numbered import NumberedPartitions

# Compact once the pending batches total at least the size of the last snapshot, within these bounds
# on batch count: fewer are cheap to read uncompacted, and more would be slow to list.
MIN_PENDING, MAX_PENDING = 8, 1000

# Target number of stored rows merged per task, regardless of table size.
ROWS_PER_TASK = 2**18


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus later change batches.

    ``combine`` reduces rows of the table's schema to one per key, and must give the same result
    whether applied all at once or incrementally. As a result, batches are written without reading
    the table, late data is never dropped, and Spark holds no per-key state.

    Keys are unique within each snapshot or batch, so map-side aggregation would buffer every row
    without reducing the shuffle. If ``key`` columns are given, rows are repartitioned by them first.

    Only the latest partition in ``snapshots`` and later ones in ``changes`` are read. Older
    partitions are left for the storage owner to expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.combine = combine
        self.key = key
        self.snapshots = NumberedPartitions(spark, f"{path}/snapshots", "batch", schema)
        self.changes = NumberedPartitions(spark, f"{path}/changes", "batch", schema)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch idempotently: writing the same batch id again overwrites that batch."""
        self.changes.write(self.combine(rows), batch_id)
        snapshot_ids, pending_ids = self._live_parts()
        if len(pending_ids) >= MAX_PENDING or (
            len(pending_ids) >= MIN_PENDING
            and self._bytes(self.changes, pending_ids)
            >= self._bytes(self.snapshots, snapshot_ids)
        ):
            self.compact()

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        snapshot_ids, pending_ids = self._live_parts()
        snapshot_df = self.snapshots.read(*snapshot_ids)
        if not pending_ids:
            return snapshot_df
        rows = snapshot_df.unionByName(self.changes.read(*pending_ids))
        return self.combine(self._dealt_out(rows) if self.key else rows)

    def compact(self) -> None:
        """Merge the pending batches into a new snapshot that any Parquet reader can use."""
        _, pending_ids = self._live_parts()
        if pending_ids:
            self.snapshots.write(self.read(), pending_ids[-1])

    def _dealt_out(self, rows: DataFrame) -> DataFrame:
        """Repartition by key, sizing from footer row counts as compressed sizes are unreliable."""
        num_partitions = math.ceil(rows.count() / ROWS_PER_TASK)
        return rows.repartition(
            max(num_partitions, self.spark.sparkContext.defaultParallelism), *self.key
        )

    def _live_parts(self) -> tuple[list[int], list[int]]:
        snapshot_ids = self.snapshots.numbers()[-1:]
        last_compacted = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch_id for batch_id in self.changes.numbers() if batch_id > last_compacted
        ]

    def _bytes(self, partitions: NumberedPartitions, batch_ids: list[int]) -> int:
        return sum(
            files.size_in_bytes(self.spark, partitions.path(batch_id))
            for batch_id in batch_ids
        )

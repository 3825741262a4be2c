"""Assign documents to balanced shards, with little data movement when adding documents or shards.

A document's key is a hash of its id. The first pass counts the keys in each cell of the hash ring,
and the placement of all keys is computed from those counts. The second pass shuffles the documents
once, ranks them within their cell, and looks up the shard and slot assigned to each rank.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegerType

from rentlens.llm.ring import HashRing, KeyRun, intersect_placements
from rentlens.operators.ranges import literal_array, with_bucket_index
from rentlens.operators.ranking import with_position
from rentlens.sources import staging
from rentlens.sources.scratch import materialize

# Approximate maximum rows per cell. MAX_PIECES caps the splits to limit what the driver collects.
ROWS_PER_CELL = 2**14
MAX_PIECES = 2**20
BYTES_PER_TASK = 2**25

# The text hash breaks ties between rows with the same id.
_SORT_COLUMNS = ["point", "text_hash"]


@dataclass(frozen=True)
class ShardingConfig:
    """The number of shards, and how far a shard may exceed the mean row count.

    With zero ``slack``, row counts differ by at most one. With a positive value such as 0.1, fewer
    documents overflow their primary shard, so fewer move when the data or config changes.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if not 0 <= self.slack < math.inf:
            raise ValueError("The slack must be finite and not negative")


def assign_shards(documents: DataFrame, sharding: ShardingConfig) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    The assignment depends only on the ids, not on the input partitioning. A null id is treated as
    a regular key. Rows with the same id are ordered by text hash, and duplicate rows each get a
    slot, overflowing to other shards if needed. Null, empty and very long texts are preserved, as
    are all other columns, except that an existing ``shard`` or ``slot`` is replaced. Empty input
    returns no rows. ``documents`` is scanned several times and must not change between scans.
    """
    spark = documents.sparkSession
    ring = HashRing(sharding.shards, sharding.virtual_nodes)
    documents = documents.drop("shard", "slot")
    n_rows = documents.count()
    n_ranges = min(n_rows // ROWS_PER_CELL + 1, MAX_PIECES)
    bounds = ring.cell_bounds(n_ranges)
    extra_cols = struct("*").alias("row"), xxhash64("text").alias("text_hash")
    keyed = _assign_cells(documents, bounds, *extra_cols)
    counts, cell_bytes = _aggregate_by_cell(
        keyed, bounds, count("*"), F.sum(document_size_bytes(col("row.text")))
    )

    placement = np.array(ring.place(bounds, counts.tolist(), sharding.slack), np.int64)
    columns = list(placement.reshape(-1, len(KeyRun._fields)).T)
    runs = broadcast(spark.createDataFrame(pa.table(columns, names=KeyRun._fields)))
    task_ids = _tasks(ring.owners[ring.next_nodes(bounds)], cell_bytes, spark)
    is_skewed = counts > 2 * max(ROWS_PER_CELL, n_rows // n_ranges)
    run_offset = col("position") - 1 - col("skipped")
    return (
        _rank_in_cells(keyed, task_ids, is_skewed)
        .join(runs, "cell")
        .filter((run_offset >= 0) & (run_offset < col("size")))
        .select(
            "row.*",
            col("shard").cast("int"),
            (col("first_slot") + run_offset).alias("slot"),
        )
    )


def write_shards(
    documents: DataFrame, output_dir: str, sharding: ShardingConfig
) -> DataFrame:
    """Overwrite ``output_dir`` with Parquet partitioned by ``shard``, and read the result back.

    Each file is sorted by slot. Empty shards have no ``shard=<n>`` directory. See ``assign_shards``.
    """
    spark = documents.sparkSession
    sharded = assign_shards(documents, sharding)
    with staging.staged(spark, output_dir) as temp_dir:
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(temp_dir)
    return spark.read.schema(sharded.schema).parquet(output_dir)


def count_moves(
    documents: DataFrame, before: ShardingConfig, after: ShardingConfig
) -> DataFrame:
    """Count the ``rows`` that resharding would move from each ``shard`` to each ``new_shard``.

    Unmoved rows are included, with both shards equal. The counts exactly match those from calling
    ``assign_shards`` twice, but only ``doc_id`` is scanned, once, and no documents are shuffled.
    Null and duplicate ids are handled as in ``assign_shards``. Empty input returns no rows.
    """
    old_ring, new_ring = (
        HashRing(config.shards, config.virtual_nodes) for config in (before, after)
    )
    bounds = np.union1d(old_ring.points, new_ring.points)
    (counts,) = _aggregate_by_cell(
        _assign_cells(documents, bounds), bounds, count("*")
    ).tolist()
    placements = old_ring.place(bounds, counts, before.slack), new_ring.place(
        bounds, counts, after.slack
    )
    segments = pa.table(
        list(intersect_placements(*placements)), names=["shard", "new_shard", "rows"]
    )
    moves = documents.sparkSession.createDataFrame(segments)
    return moves.groupBy("shard", "new_shard").agg(F.sum("rows").alias("rows"))


def document_size_bytes(text: Column) -> Column:
    """Return the UTF-8 byte length plus one for a terminator, so null texts have nonzero size."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def _assign_cells(
    documents: DataFrame, bounds: np.ndarray, *extra_cols: Column
) -> DataFrame:
    """Return ``extra_cols`` with each row's hash ring ``point`` and the ``cell`` containing it."""
    keyed = documents.select(
        *extra_cols, xxhash64(col("doc_id").cast("long")).alias("point")
    )
    return with_bucket_index(keyed, "cell", col("point"), list(map(str, bounds)))


def _aggregate_by_cell(
    keyed: DataFrame, bounds: np.ndarray, *aggregates: Column
) -> np.ndarray:
    """Collect a matrix with one row per aggregate and one column per cell. Empty cells are zero."""
    cell_stats = keyed.groupBy("cell").agg(*aggregates).toArrow()
    cells, *values = (column.to_numpy() for column in cell_stats.columns)
    totals = np.zeros((len(aggregates), len(bounds) + 1), np.int64)
    totals[:, cells] = values
    return totals


def _tasks(shards: np.ndarray, sizes: np.ndarray, spark: SparkSession) -> np.ndarray:
    """Assign cells to tasks by byte size, grouped by shard so that each task writes few files."""
    n_tasks = max(spark.sparkContext.defaultParallelism, sizes.sum() // BYTES_PER_TASK)
    order = np.argsort(shards, kind="stable")
    task_ids = np.empty_like(sizes)
    task_ids[order] = (np.cumsum(sizes[order]) - sizes[order]) // (
        sizes.sum() // n_tasks + 1
    )
    return task_ids


def _rank_in_cells(
    keyed: DataFrame, task_ids: np.ndarray, is_skewed: np.ndarray
) -> DataFrame:
    """Add each row's one-based ``position`` within its cell.

    Only a heavily duplicated id can skew a cell. Rows in skewed cells are range-partitioned rather
    than sorted in a single task. A unique row id breaks ties, and is materialized so that it stays
    stable across task retries.
    """
    task_lookup = literal_array(
        list(map(str, np.where(is_skewed, -1, task_ids))), IntegerType()
    )
    with_task = keyed.withColumn("task", task_lookup[col("cell")])
    position = row_number().over(
        Window.partitionBy("task", "cell").orderBy(*_SORT_COLUMNS)
    )

    def rank_with_window(df: DataFrame) -> DataFrame:
        shuffled = df.repartitionById(int(task_ids.max()) + 1, "task")
        return shuffled.withColumn("position", position.cast("long"))

    if not is_skewed.any():
        return rank_with_window(with_task)
    with_row_id = materialize(
        with_task.withColumn("serial", monotonically_increasing_id())
    )
    ranked_skewed = with_position(
        with_row_id.filter(col("task") < 0), [*_SORT_COLUMNS, "serial"], ["cell"]
    )
    return rank_with_window(with_row_id.filter(col("task") >= 0)).unionByName(
        ranked_skewed
    )

"""Sort and number rows in a single pass, using precomputed range partitions.

Spark evaluates a sort's input an extra time to sample range bounds, and does not expose the size
of each partition. When a small table of per-key row counts is available up front, it provides
both: the bounds are its weighted quantiles, and the partition offsets are its cumulative counts.

A row is identified by its ``key`` and its zero-based ``index`` within that key. A bound can
fall between two indexes, so even a heavily skewed key is split across partitions.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, LongType

ROWS_PER_RANGE = 2**22

# This sample size keeps each range within about 10% of its target size. A single task sorts the
# sample, so fewer rows are sampled per range when there are very many ranges.
_SAMPLES_PER_RANGE = 100
_MAX_SAMPLES = 2**21
_MAX_RANGES = 2**18

# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_SERIAL_BITS = 33


@dataclass(frozen=True)
class Ranges:
    """A range partitioning plan: ascending (key, index) ``bounds`` as JSON, and row offsets."""

    key: Sequence[str]
    bounds: Sequence[str]
    rows_before: Sequence[int]

    @classmethod
    def plan(
        cls,
        counts: DataFrame,
        key: Sequence[str],
        total_rows: int,
        rows_per_range: int = ROWS_PER_RANGE,
    ) -> "Ranges":
        """Plan ranges of nearly equal size from each distinct ``key`` and its ``rows`` count.

        ``total_rows`` approximates the sum of those counts and only affects partition balance.
        ``counts`` is read twice, and one bound and one count per range are collected to the driver.
        """
        parallelism = counts.sparkSession.sparkContext.defaultParallelism
        num_ranges = min(
            max(parallelism, math.ceil(total_rows / rows_per_range)), _MAX_RANGES
        )
        sample_size = min(_SAMPLES_PER_RANGE, _MAX_SAMPLES // num_ranges)
        bounds = _weighted_quantiles(
            counts, key, max(1, total_rows // (num_ranges * sample_size)), sample_size
        )

        # Count each key in its last row's range: all of its rows precede that range's upper bound.
        last_rows = counts.withColumn("index", col("rows") - 1)
        bucketed = _with_range_id(last_rows, key, bounds)
        range_counts = dict(bucketed.groupBy("_range").agg(F.sum("rows")).collect())
        key_offsets = accumulate(
            range_counts.get(range_id, 0) for range_id in range(len(bounds))
        )
        bound_indexes = (json.loads(bound)["index"] for bound in bounds)
        return cls(
            key, bounds, [0, *map(sum, zip(key_offsets, bound_indexes, strict=True))]
        )

    def sort_and_number(self, df: DataFrame) -> DataFrame:
        """Sort the rows counted in the plan by key and ``index``, and add a 1-based ``position``.

        This takes a single shuffle and no caching. A lost partition is simply sorted again.
        """
        sorted_df = (
            _with_range_id(df, self.key, self.bounds)
            .repartitionById(len(self.rows_before), "_range")
            .sortWithinPartitions(*self.key, "index")
        )
        offset = literal_array(list(map(str, self.rows_before)), LongType())[
            col("_range")
        ]
        local_index = monotonically_increasing_id() % 2**_SERIAL_BITS
        return sorted_df.select(
            *df.columns, (offset + local_index + 1).alias("position")
        )


def with_bucket_index(
    df: DataFrame, name: str, value: Column, bounds: Sequence[str]
) -> DataFrame:
    """Add a bucket index: the number of ascending, JSON-encoded bounds that are <= ``value``.

    Uses a binary search with one projection per level, each holding only that level's bounds.
    """
    search_df = df.withColumns({"_sought": value, name: lit(0)})
    dtype = search_df.schema["_sought"].dataType
    for level in reversed(range(len(bounds).bit_length())):
        bound = get(
            literal_array(bounds[2**level - 1 :: 2 ** (level + 1)], dtype), col(name)
        )
        next_bit = when(bound <= col("_sought"), 1).otherwise(0)
        search_df = search_df.withColumn(name, 2 * col(name) + next_bit)
    return search_df.drop("_sought")


def literal_array(elements: Sequence[str], element_type: DataType) -> Column:
    """Build a constant array from JSON-encoded elements. Faster than ``lit`` for large arrays."""
    return from_json(lit(f"[{','.join(elements)}]"), ArrayType(element_type))


def _weighted_quantiles(
    counts: DataFrame, key: Sequence[str], stride: int, samples_per_range: int
) -> list[str]:
    """Sample every ``stride``-th expected row and select range bounds from the sorted sample."""
    first_index = pmod(xxhash64(*key), stride)
    last_index = col("rows") - 1
    indexes = explode(sequence(first_index, last_index, lit(stride)))
    sample_df = counts.filter(first_index <= last_index).withColumn("index", indexes)
    sorted_keys = sort_array(collect_list(_place(sample_df, key)))
    bounds = F.filter(sorted_keys, lambda _, i: (i > 0) & (i % samples_per_range == 0))
    return sample_df.agg(transform(bounds, lambda bound: to_json(bound))).first()[0]


def _with_range_id(
    df: DataFrame, key: Sequence[str], bounds: Sequence[str]
) -> DataFrame:
    return with_bucket_index(df, "_range", _place(df, key), bounds)


def _place(df: DataFrame, key: Sequence[str]) -> Column:
    """Build a sort key struct from a row's key and index.

    Strings are cast to binary, which sorts identically and round-trips through JSON losslessly.
    """
    dtypes = dict(df.dtypes)
    fields = (
        col(name).cast("binary").alias(name) if dtypes[name] == "string" else name
        for name in key
    )
    return struct(*fields, col("index").cast("long").alias("index"))

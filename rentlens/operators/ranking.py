"""Exact row numbers, ranks and quantiles without moving a table or large group to a single task.

A window without ``partitionBy``, or partitioned by a low-cardinality key such as bedroom type,
runs on only a few tasks. These operators instead range-partition and sort the data, count the
rows in each partition, and add the cumulative offset to a partition-local result.
"""

import math
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
)

from rentlens.sources.scratch import (
    prepare_lookup,
    broadcast_if_small,
    materialize,
    materialize_partitions,
)

# Maximum group size for a standard window function, which processes each group in a single task.
MAX_WINDOW_ROWS = 100_000


@dataclass(frozen=True)
class Ranking:
    """Sort specification for ranking by a numeric value. Nulls tie and rank last by default."""

    value: Column
    descending: bool = False
    nulls_first: bool = False

    @property
    def key(self) -> Column:
        """The sort key, as a double that ascends in rank order."""
        value = self.value.cast("double")
        return -value if self.descending else value


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, which numbers the rows of each group from 1, like ``row_number``."""
    group_cols = list(within) or ["_whole_table"]
    sorted_df = _range_partition_and_sort(
        df.withColumn("_whole_table", lit(True)), [*within, *order_by]
    )
    position = col("_earlier") + (col("_serial") - col("_first_serial")) + 1
    joined_df = _null_safe_left_join(
        sorted_df,
        prepare_lookup(_range_offsets(sorted_df, group_cols, lit(1))),
        [*group_cols, "_range"],
    )
    return joined_df.select(*df.columns, position.alias("position"))


def with_ranks(
    df: DataFrame,
    rankings: Mapping[str, Ranking],
    *,
    within: Sequence[str] = (),
    ties: Literal["min", "average"] = "min",
    size_column: str | None = None,
) -> DataFrame:
    """Add one rank column per ranking, and optionally the number of rows ranked.

    Tied rows get their minimum rank (1, 2, 2, 4) or their average rank (1, 2.5, 2.5, 4).
    Only distinct values are sorted, so a skewed value costs no more than any other.
    Each ranking is sized for broadcast separately, so a low-cardinality one never shuffles ``df``.
    ``df`` is read twice; materialize it first if it is expensive to compute.
    """
    cumulative_counts = _cumulative_value_counts(df, list(rankings.values()), within)
    counts_by_ranking = materialize_partitions(
        cumulative_counts, "_ranking", range(len(rankings))
    )
    offset = 1 if ties == "min" else (col("_ties") + 1) / 2
    ranked = df
    for index, (name, ranking) in enumerate(rankings.items()):
        output_cols = [(col("_before") + offset).alias(name)]
        if size_column and index == 0:
            output_cols.append(col("_size").alias(size_column))
        ranks = broadcast_if_small(counts_by_ranking[index]).select(
            *within, "_value", *output_cols
        )
        ranked = _null_safe_left_join(
            ranked.withColumn("_value", ranking.key), ranks, [*within, "_value"]
        )
    return ranked.drop("_value")


def with_position_in_many_groups(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str],
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add ``position`` using a window for small groups and ``with_position`` for oversized ones."""
    position = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return _apply_by_group_size(
        df,
        within,
        max_window_rows,
        small=lambda small_df: small_df.withColumn("position", position.cast("long")),
        large=lambda large_df: with_position(large_df, order_by, within),
    )


def with_rank_in_many_groups(
    df: DataFrame,
    name: str,
    ranking: Ranking,
    within: Sequence[str],
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add a rank column using a window for small groups and ``with_ranks`` for oversized ones."""
    order_by = (
        ranking.key.asc_nulls_first()
        if ranking.nulls_first
        else ranking.key.asc_nulls_last()
    )
    rank = F.rank().over(Window.partitionBy(*within).orderBy(order_by))
    return _apply_by_group_size(
        df,
        within,
        max_window_rows,
        small=lambda small_df: small_df.withColumn(name, rank.cast("long")),
        large=lambda large_df: with_ranks(large_df, {name: ranking}, within=within),
    )


def exact_median(df: DataFrame, value: Column, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with the ``median`` of its non-null values."""
    cumulative_counts = _cumulative_value_counts(
        df.filter(value.isNotNull()), [Ranking(value)], within
    )
    midpoint = col("_size") / 2
    middle_values = cumulative_counts.filter(
        midpoint.between(col("_before"), col("_before") + col("_ties"))
    )
    return middle_values.groupBy(*within).agg(avg("_value").alias("median"))


def quantile_edges(df: DataFrame, bins: Mapping[str, int]) -> dict[str, list[float]]:
    """Return the upper edges of each column's equal-frequency bins, excluding the last bin.

    Ties are never split, so there may be fewer bins than requested. Unlike approximate quantiles
    from a sketch, the result does not depend on how the rows are partitioned.
    """
    names = list(bins)
    cumulative_counts = _cumulative_value_counts(
        df, [Ranking(col(name)) for name in names], ()
    )
    bin_count = get(lit(list(bins.values())), col("_ranking"))
    start = col("_before")
    end = col("_before") + col("_ties")

    def count_full_bins(row_count: Column) -> Column:
        return floor(try_divide(row_count * bin_count, col("_size")))

    is_bin_edge = (count_full_bins(end) > count_full_bins(start)) & (end < col("_size"))
    edges = {name: [] for name in names}
    for index, value in sorted(
        cumulative_counts.filter(is_bin_edge).select("_ranking", "_value").collect()
    ):
        edges[names[index]].append(value)
    return edges


def with_bins(df: DataFrame, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Add ``<column>_bin``: the number of that column's ascending edges below its value."""
    bin_cols = [f"{name}_bin" for name in edges]
    # Bucketizer treats lower edges as inclusive and requires at least two bins.
    lower_edges = (
        [math.nextafter(edge, math.inf) for edge in bounds] for bounds in edges.values()
    )
    splits = [
        [-math.inf, *(bounds or [sys.float_info.max]), math.inf]
        for bounds in lower_edges
    ]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(edges), outputCols=bin_cols
    )
    binned = bucketizer.transform(df)
    return binned.withColumns({name: col(name).cast("int") for name in bin_cols})


def _cumulative_value_counts(
    df: DataFrame, rankings: Sequence[Ranking], within: Sequence[str]
) -> DataFrame:
    """Return cumulative counts with one row per ranking, group and distinct value.

    ``_ties`` is the value's row count, ``_before`` is the number of preceding rows, and ``_size``
    is the group's row count.
    """
    ranking_structs = [
        struct(
            lit(index).alias("_ranking"),
            (ranking.key.isNull() != ranking.nulls_first).alias("_trailing"),
            ranking.key.alias("_value"),
        )
        for index, ranking in enumerate(rankings)
    ]
    group_cols = ["_ranking", *within]
    order_by = [*group_cols, "_trailing", "_value"]
    value_counts = (
        df.select(*within, inline(array(*ranking_structs)))
        .groupBy(*order_by)
        .agg(count("*").alias("_ties"))
    )
    sorted_df = _range_partition_and_sort(value_counts, order_by)
    running_total = F.sum("_ties").over(
        Window.partitionBy(*group_cols, "_range").orderBy("_serial")
    )
    rows_before = (col("_earlier") + running_total - col("_ties")).alias("_before")
    joined_df = _null_safe_left_join(
        sorted_df,
        _range_offsets(sorted_df, group_cols, col("_ties")),
        [*group_cols, "_range"],
    )
    return joined_df.select(*group_cols, "_value", "_ties", rows_before, "_size")


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort rows, adding a partition ID and a row ID that is consecutive within each partition.

    Range bounds are sampled, so the IDs are materialized before any counts are derived from them.
    """
    return materialize(df.orderBy(*order_by).withColumns(_range_marker_columns()))


def _range_marker_columns() -> dict[str, Column]:
    return {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}


def _range_offsets(
    sorted_df: DataFrame, group_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Compute the offset of each group in each range partition.

    ``_first_serial`` is the group's first row ID in the partition, ``_earlier`` is its weight in
    preceding partitions, and ``_size`` is its total weight. Each window holds at most one row per
    shuffle partition, regardless of table size.
    """
    group_window = Window.partitionBy(*group_cols)
    running_total = F.sum("_weight").over(group_window.orderBy("_range"))
    return (
        sorted_df.groupBy(*group_cols, "_range")
        .agg(F.sum(weight).alias("_weight"), F.min("_serial").alias("_first_serial"))
        .withColumn("_earlier", running_total - col("_weight"))
        .withColumn("_size", F.sum("_weight").over(group_window))
    )


def _null_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join a lookup table using null-safe equality on the join keys."""
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )


def _apply_by_group_size(
    df: DataFrame,
    within: Sequence[str],
    max_rows: int,
    small: Callable[[DataFrame], DataFrame],
    large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``small`` to groups of at most ``max_rows`` rows and ``large`` to the rest."""
    df = materialize(df)
    group_sizes = df.groupBy(*within).agg(count("*").alias("_rows"))
    oversized_groups = materialize(group_sizes.filter(col("_rows") > max_rows))
    if oversized_groups.isEmpty():
        return small(df)
    joined_df = _null_safe_left_join(df, broadcast_if_small(oversized_groups), within)
    return small(joined_df.filter(col("_rows").isNull()).drop("_rows")).unionByName(
        large(joined_df.filter(col("_rows").isNotNull()).drop("_rows"))
    )

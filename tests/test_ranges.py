"""Tests that range partitioning based on key counts orders and numbers rows like a global sort."""

import bisect
import random

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from rentlens.operators.ranges import Ranges, with_bucket_index
from tests.support import collect_sorted_rows

# Synthetic names, including invalid UTF-8 byte sequences that sort last.
NAMES = [
    None,
    b"",
    b"a",
    b"a\x00",
    b'a"\\',
    "Ｚ".encode(),
    "🏠".encode(),
    b"\xfe",
    b"\xff1",
]


def explode_counts(counts_df):
    return counts_df.withColumn("index", explode(sequence(lit(0), col("rows") - 1)))


@pytest.mark.parametrize("bounds", [0, 1, 2, 7, 8, 21])
def test_bucket_index_matches_bisect(spark, bounds):
    sorted_bounds = sorted(random.Random(bounds).choices(range(30), k=bounds))
    bucketed_df = with_bucket_index(
        spark.range(-1, 31), "passed", col("id"), [*map(str, sorted_bounds)]
    )
    assert collect_sorted_rows(bucketed_df) == [
        (value, bisect.bisect(sorted_bounds, value)) for value in range(-1, 31)
    ]


@pytest.mark.parametrize("believed_total", [0, 9000, 10**6])
def test_positions_match_global_sort_regardless_of_estimated_total(
    spark, believed_total
):
    rng = random.Random(3)
    key_counts = [
        (name, part, rng.choice([1, 2, 900])) for name in NAMES for part in range(3)
    ]
    shuffled_counts = rng.sample(key_counts, len(key_counts))
    counts_df = spark.createDataFrame(
        shuffled_counts, "name binary, part int, rows long"
    )
    counts_df = counts_df.withColumn("name", col("name").cast("string"))
    ranges = Ranges.plan(counts_df, ["name", "part"], believed_total)
    numbered_df = ranges.sort_and_number(explode_counts(counts_df).repartition(5))
    actual = numbered_df.select(
        col("name").cast("binary"), "part", "index", "position"
    ).collect()
    expected = [
        (name, part, index)
        for name, part, row_count in key_counts
        for index in range(row_count)
    ]
    assert list(map(tuple, actual)) == [
        (*row, position) for position, row in enumerate(expected, start=1)
    ]


def test_skewed_key_is_split_evenly_across_ranges(spark):
    counts_df = spark.range(20_001).withColumn(
        "rows", when(col("id") == 9, 60_000).otherwise(1)
    )
    ranges = Ranges.plan(counts_df, ["id"], 80_000, rows_per_range=5000)
    partition_sizes_df = (
        ranges.sort_and_number(explode_counts(counts_df))
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 1.4 * 5000


def test_sort_uses_single_shuffle_with_constant_bounds(spark, capsys):
    counts_df = spark.range(5000).withColumn("rows", lit(2))
    Ranges.plan(counts_df, ["id"], 10_000).sort_and_number(
        explode_counts(counts_df)
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "rangepartitioning" not in plan
    assert "json" not in plan.lower()


def test_empty_counts_produce_empty_result(spark):
    counts_df = spark.range(0).withColumn("rows", lit(1))
    assert (
        Ranges.plan(counts_df, ["id"], 0)
        .sort_and_number(explode_counts(counts_df))
        .collect()
        == []
    )

"""Tests that operators return the same results after losing cached blocks or shuffle outputs."""

from pathlib import Path

import numpy as np
from pyspark.sql.functions import col, lit
from rentlens.operators.ranges import Ranges


def simulate_executor_loss(spark):
    """Discard all cached blocks and shuffle outputs, as if every executor had been replaced."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    for rdd_id in jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_positions_are_stable_after_executor_loss(spark):
    unsorted_df = spark.range(5000, numPartitions=5).select(
        (col("id") * 7 % 5000).alias("value")
    )
    ranges = Ranges.plan(unsorted_df.withColumn("rows", lit(1)), ["value"], 5000)
    numbered_df = ranges.sort_and_number(
        unsorted_df.repartition(3).withColumn("index", lit(0))
    )
    for _ in range(2):
        assert list(map(tuple, numbered_df.collect())) == [
            (n, 0, n + 1) for n in range(5000)
        ]
        simulate_executor_loss(spark)

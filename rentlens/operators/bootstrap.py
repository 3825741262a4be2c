"""Prediction intervals from bootstrapped residuals."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from rentlens.operators.ranking import with_position


def with_prediction_intervals(
    forecasts: DataFrame,
    residuals: DataFrame,
    key_cols: Sequence[str],
    *,
    draws: int = 200,
    level: float = 0.9,
    seed: int = 42,
) -> DataFrame:
    """Add ``lower_ci`` and ``upper_ci`` around ``predicted_rent``; null if there are no residuals.

    Each forecast samples the pooled ``residual`` values with replacement, and its bounds are the
    interpolated quantiles of prediction plus residual. Sampling hashes the seed and the forecast's
    unique key (``key_cols``), so it is deterministic regardless of partitioning or retries.

    Residuals are indexed in ascending order, so sorting a forecast's hashes also sorts its sampled
    residuals. Only the two draws around each quantile are then looked up, so the join takes four
    rows per forecast regardless of the number of draws or residuals.
    """
    indexed_residuals = with_position(
        residuals.select("residual").dropna(), ["residual"]
    )
    residual_count = indexed_residuals.count()
    tail_prob = (1 - level) / 2
    quantile_positions = {
        "lower_ci": tail_prob * (draws - 1),
        "upper_ci": (1 - tail_prob) * (draws - 1),
    }
    if residual_count == 0:
        return forecasts.withColumns(
            {name: lit(None).cast("double") for name in quantile_positions}
        )

    lookup_indices = sorted(
        {
            round_fn(pos)
            for pos in quantile_positions.values()
            for round_fn in (math.floor, math.ceil)
        }
    )
    draw_ids = sequence(lit(1), lit(draws))
    uniform = col("hash") / 2.0**64 + 0.5
    samples = (
        forecasts.withColumn("stream", xxhash64(lit(seed), *key_cols))
        .withColumn(
            "hashes", sort_array(transform(draw_ids, lambda n: xxhash64("stream", n)))
        )
        .select(
            *forecasts.columns,
            posexplode(array(*(col("hashes")[i] for i in lookup_indices))).alias(
                "pick", "hash"
            ),
        )
        .withColumn(
            "position", least(floor(uniform * residual_count) + 1, lit(residual_count))
        )
    )

    def interpolate_bound(pos: float) -> Column:
        lower, upper = (
            F.max(
                when(
                    col("pick") == lookup_indices.index(round_fn(pos)), col("residual")
                )
            )
            for round_fn in (math.floor, math.ceil)
        )
        return col("predicted_rent") + (lower + (upper - lower) * (pos % 1))

    return (
        samples.join(indexed_residuals, "position")
        .groupBy(*forecasts.columns)
        .agg(
            *(
                interpolate_bound(pos).alias(name)
                for name, pos in quantile_positions.items()
            )
        )
    )

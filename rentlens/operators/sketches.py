"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from rentlens.domain import DEFAULT_EDITION, MARKET_KEY, RENT, VACANCY, Edition
from rentlens.operators.features import is_scorable, tightness_score
from rentlens.operators.geography import aggregate_by_province_and_overall
from rentlens.operators.periods import RENT_GROWTH, first_reported_metrics
from rentlens.operators.ranking import with_bins
from rentlens.sources.scratch import materialize

# The relative rank error of a quantile sketch is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Distinct counts are exact up to 2 ** DISTINCT_SKETCH_BITS, with a 0.8% standard error above that.
DISTINCT_SKETCH_BITS = 14


def approximate_tightness(
    changes: DataFrame, edition: Edition = DEFAULT_EDITION, num_quantiles: int = 500
) -> DataFrame:
    """Estimate market tightness without the sort and joins required for exact ranks.

    Each input column is summarized by evenly spaced quantiles. A value's percentile rank is the
    fraction of those quantiles below it, with ties counting as half. The score's error is at most
    ``1 / num_quantiles + 1 / QUANTILE_ACCURACY``, regardless of how many rows tie.
    """
    input_cols = [edition.current.column(VACANCY), RENT_GROWTH]
    markets = materialize(
        changes.filter(is_scorable(edition)).select(*MARKET_KEY, *input_cols)
    )
    probabilities = lit((np.arange(num_quantiles) + 0.5) / num_quantiles)
    sketches = (
        percentile_approx(name, probabilities, QUANTILE_ACCURACY) for name in input_cols
    )
    n, *quantiles = markets.agg(F.count("*"), *sketches).first()

    bin_edges, pct_ranks = {}, {}
    for name, column_quantiles in zip(input_cols, quantiles, strict=True):
        values = np.clip(column_quantiles or [0.0], -1e300, 1e300)
        # Create one bin per distinct quantile value and one per interval between adjacent values.
        bin_edges[name] = np.union1d(values, np.nextafter(values, -np.inf))
        upper_edges = np.append(bin_edges[name], np.inf)
        rank_sums = values.searchsorted(upper_edges, "left") + values.searchsorted(
            upper_edges, "right"
        )
        pct_ranks[name] = get(lit(rank_sums / (2 * num_quantiles)), col(f"{name}_bin"))

    vacancy_pct_rank, growth_pct_rank = pct_ranks.values()
    score = tightness_score(
        n * vacancy_pct_rank + 0.5, n * (1 - growth_pct_rank) + 0.5, lit(float(n))
    )
    return with_bins(markets, bin_edges).select(
        *markets.columns, least(score, lit(1.0)).alias("market_tightness")
    )


def zone_quantiles(observations: DataFrame, provinces: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of zone rents and vacancies per province."""
    group_cols = ["survey_date", "bedroom_type"]
    zones = first_reported_metrics(
        observations.filter(~col("is_cma_total")), ["city", "zone", *group_cols]
    )
    summaries = []
    for metric in (RENT, VACANCY):
        quantiles = percentile_approx(metric, [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
        quantile_cols = (
            quantiles[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))
        )
        count = F.count(metric).alias("n")
        summaries.append(struct(lit(metric).alias("metric"), count, *quantile_cols))
    return (
        zones.join(provinces, "city", "left")
        .groupBy("province", *group_cols)
        .agg(array(*summaries).alias("summaries"))
        .select("province", *group_cols, inline("summaries"))
        .filter(col("n") > 0)
    )


def coverage(observations: DataFrame, provinces: DataFrame) -> DataFrame:
    """Count observations, cities and distinct zones for each date, per province and overall.

    Zones are pre-aggregated into sketches before the province lookup, so the join has one input row
    per city and date. A theta sketch keeps the smallest hashes, which makes the estimate
    independent of row order and duplicates.
    """
    zone_hash = when(~col("is_cma_total"), xxhash64("city", "zone"))
    sketch_keys = {
        "zone_count": zone_hash,
        "zones_with_rent": when(col(RENT).isNotNull(), zone_hash),
    }
    city_sketches = observations.groupBy("city", "survey_date").agg(
        F.count("*").alias("row_count"),
        *(
            theta_sketch_agg(key, DISTINCT_SKETCH_BITS).alias(name)
            for name, key in sketch_keys.items()
        ),
    )
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, DISTINCT_SKETCH_BITS)).alias(name)
        for name in sketch_keys
    )
    return aggregate_by_province_and_overall(
        city_sketches,
        provinces,
        ["survey_date"],
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("city_count"),
        *estimates,
    )

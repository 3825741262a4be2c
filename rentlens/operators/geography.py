"""Comparisons and rollups across the zone, city and province hierarchy.

City totals are published alongside zone rows rather than derived from them, so each operator
filters to one level before aggregating to avoid double counting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    min_by,
    try_divide,
    when,
    zeroifnull,
)

from rentlens.domain import DEFAULT_EDITION, MARKET_KEY, RENT, UNITS, VACANCY, Edition
from rentlens.functions.markets import classify_market_dynamic
from rentlens.functions.numbers import weighted_mean
from rentlens.functions.text import place_name
from rentlens.operators.periods import first_reported_metrics
from rentlens.operators.ranking import Ranking, with_rank_in_many_groups
from rentlens.sources.scratch import prepare_lookup


def zone_directory(observations: DataFrame) -> DataFrame:
    """List each city's zone labels with their cleaned place names and observation counts."""
    labels = observations.groupBy("city", "zone").agg(
        count("*").alias("observation_rows")
    )
    matches_city_name = (col("clean_name") == col("city")).alias("names_city")
    return labels.withColumn("clean_name", place_name(col("zone"))).select(
        "city", "zone", "clean_name", matches_city_name, "observation_rows"
    )


def zone_heatmap(wide: DataFrame, edition: Edition = DEFAULT_EDITION) -> DataFrame:
    """Compare current zone rent and vacancy with the city total, and rank zones by rent per city."""
    rent = edition.current.column(RENT)
    vacancy = edition.current.column(VACANCY)
    group_cols = ["city", "bedroom_type"]
    with_rent = wide.filter(col(rent).isNotNull())
    benchmarks = (
        with_rent.filter("is_cma_total")
        .groupBy(*group_cols)
        .agg(
            min_by(rent, "zone").alias("city_rent"),
            min_by(vacancy, "zone").alias("city_vacancy"),
        )
    )
    zones = with_rent.filter(~col("is_cma_total")).select(
        *group_cols, "zone", rent, vacancy
    )
    by_rent_desc = Ranking(col(rent), descending=True)
    ranked = with_rank_in_many_groups(
        zones, "rent_rank", by_rent_desc, within=group_cols
    )
    return ranked.join(prepare_lookup(benchmarks), group_cols, "left").select(
        "city",
        "zone",
        "bedroom_type",
        rent,
        "city_rent",
        (try_divide(rent, "city_rent") * 100).alias("rent_index"),
        (col(vacancy) - col("city_vacancy")).alias("vacancy_gap"),
        "rent_rank",
    )


def zone_market_dynamics(
    changes: DataFrame, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Compute zone counts and unit shares by market dynamic for each city and bedroom type."""
    vacancy_change = col("vacancy_rate_yoy_change")
    rent_change = col("avg_rent_yoy_change")
    dynamic = classify_market_dynamic(vacancy_change, rent_change).alias(
        "market_dynamic"
    )
    counts_by_dynamic = (
        changes.filter(~col("is_cma_total"))
        .groupBy("city", "bedroom_type", dynamic)
        .agg(
            count("*").alias("zones"),
            count_if(vacancy_change.isNull() | rent_change.isNull()).alias(
                "incomplete_zones"
            ),
            F.sum(zeroifnull(edition.current.column(UNITS))).alias("units"),
        )
    )
    total_units = F.sum("units").over(Window.partitionBy("city", "bedroom_type"))
    return counts_by_dynamic.withColumn("unit_share", try_divide("units", total_units))


def reconcile_totals(observations: DataFrame) -> DataFrame:
    """Reconcile each published city total with its zones' summed units and weighted mean rent."""
    metrics = first_reported_metrics(observations, [*MARKET_KEY, "survey_date"])
    group_cols = ["city", "survey_date", "bedroom_type"]
    zone_aggregates = (
        metrics.filter(~col("is_cma_total"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("zones"),
            F.sum(UNITS).alias("zone_units"),
            weighted_mean(col(RENT), col(UNITS)).alias("zone_rent"),
        )
    )
    totals = metrics.filter("is_cma_total")
    return totals.join(zone_aggregates, group_cols, "left").select(
        "city",
        "zone",
        "survey_date",
        "bedroom_type",
        zeroifnull("zones").alias("zones"),
        col(UNITS).alias("published_units"),
        "zone_units",
        (col(UNITS) - col("zone_units")).alias("units_gap"),
        col(RENT).alias("published_rent"),
        "zone_rent",
        try_divide(RENT, "zone_rent").alias("rent_ratio"),
    )


def province_rollup(observations: DataFrame, provinces: DataFrame) -> DataFrame:
    """Roll up city totals to unit-weighted rent and vacancy, per province and overall."""
    group_cols = ["survey_date", "bedroom_type"]
    cities = first_reported_metrics(
        observations.filter("is_cma_total"), ["city", *group_cols]
    )
    return aggregate_by_province_and_overall(
        cities.filter(col(UNITS) > 0),
        provinces,
        group_cols,
        count("*").alias("city_count"),
        F.sum(UNITS).alias("units"),
        *(
            weighted_mean(col(metric), col(UNITS)).alias(metric)
            for metric in (RENT, VACANCY)
        ),
    )


def aggregate_by_province_and_overall(
    cities: DataFrame,
    provinces: DataFrame,
    group_cols: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Aggregate city rows at ``level`` "province" and "all". Unknown provinces are null."""
    level = when(grouping("province") == 1, "all").otherwise("province")
    grouped = (
        cities.join(provinces, "city", "left")
        .groupingSets([["province", *group_cols], group_cols], "province", *group_cols)
        .agg(level.alias("level"), *aggregates)
    )
    return grouped.select("level", *grouped.drop("level").columns)

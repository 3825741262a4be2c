"""Pivot long-format observations to one row per market, with columns for both periods.

Each period value carries the ID of its source observation. That makes the pivot
mergeable: pivoting two batches and combining the results equals pivoting them together, which
the incremental and streaming jobs rely on.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rentlens.domain import DEFAULT_EDITION, MARKET_KEY, METRICS, Edition
from rentlens.functions.markets import first_reported, has_metric
from rentlens.functions.numbers import growth_ratio

RENT_GROWTH = "avg_rent_yoy_pct"


def source_columns(edition: Edition = DEFAULT_EDITION) -> dict[str, str]:
    """Map each period value column to the column holding its source observation ID."""
    return {name: f"{name}_obs_id" for name in edition.value_columns}


def first_reported_metrics(observations: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key with the first reported value of each metric."""
    return observations.groupBy(*key).agg(
        *(first_reported(col(metric)).alias(metric) for metric in METRICS)
    )


def period_values(
    observations: DataFrame, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Project each observation's metrics into its period's columns, without aggregating.

    Observations outside the edition's dates, or with no metric values, are filtered out.
    """
    id_cols = source_columns(edition)
    columns = {}
    for metric in METRICS:
        for period in edition.periods:
            name = period.column(metric)
            has_period_value = (col("survey_date") == period.date) & col(
                metric
            ).isNotNull()
            columns[name] = when(has_period_value, col(metric))
            columns[id_cols[name]] = when(has_period_value, col("obs_id"))
    in_edition = col("survey_date").isin([period.date for period in edition.periods])
    return observations.filter(in_edition & has_metric()).select(
        *MARKET_KEY, *(column.alias(name) for name, column in columns.items())
    )


def first_period_values(edition: Edition = DEFAULT_EDITION) -> list[Column]:
    """Build aggregates for each period column's first reported value and its observation ID."""
    id_cols = source_columns(edition)
    return [
        *(
            first_reported(col(name), id_col).alias(name)
            for name, id_col in id_cols.items()
        ),
        *(F.min(id_col).alias(id_col) for id_col in id_cols.values()),
    ]


def combine_period_values(
    df: DataFrame, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Aggregate ``period_values`` rows, or this function's prior output, to one row per market."""
    return df.groupBy(*MARKET_KEY).agg(*first_period_values(edition))


def pivot_periods(
    observations: DataFrame, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Return one row per market that has any metric value, with a column per metric and period."""
    combined = combine_period_values(period_values(observations, edition), edition)
    return combined.select(*MARKET_KEY, *edition.value_columns)


def with_yearly_changes(
    wide_df: DataFrame, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Add each metric's year-over-year change and percent change (null for a zero base)."""
    changes = {}
    for metric in METRICS:
        base, current = (col(period.column(metric)) for period in edition.periods)
        changes[f"{metric}_yoy_change"] = current - base
        changes[f"{metric}_yoy_pct"] = growth_ratio(base, current) * 100
    return wide_df.withColumns(changes)


def period_changes(
    observations: DataFrame, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Compute the features that depend on a single market: period values and yearly changes."""
    return with_yearly_changes(pivot_periods(observations, edition), edition)

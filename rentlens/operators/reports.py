"""Reports over the star schema.

Duplicate fact keys resolve to the maximum value. The city reports deduplicate before joining, so
duplicate keys never cause join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first, when

from rentlens.domain import DEFAULT_EDITION, RENT, TOTAL, UNITS, VACANCY, Edition
from rentlens.functions.markets import is_headline, classify_market_dynamic
from rentlens.functions.numbers import growth_ratio, round_half_away
from rentlens.operators.ranking import Ranking, with_ranks
from rentlens.schemas import FACT_KEY
from rentlens.sources.scratch import materialize
from rentlens.sources.warehouse import StarSchema

# Prefixes for the reports' per-period column names, as in ``rent_oct25``.
_METRIC_PREFIXES = {VACANCY: "vacancy", RENT: "rent", UNITS: "universe"}


def denormalize_facts(star: StarSchema) -> DataFrame:
    """Join vacancy and rent facts and add the city name, returning one row per matching pair."""
    vacancies = star.vacancy_rates.withColumnRenamed("id", "vacancy_id")
    rents = star.avg_rents.select(col("id").alias("rent_id"), *FACT_KEY, RENT)
    return star.with_city(vacancies.join(rents, list(FACT_KEY))).select(
        "vacancy_id",
        "rent_id",
        "city",
        "province",
        "zone",
        "is_cma_total",
        "survey_date",
        "bedroom_type",
        VACANCY,
        UNITS,
        RENT,
    )


def city_rankings(star: StarSchema, edition: Edition = DEFAULT_EDITION) -> DataFrame:
    """Rank cities by rent growth (nulls first) and by current vacancy (nulls last)."""
    growth = _rent_growth(edition)
    vacancy_col = edition.current.column("vacancy")
    rankings = {
        "rent_growth_rank": Ranking(growth, descending=True, nulls_first=True),
        "vacancy_rank": Ranking(col(vacancy_col)),
    }
    ranked = with_ranks(materialize(_headline_figures(star, edition)), rankings)
    return ranked.select(
        "city",
        "province",
        *_period_columns("rent", edition),
        round_half_away(growth * 100, 2).alias("rent_yoy_pct"),
        vacancy_col,
        _yearly_change("universe", edition).alias("universe_added"),
        *rankings,
    ).orderBy("rent_growth_rank", "city")


def vacancy_rent_dynamics(
    star: StarSchema, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Classify each city by its vacancy and rent changes, sorted by descending rent growth."""
    vacancy_change = _yearly_change("vacancy", edition)
    report = _headline_figures(star, edition).select(
        "city",
        "province",
        *_period_columns("vacancy", edition),
        round_half_away(vacancy_change, 1).alias("vacancy_change"),
        *_period_columns("rent", edition),
        round_half_away(_rent_growth(edition) * 100, 2).alias("rent_yoy_pct"),
        classify_market_dynamic(vacancy_change, _yearly_change("rent", edition)).alias(
            "market_dynamic"
        ),
    )
    return report.orderBy(desc_nulls_first("rent_yoy_pct"), "city")


def bedroom_breakdown(
    star: StarSchema, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Rank cities by rent growth within each bedroom type, requiring a rent in both periods."""
    city_totals = star.avg_rents.filter(
        col("is_cma_total") & (col("bedroom_type") != TOTAL)
    )
    rents = (
        star.with_city(city_totals)
        .groupBy("city", "bedroom_type")
        .agg(*_max_per_period([RENT], edition))
        .dropna(subset=_period_columns("rent", edition))
    )
    growth = _rent_growth(edition)
    rankings = {
        "growth_rank_within_type": Ranking(growth, descending=True, nulls_first=True)
    }
    ranked = with_ranks(materialize(rents), rankings, within=["bedroom_type"])
    return ranked.select(
        *rents.columns,
        _yearly_change("rent", edition).alias("abs_change"),
        round_half_away(growth * 100, 2).alias("pct_change"),
        *rankings,
    ).orderBy("city", "bedroom_type")


def _headline_figures(star: StarSchema, edition: Edition) -> DataFrame:
    """Pivot city headline metrics by period. Vacancy facts without a rent fact are dropped."""
    vacancies = (
        star.vacancy_rates.filter(is_headline())
        .groupBy(*FACT_KEY)
        .agg(F.max(VACANCY).alias(VACANCY), F.max(UNITS).alias(UNITS))
    )
    rents = (
        star.avg_rents.filter(col("bedroom_type") == TOTAL)
        .groupBy(*FACT_KEY)
        .agg(F.max(RENT).alias(RENT))
    )
    return (
        star.with_city(vacancies.join(rents, list(FACT_KEY)))
        .groupBy("city", "province")
        .agg(*_max_per_period([VACANCY, RENT, UNITS], edition))
    )


def _max_per_period(metrics: Sequence[str], edition: Edition) -> list[Column]:
    return [
        F.max(when(col("survey_date") == period.date, col(metric))).alias(
            period.column(_METRIC_PREFIXES[metric])
        )
        for metric in metrics
        for period in edition.periods
    ]


def _period_columns(prefix: str, edition: Edition) -> list[str]:
    return [period.column(prefix) for period in edition.periods]


def _yearly_change(prefix: str, edition: Edition) -> Column:
    return col(edition.current.column(prefix)) - col(edition.base.column(prefix))


def _rent_growth(edition: Edition) -> Column:
    return growth_ratio(*map(col, _period_columns("rent", edition)))

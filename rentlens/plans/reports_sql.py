"""Star schema reports in DuckDB SQL."""

from rentlens.plans.common_sql import (
    IS_BASE_PERIOD,
    IS_CURRENT_PERIOD,
    FACTS,
    market_dynamic,
    round_half_up,
)


def _pivot_periods_sql(column: str, prefix: str) -> str:
    return f"""max(if({IS_BASE_PERIOD}, {column}, NULL)) AS {prefix}_oct24,
        max(if({IS_CURRENT_PERIOD}, {column}, NULL)) AS {prefix}_oct25,
        {prefix}_oct25 - {prefix}_oct24 AS {prefix}_move"""


_JOINED_FACTS = f"""{FACTS},
pairs AS (
    SELECT vacancies.id AS vacancy_id, rents.id AS rent_id, name AS city, province, zone,
        vacancies.is_cma_total, survey_date, bedroom_type, vacancy_rate, rental_universe, avg_rent
    FROM vacancies
    JOIN rents USING (city_id, survey_date, bedroom_type, zone)
    JOIN cities ON cities.id = city_id
)"""

_HEADLINES = f"""{_JOINED_FACTS},
headlines AS (
    SELECT city, province,
        {_pivot_periods_sql("vacancy_rate", "vacancy")},
        {_pivot_periods_sql("avg_rent", "rent")},
        {_pivot_periods_sql("rental_universe", "units")},
        rent_move / nullif(rent_oct24, 0) AS growth
    FROM pairs
    WHERE is_cma_total AND bedroom_type = 'Total'
    GROUP BY city, province
)"""

DENORMALIZED_FACTS = f"WITH {_JOINED_FACTS} SELECT * FROM pairs"

CITY_RANKINGS = f"""
WITH {_HEADLINES}
SELECT city, province, rent_oct24, rent_oct25, {round_half_up("growth * 100", 2)} AS rent_yoy_pct,
    vacancy_oct25, units_move AS universe_added,
    rank() OVER (ORDER BY growth DESC NULLS FIRST) AS rent_growth_rank,
    rank() OVER (ORDER BY vacancy_oct25 NULLS LAST) AS vacancy_rank
FROM headlines
"""

VACANCY_RENT_DYNAMICS = f"""
WITH {_HEADLINES}
SELECT city, province, vacancy_oct24, vacancy_oct25, {round_half_up("vacancy_move", 1)} AS vacancy_change,
    rent_oct24, rent_oct25, {round_half_up("growth * 100", 2)} AS rent_yoy_pct,
    {market_dynamic("vacancy_move", "rent_move")} AS market_dynamic
FROM headlines
"""

BEDROOM_BREAKDOWN = f"""
WITH {FACTS},
by_type AS (
    SELECT name AS city, bedroom_type, {_pivot_periods_sql("avg_rent", "rent")},
        rent_move / nullif(rent_oct24, 0) AS growth
    FROM rents JOIN cities ON cities.id = city_id
    WHERE is_cma_total AND bedroom_type <> 'Total'
    GROUP BY name, bedroom_type
)
SELECT city, bedroom_type, rent_oct24, rent_oct25, rent_move AS abs_change,
    {round_half_up("growth * 100", 2)} AS pct_change,
    rank() OVER (PARTITION BY bedroom_type ORDER BY growth DESC NULLS FIRST)
        AS growth_rank_within_type
FROM by_type
WHERE rent_move IS NOT NULL
"""

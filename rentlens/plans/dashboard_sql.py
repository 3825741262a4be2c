"""DuckDB SQL equivalents of the dashboard queries."""

from rentlens.plans.common_sql import (
    CHANGES,
    IS_CURRENT_PERIOD,
    FEATURES,
    FORECASTS,
    OBSERVATIONS,
    first_reported,
)

_FILTER_CITIES = """
choices AS (
    SELECT DISTINCT filter_id, coalesce(bedroom_type, 'Total') AS bedroom_type, city
    FROM (SELECT *, unnest(city_names) AS city FROM dashboard_filters)
)"""

_SELECTED = f"""{FEATURES}, {_FILTER_CITIES},
selected AS (
    SELECT filter_id, features.*
    FROM choices JOIN features USING (city, bedroom_type)
    WHERE is_cma_total
)"""

_KPIS = """
    count(city) AS markets,
    first(city ORDER BY avg_rent_yoy_pct DESC, city) FILTER (avg_rent_yoy_pct IS NOT NULL)
        AS top_growth_city,
    max(avg_rent_yoy_pct) AS top_growth_pct,
    first(city ORDER BY avg_rent_yoy_pct, city) FILTER (avg_rent_yoy_pct IS NOT NULL)
        AS bottom_growth_city,
    min(avg_rent_yoy_pct) AS bottom_growth_pct,
    first(city ORDER BY market_tightness DESC, city) FILTER (market_tightness IS NOT NULL)
        AS tightest_city,
    max(market_tightness) AS tightest_score"""


def _row_number_sql(order_by: str) -> str:
    return (
        f"row_number() OVER (PARTITION BY bedroom_type ORDER BY {order_by}) AS position"
    )


MARKET_SLICE = (
    f"WITH {FEATURES} FROM features WHERE is_cma_total AND bedroom_type = 'Total'"
)

FORECAST_SLICE = f"WITH {FORECASTS} FROM served WHERE bedroom_type = '1 Bedroom'"

DIMENSION_VALUES = """
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY value) AS position
FROM (
    SELECT 'city' AS dimension, city AS value FROM observations
    UNION SELECT 'survey_date', survey_date::VARCHAR FROM observations
)
UNION ALL
SELECT 'bedroom_type', unnest(['Total', 'Studio', '1 Bedroom', '2 Bedroom', '3 Bedroom +']),
    unnest(range(1, 6))
"""

HEADLINE_HISTORY = f"""
WITH {OBSERVATIONS}
SELECT obs_id, row_number() OVER (ORDER BY city, survey_date, obs_id) AS position,
    city, survey_date, vacancy_rate, avg_rent, rental_universe
FROM obs
WHERE is_cma_total AND bedroom_type = 'Total'
"""

SELECTED_MARKETS = f"""
WITH {_SELECTED}
SELECT filter_id, row_number() OVER (PARTITION BY filter_id ORDER BY city, zone) AS position,
    * EXCLUDE (filter_id, is_cma_total)
FROM selected
"""

SELECTED_FORECASTS = f"""
WITH {FORECASTS}, {_FILTER_CITIES}
SELECT filter_id, served.*
FROM choices JOIN served ON served.city = choices.city
    AND served.bedroom_type = if(choices.bedroom_type = 'Total', '1 Bedroom', choices.bedroom_type)
"""

MARKET_KPIS = f"""
WITH {FEATURES}
SELECT bedroom_type, {_KPIS} FROM features WHERE is_cma_total GROUP BY ALL
"""

SELECTION_KPIS = f"""
WITH {_SELECTED}
SELECT filter_id, {_KPIS} FROM dashboard_filters LEFT JOIN selected USING (filter_id) GROUP BY ALL
"""

GROWTH_LEADERBOARD = f"""
WITH {CHANGES}
SELECT bedroom_type, city, zone, {_row_number_sql("avg_rent_yoy_pct DESC, city, zone")},
    avg_rent_yoy_pct, avg_rent_yoy_pct >= 0 AS rising,
    if(signbit(avg_rent_yoy_pct), '-', '')
        || printf('%.1f%%', round_even(abs(avg_rent_yoy_pct) * 10, 0) / 10) AS label
FROM changes
WHERE is_cma_total AND avg_rent_yoy_pct IS NOT NULL
"""

RENT_COMPARISON = f"""
WITH {CHANGES}
SELECT bedroom_type, city, zone, {_row_number_sql("coalesce(avg_rent_oct25, 0) DESC, city, zone")},
    avg_rent_oct24, avg_rent_oct25
FROM wide
WHERE is_cma_total
"""

RENT_BY_SEGMENT = f"""
WITH {CHANGES}
SELECT city, zone, bedroom_type,
    row_number() OVER (ORDER BY avg_rent_oct25 NULLS LAST, city, bedroom_type, zone) AS position,
    avg_rent_oct25
FROM wide
WHERE is_cma_total AND bedroom_type <> 'Total'
"""

TIGHTNESS_LEADERBOARD = f"""
WITH {FEATURES}
SELECT bedroom_type, city, zone, {_row_number_sql("market_tightness DESC, city, zone")}, market_tightness
FROM features
WHERE is_cma_total AND market_tightness IS NOT NULL
"""

FORECAST_LEADERBOARD = f"""
WITH {FORECASTS}
SELECT bedroom_type, {_row_number_sql("predicted_rent, city, forecast_date, lower_ci, upper_ci")},
    city, forecast_date, round_even(predicted_rent, 0) AS rounded_rent,
    round_even(upper_ci - predicted_rent, 0) AS error_plus,
    round_even(predicted_rent - lower_ci, 0) AS error_minus
FROM served
"""

AFFORDABILITY_EXTREMES = f"""
WITH {OBSERVATIONS},
city_rents AS (
    SELECT bedroom_type, city, {first_reported("avg_rent")} AS avg_rent
    FROM obs
    WHERE is_cma_total AND {IS_CURRENT_PERIOD} AND avg_rent IS NOT NULL
    GROUP BY ALL
),
medians AS (SELECT bedroom_type, median(avg_rent) AS median_rent FROM city_rents GROUP BY ALL)
SELECT bedroom_type, side, position::INT AS position, city, avg_rent, median_rent,
    avg_rent / nullif(median_rent, 0) AS rent_to_median
FROM (
    SELECT *, 'cheapest' AS side, {_row_number_sql("avg_rent, city")} FROM city_rents
    UNION ALL SELECT *, 'dearest', {_row_number_sql("avg_rent DESC, city")} FROM city_rents
)
JOIN medians USING (bedroom_type)
WHERE position <= 10
"""

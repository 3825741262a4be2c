"""DuckDB SQL equivalents of the exact (non-approximate) analysis queries."""

from rentlens.plans.common_sql import (
    CHANGES,
    FEATURES,
    OBSERVATIONS,
    SPACE,
    first_reported,
    market_dynamic,
    strip_whitespace,
)


def _regression_sql(vacancy_col: str) -> str:
    x_varies = f"count(DISTINCT {vacancy_col}) > 1"
    return f"""
    if({x_varies}, regr_slope(avg_rent_yoy_pct, {vacancy_col}), NULL) AS slope,
    if({x_varies}, regr_intercept(avg_rent_yoy_pct, {vacancy_col}), NULL) AS intercept,
    if({x_varies} AND count(DISTINCT avg_rent_yoy_pct) > 1, corr(avg_rent_yoy_pct, {vacancy_col}), NULL)
        AS pearson_r"""


_CITY_POINTS = f"""{FEATURES},
points AS (
    SELECT bedroom_type, city, zone, vacancy_rate_oct25, avg_rent_yoy_pct, rental_universe_oct25,
        market_tightness
    FROM features
    WHERE is_cma_total AND vacancy_rate_oct25 IS NOT NULL AND avg_rent_yoy_pct IS NOT NULL
)"""

VACANCY_GROWTH_CORRELATION = f"""
WITH {_CITY_POINTS}
SELECT n, pearson_r, slope, intercept, pearson_r * pearson_r AS r_squared
FROM (SELECT count(*) AS n, {_regression_sql("vacancy_rate_oct25")} FROM points WHERE bedroom_type = 'Total')
"""

SCATTER_WITH_TREND = f"""
WITH {_CITY_POINTS}
SELECT points.*, intercept + slope * vacancy_rate_oct25 AS fitted_growth
FROM points
JOIN (SELECT bedroom_type, {_regression_sql("vacancy_rate_oct25")} FROM points GROUP BY bedroom_type)
    USING (bedroom_type)
"""

LAGGED_VACANCY_EFFECT = f"""
WITH {CHANGES}
SELECT city, count(*) AS zones, {_regression_sql("vacancy_rate_oct24")}
FROM changes
WHERE NOT is_cma_total AND bedroom_type = 'Total'
    AND vacancy_rate_oct24 IS NOT NULL AND avg_rent_yoy_pct IS NOT NULL
GROUP BY city
"""

PRICE_AND_MIX_EFFECTS = f"""
WITH {CHANGES}
SELECT city, zone, bedroom_type,
    rental_universe_oct24 / sum(rental_universe_oct24) OVER total AS share_oct24,
    rental_universe_oct25 / sum(rental_universe_oct25) OVER total AS share_oct25,
    share_oct24 * avg_rent_yoy_change AS price_effect,
    (share_oct25 - share_oct24) * avg_rent_oct25 AS mix_effect
FROM changes
WHERE is_cma_total AND bedroom_type IN ('Studio', '1 Bedroom', '2 Bedroom', '3 Bedroom +')
    AND avg_rent_yoy_change IS NOT NULL AND rental_universe_oct24 > 0 AND rental_universe_oct25 > 0
WINDOW total AS (PARTITION BY city, zone)
QUALIFY count(*) OVER total = 4
"""

TIGHTNESS_VARIANTS = f"""
WITH {FEATURES}
SELECT city, zone, is_cma_total, bedroom_type, v AS vacancy_position, g AS growth_position,
    ((n + 1 - v) + g) / (2 * n) AS market_tightness,
    ((n + 1 - v) + (n + 1 - g)) / (2 * n) AS documented_tightness
FROM standings
"""

_AREA_KIND = (
    f"(?i){SPACE}(CMA|CA|Census Metropolitan Area|Census Agglomeration){SPACE}*$"
)

ZONE_DIRECTORY = f"""
WITH labels AS (
    SELECT city, zone, count(*) AS observation_rows,
        {strip_whitespace(f"regexp_replace(zone, '{_AREA_KIND}', '')")} AS without_kind,
        {strip_whitespace("regexp_replace(without_kind, '[(][A-Z]{2}[)]$', '')")} AS clean_name
    FROM observations
    GROUP BY city, zone
)
SELECT city, zone, clean_name, clean_name = city AS names_city, observation_rows FROM labels
"""

ZONE_HEATMAP = f"""
WITH {CHANGES},
benchmarks AS (
    SELECT city, bedroom_type, avg_rent_oct25 AS city_rent, vacancy_rate_oct25 AS city_vacancy
    FROM wide
    WHERE is_cma_total AND avg_rent_oct25 IS NOT NULL
    QUALIFY zone = min(zone) OVER (PARTITION BY city, bedroom_type)
)
SELECT city, zone, bedroom_type, avg_rent_oct25, city_rent,
    avg_rent_oct25 / nullif(city_rent, 0) * 100 AS rent_index,
    vacancy_rate_oct25 - city_vacancy AS vacancy_gap,
    rank() OVER (PARTITION BY city, bedroom_type ORDER BY avg_rent_oct25 DESC) AS rent_rank
FROM wide LEFT JOIN benchmarks USING (city, bedroom_type)
WHERE NOT is_cma_total AND avg_rent_oct25 IS NOT NULL
"""

ZONE_MARKET_DYNAMICS = f"""
WITH {CHANGES},
classes AS (
    SELECT city, bedroom_type,
        {market_dynamic("vacancy_rate_yoy_change", "avg_rent_yoy_change")} AS market_dynamic,
        count(*) AS zones,
        count(*) - count(vacancy_rate_yoy_change + avg_rent_yoy_change) AS incomplete_zones,
        sum(coalesce(rental_universe_oct25, 0))::BIGINT AS units
    FROM changes
    WHERE NOT is_cma_total
    GROUP BY ALL
)
SELECT *, units / nullif(sum(units) OVER (PARTITION BY city, bedroom_type), 0) AS unit_share
FROM classes
"""

PROVINCE_ROLLUP = f"""
WITH {OBSERVATIONS},
totals AS (
    SELECT city, survey_date, bedroom_type, {first_reported("rental_universe")} AS weight,
        {first_reported("avg_rent")} AS rent, {first_reported("vacancy_rate")} AS vacancy
    FROM obs
    WHERE is_cma_total
    GROUP BY ALL
)
SELECT if(grouping(province) = 1, 'all', 'province') AS level, province, survey_date, bedroom_type,
    count(*) AS city_count, sum(weight)::BIGINT AS units,
    sum(rent * weight) / sum(weight) FILTER (rent IS NOT NULL) AS avg_rent,
    sum(vacancy * weight) / sum(weight) FILTER (vacancy IS NOT NULL) AS vacancy_rate
FROM totals LEFT JOIN city_provinces USING (city)
WHERE weight > 0
GROUP BY survey_date, bedroom_type, ROLLUP (province)
"""

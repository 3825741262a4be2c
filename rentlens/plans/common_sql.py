"""Common table expressions shared by the DuckDB queries, for the default edition."""


def finite_or_null(column: str) -> str:
    """Build SQL that replaces NaN and infinite values with null, preserving the column name."""
    return f"CASE WHEN isfinite({column}) THEN {column} END AS {column}"


def first_reported(column: str, condition: str = "true") -> str:
    """Build SQL for the non-null value with the lowest ``obs_id`` where ``condition`` holds."""
    return f"arg_min({column}, obs_id) FILTER ({column} IS NOT NULL AND {condition})"


def strip_whitespace(text: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def round_half_up(value: str, scale: int) -> str:
    """Build SQL that rounds a double as a decimal, with ties rounded away from zero."""
    return f"round(({value})::DECIMAL(38, 10), {scale})::DOUBLE"


def market_dynamic(vacancy_change: str, rent_change: str) -> str:
    """Build SQL that classifies a market by the signs of its vacancy and rent changes."""
    return f"""CASE concat(sign({vacancy_change}), ',', sign({rent_change}))
        WHEN '-1,1' THEN 'tightening'
        WHEN '1,1' THEN 'loosening+rising'
        WHEN '-1,-1' THEN 'tightening+falling'
        ELSE 'loosening' END"""


SPACE = r"[\t-\r\x{85}\p{Z}]"

IS_BASE_PERIOD = "survey_date = DATE '2024-10-01'"
IS_CURRENT_PERIOD = "survey_date = DATE '2025-10-01'"

OBSERVATIONS = f"""
obs AS (SELECT * REPLACE ({finite_or_null("vacancy_rate")}, {finite_or_null("avg_rent")}) FROM observations)"""

FORECASTS = f"""
served AS (
    SELECT city, bedroom_type, forecast_date,
        {finite_or_null("predicted_rent")}, {finite_or_null("lower_ci")}, {finite_or_null("upper_ci")}
    FROM prior_forecasts
)"""

FACTS = f"""
vacancies AS (SELECT * REPLACE ({finite_or_null("vacancy_rate")}) FROM vacancy_rates),
rents AS (SELECT * REPLACE ({finite_or_null("avg_rent")}) FROM avg_rents)"""

CHANGES = f"""{OBSERVATIONS},
wide AS (
    SELECT city, zone, is_cma_total, bedroom_type,
        {first_reported("vacancy_rate", IS_BASE_PERIOD)} AS vacancy_rate_oct24,
        {first_reported("vacancy_rate", IS_CURRENT_PERIOD)} AS vacancy_rate_oct25,
        {first_reported("avg_rent", IS_BASE_PERIOD)} AS avg_rent_oct24,
        {first_reported("avg_rent", IS_CURRENT_PERIOD)} AS avg_rent_oct25,
        {first_reported("rental_universe", IS_BASE_PERIOD)} AS rental_universe_oct24,
        {first_reported("rental_universe", IS_CURRENT_PERIOD)} AS rental_universe_oct25
    FROM obs
    GROUP BY ALL
    HAVING count(coalesce(vacancy_rate, avg_rent, rental_universe)) FILTER ({IS_BASE_PERIOD} OR {IS_CURRENT_PERIOD}) > 0
),
changes AS (
    SELECT *,
        vacancy_rate_oct25 - vacancy_rate_oct24 AS vacancy_rate_yoy_change,
        vacancy_rate_yoy_change / nullif(vacancy_rate_oct24, 0) * 100 AS vacancy_rate_yoy_pct,
        avg_rent_oct25 - avg_rent_oct24 AS avg_rent_yoy_change,
        avg_rent_yoy_change / nullif(avg_rent_oct24, 0) * 100 AS avg_rent_yoy_pct,
        rental_universe_oct25 - rental_universe_oct24 AS rental_universe_yoy_change,
        rental_universe_yoy_change / nullif(rental_universe_oct24, 0) * 100
            AS rental_universe_yoy_pct
    FROM wide
)"""

FEATURES = f"""{CHANGES},
standings AS (
    SELECT city, zone, is_cma_total, bedroom_type, count(*) OVER () AS n,
        rank() OVER (ORDER BY vacancy_rate_oct25)
            + (count(*) OVER (PARTITION BY vacancy_rate_oct25) - 1) / 2 AS v,
        rank() OVER (ORDER BY avg_rent_yoy_pct DESC)
            + (count(*) OVER (PARTITION BY avg_rent_yoy_pct) - 1) / 2 AS g
    FROM changes
    WHERE vacancy_rate_oct25 IS NOT NULL AND avg_rent_yoy_pct IS NOT NULL
),
city_ranks AS (
    SELECT city,
        rank() OVER (ORDER BY avg_rent_yoy_pct DESC NULLS LAST) AS rent_growth_rank,
        rank() OVER (ORDER BY vacancy_rate_oct25 NULLS LAST) AS vacancy_rank,
        rank() OVER (ORDER BY rental_universe_yoy_pct DESC NULLS LAST) AS universe_growth_rank
    FROM changes
    WHERE is_cma_total AND bedroom_type = 'Total'
    QUALIFY zone = min(zone) OVER (PARTITION BY city)
),
features AS (
    SELECT changes.*, ((n + 1 - v) + g) / (2 * n) AS market_tightness, city_ranks.* EXCLUDE (city)
    FROM changes
    LEFT JOIN standings USING (city, zone, is_cma_total, bedroom_type)
    LEFT JOIN city_ranks USING (city)
)"""

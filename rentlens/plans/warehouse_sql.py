"""Warehouse load results expressed in DuckDB SQL."""

from rentlens.plans.common_sql import FACTS, FORECASTS, OBSERVATIONS
from rentlens.schemas import WAREHOUSE


def _upsert_dimension_sql(source: str) -> str:
    return f"""
dimension AS (
    SELECT id, name, province, false AS is_new FROM cities
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM cities) + row_number() OVER (ORDER BY city),
        city, province, true
    FROM (SELECT city FROM {source} EXCEPT SELECT name FROM cities)
    LEFT JOIN city_provinces USING (city)
)"""


LOADED = f"""{OBSERVATIONS},
accepted AS (
    SELECT * FROM obs
    WHERE length(city) <= 120 AND length(zone) <= 200 AND length(bedroom_type) <= 20
),{_upsert_dimension_sql("accepted")},
loaded AS (
    SELECT accepted.*, city_id
    FROM accepted JOIN (SELECT name AS city, min(id) AS city_id FROM dimension GROUP BY ALL)
        USING (city)
)"""

LOADED_FACTS = f"""
WITH {LOADED},
named AS (SELECT * FROM loaded JOIN dimension ON id = city_id)
SELECT 'vacancy_rates' AS fact_table, city_id, city, province, zone, is_cma_total, survey_date,
    bedroom_type, vacancy_rate, rental_universe, NULL::DOUBLE AS avg_rent
FROM named
UNION ALL
SELECT 'avg_rents', city_id, city, province, zone, is_cma_total, survey_date,
    bedroom_type, NULL, NULL, avg_rent
FROM named
WHERE avg_rent IS NOT NULL
"""

UPSERTED_CITIES = f"""
WITH {_upsert_dimension_sql("observations WHERE length(city) <= 120")}
SELECT name, id, if(is_new, NULL, id) AS previous_id, province,
    name IN (SELECT city FROM observations) AS in_input
FROM dimension
"""

CITY_CHECKSUMS = f"""
WITH {LOADED}
SELECT name AS city, province, count(obs_id) AS vacancy_facts, count(avg_rent) AS rent_facts,
    count(obs_id) - count(vacancy_rate) AS null_vacancies, count(DISTINCT zone) AS zones,
    sum(rental_universe)::BIGINT AS units_sum, sum(avg_rent) AS rent_sum
FROM dimension LEFT JOIN loaded ON id = city_id
GROUP BY id, name, province
"""

FORECAST_FACTS = f"""
WITH {FORECASTS}
SELECT city_id, served.* EXCLUDE (city)
FROM served JOIN (SELECT name AS city, min(id) AS city_id FROM cities GROUP BY ALL) USING (city)
WHERE length(bedroom_type) <= 20
"""

_COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position,
        column_name IN ('id', 'name', 'city_id') OR column_name LIKE '%date' AS is_required,
        count(*) AS row_count, count(*) - count({column}) AS null_count,
        count(DISTINCT {column}) AS distinct_count
    FROM new_{table}"""
    for table, schema in WAREHOUSE.items()
    for position, column in enumerate(schema.names, start=1)
)

LOADED_COLUMN_PROFILES = f"""
WITH {LOADED},
new_cities AS (FROM dimension),
new_vacancy_rates AS (SELECT obs_id AS id, * FROM loaded),
new_avg_rents AS (FROM new_vacancy_rates WHERE avg_rent IS NOT NULL),
new_forecasts AS (SELECT row_number() OVER () AS id, * FROM ({FORECAST_FACTS}))
{_COLUMN_PROFILES}
"""

RETAINED_LOADS = f"""
WITH {LOADED},
released AS (
    SELECT 2 AS load_number, * FROM accepted
    WHERE published_at < TIMESTAMPTZ '2026-01-15 00:00:00+00'
    UNION ALL SELECT 3, * FROM accepted
),
stored AS (
    SELECT load_number, 'cities' AS table_name, NULL::DOUBLE AS figure
    FROM (
        SELECT unnest([2, 3]) AS load_number, name FROM cities
        UNION ALL
        SELECT DISTINCT load_number, city FROM released WHERE city NOT IN (SELECT name FROM cities)
    )
    UNION ALL SELECT load_number, 'vacancy_rates', vacancy_rate FROM released
    UNION ALL SELECT load_number, 'avg_rents', avg_rent FROM released WHERE avg_rent IS NOT NULL
    UNION ALL SELECT unnest([2, 3]), 'forecasts', predicted_rent FROM ({FORECAST_FACTS})
)
SELECT load_number, table_name, count(stored.table_name) AS row_count, sum(figure) AS value_sum
FROM (
    SELECT *, unnest(['cities', 'vacancy_rates', 'avg_rents', 'forecasts']) AS table_name
    FROM (SELECT unnest([2, 3]) AS load_number)
)
LEFT JOIN stored USING (load_number, table_name)
GROUP BY ALL
"""

RELOAD_DIFFERENCES = f"""
WITH {OBSERVATIONS}, {FACTS},
stored AS (
    SELECT name AS city, zone, survey_date, bedroom_type, metric, max(figure) AS stored_value
    FROM (
        UNPIVOT (FROM vacancies UNION ALL BY NAME FROM rents)
        ON vacancy_rate, rental_universe, avg_rent INTO NAME metric VALUE figure
    )
    JOIN cities ON cities.id = city_id
    WHERE zone IS NOT NULL AND bedroom_type IS NOT NULL
    GROUP BY ALL
),
incoming AS (
    SELECT city, zone, survey_date, bedroom_type, metric, max(figure) AS incoming_value
    FROM (UNPIVOT obs ON vacancy_rate, rental_universe, avg_rent INTO NAME metric VALUE figure)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN stored_value IS NULL THEN 'added' WHEN incoming_value IS NULL THEN 'removed'
        ELSE 'changed' END AS change
FROM stored FULL JOIN incoming USING (city, zone, survey_date, bedroom_type, metric)
WHERE stored_value IS DISTINCT FROM incoming_value
"""

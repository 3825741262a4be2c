"""DuckDB SQL equivalents of the feature queries."""

from rentlens.plans.common_sql import (
    IS_BASE_PERIOD,
    CHANGES,
    IS_CURRENT_PERIOD,
    FEATURES,
    first_reported,
)

FEATURE_TABLE = f"WITH {FEATURES} SELECT * FROM features"

YEARLY_CHANGES = f"WITH {CHANGES} SELECT * FROM changes"

CITY_RANKS = f"WITH {FEATURES} SELECT * FROM city_ranks"

FEATURES_AFTER_LATE_RELEASES = f"""
WITH {FEATURES},
early AS (
    SELECT city, zone, is_cma_total, bedroom_type, [
        {first_reported("vacancy_rate", IS_BASE_PERIOD)}, {first_reported("vacancy_rate", IS_CURRENT_PERIOD)},
        {first_reported("avg_rent", IS_BASE_PERIOD)}, {first_reported("avg_rent", IS_CURRENT_PERIOD)},
        {first_reported("rental_universe", IS_BASE_PERIOD)}, {first_reported("rental_universe", IS_CURRENT_PERIOD)}
    ] AS figures
    FROM obs
    WHERE published_at < TIMESTAMPTZ '2026-01-15 00:00:00+00'
    GROUP BY ALL
)
SELECT features.*,
    CASE
        WHEN coalesce(list_count(figures), 0) = 0 THEN 'inserted'
        WHEN figures IS NOT DISTINCT FROM [
            vacancy_rate_oct24, vacancy_rate_oct25, avg_rent_oct24, avg_rent_oct25,
            rental_universe_oct24, rental_universe_oct25
        ] THEN 'kept'
        ELSE 'updated'
    END AS change
FROM features LEFT JOIN early USING (city, zone, is_cma_total, bedroom_type)
"""

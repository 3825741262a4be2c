"""Data quality checks in DuckDB SQL."""

from rentlens.plans.common_sql import (
    IS_BASE_PERIOD,
    CHANGES,
    IS_CURRENT_PERIOD,
    FEATURES,
    FORECASTS,
    OBSERVATIONS,
    first_reported,
    strip_whitespace,
)
from rentlens.plans.warehouse_sql import LOADED

TABLE_COUNTS = f"""
WITH {CHANGES}
SELECT 'observations' AS dataset, count(*) AS row_count, count(DISTINCT city) AS city_count FROM obs
UNION ALL SELECT 'features', count(*), count(DISTINCT city) FROM wide
UNION ALL SELECT 'forecasts', count(*), count(DISTINCT city) FROM prior_forecasts
"""

DUPLICATE_TOTALS = f"""
WITH {CHANGES}
SELECT dataset, city, survey_date, bedroom_type,
    count(*) AS row_count, count(DISTINCT zone) AS zone_count
FROM (
    SELECT 'observations' AS dataset, * FROM obs
    UNION ALL BY NAME SELECT 'features' AS dataset, * FROM wide
)
WHERE is_cma_total
GROUP BY ALL
HAVING count(*) > 1
"""


def _range_check_sql(
    name: str, column: str, source: str, min_value: int, max_value: int
) -> str:
    return f"""
    SELECT '{name}' AS check_name, count({column}) AS checked,
        count(*) FILTER ({column} < {min_value}) AS too_low,
        count(*) FILTER ({column} > {max_value}) AS too_high,
        min({column}) AS lowest, max({column}) AS highest, too_low + too_high = 0 AS passed
    FROM {source}"""


OUT_OF_RANGE = f"""
WITH {FEATURES}
{_range_check_sql("city_vacancy", "vacancy_rate", "obs WHERE is_cma_total", 0, 25)}
UNION ALL {_range_check_sql("city_rent", "avg_rent", "obs WHERE is_cma_total", 500, 5000)}
UNION ALL {_range_check_sql("tightness", "market_tightness", "features", 0, 1)}
"""

COMPLETENESS = f"""
WITH {FEATURES},
missing AS (
    SELECT count(*) - count(COLUMNS([
        'avg_rent_oct24', 'avg_rent_oct25', 'avg_rent_yoy_pct', 'vacancy_rate_oct25',
        'rent_growth_rank', 'vacancy_rank'
    ]))
    FROM features
    WHERE is_cma_total AND bedroom_type = 'Total'
),
checks (check_name, observed, expected) AS (
    SELECT 'cities', count(DISTINCT city), (SELECT count(*) FROM city_provinces) FROM obs
    UNION ALL SELECT 'survey_dates', count(DISTINCT survey_date), 2 FROM obs
    UNION ALL SELECT 'any_metric', sign(count(coalesce(vacancy_rate, avg_rent, rental_universe))), 1
        FROM obs
    UNION ALL SELECT 'feature_rows', count(*), (SELECT count(*) // 2 FROM obs) FROM features
    UNION ALL SELECT 'null_' || name, value, 0 FROM (UNPIVOT missing ON COLUMNS(*))
)
SELECT *, observed = expected AS passed FROM checks
"""

INVALID_FORECASTS = f"""
WITH {FORECASTS}
SELECT forecast_date, bedroom_type, count(*) AS row_count, count(DISTINCT city) AS city_count,
    count(*) - count(predicted_rent + lower_ci + upper_ci) AS incomplete,
    count(*) FILTER (predicted_rent <= 0) AS not_positive,
    count(*) FILTER (predicted_rent < lower_ci) AS below_lower,
    count(*) FILTER (predicted_rent > upper_ci) AS above_upper,
    count(*) FILTER (upper_ci <= lower_ci) AS bad_width,
    incomplete + not_positive + below_lower + above_upper + bad_width = 0 AS passed
FROM served
GROUP BY forecast_date, bedroom_type
"""


def _rule_sql(dataset: str, rule: str, violation_expr: str, source: str) -> str:
    return f"""
    SELECT '{dataset}', '{rule}', count(is_faulty), count(*) FILTER (is_faulty)
    FROM (SELECT {violation_expr} AS is_faulty FROM {source})"""


def _audit_sql(
    dataset: str,
    table: str,
    metric_columns: str,
    reference_table: str,
    **rules: tuple[str, str],
) -> str:
    rules["no_figures"] = (f"count(coalesce({metric_columns})) = 0", table)
    rules["lost_cities"] = (
        f"city NOT IN (SELECT city FROM {table} WHERE city IS NOT NULL)",
        f"(SELECT DISTINCT city FROM {reference_table} WHERE city IS NOT NULL)",
    )
    return " UNION ALL ".join(
        _rule_sql(dataset, rule, *rule_args) for rule, rule_args in rules.items()
    )


def _observation_audit_sql(table: str, reference_table: str) -> str:
    totals = f"{table} WHERE is_cma_total"
    return _audit_sql(
        "observations",
        table,
        "vacancy_rate, avg_rent, rental_universe",
        reference_table,
        missing_period=(
            f"count(DISTINCT survey_date) FILTER ({IS_BASE_PERIOD} OR {IS_CURRENT_PERIOD}) < 2",
            f"{table} GROUP BY city",
        ),
        vacancy_range=("vacancy_rate NOT BETWEEN 0 AND 25", totals),
        rent_range=("avg_rent NOT BETWEEN 500 AND 5000", totals),
        repeated_totals=(
            "count(*) > 1",
            f"{totals} GROUP BY city, survey_date, bedroom_type",
        ),
    )


_OBSERVATION_AUDIT = _observation_audit_sql("obs", "city_provinces")

_FEATURE_AUDIT = _audit_sql(
    "features",
    "features",
    """vacancy_rate_oct24, vacancy_rate_oct25, avg_rent_oct24, avg_rent_oct25,
        rental_universe_oct24, rental_universe_oct25""",
    "obs",
    tightness_range=("market_tightness NOT BETWEEN 0 AND 1", "features"),
    missing_headline=(
        """count(avg_rent_yoy_pct + vacancy_rate_oct25 + rent_growth_rank + vacancy_rank)
            FILTER (is_cma_total AND bedroom_type = 'Total') = 0""",
        "features GROUP BY city",
    ),
    repeated_totals=(
        "count(*) > 1",
        "features WHERE is_cma_total GROUP BY city, bedroom_type",
    ),
)

_FORECAST_AUDIT = _audit_sql(
    "forecasts",
    "served",
    "predicted_rent",
    "obs",
    incomplete_forecast=("predicted_rent + lower_ci + upper_ci IS NULL", "served"),
    rent_not_positive=("predicted_rent <= 0", "served"),
    broken_interval=(
        "predicted_rent < lower_ci OR predicted_rent > upper_ci OR upper_ci <= lower_ci",
        "served WHERE predicted_rent + lower_ci + upper_ci IS NOT NULL",
    ),
)

RELEASE_AUDIT = f"""
WITH {FEATURES}, {FORECASTS},
findings (dataset, rule, checked, faults) AS (
    {_OBSERVATION_AUDIT} UNION ALL {_FEATURE_AUDIT} UNION ALL {_FORECAST_AUDIT}
)
SELECT *, faults / greatest(checked, 1) AS fault_share, fault_share <= 0.05 AS passed FROM findings
"""

LOAD_AUDIT = f"""
WITH {LOADED},
reported AS (
    SELECT name AS city FROM cities
    WHERE id IN (SELECT city_id FROM vacancy_rates) OR id IN (SELECT city_id FROM avg_rents)
),
findings (dataset, rule, checked, faults) AS ({_observation_audit_sql("accepted", "reported")})
SELECT rule, checked, faults, faults / greatest(checked, 1) AS fault_share,
    fault_share <= 0.05 AS passed
FROM findings
"""


def _integrity_check_sql(table: str, other_table: str, metric_column: str) -> str:
    join_key = "city_id, survey_date, bedroom_type, zone"
    non_null_key_rows = (
        f"(FROM {table} WHERE zone IS NOT NULL AND bedroom_type IS NOT NULL)"
    )
    return f"""
    SELECT '{table}' AS fact_table, count(*) AS row_count,
        count(*) FILTER (city_id NOT IN (SELECT id FROM cities)) AS orphans,
        count(*) FILTER (zone IS NULL OR bedroom_type IS NULL) AS null_keys,
        count(*) FILTER (length(zone) > 200 OR length(bedroom_type) > 20) AS overlong,
        (SELECT count(*) - count(DISTINCT ({join_key})) FROM {non_null_key_rows}) AS surplus,
        (SELECT count(*) FROM {non_null_key_rows} ANTI JOIN {other_table} USING ({join_key})) AS unpaired,
        count(*) FILTER (isnan({metric_column})) AS nan_values
    FROM {table}"""


FACT_INTEGRITY = f"""
{_integrity_check_sql("vacancy_rates", "avg_rents", "vacancy_rate")}
UNION ALL {_integrity_check_sql("avg_rents", "vacancy_rates", "avg_rent")}
"""

RECONCILED_TOTALS = f"""
WITH {OBSERVATIONS},
figures AS (
    SELECT city, zone, is_cma_total, survey_date, bedroom_type,
        {first_reported("rental_universe")} AS units, {first_reported("avg_rent")} AS rent
    FROM obs
    GROUP BY ALL
)
SELECT city, total.zone, survey_date, bedroom_type, count(part.zone) AS zones,
    total.units AS published_units, sum(part.units)::BIGINT AS zone_units,
    published_units - zone_units AS units_gap, total.rent AS published_rent,
    sum(part.rent * part.units) FILTER (part.units > 0)
        / sum(part.units) FILTER (part.units > 0 AND part.rent IS NOT NULL) AS zone_rent,
    published_rent / nullif(zone_rent, 0) AS rent_ratio
FROM (FROM figures WHERE is_cma_total) total
LEFT JOIN (FROM figures WHERE NOT is_cma_total) part USING (city, survey_date, bedroom_type)
GROUP BY city, total.zone, survey_date, bedroom_type, total.units, total.rent
"""

SUPPRESSION_PROFILE = f"""
WITH {OBSERVATIONS},
figures AS (
    SELECT is_cma_total, survey_date, bedroom_type, unnest(['vacancy_rate', 'avg_rent']) AS metric,
        unnest([vacancy_rate, avg_rent]) AS figure, unnest([vacancy_quality, rent_quality]) AS flag
    FROM obs
),
grades AS (
    SELECT metric, is_cma_total, survey_date, bedroom_type,
        CASE WHEN figure IS NULL THEN 'suppressed' WHEN mark IN ('a', 'b', 'c', 'd') THEN mark
            ELSE 'ungraded' END AS grade,
        count(*) AS row_count
    FROM (SELECT *, lower({strip_whitespace("flag")}) AS mark FROM figures)
    GROUP BY ALL
)
SELECT *, row_count / sum(row_count)
    OVER (PARTITION BY metric, is_cma_total, survey_date, bedroom_type) AS share
FROM grades
"""

REVISED_FIGURES = f"""
WITH {OBSERVATIONS},
figures AS (
    SELECT city, zone, is_cma_total, bedroom_type, survey_date, count(*) AS versions, metric,
        {first_reported("figure")} AS first_value,
        last(figure ORDER BY published_at, obs_id) AS latest_value
    FROM obs UNPIVOT INCLUDE NULLS (figure FOR metric IN (vacancy_rate, avg_rent, rental_universe))
    GROUP BY ALL
)
SELECT *, if(latest_value IS NULL, 'withdrawn', 'revised') AS change
FROM figures
WHERE first_value IS DISTINCT FROM latest_value
"""

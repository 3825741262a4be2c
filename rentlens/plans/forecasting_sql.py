"""DuckDB SQL equivalents of the model input and backtest queries."""

from rentlens.plans.common_sql import CHANGES, FORECASTS, OBSERVATIONS, first_reported


def _model_rows_sql(period: str, *targets: str) -> str:
    columns = [
        f"vacancy_rate_{period}",
        f"log_universe_{period}",
        f"avg_rent_{period}",
        *targets,
    ]
    return f"""
WITH {CHANGES},
markets AS (
    SELECT *, (dense_rank() OVER (ORDER BY bedroom_type) - 1)::INT AS bedroom_type_enc,
        ln(1 + if(rental_universe_{period} < 0, NULL, rental_universe_{period}))
            AS log_universe_{period}
    FROM wide
    WHERE is_cma_total AND bedroom_type IN ('Studio', '1 Bedroom', '2 Bedroom', '3 Bedroom +')
)
SELECT city, zone, bedroom_type, bedroom_type_enc, {", ".join(columns)}
FROM markets
WHERE {" + ".join(columns)} IS NOT NULL
"""


TRAINING_ROWS = _model_rows_sql("oct24", "avg_rent_oct25")

SCORING_ROWS = _model_rows_sql("oct25")

BACKTEST = f"""
WITH {OBSERVATIONS}, {FORECASTS},
actuals AS (
    SELECT city, bedroom_type, survey_date AS forecast_date, {first_reported("avg_rent")} AS actual
    FROM obs
    WHERE is_cma_total
    GROUP BY ALL
),
errors AS (
    SELECT *, actual - predicted_rent AS residual
    FROM served JOIN actuals USING (city, bedroom_type, forecast_date)
    WHERE residual IS NOT NULL
),
scores AS (
    SELECT if(grouping(city) = 1, 'all', 'city') AS scope, city, count(*) AS n,
        avg(residual) AS bias, avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse,
        count(*) FILTER (actual BETWEEN lower_ci AND upper_ci) AS covered
    FROM errors
    GROUP BY ROLLUP (city)
)
SELECT *, if(
    scope = 'city', row_number() OVER (PARTITION BY scope ORDER BY round(mae, 6) DESC, city), NULL
) AS position
FROM scores
"""

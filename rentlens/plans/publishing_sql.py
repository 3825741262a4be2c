"""DuckDB SQL equivalents of the publishing queries."""

from rentlens import schemas
from rentlens.plans.common_sql import FEATURES, FORECASTS, round_half_up
from rentlens.sources.json_records import DECIMAL_PLACES

_FEATURE_COLUMNS, _FORECAST_COLUMNS = (
    ", ".join(
        (
            f"{round_half_up(column.name, DECIMAL_PLACES)} AS {column.name}"
            if column.dataType.typeName() == "double"
            else column.name
        )
        for column in schema
    )
    for schema in (schemas.features(), schemas.FORECASTS)
)

PUBLISHED_FEATURES = (
    f"WITH {FEATURES} SELECT {_FEATURE_COLUMNS} FROM features WHERE is_cma_total"
)

PUBLISHED_FORECASTS = f"WITH {FORECASTS} SELECT {_FORECAST_COLUMNS} FROM served"

"""Explicit schemas for all stored tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rentlens.domain import DEFAULT_EDITION, METRICS, RENT, Edition

_TEXT = StringType()
_FLAG = BooleanType()
_DATE = DateType()
_LONG = LongType()
_DOUBLE = DoubleType()
_INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


WORKBOOKS = _build_schema(path=_TEXT, modified_at=_INSTANT, content=BinaryType())

SHEET_ROWS = _build_schema(
    path=_TEXT,
    sheet=_TEXT,
    row_idx=IntegerType(),
    first_is_text=_FLAG,
    cells=ArrayType(_TEXT),
)

# ``obs_id`` is unique. Among rows that report the same data point, the lowest id is the earliest.
OBSERVATIONS = _build_schema(
    obs_id=_LONG,
    city=_TEXT,
    zone=_TEXT,
    is_cma_total=_FLAG,
    survey_date=_DATE,
    bedroom_type=_TEXT,
    vacancy_rate=_DOUBLE,
    vacancy_quality=_TEXT,
    avg_rent=_DOUBLE,
    rent_quality=_TEXT,
    rental_universe=_LONG,
    published_at=_INSTANT,
)

# Columns sourced from the workbook, excluding ingestion metadata (arrival order and time).
PUBLISHED_COLUMNS = [
    name for name in OBSERVATIONS.names if name not in ("obs_id", "published_at")
]

# Ingest also records each observation's source file.
INGESTED_OBSERVATIONS = StructType([*OBSERVATIONS, StructField("path", _TEXT)])

REJECTED_FILES = _build_schema(path=_TEXT, status=_TEXT, sheet=_TEXT, detail=_TEXT)

CITY_PROVINCES = _build_schema(city=_TEXT, province=_TEXT)

DASHBOARD_FILTERS = _build_schema(
    filter_id=_LONG, bedroom_type=_TEXT, city_names=ArrayType(_TEXT)
)

_FORECAST_FIELDS = {
    "bedroom_type": _TEXT,
    "forecast_date": _DATE,
    "predicted_rent": _DOUBLE,
    "lower_ci": _DOUBLE,
    "upper_ci": _DOUBLE,
}
FORECASTS = _build_schema(city=_TEXT, **_FORECAST_FIELDS)

# Model output includes the total's zone label, since a city can publish more than one total.
MODEL_FORECASTS = _build_schema(city=_TEXT, zone=_TEXT, **_FORECAST_FIELDS)

# Artifacts saved with a model: its training cities and its predictions for held-out cities.
TRAINING_CITIES = _build_schema(city=_TEXT)
HOLDOUT_PREDICTIONS = _build_schema(
    city=_TEXT,
    zone=_TEXT,
    bedroom_type=_TEXT,
    fold=IntegerType(),
    actual=_DOUBLE,
    predicted=_DOUBLE,
    residual=_DOUBLE,
)

_FACT_FIELDS = {
    "id": _LONG,
    "city_id": _LONG,
    "zone": _TEXT,
    "is_cma_total": _FLAG,
    "survey_date": _DATE,
    "bedroom_type": _TEXT,
}
WAREHOUSE = {
    "cities": _build_schema(id=_LONG, name=_TEXT, province=_TEXT),
    "vacancy_rates": _build_schema(
        **_FACT_FIELDS, vacancy_rate=_DOUBLE, rental_universe=_LONG
    ),
    "avg_rents": _build_schema(**_FACT_FIELDS, avg_rent=_DOUBLE),
    "forecasts": _build_schema(id=_LONG, city_id=_LONG, **_FORECAST_FIELDS),
}
FACT_TABLES = ("vacancy_rates", "avg_rents")
STAR_TABLES = ("cities", *FACT_TABLES)

# Warehouse column constraints: maximum length in characters, NOT NULL and UNIQUE.
MAX_TEXT_LENGTHS = {"name": 120, "province": 2, "zone": 200, "bedroom_type": 20}
REQUIRED_COLUMNS = ("id", "name", "city_id", "survey_date", "forecast_date")
UNIQUE_COLUMNS = ("id", "name")

# Join key that matches vacancy and rent facts for the same market and date.
FACT_KEY = ("city_id", "survey_date", "bedroom_type", "zone")


def features(edition: Edition = DEFAULT_EDITION) -> StructType:
    """Return the 20-column feature table schema, with period column names from the edition."""
    columns = {
        "city": _TEXT,
        "zone": _TEXT,
        "is_cma_total": _FLAG,
        "bedroom_type": _TEXT,
    }
    for metric in METRICS:
        for period in edition.periods:
            columns[period.column(metric)] = OBSERVATIONS[metric].dataType
    for metric in METRICS:
        columns[f"{metric}_yoy_change"] = OBSERVATIONS[metric].dataType
        columns[f"{metric}_yoy_pct"] = _DOUBLE
    return _build_schema(
        **columns,
        market_tightness=_DOUBLE,
        rent_growth_rank=_LONG,
        vacancy_rank=_LONG,
        universe_growth_rank=_LONG,
    )


def zone_forecasts(edition: Edition = DEFAULT_EDITION) -> StructType:
    return _build_schema(
        city=_TEXT,
        zone=_TEXT,
        bedroom_type=_TEXT,
        forecast_date=_DATE,
        **{edition.current.column(RENT): _DOUBLE},
        predicted_rent=_DOUBLE,
    )

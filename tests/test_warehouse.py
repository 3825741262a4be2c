"""Tests for star schema loads and reports on Parquet and an embedded database."""

import math
from pathlib import Path

import pytest

from rentlens import schemas
from rentlens.sources import files
from rentlens.sources.tables import create_literal_df, read_provinces
from rentlens.sources.warehouse import ParquetWarehouse
from tests.support import observations, collect_sorted_rows

CITIES = [(3, "Belor", "VX"), (7, "Calgary ", None)]
OBSERVATION_OVERRIDES = [
    {"avg_rent": 1000.0, "vacancy_rate": 2.0, "rental_universe": 3_000_000_000},
    {"avg_rent": 1000.0, "vacancy_rate": 2.0, "rental_universe": 3_000_000_000},
    {
        "city": "Île Vey",
        "zone": "🏠" * 200,
        "avg_rent": math.nan,
        "vacancy_rate": math.nan,
    },
    {"city": "Calgary", "avg_rent": 1500.0},
    {"city": "Never stored", "zone": "Z" * 201, "avg_rent": 1.0},
]


def cities(spark, rows=CITIES):
    return create_literal_df(spark, rows, schemas.WAREHOUSE["cities"])


def collect_warehouse_tables(warehouse):
    return {
        table: collect_sorted_rows(warehouse.read(table)) for table in schemas.WAREHOUSE
    }


@pytest.fixture
def parquet(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["parquet", "database"])
def warehouse(spark, request):
    seeded_warehouse = request.getfixturevalue(request.param)
    seeded_warehouse.create_tables()
    seeded_warehouse.append("cities", cities(spark))
    return seeded_warehouse


def test_built_in_provinces(spark):
    provinces = dict(read_provinces(spark).collect())
    assert len(provinces) == 18 and len(set(provinces.values())) == 7
    assert (provinces["Victoria"], provinces["Gatineau"], provinces["Ottawa"]) == (
        "BC",
        "QC",
        "ON",
    )

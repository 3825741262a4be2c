"""Helpers to find the sample tables, build small inputs and compare results."""

import math
import os
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rentlens import schemas
from rentlens.sources.tables import clean_observations, create_literal_df

OCT23, OCT24, OCT25, OCT26 = (date(year, 10, 1) for year in range(2023, 2027))

# Lower the AQE thresholds so that a partition of a few kilobytes triggers skew join handling.
AGGRESSIVE_SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}

_OBSERVATION_DEFAULTS = {
    "city": "Belor",
    "is_cma_total": True,
    "survey_date": OCT25,
    "bedroom_type": "Total",
    "published_at": datetime(2025, 12, 1, tzinfo=timezone.utc),
}


def sample_dir(scale: str) -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {scale}"
        )
    return os.path.join(data_dir, scale)


def make_observation_rows(*overrides: dict) -> list[tuple]:
    """Build observation rows with sequential IDs by overriding a default Belor headline row."""
    rows = []
    for obs_id, override in enumerate(overrides, start=1):
        row = {**_OBSERVATION_DEFAULTS, "obs_id": obs_id, **override}
        row.setdefault("zone", f"{row['city']} CMA")
        assert set(row) <= set(schemas.OBSERVATIONS.names)
        rows.append(tuple(row.get(name) for name in schemas.OBSERVATIONS.names))
    return rows


def observations(spark, *overrides: dict):
    raw_df = create_literal_df(
        spark, make_observation_rows(*overrides), schemas.OBSERVATIONS
    )
    return clean_observations(raw_df)


def make_market(
    city, vacancy=(None, None), rent=(None, None), units=(None, None), **extra_fields
):
    """Build two observations for one market from (previous year, current year) pairs."""
    return [
        dict(
            extra_fields,
            city=city,
            survey_date=survey_date,
            vacancy_rate=v,
            avg_rent=r,
            rental_universe=u,
        )
        for survey_date, v, r, u in zip(
            (OCT24, OCT25), vacancy, rent, units, strict=True
        )
    ]


def write_parquet(path, rows, schema) -> str:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "**/*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(source)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order: floats within the tolerance, other values exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, sql: str, data_dir: str):
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected

"""End-to-end tests for the CLI jobs, using synthetic workbooks."""

import json
import re
from pathlib import Path

import pytest

from rentlens.cli import main, get_named_queries
from rentlens.domain import BEDROOM_TYPES
from rentlens.plans import refresh, reports_sql, warehouse_sql
from rentlens.plans.dashboard import dashboard_page
from rentlens.plans.features_sql import FEATURE_TABLE
from rentlens.plans.forecasting_sql import SCORING_ROWS
from rentlens.plans.gates import DataQualityError
from rentlens.plans.ingest import run_ingest
from rentlens.sources.tables import DataFolder
from rentlens.sources.warehouse import ParquetWarehouse
from rentlens.streaming.observations import PeriodChanges
from tests.support import assert_matches_sql, collect_sorted_rows, sample_dir
from tests.workbook_builder import build_city_sheets, write_delivery, build_workbook

RENTS = {"halifax": (1000, 1070), "montreal": (900, 990), "toronto": (1800, 1836)}


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    files = {}
    for city, rents in RENTS.items():
        metrics = ((2.0, 1.5), rents, (100, 105))
        sheets = build_city_sheets(
            {"Centre": metrics, f"{city} CMA": metrics}, BEDROOM_TYPES
        )
        files[f"rmr-{city}-2025-en.xlsx"] = build_workbook(sheets)
    return write_delivery(tmp_path_factory.mktemp("delivery"), files)


@pytest.fixture(scope="module")
def output(spark, delivery, tmp_path_factory):
    folder = DataFolder(spark, str(tmp_path_factory.mktemp("output")))
    run("refresh", delivery, folder.root)
    return folder


def get_refresh_summary(output):
    return refresh.refresh_summary(output, ParquetWarehouse(output.spark, output.root))


def test_refresh_writes_all_tables(output):
    assert collect_sorted_rows(get_refresh_summary(output).drop("max_tightness")) == [
        ("Halifax", "NS", 20, 10, 20, 20, 4, 2),
        ("Montreal", "QC", 20, 10, 20, 20, 4, 1),
        ("Toronto", "ON", 20, 10, 20, 20, 4, 3),
    ]
    errors_df = output.spark.read.parquet(output.path("validation_errors"))
    assert collect_sorted_rows(errors_df.filter("position = 1"), "city") == [
        ("Toronto",)
    ]


def test_refresh_resumes_without_rerunning_earlier_stages(output):
    before = collect_sorted_rows(get_refresh_summary(output))
    run("refresh", "no-such-delivery", output.root, "--start-at", "load")
    assert collect_sorted_rows(get_refresh_summary(output)) == before


def test_query_runs_on_refresh_output(spark, output, tmp_path):
    run("query", "table_counts", output.root, "--output", tmp_path / "counts")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "counts"))) == [
        ("features", 30, 3),
        ("forecasts", 12, 3),
        ("observations", 60, 3),
    ]


def test_warehouse_supports_sql_and_expires_old_loads(spark, output, tmp_path, capsys):
    for _ in range(2):
        run(
            "load",
            output.path("observations"),
            tmp_path / "refused",
            "--warehouse",
            tmp_path,
        )
    run("expire", tmp_path, "--keep", 1)
    run("history", tmp_path)
    assert re.findall(r"(\d) *\|avg_rents *\|(\d+)", capsys.readouterr().out) == [
        ("2", "60")
    ]
    highest_rent_city_sql = "SELECT max_by(name, avg_rent) FROM avg_rents JOIN cities ON city_id = cities.id"
    try:
        run("sql", tmp_path, highest_rent_city_sql)
    finally:
        spark.catalog.setCurrentDatabase("default")
    assert "|Toronto" in capsys.readouterr().out


def test_saved_model_reproduces_refresh_forecasts(spark, output, tmp_path):
    run(
        "score",
        output.path("features"),
        f"{output.root}/rent_model",
        tmp_path / "again",
    )
    expected_df = spark.read.parquet(output.path("city_forecasts"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "again")), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_audit_blocks_publishing_forecasts_with_missing_city(spark, output, tmp_path):
    subset_path = str(tmp_path / "fewer")
    serving_path = output.path("city_forecasts")
    spark.read.parquet(output.path("features")).filter(
        "city != 'Halifax'"
    ).write.parquet(subset_path)
    with pytest.raises(DataQualityError, match="lost_cities, 1 of 3"):
        run(
            "score",
            subset_path,
            f"{output.root}/rent_model",
            serving_path,
            "--audit",
            "1,lost_cities=0",
        )
    assert spark.read.parquet(serving_path).count() == 12


def test_dashboard_shows_only_selected_cities(spark, output):
    paths = output.path("features"), output.path("city_forecasts")
    page = dashboard_page(spark, *paths, cities=["Halifax", "Toronto", "Nowhere"])
    assert collect_sorted_rows(
        page["headlines"], "markets", "top_growth_city", "bottom_growth_city"
    ) == [(2, "Halifax", "Toronto")]
    assert collect_sorted_rows(page["growth"], "position", "label") == [
        (1, "7.0%"),
        (2, "2.0%"),
    ]
    assert collect_sorted_rows(page["markets"], "rent_growth_rank") == [(2,), (3,)]
    assert (
        collect_sorted_rows(page["forecasts"], "bedroom_type") == [("1 Bedroom",)] * 2
    )


def test_dashboard_handles_empty_selection_and_missing_forecasts(spark, output):
    page = dashboard_page(
        spark, output.path("features"), output.path("absent"), cities=[]
    )
    assert all(df.isEmpty() for df in page.values())


def test_published_records_include_all_fields(output, tmp_path):
    run("publish", output.path("features"), output.path("city_forecasts"), tmp_path)
    features, forecasts = (
        [
            json.loads(line)
            for part_file in (tmp_path / name / "bedroom=Studio").glob("*.json")
            for line in part_file.read_text().splitlines()
        ]
        for name in ("features", "forecasts")
    )
    assert [len(record) for record in features] == [20] * 3
    assert [record["forecast_date"] for record in forecasts] == ["2026-10-01"] * 3


def test_stream_command_processes_available_data(spark, output, tmp_path):
    run("stream", "changes", output.path("observations"), tmp_path)
    assert PeriodChanges(spark, str(tmp_path)).read().count() == 30


def test_all_named_queries_have_docstrings():
    assert all(query.__doc__ for query in get_named_queries().values())


@pytest.fixture(scope="module")
def ingested_samples(spark, tmp_path_factory):
    """Return a folder with observations from the sample workbooks and the sample lookup tables."""
    folder = tmp_path_factory.mktemp("ingested")
    samples_dir = Path(sample_dir("sf0.01"))
    run_ingest(spark, str(samples_dir / "workbooks.parquet"), str(folder))
    for name in ("cities.parquet", "city_provinces.parquet"):
        (folder / name).write_bytes((samples_dir / name).read_bytes())
    return str(folder)


def test_full_refresh_matches_reference_sql(spark, ingested_samples):
    expected_sql = f"""
        SELECT city, province, observation_rows, coalesce(feature_rows, 0) AS feature_rows,
            vacancy_facts, rent_facts, coalesce(forecast_rows, 0) AS forecast_rows,
            rent_growth_rank, max_tightness
        FROM (SELECT city, count(*) AS observation_rows FROM observations GROUP BY city)
        LEFT JOIN (
            SELECT city, count(*) AS feature_rows, max(rent_growth_rank) AS rent_growth_rank,
                max(market_tightness) AS max_tightness
            FROM ({FEATURE_TABLE}) GROUP BY city
        ) USING (city)
        LEFT JOIN ({warehouse_sql.CITY_CHECKSUMS}) USING (city)
        LEFT JOIN (SELECT city, count(*) AS forecast_rows FROM ({SCORING_ROWS}) GROUP BY city)
            USING (city)
    """
    summary_df = refresh.full_refresh(spark, sample_dir("sf0.01"))
    assert_matches_sql(summary_df, expected_sql, ingested_samples)


def test_city_rankings_from_workbooks_match_reference_sql(spark, ingested_samples):
    expected_sql = f"""
        WITH stored AS (SELECT *, 0 AS id FROM ({warehouse_sql.LOADED_FACTS}))
        FROM (
            WITH cities AS (SELECT DISTINCT city_id AS id, city AS name, province FROM stored),
            vacancy_rates AS (SELECT * EXCLUDE (avg_rent, city, province) FROM stored
                WHERE fact_table = 'vacancy_rates'),
            avg_rents AS (SELECT * EXCLUDE (vacancy_rate, rental_universe, city, province)
                FROM stored WHERE fact_table = 'avg_rents')
            FROM ({reports_sql.CITY_RANKINGS})
        )
    """
    rankings_df = refresh.workbooks_to_city_rankings(spark, sample_dir("sf0.01"))
    assert_matches_sql(rankings_df, expected_sql, ingested_samples)

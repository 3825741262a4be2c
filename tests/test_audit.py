"""Tests that jobs publish only data that passes its audit. Workbooks and values are synthetic."""

import os

import pytest

from rentlens import schemas
from rentlens.cli import main
from rentlens.domain import DEFAULT_EDITION
from rentlens.operators.audit import Tolerance, audit_forecasts, audit_observations
from rentlens.plans.gates import DataQualityError, audited
from rentlens.sources.tables import create_literal_df, write_table
from rentlens.sources.warehouse import ParquetWarehouse
from tests.support import (
    OCT26,
    make_market,
    make_observation_rows,
    observations,
    collect_sorted_rows,
    write_parquet,
)
from tests.workbook_builder import build_city_sheets, write_delivery, build_workbook

VALID_MARKET = {"vacancy": (2.0, 1.5), "rent": (1000.0, 1050.0), "units": (100, 105)}


def forecasts(spark, *predictions, city="Belor"):
    rows = [(city, "Studio", OCT26, *prediction) for prediction in predictions]
    return create_literal_df(spark, rows, schemas.FORECASTS)


def collect_rule_counts(audit_df) -> dict[str, tuple[int, int]]:
    return {
        rule: (violations, checked)
        for rule, checked, violations in collect_sorted_rows(audit_df)
    }


def test_observation_audit_checks_totals_and_cities(spark):
    staged_df = observations(
        spark,
        *make_market("Belor", vacancy=(25.0, 25.1), rent=(500.0, None)),
        *make_market(
            "Belor",
            vacancy=(90.0, 90.0),
            rent=(9.0, 9.0),
            zone="East",
            is_cma_total=False,
        ),
        {"city": "Carn", "avg_rent": 499.0},
        {"city": "Carn", "avg_rent": float("nan")},
    )
    previous_df = observations(
        spark, *({"city": city} for city in ("Belor", "Dun", "Dun", None))
    )
    assert collect_rule_counts(audit_observations(staged_df, previous_df)) == {
        "no_figures": (0, 1),
        "lost_cities": (1, 2),
        "missing_period": (1, 2),
        "vacancy_range": (1, 2),
        "rent_range": (1, 2),
        "repeated_totals": (1, 3),
    }


def test_interval_check_skips_incomplete_forecasts(spark):
    predictions = [
        (5.0, 5.0, 6.0),
        (5.0, 5.0, 5.0),
        (7.0, 5.0, 6.0),
        (0.0, 1.0, None),
        (None,) * 3,
    ]
    assert collect_rule_counts(
        audit_forecasts(forecasts(spark, *predictions), forecasts(spark))
    ) == {
        "no_figures": (0, 1),
        "lost_cities": (0, 0),
        "incomplete_forecast": (2, 5),
        "rent_not_positive": (1, 4),
        "broken_interval": (2, 3),
    }


def test_table_is_published_at_tolerance_and_rejected_above_it(spark, tmp_path):
    path = str(tmp_path / "forecasts")
    tolerance = Tolerance(by_rule={"broken_interval": 0.5})
    valid, invalid = (5.0, 4.0, 6.0), (7.0, 4.0, 6.0)
    with audited(spark, "forecasts", path, tolerance):
        write_table(forecasts(spark, valid, invalid), path)
    with pytest.raises(DataQualityError, match="broken_interval, 2 of 3"):
        with audited(spark, "forecasts", path, tolerance):
            write_table(forecasts(spark, valid, invalid, invalid), path)
            write_table(spark.range(1), str(tmp_path / "companion"))
    assert spark.read.parquet(path).count() == 2 and os.listdir(tmp_path) == [
        "forecasts"
    ]


def test_rejects_empty_table(spark, tmp_path):
    path = str(tmp_path / "forecasts")
    with pytest.raises(DataQualityError) as exc_info, audited(
        spark, "forecasts", path, Tolerance()
    ):
        write_table(forecasts(spark), path)
    assert exc_info.value.broken_rules == {"no_figures": 1} and not os.listdir(tmp_path)


def test_partial_delivery_aborts_refresh_before_overwrite(spark, tmp_path):
    existing_rows = make_observation_rows(
        *make_market("Belor", **VALID_MARKET), *make_market("Carn", **VALID_MARKET)
    )
    path = write_parquet(
        tmp_path / "out/observations.parquet", existing_rows, schemas.OBSERVATIONS
    )
    sheets = build_city_sheets({"Belor CMA": tuple(VALID_MARKET.values())}, ["Total"])
    folders = [
        str(
            write_delivery(
                tmp_path / "in", {"rmr-belor-2025-en.xlsx": build_workbook(sheets)}
            )
        )
    ]
    folders.append(str(tmp_path / "out"))

    with pytest.raises(DataQualityError) as exc_info:
        main(["refresh", *folders, "--audit", "0.9,lost_cities=0"])
    assert exc_info.value.broken_rules == {"lost_cities": 1}
    assert os.listdir(tmp_path / "out") == ["observations.parquet"]
    assert spark.read.parquet(path).count() == len(existing_rows)

    main(["ingest", *folders, "--audit", "0,lost_cities=0.5"])
    assert collect_sorted_rows(spark.read.parquet(path), "city") == [("Belor",)] * 2


def test_rejects_load_that_drops_all_facts_for_a_city(spark, tmp_path):
    warehouse = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    source_path = tmp_path / "observations.parquet"
    quarantine_path = str(tmp_path / "quarantine")
    options = ["--warehouse", warehouse.root, "--audit", "0"]

    def write_source(**carn_overrides):
        rows = make_observation_rows(
            *make_market("Belor", **VALID_MARKET),
            *make_market("Carn", **VALID_MARKET, **carn_overrides),
        )
        return write_parquet(source_path, rows, schemas.OBSERVATIONS)

    city_without_facts_df = create_literal_df(
        spark, [(1, "Dun", None)], schemas.WAREHOUSE["cities"]
    )
    warehouse.append("cities", city_without_facts_df)
    main(["load", write_source(), quarantine_path, *options])
    loaded_version = warehouse.versions.current()
    assert warehouse.count("avg_rents") == 4

    quarantined_city_command = ["load", write_source(zone="Z" * 201), quarantine_path]
    for command in (
        quarantined_city_command,
        ["refresh", "unread", str(tmp_path), "--start-at", "load"],
    ):
        with pytest.raises(DataQualityError, match="lost_cities, 1 of 2"):
            main([*command, *options])
    assert warehouse.versions.current() == loaded_version


def test_rejects_zone_forecasts_without_positive_rent(spark, tmp_path):
    path = str(tmp_path / "zones")
    schema = schemas.zone_forecasts(DEFAULT_EDITION)
    rows = [
        {"city": "Belor", "predicted_rent": rent}
        for rent in (900.0, 0.0, None, float("nan"))
    ]
    staged_df = create_literal_df(
        spark, [tuple(map(row.get, schema.names)) for row in rows], schema
    )
    with pytest.raises(DataQualityError) as exc_info:
        with audited(spark, "zone forecasts", path, Tolerance()):
            write_table(staged_df, path)
    assert exc_info.value.broken_rules == {
        "incomplete_forecast": 2,
        "rent_not_positive": 1,
    }
    assert not os.listdir(tmp_path)


def test_rejects_features_with_missing_headline_metric(spark, tmp_path):
    rows = make_observation_rows(
        *make_market("Belor", **VALID_MARKET), *make_market("Carn", rent=(900.0, 950.0))
    )
    source_path = write_parquet(
        tmp_path / "observations.parquet", rows, schemas.OBSERVATIONS
    )
    with pytest.raises(DataQualityError) as exc_info:
        main(
            [
                "features",
                source_path,
                str(tmp_path / "features.parquet"),
                "--audit",
                "0.4",
            ]
        )
    assert exc_info.value.broken_rules == {"missing_headline": 1}
    assert os.listdir(tmp_path) == ["observations.parquet"]


@pytest.mark.parametrize(
    "tolerance", ["1.5", "nan", "0,no_such_rule=0", "0,rent_range", "some"]
)
def test_invalid_tolerance_is_a_usage_error(tolerance, capsys):
    with pytest.raises(SystemExit):
        main(["features", "observations", "features", "--audit", tolerance])
    assert "argument --audit" in capsys.readouterr().err

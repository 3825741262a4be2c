"""Tests for dashboard, analysis and quality operators against hand-computed results."""

import math

import pytest

from rentlens import schemas
from rentlens.domain import UNIT_TYPES
from rentlens.operators import accuracy, dashboard, geography, quality, trends
from rentlens.operators.periods import period_changes
from rentlens.sources.tables import create_literal_df
from tests.support import (
    OCT24,
    OCT25,
    assert_same_rows,
    make_market,
    observations,
    collect_sorted_rows,
)


def zone(name: str, **metrics) -> dict:
    return {"zone": name, "is_cma_total": False, **metrics}


def test_kpis_break_ties_by_city_name_and_ignore_nulls(spark):
    rows = [("b", 5.0), ("B", 5.0), ("A", None), ("D", -1.0), ("C", -1.0)]
    features_df = spark.createDataFrame(
        [(city, True, "Total", growth, None) for city, growth in rows],
        "city string, is_cma_total boolean, bedroom_type string, avg_rent_yoy_pct double, "
        "market_tightness double",
    )
    filter_rows = [
        (1, None, ["b", "b", "A", "a", None]),
        (2, "Studio", ["b"]),
        (3, "Total", None),
    ]
    filters_df = create_literal_df(spark, filter_rows, schemas.DASHBOARD_FILTERS)
    assert collect_sorted_rows(dashboard.market_kpis(features_df)) == [
        ("Total", 5, "B", 5, "C", -1, None, None)
    ]
    assert collect_sorted_rows(dashboard.selection_kpis(features_df, filters_df)) == [
        (1, 2, "b", 5, "b", 5, None, None),
        (2, 0, *[None] * 6),
        (3, 0, *[None] * 6),
    ]


@pytest.mark.parametrize(("descending", "cities"), [(False, "BAC"), (True, "ABC")])
def test_forecast_leaderboard_rounds_half_even_and_sorts_nulls_last(
    spark, descending, cities
):
    forecast_by_city = {
        "A": (1001.5, 1002.0, 1004.0),
        "B": (1000.5, 999.0, None),
        "C": (None, 1.0, 2.0),
    }
    expected = {"A": (1002, 2, 0), "B": (1000, None, 2), "C": (None, None, None)}
    rows = [
        (city, "Studio", OCT25, *values) for city, values in forecast_by_city.items()
    ]
    forecasts_df = create_literal_df(spark, rows, schemas.FORECASTS)
    leaderboard_df = dashboard.forecast_leaderboard(forecasts_df, descending=descending)
    assert collect_sorted_rows(
        leaderboard_df.drop("bedroom_type", "forecast_date")
    ) == [
        (position, city, *expected[city])
        for position, city in enumerate(cities, start=1)
    ]


def test_affordability_is_measured_against_the_median_of_all_cities(spark):
    rents = {"A": 500.0, "B": 900.0, "C": 1100.0, "D": 1100.0, "E": None}
    df = observations(
        spark, *({"city": city, "avg_rent": rent} for city, rent in rents.items())
    )
    assert collect_sorted_rows(dashboard.affordability_extremes(df, count=1)) == [
        ("Total", "cheapest", 1, "A", 500, 1000, 0.5),
        ("Total", "dearest", 1, "C", 1100, 1000, 1.1),
    ]


def test_correlation_of_vacancy_and_growth(spark):
    points = {
        "A": (1, 1100),
        "B": (1, 1050),
        "C": (3, 1050),
        "D": (2, 750),
        "E": (None, 1500),
    }
    rows = [
        row
        for city, (vacancy, rent) in points.items()
        for row in make_market(city, (9, vacancy), (1000, rent))
    ]
    fit_df = trends.vacancy_growth_correlation(
        period_changes(observations(spark, *rows))
    )
    assert_same_rows(
        fit_df.collect(), [(4, -0.244677, -45 / 11, 65 / 11, 0.059867)], tolerance=1e-6
    )


def test_price_and_mix_effects_sum_to_mean_rent_change(spark):
    studio, *other_types = UNIT_TYPES
    rows = make_market("A", rent=(600, 700), units=(10, 20), bedroom_type=studio)
    for bedroom_type in other_types:
        rows += make_market(
            "A", rent=(1000, 1000), units=(10, 10), bedroom_type=bedroom_type
        )
        rows += make_market(
            "No studios", rent=(1000, 1000), units=(10, 10), bedroom_type=bedroom_type
        )
    effects_pdf = trends.price_and_mix_effects(
        period_changes(observations(spark, *rows))
    ).toPandas()
    assert set(effects_pdf["city"]) == {"A"}
    assert effects_pdf["price_effect"].sum() == pytest.approx(25)
    assert effects_pdf["mix_effect"].sum() == pytest.approx(880 - 900 - 25)


def test_zones_are_compared_and_reconciled_with_city_totals(spark):
    df = observations(
        spark,
        {"avg_rent": 1000.0, "vacancy_rate": 2.0, "rental_universe": 100},
        zone("North", avg_rent=1200.0, vacancy_rate=1.5, rental_universe=30),
        zone("Port", avg_rent=1200.0, rental_universe=0),
        zone("South", avg_rent=800.0, rental_universe=10),
        zone("Withheld", rental_universe=50),
    )
    heatmap_df = geography.zone_heatmap(period_changes(df))
    assert collect_sorted_rows(
        heatmap_df, "zone", "rent_index", "vacancy_gap", "rent_rank"
    ) == [
        ("North", 120, -0.5, 1),
        ("Port", 120, None, 1),
        ("South", 80, None, 3),
    ]
    assert geography.reconcile_totals(df).first()[4:] == (
        4,
        100,
        90,
        10,
        1000,
        1100,
        10 / 11,
    )


def test_province_rollup_weights_each_metric_over_non_null_values(spark):
    df = observations(
        spark,
        {"city": "A", "avg_rent": 1000.0, "vacancy_rate": 2.0, "rental_universe": 30},
        {"city": "A", "zone": "Rival CMA", "avg_rent": 9000.0, "rental_universe": 900},
        {"city": "B", "avg_rent": 2000.0, "rental_universe": 10},
    )
    provinces_df = create_literal_df(spark, [("A", "VX")], schemas.CITY_PROVINCES)
    rollup_df = geography.province_rollup(df, provinces_df).drop(
        "survey_date", "bedroom_type"
    )
    assert collect_sorted_rows(rollup_df) == [
        ("all", None, 2, 40, 1250, 2),
        ("province", "VX", 1, 30, 1000, 2),
        ("province", None, 1, 10, 2000, None),
    ]


def test_integrity_check_counts_each_violation_type(spark):
    def make_table(name, *rows):
        return create_literal_df(spark, rows, schemas.WAREHOUSE[name])

    vacancies_df = make_table(
        "vacancy_rates",
        (1, 1, "North", False, OCT25, "Total", math.nan, 1),
        (2, 1, "North", False, OCT25, "Total", None, 1),
        (3, 9, None, False, OCT25, "B" * 21, 1.0, 1),
    )
    rents_df = make_table(
        "avg_rents",
        (1, 1, "North", None, OCT25, "Total", 900.0),
        (2, 1, "North", None, OCT24, "Total", 900.0),
    )
    assert collect_sorted_rows(
        quality.check_fact_integrity(
            make_table("cities", (1, "A", None)), vacancies_df, rents_df
        )
    ) == [
        ("avg_rents", 2, 0, 0, 0, 0, 1, 0),
        ("vacancy_rates", 3, 1, 1, 1, 1, 0, 1),
    ]


def test_backtest_scores_against_the_first_published_total(spark):
    actuals_df = observations(
        spark, zone("North", avg_rent=1.0), {"avg_rent": 1000.0}, {"avg_rent": 5.0}
    )
    predictions = [
        (OCT25, 970.0, 900.0, 1000.0),
        (OCT25, 1040.0, None, 1100.0),
        (OCT24, 1.0, 0.0, 2.0),
    ]
    forecasts_df = create_literal_df(
        spark,
        [("Belor", "Total", *values) for values in predictions],
        schemas.FORECASTS,
    )
    expected_scores = (2, -5, 35, math.sqrt(1250), 1)
    assert_same_rows(
        accuracy.backtest(forecasts_df, actuals_df).collect(),
        [("all", None, *expected_scores, None), ("city", "Belor", *expected_scores, 1)],
    )

"""Tests for column expressions against manually computed expected values."""

import math

import pytest
from pyspark.sql.functions import col

from rentlens.functions import markets, numbers, text
from tests.support import session_settings


def assert_function_outputs(spark, function, data_type: str, cases: dict):
    df = spark.createDataFrame([(value,) for value in cases], f"x {data_type}")
    results = [row[0] for row in df.select(function(col("x"))).collect()]
    assert dict(zip(cases, results, strict=True)) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_finite_decimals(spark, ansi):
    valid_cases = {
        "1": 1.0,
        "1,667": 1667.0,
        "\xa0 2.5\t": 2.5,
        ".5": 0.5,
        "12.": 12.0,
        "-1.2E1": -12.0,
    }
    invalid_inputs = [
        None,
        "",
        "**",
        "↑",
        "1d",
        "2f",
        "inf",
        "NaN",
        "1e999",
        "2.5%",
        "1 240",
        "1_0",
        "٣",
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_function_outputs(
            spark,
            numbers.parse_number,
            "string",
            valid_cases | dict.fromkeys(invalid_inputs),
        )


def test_finite_replaces_nan_and_infinity_with_null(spark):
    cases = {-1.5: -1.5, 1e308: 1e308} | dict.fromkeys(
        [math.nan, math.inf, -math.inf, None]
    )
    assert_function_outputs(spark, numbers.finite, "double", cases)


def test_truncate_rounds_toward_zero(spark):
    assert_function_outputs(
        spark,
        numbers.truncate,
        "double",
        {2.9: 2.0, -2.9: -2.0, 1e30: 1e30, None: None},
    )


def test_round_half_away_tolerates_floating_point_error(spark):
    cases = {2.15 - 2.1: 0.1, 2.1 - 2.15: -0.1, 0.25: 0.3, 0.0499: 0.0, 1e300: 1e300}
    assert_function_outputs(
        spark, lambda value: numbers.round_half_away(value, 1), "double", cases
    )


def test_city_is_parsed_from_file_name(spark):
    cases = {
        "rmr-vancouver-2025-en.xlsx": "Vancouver",
        "rmr-st-catharines-niagara-2025-en.xlsx": "St Catharines Niagara",
        "rmr-quebec-cma-2025-en.xlsx": "Quebec",
        "rmr-l'anse-BELOR-cma-2025-2-en.xlsx": "L'Anse Belor",
        "old-files/rmr-ÎLE-vey-2025-en.xlsx": "Île Vey",
        "rmr-3rivers-CMA-2025-en (1).xlsx": "3Rivers Cma En (1)",
    }
    assert_function_outputs(spark, text.city_from_path, "string", cases)


def test_is_workbook_matches_only_top_level_lowercase_names(spark):
    non_workbooks = [
        "RMR-A.XLSX",
        "~$rmr-a.xlsx",
        "rmr-a.txt",
        "old/rmr-a.xlsx",
        "rmr-old/rmr-a.xlsx",
    ]
    cases = {"rmr-a.xlsx": True} | dict.fromkeys(non_workbooks, False)
    assert_function_outputs(spark, text.is_workbook, "string", cases)


def test_city_total_labels(spark):
    totals = ["Belor CMA", "Belor - Vey - Anse cma"]
    zones = [
        "Remainder of Belor CMA",
        "Zone 9 - remainder CMA",
        "Belor CA",
        "CMA",
        "BelorCMA",
    ]
    cases = dict.fromkeys(totals, True) | dict.fromkeys(zones, False)
    assert_function_outputs(spark, text.is_city_total, "string", cases)


def test_footnote_detection_is_whitespace_and_case_sensitive(spark):
    footnotes = [
        "Source: x",
        "Other side",
        "** — withheld",
        "a — firm",
        "– flat",
        "© 2025",
    ]
    labels = [" Source: x", "source", "**", "a - firm", "- flat", "Zone 1"]
    cases = dict.fromkeys(footnotes, True) | dict.fromkeys(labels, False)
    assert_function_outputs(spark, text.is_footnote, "string", cases)


def test_place_name_strips_area_type_before_province_suffix(spark):
    cases = {
        "Belor CMA": "Belor",
        "Belor (QZ) CA": "Belor",
        "Belor CA (VX)": "Belor CA",
        " Île  Vey\xa0census agglomeration\n": "Île  Vey",
        "Belor CA CMA": "Belor CA",
        "Ithaca": "Ithaca",
        "Belor (qz)": "Belor (qz)",
    }
    assert_function_outputs(spark, text.place_name, "string", cases)


def test_percent_label_rounds_half_to_even(spark):
    cases = {
        6.25: "6.2%",
        6.75: "6.8%",
        5.0: "5.0%",
        -0.04: "-0.0%",
        1234.5: "1234.5%",
        None: None,
    }
    assert_function_outputs(spark, text.percent_label, "double", cases)


def test_market_dynamic_defaults_to_loosening(spark):
    cases = {
        (-1, 1): "tightening",
        (1, 1): "loosening+rising",
        (-1, -1): "tightening+falling",
    }
    cases |= dict.fromkeys(
        [(1, -1), (0, 1), (-1, 0), (None, 1), (-1, None)], "loosening"
    )
    data_type = "struct<vacancy: int, rent: int>"
    assert_function_outputs(
        spark,
        lambda change: markets.classify_market_dynamic(change.vacancy, change.rent),
        data_type,
        cases,
    )

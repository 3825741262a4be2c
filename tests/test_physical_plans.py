"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest
from pyspark.sql.functions import array, col, floor, lit, rand, when
from rentlens.operators.features import build_feature_table
from rentlens.operators.lookups import join_lookup
from rentlens.plans import analysis, dashboard, ingest, reports
from rentlens.sources import scratch
from rentlens.sources.tables import DataFolder
from tests.support import (
    AGGRESSIVE_SKEW_JOIN_SETTINGS,
    OCT24,
    OCT25,
    collect_sorted_rows,
    sample_dir,
    session_settings,
)


def features(spark, data_dir):
    return build_feature_table(DataFolder(spark, data_dir).observations())


@pytest.fixture
def plan_of(spark, capsys, monkeypatch):
    """Return a function that captures a query's physical plan with size-based broadcasts disabled."""
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", -1)
    no_broadcast_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }

    def explain(query) -> str:
        with session_settings(spark, no_broadcast_settings):
            query(spark, sample_dir("sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        features,
        reports.city_rankings,
        dashboard.rent_by_segment,
        ingest.sheet_values,
        analysis.fill_suppressed_rents,
    ],
)
def test_plan_has_no_single_partition_broadcast_cartesian_or_python_nodes(
    plan_of, query
):
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian|Python|Pandas|Arrow", plan_of(query)
    )


def test_city_reports_push_down_filters_and_prune_columns(plan_of):
    plan = plan_of(reports.vacancy_rent_dynamics)
    assert plan.count("EqualTo(bedroom_type,Total)") == 2
    assert "EqualTo(is_cma_total,true)" in plan and "rental_universe" not in plan


def test_filters_and_projections_are_pushed_through_pivot(plan_of):
    scan = plan_of(analysis.vacancy_growth_corr).split("PushedFilters")[1]
    assert "EqualTo(is_cma_total,true)" in scan and "In(survey_date" in scan
    assert "quality" not in scan and "published_at" not in scan


def test_affordability_extremes_applies_window_group_limit_before_shuffle(plan_of):
    plan = plan_of(dashboard.affordability_extremes)
    assert len(re.findall(r"WindowGroupLimit .*Partial", plan)) == 2


def test_approximate_tightness_is_applied_without_shuffle(plan_of):
    assert "Exchange" not in plan_of(analysis.approx_market_tightness)


def test_high_cardinality_growth_does_not_force_shuffle_on_low_cardinality_vacancy(
    spark, plan_of, monkeypatch, tmp_path
):
    id_col = col("id")
    spark.range(60_000).select(
        id_col.alias("obs_id"),
        floor(id_col / 2).cast("string").alias("city"),
        lit(False).alias("is_cma_total"),
        when(id_col % 2 == 0, OCT24).otherwise(OCT25).alias("survey_date"),
        (id_col % 50 / 10).alias("vacancy_rate"),
        (500 + rand(1) * 2000).alias("avg_rent"),
    ).write.parquet(str(tmp_path / "observations.parquet"))
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 100_000)
    plan = plan_of(lambda spark, _: features(spark, str(tmp_path)))
    joins = re.findall(r"(\w+Join) \[[^\]]*_value#", plan)
    assert sorted(joins) == ["BroadcastHashJoin", "SortMergeJoin"]
    assert len(re.findall(r"Exchange hashpartitioning\(.*_value#", plan)) == 2


@pytest.fixture(scope="module")
def hot_city_dir(spark, tmp_path_factory):
    """Write tables skewed toward one city, using multiple files so skewed partitions can be split."""
    folder = tmp_path_factory.mktemp("hot")
    id_col = col("id")
    city_id = when(id_col % 7 > 0, 0).otherwise(id_col % 300)
    bedroom_type = (
        when(id_col % 2 == 0, "Studio").otherwise("Total").alias("bedroom_type")
    )
    large_df = spark.range(40_000, numPartitions=8)
    small_df = spark.range(300, numPartitions=1)
    name_col = id_col.cast("string")
    tables = {
        "observations": spark.range(400_000, numPartitions=8).select(
            id_col.alias("obs_id"),
            city_id.cast("string").alias("city"),
            floor(id_col / 2).cast("string").alias("zone"),
            (id_col % 101 == 0).alias("is_cma_total"),
            lit(OCT25).alias("survey_date"),
            bedroom_type,
            when(id_col % 3 > 0, id_col.cast("double")).alias("avg_rent"),
        ),
        "cities": small_df.select("id", name_col.alias("name")),
        "city_provinces": small_df.select(
            name_col.alias("city"), lit("VX").alias("province")
        ),
        "vacancy_rates": large_df.select(
            "id", city_id.alias("city_id"), name_col.alias("zone")
        ),
        "avg_rents": large_df.select(
            "id", city_id.alias("city_id"), name_col.alias("zone")
        ),
        "prior_forecasts": small_df.select(name_col.alias("city"), bedroom_type),
        "dashboard_filters": large_df.select(
            id_col.alias("filter_id"),
            array((299 - city_id).cast("string")).alias("city_names"),
        ),
    }
    for table_name, df in tables.items():
        df.write.parquet(str(folder / f"{table_name}.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        features,
        analysis.fill_suppressed_rents,
        analysis.zone_heatmap,
        analysis.approx_zone_quantiles,
        dashboard.selected_forecasts,
        dashboard.selection_kpis,
    ],
)
def test_skewed_city_key_triggers_skew_join(spark, plan_of, hot_city_dir, query):
    def execute_query(spark, _):
        df = query(spark, hot_city_dir)
        df.toArrow()
        return df

    with session_settings(spark, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        assert re.search(
            r"SortMergeJoin\(skew=true\) \[city(_id)?#", plan_of(execute_query)
        )


def test_join_lookup_broadcasts_hot_keys(spark, plan_of):
    id_col = col("id")
    df = spark.range(900).withColumn("key", when(id_col > 0, id_col % 3 * id_col))
    key_counts_df = scratch.materialize(df.where("key < 1000").groupBy("key").count())
    joined_df = join_lookup(df, key_counts_df, "key", uses="count", hot_keys=1)
    assert plan_of(lambda *_: joined_df).count("BroadcastHashJoin") == 2
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(key_counts_df, "key", "left")
    )

"""Tests that range-based positions and ranks match pandas regardless of partitioning or ties."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc_nulls_last, greatest, lit, when

from rentlens.operators import ranking
from rentlens.operators.ranking import Ranking
from rentlens.sources import scratch
from tests.support import (
    AGGRESSIVE_SKEW_JOIN_SETTINGS,
    collect_sorted_rows,
    session_settings,
)


@pytest.fixture(scope="module", autouse=True)
def many_ranges(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def table():
    """Return skewed data with null groups and values.

    Most rows belong to one group, and about a third of all rows share one value.
    """
    rng = np.random.default_rng(1)
    values = rng.choice(
        [2.5, np.nan, 0.0, -0.0, 1.0], 900, p=[0.35, 0.1, 0.03, 0.02, 0.5]
    )
    values[values == 1] = rng.normal(size=(values == 1).sum()).round(2)
    groups = rng.choice(
        ["hot", None, *"abcd"], 900, p=[0.6, 0.2, 0.05, 0.05, 0.05, 0.05]
    )
    return pd.DataFrame({"id": range(900), "group": groups, "value": values})


@pytest.fixture(scope="module")
def frame(spark, table):
    return spark.createDataFrame(table).replace(float("nan"), None).repartition(5)


def collect_column_by_id(df, col_name):
    return [value for _, value in collect_sorted_rows(df, "id", col_name)]


def group_by_columns(pdf, group_cols):
    return pdf.groupby(group_cols or np.zeros(len(pdf)), dropna=False)


@pytest.mark.parametrize("within", [[], ["group"]])
def test_positions_match_pandas(frame, table, within):
    numbered_df = ranking.with_position(frame, [desc_nulls_last("value"), "id"], within)
    sorted_pdf = table.sort_values(["value", "id"], ascending=[False, True])
    expected = group_by_columns(sorted_pdf, within).cumcount().sort_index() + 1
    assert collect_column_by_id(numbered_df, "position") == expected.tolist()


@pytest.mark.parametrize("within", [[], ["group"]])
@pytest.mark.parametrize("ties", ["min", "average"])
def test_ranks_match_pandas(frame, table, within, ties):
    rankings = {
        "up": Ranking(col("value")),
        "down": Ranking(col("value"), descending=True, nulls_first=True),
    }
    ranked_df = ranking.with_ranks(
        frame, rankings, within=within, ties=ties, size_column="n"
    )
    grouped_values = group_by_columns(table, within)["value"]
    asc_ranks = grouped_values.rank(method=ties, na_option="bottom")
    desc_ranks = grouped_values.rank(method=ties, ascending=False, na_option="top")
    expected = zip(
        table["id"],
        asc_ranks,
        desc_ranks,
        grouped_values.transform("size"),
        strict=True,
    )
    assert collect_sorted_rows(ranked_df, "id", "up", "down", "n") == list(expected)


@pytest.mark.parametrize("limit", [100, 10_000])
def test_positions_and_ranks_match_for_oversized_and_windowed_groups(
    frame, table, limit
):
    numbered_df = ranking.with_position_in_many_groups(frame, ["id"], ["group"], limit)
    value_ranking = Ranking(col("value"))
    ranked_df = ranking.with_rank_in_many_groups(
        frame, "up", value_ranking, ["group"], limit
    )
    groups = group_by_columns(table, ["group"])
    assert (
        collect_column_by_id(numbered_df, "position")
        == (groups.cumcount() + 1).tolist()
    )
    assert (
        collect_column_by_id(ranked_df, "up")
        == groups["value"].rank("min", na_option="bottom").tolist()
    )


def test_exact_median_matches_pandas(frame, table):
    medians = dict(
        ranking.exact_median(frame, col("value"), ["group"]).fillna("none").collect()
    )
    assert (
        medians
        == table.fillna({"group": "none"}).groupby("group")["value"].median().to_dict()
    )


def test_quantile_edges_produce_equal_frequency_bins_without_splitting_ties(spark):
    df = spark.range(100).select(
        col("id").cast("double").alias("even"),
        greatest("id", lit(69)).cast("double").alias("tied"),
        lit(1.0).alias("constant"),
    )
    edges = ranking.quantile_edges(df, {"even": 4, "tied": 5, "constant": 3})
    assert edges == {"even": [24, 49, 74], "tied": [69, 79], "constant": []}
    binned_pdf = ranking.with_bins(df, edges).toPandas()
    bin_sizes = {
        name: np.bincount(binned_pdf[f"{name}_bin"]).tolist() for name in edges
    }
    assert bin_sizes == {"even": [25] * 4, "tied": [70, 10, 20], "constant": [100]}


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([1.0, -0.0]) | st.floats(allow_nan=False), max_size=40))
def test_average_rank_matches_midrank_formula(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "id long, value double")
    ranked_df = ranking.with_ranks(df, {"rank": Ranking(col("value"))}, ties="average")
    expected = [
        sum(other < value for other in values) + (values.count(value) + 1) / 2
        for value in values
    ]
    assert collect_column_by_id(ranked_df, "rank") == expected


def test_ranking_skewed_value_uses_skew_join_when_broadcast_is_disabled(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", -1)
    skewed_ranking = Ranking(when(col("id") % 10 == 0, col("id")).otherwise(0))
    with session_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", **AGGRESSIVE_SKEW_JOIN_SETTINGS},
    ):
        ranked_df = ranking.with_ranks(
            spark.range(40_000, numPartitions=8), {"rank": skewed_ranking}
        )
        assert sum(row.rank == 1 for row in ranked_df.collect()) == 36_001
    ranked_df.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out

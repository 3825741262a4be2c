"""Tests that column profiles are exact and each task holds values from at most one column."""

import math
import re

from rentlens.operators.profiling import profile_columns
from rentlens.sources.scratch import materialize
from tests.support import collect_sorted_rows


def test_each_column_is_scanned_and_aggregated_separately(spark, capsys):
    rows = [
        (1, "a", 0.0),
        (2, "A", -0.0),
        (3, "a ", math.nan),
        (3, None, math.nan),
        (4, "a", None),
    ]
    df = materialize(spark.createDataFrame(rows, "id long, count string, value double"))
    profile_df = profile_columns(df, required=["id"])
    profile_df.explain()
    plan = capsys.readouterr().out
    assert "Expand" not in plan
    assert re.findall(r"ReadSchema: struct<(\w+):\w+>", plan) == df.columns
    assert collect_sorted_rows(profile_df) == [
        ("count", 2, False, 5, 1, 3),
        ("id", 1, True, 5, 0, 4),
        ("value", 3, False, 5, 1, 2),
    ]
    assert collect_sorted_rows(profile_columns(df.select("id").limit(0))) == [
        ("id", 1, False, 0, 0, 0)
    ]

"""Tests for scratch storage, optional tables and JSON records."""

import json
import math
import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest

from rentlens import schemas
from rentlens.plans.dashboard import selected_forecasts
from rentlens.session import run_concurrently
from rentlens.sources import files
from rentlens.sources.json_records import write_json_records
from rentlens.sources.scratch import materialize, scratch_scope, get_shared_folder
from rentlens.sources.tables import DataFolder, create_literal_df, read_observations
from tests.support import (
    OCT26,
    make_market,
    observations,
    collect_sorted_rows,
    write_parquet,
)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_file = materialize(spark.range(3)).inputFiles()[0]
        assert spark.conf.get("spark.checkpoint.dir") in inner_file
    assert not files.exists(spark, inner_file)
    assert outer_df.count() == 3


def test_concurrent_steps_inherit_scratch_scope_and_job_description(spark):
    sc = spark.sparkContext
    sc.setJobDescription("mine")
    with scratch_scope(spark):
        scratch_file, description = run_concurrently(
            spark,
            lambda: materialize(spark.range(3)).inputFiles()[0],
            lambda: sc.getLocalProperty("spark.job.description"),
        )
    sc.setJobDescription(None)
    assert description == "mine" and not files.exists(spark, scratch_file)


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))


def test_local_session_uses_temp_dir_without_setting_checkpoint_dir():
    sc = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    folder = get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))
    assert Path(folder).samefile(tempfile.gettempdir())


def test_write_bytes_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_bytes(spark, str(tmp_path / "marker"), b"first")
    with pytest.raises(FileExistsError):
        files.write_bytes(spark, str(tmp_path / "marker"), b"second")
    assert files.read_bytes(spark, str(tmp_path / "marker")) == b"first"
    assert files.list_names(spark, str(tmp_path)) == ["marker"]


def test_only_paths_owned_by_current_run_are_removed(spark, tmp_path):
    unowned_dir = tmp_path / "theirs"
    owned_dir = Path(files.make_unique_path(spark, str(tmp_path / "mine")))
    for folder in (unowned_dir, owned_dir):
        folder.mkdir()
    removed = [
        files.remove_if_owned(spark, str(folder))
        for folder in (tmp_path, unowned_dir, owned_dir)
    ]
    assert removed == [False, False, True] and list(tmp_path.iterdir()) == [unowned_dir]


def test_fallback_to_built_in_provinces_is_logged(spark, tmp_path, caplog):
    assert DataFolder(spark, str(tmp_path)).provinces().count() == 18
    assert "city_provinces.parquet" in caplog.text


def test_reads_partitioned_observations(spark, tmp_path):
    df = observations(spark, *make_market("Belor", rent=(900, 950)))
    df.write.partitionBy("survey_date", "is_cma_total").parquet(str(tmp_path / "table"))
    assert collect_sorted_rows(
        read_observations(spark, str(tmp_path / "table"))
    ) == collect_sorted_rows(df)


def test_selected_forecasts_is_empty_when_table_is_missing(spark, tmp_path):
    filters = [(1, None, ["Belor"])]
    write_parquet(
        tmp_path / "dashboard_filters.parquet", filters, schemas.DASHBOARD_FILTERS
    )
    assert selected_forecasts(spark, str(tmp_path)).collect() == []


def test_json_write_keeps_null_fields_and_overwrites_previous_output(spark, tmp_path):
    def publish(*row):
        write_json_records(
            create_literal_df(spark, [row], schemas.FORECASTS), str(tmp_path)
        )

    publish("Gone", "Studio", OCT26, 1.0, 1.0, 1.0)
    publish('Île "Vey"', "3 Bedroom +", OCT26, 1 / 3, math.nan, None)
    (part_file,) = Path(tmp_path).glob("*/*.json")
    assert part_file.parent.name == "bedroom=3 Bedroom +"
    assert json.loads(part_file.read_text(encoding="utf-8")) == {
        "city": 'Île "Vey"',
        "bedroom_type": "3 Bedroom +",
        "forecast_date": "2026-10-01",
        "predicted_rent": 0.3333333333,
        "lower_ci": None,
        "upper_ci": None,
    }

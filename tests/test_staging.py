"""Tests for atomic overwrites of tables and JSON records."""

import os

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, expr, lit

from rentlens import schemas
from rentlens.plans.publishing import run_publish
from rentlens.session import run_concurrently
from rentlens.sources import files, staging
from rentlens.sources.json_records import read_json_records, write_json_records
from rentlens.sources.tables import read_table, write_table
from tests.support import collect_sorted_rows, write_parquet

parametrize_formats = pytest.mark.parametrize(
    ("write", "read"),
    [(write_table, read_table), (write_json_records, read_json_records)],
)


class SimulatedCrash(BaseException):
    """Simulates a process crash by bypassing ``except Exception`` handlers."""


def numbers(spark, count: int):
    return spark.range(count, numPartitions=4).withColumn("bedroom_type", lit("Studio"))


def read_stored_ids(spark, read, path) -> list[int]:
    return [
        row_id
        for (row_id,) in collect_sorted_rows(
            read(spark, str(path), numbers(spark, 0).schema), "id"
        )
    ]


def inject_rename_failure(monkeypatch, name_contains: str, error: type[BaseException]):
    original_rename = files.rename

    def failing_rename(spark, path, target):
        if name_contains in os.path.basename(path):
            raise error
        original_rename(spark, path, target)

    monkeypatch.setattr(files, "rename", failing_rename)


@parametrize_formats
def test_failed_write_preserves_existing_rows(spark, tmp_path, write, read):
    path = str(tmp_path / "table")
    write(numbers(spark, 3), path)
    failing_df = numbers(spark, 9).withColumn(
        "id", expr("if(id < 8, id, raise_error('bad row'))")
    )
    with pytest.raises(SparkRuntimeException, match="bad row"):
        write(failing_df.coalesce(1), path)
    assert read_stored_ids(spark, read, path) == [0, 1, 2] and os.listdir(tmp_path) == [
        "table"
    ]
    write(numbers(spark, 2), path)
    assert read_stored_ids(spark, read, path) == [0, 1] and os.listdir(tmp_path) == [
        "table"
    ]


@parametrize_formats
@pytest.mark.parametrize("error", [OSError, SimulatedCrash])
def test_failure_between_renames_loses_no_data(
    spark, tmp_path, monkeypatch, write, read, error
):
    path = str(tmp_path / "table")
    write(numbers(spark, 3), path)
    with monkeypatch.context() as patch, pytest.raises(error):
        inject_rename_failure(patch, "draft", error)
        write(numbers(spark, 5), path)
    assert os.path.exists(path) == (error is OSError)
    assert read_stored_ids(spark, read, path) == [0, 1, 2]
    write(numbers(spark, 1), path)
    assert (
        read_stored_ids(spark, read, path) == [0]
        and staging.current(spark, path) == path
    )


def test_next_write_cleans_up_after_post_swap_crash(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    numbers(spark, 3).write.parquet(path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_rename_failure(patch, "outgoing", SimulatedCrash)
        write_table(numbers(spark, 2), path)
    assert read_stored_ids(spark, read_table, path) == [0, 1]
    assert write_table(numbers(spark, 1), path) == 1
    assert sorted(os.listdir(tmp_path)) == [staging.SUPERSEDED, "table"]


def test_overwrite_archives_output_of_another_run(spark, tmp_path):
    numbers(spark, 3).write.parquet(str(tmp_path / "table"))
    for count in (2, 1):
        write_table(numbers(spark, count), str(tmp_path / "table"))
    (archived_path,) = (tmp_path / staging.SUPERSEDED).iterdir()
    assert read_stored_ids(spark, read_table, archived_path) == [0, 1, 2]


def test_overwrite_preserves_externally_added_files(spark, tmp_path):
    write_table(numbers(spark, 2), str(tmp_path / "table"))
    (tmp_path / "table" / "_notes.txt").write_text("keep me")
    write_table(numbers(spark, 1), str(tmp_path / "table"))
    assert [file.read_text() for file in tmp_path.glob("*/*/_notes.txt")] == ["keep me"]


@pytest.mark.parametrize("rows", [0, 7])
def test_rows_are_computed_and_counted_in_one_job(spark, tmp_path, rows):
    path = str(tmp_path / "a table [1]")
    sc = spark.sparkContext
    write_table(numbers(spark, 3), path)
    sc.setLocalProperty("spark.jobGroup.id", path)
    rows_written = write_table(numbers(spark, 9).filter(col("id") < rows), path)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert rows_written == rows and len(sc.statusTracker().getJobIdsForGroup(path)) == 1


def test_table_can_be_overwritten_by_query_that_reads_it(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(numbers(spark, 4), path)
    assert write_table(spark.read.parquet(path).filter("id > 1"), f"{path}/") == 2
    assert read_stored_ids(spark, read_table, path) == [2, 3]


def test_staged_tables_are_hidden_from_external_readers_until_commit(spark, tmp_path):
    existing_path = str(tmp_path / "old")
    new_path = str(tmp_path / "new")
    write_table(numbers(spark, 3), existing_path)
    with staging.together(spark):
        run_concurrently(spark, lambda: write_table(numbers(spark, 1), existing_path))
        write_table(
            read_table(spark, existing_path, numbers(spark, 0).schema), new_path
        )
        assert spark.read.parquet(existing_path).count() == 3 and not os.path.exists(
            new_path
        )
    assert (
        read_stored_ids(spark, read_table, existing_path)
        == read_stored_ids(spark, read_table, new_path)
        == [0]
    )
    assert sorted(os.listdir(tmp_path)) == ["new", "old"]


def test_failed_rename_rolls_back_swapped_tables(spark, tmp_path, monkeypatch):
    first_path, new_path, last_path = (
        str(tmp_path / name) for name in ("first", "new", "last")
    )
    for path in (first_path, last_path):
        numbers(spark, 2).write.parquet(path)
    inject_rename_failure(monkeypatch, "last", OSError)
    with pytest.raises(OSError), staging.together(spark):
        for path in (first_path, new_path, last_path):
            write_table(numbers(spark, 1), path)
    assert (
        read_stored_ids(spark, read_table, first_path)
        == read_stored_ids(spark, read_table, last_path)
        == [0, 1]
    )
    assert sorted(os.listdir(tmp_path)) == ["first", "last"]


def test_failed_nested_block_rolls_back_only_its_own_tables(spark, tmp_path):
    with staging.together(spark):
        write_table(numbers(spark, 2), str(tmp_path / "outer"))
        with pytest.raises(ValueError, match="written twice"), staging.together(spark):
            for name in ("inner", "outer"):
                write_table(numbers(spark, 1), str(tmp_path / name))
    assert os.listdir(tmp_path) == ["outer"]
    assert read_stored_ids(spark, read_table, tmp_path / "outer") == [0, 1]


def test_features_and_forecasts_are_published_atomically(spark, tmp_path):
    schema = schemas.features()
    site_dir = str(tmp_path / "site")
    forecasts_path = tmp_path / "forecasts"

    def publish(city: str):
        row = (city, f"{city} CMA", True, "Total", *[None] * (len(schema) - 4))
        run_publish(
            spark,
            write_parquet(tmp_path / city, [row], schema),
            str(forecasts_path),
            site_dir,
        )

    publish("Belor")
    # Simulate a corrupt forecasts table.
    forecasts_path.write_text("not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        publish("Carn")
    assert collect_sorted_rows(
        read_json_records(spark, f"{site_dir}/features", schema), "city"
    ) == [("Belor",)]
    assert sorted(os.listdir(site_dir)) == ["features", "forecasts"]

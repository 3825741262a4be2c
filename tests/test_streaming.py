"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import os
from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.operators.periods import period_changes
from rentlens.sources.numbered import NumberedPartitions
from rentlens.sources.tables import DataFolder
from rentlens.streaming import keyed_table, workbooks
from rentlens.streaming.feeds import read_observation_stream
from rentlens.streaming.observations import (
    LatestObservations,
    PeriodChanges,
    QualityMonitor,
)
from tests.support import (
    make_observation_rows,
    collect_sorted_rows,
    session_settings,
    write_parquet,
)
from tests.workbook_builder import build_city_sheets, write_delivery, build_workbook


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Return a runner that fails a query after a write in its second batch, then restarts it."""
    original_write = NumberedPartitions.write

    def run(start_query, fail_after_writing: str = ""):
        def write_then_fail(partitions, df, batch_id):
            original_write(partitions, df, batch_id)
            if batch_id == 1 and fail_after_writing in partitions.root:
                raise RuntimeError("stopped on purpose")

        with monkeypatch.context() as patch:
            patch.setattr(NumberedPartitions, "write", write_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def awkward_feed(spark, awkward_dir, tmp_path):
    table = pq.read_table(f"{awkward_dir}/observations.parquet")
    (tmp_path / "in").mkdir()
    for offset in range(0, len(table), 1000):
        pq.write_table(table.slice(offset, 1000), tmp_path / "in" / f"{offset}.parquet")
    return read_observation_stream(spark, str(tmp_path / "in"), files_per_batch=1)


def make_observation_stream(spark, folder, *batches: list[dict]):
    for batch_id, batch in enumerate(batches):
        path = folder / f"{batch_id}.parquet"
        write_parquet(path, make_observation_rows(*batch), schemas.OBSERVATIONS)
        os.utime(path, (batch_id + 1, batch_id + 1))
    return read_observation_stream(spark, str(folder), files_per_batch=1)


def make_timestamp(day: int, hour: int = 12) -> datetime:
    return datetime(2026, 1, day, hour, tzinfo=timezone.utc)


def test_latest_release_replaces_entire_row(spark, tmp_path, run_with_a_stop):
    stream_df = make_observation_stream(
        spark,
        tmp_path / "in",
        [
            {
                "obs_id": 5,
                "published_at": make_timestamp(20),
                "avg_rent": 500.0,
                "vacancy_rate": 5.0,
            }
        ],
        [
            {
                "obs_id": 6,
                "published_at": make_timestamp(20),
                "avg_rent": float("nan"),
                "vacancy_rate": 6.0,
            }
        ],
        [
            {"obs_id": 9, "published_at": make_timestamp(2), "avg_rent": 900.0},
            {"obs_id": 1, "city": "Vey"},
        ],
    )
    job = LatestObservations(spark, str(tmp_path / "out"))
    run_with_a_stop(lambda: job.start(stream_df))
    assert collect_sorted_rows(
        job.read(), "city", "obs_id", "vacancy_rate", "avg_rent", "versions"
    ) == [
        ("Belor", 6, 6.0, None, 3),
        ("Vey", 1, None, None, 1),
    ]


def test_period_changes_match_batch_result(
    spark, awkward_dir, awkward_feed, tmp_path, run_with_a_stop, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MIN_PENDING", 2)
    job = PeriodChanges(spark, str(tmp_path / "out"))
    run_with_a_stop(lambda: job.start(awkward_feed), "snapshots")
    expected_df = period_changes(DataFolder(spark, awkward_dir).observations())
    assert collect_sorted_rows(job.read()) == collect_sorted_rows(expected_df)


def test_quality_monitor_counts_late_rows_by_utc_date(spark, tmp_path, run_with_a_stop):
    stream_df = make_observation_stream(
        spark,
        tmp_path / "in",
        [{"published_at": make_timestamp(30), "vacancy_rate": 25.0, "avg_rent": 500.0}],
        [
            {
                "published_at": make_timestamp(1, 0),
                "vacancy_rate": -1.0,
                "avg_rent": 5001.0,
            }
        ],
        [{"published_at": make_timestamp(1, 23), "avg_rent": float("inf")}],
    )
    monitor = QualityMonitor(spark, str(tmp_path / "out"))
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Vancouver"}):
        run_with_a_stop(lambda: monitor.start(stream_df))
    assert collect_sorted_rows(monitor.read()) == [
        (date(2026, 1, 1), True, 2, 1, 1, 1, 1, 1),
        (date(2026, 1, 30), True, 1, 0, 0, 0, 0, 0),
    ]


def test_workbooks_are_ingested_exactly_once_regardless_of_age(
    spark, tmp_path, run_with_a_stop
):
    # Synthetic workbooks, some intentionally corrupt.
    valid_xlsx = build_workbook(
        build_city_sheets({"Belor CMA": ((2, 1), (900, 950), (10, 11))})
    )
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_delivery(
        input_dir,
        {
            "rmr-a.xlsx": valid_xlsx,
            "rmr-b (1).xlsx": valid_xlsx,
            "rmr-cut.xlsx": valid_xlsx[:99],
        },
    )
    write_delivery(
        input_dir,
        {"rmr-empty.xlsx": b"", "old/rmr-z.xlsx": valid_xlsx, "notes.txt": b"x"},
    )
    write_delivery(
        input_dir,
        {
            "upload 12:30.log": b"x",
            "rmr-c 1:2+%.xlsx": valid_xlsx,
            "_a": b"",
            ".b": b"",
        },
    )

    def start_query():
        return workbooks.start_workbook_ingest(
            spark, str(input_dir), output_dir, files_per_batch=3
        )

    run_with_a_stop(start_query, "observations")
    write_delivery(input_dir, {"rmr-late + empty.xlsx": b""})
    start_query().awaitTermination()
    write_delivery(input_dir, {"rmr-a-2.xlsx": valid_xlsx})
    os.utime(input_dir / "rmr-a-2.xlsx", (1e9, 1e9))
    start_query().awaitTermination()

    ingested_pdf = (
        workbooks.read_ingested(spark, output_dir).toPandas().sort_values("obs_id")
    )
    assert (
        ingested_pdf["obs_id"].is_unique
        and ingested_pdf["path"].iloc[-1] == "rmr-a-2.xlsx"
    )
    assert ingested_pdf["city"].value_counts().to_dict() == {
        "A": 4,
        "B (1)": 2,
        "C 1:2+%": 2,
    }
    assert collect_sorted_rows(
        workbooks.read_rejected(spark, output_dir), "path", "status"
    ) == [
        ("rmr-cut.xlsx", "unreadable"),
        ("rmr-empty.xlsx", "unreadable"),
        ("rmr-late + empty.xlsx", "unreadable"),
    ]


def test_keyed_table_reads_the_same_before_and_after_compaction(spark, tmp_path):
    def make_batch(*keys):
        return spark.createDataFrame([(key, 1) for key in keys], "key string, n long")

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = keyed_table.KeyedTable(
        spark, str(tmp_path), make_batch().schema, sum_by_key
    )
    assert collect_sorted_rows(table.read()) == []
    table.upsert(make_batch("a", "a", "b"), 0)
    table.upsert(make_batch("b"), 1)
    table.compact()
    assert collect_sorted_rows(spark.read.parquet(table.snapshots.path(1))) == [
        ("a", 2),
        ("b", 2),
    ]
    table.upsert(make_batch("b"), 1)
    table.upsert(make_batch("a", "c"), 2)
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 2), ("c", 1)]


def get_pre_shuffle_plan(job, stream_df, capsys) -> str:
    """Run a job and return the pre-shuffle (scan stage) part of its table's physical plan."""
    job.start(stream_df).awaitTermination()
    job.read().explain()
    _, scan_plan = capsys.readouterr().out.split("Exchange")
    return scan_plan


def test_latest_observations_read_shuffles_before_sorting(spark, tmp_path, capsys):
    stream_df = make_observation_stream(
        spark, tmp_path / "in", [{"avg_rent": 9.0}], [{"obs_id": 2, "avg_rent": 8.0}]
    )
    job = LatestObservations(spark, str(tmp_path / "out"))
    assert "Sort" not in get_pre_shuffle_plan(job, stream_df, capsys)
    assert collect_sorted_rows(job.read(), "avg_rent", "versions") == [(8.0, 2)]


def test_period_changes_read_shuffles_before_aggregating(spark, tmp_path, capsys):
    stream_df = make_observation_stream(
        spark, tmp_path / "in", [{"obs_id": 2, "avg_rent": 8.0}], [{"avg_rent": 9.0}]
    )
    job = PeriodChanges(spark, str(tmp_path / "out"))
    assert "Aggregate" not in get_pre_shuffle_plan(job, stream_df, capsys)
    assert collect_sorted_rows(job.read(), "avg_rent_oct25") == [(9.0,)]

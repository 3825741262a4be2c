"""Tests for Parquet warehouse constraints, catalog registration, layout and version retention."""

import re
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import col, floor, lit, when

from rentlens.cli import main
from rentlens.operators.reports import denormalize_facts
from rentlens.schemas import FACT_KEY, FACT_TABLES, WAREHOUSE
from rentlens.sources import files, segments
from rentlens.sources.constraints import AuditResult, ConstraintViolationError
from rentlens.sources.retention import expire_versions
from rentlens.sources.tables import create_literal_df
from rentlens.sources.versions import VersionLog
from rentlens.sources.warehouse import ParquetWarehouse
from tests.support import (
    OCT24,
    OCT25,
    OCT26,
    collect_sorted_rows,
    session_settings,
    write_parquet,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FORECAST = (1, 1, "Studio", OCT26, 900.0, 850.0, 950.0)


def table(spark, name: str, *rows: tuple):
    return create_literal_df(spark, rows, WAREHOUSE[name])


def make_facts(spark, ids: range):
    """Build identical rows for both fact tables, one per zone and survey date for city 1."""
    id_col = col("id")
    df = spark.range(ids.start, ids.stop, numPartitions=2).withColumns(
        {
            "zone": floor(id_col / 2).cast("string"),
            "survey_date": when(id_col % 2 == 0, OCT24).otherwise(OCT25),
            "is_cma_total": lit(False),
            "bedroom_type": lit("Total"),
            **dict.fromkeys(
                ["city_id", "vacancy_rate", "rental_universe", "avg_rent"], lit(1)
            ),
        }
    )
    return dict.fromkeys(FACT_TABLES, df)


def list_segment_folders(warehouse) -> set[str]:
    return {f"segments/{path.name}" for path in Path(warehouse.root).glob("segments/*")}


def raise_injected_error(*_):
    raise OSError("stopped on purpose")


@pytest.fixture
def warehouse(spark, tmp_path):
    seeded_warehouse = ParquetWarehouse(spark, str(tmp_path / "the team's warehouse"))
    seeded_warehouse.create_tables()
    seeded_warehouse.append(
        "cities", table(spark, "cities", (1, "Belor", "VX"), (2, "Vey", None))
    )
    return seeded_warehouse


@pytest.fixture
def database(spark):
    name = f"test_{uuid.uuid4().hex}"
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def test_violation_in_one_table_rejects_entire_load(spark, warehouse, caplog):
    facts = make_facts(spark, range(10))
    null_date_df = (
        facts["avg_rents"].where("id < 2").withColumn("survey_date", lit(None))
    )
    facts["avg_rents"] = facts["avg_rents"].union(null_date_df)
    state_before = warehouse.versions.current(), list_segment_folders(warehouse)
    with pytest.raises(
        ConstraintViolationError, match=r"avg_rents.id must be unique \(4 of 12"
    ) as exc_info:
        warehouse.replace(facts, {"cities": table(spark, "cities", (3, "New", None))})
    violations = {"survey_date must not be null": 2, "id must be unique": 4}
    assert exc_info.value.audits["avg_rents"] == AuditResult(
        "avg_rents", 12, 2, 4, violations
    )
    assert (
        warehouse.versions.current(),
        list_segment_folders(warehouse),
    ) == state_before
    assert "avg_rents.survey_date must not be null" in caplog.text


def test_append_rejects_duplicate_city_ids_and_names(spark, warehouse):
    invalid_rows = [
        (1, "Belor"),
        (2, "A"),
        (3, "Vey"),
        (4, "B"),
        (5, "B"),
        (None, None),
        (None, "C"),
    ]
    valid_rows = [(6, "belor", None), (7, "Vey ", None)]
    incoming_df = table(
        spark, "cities", *((*row, None) for row in invalid_rows), *valid_rows
    )
    with pytest.raises(ConstraintViolationError) as exc_info:
        warehouse.append("cities", incoming_df)
    null_violations = {"id must not be null": 2, "name must not be null": 1}
    violations = {**null_violations, "id must be unique": 2, "name must be unique": 4}
    assert exc_info.value.audits == {
        "cities": AuditResult("cities", 9, 2, 5, violations)
    }
    warehouse.append("cities", table(spark, "cities", *valid_rows))
    assert collect_sorted_rows(warehouse.read("cities"), "id") == [
        (1,),
        (2,),
        (6,),
        (7,),
    ]


def test_forecasts_require_city_id_and_forecast_date(spark, warehouse):
    with pytest.raises(
        ConstraintViolationError,
        match="city_id must not be null.*forecast_date must not be",
    ):
        warehouse.replace({"forecasts": table(spark, "forecasts", (1, *[None] * 6))})


def test_existing_invalid_rows_are_preserved_and_do_not_block_appends(spark, tmp_path):
    write_parquet(
        tmp_path / "cities.parquet", [(1, "A", None)] * 2, WAREHOUSE["cities"]
    )
    write_parquet(
        tmp_path / "avg_rents.parquet", [(7, *[None] * 6)], WAREHOUSE["avg_rents"]
    )
    warehouse = ParquetWarehouse(spark, str(tmp_path)).working_copy(
        "cities", "avg_rents"
    )
    rents_df = make_facts(spark, range(3))["avg_rents"]
    warehouse.replace(
        {}, {"cities": table(spark, "cities", (2, "B", None)), "avg_rents": rents_df}
    )
    assert warehouse.count("cities") == 3
    assert collect_sorted_rows(warehouse.read("avg_rents"), "id") == [
        (0,),
        (1,),
        (2,),
        (7,),
    ]


def test_appends_compact_segments_and_preserve_earlier_versions(spark, warehouse):
    def append_rents(ids: range):
        warehouse.append("avg_rents", make_facts(spark, ids)["avg_rents"])

    for start in range(0, 20, 4):
        append_rents(range(start, start + 4))
    with pytest.raises(ConstraintViolationError, match=r"id must be unique \(1 of 3"):
        append_rents(range(19, 22))
    loads = warehouse.loads()
    assert [len(version.tables["avg_rents"]) for version in loads] == [1, 1, 2, 1, 2]
    for version in loads:
        (rents_df,) = warehouse.read_together("avg_rents", version=version)
        assert collect_sorted_rows(rents_df, "id") == [
            (row_id,) for row_id in range(4 * version.loads)
        ]


def test_concurrent_write_from_stale_version_is_rejected(spark, warehouse, monkeypatch):
    stale_version = warehouse.versions.current()
    warehouse.append("cities", table(spark, "cities", (3, "First", None)))
    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        patch.setattr(VersionLog, "current", lambda _: stale_version)
        warehouse.append("cities", table(spark, "cities", (3, "Second", None)))
    assert collect_sorted_rows(warehouse.read("cities").where("id = 3"), "name") == [
        ("First",)
    ]


def test_registered_tables_track_loads_and_can_be_reregistered_in_new_catalog(
    spark, warehouse, database
):
    def get_row_counts(session) -> tuple:
        subqueries = ", ".join(
            f"(SELECT count(*) FROM {database}.{name})" for name in WAREHOUSE
        )
        return tuple(session.sql(f"SELECT {subqueries}").first())

    warehouse.register(database)
    assert get_row_counts(spark) == (2, 0, 0, 0)
    ParquetWarehouse(spark, f"{warehouse.root}/").replace(make_facts(spark, range(6)))
    with pytest.raises(ConstraintViolationError):
        warehouse.replace({"forecasts": table(spark, "forecasts", FORECAST, FORECAST)})
    assert get_row_counts(spark) == (2, 6, 6, 0)

    for name in (database, segments.DATABASE):
        spark.sql(f"DROP DATABASE {name} CASCADE")
    new_session = spark.newSession()
    versions = warehouse.versions.numbers()
    ParquetWarehouse(new_session, warehouse.root).register(database)
    assert (
        get_row_counts(new_session) == (2, 6, 6, 0)
        and warehouse.versions.numbers() == versions
    )
    assert all(
        new_session.table(f"{database}.{name}").schema == WAREHOUSE[name]
        for name in WAREHOUSE
    )


def test_fact_join_avoids_shuffle_and_date_filters_prune_partitions(
    spark, warehouse, database, capsys
):
    warehouse.replace(make_facts(spark, range(4000)))
    warehouse.register(database)
    join_keys = ", ".join(FACT_KEY)
    from_clause = (
        f"FROM {database}.vacancy_rates JOIN {database}.avg_rents USING ({join_keys})"
    )
    with session_settings(spark, NO_BROADCAST):
        joined_df = spark.sql(f"SELECT spark_partition_id() AS task {from_clause}")
        joined_df.explain()
        plan = capsys.readouterr().out
        assert "Exchange" not in plan and plan.count("FileScan") == 2
        rows_per_task = joined_df.toPandas()["task"].value_counts()
        assert (
            rows_per_task.sum() == 4000
            and rows_per_task.max() < 1.3 * 4000 / segments.MIN_BUCKETS
        )

        denormalize_facts(warehouse.star()).explain()
        shuffle_keys = re.findall(
            r"hashpartitioning\((.*), \d+\)", capsys.readouterr().out
        )
        assert (
            sorted(re.sub(r"#\w+", "", keys) for keys in shuffle_keys)
            == ["city_id"] * 2
        )

    # Corrupt the OCT24 partitions so the queries below fail unless those partitions are pruned.
    for part_file in Path(warehouse.root).glob(f"segments/*/survey={OCT24}/*.parquet"):
        part_file.write_bytes(b"not Parquet")
    assert (
        spark.table(f"{database}.avg_rents").where(f"survey_date > '{OCT24}'").count()
        == 2000
    )
    assert denormalize_facts(warehouse.star().on(OCT25)).count() == 2000


def test_restored_facts_are_retained_after_original_version_expires(spark, warehouse):
    warehouse.replace(make_facts(spark, range(3)))
    warehouse.replace(
        make_facts(spark, range(1)),
        {"cities": table(spark, "cities", (3, "Dun", None))},
    )
    segments_before = list_segment_folders(warehouse)
    main(["restore", warehouse.root, "1"])
    assert list_segment_folders(warehouse) == segments_before

    assert len(expire_versions(warehouse, keep=1).freed) == len(FACT_TABLES)
    assert [
        collect_sorted_rows(warehouse.read(name), "id") for name in FACT_TABLES
    ] == [[(0,), (1,), (2,)]] * 2
    assert collect_sorted_rows(warehouse.read("cities"), "name") == [
        ("Belor",),
        ("Dun",),
        ("Vey",),
    ]
    with pytest.raises(ValueError, match=r"still stored: \[3\]"):
        warehouse.restore(2)

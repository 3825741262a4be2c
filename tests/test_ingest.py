"""Tests for ingesting workbook folders into observations, using valid and malformed synthetic files."""

import os
import random
import re
import zipfile
from html import unescape
from io import BytesIO
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from rentlens import Edition, schemas
from rentlens.domain import METRICS, SHEET_NAMES
from rentlens.operators import ingest as merging
from rentlens.operators import sheets
from rentlens.operators.ingest import ingest_rows, validate_workbooks
from rentlens.operators.periods import pivot_periods
from rentlens.operators.ranges import Ranges
from rentlens.plans import ingest, ingest_sql
from rentlens.plans.features import VersionedFeatures
from rentlens.sources import deliveries
from rentlens.sources.deliveries import decode_workbooks, read_delivery, read_workbooks
from rentlens.sources.scratch import materialize
from rentlens.sources.tables import DataFolder, create_literal_df
from tests.support import (
    OCT24,
    OCT25,
    assert_matches_sql,
    collect_sorted_rows,
    sample_dir,
    session_settings,
    write_parquet,
)
from tests.workbook_builder import (
    RENT_SHEET,
    UNITS_SHEET,
    VACANCY_SHEET,
    build_city_sheets,
    write_delivery,
    build_raw_workbook,
    sheet_rows,
    build_workbook,
)

ZONES = {
    "Zone 1 - Centre": ((1.5, "**"), ("1,200", 1260), (100, 110.9)),
    "Belor CMA": ((2.0, 1.8), (1150, 1200), ("1,000", 1020)),
}
UNRELATED_FILES = {
    "upload 12:30.log": b"x",
    "_manifest.txt": b"x",
    ".~lock.rmr-belor-2025-en.xlsx#": b"x",
    "empty.txt": b"",
    "old/deeper/rmr-empty.xlsx": b"",
}


def grid(spark, files: dict):
    rows = [
        row for path, workbook in files.items() for row in sheet_rows(path, workbook)
    ]
    return create_literal_df(spark, rows, schemas.SHEET_ROWS)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    valid_sheets = build_city_sheets(ZONES)
    root = tmp_path_factory.mktemp("a delivery+")
    files = {
        "rmr-belor-2025-en.xlsx": build_workbook(valid_sheets),
        "rmr-l'anse 100%-2025-en.xlsx": build_workbook(valid_sheets, inline=True),
        "rmr-empty-2025-en.xlsx": b"",
        "rmr-cut-2025-en.xlsx": build_workbook(valid_sheets)[:500],
        "rmr-torn-2025-en.xlsx": build_raw_workbook(
            {VACANCY_SHEET: "<row><c><v>1</v></c></row>", RENT_SHEET: "<row"}
        ),
        "rmr-short-2025-en.xlsx": build_workbook(
            {VACANCY_SHEET: [["x"]], RENT_SHEET: valid_sheets[RENT_SHEET]}
        ),
        "rmr-blank-2025-en.xlsx": build_workbook({**valid_sheets, RENT_SHEET: []}),
        "rmr-topless-2025-en.xlsx": build_workbook(
            {**valid_sheets, UNITS_SHEET: valid_sheets[UNITS_SHEET][3:]}
        ),
        "rmr-bare-2025-en.xlsx": build_workbook(build_city_sheets({})),
        "RMR-LOUD-2025-EN.XLSX": build_workbook(valid_sheets),
        "year=2024/rmr-belor-2024-en.xlsx": build_workbook(valid_sheets),
        "notes.txt": b"not a workbook",
        "rmr-saved 12:30.xlsx": b"not a workbook",
        **UNRELATED_FILES,
    }
    write_delivery(root / "workbooks", files)
    return str(root)


REJECTED = [
    ("rmr-bare-2025-en.xlsx", "no_records", VACANCY_SHEET),
    ("rmr-blank-2025-en.xlsx", "no_header", RENT_SHEET),
    ("rmr-cut-2025-en.xlsx", "unreadable", None),
    ("rmr-empty-2025-en.xlsx", "unreadable", None),
    ("rmr-saved 12:30.xlsx", "unreadable", None),
    ("rmr-short-2025-en.xlsx", "missing_sheet", UNITS_SHEET),
    ("rmr-topless-2025-en.xlsx", "no_header", UNITS_SHEET),
    ("rmr-torn-2025-en.xlsx", "unreadable", None),
]


def test_ingest_writes_sorted_observations_and_reports_rejected_files(
    spark, data_dir, tmp_path
):
    report = ingest.run_ingest(spark, f"{data_dir}/workbooks", str(tmp_path))

    assert report == ingest.IngestReport(observations=8, rejected_files=8)
    stored_pdf = pq.read_table(tmp_path / "observations.parquet").to_pandas()
    assert (
        stored_pdf["obs_id"].is_monotonic_increasing
        and stored_pdf["published_at"].notna().all()
    )
    published_pdf = stored_pdf[schemas.PUBLISHED_COLUMNS].replace({float("nan"): None})
    assert list(published_pdf.itertuples(index=False, name=None)) == [
        (city, *row)
        for city in ("Belor", "L'Anse 100%")
        for row in [
            ("Belor CMA", True, OCT24, "Total", 2.0, "a", 1150.0, "c", 1000),
            ("Zone 1 - Centre", False, OCT24, "Total", 1.5, "a", 1200.0, "c", 100),
            ("Belor CMA", True, OCT25, "Total", 1.8, "b", 1200.0, "d", 1020),
            ("Zone 1 - Centre", False, OCT25, "Total", None, "b", 1260.0, "d", 110),
        ]
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_files.parquet"))
    assert collect_sorted_rows(rejected_df, "path", "status", "sheet") == REJECTED


def test_validation_assigns_one_status_per_file(spark, data_dir):
    ignored_paths = [
        "RMR-LOUD-2025-EN.XLSX",
        "notes.txt",
        "year=2024/rmr-belor-2024-en.xlsx",
        *UNRELATED_FILES,
    ]
    statuses = collect_sorted_rows(ingest.workbook_validation(spark, data_dir))
    assert len(statuses) == len(set(statuses))
    assert set(statuses) == {
        ("rmr-belor-2025-en.xlsx", "ok", None, 12),
        ("rmr-l'anse 100%-2025-en.xlsx", "ok", None, 12),
        *((*rejection, None) for rejection in REJECTED),
        *((path, "ignored", None, None) for path in ignored_paths),
    }


def test_discovery_includes_corrupt_and_empty_workbooks(spark, data_dir):
    size_by_path = dict(
        collect_sorted_rows(
            ingest.workbook_discovery(spark, data_dir), "path", "size_bytes"
        )
    )
    assert len(size_by_path) == 10 and size_by_path["rmr-empty-2025-en.xlsx"] == 0


def test_scan_pads_rows_and_drops_partially_decoded_files(spark, data_dir):
    scanned_rows = ingest.workbook_sheet_scan(spark, data_dir).collect()
    cells_by_row = {
        (row.path.split("-")[1], row.sheet, row.row_idx): row.cells
        for row in scanned_rows
    }
    assert {city for city, _, _ in cells_by_row}.isdisjoint({"torn", "cut", "empty"})
    assert cells_by_row["belor", UNITS_SHEET, 0] == ["A title", None, None]
    assert cells_by_row["short", VACANCY_SHEET, 0] == ["x"]


def test_splitting_large_workbook_across_tasks_preserves_result(spark):
    row_template = '<row><c t="inlineStr"><is><t>Zone {}</t></is></c></row>'
    top, bottom = (
        "".join(map(row_template.format, range(start, start + 8000)))
        for start in (0, 8000)
    )
    middle_rows = {
        "wide": '<row><c r="E1"><v>1</v></c></row>',
        "torn": "<row><c></row>",
    }
    workbooks = [
        (name, None, build_raw_workbook({"S": top + xml + bottom}))
        for name, xml in middle_rows.items()
    ]
    workbooks_df = create_literal_df(spark, workbooks, schemas.WORKBOOKS)
    unsplit, split = (
        decode_workbooks(workbooks_df, ["S"], size) for size in (10**9, 5000)
    )
    assert collect_sorted_rows(split.files, "path", "sheet_widths") == [
        ("torn", None),
        ("wide", [("S", 5)]),
    ]
    assert collect_sorted_rows(split.grid()) == collect_sorted_rows(unsplit.grid())
    assert unsplit.grid().count() == 16_001


@pytest.mark.parametrize("packed", [True, False])
def test_decode_avoids_shuffling_content_and_splits_only_large_workbooks(
    spark, tmp_path, monkeypatch, capsys, packed
):
    many_zones = {f"Zone {number}": ((1, 2),) * 3 for number in range(400)}
    files = {
        "rmr-a.xlsx": build_city_sheets(ZONES),
        "rmr-large.xlsx": build_city_sheets(many_zones),
    }
    files = {name: build_workbook(city_sheets) for name, city_sheets in files.items()}
    rows = [(name, None, content) for name, content in files.items()]
    table_path = write_parquet(tmp_path / "packed.parquet", rows, schemas.WORKBOOKS)
    workbooks = read_workbooks(
        spark, table_path if packed else write_delivery(tmp_path, files)
    )
    path_partitions = set()

    def materialize_spy(df):
        df.explain("formatted")
        path_partitions.update(
            collect_sorted_rows(
                df.dropna(subset="sheet_widths"), "path", spark_partition_id()
            )
        )
        return materialize(df)

    monkeypatch.setattr(deliveries, "materialize", materialize_spy)
    decode_workbooks(workbooks, bytes_per_share=len(files["rmr-large.xlsx"]) * 2 // 3)
    exchange_inputs = re.findall(r"Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "content" in columns for columns in exchange_inputs
    )
    assert sorted(path for path, _ in path_partitions) == [
        "rmr-a.xlsx",
        "rmr-large.xlsx",
        "rmr-large.xlsx",
    ]


def test_listing_does_not_open_files_and_handles_non_utf8_names(spark, tmp_path):
    # Opening a FIFO with no writer would block forever.
    os.mkfifo(tmp_path / "rmr-pipe.xlsx")
    (tmp_path / os.fsdecode(b"caf\xe9.txt")).write_bytes(b"abc")
    listed_files = collect_sorted_rows(
        read_delivery(spark, str(tmp_path)), "path", "size_bytes"
    )
    assert listed_files == [("caf\ufffd.txt", 3), ("rmr-pipe.xlsx", 0)]


def test_corrupt_files_do_not_fail_the_job(spark):
    rng = random.Random(2)
    valid_bytes = build_workbook(build_city_sheets(ZONES))
    corrupt_files = []
    for offset in range(0, len(valid_bytes), 2):
        corrupt_files.append(
            (
                str(offset),
                None,
                valid_bytes[:offset] + rng.randbytes(2) + valid_bytes[offset + 2 :],
            )
        )
    decoded = decode_workbooks(
        create_literal_df(spark, corrupt_files, schemas.WORKBOOKS)
    )
    results = collect_sorted_rows(validate_workbooks(decoded), "status", "records")
    assert len(results) == len(corrupt_files)
    assert set(results) == {("unreadable", None), ("ok", 12)}


def test_subfolders_are_not_read(spark, tmp_path):
    folder = write_delivery(
        tmp_path, {"rmr-a.xlsx": b"x", "old/rmr-b.xlsx": b"x", "old/rmr-c.xlsx": b""}
    )
    assert collect_sorted_rows(read_workbooks(spark, folder), "path") == [
        ("rmr-a.xlsx",)
    ]


@pytest.mark.parametrize(
    "files", [{}, {"old/rmr-belor-2025-en.xlsx": b"x", "notes.txt": b"x"}]
)
def test_delivery_without_workbooks_raises(spark, tmp_path, files):
    with pytest.raises(FileNotFoundError, match="matches rmr-"):
        ingest.run_ingest(spark, write_delivery(tmp_path, files), str(tmp_path / "out"))


def test_layout_is_inferred_from_headers(spark):
    rent_sheet = [
        [None, "Total", "Studio ", None, "Studio", None, None, None, "Total"],
        [None, None],
        [
            "Zone",
            "Oct-24",
            "Oct-24",
            "Oct-25",
            "Oct-25",
            None,
            "Oct-23",
            None,
            "Oct-24",
        ],
        ["Zone", "Oct-25"],
    ]
    rows_df = grid(
        spark, {"a.xlsx": {RENT_SHEET: rent_sheet, UNITS_SHEET: [["Zone", "Oct-24"]]}}
    )
    layouts_df = sheets.detect_layouts(rows_df)
    assert collect_sorted_rows(
        sheets.layout_columns(layouts_df).drop("path", "sheet")
    ) == [
        ("Studio", 4, OCT25, 5, 2),
        ("Total", 8, OCT24, 9, 2),
    ]
    unusable_df = sheets.find_unusable_sheets(layouts_df)
    assert collect_sorted_rows(unusable_df) == [
        ("a.xlsx", UNITS_SHEET, "no row above Zone")
    ]


def test_rejections_include_decoded_files_missing_all_required_sheets(spark):
    valid_sheets = build_city_sheets(ZONES)
    files = {
        "a": valid_sheets,
        "b": {"Contents": [["x"]]},
        "c": {**valid_sheets, RENT_SHEET: [["zone"]]},
    }
    assert collect_sorted_rows(ingest_rows(grid(spark, files)).rejected) == [
        ("b", "missing_sheet", VACANCY_SHEET, None),
        ("c", "no_header", RENT_SHEET, None),
    ]


def test_edition_determines_which_date_labels_are_read(spark):
    rows_df = grid(spark, {"rmr-belor.xlsx": build_city_sheets(ZONES)})
    dates_df = (
        ingest_rows(rows_df, Edition(2026))
        .observations.select("survey_date")
        .distinct()
    )
    assert collect_sorted_rows(dates_df) == [(OCT25,)]


def test_unpivot_matches_rows_to_headers_across_bands(spark):
    dense_df = grid(spark, {"rmr-belor.xlsx": build_city_sheets(ZONES)})
    sparse_df = dense_df.withColumn(
        "row_idx", (col("row_idx") - 1) * 3 * sheets.ROWS_PER_BAND
    )
    expected, actual = (
        collect_sorted_rows(
            sheets.unpivot(df, sheets.detect_layouts(df)).drop("row_idx")
        )
        for df in (dense_df, sparse_df)
    )
    assert len(expected) == 12 and actual == expected


def test_duplicates_resolve_to_first_non_null_value_in_file_and_row_order(spark):
    first = build_city_sheets(
        {"A": (("**", 1), (None, None), (7, 7)), "A ": ((2, 3), (20, None), (8, 8))}
    )
    second = build_city_sheets({"A": ((9, 9), (90, 91), (9, 9))})
    rows_df = grid(
        spark, {"rmr-belor-2025-en.xlsx": second, "rmr-belor-2025-2-en.xlsx": first}
    )
    observations_df = ingest_rows(rows_df).observations
    assert observations_df.count() == 2 * (2**3 + 1)
    assert collect_sorted_rows(pivot_periods(observations_df)) == [
        ("Belor", "A", False, "Total", 2.0, 1.0, 20.0, 91.0, 7, 7)
    ]


def test_splitting_skewed_label_preserves_observations(spark):
    workbook = build_city_sheets(ZONES)
    workbook[RENT_SHEET] += [["Belor CMA", rent, "a", rent, "a"] for rent in range(30)]
    workbook[UNITS_SHEET] += [["Belor CMA", units, units] for units in range(4)]
    workbook[VACANCY_SHEET] += [["Only here", 1, "a", 2, "a"]] * 5
    rows_df = grid(spark, {"rmr-belor.xlsx": workbook})
    expected = collect_sorted_rows(ingest_rows(rows_df).observations)
    assert len(expected) == 2 * (31 * 5 + 5 + 1)
    for limit in (1, 20):
        assert (
            collect_sorted_rows(
                ingest_rows(rows_df.union(rows_df), max_combinations=limit).observations
            )
            == expected
        )


def test_combinations_are_numbered_in_sheet_and_row_order(spark):
    workbook = build_city_sheets(
        {"A" + " " * n: ((n, n + 3), (10 + n, 13 + n), (n, n)) for n in range(3)}
    )
    workbook[RENT_SHEET][3] = ["Zone", "Oct-25", None, "Oct-25"]
    workbook[UNITS_SHEET][4][0] = "B"
    observations = ingest_rows(
        grid(spark, {"rmr-belor.xlsx": workbook})
    ).observations.collect()
    assert [row.obs_id for row in observations] == list(range(1, len(observations) + 1))
    assert [
        (row.survey_date, row.zone, *(row[name] for name in METRICS))
        for row in observations
    ] == [
        *product([OCT24], "A", [0, 1, 2], [None], [1, 2]),
        (OCT24, "B", None, None, 0),
        *product([OCT25], "A", [3, 4, 5], [10, 13, 11, 14, 12, 15], [1, 2]),
        (OCT25, "B", None, None, 0),
    ]


def test_skewed_label_is_expanded_and_sorted_across_partitions(spark, monkeypatch):
    workbook = build_city_sheets(
        {"A" + " " * padding: ((1, 2),) * 3 for padding in range(100)}
    )
    original_sort = Ranges.sort_and_number
    stage_dfs = []

    def sort_spy(ranges, cells_df):
        stage_dfs.extend([cells_df, original_sort(ranges, cells_df)])
        return stage_dfs[-1]

    monkeypatch.setattr(Ranges, "sort_and_number", sort_spy)
    ingest_rows(grid(spark, {"rmr-belor.xlsx": workbook}))
    assert len(stage_dfs) == 2
    for stage_df in stage_dfs:
        partition_sizes = [
            size for _, size in stage_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 2 * 100**3 and max(
            partition_sizes
        ) < 0.6 * sum(partition_sizes)


def test_rerun_merges_once_without_caching(spark, data_dir, tmp_path, monkeypatch):
    original_combine = merging._combine_cells
    merged_row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            merged_row_count.add(len(batch))
            yield batch

    def combine_spy(*args):
        cells_df = original_combine(*args)
        return cells_df.mapInArrow(count_rows, cells_df.schema)

    ingest.run_ingest(spark, f"{data_dir}/workbooks", str(tmp_path))
    monkeypatch.setattr(merging, "_combine_cells", combine_spy)
    for method in ("cache", "persist"):
        monkeypatch.setattr(
            type(spark.range(0)), method, lambda *_: pytest.fail("It was cached")
        )
    report = ingest.run_ingest(spark, f"{data_dir}/workbooks", str(tmp_path))
    assert merged_row_count.value == report.observations == 8


def test_ids_are_contiguous_and_independent_of_partitioning(spark, awkward_dir):
    rows_df = DataFolder(spark, awkward_dir).sheet_rows()
    results = []
    for num_partitions in (2, 7):
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            ingested = ingest_rows(rows_df.repartition(num_partitions), first_id=100)
            results.append(collect_sorted_rows(ingested.observations))
    assert results[0] == results[1]
    assert [row[0] for row in results[0]] == list(range(100, 100 + len(results[0])))


@pytest.mark.parametrize("second_folder", ["first", "second"])
def test_later_delivery_fills_nulls_without_overwriting_values(
    spark, tmp_path, second_folder
):
    features = VersionedFeatures(spark, str(tmp_path / "features"))

    def ingest_and_merge(zones, folder, after=None):
        delivery = write_delivery(
            tmp_path / "in",
            {"rmr-belor.xlsx": build_workbook(build_city_sheets(zones))},
        )
        ingest.run_ingest(spark, delivery, str(tmp_path / folder), after=after)
        features.merge(DataFolder(spark, str(tmp_path / folder)).observations())

    ingest_and_merge({**ZONES, "Zone 9": ((1, 1), (None, 1000), (1, 1))}, "first")
    previous_path = (
        None
        if second_folder == "first"
        else str(tmp_path / "first/observations.parquet")
    )
    ingest_and_merge(
        {"Zone 9": ((1, 1), (900, 2000), (1, 1))}, second_folder, previous_path
    )
    merged_df = features.read().where("zone = 'Zone 9'")
    assert collect_sorted_rows(merged_df, "avg_rent_oct24", "avg_rent_oct25") == [
        (900, 1000)
    ]


def test_overflowing_unit_counts_are_reported(spark, caplog):
    workbook = build_city_sheets({"A": ((1, 1), (1, 1), ("1e19", "junk"))})
    ingested = ingest_rows(grid(spark, {"rmr-belor.xlsx": workbook}))
    assert collect_sorted_rows(ingested.observations, "rental_universe") == [
        (None,),
        (None,),
    ]
    assert ingested.report_oversized_units() == 1 and "rmr-belor.xlsx" in caplog.text


def decode_with_regex(path: str, content: bytes) -> list[tuple]:
    """Decode a sample workbook with a naive reference parser independent of the production code."""
    if not re.fullmatch(r"rmr-[^/]*\.xlsx", path) or not zipfile.is_zipfile(
        BytesIO(content)
    ):
        return []
    archive = zipfile.ZipFile(BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml: str) -> str:
        return unescape("".join(re.findall(r"<[tv](?: [^>]*)?>([^<]*)<", xml)))

    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    relationships = dict(
        re.findall(r'Id="(\w+)"[^>]*/(\w+\.xml)', parts["xl/_rels/workbook.xml.rels"])
    )
    rows = []
    for sheet, rel_id in re.findall(
        r'name="([^"]*)"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    ):
        cells, is_text = {}, {}
        cell_pattern = r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>'
        sheet_xml = parts[f"xl/worksheets/{relationships[rel_id]}"]
        for name, row, cell_type, body in re.findall(cell_pattern, sheet_xml, re.S):
            column = ord(name[-1]) - ord("A") + 26 * (len(name) - 1)
            if value := extract_text(
                shared_strings[int(extract_text(body))] if cell_type == "s" else body
            ):
                cells[int(row) - 1, column], is_text[int(row) - 1, column] = (
                    value,
                    bool(cell_type),
                )
        columns = range(1 + max(column for _, column in cells))
        rows += [
            (
                path,
                sheet,
                row,
                is_text.get((row, 0), False),
                [cells.get((row, c)) for c in columns],
            )
            for row in {row for row, _ in cells}
            if sheet in SHEET_NAMES
        ]
    return rows


def test_sample_workbooks_match_reference_parser(spark, tmp_path):
    samples_dir = sample_dir("sf0.01")
    files = pq.read_table(f"{samples_dir}/workbooks.parquet").to_pylist()
    expected = [
        row
        for file in files
        for row in decode_with_regex(file["path"], file["content"])
    ]
    assert collect_sorted_rows(
        ingest.workbook_sheet_scan(spark, samples_dir)
    ) == sorted(expected)

    write_parquet(tmp_path / "sheet_rows.parquet", expected, schemas.SHEET_ROWS)
    observations_df = ingest.ingest_workbooks(spark, samples_dir)
    assert_matches_sql(observations_df, ingest_sql.MERGED_OBSERVATIONS, str(tmp_path))


def test_workbook_ingest_matches_row_ingest_on_edge_cases(spark, awkward_dir):
    rows_df = (
        DataFolder(spark, awkward_dir)
        .sheet_rows()
        .where(col("path").startswith("rmr-"))
    )
    expected = collect_sorted_rows(
        ingest_rows(rows_df).observations, *schemas.PUBLISHED_COLUMNS
    )
    assert len(expected) > 500
    assert collect_sorted_rows(ingest.ingest_workbooks(spark, awkward_dir)) == expected


def test_cells_and_layouts_are_not_broadcast(spark, tmp_path, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    (tmp_path / "rmr-belor-2025-en.xlsx").write_bytes(
        build_workbook(build_city_sheets(ZONES))
    )
    decoded = decode_workbooks(read_workbooks(spark, str(tmp_path)))
    monkeypatch.setattr(merging, "materialize", explain_and_materialize)
    assert not ingest_rows(decoded.rows, files=decoded.files).observations.isEmpty()
    assert set(re.findall(r"(\w+Join) \[path#", capsys.readouterr().out)) == {
        "SortMergeJoin"
    }

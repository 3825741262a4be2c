"""Tests for listing and decoding deliveries. Files are synthetic, some deliberately corrupt."""

import io
import os
import random
import tracemalloc
import zipfile

import pyarrow as pa
import pytest

from rentlens.sources import deliveries, delivery_source, scratch, task_files, xlsx
from rentlens.sources.deliveries import decode_workbooks, read_workbooks
from rentlens.sources.delivery_source import FolderStreamReader, FolderReader
from rentlens.streaming.feeds import (
    ZERO_TRIGGER_INTERVAL,
    drain_and_stop,
    start_foreach_batch,
    read_workbook_stream,
)
from tests.support import collect_sorted_rows
from tests.workbook_builder import write_delivery, build_raw_workbook

NAMES = [f"rmr-{number:02d}.xlsx" for number in range(25)]
FILE = {"path": "rmr-a.xlsx", "modified_at": None}


def shared_cells(*numbers: int) -> str:
    return (
        "<row>"
        + "".join(f'<c t="s"><v>{number}</v></c>' for number in numbers)
        + "</row>"
    )


def read_paths_between_offsets(
    reader: FolderStreamReader, start: dict, end: dict
) -> list[str]:
    pages = (
        page
        for partition in reader.partitions(start, end)
        for page in reader.read(partition)
    )
    return [path for page in pages for path in page["path"].to_pylist()]


def test_file_listing_is_partitioned_and_paginated(tmp_path, monkeypatch):
    monkeypatch.setattr(delivery_source, "FILES_PER_PAGE", 4)
    reader = FolderReader(
        {"path": write_delivery(tmp_path, dict.fromkeys(NAMES, b"")), "tasks": "2"}
    )
    partition_pages = [
        list(reader.read(partition)) for partition in reader.partitions()
    ]
    assert all(
        len(pages) > 1 and max(map(len, pages)) == 4 for pages in partition_pages
    )
    assert (
        sorted(pa.concat_batches(sum(partition_pages, []))["path"].to_pylist()) == NAMES
    )

    scanned_names = []
    next(reader.entries(lambda name: scanned_names.append(name) or True))
    assert len(scanned_names) == 1


@pytest.mark.parametrize("ledger_bytes", [500, 2**27])
def test_files_are_read_exactly_once_across_restarts(
    tmp_path, monkeypatch, ledger_bytes
):
    monkeypatch.setattr(delivery_source, "FILES_PER_PAGE", 2)
    monkeypatch.setattr(delivery_source, "LEDGER_BYTES_AT_ONCE", ledger_bytes)
    folder = write_delivery(
        tmp_path / "in", {"notes.txt": b"x", "rmr-folder.xlsx/rmr-deep.xlsx": b"x"}
    )
    options = dict(
        path=folder, pattern="rmr-*", ledger=f"{tmp_path}/ledger", files_per_batch="3"
    )
    rng = random.Random(1)
    pending = NAMES.copy()
    reader = FolderStreamReader(options)
    offset, processed = reader.initialOffset(), []
    for _ in range(40):
        for name in (
            pending.pop() for _ in range(min(len(pending), rng.choice([0, 1, 7])))
        ):
            write_delivery(tmp_path / "in", {name: b""})
            os.utime(tmp_path / "in" / name, (len(pending), len(pending)))
        latest_offset = reader.latestOffset()
        batch = read_paths_between_offsets(reader, offset, latest_offset)
        if rng.random() < 0.4:
            reader = FolderStreamReader(options)
        assert (
            len(batch) <= 3
            and read_paths_between_offsets(reader, offset, latest_offset) == batch
        )
        offset = latest_offset
        processed = processed + batch
    assert sorted(processed) == NAMES


def test_files_recorded_in_ledger_before_shutdown_are_not_lost(spark, tmp_path):
    folder = write_delivery(tmp_path / "in", {"notes.txt": b""})
    ledger_path = f"{tmp_path}/l"
    batches = []

    def collect_batch(batch_df, _):
        batches.append(collect_sorted_rows(batch_df))

    def run_stream():
        stream_df = read_workbook_stream(spark, folder, ledger_path, files_per_batch=10)
        drain_and_stop(
            start_foreach_batch(
                stream_df, collect_batch, str(tmp_path / "out"), ZERO_TRIGGER_INTERVAL
            )
        )

    run_stream()
    write_delivery(tmp_path / "in", {NAMES[0]: b""})
    FolderStreamReader(
        {"path": folder, "pattern": "rmr-*", "ledger": ledger_path}
    ).latestOffset()
    write_delivery(tmp_path / "in", dict.fromkeys(NAMES[1:], b""))
    run_stream()
    assert sorted(row[0] for batch in batches for row in batch) == NAMES
    assert len(list(filter(None, batches))) == 3


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_shared_string_join_matches_in_memory_lookup(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(xlsx, "BLOCK_BYTES", 2000)
    shared_strings = "<si><t/></si>" + "".join(
        f"<si><t>Zone {number}</t></si>" for number in range(1, 400)
    )
    regular_rows = "".join(shared_cells(number, 1, 0) for number in range(400))
    edge_case_rows = (
        shared_cells(0, 0, 0, 0, 0)
        + '<row r="2"><c><v>7</v></c><c t="s"><v>9</v></c></row>'
    )
    sheets = {
        "rmr-good.xlsx": regular_rows + edge_case_rows + "<row><c><v>8</v></c></row>",
        "rmr-dangling.xlsx": regular_rows + shared_cells(400),
        "rmr-negative.xlsx": shared_cells(-1),
    }
    files = {
        name: build_raw_workbook({"S": rows}, shared_strings)
        for name, rows in sheets.items()
    }
    workbooks = read_workbooks(spark, write_delivery(tmp_path, files))
    in_memory = decode_workbooks(workbooks, ["S"])
    joined = decode_workbooks(workbooks, ["S"], 1500, 0)
    assert (
        collect_sorted_rows(joined.grid()) == collect_sorted_rows(in_memory.grid())
        and in_memory.grid().count() == 402
    )
    assert collect_sorted_rows(joined.files) == collect_sorted_rows(in_memory.files)
    assert collect_sorted_rows(in_memory.files, "sheet_widths", "error") == [
        ([("S", 2)], None),
        (None, "ValueError: There is no shared text -1"),
        (None, "ValueError: There is no shared text 400"),
    ]


def test_decoder_streams_large_workbook_and_shared_strings(tmp_path, monkeypatch):
    # The test file is smaller than a real large workbook, so scale down the fixed-size buffers.
    monkeypatch.setattr(xlsx, "BLOCK_BYTES", 2**14)
    monkeypatch.setattr(task_files, "RANGE_BYTES", 2**16)
    rng, row_count = random.Random(7), 20_000
    shared_strings = "".join(
        f"<si><t>{rng.randbytes(600).hex()}</t></si>" for _ in range(row_count)
    )
    content = build_raw_workbook(
        {"S": "".join(map(shared_cells, range(row_count)))}, shared_strings
    )
    write_delivery(tmp_path, {"large": content})
    decode = deliveries._make_decoder(["S"], xlsx.MAX_TEXT_BYTES)
    tracemalloc.start()
    try:
        with task_files.open_seekable(str(tmp_path / "large")) as file:
            record_count = sum(1 for _ in decode(FILE, file))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert record_count == 2 * row_count + 1 and peak_bytes < len(content) / 8


class InstrumentedFile(pa.BufferReader):
    fetched, fails_from = 0, float("inf")

    def read_at(self, size: int, offset: int) -> bytes:
        self.fetched += size
        if self.fetched >= self.fails_from:
            raise OSError("connection reset")
        return super().read_at(size, offset)


def test_reads_only_required_ranges_and_treats_storage_errors_as_transient():
    content = io.BytesIO(build_raw_workbook({"S": "<row><c><v>1</v></c></row>"}))
    with zipfile.ZipFile(content, "a") as archive:
        archive.writestr("xl/media/map.png", random.Random(1).randbytes(2**21))

    def decode(file: InstrumentedFile) -> list[dict]:
        reader = io.BufferedReader(task_files._RangeReader(file), 2**14)
        return list(deliveries._make_decoder(["S"], xlsx.MAX_TEXT_BYTES)(FILE, reader))

    readable_file = InstrumentedFile(content.getvalue())
    failing_file = InstrumentedFile(content.getvalue())
    assert decode(readable_file)[0]["cells"] == ["1"] and readable_file.fetched < 2**16
    failing_file.fails_from = 100
    with pytest.raises(task_files.TransientStorageError, match="connection reset"):
        decode(failing_file)

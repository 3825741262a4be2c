"""Test ARC-to-WARC conversion and WARC reading with synthetic captures, some of them corrupt."""

import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from rentlens.llm import queries, storage, warc
from rentlens.llm.__main__ import main
from rentlens.llm.arc import ArcRecord, CorruptArchiveError, read_arc
from rentlens.llm.arc_conversion import convert_archives, check_conversion_complete
from rentlens.sources import scratch
from tests.llm.corpus import make_df, sort_rows, with_conflicting_columns
from tests.support import collect_sorted_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\n"
# A payload that itself looks like the end of a record and the start of another.
HEADER_LIKE_PAYLOAD = (
    b"\r\n\r\nhttp://a.example/ 192.0.2.9 20010101000000 text/html 3\n\xff" * 20
)[:1000]


def build_arc_file(version: int, *captures: tuple[str, str, bytes]) -> bytes:
    version_block = (
        "filedesc://old.arc",
        "19990101000000",
        f"{version} 0 Example\nURL ...\n".encode(),
    )
    v2_fields = " 200 abc123 - 0 old.arc" if version == 2 else ""
    return b"".join(
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
        for url, date, content in (version_block, *captures)
    )


def paths(spark, files):
    return make_df(
        spark, [(file and str(file), "x") for file in files], "path string, url string"
    )


@pytest.fixture(scope="module")
def crawl(tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("old crawl")
    v1_archive = build_arc_file(
        1,
        ("http://a.example/late", "20030101000000", HTTP_HEADER + HEADER_LIKE_PAYLOAD),
        (
            "http://a.example/a b",
            "200301020304",
            HTTP_HEADER + HEADER_LIKE_PAYLOAD[:999],
        ),
        ("dns:a.example", "20030101000000", HEADER_LIKE_PAYLOAD),
        ("http://a.example/empty", "20030101000000", HTTP_HEADER),
    )
    v2_archive = build_arc_file(
        2,
        (
            "http://b.example/small",
            "20010101000000",
            HTTP_HEADER + HEADER_LIKE_PAYLOAD[:999],
        ),
        (
            "http://b.example/early",
            "20010101000000",
            b"HTTP/1.0 200 OK\n\n" + HEADER_LIKE_PAYLOAD,
        ),
        ("http://b.example/tied", "20010101000000", HTTP_HEADER + HEADER_LIKE_PAYLOAD),
        (
            "http://b.example/huge",
            "20010101000000",
            HTTP_HEADER + HEADER_LIKE_PAYLOAD * 20_000,
        ),
    )
    (crawl_dir / "first.arc").write_bytes(v1_archive)
    (crawl_dir / "second.arc.gz").write_bytes(gzip.compress(v2_archive))
    return crawl_dir


@pytest.fixture(scope="module")
def converted(spark, crawl, tmp_path_factory):
    paths_df = paths(spark, [*crawl.iterdir(), crawl / "first.arc", None])
    return convert_archives(paths_df, str(tmp_path_factory.mktemp("new crawl")))


def test_gzip_members_of_any_size_match_stdlib(tmp_path):
    parts = [
        random.Random(size).randbytes(size) * 3
        for size in (0, 1, 171, 0, 5000, 200_000)
    ]
    parts.append(bytes(2**20))
    members = b"".join(storage.compress_gzip_member(part, 6) for part in parts)
    (tmp_path / "members.gz").write_bytes(members + gzip.compress(b"end"))
    with storage.unzipped(str(tmp_path / "members.gz")) as stream:
        assert (
            stream.read()
            == gzip.decompress(members) + b"end"
            == b"".join(parts) + b"end"
        )


def test_parses_v1_and_v2_headers():
    capture = ("http://a.example/x y", "20010203040506", b"one\ntwo")
    _, v1_record, _, v2_record = read_arc(
        io.BytesIO(build_arc_file(1, capture) + build_arc_file(2, capture))
    )
    common_fields = (
        capture[0],
        "2001-02-03T04:05:06Z",
        capture[2],
        "192.0.2.1",
        "text/html",
    )
    assert (v1_record, v2_record) == (
        ArcRecord(*common_fields),
        ArcRecord(*common_fields, "200", "abc123"),
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b"http://a.example/ 192.0.2.1 20010101000000 text/html 0\n", "version block"),
        (build_arc_file(3), "Unknown version"),
        (
            build_arc_file(1)
            + b"http://a.example/ 192.0.2.1 20010101000000 text/html\n",
            "No length",
        ),
        (
            build_arc_file(1, ("http://a.example/", "20010101000000", b"abc"))[:-2],
            "2 of 3",
        ),
        (
            build_arc_file(1, ("http://a.example/", "20010101000000", b"abc"))[:-1]
            + b"d",
            "does not end",
        ),
    ],
)
def test_corrupt_archive_raises_descriptive_error(content, complaint):
    with pytest.raises(CorruptArchiveError, match=complaint):
        list(read_arc(io.BytesIO(content)))


@pytest.mark.parametrize(
    ("version", "fields", "complaint"),
    [
        (2, "20010101000000 text/html", "version 2"),
        (1, "20011301000000 text/html", "not a date"),
    ],
)
def test_malformed_header_is_reported_without_affecting_next_record(
    version, fields, complaint
):
    malformed = (
        f"http://a.example/ 192.0.2.1 {fields} {len(HEADER_LIKE_PAYLOAD)}\n".encode()
        + HEADER_LIKE_PAYLOAD
    )
    version_block = build_arc_file(version)
    archive = build_arc_file(version, ("http://b.example/", "20010101", b"next"))
    _, bad_record, next_record = read_arc(
        io.BytesIO(version_block + malformed + b"\n" + archive[len(version_block) :])
    )
    assert complaint in bad_record.fault and bad_record.content == malformed
    assert (next_record.content, next_record.fault) == (b"next", None)


def test_parses_long_content_type():
    content_type = "text/html; " + "x=y " * 999 + "z"
    line = f"http://a.example/ 192.0.2.1 20010101000000 {content_type} 0\n"
    assert [*read_arc(io.BytesIO(build_arc_file(1) + line.encode()))][
        1
    ].content_type == content_type


def test_quarantines_only_the_capture_with_invalid_date(spark, tmp_path):
    captures = [
        (f"http://a.example/{n}", f"2001{12 + (n == 1)}01", HTTP_HEADER)
        for n in range(1000)
    ]
    (tmp_path / "crawl.arc").write_bytes(build_arc_file(1, *captures))
    report_df = convert_archives(
        paths(spark, [tmp_path / "crawl.arc"]), str(tmp_path / "out")
    )
    assert collect_sorted_rows(report_df, "records", "set_aside", "error") == [
        (1001, 1, None)
    ]
    type_counts = collect_sorted_rows(
        warc.read_warc(report_df).groupBy("record_type").count()
    )
    assert type_counts == [("metadata", 1), ("response", 999), ("warcinfo", 1)]


def test_converted_pages_match_brute_force_deduplication(spark, tmp_path):
    rng = random.Random(2)
    payloads = [
        b"",
        HEADER_LIKE_PAYLOAD[:999],
        HEADER_LIKE_PAYLOAD,
        HEADER_LIKE_PAYLOAD + b"x",
        HEADER_LIKE_PAYLOAD * 9,
    ]
    pages = [
        (page_id, rng.choice(payloads)) for page_id in [*range(-9, 40), None, 2**62]
    ]
    pages += pages[-4:]
    for version in (1, 2):
        captures = [
            (
                "http://a.example/",
                "20010101",
                f"HTTP/1 200\nX-Page-Id: {n}\n\n".encode() + payload,
            )
            for n, payload in pages[version - 1 :: 2]
        ]
        (tmp_path / f"{version}.arc").write_bytes(build_arc_file(version, *captures))
    expected, original_ids = [], {}
    for page_id, payload in sorted(
        pages, key=lambda page: (page[0] is None, -(page[0] or 0))
    ):
        is_revisit = len(payload) >= 1000 and payload in original_ids
        outcome = (
            ("revisit", original_ids[payload]) if is_revisit else ("response", None)
        )
        original_ids.setdefault(payload, page_id)
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *outcome)
        )
    paths_df = paths(spark, list(tmp_path.iterdir())).withColumnRenamed("path", "file")
    paths_df = (
        with_conflicting_columns(paths_df)
        .drop("path")
        .withColumnRenamed("file", "path")
    )
    assert collect_sorted_rows(queries.converted_pages(paths_df)) == sort_rows(expected)


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
def test_payloads_round_trip_and_deduplication_keeps_earliest_large_copy(
    converted, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert collect_sorted_rows(converted, "records", "revisits", "error") == [
        (5, 1, None),
        (5, 1, None),
    ]
    records = warc.with_originals(warc.read_warc(converted)).collect()
    assert len({row.record_id for row in records}) == 10
    captures = {row.url: row for row in records if row.record_type != "warcinfo"}
    payloads = {url: (row.original or row).payload for url, row in captures.items()}
    assert {url: (row.record_type, payloads[url]) for url, row in captures.items()} == {
        "http://a.example/late": ("revisit", HEADER_LIKE_PAYLOAD),
        "http://a.example/a%20b": ("response", HEADER_LIKE_PAYLOAD[:999]),
        "dns:a.example": ("resource", HEADER_LIKE_PAYLOAD),
        "http://a.example/empty": ("response", b""),
        "http://b.example/small": ("response", HEADER_LIKE_PAYLOAD[:999]),
        "http://b.example/early": ("response", HEADER_LIKE_PAYLOAD),
        "http://b.example/tied": ("revisit", HEADER_LIKE_PAYLOAD),
        "http://b.example/huge": ("response", HEADER_LIKE_PAYLOAD * 20_000),
    }
    for url, row in captures.items():
        assert row.payload_digest == hashlib.sha1(payloads[url]).hexdigest()
    revisit = captures["http://a.example/late"]
    assert (revisit.original.url, revisit.payload_bytes) == (
        "http://b.example/early",
        0,
    )
    assert revisit.http_headers == HTTP_HEADER.decode()
    assert captures["http://a.example/a%20b"].date == "2003-01-02T03:04:00Z"


def test_record_format_matches_warc_spec():
    assert warc.format_record(
        {"WARC-Type": "resource", "A": None, "B": "x\ny"}, b"abc"
    ) == (
        b"WARC/1.1\r\nWARC-Type: resource\r\nB: x%0Ay\r\n"
        b"WARC-Block-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\nContent-Length: 3\r\n"
        b"\r\nabc\r\n\r\n"
    )


def test_cli_rerun_writes_identical_bytes(crawl, converted, tmp_path):
    main(["convert_crawl", str(crawl), str(tmp_path)])
    original_files = [
        Path(path.removeprefix("file:"))
        for (path,) in collect_sorted_rows(converted, "path")
    ]
    rerun_files = sorted(tmp_path.iterdir())
    assert [(f.name, f.read_bytes()) for f in rerun_files] == [
        (f.name, f.read_bytes()) for f in original_files
    ]


def test_truncated_file_is_partially_converted(spark, tmp_path):
    archive = build_arc_file(
        1,
        *[("http://a.example/", "20010101000000", HTTP_HEADER + HEADER_LIKE_PAYLOAD)]
        * 3,
    )
    files = {
        "cut.arc": archive[:-9],
        "torn.arc.gz": gzip.compress(archive)[:20],
        "empty.arc": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    report_df = convert_archives(
        paths(spark, list(tmp_path.iterdir())), str(tmp_path / "out")
    )
    outcomes_df = report_df.selectExpr("records", "revisits", "error IS NOT NULL")
    assert collect_sorted_rows(outcomes_df) == [
        (0, 0, False),
        (0, 0, True),
        (3, 1, True),
    ]
    with pytest.raises(CorruptArchiveError, match="was not converted whole"):
        check_conversion_complete(report_df)


def test_block_digest_mismatch_raises(spark, tmp_path):
    record = warc.format_record({"WARC-Type": "resource"}, b"abc")
    (tmp_path / "bad.warc").write_bytes(record.replace(b"abc", b"abd"))
    with pytest.raises(PythonException, match="is damaged"):
        warc.read_warc(paths(spark, [tmp_path / "bad.warc"])).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    report_df = convert_archives(paths(spark, []), str(tmp_path))
    assert warc.with_originals(warc.read_warc(report_df)).collect() == []

"""Convert legacy ARC files to WARC, deduplicating repeated payloads.

The files are read twice so that payloads are never shuffled. The first pass hashes the payloads,
and Spark selects one capture per hash to store in full. The second pass streams each ARC file into
one WARC file, using a sorted list of its duplicate captures to replace them with revisit records.
"""

import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from rentlens.llm import storage, warc
from rentlens.llm.arc import (
    VERSION_BLOCK_PREFIX,
    ArcRecord,
    CorruptArchiveError,
    read_arc,
)
from rentlens.llm.tasks import Batches, rows_to_batches, map_batches
from rentlens.operators.lookups import join_lookup
from rentlens.sources import files
from rentlens.sources.scratch import materialize

# Below this payload size, a revisit record saves almost no space.
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "position": pa.int64(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "http_headers": pa.string(),
        "payload_hash": pa.binary(),
    }
)
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "records": pa.int64(),
        "revisits": pa.int64(),
        "set_aside": pa.int64(),
        "error": pa.string(),
    }
)


def convert_archives(
    archives: DataFrame,
    output_dir: str,
    *,
    precedence: Column | str = "date",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 6,
) -> DataFrame:
    """Write a gzipped WARC file to ``output_dir`` for each plain or gzipped ARC file in ``path``.

    A version block becomes a ``warcinfo`` record, an HTTP capture a ``response``, and anything else
    a ``resource``. Among responses that share a payload of at least ``min_revisit_bytes``, the one
    with the lowest ``precedence`` is kept and the others become ``revisit`` records pointing to it.
    Precedence is an expression over ``url``, ``date`` and ``http_headers``; nulls sort last, and
    ties are broken by path and position. Record ids and file names are deterministic, so a rerun
    writes identical bytes.

    A record with a malformed header is quarantined, byte for byte, as a ``metadata`` record.

    Returns one row per file: its ``source``, its output ``path``, counts of ``records``,
    ``revisits`` and quarantined records (``set_aside``), and an ``error`` if the rest of the file
    could not be parsed. Null and duplicate paths are skipped, and other columns are ignored. Empty
    payloads are converted normally, and each payload is held fully in memory during conversion.
    An input without paths produces no files and no rows.
    """
    output_dir = files.qualify_path(archives.sparkSession, output_dir)
    paths = warc.partition_by_path(archives)

    def convert_partition(batches: Batches) -> Batches:
        plan_rows = (row for batch in batches for row in batch.to_pylist())
        by_file = groupby(plan_rows, key=lambda row: row["path"])
        return rows_to_batches(
            (_convert_file(*entry, output_dir, compression_level) for entry in by_file),
            _REPORT_SCHEMA,
        )

    conversion_plan = (
        _find_revisits(paths, precedence, min_revisit_bytes)
        .unionByName(paths, allowMissingColumns=True)
        .repartition(max(paths.count(), 1), "path")
        .sortWithinPartitions("path", "position")
    )
    return materialize(map_batches(conversion_plan, convert_partition, _REPORT_SCHEMA))


def check_conversion_complete(report: DataFrame) -> None:
    """Raise ``CorruptArchiveError`` if ``convert_archives`` could not fully read a file."""
    if failure := report.filter(col("error").isNotNull()).first():
        raise CorruptArchiveError(
            f"{failure.source} was not converted whole: {failure.error}"
        )


def _find_revisits(
    paths: DataFrame, precedence: Column | str, min_bytes: int
) -> DataFrame:
    """Return the ``path`` and ``position`` of each duplicate capture, with its ``original``."""

    def index_partition(batches: Batches) -> Batches:
        file_paths = (path for batch in batches for path in batch["path"].to_pylist())
        return rows_to_batches(
            (row for path in file_paths for row in _index_captures(path, min_bytes)),
            _CAPTURES_SCHEMA,
        )

    rank = col(precedence) if isinstance(precedence, str) else precedence
    sort_keys = rank.isNull().alias("unranked"), rank.alias("rank"), "path", "position"
    capture = struct(*sort_keys, "record_id", "url", "date").alias("capture")
    captures = materialize(
        map_batches(paths, index_partition, _CAPTURES_SCHEMA).select(
            "payload_hash", capture
        )
    )
    originals = (
        captures.groupBy("payload_hash")
        .agg(F.min("capture").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        join_lookup(captures, materialize(originals), "payload_hash", uses="copies")
        .filter(col("capture.record_id") != col("original.record_id"))
        .select("capture.path", "capture.position", "original")
    )


def _index_captures(path: str, min_bytes: int) -> Iterator[tuple]:
    for position, record in enumerate(_TolerantArcReader(path)):
        if _is_http(record):
            http_headers, payload = warc.split_http(record.content)
            if len(payload) >= min_bytes:
                identifiers = (
                    _record_id(path, position, record),
                    _target_uri(record),
                    record.date,
                )
                payload_hash = hashlib.sha256(payload).digest()
                yield path, position, *identifiers, http_headers.decode(
                    "latin-1"
                ), payload_hash


def _convert_file(
    source: str, plan_rows: Iterator[dict], output_dir: str, compression_level: int
) -> tuple:
    """Convert one file. ``plan_rows`` has a row for the file, then its revisits by position."""
    stem = re.sub(r"(\.arc)?(\.gz)?$", "", posixpath.basename(source))
    file_name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    revisits = (row for row in plan_rows if row["position"] is not None)
    records = _TolerantArcReader(source)
    revisit = next(revisits, None)
    num_records = num_revisits = num_quarantined = 0
    with storage.created(f"{output_dir}/{file_name}") as stream:
        for position, record in enumerate(records):
            headers, block = _to_warc_record(record, file_name)
            if revisit and revisit["position"] == position:
                headers, block = _to_revisit_record(headers, block, revisit["original"])
                revisit, num_revisits = next(revisits, None), num_revisits + 1
            headers["WARC-Record-ID"] = _record_id(source, position, record)
            stream.write(
                storage.compress_gzip_member(
                    warc.format_record(headers, block), compression_level
                )
            )
            num_records += 1
            num_quarantined += record.fault is not None
    return (
        source,
        f"{output_dir}/{file_name}",
        num_records,
        num_revisits,
        num_quarantined,
        records.error,
    )


class _TolerantArcReader:
    """ARC reader that stops at unrecoverable corruption and stores the message in ``error``."""

    def __init__(self, path: str) -> None:
        self._path = path
        self.error: str | None = None

    def __iter__(self) -> Iterator[ArcRecord]:
        try:
            with storage.unzipped(self._path) as stream:
                yield from read_arc(stream)
        except (CorruptArchiveError, EOFError, zlib.error) as exc:
            self.error = str(exc)


def _to_warc_record(
    record: ArcRecord, file_name: str
) -> tuple[dict[str, str | None], bytes]:
    """Convert an ARC record to the equivalent WARC headers and content block."""
    if record.fault:
        headers = {
            "WARC-Type": "metadata",
            "WARC-Date": record.date,
            "Content-Type": "application/x-internet-archive",
            "ARC-Fault": record.fault,
        }
        return headers, record.content
    if record.url.startswith(VERSION_BLOCK_PREFIX):
        version = record.content.splitlines()[0].decode("utf-8", "replace")
        fields = f"format: WARC File Format 1.1\r\nconverted-from: {record.url}\r\n"
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Date": record.date,
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        return headers, f"{fields}arc-version: {version}\r\n".encode()
    if _is_http(record):
        record_type = "response"
        content_type = warc.HTTP_RESPONSE
        _, payload = warc.split_http(record.content)
    else:
        record_type = "resource"
        content_type = record.content_type or "application/octet-stream"
        payload = record.content
    headers = {
        "WARC-Type": record_type,
        "WARC-Date": record.date,
        "WARC-Target-URI": _target_uri(record),
        "WARC-IP-Address": (
            None if record.ip_address == "0.0.0.0" else record.ip_address
        ),
        "WARC-Payload-Digest": warc.digest(payload),
        "Content-Type": content_type,
        "ARC-Result-Code": record.result_code,
        "ARC-Checksum": record.checksum,
        "ARC-Location": record.location,
    }
    return headers, record.content


def _to_revisit_record(
    headers: dict, block: bytes, original: dict
) -> tuple[dict, bytes]:
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }
    return headers | revisit_headers, warc.split_http(block)[0]


def _is_http(record: ArcRecord) -> bool:
    return record.content.startswith(b"HTTP/")


def _target_uri(record: ArcRecord) -> str:
    return record.url.replace(" ", "%20")


def _record_id(path: str, position: int, record: ArcRecord) -> str:
    name = f"{path} {position} {record.date} {record.url}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"

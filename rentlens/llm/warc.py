"""Serialize WARC 1.1 records and read WARC files into a DataFrame."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from string import ascii_lowercase, digits
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
)

from rentlens.llm import storage
from rentlens.llm.arc import CorruptArchiveError
from rentlens.llm.tasks import Batches, rows_to_batches, map_batches
from rentlens.operators.lookups import join_lookup
from rentlens.sources.scratch import materialize

HTTP_RESPONSE = "application/http; msgtype=response"

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "http_headers": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
_BASE32_DIGITS = str.maketrans(
    ascii_lowercase + "234567", digits + ascii_lowercase[:22]
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, adding its length and block digest and omitting headers set to None."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = [
        f"{name}: {_escape_control_chars(value)}"
        for name, value in fields.items()
        if value is not None
    ]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines, "", ""]).encode(), block, b"\r\n\r\n"]
    )


def digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its headers (including the trailing blank line) and payload."""
    header_end = match.end() if (match := _BLANK_LINE.search(message)) else len(message)
    return message[:header_end], message[header_end:]


def http_header(name: str) -> Column:
    """Extract the first value of a header from the ``http_headers`` column, or null if missing."""
    pattern = rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)"
    return nullif(regexp_extract("http_headers", pattern, 1), lit(""))


def read_warc(archives: DataFrame, *, payloads: bool = True) -> DataFrame:
    """Read the plain or gzipped files in ``path`` as one row per record, using one task per file.

    ``payload_digest`` is a SHA-1 in lowercase hex. A revisit record has the original payload's
    digest but no payload of its own; see ``with_originals``. If ``payloads`` is false, tasks emit
    only metadata and ``payload`` is null. Null and duplicate paths are skipped. A truncated record
    or a SHA-1 block digest mismatch raises an error.
    """

    def read_file(path: str) -> Iterator[tuple]:
        with storage.unzipped(path) as stream:
            for headers, block in _iter_records(stream, path):
                *metadata, payload = _parse_record(headers, block)
                yield path, *metadata, len(payload), payload if payloads else None

    def read_partition(batches: Batches) -> Batches:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return rows_to_batches(
            (row for path in paths for row in read_file(path)), _RECORD_SCHEMA
        )

    return map_batches(partition_by_path(archives), read_partition, _RECORD_SCHEMA)


def partition_by_path(archives: DataFrame) -> DataFrame:
    """Return the distinct non-null values of ``path``, with one partition per path."""
    path = regexp_replace("path", "^(file:)?/+", "file:/").alias("path")
    paths = materialize(archives.select(path).dropna().distinct())
    return paths.repartition(max(paths.count(), 1))


def with_originals(records: DataFrame) -> DataFrame:
    """Add an ``original`` struct with the row referenced by ``refers_to``, or null if none exists.

    The input is materialized first, so select only the columns that are needed.
    """
    records = materialize(records.drop("original"))
    has_reference = col("refers_to").isNotNull()
    reference_counts = (
        records.filter(has_reference)
        .groupBy("refers_to")
        .agg(count("*").alias("_uses"))
    )
    records_by_id = records.select(
        col("record_id").alias("refers_to"), struct("*").alias("original")
    )
    originals = materialize(
        reference_counts.join(records_by_id, "refers_to", "left").dropDuplicates(
            ["refers_to"]
        )
    )
    resolved = join_lookup(
        records.filter(has_reference), originals, "refers_to", uses="_uses"
    )
    return records.filter(~has_reference).unionByName(
        resolved.drop("_uses"), allowMissingColumns=True
    )


def _escape_control_chars(value: str) -> str:
    return (
        value
        if value.isprintable()
        else _CONTROL.sub(lambda match: quote(match[0]), value)
    )


def _iter_records(
    stream: BinaryIO, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its content block."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers, name = {}, ""
        while field := stream.readline().decode("utf-8", "replace").rstrip("\r\n"):
            if field[0] in " \t" and name:
                headers[name] += f" {field.strip()}"
            else:
                raw_name, _, value = field.partition(":")
                headers[name := raw_name.lower()] = value.strip(" \t")
        content_length = headers.get("content-length", "")
        if not line.startswith(b"WARC/") or not content_length.isdecimal():
            raise CorruptArchiveError(f"{path} has no valid record at {line[:80]!r}")
        block = storage.read_up_to(stream, int(content_length))
        expected_digest = _sha1_hex(headers.get("warc-block-digest"))
        if len(block) < int(content_length) or expected_digest not in (
            None,
            hashlib.sha1(block).hexdigest(),
        ):
            raise CorruptArchiveError(
                f"Record {headers.get('warc-record-id')} of {path} is damaged"
            )
        yield headers, block


def _parse_record(headers: Mapping[str, str], block: bytes) -> tuple:
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = split_http(block) if is_http else (b"", block)
    if headers.get("warc-type") == "revisit":
        payload_digest = _sha1_hex(headers.get("warc-payload-digest"))
    else:
        payload_digest = hashlib.sha1(payload).hexdigest()
    header_names = (
        "warc-record-id",
        "warc-type",
        "warc-date",
        "warc-target-uri",
        "warc-refers-to",
    )
    return (
        *map(headers.get, header_names),
        http_headers.decode("latin-1") or None,
        payload_digest,
        payload,
    )


def _sha1_hex(labelled_digest: str | None) -> str | None:
    """Convert a base32 or hex SHA-1 digest to unprefixed hex. Return None for other algorithms."""
    algorithm, _, value = (labelled_digest or "").lower().partition(":")
    if algorithm != "sha1":
        return None
    return (
        f"{int(value.translate(_BASE32_DIGITS), 32):040x}"
        if len(value) == 32
        else value
    )

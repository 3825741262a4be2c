"""Parser for legacy ARC files, versions 1 and 2.

A record consists of a header line, a payload of the declared length, and a line feed. The first
record, whose URL is ``filedesc://...``, declares the version, which determines the header fields.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

from rentlens.llm.storage import read_up_to

# Version 1: URL, IP address, date, content type, length. Version 2 has five more fields before the
# length: result code, checksum, location, offset, file name. Old crawlers left spaces in URLs and
# content types, so the patterns anchor on the date and on the end of the line.
_COMMON_FIELDS_PATTERN = (
    r"(?>(?P<url>\S.*?) (?P<ip_address>\S+) (?P<date>\d{8,17}) )(?P<content_type>.*?)"
)
_V2_FIELDS_PATTERN = (
    r"(?P<result_code>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
)
HEADER_PATTERNS = {
    1: re.compile(rf"{_COMMON_FIELDS_PATTERN} (?P<length>\d{{1,18}})", re.ASCII),
    2: re.compile(
        rf"{_COMMON_FIELDS_PATTERN} {_V2_FIELDS_PATTERN} (?P<length>\d{{1,18}})",
        re.ASCII,
    ),
}
VERSION_BLOCK_PREFIX = "filedesc://"

_DECLARED_LENGTH_PATTERN = re.compile(r" (\d{1,18})\Z", re.ASCII)
_MAX_LINE_BYTES = 2**24
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


class CorruptArchiveError(ValueError):
    """Raised when an archive is corrupt and the start of the next record cannot be determined."""


@dataclass(frozen=True)
class ArcRecord:
    """A record's content and header fields. ``date`` is in ISO 8601; unknown fields are None.

    If the header is malformed, ``fault`` holds the error, the URL is empty, and the date comes from
    the previous record. The raw header line is prepended to the content so that no data is lost.
    """

    url: str
    date: str
    content: bytes
    ip_address: str | None = None
    content_type: str | None = None
    result_code: str | None = None
    checksum: str | None = None
    location: str | None = None
    fault: str | None = None


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield records from an uncompressed stream of one or more concatenated ARC files.

    A malformed header affects only its own record, provided that its declared length is correct.
    """
    version, previous_date = None, _UNKNOWN_DATE
    while raw_line := stream.readline(_MAX_LINE_BYTES):
        if not (line := raw_line.strip().decode("utf-8", "replace")):
            continue
        is_version_block = line.startswith(VERSION_BLOCK_PREFIX)
        if not is_version_block and version is None:
            raise CorruptArchiveError("The file does not begin with a version block")
        if not (length_match := _DECLARED_LENGTH_PATTERN.search(line)):
            raise CorruptArchiveError(f"No length is declared in {line[:200]!r}")
        length = int(length_match[1])
        if len(content := read_up_to(stream, length)) < length:
            raise CorruptArchiveError(
                f"{len(content)} of {length} declared bytes follow {line[:200]!r}"
            )
        if is_version_block:
            version = {b"1 ": 1, b"2 ": 2}.get(content[:2])
            if version is None:
                raise CorruptArchiveError(f"Unknown version in {content[:20]!r}")
        elif stream.read(1) not in (b"\n", b"\r", b""):
            raise CorruptArchiveError(
                f"The record does not end where {line[:200]!r} declares"
            )
        try:
            record = _parse_record(line, version, content)
        except ValueError as error:
            record = ArcRecord("", previous_date, raw_line + content, fault=str(error))
        previous_date = record.date
        yield record


def _parse_record(line: str, version: int, content: bytes) -> ArcRecord:
    if not (match := HEADER_PATTERNS[version].fullmatch(line)):
        raise ValueError(f"Not a header line of version {version}")
    fields = match.groupdict()
    url = fields.pop("url")
    timestamp = fields.pop("date").ljust(14, "0")
    _ = fields.pop("length")
    try:
        date = datetime.fromisoformat(f"{timestamp[:8]}T{timestamp[8:14]}")
    except ValueError as error:
        raise ValueError(f"{timestamp} is not a date") from error
    known_fields = {
        name: value
        for name, value in fields.items()
        if value not in ("", "-", "no-type")
    }
    return ArcRecord(url, f"{date.isoformat()}Z", content, **known_fields)

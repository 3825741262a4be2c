"""Reaching files from inside a task, where Hadoop's API is not at hand.

Paths are qualified, as ``files.qualified`` gives them. This module is sent to tasks by value.
"""

import io
import os
import posixpath
import re
import stat
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# A file is fetched in ranges of this size.
RANGE_BYTES = 2**20

FileEntry = tuple[str, datetime | None, int | None]


class TransientStorageError(Exception):
    """A read failed for reasons that say nothing about the file's content, and is worth a retry."""


def is_local_path(path: str) -> bool:
    return path.startswith(("/", "file:"))


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a path, and the path within it."""
    if is_local_path(path):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def entries(
    folder: str, is_wanted: Callable[[str], bool] = bool
) -> Iterator[FileEntry]:
    """The name, time of change and size of what lies in a folder. A subfolder has no size.

    A mounted folder is read as the entries are asked for. Arrow lists any other in one piece.
    """
    system, location = resolve_arrow_path(folder)
    if is_local_path(folder):
        yield from _iter_local_entries(location, is_wanted)
        return
    for entry in system.get_file_info(fs.FileSelector(location)):
        if is_wanted(entry.base_name):
            is_folder = entry.type == fs.FileType.Directory
            yield entry.base_name, entry.mtime, None if is_folder else entry.size or 0


def open_seekable(path: str) -> BinaryIO:
    """A file to seek in, of which only the ranges that are read get fetched."""
    system, location = resolve_arrow_path(path)
    return io.BufferedReader(
        _RangeReader(system.open_input_file(location)), RANGE_BYTES
    )


def read_bytes(path: str) -> bytes:
    system, location = resolve_arrow_path(path)
    with system.open_input_stream(location, compression=None) as stream:
        return stream.read()


def write_bytes(path: str, content: bytes) -> None:
    """Write a file, which takes its name only once it is whole."""
    system, location = resolve_arrow_path(path)
    system.create_dir(posixpath.dirname(location))
    draft = f"{location}.draft-{uuid.uuid4().hex}"
    with system.open_output_stream(draft, compression=None) as stream:
        stream.write(content)
    system.move(draft, location)


def make_folder(path: str) -> None:
    system, location = resolve_arrow_path(path)
    system.create_dir(location)


def _iter_local_entries(
    folder: str, is_wanted: Callable[[str], bool]
) -> Iterator[FileEntry]:
    with os.scandir(os.fsencode(folder)) as found:
        for entry in found:
            if not is_wanted(name := entry.name.decode(errors="replace")):
                continue
            try:
                status = entry.stat()
            except FileNotFoundError:
                continue
            modified_at = datetime.fromtimestamp(status.st_mtime, timezone.utc)
            yield name, modified_at, (
                None if stat.S_ISDIR(status.st_mode) else status.st_size
            )


class _RangeReader(io.RawIOBase):
    """Tells a failing store from an impossible position, which only a damaged file asks for."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._place = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if (place := offset + (0, self._place, self._size)[whence]) < 0:
            raise OSError(f"There is no position {place} in a file")
        self._place = place
        return place

    def readinto(self, buffer: memoryview) -> int:
        if (wanted := min(len(buffer), self._size - self._place)) <= 0:
            return 0
        try:
            data = self._file.read_at(wanted, self._place)
        except OSError as error:
            raise TransientStorageError(str(error)) from error
        buffer[: len(data)] = data
        self._place += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()

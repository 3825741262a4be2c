"""Stream files to and from shared storage inside tasks, for formats that Spark cannot write."""

import io
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from rentlens.sources.task_files import resolve_arrow_path

_BUFFER_BYTES = 2**16
# Add to zlib's wbits to select the gzip format.
_GZIP_WBITS_OFFSET = 16


def open_file(path: str) -> io.BufferedReader:
    """Open a seekable file for reading. ``path`` must be a fully qualified Hadoop path."""
    filesystem, fs_path = resolve_arrow_path(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), _BUFFER_BYTES)


@contextmanager
def unzipped(path: str) -> Iterator[BinaryIO]:
    """Open a file for reading, transparently decompressing it if it is gzipped."""
    with open_file(path) as stream:
        is_gzip = stream.peek(2).startswith(b"\x1f\x8b")
        yield (
            io.BufferedReader(_GzipMemberReader(stream), _BUFFER_BYTES)
            if is_gzip
            else stream
        )


def compress_gzip_member(content: bytes, level: int) -> bytes:
    """Compress one gzip member, sizing zlib's tables to the content to cut initialization cost."""
    window_bits = (
        min(len(content).bit_length() + 1, zlib.MAX_WBITS) if len(content) > 511 else 10
    )
    compressor = zlib.compressobj(
        level, wbits=_GZIP_WBITS_OFFSET + window_bits, memLevel=window_bits - 7
    )
    return compressor.compress(content) + compressor.flush()


class _GzipMemberReader(io.RawIOBase):
    """Reader for concatenated gzip members. ``GzipFile`` is slow on small, page-sized members."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._unread = b""
        self._member = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            compressed := self._unread or self._stream.read(_BUFFER_BYTES // 4)
        ) or self._member:
            decompressor = self._member or zlib.decompressobj(
                _GZIP_WBITS_OFFSET + zlib.MAX_WBITS
            )
            decompressed = decompressor.decompress(compressed, len(buffer))
            self._member = None if decompressor.eof else decompressor
            self._unread = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed and not decompressor.eof:
                raise EOFError("The file ends inside a gzip member")
        return 0


def read_up_to(stream: BinaryIO, size: int) -> bytes:
    """Read up to ``size`` bytes in chunks, so an incorrect declared size cannot over-allocate."""
    chunks = []
    while size > 0 and (chunk := stream.read(min(size, 2**24))):
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)


@contextmanager
def created(path: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it to ``path`` on success.

    A failed task leaves no partial file at ``path``. A task retry overwrites the file with
    identical content.
    """
    filesystem, fs_path = resolve_arrow_path(path)
    parent_dir = posixpath.dirname(fs_path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, fs_path)

"""Read and write token id files in the Zstandard seekable format, with one frame per document.

    document frames | directory | seek table

The seek table stores each frame's compressed and uncompressed size, and the low 32 bits of the
XXH64 of its uncompressed bytes. The directory stores the token id width and each frame's
``doc_id``. Both are skippable frames, so any Zstandard tool decompresses the file to the raw
little-endian token ids.
"""

import io
import struct
from collections.abc import Iterable
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Constants of the Zstandard seekable format.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

_FRAME_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
# Directory layout: checksum, bytes per token id, then a doc_id and null flag per document.
_CHECKSUM = struct.Struct("<I")
_DOC_ID_ENTRY = struct.Struct("<q?")


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def write_documents(
    stream: BinaryIO,
    documents: Iterable[tuple[int | None, np.ndarray]],
    width: int,
    level: int,
) -> None:
    """Write (doc_id, token_ids) pairs incrementally, using ``width`` bytes per token id."""
    compressor = zstandard.ZstdCompressor(level=level)
    entries = bytearray()
    directory = bytearray([width])
    for doc_id, token_ids in documents:
        uncompressed = token_ids.astype(f"<u{width}").tobytes()
        frame = compressor.compress(uncompressed)
        stream.write(frame)
        entries += _ENTRY.pack(len(frame), len(uncompressed), _checksum(uncompressed))
        directory += _DOC_ID_ENTRY.pack(doc_id or 0, doc_id is None)
    frame = _skippable(
        SKIPPABLE_MAGIC, _CHECKSUM.pack(_checksum(directory)) + directory
    )
    entries += _ENTRY.pack(len(frame), 0, _checksum(b""))
    footer = _FOOTER.pack(len(entries) // _ENTRY.size, CHECKSUM_FLAG, SEEKABLE_MAGIC)
    stream.write(frame + _skippable(SEEK_TABLE_MAGIC, entries + footer))


class DocumentReader:
    """Random-access reader for a token file. Opening it reads metadata and decompresses nothing.

    ``doc_ids`` lists the document ids in file order, and ``starts`` holds their token offsets.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = stream.seek(0, io.SEEK_END) - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(self._bytes(table_end, _FOOTER.size))
        if (flags, magic) != (CHECKSUM_FLAG, SEEKABLE_MAGIC) or not n_frames:
            raise CorruptFileError(
                "The file does not end in a seek table with checksums"
            )
        seek_table = self._bytes(
            table_end - n_frames * _ENTRY.size, n_frames * _ENTRY.size
        )
        entries = np.frombuffer(seek_table, "<u4").reshape(-1, 3).astype(np.int64)
        self._sizes, self._plain_sizes, self._checksums = entries.T
        self._offsets = np.cumsum(self._sizes) - self._sizes

        payload = self._frame(n_frames - 1)[_FRAME_HEADER.size :]
        checksum = payload[: _CHECKSUM.size]
        directory = payload[_CHECKSUM.size :]
        if checksum != _CHECKSUM.pack(_checksum(directory)):
            raise CorruptFileError("The directory does not match its checksum")
        self._width = directory[0]
        self.doc_ids = [
            None if is_null else doc_id
            for doc_id, is_null in _DOC_ID_ENTRY.iter_unpack(directory[1:])
        ]
        self.starts = (np.cumsum(self._plain_sizes) - self._plain_sizes)[
            :-1
        ] // self._width

    def read(self, position: int) -> np.ndarray:
        """Read, decompress and verify the token ids of the document at ``position``."""
        try:
            uncompressed = self._decompressor.decompress(self._frame(position))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Document {self.doc_ids[position]} is unreadable"
            ) from error
        expected = self._plain_sizes[position], self._checksums[position]
        if (len(uncompressed), _checksum(uncompressed)) != expected:
            raise CorruptFileError(
                f"Document {self.doc_ids[position]} does not match its checksum"
            )
        return np.frombuffer(uncompressed, f"<u{self._width}")

    def _frame(self, position: int) -> bytes:
        return self._bytes(int(self._offsets[position]), int(self._sizes[position]))

    def _bytes(self, offset: int, size: int) -> bytes:
        self._stream.seek(max(offset, 0))
        if offset < 0 or len(data := self._stream.read(size)) < size:
            raise CorruptFileError("The file is cut short")
        return data


def _skippable(magic: int, payload: bytes) -> bytes:
    return _FRAME_HEADER.pack(magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF

"""A batch and streaming Spark data source that lists the top level of a delivery folder.

Spark's built-in file sources skip empty files and dotfiles, and hold the full listing in memory.
This source returns every entry without opening it, and paginates the listing. Its options are:

* ``path``: the fully qualified folder path.
* ``pattern``: a case-sensitive glob that names must match.
* ``tasks``: the number of tasks for a batch listing.
* ``ledger``: a dedicated folder for the metadata log of files that a stream has admitted.
* ``files_per_batch``: the maximum number of files that a stream admits at a time.

This module is pickled by value for Spark's Python workers.
"""

import posixpath
import zlib
from collections.abc import Callable, Iterator, Mapping
from fnmatch import fnmatchcase
from itertools import islice

import pyarrow as pa
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.pandas.types import to_arrow_schema

from rentlens.sources import task_files

# ``path`` is relative to the delivery, and ``location`` is the full path that tasks open.
# ``size_bytes`` is null for subfolders.
LISTING_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modified_at", TimestampType()),
        StructField("size_bytes", LongType()),
        StructField("location", StringType()),
    ]
)

FILES_PER_PAGE = 10_000
# Maximum metadata log size whose file names are held in memory. Larger logs are checked by shard.
LEDGER_BYTES_AT_ONCE = 2**27


class DeliverySource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "rentlens_delivery"

    def schema(self) -> StructType:
        return LISTING_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return FolderReader(self.options)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return FolderStreamReader(self.options)


class FolderReader(DataSourceReader):
    """Batch reader in which every task lists all names, but only stats those in its own shard."""

    def __init__(self, options: Mapping[str, str]):
        self._folder = options["path"].rstrip("/")
        self._pattern = options.get("pattern", "*")
        self._tasks = int(options.get("tasks", 1))

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(shard) for shard in range(self._tasks)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            self.entries(lambda name: _share(name, self._tasks) == partition.value)
        )

    def entries(self, name_filter: Callable[[str], bool]) -> Iterator[tuple]:
        def matches(name: str) -> bool:
            return fnmatchcase(name, self._pattern) and name_filter(name)

        for name, modified_at, size in task_files.entries(self._folder, matches):
            yield name, modified_at, size, f"{self._folder}/{name}"


class FolderStreamReader(DataSourceStreamReader):
    """Stream reader that emits each file once, deduplicated by name and regardless of its age.

    An offset is a page count in the metadata log. Files are logged before they are reported to
    Spark and pages are immutable, so a batch replayed after a restart has exactly the same files.
    """

    def __init__(self, options: Mapping[str, str]):
        self._folder = FolderReader(options)
        self._ledger = FileMetadataLog(options["ledger"])
        self._limit = (
            int(options["files_per_batch"]) if "files_per_batch" in options else None
        )
        self._backlog: Iterator[tuple] = iter(())

    def initialOffset(self) -> dict:
        return {"pages": 0}

    def latestOffset(self) -> dict:
        """Advance the offset from the backlog, relisting the folder only once it is exhausted."""
        if not self._admit():
            self._backlog = self._unseen()
            self._admit()
        return {"pages": self._ledger.pages}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(page_idx) for page_idx in range(start["pages"], end["pages"])
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:
            yield self._ledger.read(partition.value)

    def _admit(self) -> bool:
        has_new_files = False
        for page in _to_record_batches(islice(self._backlog, self._limit)):
            self._ledger.append(page)
            has_new_files = True
        return has_new_files

    def _unseen(self) -> Iterator[tuple]:
        num_shards = self._ledger.measure() // LEDGER_BYTES_AT_ONCE + 1
        for shard in range(num_shards):
            yield from self._unseen_in(shard, num_shards)

    def _unseen_in(self, shard: int, num_shards: int) -> Iterator[tuple]:
        seen = self._ledger.names(shard, num_shards)
        unseen = self._folder.entries(
            lambda name: _share(name, num_shards) == shard and name not in seen
        )
        return (entry for entry in unseen if entry[2] is not None)


class FileMetadataLog:
    """Append-only log of admitted files, stored as pages ``0.arrow``, ``1.arrow`` and so on."""

    def __init__(self, folder: str):
        self._folder = folder.rstrip("/")
        self.pages = 0
        self._share = None
        self._names = set()
        self._pages_read = 0

    def measure(self) -> int:
        """Refresh the page count from storage and return the log's total size in bytes."""
        task_files.make_folder(self._folder)
        self.pages, total_bytes = 0, 0
        for _, _, size in task_files.entries(
            self._folder, lambda name: name.endswith(".arrow")
        ):
            self.pages, total_bytes = self.pages + 1, total_bytes + size
        return total_bytes

    def append(self, page: pa.RecordBatch) -> None:
        task_files.write_bytes(self._path(self.pages), page.serialize().to_pybytes())
        self.pages += 1

    def read(self, page_idx: int) -> pa.RecordBatch:
        serialized = task_files.read_bytes(self._path(page_idx))
        return pa.ipc.read_record_batch(serialized, to_arrow_schema(LISTING_SCHEMA))

    def names(self, shard: int, num_shards: int) -> set[str]:
        """Return the file names in a shard. Consecutive calls for it read only new pages."""
        if self._share != (shard, num_shards):
            self._share, self._names, self._pages_read = (shard, num_shards), set(), 0
        for page_idx in range(self._pages_read, self.pages):
            page_names = self.read(page_idx)["path"].to_pylist()
            self._names.update(
                name for name in page_names if _share(name, num_shards) == shard
            )
        self._pages_read = self.pages
        return self._names

    def _path(self, page_idx: int) -> str:
        return posixpath.join(self._folder, f"{page_idx}.arrow")


def _share(name: str, num_shards: int) -> int:
    return zlib.crc32(name.encode()) % num_shards


def _to_record_batches(entries: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while page := list(islice(entries, FILES_PER_PAGE)):
        yield pa.record_batch(list(zip(*page)), schema=to_arrow_schema(LISTING_SCHEMA))

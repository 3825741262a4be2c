"""Version log for a Parquet warehouse, with one ``_versions/<n>.json`` manifest per version."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from rentlens.schemas import WAREHOUSE
from rentlens.sources import files
from rentlens.sources.segments import Segment


@dataclass(frozen=True)
class Version:
    """A point-in-time snapshot of every table's segments.

    ``is_load`` marks a version that wrote fact tables, and ``loads`` is the running count of such
    versions. ``batch`` is the id of the last committed streaming micro-batch.
    """

    number: int
    tables: Mapping[str, Sequence[Segment]]
    loads: int = 0
    is_load: bool = False
    batch: int | None = None

    @property
    def folders(self) -> set[str]:
        return {
            segment.folder for segments in self.tables.values() for segment in segments
        }


@dataclass(frozen=True)
class VersionLog:
    """Versions of the warehouse at ``root``. An ``<n>.oldest`` marker expires those before n."""

    spark: SparkSession
    root: str

    def numbers(self) -> list[int]:
        """Return the unexpired version numbers in ascending order."""
        manifest_numbers, marker_numbers = self._listing()
        return [
            number
            for number in manifest_numbers
            if number >= max(marker_numbers, default=0)
        ]

    def read(self, number: int) -> Version:
        manifest = json.loads(files.read_bytes(self.spark, self._path(number)))
        tables = {
            table: [Segment(**segment) for segment in segments]
            for table, segments in manifest.pop("tables").items()
        }
        return Version(tables=tables, **manifest)

    def current(self) -> Version:
        numbers = self.numbers()
        return self.read(numbers[-1]) if numbers else self.unversioned()

    def unversioned(self) -> Version:
        """Build version 0 from any existing unversioned ``<table>.parquet`` tables."""
        candidates = (Segment(table, f"{table}.parquet") for table in WAREHOUSE)
        existing = (
            seg
            for seg in candidates
            if files.exists(self.spark, f"{self.root}/{seg.folder}")
        )
        return Version(0, {segment.table: [segment] for segment in existing})

    def publish(self, version: Version) -> None:
        """Commit ``version`` as current. Fails if another writer already committed its number."""
        self._write(self._path(version.number), json.dumps(asdict(version)))

    def retire_before(self, number: int) -> None:
        """Atomically expire all versions before ``number``, then delete those this run wrote."""
        manifest_numbers, marker_numbers = self._listing()
        if number > max(marker_numbers, default=manifest_numbers[0]):
            self._write(self._path(number, "oldest"), "")
        for suffix, numbers in {
            "json": manifest_numbers,
            "oldest": marker_numbers,
        }.items():
            for expired in filter(lambda n: n < number, numbers):
                files.remove_if_owned(self.spark, self._path(expired, suffix))

    def _listing(self) -> tuple[list[int], list[int]]:
        name_parts = [
            name.partition(".") for name in files.list_names(self.spark, self._folder)
        ]
        manifest_numbers = sorted(
            int(stem) for stem, _, suffix in name_parts if suffix == "json"
        )
        return manifest_numbers, [
            int(stem) for stem, _, suffix in name_parts if suffix == "oldest"
        ]

    def _write(self, path: str, text: str) -> None:
        files.write_bytes(self.spark, path, text.encode())
        files.mark_owned(self.spark, path)

    def _path(self, number: int, suffix: str = "json") -> str:
        return f"{self._folder}/{number}.{suffix}"

    @property
    def _folder(self) -> str:
        return f"{self.root}/_versions"

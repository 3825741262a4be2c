"""Expire old loads from a Parquet warehouse using mark-and-sweep garbage collection."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from rentlens.sources import files, segments
from rentlens.sources.warehouse import ParquetWarehouse

log = logging.getLogger(__name__)

DEFAULT_RETAINED_LOADS = 2


@dataclass(frozen=True)
class ExpiryReport:
    """The expired versions and the size in bytes of each unreferenced folder.

    ``freed`` folders were deleted. ``reclaimable`` folders are equally safe to delete, but another
    run wrote them, so deletion is left to the data owner.
    """

    expired_versions: list[int]
    freed: Mapping[str, int]
    reclaimable: Mapping[str, int]


def expire_versions(
    warehouse: ParquetWarehouse, keep: int = DEFAULT_RETAINED_LOADS
) -> ExpiryReport:
    """Retain the latest ``keep`` loads and every version since, and expire all earlier versions.

    A retained version keeps all its segments, regardless of their age. Orphaned segments from
    failed loads belong to no version and are swept too, so this must not run during a load.

    Versions are retired before any folder is deleted, so an interrupted expiry never leaves a
    version partially readable, and rerunning it completes the cleanup.
    """
    if keep < 1:
        raise ValueError("At least one load must be kept")
    spark = warehouse.spark
    versions = warehouse.versions
    initial_numbers = versions.numbers()
    if retained_loads := warehouse.loads()[-keep:]:
        versions.retire_before(retained_loads[0].number)
    retained_numbers = versions.numbers()

    retained_versions = [versions.read(number) for number in retained_numbers] or [
        versions.unversioned()
    ]
    referenced_folders = set().union(
        *(version.folders for version in retained_versions)
    )
    names = files.list_names(spark, warehouse.segments.path(segments.FOLDER))
    all_folders = {
        f"{segments.FOLDER}/{name}" for name in names
    } | versions.unversioned().folders
    freed, reclaimable = {}, {}
    for folder in sorted(all_folders - referenced_folders):
        path = warehouse.segments.path(folder)
        size = files.size_in_bytes(spark, path)
        (freed if warehouse.segments.discard(folder) else reclaimable)[path] = size

    report = ExpiryReport(
        sorted(set(initial_numbers) - set(retained_numbers)), freed, reclaimable
    )
    log.info(
        "%d versions expired and %d bytes were freed; %d bytes of other runs can be deleted",
        len(report.expired_versions),
        sum(freed.values()),
        sum(reclaimable.values()),
    )
    return report

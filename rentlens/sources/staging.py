"""Staged writes that replace a directory only after its new contents are fully written.

New data is written to a hidden staging directory next to the target and then renamed into place. A
job that fails before the rename changes nothing, and a job can safely read the directory it
overwrites. Jobs with multiple outputs use ``together`` to defer renames until all writes complete.

The previous data is deleted only if the current run wrote it. Otherwise it is archived in the
sibling ``_superseded`` directory for the data owner to restore or delete.

A directory rename is a single cheap operation on HDFS and mounted disks. Object stores copy files.
"""

import logging
import posixpath
import uuid
from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from rentlens.sources import files

log = logging.getLogger(__name__)

SUPERSEDED = "_superseded"

# Modification time and size of each directory published by this run, recorded at publish time.
_published_fingerprints: dict[str, tuple[int, int]] = {}

# Maps each target path in the enclosing ``together`` blocks to its staging directory.
_pending_writes: ContextVar[ChainMap[str, str] | None] = ContextVar(
    "waiting", default=None
)


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path whose contents replace ``path`` if the block succeeds.

    Run any pre-publish validation inside the block. Assumes a single writer per directory.
    """
    path = files.qualify_path(spark, path)
    with together(spark):
        if path in (pending := _pending_writes.get()):
            raise ValueError(f"{path} is written twice before it is published")
        staging_dir = files.make_unique_path(spark, _hidden_sibling_path(path, "draft"))
        try:
            yield _staged_data_path(staging_dir)
        finally:
            pending[path] = staging_dir


@contextmanager
def together(spark: SparkSession) -> Iterator[None]:
    """Publish all directories staged in this block on exit, or none of them on error.

    Reads inside the block see the staged data, so it can be reused or audited, while other readers
    see the previous data. DataFrames over staged data must not be used after the block exits.
    Nested blocks defer publishing to the outermost block.

    If the process is killed during the final renames, each directory is intact but some are stale.
    """
    outer, staging_dirs = _pending_writes.get(), {}
    token = _pending_writes.set(
        ChainMap(staging_dirs) if outer is None else outer.new_child(staging_dirs)
    )
    try:
        yield
        if outer is None:
            _publish_staged(spark, staging_dirs)
        else:
            outer.update(staging_dirs)
            staging_dirs.clear()
    finally:
        _pending_writes.reset(token)
        for staging_dir in staging_dirs.values():
            files.remove_if_owned(spark, staging_dir)


def current(spark: SparkSession, path: str) -> str | None:
    """Resolve the path to read a directory from, or return None if it does not exist.

    Returns ``path`` unless the caller has an unpublished staged write for it, or a writer was
    interrupted after moving the old directory aside but before moving the new one into place.
    """
    if (pending := _pending_writes.get()) and (
        staging_dir := pending.get(files.qualify_path(spark, path))
    ):
        return _staged_data_path(staging_dir)
    if files.exists(spark, path):
        return path
    backup_path = _hidden_sibling_path(files.qualify_path(spark, path), "outgoing")
    return backup_path if files.exists(spark, backup_path) else None


def _publish_staged(spark: SparkSession, staging_dirs: Mapping[str, str]) -> None:
    renames = []
    is_own = dict.fromkeys(staging_dirs, False)
    for path, staging_dir in staging_dirs.items():
        if files.exists(spark, path):
            _archive_or_delete_previous(spark, path, is_own=False)
            is_own[path] = _published_fingerprints.get(path) == _get_fingerprint(
                spark, path
            )
            renames.append((path, _hidden_sibling_path(path, "outgoing")))
        renames.append((_staged_data_path(staging_dir), path))
    _rename_with_rollback(spark, renames)
    for path in staging_dirs:
        _published_fingerprints[path] = _get_fingerprint(spark, path)
        _archive_or_delete_previous(spark, path, is_own=is_own[path])


def _rename_with_rollback(
    spark: SparkSession, renames: Sequence[tuple[str, str]]
) -> None:
    """Apply the renames in order, rolling back the completed ones if any fails."""
    for index, rename in enumerate(renames):
        try:
            files.rename(spark, *rename)
        except Exception:
            for source, target in reversed(renames[:index]):
                files.rename(spark, target, source)
            raise


def _archive_or_delete_previous(
    spark: SparkSession, path: str, *, is_own: bool
) -> None:
    if not files.exists(spark, backup_path := _hidden_sibling_path(path, "outgoing")):
        return
    if is_own:
        files.remove_if_owned(spark, files.mark_owned(spark, backup_path))
        return
    parent, name = posixpath.split(path)
    now = datetime.now(timezone.utc)
    archive_path = (
        f"{parent}/{SUPERSEDED}/{name}-{now:%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    )
    files.rename(spark, backup_path, archive_path)
    log.info("The earlier %s is kept in %s", name, archive_path)


def _get_fingerprint(spark: SparkSession, path: str) -> tuple[int, int]:
    return files.get_modification_time(spark, path), files.size_in_bytes(spark, path)


def _staged_data_path(staging_dir: str) -> str:
    """Return a data subdirectory, since Spark warns when reading a hidden directory directly."""
    return f"{staging_dir}/draft"


def _hidden_sibling_path(path: str, suffix: str) -> str:
    """Return a sibling path prefixed with an underscore so that readers of the parent skip it."""
    parent, name = posixpath.split(path)
    return f"{parent}/_{name}.{suffix}"

"""Ship the library's source to the executors so that it does not need to be installed there."""

import io
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from rentlens.sources import files
from rentlens.sources.scratch import application_scratch_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and distribute it to the executors.

    Call this before defining a task that imports from the library. Repeated calls are no-ops.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts:
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for name, source in _iter_source_files(
                resources.files("rentlens"), "rentlens"
            ):
                zip_file.writestr(name, source)
        path = f"{application_scratch_path(spark, 'library')}.zip"
        files.write_bytes(spark, path, archive.getvalue())
        spark.sparkContext.addPyFile(files.to_uri(spark, path))
        _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()

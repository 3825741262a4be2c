"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

Everything is written below a folder with a random name that this process creates. That folder,
and nothing else, is removed: when its ``scratch_scope`` ends, or else when the application exits.
"""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast

from rentlens.sources import files

# Maximum on-disk Parquet size for a broadcast hint. The data is tens of times larger in memory.
MAX_BROADCAST_BYTES = 2**20

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).resolve().as_posix()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in shared storage."""
    if folder := _scope_folder.get():
        return f"{folder}/{label}-{uuid.uuid4().hex}"
    return application_scratch_path(spark, label)


def application_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a scratch path that outlives any ``scratch_scope``, lasting until application exit."""
    return f"{_get_application_folder(spark, get_shared_folder(spark))}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly write a DataFrame to a scratch Parquet table and return a scan of that table.

    The result survives executor loss. Unlike a cache or an RDD checkpoint, it also gives downstream
    readers column pruning and predicate pushdown, and gives the optimizer size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.partitionBy(*partition_by).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    return materialized_df.select(*df.columns) if partition_by else materialized_df


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """Materialize a DataFrame and return it with aggregate metrics observed during the write."""
    observation = Observation()
    names = [f"figure_{i}" for i in range(len(metrics))]
    named_metrics = (
        metric.alias(name) for metric, name in zip(metrics, names, strict=True)
    )
    return materialize(df.observe(observation, *named_metrics)), [
        observation.get[name] for name in names
    ]


def materialize_partitions(
    df: DataFrame, column: str, values: Iterable[int]
) -> list[DataFrame]:
    """Materialize ``df`` in one pass as one table per column value, each with its own size stats."""
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.partitionBy(column).parquet(path)
    schema = df.drop(column).schema
    folders = (f"{path}/{column}={value}" for value in values)
    return [
        spark.read.schema(schema).parquet(_ensure_folder(spark, folder))
        for folder in folders
    ]


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare the lookup side (one row per key) of a join whose other side may be skewed.

    A small lookup is broadcast. A large one still needs materializing: Spark's skew join handling
    only applies between two plain shuffles, not when one side was just aggregated on the join key.
    """
    return broadcast_if_small(materialize(df))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its files are small enough."""
    return broadcast(df) if is_broadcastable(df) else df


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame's input files are within the broadcast size threshold."""
    return estimate_size_bytes(df) <= MAX_BROADCAST_BYTES


def estimate_size_bytes(df: DataFrame) -> int:
    """Return an upper bound on the size of a DataFrame's input files.

    If several input files share a folder, the whole folder is counted.
    """
    path_by_folder = {}
    for file in map(unquote, df.inputFiles()):
        folder = posixpath.dirname(file)
        path_by_folder[folder] = folder if folder in path_by_folder else file
    return sum(
        files.size_in_bytes(df.sparkSession, path) for path in path_by_folder.values()
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scratch tables on exit. DataFrames that read them must not outlive it."""
    folder = _create_scratch_folder(spark, get_shared_folder(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        files.remove_if_owned(spark, folder)


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    folder = _create_scratch_folder(spark, parent)
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


def _create_scratch_folder(spark: SparkSession, parent: str) -> str:
    return _ensure_folder(
        spark, files.make_unique_path(spark, f"{parent.rstrip('/')}/rentlens")
    )


def _ensure_folder(spark: SparkSession, folder: str) -> str:
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return folder

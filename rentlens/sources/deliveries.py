"""Read workbook deliveries and decode them into rows of cells.

A delivery is either a folder of files or, if its path ends in ``.parquet``, such a folder packed
into a table of (path, modified_at, content). Use the packed format for millions of small files.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count, islice
from threading import Lock
from typing import BinaryIO
from weakref import WeakSet

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    create_map,
    explode,
    floor,
    least,
    length,
    lit,
    map_filter,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    when,
)
from pyspark.sql.types import IntegerType, LongType, MapType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from rentlens import schemas
from rentlens.domain import SHEET_NAMES, WORKBOOK_PREFIX, WORKBOOK_SUFFIX
from rentlens.functions.text import is_workbook
from rentlens.sources import delivery_source, files, task_files, xlsx
from rentlens.sources.delivery_source import LISTING_SCHEMA, DeliverySource
from rentlens.sources.scratch import prepare_lookup, materialize, scratch_path
from rentlens.sources.shared_text import resolve_references
from rentlens.sources.tables import read_table

for module in (delivery_source, task_files, xlsx):
    cloudpickle.register_pickle_by_value(module)

WORKBOOK_GLOB = f"{WORKBOOK_PREFIX}*{WORKBOOK_SUFFIX}"

# Target input size per task, given that decoding takes about two seconds per megabyte. Larger
# workbooks are split across tasks. The split count is capped because each task unzips the file.
BYTES_PER_SPLIT = 2**22
MAX_SPLITS = 32

# Per-file stat calls are slow on a network mount, so they are spread across this many tasks.
LISTING_TASKS = 8

# The decoder emits sheet rows followed by a split summary with a null ``sheet``. If the shared
# strings are not held in memory, it emits those too, and the rows carry ``references`` to them.
_DECODED_SCHEMA = (
    StructType([*schemas.SHEET_ROWS, *LISTING_SCHEMA[1:]])
    .add("sheet_widths", MapType(StringType(), IntegerType()))
    .add("error", StringType())
    .add("serial", LongType())
    .add("references", MapType(IntegerType(), LongType()))
    .add("text", StringType())
)

_registered_sessions: WeakSet[SparkSession] = WeakSet()
_registration_lock = Lock()


@dataclass(frozen=True)
class DecodedWorkbooks:
    """The result of decoding a set of workbooks.

    ``files`` has one row per workbook: ``path``, ``modified_at``, and either ``error`` or
    ``sheet_widths``, which maps each requested sheet in the workbook to its used column count.
    ``rows`` has the non-empty sheet rows, including any that were read before an error occurred.
    """

    files: DataFrame
    rows: DataFrame

    def grid(self) -> DataFrame:
        """Return the rows of readable workbooks, each padded with nulls to its sheet's width."""
        readable_df = self.files.where(col("error").isNull())
        pad_length = col("sheet_widths")[col("sheet")] - F.size("cells")
        padded_cells = concat(
            "cells", array_repeat(lit(None).cast("string"), pad_length)
        )
        rows_df = self.rows.join(prepare_lookup(readable_df), "path").withColumn(
            "cells", padded_cells
        )
        return rows_df.select(*schemas.SHEET_ROWS.names)


def register_listing_source(spark: SparkSession) -> str:
    """Register ``DeliverySource`` once per session and return its format name."""
    with _registration_lock:
        if spark not in _registered_sessions:
            spark.dataSource.register(DeliverySource)
            _registered_sessions.add(spark)
    return DeliverySource.name()


def read_delivery(
    spark: SparkSession, delivery: str, *, subfolders: bool = True
) -> DataFrame:
    """Return ``path``, ``modified_at`` and ``size_bytes`` for every file, of any name or size.

    A packed delivery also has a ``content`` column. A folder is only listed, and has a ``location``
    column instead.
    """
    if delivery.rstrip("/").endswith(".parquet"):
        packed_df = read_table(spark, delivery, schemas.WORKBOOKS)
        return packed_df.withColumn("size_bytes", length("content").cast("long"))
    if not files.exists(spark, delivery):
        raise FileNotFoundError(f"There is no delivery at {delivery}")
    return _list_folder(
        spark, files.qualify_path(spark, delivery).rstrip("/"), subfolders
    )


def read_workbooks(spark: SparkSession, delivery: str) -> DataFrame:
    """Return the ``read_delivery`` rows for top-level workbooks. Raise if there are none."""
    workbooks = read_delivery(spark, delivery, subfolders=False).where(
        is_workbook(col("path"))
    )
    if workbooks.isEmpty():
        raise FileNotFoundError(f"No file in {delivery} matches {WORKBOOK_GLOB}")
    return workbooks


def decode_workbooks(
    workbooks: DataFrame,
    sheets: Sequence[str] = SHEET_NAMES,
    bytes_per_share: int = BYTES_PER_SPLIT,
    max_text_bytes: int = xlsx.MAX_TEXT_BYTES,
) -> DecodedWorkbooks:
    """Decode the given sheets of every workbook once. A corrupt file never fails the job.

    Workbook bytes are never shuffled: tasks either scan them from the table or fetch the byte
    ranges they need. A shared string table larger than ``max_text_bytes`` is resolved with a join.
    """
    decode = _decode_packed if "content" in workbooks.columns else _decode_listed
    decoded_df = decode(
        workbooks, _make_decoder(sheets, max_text_bytes), bytes_per_share
    )
    has_sheet = col("sheet").isNotNull()
    is_pending = col("serial").isNotNull()
    rows_df, summaries_df = (
        decoded_df.where(~is_pending & cond) for cond in (has_sheet, ~has_sheet)
    )
    if not (pending_df := decoded_df.where(is_pending)).isEmpty():
        unresolved_df = pending_df.where(has_sheet)
        strings_df = pending_df.where(~has_sheet)
        resolved_df = materialize(resolve_references(unresolved_df, strings_df))
        widths = create_map("sheet", F.size("cells"))
        summaries_df = summaries_df.union(
            resolved_df.withColumn("sheet_widths", widths)
        )
        rows_df = rows_df.union(resolved_df.where(F.size("cells") > 0))
    return DecodedWorkbooks(
        files=_merge_split_summaries(summaries_df, sheets),
        rows=rows_df.select(*schemas.SHEET_ROWS.names),
    )


def _list_folder(spark: SparkSession, root: str, subfolders: bool) -> DataFrame:
    """Materialize a folder listing, optionally traversing subfolders breadth-first on executors."""

    def list_entries(folder: dict) -> Iterator[dict]:
        for name, modified_at, size in task_files.entries(folder["location"]):
            path = f"{folder['path']}/{name}"
            yield dict(
                zip(LISTING_SCHEMA.names, (path, modified_at, size, f"{root}/{path}"))
            )

    is_file = col("size_bytes").isNotNull()
    num_tasks = LISTING_TASKS if task_files.is_local_path(root) else 1
    levels = [
        materialize(
            spark.read.format(register_listing_source(spark)).load(
                root, tasks=num_tasks
            )
        )
    ]
    while subfolders and not (folders_df := levels[-1].where(~is_file)).isEmpty():
        folders_df = folders_df.repartition(spark.sparkContext.defaultParallelism)
        levels.append(
            materialize(_flat_map_rows(folders_df, list_entries, LISTING_SCHEMA))
        )
    return reduce(DataFrame.union, levels).where(is_file)


def _make_decoder(
    sheets: Sequence[str], max_text_bytes: int
) -> Callable[..., Iterator[dict]]:
    """Build a function that yields the rows of one workbook split, followed by its summary."""

    def extract_references(cells: list[xlsx.Cell]) -> dict:
        references = [
            (col_idx, cell)
            for col_idx, cell in enumerate(cells)
            if isinstance(cell, int)
        ]
        literal_cells = [None if isinstance(cell, int) else cell for cell in cells]
        return {"cells": literal_cells, "references": references}

    def decode_split(
        file: dict, content: BinaryIO | bytes, split_idx: int = 0, num_splits: int = 1
    ) -> Iterator[dict]:
        metadata = {"path": file["path"], "modified_at": file["modified_at"]}
        row_ids = count(split_idx, num_splits)
        try:
            workbook = xlsx.Workbook(content, max_text_bytes)
            widths = {sheet: 0 for sheet in sheets if workbook.has_sheet(sheet)}
            for sheet in widths:
                for row_idx, first_is_text, cells in workbook.rows(
                    sheet, split_idx, num_splits
                ):
                    row = dict(
                        metadata,
                        sheet=sheet,
                        row_idx=row_idx,
                        first_is_text=first_is_text,
                    )
                    if workbook.holds_text or int not in map(type, cells):
                        widths[sheet] = max(widths[sheet], len(cells))
                        yield dict(row, cells=cells)
                    else:
                        yield dict(
                            row, serial=next(row_ids), **extract_references(cells)
                        )
            if not workbook.holds_text:
                for string_idx, text in workbook.shared_text(split_idx, num_splits):
                    yield dict(metadata, serial=string_idx, text=text)
        except (MemoryError, task_files.TransientStorageError):
            raise
        except Exception as error:
            # A corrupt file can raise almost any exception from the zip, zlib and XML readers.
            yield dict(metadata, error=f"{type(error).__name__}: {error}")
        else:
            yield dict(metadata, sheet_widths=list(widths.items()))

    return decode_split


def _decode_packed(
    workbooks: DataFrame, records: Callable, bytes_per_share: int
) -> DataFrame:
    """Decode small workbooks in the scan tasks, and spill large ones to files to be split."""
    spark = workbooks.sparkSession
    spill_folder = files.qualify_path(spark, scratch_path(spark, "large-workbooks"))

    def decode_or_spill(file: dict) -> Iterator[dict]:
        content = file.pop("content") or b""
        if len(content) <= bytes_per_share:
            yield from records(file, content)
        else:
            location = f"{spill_folder}/{uuid.uuid4().hex}"
            task_files.write_bytes(location, content)
            yield {**file, "size_bytes": len(content), "location": location}

    scan_df = workbooks.select(*schemas.WORKBOOKS.names)
    # Scanning is far cheaper than decoding, so scan a small table several times to use all cores.
    num_scans = max(
        1,
        spark.sparkContext.defaultParallelism // max(1, scan_df.rdd.getNumPartitions()),
    )
    num_scans = min(num_scans, MAX_SPLITS)
    shards = (
        scan_df.where(pmod(F.hash("path"), num_scans) == i) for i in range(num_scans)
    )
    decoded_df = materialize(
        _flat_map_rows(
            reduce(DataFrame.union, shards), decode_or_spill, _DECODED_SCHEMA
        )
    )
    is_large = col("location").isNotNull()
    if decoded_df.where(is_large).isEmpty():
        return decoded_df
    large_decoded_df = _decode_listed(
        decoded_df.where(is_large), records, bytes_per_share
    )
    return decoded_df.where(~is_large).union(large_decoded_df)


def _decode_listed(
    workbooks: DataFrame, records: Callable, bytes_per_share: int
) -> DataFrame:
    """Decode listed workbooks, assigning splits round-robin to tasks that open files directly."""

    def open_and_decode(file: dict) -> Iterator[dict]:
        try:
            content = task_files.open_seekable(file["location"])
        except FileNotFoundError:
            yield {
                "path": file["path"],
                "error": "The file could not be found after it was listed",
            }
        else:
            with content:
                yield from records(file, content, file["share"], file["shares"])

    total_bytes = workbooks.agg(F.sum("size_bytes")).first()[0] or 0
    parallelism = workbooks.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, total_bytes // bytes_per_share)
    num_splits = least(floor(col("size_bytes") / bytes_per_share) + 1, lit(MAX_SPLITS))
    splits_df = (
        workbooks.select(*LISTING_SCHEMA.names, num_splits.alias("shares"))
        .withColumn("share", explode(sequence(lit(0), col("shares") - 1)))
        .repartitionById(
            num_tasks, pmod(F.hash("path") + col("share"), num_tasks).cast("int")
        )
    )
    return materialize(_flat_map_rows(splits_df, open_and_decode, _DECODED_SCHEMA))


def _flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterator[dict]], schema: StructType
) -> DataFrame:
    """Flat-map ``func`` over the rows of ``df``, emitting the results in Arrow batches."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(row)
        )
        while chunk := list(islice(results, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _merge_split_summaries(summaries_df: DataFrame, sheets: Sequence[str]) -> DataFrame:
    """Return one row per file with each sheet's maximum width, or an error if any split failed."""
    max_widths = array(
        *(F.max(try_element_at("sheet_widths", lit(name))) for name in sheets)
    )
    widths = map_from_arrays(lit(list(sheets)), max_widths)
    non_null_widths = map_filter(widths, lambda _, width: width.isNotNull())
    return summaries_df.groupBy("path", "modified_at").agg(
        when(F.min("error").isNull(), non_null_widths).alias("sheet_widths"),
        F.min("error").alias("error"),
    )

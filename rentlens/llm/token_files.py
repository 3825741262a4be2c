"""Read and write a tokenized corpus as seekable Zstandard files, sorted by ascending ``doc_id``.

Each task writes one ``doc_id`` range to as many files as it needs. A Parquet manifest listing the
files and their ranges is written last as the commit marker: a folder without it is not a corpus.
"""

from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from rentlens.llm import seekable, storage
from rentlens.llm.tasks import Batches, rows_to_batches, map_batches, sanitize_text
from rentlens.llm.tokenizing import TOKEN_DTYPE, Vocabulary
from rentlens.sources import files
from rentlens.sources.scratch import materialize
from rentlens.sources.tables import table_path

# Roll over to a new file at either limit, to bound the seek table size and the read cost.
TOKENS_PER_FILE = 2**28
DOCUMENTS_PER_FILE = 2**20
# Limits the set of requested ids, which is sent to every task.
MAX_REQUESTED_IDS = 1_000_000

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "first_id": pa.int64(),
        "last_id": pa.int64(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    *,
    level: int = 1,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize and write each text in full, followed by the vocabulary's end token.

    A null or empty text produces only the end token. Null ``doc_id`` values sort first, and rows
    with duplicate ids are all written, ordered by text hash. Empty input produces a manifest and
    no token files. Token ids use two bytes each if the vocabulary fits. Each document is one frame
    in one file, regardless of length. Columns other than ``doc_id`` and ``text`` are ignored.
    Raises ``FileExistsError`` if ``folder`` already contains a corpus.
    """
    spark = documents.sparkSession
    folder, manifest_path = files.qualify_path(spark, folder), table_path(
        folder, "manifest"
    )
    if files.exists(spark, manifest_path):
        raise FileExistsError(f"There are token files in {folder} already")

    def write_partition(batches: Batches) -> Batches:
        encoded_docs = vocabulary.encode(batches)
        bytes_per_token = 2 if vocabulary.largest_id() < 2**16 else 4
        for file_index, first_doc in enumerate(encoded_docs):
            entry = {
                "file": f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}.zst"
            }
            with storage.created(f"{folder}/{entry['file']}") as stream:
                file_docs = _take_file_documents(
                    chain([first_doc], encoded_docs), entry, tokens_per_file
                )
                seekable.write_documents(stream, file_docs, bytes_per_token, level)
            yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)

    sort_keys = "doc_id", xxhash64("text")
    sorted_df = (
        documents.select(col("doc_id").cast("long"), sanitize_text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    # An unpartitioned window is safe here: there is only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    manifest_df = materialize(map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA))
    manifest_df.withColumn("start", start_offset).write.parquet(manifest_path)


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents, or only those in ``doc_ids`` without decompressing other frames.

    Each row has ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``
    (token ids as little-endian 32-bit integers). A document checksum mismatch raises an error.
    """
    folder = files.qualify_path(spark, folder)
    manifest_df = spark.read.parquet(table_path(folder, "manifest"))
    if doc_ids is not None and len(doc_ids) > MAX_REQUESTED_IDS:
        raise ValueError(
            f"Ask for at most {MAX_REQUESTED_IDS} documents, or read them all and join"
        )
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def read_partition(batches: Batches) -> Batches:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        rows = (
            row for entry in entries for row in _read_file(folder, entry, requested_ids)
        )
        return rows_to_batches(rows, _DOCUMENTS_SCHEMA)

    return map_batches(
        manifest_df.repartition(max(manifest_df.count(), 1)),
        read_partition,
        _DOCUMENTS_SCHEMA,
    )


def _take_file_documents(
    documents: Iterator[tuple], entry: dict, max_tokens: int
) -> Iterator[tuple]:
    """Yield documents until a file is full, updating its manifest entry's id range and counts."""
    entry |= {"first_id": None, "n_documents": 0, "n_tokens": 0}
    for doc_id, token_ids in documents:
        if entry["first_id"] is None:
            entry["first_id"] = doc_id
        entry["last_id"] = doc_id
        entry["n_documents"] += 1
        entry["n_tokens"] += len(token_ids)
        yield doc_id, token_ids
        if (
            entry["n_tokens"] >= max_tokens
            or entry["n_documents"] == DOCUMENTS_PER_FILE
        ):
            return


def _read_file(
    folder: str, entry: dict, requested_ids: np.ndarray | None
) -> Iterator[tuple]:
    candidate_ids = (
        None
        if requested_ids is None
        else _ids_in_range(requested_ids, entry["first_id"], entry["last_id"])
    )
    if candidate_ids == set():
        return
    with storage.open_file(f"{folder}/{entry['file']}") as stream:
        reader = seekable.DocumentReader(stream)
        for position, doc_id in enumerate(reader.doc_ids):
            if candidate_ids is None or doc_id in candidate_ids:
                token_ids = reader.read(position).astype(TOKEN_DTYPE)
                start_offset = entry["start"] + int(reader.starts[position])
                yield doc_id, start_offset, len(token_ids), token_ids.tobytes()


def _ids_in_range(
    sorted_ids: np.ndarray, first_id: int | None, last_id: int | None
) -> set[int]:
    if first_id is None:
        return set()
    low = np.searchsorted(sorted_ids, first_id)
    high = np.searchsorted(sorted_ids, last_id, "right")
    return set(sorted_ids[low:high].tolist())

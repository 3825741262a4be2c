"""Index a benchmark of any size on the executors and write it to shared storage in blocks.

Each block indexes the hashes of its items' word windows (n-grams). A corpus shard can then look up
its few candidate items at a cost that scales with the shard's size rather than the benchmark's.
"""

import math
import pickle
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import to_arrow_type

from rentlens.llm import hashing, ragged, storage, texts
from rentlens.llm.hashing import BloomFilter
from rentlens.llm.tasks import (
    Batches,
    rebatch_by_text_bytes,
    map_batches,
    sanitize_text,
)
from rentlens.sources import files
from rentlens.sources.scratch import materialize, scratch_path

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_PATHS_SCHEMA = pa.schema({"path": pa.string()})


@dataclass(frozen=True)
class Words:
    """Tokenized texts. ``numbers`` holds indices into ``vocabulary``, with -1 after each text."""

    numbers: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, batch: pa.Array) -> "Words":
        words, bounds = texts.split(pc.ascii_lower(batch), SEPARATORS)
        word_ids, vocabulary = texts.factorize(words)
        return cls(
            np.insert(word_ids, bounds[1:], -1),
            vocabulary,
            bounds + np.arange(len(bounds)),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds) - 1

    def hashes(self) -> np.ndarray:
        return np.append(hashing.hash_strings(self.vocabulary), np.uint64(0))[
            self.numbers
        ]

    def only(self, indices: np.ndarray) -> "Words":
        """Select the texts at ``indices``, which must not be empty, and rebuild the vocabulary."""
        starts = self.bounds[indices]
        sizes = self.bounds[indices + 1] - starts
        used_ids, word_ids = np.unique(
            self.numbers[ragged.concat_ranges(starts, sizes)], return_inverse=True
        )
        return Words(
            word_ids - 1,
            self.vocabulary.take(used_ids[1:]),
            ragged.lengths_to_bounds(sizes),
        )


@dataclass(frozen=True)
class BenchmarkBlock:
    """A block of benchmark items, each with its minimum match length in consecutive words."""

    item_ids: pa.Array
    items: Words
    window_sizes: np.ndarray


class _IndexedBlock:
    """A benchmark block with a sorted inverted index from window hashes to items."""

    def __init__(self, rows: pa.RecordBatch, min_words: int) -> None:
        items = Words.of(rows["text"])
        self._block = BenchmarkBlock(
            rows["item_id"], items, items.lengths.clip(1, min_words)
        )
        self.sizes = np.unique(self._block.window_sizes).tolist()
        word_hashes = items.hashes()
        hashes = []
        item_indices = []
        for size in self.sizes:
            selected = np.flatnonzero(self._block.window_sizes == size)
            counts = items.lengths[selected] - size + 1
            starts = ragged.concat_ranges(items.bounds[selected], counts)
            hashes.append(hashing.of_windows(word_hashes, size)[starts])
            item_indices.append(np.repeat(selected.astype(np.int32), counts))
        order = np.argsort(hashes := np.concatenate(hashes))
        self._hashes = hashes[order]
        self._owners = np.concatenate(item_indices)[order]
        self._filter = BloomFilter.of(self._hashes)

    def sharing(self, window_hashes: Iterator[np.ndarray]) -> BenchmarkBlock | None:
        """Return the items that contain any of the window hashes, or None if no item does."""
        candidate_hashes = np.unique(
            np.concatenate(
                [hashes[self._filter.may_hold(hashes)] for hashes in window_hashes]
            )
        )
        low, high = (
            np.searchsorted(self._hashes, candidate_hashes, side)
            for side in ("left", "right")
        )
        if not len(
            item_indices := np.unique(
                self._owners[ragged.concat_ranges(low, high - low)]
            )
        ):
            return None
        block = self._block
        items = block.items.only(item_indices)
        return BenchmarkBlock(
            block.item_ids.take(item_indices), items, block.window_sizes[item_indices]
        )


@dataclass(frozen=True)
class StoredBenchmark:
    paths: Sequence[str]
    id_type: pa.DataType

    def candidates(self, shard: Words) -> Iterator[BenchmarkBlock]:
        """Yield each block's items that share a window with the shard, plus rare false positives."""
        hash_windows = cache(partial(hashing.of_windows, shard.hashes()))
        for indexed_block in map(_load_block, self.paths):
            if block := indexed_block.sharing(map(hash_windows, indexed_block.sizes)):
                yield block


def store_benchmark(
    benchmark: DataFrame, min_words: int, block_bytes: int
) -> StoredBenchmark:
    """Write the distinct items (``item_id``, ``text``) as blocks, and collect only their paths."""
    spark = benchmark.sparkSession
    output_dir = files.qualify_path(spark, scratch_path(spark, "benchmark"))
    items = materialize(benchmark.select("item_id", sanitize_text()).distinct())
    text_bytes = items.agg(F.sum(octet_length("text") + 1)).first()[0] or 1

    def write_blocks(batches: Batches) -> Batches:
        for rows in rebatch_by_text_bytes(batches, block_bytes):
            path = f"{output_dir}/{uuid.uuid4().hex}"
            with storage.created(path) as stream:
                pickle.dump(_IndexedBlock(rows, min_words), stream)
            yield pa.record_batch([[path]], schema=_PATHS_SCHEMA)

    # Size partitions slightly below one block, so that few overflow into a tiny second block.
    num_partitions = math.ceil(1.1 * text_bytes / block_bytes)
    block_paths = map_batches(
        items.repartition(num_partitions), write_blocks, _PATHS_SCHEMA
    )
    paths = [path for (path,) in block_paths.collect()]
    return StoredBenchmark(paths, to_arrow_type(items.schema["item_id"].dataType))


@lru_cache(maxsize=2)
def _load_block(path: str) -> _IndexedBlock:
    with storage.open_file(path) as stream:
        return pickle.load(stream)

"""Exact count aggregation over short, high-cardinality keys, such as the phrases of a corpus.

Shuffling a 12-byte key as its own row would take four times its size. Instead, each map task
pre-aggregates its keys and packs all keys of a hash bucket into a single row. A hot key therefore
costs one entry per batch. Reduce tasks merge rows incrementally, so they hold little more than the
distinct keys of one bucket in memory.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rentlens.llm import ragged, texts
from rentlens.llm.tasks import Batches, rebatch_by_text_bytes, map_batches

# Bytes of input text per map-side aggregation batch and per hash bucket.
BATCH_BYTES = 2**23
BUCKET_BYTES = 2**24
# Spark tracks every map/reduce task pair, so cap the task count. Extra buckets share tasks.
MAX_TASKS = 2**16

_SEPARATOR = pa.scalar("\n", pa.large_string())
_PACKED_COUNTS_SCHEMA = pa.schema(
    {
        "group": pa.string(),
        "bucket": pa.int32(),
        "keys": pa.string(),
        "counts": pa.list_(pa.int64()),
    }
)
_TOTALS_SCHEMA = pa.schema(
    {"group": pa.string(), "text": pa.string(), "count": pa.int64()}
)


class KeyCounts(NamedTuple):
    """Keys with their counts and deterministic hashes. Keys must not contain line feeds."""

    text: pa.Array
    count: np.ndarray
    hash: np.ndarray


def sum_counts_by_key(
    rows: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], KeyCounts],
    text_bytes: int,
    min_count: int = 1,
) -> DataFrame:
    """Return ``group``, ``text`` and total ``count`` for keys totalling at least ``min_count``.

    ``rows`` must have non-null ``group`` and ``text`` columns, and ``text_bytes`` estimates the
    total text size. ``extract_keys`` is called on small batches of rows from a single group.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(parallelism, text_bytes // BUCKET_BYTES)
    num_partitions = min(num_buckets, MAX_TASKS)
    batch_bytes = BATCH_BYTES
    spare_bytes = BUCKET_BYTES

    def pre_aggregate(batches: Batches) -> Batches:
        for batch in rebatch_by_text_bytes(batches, batch_bytes):
            for (group,), group_batch in _split_batches_by_key(
                [batch.sort_by("group")], ["group"]
            ):
                yield _pack_counts(
                    group,
                    [
                        extract_keys(chunk)
                        for chunk in rebatch_by_text_bytes([group_batch])
                    ],
                    num_buckets,
                )

    def merge_partial_counts(batches: Batches) -> Batches:
        for (group, _), runs in groupby(
            _split_batches_by_key(batches, ["group", "bucket"]), lambda run: run[0]
        ):
            keys, counts = _merge_packed_counts((run for _, run in runs), spare_bytes)
            frequent_indices = np.flatnonzero(counts >= min_count)
            columns = [
                pa.repeat(group, len(frequent_indices)),
                keys.take(frequent_indices),
                counts[frequent_indices],
            ]
            yield from rebatch_by_text_bytes(
                [pa.record_batch(columns, schema=_TOTALS_SCHEMA)]
            )

    packed_df = map_batches(rows, pre_aggregate, _PACKED_COUNTS_SCHEMA).repartitionById(
        num_partitions, col("bucket") % num_partitions
    )
    return map_batches(
        packed_df.sortWithinPartitions("group", "bucket"),
        merge_partial_counts,
        _TOTALS_SCHEMA,
    )


def _split_batches_by_key(
    batches: Batches, names: list[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever a key column in ``names`` changes, yielding ``(key, slice)`` pairs."""
    for batch in filter(len, batches):
        codes = np.stack([texts.factorize(batch[name])[0] for name in names])
        starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield tuple(batch[name][start].as_py() for name in names), batch[start:stop]


def _pack_counts(
    group: str, key_counts: list[KeyCounts], num_buckets: int
) -> pa.RecordBatch:
    key_arrays, count_arrays, hash_arrays = zip(*key_counts)
    codes, keys, counts = _summed(
        pa.concat_arrays(key_arrays), np.concatenate(count_arrays)
    )
    bucket_ids = np.empty(len(keys), np.min_scalar_type(num_buckets))
    bucket_ids[codes] = np.concatenate(hash_arrays) % num_buckets
    order = np.argsort(bucket_ids, kind="stable")
    nonempty_buckets, sizes = np.unique(bucket_ids, return_counts=True)
    bounds = ragged.lengths_to_bounds(sizes)
    packed_keys = pc.binary_join(ragged.to_lists(keys.take(order), bounds), _SEPARATOR)
    columns = [
        pa.repeat(group, len(nonempty_buckets)),
        nonempty_buckets,
        packed_keys,
        ragged.to_lists(counts[order], bounds),
    ]
    return pa.record_batch(columns, schema=_PACKED_COUNTS_SCHEMA)


def _merge_packed_counts(
    packed_batches: Batches, spare_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Merge packed partial counts into distinct keys and their totals.

    The buffer is compacted whenever newly added keys exceed the size of the distinct keys so far
    plus ``spare_bytes``. Memory therefore scales with the distinct keys while the work stays linear.
    """
    keys = []
    counts = []
    remaining_bytes = spare_bytes
    for batch in packed_batches:
        if remaining_bytes < 0:
            _, distinct_keys, sums = _summed(
                pa.concat_arrays(keys), np.concatenate(counts)
            )
            keys = [distinct_keys]
            counts = [sums]
            remaining_bytes = spare_bytes + distinct_keys.nbytes
        keys.append(pc.split_pattern(batch["keys"], _SEPARATOR.as_py()).flatten())
        counts.append(batch["counts"].flatten().to_numpy())
        remaining_bytes -= keys[-1].nbytes
    return _summed(pa.concat_arrays(keys), np.concatenate(counts))[1:]


def _summed(
    keys: pa.Array, counts: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Sum counts by key, returning the dictionary codes, the distinct keys and their totals."""
    codes, distinct_keys = texts.factorize(keys)
    sums = np.zeros(len(distinct_keys), np.int64)
    np.add.at(sums, codes, counts)
    return codes, distinct_keys, sums

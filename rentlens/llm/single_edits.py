"""Find all word pairs at edit distance 1 (one inserted, deleted or substituted code point).

Two distinct words are at edit distance 1 if and only if their common prefix and suffix lengths sum
to at least the longer length minus one. This check is vectorized over all pairs in a tile, using
padded code point matrices.

Blocking limits the candidate pairs. The shorter word of a pair is split into three segments; the
edit falls in one, and the words match outside it. The text outside the segment is the blocking key,
so no pair is missed. Oversized blocks are refined by recursively splitting the segment into three,
which avoids comparing all words that share a long stem. A block that is still oversized with a
single-code-point segment is hashed into strips, and each strip pair is a work unit for one task.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rentlens.llm import ragged, texts
from rentlens.llm.tasks import Batches, map_batches
from rentlens.operators.lookups import join_lookup
from rentlens.sources.scratch import materialize

NUM_SEGMENTS = 3
WORDS_PER_STRIP = 2**12
WORDS_PER_TASK = 2**16

# Number of words on each side of a comparison tile. Most blocks are smaller than this.
_TILE_SIZE = 8
_CODE_POINTS_PER_BATCH = 2**18

_LEFT, _RIGHT = 1, 2
_UNIT_KEY = ["size", "start", "stop", "outside", "strips"]
_PAIRS_SCHEMA = pa.schema(
    {"word": pa.string(), "n": pa.int64(), "other": pa.string(), "other_n": pa.int64()}
)


def find_single_edit_pairs(words_df: DataFrame) -> DataFrame:
    """Return each pair at edit distance 1 once, as ``word``, ``n``, ``other`` and ``other_n``.

    ``words_df`` must be a materialized table of distinct, non-empty ``word`` values and their
    counts ``n``. A word has at most about 2 * length * alphabet size neighbours, regardless of the
    number of words.
    """
    parallelism = words_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, words_df.count() // WORDS_PER_TASK)
    units_df = (
        _replicate_to_units(words_df)
        .repartition(num_partitions, *_UNIT_KEY)
        .sortWithinPartitions(*_UNIT_KEY)
    )

    def find_partition_pairs(batches: Batches) -> Batches:
        for rows, bounds in _rebatch_by_unit(batches):
            yield from _find_pairs_in_units(rows, bounds)

    return map_batches(units_df, find_partition_pairs, _PAIRS_SCHEMA)


def _replicate_to_units(words_df: DataFrame) -> DataFrame:
    """Replicate each word to its work units, as both the shorter and the longer word of a pair.

    Each further iteration refines only the oversized blocks, splitting their segments into three.
    """
    length = F.length("word")
    spans_df = words_df.select(
        "word", "n", explode(array(length, length - 1)).alias("size")
    )
    spans_df = spans_df.withColumns({"start": lit(0), "stop": col("size")})
    should_split = col("count").isNotNull() & (
        col("block.stop") - col("block.start") > 1
    )
    finalized_dfs = []
    while True:
        entries_df = _replicate_to_blocks(spans_df)
        strip_counts_df = entries_df.groupBy("block").agg(
            ceil(count("*") / WORDS_PER_STRIP).alias("count")
        )
        oversized_df = materialize(strip_counts_df.filter(col("count") > 1))
        joined_df = join_lookup(entries_df, oversized_df, "block", uses="count")
        finalized_dfs.append(joined_df.filter(~should_split))
        if oversized_df.filter(should_split).isEmpty():
            return _replicate_to_strips(reduce(DataFrame.union, finalized_dfs))
        spans_df = materialize(
            joined_df.filter(should_split).select("word", "n", "block.*")
        )


def _replicate_to_blocks(spans_df: DataFrame) -> DataFrame:
    """Replicate each word to one ``block`` per segment of its ``start`` to ``stop`` span."""
    width = (col("stop") - col("start")).cast("long")
    segment = col("segment")

    def get_segment_start(index: Column) -> Column:
        return col("start") + floor(index * width / NUM_SEGMENTS).cast("int")

    start = get_segment_start(segment)
    stop = get_segment_start(segment + 1)
    context_hash = xxhash64(F.left("word", start), F.right("word", col("size") - stop))
    block = struct(
        "size", start.alias("start"), stop.alias("stop"), context_hash.alias("outside")
    )
    return (
        spans_df.withColumn("segment", explode(lit(list(range(NUM_SEGMENTS)))))
        .filter(start < stop)
        .select("word", "n", block.alias("block"))
    )


def _replicate_to_strips(entries_df: DataFrame) -> DataFrame:
    """Replicate each entry once for each of its block's ``count`` strips and assign its ``sides``.

    A two-strip unit compares one strip with the other. A single strip is compared with itself.
    """
    num_strips = coalesce("count", lit(1))
    strip = pmod(xxhash64("word"), num_strips)
    other_strip = col("other")
    sides = (
        when(strip < other_strip, _LEFT)
        .when(strip > other_strip, _RIGHT)
        .otherwise(_LEFT | _RIGHT)
    )
    return (
        entries_df.withColumn("other", explode(sequence(lit(0), num_strips - 1)))
        .withColumn(
            "strips",
            least(strip, other_strip) * num_strips + greatest(strip, other_strip),
        )
        .select("block.*", "strips", sides.alias("sides"), "word", "n")
    )


def _rebatch_by_unit(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so no work unit is split, yielding each batch with its unit bounds."""
    remainder = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*remainder, batch])
        keys = np.stack([rows[name].to_numpy() for name in _UNIT_KEY])
        starts = np.flatnonzero(
            np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
        )
        if len(starts) > 1:
            yield rows[: starts[-1]], starts
        remainder = [rows[starts[-1] :]]
    for rows in remainder:
        yield rows, np.array([0, len(rows)])


def _find_pairs_in_units(rows: pa.RecordBatch, units: np.ndarray) -> Batches:
    code_points, bounds = texts.to_code_points(rows["word"])
    size, start, stop = (rows[name].to_numpy() for name in ("size", "start", "stop"))
    sides = rows["sides"].to_numpy()
    unit_ids = ragged.owners(units)
    has_candidates = np.diff(units)[unit_ids] > 1
    for shorter_len in np.unique(size[has_candidates]).tolist():
        is_selected = has_candidates & (size == shorter_len)
        side_indices = (
            np.flatnonzero(is_selected & (sides & side > 0)) for side in (_LEFT, _RIGHT)
        )
        for left, right in _iter_tiles(
            *side_indices,
            unit_ids,
            _CODE_POINTS_PER_BATCH // (_TILE_SIZE * shorter_len) + 1,
        ):
            left_rows, right_rows, prefix_len = _compare_tiles(
                code_points, bounds, left, right, shorter_len
            )
            # A pair may occur in several blocks. Keep it only in the one with its first mismatch.
            edit_pos = np.minimum(prefix_len, shorter_len - 1)
            keep_mask = (start[left_rows] <= edit_pos) & (edit_pos < stop[left_rows])
            keep_mask &= (sides[left_rows] == _LEFT) | (left_rows < right_rows)
            columns = (
                rows[name].take(indices[keep_mask])
                for indices in (left_rows, right_rows)
                for name in ("word", "n")
            )
            yield pa.record_batch(list(columns), schema=_PAIRS_SCHEMA)


def _iter_tiles(
    left: np.ndarray, right: np.ndarray, unit_ids: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tile the cross product of each unit's left and right rows, up to ``batch_size`` at a time.

    Both yielded matrices have one column of row indices per tile, padded with -1.
    """

    def pack_columns(row_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = np.bincount(unit_ids[row_indices], minlength=unit_ids[-1] + 1)
        column_bounds = ragged.lengths_to_bounds(-(-counts // _TILE_SIZE))
        padded = np.full(column_bounds[-1] * _TILE_SIZE, -1)
        padded[ragged.concat_ranges(column_bounds[:-1] * _TILE_SIZE, counts)] = (
            row_indices
        )
        return np.ascontiguousarray(padded.reshape(-1, _TILE_SIZE).T), column_bounds

    (left_matrix, left_bounds), (right_matrix, right_bounds) = pack_columns(
        left
    ), pack_columns(right)
    left_unit_ids = ragged.owners(left_bounds)
    tile_counts = np.diff(right_bounds)[left_unit_ids]
    for chunk in ragged.chunks(tile_counts, batch_size):
        left_cols = np.repeat(np.arange(chunk.start, chunk.stop), tile_counts[chunk])
        right_cols = ragged.concat_ranges(
            right_bounds[left_unit_ids[chunk]], tile_counts[chunk]
        )
        for start in range(0, len(left_cols), batch_size):
            batch_slice = slice(start, start + batch_size)
            yield left_matrix.take(left_cols[batch_slice], axis=1), right_matrix.take(
                right_cols[batch_slice], axis=1
            )


def _compare_tiles(
    code_points: np.ndarray,
    bounds: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    shorter_len: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and common prefix lengths of the single-edit pairs in the tiles.

    Only pairs whose shorter word has length ``shorter_len`` are returned. Very long words are
    compared in chunks of code points, stopping early once every pair has a mismatch.
    """
    lengths = np.diff(bounds)
    chunk_size = -(-_CODE_POINTS_PER_BATCH // left.size)
    is_pair = (left[:, None] >= 0) & (right[None] >= 0) & (left[:, None] != right[None])

    def compute_match_lengths(origins: np.ndarray, step: int) -> np.ndarray:
        still_matching = is_pair
        match_lengths = np.zeros(is_pair.shape, np.min_scalar_type(2 * shorter_len))
        for start in range(0, shorter_len, chunk_size):
            width = min(chunk_size, shorter_len - start)
            offsets = step * np.arange(start, start + width)[:, None, None]
            a, b = (
                code_points.take(origins[side] + offsets, mode="clip")
                for side in (left, right)
            )
            distance_to_end = (
                np.arange(width, 0, -1)
                .astype(np.min_scalar_type(width))
                .reshape(-1, 1, 1, 1)
            )
            unmatched_len = ((a[:, :, None] != b[:, None]) * distance_to_end).max(
                axis=0
            )
            match_lengths += still_matching * (width - unmatched_len)
            if not (still_matching := still_matching & (unmatched_len == 0)).any():
                break
        return match_lengths

    prefix_len = compute_match_lengths(bounds[:-1], 1)
    shared_len = prefix_len + compute_match_lengths(bounds[1:] - 1, -1)
    candidates = left_pos, right_pos, tile = np.nonzero(
        is_pair & (shared_len >= shorter_len - 1)
    )
    left_rows = left[left_pos, tile]
    right_rows = right[right_pos, tile]
    min_len, max_len = np.sort([lengths[left_rows], lengths[right_rows]], axis=0)
    is_single_edit = (min_len == shorter_len) & (shared_len[candidates] >= max_len - 1)
    return (
        left_rows[is_single_edit],
        right_rows[is_single_edit],
        prefix_len[candidates][is_single_edit].astype(np.int64),
    )

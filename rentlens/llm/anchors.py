"""Hamming-distance similarity join of 64-bit fingerprints, using covering-code anchor points.

See Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce"
(2014). The anchors are the 2^26 codewords of the length-31 Hamming code. Its covering radius is 1:
every word is within one bit of exactly one anchor, its home anchor. Each word is also replicated as
a "visitor" row to every anchor within the covering radius plus the distance threshold, which
includes the home anchor of every word within the threshold.

A code over all 64 bits would need thousands of replicas, or have too few anchors to separate
unrelated fingerprints. The code is therefore applied to each half of the fingerprint, with the
threshold split between them: at a distance of up to 4 bits, the low halves are within 2 or the high
halves within 1. This gives a replication factor of about 172 with no false negatives, and two
unrelated fingerprints collide with a probability of about 1 in 400,000.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add, xor

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from rentlens.llm import ragged
from rentlens.llm.components import EDGES_SCHEMA, reduce_to_spanning_stars
from rentlens.llm.tasks import Batches, map_batches
from rentlens.sources.scratch import prepare_lookup
from rentlens.sources.tables import create_literal_df

CODE_LENGTH = 31
COVERING_RADIUS = 1
# Above this distance, each fingerprint is replicated many thousands of times.
MAX_DISTANCE = 7
# An anchor with more home or visitor rows than this is split into tiles, spread across tasks.
TILE_ROWS = 16_384

_COMPARISON_BATCH_SIZE = 2**19
# Skew estimation ignores words with fewer than ``tile_rows / _NEGLIGIBLE_COUNT`` fingerprints.
_NEGLIGIBLE_COUNT = 256


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct values of a materialized ``fingerprint`` column.

    The edges form the same connected components as all pairs within ``max_distance`` bits. Each
    task emits only a spanning forest of its pairs, so large near-duplicate clusters yield few rows.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {MAX_DISTANCE} bits")
    words_df = _split_fingerprints(fingerprints_df)
    visitor_stripes = coalesce("visitor_stripes", lit(1))
    home_stripes = coalesce("home_stripes", lit(1))
    is_visitor = col("is_visitor")
    salt = xxhash64("fingerprint")
    # Salt each row into one stripe on its own side and replicate it to all stripes on the other.
    other_stripes = sequence(
        lit(0), when(is_visitor, home_stripes).otherwise(visitor_stripes) - 1
    )
    visitor_tile = col("other") * visitor_stripes + pmod(salt, visitor_stripes)
    home_tile = pmod(salt, home_stripes) * visitor_stripes + col("other")
    tile_id = shiftleft(when(is_visitor, visitor_tile).otherwise(home_tile), 32) + col(
        "anchor"
    )
    partitioned_df = (
        _replicate_to_anchors(words_df, max_distance)
        .join(
            prepare_lookup(_find_skewed_anchors(words_df, max_distance, tile_rows)),
            "anchor",
            "left",
        )
        .withColumn("other", explode(other_stripes))
        .select((2 * tile_id + is_visitor.cast("long")).alias("seat"), "fingerprint")
        .repartition(shiftright("seat", 1))
        .sortWithinPartitions("seat")
    )

    def find_edges(batches: Batches) -> Batches:
        tiles = _rebatch_by_tile(batches)
        return reduce_to_spanning_stars(
            pairs for rows in tiles for pairs in _find_near_pairs(*rows, max_distance)
        )

    return map_batches(partitioned_df, find_edges, EDGES_SCHEMA)


def anchor_offsets(radius: int) -> dict[int, list[int]]:
    """Map each syndrome to the XOR masks of up to ``radius`` bits that turn a word into an anchor.

    A word's syndrome is the XOR of the 1-based positions of its set bits. The anchors are the
    words whose syndrome is zero.
    """
    offsets = defaultdict(list)
    for num_flips in range(radius + 1):
        for positions in combinations(range(1, CODE_LENGTH + 1), num_flips):
            offsets[reduce(xor, positions, 0)].append(
                sum(1 << (pos - 1) for pos in positions)
            )
    return offsets


def _split_fingerprints(df: DataFrame) -> DataFrame:
    """Return one row per fingerprint half. Its top bit is used only in the final comparison."""
    halves = (
        shiftright("fingerprint", shift).bitwiseAND(2**CODE_LENGTH - 1)
        for shift in (0, 32)
    )
    return df.select("fingerprint", posexplode(array(*halves)).alias("half", "word"))


def _replicate_to_anchors(words_df: DataFrame, max_distance: int) -> DataFrame:
    """Emit each row once for its home ``anchor`` and once as a visitor for each anchor in range."""
    thresholds = (max_distance // 2, (max_distance - 1) // 2)
    offset_rows = [
        (half, is_visitor, syndrome, offsets)
        for half, threshold in enumerate(thresholds)
        if threshold >= 0
        for is_visitor in (False, True)
        for syndrome, offsets in anchor_offsets(
            COVERING_RADIUS + threshold * is_visitor
        ).items()
    ]
    schema = StructType.fromDDL(
        "half int, is_visitor boolean, syndrome int, offsets array<long>"
    )
    offsets_df = broadcast(
        create_literal_df(words_df.sparkSession, offset_rows, schema)
    )
    anchor = col("word").bitwiseXOR(col("offset")) * 2 + col("half")
    return (
        words_df.withColumn("syndrome", _syndrome(col("word")))
        .join(offsets_df, ["half", "syndrome"])
        .select(*words_df.columns, "is_visitor", explode("offsets").alias("offset"))
        .withColumn("anchor", anchor)
    )


def _syndrome(word: Column) -> Column:
    def compute_parity(bit: int) -> Column:
        mask = sum(
            1 << (pos - 1) for pos in range(1, CODE_LENGTH + 1) if pos >> bit & 1
        )
        return bit_count(word.bitwiseAND(mask)) % 2

    return reduce(
        add, (compute_parity(bit) * 2**bit for bit in range(CODE_LENGTH.bit_length()))
    )


def _find_skewed_anchors(
    words_df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return anchors that need multiple tiles, with their home and visitor stripe (salt) counts.

    Only frequent words are counted. A fixed number of words map to each anchor, so the load from
    the remaining words is also bounded.
    """
    frequent_df = (
        words_df.groupBy("half", "word")
        .count()
        .filter(col("count") * _NEGLIGIBLE_COUNT >= tile_rows)
    )

    def count_stripes(condition: Column) -> Column:
        return greatest(ceil(F.sum(when(condition, col("count"))) / tile_rows), lit(1))

    return (
        _replicate_to_anchors(frequent_df, max_distance)
        .groupBy("anchor")
        .agg(
            count_stripes(~col("is_visitor")).alias("home_stripes"),
            count_stripes(col("is_visitor")).alias("visitor_stripes"),
        )
        .filter(col("visitor_stripes") > 1)
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[np.ndarray]:
    """Yield sorted (``seat``, ``fingerprint``) rows as 2 x n arrays aligned to tile boundaries."""
    remainder = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([remainder, np.stack([batch["seat"], batch["fingerprint"]])])
        complete_tiles, remainder = np.hsplit(
            rows, np.searchsorted(rows[0], rows[0, -1:] & ~1)
        )
        yield complete_tiles
    yield remainder


def _find_near_pairs(
    sort_keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield near pairs between each tile's home rows (even key) and visitor rows (key + 1)."""
    home_indices = np.flatnonzero(sort_keys % 2 == 0)
    visitor_starts = np.searchsorted(sort_keys, sort_keys[home_indices] + 1)
    visitor_counts = (
        np.searchsorted(sort_keys, sort_keys[home_indices] + 2) - visitor_starts
    )
    for chunk in ragged.chunks(visitor_counts, _COMPARISON_BATCH_SIZE):
        left = np.repeat(fingerprints[home_indices[chunk]], visitor_counts[chunk])
        right = fingerprints[
            ragged.concat_ranges(visitor_starts[chunk], visitor_counts[chunk])
        ]
        is_match = (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        ) & (left < right)
        yield np.stack([left[is_match], right[is_match]])

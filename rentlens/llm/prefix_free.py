"""Phrase counting with prefix-free parsing, so that repeated text is processed only once.

A window slides over the words. Wherever its hash is divisible by the modulus, that window ends one
chunk and starts the next. Chunk boundaries are content-defined, so a passage is split the same way
wherever it appears. See Boucher et al., "Prefix-free parsing for building big BWTs" (2019).

The window is one word shorter than the longest phrase, so every phrase is contained in a chunk. A
phrase that starts in an overlap is assigned to the later chunk, so it is counted exactly once.

Words are split on spaces and tabs, with A-Z lowercased. Phrases never cross ``PIECE_DELIMITERS``.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, octet_length, when

from rentlens.llm import hashing, ragged, tallies, texts
from rentlens.llm.hashing import BloomFilter
from rentlens.llm.tasks import Batches, rebatch_by_text_bytes, map_batches
from rentlens.sources.scratch import materialize

PIECE_DELIMITERS = b".,;:!?\n\v\f\r"
SPACES = b" \t"
TRIGGER_MODULUS = 32

# The Bloom filter uses 16 bits per frequent phrase, capped at this many 64-bit blocks (32 MiB).
# Past the cap, false positives cause more rare phrases to be counted, but results are unchanged.
MAX_FILTER_BLOCKS = 2**22

# Sentinel appended to a chunk whose last window starts the next chunk. Never matches a real word.
_CONTINUATION_MARKER = ","
_SPACE = pa.scalar(" ", pa.large_string())
_BLOOM_BLOCKS_SCHEMA = pa.schema({"block": pa.int64(), "bits": pa.int64()})


@dataclass(frozen=True)
class ChunkDictionary:
    """Materialized ``chunks``: one row per distinct ``group`` and ``text``, with its ``count``."""

    chunks: DataFrame
    window: int
    text_bytes: int


def parse(
    rows: DataFrame, max_words: int, modulus: int = TRIGGER_MODULUS
) -> ChunkDictionary:
    """Chunk rows of non-null ``group`` and ``text`` for counting phrases of up to ``max_words``.

    Boundaries occur every ``modulus`` words on average, which affects performance but not counts.
    """
    if max_words < 2 or modulus < 1:
        raise ValueError(
            "Phrases need at least two words, and the modulus must be positive"
        )
    text_bytes = rows.agg(F.sum(octet_length("text"))).first()[0] or 0
    chunks = tallies.sum_counts_by_key(
        rows, partial(_extract_chunks, max_words - 1, modulus), text_bytes
    )
    return ChunkDictionary(materialize(chunks), max_words - 1, text_bytes)


def find_frequent_phrases(dictionary: ChunkDictionary, min_count: int) -> DataFrame:
    """Return the phrases that occur at least ``min_count`` times within each ``group``.

    Rows have ``text``, ``words`` and ``count``. Single words are included, as is the empty phrase,
    which is counted once per word.

    The dictionary is scanned once per phrase length. A phrase can't be more frequent than its prefix
    or suffix, so it is counted only if both pass a Bloom filter of the shorter frequent phrases.
    """
    levels = []
    for size in range(1, dictionary.window + 2):
        bloom_bc = _build_bloom_filter(levels[-1]) if levels else None
        extract = partial(_extract_phrases, size, dictionary.window, bloom_bc)
        counts = tallies.sum_counts_by_key(
            dictionary.chunks, extract, dictionary.text_bytes, min_count
        )
        n_words = when(col("text") == "", 0).otherwise(size)
        levels.append(materialize(counts.withColumn("words", n_words)))
        if bloom_bc:
            bloom_bc.destroy()
    return reduce(DataFrame.union, levels)


def _extract_chunks(
    window: int, modulus: int, rows: pa.RecordBatch
) -> tallies.KeyCounts:
    pieces, _ = texts.split(pc.ascii_lower(rows["text"]), PIECE_DELIMITERS)
    words, bounds = texts.split(pieces, SPACES)
    hashes = hashing.hash_words(words)
    piece_ends = np.repeat(bounds[1:], np.diff(bounds))
    is_chunk_start = hashing.of_windows(hashes, window) % modulus == 0
    is_chunk_start &= np.arange(len(words)) + window <= piece_ends
    is_chunk_start[bounds[:-1][np.diff(bounds) > 0]] = True

    starts = np.flatnonzero(is_chunk_start)
    strides = np.diff(starts, append=len(words))
    has_continuation = starts + strides < piece_ends[starts]
    sizes = strides + has_continuation * (window + 1)
    word_indices = ragged.concat_ranges(starts, sizes)
    chunk_bounds = ragged.lengths_to_bounds(sizes)
    word_indices[chunk_bounds[1:][has_continuation] - 1] = len(words)
    words_with_marker = pa.concat_arrays(
        [words, pa.array([_CONTINUATION_MARKER], words.type)]
    )
    return tallies.KeyCounts(
        _join_words(words_with_marker.take(word_indices), chunk_bounds),
        np.ones(len(starts), np.int64),
        hashing.hash_runs(np.append(hashes, np.uint64(0))[word_indices], chunk_bounds),
    )


def _extract_phrases(
    size: int, window: int, shorter: Broadcast | None, chunks: pa.RecordBatch
) -> tallies.KeyCounts:
    """Extract the ``size``-word phrases assigned to each chunk, weighted by the chunk's count."""
    word_lists = pc.split_pattern(chunks["text"].cast(_SPACE.type), " ")
    words = word_lists.flatten()
    bounds = word_lists.offsets.to_numpy()
    has_continuation = pc.ends_with(chunks["text"], _CONTINUATION_MARKER).to_numpy(
        zero_copy_only=False
    )
    n_phrases = (
        np.diff(bounds) - np.where(has_continuation, window + 1, size - 1)
    ).clip(min=0)
    starts = ragged.concat_ranges(bounds[:-1], n_phrases)
    weights = np.repeat(chunks["count"].to_numpy(), n_phrases)
    hashes = hashing.hash_words(words)
    if shorter is None:
        return tallies.KeyCounts(
            pa.concat_arrays([words.take(starts), pa.array([""], words.type)]),
            np.append(weights, weights.sum()),
            np.append(hashes[starts], np.uint64(0)),
        )
    is_frequent = shorter.value.may_hold(hashing.of_windows(hashes, size - 1))
    is_candidate = is_frequent[starts] & is_frequent[starts + 1]
    starts = starts[is_candidate]
    word_indices = (starts[:, None] + np.arange(size)).ravel()
    return tallies.KeyCounts(
        _join_words(words.take(word_indices), np.arange(len(starts) + 1) * size),
        weights[is_candidate],
        hashing.of_windows(hashes, size)[starts],
    )


def _join_words(words: pa.Array, bounds: np.ndarray) -> pa.Array:
    return pc.binary_join(ragged.to_lists(words, bounds), _SPACE)


def _build_bloom_filter(phrases: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of the materialized phrases across all groups."""
    n_blocks = min(phrases.count() // 4 + 1, MAX_FILTER_BLOCKS)

    def compute_bitmasks(batches: Batches) -> Batches:
        for batch in rebatch_by_text_bytes(batches):
            words, bounds = texts.split(batch["text"], SPACES)
            hashes = hashing.hash_runs(hashing.hash_strings(words), bounds)
            yield pa.record_batch(
                list(BloomFilter.marks(hashes, n_blocks)), schema=_BLOOM_BLOCKS_SCHEMA
            )

    bitmasks = map_batches(
        phrases.select("text"), compute_bitmasks, _BLOOM_BLOCKS_SCHEMA
    )
    merged = bitmasks.groupBy("block").agg(bit_or("bits").alias("bits")).toArrow()
    blocks = np.zeros(n_blocks, np.int64)
    blocks[merged["block"].to_numpy()] = merged["bits"].to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(BloomFilter(blocks))

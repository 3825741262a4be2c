"""Detect benchmark text in a training corpus with suffix arrays, and drop contaminated documents.

Each task splits its documents into shards, builds a word-level suffix array for each shard, and
binary-searches it for the suffixes of the benchmark items. An item is pruned only if none of its
window hashes occur in the shard, which rules out a match. The corpus is read once, and its text is
never shuffled. Tasks read the benchmark from shared storage one block at a time.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, so that
differences in punctuation, spacing and case do not prevent a match.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    greatest,
    inline,
    isnull,
    lit,
    min_by,
    size,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type

from rentlens.llm import ragged
from rentlens.llm.benchmarks import (
    BenchmarkBlock,
    StoredBenchmark,
    Words,
    store_benchmark,
)
from rentlens.llm.identity import row_identity
from rentlens.llm.suffix_array import SuffixArray
from rentlens.llm.tasks import (
    Batches,
    rebatch_by_text_bytes,
    map_batches,
    map_texts,
    sanitize_text,
)

MIN_WORDS = 10


@dataclass(frozen=True)
class SearchConfig:
    """Match threshold and memory settings. Shard and block sizes never affect the results.

    A match has at least ``min_words`` words, or covers all of a shorter item. A suffix array
    indexes ``shard_bytes`` of text and needs about twenty times that much memory to build. Each
    worker caches two benchmark blocks of ``block_bytes`` each. Larger benchmarks are reloaded for
    every shard; in that case, raise both sizes as far as memory allows.
    """

    min_words: int = MIN_WORDS
    shard_bytes: int = 2**21
    block_bytes: int = 2**24


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per document with its matches against the benchmark (``item_id``, ``text``).

    ``matches`` lists every maximal exact match with its ``start`` in the document, ``length``,
    ``item_id`` and ``item_start``; offsets and lengths are in words. ``n_hit`` is how many of the
    document's ``n_words`` are covered by a match, and ``contaminated`` is true if any are.

    In both inputs, null and empty texts have no words and match nothing, and rows are deduplicated
    by id and text. With an empty benchmark, no document is contaminated. A text longer than a shard
    is searched in full as its own shard. Null ids are preserved, other columns are ignored
    regardless of name, and an empty corpus produces no rows.
    """
    stored_benchmark = store_benchmark(benchmark, config.min_words, config.block_bytes)
    corpus = documents.select(row_identity(documents), sanitize_text())
    schema = pa.schema(
        {
            "identity": to_arrow_type(corpus.schema["identity"].dataType),
            "n_words": pa.int64(),
            "matches": pa.list_(_match_type(stored_benchmark)),
        }
    )

    def search_shards(batches: Batches) -> Batches:
        for shard in rebatch_by_text_bytes(batches, config.shard_bytes):
            results = _search_shard(shard["text"], stored_benchmark)
            yield pa.record_batch([shard["identity"], *results], schema=schema)

    results = map_batches(corpus, search_shards, schema).distinct()
    return results.select(
        "identity.doc_id",
        "n_words",
        _count_covered_words(col("matches")).alias("n_hit"),
        (size("matches") > 0).alias("contaminated"),
        "matches",
    )


def find_longest_matches(contamination: DataFrame) -> DataFrame:
    """Return each leaked item's longest match and its location, from ``find_contamination`` output.

    Ties are broken by lowest ``doc_id``, with nulls last, and then by earliest position. Items with
    a null id are grouped together. The result is empty if there are no matches.
    """
    sort_key = struct(-col("length"), isnull("doc_id"), "doc_id", "start", "item_start")
    location = struct("length", "doc_id", "start", "item_start")
    return (
        contamination.select("doc_id", inline("matches"))
        .groupBy("item_id")
        .agg(min_by(location, sort_key).alias("longest"))
        .select("item_id", "longest.*")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop rows that match any item, without a shuffle. Other rows and duplicates are unchanged."""
    stored_benchmark = store_benchmark(benchmark, config.min_words, config.block_bytes)

    def count_matches(shard: pa.Array) -> pa.Array:
        _, matches = _search_shard(shard, stored_benchmark)
        return matches.value_lengths()

    return documents.where(
        map_texts(documents, count_matches, "int", config.shard_bytes) == 0
    )


def _match_type(stored_benchmark: StoredBenchmark) -> pa.StructType:
    offset_type = pa.int64()
    fields = {
        "start": offset_type,
        "length": offset_type,
        "item_id": stored_benchmark.id_type,
        "item_start": offset_type,
    }
    return pa.struct(fields)


def _search_shard(
    texts: pa.Array, stored_benchmark: StoredBenchmark
) -> tuple[np.ndarray, pa.Array]:
    """Return the word count and the sorted list of matches for each text in a shard."""
    shard = Words.of(texts)
    terminated_ids = shard.numbers.copy()
    terminated_ids[shard.bounds[1:] - 1] = len(shard.vocabulary) + np.arange(len(texts))
    suffix_array = SuffixArray(terminated_ids)
    match_type = _match_type(stored_benchmark)
    block_matches = (
        _find_block_matches(shard, suffix_array, block, match_type)
        for block in stored_benchmark.candidates(shard)
    )
    shard_matches = pa.concat_arrays([pa.array([], match_type), *block_matches])
    shard_offsets, *other_fields = shard_matches.sort(
        null_placement="at_start"
    ).flatten()
    text_offsets = (
        shard_offsets.to_numpy()
        - shard.bounds[np.searchsorted(shard.bounds, shard_offsets, "right") - 1]
    )
    matches = pa.StructArray.from_arrays([text_offsets, *other_fields], type=match_type)
    return shard.lengths, ragged.to_lists(
        matches, np.searchsorted(shard_offsets, shard.bounds)
    )


def _find_block_matches(
    shard: Words,
    suffix_array: SuffixArray,
    block: BenchmarkBlock,
    match_type: pa.StructType,
) -> pa.Array:
    """Find the matches against one block's items, with ``start`` relative to the whole shard."""
    items = block.items
    shard_word_ids = (
        pc.index_in(items.vocabulary, shard.vocabulary).fill_null(-1).to_numpy()
    )
    query = np.append(shard_word_ids, -1)[items.numbers]
    min_lengths = np.repeat(block.window_sizes, items.lengths + 1)
    shard_offsets, block_offsets, lengths = suffix_array.maximal_matches(
        query, min_lengths
    )
    item_indices = np.searchsorted(items.bounds, block_offsets, "right") - 1
    columns = [
        shard_offsets,
        lengths,
        block.item_ids.take(item_indices),
        block_offsets - items.bounds[item_indices],
    ]
    return pa.StructArray.from_arrays(columns, type=match_type)


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        newly_covered = end - greatest(acc["end"], match["start"])
        return struct(end.alias("end"), (acc["words"] + newly_covered).alias("words"))

    zero = lit(0).cast("long")
    initial = struct(zero.alias("end"), zero.alias("words"))
    return aggregate(matches, initial, merge_match, lambda acc: acc["words"])

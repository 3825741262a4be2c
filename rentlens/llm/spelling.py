"""Group misspelled words under much more frequent words at edit distance 1."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from rentlens.llm import texts
from rentlens.llm.single_edits import find_single_edit_pairs
from rentlens.llm.tasks import (
    Batches,
    rebatch_by_text_bytes,
    map_batches,
    sanitize_text,
)
from rentlens.sources.scratch import materialize

# Bytes of text whose word counts are pre-aggregated before Spark sums the partial counts.
_BATCH_BYTES = 2**24
# UTF-8 lead byte for exactly the code points U+00C0 to U+00FF.
_LATIN_1_LEAD_BYTE = 0xC3

_COUNTS_SCHEMA = pa.schema({"word": pa.string(), "n": pa.int64()})


@dataclass(frozen=True)
class GroupingConfig:
    """Thresholds for grouping spelling variants.

    Words need at least ``min_length`` code points and ``min_count`` occurrences. A word is treated
    as a variant of a single-edit neighbour that is at least ``dominance`` times as frequent.
    """

    min_length: int = 7
    min_count: int = 2
    dominance: int = 10

    def __post_init__(self) -> None:
        if self.dominance < 2:
            raise ValueError(
                "A form must be at least twice as frequent as its variants"
            )


def group_spellings(
    documents: DataFrame, grouping: GroupingConfig = GroupingConfig()
) -> DataFrame:
    """Return one row per ``word``, with its count ``n`` and its canonical spelling.

    A word is a maximal run of A-Z, a-z and U+00C0 to U+00FF, with only A-Z lowercased. ``n_near``
    counts its neighbours: words that differ by one inserted, deleted or substituted code point.
    The most frequent neighbour (ties broken by code point order) is its ``form`` if that
    neighbour's count ``form_n`` meets the dominance threshold; otherwise both are null. Following
    ``form`` transitively gives the ``root``, which identifies the group. A word with no form is
    its own root.

    Null and empty texts have no words, texts and words are never truncated, and duplicate rows
    are all counted. Only the ``text`` column is read. Empty input returns no rows.
    """
    words_df = materialize(count_words(documents, grouping))
    edge_columns = [("word", "other", "other_n"), ("other", "word", "n")]
    bidirectional_edges = array(
        *(
            struct(
                col(word_col).alias("word"),
                col(neighbour_col).alias("near"),
                col(count_col).alias("near_n"),
            )
            for word_col, neighbour_col, count_col in edge_columns
        )
    )
    top_neighbour = F.min(
        struct((-col("near_n")).alias("rarity"), "near", "near_n")
    ).alias("best")
    neighbours_df = (
        find_single_edit_pairs(words_df)
        .select(inline(bidirectional_edges))
        .groupBy("word")
        .agg(count("*").alias("n_near"), top_neighbour)
    )
    is_variant = col("best.near_n") >= grouping.dominance * col("n")
    forms_df = materialize(
        words_df.join(neighbours_df, "word", "left").select(
            "word",
            when(is_variant, col("best.near")).alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(is_variant, col("best.near_n")).alias("form_n"),
        )
    )
    root = coalesce("root", "form", "word").alias("root")
    resolved_df = forms_df.join(_resolve_transitive_roots(forms_df), "word", "left")
    return resolved_df.select("word", "form", root, "n", "n_near", "form_n")


def count_words(
    documents: DataFrame, grouping: GroupingConfig = GroupingConfig()
) -> DataFrame:
    """Return each ``word`` that meets the length and frequency thresholds, with its count ``n``."""

    def count_partition_words(batches: Batches) -> Batches:
        for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
            word_arrays = [
                _extract_long_words(chunk["text"], grouping.min_length)
                for chunk in rebatch_by_text_bytes([batch])
            ]
            word_counts = pc.value_counts(pa.chunked_array(word_arrays))
            yield pa.record_batch(word_counts.flatten(), schema=_COUNTS_SCHEMA)

    partial_counts_df = map_batches(
        documents.select(sanitize_text()), count_partition_words, _COUNTS_SCHEMA
    )
    return (
        partial_counts_df.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= grouping.min_count)
    )


def _extract_long_words(batch: pa.Array, min_length: int) -> pa.Array:
    data, bounds = texts.to_utf8_bytes(pc.ascii_lower(batch))
    is_lead_byte = data == _LATIN_1_LEAD_BYTE
    is_letter = (
        (data - np.uint8(ord("a")) < 26) | is_lead_byte | np.roll(is_lead_byte, 1)
    )
    words, _ = texts.extract_runs(data, bounds, is_letter)
    return words.filter(pc.greater_equal(pc.utf8_length(words), min_length))


def _resolve_transitive_roots(forms_df: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``word`` whose form is itself a variant.

    Roots propagate from form to variant, one level per join. This limits skew, since the rows per
    join key are bounded by one word's neighbour count. Counts at least double at each level
    towards the root, so few iterations are needed.
    """
    edges_df = forms_df.select("word", "form").dropna()
    variants_df = edges_df.select(col("word").alias("form"))
    frontier_df = edges_df.join(variants_df, "form", "left_anti").select(
        "word", col("form").alias("root")
    )
    level_dfs = []
    while not level_dfs or not frontier_df.isEmpty():
        propagated_df = edges_df.join(
            frontier_df.withColumnRenamed("word", "form"), "form"
        )
        level_dfs.append(
            frontier_df := materialize(propagated_df.select("word", "root"))
        )
    return reduce(DataFrame.union, level_dfs)

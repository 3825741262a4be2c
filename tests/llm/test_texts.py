"""Test the array helpers against pure Python references on arbitrary text."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from rentlens.llm import ragged, text_statistics, texts
from rentlens.llm.tasks import rebatch_by_text_bytes, map_texts
from tests.support import collect_sorted_rows

property_test_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
TEXT_FRAGMENTS = st.sampled_from(
    ["a", "B ", "a ", "a ", " ", "\n", "a\n", "\t", "\r", "é", "漢", "#", "7"]
)
TEXT_BATCHES = st.lists(
    st.lists(TEXT_FRAGMENTS, max_size=40).map("".join) | st.text(max_size=20),
    min_size=1,
)


def split_on_whitespace(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_text_stats(text: str) -> dict[str, int]:
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_echoes": sum(first == second for first, second in pairwise(words)),
        "n_letters": sum(map(str.isalpha, text)),
        "n_capitals": sum(map(str.isupper, text)),
        "n_digits": sum(map(str.isdecimal, text)),
    }


@property_test_settings
@given(TEXT_BATCHES)
def test_split_respects_text_boundaries(batch):
    words, offsets = texts.split(pa.array(["skipped", *batch])[1:])
    actual = [words[start:end].to_pylist() for start, end in pairwise(offsets)]
    assert actual == [split_on_whitespace(text) for text in batch]


@property_test_settings
@given(TEXT_BATCHES)
def test_text_statistics_match_reference(batch):
    counts = pa.table(text_statistics.measure(pa.array(batch * 2)))
    assert counts.to_pylist() == [reference_text_stats(text) for text in batch * 2]


def test_only_single_item_chunks_may_exceed_size_limit():
    chunks = ragged.chunks(np.array([2, 3, 9, 0, 5, 1]), 5)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_rebatching_merges_small_batches_and_splits_large_ones():
    batches = [
        pa.record_batch({"text": rows})
        for rows in (["a"], ["b"], ["c" * 9, "d", "e", "f"])
    ]
    actual = [batch["text"].to_pylist() for batch in rebatch_by_text_bytes(batches, 4)]
    assert actual == [["a", "b"], ["c" * 9], ["d", "e"], ["f"]]


def test_rebatching_slightly_oversized_batches_avoids_small_remainders():
    batches = [pa.record_batch({"text": list("abcde")})] * 4
    assert [len(batch) for batch in rebatch_by_text_bytes(batches, 8)] == [4] * 5


def test_invalid_utf8_bytes_are_replaced(spark):
    # The input is deliberately invalid UTF-8.
    malformed_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    result_df = malformed_df.select(
        map_texts(malformed_df, lambda batch: batch, "string")
    )
    assert collect_sorted_rows(result_df) == [("a\ufffdb",)]

"""Test phrase counts and collocations against brute-force n-gram counts on synthetic texts."""

import random
import re
import string
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from rentlens.llm import collocations, prefix_free, queries, queries_sql, tallies
from rentlens.llm.collocations import MiningConfig, mine_collocations
from rentlens.llm.hashing import BloomFilter
from rentlens.sources import scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_sorted_rows, sample_dir

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def count_ngrams(texts, max_words: int) -> Counter:
    segments = (
        segment for text in texts for segment in re.split("[.,;:!?\n-\r]", text or "")
    )
    return Counter(
        tuple(words[start : start + size])
        for words in (
            re.findall("[^ \t]+", segment.translate(ASCII_LOWERCASE_TABLE))
            for segment in segments
        )
        for size in range(1, max_words + 1)
        for start in range(len(words) - size + 1)
    )


def reference_collocations(rows, mining: MiningConfig) -> list[tuple]:
    results = []
    for lang in sorted({lang or "und" for _, _, lang in rows}):
        lang_texts = [text for _, text, row_lang in rows if (row_lang or "und") == lang]
        ngram_counts = count_ngrams(lang_texts, mining.max_words)
        total_words = sum(
            count for words, count in ngram_counts.items() if len(words) == 1
        )
        frequent = {
            words: freq
            for words, freq in ngram_counts.items()
            if len(words) > 1 and freq >= mining.min_count
        }
        fragments = {
            subphrase
            for words, freq in frequent.items()
            for size in range(2, len(words))
            for subphrase in (
                words[start : start + size] for start in range(len(words) - size + 1)
            )
            if 100 * freq >= mining.fragment_percent * ngram_counts[subphrase]
        }
        ranked = []
        for words in frequent.keys() - fragments:
            freq, splits = ngram_counts[words], [
                (ngram_counts[words[:k]], ngram_counts[words[k:]])
                for k in range(1, len(words))
            ]
            split_counts = min(
                splits, key=lambda counts: 2_000_000 * freq // sum(counts)
            )
            ranked.append(
                (
                    -(2_000_000 * freq // sum(split_counts)),
                    -freq,
                    " ".join(words),
                    *split_counts,
                )
            )
        for rank, (score, freq, phrase, *split_counts) in enumerate(
            sorted(ranked), start=1
        ):
            results.append(
                (lang, rank, phrase, -freq, *split_counts, total_words, -score)
            )
    return results


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aab   \t.\nÉA,\x00", "a b "])).map("".join),
        min_size=1,
    ),
    st.integers(2, 5),
    st.integers(1, 4),
)
def test_every_phrase_belongs_to_exactly_one_chunk(texts, max_words, modulus):
    parsed = prefix_free._extract_chunks(
        max_words - 1, modulus, pa.record_batch({"text": texts})
    )
    assert len(set(zip(parsed.text.to_pylist(), parsed.hash))) == len(
        parsed.text.unique()
    )
    chunks = pa.record_batch(
        parsed.text.value_counts().flatten(), names=["text", "count"]
    )
    match_all_filter = SimpleNamespace(value=BloomFilter(np.array([-1])))
    counts = Counter()
    for size in range(1, max_words + 1):
        phrases = prefix_free._extract_phrases(
            size, max_words - 1, match_all_filter if size > 1 else None, chunks
        )
        for phrase, count in zip(phrases.text.to_pylist(), phrases.count):
            counts[tuple(phrase.split(" "))] += count
    expected = count_ngrams(texts, max_words)
    assert counts.pop(("",)) == sum(
        count for words, count in expected.items() if len(words) == 1
    )
    assert counts == expected


def test_chunk_dictionary_deduplicates_shared_passage(spark):
    passage = re.sub(r"[.,\n]", " ", generate_prose(1, 2000))
    rows = [("aa", f"lead{n} " * n + passage + f" tail{n}") for n in range(20)]
    chunks_df = prefix_free.parse(
        make_df(spark, rows, "group string, text string"), 4
    ).chunks
    assert chunks_df.agg(F.sum(length("text"))).first()[0] < 3 * len(passage)


@pytest.mark.parametrize(
    "mining", [MiningConfig(3), MiningConfig(2, 3, 50)], ids=["usual", "cramped"]
)
def test_edge_case_rows_match_reference(spark, monkeypatch, mining):
    if mining.max_words == 3:
        monkeypatch.setattr(prefix_free, "MAX_FILTER_BLOCKS", 1)
        monkeypatch.setattr(tallies, "BATCH_BYTES", 2000)
        monkeypatch.setattr(tallies, "BUCKET_BYTES", 20_000)
        monkeypatch.setattr(tallies, "MAX_TASKS", 3)
        monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", -1)
    rng = random.Random(5)
    phrases = "New York City;new york;É a;é a;🙂 b;Ｚ b;ho ho ho ho ho;the;of the;x y;.;,".split(
        ";"
    )
    rows = [(*row, None) for row in EDGE_CASE_TEXTS]
    for doc_id in range(60):
        rows.append(
            (
                doc_id,
                " ".join(rng.choices(phrases, k=40)),
                rng.choice(["aa", "a\nb", "und"]),
            )
        )
    result_df = mine_collocations(
        with_conflicting_columns(make_documents(spark, rows)).repartition(3), mining
    )
    assert collect_sorted_rows(result_df) == reference_collocations(rows, mining)


def test_hot_key_counts_are_merged_incrementally(monkeypatch):
    original_sum, buffer_sizes = tallies._summed, []

    def record_size_and_sum(keys, counts):
        buffer_sizes.append(len(keys))
        return original_sum(keys, counts)

    monkeypatch.setattr(tallies, "_summed", record_size_and_sum)
    packed_batches = (
        {"keys": [f"the\n\nword{n % 5}"], "counts": [[2**40, 3, 1]]}
        for n in range(1000)
    )
    keys, counts = tallies._merge_packed_counts(
        map(pa.record_batch, packed_batches), spare_bytes=500
    )
    expected = {"the": 1000 * 2**40, "": 3000} | {f"word{n}": 200 for n in range(5)}
    assert dict(zip(keys.to_pylist(), counts)) == expected
    assert max(buffer_sizes) < 100 and sum(buffer_sizes) < 2 * 3000


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    freq = 2**61 + 1
    part_counts = {
        "": 4 * (freq - 2),
        "x": 3 * freq,
        "y z": freq + 1,
        "x y": freq + 2,
        "z": 3 * freq,
    }
    rows = [
        ({"group": "aa", "text": text}, count) for text, count in part_counts.items()
    ]
    counts_df = make_df(
        spark, rows, "part struct<group string, text string>, part_count long"
    )
    candidates_df = make_df(
        spark, [("aa", "x y z", freq)], "group string, text string, count long"
    )
    scored_df = collocations._score_weakest_splits(
        candidates_df, scratch.materialize(counts_df), MiningConfig()
    )
    assert collect_sorted_rows(scored_df, "score", "left_count", "right_count") == [
        (499_999, 3 * freq, freq + 1)
    ]


def test_empty_input_returns_no_collocations(spark):
    assert mine_collocations(make_documents(spark, [])).collect() == []


def test_top_collocations_match_sql(spark):
    data_dir = sample_dir("sf0.01")
    result_df = queries.top_collocations(spark, data_dir)
    assert_matches_sql(result_df, queries_sql.TOP_COLLOCATIONS, data_dir)

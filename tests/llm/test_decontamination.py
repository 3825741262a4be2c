"""Test suffix-array search against a brute-force comparison of every pair of positions."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentlens.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from rentlens.llm.suffix_array import SuffixArray
from rentlens.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def make_benchmark(spark, rows):
    return make_df(spark, rows, "item_id string, text string")


def reference_matches(text, items, min_words):
    words = re.findall("[a-z]+", text.lower())
    for item_id, item_text in items:
        item_words = re.findall("[a-z]+", item_text.lower())
        for start in range(len(words)):
            for item_start in range(len(item_words)):
                match_flags = [
                    a == b for a, b in zip(words[start:], item_words[item_start:])
                ]
                length = [*match_flags, False].index(False)
                extends_left = (
                    start
                    and item_start
                    and words[start - 1] == item_words[item_start - 1]
                )
                if length >= min(min_words, len(item_words)) and not extends_left:
                    yield start, length, item_id, item_start


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=5))
def test_suffixes_are_sorted(texts):
    words = [
        word
        for sentinel, text in enumerate(texts * 2, start=3)
        for word in [*text, sentinel]
    ]
    expected = sorted(range(len(words)), key=lambda offset: words[offset:])
    assert SuffixArray(np.array(words)).order.tolist() == expected


@pytest.mark.parametrize(
    "search", [SearchConfig(4), SearchConfig(4, shard_bytes=150, block_bytes=120)]
)
def test_matches_do_not_depend_on_shard_or_block_size(spark, search):
    rng = random.Random(5)

    def generate_text(max_words):
        return "".join(
            rng.choice("aAbc") + rng.choice(" ,\n")
            for _ in range(rng.randint(0, max_words))
        )

    texts = [(n, generate_text(40)) for n in range(80)] + [(80, "a " * 60)]
    items = [(str(n), generate_text(14)) for n in range(12)] + [("echo", "a " * 9)]
    input_dfs = make_documents(spark, texts), make_benchmark(spark, items)
    contamination_df = find_contamination(*input_dfs, search)
    clean_ids = collect_sorted_rows(
        contamination_df.filter("NOT contaminated"), "doc_id"
    )
    assert (
        clean_ids
        and collect_sorted_rows(drop_contaminated(*input_dfs, search), "doc_id")
        == clean_ids
    )
    for row, (_, doc_text) in zip(
        sorted(contamination_df.collect()), texts, strict=True
    ):
        expected = sorted(reference_matches(doc_text, items, 4))
        hit_positions = {
            start + offset
            for start, length, _, _ in expected
            for offset in range(length)
        }
        assert list(map(tuple, row.matches)) == expected
        assert (row.n_words, row.n_hit, row.contaminated) == (
            len(doc_text) // 2,
            len(hit_positions),
            bool(hit_positions),
        )


def test_match_requires_ten_consecutive_words_in_one_document(spark):
    words = [f"w{n}é" for n in range(14)]
    texts = [
        words[:9],
        words[:5],
        words[5:10],
        ["x", *words[2:12]],
        words[1:],
        ["x", *words[1:]],
    ]
    docs_df = make_documents(spark, enumerate(map(" ".join, texts))).coalesce(1)
    contamination_df = find_contamination(
        docs_df, make_benchmark(spark, [("q", "; ".join(words).replace("w", "W"))])
    )
    assert [
        n_hit for _, n_hit in collect_sorted_rows(contamination_df, "doc_id", "n_hit")
    ] == [0, 0, 0, 10, 13, 13]
    assert collect_sorted_rows(find_longest_matches(contamination_df)) == [
        ("q", 13, 4, 0, 1)
    ]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    suffix = " ".join(EDGE_CASE_TEXTS[-1][1].split()[-12:])
    items = [("a", generate_prose(9))] * 2 + [
        (None, generate_prose(10)),
        ("b", None),
        ("c", "?"),
        ("d", suffix),
    ]
    docs_df = make_edge_case_documents(spark)
    benchmark_df = with_conflicting_columns(make_benchmark(spark, items))
    contamination_df = find_contamination(docs_df, benchmark_df)
    assert contamination_df.count() == len(set(EDGE_CASE_TEXTS))
    assert collect_sorted_rows(
        contamination_df.filter("contaminated").selectExpr(
            "doc_id", "n_hit", "size(matches)"
        )
    ) == [
        (8, 120, 1),
        (2**62, 12, 1),
        (None, 120, 1),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.schema == docs_df.schema
    assert [row[0] for row in collect_sorted_rows(clean_df, "doc_id")] == [
        -9,
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
        8,
    ]


def test_corpus_is_scanned_once_regardless_of_block_count(spark, capsys):
    benchmark_df = make_benchmark(
        spark, [(str(n), generate_prose(n, 30)) for n in range(12)]
    )
    docs_df = materialize(
        make_documents(spark, [(n, generate_prose(n, 30)) for n in range(6, 20)])
    )
    contamination_df = find_contamination(
        docs_df, benchmark_df, SearchConfig(block_bytes=500)
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, SearchConfig(block_bytes=500))
    for result_df in (contamination_df, clean_df):
        result_df.explain()
        assert capsys.readouterr().out.count("FileScan") == 1
    assert (contamination_df.filter("contaminated").count(), clean_df.count()) == (6, 8)


def test_longest_matches_with_null_ids_and_empty_input(spark):
    docs_df = make_documents(spark, [(None, "a b"), (7, "x a b"), (None, "c d e")])
    contamination_df = materialize(
        find_contamination(
            docs_df, make_benchmark(spark, [("q", "a b"), (None, "d e")])
        )
    )
    assert collect_sorted_rows(find_longest_matches(contamination_df)) == [
        ("q", 2, 7, 1, 0),
        (None, 2, None, 1, 0),
    ]
    assert find_longest_matches(contamination_df.limit(0)).collect() == []


def test_empty_tables(spark):
    assert drop_contaminated(
        make_edge_case_documents(spark), make_benchmark(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [("a", "b")])
        ).collect()
        == []
    )

"""Test single-edit pairs and spelling groups against brute-force references on synthetic words."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import pandas as pd
import pytest

from rentlens.llm import queries, single_edits
from rentlens.llm.single_edits import find_single_edit_pairs
from rentlens.llm.spelling import GroupingConfig, group_spellings
from rentlens.sources import scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_dir


def tokenize_words(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())


def is_one_edit_apart(word: str, other: str) -> bool:
    shorter, longer = sorted([word, other], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_spelling_groups(
    tokens, grouping: GroupingConfig = GroupingConfig()
) -> list[tuple]:
    token_counts = Counter(
        token for token in tokens if len(token) >= grouping.min_length
    )
    counts = {
        word: count
        for word, count in token_counts.items()
        if count >= grouping.min_count
    }
    neighbours = defaultdict(set)
    deletion_index = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            shortened = word[:i] + word[i + 1 :]
            for other in deletion_index[i, shortened] | (
                {shortened} if shortened in counts else set()
            ):
                neighbours[word].add(other)
                neighbours[other].add(word)
            deletion_index[i, shortened].add(word)
    top_neighbour = {
        word: min(neighbours[word], key=lambda other: (-counts[other], other))
        for word in neighbours
    }
    preferred_form = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= grouping.dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_form[word]) if word in preferred_form else word

    return [
        (
            word,
            preferred_form.get(word),
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(preferred_form.get(word)),
        )
        for word in sorted(counts)
    ]


@pytest.mark.parametrize("words_per_strip", [3, 4096])
def test_tiling_finds_each_single_edit_pair_once(spark, monkeypatch, words_per_strip):
    monkeypatch.setattr(single_edits, "WORDS_PER_STRIP", words_per_strip)
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", -1)
    rng = random.Random(4)
    words = {"".join(rng.choices("aaé🙂", k=rng.randint(1, 9))) for _ in range(1200)}
    words |= {"z" * 300, "z" * 301, "z" * 150 + "y" + "z" * 150, "y" + "z" * 298 + "y"}
    words_df = scratch.materialize(
        make_df(spark, [(w, 1) for w in words], "word string, n long")
    )
    actual = sorted(
        tuple(sorted(pair))
        for pair in collect_sorted_rows(
            find_single_edit_pairs(words_df), "word", "other"
        )
    )
    assert actual == [
        pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)
    ]


def test_words_longer_than_band_width_are_compared_in_full(spark):
    band_width = single_edits._CODE_POINTS_PER_BATCH // single_edits._TILE_SIZE
    word = "abc" * band_width
    edit_positions = [0, band_width - 1, band_width, 2 * band_width + 5, len(word) - 1]
    substitutions = [word[:i] + "é" + word[i + 1 :] for i in edit_positions]
    single_edit_variants = [
        *substitutions,
        word[:999] + word[1000:],
        word[:-999] + "x" + word[-999:],
    ]
    two_edit_variant = word[: band_width + 9] + "yy" + word[band_width + 11 :]
    rows = [
        (text, i)
        for i, text in enumerate([word, *single_edit_variants, two_edit_variant])
    ]
    words_df = scratch.materialize(make_df(spark, rows, "word string, n long"))
    actual = sorted(
        map(
            sorted,
            collect_sorted_rows(find_single_edit_pairs(words_df), "n", "other_n"),
        )
    )
    assert actual == [[0, i] for i in range(1, len(single_edit_variants) + 1)]


def collect_unit_sizes(spark, words) -> list[int]:
    words_df = make_df(spark, [(word, 1) for word in words], "word string, n long")
    unit_sizes_df = (
        single_edits._replicate_to_units(words_df)
        .groupBy(*single_edits._UNIT_KEY)
        .count()
    )
    return [size for (size,) in collect_sorted_rows(unit_sizes_df, "count")]


def test_skewed_block_is_split(spark, monkeypatch):
    monkeypatch.setattr(single_edits, "WORDS_PER_STRIP", 100)
    assert (
        max(
            collect_unit_sizes(
                spark, (f"prefixes{chr(0x4E00 + n)}" for n in range(1000))
            )
        )
        < 260
    )


def test_words_with_common_prefix_are_compared_only_with_candidate_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(single_edits, "WORDS_PER_STRIP", 100)
    words = ("prefix" + "".join(suffix) for suffix in product("abcdefghij", repeat=3))
    assert max(collect_unit_sizes(spark, words)) <= 100


def test_resolves_preferred_forms_ties_and_roots_with_edge_case_rows(spark):
    counts = {
        "Separate": 2000,
        "seperate": 200,
        "seperat": 20,
        "seperot": 2,
        "separote": 201,
    }
    counts |= {
        "maßstäbe": 30,
        "maßstÄbe": 30,
        "maßstbe": 3,
        "maßstabe": 1,
        "a×b÷cde": 2,
        "tiny": 9,
    }
    text = "-".join(word for word, count in counts.items() for _ in range(count))
    rows = [*EDGE_CASE_TEXTS, (12, text + " abcdefgĀabcdefg¿abcdefg")]
    actual = collect_sorted_rows(
        group_spellings(with_conflicting_columns(make_documents(spark, rows)))
    )
    assert actual == reference_spelling_groups(
        token for _, text in rows for token in tokenize_words(text)
    )
    assert {
        ("seperot", "seperat", "separate", 2, 1, 20),
        ("separote", None, "separote", 201, 1, None),
        ("maßstbe", "maßstÄbe", "maßstÄbe", 3, 2, 30),
        ("abcdefg", None, "abcdefg", 3, 0, None),
    } < set(actual)


def test_empty_input_returns_no_groups(spark):
    assert group_spellings(make_documents(spark, [])).collect() == []


def test_config_rejects_dominance_below_two():
    with pytest.raises(ValueError, match="twice as frequent"):
        GroupingConfig(dominance=1)


def test_sample_spelling_groups_match_reference(spark):
    texts = pd.read_parquet(f"{sample_dir('sf0.01')}/documents.parquet")["text"]
    expected = reference_spelling_groups(
        token for text in texts for token in tokenize_words(text)
    )
    assert (
        collect_sorted_rows(queries.spelling_groups(spark, sample_dir("sf0.01")))
        == expected
    )

"""Test lexicon matching and training. The insults and their obfuscations are synthetic."""

import math
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentlens.llm import toxicity
from rentlens.llm.examples import sample_labelled_examples
from rentlens.llm.folding import normalize_text
from rentlens.llm.toxicity import Lexicon, train_lexicon, with_toxicity_score
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

INSULTS = ["zorg", "blarg", "snerk"]


def example(seed: int) -> tuple[str, int]:
    is_toxic = seed % 4 == 0
    suffix = (
        f" {INSULTS[seed % 3]} and {INSULTS[(seed + 1) % 3]}" if is_toxic else " and"
    )
    return generate_prose(seed, 60) + suffix, int(is_toxic)


def make_labels(spark, rows):
    return make_df(spark, rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("You 1D10T!!", " you idiot "),
        ("$tup!d, l0s3r$$$", " stupid loser "),
        ("іdіоt ΜΟRΟΝ", " idiot moron "),
        ("ｉｄｉｏｔ 𝐦𝐨𝐫𝐨𝐧 id\u200biot", " idiot moron idiot "),
        ("455 for $10, ré", " 455 for $10 ré "),
        ("", " "),
    ],
)
def test_normalize_text(text, folded):
    assert normalize_text(text) == folded and normalize_text(folded) == folded


def test_terms_match_whole_words_outside_exceptions():
    lexicon = Lexicon({"Trash": 1, "shut up": 2}, exceptions=["trash can"])
    assert lexicon.density("TR4SH-can, trashy, shut upstairs") == 0
    assert lexicon.density("trash trash can. Shut\nup") == 3 / math.sqrt(105)


def test_digit_one_matches_i_or_l():
    assert Lexicon({"silly": 1, "idiot": 2}).density("s111y 1d1ot") == 3 / math.sqrt(
        102
    )


def test_digit_one_substitutions_match_without_conflating_i_and_l():
    lexicon = Lexicon({"silly": 1, "ill": 1})
    spellings = [f"s{''.join(letters)}y" for letters in product("il1", repeat=3)]
    expected_matches = {
        f"s{''.join(letters)}y" for letters in product("i1", "l1", "l1")
    }
    assert (
        set(filter(lexicon.density, spellings)) == expected_matches
        and lexicon.density("111") == 0
    )


def test_training_matches_reference_weights_and_enforces_size_limit(spark, monkeypatch):
    rows = [(text + " ugh" * label, label) for text, label in map(example, range(200))]
    rows += [("ugh", 0)] * 4
    clean_counts, toxic_counts = (
        Counter(
            word
            for text, row_label in rows
            if row_label == label
            for word in set(normalize_text(text).split())
        )
        for label in (0, 1)
    )
    base_rate = toxic_counts.total() / (toxic_counts + clean_counts).total()
    expected = {}
    for word, toxic_count in toxic_counts.items():
        precision = toxic_count / (toxic_count + clean_counts[word])
        excess_llr = toxic_count * math.log(precision / base_rate) - 6
        excess_llr += clean_counts[word] and clean_counts[word] * math.log(
            (1 - precision) / (1 - base_rate)
        )
        if toxic_count >= 2 and precision > 0.5 and excess_llr > 0:
            expected[word] = precision**2 * excess_llr / (excess_llr + 6)
    train_df = make_df(spark, rows, "text string, label int")
    learned_weights = train_lexicon(train_df).weights
    word_weights = {
        term: weight for term, weight in learned_weights.items() if "*" not in term
    }
    assert word_weights == pytest.approx(expected) and "ugh" in word_weights

    monkeypatch.setattr(toxicity, "MAX_LEXICON_BYTES", 9)
    with pytest.raises(ValueError, match="at most 9 are allowed"):
        train_lexicon(train_df, exceptions=[])


def test_stem_matches_any_suffix_and_each_word_counts_once():
    lexicon = Lexicon(
        {"zorg*": 1, "zorgl*": 2, "zorgling": 4}, exceptions=["zorgs nest", "zorgb*"]
    )
    assert lexicon.density("Z0rg zorgs zorglet zorgling") == 8 / math.sqrt(104)
    assert lexicon.density("unzorg zor zorgs nest zorgberry") == 0


def test_learned_stem_matches_unseen_word_form(spark):
    suffixes = ["s", "ed", "ing", "ish", "er"]
    rows = [(f"{generate_prose(n, 60)} zorg{suffixes[n % 5]}", 1) for n in range(30)]
    rows += [(generate_prose(n, 60), 0) for n in range(30, 150)]
    lexicon = train_lexicon(make_df(spark, rows, "text string, label int"))
    clean_text = generate_prose(200, 60)
    assert (
        lexicon.density(clean_text)
        < lexicon.threshold
        <= lexicon.density(f"{clean_text} zorgdom")
    )


PHRASES = st.lists(st.sampled_from("abc"), min_size=1, max_size=3).map(" ".join)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(PHRASES, st.integers(1, 9)),
    st.lists(PHRASES),
    st.lists(st.sampled_from("abc")),
)
def test_automaton_matches_brute_force_search(weights, exceptions, words):
    spans = [(start, end) for end in range(len(words) + 1) for start in range(end)]
    exception_spans = [
        (start, end) for start, end in spans if " ".join(words[start:end]) in exceptions
    ]
    total_weight = sum(
        weights.get(" ".join(words[start:end]), 0)
        for start, end in spans
        if not any(
            exception_start <= start and end <= exception_end
            for exception_start, exception_end in exception_spans
        )
    )
    density = Lexicon(weights, exceptions).density(" ".join(words))
    assert density == pytest.approx(total_weight / math.sqrt(len(words) + 100))


def test_trained_lexicon_detects_held_out_and_obfuscated_insults(spark):
    lexicon = train_lexicon(
        make_df(spark, map(example, range(200)), "text string, label int")
    )
    assert set(sorted(lexicon.weights, key=lexicon.weights.get)[-3:]) == set(INSULTS)
    held_out_rows = [example(seed) for seed in range(200, 260)] + [
        ("Z0RG! Such a $nеrk", 1)
    ]
    scored_df = with_toxicity_score(
        make_df(spark, held_out_rows, "text string, label int"), lexicon
    )
    assert all((row.score >= 0.5) == row.label for row in scored_df.collect())


def test_sampling_removes_near_duplicates_within_each_label(spark):
    near_duplicates = [(n, f"{generate_prose(0, 300)} copy{n}") for n in range(50)]
    docs_df = make_documents(
        spark,
        [
            *near_duplicates,
            *near_duplicates,
            (50, generate_prose(0, 300)),
            (51, generate_prose(1)),
        ],
    )
    labels_df = make_labels(spark, [(n, int(n != 50)) for n in range(52)])
    assert collect_sorted_rows(
        sample_labelled_examples(docs_df, labels_df, "toxic"), "label"
    ) == [(0,), (1,), (1,)]


def test_sampling_respects_max_examples_and_skips_invalid_labels(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, [(n, generate_prose(n)) for n in range(60)])
    )
    valid_labels = [(n, n % 2) for n in range(10, 60)]
    invalid_labels = [(0, None), (1, 2), (2, 0), (2, 1), (None, 1)]
    assert (
        sample_labelled_examples(
            docs_df, make_labels(spark, valid_labels * 2 + invalid_labels), "toxic"
        ).count()
        == 50
    )
    assert (
        sample_labelled_examples(
            docs_df, make_labels(spark, valid_labels), "toxic", max_examples=12
        ).count()
        == 12
    )


def test_scoring_handles_edge_cases(spark):
    scores = collect_sorted_rows(
        with_toxicity_score(make_edge_case_documents(spark), Lexicon({"ka": 1})),
        "doc_id",
        "score",
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score < 1 for _, score in scores
    )
    assert [dict(scores)[doc_id] for doc_id in (1, 2, 3, 4)] == [0] * 4
    assert dict(scores)[5] > 0.5 and dict(scores)[6] == dict(scores)[7]


@pytest.mark.parametrize("known", [[], [(6, 1), (8, 1)], [(1, 0), (2, 1)]])
def test_scores_are_zero_without_training_words_from_both_classes(spark, known):
    edge_case_df = make_edge_case_documents(spark)
    lexicon = train_lexicon(
        sample_labelled_examples(edge_case_df, make_labels(spark, known), "toxic")
    )
    assert collect_sorted_rows(
        with_toxicity_score(edge_case_df, lexicon).select("score").distinct()
    ) == [(0,)]
    assert with_toxicity_score(make_documents(spark, []), lexicon).collect() == []

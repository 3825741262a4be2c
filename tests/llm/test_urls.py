"""Tests for URL list rules and mined URL rules. All hosts are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from rentlens.llm import queries, salting, url_filter, urls
from rentlens.llm.url_filter import (
    apply_mined_rules,
    apply_url_list,
    verdicts_to_labels,
)
from rentlens.llm.url_rules import mine_url_rules
from rentlens.sources import scratch
from tests.llm.corpus import make_df, sort_rows, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, session_settings


def pages(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "page_id long, url string"))


def make_url_list(spark, rows=queries.URL_LIST):
    return make_df(spark, rows, "host string, path string, verdict string")


def make_labelled_urls(spark, rows):
    return make_df(spark, rows, "url string, blocked boolean")


@pytest.fixture(scope="module")
def rules(spark):
    sites = {"free-casino": True, "free-maps": False, "casino-history": False}
    rows = [
        (f"http://{site}.test/{n}", blocked)
        for site, blocked in sites.items()
        for n in range(12)
    ]
    duplicate_rows = [("http://once.test/", True)] * 50
    return mine_url_rules(
        make_labelled_urls(
            spark, [*rows, *duplicate_rows, (None, True), ("a://b", None)]
        )
    )


def test_mines_token_combination_but_not_individual_tokens(rules):
    assert collect_sorted_rows(rules, "pattern", "support", "confidence") == [
        (["host:casino", "host:free"], 12 / 13, 1.0)
    ]


def test_applies_longest_list_match_and_falls_back_to_mined_rules(spark, rules):
    long_host = "a." * 20_000 + "org"
    expected = {
        "https://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=/es/": ("example.org", "", None, "allow"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "x://com/de/http://org/": ("com", "/de/http://org/", "com/de/", "block"),
        "http://free.casino.com/fr/": ("free.casino.com", "/fr/", "com/fr/", "allow"),
        "http://Casino4free.net/": ("casino4free.net", "/", None, "block"),
        "http://casino.net/free": ("casino.net", "/free", None, "allow"),
        f"http://{long_host}/": (long_host, "/", "org/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = pages(spark, [(None, url) for url in expected] * 2)
    verdicts_df = apply_mined_rules(
        apply_url_list(pages_df, make_url_list(spark)), rules
    )
    actual = collect_sorted_rows(verdicts_df, "url", "host", "path", "rule", "verdict")
    assert actual == sort_rows((url, *outcome) for url, outcome in expected.items())


def test_block_wins_ties_and_incomplete_rules_are_ignored(spark):
    url_list = [
        ("a.test", None, "allow"),
        ("a.test", "", "block"),
        ("a.test", "/x", None),
    ]
    url_list = make_url_list(spark, [*url_list, (None, "/", "allow")])
    verdicts_df = apply_url_list(pages(spark, [(1, "http://a.test/x")]), url_list)
    assert collect_sorted_rows(verdicts_df, "rule", "verdict") == [("a.test", "block")]


def reference_rules(rows, min_urls: int, min_confidence: float) -> list[tuple]:
    """Mine rules by brute force, extending each frequent itemset until it contains a rule."""
    total_blocked, mined_rules, frontier = sum(blocked for _, blocked in rows), [], [()]
    vocabulary = sorted(set().union(*(tokens for tokens, _ in rows)))
    while frontier:
        candidates = [
            (*prefix, token)
            for prefix in frontier
            for token in vocabulary
            if not prefix or token > prefix[-1]
        ]
        frontier = []
        for pattern in candidates:
            labels = [blocked for tokens, blocked in rows if tokens.issuperset(pattern)]
            if sum(labels) < min_urls or any(
                set(rule[0]) < set(pattern) for rule in mined_rules
            ):
                continue
            if sum(labels) / len(labels) >= min_confidence:
                mined_rules.append(
                    (pattern, sum(labels) / total_blocked, sum(labels) / len(labels))
                )
            else:
                frontier.append(pattern)
    return [
        ([f"path:{token}" for token in pattern], *metrics)
        for pattern, *metrics in mined_rules
    ]


def make_urls_from_words(spark, rows):
    url_rows = [
        (f"x:///{'/'.join(tokens)}/{n}", blocked)
        for n, (tokens, blocked) in enumerate(rows)
    ]
    return make_labelled_urls(spark, url_rows)


def test_mining_matches_brute_force_including_long_urls(spark):
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    token_sets = [set(rng.sample(letters[:14], rng.randint(1, 12))) for _ in range(150)]
    rows = [
        (tokens, {"a", "n"} <= tokens or rng.random() < 0.25)
        for tokens in token_sets + [set(letters)] * 20
    ]
    expected = reference_rules(rows, 15, 0.85)
    assert {len(pattern) for pattern, _, _ in expected} >= {1, 2, 3, 4, 5}
    rules_df = mine_url_rules(
        make_urls_from_words(spark, rows), min_urls=15, min_confidence=0.85
    )
    assert_same_rows(
        collect_sorted_rows(rules_df, "pattern", "support", "confidence"), expected
    )


def test_cooccurring_tokens_are_mined_as_one_item(spark):
    shared_tokens = {
        "".join(letters) for letters in combinations("abcdefghijklmnopqrstu", 2)
    }
    omitted_tokens = [{"ab"}, {"ac"}, {"ad"}, {"ae"}]
    rows = [(shared_tokens, True)] * 100 + [
        (shared_tokens - omitted, False) for omitted in omitted_tokens * 10
    ]
    rules_df = mine_url_rules(make_urls_from_words(spark, rows), max_combinations=1)
    assert collect_sorted_rows(rules_df, "pattern") == [
        (["path:ab", "path:ac", "path:ad", "path:ae"],)
    ]


def test_mining_raises_when_max_combinations_is_exceeded(spark):
    shared_tokens = {"".join(letters) for letters in combinations("abcdefghij", 2)}
    rows = [
        (shared_tokens - {token}, blocked)
        for token in shared_tokens
        for blocked in (True, False)
    ]
    with pytest.raises(ValueError, match="Over 5000 combinations"):
        mine_url_rules(make_urls_from_words(spark, rows), max_combinations=5000)


def test_skewed_domain_is_salted_when_list_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 50)
    rows_per_partition = Counter()

    def spy_join_rules(*args):
        joined_df = salting.join_rules(*args)
        domain_partitions = collect_sorted_rows(
            joined_df, "domain", spark_partition_id()
        )
        rows_per_partition.update(
            partition_id
            for domain, partition_id in domain_partitions
            if domain == "com"
        )
        return joined_df

    monkeypatch.setattr(url_filter, "join_rules", spy_join_rules)
    pages_df = pages(
        spark,
        [(n, f"http://{n}.com/{['de', 'fr', 'en'][n % 3]}/") for n in range(1500)],
    )
    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_settings):
        verdicts = collect_sorted_rows(
            apply_url_list(pages_df, make_url_list(spark)), "page_id", "verdict"
        )
    assert verdicts == [(n, ["block", "allow", None][n % 3]) for n in range(1500)]
    assert rows_per_partition.total() == 1500 and max(rows_per_partition.values()) < 500


def test_tokens_are_prefixed_with_url_component(spark):
    tokens = urls.tokenize_url(lit("http://Win.test/win/7up?ref=é#top"))
    assert spark.range(1).select(tokens).first()[0] == (
        "host:test host:win path:up path:win query:ref query:é".split()
    )


def test_empty_tables(spark):
    verdicts_df = apply_url_list(
        pages(spark, [(1, "http://a.test/")]), make_url_list(spark, [])
    )
    empty_rules_df = mine_url_rules(verdicts_to_labels(verdicts_df))
    assert collect_sorted_rows(
        apply_mined_rules(verdicts_df, empty_rules_df), "rule", "verdict"
    ) == [(None, "allow")]
    empty_pages_df = apply_url_list(pages(spark, []), make_url_list(spark))
    assert apply_mined_rules(empty_pages_df, empty_rules_df).collect() == []

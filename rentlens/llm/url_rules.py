"""Mine association rules of the form "block any URL that contains all of these tokens".

Tokens that occur in exactly the same blocked URLs are grouped into a ``bundle``, so a long URL
template counts as one item. FP-growth finds all frequent itemsets of bundles among blocked URLs,
with no length limit. Within those itemsets, patterns are extended one token at a time until they
reach the minimum confidence and become rules. Rules are not extended further, and a pattern is
pruned if its last token excluded no allowed URLs.
"""

import math
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    bit_xor,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    element_at,
    explode,
    explode_outer,
    format_string,
    lit,
    size,
    sort_array,
    when,
    xxhash64,
)

from rentlens.llm import urls
from rentlens.llm.salting import join_rules
from rentlens.operators.lookups import join_lookup
from rentlens.sources.scratch import materialize

MAX_COMBINATIONS = 10**6


def mine_url_rules(
    labelled_urls: DataFrame,
    *,
    min_support: float = 0.01,
    min_urls: int = 10,
    min_confidence: float = 0.95,
    max_combinations: int = MAX_COMBINATIONS,
) -> DataFrame:
    """Mine a materialized table of rules from all rows of ``url`` and the boolean ``blocked``.

    A rule is a ``pattern`` of any number of tokens, indexed by its rarest ``token``. It must match
    at least ``min_urls`` blocked URLs. ``support`` is the fraction of blocked URLs that match the
    pattern, and ``confidence`` is the fraction of matching URLs that are blocked. A rule whose
    pattern is a superset of another rule's is dropped as redundant.

    URLs are deduplicated per label and never truncated. Rows with nulls are ignored, and the result
    is empty if no URLs are blocked. Dozens of harmless tokens that nearly always co-occur cause a
    combinatorial explosion of frequent itemsets. Exceeding ``max_combinations`` raises an error
    instead of dropping rules.
    """
    distinct_urls = labelled_urls.select("url", "blocked").dropna().distinct()
    examples = materialize(
        distinct_urls.withColumn("tokens", urls.tokenize_url(col("url")))
    )
    blocked_count = examples.filter("blocked").count()
    min_count = max(min_urls, math.ceil(min_support * blocked_count), 1)
    confidence = col("hits") / (col("hits") + col("misses"))
    is_confident = confidence >= min_confidence

    tokens = materialize(_count_tokens(examples).filter(col("hits") >= min_count))
    columns = ["pattern", "token", "hits", "misses"]
    rules = [
        tokens.filter(is_confident)
        .withColumn("pattern", array("token"))
        .select(*columns)
    ]
    candidate_tokens = tokens.filter(~is_confident)
    frontier = candidate_tokens.withColumns(
        {"pattern": array("token"), "bundles": array("bundle")}
    )
    if not frontier.isEmpty():
        baskets = materialize(_build_token_baskets(examples, tokens, ~is_confident))
        extensions = _frequent_extensions(
            baskets.filter("blocked"), candidate_tokens, min_count, max_combinations
        )
        allowed_baskets = (
            baskets.filter(~col("blocked"))
            .groupBy("tokens")
            .agg(count("*").alias("urls"))
        )
        allowed_baskets = materialize(allowed_baskets)
        while not frontier.isEmpty():
            extended = _extend_patterns(
                frontier, extensions, allowed_baskets, reduce(DataFrame.union, rules)
            )
            rules.append(extended.filter(is_confident).select(*columns))
            frontier = extended.filter(~is_confident)
    return materialize(
        reduce(DataFrame.union, rules).select(
            sort_array("pattern").alias("pattern"),
            "token",
            (col("hits") / blocked_count).alias("support"),
            confidence.alias("confidence"),
        )
    )


def match_rules(df: DataFrame, rules: DataFrame, how: str) -> DataFrame:
    """Join each row to the materialized rules whose ``pattern`` is a subset of its ``tokens``.

    The rules form an inverted index keyed by each rule's rarest token, so a row is only tested
    against the few rules indexed under its tokens. A left join keeps one row per unmatched token.
    """
    exploded = df.withColumn("probe", explode_outer("tokens"))
    is_subset = size(array_except("pattern", "tokens")) == 0
    return join_rules(exploded, "probe", rules, "token", is_subset, how).drop("probe")


def _count_tokens(examples: DataFrame) -> DataFrame:
    """Count blocked (``hits``) and allowed (``misses``) URLs per token and assign its ``bundle``.

    A bundle id is the blocked URL count, so that rare bundles sort first, followed by a 128-bit
    checksum of those URLs.
    """

    def checksum(seed: int) -> Column:
        return bit_xor(when(col("blocked"), xxhash64(lit(seed), "url")))

    hits = count_if("blocked")
    return (
        examples.select("url", "blocked", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(
            hits.alias("hits"),
            count_if(~col("blocked")).alias("misses"),
            format_string("%016x%016x%016x", hits, checksum(1), checksum(2)).alias(
                "bundle"
            ),
        )
    )


def _build_token_baskets(
    examples: DataFrame, frequent_tokens: DataFrame, token_filter: Column
) -> DataFrame:
    """Collect each URL's frequent tokens that pass ``token_filter``, along with their bundles.

    URLs with no such tokens are omitted.
    """
    url_tokens = examples.select("url", "blocked", explode("tokens").alias("token"))
    token_counts = frequent_tokens.withColumn("urls", col("hits") + col("misses"))
    return (
        join_lookup(url_tokens, token_counts, "token", uses="urls")
        .filter(token_filter)
        .groupBy("url", "blocked")
        .agg(
            sort_array(collect_list("token")).alias("tokens"),
            collect_set("bundle").alias("items"),
        )
    )


def _frequent_extensions(
    blocked_baskets: DataFrame, candidate_tokens: DataFrame, min_count: int, limit: int
) -> DataFrame:
    """List the tokens that can be ``added`` to each itemset of ``bundles`` and keep it frequent.

    The token belongs to the itemset's last bundle or a later one. ``next_bundles`` is the
    resulting itemset and ``hits`` is its frequency.
    """
    model = FPGrowth(minSupport=(min_count - 0.5) / blocked_baskets.count()).fit(
        blocked_baskets
    )
    all_itemsets = model.freqItemsets.select(
        sort_array("items").alias("next_bundles"), "freq"
    )
    itemsets = materialize(all_itemsets.limit(limit + 1))
    if itemsets.count() > limit:
        raise ValueError(
            f"Over {limit} combinations are frequent; raise min_support or the limit"
        )
    itemset = col("next_bundles")
    parent_itemset = explode(
        array(itemset, F.slice(itemset, 1, size(itemset) - 1))
    ).alias("bundles")
    extensions = itemsets.select(parent_itemset, itemset, col("freq").alias("hits"))
    bundle_tokens = candidate_tokens.select(col("token").alias("added"), "bundle")
    return materialize(
        extensions.join(bundle_tokens, element_at(itemset, -1) == col("bundle"))
    )


def _extend_patterns(
    patterns: DataFrame,
    extensions: DataFrame,
    allowed_baskets: DataFrame,
    rules: DataFrame,
) -> DataFrame:
    """Extend patterns by one token, keeping those that match fewer allowed URLs than before.

    Patterns that contain an existing rule are dropped as redundant.
    """
    is_new_bundle = col("next_bundles") != col("bundles")
    candidates = materialize(
        patterns.select(
            "pattern", "token", "bundles", col("misses").alias("misses_before")
        )
        .join(extensions, "bundles")
        .filter(is_new_bundle | (col("added") > element_at("pattern", -1)))
        .select(
            array_append("pattern", col("added")).alias("pattern"),
            col("next_bundles").alias("bundles"),
            "token",
            "hits",
            "misses_before",
        )
    )
    allowed_matches = match_rules(
        allowed_baskets, candidates.select("pattern", "token"), "inner"
    )
    allowed_counts = allowed_matches.groupBy("pattern").agg(
        F.sum("urls").alias("misses")
    )
    redundant = match_rules(candidates.select("pattern").toDF("tokens"), rules, "inner")
    return materialize(
        candidates.join(
            redundant.select("tokens").toDF("pattern"), "pattern", "left_anti"
        )
        .join(allowed_counts, "pattern", "left")
        .fillna(0, ["misses"])
        .filter(col("misses") < col("misses_before"))
    )

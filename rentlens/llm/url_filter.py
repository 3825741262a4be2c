"""Allow or block pages by URL using a curated list, with mined rules as a fallback."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    size,
    split,
    struct,
    substring_index,
    when,
)

from rentlens.llm import urls
from rentlens.llm.salting import join_rules
from rentlens.llm.url_rules import match_rules
from rentlens.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"


def apply_url_list(pages: DataFrame, url_list: DataFrame) -> DataFrame:
    """Return each distinct ``page_id`` and ``url`` with its matching ``rule`` and ``verdict``.

    ``url_list`` has a lowercase ``host``, a ``path`` and a ``verdict``. A rule matches its host and
    all subdomains when its path is a prefix of the URL's path. A rule's name is its host plus its
    path. The longest name takes precedence, and ties resolve to blocking. If no rule matches, as
    for a null or empty URL, both columns are null. Rules without a host or verdict are ignored,
    and a null path matches every path.

    URLs are never truncated. A null ``page_id`` is preserved, other columns are ignored regardless
    of their names, and empty input gives empty output.
    """
    prefix = coalesce("path", lit(""))
    rule_name = concat("host", prefix)
    entry = struct(
        length(rule_name).alias("length"), "verdict", rule_name.alias("rule")
    )
    entries = url_list.dropna(subset=["host", "verdict"]).filter(col("host") != "")
    entries = materialize(
        entries.select("host", prefix.alias("prefix"), entry.alias("entry"))
    )
    max_host_depth = entries.agg(F.max(size(split("host", r"\.")))).first()[0] or 1

    domains = array(
        *(substring_index("whole", ".", -n) for n in range(1, max_host_depth + 1))
    )
    page_domains = (
        pages.select("page_id", "url")
        .withColumns(
            {"whole": urls.extract_host(col("url")), "path": urls.path(col("url"))}
        )
        .withColumn("domain", explode(domains))
    )
    path_matches = col("path").startswith(col("prefix"))
    return (
        join_rules(page_domains, "domain", entries, "host", path_matches, "left")
        .groupBy("page_id", "url")
        .agg(F.max("entry").alias("entry"))
        .select("page_id", "url", "entry.rule", "entry.verdict")
    )


def verdicts_to_labels(page_verdicts: DataFrame) -> DataFrame:
    """Convert the verdicts from ``apply_url_list`` into training labels for rule mining."""
    return page_verdicts.select(
        "url", (col("verdict") == BLOCK).alias("blocked")
    ).dropna()


def apply_mined_rules(page_verdicts: DataFrame, rules: DataFrame) -> DataFrame:
    """Assign a verdict to the pages that ``apply_url_list`` did not match.

    A page is blocked if its URL contains all the tokens of any rule. Otherwise it is allowed,
    including when the URL is null or there are no rules. ``pattern`` and ``confidence`` come from
    the best matching rule, ranked by confidence, support and pattern, all descending. Every page
    also gets its ``host`` and ``path``, which are empty if the URL is null or has no ``://``.
    """
    url = col("url")
    is_unmatched = col("verdict").isNull()
    rule = when(col("pattern").isNotNull(), struct("confidence", "support", "pattern"))
    verdict = when(col("best").isNotNull(), BLOCK).otherwise(ALLOW)
    mined_verdicts = (
        match_rules(
            page_verdicts.filter(is_unmatched).withColumn(
                "tokens", urls.tokenize_url(url)
            ),
            rules,
            "left",
        )
        .groupBy("page_id", "url")
        .agg(F.max(rule).alias("best"))
        .select(
            "page_id",
            "url",
            verdict.alias("verdict"),
            "best.pattern",
            "best.confidence",
        )
    )
    return (
        page_verdicts.filter(~is_unmatched)
        .unionByName(mined_verdicts, allowMissingColumns=True)
        .withColumns({"host": urls.extract_host(url), "path": urls.path(url)})
        .select(
            "page_id", "url", "host", "path", "rule", "verdict", "pattern", "confidence"
        )
    )

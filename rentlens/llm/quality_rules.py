"""Unsupervised quality rules: two fixed thresholds, plus outlier detection within peer groups."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, expr, sqrt, to_json

from rentlens.llm import ragged, text_statistics
from rentlens.llm.gaussians import chi_square_quantile
from rentlens.llm.robust_covariance import (
    fit_robust_estimates,
    shrink_to_prior,
    squared_distance,
)
from rentlens.llm.tasks import map_texts
from rentlens.llm.text_statistics import COUNT_DESCRIPTIONS
from rentlens.operators.lookups import join_lookup
from rentlens.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Transformed statistics used for outlier detection, each mapped to a SQL expression for its number
# of trials per text. Digits and repeated words occur in runs of about ten words, not independently.
TRIAL_COUNT_EXPRS = {
    "word_length": "n_words + 5",
    "symbols": "word_chars + 25",
    "punctuation": "word_chars + 25",
    "capitals": "n_words + 5",
    "digits": "(n_words + 5) / 10",
    "repeated_words": "(n_words + 5) / 10",
    "echoes": "n_words + 5",
    "repeated_lines": "n_lines + 2",
}


def apply_quality_rules(
    documents: DataFrame,
    peers: Sequence[str] = ("lang", "source"),
    *,
    coverage: float = 0.9999,
    prior_rows: float = 30,
) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed``, ``kept`` and ``distance`` for each row.

    A text fails the base rules if it is too short or too repetitive. Other texts are kept unless
    their Mahalanobis ``distance`` exceeds the ``coverage`` quantile under a normal distribution.
    Distances use the minimum covariance determinant estimate over texts that pass the base rules,
    grouped by the ``peers`` columns, so up to half of a group can be outliers without being masked.

    Texts are deduplicated by their statistics before fitting, so copies and duplicate rows count
    once. Each group's estimate is shrunk towards that of its parent group (dropping the last of the
    ``peers``) with a prior weight of ``prior_rows`` texts, and so on up to the whole table.
    Variances are floored at the sampling variance for the table's text lengths.

    Null is treated as a distinct language or source. Null and empty texts fail the base rules, and
    distances are null for groups in which every text fails. Texts are never truncated, and a text
    exactly at the threshold is kept. Null ids are preserved, other columns are ignored regardless
    of name, and empty input gives empty output.
    """
    schema = ", ".join(
        [*(f"{name} long" for name in COUNT_DESCRIPTIONS), "vector array<double>"]
    )
    doc_stats = documents.select(
        "doc_id",
        _group_names(peers).alias("groups"),
        map_texts(documents, _compute_text_statistics, schema).alias("found"),
    ).select("doc_id", "groups", "found.*")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    fails_base_rules = (col("n_words") < MIN_WORDS) | is_repetitive
    doc_stats = materialize(doc_stats.withColumn("base_failed", fails_base_rules))

    passing = doc_stats.filter(~col("base_failed")).groupBy("groups", "vector")
    passing = materialize(
        passing.agg(*(expr(f"min({n})").alias(k) for k, n in TRIAL_COUNT_EXPRS.items()))
    )
    features = passing.select(explode("groups").alias("group"), "vector")
    estimates = fit_robust_estimates(features, _sampling_stddevs(passing))
    fits = _shrink_fits_hierarchically(doc_stats, estimates, len(peers), prior_rows)

    max_distance = math.sqrt(chi_square_quantile(coverage, len(TRIAL_COUNT_EXPRS)))
    is_kept = ~col("base_failed") & (col("distance") <= max_distance)
    return (
        join_lookup(
            doc_stats.withColumn("group", col("groups")[0]),
            fits,
            "group",
            uses="documents",
        )
        .withColumn("distance", sqrt(squared_distance(len(TRIAL_COUNT_EXPRS))))
        .select(
            "doc_id",
            *COUNT_DESCRIPTIONS,
            "base_failed",
            is_kept.alias("kept"),
            "distance",
        )
    )


def _compute_text_statistics(batch: pa.Array) -> pa.StructArray:
    counts = text_statistics.measure(batch)
    vectors = ragged.matrix_to_lists(
        text_statistics.transform_counts(counts, TRIAL_COUNT_EXPRS)
    )
    return pa.StructArray.from_arrays([*counts.values(), vectors], [*counts, "vector"])


def _group_names(peers: Sequence[str]) -> Column:
    """Return a row's group keys, ordered from the most specific group to the whole table."""
    values = array(*(col(name).cast("string") for name in peers)).cast("array<string>")
    return array(
        *(to_json(F.slice(values, 1, depth)) for depth in range(len(peers), -1, -1))
    )


def _sampling_stddevs(trial_counts: DataFrame) -> list[float]:
    """Return the sampling standard deviation of each transformed statistic.

    The arcsine square root of a proportion over n trials has variance 1 / 4n for any proportion.
    Results are rounded so they don't depend on Spark's summation order.
    """
    variances = trial_counts.agg(
        *(avg(0.25 / col(name)) for name in TRIAL_COUNT_EXPRS)
    ).first()
    return [float(f"{(variance or 1) ** 0.5:.3g}") for variance in variances]


def _shrink_fits_hierarchically(
    doc_stats: DataFrame, estimates: DataFrame, n_levels: int, prior_rows: float
) -> DataFrame:
    """Return each leaf ``group`` with its ``documents`` count and ``fit`` after top-down shrinkage."""
    group_counts = materialize(
        doc_stats.groupBy("groups").agg(count("*").alias("documents"))
    )
    groups, fits = col("groups"), estimates
    for level in reversed(range(n_levels)):
        parent_links = group_counts.select(
            groups[level].alias("group"), groups[level + 1].alias("wider")
        )
        priors = fits.toDF("wider", "wider_rows", "prior")
        child_estimates = estimates.join(parent_links.distinct(), "group")
        fits = shrink_to_prior(
            join_lookup(child_estimates, priors, "wider", uses="wider_rows"), prior_rows
        )
    leaf_groups = group_counts.select(groups[0].alias("group"), "documents")
    return materialize(leaf_groups.join(fits, "group", "left"))

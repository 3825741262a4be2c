"""Test the quality classifier and quality rules against NumPy and on held-out documents."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rentlens.llm import quality_classifier, quality_rules, text_statistics
from rentlens.llm.gaussians import chi_square_cdf, chi_square_quantile
from rentlens.llm.quality_classifier import (
    drop_poor_quality,
    fit_quality_model,
    with_quality,
)
from rentlens.llm.quality_rules import apply_quality_rules
from rentlens.llm.robust_covariance import fit_robust_estimates
from rentlens.sources import scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    generate_low_quality_text,
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def make_training_examples(spark, seeds):
    rows = [
        (
            (generate_low_quality_text(n // 3), 0)
            if n % 3 == 0
            else (generate_prose(n, 20 + n % 50 * 6), 1)
        )
        for n in seeds
    ]
    return make_df(spark, rows, "text string, label int")


def squared_mahalanobis(points, mean, covariance):
    return np.einsum(
        "ni,ij,nj->n", points - mean, np.linalg.inv(covariance), points - mean
    )


def fit_groups(spark, points_by_group: dict, resolution):
    rows = [
        (name, point.tolist())
        for name, points in points_by_group.items()
        for point in points
    ]
    df = make_df(spark, rows, "group string, vector array<double>")
    fits = {}
    for name, _, fit in fit_robust_estimates(df, resolution).collect():
        whitening = np.reshape(fit.whitening, (len(resolution), -1))
        fits[name] = np.array(fit.centre), np.linalg.inv(whitening.T @ whitening)
    return fits


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(make_training_examples(spark, range(240)))


def test_classifier_drops_only_low_quality_held_out_texts(spark, model):
    held_out_df = make_training_examples(spark, range(300, 420))
    assert collect_sorted_rows(
        drop_poor_quality(held_out_df, model)
    ) == collect_sorted_rows(held_out_df.where("label = 1"))


def test_scores_match_reference_gaussian_posterior(spark):
    ambiguous_examples = [(generate_prose(n, 10 + n), n % 3 % 2) for n in range(90)]
    df = make_df(spark, ambiguous_examples, "text string, label int")
    fitted_model = fit_quality_model(df, to_pooled=0.3, to_diagonal=0.2)
    scored_pdf = with_quality(df, fitted_model).toPandas()
    counts = text_statistics.measure(pa.array(scored_pdf["text"]))
    points = text_statistics.transform_counts(counts, quality_classifier.STATISTICS)
    points_by_class = [points[scored_pdf["label"] == label] for label in (0, 1)]
    pooled_cov = sum(
        len(class_points) * np.cov(class_points.T, bias=True)
        for class_points in points_by_class
    ) / len(points)

    def compute_weighted_density(class_points):
        blended_cov = 0.7 * np.cov(class_points.T, bias=True) + 0.3 * pooled_cov
        covariance = 0.8 * blended_cov + np.diag(0.2 * np.diag(pooled_cov) + 1e-4)
        scale = (len(class_points) + 1) / np.sqrt(np.linalg.det(covariance))
        return scale * np.exp(
            -squared_mahalanobis(points, class_points.mean(axis=0), covariance) / 2
        )

    poor_density, good_density = map(compute_weighted_density, points_by_class)
    assert scored_pdf["score"].to_numpy() == pytest.approx(
        good_density / (poor_density + good_density)
    )


def test_classifier_handles_edge_cases_and_empty_input(spark, model):
    edge_case_df = make_edge_case_documents(spark)
    scores = collect_sorted_rows(with_quality(edge_case_df, model), "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] == dict(scores)[3]
    filtered_df = drop_poor_quality(edge_case_df, model)
    assert (
        filtered_df.schema == edge_case_df.schema
        and filtered_df.where("doc_id = 6 OR doc_id > 99").count() == 3
    )
    assert with_quality(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.5), ([(None, 1), ("a", 1), ("b", None)], 0.75)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, rows, score):
    fitted_model = fit_quality_model(make_df(spark, rows, "text string, label int"))
    scores_df = (
        with_quality(make_edge_case_documents(spark), fitted_model)
        .select("score")
        .distinct()
    )
    assert collect_sorted_rows(scores_df) == [(pytest.approx(score),)]


def test_chi_square_matches_published_tables():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)
    assert chi_square_cdf(3.841, 1) == pytest.approx(0.95, abs=1e-4)


def test_per_group_estimates_are_robust_to_outliers(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", -1)
    rng = np.random.default_rng(3)
    covariance = np.array([[1, 0.8], [0.8, 1]])
    inliers = rng.multivariate_normal([0, 0], covariance, 4000)
    groups = {
        "clean": inliers + 5,
        "spoiled": np.vstack([inliers, rng.normal([3, -3], 0.5, (2200, 2))]),
        "tiny": inliers[:9],
    }
    fits = fit_groups(spark, groups, [0.01, 0.01])
    assert fits.keys() == groups.keys()
    for name, centre in {"clean": 5, "spoiled": 0}.items():
        assert fits[name][0] == pytest.approx([centre] * 2, abs=0.06)
    assert fits["clean"][1] == pytest.approx(covariance, abs=0.07)
    # Outliers inflate the raw estimate so that no inliers are trimmed. The result therefore
    # differs from the inlier covariance only by the 10.4% consistency correction for trimming.
    assert fits["spoiled"][1] == pytest.approx(1.104 * np.cov(inliers.T), rel=0.02)


def test_small_group_estimate_matches_exhaustive_subset_search(spark):
    rng = np.random.default_rng(4)
    points = np.vstack([rng.normal(size=(10, 2)), rng.normal(9, 3, (4, 2))])

    def fit_corrected_estimate(subset, support_fraction):
        correction = support_fraction / chi_square_cdf(
            chi_square_quantile(support_fraction, 2), 4
        )
        return subset.mean(axis=0), correction * np.cov(
            subset.T, bias=True
        ) + 0.25 * np.eye(2)

    subset_fits = (
        fit_corrected_estimate(points[list(indices)], 8 / 14)
        for indices in combinations(range(14), 8)
    )
    raw_fit = min(subset_fits, key=lambda fit: np.linalg.det(fit[1]))
    mean, covariance = fit_corrected_estimate(
        points[squared_mahalanobis(points, *raw_fit) <= 7.378], 0.975
    )
    actual = fit_groups(spark, {"only": points}, [0.5, 0.5])["only"]
    assert actual[0] == pytest.approx(mean) and actual[1] == pytest.approx(covariance)


def test_outliers_are_detected_per_source(spark):
    uppercase = [(n, generate_prose(n).upper(), "aa", None) for n in range(70)]
    typical = [(100 + n, generate_prose(n), "aa", "news") for n in range(150)]
    rare_source = [
        (300, generate_prose(300), "aa", "rare"),
        (301, generate_prose(301, 20_000), None, None),
    ]
    low_quality = [
        (400 + n, generate_low_quality_text(n), "aa", "news") for n in range(40)
    ]
    source_outliers = [
        (500, generate_prose(500).upper(), "aa", "news"),
        (501, generate_low_quality_text(0), "aa", "rare"),
    ]
    duplicates = [
        (600 + n, generate_low_quality_text(2), "aa", "news") for n in range(400)
    ]
    df = make_documents(
        spark,
        uppercase + typical + rare_source + low_quality + source_outliers + duplicates,
    )
    retained_ids = collect_sorted_rows(
        apply_quality_rules(with_conflicting_columns(df)).where("kept"), "doc_id"
    )
    assert retained_ids == [row[:1] for row in uppercase + typical + rare_source]


@pytest.mark.parametrize("size", [20, 49, 50])
def test_low_quality_texts_are_rejected_regardless_of_table_size(spark, size):
    rows = [
        (
            n,
            generate_low_quality_text(4 * n + n % 3) if n < 5 else generate_prose(n),
            "aa",
            str(n % 7),
        )
        for n in range(size)
    ]
    rejected_df = apply_quality_rules(make_documents(spark, rows)).where("NOT kept")
    assert collect_sorted_rows(rejected_df, "doc_id", "base_failed") == [
        (n, False) for n in range(5)
    ]


def test_correlation_only_outlier_is_rejected(spark, monkeypatch):
    def generate_punctuated_text(
        seed: int, symbol_ratio: float, comma_ratio: float
    ) -> str:
        words = generate_prose(seed, 300).split()
        suffixes = (
            "#" * (i < 300 * symbol_ratio) + "," * (i < 300 * comma_ratio)
            for i in range(300)
        )
        return " ".join(word + suffix for word, suffix in zip(words, suffixes))

    def collect_verdicts() -> list[tuple]:
        return collect_sorted_rows(
            apply_quality_rules(df, peers=()), "doc_id", "kept", "distance"
        )

    # Symbol and comma ratios are correlated, except in one text where each alone is in range.
    rows = [
        (n, generate_punctuated_text(n, n / 100, n / 100)) for n in range(10, 100)
    ] + [(0, generate_punctuated_text(0, 0.9, 0.15))]
    df = make_documents(spark, rows)
    outlier, *inliers = collect_verdicts()
    assert not outlier[1] and all(is_kept for _, is_kept, _ in inliers)

    monkeypatch.setattr(
        quality_rules, "chi_square_quantile", lambda *_: outlier[2] ** 2
    )
    assert collect_verdicts()[0] == (0, True, outlier[2])


def test_score_threshold_is_inclusive(spark, model):
    df = make_documents(spark, [(1, generate_prose(1, 8) + " $$$")])
    score = with_quality(df, model).first().score
    thresholds = score, np.nextafter(score, 2)
    assert [
        drop_poor_quality(df, model, float(threshold)).count()
        for threshold in thresholds
    ] == [1, 0]


def test_base_rule_limits_are_inclusive(spark):
    unique = [f"w{n}" for n in range(40)]
    repeated = ["a b c d e"]
    texts = [
        unique[:9],
        unique[:10],
        repeated + unique + repeated,
        repeated + unique[1:] + repeated,
    ]
    verdicts_df = apply_quality_rules(
        make_documents(spark, enumerate(map(" ".join, texts)))
    )
    assert collect_sorted_rows(
        verdicts_df, "doc_id", "n_words", "n_repeat_words", "base_failed", "kept"
    ) == [
        (0, 9, 0, True, False),
        (1, 10, 0, False, True),
        (2, 50, 10, False, True),
        (3, 49, 10, True, False),
    ]


def test_rules_handle_edge_cases_and_empty_input(spark):
    verdicts = collect_sorted_rows(
        apply_quality_rules(make_edge_case_documents(spark)),
        "doc_id",
        "kept",
        "distance",
    )
    assert len(verdicts) == len(EDGE_CASE_TEXTS) and all(
        row[2] >= 0 for row in verdicts
    )
    assert [doc_id for doc_id, is_kept, _ in verdicts if not is_kept] == [
        -9,
        1,
        2,
        3,
        4,
        5,
    ]
    assert apply_quality_rules(make_documents(spark, [])).collect() == []

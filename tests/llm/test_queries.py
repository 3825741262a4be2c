"""Test the named queries and the pipeline on sample, edge-case and empty tables."""

import os
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

import corpus_pipeline
from rentlens.llm import queries, queries_sql
from rentlens.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    generate_low_quality_text,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_sorted_rows, sample_dir


@pytest.fixture(scope="module")
def samples():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def table(samples):
    """Return the sample documents sorted by doc_id, with their labels and token IDs."""
    docs_pdf = pd.read_parquet(f"{samples}/documents.parquet").sort_values("doc_id")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        list(docs_pdf["text"]), add_special_tokens=False
    )
    docs_pdf["ids"] = [encoding.ids for encoding in encodings]
    return docs_pdf.merge(pd.read_parquet(f"{samples}/labels.parquet"), how="left")


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def compute_folds(pdf, num_folds):
    return pdf["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds
    )


def test_language_id_accuracy_on_held_out_data(spark, samples, table):
    predictions_pdf = (
        queries.predicted_languages(spark, samples).toPandas().merge(table)
    )
    assert (
        len(predictions_pdf) == len(table)
        and (
            predictions_pdf["held_out"] == (compute_folds(predictions_pdf, 4) == 2)
        ).all()
    )
    assert predictions_pdf.query("held_out").eval("lang == lang_pred").mean() > 0.98
    assert predictions_pdf.query("quality == 1")["rejected"].mean() < 0.01


def test_toxicity_recall_and_false_positive_rate_on_held_out_data(
    spark, samples, table
):
    predictions_pdf = queries.toxicity_scores(spark, samples).toPandas().merge(table)
    assert (
        len(predictions_pdf) == len(table)
        and (
            predictions_pdf["held_out"] == (compute_folds(predictions_pdf, 5) == 0)
        ).all()
    )
    held_out_pdf = predictions_pdf.query("held_out").dropna()
    assert held_out_pdf.query("toxic == 1")["predicted"].mean() >= 0.8
    assert held_out_pdf.query("toxic == 0")["predicted"].mean() < 0.03


def test_quality_accuracy_on_held_out_data(spark, samples, table):
    predictions_pdf = queries.quality_scores(spark, samples).toPandas().merge(table)
    assert (
        len(predictions_pdf) == len(table)
        and (predictions_pdf["predicted"] == (predictions_pdf["score"] >= 0.3)).all()
    )
    assert (
        predictions_pdf.query("held_out").dropna().eval("predicted == quality").mean()
        > 0.97
    )


@pytest.mark.parametrize(
    "query",
    [queries.quality_scores, queries.toxicity_scores, queries.predicted_languages],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, samples, table, tmp_path, query
):
    labels_pdf = table[["doc_id", "quality", "toxic"]].dropna().astype(int)
    for label_col in ("quality", "toxic"):
        labels_pdf[label_col] ^= compute_folds(labels_pdf, 5) == 0
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    mislabelled_langs = table["lang"].where(compute_folds(table, 4) != 2, "wrong")
    table[["doc_id", "text"]].assign(lang=mislabelled_langs).to_parquet(
        tmp_path / "documents.parquet"
    )
    flipped_df, baseline_df = (
        query(spark, data_dir) for data_dir in (str(tmp_path), samples)
    )
    assert collect_sorted_rows(flipped_df) == collect_sorted_rows(baseline_df)


def test_near_duplicates_match_all_pairs_comparison(spark, samples, table):
    def compute_fingerprint(text: str) -> int:
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        hashes = np.array(
            [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles],
            np.uint64,
        )
        return sum(
            1 << bit for bit in range(64) if words and (hashes >> bit & 1).mean() > 0.5
        )

    fingerprints = np.array([*map(compute_fingerprint, table["text"])], np.uint64)
    previous_ids = None
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    component_ids = table["doc_id"].to_numpy()
    while not np.array_equal(component_ids, previous_ids):
        previous_ids = component_ids
        component_ids = np.where(adjacency, component_ids, 2**62).min(axis=1)
    expected = zip(
        table["doc_id"], (f"{value:016x}" for value in fingerprints), component_ids
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, samples)) == list(
        expected
    )


def test_quality_rules_match_reference_sql_and_labels(spark, samples, table):
    verdicts_df = queries.quality_verdicts(spark, samples)
    assert_matches_sql(
        verdicts_df.drop("kept", "distance"), queries_sql.BASE_QUALITY_RULES, samples
    )
    labelled_pdf = verdicts_df.toPandas().merge(table).query("not base_failed").dropna()
    assert (labelled_pdf["kept"] == labelled_pdf["quality"]).mean() > 0.99


def test_benchmark_overlap_matches_reference_sql(spark, samples):
    overlap_df = queries.benchmark_overlap(spark, samples)
    assert_matches_sql(overlap_df, queries_sql.BENCHMARK_OVERLAP, samples)


def test_listed_url_verdicts_match_reference_sql(spark, samples):
    verdict_col = when(col("rule").isNotNull(), col("verdict")).alias("verdict")
    listed_df = queries.url_verdicts(spark, samples).select(
        "page_id", "host", "path", "rule", verdict_col
    )
    assert_matches_sql(listed_df, queries_sql.LISTED_URL_VERDICTS, samples)


def test_stored_tokens(spark, samples, table):
    ids_with_eos = [[*ids, 2] for ids in table["ids"]]
    offsets = np.cumsum([0, *map(len, ids_with_eos)])
    expected = zip(
        table["doc_id"], offsets, map(len, ids_with_eos), map(checksum, ids_with_eos)
    )
    assert collect_sorted_rows(queries.stored_tokens(spark, samples)) == list(expected)


def test_packed_pieces(spark, samples, table):
    pieces_df = materialize(queries.packed_pieces(spark, samples))
    expected = [
        (doc_id, start // 2048, start, len(piece), checksum(piece))
        for doc_id, ids in zip(table["doc_id"], table["ids"])
        for start in range(0, len(ids) + 1, 2048)
        for piece in [[*ids, 0][start : start + 2048]]
    ]
    assert collect_sorted_rows(pieces_df.drop("sequence_id", "offset")) == expected
    sequence_lengths = pieces_df.toPandas().groupby("sequence_id")["length"].sum()
    assert sequence_lengths.max() == 2048 and sequence_lengths.mean() > 0.96 * 2048


def write_tables(spark, data_dir, document_rows, label_rows, benchmark_rows) -> str:
    tables = {
        "documents": with_conflicting_columns(make_documents(spark, document_rows)),
        "labels": make_df(spark, label_rows, "doc_id long, quality int"),
        "benchmark": make_df(spark, benchmark_rows, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("odd"),
        EDGE_CASE_TEXTS,
        [],
        [(1, generate_prose(10))],
    )


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    high_quality = [
        (n, generate_prose(n, 60 + n % 100 * 3), "aa") for n in range(100, 200)
    ]
    low_quality = [(n, generate_low_quality_text(n), "aa") for n in range(200, 240)]
    other_language = (300, generate_prose(300, 150, "cc"))
    near_duplicate = (301, high_quality[0][1].replace(" ", "  "), "aa")
    labels = [(row[0], int(row in high_quality)) for row in high_quality + low_quality]
    benchmark_item = (1, " ".join(high_quality[5][1].split()[20:35]))
    data_dir = write_tables(
        spark,
        tmp_path,
        [*high_quality, *low_quality, other_language, near_duplicate],
        labels,
        [benchmark_item],
    )

    docs_df = queries.read(spark, data_dir, "documents")
    dropped_by_stage = []
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df, previous_df = materialize(stage(spark, docs_df, data_dir)), docs_df
        dropped_by_stage.append(
            sorted(
                set(collect_sorted_rows(previous_df, "doc_id"))
                - set(collect_sorted_rows(docs_df, "doc_id"))
            )
        )
    assert dropped_by_stage == [
        [row[:1] for row in low_quality],
        [(300,)],
        [(301,)],
        [(105,)],
        [],
    ]


@pytest.mark.parametrize(
    ("rows", "packed"),
    [([], []), (EDGE_CASE_TEXTS, [-9, 5, 6, 8, 8, 2**62, None])],
    ids=["empty", "odd"],
)
def test_pipeline_runs_without_labels_languages_or_benchmark(
    spark, tmp_path, rows, packed
):
    pieces_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows, [], []))
    assert [
        doc_id
        for (doc_id,) in collect_sorted_rows(pieces_df.where("piece = 0"), "doc_id")
    ] == packed


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_classifier", []),
        ("language_id", [1, 2, 3, 4]),
        ("simhash_near_dedup", [2, 3, 6, 7]),
        ("benchmark_decontamination", [None]),
        ("best_fit_packing", []),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, odd_folder, name, dropped):
    docs_df = queries.read(spark, odd_folder, "documents")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd_folder)
    if name == "best_fit_packing":
        result_df = result_df.where("piece = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    missing_ids = Counter(doc_id for doc_id, _ in EDGE_CASE_TEXTS)
    missing_ids.subtract(
        doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
    )
    assert missing_ids == Counter(dropped)

"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. The vectors
of each language are clustered with spherical k-means, so a language can cover several scripts or
registers. A text is assigned the language of the centroid with the highest cosine similarity. It is
rejected if that similarity is far below the baseline for texts of the same language and length.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    ceil,
    col,
    floor,
    get,
    least,
    lit,
    log2,
    pmod,
    when,
)

from rentlens.llm import ragged, texts
from rentlens.llm.examples import uniform_hash
from rentlens.llm.tasks import (
    Batches,
    rebatch_by_text_bytes,
    map_batches,
    map_texts,
    sanitize_text,
)
from rentlens.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 15
BUCKETS = 2**BUCKET_BITS
# Caps the size of the broadcast model; each centroid takes 128 KiB.
MAX_CENTROIDS = 1024
# Reject texts that score below this fraction of the baseline cosine for their language and length.
MIN_RELATIVE_COSINE = 0.4

_ROWS_PER_CENTROID = 10
# Weights are quantized to integer multiples of this step so sums don't depend on addition order.
_WEIGHT_QUANTIZATION_STEP = 2.0**-24
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_UNUSED_BITS = 32 - BUCKET_BITS
_SPACE = ord(" ")
_TOTALS_SCHEMA = pa.schema({"slot": pa.int64(), "amount": pa.int64()})
_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "rejected": "boolean",
    "n_letters": "long",
}


@dataclass(frozen=True)
class _NgramCounts:
    """Distinct n-gram ``buckets`` and their ``counts`` for a batch; ``bounds`` delimits each text."""

    buckets: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray
    n_letters: np.ndarray

    def unit_weights(self, idf: np.ndarray) -> np.ndarray:
        weights = np.sqrt(self.counts) * idf[self.buckets]
        norms = np.sqrt(ragged.sum_runs(np.square(weights), self.bounds))
        return weights / np.repeat(norms, np.diff(self.bounds))

    def cosines(self, weights: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Return cosine similarities, with one row per text and one column per centroid."""
        products = (centroid.take(self.buckets) * weights for centroid in centroids)
        return np.column_stack(
            [ragged.sum_runs(product, self.bounds) for product in products]
        )


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, unit-length ``centroids`` and the language of each centroid.

    ``usual`` holds each language's baseline: ascending letter counts and the mean cosine at each.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    usual: Mapping[str, np.ndarray] = field(default_factory=dict)

    def guess(self, batch: pa.Array, min_relative_cosine: float) -> pa.StructArray:
        ngrams = _count_ngrams(batch)
        language = np.full(len(batch), UNDETERMINED, object)
        score = np.zeros(len(batch))
        has_letters = ngrams.n_letters > 0
        if len(self.centroids):
            cosines = ngrams.cosines(ngrams.unit_weights(self.idf), self.centroids)
            language[has_letters] = self.languages[cosines.argmax(axis=1)[has_letters]]
            score = cosines.max(axis=1).clip(0, 1)
        threshold = min_relative_cosine * self._usual_cosine(language, ngrams.n_letters)
        rejected = ~has_letters | (score < threshold)
        columns = [pa.array(language, pa.string()), score, rejected, ngrams.n_letters]
        return pa.StructArray.from_arrays(columns, list(_PREDICTION_FIELDS))

    def _usual_cosine(self, language: np.ndarray, n_letters: np.ndarray) -> np.ndarray:
        baseline = np.zeros(len(language))
        for name in self.usual.keys() & set(language):
            lengths, cosines = self.usual[name]
            letter_counts = n_letters[language == name]
            # Below the shortest training length, scale the cosine by the square root of the length.
            scale = np.sqrt(np.minimum(1, letter_counts / lengths[0]))
            interpolated = np.interp(
                np.log1p(letter_counts), np.log1p(lengths), cosines
            )
            baseline[language == name] = interpolated * scale
        return baseline


def fit_language_model(
    documents: DataFrame,
    *,
    centroids_per_language: int = 4,
    rows_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a language identification model on the rows where ``lang`` is not null.

    Document frequencies and baseline cosines use all labelled rows. Centroids are fitted on about
    ``rows_per_language`` rows per language, sampled by a hash of ``doc_id``. Languages with few
    rows get fewer centroids. Only fixed-size aggregates are collected to the driver.
    """
    labelled = documents.select("doc_id", sanitize_text(), col("lang").cast("string"))
    labelled = labelled.filter(col("lang").isNotNull())
    row_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_CENTROIDS + 1)
    )
    if len(row_counts) * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(f"There are too many languages for {MAX_CENTROIDS} centroids")

    doc_freqs = _sum_by_slot(
        labelled, BUCKETS, lambda batch: (_count_ngrams(batch["text"]).buckets, 1)
    )
    idf = np.log((1 + sum(row_counts.values())) / (1 + doc_freqs)) + 1
    if not doc_freqs.any():
        return LanguageModel(idf, np.zeros((0, BUCKETS)), np.array([], object))

    sample = _assign_initial_clusters(
        labelled, row_counts, centroids_per_language, rows_per_language
    )
    languages = np.repeat(np.array(list(row_counts), object), centroids_per_language)
    centroids = None
    for _ in range(1 + iterations):
        centroids = _update_centroids(sample, idf, languages, centroids)
    is_nonempty = centroids.any(axis=1)
    model = LanguageModel(idf, centroids[is_nonempty], languages[is_nonempty])
    return replace(model, usual=_compute_baseline_cosines(labelled, model))


def with_language(
    documents: DataFrame,
    model: LanguageModel,
    min_relative_cosine: float = MIN_RELATIVE_COSINE,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` columns without a shuffle.

    Rejected texts still report their nearest language, and ties are broken alphabetically. Null
    texts and texts with no letters are rejected as ``und`` with score 0. A model with no languages
    predicts ``und`` for every text and rejects only those with no letters.
    Texts are never truncated, and duplicate rows get the same prediction. Existing columns with
    these three names are overwritten; all others pass through. Empty input gives empty output.
    """
    prediction = _predict_language(documents, model, min_relative_cosine)
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def drop_unknown_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_relative_cosine: float = MIN_RELATIVE_COSINE,
) -> DataFrame:
    """Filter out the rows that ``with_language`` would reject, leaving all columns unchanged."""
    return documents.filter(
        ~_predict_language(documents, model, min_relative_cosine)["rejected"]
    )


def _predict_language(
    documents: DataFrame, model: LanguageModel, min_relative_cosine: float
) -> Column:
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _PREDICTION_FIELDS.items())
    return map_texts(
        documents,
        lambda batch: model_bc.value.guess(batch, min_relative_cosine),
        schema,
    )


def _count_ngrams(batch: pa.Array) -> _NgramCounts:
    """Count lowercase character n-grams, collapsing each run of non-letters to a single space."""
    space = pa.scalar(" ", batch.type)
    separator = pa.scalar("", batch.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(batch), space, separator)
    codes, bounds = texts.to_code_points(padded)
    is_letter = texts.character_table(np.strings.isalpha).take(codes)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[bounds[:-1]] = True
    codes = np.where(is_letter, codes, _SPACE)[keep_mask]
    key_prefix = ragged.owners(bounds)[keep_mask] << BUCKET_BITS

    hashes = codes * _HASH_MULTIPLIER
    keys = [(key_prefix | hashes >> _UNUSED_BITS)[codes != _SPACE]]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ codes[offset:]) * _HASH_MULTIPLIER
        in_same_text = key_prefix[:-offset] == key_prefix[offset:]
        keys.append((key_prefix[offset:] | hashes >> _UNUSED_BITS)[in_same_text])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    key_bounds = np.searchsorted(keys, np.arange(len(batch) + 1) << BUCKET_BITS)
    return _NgramCounts(
        keys % BUCKETS, counts, key_bounds, ragged.sum_runs(is_letter, bounds)
    )


def _sum_by_slot(
    df: DataFrame,
    n_slots: int,
    get_amounts: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Sum integer amounts into ``n_slots`` slots, pre-aggregating within each partition."""

    def sum_partition(batches: Batches) -> Batches:
        totals = np.zeros(n_slots, np.int64)
        for batch in rebatch_by_text_bytes(batches):
            np.add.at(totals, *get_amounts(batch))
        slots = np.flatnonzero(totals)
        yield pa.record_batch([slots, totals[slots]], schema=_TOTALS_SCHEMA)

    slot_sums = (
        map_batches(df, sum_partition, _TOTALS_SCHEMA)
        .groupBy("slot")
        .sum("amount")
        .toArrow()
    )
    totals = np.zeros(n_slots, np.int64)
    totals[slot_sums[0].to_numpy()] = slot_sums[1].to_numpy()
    return totals


def _assign_initial_clusters(
    labelled: DataFrame,
    row_counts: Mapping[str, int],
    centroids_per_language: int,
    rows_per_language: int,
) -> DataFrame:
    """Materialize a sample of texts, each assigned a pseudorandom ``cluster`` within its language."""
    lang_index = (array_position(lit(list(row_counts)), col("lang")) - 1).cast("int")
    n_rows = get(lit(list(row_counts.values())), lang_index)
    n_clusters = least(ceil(n_rows / _ROWS_PER_CENTROID), lit(centroids_per_language))
    cluster = lang_index * centroids_per_language + pmod(F.hash("doc_id"), n_clusters)
    sample = labelled.filter(uniform_hash("doc_id") * n_rows < rows_per_language)
    return materialize(sample.select("text", cluster.alias("cluster")))


def _update_centroids(
    sample: DataFrame,
    idf: np.ndarray,
    languages: np.ndarray,
    centroids: np.ndarray | None,
) -> np.ndarray:
    """Run one k-means step for all languages, using the initial clusters if ``centroids`` is None."""
    centroids_bc = sample.sparkSession.sparkContext.broadcast(centroids)

    def compute_slot_weights(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ngrams = _count_ngrams(batch["text"])
        cluster = batch["cluster"].to_numpy()
        weights = ngrams.unit_weights(idf)
        if centroids_bc.value is not None:
            same_lang = languages[cluster][:, None] == languages
            cluster = np.where(
                same_lang, ngrams.cosines(weights, centroids_bc.value), -1
            ).argmax(axis=1)
        slots = cluster[ragged.owners(ngrams.bounds)] * BUCKETS + ngrams.buckets
        return slots, np.round(weights / _WEIGHT_QUANTIZATION_STEP).astype(np.int64)

    sums = _sum_by_slot(sample, len(languages) * BUCKETS, compute_slot_weights).reshape(
        -1, BUCKETS
    )
    return (sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(min=1)).astype(
        np.float32
    )


def _compute_baseline_cosines(
    labelled: DataFrame, model: LanguageModel
) -> dict[str, np.ndarray]:
    """Average the length and cosine of correctly classified texts by language and log2 length bin."""
    predictions = labelled.select(
        "lang", _predict_language(labelled, model, 0).alias("guess")
    )
    is_correct = (col("guess.lang_pred") == col("lang")) & (col("guess.n_letters") > 0)
    length_bins = (
        predictions.groupBy(
            when(is_correct, col("lang")), floor(log2("guess.n_letters"))
        )
        .agg(
            avg("guess.n_letters"),
            avg(floor(col("guess.score") / _WEIGHT_QUANTIZATION_STEP)),
        )
        .toDF("lang", "band", "length", "cosine")
        .dropna()
    )
    return {
        language: np.array(
            [
                (length, cosine * _WEIGHT_QUANTIZATION_STEP)
                for _, _, length, cosine in rows
            ]
        ).T
        for language, rows in groupby(
            sorted(length_bins.collect()), key=lambda row: row[0]
        )
    }

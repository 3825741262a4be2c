"""Toxicity scoring with a weighted lexicon, matched against normalized text using Aho-Corasick."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    explode,
    floor,
    least,
    left,
    lit,
    log,
    log2,
    octet_length,
    sequence,
    transform,
    when,
)

from rentlens.llm.folding import (
    normalize_text,
    normalize_keeping_ambiguity,
    are_spellings_compatible,
    collapse_ambiguous_letters,
)
from rentlens.llm.tasks import map_texts
from rentlens.sources.scratch import materialize

# Everyday phrases that contain a word which is an insult on its own.
HARMLESS_PHRASES = (
    "clown fish",
    "dumb terminal",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "soap scum",
    "trash bag",
    "trash can",
)

# The lexicon is broadcast, and its automaton is about 40 times the size of its terms. Exceeding
# this limit raises an error; the lexicon is never truncated.
MAX_LEXICON_BYTES = 2**23
# Smoothing added to every word count, so a single match scores about the same in all short texts.
_PADDING_WORDS = 100
# Log-likelihood ratios at which a learned term starts to gain weight and reaches half weight.
_CHANCE_EVIDENCE, _HALF_EVIDENCE = 6.0, 12.0
# Length range of a learned stem, and how many distinct words in toxic examples must start with it.
_SHORTEST_STEM = 4
_LONGEST_STEM = 10
_FORMS_PER_STEM = 3
_STEPS_PER_DOUBLING = 8
# Sentinel weight that marks an exception phrase in the automaton.
_HARMLESS_WEIGHT = math.inf


@dataclass(frozen=True)
class Lexicon:
    """Words or phrases with positive weights, and exception phrases in which they are ignored.

    Both are normalized like the input text and match whole words only, except that a trailing
    ``*`` matches any suffix: ``idiot*`` also matches ``idiotic``. If several terms match the same
    span, the highest weight is used. A text whose density equals ``threshold`` scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = HARMLESS_PHRASES
    threshold: float = 0.045

    def __post_init__(self) -> None:
        phrases = [*self.weights, *self.exceptions]
        _require_broadcastable(sum(len(phrase.encode()) for phrase in phrases))
        if min([self.threshold, *self.weights.values()]) <= 0:
            raise ValueError("The weights and the threshold must be positive")

    def density(self, text: str) -> float:
        """Return the total match weight divided by the square root of the padded word count.

        The square root reflects how the variation in chance matches grows with text length.
        """
        normalized = normalize_keeping_ambiguity(text)
        candidates = (
            self._automaton.iter(collapse_ambiguous_letters(normalized))
            if len(self._automaton)
            else ()
        )
        matches = {}
        for end_index, spellings in candidates:
            for pattern, weight in spellings:
                if are_spellings_compatible(
                    normalized[end_index + 1 - len(pattern) : end_index + 1], pattern
                ):
                    span = end_index - len(pattern), -normalized.index(" ", end_index)
                    matches[span] = max(weight, matches.get(span, 0))
        total_weight, exception_end = 0.0, -1
        # Sort by start, longest first, so an exception precedes all the matches it covers.
        for (_, negated_end), weight in sorted(matches.items()):
            if weight == _HARMLESS_WEIGHT:
                exception_end = max(exception_end, -negated_end)
            elif -negated_end > exception_end:
                total_weight += weight
        return total_weight / math.sqrt(normalized.count(" ") - 1 + _PADDING_WORDS)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each ``collapse_ambiguous_letters`` form to its candidate patterns."""
        spellings = defaultdict(list)
        automaton = ahocorasick.Automaton()
        for phrase, weight in {
            **self.weights,
            **dict.fromkeys(self.exceptions, _HARMLESS_WEIGHT),
        }.items():
            if (pattern := _pattern(phrase)).strip():
                spellings[collapse_ambiguous_letters(pattern)].append((pattern, weight))
        for collapsed_form, patterns in spellings.items():
            automaton.add_word(collapsed_form, patterns)
        automaton.make_automaton()
        return automaton


def train_lexicon(
    examples: DataFrame, exceptions: Sequence[str] = HARMLESS_PHRASES
) -> Lexicon:
    """Learn terms, weights and a threshold from rows of ``text`` and ``label`` (1 toxic, 0 clean).

    A term is a word or shared stem that occurs in more toxic examples than clean ones, and
    significantly more often than expected by chance. Stems match unseen inflections and compounds.
    A term's weight increases with its precision and log-likelihood ratio, and all qualifying terms
    are kept. The lexicon is empty unless both classes have examples.
    """
    examples = examples.filter(col("label").isin(0, 1))
    counts = materialize(_word_counts(examples, exceptions))
    toxic_total, clean_total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return Lexicon({}, exceptions)

    toxic, clean = col("toxic"), col("clean")
    precision = toxic / (toxic + clean)
    base_rate = toxic_total / (toxic_total + clean_total)
    clean_llr = when(
        clean > 0, clean * log((1 - precision) / (1 - base_rate))
    ).otherwise(0)
    excess_llr = toxic * log(precision / base_rate) + clean_llr - _CHANCE_EVIDENCE
    weight = (
        precision**2 * excess_llr / (excess_llr + _HALF_EVIDENCE - _CHANCE_EVIDENCE)
    )
    terms = materialize(
        counts.unionByName(_stem_counts(counts))
        .filter((toxic >= 2) & (precision > max(0.5, base_rate)) & (excess_llr > 0))
        .select("word", weight.alias("weight"))
    )
    _require_broadcastable(terms.agg(F.sum(octet_length("word"))).first()[0] or 0)
    lexicon = Lexicon(dict(terms.collect()), exceptions)
    return replace(lexicon, threshold=_best_threshold(examples, lexicon))


def with_toxicity_score(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity ``score`` between 0 (no matches) and 1, without a shuffle.

    Null and empty texts score 0, as do all texts if the lexicon is empty. Texts are never
    truncated, and duplicate rows get the same score. Only ``text`` is read: other columns pass
    through, except that an existing ``score`` is overwritten. Empty input gives empty output.
    """
    density = _toxic_term_density(documents, lexicon)
    return documents.withColumn("score", density / (density + lexicon.threshold))


def _require_broadcastable(size: int) -> None:
    if size > MAX_LEXICON_BYTES:
        raise ValueError(
            f"The terms take {size} bytes; at most {MAX_LEXICON_BYTES} are allowed"
        )


def _pattern(phrase: str) -> str:
    """Normalize a phrase into a search pattern. Stems omit the trailing space to match prefixes."""
    normalized = normalize_keeping_ambiguity(phrase)
    return normalized.rstrip() if phrase.endswith("*") else normalized


def _toxic_term_density(documents: DataFrame, lexicon: Lexicon) -> Column:
    broadcast_lexicon = documents.sparkSession.sparkContext.broadcast(lexicon)

    def compute_densities(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_lexicon.value.density, batch.to_pylist()), pa.float64()
        )

    return map_texts(documents, compute_densities, "double")


def _word_counts(examples: DataFrame, exceptions: Sequence[str]) -> DataFrame:
    """Count the toxic and clean examples containing each normalized word outside an exception."""
    normalized_exceptions = [normalize_text(phrase) for phrase in exceptions]

    def extract_unique_words(text: str) -> list[str]:
        normalized = normalize_text(text)
        for phrase in normalized_exceptions:
            normalized = normalized.replace(phrase, " ")
        return list(set(normalized.split()))

    def extract_unique_words_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_unique_words, batch.to_pylist()), pa.list_(pa.string())
        )

    words = map_texts(examples, extract_unique_words_batch, "array<string>")
    return (
        examples.select("label", explode(words).alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
    )


def _stem_counts(counts: DataFrame) -> DataFrame:
    """Sum word counts for each stem with enough forms, returned as a ``word`` ending in ``*``."""
    lengths = sequence(lit(_SHORTEST_STEM), least(F.length("word"), lit(_LONGEST_STEM)))
    stems = transform(lengths, lambda length: concat(left("word", length), lit("*")))
    form_count = count_if(col("toxic") > 0).alias("forms")
    return (
        counts.filter(F.length("word") >= _SHORTEST_STEM)
        .withColumn("word", explode(stems))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), form_count)
        .filter(col("forms") >= _FORMS_PER_STEM)
        .drop("forms")
    )


def _best_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Select a threshold using the one-standard-error rule.

    Of the thresholds whose error count is within one standard error of the minimum, return the
    closest to the lexicon's. The terms were learned from these same examples, so small differences
    in error are not meaningful.
    """
    ratio = _toxic_term_density(examples, lexicon) / lexicon.threshold
    step = floor(log2(ratio) * _STEPS_PER_DOUBLING)
    histogram = (
        examples.select(step.alias("step"), "label").groupBy("step", "label").count()
    )
    steps, labels, row_counts = (
        np.array(histogram.dropna().collect(), np.int64).reshape(-1, 3).T
    )
    cutoffs = np.arange(steps.min(initial=0), steps.max(initial=0) + 2)
    errors = ((steps >= cutoffs[:, None]) != labels) @ row_counts
    eligible_cutoffs = cutoffs[errors <= errors.min() + math.sqrt(errors.min() + 1)]
    return lexicon.threshold * 2 ** (
        int(min(eligible_cutoffs, key=abs)) / _STEPS_PER_DOUBLING
    )

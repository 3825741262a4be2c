"""Exact character, word and line counts for the quality classifier and the quality rules.

Words are delimited by ASCII whitespace. Lines are delimited by line feeds, and are counted only if
they contain a word. All counts are zero for a null or empty text.
"""

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentlens.llm import ragged, texts

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

COUNT_DESCRIPTIONS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines equal to an earlier line",
    "n_repeat_words": "words inside a run of REPEAT_WINDOW words that occurs twice or more",
    "n_lines": "lines",
    "n_echoes": "words equal to the word before them",
    "n_letters": "letters of any script",
    "n_capitals": "upper-case letters",
    "n_digits": "decimal digits",
}

# Round features to multiples of this, so their sums and products do not depend on row order.
_QUANTIZATION_STEP = 2.0**-10


def measure(batch: pa.Array) -> dict[str, np.ndarray]:
    """Compute the counts listed in ``COUNT_DESCRIPTIONS`` for each text."""
    counts = _character_counts(batch) | _word_counts(batch) | _line_counts(batch)
    return {name: counts[name] for name in COUNT_DESCRIPTIONS}


def transform_counts(
    counts: Mapping[str, np.ndarray], feature_names: Iterable[str]
) -> np.ndarray:
    """Return the requested features, one row per text, transformed to be roughly normal.

    Lengths are log-transformed and ratios use the arcsine square root transform. Ratios are
    smoothed with pseudocounts for typical text, so one unusual word cannot make a short text an
    outlier.
    """
    word_counts = counts["n_words"]
    char_counts = counts["word_chars"]
    punctuation_counts = (
        char_counts - counts["n_letters"] - counts["n_digits"] - counts["n_symbols"]
    )
    ratios = {
        "symbols": counts["n_symbols"] / (char_counts + 25),
        "punctuation": punctuation_counts / (char_counts + 25),
        "capitals": counts["n_capitals"] / (char_counts + 25),
        "digits": counts["n_digits"] / (char_counts + 25),
        "repeated_words": counts["n_repeat_words"] / (word_counts + 5),
        "echoes": counts["n_echoes"] / (word_counts + 5),
        "repeated_lines": counts["n_dup_lines"] / (counts["n_lines"] + 2),
    }
    features = {
        "length": np.log1p(word_counts),
        "word_length": np.log((char_counts + 25) / (word_counts + 5)),
        **{name: np.arcsin(np.sqrt(ratio)) for name, ratio in ratios.items()},
    }
    return (
        np.round(
            np.column_stack([features[name] for name in feature_names])
            / _QUANTIZATION_STEP
        )
        * _QUANTIZATION_STEP
    )


def _character_counts(batch: pa.Array) -> dict[str, np.ndarray]:
    data, byte_bounds = texts.to_utf8_bytes(batch)
    code_points, bounds = texts.to_code_points(batch)
    predicates = {
        "n_letters": np.strings.isalpha,
        "n_capitals": np.strings.isupper,
        "n_digits": np.strings.isdecimal,
    }
    whitespace_counts = ragged.sum_runs(
        texts.is_in(data, texts.WHITESPACE), byte_bounds
    )
    return {
        "word_chars": np.diff(bounds) - whitespace_counts,
        "n_symbols": ragged.sum_runs(texts.is_in(data, SYMBOLS), byte_bounds),
        **{
            name: ragged.sum_runs(
                texts.character_table(predicate).take(code_points), bounds
            )
            for name, predicate in predicates.items()
        },
    }


def _word_counts(batch: pa.Array) -> dict[str, np.ndarray]:
    words, bounds = texts.split(batch)
    text_indices = ragged.owners(bounds)
    word_ids = _factorize_per_text(words, text_indices)
    ngram_ids = word_ids
    for offset in range(1, REPEAT_WINDOW):
        ngram_ids, _ = texts.factorize(
            ngram_ids[:-1] * len(word_ids) + word_ids[offset:]
        )
    # Texts share no word ids, so an n-gram that crosses a text boundary is never a duplicate.
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    in_repeated_ngram = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeated_ngram[repeat_starts + offset] = True
    return {
        "n_words": np.diff(bounds),
        "n_repeat_words": ragged.sum_runs(in_repeated_ngram, bounds),
        "n_echoes": np.bincount(
            text_indices[1:][word_ids[1:] == word_ids[:-1]], minlength=len(batch)
        ),
    }


def _line_counts(batch: pa.Array) -> dict[str, np.ndarray]:
    lines, bounds = texts.split(batch, b"\n")
    is_nonblank = pc.invert(pc.ascii_is_space(lines))
    text_indices = ragged.owners(bounds)[is_nonblank.to_numpy(zero_copy_only=False)]
    _, first_indices = np.unique(
        _factorize_per_text(lines.filter(is_nonblank), text_indices), return_index=True
    )
    line_counts = np.bincount(text_indices, minlength=len(batch))
    distinct_counts = np.bincount(text_indices[first_indices], minlength=len(batch))
    return {"n_lines": line_counts, "n_dup_lines": line_counts - distinct_counts}


def _factorize_per_text(values: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Assign an integer id to each distinct (text, value) pair."""
    codes, distinct_values = texts.factorize(values)
    return texts.factorize(text_indices * len(distinct_values) + codes)[0]

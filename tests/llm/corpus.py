"""Small test corpora for the text operators. All languages and texts are synthetic."""

import random

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rentlens.sources.tables import create_literal_df

SYLLABLES = {
    "aa": "ka lo mi nu ta ri so pe ha vo ne du".split(),
    "bb": "schw ung eit zer pf ach ich ör tz bl ück gr".split(),
    "cc": "да но ли ко ра зу ве шь ты мо пи гу".split(),
    "dd": "xy qu jw yy fj cx wq ij yq fy cj xw".split(),
}

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """
    score label held_out predicted lang_pred rejected identity fingerprint component_id leader count
    kept base_failed distance vector groups group words n_words matches start length ids cluster
    quality toxic host path rule verdict tokens token pattern entry
""".split()


def generate_prose(seed: int, num_words: int = 120, language: str = "aa") -> str:
    """Generate sentences and lines of random words."""
    rng = random.Random(f"{seed} {language}")
    parts, starts_sentence = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).strip()


def generate_low_quality_text(seed: int, language: str = "aa") -> str:
    """Generate prose with one of four quality defects, selected by ``seed``."""
    words = generate_prose(seed, 80, language).split()
    noisy_variants = [
        [word + "$$$" for word in words],
        [word.upper() + "!!" for word in words],
        [word + " |" for word in words],
        [word for word in words[:8] for _ in range(10)],
    ]
    return " ".join(noisy_variants[seed % 4])


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "12 345 -- 6.7 🙂"),
    (5, "Ka"),
    (6, generate_prose(6)),
    (6, generate_prose(6)),
    (7, generate_prose(6)),
    (8, generate_prose(8)),
    (8, generate_prose(9)),
    (None, generate_prose(10)),
    (-9, "É É\u00a0É \x00 漢字 <|endoftext|> a\u0301 \u0301b ΟΔΟΣ İ"),
    (2**62, generate_prose(11, 60_000)),
]


def make_df(spark, rows, schema: str):
    return create_literal_df(spark, rows, StructType.fromDDL(schema))


def make_documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded = [(*row, None, None)[:4] for row in rows]
    return make_df(
        spark, padded, "doc_id long, text string, lang string, source string"
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def make_edge_case_documents(spark):
    """Create documents with nulls, empty/long texts, duplicate rows/IDs and conflicting columns."""
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS))


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )

"""Mine collocations: phrases of strongly associated words, such as names and fixed expressions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from rentlens.llm import prefix_free
from rentlens.llm.tasks import sanitize_text
from rentlens.operators.lookups import join_lookup
from rentlens.operators.ranking import with_position
from rentlens.sources.scratch import materialize

UNKNOWN_LANGUAGE = "und"
# The score of a phrase whose parts never occur without each other.
MAX_SCORE = 1_000_000


@dataclass(frozen=True)
class MiningConfig:
    """Mining thresholds. Candidates have 2 to ``max_words`` words and at least ``min_count`` hits.

    A candidate is a fragment if a longer one contains it with at least ``fragment_percent`` percent
    of its frequency.
    """

    min_count: int = 30
    max_words: int = 4
    fragment_percent: int = 80


def mine_collocations(
    documents: DataFrame, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Score and rank the candidate phrases of each ``lang``, excluding fragments.

    A ``phrase`` occurs ``count`` times among the language's ``total_words``, including overlaps.
    Each two-way split has a Dice coefficient: twice the phrase count over the sum of both parts'
    counts. ``score`` is the lowest coefficient in millionths, rounded down exactly. ``left_count``
    and ``right_count`` come from that split, or from the first one in a tie. ``rank`` starts at 1
    in each language, ordered by score and count descending, then by the phrase's bytes.

    Null and empty texts have no words, long texts are not truncated, and duplicate rows are all
    counted. A null ``lang`` becomes ``und``. Other columns are ignored regardless of name.
    An empty input, or a language without candidates, produces no rows.
    """
    language = coalesce(
        make_valid_utf8(col("lang").cast("string")), lit(UNKNOWN_LANGUAGE)
    )
    corpus = documents.select(language.alias("group"), sanitize_text())
    dictionary = prefix_free.parse(corpus, mining.max_words)
    frequent_phrases = prefix_free.find_frequent_phrases(dictionary, mining.min_count)
    part_counts = materialize(
        frequent_phrases.select(
            _part_key(col("text")), col("count").alias("part_count")
        )
    )

    candidates = frequent_phrases.filter(col("words") >= 2).withColumn(
        "listed", F.split("text", " ")
    )
    scored = materialize(
        _score_weakest_splits(_drop_fragments(candidates, mining), part_counts, mining)
    )
    sort_keys = [desc("score"), desc("count"), "text"]
    return with_position(scored, sort_keys, within=["group"]).select(
        col("group").alias("lang"),
        col("position").alias("rank"),
        col("text").alias("phrase"),
        "count",
        "left_count",
        "right_count",
        "total_words",
        "score",
    )


def _drop_fragments(candidates: DataFrame, mining: MiningConfig) -> DataFrame:
    """Drop fragments by comparing each candidate's count with those of candidates containing it."""
    sizes = range(2, mining.max_words + 1)
    subphrases = [
        when(col("words") >= offset + size, _words(offset, size))
        for size in sizes
        for offset in range(mining.max_words - size + 1)
    ]
    is_full_phrase = col("inner") == col("text")
    subphrase_counts = (
        candidates.withColumn("inner", explode(array_compact(array(*subphrases))))
        .groupBy("group", "inner")
        .agg(
            F.max(when(is_full_phrase, col("count"))).alias("count"),
            F.max(when(is_full_phrase, 0).otherwise(col("count"))).alias("longer"),
        )
    )
    non_fragments = subphrase_counts.filter(
        _widen_count("longer") * 100 < _widen_count("count") * mining.fragment_percent
    )
    return materialize(
        non_fragments.select("group", col("inner").alias("text"), "count")
    )


def _score_weakest_splits(
    candidates: DataFrame, part_counts: DataFrame, mining: MiningConfig
) -> DataFrame:
    """Score each candidate by its lowest-scoring split, fetching all part counts in one lookup.

    Hot keys such as "the" are broadcast. A ``side`` of k is the first k words, and -k is the rest.
    Side 0 is the empty phrase, whose count is the total number of words.
    """
    splits = range(1, mining.max_words)
    num_words = F.size("listed")
    sides = {0: lit("")}
    for split in splits:
        sides[split] = when(num_words > split, _words(0, split))
        sides[-split] = when(num_words > split, _words(split, mining.max_words))
    part_structs = [
        struct(lit(side).alias("side"), _part_key(text)) for side, text in sides.items()
    ]
    parts = (
        candidates.withColumn("listed", F.split("text", " "))
        .select(*candidates.columns, inline(array(*part_structs)))
        .filter(col("part.text").isNotNull())
    )

    def get_part_count(side: int) -> Column:
        return F.max(when(col("side") == side, col("part_count")))

    def score_split(split: int) -> Column:
        left = get_part_count(split).alias("left_count")
        right = get_part_count(-split).alias("right_count")
        score = call_function(
            "div", _widen_count("count") * (2 * MAX_SCORE), _widen_count(left) + right
        )
        split_stats = struct(score.alias("score"), lit(split).alias("cut"), left, right)
        return when(left.isNotNull(), split_stats)

    weakest_split = array_min(array(*map(score_split, splits))).alias("weakest")
    return (
        join_lookup(parts, part_counts, "part", uses="part_count")
        .groupBy(*candidates.columns)
        .agg(weakest_split, get_part_count(0).alias("total_words"))
        .select(*candidates.columns, "weakest.*", "total_words")
    )


def _words(offset: int, size: int) -> Column:
    return array_join(F.slice("listed", offset + 1, size), " ")


def _part_key(text: Column) -> Column:
    return struct("group", text.alias("text")).alias("part")


def _widen_count(count: Column | str) -> Column:
    """Cast a count to a decimal wide enough to multiply without overflow."""
    return (col(count) if isinstance(count, str) else count).cast("decimal(20, 0)")

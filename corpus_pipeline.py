"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All but the last are filters that leave rows unmodified.

Every stage processes full texts without truncation, accepts null ids, and returns empty output for
empty input. Extra columns, regardless of name, pass through the filters and are dropped from the
packed output.
"""

from pyspark.sql import DataFrame, SparkSession

from rentlens.llm import (
    decontamination,
    language,
    packing,
    quality_classifier,
    queries,
    simhash,
)
from rentlens.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all rows if there are no labels.

    Null text is scored as empty text, duplicate rows are kept or dropped together, and a score
    equal to the threshold passes.
    """
    return quality_classifier.drop_poor_quality(
        docs, queries.quality_model(docs, sf_dir)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    Rows with a null ``lang`` are excluded from training but still classified. Duplicate rows are
    kept or dropped together, and a cosine score equal to the threshold passes.
    """
    return language.drop_unknown_languages(docs, queries.language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the lowest id per group.

    Null and empty texts are duplicates of each other. Null ids sort last, and ties between equal
    ids are broken by a hash of the text.
    """
    return simhash.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item.

    Null and empty texts never match and are kept. Duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per piece with its token ids.

    Null or empty text yields only the end token, and duplicate rows are packed once per occurrence.
    """
    vocabulary = queries.default_vocabulary(spark, queries.PACKED_END_ID)
    return packing.explode_pieces(packing.pack_documents(docs, vocabulary))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediates as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)

"""Named queries that run each operator over a data directory's full tables with production settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url). Queries that train a model select
a holdout set by a checksum of the document id, and flag those rows so accuracy can be evaluated.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bitwise_not,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)
from pyspark.sql.types import StructType

from rentlens.llm import (
    arc_conversion,
    collocations,
    decontamination,
    language,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    spelling,
    token_files,
    toxicity,
    url_filter,
    url_rules,
    warc,
)
from rentlens.llm.examples import sample_labelled_examples
from rentlens.llm.tokenizing import Vocabulary
from rentlens.sources.scratch import materialize, scratch_path
from rentlens.sources.tables import create_literal_df, table_path

TOKENIZER_FILE = "word_bpe_49k.json"
STORED_END_ID = 2
PACKED_END_ID = 0
SHARDS = 16
PAGE_ID_HEADER = "X-Page-Id"
PHRASES_PER_LANGUAGE = 2000

# The curated URL list: host, path and verdict.
URL_LIST = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    documents = read(spark, data_dir, "documents")
    predictions = language.with_language(documents, language_model(documents))
    return predictions.select(
        "doc_id", _is_language_holdout(), "lang_pred", "score", "rejected"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on 80% of the labels."""
    documents = read(spark, data_dir, "documents")
    lexicon = toxicity.train_lexicon(_training_examples(documents, data_dir, "toxic"))
    return _predictions(toxicity.with_toxicity_score(documents, lexicon), 0.5)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's position and checksum."""
    output_dir = scratch_path(spark, "tokens")
    vocabulary = default_vocabulary(spark, STORED_END_ID)
    token_files.write_token_files(
        read(spark, data_dir, "documents"), output_dir, vocabulary
    )
    tokens = token_files.read_token_files(spark, output_dir)
    return tokens.select("doc_id", "start", "n_tokens", _checksum())


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and checksum."""
    vocabulary = default_vocabulary(spark, PACKED_END_ID)
    sequences = packing.pack_documents(read(spark, data_dir, "documents"), vocabulary)
    return packing.explode_pieces(sequences).select(
        "doc_id", "piece", "start", "length", _checksum(), "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 80% of the labels."""
    documents = read(spark, data_dir, "documents")
    scored = quality_classifier.with_quality(
        documents, quality_model(documents, data_dir)
    )
    return _predictions(scored, quality_classifier.MIN_SCORE)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, with a digest of the matched item ids."""
    contamination = decontamination.find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(array_distinct(col("matches.item_id").cast("array<string>")))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether they are typical for its language and source."""
    verdicts = quality_rules.apply_quality_rules(read(spark, data_dir, "documents"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def converted_pages(archives: DataFrame) -> DataFrame:
    """Convert the ARC files in ``path`` to WARC and return each page's metadata from the output.

    The page id comes from the ``PAGE_ID_HEADER`` HTTP header and is null if that is missing. Large
    payloads are deduplicated: the highest id remains a response record, null ids rank last, and a
    duplicate page becomes a revisit of its first copy. Empty pages are zero-byte responses. Other
    columns are ignored, empty input gives no rows, and a file that can't be fully read is an error.
    """
    page_id = warc.http_header(PAGE_ID_HEADER).try_cast("long")
    output_dir = scratch_path(archives.sparkSession, "warc")
    report = arc_conversion.convert_archives(
        archives, output_dir, precedence=bitwise_not(page_id)
    )
    arc_conversion.check_conversion_complete(report)
    is_page = col("record_type").isin("response", "revisit")
    records = warc.read_warc(report, payloads=False).filter(is_page)
    metadata_cols = (
        "record_id",
        "refers_to",
        "record_type",
        "payload_bytes",
        "payload_digest",
    )
    return warc.with_originals(
        records.select(page_id.alias("page_id"), *metadata_cols)
    ).select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL list, falling back to rules mined from its verdicts."""
    schema = StructType.fromDDL("host string, path string, verdict string")
    url_list = create_literal_df(spark, URL_LIST, schema)
    list_verdicts = materialize(
        url_filter.apply_url_list(read(spark, data_dir, "pages"), url_list)
    )
    rules = url_rules.mine_url_rules(url_filter.verdicts_to_labels(list_verdicts))
    verdicts = url_filter.apply_mined_rules(list_verdicts, rules)
    return verdicts.drop("url").withColumn("pattern", array_join("pattern", " "))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 16 shards, read them back, and return their positions and checksums.

    Shards are balanced by row count, so ``law`` is ``rows``. ``grown_shard`` is null because a
    document's assignment after adding a shard also depends on the other documents.
    """
    documents = read(spark, data_dir, "documents")
    output_dir = scratch_path(spark, "shards")
    return sharding.write_shards(
        documents, output_dir, sharding.ShardingConfig(SHARDS)
    ).select(
        "doc_id",
        sharding.document_size_bytes(col("text")).alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 strongest collocations of two to four words for each language.

    ``a`` is the phrase count, ``n`` the total word count, and ``l`` and ``r`` the counts of the
    left and right parts at the phrase's weakest split.
    """
    phrases = collocations.mine_collocations(read(spark, data_dir, "documents"))
    column_mapping = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "total_words": "n",
    }
    return phrases.filter(col("rank") <= PHRASES_PER_LANGUAGE).withColumnsRenamed(
        column_mapping
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word in the documents to its much more frequent canonical spelling."""
    return spelling.group_spellings(read(spark, data_dir, "documents"))


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def default_vocabulary(spark: SparkSession, end_id: int) -> Vocabulary:
    """Load ``TOKENIZER_FILE`` from the directory in the ``TOKENIZER_DIR`` environment variable."""
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return Vocabulary.load(spark, os.path.join(tokenizer_dir, TOKENIZER_FILE), end_id)


def language_model(documents: DataFrame) -> language.LanguageModel:
    """Fit a language identification model on the documents, excluding the holdout set."""
    return language.fit_language_model(documents.filter(~_is_language_holdout()))


def quality_model(
    documents: DataFrame, data_dir: str
) -> quality_classifier.QualityModel:
    """Fit a quality model on the documents labelled in ``data_dir``, excluding the holdout set."""
    return quality_classifier.fit_quality_model(
        _training_examples(documents, data_dir, "quality")
    )


def _checksum() -> Column:
    return crc32("ids").alias("ids_crc32")


def _training_examples(
    documents: DataFrame, data_dir: str, label_col: str
) -> DataFrame:
    labels = read(documents.sparkSession, data_dir, "labels")
    return sample_labelled_examples(
        documents, labels.filter(~_is_label_holdout()), label_col
    )


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_label_holdout(), "score", predicted)


def _is_language_holdout() -> Column:
    return _is_in_fold(2, of=4)


def _is_label_holdout() -> Column:
    return _is_in_fold(0, of=5)


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id never are."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % of).eqNullSafe(fold).alias("held_out")

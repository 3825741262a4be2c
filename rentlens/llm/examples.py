"""Sample labelled examples for training a classifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    explode_outer,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from rentlens.llm.tasks import sanitize_text
from rentlens.sources.scratch import materialize

MAX_EXAMPLES = 50_000

_SKETCH_SIZE = 9


def sample_labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return the ``text`` and ``label`` of at most ``max_examples`` labelled ids, sampled by hash.

    ``labels`` has a ``doc_id`` and the column named by ``label_col``. Values other than 0 and 1 are
    ignored, as are ids with conflicting labels. Duplicate rows, and identical or near-duplicate
    texts with the same label, produce one example so that repeated text cannot bias the model.
    """
    valid_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_labels = valid_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    sample_key = uniform_hash("doc_id")
    # Downsample the labels first, so that the exact sort and limit process few rows.
    sampled_labels = (
        valid_labels.filter(sample_key * valid_labels.count() < 2 * max_examples)
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    examples = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        examples.select("doc_id", sanitize_text(), "label").distinct()
    )
    deduplicated_ids = broadcast(materialize(_deduplicated_ids(examples)))
    return examples.join(deduplicated_ids, "doc_id", "left_semi").select(
        "text", "label"
    )


def uniform_hash(*columns: str | Column) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def _deduplicated_ids(examples: DataFrame) -> DataFrame:
    """Return the ids left after removing near duplicates using a bottom-k sketch of shingles.

    An example is kept if it has the lowest id within its label for most shingles in its sketch.
    """
    words = col("words")
    shingle_hashes = transform(
        words, lambda word, index: xxhash64(word, F.slice(words, index + 2, 3))
    )
    sketch = F.slice(sort_array(array_distinct(shingle_hashes)), 1, _SKETCH_SIZE)
    doc_ref = struct("doc_id", size("sketch").alias("size"))
    return (
        examples.select("doc_id", "label", split("text", " ").alias("words"))
        .select("doc_id", "label", sketch.alias("sketch"))
        .select(
            "label", doc_ref.alias("holder"), explode_outer("sketch").alias("phrase")
        )
        .groupBy("label", "phrase")
        .agg(F.min("holder").alias("holder"))
        .groupBy("holder")
        .count()
        .filter(2 * col("count") > col("holder.size"))
        .select("holder.doc_id")
    )

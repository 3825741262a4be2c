"""Near-duplicate detection: link SimHash fingerprints by Hamming distance, then group them.

Each text is ASCII-lowercased and split on ASCII whitespace. Its shingles are all sequences of
``shingle_words`` consecutive words, joined by spaces; a shorter text is a single shingle. A
fingerprint bit is set if it is set in the XXH64 of more than half of the shingles.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from rentlens.llm import ragged, texts
from rentlens.llm.anchors import link_fingerprints
from rentlens.llm.components import connected_components
from rentlens.llm.identity import row_identity, only, exclude_by_identity
from rentlens.llm.tasks import map_texts
from rentlens.operators.lookups import join_lookup
from rentlens.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` (a long) and ``component_id`` of each input row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the lowest ``doc_id`` in the connected component. It is null only if every
    id in the component is null. A text that is null or has no words gets fingerprint zero and is
    linked like any other. Tied bits are zero. Long texts are not truncated, and duplicate rows
    share a group. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    grouped = _with_group_representatives(documents, shingle_words, max_distance)
    component_id = coalesce("leader", "identity")["doc_id"]
    return grouped.select(
        "identity.doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each near-duplicate group, with all its columns.

    Exactly one row is kept per group, even with duplicate rows or ids. The text hash breaks ties.
    """
    members = _with_group_representatives(
        documents, shingle_words, max_distance
    ).dropna(subset="leader")
    duplicates = materialize(
        members.groupBy("identity", (col("identity") == col("leader")).alias("leads"))
        .count()
        .filter(~col("leads") | (col("count") > 1))
    )
    deduplicated = exclude_by_identity(documents, duplicates)
    duplicate_representatives = duplicates.filter("leads")
    if duplicate_representatives.isEmpty():
        return deduplicated
    return deduplicated.union(
        only(documents, duplicate_representatives).dropDuplicates(["doc_id", "text"])
    )


def fingerprint_texts(batch: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    hashes, offsets = _shingle_hashes(batch, shingle_words)
    fingerprints = np.zeros(len(batch), np.int64)
    for bit in range(64):
        bit_counts = ragged.sum_runs(hashes >> bit & 1, offsets)
        fingerprints |= (2 * bit_counts > np.diff(offsets)).astype(np.int64) << bit
    return pa.array(fingerprints)


def _shingle_hashes(
    batch: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = texts.split(pc.ascii_lower(batch))
    word_bytes, word_offsets = texts.to_utf8_bytes(words)
    # Append a space to every word so that each shingle is a slice of a single buffer.
    buffer = np.insert(word_bytes, word_offsets[1:], ord(" ")).tobytes()
    word_starts = word_offsets + np.arange(len(word_offsets))
    n_words = np.diff(offsets)
    sizes = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - sizes + 1, 0)
    first_words = ragged.concat_ranges(offsets[:-1], n_shingles)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(sizes, n_shingles)] - 1
    shingles = (buffer[start:end] for start, end in zip(starts.data, ends.data))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    return hashes.view(np.int64), ragged.lengths_to_bounds(n_shingles)


def _with_group_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and group representative (``leader``).

    ``leader`` is null for singleton groups. Fingerprints are deduplicated before comparison.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    fingerprint = map_texts(
        documents, partial(fingerprint_texts, shingle_words=shingle_words), "long"
    )
    fingerprinted = materialize(
        documents.select(row_identity(documents), fingerprint.alias("fingerprint"))
    )
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("identity").alias("first"), count("*").alias("copies")
        )
    )
    components = connected_components(
        materialize(link_fingerprints(distinct, max_distance))
    )
    members = distinct.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    is_linked = col("component").isNotNull()
    members = materialize(members.filter(is_linked | (col("copies") > 1)))
    linked = members.filter(is_linked)
    unlinked_duplicates = members.filter(~is_linked)
    representatives = linked.groupBy("component").agg(
        F.min("first").alias("leader"), count("*").alias("members")
    )
    groups = (
        join_lookup(linked, materialize(representatives), "component", uses="members")
        .select("fingerprint", "copies", "leader")
        .union(unlinked_duplicates.select("fingerprint", "copies", "first"))
    )
    return join_lookup(fingerprinted, materialize(groups), "fingerprint", uses="copies")

"""Compact join keys that identify documents without shuffling their text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64

from rentlens.sources.scratch import broadcast_if_small


def row_identity(documents: DataFrame) -> Column:
    """Build a struct key that distinguishes duplicate ids by text and sorts by id, nulls last."""
    return struct(
        documents["doc_id"].isNull().alias("unnamed"),
        documents["doc_id"].cast("long").alias("doc_id"),
        xxhash64(documents["text"]).alias("text_hash"),
    ).alias("identity")


def exclude_by_identity(documents: DataFrame, identities: DataFrame) -> DataFrame:
    """Return the documents whose ``identity`` is not in the materialized ``identities`` table."""
    return _join_on_identity(documents, identities, "left_anti")


def only(documents: DataFrame, identities: DataFrame) -> DataFrame:
    """Return the documents whose ``identity`` is in the materialized ``identities`` table."""
    return _join_on_identity(documents, identities, "left_semi")


def _join_on_identity(
    documents: DataFrame, identities: DataFrame, how: str
) -> DataFrame:
    lookup = broadcast_if_small(identities)
    return documents.join(lookup, row_identity(documents) == lookup["identity"], how)

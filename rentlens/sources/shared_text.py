"""Resolve shared strings with a join when a workbook's string table is too large for one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    map_from_entries,
    nullif,
    struct,
    transform,
    try_element_at,
    when,
)

from rentlens.operators.lookups import join_lookup
from rentlens.sources.scratch import materialize

_ROW_KEY = ["path", "serial"]


def resolve_references(rows_df: DataFrame, strings_df: DataFrame) -> DataFrame:
    """Fill ``cells`` with the shared strings they reference, matching the in-memory reader.

    ``rows_df`` has sheet rows with a ``serial`` that is unique per file, and ``references`` mapping
    column indexes to the ``serial`` of a ``text`` in ``strings_df``. Empty strings become null
    cells, so a row may end up with no cells at all. ``error`` is set for dangling references.

    A single quality flag can fill a third of all cells, so the most frequent strings are broadcast.
    """
    references_df = rows_df.select(
        *_ROW_KEY, explode("references").alias("column", "target")
    )
    references_df = references_df.withColumn("item", _shared_string_key("target"))
    keyed_strings_df = strings_df.select(
        _shared_string_key("serial").alias("item"), "text"
    )
    lookup_df = materialize(
        references_df.groupBy("item").count().join(keyed_strings_df, "item")
    )
    resolved_df = (
        join_lookup(references_df, lookup_df, "item", uses="count")
        .groupBy(*_ROW_KEY)
        .agg(
            map_from_entries(collect_list(struct("column", "text"))).alias("found"),
            F.min(when(col("text").isNull(), col("target"))).alias("missing"),
        )
    )

    def resolve_cell(cell: Column, col_idx: Column) -> Column:
        return coalesce(cell, nullif(try_element_at("found", col_idx), lit("")))

    positions = transform(
        "cells", lambda cell, i: when(cell.isNull(), 0).otherwise(i + 1)
    )
    output_cols = {
        "cells": F.slice("cells", 1, array_max(positions)),
        "first_is_text": col("first_is_text") & get("cells", 0).isNotNull(),
        "error": concat(lit("ValueError: There is no shared text "), col("missing")),
    }
    return (
        rows_df.join(resolved_df, _ROW_KEY)
        .withColumn("cells", transform("cells", resolve_cell))
        .withColumns(output_cols)
        .select(*rows_df.columns)
    )


def _shared_string_key(index_col: str) -> Column:
    return struct("path", col(index_col).alias("number"))

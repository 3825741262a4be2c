"""Run this package's Arrow code in Spark tasks, on size-limited batches of text."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from rentlens.llm import ragged
from rentlens.sources.shipping import ship_library

# Intermediate arrays can be 100x the size of their text, and are fastest when they fit in CPU cache.
SLICE_BYTES = 2**18
INPUT_BYTES = 2**22
OUTPUT_BYTES = 2**21

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


def sanitize_text(column: str = "text") -> Column:
    """Return the column as non-null, valid UTF-8 text that is safe to pass to Arrow code."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Return a column that applies ``func`` to size-limited slices of ``text`` in an Arrow UDF."""
    _prepare_session(documents.sparkSession)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        chunks = ragged.chunks(pc.binary_length(texts).to_numpy(), max_bytes)
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks])

    return arrow_udf(apply_in_slices, return_type)(sanitize_text())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, after preparing the session to run this package."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def rebatch_by_text_bytes(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to at most ``max_bytes`` of ``text``. An oversized row gets its own batch."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        sizes = pc.binary_length(rows["text"]).to_numpy() + 1
        output_batches = [rows[chunk] for chunk in ragged.chunks(sizes, max_bytes)]
        yield from output_batches[:-1]
        remainder = output_batches[-1:]
    yield from remainder


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches, flushing when the estimated size reaches ``OUTPUT_BYTES``."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += sum(
            len(value) if isinstance(value, bytes | str) else 64 for value in row
        )
        if buffered_bytes >= OUTPUT_BYTES:
            yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and lower the Arrow batch size unless it is already set.

    Spark's default allows text batches of up to 64 MiB, with several copies held off-heap.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, INPUT_BYTES)

"""Ingest workbooks as they land in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentlens import schemas
from rentlens.domain import DEFAULT_EDITION, Edition
from rentlens.operators.ingest import ingest_rows
from rentlens.sources.deliveries import decode_workbooks
from rentlens.sources.numbered import NumberedPartitions
from rentlens.sources.scratch import materialize
from rentlens.sources.tables import table_path
from rentlens.streaming.feeds import (
    ZERO_TRIGGER_INTERVAL,
    drain_and_stop,
    start_foreach_batch,
    read_workbook_stream,
)


def start_workbook_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
    edition: Edition = DEFAULT_EDITION,
) -> StreamingQuery:
    """Append each new workbook's observations to ``output_dir`` once, or record its rejection.

    Writes the same tables as the batch ingest, with one ``batch=N`` partition per micro-batch. IDs
    continue from the previous batch, so the earliest file takes precedence for duplicate
    observations. Without ``trigger_interval``, blocks until all available files are processed.
    """
    observations = _observation_partitions(spark, output_dir)
    rejected = _rejected_partitions(spark, output_dir)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded = decode_workbooks(materialize(batch_df))
        first_id = _get_max_obs_id(observations, before=batch_id) + 1
        result = ingest_rows(decoded.rows, edition, decoded.files, first_id)
        rejected.write(result.rejected, batch_id)
        observations.write(result.observations, batch_id)
        result.report_oversized_units()

    stream_df = read_workbook_stream(
        spark, input_dir, f"{output_dir}/_ledger", files_per_batch
    )
    query = start_foreach_batch(
        stream_df, ingest_batch, output_dir, trigger_interval or ZERO_TRIGGER_INTERVAL
    )
    return query if trigger_interval else drain_and_stop(query)


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read observations from all completed batches, each with its source workbook's ``path``."""
    return _observation_partitions(spark, output_dir).read_all()


def read_rejected(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the files that produced no observations, with their rejection reasons."""
    return _rejected_partitions(spark, output_dir).read_all()


def _observation_partitions(spark: SparkSession, output_dir: str) -> NumberedPartitions:
    path = table_path(output_dir, "observations")
    return NumberedPartitions(spark, path, "batch", schemas.INGESTED_OBSERVATIONS)


def _rejected_partitions(spark: SparkSession, output_dir: str) -> NumberedPartitions:
    path = table_path(output_dir, "rejected_files")
    return NumberedPartitions(spark, path, "batch", schemas.REJECTED_FILES)


def _get_max_obs_id(observations: NumberedPartitions, before: int) -> int:
    """Return the max ``obs_id`` so far, from the latest non-empty batch below ``before``, or 0."""
    prior_batch_ids = (
        batch_id for batch_id in reversed(observations.numbers()) if batch_id < before
    )
    max_ids = (
        observations.read(batch_id).agg(F.max("obs_id")).first()[0]
        for batch_id in prior_batch_ids
    )
    return next(filter(None, max_ids), 0)

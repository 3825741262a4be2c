"""Streaming file sources and shared helpers for starting and stopping streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rentlens import schemas
from rentlens.sources import files
from rentlens.sources.deliveries import WORKBOOK_GLOB, register_listing_source
from rentlens.sources.scratch import scratch_scope
from rentlens.sources.tables import clean_observations

ZERO_TRIGGER_INTERVAL = "0 seconds"


def read_observation_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream observations from Parquet files under ``input_dir``. Each must have every column."""
    # By default Spark skips files more than a week older than the newest it has seen.
    reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)
    if files_per_batch:
        reader.option("maxFilesPerTrigger", files_per_batch)
    return clean_observations(reader.schema(schemas.OBSERVATIONS).parquet(input_dir))


def read_workbook_stream(
    spark: SparkSession,
    input_dir: str,
    ledger_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a non-recursive listing of the workbooks in ``input_dir``, including empty files.

    Files must arrive atomically, e.g. by rename. Files already listed are tracked in ``ledger_dir``.
    """
    if not files.exists(spark, input_dir):
        raise FileNotFoundError(f"There is no delivery at {input_dir}")
    reader = spark.readStream.format(register_listing_source(spark))
    reader.options(pattern=WORKBOOK_GLOB, ledger=files.qualify_path(spark, ledger_dir))
    if files_per_batch:
        reader.option("files_per_batch", files_per_batch)
    return reader.load(files.qualify_path(spark, input_dir))


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``write_batch``, which must be idempotent per batch id.

    With a trigger interval such as ``"5 minutes"`` the query runs until stopped; without one it
    processes the available data and terminates. The checkpoint is stored in ``output_dir`` because
    batch ids are only meaningful for the tables they were written to. Use one directory per job.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            write_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def drain_and_stop(query: StreamingQuery) -> StreamingQuery:
    """Wait for a running query to process all available data, then stop it.

    This works around the ``availableNow`` trigger running only one batch for Python data sources.
    """
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query

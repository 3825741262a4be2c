"""Workbook ingestion jobs and diagnostic queries for each parsing step."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, lit, map_keys, size

from rentlens import schemas
from rentlens.domain import DEFAULT_EDITION, SHEET_NAMES, Edition
from rentlens.functions.text import is_workbook
from rentlens.operators import ingest, sheets
from rentlens.session import run_concurrently
from rentlens.sources import staging
from rentlens.sources.deliveries import decode_workbooks, read_delivery, read_workbooks
from rentlens.sources.scratch import materialize, scratch_path, scratch_scope
from rentlens.sources.tables import (
    DataFolder,
    read_table,
    table_path,
    write_rejected_records,
    write_table,
)


@dataclass(frozen=True)
class IngestReport:
    observations: int
    rejected_files: int
    oversized_units: int = 0


def run_ingest(
    spark: SparkSession,
    delivery: str,
    output_dir: str,
    edition: Edition = DEFAULT_EDITION,
    after: str | None = None,
) -> IngestReport:
    """Ingest a delivery, overwriting ``observations`` and ``rejected_files`` in ``output_dir``.

    Each file is accepted or rejected in full, and malformed content never fails the run. IDs
    continue from the observations table at ``after`` (by default, the table being replaced), so
    values from an earlier delivery still count as first reported when both are merged.
    """
    with scratch_scope(spark):
        decoded = decode_workbooks(read_workbooks(spark, delivery))
        first_id = _next_observation_id(spark, output_dir, after)
        result = ingest.ingest_rows(decoded.rows, edition, decoded.files, first_id)
        return _write_ingest_result(result, output_dir)


def run_row_ingest(
    spark: SparkSession,
    rows_path: str,
    output_dir: str,
    edition: Edition = DEFAULT_EDITION,
    after: str | None = None,
) -> IngestReport:
    """Ingest a table of already decoded sheet rows. Otherwise behaves like ``run_ingest``."""
    with scratch_scope(spark):
        rows = read_table(spark, rows_path, schemas.SHEET_ROWS)
        first_id = _next_observation_id(spark, output_dir, after)
        return _write_ingest_result(
            ingest.ingest_rows(rows, edition, first_id=first_id), output_dir
        )


def ingest_workbooks(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Ingest the delivered workbooks and return the stored observations."""
    output = DataFolder(spark, scratch_path(spark, "ingest"))
    run_ingest(spark, DataFolder(spark, data_dir).delivery(), output.root, edition)
    return output.observations().select(*schemas.PUBLISHED_COLUMNS)


def ingest_sheet_rows(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Ingest the decoded sheet rows and return the stored observations."""
    output = DataFolder(spark, scratch_path(spark, "ingest"))
    run_row_ingest(spark, table_path(data_dir, "sheet_rows"), output.root, edition)
    return output.observations().select(*schemas.PUBLISHED_COLUMNS)


def workbook_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivered workbook with its size and the city parsed from its file name."""
    return ingest.list_workbooks(
        read_workbooks(spark, DataFolder(spark, data_dir).delivery())
    )


def workbook_sheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three sheets of every readable workbook as rows of cells."""
    decoded = decode_workbooks(
        read_workbooks(spark, DataFolder(spark, data_dir).delivery())
    )
    missing = array_except(lit(list(SHEET_NAMES)), map_keys("sheet_widths"))
    incomplete = decoded.files.select(
        "path", "error", missing.alias("missing_sheets")
    ).filter(col("error").isNotNull() | (size("missing_sheets") > 0))
    write_rejected_records(
        incomplete,
        scratch_path(spark, "incomplete"),
        "workbooks could not be read fully",
    )
    return decoded.grid()


def workbook_validation(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Return each delivered file's validation status and the sheet that failed, if any."""
    files = read_delivery(spark, DataFolder(spark, data_dir).delivery())
    is_workbook_file = is_workbook(col("path"))
    workbooks = ingest.validate_workbooks(
        decode_workbooks(files.filter(is_workbook_file)), edition
    )
    ignored = files.filter(~is_workbook_file).select(
        "path", lit("ignored").alias("status")
    )
    file_statuses = workbooks.unionByName(ignored, allowMissingColumns=True)
    return file_statuses.select("path", "status", "sheet", "records")


def sheet_layouts(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Map each sheet's value columns to the bedroom type and date in their headers."""
    _, layouts = _load_rows_and_layouts(spark, data_dir, edition)
    unusable = sheets.find_unusable_sheets(layouts)
    write_rejected_records(
        unusable, scratch_path(spark, "unusable"), "sheets have no usable headers"
    )
    return sheets.layout_columns(layouts, edition)


def sheet_values(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Unpivot each sheet into one cleaned record per value, before the sheets are merged."""
    return sheets.unpivot(*_load_rows_and_layouts(spark, data_dir, edition), edition)


def sheet_parse_losses(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Count the values set to null and the rows dropped during parsing, per sheet."""
    return sheets.count_parse_losses(*_load_rows_and_layouts(spark, data_dir, edition))


def sheet_zone_mismatches(
    spark: SparkSession, data_dir: str, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Find missing or duplicate zone labels, which cause nulls or fan-out when joining sheets."""
    return sheets.find_zone_mismatches(
        *_load_rows_and_layouts(spark, data_dir, edition)
    )


def _load_rows_and_layouts(
    spark: SparkSession, data_dir: str, edition: Edition
) -> tuple[DataFrame, DataFrame]:
    rows = DataFolder(spark, data_dir).sheet_rows()
    return rows, materialize(sheets.detect_layouts(rows, edition))


def _next_observation_id(
    spark: SparkSession, output_dir: str, after: str | None
) -> int:
    path = after or table_path(output_dir, "observations")
    if after is None and not staging.current(spark, path):
        return 1
    return (
        read_table(spark, path, schemas.OBSERVATIONS).agg(F.max("obs_id")).first()[0]
        or 0
    ) + 1


def _write_ingest_result(result: ingest.IngestResult, output_dir: str) -> IngestReport:
    spark = result.observations.sparkSession
    rejected_path = table_path(output_dir, "rejected_files")
    with staging.together(spark):
        counts = run_concurrently(
            spark,
            lambda: write_table(
                result.observations, table_path(output_dir, "observations")
            ),
            lambda: write_rejected_records(
                result.rejected, rejected_path, "files were rejected"
            ),
            result.report_oversized_units,
        )
    return IngestReport(*counts)

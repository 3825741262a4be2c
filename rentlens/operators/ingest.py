"""Convert sheet rows to observations: validate each file, then merge its three sheets.

Rows are counted per zone label before the merge. These counts determine the exact output row
counts, so the merge runs only once, directly into range partitions of the output sort order.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    map_keys,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from rentlens import schemas
from rentlens.domain import (
    BEDROOM_TYPES,
    DEFAULT_EDITION,
    METRICS,
    SHEET_NAMES,
    SHEETS,
    UNITS,
    Edition,
)
from rentlens.functions.numbers import parse_double, extract_number_text, parse_number
from rentlens.functions.text import city_from_path, is_city_total
from rentlens.operators import sheets
from rentlens.operators.lookups import join_lookup
from rentlens.operators.ranges import Ranges
from rentlens.operators.ranking import with_position
from rentlens.session import run_concurrently
from rentlens.sources.deliveries import DecodedWorkbooks
from rentlens.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

# Sheet validation statuses, from worst to best. A file takes the status of its worst sheet.
SHEET_STATUSES = ("missing_sheet", "no_header", "no_records", "ok")

# A duplicated label produces the Cartesian product of its rows in the three sheets. Products above
# this size are split into parts, with a limited number of parts per task.
MAX_COMBINATIONS = 10_000
PARTS_PER_TASK = 50

_LABEL_KEY = ["path", "city", "published_at", "zone"]
# One column per sheet, holding a label's row count in that sheet.
_COUNT_COLUMNS = [f"{sheet.metric}_count" for sheet in SHEETS]
# Sort key for stored observations. Ties are broken by source cell order.
_SORT_KEY = ["city", "survey_date", "bedroom_type", "zone", "path"]


@dataclass(frozen=True)
class IngestResult:
    """Observations from accepted files, plus the rejected files and their rejection reasons.

    ``oversized_units`` holds the cells whose unit count overflows 64 bits and is set to null.
    """

    observations: DataFrame
    rejected: DataFrame
    oversized_units: DataFrame

    def report_oversized_units(self) -> int:
        """Return the number of overflowing unit counts, logging a warning if there are any."""
        count, path = self.oversized_units.agg(F.count("*"), F.min("path")).first()
        if count:
            log.warning(
                "%d unit counts were too large to store, the first in %s", count, path
            )
        return count


def list_workbooks(workbooks: DataFrame) -> DataFrame:
    """Number workbooks in path order, adding each one's city and that city's file count."""
    files = workbooks.select(
        "path", city_from_path(col("path")).alias("city"), "size_bytes"
    )
    numbered = with_position(materialize(files), ["path"])
    per_city = numbered.groupBy("city").agg(F.count("*").alias("city_files"))
    columns = ["path", "position", "city", "size_bytes", "city_files"]
    return join_lookup(
        numbered, materialize(per_city), "city", uses="city_files"
    ).select(*columns)


def validate_workbooks(
    decoded: DecodedWorkbooks, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Return each workbook's ``status``, failing ``sheet`` and, if ``ok``, ``records`` count."""
    layouts = materialize(sheets.detect_layouts(decoded.rows, edition))
    return _file_statuses(
        layouts, sheets.extract_zone_rows(decoded.rows, layouts), decoded.files
    )


def ingest_rows(
    rows: DataFrame,
    edition: Edition = DEFAULT_EDITION,
    files: DataFrame | None = None,
    first_id: int = 1,
    max_combinations: int = MAX_COMBINATIONS,
) -> IngestResult:
    """Merge the three sheets of every file that has records in all of them.

    Sheets are matched on zone label, date and bedroom type; a value missing from a sheet is null.
    A label repeated within a file produces one observation per combination of its rows, while
    rows delivered twice are deduplicated. ``files`` is ``DecodedWorkbooks.files``, if available.
    Observations get consecutive IDs starting at ``first_id``, in output sort order.
    """
    files = _files_from_rows(rows) if files is None else files
    layouts = materialize(sheets.detect_layouts(rows, edition))
    file_metadata = files.select(
        "path",
        city_from_path(col("path")).alias("city"),
        col("modified_at").alias("published_at"),
    )
    zones = sheets.extract_zone_rows(
        rows, layouts.join(file_metadata.hint("merge"), "path")
    )
    zones = materialize(
        zones.select(*_LABEL_KEY, "sheet", "row_idx", "cells", "columns")
    )
    rejected, (labels, (total_rows, num_skewed_parts)) = run_concurrently(
        rows.sparkSession,
        lambda: materialize(
            _file_statuses(layouts, zones, files).filter(col("status") != "ok")
        ),
        lambda: _materialize_label_stats(
            _with_part_sizes(_count_labels(zones, edition), max_combinations)
        ),
    )
    rejected_lookup = broadcast_if_small(rejected)
    zones, labels = (
        df.join(rejected_lookup, "path", "left_anti") for df in (zones, labels)
    )
    ranges, cells = run_concurrently(
        rows.sparkSession,
        lambda: Ranges.plan(
            _expected_row_counts(labels, edition), _SORT_KEY, total_rows or 0
        ),
        lambda: _combine_cells(
            _collect_label_rows(zones, labels, num_skewed_parts), edition
        ),
    )
    return IngestResult(
        observations=_to_observations(ranges.sort_and_number(cells), first_id),
        rejected=rejected.select(*schemas.REJECTED_FILES.names),
        oversized_units=_find_oversized_units(zones),
    )


def _files_from_rows(rows: DataFrame) -> DataFrame:
    """Build file metadata for externally decoded rows, where only the paths are known."""
    missing_types = {
        "modified_at": "timestamp",
        "sheet_widths": "map<string, int>",
        "error": "string",
    }
    null_columns = {
        name: lit(None).cast(dtype) for name, dtype in missing_types.items()
    }
    return rows.select("path").distinct().withColumns(null_columns)


def _file_statuses(layouts: DataFrame, zones: DataFrame, files: DataFrame) -> DataFrame:
    """Union sheet validation stages (indexes into ``SHEET_STATUSES``) and aggregate per file."""
    no_header, no_records, ok = (lit(stage) for stage in range(1, len(SHEET_STATUSES)))
    header_stage = when(col("columns").isNull(), no_header).otherwise(no_records)
    headers = layouts.select("path", "sheet", header_stage.alias("stage"))
    sheet_name = explode_outer(map_keys("sheet_widths")).alias("sheet")
    sheet_stages = (
        files.select(
            "path", sheet_name, no_header.alias("stage"), "modified_at", "error"
        )
        .unionByName(headers, allowMissingColumns=True)
        .unionByName(
            sheets.record_counts(zones).withColumn("stage", ok),
            allowMissingColumns=True,
        )
    )
    max_stages = [
        struct(
            F.max(when(col("sheet") == name, col("stage")).otherwise(0)).alias("stage"),
            lit(name).alias("sheet"),
        )
        for name in SHEET_NAMES
    ]
    per_file = sheet_stages.groupBy("path").agg(
        least(*max_stages).alias("worst"),
        F.sum("records").alias("records"),
        F.max("error").alias("detail"),
        F.max("modified_at").alias("modified_at"),
    )
    status = when(col("detail").isNotNull(), "unreadable").otherwise(
        get(lit(list(SHEET_STATUSES)), col("worst.stage"))
    )
    return per_file.select(
        "path",
        status.alias("status"),
        when(~status.isin("unreadable", "ok"), col("worst.sheet")).alias("sheet"),
        when(status == "ok", col("records")).alias("records"),
        "detail",
        "modified_at",
    )


def _count_labels(zones: DataFrame, edition: Edition) -> DataFrame:
    """Compute ``_COUNT_COLUMNS`` and ``yields`` (observations per slot) by file and zone label."""
    slots = range(len(BEDROOM_TYPES) * len(edition.periods))
    widths = array(*(size(col("columns")[slot]).cast("byte") for slot in slots))
    rows = zones.select(
        "path", "city", "zone", "sheet", "row_idx", widths.alias("widths")
    )

    def sum_sql(sheet: str, expr: str) -> str:
        return f"sum(if(sheet = '{sheet}', {expr}, 0))"

    def count_observations(slot: int) -> Column:
        cell_counts = [sum_sql(sheet, f"widths[{slot}]") for sheet in SHEET_NAMES]
        combinations = " * ".join(f"greatest({count}, 1)" for count in cell_counts)
        return F.expr(f"if(greatest({', '.join(cell_counts)}) > 0, {combinations}, 0)")

    row_counts = (
        F.expr(sum_sql(sheet, "1")).alias(name)
        for sheet, name in zip(SHEET_NAMES, _COUNT_COLUMNS)
    )
    observation_counts = array(*map(count_observations, slots)).alias("yields")
    return (
        rows.distinct()
        .groupBy("path", "city", "zone")
        .agg(*row_counts, observation_counts)
    )


def _materialize_label_stats(labels: DataFrame) -> tuple[DataFrame, list]:
    """Materialize the labels, totaling their observations and the parts of the split labels."""
    observation_count = aggregate("yields", lit(0).cast("long"), lambda acc, x: acc + x)
    num_parts = _part_combination_count()
    return materialize_with_metrics(
        labels, F.sum(observation_count), F.sum(when(num_parts > 1, num_parts))
    )


def _expected_row_counts(labels: DataFrame, edition: Edition) -> DataFrame:
    """Return the number of ``rows`` the merge will produce for each ``_SORT_KEY`` value."""
    per_slot = inline(
        arrays_zip(sheets.value_slots(edition).alias("slot"), col("yields"))
    )
    counts = labels.select("city", "zone", "path", per_slot).filter(col("yields") > 0)
    return counts.select("city", "zone", "path", "slot.*", col("yields").alias("rows"))


def _with_part_sizes(labels: DataFrame, max_combinations: int) -> DataFrame:
    """Add ``<metric>_per_part``, the rows per part, which defaults to the label's full row count.

    If the product of the sheet counts exceeds ``max_combinations``, each count is raised to the
    exponent that reduces the product to that limit.
    """
    counts = [greatest(name, lit(1.0)) for name in _COUNT_COLUMNS]
    combinations = math.prod(counts)
    exponent = when(
        combinations > max_combinations,
        math.log(max_combinations) / F.log(combinations),
    ).otherwise(1)
    sizes = {
        f"{sheet.metric}_per_part": ceil(n**exponent)
        for sheet, n in zip(SHEETS, counts)
    }
    return labels.withColumns(sizes)


def _part_count(metric: str) -> Column:
    """Return the number of parts that a label's rows in one sheet are split into."""
    return greatest(ceil(col(f"{metric}_count") / col(f"{metric}_per_part")), lit(1))


def _part_combination_count() -> Column:
    return math.prod(_part_count(sheet.metric) for sheet in SHEETS)


def _collect_label_rows(
    zones: DataFrame, labels: DataFrame, num_skewed_parts: int | None
) -> DataFrame:
    """Collect the sheet rows of all labels, distributing the parts of skewed labels across tasks.

    Parts are small until exploded, so Spark would otherwise coalesce them into few partitions.
    """
    if not num_skewed_parts:
        return _collect_unsplit_labels(zones)
    num_partitions = max(
        zones.sparkSession.sparkContext.defaultParallelism,
        num_skewed_parts // PARTS_PER_TASK,
    )
    skewed_labels = broadcast_if_small(
        materialize(labels.filter(_part_combination_count() > 1).drop("city", "yields"))
    )
    unsplit_df = _collect_unsplit_labels(
        zones.join(skewed_labels, ["path", "zone"], "left_anti")
    )
    split_df = _collect_skewed_labels(zones, skewed_labels).select(*unsplit_df.columns)
    return unsplit_df.union(split_df.repartition(num_partitions))


def _collect_sheet_rows(zones: DataFrame, key: list[str]) -> DataFrame:
    """Collect a label's rows into sorted ``<metric>_rows`` arrays, typically one row per sheet.

    This shuffles whole rows once, whereas joining individual values would shuffle ten times as
    many records twice. Skewed labels are split first, so no set greatly exceeds the size limit.
    """
    row = struct("row_idx", "cells", "columns")
    row_sets = (collect_set(when(col("sheet") == sheet.name, row)) for sheet in SHEETS)
    return zones.groupBy(*key).agg(
        *(
            sort_array(rows).alias(f"{sheet.metric}_rows")
            for sheet, rows in zip(SHEETS, row_sets)
        )
    )


def _collect_unsplit_labels(zones: DataFrame) -> DataFrame:
    """Collect sheet rows into one group per label, with all ``_skipped`` offsets set to zero."""
    counts = {f"{sheet.metric}_count": size(f"{sheet.metric}_rows") for sheet in SHEETS}
    offsets = {f"{sheet.metric}_skipped": lit(0) for sheet in SHEETS}
    return _collect_sheet_rows(zones, _LABEL_KEY).withColumns(counts | offsets)


def _collect_skewed_labels(zones: DataFrame, skewed_labels: DataFrame) -> DataFrame:
    """Collect sheet rows by a salted key, with one group per combination of parts across sheets.

    A part is a contiguous slice of a label's rows. Each row is assigned to one part of its own
    sheet and replicated to all parts of the other sheets.
    """
    rows = zones.join(skewed_labels, ["path", "zone"]).distinct()
    salted = with_position(rows, ["row_idx"], within=["path", "zone", "sheet"])
    key = [*_LABEL_KEY, *_COUNT_COLUMNS]
    for sheet in SHEETS:
        part_size = col(f"{sheet.metric}_per_part")
        offset_col = f"{sheet.metric}_skipped"
        row_index = col("position") - 1
        own_offset = array(row_index - row_index % part_size)
        all_offsets = sequence(
            lit(0), (_part_count(sheet.metric) - 1) * part_size, part_size
        )
        offsets = when(col("sheet") == sheet.name, own_offset).otherwise(all_offsets)
        salted = salted.withColumn(offset_col, explode(offsets))
        key = [*key, offset_col]
    return _collect_sheet_rows(salted, key)


def _combine_cells(labels: DataFrame, edition: Edition) -> DataFrame:
    """Explode to one row per label, date, bedroom type and combination of available sheet cells.

    Metrics are still strings. ``index`` enumerates the combinations as a mixed-radix number with
    one digit per sheet, taking each sheet's cells in row-major order.
    """
    combined = labels.select(
        "*", posexplode(sheets.value_slots(edition)).alias("at", "slot")
    )
    values, index = [], lit(0).cast("long")
    for sheet in SHEETS:
        rows, row, row_pos, column, column_pos = (
            f"{sheet.metric}_{name}"
            for name in ("rows", "row", "down", "column", "across")
        )
        columns = get(rows, 0)["columns"][col("at")]
        rows_with_cell = when(col(column).isNotNull(), col(rows))
        combined = combined.select(
            "*", posexplode_outer(columns).alias(column_pos, column)
        )
        combined = combined.select(
            "*", posexplode_outer(rows_with_cell).alias(row_pos, row)
        )
        values.append(get(f"{row}.cells", col(column)).alias(sheet.metric))
        if sheet.quality:
            values.append(get(f"{row}.cells", col(column) + 1).alias(sheet.quality))
        width = array_size(columns)
        digit = (col(f"{sheet.metric}_skipped") + col(row_pos)) * width + col(
            column_pos
        )
        radix = greatest(col(f"{sheet.metric}_count") * width, lit(1))
        index = index * radix + coalesce(digit, lit(0))
    in_any_sheet = coalesce(*(f"{sheet.metric}_column" for sheet in SHEETS)).isNotNull()
    slot_cols = ["slot.survey_date", "slot.bedroom_type"]
    return combined.filter(in_any_sheet).select(
        *_LABEL_KEY, *slot_cols, *values, index.alias("index")
    )


def _to_observations(cells: DataFrame, first_id: int) -> DataFrame:
    """Assign observation IDs to merged cells by position and parse their metric values.

    Among duplicate observations of a metric, the lowest ``obs_id`` comes from the first file by
    path and from the first cell of that metric's sheet.
    """
    return (
        cells.withColumn("obs_id", col("position") + (first_id - 1))
        .withColumn("is_cma_total", is_city_total(col("zone")))
        .withColumns({metric: extract_number_text(col(metric)) for metric in METRICS})
        .withColumns({metric: parse_double(col(metric)) for metric in METRICS})
        .withColumn(UNITS, col(UNITS).try_cast("long"))
        .select(*schemas.INGESTED_OBSERVATIONS.names)
    )


def _find_oversized_units(zones: DataFrame) -> DataFrame:
    integer_sheets = [sheet.name for sheet in SHEETS if sheet.whole_numbers]
    cells = (
        zones.filter(col("sheet").isin(integer_sheets))
        .withColumn("value_col", explode(flatten("columns")))
        .select(
            "path", "row_idx", "value_col", get("cells", col("value_col")).alias("cell")
        )
    )
    units = parse_number(col("cell"))
    # Only the few cells with an exponent or at least 19 characters can overflow and need parsing.
    may_overflow = col("cell").rlike("(?s)[eE]|^.{19}")
    return cells.filter(
        may_overflow & units.isNotNull() & units.try_cast("long").isNull()
    ).distinct()

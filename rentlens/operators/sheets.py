"""Parse spreadsheet rows: detect each sheet's headers, then extract the zone rows and values.

The input follows ``schemas.SHEET_ROWS``, in any row order. Rows are joined to their sheet's header
on (path, sheet, band), where a band is a fixed-size range of row indices. This avoids skew by
spreading even a very large sheet across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    explode_outer,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    posexplode,
    reverse,
    sequence,
    size,
    struct,
    transform,
    when,
)

from rentlens.domain import (
    BEDROOM_TYPES,
    DEFAULT_EDITION,
    SHEET_NAMES,
    SHEETS,
    SUPPRESSED,
    ZONE_HEADING,
    Edition,
)
from rentlens.functions.numbers import (
    parse_double,
    extract_number_text,
    parse_number,
    truncate,
)
from rentlens.functions.text import is_footnote, strip_whitespace
from rentlens.sources.scratch import prepare_lookup, materialize

ROWS_PER_BAND = 4096

_SHEET_KEY = ["path", "sheet"]


def value_slots(edition: Edition = DEFAULT_EDITION) -> Column:
    """Return an array of every (bedroom_type, survey_date, heading) a zone can have a value for."""
    return array(
        *(
            struct(
                lit(bedroom_type).alias("bedroom_type"),
                lit(period.date).alias("survey_date"),
                lit(period.heading).alias("heading"),
            )
            for bedroom_type in BEDROOM_TYPES
            for period in edition.periods
        )
    )


def detect_layouts(rows: DataFrame, edition: Edition = DEFAULT_EDITION) -> DataFrame:
    """Return one row per required sheet in ``rows``, with its ``header_row`` and ``columns``.

    The date header is the first row that starts with ``Zone``, and the bedroom header is the last
    non-empty row above it. For each entry of ``value_slots``, ``columns`` lists the indices of its
    value columns: usually one, but zero or two if a date label is wrong. ``columns`` is null for a
    sheet that lacks either header.
    """
    rows = rows.filter(col("sheet").isin(*SHEET_NAMES))
    header = when(get("cells", 0) == ZONE_HEADING, struct("row_idx", "cells"))
    sheets = (
        rows.select(*_SHEET_KEY, "row_idx", header.alias("header"))
        .groupBy(*_SHEET_KEY)
        .agg(
            F.min("header")["row_idx"].alias("header_row"),
            F.min("header")["cells"].alias("date_labels"),
            F.max("row_idx").alias("last_row"),
        )
    )
    # Keep cells only for rows containing a bedroom label, to reduce shuffle size.
    has_label = arrays_overlap("cells", lit(list(BEDROOM_TYPES)))
    labels = when(has_label, col("cells")).when(exists("cells", isnotnull), array())
    candidates = rows.select(*_SHEET_KEY, "row_idx", labels.alias("labels"))
    is_above_header = (col("row_idx") < col("header_row")) & col("labels").isNotNull()
    return (
        _join_by_band(candidates, sheets, lit(0), coalesce("header_row", "last_row"))
        .groupBy(*sheets.columns)
        .agg(
            max_by("labels", when(is_above_header, col("row_idx"))).alias(
                "bedroom_labels"
            )
        )
        .select(
            *_SHEET_KEY,
            "header_row",
            "last_row",
            _value_columns(edition).alias("columns"),
        )
    )


def layout_columns(layouts: DataFrame, edition: Edition = DEFAULT_EDITION) -> DataFrame:
    """Explode layouts into one row per sheet and value column."""
    return _explode_value_columns(layouts, edition).select(
        *_SHEET_KEY,
        "bedroom_type",
        "value_col",
        "survey_date",
        "quality_col",
        "header_row",
    )


def find_unusable_sheets(layouts: DataFrame) -> DataFrame:
    """Return sheets with no detected value columns, each with a ``reason``."""
    reason = (
        when(col("header_row").isNull(), f"no row starts with {ZONE_HEADING}")
        .when(col("columns").isNull(), f"no row above {ZONE_HEADING}")
        .when(_column_count() == 0, "no known bedroom type over a known date")
    )
    return layouts.select(*_SHEET_KEY, reason.alias("reason")).dropna(subset=["reason"])


def extract_zone_rows(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return zone rows with their ``zone`` label and all of their sheet's layout columns."""
    zone_rows = rows.filter(_is_zone_row()).withColumn(
        "zone", strip_whitespace(get("cells", 0))
    )
    return _rows_below_header(zone_rows, layouts)


def unpivot(
    rows: DataFrame, layouts: DataFrame, edition: Edition = DEFAULT_EDITION
) -> DataFrame:
    """Unpivot to one record per zone row and value column, keeping missing values."""
    value = parse_double(col("digits"))
    is_integer_sheet = col("sheet").isin(
        [sheet.name for sheet in SHEETS if sheet.whole_numbers]
    )
    return (
        _explode_value_columns(extract_zone_rows(rows.distinct(), layouts), edition)
        .withColumn("digits", extract_number_text(get("cells", col("value_col"))))
        .select(
            *_SHEET_KEY,
            "row_idx",
            "bedroom_type",
            "value_col",
            "zone",
            "survey_date",
            when(is_integer_sheet, truncate(value)).otherwise(value).alias("value"),
            get("cells", col("quality_col")).alias("quality"),
        )
    )


def record_counts(zone_rows: DataFrame) -> DataFrame:
    """Count the ``records`` each sheet's zone rows yield, without parsing or deduplicating."""
    return zone_rows.groupBy(*_SHEET_KEY).agg(F.sum(_column_count()).alias("records"))


def count_parse_losses(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Count value cells by parse outcome, along with dropped data rows, for each usable sheet.

    A dropped row contains a number but was classified as a footnote or has a blank or numeric label.
    """
    is_zone = col("is_zone")
    value_columns = flatten("columns")
    has_number = exists(
        value_columns, lambda idx: parse_number(get("cells", idx)).isNotNull()
    )
    text = coalesce(strip_whitespace(col("cell")), lit(""))
    outcome = (
        when(~is_zone, when(has_number, "dropped_rows"))
        .when(parse_double(col("digits")).isNotNull(), "parsed")
        .when(text == SUPPRESSED, "suppressed")
        .when(text == "", "blank")
        .otherwise("unparseable")
    )
    # Zone rows explode to one entry per value column; all other rows produce a single entry.
    entries = (
        _rows_below_header(rows.distinct(), layouts)
        .withColumn("is_zone", _is_zone_row())
        .withColumn("value_col", explode_outer(when(is_zone, value_columns)))
        .withColumn("cell", get("cells", col("value_col")))
        .withColumn("digits", extract_number_text(col("cell")))
        .withColumn("outcome", outcome)
    )
    outcomes = ["parsed", "blank", "suppressed", "unparseable", "dropped_rows"]
    counts = entries.groupBy(*_SHEET_KEY).agg(
        count_if(is_zone).alias("records"),
        *(count_if(col("outcome") == name).alias(name) for name in outcomes),
    )
    usable_sheets = layouts.filter(_column_count() > 0).select(*_SHEET_KEY)
    return usable_sheets.join(counts, _SHEET_KEY, "left").fillna(
        0, ["records", *outcomes]
    )


def find_zone_mismatches(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Find zone labels missing or duplicated in any sheet, for files with all three sheets."""
    count_cols = ["vacancy_rows", "rent_rows", "universe_rows"]
    zone_counts = materialize(
        _count_rows_per_label(extract_zone_rows(rows, layouts), count_cols)
    )
    complete_files = (
        zone_counts.groupBy("path")
        .agg(least(*map(F.max, count_cols)).alias("fewest"))
        .filter(col("fewest") > 0)
    )
    problem = when(greatest(*count_cols) > 1, "repeated").when(
        least(*count_cols) == 0, "missing"
    )
    mismatches = zone_counts.withColumn("problem", problem).dropna(subset=["problem"])
    return mismatches.join(prepare_lookup(complete_files), "path", "left_semi")


def _count_rows_per_label(zone_rows: DataFrame, count_cols: list[str]) -> DataFrame:
    """Count distinct rows per file and zone label, with one column in ``count_cols`` per sheet."""
    counts = (
        count_if(col("sheet") == sheet).alias(name)
        for sheet, name in zip(SHEET_NAMES, count_cols, strict=True)
    )
    return (
        zone_rows.select(*_SHEET_KEY, "zone", "row_idx")
        .distinct()
        .groupBy("path", "zone")
        .agg(*counts)
    )


def _value_columns(edition: Edition) -> Column:
    """Return each slot's column indices, using the last block if its bedroom label repeats."""
    labels = col("bedroom_labels")
    offsets = coalesce(
        *(
            when(col("sheet") == spec.name, lit(list(spec.value_offsets)))
            for spec in SHEETS
        )
    )

    def find_slot_columns(slot: Column) -> Column:
        from_end = array_position(reverse(labels), slot["bedroom_type"]).cast("int")
        start = when(
            array_contains(labels, slot["bedroom_type"]), size(labels) - from_end
        )
        block_indices = transform(offsets, lambda offset: start + offset)
        return F.filter(
            block_indices, lambda idx: get("date_labels", idx) == slot["heading"]
        )

    return when(labels.isNotNull(), transform(value_slots(edition), find_slot_columns))


def _column_count() -> Column:
    return size(flatten("columns"))


def _explode_value_columns(df: DataFrame, edition: Edition) -> DataFrame:
    slot = value_slots(edition)[col("slot")]
    has_quality = col("sheet").isin([sheet.name for sheet in SHEETS if sheet.quality])
    return (
        df.select("*", posexplode("columns").alias("slot", "value_cols"))
        .withColumn("value_col", explode("value_cols"))
        .withColumn("quality_col", when(has_quality, col("value_col") + 1))
        .withColumns({name: slot[name] for name in ("bedroom_type", "survey_date")})
    )


def _is_zone_row() -> Column:
    label = coalesce(get("cells", 0), lit(""))
    return col("first_is_text") & (strip_whitespace(label) != "") & ~is_footnote(label)


def _rows_below_header(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    sheet_rows = rows.filter(col("sheet").isin(*SHEET_NAMES))
    usable_layouts = layouts.filter(_column_count() > 0)
    joined = _join_by_band(
        sheet_rows, usable_layouts, col("header_row"), col("last_row")
    )
    return joined.filter(col("row_idx") > col("header_row"))


def _join_by_band(
    rows: DataFrame, sheets: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Join each sheet's metadata to its rows in the bands covering rows ``start`` to ``end``.

    Both sides grow with the input but compress so well in Parquet that Spark would underestimate
    their size and broadcast every cell through the driver. The hint forces a sort-merge join.
    """

    def to_band(row_idx: Column) -> Column:
        return floor(greatest(row_idx, lit(0)) / ROWS_PER_BAND)

    banded_sheets = sheets.withColumn(
        "band", explode(sequence(to_band(start), to_band(end)))
    )
    banded_rows = rows.withColumn("band", to_band(col("row_idx")))
    return banded_rows.join(banded_sheets.hint("merge"), [*_SHEET_KEY, "band"])

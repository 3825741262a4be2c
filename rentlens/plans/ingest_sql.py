"""DuckDB SQL equivalents of the ingestion queries over sheet rows and file names."""

from rentlens.plans.common_sql import strip_whitespace

_CITY = r"""array_to_string(list_transform(
    regexp_extract_all(
        array_to_string(list_filter(
            string_split(regexp_replace(path, '^.*/|\.[^./]*$', '', 'g'), '-')[2:],
            lambda word: word NOT IN ('en', 'cma') AND NOT regexp_full_match(word, '\p{Nd}+')
        ), ' '),
        '\p{L}+|\P{L}+'
    ),
    lambda run: upper(run[1]) || lower(run[2:])
), '')"""

_LAYOUTS = """
grid AS (
    SELECT DISTINCT * FROM sheet_rows
    WHERE sheet IN ('Table 1.1.1', 'Table 1.1.2', 'Table 1.1.3') AND list_count(cells) > 0
),
headers AS (
    SELECT path, sheet, row_idx AS header_row, cells AS dates,
        lag(cells) OVER (PARTITION BY path, sheet ORDER BY row_idx) AS labels
    FROM grid
    QUALIFY row_idx = min(row_idx) FILTER (cells[1] = 'Zone') OVER (PARTITION BY path, sheet)
),
blocks AS (
    SELECT path, sheet, header_row, dates, label AS bedroom_type, max(place) - 1 AS block_start
    FROM (SELECT *, unnest(labels) AS label, generate_subscripts(labels, 1) AS place FROM headers)
    WHERE label IN ('Studio', '1 Bedroom', '2 Bedroom', '3 Bedroom +', 'Total')
    GROUP BY ALL
),
layouts AS (
    SELECT path, sheet, bedroom_type, value_col::INT AS value_col,
        strptime(dates[value_col + 1], '%b-%y')::DATE AS survey_date,
        if(sheet = 'Table 1.1.3', NULL, value_col + 1)::INT AS quality_col, header_row
    FROM (
        SELECT *, block_start + unnest([0, if(sheet = 'Table 1.1.3', 1, 2)]) AS value_col
        FROM blocks
    )
    WHERE dates[value_col + 1] IN ('Oct-24', 'Oct-25')
)"""

_RECORDS = rf"""{_LAYOUTS},
value_cells AS (
    SELECT path, sheet, row_idx, bedroom_type, value_col, survey_date,
        {strip_whitespace("cells[1]")} AS zone,
        coalesce(
            first_is_text AND zone <> ''
            AND NOT regexp_matches(cells[1], '^(§|Quality|Other|a —|\*\* —|↑|↓|–|Source|©)'),
            false
        ) AS is_zone,
        coalesce({strip_whitespace("cells[value_col + 1]")}, '') AS cell,
        {strip_whitespace("replace(cell, ',', '')")} AS digits,
        CASE WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(digits AS DOUBLE)) THEN try_cast(digits AS DOUBLE) END AS figure,
        cells[quality_col + 1] AS quality
    FROM grid JOIN layouts USING (path, sheet)
    WHERE row_idx > header_row
),
records AS (
    SELECT path, sheet, row_idx, bedroom_type, value_col, zone, survey_date,
        if(sheet = 'Table 1.1.3', trunc(figure), figure) AS value, quality
    FROM value_cells
    WHERE is_zone
),
accepted AS (
    SELECT * FROM records QUALIFY count(DISTINCT sheet) OVER (PARTITION BY path) = 3
)"""

WORKBOOK_LISTING = f"""
SELECT path, row_number() OVER (ORDER BY path) AS position, city, size_bytes,
    count(*) OVER (PARTITION BY city) AS city_files
FROM (
    SELECT path, {_CITY} AS city, octet_length(content) AS size_bytes
    FROM workbooks
    WHERE path LIKE 'rmr-%.xlsx' AND path NOT LIKE '%/%'
)
"""

SHEET_LAYOUTS = f"WITH {_LAYOUTS} SELECT * FROM layouts"

SHEET_VALUES = f"WITH {_RECORDS} SELECT * FROM records"

PARSE_LOSSES = f"""
WITH {_RECORDS}
SELECT path, sheet,
    count(*) FILTER (is_zone) AS records,
    count(figure) FILTER (is_zone) AS parsed,
    count(*) FILTER (is_zone AND cell = '') AS blank,
    count(*) FILTER (is_zone AND cell = '**') AS suppressed,
    count(*) FILTER (is_zone AND figure IS NULL AND cell NOT IN ('', '**')) AS unparseable,
    count(DISTINCT row_idx) FILTER (NOT is_zone AND figure IS NOT NULL) AS dropped_rows
FROM (SELECT DISTINCT path, sheet FROM layouts) LEFT JOIN value_cells USING (path, sheet)
GROUP BY ALL
"""

ZONE_MISMATCHES = f"""
WITH {_RECORDS},
counts AS (
    SELECT path, zone,
        count(DISTINCT row_idx) FILTER (sheet = 'Table 1.1.1') AS vacancy_rows,
        count(DISTINCT row_idx) FILTER (sheet = 'Table 1.1.2') AS rent_rows,
        count(DISTINCT row_idx) FILTER (sheet = 'Table 1.1.3') AS universe_rows
    FROM accepted
    GROUP BY ALL
)
SELECT *, if(greatest(vacancy_rows, rent_rows, universe_rows) > 1, 'repeated', 'missing') AS problem
FROM counts
WHERE [vacancy_rows, rent_rows, universe_rows] <> [1, 1, 1]
"""

MERGED_OBSERVATIONS = f"""
WITH {_RECORDS}
SELECT {_CITY} AS city, zone,
    upper(zone) LIKE '% CMA' AND upper(zone) NOT LIKE '%REMAINDER%' AS is_cma_total,
    survey_date, bedroom_type, v.value AS vacancy_rate, v.quality AS vacancy_quality,
    r.value AS avg_rent, r.quality AS rent_quality, try_cast(u.value AS BIGINT) AS rental_universe
FROM (FROM accepted WHERE sheet = 'Table 1.1.1') v
FULL JOIN (FROM accepted WHERE sheet = 'Table 1.1.2') r
    USING (path, zone, survey_date, bedroom_type)
FULL JOIN (FROM accepted WHERE sheet = 'Table 1.1.3') u
    USING (path, zone, survey_date, bedroom_type)
"""

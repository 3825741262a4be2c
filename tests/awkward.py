"""Small synthetic test tables covering edge cases: ties, missing values and malformed data."""

import math
import random
from datetime import datetime, timedelta, timezone

from rentlens import schemas
from rentlens.domain import BEDROOM_TYPES, SHEET_NAMES
from tests.support import OCT23, OCT24, OCT25, write_parquet
from tests.workbook_builder import build_city_sheets, sheet_rows, build_workbook

SCHEMAS = {
    "workbooks": schemas.WORKBOOKS,
    "sheet_rows": schemas.SHEET_ROWS,
    "observations": schemas.OBSERVATIONS,
    "city_provinces": schemas.CITY_PROVINCES,
    "prior_forecasts": schemas.FORECASTS,
    "dashboard_filters": schemas.DASHBOARD_FILTERS,
    **{table: schemas.WAREHOUSE[table] for table in schemas.STAR_TABLES},
}

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
CITIES = [
    "Belor",
    "Belor ",
    "belor",
    "Île Vey",
    'L\'Anse "B"',
    "",
    "C" * 121,
    "Ｚed",
    "🏠" * 120,
]
ZONES = [
    "North",
    "north ",
    "Belor CMA",
    "Belor (QZ)\xa0ca\t",
    "Vey CA (VX)",
    "🏠" * 200,
    "Z" * 201,
]
TYPES = [
    *BEDROOM_TYPES,
    *BEDROOM_TYPES,
    "Total",
    "total",
    "",
    "Loft/with=a very long name",
]
MISSING = [None, None, math.nan, math.inf, -math.inf]
VACANCIES = [0.0, -0.0, -1.0, 1.0, 1.0, 2.1, 2.15, 3.5, 25.0, 31.5, *MISSING]
RENTS = [
    0.0,
    -5.0,
    500.0,
    800.0,
    850.0,
    1000.0,
    1000.0,
    2000.0,
    2020.1,
    5000.0,
    9999.5,
    *MISSING,
]
UNIT_COUNTS = [None, 0, -1, -7, 10, 10, 12, 40, 40, 55, 3_000_000_000]
DATES = [OCT23, OCT24, OCT24, OCT25, OCT25]
CELLS = [
    None,
    7,
    2.5,
    -0.5,
    "1,667",
    " 3.\xa0",
    ".5",
    "+1e2",
    "1e999",
    "1e30",
    "1d",
    "inf",
    "٣",
]
CELLS += ["**", "\t**", " ", "1\n2", "2.5%", "1 240", "NaN", ","]
LABELS = [
    "North",
    "\xa0North\t",
    "South",
    "Belor cma",
    "Remainder of Belor CMA",
    "Zone",
    12,
    None,
]
LABELS += [" ", "Other side", " Source: indented", "** — withheld"]
FILE_NAMES = [
    "rmr-belor-2025-en.xlsx",
    "rmr-BELOR-cma-2025-2-en.xlsx",
    "rmr-l'anse--ÎLE-vey-2025-EN.xlsx",
    "rmr-st.paul-3rivers-2025-en (1).xlsx",
    "rmr-2025.xlsx",
    "old.2024/rmr-vey-2025-en.xlsx",
    "RMR-VEY-2025-EN.XLSX",
    *(f"rmr-town{i}-2025-en.xlsx" for i in range(25)),
]


def write_input_tables(directory, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to ``directory``. Tables missing from ``tables`` are empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(directory / f"{name}.parquet", tables.get(name, []), schema)
    return str(directory)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice
    cutoff = datetime(2026, 1, 15, tzinfo=timezone.utc)
    timestamps = [
        cutoff + timedelta(seconds=offset)
        for offset in (-90_000, -1e-6, 0, 86_399, 9e6)
    ]
    flags = ["a", "B", " c\xa0", "d", "e", "", None]

    def generate_rows(count: int, *column_values: list) -> list[tuple]:
        return [tuple(map(choice, column_values)) for _ in range(count)]

    def with_ids(rows: list[tuple]) -> list[tuple]:
        ids = rng.sample(range(-50, 10_000), len(rows))
        return [(row_id, *row) for row_id, row in zip(ids, rows, strict=True)]

    market_values = [CITIES, ZONES, [True, False], DATES, TYPES]
    fact_values = [
        range(1, 9),
        [*ZONES[2:], None],
        [True, True, False, None],
        DATES,
        [*TYPES, None],
    ]
    city_filters = [
        None,
        [],
        CITIES,
        *(rng.choices([*CITIES, None, "?"], k=5) for _ in range(9)),
    ]
    workbooks = {name: _generate_malformed_sheets(rng) for name in FILE_NAMES}
    raw_rows = [
        row for name, sheets in workbooks.items() for row in sheet_rows(name, sheets)
    ]
    raw_rows += rng.choices(raw_rows, k=100)
    return {
        "observations": with_ids(
            generate_rows(
                2500,
                *market_values,
                VACANCIES,
                flags,
                RENTS,
                flags,
                UNIT_COUNTS,
                timestamps,
            )
        ),
        "cities": [
            (1, "Belor", "VX"),
            (2, "Belor ", None),
            (4, "Île Vey", "QZ"),
            (5, "Gone", "QZ"),
            (7, "Ｚed", None),
        ],
        "city_provinces": [
            ("Belor", "QZ"),
            ("belor", "VX"),
            ("", "VX"),
            ("Elsewhere", "XK"),
        ],
        "vacancy_rates": with_ids(
            generate_rows(1500, *fact_values, VACANCIES, UNIT_COUNTS)
        ),
        "avg_rents": with_ids(generate_rows(1500, *fact_values, RENTS)),
        "prior_forecasts": generate_rows(
            300, [*CITIES, "?"], TYPES, DATES, RENTS, RENTS, RENTS
        )
        * 2,
        "dashboard_filters": with_ids(
            generate_rows(60, [*TYPES, None, None, "?"], city_filters)
        ),
        "sheet_rows": rng.sample(raw_rows, len(raw_rows)),
        "workbooks": [
            (
                name,
                choice(timestamps),
                build_workbook(sheets, inline=choice([True, False])),
            )
            for name, sheets in workbooks.items()
        ],
    }


def _generate_malformed_sheets(rng: random.Random) -> dict[str, list[list]]:
    sheets = {}
    for name in [*SHEET_NAMES, "Contents"]:
        bedroom_types = rng.choices([*BEDROOM_TYPES, "Total", "Total ", "Loft"], k=3)
        title, blank_row, labels, dates, footnote = build_city_sheets(
            {}, bedroom_types
        )[name if name in SHEET_NAMES else SHEET_NAMES[0]]
        dates[rng.randrange(1, len(dates))] = rng.choice(
            ["Oct-24", "Oct-25", "Oct-23", None]
        )
        data_rows = [
            [rng.choice(LABELS), *rng.choices(CELLS, k=rng.randrange(len(dates) + 2))]
            for _ in range(rng.choice([0, 6, 8, 8, 10, 12, 12, 14]))
        ]
        standard_layout = [
            title,
            labels,
            blank_row,
            [None, None],
            dates,
            *data_rows,
            footnote,
        ]
        rows = rng.choice(
            [standard_layout] * 25
            + [[blank_row, dates, *data_rows], [title, labels], None]
        )
        if rows is not None:
            sheets[name] = rows
    return sheets

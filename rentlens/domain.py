"""Domain model for the rental data: periods, metrics, bedroom types and workbook layout."""

from dataclasses import dataclass
from datetime import date

VACANCY = "vacancy_rate"
RENT = "avg_rent"
UNITS = "rental_universe"
METRICS = (VACANCY, RENT, UNITS)

# Bedroom labels as published. "Total" is published separately and is not a sum of the others.
TOTAL = "Total"
UNIT_TYPES = ("Studio", "1 Bedroom", "2 Bedroom", "3 Bedroom +")
BEDROOM_TYPES = (TOTAL, *UNIT_TYPES)

# A market is one bedroom type in one zone, or in a whole city when ``is_cma_total`` is set.
MARKET_KEY = ("city", "zone", "is_cma_total", "bedroom_type")

# Inclusive bounds for plausible values: vacancy in percent, rent in dollars per month.
PLAUSIBLE_RANGES = {VACANCY: (0, 25), RENT: (500, 5000)}

# Workbooks are named rmr-<city>-<year>-en.xlsx.
WORKBOOK_PREFIX = "rmr-"
WORKBOOK_SUFFIX = ".xlsx"

# First cell of the header row that contains the date labels.
ZONE_HEADING = "Zone"

# A row whose label starts with one of these is a footnote or legend, not a zone.
FOOTNOTE_PREFIXES = (
    "§",
    "Quality",
    "Other",
    "a —",
    "** —",
    "↑",
    "↓",
    "–",
    "Source",
    "©",
)

# Placeholder for a value suppressed by the publisher.
SUPPRESSED = "**"


@dataclass(frozen=True)
class SheetSpec:
    """Layout of a workbook sheet, which has one block of columns per bedroom type.

    ``value_offsets`` are the offsets of the value columns from the start of a block. If
    ``quality`` names a column, each value is followed by its quality flag.
    """

    name: str
    metric: str
    value_offsets: tuple[int, ...]
    quality: str | None = None
    whole_numbers: bool = False


SHEETS = (
    SheetSpec("Table 1.1.1", VACANCY, (0, 2), quality="vacancy_quality"),
    SheetSpec("Table 1.1.2", RENT, (0, 2), quality="rent_quality"),
    SheetSpec("Table 1.1.3", UNITS, (0, 1), whole_numbers=True),
)
SHEET_NAMES = tuple(sheet.name for sheet in SHEETS)


@dataclass(frozen=True)
class Period:
    """A survey period: October of a given year, when rents and vacancies are measured."""

    year: int

    @property
    def date(self) -> date:
        return date(self.year, 10, 1)

    @property
    def heading(self) -> str:
        """The period's label in a sheet header, such as ``Oct-25``."""
        return f"Oct-{self.year % 100:02d}"

    def column(self, prefix: str) -> str:
        """Return the column name with this period's suffix, such as ``avg_rent_oct25``."""
        return f"{prefix}_oct{self.year % 100:02d}"


@dataclass(frozen=True)
class Edition:
    """An annual publication, which compares October of its year with the previous October."""

    year: int

    @property
    def base(self) -> Period:
        return Period(self.year - 1)

    @property
    def current(self) -> Period:
        return Period(self.year)

    @property
    def following(self) -> Period:
        """The forecast target period."""
        return Period(self.year + 1)

    @property
    def periods(self) -> tuple[Period, Period]:
        return self.base, self.current

    @property
    def value_columns(self) -> list[str]:
        """The six value column names, one per metric and period."""
        return [period.column(metric) for metric in METRICS for period in self.periods]


DEFAULT_EDITION = Edition(2025)

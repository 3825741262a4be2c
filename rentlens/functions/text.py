"""Column expressions for file names, zone labels and display text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    format_string,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rint,
    split,
    substr,
    substring_index,
    transform,
    upper,
    when,
)

from rentlens.domain import FOOTNOTE_PREFIXES, WORKBOOK_PREFIX, WORKBOOK_SUFFIX

# Every character with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Census area types that can appear as a zone label suffix.
AREA_KINDS = ("CMA", "CA", "Census Metropolitan Area", "Census Agglomeration")

# File name tokens that indicate the language or area type rather than the city.
FILE_NAME_MARKERS = ("en", "cma")


def strip_whitespace(text: Column) -> Column:
    """Strip surrounding whitespace, including tabs and no-break spaces, which ``trim`` ignores."""
    return btrim(text, lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Capitalize each run of letters. Unlike ``initcap``, this gives ``L'Anse``."""
    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, _capitalize), "")


def _capitalize(word: Column) -> Column:
    return concat(upper(left(word, lit(1))), lower(substr(word, lit(2))))


def is_workbook(path: Column) -> Column:
    """Check whether a path relative to its delivery is a top-level workbook (case-sensitive)."""
    return (
        path.startswith(WORKBOOK_PREFIX)
        & path.endswith(WORKBOOK_SUFFIX)
        & ~path.contains("/")
    )


def city_from_path(path: Column) -> Column:
    """The city a workbook covers: ``rmr-st-belor-cma-2025-en.xlsx`` gives ``St Belor``."""
    stem = regexp_replace(substring_index(path, "/", -1), r"\.[^.]*\z", "")
    words = F.filter(
        split(stem, "-"),
        lambda word, i: (i > 0)
        & ~word.rlike(r"\A\p{Nd}+\z")
        & ~word.isin(*FILE_NAME_MARKERS),
    )
    return title_case(array_join(words, " "))


def is_footnote(label: Column) -> Column:
    """Check whether a row's untrimmed label starts with a footnote prefix."""
    return label.rlike(
        r"\A(?:" + "|".join(rf"\Q{prefix}\E" for prefix in FOOTNOTE_PREFIXES) + ")"
    )


def is_city_total(zone: Column) -> Column:
    """Whether a label names a whole metropolitan area, unlike ``Remainder of Belor CMA``."""
    label = upper(zone)
    return label.endswith(" CMA") & ~label.contains("REMAINDER")


def place_name(zone: Column) -> Column:
    """Strip a trailing area type and then a trailing province code from a zone label.

    Each is removed once and in that order, so ``Belor (QZ) CA`` gives ``Belor`` while
    ``Belor CA (VX)`` gives ``Belor CA``.
    """
    area_type_pattern = rf"(?iU)\s(?:{'|'.join(AREA_KINDS)})\s*\z"
    without_area_type = strip_whitespace(regexp_replace(zone, area_type_pattern, ""))
    return strip_whitespace(regexp_replace(without_area_type, r"\([A-Z]{2}\)\z", ""))


def percent_label(percent: Column) -> Column:
    """Format a percentage to one decimal place, rounding half to even: 6.25 gives ``6.2%``."""
    return when(percent.isNotNull(), format_string("%.1f%%", rint(percent * 10) / 10))

"""Column expressions for parsing URLs. All parts are empty if the URL is null or has no ``://``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    transform,
    translate,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to a ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return translate(_extract_url_part(url, 1), _UPPER, _UPPER.lower())


def path(url: Column) -> Column:
    """Extract the text after the host, up to a ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return the sorted, distinct lowercase words of a URL, each prefixed with its URL part.

    For example, the tokens of ``http://win.example.com/slots/7?ref=x`` include ``host:win``,
    ``path:slots`` and ``query:ref``. Digits act as separators because they are mostly counters.
    """

    def tokenize_part(part_name: str, group_index: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group_index)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{part_name}:"), word))

    tokens = concat(
        tokenize_part("host", 1), tokenize_part("path", 2), tokenize_part("query", 3)
    )
    return sort_array(array_distinct(tokens))


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)
